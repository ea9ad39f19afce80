"""Migrate a layer to another file format, validating the copy before it is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.errors import CopyMismatchError
from creditmill.functions.columns import quoted
from creditmill.functions.money import total
from creditmill.schemas import BRONZE
from creditmill.sources.layers import PARTITION_COLUMN, open_layer, read_layer


def _count_mismatched_rows(source_df: DataFrame, target_df: DataFrame) -> int:
    """Count distinct rows whose frequency differs between the two DataFrames. Only row hashes are shuffled."""
    row_json = F.to_json(
        F.struct(*map(quoted, source_df.columns)),
        {"timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX"},
    )
    digest = F.unhex(F.sha2(row_json, 256)).alias("digest")
    signed_digests = source_df.select(digest, F.lit(1).alias("sign")).union(
        target_df.select(digest, F.lit(-1))
    )
    return (
        signed_digests.groupBy("digest")
        .agg(F.sum("sign").alias("surplus"))
        .filter("surplus != 0")
        .count()
    )


def migrate_layer(
    spark: SparkSession,
    source: str,
    target: str,
    target_format: str,
    source_format: str | None = None,
) -> None:
    """Overwrite `target` with the `source` layer in `target_format`, provided the staged copy matches the source.

    The source format is detected automatically. Pass `source_format` to reject any other format.
    """
    source_layer = open_layer(spark, source)
    target_layer = open_layer(spark, target, target_format)
    if source_format not in (None, source_layer.table_format):
        raise ValueError(
            f"The table at {source} is in {source_layer.table_format}, not in {source_format}."
        )
    source_df = read_layer(spark, source, BRONZE)
    staged_change = target_layer.stage(source_df)
    staged_df = read_layer(
        spark, target_layer.staging_path(staged_change), dict(source_df.dtypes)
    )
    if set(staged_df.dtypes) != set(source_df.dtypes) or _count_mismatched_rows(
        source_df, staged_df
    ):
        raise CopyMismatchError(
            f"{source} does not read back the same from {target_format}, so {target} was left as it is."
        )
    target_layer.publish(staged_change, source_df.schema, source_layer.notes)


def compute_control_totals(loans: DataFrame) -> DataFrame:
    """Return row, distinct loan and null counts and outstanding balance per issue year, to reconcile across tools."""
    nulls_per_row = F.expr(
        " + ".join(f"int({quoted(name)} IS NULL)" for name in loans.columns)
    )
    return loans.groupBy(PARTITION_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("loans"),
        F.sum(nulls_per_row).alias("null_values"),
        total("out_prncp").alias("outstanding"),
    )
