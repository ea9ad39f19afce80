"""Loan sampling for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.operators.joins import join_lookup
from creditmill.operators.quantiles import with_bucket_offsets

_BUCKET_BITS = 12


def stratified_sample(
    loans: DataFrame,
    strata: Sequence[str] = ("issue_year", "delinquency_bucket"),
    one_in: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Randomly sample one in `one_in` loans per stratum, rounded up, and number them with `draw_no`.

    The loans with the lowest hashes of seed and id are selected, so row order and duplicates do not
    affect the sample. Counting loans per hash bucket first identifies the few buckets that contain
    sampled loans. Only those are sorted, each independently, regardless of stratum size.
    """
    hashed_loans = loans.select(
        *strata, "id", F.xxhash64(F.lit(seed), "id").alias("ticket")
    ).withColumn("bucket", F.shiftright("ticket", 64 - _BUCKET_BITS))
    keys = [*strata, "bucket"]
    sample_size = F.ceil(F.col("group_rows") / one_in)
    bucket_counts = (
        hashed_loans.drop("ticket")
        .distinct()
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"))
    )
    selected_buckets = with_bucket_offsets(bucket_counts, strata).filter(
        F.col("rows_before") < sample_size
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*keys).orderBy("ticket", "id")
    )
    return (
        join_lookup(hashed_loans, selected_buckets, keys, spread_by="id", how="inner")
        .distinct()
        .withColumn("draw_no", F.col("rows_before") + rank_in_bucket)
        .filter(F.col("draw_no") <= sample_size)
        .select(*strata, "draw_no", F.col("group_rows").alias("stratum_loans"), "id")
    )
