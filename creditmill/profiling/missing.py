"""Profile the shape, data types and null rates of a wide table to guide column selection."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import quoted
from creditmill.functions.money import ratio
from creditmill.operators.shaping import (
    unpivot_columns,
    column_name,
    aggregate_by_column,
)
from creditmill.schemas import DECLARED_SCHEMA, SPARSE_FAMILIES, family_columns

SPARSE_NULL_THRESHOLD = 0.9

# Inclusive rank ranges used to paginate the column ranking.
RANK_SLICES = ((1, 30), (31, 60), (61, 100))

_SAFE_INT_DIGITS = 9
_INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
_DOUBLE_PATTERN = r"^ *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN|[+-]?Infinity) *+\z"
_BOOLEAN_PATTERN = r"(?i)^(?:true|false)\z"

# Column types in order of preference, each mapped to the value types it can hold.
_COMPATIBLE_TYPES = {
    "int": ("int",),
    "bigint": ("int", "bigint"),
    "double": ("int", "bigint", "double"),
    "boolean": ("boolean",),
}


def table_shape(df: DataFrame) -> DataFrame:
    """Return each column's position and data type, with the table's column and row counts."""
    columns, types = zip(*df.dtypes)
    return (
        df.agg(F.count("*").alias("row_count"))
        .select(
            "row_count", F.posexplode(F.lit(list(types))).alias("position", "data_type")
        )
        .select(
            column_name(columns),
            (F.col("position") + 1).alias("column_position"),
            "data_type",
            F.lit(len(columns)).alias("column_count"),
            "row_count",
        )
    )


def compute_null_rates(df: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Compute the row count, null count and null rate of every column, overall or per group."""
    non_null_counts = F.expr(
        f"array({', '.join(f'count({quoted(name)})' for name in df.columns)})"
    )
    counts = df.groupBy(*by).agg(
        F.count("*").alias("row_count"), non_null_counts.alias("filled")
    )
    return (
        counts.select("*", F.posexplode("filled").alias("position", "values"))
        .select(
            *counts.columns[: len(by)],
            column_name(df.columns),
            "row_count",
            (F.col("row_count") - F.col("values")).alias("null_count"),
        )
        .withColumn("null_share", ratio("null_count", "row_count"))
    )


def sparse_columns(
    df: DataFrame,
    exclude: Collection[str] = tuple(DECLARED_SCHEMA),
    threshold: float = SPARSE_NULL_THRESHOLD,
) -> DataFrame:
    """Return the columns not in `exclude` whose null rate exceeds `threshold`, labeled with their column family."""
    name = F.col("column_name")
    family_labels = [
        F.when(name.isin(family_columns(family, df.columns)), family)
        for family in SPARSE_FAMILIES
    ]
    return (
        compute_null_rates(df)
        .filter((F.col("null_share") > threshold) & ~name.isin(list(exclude)))
        .select(
            name,
            F.coalesce(*family_labels, F.lit("other")).alias("family"),
            "null_count",
            "null_share",
        )
    )


def _rank_by_missing_rate(column_stats: DataFrame) -> DataFrame:
    """Rank columns by null percentage. With one row per column, the unpartitioned window fits in a single task."""
    rank = F.col("missing_rank")
    slice_labels = [
        F.when(rank.between(first, last), f"{first}-{last}")
        for first, last in RANK_SLICES
    ]
    return (
        column_stats.withColumn(
            "missing_pct", F.bround(ratio(F.col("null_count") * 100, "row_count"), 2)
        )
        .withColumn(
            "missing_rank",
            F.row_number().over(
                Window.orderBy(F.desc("missing_pct"), "column_position")
            ),
        )
        .withColumn("rank_slice", F.coalesce(*slice_labels))
    )


def missing_rates(df: DataFrame) -> DataFrame:
    """Rank columns by null percentage, breaking ties by column position."""
    position = F.array_position(F.lit(df.columns), F.col("column_name")).cast("int")
    return _rank_by_missing_rate(
        compute_null_rates(df).select(
            "column_name", position.alias("column_position"), "row_count", "null_count"
        )
    )


def _infer_narrowest_type(value: Column) -> Column:
    type_if_integer = (
        F.when(
            (F.octet_length(value) <= _SAFE_INT_DIGITS)
            | value.try_cast("int").isNotNull(),
            "int",
        )
        .when(value.try_cast("bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    return (
        F.when(value.rlike(_INTEGER_PATTERN), type_if_integer)
        .when(value.rlike(_DOUBLE_PATTERN), "double")
        .when(value.rlike(_BOOLEAN_PATTERN), "boolean")
        .when(value.isNotNull(), "string")
    )


def profile_text_table(df: DataFrame) -> DataFrame:
    """Infer the narrowest data type and compute the null rate for each column of an all-string DataFrame.

    Both are computed in a single pass, whereas the reader's schema inference would need an extra scan.
    """
    columns = df.columns
    # Keep nulls only in the first column, so its cell count gives the table's row count.
    type_counts = (
        unpivot_columns(df, columns)
        .filter(F.isnotnull("value") | (F.col("position") == 0))
        .groupBy("position", _infer_narrowest_type(F.col("value")).alias("kind"))
        .agg(F.count("*").alias("rows"), F.count("value").alias("filled"))
    )
    sum_exprs = [F.zeroifnull(F.sum(name)).alias(name) for name in ("rows", "filled")]
    non_null_count = F.col("filled")
    row_count = F.max("rows").over(Window.partitionBy())
    candidate_types = [
        F.when(
            (non_null_count > 0)
            & (F.size(F.array_except("kinds", F.lit(list(value_types)))) == 0),
            data_type,
        )
        for data_type, value_types in _COMPATIBLE_TYPES.items()
    ]
    return _rank_by_missing_rate(
        aggregate_by_column(
            type_counts, columns, *sum_exprs, F.collect_set("kind").alias("kinds")
        ).select(
            column_name(columns),
            (F.col("position") + 1).alias("column_position"),
            F.coalesce(*candidate_types, F.lit("string")).alias("inferred_type"),
            row_count.alias("row_count"),
            (row_count - non_null_count).alias("null_count"),
        )
    )
