"""Exact order statistics without sorting a whole group or processing it in a single task.

The first pass builds a fine-grained histogram to find the bucket that contains each requested rank.
The second pass ranks only the values in those buckets.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import is_finite
from creditmill.operators.joins import join_lookup
from creditmill.operators.ordering import with_running_total

# Buckets are about 0.1% wide, so fewer than 1.5 million of them cover the full range of doubles.
_BUCKETS_PER_LOG_UNIT = 1024

Position = Callable[[Column], Column]


def _with_bucket(df: DataFrame) -> DataFrame:
    scaled = F.signum("value") * F.log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT
    return df.withColumn("bucket", F.when(is_finite("value"), F.floor(scaled)))


def histogram(df: DataFrame, group: Sequence[str], *measures: Column) -> DataFrame:
    """Bucket the `value` column and compute the `rows` count and any extra `measures` per group and `bucket`.

    Null and non-finite values fall into the null bucket.
    """
    return (
        _with_bucket(df)
        .groupBy(*group, "bucket")
        .agg(F.count("*").alias("rows"), *measures)
    )


def with_bucket_offsets(counts_df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add each `bucket`'s offset (`rows_before`) and group total (`group_rows`) to per-bucket `rows` counts."""
    group_window = Window.partitionBy(*group)
    return counts_df.withColumns(
        {
            "rows_before": F.sum("rows").over(group_window.orderBy("bucket"))
            - F.col("rows"),
            "group_rows": F.sum("rows").over(group_window),
        }
    )


def percentile_position(percent: int) -> Position:
    """Return a function for a percentile's nearest rank, ceil(n * percent / 100), using integer arithmetic."""
    return lambda n: F.call_function("div", n * percent + 99, F.lit(100))


def compute_order_statistics(
    df: DataFrame,
    counts_df: DataFrame,
    group: Sequence[str],
    positions: Mapping[str, Position],
) -> DataFrame:
    """Return one row per group with finite values, with a column for the value at each of `positions`.

    `counts_df` is the `histogram` of `df`. Each position is a function that maps the group's number of
    finite values to a one-based rank in ascending order.
    """
    ranks_in_bucket = F.array(
        *[
            rank_fn(F.col("group_rows")) - F.col("rows_before")
            for rank_fn in positions.values()
        ]
    )
    target_buckets_df = (
        with_bucket_offsets(counts_df.filter(F.col("bucket").isNotNull()), group)
        .withColumn("places", ranks_in_bucket)
        .filter(F.exists("places", lambda rank: rank.between(1, F.col("rows"))))
        .select(*group, "bucket", "places")
    )
    keys = [*group, "bucket"]
    candidates_df = (
        join_lookup(
            _with_bucket(df.select(*group, "value")),
            target_buckets_df,
            keys,
            spread_by="value",
            how="inner",
        )
        .groupBy(*keys, "places", "value")
        .agg(F.count("*").alias("rows"))
    )
    ranked_df = with_running_total(
        candidates_df, "rows_through", "rows", keys, ["value"]
    )
    first_rank = F.col("rows_through") - F.col("rows") + 1
    last_rank = F.col("rows_through")
    return ranked_df.groupBy(*group).agg(
        *[
            F.max(
                F.when(
                    F.get("places", index).between(first_rank, last_rank),
                    F.col("value"),
                )
            ).alias(name)
            for index, name in enumerate(positions)
        ]
    )
