"""Approximate aggregations using fixed-size sketches, where an exact result would shuffle every value."""

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import quoted
from creditmill.functions.money import finite_or_zero
from creditmill.functions.months import month_number, month_start
from creditmill.functions.status import OVERDUE_STAGES, status_in
from creditmill.operators.shaping import column_name, aggregate_by_column

# 2^14 HyperLogLog (HLL) registers give distinct counts a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 500

# This many counters keeps the error of frequent-item counts below 0.03% of the row count.
_TRACKED_ITEMS = 10_000

_MERGE_GROUPS = 512


def _merge_group() -> Column:
    """Return a pre-aggregation key so that no single task merges all sketches (gigabytes for a large table)."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))


def approx_distinct_profile(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count and approximate distinct count, treating null as a distinct value."""
    # Hash values first, since the sketch would otherwise skip nulls and empty strings.
    sketch_sql = ", ".join(
        f"struct(count({name}) AS filled, hll_sketch_agg(xxhash64({name}), {_REGISTER_BITS}) AS sketch)"
        for name in map(quoted, df.columns)
    )
    partial_sketches = (
        df.groupBy(_merge_group())
        .agg(F.expr(f"array({sketch_sql}) AS parts"))
        .select(F.posexplode("parts").alias("position", "part"))
    )
    return aggregate_by_column(
        partial_sketches,
        df.columns,
        F.zeroifnull(F.sum("part.filled")).alias("non_null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("part.sketch")).alias(
            "distinct_estimate"
        ),
    ).select(column_name(df.columns), "non_null_count", "distinct_estimate")


def approx_balance_quantiles(
    snapshots: DataFrame, area_column: str = "zip_code"
) -> DataFrame:
    """Compute the approximate p50, p90 and p99 and the exact max of positive balances per area, on raw snapshots."""
    quantiles = F.percentile_approx("out_prncp", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        snapshots.filter(finite_or_zero("out_prncp") > 0)
        .groupBy(area_column)
        .agg(
            F.count("*").alias("balances"),
            quantiles[0].alias("p50"),
            quantiles[1].alias("p90"),
            quantiles[2].alias("p99"),
            F.max("out_prncp").alias("max_balance"),
        )
    )


def approx_frequent_job_titles(
    loans: DataFrame, min_share: float = 0.0045
) -> DataFrame:
    """Return job titles with an estimated share of at least `min_share` among loans that have a job title.

    ASCII case and whitespace are normalized before counting.
    """
    normalized_title = F.trim(
        F.regexp_replace(
            F.translate("emp_title", ascii_uppercase, ascii_lowercase), r"\s+", " "
        )
    )
    sketch = F.expr(f"approx_top_k_accumulate(job_title, {_TRACKED_ITEMS})")
    top_k = math.ceil(1 / min_share) + 1
    frequent_items = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_ITEMS}), {top_k})"
    )
    # Filter out empty titles after aggregating: filtering first would make Spark normalize every title twice.
    partial_sketches = (
        loans.filter(F.isnotnull("emp_title"))
        .select(normalized_title.alias("job_title"))
        .groupBy(_merge_group())
        .agg(
            F.count_if(F.col("job_title") != "").alias("titled"), sketch.alias("sketch")
        )
    )
    # Group by a constant: without a grouping key, combining these sketches fails on empty partitions.
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(F.sum("titled").alias("titled"), frequent_items.alias("frequent"))
        .select("titled", F.inline("frequent").alias("job_title", "loans_estimate"))
        .filter(
            (F.col("job_title") != "")
            & (F.col("loans_estimate") >= F.col("titled") * min_share)
        )
        .drop("titled")
    )


def approx_rolling_delinquent_loans(
    snapshots: DataFrame, window_months: int = 12
) -> DataFrame:
    """Estimate distinct reported and overdue loans per state and month over the trailing `window_months`.

    Each row is added to one monthly HLL sketch, and the sketches are unioned over the rolling window.
    """
    loan_id_hash = F.xxhash64("id")
    monthly_sketches = snapshots.groupBy(
        "addr_state", month_number("snapshot_date").alias("month")
    ).agg(
        F.hll_sketch_agg(loan_id_hash, _REGISTER_BITS).alias("loans"),
        F.hll_sketch_agg(
            F.when(status_in(*OVERDUE_STAGES), loan_id_hash), _REGISTER_BITS
        ).alias("overdue"),
    )
    window = (
        Window.partitionBy("addr_state")
        .orderBy("month")
        .rangeBetween(1 - window_months, 0)
    )
    return monthly_sketches.select(
        "addr_state",
        month_start("month").alias("report_month"),
        F.hll_sketch_estimate(F.hll_union_agg("loans").over(window)).alias(
            "loans_estimate"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("overdue").over(window)).alias(
            "overdue_estimate"
        ),
    )
