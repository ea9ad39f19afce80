"""Loan histories from the snapshot feed, which may contain missing, duplicated or corrected months."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_zero
from creditmill.functions.months import month_number
from creditmill.functions.status import Stage, stage_of, status_in
from creditmill.operators.joins import fits_broadcast
from creditmill.operators.skew import detect_skew_and_range, is_crowded
from creditmill.workspace import checkpointed


def _with_month_and_stage(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumns(
        {"month": month_number("snapshot_date"), "stage": stage_of()}
    )


def _deduplicate_by_month(df: DataFrame) -> DataFrame:
    # Aggregate each column separately so that Spark can prune unused ones. This cannot mix values from
    # different records, since rows that share a record_id are exact duplicates.
    value_cols = [name for name in df.columns if name not in ("id", "month")]
    return df.groupBy("id", "month").agg(
        *[F.expr(f"max_by({name}, record_id) AS {name}") for name in value_cols]
    )


def month_end_states(snapshots: DataFrame) -> DataFrame:
    """Return the row with the highest `record_id` per `id` and `month` number, with its `stage` and `balance`."""
    return _deduplicate_by_month(_with_month_and_stage(snapshots)).withColumn(
        "balance", finite_or_zero("out_prncp")
    )


def distinct_loan_ids(df: DataFrame) -> DataFrame:
    """Return the distinct loan ids, checkpointed for use as the `only` argument of `loan_histories`."""
    return checkpointed(df.select("id").distinct())


def loan_ids_ever_in_stages(snapshots: DataFrame, *stages: Stage) -> DataFrame:
    """Return the `distinct_loan_ids` with any snapshot in one of `stages`, even if it was later corrected."""
    return distinct_loan_ids(snapshots.filter(status_in(*stages)))


def loan_histories(
    snapshots: DataFrame, only: DataFrame | None = None, crowded: Column | None = None
) -> DataFrame:
    """Return `month_end_states` partitioned and sorted by loan, optionally for `only` some `distinct_loan_ids`.

    The feed is the largest table, so it is shuffled once; later windows and joins on `id` need no further
    shuffle. The few loans skewed by duplicates or corrections would overload a single task, so they are first
    deduplicated to one row per month across all tasks. Pass `crowded` to reuse the skew predicate from
    `profile_snapshot_feed`.
    """
    df = _with_month_and_stage(snapshots)
    crowded = is_crowded(snapshots) if crowded is None else crowded
    df = df.filter(~crowded).unionByName(_deduplicate_by_month(df.filter(crowded)))
    if only is not None:
        df = df.join(F.broadcast(only) if fits_broadcast(only) else only, "id")
    next_row_month = F.lead("month").over(
        Window.partitionBy("id").orderBy("month", "record_id")
    )
    return (
        df.withColumn("_superseded", next_row_month.eqNullSafe(F.col("month")))
        .filter("NOT _superseded")
        .drop("_superseded")
        .withColumn("balance", finite_or_zero("out_prncp"))
    )


def loan_history_window() -> WindowSpec:
    """Return a per-loan window over `loan_histories`, which has at most one row per loan and calendar month."""
    return Window.partitionBy("id").orderBy("month")


def preceding_months_window() -> WindowSpec:
    """Return a window over all of a loan's months before the current one."""
    return loan_history_window().rowsBetween(Window.unboundedPreceding, -1)


def next_month_value(column: str) -> Column:
    """Return the loan's value of `column` in the next calendar month, or null if that month is missing."""
    window = loan_history_window()
    return F.when(
        F.lead("month").over(window) == F.col("month") + 1, F.lead(column).over(window)
    )


def previous_month_value(column: str) -> Column:
    """Return the loan's value of `column` in the previous calendar month, or null if that month is missing."""
    window = loan_history_window()
    return F.when(
        F.lag("month").over(window) == F.col("month") - 1, F.lag(column).over(window)
    )


def next_month_in_stages(*stages: Stage) -> Column:
    """Return the first month at or after the current one in which the loan is in one of `stages`, or null."""
    # Spark computes a running minimum incrementally only over preceding rows; following rows are rescanned per row.
    reverse_window = (
        Window.partitionBy("id")
        .orderBy(F.desc("month"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.min(F.when(F.col("stage").isin(*stages), F.col("month"))).over(
        reverse_window
    )


def monthly_transitions(
    snapshots: DataFrame,
    *lead_cols: str,
    only: DataFrame | None = None,
    crowded: Column | None = None,
) -> DataFrame:
    """Return states with a successor in `next_month`, adding `next_stage` and `next_<column>` for `lead_cols`."""
    return (
        loan_histories(snapshots, only, crowded)
        .withColumns(
            {f"next_{name}": next_month_value(name) for name in ("stage", *lead_cols)}
        )
        .filter(F.isnotnull("next_stage"))
        .withColumn("next_month", F.col("month") + 1)
    )


def profile_snapshot_feed(snapshots: DataFrame) -> tuple[Column, Column, Column]:
    """Compute the feed's first and last month numbers and a predicate for skewed loans in a single pass."""
    is_skewed, min_date, max_date = detect_skew_and_range(
        snapshots, F.col("snapshot_date")
    )
    return (
        month_number(F.lit(min_date).cast("date")),
        month_number(F.lit(max_date).cast("date")),
        is_skewed,
    )


def first_month(snapshots: DataFrame) -> Column:
    """Return the feed's first month number as a scalar subquery."""
    return snapshots.select(month_number(F.min("snapshot_date"))).scalar()


def last_month(snapshots: DataFrame) -> Column:
    """Return the feed's last month number as a scalar subquery."""
    return snapshots.select(month_number(F.max("snapshot_date"))).scalar()


def latest_states(snapshots: DataFrame) -> DataFrame:
    """Return the `month_end_states` of the feed's last month. The date filter is pushed down to the scan."""
    month_start = snapshots.select(F.trunc(F.max("snapshot_date"), "month")).scalar()
    return month_end_states(snapshots.filter(F.col("snapshot_date") >= month_start))


def loan_attributes(loans: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `id` and `columns`, deduplicated to one row per loan for joining to loan histories."""
    return loans.select("id", *columns).dropDuplicates(["id"])
