"""Streaming metrics: sliding-window totals of the update feed, and portfolio at risk from the latest snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmill.functions.money import finite_or_zero, total
from creditmill.functions.months import utc_date
from creditmill.functions.status import (
    OPEN_STAGES,
    OVERDUE_STAGES,
    Stage,
    stage_label,
    stage_of,
    status_in,
)
from creditmill.metrics.portfolio import aggregate_portfolio_at_risk
from creditmill.operators.joins import filter_by_ids
from creditmill.operators.snapshots import loan_attributes
from creditmill.operators.versions import get_latest_records
from creditmill.sources.stored import StoredTable
from creditmill.sources.upserts import upsert_newer_rows, find_newer_rows
from creditmill.streaming.runner import start
from creditmill.streaming.sinks import upsert_by_month
from creditmill.workspace import checkpointed

WINDOW_DAYS = 7


def start_feed_monitor(
    updates: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain totals at `target` by `addr_state` and seven-day event-time window, sliding daily at midnight UTC.

    Updates are deduplicated however late they are redelivered, so every `update_id` is kept in the state store.
    """
    is_overdue = status_in(*OVERDUE_STAGES)
    window_totals = (
        updates.select(
            "update_id", "exported_at", "addr_state", "loan_status", "out_prncp"
        )
        .dropDuplicates(["update_id"])
        .groupBy(F.window("exported_at", f"{WINDOW_DAYS} days", "1 day"), "addr_state")
        .agg(
            F.count("*").alias("updates"),
            F.count_if(is_overdue).alias("overdue_updates"),
            total("out_prncp", is_overdue).alias("overdue_balance"),
            F.count_if(status_in(Stage.CHARGED_OFF)).alias("charged_off_updates"),
        )
        .select(utc_date("window.start").alias("window_start"), "*")
        .drop("window")
    )

    def upsert_totals(batch_df: DataFrame, _: int) -> None:
        upsert_by_month(
            batch_df, target, ["window_start", "addr_state"], "window_start"
        )

    return start(window_totals, upsert_totals, checkpoint, interval)


def _with_grade(changed_positions: DataFrame, book: DataFrame) -> DataFrame:
    """Carry forward each position's previous grade. The loan book is read only to look up grades for new loans."""
    existing_loans = changed_positions.filter(F.isnotnull("previous")).withColumn(
        "grade", F.col("previous.grade")
    )
    new_loans = changed_positions.filter(F.isnull("previous"))
    if new_loans.isEmpty():
        return existing_loans
    grades = loan_attributes(filter_by_ids(book, new_loans), "grade")
    return checkpointed(
        existing_loans.unionByName(new_loans.drop("grade").join(grades, "id", "left"))
    )


def start_portfolio_at_risk(
    snapshots: DataFrame,
    book: DataFrame,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain portfolio at risk by ZIP code and grade in the `risk` table under `target`.

    The sibling `positions` table stores each loan's grade and latest snapshot in one narrow row. It is partitioned
    by stage, so files of repaid loans need no rewriting and the aggregation reads only the open stages.
    Totals are fully recomputed for each micro-batch to avoid accumulating rounding errors.
    """
    version_cols = ["snapshot_date", "record_id"]

    def update_portfolio(batch_df: DataFrame, _: int) -> None:
        spark = batch_df.sparkSession
        positions = StoredTable(spark, f"{target}/positions", partition_by="stage_name")
        positions.create(batch_df.schema)
        upsert_newer_rows(
            positions,
            _with_grade(
                find_newer_rows(
                    positions,
                    get_latest_records(batch_df, "id", version_cols),
                    version_cols,
                    "grade",
                ),
                book,
            ),
        )
        open_positions = positions.read([stage.label for stage in OPEN_STAGES])
        StoredTable(spark, f"{target}/risk").replace(
            aggregate_portfolio_at_risk(open_positions, ["zip_code", "grade"])
        )

    position_cols = {
        "stage": stage_of(),
        "stage_name": stage_label(stage_of()),
        "balance": finite_or_zero("out_prncp"),
        "grade": F.lit(None).cast("string"),
    }
    return start(
        snapshots.withColumns(position_cols).select(
            "id", *version_cols, "zip_code", *position_cols
        ),
        update_portfolio,
        checkpoint,
        interval,
    )
