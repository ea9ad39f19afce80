"""Loan-level servicing metrics: status history and delinquency episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.months import month_start
from creditmill.functions.status import (
    OVERDUE_STAGES,
    Stage,
    bucket_label,
    normalized_status,
    stage_label,
)
from creditmill.operators.snapshots import (
    next_month_value,
    loan_histories,
    loan_ids_ever_in_stages,
    loan_history_window,
)


def status_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per loan and status period, covering [valid_from, valid_to)."""
    history_window = loan_history_window()
    status = F.col("loan_status_normalized")
    period_starts = (
        loan_histories(snapshots)
        .select("id", "month", normalized_status().alias("loan_status_normalized"))
        .withColumns(
            {
                "state_no": F.row_number().over(history_window),
                "states": F.count("*").over(
                    history_window.rowsBetween(
                        Window.unboundedPreceding, Window.unboundedFollowing
                    )
                ),
                "unchanged": status.eqNullSafe(F.lag(status).over(history_window)),
            }
        )
        .filter((F.col("state_no") == 1) | ~F.col("unchanged"))
    )
    next_period_start = F.lead("month").over(history_window)
    next_state_no = F.coalesce(
        F.lead("state_no").over(history_window), F.col("states") + 1
    )
    return period_starts.select(
        "id",
        month_start("month").alias("valid_from"),
        month_start(next_period_start).alias("valid_to"),
        status,
        next_period_start.isNull().alias("is_latest"),
        (next_state_no - F.col("state_no")).cast("int").alias("months_seen"),
    )


def delinquency_episodes(snapshots: DataFrame) -> DataFrame:
    """Group each loan's consecutive delinquent months into episodes with a duration, worst bucket and outcome."""
    exit_stage = F.max_by("next_stage", "month")
    outcome = F.when(exit_stage == Stage.CURRENT, "cured").otherwise(
        stage_label(exit_stage)
    )
    # Gaps and islands: month number minus row number is constant across consecutive months.
    episode_key = F.col("month") - F.row_number().over(loan_history_window())
    episodes = (
        loan_histories(
            snapshots, only=loan_ids_ever_in_stages(snapshots, *OVERDUE_STAGES)
        )
        .withColumn("next_stage", next_month_value("stage"))
        .filter(F.col("stage").isin(*OVERDUE_STAGES))
        .withColumn("run", episode_key)
        .groupBy("id", "run")
        .agg(
            month_start(F.min("month")).alias("first_month"),
            month_start(F.max("month")).alias("last_month"),
            F.count("*").cast("int").alias("month_count"),
            bucket_label(F.max("stage")).alias("worst_bucket"),
            F.min_by("out_prncp", "month").alias("starting_balance"),
            F.coalesce(outcome, F.lit("unobserved")).alias("outcome"),
        )
    )
    episode_no = F.row_number().over(Window.partitionBy("id").orderBy("run"))
    return episodes.withColumn("run", episode_no).withColumnRenamed("run", "episode_no")
