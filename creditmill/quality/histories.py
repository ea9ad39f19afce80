"""Monthly consistency and restatement audits of the snapshot feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import (
    HALF_A_CENT,
    finite_or_zero,
    finite_or_null,
    ratio,
    total,
)
from creditmill.functions.months import month_number, month_start, utc_date
from creditmill.functions.status import (
    CLOSED_STAGES,
    OPEN_STAGES,
    OVERDUE_31_STAGES,
    Stage,
    stage_of,
)
from creditmill.operators.snapshots import loan_histories, loan_history_window

# Reporting cutoff: each month is reported on the morning after this day of the following month.
CLOSING_DAY = 10


def snapshot_history_audit(snapshots: DataFrame) -> DataFrame:
    """Count loans whose state is inconsistent with their previous snapshot, by month and anomaly type."""

    def previous(name: str) -> Column:
        return F.lag(name).over(loan_history_window())

    stage = F.col("stage")
    months_elapsed = F.col("month") - previous("month")
    was_current_last_month = (months_elapsed == 1) & (
        previous("stage") == Stage.CURRENT
    )
    anomalies = {
        "unknown_status": stage == Stage.UNKNOWN,
        "after_gap": months_elapsed > 1,
        "reopened": previous("stage").isin(*CLOSED_STAGES) & stage.isin(*OPEN_STAGES),
        "skipped_buckets": was_current_last_month
        & stage.isin(Stage.DEFAULT, Stage.CHARGED_OFF),
        "payments_fell": previous("paid") - F.col("paid") > HALF_A_CENT,
        "balance_rose": F.col("owed") - previous("owed") > HALF_A_CENT,
    }
    return (
        loan_histories(snapshots)
        .withColumns(
            {"paid": finite_or_null("total_pymnt"), "owed": finite_or_null("out_prncp")}
        )
        .withColumns(anomalies)
        .groupBy(month_start("month").alias("report_month"))
        .agg(
            F.count("*").alias("loans"),
            *[F.count_if(name).alias(name) for name in anomalies],
        )
    )


def par_restatement(snapshots: DataFrame, closing_day: int = CLOSING_DAY) -> DataFrame:
    """Compare each month's open balance and portfolio at risk as of its closing day with the latest values.

    `late_loans` had no snapshot by that day; `corrected_loans` had their stage or balance revised afterwards.
    """
    is_on_time = (
        F.datediff(utc_date("_ingested_at"), F.last_day("snapshot_date")) <= closing_day
    )
    views = {
        "reported": F.when(is_on_time, F.col("record_id")),
        "final": F.col("record_id"),
    }
    states = (
        snapshots.withColumns(
            {"stage": stage_of(), "balance": finite_or_zero("out_prncp")} | views
        )
        .groupBy("id", month_number("snapshot_date").alias("month"))
        .agg(
            *[
                F.max_by(name, view).alias(f"{view}_{name}")
                for view in views
                for name in ("stage", "balance")
            ]
        )
    )

    def sum_balance(view: str, stages: tuple[Stage, ...]) -> Column:
        return total(f"{view}_balance", F.col(f"{view}_stage").isin(*stages))

    is_corrected = F.expr(
        "reported_stage != final_stage OR reported_balance != final_balance"
    )
    return states.groupBy(month_start("month").alias("report_month")).agg(
        F.count("*").alias("loans"),
        F.count_if(F.isnull("reported_stage")).alias("late_loans"),
        F.count_if(is_corrected).alias("corrected_loans"),
        *[
            sum_balance(view, OPEN_STAGES).alias(f"{view}_open_balance")
            for view in views
        ],
        *[
            ratio(
                sum_balance(view, OVERDUE_31_STAGES), sum_balance(view, OPEN_STAGES)
            ).alias(f"{view}_par31")
            for view in views
        ],
    )
