"""Collections metrics: prioritized worklist, collection efficiency and redefault rate."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_zero, finite_or_null, ratio
from creditmill.functions.months import month_start
from creditmill.functions.status import (
    OPEN_STAGES,
    OVERDUE_STAGES,
    DISTRESSED_STAGES,
    Stage,
    bucket_label,
)
from creditmill.metrics.measures import loan_count
from creditmill.operators.snapshots import (
    previous_month_value,
    last_month,
    latest_states,
    loan_attributes,
    loan_histories,
    loan_ids_ever_in_stages,
    monthly_transitions,
    next_month_in_stages,
)
from creditmill.workspace import checkpointed

ACTIVE_PLAN = "ACTIVE"


def collections_worklist(
    snapshots: DataFrame, plans: DataFrame, max_per_zip: int = 20
) -> DataFrame:
    """Return the latest month's top overdue loans per ZIP code, ranked by worst bucket, then largest balance.

    Loans on an active hardship plan are excluded.
    """
    active_plan_loans = (
        plans.filter(F.col("hardship_status") == ACTIVE_PLAN).select("id").distinct()
    )
    priority_window = Window.partitionBy("zip_code").orderBy(
        F.desc("stage"), F.desc("balance"), "id"
    )
    # Spark applies the top-N limit within each task before the shuffle, so skewed ZIP codes stay cheap.
    worklist = checkpointed(
        latest_states(snapshots)
        .filter(F.col("stage").isin(*OVERDUE_STAGES))
        .join(active_plan_loans, "id", "left_anti")
        .select(
            "zip_code",
            F.row_number().over(priority_window).alias("queue_position"),
            "id",
            "stage",
            "balance",
        )
        .filter(F.col("queue_position") <= max_per_zip)
    )
    overdue_counts = (
        loan_histories(snapshots, only=worklist.select("id"))
        .filter(F.col("stage").isin(*OVERDUE_STAGES))
        .groupBy("id")
        .agg(F.count("*").alias("overdue_months"))
    )
    return worklist.join(overdue_counts, "id").select(
        "zip_code",
        "queue_position",
        "id",
        bucket_label("stage").alias("delinquency_bucket"),
        "balance",
        "overdue_months",
    )


def collection_efficiency(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the share of installments due that was collected, by month and opening delinquency bucket.

    `collected` is capped at each loan's installment, so one prepayment cannot mask many missed payments.
    `received` is all cash, including arrears and payoffs. Months with an unknown payment total are excluded.
    """
    installments = loan_attributes(
        loans.filter(finite_or_zero("installment") > 0), "installment"
    )
    payment = F.greatest("gain", F.lit(0.0))
    return (
        monthly_transitions(snapshots, "total_pymnt")
        .withColumn(
            "gain", finite_or_null("next_total_pymnt") - finite_or_null("total_pymnt")
        )
        .filter(F.col("stage").isin(*OPEN_STAGES) & F.isnotnull("gain"))
        .join(installments, "id")
        .groupBy(
            month_start("next_month").alias("report_month"),
            bucket_label("stage").alias("delinquency_bucket"),
        )
        .agg(
            loan_count(),
            F.count_if(payment > 0).alias("paying_loans"),
            F.sum("installment").alias("due"),
            F.sum(F.least(payment, "installment")).alias("collected"),
            F.sum(payment).alias("received"),
        )
        .withColumn("efficiency", ratio("collected", "due"))
    )


def redefault_rate(
    snapshots: DataFrame, horizons: Sequence[int] = (3, 6, 12)
) -> DataFrame:
    """Compute the share of cured loans that become overdue again or charge off within each horizon, in months.

    A cure is included for a horizon only if the snapshots cover that entire horizon.
    """
    month = F.col("month")
    horizon = F.col("horizon_months")
    return (
        loan_histories(
            snapshots, only=loan_ids_ever_in_stages(snapshots, *OVERDUE_STAGES)
        )
        .withColumn("cured_from", previous_month_value("stage"))
        .filter(
            F.col("stage").isin(*DISTRESSED_STAGES)
            | F.col("cured_from").isin(*OVERDUE_STAGES)
        )
        .withColumn("relapse", next_month_in_stages(*DISTRESSED_STAGES))
        .filter(F.col("stage") == Stage.CURRENT)
        .withColumn("horizon_months", F.explode(F.lit(list(horizons))))
        .filter(month + horizon <= last_month(snapshots))
        .groupBy(bucket_label("cured_from").alias("cured_from"), horizon)
        .agg(
            F.count("*").alias("cures"),
            F.count_if(F.col("relapse") <= month + horizon).alias("redefaults"),
        )
        .withColumn("redefault_rate", ratio("redefaults", "cures"))
    )
