"""Roll rate metrics: month-over-month transitions between delinquency buckets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import ratio, total
from creditmill.functions.months import month_start
from creditmill.functions.status import (
    CLOSED_STAGES,
    OPEN_STAGES,
    Stage,
    bucket_label,
    severity,
)
from creditmill.metrics.measures import loan_count
from creditmill.operators.shaping import fill_sequence_gaps
from creditmill.operators.snapshots import (
    next_month_value,
    previous_month_value,
    loan_attributes,
    loan_histories,
    monthly_transitions,
)


def roll_rate_matrix(snapshots: DataFrame) -> DataFrame:
    """Compute monthly loan counts, opening balances and roll rates for each bucket-to-bucket transition."""
    transition_totals = (
        monthly_transitions(snapshots)
        .groupBy(
            "next_month",
            severity("stage").alias("origin"),
            severity("next_stage").alias("destination"),
        )
        .agg(loan_count(), F.sum("balance").alias("balance"))
        .fillna(Stage.UNKNOWN.value, ["origin", "destination"])
    )
    origin_window = Window.partitionBy("next_month", "origin")
    return transition_totals.select(
        month_start("next_month").alias("report_month"),
        bucket_label("origin").alias("from_bucket"),
        bucket_label("destination").alias("to_bucket"),
        "loans",
        "balance",
        ratio("loans", F.sum("loans").over(origin_window)).alias("loan_rate"),
        ratio("balance", F.sum("balance").over(origin_window)).alias("balance_rate"),
    )


def find_forward_rolls(
    snapshots: DataFrame, only: DataFrame | None = None, crowded: Column | None = None
) -> DataFrame:
    """Return each loan's month-over-month transitions to a more severe bucket, with the resulting snapshot's ID."""
    return (
        monthly_transitions(
            snapshots, "record_id", "out_prncp", only=only, crowded=crowded
        )
        .filter(severity("next_stage") > severity("stage"))
        .select(
            "id",
            month_start("next_month").alias("report_month"),
            bucket_label("stage").alias("from_bucket"),
            bucket_label("next_stage").alias("to_bucket"),
            F.col("next_record_id").alias("record_id"),
            F.col("next_out_prncp").alias("out_prncp"),
        )
    )


def roll_rates_by_grade(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute monthly payoff, forward roll, stay and backward roll rates for open loans by grade and bucket."""
    stage = F.col("stage")
    next_stage = F.col("next_stage")
    outcome_conditions = {
        "payoff_rate": next_stage == Stage.PAID_OFF,
        "worse_rate": (next_stage > stage) & (next_stage != Stage.PAID_OFF),
        "same_rate": next_stage == stage,
        "better_rate": next_stage < stage,
    }
    return (
        monthly_transitions(snapshots)
        .filter(stage.isin(*OPEN_STAGES) & (next_stage != Stage.UNKNOWN))
        .join(loan_attributes(loans, "grade"), "id", "left")
        .groupBy("grade", "stage")
        .agg(
            F.count("*").alias("moves"),
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in outcome_conditions.items()
            ],
        )
        .select(
            "grade",
            bucket_label("stage").alias("from_bucket"),
            "moves",
            *outcome_conditions,
        )
    )


def balance_rollforward(snapshots: DataFrame) -> DataFrame:
    """Reconcile monthly opening and closing principal through added and dropped loans, charge-offs and repayments."""
    stage = F.col("stage")
    previous_balance = F.col("earlier_balance")
    balance_decrease = previous_balance - F.col("balance")
    monthly_totals = (
        loan_histories(snapshots)
        .withColumns(
            {
                "earlier_balance": previous_month_value("balance"),
                "next_month": next_month_value("month"),
            }
        )
        .groupBy("month")
        .agg(
            total("balance", previous_balance.isNull()).alias("entered"),
            total("balance", F.isnull("next_month")).alias("about_to_drop"),
            total(balance_decrease, stage == Stage.CHARGED_OFF).alias("charged_off"),
            total(balance_decrease, stage == Stage.PAID_OFF).alias("paid_off"),
            total(balance_decrease, ~stage.isin(*CLOSED_STAGES)).alias("paid_down"),
            total("balance").alias("closing_balance"),
        )
    )
    # An unpartitioned window is safe: the aggregate has one row per month regardless of feed size.
    month_window = Window.orderBy("month")
    return (
        fill_sequence_gaps(monthly_totals, [], "month")
        .select(
            month_start("month").alias("report_month"),
            F.lag("closing_balance").over(month_window).alias("opening_balance"),
            "entered",
            F.lag("about_to_drop").over(month_window).alias("dropped"),
            "charged_off",
            "paid_off",
            "paid_down",
            "closing_balance",
        )
        .filter(F.col("opening_balance").isNotNull())
    )
