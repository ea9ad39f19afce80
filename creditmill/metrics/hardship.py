"""Hardship plan metrics: loan status at enrollment and subsequent outcomes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import ratio
from creditmill.functions.months import month_number
from creditmill.functions.parsing import parse_month
from creditmill.functions.status import OVERDUE_STAGES, Stage, bucket_label
from creditmill.operators.joins import salted_join
from creditmill.operators.snapshots import (
    last_month,
    loan_histories,
    distinct_loan_ids,
    loan_ids_ever_in_stages,
    next_month_in_stages,
)

FOLLOW_UP_MONTHS = 6


def hardship_outcomes(plans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each hardship plan's loan status at the start and six months later, and the months to charge-off."""
    # Histories are short, but a loan can have any number of plans, so the join is salted to avoid skew.
    histories = (
        loan_histories(snapshots, only=distinct_loan_ids(plans))
        .groupBy("id")
        .agg(
            F.sort_array(F.collect_list(F.struct("month", "stage", "out_prncp"))).alias(
                "history"
            )
        )
    )
    unique_plans = plans.dropDuplicates(["hardship_id"]).select(
        "hardship_id",
        "id",
        "hardship_reason",
        parse_month("hardship_start_date").alias("start_month"),
    )
    start = F.col("start")
    follow_up = start + FOLLOW_UP_MONTHS
    start_state = F.try_element_at(
        F.filter("history", lambda state: state["month"] <= start), F.lit(-1)
    )
    follow_up_state = F.try_element_at(
        F.filter("history", lambda state: state["month"] <= follow_up), F.lit(-1)
    )
    charge_offs = F.filter(
        "history",
        lambda state: (state["month"] >= start) & (state["stage"] == Stage.CHARGED_OFF),
    )
    return (
        salted_join(unique_plans, histories, ["id"], spread_by="hardship_id")
        .withColumn("start", month_number("start_month"))
        .select(
            *unique_plans.columns,
            bucket_label(start_state["stage"]).alias("bucket_at_start"),
            start_state["out_prncp"].alias("balance_at_start"),
            F.when(
                follow_up <= last_month(snapshots),
                bucket_label(follow_up_state["stage"]),
            ).alias("bucket_after_6m"),
            (F.get(charge_offs, 0)["month"] - start).alias("months_to_charge_off"),
        )
    )


def _first_plans(plans: DataFrame) -> DataFrame:
    first_plan = F.min(F.struct("start", "hardship_id", "hardship_type"))
    return (
        plans.withColumn("start", month_number(parse_month("hardship_start_date")))
        .dropna(subset="start")
        .groupBy("id")
        .agg(
            first_plan["start"].alias("start"),
            first_plan["hardship_type"].alias("hardship_type"),
        )
    )


def hardship_effect(
    plans: DataFrame, snapshots: DataFrame, months: int = FOLLOW_UP_MONTHS
) -> DataFrame:
    """Compare the charge-off rate within `months` of a loan's first hardship plan with that of its peers.

    Peers were in the same delinquency bucket in the same month and had not yet started a plan. Enrollment may be
    subject to selection bias, so a negative `difference` suggests an effect but does not prove causation.
    """
    month, on_plan = F.col("month"), F.col("on_plan")
    peer_rate = F.max(F.when(~on_plan, ratio("lost", "loans"))).over(
        Window.partitionBy("month", "stage")
    )
    return (
        loan_histories(
            snapshots, only=loan_ids_ever_in_stages(snapshots, *OVERDUE_STAGES)
        )
        .withColumn(
            "is_lost", next_month_in_stages(Stage.CHARGED_OFF) <= month + months
        )
        .filter(
            F.col("stage").isin(*OVERDUE_STAGES)
            & (month + months <= last_month(snapshots))
        )
        .join(_first_plans(plans), "id", "left")
        .filter(F.isnull("start") | (F.col("start") >= month))
        .withColumn("on_plan", F.col("start").eqNullSafe(month))
        .groupBy(
            month,
            "stage",
            on_plan,
            F.when(on_plan, F.col("hardship_type")).alias("hardship_type"),
        )
        .agg(F.count("*").alias("loans"), F.count_if("is_lost").alias("lost"))
        .withColumn("expected", F.col("loans") * peer_rate)
        .filter(on_plan & F.isnotnull("expected"))
        .groupBy("hardship_type", bucket_label("stage").alias("delinquency_bucket"))
        .agg(
            F.sum("loans").alias("plans"),
            (F.sum("lost") / F.sum("loans")).alias("charge_off_rate"),
            (F.sum("expected") / F.sum("loans")).alias("peer_rate"),
        )
        .withColumn("difference", F.col("charge_off_rate") - F.col("peer_rate"))
    )
