"""Per-loan lifecycle milestones: first month of delinquency, hardship plan, closure, settlement and recovery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_null
from creditmill.functions.months import month_start
from creditmill.functions.parsing import parse_month
from creditmill.functions.status import CLOSED_STAGES, OVERDUE_STAGES, Stage
from creditmill.operators.snapshots import (
    preceding_months_window,
    loan_attributes,
    loan_histories,
)


def _aggregate_milestones(snapshots: DataFrame) -> DataFrame:
    def first_month_where(condition: Column) -> Column:
        return month_start(F.min(F.when(condition, F.col("month"))))

    stage = F.col("stage")
    return (
        loan_histories(snapshots)
        .withColumn(
            "was_overdue",
            F.max(stage.isin(*OVERDUE_STAGES)).over(preceding_months_window()),
        )
        .groupBy("id")
        .agg(
            F.count("*").alias("months_seen"),
            first_month_where(stage.isin(*OVERDUE_STAGES)).alias("first_overdue_month"),
            first_month_where(F.col("was_overdue") & (stage == Stage.CURRENT)).alias(
                "first_cure_month"
            ),
            first_month_where(stage.isin(*CLOSED_STAGES)).alias("first_closed_month"),
            first_month_where(finite_or_null("recoveries") > 0).alias(
                "first_recovery_month"
            ),
        )
    )


def _summarize_arrangements(
    df: DataFrame, key_col: str, date_col: str, entity: str
) -> DataFrame:
    return df.groupBy("id").agg(
        F.count_distinct(key_col).alias(f"{entity}s"),
        F.min(parse_month(date_col)).alias(f"first_{entity}_month"),
    )


def loan_lifecycle(
    loans: DataFrame, snapshots: DataFrame, plans: DataFrame, settlements: DataFrame
) -> DataFrame:
    """Return milestone months per cleaned loan. Unreached milestones are null; out-of-order ones are kept as is."""
    issue_month = F.col("issue_d_parsed").alias("issue_month")
    joined = (
        loan_attributes(
            loans,
            issue_month,
            "loan_status_normalized",
            "funded_amnt",
            "total_pymnt",
            "recoveries",
        )
        .join(_aggregate_milestones(snapshots), "id", "left")
        .join(
            _summarize_arrangements(
                plans, "hardship_id", "hardship_start_date", "plan"
            ),
            "id",
            "left",
        )
        .join(
            _summarize_arrangements(
                settlements, "settlement_id", "settlement_date", "agreement"
            ),
            "id",
            "left",
        )
        .fillna(0, ["months_seen", "plans", "agreements"])
    )
    month_cols = ["first_plan_month", "first_agreement_month"]
    return joined.select(*joined.drop(*month_cols).columns, *month_cols)
