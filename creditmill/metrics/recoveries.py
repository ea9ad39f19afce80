"""Recovery metrics for charged-off loans: rates, timing and settlement outcomes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import (
    finite_or_zero,
    exposure,
    finite_or_null,
    ratio,
    total,
)
from creditmill.functions.months import month_start
from creditmill.functions.parsing import parse_month
from creditmill.functions.status import OPEN_STAGES, Stage
from creditmill.metrics.measures import is_charged_off, loan_count
from creditmill.operators.shaping import with_grand_total
from creditmill.operators.snapshots import (
    preceding_months_window,
    last_month,
    loan_attributes,
    loan_histories,
    loan_ids_ever_in_stages,
    loan_history_window,
)
from creditmill.operators.versions import get_latest_records


def recovery_rate(
    loans: DataFrame, by: Sequence[str] = ("issue_year", "grade")
) -> DataFrame:
    """Compute recoveries as a share of charged-off principal, with a grand total row."""
    group_totals = (
        loans.filter(is_charged_off())
        .groupBy(*by)
        .agg(
            loan_count(),
            F.count_if(finite_or_zero("recoveries") > 0).alias("loans_with_recovery"),
            total(exposure()).alias("exposure"),
            total("recoveries").alias("recovered"),
        )
    )
    return with_grand_total(group_totals, by).withColumn(
        "recovery_rate", ratio("recovered", "exposure")
    )


def recovery_curve(snapshots: DataFrame, horizon_months: int = 12) -> DataFrame:
    """Compute cumulative recoveries by charge-off month and months elapsed, relative to the pre-charge-off balance."""
    month = F.col("month")
    charge_off_month = F.col("charge_off")
    loan_window = Window.partitionBy("id")
    # Each snapshot is valid until the loan's next one, which forward-fills recoveries across missing months.
    valid_through = F.least(
        F.col("next_seen") - 1, charge_off_month + horizon_months, last_month(snapshots)
    )
    return (
        loan_histories(
            snapshots, only=loan_ids_ever_in_stages(snapshots, Stage.CHARGED_OFF)
        )
        .withColumn("next_seen", F.lead(month).over(loan_history_window()))
        .withColumn(
            "charge_off",
            F.min(F.when(F.col("stage") == Stage.CHARGED_OFF, month)).over(loan_window),
        )
        .filter(month.between(charge_off_month - 1, charge_off_month + horizon_months))
        .withColumn(
            "exposure",
            F.max(F.when(month < charge_off_month, F.col("balance"))).over(loan_window),
        )
        .filter((month >= charge_off_month) & (F.col("exposure") > 0))
        .withColumn("until", valid_through)
        .withColumn(
            "months_since",
            F.explode(
                F.sequence(month - charge_off_month, F.col("until") - charge_off_month)
            ),
        )
        .groupBy(
            month_start(charge_off_month).alias("charge_off_month"), "months_since"
        )
        .agg(
            loan_count(),
            total("exposure").alias("exposure"),
            total("recoveries").alias("recovered"),
        )
        .withColumn("recovery_rate", ratio("recovered", "exposure"))
    )


def net_charge_off_rate(snapshots: DataFrame) -> DataFrame:
    """Compute monthly gross and net charge-offs as annualized rates of the opening balance.

    A loan's opening state is its last known state. Changes during missing months or months with an unknown
    status are therefore attributed to the month in which they are first observed.
    """
    previous_values = {
        name: F.lag(name).over(loan_history_window()) for name in ("stage", "balance")
    }
    previous_values["recoveries"] = F.last(
        finite_or_null("recoveries"), ignorenulls=True
    ).over(preceding_months_window())
    was_open = F.col("last_stage").isin(*OPEN_STAGES)
    is_now_charged_off = F.col("stage") == Stage.CHARGED_OFF
    return (
        loan_histories(snapshots)
        .filter(F.col("stage") != Stage.UNKNOWN)
        .withColumns({f"last_{name}": value for name, value in previous_values.items()})
        .filter(F.isnotnull("last_stage"))
        .groupBy(month_start("month").alias("report_month"))
        .agg(
            total("last_balance", was_open).alias("opening_balance"),
            total("last_balance", was_open & is_now_charged_off).alias("charged_off"),
            total(
                finite_or_null("recoveries") - F.col("last_recoveries"),
                is_now_charged_off,
            ).alias("recovered"),
        )
        .withColumn("gross_rate", 12 * ratio("charged_off", "opening_balance"))
        .withColumn(
            "net_rate",
            12 * ratio(F.col("charged_off") - F.col("recovered"), "opening_balance"),
        )
    )


def settlement_recovery(loans: DataFrame, settlements: DataFrame) -> DataFrame:
    """Aggregate recoveries on charged-off loans by grade and latest settlement status, if any."""
    parsed_settlements = settlements.select(
        "id",
        "settlement_id",
        "settlement_status",
        "settlement_amount",
        parse_month("settlement_date").alias("agreed_in"),
    )
    return (
        loan_attributes(
            loans.filter(is_charged_off()),
            "grade",
            "recoveries",
            exposure().alias("exposure"),
        )
        .join(
            get_latest_records(
                parsed_settlements, "id", ["agreed_in", "settlement_id"]
            ),
            "id",
            "left",
        )
        .groupBy(
            "grade",
            F.isnotnull("settlement_id").alias("has_settlement"),
            "settlement_status",
        )
        .agg(
            loan_count(),
            total("exposure").alias("exposure"),
            total("settlement_amount").alias("agreed"),
            total("recoveries").alias("recovered"),
        )
        .withColumn("recovery_rate", ratio("recovered", "exposure"))
    )
