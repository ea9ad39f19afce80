"""Portfolio metrics: size, risk and returns by grade, cohort and segment."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_zero, ratio, total
from creditmill.functions.months import month_start, month_diff
from creditmill.functions.status import (
    OPEN_STAGES,
    OVERDUE_STAGES,
    OVERDUE_31_STAGES,
    Stage,
    bucket_label,
    severity,
    stage_of,
    status_in,
)
from creditmill.metrics.measures import (
    balance_in,
    charge_off_rate,
    is_charged_off,
    loan_count,
    par31,
    recovered_share,
)
from creditmill.operators.shaping import (
    explode_dimensions,
    with_grand_total,
    fill_missing_keys,
)
from creditmill.operators.snapshots import loan_histories

CUBE_DIMENSIONS = ("issue_year", "grade", "purpose", "addr_state")
SEGMENT_DIMENSIONS = ("grade", "sub_grade", "addr_state", "fico_band", "dti_band")
CONCENTRATION_DIMENSIONS = ("grade", "purpose", "addr_state", "zip_code")

# Maps each banded dimension to its (source column, band width).
_BANDS = {"fico_band": ("fico_range_low", 20), "dti_band": ("dti", 10)}
_BANDED_RANGE = (0, 1000)


def portfolio_at_risk(loans: DataFrame, by: Sequence[str] = ("grade",)) -> DataFrame:
    """Compute the shares of open balance that are 16+ and 31+ days past due, with a grand total row."""
    group_totals = (
        loans.filter(status_in(*OPEN_STAGES))
        .groupBy(*by)
        .agg(
            F.count("*").alias("open_loans"),
            total("out_prncp").alias("open_balance"),
            balance_in(*OVERDUE_STAGES).alias("balance_16"),
            balance_in(*OVERDUE_31_STAGES).alias("balance_31"),
        )
    )
    return with_grand_total(group_totals, by).withColumns(
        {
            "par16": ratio("balance_16", "open_balance"),
            "par31": ratio("balance_31", "open_balance"),
        }
    )


def bucket_flow(loans: DataFrame) -> DataFrame:
    """Return loan count and balance by delinquency bucket, with ratios to the preceding, less severe bucket.

    The ratios are a proxy for roll rates when only one state per loan is available. They compare different
    loans at a single point in time; true roll rates track the same loans and require the snapshot feed.
    """
    bucket_totals = loans.groupBy(severity(stage_of()).alias("severity")).agg(
        loan_count(), total("out_prncp").alias("balance")
    )
    severity_window = Window.partitionBy(F.isnull("severity")).orderBy("severity")
    return fill_missing_keys(
        bucket_totals, "severity", [*OPEN_STAGES, Stage.CHARGED_OFF, None]
    ).select(
        bucket_label(F.coalesce("severity", F.lit(Stage.UNKNOWN))).alias(
            "delinquency_bucket"
        ),
        "*",
        ratio("loans", F.lag("loans").over(severity_window)).alias("loan_ratio"),
        ratio("balance", F.lag("balance").over(severity_window)).alias("balance_ratio"),
    )


def _segment_column(dimension: str) -> Column:
    if dimension not in _BANDS:
        return F.col(dimension)
    source_col, width = _BANDS[dimension]
    return F.when(
        F.col(source_col).between(*_BANDED_RANGE),
        F.floor(F.col(source_col) / width) * width,
    )


def segment_performance(
    loans: DataFrame, dimensions: Sequence[str] = SEGMENT_DIMENSIONS
) -> DataFrame:
    """Summarize size, risk and recoveries by segment. A dimension can be any column, `fico_band` or `dti_band`."""
    return (
        explode_dimensions(loans, {name: _segment_column(name) for name in dimensions})
        .groupBy("dimension", "segment")
        .agg(
            loan_count(),
            balance_in(*OPEN_STAGES).alias("open_balance"),
            par31(),
            charge_off_rate(),
            recovered_share().alias("recovery_rate"),
        )
    )


def concentration_risk(
    loans: DataFrame, dimensions: Sequence[str] = CONCENTRATION_DIMENSIONS
) -> DataFrame:
    """Measure the concentration of open balance within each dimension.

    The Herfindahl index is the sum of squared segment shares. Its inverse is the number of equal-sized
    segments that would give the same concentration.
    """
    outstanding_loans = loans.filter(
        status_in(*OPEN_STAGES) & (finite_or_zero("out_prncp") > 0)
    )
    balance = F.col("balance")
    largest = F.max(F.struct(balance, "segment"))
    herfindahl_index = F.sum(balance**2) / F.sum(balance) ** 2
    return (
        explode_dimensions(
            outstanding_loans, {name: _segment_column(name) for name in dimensions}
        )
        .groupBy("dimension", "segment")
        .agg(F.sum("out_prncp").alias("balance"))
        .groupBy("dimension")
        .agg(
            F.count("*").alias("segments"),
            F.sum(balance).alias("open_balance"),
            largest["segment"].alias("largest_segment"),
            (largest["balance"] / F.sum(balance)).alias("largest_share"),
            herfindahl_index.alias("herfindahl_index"),
            (1 / herfindahl_index).alias("effective_segments"),
        )
    )


def cohort_performance(loans: DataFrame) -> DataFrame:
    """Summarize funding, payments, balances and charge-offs by issue month. Null issue dates form one cohort."""
    return loans.groupBy(F.col("issue_d_parsed").alias("issue_month")).agg(
        loan_count(),
        total("funded_amnt").alias("funded"),
        total("total_rec_prncp").alias("principal_received"),
        total("total_rec_int").alias("interest_received"),
        total("total_rec_late_fee").alias("late_fees_received"),
        total("recoveries").alias("recovered"),
        total("out_prncp").alias("outstanding"),
        charge_off_rate(),
        ratio(total("total_pymnt"), total("funded_amnt")).alias("cash_multiple"),
    )


def portfolio_summary(loans: DataFrame) -> DataFrame:
    """Summarize volume, balances and data quality counts by issue year and delinquency bucket."""
    return loans.groupBy("issue_year", "delinquency_bucket").agg(
        loan_count(),
        F.count_if(F.isnull("issue_d_parsed")).alias("undated"),
        F.count_if("is_income_outlier").alias("income_outliers"),
        total("funded_amnt").alias("funded"),
        total("out_prncp").alias("outstanding"),
        total("recoveries").alias("recovered"),
    )


def portfolio_cube(
    loans: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Aggregate volume, balance and risk for every subset of the dimensions.

    `rollup_level` is a bitmask of the rolled-up dimensions, with the last dimension as the least significant bit.
    Loans are pre-aggregated to the finest grain so that the cube expands aggregate rows instead of loan rows.
    """
    base_aggregates = loans.groupBy(*dimensions).agg(
        loan_count(),
        F.count_if(is_charged_off()).alias("charged_off_loans"),
        total("funded_amnt").alias("funded"),
        balance_in(*OPEN_STAGES).alias("open_balance"),
        balance_in(*OVERDUE_31_STAGES).alias("balance_31"),
    )
    measures = ["loans", "charged_off_loans", "funded", "open_balance"]
    return (
        base_aggregates.cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            *[F.sum(name).alias(name) for name in measures],
            ratio(F.sum("balance_31"), F.sum("open_balance")).alias("par31"),
        )
        .select("rollup_level", *dimensions, *measures, "par31")
    )


def payment_aging(loans: DataFrame, reporting_month: date) -> DataFrame:
    """Aggregate open loans by reported bucket and months since last payment, falling back to the issue date."""
    months_elapsed = month_diff(
        F.coalesce("last_pymnt_d_parsed", "issue_d_parsed"), F.lit(reporting_month)
    )
    return (
        loans.filter(status_in(*OPEN_STAGES))
        .withColumn("elapsed", months_elapsed)
        .groupBy(
            "delinquency_bucket",
            F.when(F.col("elapsed") < 0, 0)
            .otherwise(F.col("elapsed"))
            .alias("months_unpaid"),
        )
        .agg(
            loan_count(),
            F.count_if(F.col("pymnt_plan") == "y").alias("on_payment_plan"),
            total("out_prncp").alias("balance"),
        )
        .withColumn(
            "bucket_share",
            ratio(
                "balance",
                F.sum("balance").over(Window.partitionBy("delinquency_bucket")),
            ),
        )
    )


def aggregate_portfolio_at_risk(loan_states: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute open loan count, open balance and PAR31 (31+ days past due) from `stage` and `balance`."""
    return (
        loan_states.filter(F.col("stage").isin(*OPEN_STAGES))
        .groupBy(*by)
        .agg(
            F.count("*").alias("open_loans"),
            total("balance").alias("open_balance"),
            total("balance", F.col("stage").isin(*OVERDUE_31_STAGES)).alias(
                "balance_31"
            ),
        )
        .withColumn("par31", ratio("balance_31", "open_balance"))
    )


def par_trend(snapshots: DataFrame, area_col: str = "zip_code") -> DataFrame:
    """Compute portfolio at risk by area and month, with a rolling three-month rate and portfolio share."""
    rolling_window = Window.partitionBy(area_col).orderBy("month").rangeBetween(-2, 0)
    return aggregate_portfolio_at_risk(
        loan_histories(snapshots), [area_col, "month"]
    ).select(
        area_col,
        month_start("month").alias("report_month"),
        "open_loans",
        "open_balance",
        "balance_31",
        "par31",
        ratio(
            F.sum("balance_31").over(rolling_window),
            F.sum("open_balance").over(rolling_window),
        ).alias("par31_3m"),
        ratio(
            "open_balance", F.sum("open_balance").over(Window.partitionBy("month"))
        ).alias("portfolio_share"),
    )
