"""Origination metrics: monthly volume, segment mix and year-over-year mix drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.divergence import symmetric_kl_divergence
from creditmill.functions.money import ratio, total
from creditmill.functions.months import month_number, month_start
from creditmill.metrics.measures import loan_count
from creditmill.operators.shaping import explode_dimensions, fill_sequence_gaps

MIX_DIMENSIONS = ("grade", "purpose", "addr_state")
DRIFT_DIMENSIONS = (*MIX_DIMENSIONS, "term_months")


def _drop_null_issue_dates(loans: DataFrame) -> DataFrame:
    return loans.filter(F.col("issue_d_parsed").isNotNull())


def origination_volume(loans: DataFrame) -> DataFrame:
    """Return gap-filled loan counts and amounts by issue month, with a running total and year-over-year ratio."""
    monthly_totals = (
        _drop_null_issue_dates(loans)
        .groupBy(month_number("issue_d_parsed").alias("month"))
        .agg(
            loan_count(),
            total("loan_amnt").alias("requested"),
            total("funded_amnt").alias("funded"),
        )
    )
    # An unpartitioned window is safe: the aggregate has one row per month regardless of portfolio size.
    month_window = Window.orderBy("month")
    return fill_sequence_gaps(monthly_totals, [], "month").select(
        month_start("month").alias("issue_month"),
        "loans",
        "requested",
        "funded",
        F.sum("requested").over(month_window).alias("cumulative_requested"),
        ratio("requested", F.lag("requested", 12).over(month_window)).alias(
            "year_ago_ratio"
        ),
    )


def origination_mix(
    loans: DataFrame, dimensions: Sequence[str] = MIX_DIMENSIONS
) -> DataFrame:
    """Return each segment's loan count, requested amount and amount share by issue month and dimension."""
    return (
        explode_dimensions(
            _drop_null_issue_dates(loans), {name: name for name in dimensions}
        )
        .groupBy(F.col("issue_d_parsed").alias("issue_month"), "dimension", "segment")
        .agg(loan_count(), total("loan_amnt").alias("requested"))
        .withColumn(
            "amount_share",
            ratio(
                "requested",
                F.sum("requested").over(Window.partitionBy("issue_month", "dimension")),
            ),
        )
    )


def origination_mix_drift(
    loans: DataFrame, dimensions: Sequence[str] = DRIFT_DIMENSIONS
) -> DataFrame:
    """Compute the population stability index (PSI) between consecutive vintage years for each dimension."""
    yearly_counts = (
        explode_dimensions(
            _drop_null_issue_dates(loans), {name: name for name in dimensions}
        )
        .groupBy("dimension", "segment", F.year("issue_d_parsed").alias("year"))
        .agg(loan_count())
    )
    # Explode each count into two rows: the current value for its year and the baseline for the next year.
    is_current_year = F.col("vintage_year") == F.col("year")
    paired_counts = (
        yearly_counts.withColumn(
            "vintage_year", F.explode(F.array("year", F.col("year") + 1))
        )
        .groupBy("dimension", "vintage_year", "segment")
        .agg(
            F.sum(F.when(is_current_year, F.col("loans")).otherwise(0)).alias("now"),
            F.sum(F.when(is_current_year, 0).otherwise(F.col("loans"))).alias("before"),
        )
    )
    return (
        paired_counts.groupBy("dimension", "vintage_year")
        .agg(
            F.count("*").alias("segments"),
            F.sum("now").alias("loans"),
            F.sum("before").alias("previous_loans"),
            symmetric_kl_divergence("now", "before").alias("stability_index"),
        )
        .filter((F.col("loans") > 0) & (F.col("previous_loans") > 0))
    )
