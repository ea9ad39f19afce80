"""Measure how well each column separates repaid from charged-off loans, as a second column selection criterion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.divergence import symmetric_kl_divergence
from creditmill.functions.money import finite_or_null
from creditmill.functions.months import month_number
from creditmill.functions.parsing import parse_double, parse_month
from creditmill.functions.status import CLOSED_STAGES, Stage, status_in
from creditmill.operators.shaping import unpivot_columns, column_name

# Number of approximately equal-frequency bins for numeric and month values.
NUMERIC_BINS = 10

# Minimum loan count for a categorical value to get its own bin, regardless of the loan book's size.
MIN_TEXT_LOANS = 50

# Numbers are pre-aggregated into log-scale buckets about 0.4% wide, and months into one bucket each.
# A bin consists of consecutive whole buckets.
_BUCKETS_PER_LOG_UNIT = 256


def information_value(
    loans: DataFrame, columns: Sequence[str], min_text_loans: int = MIN_TEXT_LOANS
) -> DataFrame:
    """Compute the information value (IV) of each string column for charged-off versus repaid loans.

    Nulls get their own bin, and all rare categories share one. By convention, an IV below 0.02 is not predictive
    and one above 0.3 is strong; an IV far above 1 suggests target leakage.
    """
    closed_loans = loans.filter(status_in(*CLOSED_STAGES))
    sum_exprs = [F.sum(name).alias(name) for name in ("loans", "lost")]
    numeric_value = F.col("number")
    bucket = F.col("step")
    loan_count = F.col("loans")
    numeric_bucket = F.floor(
        F.signum(numeric_value)
        * F.log(1 + F.abs(numeric_value))
        * _BUCKETS_PER_LOG_UNIT
    )
    bucket_counts = (
        unpivot_columns(
            closed_loans, columns, status_in(Stage.CHARGED_OFF).alias("is_lost")
        )
        .groupBy("position", "value")
        .agg(F.count("*").alias("loans"), F.count_if("is_lost").alias("lost"))
        .withColumn("number", finite_or_null(parse_double("value")))
        .withColumn(
            "step", F.coalesce(numeric_bucket, month_number(parse_month("value")))
        )
        .withColumn(
            "text",
            F.when(bucket.isNull() & (loan_count >= min_text_loans), F.col("value")),
        )
        .groupBy("position", F.isnull("value").alias("is_null"), "text", bucket)
        .agg(*sum_exprs)
    )
    column_window = Window.partitionBy("position")
    bucketed_loan_count = F.sum(F.when(bucket.isNotNull(), loan_count))
    bin_position = (
        (bucketed_loan_count.over(column_window.orderBy(bucket)) - loan_count)
        * NUMERIC_BINS
        / bucketed_loan_count.over(column_window)
    )
    return (
        bucket_counts.withColumn(
            "bin", F.when(bucket.isNotNull(), F.floor(bin_position))
        )
        .groupBy("position", "is_null", "text", "bin")
        .agg(*sum_exprs)
        .groupBy(column_name(columns))
        .agg(
            F.count("*").alias("bins"),
            symmetric_kl_divergence("lost", loan_count - F.col("lost")).alias(
                "information_value"
            ),
        )
    )
