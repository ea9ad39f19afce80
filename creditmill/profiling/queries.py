"""Profiling reports that run directly against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from creditmill.functions.parsing import issue_year
from creditmill.operators.ingestion import filter_loan_rows
from creditmill.profiling import (
    correlations,
    missing,
    numbers,
    relevance,
    sketches,
    values,
)
from creditmill.schemas import DECLARED_SCHEMA, MONTH_COLUMNS
from creditmill.sources.inputs import loan_book, loan_export, loan_snapshots

CATEGORY_COLUMNS = (
    "loan_status",
    "term",
    "emp_length",
    "grade",
    "sub_grade",
    "home_ownership",
    "verification_status",
    "application_type",
    "purpose",
    "pymnt_plan",
    "addr_state",
)
LONG_TAILED_COLUMNS = (*MONTH_COLUMNS, "zip_code", "emp_title", "title")
RATE_COLUMNS = ("int_rate", "revol_util")
FORMATTED_COLUMNS = (
    "id",
    *MONTH_COLUMNS,
    "term",
    "emp_length",
    "zip_code",
    *RATE_COLUMNS,
    "annual_inc",
)


def _load_exported_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_loan_rows(loan_export(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's schema with its row and column counts."""
    return missing.table_shape(loan_export(spark, data_dir))


def missing_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the export's columns by null percentage."""
    return missing.missing_rates(loan_export(spark, data_dir))


def missing_rate_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute null rates per issue year to distinguish added or retired columns from consistently sparse ones."""
    year = issue_year("issue_d", strict=True).alias("issue_year")
    return missing.compute_null_rates(_load_exported_loans(spark, data_dir), by=[year])


def sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export columns outside the declared schema that are more than 90% null."""
    return missing.sparse_columns(loan_export(spark, data_dir))


def information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each export column's information value for separating charged-off loans from repaid ones."""
    loans = _load_exported_loans(spark, data_dir)
    return relevance.information_value(
        loans, [name for name in loans.columns if name != "id"]
    )


def bureau_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the export's credit bureau columns."""
    loans = _load_exported_loans(spark, data_dir)
    return correlations.pairwise_correlations(
        loans, correlations.bureau_columns(loans.columns)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values, unexpected symbols and mode of each declared column."""
    return values.column_profile(loan_export(spark, data_dir))


def distinct_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each declared column over all rows of the export."""
    return values.distinct_counts(loan_export(spark, data_dir), list(DECLARED_SCHEMA))


def format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the two raw rate columns for percent signs."""
    return values.symbol_counts(_load_exported_loans(spark, data_dir), RATE_COLUMNS)


def value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full frequency distribution of each categorical column."""
    return values.value_frequency(
        _load_exported_loans(spark, data_dir), CATEGORY_COLUMNS
    )


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each month, ZIP code and free-text column."""
    return values.top_values(_load_exported_loans(spark, data_dir), LONG_TAILED_COLUMNS)


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample raw IDs from all rows, and issue months and rates from loan rows only."""
    export = loan_export(spark, data_dir)
    return values.sample_values(export, {"id": 5}).union(
        values.sample_values(
            filter_loan_rows(export), {"issue_d": 10, "int_rate": 5, "revol_util": 5}
        )
    )


def format_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the string formats found in the columns that require parsing."""
    return values.format_patterns(loan_export(spark, data_dir), FORMATTED_COLUMNS)


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that become null during casting and cleaning."""
    return values.cast_loss_report(_load_exported_loans(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and exact percentiles of each numeric column in the loan book."""
    return numbers.numeric_ranges(loan_book(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each column in the export."""
    return sketches.approx_distinct_profile(loan_export(spark, data_dir))


def approx_balance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate outstanding balance percentiles per ZIP code."""
    return sketches.approx_balance_quantiles(loan_snapshots(spark, data_dir))


def approx_frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loan book's frequent job titles: all with a share of at least 0.5%, and none below 0.4%."""
    return sketches.approx_frequent_job_titles(loan_book(spark, data_dir))


def approx_rolling_delinquent_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reported and overdue loans per state over a rolling twelve-month window."""
    return sketches.approx_rolling_delinquent_loans(loan_snapshots(spark, data_dir))
