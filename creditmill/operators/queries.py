"""Queries that run one ingestion or cleaning step on a data directory, returning raw and derived values."""

from pyspark.sql import DataFrame, SparkSession

from creditmill.operators.cleaning import clean_loans, with_silver_lineage
from creditmill.operators.ingestion import (
    Batch,
    filter_loan_rows,
    select_declared_columns,
    with_issue_year,
    with_lineage,
)
from creditmill.operators.versions import build_change_log
from creditmill.schemas import LINEAGE, MONTH_COLUMNS
from creditmill.sources.inputs import loan_book, loan_export, loan_updates


def _load_cleaned_loans(
    spark: SparkSession, data_dir: str, raw: list[str], derived: list[str]
) -> DataFrame:
    return clean_loans(loan_book(spark, data_dir).select("id", *raw), *derived)


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's loan rows, cast to the declared schema."""
    return select_declared_columns(filter_loan_rows(loan_export(spark, data_dir)))


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lineage columns that a new ingestion run assigns to each exported loan."""
    return with_lineage(
        filter_loan_rows(loan_export(spark, data_dir)).select("id"),
        "loan_export.parquet",
        Batch(),
    )


def partition_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the issue-year partition for each loan in the loan book."""
    return with_issue_year(loan_book(spark, data_dir).select("id", "issue_d"))


def partition_year_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the issue-year partition for each loan, giving only four-digit years their own partition."""
    return with_issue_year(
        loan_book(spark, data_dir).select("id", "issue_d"), strict=True
    )


def parse_month_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the three month columns as dates."""
    return _load_cleaned_loans(
        spark,
        data_dir,
        list(MONTH_COLUMNS),
        [f"{name}_parsed" for name in MONTH_COLUMNS],
    )


def parse_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the loan term as a number of months."""
    return _load_cleaned_loans(spark, data_dir, ["term"], ["term_months"])


def parse_emp_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the employment length as a number of years."""
    return _load_cleaned_loans(spark, data_dir, ["emp_length"], ["emp_length_years"])


def normalize_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize legacy spellings of the loan status."""
    return _load_cleaned_loans(
        spark, data_dir, ["loan_status"], ["loan_status_normalized"]
    )


def delinquency_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each loan status to its delinquency bucket."""
    return _load_cleaned_loans(spark, data_dir, ["loan_status"], ["delinquency_bucket"])


def income_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag annual income outliers and set them to null in the cleaned column."""
    return _load_cleaned_loans(
        spark, data_dir, ["annual_inc"], ["is_income_outlier", "annual_inc_clean"]
    )


def silver_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's lineage from its source file to a new silver run."""
    return with_silver_lineage(
        loan_book(spark, data_dir).select("id", *LINEAGE), Batch()
    )


def loan_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new values and the batch id."""
    return build_change_log(loan_book(spark, data_dir), loan_updates(spark, data_dir))
