"""Bronze-to-silver transformations. Cleaning only adds columns; it never modifies values or drops rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.parsing import (
    employment_years,
    first_integer,
    issue_year,
    parse_month,
)
from creditmill.functions.status import bucket_label, normalized_status, stage_of
from creditmill.operators.ingestion import Batch
from creditmill.schemas import MONTH_COLUMNS

# Annual incomes above this limit are treated as data entry errors.
INCOME_LIMIT = 10_000_000


def cleaning_rules(income_limit: float = INCOME_LIMIT) -> dict[str, Column]:
    """Return the derived silver columns by name. Each depends only on raw columns, so any subset can be applied."""
    income = F.col("annual_inc")
    return {
        "issue_year": issue_year("issue_d"),
        **{f"{name}_parsed": parse_month(name) for name in MONTH_COLUMNS},
        "term_months": first_integer("term"),
        "emp_length_years": employment_years("emp_length"),
        "loan_status_normalized": normalized_status(),
        "delinquency_bucket": bucket_label(stage_of()),
        # Spark orders NaN above every number, so it counts as an outlier.
        "is_income_outlier": income > income_limit,
        "annual_inc_clean": F.when(income <= income_limit, income),
    }


def clean_loans(
    loans: DataFrame, *columns: str, income_limit: float = INCOME_LIMIT
) -> DataFrame:
    """Add the given derived silver `columns` (all by default) in a single projection."""
    rules = cleaning_rules(income_limit)
    return loans.withColumns({name: rules[name] for name in columns or rules})


def with_silver_lineage(loans: DataFrame, batch: Batch) -> DataFrame:
    """Add the silver lineage columns: processing timestamp and batch ID."""
    return loans.withColumns(
        {
            "_silver_processed_at": F.lit(batch.started_at),
            "_silver_batch_id": F.lit(batch.id),
        }
    )


def to_silver(
    loans: DataFrame, batch: Batch, income_limit: float = INCOME_LIMIT
) -> DataFrame:
    """Convert bronze rows to silver by adding the derived and lineage columns."""
    return with_silver_lineage(clean_loans(loans, income_limit=income_limit), batch)
