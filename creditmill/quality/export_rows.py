"""Audits of rejected rows and duplicate loan ids in the wide export."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.functions.columns import count_non_null, quoted
from creditmill.functions.parsing import is_digits
from creditmill.operators.ingestion import filter_loan_rows
from creditmill.operators.joins import filter_by_ids
from creditmill.workspace import checkpointed


def rejected_rows(export: DataFrame) -> DataFrame:
    """Return rows that ingestion rejects for an invalid id. `filled_columns` separates corrupt loans from subtotals."""
    non_null_count = count_non_null(name for name in export.columns if name != "id")
    return export.filter(~is_digits("id")).select(
        "id",
        "loan_amnt",
        "issue_d",
        "loan_status",
        "grade",
        non_null_count.alias("filled_columns"),
    )


def duplicate_ids(export: DataFrame) -> DataFrame:
    """Return each duplicated loan id with its row count, distinct version count and conflicting columns."""
    loans = filter_loan_rows(export)
    duplicates = checkpointed(loans.groupBy("id").count().filter(F.col("count") > 1))
    value_columns = sorted(name for name in export.columns if name != "id")
    # Wrap each value in an array so that min and max do not ignore nulls.
    conflict_sql = ", ".join(
        f"min(array({name})) != max(array({name}))"
        for name in map(quoted, value_columns)
    )
    differing_columns = F.filter(
        F.lit(value_columns), lambda _, position: F.col("disagrees")[position]
    )
    return (
        filter_by_ids(loans, duplicates)
        .groupBy(*map(quoted, export.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy("id")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count("*").alias("versions"),
            F.expr(f"array({conflict_sql})").alias("disagrees"),
        )
        .select(
            "id",
            "row_count",
            "versions",
            F.array_join(differing_columns, ",").alias("differing_columns"),
        )
    )
