"""Jobs that run directly against a data directory. Each writes its tables to `target`."""

from pyspark.sql import DataFrame, SparkSession

from creditmill.operators.versions import union_versions
from creditmill.plans.merge import (
    merge_and_report,
    roll_back_delivery,
    initialize_merged_table,
)
from creditmill.plans.side_tables import unpivot_side_tables, write_side_tables
from creditmill.plans.star_schema import load_star_schema, read_star_schema
from creditmill.sources.inputs import loan_book, loan_export, loan_updates
from creditmill.workspace import new_run_folder


def sparse_family_side_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the hardship, settlement and second-applicant side tables, and return their values in long format."""
    return unpivot_side_tables(
        write_side_tables(
            loan_export(spark, data_dir), target or new_run_folder(spark, "side-tables")
        )
    )


def silver_incremental_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Initialize silver from the loan book, merge the updates into it, and count the changes per issue year."""
    silver_path = target or new_run_folder(spark, "merged-silver")
    initialize_merged_table(loan_book(spark, data_dir), silver_path, "silver")
    return merge_and_report(loan_updates(spark, data_dir), silver_path)


def gold_star_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the loan book and then the updates into the star schema, and return facts joined to their dimensions."""
    star_schema_path = target or new_run_folder(spark, "star-schema")
    for versions in (
        union_versions(loan_book(spark, data_dir)),
        loan_updates(spark, data_dir),
    ):
        load_star_schema(versions, star_schema_path)
    return read_star_schema(spark, star_schema_path)


def batch_rollback(
    spark: SparkSession,
    data_dir: str,
    delivery: str = "changes_2019_w21.csv.gz",
    target: str | None = None,
) -> DataFrame:
    """Merge all updates into the loan book, roll back one delivery, and return the loans changed by the rollback."""
    table_path = target or new_run_folder(spark, "merged-bronze")
    book = loan_book(spark, data_dir)
    updates = loan_updates(spark, data_dir)
    initialize_merged_table(book, table_path, updates=updates)
    return roll_back_delivery(book, updates, table_path, delivery)
