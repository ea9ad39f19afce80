"""Readers for the lender's input tables, each stored as a `<name>.parquet` file or directory under `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from creditmill import schemas


def _read(
    spark: SparkSession, data_dir: str, table_name: str, schema: dict[str, str]
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def loan_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw wide export. It has no fixed schema, and every source column is a string."""
    return spark.read.parquet(f"{data_dir}/loan_export.parquet")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the contents of delivered CSV files, one row per physical line."""
    return _read(spark, data_dir, "export_lines", schemas.EXPORT_LINES)


def loan_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed but uncleaned state of each loan. Rows with the same `id` are exact duplicates."""
    return _read(spark, data_dir, "loan_book", schemas.LOAN_BOOK)


def loan_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read full-row updates, all newer than the loan book. Rows with the same `update_id` are exact duplicates."""
    return _read(spark, data_dir, "loan_updates", schemas.LOAN_UPDATES)


def loan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read month-end loan snapshots and their corrections. Rows with the same `record_id` are exact duplicates."""
    return _read(spark, data_dir, "loan_snapshots", schemas.LOAN_SNAPSHOTS)


def hardship_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read payment relief plans for overdue loans. Rows with the same `hardship_id` are exact duplicates."""
    return _read(spark, data_dir, "hardship_plans", schemas.HARDSHIP_PLANS)


def settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read agreements to partly repay charged-off loans. Rows with the same `settlement_id` are exact duplicates."""
    return _read(spark, data_dir, "settlements", schemas.SETTLEMENTS)
