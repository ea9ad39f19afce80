"""Subcommands of the `creditmill` CLI. Each function is a subcommand, and its parameters are the CLI arguments."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditmill import schemas
from creditmill.models.risk import score_applications
from creditmill.operators.cleaning import INCOME_LIMIT
from creditmill.operators.ingestion import filter_loan_rows
from creditmill.plans import compaction
from creditmill.plans.bronze import append_deliveries, ingest_export
from creditmill.plans.gold import GOLD_TABLES, publish_gold
from creditmill.plans.merge import (
    merge_and_report,
    roll_back_delivery,
    initialize_merged_table,
)
from creditmill.plans.migration import compute_control_totals, migrate_layer
from creditmill.plans.month_end import load_month, publish_roll_rates
from creditmill.plans.refresh import refresh_lakehouse
from creditmill.plans.silver import backfill_years, build_silver, cleaning_summary
from creditmill.profiling import missing, values
from creditmill.profiling.analysis import analyze_export
from creditmill.quality.gates import check_silver
from creditmill.sources.csv_export import read_export
from creditmill.sources.filesystem import Folder
from creditmill.sources.landing import read_lines
from creditmill.sources.stored import StoredTable, read_table
from creditmill.streaming.alerts import start_bucket_alerts
from creditmill.streaming.ingestion import (
    read_export_stream,
    read_first_header,
    start_bronze_ingest,
    start_merge,
)
from creditmill.streaming.monitors import start_feed_monitor, start_portfolio_at_risk
from creditmill.streaming.runner import read_parquet_stream


def explore(spark: SparkSession, source: str) -> DataFrame:
    """Show the columns and types of an unfamiliar CSV export, ordered by most missing values."""
    return missing.profile_text_table(read_export(spark, source)).orderBy(
        "missing_rank"
    )


def profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile the declared columns of a CSV export before ingesting it."""
    return values.column_profile(read_export(spark, source))


def analyze(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write the column analysis and rejected rows of a CSV export."""
    return analyze_export(spark, source, target).orderBy(
        "section", "column_name", "column_value"
    )


def frequencies(
    spark: SparkSession, source: str, columns: list[str], top: int = 0
) -> DataFrame:
    """Show value frequencies for the given columns of a CSV export's loans, optionally only the top N."""
    loans_df = filter_loan_rows(read_export(spark, source))
    ranked_df = (
        values.top_values(loans_df, columns, top)
        if top
        else values.value_frequency(loans_df, columns)
    )
    return ranked_df.orderBy("column_name", "value_rank")


def bronze(
    spark: SparkSession,
    source: str,
    target: str,
    single_line: bool = False,
    table_format: str | None = None,
) -> None:
    """Overwrite the bronze table with the loans from a CSV export."""
    ingest_export(
        spark, source, target, multi_line=not single_line, table_format=table_format
    )


def deliveries(spark: SparkSession, landing: str, target: str) -> None:
    """Incrementally append new files from a landing directory to the bronze table."""
    append_deliveries(spark, landing, target)


def lines(spark: SparkSession, landing: str) -> DataFrame:
    """Read a landing directory as the export_lines table used by the delivery audits."""
    return read_lines(spark, Folder(spark, landing))


def silver(
    spark: SparkSession,
    source: str,
    target: str,
    income_limit: float = INCOME_LIMIT,
    table_format: str | None = None,
) -> None:
    """Clean the full bronze table and overwrite the silver table with the result."""
    build_silver(
        spark, source, target, income_limit=income_limit, table_format=table_format
    )


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    years: list[str],
    income_limit: float = INCOME_LIMIT,
) -> DataFrame:
    """Backfill the given issue-year partitions of the silver table from bronze."""
    backfill_years(spark, source, target, years, income_limit=income_limit)
    return cleaning_summary(StoredTable(spark, target).read(years))


def check(
    spark: SparkSession, table: str, history: str, required: list[str] | None = None
) -> DataFrame:
    """Run data quality checks on silver and append the results to a history table. Fail if a required rule fails."""
    return check_silver(read_table(spark, table), history, required or ())


def gold(
    spark: SparkSession,
    source: str,
    target: str,
    tables: list[str] | None = None,
    table_format: str | None = None,
) -> None:
    """Publish all or selected gold dashboard tables from silver."""
    publish_gold(spark, source, target, tables or GOLD_TABLES, table_format)


def refresh(
    spark: SparkSession,
    source: str,
    lake: str,
    through: str = "gold",
    force: bool = False,
    single_line: bool = False,
    table_format: str | None = None,
) -> None:
    """Refresh bronze, silver and the gold summary from a CSV export, skipping layers that are up to date."""
    options = {
        "through": through,
        "force": force,
        "multi_line": not single_line,
        "table_format": table_format,
    }
    refresh_lakehouse(spark, source, lake, **options)


def close_month(
    spark: SparkSession,
    source: str,
    month: date,
    lake: str,
    table_format: str | None = None,
) -> DataFrame:
    """Load a monthly CSV export into the lake's snapshot table and publish roll rates across all months."""
    load_month(spark, source, month, f"{lake}/snapshots", table_format)
    return publish_roll_rates(
        spark, f"{lake}/snapshots", f"{lake}/roll_rate_matrix", table_format
    )


def migrate(
    spark: SparkSession,
    source: str,
    target: str,
    table_format: str,
    source_format: str | None = None,
) -> DataFrame:
    """Copy a bronze or silver table to another file format, verify the copy, and show its control totals."""
    migrate_layer(spark, source, target, table_format, source_format)
    return compute_control_totals(read_table(spark, target))


def merge_start(
    spark: SparkSession, book: str, target: str, layer: str = "bronze"
) -> None:
    """Initialize a bronze or silver merge target from a loan book, with one row per loan."""
    initialize_merged_table(read_table(spark, book), target, layer)


def merge(spark: SparkSession, updates: str, target: str) -> DataFrame:
    """Upsert loan updates into a table created by merge-start."""
    return merge_and_report(read_table(spark, updates), target)


def rollback(
    spark: SparkSession, book: str, updates: str, target: str, delivery: str
) -> DataFrame:
    """Roll back one delivery in a table created by merge-start."""
    return roll_back_delivery(
        read_table(spark, book), read_table(spark, updates), target, delivery
    )


def compact(
    spark: SparkSession, table: str, file_bytes: int = compaction.TARGET_FILE_BYTES
) -> DataFrame:
    """Compact the small files of a partitioned table into fewer, larger files."""
    return compaction.compact(spark, table, file_bytes)


def unused(spark: SparkSession, table: str) -> None:
    """List a table's unused directories so that a retention job can delete them."""
    for folder in StoredTable(spark, table).unused_folders():
        print(folder)


def show(spark: SparkSession, table: str) -> DataFrame:
    """Show a Parquet, ORC or Delta table, or export it to another format."""
    return read_table(spark, table)


def score(spark: SparkSession, source: str, model: str) -> DataFrame:
    """Score a CSV export with the model that the charge_off_model report saved to its target path."""
    return score_applications(read_export(spark, source), model)


def stream_bronze(
    spark: SparkSession,
    landing: str,
    target: str,
    rejects: str,
    checkpoint: str,
    interval: str | None = None,
    columns: list[str] | None = None,
) -> None:
    """Stream loans from incoming CSV files into bronze and route all other rows to a reject table.

    If `columns` is omitted, the header is read from the first file. With a trigger interval, wait for that file.
    """
    if header := columns or read_first_header(spark, landing, wait=bool(interval)):
        start_bronze_ingest(
            read_export_stream(spark, landing, header),
            target,
            rejects,
            checkpoint,
            interval,
        ).awaitTermination()


def stream_merge(
    spark: SparkSession,
    updates: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Upsert a Parquet stream of loan updates into a table created by merge-start."""
    updates_df = read_parquet_stream(spark, updates, schemas.LOAN_UPDATES)
    start_merge(updates_df, target, checkpoint, interval).awaitTermination()


def stream_monitor(
    spark: SparkSession,
    updates: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Maintain seven-day totals over a stream of loan updates."""
    updates_df = read_parquet_stream(spark, updates, schemas.LOAN_UPDATES)
    start_feed_monitor(updates_df, target, checkpoint, interval).awaitTermination()


def stream_alerts(
    spark: SparkSession,
    snapshots: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream snapshots and maintain a table of loans whose delinquency bucket worsened."""
    snapshots_df = read_parquet_stream(spark, snapshots, schemas.LOAN_SNAPSHOTS)
    start_bucket_alerts(snapshots_df, target, checkpoint, interval).awaitTermination()


def stream_risk(
    spark: SparkSession,
    snapshots: str,
    book: str,
    target: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Stream snapshots and maintain portfolio-at-risk metrics by postal area and grade."""
    snapshots_df = read_parquet_stream(spark, snapshots, schemas.LOAN_SNAPSHOTS)
    start_portfolio_at_risk(
        snapshots_df, read_table(spark, book), target, checkpoint, interval
    ).awaitTermination()
