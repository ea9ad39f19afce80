"""Build a snapshot history and roll rates from monthly exports, which contain only each loan's current state."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.metrics.roll_rates import roll_rate_matrix
from creditmill.operators.cleaning import to_silver
from creditmill.operators.ingestion import Batch
from creditmill.plans.bronze import read_as_bronze
from creditmill.plans.loads import LoadReport
from creditmill.sources.csv_export import is_evenly_split
from creditmill.sources.stored import StoredTable, read_table, overwrite_and_read

SNAPSHOT_MONTH = "snapshot_month"


def load_month(
    spark: SparkSession,
    source: str,
    month: date,
    history_path: str,
    table_format: str | None = None,
) -> LoadReport:
    """Apply silver cleaning to a CSV export and write it as a snapshot, overwriting only that month's partition."""
    batch, period = Batch(), f"{month:%Y%m}"
    table = StoredTable(spark, history_path, SNAPSHOT_MONTH, table_format)
    # A snapshot is a single table partition, so a shuffle only helps to redistribute the rows of an oversized file.
    loans, load = read_as_bronze(
        spark, source, batch, shuffle=not is_evenly_split(spark, source)
    )
    snapshot_columns = {
        "snapshot_date": F.last_day(F.lit(month)),
        SNAPSHOT_MONTH: F.lit(period),
    }
    table.replace_partitions(
        to_silver(loans, batch).withColumns(snapshot_columns), [period]
    )
    return load.report().logged(history_path)


def publish_roll_rates(
    spark: SparkSession, history_path: str, target: str, table_format: str | None = None
) -> DataFrame:
    """Overwrite and return the gold table of transitions between consecutive monthly snapshots.

    Loans that appear more than once in an export are deduplicated, keeping the highest hash of status and balance.
    """
    snapshots = read_table(spark, history_path).withColumn(
        "record_id", F.xxhash64("loan_status", "out_prncp")
    )
    return overwrite_and_read(roll_rate_matrix(snapshots), target, table_format)
