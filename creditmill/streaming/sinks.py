"""Idempotent sinks for writing micro-batches to stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName
from creditmill.operators.joins import join_null_safe
from creditmill.sources.stored import StoredTable
from creditmill.sources.upserts import row_location, replace_rows
from creditmill.workspace import checkpointed

PERIOD_COLUMN = "period"


def append_idempotent(table: StoredTable, batch_df: DataFrame, batch_id: int) -> bool:
    """Append a micro-batch unless the table's notes, committed with the data, show it was already written.

    Return whether this call wrote the batch.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    last_batch_ids = table.notes.get("streams", {})
    is_new = batch_id > last_batch_ids.get(query_id, -1)
    if is_new:
        table.append(batch_df, streams=last_batch_ids | {query_id: batch_id})
    return is_new


def to_period(date_col: ColumnOrName) -> Column:
    """Convert a date to its monthly partition value, such as `201812`."""
    return (F.year(date_col) * 100 + F.month(date_col)).cast("string")


def shift_period(period: str, months: int) -> str:
    """Add `months` to a `yyyyMM` partition value."""
    year, month = divmod(int(period), 100)
    year_offset, month = divmod(month - 1 + months, 12)
    return str((year + year_offset) * 100 + month + 1)


def open_monthly_table(spark: SparkSession, path: str) -> StoredTable:
    """Open the table at `path`, partitioned by `PERIOD_COLUMN` so that a micro-batch touches only affected months."""
    return StoredTable(spark, path, partition_by=PERIOD_COLUMN)


def read_monthly_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a month-partitioned table without its partition column."""
    return open_monthly_table(spark, path).read().drop(PERIOD_COLUMN)


def upsert_by_month(
    changes: DataFrame, path: str, keys: Sequence[str], date_col: str
) -> None:
    """Upsert rows by `keys` into a table partitioned by the month of `date_col`, which must be one of the keys."""
    changes = checkpointed(changes.withColumn(PERIOD_COLUMN, to_period(date_col)))
    table = open_monthly_table(changes.sparkSession, path)
    table.create(changes.schema)
    existing_df = table.read(
        {
            row[PERIOD_COLUMN]
            for row in changes.select(PERIOD_COLUMN).distinct().collect()
        }
    ).select(*keys, row_location())
    replace_rows(
        table,
        checkpointed(
            join_null_safe(existing_df, changes.select(*keys), keys, "left_semi")
        ),
        changes,
        keys,
    )
