"""Storage for the bronze and silver layers, partitioned by issue year."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.schemas import to_ddl
from creditmill.sources.filesystem import Folder
from creditmill.sources.stored import StoredTable, cluster_for_write, read_table

PARTITION_COLUMN = "issue_year"


def open_layer(
    spark: SparkSession, path: str, table_format: str | None = None
) -> StoredTable:
    """Open the bronze or silver table at `path`, which need not exist yet."""
    return StoredTable(spark, path, PARTITION_COLUMN, table_format)


def cluster_by_year(loans: DataFrame) -> DataFrame:
    """Rebalance loans by issue year before a write, coalescing small partitions and splitting large ones."""
    return cluster_for_write(loans, PARTITION_COLUMN, ["id"])


def read_layer(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    years: Collection[str] | None = None,
) -> DataFrame:
    """Read a layer in any supported format, optionally filtered to the given issue years.

    An empty partitioned write leaves only a `_SUCCESS` marker. In that case, return an empty DataFrame with `schema`.
    """
    folder = Folder(spark, path)
    if (
        folder.has("_SUCCESS")
        and not folder.names()
        and not open_layer(spark, path).exists
    ):
        return spark.read.schema(to_ddl(schema)).parquet()
    loans = read_table(spark, path)
    return (
        loans
        if years is None
        else loans.filter(F.col(PARTITION_COLUMN).isin(list(years)))
    )


def write_layer(
    loans: DataFrame,
    path: str,
    get_notes: Callable[[], dict],
    table_format: str | None = None,
) -> None:
    """Overwrite the layer at `path` with `loans`. `get_notes` is called after the write, once row counts are known.

    `table_format` defaults to the layer's existing format, or Parquet for a new layer. `delta` requires a
    Delta-enabled session, overwrites the Delta table transactionally and does not store notes.
    """
    if table_format == "delta":
        loans.write.save(
            path, format=table_format, mode="overwrite", partitionBy=PARTITION_COLUMN
        )
    else:
        table = open_layer(loans.sparkSession, path, table_format)
        change_id = table.stage(loans)
        table.publish(change_id, loans.schema, get_notes())
