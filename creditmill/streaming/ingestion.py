"""Streaming file ingestion into the bronze and silver layers."""

import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from creditmill.functions.money import total
from creditmill.functions.parsing import ACCEPTED, id_outcome
from creditmill.operators.ingestion import (
    Batch,
    select_declared_columns,
    to_bronze,
    with_lineage,
)
from creditmill.plans.merge import merge_updates
from creditmill.schemas import DECLARED_SCHEMA, LINEAGE
from creditmill.sources.csv_export import READ_OPTIONS, read_export
from creditmill.sources.layers import cluster_by_year, open_layer
from creditmill.sources.stored import StoredTable
from creditmill.streaming.runner import file_stream_reader, start
from creditmill.streaming.sinks import append_idempotent

_POLL_SECONDS = 2


def read_first_header(spark: SparkSession, folder: str, wait: bool) -> list[str] | None:
    """Return the column names of a folder's CSV files. If it has no data, poll if `wait` is set or return None."""
    while spark.read.load(folder, "binaryFile").filter("length > 0").isEmpty():
        if not wait:
            return None
        time.sleep(_POLL_SECONDS)
    return read_export(spark, folder).columns


def read_export_stream(
    spark: SparkSession, folder: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Stream CSV exports from a folder as string columns, adding the file name as `_source_file`.

    All files must have the same header. It is taken from `columns`, falling back to the existing files and then
    the declared schema. A header mismatch fails the stream to avoid misaligned columns.
    """
    header = columns or read_first_header(spark, folder, wait=False) or DECLARED_SCHEMA
    schema = StructType([StructField(name, StringType()) for name in header])
    stream_df = (
        file_stream_reader(spark)
        .options(**READ_OPTIONS)
        .csv(folder, schema, multiLine=True)
    )
    return stream_df.withColumn("_source_file", F.col("_metadata.file_name"))


def start_bronze_ingest(
    export_df: DataFrame,
    bronze_path: str,
    rejects_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append accepted rows from `read_export_stream` to bronze and the rest to the rejects table, exactly once.

    Rejected rows keep their typed columns, their `outcome` and their raw values as JSON in `raw_row`.
    """
    is_accepted = F.col("outcome") == ACCEPTED
    source_file = F.col("_source_file")
    raw_row = F.when(id_outcome("id") != ACCEPTED, F.to_json(F.struct("*")))
    classified_df = export_df.select(
        *DECLARED_SCHEMA,
        source_file,
        id_outcome("id").alias("outcome"),
        raw_row.alias("raw_row")
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark, batch = batch_df.sparkSession, Batch()
        accepted_df = to_bronze(batch_df.filter(is_accepted), source_file, batch)
        rejected_df = select_declared_columns(
            with_lineage(batch_df.filter(~is_accepted), source_file, batch),
            *LINEAGE,
            "outcome",
            "raw_row"
        )
        batch_df.persist()
        try:
            append_idempotent(
                open_layer(spark, bronze_path), cluster_by_year(accepted_df), batch_id
            )
            append_idempotent(
                StoredTable(spark, rejects_path),
                rejected_df.hint("rebalance"),
                batch_id,
            )
        finally:
            batch_df.unpersist()

    return start(classified_df, route_batch, checkpoint, interval)


def ingestion_totals(
    spark: SparkSession, bronze_path: str, rejects_path: str
) -> DataFrame:
    """Compute control totals for all rows written by `start_bronze_ingest`, by outcome and, for loans, issue year."""
    accepted_df = (
        StoredTable(spark, bronze_path).read().withColumn("outcome", F.lit(ACCEPTED))
    )
    return (
        accepted_df.unionByName(
            StoredTable(spark, rejects_path).read(), allowMissingColumns=True
        )
        .groupBy("outcome", "issue_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("id").alias("distinct_ids"),
            total("loan_amnt").alias("requested"),
        )
    )


def start_merge(
    updates: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert a stream of loan versions into a merged bronze or silver table.

    The target table stores each loan's version, so the query is stateless and replays are idempotent.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        merge_updates(batch_df, target)

    return start(updates, merge_batch, checkpoint, interval)
