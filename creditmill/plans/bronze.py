"""Bronze ingestion: cast columns and add lineage, leaving the source data otherwise unchanged."""

from dataclasses import asdict, replace
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditmill.functions.parsing import is_digits
from creditmill.operators.ingestion import (
    Batch,
    require_declared_columns,
    to_bronze,
    with_issue_year,
)
from creditmill.plans.loads import CountedLoad, LoadReport
from creditmill.schemas import BRONZE, DECLARED_SCHEMA, to_ddl
from creditmill.sources.csv_export import read_export
from creditmill.sources.filesystem import Folder
from creditmill.sources.landing import list_deliveries, read_deliveries
from creditmill.sources.layers import cluster_by_year, open_layer, write_layer
from creditmill.workspace import checkpointed


def _build_counted_load(
    raw_df: DataFrame, batch: Batch, shuffle: bool = True
) -> CountedLoad:
    # Gzip files are not splittable, so cast after this shuffle to minimize work in the single reading task.
    df = cluster_by_year(with_issue_year(raw_df)) if shuffle else raw_df
    return CountedLoad(df, batch, keep=is_digits("id"))


def read_as_bronze(
    spark: SparkSession,
    source: str,
    batch: Batch,
    multi_line: bool = True,
    shuffle: bool = True,
) -> tuple[DataFrame, CountedLoad]:
    """Return a CSV export's loans in the bronze schema, and the `CountedLoad` that counts them during the write.

    Rows are clustered by issue year. If `shuffle` is False, they keep their input partitioning instead.
    """
    load = _build_counted_load(
        require_declared_columns(read_export(spark, source, multi_line)).select(
            *DECLARED_SCHEMA
        ),
        batch,
        shuffle,
    )
    return to_bronze(load.rows, PurePosixPath(source).name, batch), load


def ingest_export(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    multi_line: bool = True,
    table_format: str | None = None,
    built_from: str | None = None,
) -> LoadReport:
    """Overwrite the bronze table with the loans from a CSV export in a single pass.

    `built_from` identifies the version of the source and is stored in the table's notes with the load report.
    """
    loans, load = read_as_bronze(spark, source, Batch(), multi_line)
    write_layer(
        loans,
        target,
        lambda: asdict(load.report()) | {"built_from": built_from},
        table_format,
    )
    return load.report().logged(target)


def append_deliveries(spark: SparkSession, landing_dir: str, target: str) -> LoadReport:
    """Append loans, one per line, from each delivery in `landing_dir` that has not yet been loaded into bronze.

    Delivery names are committed atomically with their rows, so an interrupted run never loses or
    duplicates a delivery, and deliveries without loans are not reprocessed either.
    """
    batch = Batch()
    folder = Folder(spark, landing_dir)
    bronze = open_layer(spark, target)
    pending_df = checkpointed(
        list_deliveries(spark, folder).join(
            bronze.loaded_sources(), "name", "left_anti"
        )
    )
    pending_names = sorted(row.name for row in pending_df.collect())
    if not pending_names:
        bronze.create(StructType.fromDDL(to_ddl(BRONZE)))
        return LoadReport(batch.id, 0).logged(target)
    raw_df, header_count = read_deliveries(
        spark, folder, pending_names, list(DECLARED_SCHEMA)
    )
    load = _build_counted_load(raw_df, batch)
    bronze.append(to_bronze(load.rows, F.col("file_name"), batch), sources=pending_df)
    report = load.report()
    return replace(report, discarded_rows=report.discarded_rows - header_count).logged(
        target
    )
