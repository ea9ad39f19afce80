"""End-to-end refresh from a CSV export to bronze, silver and the gold portfolio summary."""

import logging
from dataclasses import asdict

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from creditmill.errors import RowCountMismatchError
from creditmill.metrics.portfolio import portfolio_summary
from creditmill.operators.ingestion import Batch
from creditmill.plans.bronze import ingest_export
from creditmill.plans.loads import LoadReport
from creditmill.plans.silver import build_silver
from creditmill.sources.filesystem import fingerprint
from creditmill.sources.stored import StoredTable, read_table
from creditmill.workspace import checkpointed

log = logging.getLogger(__name__)

LAYERS = ("bronze", "silver", "gold")


def _publish_gold(
    spark: SparkSession, lake_path: str, table_format: str | None, built_from: str
) -> None:
    summary = checkpointed(portfolio_summary(read_table(spark, f"{lake_path}/silver")))
    gold_count, silver_count = summary.agg(
        F.count("*"), F.zeroifnull(F.sum("loans"))
    ).first()
    if (
        bronze_count := read_table(spark, f"{lake_path}/bronze").count()
    ) != silver_count:
        raise RowCountMismatchError(
            f"Gold was not published: bronze holds {bronze_count} loans and silver {silver_count}."
        )
    report = LoadReport(Batch().id, gold_count)
    gold = StoredTable(spark, f"{lake_path}/gold", table_format=table_format)
    gold.replace(summary, **asdict(report), built_from=built_from)
    report.logged(gold.path)


def refresh_lakehouse(
    spark: SparkSession,
    source: str,
    lake_path: str,
    *,
    through: str = "gold",
    force: bool = False,
    multi_line: bool = True,
    table_format: str | None = None,
) -> dict[str, dict]:
    """Refresh the layers under `lake_path` from the export, and return each layer's metadata.

    Each layer stores a fingerprint of its input files and is skipped if that is unchanged. An interrupted refresh
    therefore resumes where it stopped, rerunning on an unchanged export is a no-op, and loans appended to bronze
    propagate to silver and gold. `through` is the last layer to build; `force` also rebuilds up-to-date layers.
    """
    if through not in LAYERS:
        raise ValueError(f"The layers are {', '.join(LAYERS)}; there is no {through}.")
    steps = {
        "bronze": lambda **options: ingest_export(
            spark, source, f"{lake_path}/bronze", multi_line=multi_line, **options
        ),
        "silver": lambda **options: build_silver(
            spark, f"{lake_path}/bronze", f"{lake_path}/silver", **options
        ),
        "gold": lambda **options: _publish_gold(spark, lake_path, **options),
    }
    layer_metadata, table = {}, None
    for layer in LAYERS[: LAYERS.index(through) + 1]:
        input_fingerprint = table.fingerprint() if table else fingerprint(spark, source)
        table = StoredTable(spark, f"{lake_path}/{layer}", table_format=table_format)
        if force or table.notes.get("built_from") != input_fingerprint:
            steps[layer](table_format=table_format, built_from=input_fingerprint)
            table = StoredTable(spark, table.path)
        else:
            log.info("The %s layer of %s is up to date.", layer, lake_path)
        layer_metadata[layer] = table.notes
    return layer_metadata
