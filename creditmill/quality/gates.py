"""Data quality gates that block invalid data and persist the failures."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.errors import DataQualityError
from creditmill.operators.ingestion import Batch
from creditmill.operators.versions import deduplicate_by_key
from creditmill.quality.rules import (
    evaluate_rules,
    split_by_rules,
    silver_rules,
    update_rules,
)
from creditmill.sources.stored import StoredTable, overwrite_and_read


def check_silver(
    loans: DataFrame, history_path: str, required: Collection[str] = ()
) -> DataFrame:
    """Count the loans that fail each rule, append the report to the table at `history_path`, and return it.

    If a `required` rule fails, `DataQualityError` is raised after the report has been written.
    """
    run = Batch()
    table = StoredTable(loans.sparkSession, history_path, partition_by="run_id")
    results = evaluate_rules(loans, silver_rules(), unique=["id"])
    table.append(
        results.withColumns(
            {"checked_at": F.lit(run.started_at), "run_id": F.lit(run.id)}
        )
    )
    report = table.read([run.id]).select(*results.columns)
    if required:
        failure_counts = dict(report.select("rule_name", "failed_rows").collect())
        if unknown := set(required) - set(failure_counts):
            raise ValueError(
                f"Unknown rules {sorted(unknown)}; choose from {', '.join(sorted(failure_counts))}."
            )
        if violations := {
            name: failure_counts[name] for name in required if failure_counts[name]
        }:
            raise DataQualityError(f"Rows that break required rules: {violations}")
    return report


def quarantine_invalid_updates(updates: DataFrame, target: str) -> DataFrame:
    """Write deduplicated updates in full to `accepted` or `quarantined` under `target`, and return the latter."""
    valid_updates, invalid_updates = split_by_rules(updates, update_rules())
    overwrite_and_read(
        deduplicate_by_key(valid_updates, "update_id"), f"{target}/accepted"
    )
    return overwrite_and_read(
        deduplicate_by_key(invalid_updates, "update_id"), f"{target}/quarantined"
    )
