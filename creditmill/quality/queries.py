"""Data quality reports over a data folder. Reports that take a `target` write their tables there."""

from pyspark.sql import DataFrame, SparkSession

from creditmill.operators.cleaning import clean_loans
from creditmill.quality import (
    deliveries,
    export_rows,
    gates,
    histories,
    monitoring,
    reconciliation,
    sampling,
)
from creditmill.sources.inputs import (
    export_lines,
    hardship_plans,
    loan_book,
    loan_export,
    loan_snapshots,
    loan_updates,
    settlements,
)
from creditmill.workspace import new_run_folder


def quality_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count the loan book rows that fail each quality rule. Each run is appended to the table at `target`."""
    return gates.check_silver(
        clean_loans(loan_book(spark, data_dir)),
        target or new_run_folder(spark, "quality-reports"),
    )


def quarantine(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split updates into `accepted` and `quarantined` tables under `target`, and list the quarantined updates."""
    quarantined = gates.quarantine_invalid_updates(
        loan_updates(spark, data_dir), target or new_run_folder(spark, "update-gate")
    )
    return quarantined.select("update_id", "id", "_batch_id", "failed_rules")


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export rows that ingestion rejects: subtotals and rows with malformed ids."""
    return export_rows.rejected_rows(loan_export(spark, data_dir))


def duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loans that appear more than once in the export, as exact duplicates or conflicting versions."""
    return export_rows.duplicate_ids(loan_export(spark, data_dir))


def reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines of each delivered file by ingestion outcome."""
    return deliveries.reject_audit(export_lines(spark, data_dir))


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivered header with the declared schema and the previous delivery."""
    return deliveries.header_drift(export_lines(spark, data_dir))


def multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble delivered loan records whose quoted fields span multiple lines."""
    return deliveries.multiline_records(export_lines(spark, data_dir))


def orphan_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List loan ids referenced by snapshots, hardship plans or settlements but missing from the loan book."""
    return reconciliation.orphan_loan_ids(
        loan_book(spark, data_dir),
        loan_updates(spark, data_dir),
        {
            "loan_snapshots": (loan_snapshots(spark, data_dir), "record_id"),
            "hardship_plans": (hardship_plans(spark, data_dir), "hardship_id"),
            "settlements": (settlements(spark, data_dir), "settlement_id"),
        },
    )


def balance_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List discrepancies between the loan book and the latest month-end snapshot."""
    return reconciliation.balance_reconciliation(
        loan_book(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def batch_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report freshness, redeliveries, missing statuses and volume for each batch of updates."""
    return monitoring.batch_monitor(loan_updates(spark, data_dir))


def snapshot_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, the gaps and invalid transitions in loan histories that would distort roll rates."""
    return histories.snapshot_history_audit(loan_snapshots(spark, data_dir))


def par_restatement(
    spark: SparkSession, data_dir: str, closing_day: int = histories.CLOSING_DAY
) -> DataFrame:
    """Show how late and corrected snapshots changed each month's portfolio at risk after it was reported."""
    return histories.par_restatement(loan_snapshots(spark, data_dir), closing_day)


def stratified_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible 1% sample of the loan book, stratified by issue year and delinquency bucket."""
    return sampling.stratified_sample(
        clean_loans(loan_book(spark, data_dir)), seed=seed
    )
