"""Report queries that run the models on a data directory. Queries that take a `target` write their tables under it."""

from pyspark.sql import DataFrame, SparkSession

from creditmill.models import anomalies, occupations, risk, segments
from creditmill.operators.cleaning import clean_loans
from creditmill.sources.inputs import loan_book, loan_export, loan_snapshots
from creditmill.workspace import new_run_folder


def charge_off_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict each exported loan's charge-off probability from the features available at origination."""
    return risk.charge_off_model(
        loan_export(spark, data_dir),
        target or new_run_folder(spark, "charge-off-model"),
    )


def recovery_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the principal recovery rate of each overdue or charged-off loan."""
    loans = clean_loans(loan_book(spark, data_dir))
    return risk.recovery_model(loans, target or new_run_folder(spark, "recovery-model"))


def cure_model(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Predict the next-month cure probability for each overdue loan and month."""
    loans = clean_loans(loan_book(spark, data_dir))
    snapshots = loan_snapshots(spark, data_dir)
    return risk.cure_model(
        loans, snapshots, target or new_run_folder(spark, "cure-model")
    )


def borrower_clusters(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign each loan to one of eight borrower segments using k-means."""
    return segments.cluster_borrowers(
        loan_book(spark, data_dir), target or new_run_folder(spark, "borrower-clusters")
    )


def occupation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute charge-off rates by occupation, normalizing typos, abbreviations and ranks in job titles."""
    return occupations.occupation_groups(loan_book(spark, data_dir))


def occupation_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mapping from job title to occupation, for review and for joining to other reports."""
    return occupations.occupation_titles(loan_book(spark, data_dir))


def application_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each loan for anomalous combinations of income, amount, occupation, credit score and debt."""
    return anomalies.score_application_anomalies(
        clean_loans(loan_book(spark, data_dir))
    )
