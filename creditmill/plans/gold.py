"""Publishing of the dashboard's gold tables from the stored silver layer."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from creditmill.metrics import (
    borrowers,
    cash_flows,
    origination,
    portfolio,
    recoveries,
    vintages,
)
from creditmill.schemas import SILVER
from creditmill.sources.layers import read_layer
from creditmill.sources.stored import StoredTable

GOLD_TABLES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "portfolio_summary": portfolio.portfolio_summary,
    "portfolio_cube": portfolio.portfolio_cube,
    "portfolio_at_risk": portfolio.portfolio_at_risk,
    "bucket_flow": portfolio.bucket_flow,
    "segment_performance": portfolio.segment_performance,
    "cohort_performance": portfolio.cohort_performance,
    "origination_volume": origination.origination_volume,
    "origination_mix": origination.origination_mix,
    "vintage_curve": vintages.vintage_curve,
    "vintage_loss_curve": vintages.vintage_loss_curve,
    "recovery_rate": recoveries.recovery_rate,
    "scheduled_runoff": cash_flows.scheduled_runoff,
    "borrower_profile": borrowers.borrower_profile,
}


def publish_gold(
    spark: SparkSession,
    source: str,
    target: str,
    tables: Collection[str] = tuple(GOLD_TABLES),
    table_format: str | None = None,
) -> None:
    """Overwrite the selected `GOLD_TABLES` under `target`, building all from the same silver table version."""
    if unknown := set(tables) - set(GOLD_TABLES):
        raise ValueError(
            f"Unknown gold tables {sorted(unknown)}; choose from {', '.join(GOLD_TABLES)}."
        )
    silver = read_layer(spark, source, SILVER)
    for name in tables:
        StoredTable(spark, f"{target}/{name}", table_format=table_format).replace(
            GOLD_TABLES[name](silver)
        )
