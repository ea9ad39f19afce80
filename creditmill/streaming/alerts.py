"""Collections alerts for loans that roll into a worse delinquency bucket at month end."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditmill.functions.status import DISTRESSED_STAGES, status_in
from creditmill.metrics.roll_rates import find_forward_rolls
from creditmill.operators.skew import in_sample, is_crowded
from creditmill.sources.stored import StoredTable, cluster_for_write
from creditmill.streaming.runner import start
from creditmill.streaming.sinks import (
    PERIOD_COLUMN,
    append_idempotent,
    open_monthly_table,
    to_period,
    shift_period,
)
from creditmill.workspace import checkpointed


def _append_to_history(
    history: StoredTable, batch_df: DataFrame, batch_id: int
) -> list[str]:
    """Append a micro-batch and return its periods. They are observed on write; only a replay needs a separate scan."""
    with_period = batch_df.withColumn(PERIOD_COLUMN, to_period("snapshot_date"))
    observation = Observation()
    periods = F.collect_set(PERIOD_COLUMN).alias("periods")
    if append_idempotent(
        history,
        cluster_for_write(with_period, PERIOD_COLUMN, ["id"]).observe(
            observation, periods
        ),
        batch_id,
    ):
        return observation.get["periods"]
    return with_period.agg(periods).first()["periods"]


def _get_affected_periods(batch_periods: Collection[str]) -> tuple[set[str], set[str]]:
    """Return the periods whose alerts a batch can change, and the periods required to recompute them."""
    affected_periods = {
        *batch_periods,
        *(shift_period(period, 1) for period in batch_periods),
    }
    return affected_periods, affected_periods | {
        shift_period(period, -1) for period in batch_periods
    }


def _detect_at_risk_ids_and_skew(
    snapshots: DataFrame, affected_periods: set[str]
) -> tuple[DataFrame, Column]:
    """Return the IDs of loans distressed in an affected period and the `is_crowded` skew predicate, in one pass."""
    is_distressed = F.col(PERIOD_COLUMN).isin(affected_periods) & status_in(
        *DISTRESSED_STAGES
    )
    loan_stats = checkpointed(
        snapshots.select(
            "id", is_distressed.alias("troubled"), in_sample().alias("sampled")
        )
        .filter("troubled OR sampled")
        .groupBy("id")
        .agg(
            F.bool_or("troubled").alias("troubled"), F.count_if("sampled").alias("hits")
        )
    )
    return loan_stats.filter("troubled").select("id"), is_crowded(
        loan_stats, hits="hits"
    )


def start_bucket_alerts(
    snapshots: DataFrame, target: str, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `alerts` table under `target`, with one row per loan and month in which its bucket worsened.

    An alert is created once both snapshots have arrived and is retracted if a correction invalidates it. Either
    can happen years later, so past snapshots are stored in the `history` table rather than in streaming state.
    Each micro-batch reads only its own and adjacent months, and recomputes alerts only for its own loans.
    """

    def update_alerts(batch_df: DataFrame, batch_id: int) -> None:
        history, alerts = (
            open_monthly_table(batch_df.sparkSession, f"{target}/{name}")
            for name in ("history", "alerts")
        )
        existing_periods = history.partitions()
        affected_periods, required_periods = _get_affected_periods(
            _append_to_history(history, batch_df, batch_id)
        )
        history_df = history.read(required_periods)
        at_risk_ids, is_skewed = _detect_at_risk_ids_and_skew(
            history_df, affected_periods
        )
        # New periods contain only this micro-batch's loans, so the join is needed only for existing periods.
        if affected_periods & existing_periods:
            at_risk_ids = checkpointed(
                at_risk_ids.join(batch_df.select("id").distinct(), "id")
            )
        alerts_df = (
            find_forward_rolls(history_df, only=at_risk_ids, crowded=is_skewed)
            .withColumn(PERIOD_COLUMN, to_period("report_month"))
            .filter(F.col(PERIOD_COLUMN).isin(affected_periods))
        )
        if alerts.exists:
            alerts_df = alerts_df.unionByName(
                alerts.read(affected_periods).join(at_risk_ids, "id", "left_anti")
            )
        alerts.replace_partitions(
            alerts_df.hint("rebalance", PERIOD_COLUMN), affected_periods
        )

    loan_states = snapshots.select(
        "record_id", "id", "snapshot_date", "loan_status", "out_prncp"
    )
    return start(loan_states, update_alerts, checkpoint, interval)
