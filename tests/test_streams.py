"""Streaming tests covering restarts between input batches and failures in the middle of a micro-batch."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from creditmill import schemas
from creditmill.plans.merge import initialize_merged_table
from creditmill.sources.stored import StoredTable, read_table
from creditmill.streaming.alerts import start_bucket_alerts
from creditmill.streaming.ingestion import (
    read_export_stream,
    ingestion_totals,
    start_bronze_ingest,
    start_merge,
)
from creditmill.streaming.monitors import start_feed_monitor, start_portfolio_at_risk
from creditmill.streaming.runner import read_parquet_stream
from creditmill.streaming.sinks import read_monthly_table
from tests.support import (
    book,
    get_physical_plan,
    snapshots,
    collect_sorted_tuples,
    updates,
    write_csv,
)


@pytest.fixture
def target(tmp_path) -> str:
    return f"{tmp_path}/target"


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to the feed and runs a stream from its checkpoint to process them."""

    def append_and_process(df, start_query, *args) -> None:
        df.write.mode("append").parquet(f"{tmp_path}/feed")
        stream_df = read_parquet_stream(spark, f"{tmp_path}/feed", dict(df.dtypes))
        start_query(stream_df, *args, f"{tmp_path}/checkpoint").awaitTermination()

    return append_and_process


def make_history_record(
    record_id: int,
    loan_id: str | None,
    month: int,
    status: str | None,
    balance: float = 100.0,
) -> dict:
    return {
        "record_id": record_id,
        "id": loan_id,
        "month": month,
        "loan_status": status,
        "out_prncp": balance,
    }


def test_crash_between_bronze_and_rejects_writes_does_not_duplicate_rows(
    spark, tmp_path, stop_publishing
):
    bronze_path = f"{tmp_path}/bronze"
    rejects_path = f"{tmp_path}/rejects"

    def run_ingest() -> None:
        stream_df = read_export_stream(spark, f"{tmp_path}/landing")
        start_bronze_ingest(
            stream_df, bronze_path, rejects_path, f"{tmp_path}/checkpoint"
        ).awaitTermination()

    loan = {"id": "1", "issue_d": "Dec-2018", "loan_amnt": "100"}
    write_csv(
        tmp_path / "landing/a.csv", [loan, {"id": "Subtotal", "loan_amnt": "1,000"}]
    )
    with stop_publishing("rejects", StreamingQueryException):
        run_ingest()
    write_csv(tmp_path / "landing/b.csv.gz", [loan, {"loan_amnt": "7"}])
    run_ingest()
    assert collect_sorted_tuples(
        ingestion_totals(spark, bronze_path, rejects_path)
    ) == [
        ("accepted", "2018", 2, 1, 200),
        ("non_numeric_id", None, 1, 1, 0),
        ("null_id", None, 1, 0, 7),
    ]
    assert read_table(spark, bronze_path).dtypes == list(schemas.BRONZE.items())
    assert collect_sorted_tuples(read_table(spark, bronze_path), "_source_file") == [
        ("a.csv",),
        ("b.csv.gz",),
    ]
    assert (
        '"loan_amnt":"1,000"'
        in read_table(spark, rejects_path).filter("id = 'Subtotal'").first().raw_row
    )


def test_late_update_does_not_overwrite_newer_version(spark, deliver, target):
    initialize_merged_table(
        book(spark, {"id": "1", "loan_status": "Current"}), target, "silver"
    )
    deliver(
        updates(
            spark, {"update_id": 1, "day": 90, "id": "1", "loan_status": "Default"}
        ),
        start_merge,
        target,
    )
    deliver(
        updates(
            spark, {"update_id": 2, "day": 1, "id": "1"}, {"update_id": 3, "id": "2"}
        ),
        start_merge,
        target,
    )
    loans = read_table(spark, target)
    assert collect_sorted_tuples(loans, "id", "update_id", "delinquency_bucket") == [
        ("1", 1, "default"),
        ("2", 3, "unknown"),
    ]
    assert set(schemas.SILVER) <= set(loans.columns)


def test_alerts_reflect_late_rows_and_corrections(
    spark, deliver, target, stop_publishing
):
    def run_alerts(*records: dict) -> list[tuple]:
        deliver(snapshots(spark, *records), start_bucket_alerts, target)
        alerts = read_monthly_table(spark, f"{target}/alerts")
        return collect_sorted_tuples(
            alerts, "id", "report_month", "from_bucket", "to_bucket", "record_id"
        )

    first_batch = [
        make_history_record(1, "a", 1, "Current"),
        make_history_record(2, "a", 2, "Default"),
        make_history_record(4, "b", 9, "Charged Off"),
    ]
    assert run_alerts(*first_batch) == [
        ("a", date(2018, 2, 1), "current", "default", 2)
    ]
    with stop_publishing("alerts", StreamingQueryException):
        run_alerts(
            make_history_record(5, "a", 1, None),
            make_history_record(3, "b", 8, "Fully Paid"),
        )
    assert run_alerts(*first_batch) == [
        ("b", date(2018, 9, 1), "current", "charged_off", 4)
    ]


def test_alerts_ignore_empty_batches_duplicates_and_invalid_rows(
    spark, deliver, target
):
    def run_alerts(*records: dict) -> list[tuple]:
        deliver(snapshots(spark, *records), start_bucket_alerts, target)
        return collect_sorted_tuples(
            read_monthly_table(spark, f"{target}/alerts"),
            "id",
            "report_month",
            "record_id",
        )

    # The rows with a null date or id are synthetic test data.
    null_date_row = make_history_record(1, "a", 1, "Charged Off") | {
        "snapshot_date": None
    }
    null_id_rows = [
        make_history_record(2, None, 1, "Current"),
        make_history_record(3, None, 2, "Default"),
    ]
    december_row = make_history_record(4, "a", 12, "Current") | {
        "snapshot_date": date(2017, 12, 31)
    }
    duplicate_rows = [
        make_history_record(5, "a", 1, "Default"),
        make_history_record(6, "b", 1, "Current"),
        make_history_record(7, "b", 2, "Default"),
    ] * 2
    expected_alerts = [("a", date(2018, 1, 1), 5), ("b", date(2018, 2, 1), 7)]
    assert run_alerts() == run_alerts(null_date_row) == []
    assert (
        run_alerts(null_date_row, *null_id_rows, *duplicate_rows) == expected_alerts[1:]
    )
    assert (
        run_alerts(december_row, make_history_record(8, "c", 2, None), *null_id_rows)
        == run_alerts()
        == expected_alerts
    )


def test_alerts_read_new_month_once_and_late_rows_twice(spark, deliver, target):
    queries = []

    def start_and_track_query(*args):
        queries.append(start_bucket_alerts(*args))
        return queries[-1]

    for row in (
        make_history_record(1, "a", 1, "Default"),
        make_history_record(2, "a", 2, "Default"),
        make_history_record(3, "a", 1, "Current"),
    ):
        deliver(snapshots(spark, row), start_and_track_query, target)
    assert collect_sorted_tuples(
        read_monthly_table(spark, f"{target}/alerts"), "id", "record_id"
    ) == [("a", 2)]
    assert [
        sum(progress.numInputRows for progress in query.recentProgress)
        for query in queries
    ] == [1, 1, 2]


def test_alerts_preaggregate_skewed_key_without_skew_detection_pass(
    spark, deliver, target, monkeypatch, as_if_large
):
    plans, original_stage = [], StoredTable.stage
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_stage(table, df),
    )
    monkeypatch.delattr("creditmill.operators.snapshots.is_crowded")
    skewed_batch = [
        make_history_record(i, "a", 1 + i % 2, "Default" if i % 2 else "Current")
        for i in range(30)
    ]
    for batch in (
        skewed_batch,
        [
            make_history_record(30, "b", 1, "Current"),
            make_history_record(31, "b", 2, "Default"),
        ],
    ):
        deliver(snapshots(spark, *batch), start_bucket_alerts, target)
        assert "partial_max_by" in plans[-1]
    assert collect_sorted_tuples(
        read_monthly_table(spark, f"{target}/alerts"), "id", "record_id"
    ) == [("a", 29), ("b", 31)]


def test_feed_monitor_counts_update_once_per_sliding_window(
    spark, deliver, target, configure
):
    configure("spark.sql.session.timeZone", "America/Los_Angeles")
    overdue_update = {
        "update_id": 1,
        "id": "1",
        "loan_status": "Default",
        "out_prncp": 50.0,
    }
    next_year_update = {"update_id": 2, "id": "2", "day": 400, "addr_state": "QA"}
    deliver(
        updates(spark, overdue_update, next_year_update), start_feed_monitor, target
    )
    deliver(
        updates(spark, overdue_update, overdue_update | {"update_id": 3}),
        start_feed_monitor,
        target,
    )
    totals = read_monthly_table(spark, target).filter("addr_state IS NULL")
    windows = collect_sorted_tuples(
        totals, "window_start", "updates", "overdue_balance"
    )
    assert windows == [
        (date(2018, 12, 26) + timedelta(days), 2, 100) for days in range(7)
    ]


def test_streaming_portfolio_at_risk_uses_latest_snapshot_per_loan(
    spark, deliver, target, stop_publishing
):
    loans = book(
        spark,
        {"id": "a", "grade": "A"},
        {"id": "a", "grade": "A"},
        {"id": "b", "grade": "A"},
    )

    def run_portfolio_at_risk(*records: dict) -> list[tuple]:
        deliver(snapshots(spark, *records), start_portfolio_at_risk, loans, target)
        return collect_sorted_tuples(
            read_table(spark, f"{target}/risk"), "grade", "open_loans", "par31"
        )

    first_batch = [
        make_history_record(1, "a", 5, "Current", 300.0),
        make_history_record(2, "b", 5, "Default"),
        make_history_record(3, "unbooked", 5, "Current"),
    ]
    assert run_portfolio_at_risk(*first_batch) == [(None, 1, 0), ("A", 2, 0.25)]
    with stop_publishing("risk", StreamingQueryException):
        run_portfolio_at_risk(make_history_record(4, "unbooked", 6, "Fully Paid"))
    assert run_portfolio_at_risk(make_history_record(5, "a", 4, "Default")) == [
        ("A", 2, 0.25)
    ]


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    stream_df = read_export_stream(
        spark, f"{tmp_path}/landing", list(schemas.DECLARED_SCHEMA)
    )
    write_csv(tmp_path / "landing/a.csv", [{"id": "1"}])
    query = start_bronze_ingest(
        stream_df,
        f"{tmp_path}/bronze",
        f"{tmp_path}/rejects",
        f"{tmp_path}/checkpoint",
        "1 second",
    )
    try:
        query.processAllAvailable()
        assert query.isActive
        assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/bronze"), "id") == [
            ("1",)
        ]
    finally:
        query.stop()
