"""Tests for the bronze, silver and gold jobs on synthetic files, including interrupted runs and reruns."""

import time
import uuid
from datetime import date

import pytest

from creditmill import schemas
from creditmill.errors import CopyMismatchError, RowCountMismatchError
from creditmill.operators.ingestion import Batch
from creditmill.operators.queries import ingest_metadata, silver_metadata
from creditmill.plain_sql import with_shared_ctes
from creditmill.plans.bronze import append_deliveries, ingest_export
from creditmill.plans.gold import GOLD_TABLES, publish_gold
from creditmill.plans.migration import migrate_layer
from creditmill.plans.month_end import load_month, publish_roll_rates
from creditmill.plans.refresh import refresh_lakehouse
from creditmill.plans.silver import backfill_years, build_silver, cleaning_summary
from creditmill.sources.stored import StoredTable, read_table
from tests.support import assert_same_table, run_sql, collect_sorted_tuples, write_csv

HEADER = ["loan_desc", *reversed(schemas.DECLARED_SCHEMA)]
LOAN = {
    "term": " 36 months",
    "funded_amnt": "1000",
    "annual_inc": "3e5",
    "loan_status": "Current",
    "out_prncp": "400",
}
EXPORT_ROWS = [
    LOAN | {"id": "1", "issue_d": "Dec-2018", "loan_desc": 'two lines,\n"quoted"'},
    LOAN
    | {
        "id": "2",
        "issue_d": "Mar-2015",
        "funded_amnt": "1,000",
        "loan_status": "Default",
    },
    LOAN | {"id": "3", "annual_inc": "110000000"},
    {"id": "Subtotal: 3000"},
    LOAN,
]


@pytest.fixture
def export(tmp_path) -> str:
    return write_csv(tmp_path / "loans.csv.gz", EXPORT_ROWS, HEADER)


@pytest.fixture
def bronze(spark, export, tmp_path) -> str:
    ingest_export(spark, export, f"{tmp_path}/bronze")
    return f"{tmp_path}/bronze"


@pytest.fixture
def silver(spark, bronze, tmp_path) -> str:
    build_silver(spark, bronze, f"{tmp_path}/silver", batch=Batch("initial"))
    return f"{tmp_path}/silver"


def test_bronze_casts_columns_by_name_and_overwrites_on_rerun(spark, export, bronze):
    report = ingest_export(spark, export, bronze)
    loans_df = read_table(spark, bronze)
    assert (report.written_rows, report.discarded_rows) == (3, 2)
    assert loans_df.dtypes == list(schemas.BRONZE.items())
    assert collect_sorted_tuples(spark.read.parquet(bronze)) == collect_sorted_tuples(
        loans_df
    )
    assert collect_sorted_tuples(loans_df, "id", "funded_amnt", "issue_year") == [
        ("1", 1000, "2018"),
        ("2", None, "2015"),
        ("3", 1000, "unknown"),
    ]
    lineage = set(collect_sorted_tuples(loans_df, "term", "_source_file", "_batch_id"))
    assert lineage == {(" 36 months", "loans.csv.gz", str(uuid.UUID(report.batch_id)))}


@pytest.mark.parametrize(
    "multi_line, discarded, year", [(True, 0, "2018"), (False, 1, "unknown")]
)
def test_embedded_newline_splits_record_only_when_multi_line_is_disabled(
    spark, tmp_path, multi_line, discarded, year
):
    export = write_csv(
        tmp_path / "loans.csv",
        [{"id": "1", "title": "two\nlines", "issue_d": "Dec-2018"}],
    )
    assert (
        ingest_export(
            spark, export, f"{tmp_path}/bronze", multi_line=multi_line
        ).discarded_rows
        == discarded
    )
    assert collect_sorted_tuples(
        read_table(spark, f"{tmp_path}/bronze"), "id", "issue_year"
    ) == [("1", year)]


def test_header_only_export_produces_empty_layers(spark, tmp_path):
    layer_metadata = refresh_lakehouse(
        spark, write_csv(tmp_path / "empty.csv", []), f"{tmp_path}/lake"
    )
    assert [metadata["written_rows"] for metadata in layer_metadata.values()] == [
        0,
        0,
        0,
    ]


def test_layers_support_partitioned_parquet_and_orc(spark, export, tmp_path):
    ingest_export(spark, export, f"{tmp_path}/bronze", table_format="parquet")
    assert (
        build_silver(
            spark, f"{tmp_path}/bronze", f"{tmp_path}/silver", table_format="orc"
        ).written_rows
        == 3
    )
    assert collect_sorted_tuples(
        spark.read.orc(f"{tmp_path}/silver/issue_year=2015"), "delinquency_bucket"
    ) == [("default",)]
    publish_gold(spark, f"{tmp_path}/silver", f"{tmp_path}/gold", ["portfolio_summary"])
    assert (
        collect_sorted_tuples(
            read_table(spark, f"{tmp_path}/gold/portfolio_summary"), "loans"
        )
        == [(1,)] * 3
    )


def test_silver_adds_derived_columns(spark, silver):
    loans_df = read_table(spark, silver)
    assert loans_df.dtypes == list(schemas.SILVER.items())
    assert collect_sorted_tuples(
        loans_df,
        "id",
        "issue_d_parsed",
        "term_months",
        "delinquency_bucket",
        "annual_inc_clean",
    ) == [
        ("1", date(2018, 12, 1), 36, "current", 3e5),
        ("2", date(2015, 3, 1), 36, "default", 3e5),
        ("3", None, 36, "current", None),
    ]


def test_interrupted_silver_run_preserves_previous_table(
    spark, bronze, silver, stop_publishing
):
    with stop_publishing("silver"):
        build_silver(spark, bronze, silver)
    assert (
        collect_sorted_tuples(read_table(spark, silver), "_silver_batch_id")
        == [("initial",)] * 3
    )


def test_silver_build_fails_when_bronze_is_unpublished(
    spark, export, tmp_path, stop_publishing
):
    with stop_publishing("bronze"):
        ingest_export(spark, export, f"{tmp_path}/bronze")
    with pytest.raises(FileNotFoundError, match="No table has been published"):
        build_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver")


def test_backfill_reads_and_overwrites_only_selected_partitions(
    spark, bronze, silver, tmp_path
):
    for file in tmp_path.glob("bronze/issue_year=2018/*.parquet"):
        file.write_text("Damaged on purpose: reading this year would fail.")
    for _ in range(2):
        backfill_years(
            spark,
            bronze,
            silver,
            ["2015", "1999"],
            income_limit=250_000,
            batch=Batch("backfill"),
        )
    assert collect_sorted_tuples(cleaning_summary(read_table(spark, silver))) == [
        ("2015", "backfill", 1, 1, 0),
        ("2018", "initial", 1, 0, 1),
        ("unknown", "initial", 1, 1, 0),
    ]


def test_gold_tables_are_built_from_stored_silver(spark, silver, tmp_path):
    publish_gold(spark, silver, f"{tmp_path}/gold")
    assert all(
        StoredTable(spark, f"{tmp_path}/gold/{name}").exists for name in GOLD_TABLES
    )
    total_row = (
        read_table(spark, f"{tmp_path}/gold/portfolio_at_risk")
        .filter("is_total")
        .first()
    )
    assert (total_row.open_balance, total_row.balance_31) == (1200, 400)


def test_refresh_resumes_after_interruption_and_rebuilds_only_stale_layers(
    spark, export, tmp_path, stop_publishing
):
    lake_path = f"{tmp_path}/lake"
    with stop_publishing("silver"):
        refresh_lakehouse(spark, export, lake_path)
    initial_bronze_metadata = StoredTable(spark, f"{lake_path}/bronze").notes
    layer_metadata = refresh_lakehouse(spark, export, lake_path)
    assert layer_metadata["bronze"] == initial_bronze_metadata
    assert collect_sorted_tuples(
        read_table(spark, f"{lake_path}/gold"),
        "issue_year",
        "loans",
        "undated",
        "income_outliers",
    ) == [
        ("2015", 1, 0, 0),
        ("2018", 1, 0, 0),
        ("unknown", 1, 1, 1),
    ]
    assert refresh_lakehouse(spark, export, lake_path) == layer_metadata
    write_csv(tmp_path / "loans.csv.gz", EXPORT_ROWS[:1], HEADER)
    assert [
        metadata["written_rows"]
        for metadata in refresh_lakehouse(spark, export, lake_path).values()
    ] == [1, 1, 1]


def test_refresh_after_backfill_rebuilds_only_gold(spark, export, tmp_path):
    lake_path = f"{tmp_path}/lake"
    refresh_lakehouse(spark, export, lake_path)
    backfill_years(
        spark, f"{lake_path}/bronze", f"{lake_path}/silver", ["2015"], income_limit=100
    )
    refresh_lakehouse(spark, export, lake_path)
    assert (
        read_table(spark, f"{lake_path}/gold")
        .filter("issue_year = '2015'")
        .first()
        .income_outliers
        == 1
    )


def test_refresh_propagates_bronze_appends_to_downstream_layers(
    spark, export, tmp_path
):
    lake_path = f"{tmp_path}/lake"
    refresh_lakehouse(spark, export, lake_path, table_format="orc")
    write_csv(tmp_path / "landing/late.csv", [LOAN | {"id": "8"}, LOAN | {"id": "9"}])
    append_deliveries(spark, f"{tmp_path}/landing", f"{lake_path}/bronze")
    refresh_lakehouse(spark, export, lake_path)
    bronze_df, silver_df, gold_df = (
        spark.read.orc(f"{lake_path}/{layer}") for layer in ("bronze", "silver", "gold")
    )
    assert (
        bronze_df.count()
        == silver_df.count()
        == sum(row.loans for row in gold_df.collect())
        == 5
    )


def test_two_monthly_exports_produce_roll_rate_matrix(spark, tmp_path):
    def load_snapshot(month: int, *statuses: str) -> None:
        loans = [
            LOAN | {"id": str(loan_id), "loan_status": status}
            for loan_id, status in enumerate(statuses)
        ]
        source_path = write_csv(
            tmp_path / "export.csv", [*loans, *loans[:1], {"id": "Subtotal"}]
        )
        load_month(
            spark, source_path, date(2019, month, 1), f"{tmp_path}/snapshots", "orc"
        )

    load_snapshot(2, "Default", "Default", "Default")
    load_snapshot(1, "Current", "Current", "Default")
    load_snapshot(2, "Current", "Late (16-30 days)", "Charged Off", "Current")
    roll_rates_df = publish_roll_rates(
        spark, f"{tmp_path}/snapshots", f"{tmp_path}/gold"
    )
    assert collect_sorted_tuples(roll_rates_df) == [
        (date(2019, 2, 1), "current", "current", 1, 400, 0.5, 0.5),
        (date(2019, 2, 1), "current", "late_early", 1, 400, 0.5, 0.5),
        (date(2019, 2, 1), "default", "charged_off", 1, 400, 1, 1),
    ]


def test_monthly_load_handles_empty_exports_and_null_or_duplicate_ids(spark, tmp_path):
    # Synthetic dirty rows: a null ID, a duplicate ID and missing fields.
    dirty_rows = [LOAN, LOAN | {"id": "1"}, LOAN | {"id": "1"}, {"id": "2"}]
    reports = []
    for month, rows in enumerate([dirty_rows, dirty_rows, []], 1):
        write_csv(tmp_path / f"{month}/a.csv.gz", rows)
        write_csv(tmp_path / f"{month}/b.csv.gz", [])
        reports.append(
            load_month(
                spark,
                f"{tmp_path}/{month}/*.gz",
                date(2019, month, 1),
                f"{tmp_path}/snapshots",
            )
        )
    assert [(report.written_rows, report.discarded_rows) for report in reports] == [
        (3, 1),
        (3, 1),
        (0, 0),
    ]
    assert collect_sorted_tuples(
        publish_roll_rates(spark, f"{tmp_path}/snapshots", f"{tmp_path}/gold")
    ) == [
        (date(2019, 2, 1), "current", "current", 1, 400, 1, 1),
        (date(2019, 2, 1), "unknown", "unknown", 1, 0, 1, None),
    ]


def test_migration_publishes_only_exact_copy(spark, silver, tmp_path, monkeypatch):
    target_path = f"{tmp_path}/copy"
    original_stage = StoredTable.stage
    migrate_layer(spark, silver, target_path, "orc")
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df: original_stage(table, df.fillna("", ["grade"])),
    )
    with pytest.raises(CopyMismatchError):
        migrate_layer(spark, silver, target_path, "orc")
    assert collect_sorted_tuples(
        spark.read.orc(target_path), *schemas.SILVER
    ) == collect_sorted_tuples(read_table(spark, silver))


def test_gold_is_not_published_on_silver_row_count_mismatch(spark, export, tmp_path):
    lake_path = f"{tmp_path}/lake"
    refresh_lakehouse(spark, export, lake_path, through="silver")
    silver_table = StoredTable(spark, f"{lake_path}/silver")
    silver_table.replace_partitions(silver_table.read().limit(0), ["2015"])
    with pytest.raises(RowCountMismatchError):
        refresh_lakehouse(spark, export, lake_path)
    assert not StoredTable(spark, f"{lake_path}/gold").exists


def test_each_delivery_is_ingested_exactly_once_using_its_own_header(
    spark, tmp_path, stop_publishing
):
    landing_dir = tmp_path / "landing"
    bronze = f"{tmp_path}/bronze"

    def ingest() -> tuple[int, int]:
        report = append_deliveries(spark, str(landing_dir), bronze)
        return report.written_rows, report.discarded_rows

    assert ingest() == (0, 0)
    write_csv(
        landing_dir / "full [1].csv.gz",
        [{"id": "1", "grade": "A", "dti": "5"}, {"id": "Subtotal"}],
    )
    (landing_dir / "header only.csv").write_text("id,grade\n")
    assert ingest() == (1, 1)
    (landing_dir / "100% other+.csv").write_bytes(
        b'grade,new,id\r\n"B, ""or"" C",x,2,surplus\r\n\r\nshort\r\n'
    )
    (landing_dir / "_uploading.csv").write_text("id\n3\n")
    with stop_publishing("bronze"):
        ingest()
    assert [ingest(), ingest()] == [(1, 1), (0, 0)]
    assert collect_sorted_tuples(
        read_table(spark, bronze), "id", "grade", "dti", "_source_file"
    ) == [
        ("1", "A", 5, "full [1].csv.gz"),
        ("2", 'B, "or" C', None, "100% other+.csv"),
    ]


def test_overwriting_bronze_resets_ingested_file_tracking(
    spark, export, bronze, tmp_path
):
    write_csv(tmp_path / "landing/late.csv", [LOAN | {"id": "8"}])
    for _ in range(2):
        assert append_deliveries(spark, f"{tmp_path}/landing", bronze).written_rows == 1
        ingest_export(spark, export, bronze)
    assert spark.read.parquet(bronze).count() == 3


def test_strips_carriage_return_only_from_crlf_line_ending(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/a.csv").write_bytes(b"id,grade\r\n1,A\r\r\n")
    append_deliveries(spark, f"{tmp_path}/landing", f"{tmp_path}/bronze")
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/bronze"), "grade") == [
        ("A\r",)
    ]


def test_delivery_header_applies_to_all_input_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "1000")
    write_csv(
        tmp_path / "landing/long.csv",
        [{"id": n, "dti": n} for n in range(1000)],
        ["dti", "id"],
    )
    report = append_deliveries(spark, f"{tmp_path}/landing", f"{tmp_path}/bronze")
    assert (report.written_rows, report.discarded_rows) == (1000, 0)
    assert (
        read_table(spark, f"{tmp_path}/bronze").filter("double(id) = dti").count()
        == 1000
    )


@pytest.mark.parametrize(
    "report, instant, batch_id, rest",
    [
        (
            ingest_metadata,
            "_ingested_at",
            "_batch_id",
            "SELECT id, 'loan_export.parquet' AS _source_file FROM exported_loans",
        ),
        (
            silver_metadata,
            "_silver_processed_at",
            "_silver_batch_id",
            "SELECT id, COLUMNS('^_') FROM loan_book",
        ),
    ],
    ids=["ingest_metadata", "silver_metadata"],
)
def test_all_loans_share_one_new_batch_id_and_timestamp_per_run(
    spark, sample_dir, report, instant, batch_id, rest
):
    start_time = time.time()
    metadata_df = report(spark, sample_dir)
    assert_same_table(
        metadata_df.drop(instant, batch_id), run_sql(with_shared_ctes(rest), sample_dir)
    )
    [(epoch_seconds, batch_uuid)] = (
        metadata_df.selectExpr(f"double({instant})", batch_id).distinct().collect()
    )
    assert (
        start_time - 1 < epoch_seconds < time.time()
        and uuid.UUID(batch_uuid).version == 4
    )
    assert report(spark, sample_dir).first()[batch_id] != batch_uuid
