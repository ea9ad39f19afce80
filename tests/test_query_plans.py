"""Query plan tests for pruning, predicate pushdown, and the number and width of shuffles."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from creditmill.metrics import queries as metrics
from creditmill.operators.cleaning import to_silver
from creditmill.operators.ingestion import Batch, with_issue_year
from creditmill.operators.snapshots import loan_histories
from creditmill.operators.versions import latest_versions
from creditmill.plans.merge import merge_updates, initialize_merged_table
from creditmill.plans.month_end import load_month
from creditmill.profiling import queries as profiling
from creditmill.sources.csv_export import is_evenly_split
from creditmill.sources.inputs import loan_book
from creditmill.sources.layers import open_layer
from creditmill.sources.stored import StoredTable, read_table
from creditmill.workspace import checkpointed
from tests.support import (
    book,
    get_physical_plan,
    collect_sorted_tuples,
    updates,
    write_csv,
)


def shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def count_shuffles_with_column(column: str, plan: str) -> int:
    return len(
        re.findall(rf"^\(\d+\) Exchange\nInput.*\b{column}#", plan, re.MULTILINE)
    )


def get_scanned_columns(plan: str) -> set[str]:
    return set(
        re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: struct(<.*>)", plan)))
    )


def test_portfolio_at_risk_prunes_columns_and_pushes_down_status_filter(
    spark, sample_dir
):
    plan = get_physical_plan(metrics.portfolio_at_risk(spark, sample_dir))
    assert get_scanned_columns(plan) == {"grade", "loan_status", "out_prncp"}
    assert "PushedFilters: [In(loan_status" in plan


def test_cleaning_does_not_shuffle(spark, sample_dir):
    assert (
        shuffles(get_physical_plan(to_silver(loan_book(spark, sample_dir), Batch())))
        == 0
    )


def test_roll_rate_matrix_prunes_columns_and_shuffles_by_id_once(spark, sample_dir):
    plan = get_physical_plan(metrics.roll_rate_matrix(spark, sample_dir))
    assert get_scanned_columns(plan) == {
        "record_id",
        "id",
        "snapshot_date",
        "loan_status",
        "out_prncp",
    }
    assert plan.count("hashpartitioning(id#") == 1
    assert "Join" not in plan


def test_loan_histories_preaggregates_skewed_key_before_shuffle(spark):
    loan_id = F.expr("if(record_id % 3 = 0, 'crowded', string(record_id))")
    feed = (
        spark.range(150_000)
        .toDF("record_id")
        .withColumns({"id": loan_id, "snapshot_date": F.current_date()})
    )
    plan = get_physical_plan(
        loan_histories(
            feed.withColumns({"loan_status": F.lit("Current"), "out_prncp": F.lit(1.0)})
        )
    )
    assert "partial_max_by" in plan


def test_history_join_shuffles_only_loan_book(spark, sample_dir, as_if_large):
    baseline_shuffles = shuffles(
        get_physical_plan(metrics.net_charge_off_rate(spark, sample_dir))
    )
    assert (
        shuffles(get_physical_plan(metrics.roll_rates_by_grade(spark, sample_dir)))
        == baseline_shuffles + 1
    )


@pytest.mark.parametrize(
    "report",
    [
        metrics.origination_mix,
        metrics.origination_mix_drift,
        metrics.segment_performance,
        metrics.vintage_curve,
        metrics.balance_rollforward,
        profiling.column_profile,
        profiling.missing_rate_by_year,
        profiling.cast_loss_report,
    ],
    ids=lambda report: report.__name__,
)
def test_report_uses_single_scan(spark, sample_dir, report):
    assert get_physical_plan(report(spark, sample_dir)).count("ReadSchema") == 1


def test_top_values_applies_partial_limit_before_ranking(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        profiling.top_values(spark, sample_dir)
    )


def test_issue_year_filter_prunes_partitions(spark, tmp_path):
    layer = open_layer(spark, str(tmp_path))
    layer.replace(with_issue_year(book(spark, {"id": "1", "issue_d": "Dec-2018"})))
    assert re.search(
        r"PartitionFilters: \[.*issue_year.*2015",
        get_physical_plan(layer.read().filter("issue_year = '2015'")),
    )


@pytest.mark.parametrize(("in_first_file", "expected_shuffles"), [(10, 0), (5000, 1)])
def test_load_month_shuffles_only_when_file_sizes_are_skewed(
    spark, tmp_path, monkeypatch, in_first_file, expected_shuffles
):
    # These loans are synthetic test data.
    ids_by_file = [
        [f"{part}{i}" for i in range(10 if part else in_first_file)]
        for part in range(4)
    ]
    for part, ids in enumerate(ids_by_file):
        loans = [
            {"id": loan_id, "issue_d": "Mar-2015", "loan_status": "Default"}
            for loan_id in [*ids, "Subtotal"]
        ]
        write_csv(tmp_path / "export" / f"{part}.csv.gz", loans)
    plans, original_stage = [], StoredTable.stage
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_stage(table, df),
    )
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", len(ids_by_file))

    report = load_month(
        spark, f"{tmp_path}/export", date(2019, 2, 1), f"{tmp_path}/snapshots"
    )
    expected = sorted(
        (loan_id, "2015", "default", date(2019, 2, 28))
        for ids in ids_by_file
        for loan_id in ids
    )
    stored_df = read_table(spark, f"{tmp_path}/snapshots")
    assert (
        collect_sorted_tuples(
            stored_df, "id", "issue_year", "delinquency_bucket", "snapshot_date"
        )
        == expected
    )
    assert (report.written_rows, report.discarded_rows) == (
        len(expected),
        len(ids_by_file),
    )
    assert list(map(shuffles, plans)) == [expected_shuffles]


def test_is_evenly_split_does_not_trigger_spark_job(spark, tmp_path, monkeypatch):
    visible_files = {
        "even/a.csv": 10,
        "even/b.csv": 10,
        "even/c.csv": 10,
        "even/empty.csv": 0,
        "uneven/d.csv": 500,
    }
    nested_files = {f"nested/part={part}/a.csv": 10 for part in range(3)}
    hidden_files = {
        "even/_manifest": 500,
        "even/.a.csv.tmp": 500,
        "even/_temporary/e.csv": 500,
        "none/_SUCCESS": 0,
    }
    for name, size in (visible_files | nested_files | hidden_files).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("x" * size)
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 4)
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    initial_job_count = get_job_count()

    for path in ("even", "even/*.csv*", "even/[abc].csv", "nested"):
        assert is_evenly_split(spark, f"{tmp_path}/{path}"), path
    # Spark reads a hidden directory if the glob pattern matches it directly.
    for path in ("even/*", "{even,uneven}", "even/a.csv", "even/empty.csv", "none"):
        assert not is_evenly_split(spark, f"{tmp_path}/{path}"), path
    assert get_job_count() == initial_job_count


def test_initialize_merged_table_ranks_only_duplicates_and_cleans_after_shuffle(
    spark, tmp_path, monkeypatch
):
    ranked_ids = []
    plans = []
    original_stage = StoredTable.stage

    def latest_versions_spy(versions_df):
        ranked_ids.extend(collect_sorted_tuples(versions_df, "id"))
        return latest_versions(versions_df)

    monkeypatch.setattr("creditmill.plans.merge.latest_versions", latest_versions_spy)
    monkeypatch.setattr(
        StoredTable,
        "stage",
        lambda table, df: plans.append(get_physical_plan(df))
        or original_stage(table, df),
    )
    initialize_merged_table(
        book(spark, *[{"id": loan_id, "term": "36 months"} for loan_id in "1123"]),
        str(tmp_path),
        "silver",
    )
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path)), "id", "term_months"
    ) == [("1", 36), ("2", 36), ("3", 36)]
    assert ranked_ids == [("1",), ("1",)]
    assert (
        count_shuffles_with_column("term", plans[0])
        > count_shuffles_with_column("term_months", plans[0])
        == 0
    )


def test_updates_are_ranked_and_compared_in_one_shuffle(
    spark, tmp_path, monkeypatch, as_if_large
):
    initialize_merged_table(book(spark, {"id": "1"}), str(tmp_path), "silver")
    plans = []

    def checkpointed_spy(df):
        plans.append(get_physical_plan(df))
        return checkpointed(df)

    monkeypatch.setattr("creditmill.sources.upserts.checkpointed", checkpointed_spy)
    applied_df = merge_updates(
        updates(spark, {"update_id": 1, "id": "1"}, {"update_id": 2, "id": "1"}),
        str(tmp_path),
    )
    assert collect_sorted_tuples(applied_df, "id", "update_id") == [("1", 2)]
    assert count_shuffles_with_column("emp_title", "\n".join(plans)) == 1
