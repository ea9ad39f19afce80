"""End-to-end tests for the `creditmill` CLI, from argument parsing to output tables."""

import subprocess
import sys
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from creditmill.catalog import get_reports
from creditmill.cli import parse_arguments, run_command
from creditmill.schemas import DECLARED_SCHEMA
from creditmill.sources.csv_export import read_export
from creditmill.sources.stored import read_table
from creditmill.streaming.ingestion import read_first_header
from tests.support import book, snapshots, collect_sorted_tuples, updates, write_csv

LOAN = {"id": "1", "issue_d": "Dec-2018", "loan_status": "Default"}


@pytest.fixture
def command(spark, tmp_path, capsys):
    """Provide a function that runs a CLI command and returns its stdout. `@` expands to the test's temp directory."""

    def run_cli(command_line: str) -> str:
        run_command(
            spark,
            parse_arguments(
                [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()]
            ),
        )
        return capsys.readouterr().out

    return run_cli


def test_options_are_converted_to_parameter_types():
    aging_args = parse_arguments(
        ["report", "payment_aging", "data", "--reporting-month", "2019-03-01"]
    )
    backfill_args = parse_arguments(
        ["backfill", "bronze", "silver", "2015", "2016", "--income-limit", "2.5e5"]
    )
    assert (
        aging_args.reporting_month,
        backfill_args.years,
        backfill_args.income_limit,
    ) == (date(2019, 3, 1), ["2015", "2016"], 2.5e5)


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        parse_arguments(["report", "--help"])
    assert set(get_reports()) <= set(capsys.readouterr().out.split())


def test_every_report_is_documented():
    report_docs = (Path(__file__).parents[1] / "docs/reports.md").read_text()
    assert [name for name in get_reports() if f"`{name}`" not in report_docs] == []


def test_report_prints_or_writes_output(spark, command, sample_dir, tmp_path):
    assert "late_early" in command(f"report bucket_flow {sample_dir}")
    command(f"report bucket_flow {sample_dir} --output @flow --output-format csv")
    assert read_export(spark, f"{tmp_path}/flow").count() == 6


def test_batch_pipeline_runs_from_export_to_gold(spark, command, tmp_path):
    write_csv(
        tmp_path / "in/loans.csv", [LOAN | {"annual_inc": 900}, {"id": "Subtotal"}]
    )
    assert "inferred_type" in command("explore @in")
    assert "top_value" in command("profile @in")
    command("bronze @in @bronze")
    assert "Subtotal" in command("analyze @in @analysis")
    assert "Subtotal" in command("show @analysis/rejected_rows")
    assert "Default" in command("frequencies @in loan_status grade --top 1")
    command("silver @bronze @silver --table-format orc")
    assert "2018" in command("migrate @silver @copy parquet")
    command("backfill @bronze @silver 2018 --income-limit 100")
    assert "income_plausible" in command("check @silver @checks --required id_unique")
    command("gold @silver @gold --tables portfolio_summary")
    command("show @gold/portfolio_summary --output @plain")
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/plain"), "loans", "income_outliers"
    ) == [(1, 1)]
    assert "_replaced" in command("unused @silver")
    command("close-month @in 2019-01-01 @lake")
    assert "2019-02-01" in command("close-month @in 2019-02-01 @lake")


def test_stream_starts_on_empty_directory_and_ingests_first_file(
    spark, command, tmp_path, monkeypatch
):
    (tmp_path / "in").mkdir()
    command("stream-bronze @in @bronze @rejects @checkpoint")
    header = ["extra", *DECLARED_SCHEMA]
    fake_time = SimpleNamespace(
        sleep=lambda _: write_csv(tmp_path / "in/first.csv", [LOAN], header)
    )
    monkeypatch.setattr("creditmill.streaming.ingestion.time", fake_time)
    assert read_first_header(spark, f"{tmp_path}/in", wait=True) == header
    command("stream-bronze @in @bronze @rejects @checkpoint")
    assert collect_sorted_tuples(read_table(spark, f"{tmp_path}/bronze"), "id") == [
        ("1",)
    ]


def test_append_and_compact_commands(spark, command, tmp_path):
    write_csv(tmp_path / "in/loans.csv", [LOAN])
    command("lines @in --output @data/export_lines.parquet")
    assert "loans.csv" in command("report reject_audit @data")
    command("deliveries @in @bronze")
    command("stream-bronze @in @bronze @rejects @checkpoint")
    command("compact @bronze")
    bronze_df = read_table(spark, f"{tmp_path}/bronze")
    assert (bronze_df.count(), len(bronze_df.inputFiles())) == (2, 1)


def test_merge_and_streaming_commands(spark, command, tmp_path):
    book(spark, LOAN).write.parquet(f"{tmp_path}/book")
    updates(
        spark, LOAN | {"update_id": 1, "id": "2", "_source_file": "bad"}
    ).write.parquet(f"{tmp_path}/updates")
    worsening_snapshots_df = snapshots(
        spark, LOAN | {"month": 1, "loan_status": "Current"}, LOAN | {"month": 2}
    )
    worsening_snapshots_df.write.parquet(f"{tmp_path}/snapshots")
    command("merge-start @book @loans")
    assert "inserted" in command("merge @updates @loans")
    assert "removed" in command("rollback @book @updates @loans bad")
    command("stream-merge @updates @loans @c1")
    command("stream-monitor @updates @totals @c2")
    command("stream-alerts @snapshots @live @c3")
    command("stream-risk @snapshots @book @live @c4")
    tables = ("loans", "totals", "live/alerts", "live/risk")
    assert [read_table(spark, f"{tmp_path}/{name}").count() for name in tables] == [
        1,
        7,
        1,
        1,
    ]


def test_cli_runs_as_subprocess_and_logs_row_counts(tmp_path):
    source_path = write_csv(tmp_path / "loans.csv.gz", [LOAN, {"id": "Subtotal"}])
    argv = [
        sys.executable,
        "-m",
        "creditmill",
        "--conf",
        "spark.master=local[2]",
        "refresh",
        source_path,
        tmp_path,
    ]
    result = subprocess.run(
        argv, cwd=Path(__file__).parents[1], capture_output=True, text=True, timeout=300
    )
    assert result.returncode == 0, result.stderr
    assert f"wrote 1 rows to {tmp_path}/bronze and discarded 1." in result.stderr
