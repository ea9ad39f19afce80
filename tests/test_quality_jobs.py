"""Tests for data quality rules, quality gates and audits of delivered files."""

import gzip

import pytest

from creditmill import schemas
from creditmill.errors import DataQualityError
from creditmill.operators.cleaning import clean_loans
from creditmill.plain_sql import plain_sql
from creditmill.quality import queries, rules
from creditmill.quality.deliveries import multiline_records
from creditmill.quality.gates import check_silver, quarantine_invalid_updates
from creditmill.sources.filesystem import Folder
from creditmill.sources.inputs import export_lines, loan_updates
from creditmill.sources.landing import read_lines
from creditmill.sources.stored import read_table
from tests.support import (
    assert_same_table,
    book,
    make_df,
    run_sql,
    collect_sorted_tuples,
)


def test_null_values_fail_only_not_null_rules(spark):
    df = make_df(
        spark,
        {"code": "string", "score": "int"},
        [("a1", 1), ("a1\n", 9), ("b", 0), (None, None)],
    )
    custom_rules = {
        "present": rules.not_null("code"),
        "listed": rules.accepted_values("code", ["a1", "b"]),
        "shaped": rules.matches_pattern("code", "[a-z][0-9]|-"),
        "in_range": rules.within("score", 1, 9),
    }
    valid_df, invalid_df = rules.split_by_rules(df, custom_rules)
    assert collect_sorted_tuples(valid_df) == [("a1", 1)]
    assert collect_sorted_tuples(invalid_df, "failed_rules") == [
        ("listed,shaped",),
        ("present",),
        ("shaped,in_range",),
    ]


def test_check_silver_records_all_results_and_fails_only_on_required_rules(
    spark, tmp_path
):
    loans_df = clean_loans(
        book(spark, {"id": "1", "grade": "A"}, {"id": "1", "grade": "A"})
    )
    report_df = check_silver(loans_df, str(tmp_path), required=["grade_known"])
    failed_rules = {rule.rule_name for rule in report_df.collect() if not rule.passed}
    assert failed_rules == {"id_unique", "issue_d_present", "status_present"}
    with pytest.raises(DataQualityError, match="'id_unique': 2"):
        check_silver(loans_df, str(tmp_path), required=["grade_known", "id_unique"])
    assert collect_sorted_tuples(
        read_table(spark, str(tmp_path)).groupBy("run_id").count(), "count"
    ) == [(11,), (11,)]


def test_quarantine_routes_each_update_unchanged_to_exactly_one_table(
    spark, messy_dir, tmp_path
):
    updates_df = loan_updates(spark, messy_dir)
    quarantined_df = quarantine_invalid_updates(updates_df, str(tmp_path))
    accepted_df = read_table(spark, f"{tmp_path}/accepted")
    assert not accepted_df.isEmpty()
    assert_same_table(
        accepted_df.union(quarantined_df.drop("failed_rules")),
        updates_df.distinct().toArrow(),
    )


def test_line_numbers_are_consecutive_across_input_splits(
    spark, tmp_path, configure, as_if_large
):
    configure("spark.sql.files.maxPartitionBytes", "500")
    long_file_lines = [f"{i * 7919 % 1000},x" if i % 9 else "" for i in range(600)]
    landing_dir = tmp_path / "in box"
    (landing_dir / "parts").mkdir(parents=True)
    (landing_dir / "long+1%.csv").write_text("\n".join(long_file_lines))
    (landing_dir / "parts/a.csv.gz").write_bytes(gzip.compress(b"id\r\n1\r\n"))
    lines_df = read_lines(spark, Folder(spark, str(landing_dir)))
    assert lines_df.dtypes == list(schemas.EXPORT_LINES.items())
    assert sorted(row[:3] for row in lines_df.collect()) == [
        *[
            ("long+1%.csv", line_number, line)
            for line_number, line in enumerate(long_file_lines, 1)
        ],
        ("parts/a.csv.gz", 1, "id"),
        ("parts/a.csv.gz", 2, "1"),
    ]


def test_multiline_records_are_reassembled_across_block_boundaries(spark, messy_dir):
    records_df = multiline_records(export_lines(spark, messy_dir), block_lines=3)
    assert_same_table(
        records_df, run_sql(plain_sql(queries.multiline_records), messy_dir)
    )


def test_unterminated_quoted_field_stops_at_end_of_file(spark):
    lines_by_file = {
        "a": ["id,loan_desc", '1,"open', "", "2,end"],
        "b": ["id,loan_desc", "3,whole"],
    }
    rows = [
        (name, line_number, line)
        for name, lines in lines_by_file.items()
        for line_number, line in enumerate(lines, 1)
    ]
    records_df = multiline_records(
        make_df(spark, schemas.EXPORT_LINES, rows), ["id", "loan_desc"], block_lines=2
    )
    assert collect_sorted_tuples(records_df) == [("a", 2, 3, "1", "open\n\n2,end")]
