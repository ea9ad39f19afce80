"""Merging loan versions into a stored table, and taking a delivery back out."""

import pytest
from pyspark.sql import functions as F

from creditmill.errors import AmbiguousKeyError
from creditmill.operators.versions import union_versions
from creditmill.plain_sql import plain_sql
from creditmill.plans.merge import (
    merge_and_report,
    merge_updates,
    roll_back_delivery,
    initialize_merged_table,
)
from creditmill.plans.queries import gold_star_schema
from creditmill.plans.star_schema import DIMENSIONS, load_star_schema
from creditmill.sources.stored import StoredTable, read_table
from tests.support import (
    assert_same_table,
    book,
    run_sql,
    collect_sorted_tuples,
    updates,
)

LOAN_BOOK_ROWS = [
    {"id": "1", "issue_d": "Jan-2015", "loan_status": "Current"},
    {"id": "1", "issue_d": "Jan-2015", "loan_status": "Current"},
    {"id": "2", "issue_d": "Jan-2016", "loan_status": "Current"},
    {"id": "3", "issue_d": "Jan-2016", "loan_status": "Current"},
    {"id": "4", "issue_d": "Jan-2014", "loan_status": "Fully Paid"},
]
OLDER_UPDATES = [
    {
        "update_id": 30,
        "day": 1,
        "id": "1",
        "issue_d": "Jan-2015",
        "loan_status": "Default",
        "_source_file": "w1",
    },
    {
        "update_id": 20,
        "day": 5,
        "id": "2",
        "issue_d": "Jan-2016",
        "loan_status": "Default",
        "_source_file": "w2",
    },
]
NEWER_UPDATES = [
    {
        "update_id": 10,
        "day": 5,
        "id": "1",
        "issue_d": "Jan-2016",
        "loan_status": None,
        "_source_file": "w2",
    },
    {
        "update_id": 21,
        "day": 5,
        "id": "2",
        "issue_d": "Jan-2016",
        "loan_status": "Fully Paid",
        "_source_file": "w2",
    },
    {
        "update_id": 40,
        "day": 5,
        "id": "01",
        "issue_d": "Jan-2019",
        "loan_status": "Current",
        "_source_file": "w2",
    },
]
EXPECTED_MERGED_ROWS = [
    ("01", 40, "2019", "Current"),
    ("1", 10, "2016", None),
    ("2", 21, "2016", "Fully Paid"),
    ("3", None, "2016", "Current"),
    ("4", None, "2014", "Fully Paid"),
]


@pytest.fixture
def table(spark, tmp_path) -> str:
    initialize_merged_table(book(spark, *LOAN_BOOK_ROWS), f"{tmp_path}/loans", "silver")
    return f"{tmp_path}/loans"


def read_current_state(spark, table: str) -> list[tuple]:
    return collect_sorted_tuples(
        read_table(spark, table), "id", "update_id", "issue_year", "loan_status"
    )


@pytest.mark.parametrize(
    "loads",
    [[OLDER_UPDATES, NEWER_UPDATES], [NEWER_UPDATES * 2, OLDER_UPDATES, NEWER_UPDATES]],
    ids=["in order", "late and replayed"],
)
def test_the_newest_version_wins_however_loads_arrive(spark, table, loads):
    for load in loads:
        merge_updates(updates(spark, *load), table)
    assert read_current_state(spark, table) == EXPECTED_MERGED_ROWS


def test_a_stopped_merge_changes_nothing_and_can_be_run_again(
    spark, table, stop_publishing, as_if_large
):
    before = read_current_state(spark, table)
    with stop_publishing("loans"):
        merge_updates(updates(spark, *NEWER_UPDATES), table)
    assert read_current_state(spark, table) == before
    merge_updates(updates(spark, *NEWER_UPDATES), table)
    assert read_current_state(spark, table) == EXPECTED_MERGED_ROWS


def test_a_merge_leaves_other_years_and_rows_as_they_were(spark, table):
    untouched_files = StoredTable(spark, table).read(["2014"]).inputFiles()
    first_batch = read_table(spark, table).first()["_silver_batch_id"]
    report = merge_and_report(updates(spark, *OLDER_UPDATES, *NEWER_UPDATES), table)
    counts = [
        "rows_before",
        "inserted",
        "updated",
        "moved_in",
        "moved_out",
        "rows_after",
    ]
    assert collect_sorted_tuples(report, "issue_year", *counts) == [
        ("2014", 1, 0, 0, 0, 0, 1),
        ("2015", 1, 0, 0, 0, 1, 0),
        ("2016", 2, 0, 1, 1, 0, 3),
        ("2019", 0, 1, 0, 0, 0, 1),
    ]
    merged = StoredTable(spark, table)
    assert merged.read(["2014"]).inputFiles() == untouched_files
    assert collect_sorted_tuples(
        merged.read().filter(f"_silver_batch_id = '{first_batch}'"), "id"
    ) == [("3",), ("4",)]


def test_repaid_loans_stay_in_their_files_when_their_year_is_merged_into(spark, table):
    merge_updates(updates(spark, *NEWER_UPDATES), table)
    files = dict(read_table(spark, table).select("id", "_metadata.file_path").collect())
    merge_updates(
        updates(spark, LOAN_BOOK_ROWS[3] | {"update_id": 50, "loan_status": "Default"}),
        table,
    )
    remaining = {
        path
        for (path,) in read_table(spark, table).select("_metadata.file_path").collect()
    }
    assert [loan for loan, path in files.items() if path not in remaining] == ["3"]


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_repeated_and_null_ids_start_as_one_loan_each(
    spark, tmp_path, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    # These damaged rows are made up for the test.
    conflicting = [
        {"id": "5", "issue_d": "Jan-2012", "loan_status": "Fully Paid"},
        {"id": "5", "issue_d": "Jan-2013"},
    ]
    nameless = [{"id": None, "issue_d": "Jan-2012"}, {"id": None}, {"id": ""}]
    initialize_merged_table(
        book(spark, *LOAN_BOOK_ROWS, *conflicting, *nameless), str(tmp_path), "silver"
    )
    assert [
        loan
        for (loan,) in collect_sorted_tuples(read_table(spark, str(tmp_path)), "id")
    ] == [None, "", *"12345"]

    load = [
        {"update_id": 1, "id": None},
        {"update_id": 2, "id": None},
        *[{"update_id": 3, "id": "5"}] * 2,
    ]
    applied = merge_updates(updates(spark, *load), str(tmp_path)).withColumn(
        "known", F.isnotnull("previous")
    )
    assert collect_sorted_tuples(applied, "id", "update_id", "known") == [
        (None, 2, False),
        ("5", 3, True),
    ]
    assert merge_updates(updates(spark), str(tmp_path)).isEmpty()
    assert [
        loan
        for (loan,) in collect_sorted_tuples(read_table(spark, str(tmp_path)), "id")
    ] == [None, None, "", *"12345"]


def test_a_rolled_back_delivery_stays_out(spark, table):
    loans = book(spark, *LOAN_BOOK_ROWS)
    feed = updates(spark, *OLDER_UPDATES, *NEWER_UPDATES)
    merge_updates(feed, table)
    assert roll_back_delivery(loans, feed, table, "never delivered").isEmpty()
    assert collect_sorted_tuples(
        roll_back_delivery(loans, feed, table, "w2"),
        "id",
        "outcome",
        "restored_update_id",
    ) == [
        ("01", "removed", None),
        ("1", "earlier_update", 30),
        ("2", "book", None),
    ]
    assert roll_back_delivery(loans, feed, table, "w2").isEmpty()
    assert merge_updates(feed, table).isEmpty()
    assert read_current_state(spark, table) == [
        ("1", 30, "2015", "Default"),
        ("2", None, "2016", "Current"),
        *EXPECTED_MERGED_ROWS[3:],
    ]


def test_only_a_started_table_takes_merges(spark, tmp_path):
    with pytest.raises(ValueError, match="not a merged table"):
        merge_updates(updates(spark), str(tmp_path))


def test_the_star_schema_gives_each_combination_one_key(spark, data_dir):
    facts = gold_star_schema(spark, data_dir).cache()
    values = run_sql(plain_sql(gold_star_schema, "gold_star_schema_values"), data_dir)
    assert_same_table(facts.drop(*[f"{name}_key" for name in DIMENSIONS]), values)
    for name, columns in DIMENSIONS.items():
        pairs = {
            (key, tuple(combination))
            for key, *combination in facts.select(f"{name}_key", *columns).collect()
        }
        assert (
            len(pairs)
            == len(dict(pairs))
            == len({combination for _, combination in pairs})
        )


def test_a_key_for_two_combinations_stops_the_load(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("creditmill.plans.star_schema._key", lambda _: F.lit(7))
    load_star_schema(
        union_versions(book(spark, {"id": "1", "grade": "A"})), str(tmp_path)
    )
    with pytest.raises(AmbiguousKeyError, match="product"):
        load_star_schema(
            updates(spark, {"update_id": 1, "id": "2", "grade": "B"}), str(tmp_path)
        )
    assert [
        read_table(spark, f"{tmp_path}/{name}").count() for name in ("loans", "product")
    ] == [1, 1]
