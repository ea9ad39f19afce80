"""Tests that the skew-resistant operators match their naive, single-partition equivalents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from creditmill.operators.ingestion import select_declared_columns
from creditmill.operators.joins import join_lookup, filter_by_ids, salted_join
from creditmill.operators.ordering import with_previous, with_running_total
from creditmill.operators.quantiles import (
    histogram,
    percentile_position,
    compute_order_statistics,
)
from creditmill.operators.shaping import fill_sequence_gaps, with_grand_total
from creditmill.operators.snapshots import (
    loan_histories,
    month_end_states,
    monthly_transitions,
)
from creditmill.operators.versions import get_latest_records
from creditmill.sources.inputs import loan_snapshots
from tests.support import make_df, get_physical_plan, snapshots, collect_sorted_tuples

NAMES = {"hot": "H", "rare": "R", None: "N", "unused": "U"}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return numbered rows with about half on one hot key, including many tied values and some non-finite ones."""
    rng = random.Random(3)
    values = [None, math.nan, math.inf, 0.0, 5000.0, 5000.0, 5000.0]
    rows = [
        (
            number,
            rng.choice(["hot"] * 3 + ["rare", "unnamed", None]),
            rng.choice(
                [rng.choice(values), rng.uniform(4999, 5001), rng.uniform(-1e6, 1e6)]
            ),
        )
        for number in range(2000)
    ]
    return make_df(spark, {"number": "int", "key": "string", "value": "double"}, rows)


@pytest.fixture(scope="module")
def names(spark):
    return make_df(spark, {"key": "string", "name": "string"}, NAMES.items())


@pytest.mark.parametrize("large", [False, True])
def test_join_lookup_broadcasts_only_small_tables(request, skewed, names, large):
    if large:
        request.getfixturevalue("as_if_large")
    joined_df = join_lookup(skewed, names, ["key"], spread_by="number")
    assert ("Broadcast" in get_physical_plan(joined_df)) != large
    assert collect_sorted_tuples(joined_df, "number", "name") == [
        (number, NAMES.get(key)) for number, key, _ in collect_sorted_tuples(skewed)
    ]


def test_salted_join_distributes_hot_key_across_all_partitions(
    as_if_large, skewed, names
):
    joined_df = salted_join(
        skewed.filter("key = 'hot'"), names, ["key"], spread_by="number"
    )
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in joined_df.select(
            F.spark_partition_id(), "name"
        ).collect()
    )
    assert len(rows_per_partition) == 8
    assert max(rows_per_partition.values()) < 2 * min(rows_per_partition.values())


@pytest.mark.parametrize("large", [False, True])
def test_filter_by_ids_keeps_exactly_matching_rows_regardless_of_skew(
    request, spark, large
):
    if large:
        request.getfixturevalue("as_if_large")
    loans_df, ids_df = (
        make_df(spark, {"id": "string"}, zip(ids)) for ids in ("aab" + "cd" * 50, "aad")
    )
    assert Counter(row.id for row in filter_by_ids(loans_df, ids_df).collect()) == {
        "a": 2,
        "d": 50,
    }


def test_running_total_and_lag_match_window_functions_across_partitions(
    as_if_large, skewed
):
    window = Window.partitionBy("key").orderBy("number")
    expected_df = skewed.withColumns(
        {"sum": F.sum("number").over(window), "before": F.lag("number").over(window)}
    )
    totals_df = with_running_total(skewed, "sum", "number", ["key"], ["number"])
    assert collect_sorted_tuples(totals_df, "number", "sum") == collect_sorted_tuples(
        expected_df, "number", "sum"
    )
    lagged_df = with_previous(skewed, "before", "number", ["key"], ["number"])
    assert collect_sorted_tuples(
        lagged_df, "number", "before"
    ) == collect_sorted_tuples(expected_df, "number", "before")


def test_percentiles_match_full_sort(as_if_large, skewed):
    percents = (1, 25, 50, 100)
    positions = {f"p{percent}": percentile_position(percent) for percent in percents}
    rows = skewed.dropna(subset="value").collect()
    actual = compute_order_statistics(
        skewed, histogram(skewed, ["key"]), ["key"], positions
    ).collect()
    assert len(actual) == 4
    for key, *percentiles in actual:
        values = sorted(
            row.value for row in rows if row.key == key and math.isfinite(row.value)
        )
        assert percentiles == [
            values[math.ceil(len(values) * percent / 100) - 1] for percent in percents
        ]


def test_get_latest_records_keeps_whole_rows_and_partially_deduplicates_before_shuffle(
    spark,
):
    schema = {"id": "string", "day": "int", "serial": "int", "text": "string"}
    versions = [
        ("a", None, 9, "book"),
        ("a", 2, 1, "tie"),
        ("a", 2, 2, None),
        ("b", None, 1, "only"),
    ]
    latest_df = get_latest_records(
        make_df(spark, schema, versions), "id", ["day", "serial"]
    )
    assert "row_number(), 1, Partial" in get_physical_plan(latest_df)
    assert collect_sorted_tuples(latest_df) == [
        ("a", 2, 2, None),
        ("b", None, 1, "only"),
    ]


def test_correction_replaces_monthly_snapshot_even_with_nulls(spark):
    snapshots_df = snapshots(
        spark,
        {"id": "1", "month": 3, "record_id": 9},
        {
            "id": "1",
            "month": 3,
            "record_id": 2,
            "loan_status": "Default",
            "out_prncp": 50.0,
        },
    )
    assert collect_sorted_tuples(
        month_end_states(snapshots_df), "loan_status", "out_prncp", "balance"
    ) == [(None, None, 0.0)]


@pytest.mark.parametrize("listed_loans", [0, 1000])
def test_loan_histories_match_month_end_states_regardless_of_hot_key_limit(
    spark, messy_dir, as_if_large, monkeypatch, listed_loans
):
    monkeypatch.setattr("creditmill.operators.skew.MAX_LISTED_LOANS", listed_loans)
    snapshots_df = loan_snapshots(spark, messy_dir)
    columns = ("id", "month", "record_id", "stage", "balance")
    assert collect_sorted_tuples(
        loan_histories(snapshots_df), *columns
    ) == collect_sorted_tuples(month_end_states(snapshots_df), *columns)


def test_missing_month_produces_no_transition(spark):
    snapshots_df = snapshots(
        spark,
        *[
            {"id": "1", "month": month, "total_pymnt": month * 10.0}
            for month in (1, 2, 4)
        ],
    )
    assert collect_sorted_tuples(
        monthly_transitions(snapshots_df, "total_pymnt"),
        "total_pymnt",
        "next_total_pymnt",
    ) == [(10.0, 20.0)]


def test_sequence_gaps_are_filled_with_zeros(spark):
    counts_df = make_df(
        spark,
        {"pool": "string", "age": "int", "loans": "int"},
        [("a", 1, 5), ("a", 3, 7), ("b", 0, 1)],
    )
    filled_df = fill_sequence_gaps(counts_df, ["pool"], "age", first=F.lit(0))
    assert collect_sorted_tuples(filled_df) == [
        ("a", 0, 0),
        ("a", 1, 5),
        ("a", 2, 0),
        ("a", 3, 7),
        ("b", 0, 1),
    ]


def test_grand_total_is_distinct_from_null_group_and_present_for_empty_input(spark):
    counts_df = make_df(
        spark, {"grade": "string", "loans": "int"}, [("A", 2), (None, 3)]
    )
    assert collect_sorted_tuples(with_grand_total(counts_df, ["grade"])) == [
        (False, None, 3),
        (False, "A", 2),
        (True, None, 5),
    ]
    assert collect_sorted_tuples(with_grand_total(counts_df.limit(0), ["grade"])) == [
        (True, None, 0)
    ]


def test_schema_validation_error_lists_missing_columns(spark):
    with pytest.raises(
        ValueError, match="lacks declared columns: loan_amnt, funded_amnt"
    ):
        select_declared_columns(make_df(spark, {"id": "string"}, []))
