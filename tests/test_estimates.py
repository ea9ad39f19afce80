"""Tests for sketch error bounds against exact results, and for sample size, uniformity and determinism."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from creditmill.plain_sql import plain_sql, with_shared_ctes
from creditmill.profiling import queries as profiling
from creditmill.profiling import sketches
from creditmill.quality.queries import stratified_audit_sample
from creditmill.quality.sampling import stratified_sample
from tests.support import make_df, run_sql, collect_sorted_tuples


def run_reference_query(query: str, data_dir: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in run_sql(with_shared_ctes(query), data_dir).to_pylist()
    ]


def about(count: int):
    return pytest.approx(count, rel=0.05, abs=2 if count > 1 else 0)


def test_distinct_estimates(spark, data_dir):
    values_by_column = run_sql("FROM loan_export", data_dir).to_pydict()
    expected = [
        (name, len(values) - values.count(None), about(len(set(values))))
        for name, values in values_by_column.items()
    ]
    assert collect_sorted_tuples(
        profiling.approx_distinct_profile(spark, data_dir)
    ) == sorted(expected)


def test_distinct_estimates_for_high_cardinality_columns(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS unique", "string(id % 40000) AS repeated"
    )
    assert collect_sorted_tuples(
        sketches.approx_distinct_profile(df), "column_name", "distinct_estimate"
    ) == [
        ("repeated", about(40_000)),
        ("unique", about(300_000)),
    ]


def assert_quantiles_within_tolerance(spark, data_dir: str) -> None:
    positive_balance_filter = "isfinite(out_prncp) AND out_prncp > 0"
    balances_by_zip = dict(
        run_reference_query(
            f"SELECT zip_code, list(out_prncp) FROM loan_snapshots WHERE {positive_balance_filter} GROUP BY 1",
            data_dir,
        )
    )
    for row in profiling.approx_balance_quantiles(spark, data_dir).collect():
        balances = sorted(balances_by_zip.pop(row.zip_code))
        assert (row.balances, row.max_balance) == (len(balances), balances[-1])
        for quantile, estimate in {0.5: row.p50, 0.9: row.p90, 0.99: row.p99}.items():
            min_rank = bisect_left(balances, estimate) + 1
            max_rank = bisect_right(balances, estimate)
            rank_tolerance = 0.005 * len(balances) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(balances)
                <= max_rank + rank_tolerance
            )
    assert not balances_by_zip


def test_balance_quantiles(spark, data_dir):
    assert_quantiles_within_tolerance(spark, data_dir)


def test_balance_quantiles_for_large_zip_code_groups(spark, large_sample_dir):
    assert_quantiles_within_tolerance(spark, large_sample_dir)


def assert_frequent_titles(
    estimates: dict[str, int], raw_titles: list[str | None]
) -> None:
    normalized_titles = (
        re.sub(rb"\s+", b" ", title.encode().lower()).strip().decode()
        for title in raw_titles
        if title
    )
    exact_counts = Counter(title for title in normalized_titles if title)
    total = exact_counts.total()
    assert {
        title for title, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    assert all(
        exact_counts[title] >= 0.004 * total
        and abs(exact_counts[title] - estimates[title]) <= 0.001 * total
        for title in estimates
    )


def test_frequent_job_titles(spark, data_dir):
    raw_titles = [
        title
        for (title,) in run_reference_query("SELECT emp_title FROM loan_book", data_dir)
    ]
    assert_frequent_titles(
        dict(profiling.approx_frequent_job_titles(spark, data_dir).collect()),
        raw_titles,
    )


def test_frequent_job_titles_when_cardinality_exceeds_sketch_capacity(spark):
    raw_titles = (
        [f"job {n}" for n in range(99_110)]
        + ["Nurse", " NURSE\t"] * 250
        + ["Cook"] * 390
        + [" ", None] * 20_000
    )
    random.Random(1).shuffle(raw_titles)
    estimates = dict(
        sketches.approx_frequent_job_titles(
            make_df(spark, {"emp_title": "string"}, zip(raw_titles))
        ).collect()
    )
    assert list(estimates) == ["nurse"]
    assert_frequent_titles(estimates, raw_titles)


def test_rolling_loan_counts(spark, data_dir):
    exact_counts = run_sql(
        plain_sql(
            profiling.approx_rolling_delinquent_loans, "exact_rolling_delinquent_loans"
        ),
        data_dir,
    )
    expected = {
        row[:2]: tuple(map(about, row[2:]))
        for row in zip(*exact_counts.to_pydict().values())
    }
    actual = profiling.approx_rolling_delinquent_loans(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_sample_values_come_from_expected_source_tables(spark, data_dir):
    sample = profiling.sample_values(spark, data_dir).collect()
    for name, sample_size in {
        "id": 5,
        "issue_d": 10,
        "int_rate": 5,
        "revol_util": 5,
    }.items():
        source_table = "loan_export" if name == "id" else "exported_loans"
        source_counts = Counter(
            value
            for (value,) in run_reference_query(
                f"SELECT {name} FROM {source_table}", data_dir
            )
        )
        rows = [row for row in sample if row.column_name == name]
        assert sorted(row.sample_no for row in rows) == list(
            range(1, min(sample_size, source_counts.total()) + 1)
        )
        assert Counter(row.column_value for row in rows) <= source_counts


def test_audit_sample_selects_one_percent_of_each_stratum(spark, data_dir):
    strata = run_reference_query(
        "SELECT issue_year, delinquency_bucket, list(id) FROM book_loans GROUP BY ALL",
        data_dir,
    )
    sample = stratified_audit_sample(spark, data_dir).collect()
    assert (
        len({row.id for row in sample})
        == len(sample)
        == sum(math.ceil(len(ids) / 100) for *_, ids in strata)
    )
    for year, bucket, ids in strata:
        stratum_sample = [row for row in sample if row[:2] == (year, bucket)]
        assert sorted(row.draw_no for row in stratum_sample) == list(
            range(1, math.ceil(len(ids) / 100) + 1)
        )
        assert all(
            row.id in ids and row.stratum_loans == len(ids) for row in stratum_sample
        )


def test_stratified_sample_is_uniform_and_deterministic_per_seed(spark):
    loans_df = spark.range(40_000).selectExpr("string(id) AS id", "'all' AS stratum")

    def collect_sample(df, seed: int) -> list[tuple]:
        return collect_sorted_tuples(
            stratified_sample(df, ["stratum"], one_in=20, seed=seed), "id", "draw_no"
        )

    sample = collect_sample(loans_df, seed=1)
    assert (
        collect_sample(
            loans_df.union(loans_df.limit(9000)).orderBy(F.desc("id")), seed=1
        )
        == sample
    )
    assert len(
        dict(sample).keys() & dict(collect_sample(loans_df, seed=2)).keys()
    ) == pytest.approx(100, abs=40)
    assert list(
        Counter(int(loan_id) // 10_000 for loan_id, _ in sample).values()
    ) == pytest.approx([500] * 4, abs=80)
