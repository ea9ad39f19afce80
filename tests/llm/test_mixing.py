"""Test that sampling rates meet per-domain token targets in expectation, or get as close as the rate bounds allow."""

from collections import Counter

import numpy as np
import pytest

from creditmill.llm.mixing import (
    UnmetTargetsWarning,
    fit_rates,
    mix,
    plan_mixture,
    target_totals,
)
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

EXAMPLE_SCHEMA = {"doc_id": "bigint", "domain": "string"}
DOMAIN_WEIGHTS = {"law": 0.25, "sea": 0.75, "without examples": 9}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return 300 law, 100 sea and 20 mixed documents plus edge cases, with labels for every fourth of the first 400."""
    law = TextGenerator(6, "abcdefg", 300)
    sea = TextGenerator(7, "hijklmn", 300)
    texts = [law.text(50) for _ in range(300)] + [sea.text(50) for _ in range(100)]
    texts += [f"{law.text(3)}\n\n{sea.text(2)}" for _ in range(20)]
    docs_df = make_documents(
        spark, [*enumerate(texts), (420, None), (421, " "), *[(None, texts[1])] * 3]
    )
    examples = [(n, "law" if n < 300 else "sea") for n in range(0, 400, 4)] + [
        (None, "law"),
        (1, None),
    ]
    return with_conflicting_columns(docs_df), make_df(spark, EXAMPLE_SCHEMA, examples)


@pytest.fixture(scope="module")
def plan(corpus) -> list:
    return plan_mixture(*corpus, DOMAIN_WEIGHTS).collect()


def test_infers_domains_for_unlabelled_and_mixed_documents(plan):
    by_id = {row.doc_id: row for row in plan}
    assert [by_id[n].domain for n in range(400)] == ["law"] * 300 + ["sea"] * 100
    assert all(0.02 < by_id[n].posteriors["sea"] < 0.98 for n in range(400, 420))
    assert [(by_id[n].n_tokens, by_id[n].rate) for n in (420, 421)] == [(0, 1)] * 2
    assert (by_id[400].n_tokens, by_id[None].n_tokens, by_id[None].rate) == (
        5,
        50,
        pytest.approx(by_id[1].rate),
    )


def test_expected_and_sampled_token_shares_match_weights(plan):
    total_tokens = sum(row.n_tokens for row in plan)
    for domain in ("law", "sea"):
        for multiplier_column, tolerance in (("rate", 1e-4), ("copies", 0.05)):
            domain_tokens = sum(
                row[multiplier_column] * row.n_tokens * row.posteriors[domain]
                for row in plan
            )
            assert domain_tokens / total_tokens == pytest.approx(
                DOMAIN_WEIGHTS[domain], abs=tolerance
            )


def test_mixture_contains_planned_copies_of_each_row(corpus, plan):
    mixture_df = mix(*corpus, DOMAIN_WEIGHTS)
    assert mixture_df.columns == [*corpus[0].columns, "copy"]
    expected = Counter(
        (row.doc_id, copy + 1, "theirs") for row in plan for copy in range(row.copies)
    )
    assert (
        Counter(collect_sorted_tuples(mixture_df, "doc_id", "copy", "rate")) == expected
    )


def test_rates_for_infeasible_targets_match_least_squares_grid_search(spark):
    posteriors = np.array([[0.7, 0.3], [0.2, 0.8]])
    targets = np.array([10.0, 190.0])
    posteriors_df = spark.sql(
        "FROM VALUES (array(.7D, .3D)), (array(.2D, .8D)) AS (posterior) SELECT *, 1 `rows`, 100 n_tokens, 1D rate"
    )
    available_tokens = 100 * posteriors.sum(axis=0)
    grid = np.mgrid[0:4:0.01, 0:4:0.01].reshape(2, -1).T
    best_rates = grid[
        ((100 * grid @ posteriors - targets) ** 2 / available_tokens)
        .sum(axis=1)
        .argmin()
    ]
    rates_df = fit_rates(
        posteriors_df,
        available_tokens.tolist(),
        targets.tolist(),
        max_rate=4,
        tolerance=1e-5,
        max_steps=40,
    )
    assert [row.rate for row in rates_df.collect()] == pytest.approx(
        best_rates, abs=0.01
    )


@pytest.fixture(scope="module")
def scarce_corpus(spark):
    """Return 200 labelled documents of 50 words each. The three sea documents make up 1.5% of the tokens."""
    generators = {
        "law": TextGenerator(6, "abcdefg", 300),
        "sea": TextGenerator(7, "hijklmn", 300),
    }
    domains = list(enumerate(["law"] * 197 + ["sea"] * 3))
    return make_documents(
        spark, [(n, generators[domain].text(50), domain) for n, domain in domains]
    ), make_df(spark, EXAMPLE_SCHEMA, domains)


def test_scarce_domain_is_upsampled_to_target_weight(scarce_corpus, recwarn):
    copies = Counter(
        row.lang for row in mix(*scarce_corpus, {"law": 0.8, "sea": 0.2}).collect()
    )
    assert copies["sea"] == pytest.approx(40, abs=2)
    assert copies["law"] == pytest.approx(160, abs=15)
    assert UnmetTargetsWarning not in [warning.category for warning in recwarn]


def test_warns_when_max_rate_leaves_targets_unmet(scarce_corpus):
    with pytest.warns(UnmetTargetsWarning, match="sea gets 600 tokens instead of 2000"):
        mixture_df = mix(*scarce_corpus, {"law": 0.8, "sea": 0.2}, max_rate=4)
    assert mixture_df.filter("lang = 'sea'").count() == 12


def test_unweighted_domain_keeps_its_token_share():
    assert target_totals({"a": 90, "b": 10, "c": 7}, {"a": 1, "b": 1}, scale=2) == [
        100,
        100,
        14,
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, "word " * 50_000)]], ids=["no documents", "one long document"]
)
def test_corpus_is_unchanged_without_labelled_examples(spark, rows):
    assert (
        collect_sorted_tuples(
            mix(
                make_documents(spark, rows),
                make_df(spark, EXAMPLE_SCHEMA, []),
                DOMAIN_WEIGHTS,
            ),
            "doc_id",
            "text",
        )
        == rows
    )
