"""Test maximal segments against brute force and the toxicity model on held-out rows. The insults are made-up words."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmill.llm.segments import ExtremeValueLaw, maximal_segments
from creditmill.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    labels,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples

INSULTS = ["zyxwit", "zyxwop", "Kvjjq", "wkzzy!"]


def brute_force_maximal_spans(scores: list[int], start: int, end: int) -> list[tuple]:
    spans = [
        (sum(scores[low:high]), low - high, low, high)
        for low in range(start, end)
        for high in range(low + 1, end + 1)
    ]
    score, _, low, high = max(spans, default=(0,) * 4)
    return (
        [
            *brute_force_maximal_spans(scores, start, low),
            (low, high, score),
            *brute_force_maximal_spans(scores, high, end),
        ]
        if score > 0
        else []
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(-4, 4), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(np.array(scores, float)) == brute_force_maximal_spans(
        scores, 0, len(scores)
    )


def test_false_positive_rate_is_stable_across_text_lengths():
    rng = np.random.default_rng(0)

    def sample_clean_scores(length: int) -> list[float]:
        return [
            segment.score
            for segment in maximal_segments(
                np.where(rng.random(length) < 0.01, rng.exponential(2, length), -1)
            )
        ]

    sample = sample_clean_scores(500_000)
    distribution = ExtremeValueLaw.fit(500_000, len(sample), sum(sample))
    for length in (200, 5000):
        false_positives = [
            distribution.surprisals(sample_clean_scores(length), length).max(initial=0)
            > -np.log(0.1)
            for _ in range(600)
        ]
        assert np.mean(false_positives) == pytest.approx(0.1, abs=0.04)


@pytest.fixture(scope="module")
def trained(spark):
    """Return a fitted model, its text generator and labelled held-out texts.

    A third of the training rows are near-duplicates of one toxic text.
    """
    generator = TextGenerator(5)

    def generate_text(is_toxic: bool) -> str:
        words = generator.words(generator.random.randint(30, 200))
        for _ in range(3 * is_toxic):
            words.insert(
                generator.random.randrange(len(words)), generator.random.choice(INSULTS)
            )
        return " ".join(words)

    rows = [(generate_text(n % 5 == 0), int(n % 5 == 0)) for n in range(600)]
    duplicated_text = generate_text(True) + " harmless"
    train_rows = (
        rows[:400]
        + [(f"{duplicated_text} {n}", 1) for n in range(200)]
        + [(None, 0), ("", None)]
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, [(n, text) for n, (text, _) in enumerate(train_rows)] * 2)
    )
    return (
        fit_toxicity(
            docs_df,
            labels(
                spark, "toxic", {n: label for n, (_, label) in enumerate(train_rows)}
            ),
        ),
        generator,
        rows[400:],
    )


def test_classifies_held_out_texts(spark, trained):
    model, _, held_out_rows = trained
    scored_rows = sorted(
        model.score(
            make_documents(
                spark, [(n, text) for n, (text, _) in enumerate(held_out_rows)]
            )
        ).collect()
    )
    assert [int(row.score >= 0.5) for row in scored_rows] == [
        label for _, label in held_out_rows
    ]


def test_finds_toxic_passages_in_long_text_including_stem_matches(spark, trained):
    model, generator, _ = trained
    passages = ["zyxwit, you KVJJQ wkzzy zyxwop", "zyxwing zyxwed kvjjq wkzzy"]
    long_text = f"𝒳 {generator.text(20_000)} {passages[0]}. {generator.text(20_000)} {passages[1]}"
    scored_rows = model.score(
        make_documents(
            spark, [(1, long_text), (2, "harmless " * 9), (None, None), (3, "")]
        )
    ).collect()
    assert [
        long_text[passage.start : passage.end] for passage in scored_rows[0].passages
    ] == passages
    assert (
        scored_rows[0].score
        > 0.5
        > 0.05
        > scored_rows[1].score
        == scored_rows[2].score
        == scored_rows[3].score
        > 0
    )


def test_large_lexicon_keeps_all_significant_terms(spark):
    rng = np.random.default_rng(0)
    # Each synthetic word has two unique stems, giving 24,000 toxic terms. The last 500 words are less frequent.
    clean_words, toxic_words = (
        [f"{prefix}{n:03x}word" for prefix in prefixes for n in range(4000)]
        for prefixes in ("gh", "yz")
    )
    texts = [
        " ".join(rng.permutation(words))
        for words in [clean_words, toxic_words, clean_words, toxic_words[:-500]] * 20
    ]
    docs_df = make_documents(spark, enumerate(texts))
    lexicon = fit_toxicity(
        docs_df, labels(spark, "toxic", {n: n % 2 for n in range(80)})
    ).lexicon
    assert lexicon.terms.num_rows == 24_000
    assert sum(
        bool(segments) for _, segments in lexicon.segments(pa.array(toxic_words))
    ) == len(toxic_words)


@pytest.mark.parametrize(
    "known, share", [({}, 1 / 2), ({1: 1}, 2 / 3), ({2: 0}, 1 / 3)]
)
def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark, known, share):
    docs_df = make_documents(spark, [(1, "some words"), (2, None)])
    model = fit_toxicity(docs_df, labels(spark, "toxic", known))
    assert (
        collect_sorted_tuples(model.score(docs_df), "score")
        == [(pytest.approx(share),)] * 2
    )
    assert model.score(docs_df.limit(0)).isEmpty()
