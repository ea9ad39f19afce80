"""Test held-out accuracy and the improvement from co-training the text and metadata views."""

import numpy as np
import pytest

from creditmill.llm.co_training import co_train
from creditmill.llm.logistic import Calibration, sigmoid
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    labels,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def test_calibration_recovers_slope_and_intercept():
    rng = np.random.default_rng(1)
    scores = rng.normal(size=20_000)
    calibration = Calibration.fit(
        scores, (rng.random(20_000) < sigmoid(2 * scores - 1)).astype(int)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx((2, -1), abs=0.1)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents, labels and ground truth. Two spam vocabularies share a language tag; only one is labelled."""
    prose = TextGenerator(9, n_words=200)
    pills = TextGenerator(10, "qwxz", 30)
    casino = TextGenerator(11, "jkvy", 30)
    rows = [
        (
            n,
            f"{prose.text(40)} {(prose, prose, pills, casino)[n % 4].text(20)}",
            "en" if n % 4 < 2 else "xx",
        )
        for n in range(800)
    ]
    known_labels = {n: int(n % 4 < 2) for n in range(120) if n % 4 < 3} | {
        None: 0,
        799: None,
    }
    return (
        with_conflicting_columns(make_documents(spark, rows)),
        labels(spark, "quality", known_labels),
        [n % 4 < 2 for n in range(800)],
    )


@pytest.fixture(scope="module")
def model(corpus):
    return co_train(*corpus[:2], growth=500, min_confidence=0.7)


def test_text_view_learns_unlabelled_spam_from_metadata_view(corpus, model):
    docs_df, labels_df, ground_truth = corpus

    def compute_accuracy(classifier, column: str) -> float:
        return np.mean(
            [
                (row[column] >= 0.5) == ground_truth[row.doc_id]
                for row in classifier.classify(docs_df).collect()
                if row.doc_id >= 120
            ]
        )

    assert (
        compute_accuracy(co_train(docs_df, labels_df, exchanges=0), "text_score") < 0.8
    )
    assert compute_accuracy(model, "text_score") > 0.97
    assert compute_accuracy(model, "score") > 0.99


def test_filter_keeps_exactly_the_rows_classified_as_good(spark, corpus, model):
    edge_cases_df = with_conflicting_columns(
        make_documents(spark, [(None, None), (1, ""), (1, ""), (2, "𝒳 " * 200_000)])
    )
    docs_df = corpus[0].union(edge_cases_df)
    scored_rows = model.classify(docs_df).collect()
    assert len(scored_rows) == 804 and all(0 < row.score < 1 for row in scored_rows)
    filtered_df = model.keep_good(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert [row.doc_id for row in filtered_df.collect()] == [
        row.doc_id for row in scored_rows if row.kept
    ]


@pytest.mark.parametrize(
    "rows, known, share",
    [([], {}, None), ([(1, None)], {}, 1 / 2), ([(1, "text")], {1: 1}, 2 / 3)],
)
def test_keeps_all_documents_when_a_class_is_missing(spark, rows, known, share):
    docs_df = make_documents(spark, rows)
    scored_df = co_train(
        docs_df, labels(spark, "quality", known), exchanges=1
    ).classify(docs_df)
    assert collect_sorted_tuples(scored_df, "score", "kept") == [
        (pytest.approx(share), True)
    ] * len(rows)
