"""Test metrics against a Python reference, the binomial bound against exact arithmetic, and cutoffs on unseen rows."""

import math
import re
from collections import Counter
from fractions import Fraction

import pytest

from creditmill.llm.quality_rules import (
    apply_quality_rules,
    compute_quality_metrics,
    tolerated_rejections,
)
from tests.llm.corpora import (
    TextGenerator,
    make_documents,
    labels,
    with_conflicting_columns,
)
from tests.support import make_df


def compute_expected_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_quality_metrics_match_reference(spark):
    generator = TextGenerator(1, "ab", 3)
    texts = [
        None,
        "",
        " \n\t\v\f\r",
        "𝒳\xa0é <#>\0",
        "a\n\n \n \na\na \na",
        "x " * 8,
        "x " * 9,
        "word " * 30_000,
    ]
    texts += [generator.text(size).replace(" a", "\na", 9) for size in range(5, 200, 7)]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    actual = sorted(
        compute_quality_metrics(make_documents(spark, enumerate(texts)))
        .select("doc_id", *columns)
        .collect()
    )
    assert [row[1:] for row in actual] == [
        compute_expected_metrics(text) for text in texts
    ]


def test_tolerated_rejections_match_exact_binomial_tail(spark):
    def compute_exact_bound(n: int) -> int:
        tail = Fraction(0)
        for k in range(n + 1):
            tail += Fraction(math.comb(n, k) * 19 ** (n - k), 20**n)
            if tail > Fraction(1, 80):
                return k - 1

    sizes = [1, 85, 86, 300, 8000]
    strata_df = make_df(
        spark,
        {"stratum": "bigint", "n_good": "bigint", "error": "double"},
        [(n, n, 1 / 80) for n in sizes],
    )
    assert dict(tolerated_rejections(strata_df, 0.05).collect()) == {
        n: compute_exact_bound(n) for n in sizes if compute_exact_bound(n) >= 0
    }


@pytest.fixture(scope="module")
def verdicts(spark) -> dict[tuple, list]:
    """Group results by (language, quality). Good code has as many symbols as bad prose; half the rows are labelled."""
    generator = TextGenerator(2)
    rows = []
    group_by_id = {}
    for lang, quality, count, n_symbols in [
        ("code", "good", 300, 12),
        ("code", "bad", 40, 40),
        (None, "good", 300, 0),
        (None, "bad", 40, 12),
        ("rare", "good", 20, 0),
        ("rare", "bad", 10, 40),
    ]:
        for _ in range(count):
            group_by_id[len(rows)] = lang, quality
            rows.append(
                (
                    len(rows),
                    generator.text(40)
                    + "#" * (n_symbols + generator.random.randrange(3)),
                    lang,
                )
            )
    holdout_df = labels(
        spark,
        "quality",
        {n: int(group_by_id[n][1] == "good") for n in range(0, len(rows), 2)}
        | {None: 1, 1: None},
    )
    docs_df = with_conflicting_columns(
        make_documents(spark, [*rows, *[rows[-12]] * 200, (None, None, None)])
    )
    rows_by_group = {}
    for row in apply_quality_rules(docs_df, holdout_df).collect():
        rows_by_group.setdefault(group_by_id.get(row.doc_id), []).append(row)
    return rows_by_group


@pytest.mark.parametrize("lang", ["code", None])
def test_cutoffs_are_calibrated_on_good_documents_per_stratum(verdicts, lang):
    assert all(row.kept for row in verdicts[lang, "good"])
    assert {(row.kept, row.failed_rules) for row in verdicts[lang, "bad"]} == {
        (False, "symbols_per_word")
    }


def test_duplicate_labelled_rows_do_not_inflate_calibration_sample(verdicts):
    assert len(verdicts["rare", "good"]) == 220
    assert {(row.level, row.kept) for row in verdicts["rare", "bad"]} == {(None, True)}


def test_null_row_fails_base_rules(verdicts):
    assert [(row.n_words, row.base_failed, row.kept) for row in verdicts[None]] == [
        (0, True, False)
    ]


def test_empty_input_returns_no_rows(spark):
    assert apply_quality_rules(
        make_documents(spark, []), labels(spark, "quality", {})
    ).isEmpty()
