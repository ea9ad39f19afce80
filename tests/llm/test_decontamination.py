"""Test Smith-Waterman alignment against a reference implementation, and detection of edited benchmark leaks."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmill.llm.alignment import GAP, MATCH, MISMATCH, smith_waterman
from creditmill.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns
from tests.support import make_df, collect_sorted_tuples

ITEM_SCHEMA = {"item_id": "bigint", "text": "string"}


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, item_word in enumerate(item):
        for j, passage_word in enumerate(passage):
            diagonal = scores[i][j] + (MATCH if item_word == passage_word else MISMATCH)
            scores[i + 1][j + 1] = max(
                0, diagonal, scores[i][j + 1] + GAP, scores[i + 1][j] + GAP
            )
    return max(map(max, scores))


@settings(deadline=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_alignment_and_its_span_match_reference_score(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.parametrize(
    "index_bytes", [2**20, 1500], ids=["one index", "benchmark in parts"]
)
def test_flags_edited_and_duplicated_leaks_without_false_positives(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr("creditmill.llm.decontamination.INDEX_BYTES", index_bytes)
    generator = TextGenerator(4)
    items = [generator.text(40) for _ in range(8)]
    leaks = [
        (0, f"𝒳 «{items[0].upper().replace(' ', ', ')}» {generator.text(9)}"),
        (1, f"{generator.text(60_000)} {items[1]}"),
    ]
    leaks += [(2, f"{generator.text(30)} {items[2]}") for _ in range(150)]
    leaks += [
        (
            n,
            f"{generator.text(50)} {generator.edited(items[n], 10)} {generator.text(50)}",
        )
        for n in range(3, 8)
    ]
    clean_texts = [
        None,
        "",
        " ".join(items[3].split()[:5]),
        *[generator.text(200) for _ in range(150)],
    ]
    clean_texts.append(" ".join(generator.random.sample(items[4].split(), 40)))
    docs_df = make_documents(
        spark, enumerate([text for _, text in leaks] + clean_texts)
    )
    benchmark_df = make_df(
        spark,
        ITEM_SCHEMA,
        [
            *enumerate(items),
            (9, items[0]),
            (0, items[0]),
            (10, None),
            (11, ""),
            (None, "no"),
        ],
    )
    actual = sorted(flag_contaminated(docs_df, benchmark_df).collect())
    assert [row.leak and row.leak.item_id for row in actual] == [
        item_id for item_id, _ in leaks
    ] + [None] * len(clean_texts)
    first = actual[0]
    assert (
        first.n_leaks,
        first.leak.similarity,
        first.leak.start,
        first.text[first.leak.end],
    ) == (2, 1, 3, "»")


@pytest.mark.parametrize(
    "index_bytes", [2**20, 1], ids=["one index", "an index per item"]
)
def test_shared_template_does_not_seed_alignment_regardless_of_index_size(
    spark, monkeypatch, index_bytes
):
    monkeypatch.setattr("creditmill.llm.decontamination.INDEX_BYTES", index_bytes)
    # The benchmark items are synthetic.
    template = "which of the following statements is true of"
    items = [
        " ".join([template, *[f"w{item_id}x{n}" for n in range(10)]])
        for item_id in range(3)
    ]
    # Repeat the other words so that, by word frequency alone, the template is the rarest part of each item.
    filler = " ".join(
        [f"w{item_id}x{n}" for n in range(10) for item_id in range(3)] * 3
    )
    docs_df = make_documents(spark, [(0, template), (1, items[1]), (2, filler)])
    assert collect_sorted_tuples(
        find_leaks(docs_df, make_df(spark, ITEM_SCHEMA, enumerate(items))),
        "doc_id",
        "item_id",
        "similarity",
    ) == [(1, 1, 1.0)]


def test_drop_contaminated_preserves_clean_rows(spark):
    leak = "which of these rivers is the longest"
    docs_df = with_conflicting_columns(
        make_documents(
            spark, [(1, leak), (1, "clean"), (1, "clean"), (None, leak), (None, None)]
        )
    )
    benchmark_df = make_df(spark, ITEM_SCHEMA, [(None, leak)])
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (1, "clean"),
    ]
    assert drop_contaminated(docs_df.limit(0), benchmark_df).isEmpty()


@pytest.mark.parametrize("items", [[], [(1, "")]], ids=["no items", "no words"])
def test_empty_benchmark_drops_no_rows(spark, items):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, "some text here")]),
            make_df(spark, ITEM_SCHEMA, items),
        ).count()
        == 1
    )
