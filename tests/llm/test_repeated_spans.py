"""Test suffix array construction and repeated span removal against brute-force implementations."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmill.llm.repeated_spans import remove_repeated_spans
from creditmill.llm.suffix_array import suffix_array
from tests.llm.corpora import TextGenerator, make_documents, with_conflicting_columns


@settings(deadline=None, max_examples=400)
@given(
    st.binary(max_size=40)
    | st.lists(st.sampled_from([b"\0", b"ab", b"aab", b"b", b"\xff"]), max_size=60).map(
        b"".join
    )
)
def test_suffix_array_matches_naive_sort(text):
    assert suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def brute_force_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    def get_sliding_windows(content: bytes) -> list[bytes]:
        return [content[pos : pos + length] for pos in range(len(content) - length + 1)]

    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    expected = []
    for doc_id, content in sorted(
        (row for row in encoded_docs if row[0] is not None), reverse=True
    ):
        min_id_by_window |= dict.fromkeys(get_sliding_windows(content), doc_id)
    for doc_id, content in encoded_docs:
        removal_mask = bytearray(len(content))
        for pos, window in enumerate(get_sliding_windows(content)):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removal_mask[pos : pos + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )
        expected.append(
            (
                doc_id,
                [match.span() for match in re.finditer(b"x+", removal_mask)],
                retained_bytes,
            )
        )
    return sorted(expected, key=repr)


@pytest.mark.parametrize("length", [50, 9])
def test_span_removal_matches_brute_force(spark, monkeypatch, length):
    monkeypatch.setattr("creditmill.llm.repeated_spans.FRAGMENT_WINDOWS", 3000)
    monkeypatch.setattr("creditmill.llm.repeated_spans.SHARD_BYTES", 5000)
    monkeypatch.setattr("creditmill.llm.passage_routing._BLOCK_BYTES", 20_000)
    monkeypatch.setattr("creditmill.llm.corpus_counts.BUCKET_KEYS", 2000)
    generator = TextGenerator(8, "abcé𝒳")
    long_text = generator.text(3000)
    shared_text = generator.text(12)
    texts = [
        None,
        "",
        "short",
        "q" * 49,
        "q" * 50,
        "q" * 51,
        "q" * 9000,
        "xy" * 300,
        "yx" * 30,
        long_text,
    ]
    texts += [generator.edited(long_text, 300), generator.text(20) * 3]
    texts += [
        f"{generator.text(n % 7)} {shared_text[n % 11 :]} {generator.text(n % 5)}"
        for n in range(150)
    ]
    generator.random.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (None, long_text),
        *[(900, "only ever under one id, " * 9)] * 2,
        (900, shared_text),
    ]
    output_rows = remove_repeated_spans(
        with_conflicting_columns(make_documents(spark, rows)), length
    ).collect()
    actual = [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in output_rows
    ]
    assert sorted(actual, key=repr) == brute_force_repeated_spans(rows, length)


@pytest.mark.parametrize(
    "rows", [[], [(1, "a text that is long enough but that no other document has")]]
)
def test_corpus_without_repeated_spans_is_unchanged(spark, rows):
    assert [
        (row.doc_id, row.kept.decode())
        for row in remove_repeated_spans(make_documents(spark, rows)).collect()
    ] == rows
