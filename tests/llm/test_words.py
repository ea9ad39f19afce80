"""Splitting texts inside a task."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from creditmill.llm.words import (
    TokenizedTexts,
    normalized_word_spans,
    split_normalized_words,
    split_words,
)

TEXTS = st.lists(st.text("aB9 \t\n\v\x1c\0,é\xa0«—€。あ𝒳"), min_size=1)


def to_word_lists(words: TokenizedTexts) -> list[list[str]]:
    spelled = words.vocabulary.take(words.codes).to_pylist()
    return [spelled[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_words_end_at_ascii_white_space_only(texts):
    assert to_word_lists(split_words(pa.array(["cut off", *texts])[1:])) == [
        [word.decode() for word in text.encode().split()] for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_spans_point_at_the_plain_words(texts):
    pointed_at = [
        [text[start:end].lower() for start, end in normalized_word_spans(text)]
        for text in texts
    ]
    assert (
        to_word_lists(split_normalized_words(pa.array(["cut off", *texts])[1:]))
        == pointed_at
    )
