"""Batch tokenization and n-gram hashing for use inside Spark tasks."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 * 2**20

# Matches the tokens of `split_normalized_words`: everything except control characters, whitespace and punctuation
# in the ASCII, Latin-1, General Punctuation and CJK blocks.
_WORD_PATTERN = re.compile(r"[^\x00-/:-@\[-`{-\xbf -‿　-〿]+")
_ASCII_PUNCTUATION_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts. Text `i` spans `codes[bounds[i]:bounds[i + 1]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return hash_strings(self.vocabulary)[self.codes]

    def owners(self) -> np.ndarray:
        """Return the index of each token's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about `SLICE_BYTES` to limit a task's memory use."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        starts = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that has no nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice of `values` into a binary value, which Spark transfers far more cheaply than a numeric array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace without normalization."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_non_empty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(is_non_empty)])[
        token_lists.offsets.to_numpy()
    ]
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_non_empty], offsets
    )


def split_normalized_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lowercase words, treating punctuation as whitespace."""
    data, offsets = flatten_bytes(texts)
    cleaned = np.frombuffer(
        bytearray(data).translate(_ASCII_PUNCTUATION_TO_SPACE), np.uint8
    )
    two_byte_punct_starts = np.flatnonzero(data == 0xC2)
    three_byte_punct_starts = np.flatnonzero(
        ((data[:-1] | 1) == 0xE3) & (data[1:] == 0x80)
    )
    cleaned[two_byte_punct_starts[:, None] + np.arange(2)] = 32
    cleaned[three_byte_punct_starts[:, None] + np.arange(3)] = 32
    tokens = split_words(pack_binary(cleaned, offsets).view(pa.string()))
    return TokenizedTexts(pc.utf8_lower(tokens.vocabulary), tokens.codes, tokens.bounds)


def normalized_word_spans(text: str) -> list[tuple[int, int]]:
    """Return the start and end code point offsets of each token that `split_normalized_words` produces."""
    return [match.span() for match in _WORD_PATTERN.finditer(text)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
        len(strings),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed


def ngram_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Return a hash of each n-gram of `length` words, indexed by its start position."""
    count = max(len(word_hashes) - length + 1, 0)
    hashes = np.full(count, length, np.uint64)
    for offset in range(length):
        hashes = mix64(hashes ^ word_hashes[offset : offset + count])
    return hashes


def find_in_sorted(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the first index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index at which any of the equal-length arrays changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)
