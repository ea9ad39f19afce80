"""Build two separate feature views of a document, text and page metadata, as L2-normalised sparse vectors."""

import numpy as np
import pyarrow as pa

from creditmill.llm.logistic import SparseRows
from creditmill.llm.words import (
    flatten_bytes,
    hash_strings,
    run_starts,
    mix64,
    split_words,
)

WIDTH = 2**16

# Byte classes for word shapes: lowercase and non-ASCII map to "a", uppercase to "A", digits to "0", others unchanged.
_CHAR_SHAPES = np.array(
    [97 if byte > 127 or 97 <= byte <= 122 else byte for byte in range(256)], np.uint64
)
_CHAR_SHAPES[65:91], _CHAR_SHAPES[48:58] = 65, 48
_REPEATED_WORD_FEATURE = 1

# Pad every text with this many tokens of a single feature, so that one or two words cannot dominate a short text.
_PADDING_TOKENS = 16

# Likewise, smooth page statistics with the counts of one typical line: bytes, line breaks, spaces, compressed bytes.
_PADDING_LINE = (128, 1, 20, 80)


def _bag_of_features(rows: np.ndarray, columns: np.ndarray, n_rows: int) -> SparseRows:
    """Weight each row's features by the square root of their relative frequency, giving every row unit L2 norm."""
    entries = np.sort(rows * WIDTH + columns)
    starts = run_starts(entries)
    row_ids = entries[starts] // WIDTH
    frequencies = (
        np.diff(starts, append=len(entries))
        / np.bincount(rows, minlength=n_rows)[row_ids]
    )
    offsets = np.searchsorted(row_ids, np.arange(n_rows + 1))
    return SparseRows(
        entries[starts].astype(np.uint16),
        np.sqrt(frequencies).astype(np.float16),
        offsets,
    )


def text_view(texts: pa.Array) -> SparseRows:
    """Hash each word and its shape (first and last character class), or a repeat marker for consecutive duplicates."""
    words = split_words(texts)
    vocab_bytes, offsets = flatten_bytes(words.vocabulary)
    vocab_bytes = np.append(vocab_bytes, np.uint8(0))
    shapes = mix64(
        _CHAR_SHAPES[vocab_bytes[offsets[:-1]]] << np.uint64(8)
        | _CHAR_SHAPES[vocab_bytes[offsets[1:] - 1]]
    )
    row_ids = words.owners()
    shape_features = np.full(len(words.codes), _REPEATED_WORD_FEATURE, np.uint16)
    starts = run_starts(row_ids, words.codes)
    shape_features[starts] = shapes.astype(np.uint16)[words.codes[starts]]
    word_features = hash_strings(words.vocabulary).astype(np.uint16)[words.codes]
    padding_row_ids = np.repeat(np.arange(len(texts)), _PADDING_TOKENS)
    columns = np.concatenate(
        [word_features, shape_features, np.zeros(len(padding_row_ids), np.uint16)]
    )
    return _bag_of_features(
        np.concatenate([row_ids, row_ids, padding_row_ids]), columns, len(texts)
    )


def metadata_view(texts: pa.Array, attributes: np.ndarray) -> SparseRows:
    """Build hashed features from page attributes and binned size, line length, spacing and compression ratio.

    `attributes` holds one row of 64-bit hashes per text. This view contains no word features.
    """
    data, offsets = flatten_bytes(texts)
    codec = pa.Codec("zstd", 1)
    bodies = [data[start:end].tobytes() for start, end in zip(offsets, offsets[1:])]
    counts = [
        (len(body), body.count(b"\n"), body.count(b" "), len(codec.compress(body)))
        for body in bodies
    ]
    log_size, log_lines, log_spaces, log_compressed_size = np.log2(
        np.array(counts) + _PADDING_LINE
    ).T
    metrics = [
        log_size,
        log_size - log_lines,
        6 * (log_size - log_spaces),
        4 * (log_compressed_size - log_size),
    ]
    # Coarse bins generalise from few labels; fine bins add precision with many. Typical values vary with page size.
    bins = [
        np.floor(metric * resolution).astype(np.int64)
        for metric in metrics
        for resolution in (0.5, 1, 2)
    ]
    feature_crosses = [bins[0] * 1000 + other for other in bins[4::3]] + [
        bins[7] * 1000 + bins[10]
    ]
    values = np.column_stack([*bins, *feature_crosses, attributes]).view(np.uint64)
    columns = mix64(mix64(values) + np.arange(values.shape[1], dtype=np.uint64)).astype(
        np.uint16
    )
    return _bag_of_features(
        np.repeat(np.arange(len(texts)), values.shape[1]), columns.ravel(), len(texts)
    )
