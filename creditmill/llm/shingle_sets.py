"""Convert documents to word shingle sets, sorted rarest first, with an adaptive prefix length for each set."""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from creditmill.llm.corpus_counts import BlockKeys, KeyTotals, with_corpus_counts
from creditmill.llm.rows import select_keyed_texts
from creditmill.llm.words import ngram_hashes, run_starts, split_words

BLOCK_BYTES = 4 * 2**20
_BYTES_PER_WORD = 6

_SCHEMA = (
    "doc_id long, text_hash long, copies long, size long, set_key binary, required int, centrality double, "
    "shared array<long>"
)


def choose_required_matches(frequencies: np.ndarray, overlap: int, limit: int) -> int:
    """Choose how many prefix shingles a candidate must share, given a set's sorted corpus frequencies.

    Requiring more matches lengthens the prefix compared with every candidate, but leaves fewer candidates to verify:
    with m required matches, each one that passes accounts for m other occurrences of the prefix shingles. Return the
    m with the lowest estimated cost.
    """
    size = len(frequencies)
    match_counts = np.arange(1, min(limit, overlap) + 1)
    prefix_lengths = size - overlap + match_counts
    occurrences = np.cumsum(frequencies.astype(np.int64) - 1)[prefix_lengths - 1]
    n_candidates = occurrences[0]
    return int(
        match_counts[
            np.argmin(
                n_candidates * prefix_lengths
                + np.minimum(n_candidates, occurrences / match_counts) * size
            )
        ]
    )


@dataclass(frozen=True)
class Shingling:
    """Shingling parameters: words per shingle, similarity threshold, and maximum required prefix matches."""

    words: int = 5
    min_percent: int = 75
    max_required: int = 8

    def _keys(self, block: pa.Table) -> BlockKeys:
        words = split_words(pc.ascii_lower(block["text"].combine_chunks()))
        word_hashes = words.hashes()
        shingles = ngram_hashes(word_hashes, self.words)
        sets = [
            (
                np.sort(shingles[start : end - self.words + 1])
                if end - start >= self.words
                else ngram_hashes(word_hashes[start:end], max(end - start, 1))
            )
            for start, end in zip(words.bounds.tolist(), words.bounds[1:].tolist())
        ]
        rows = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
        hashes = np.concatenate(sets)
        distinct_indices = run_starts(rows, hashes)
        return BlockKeys(hashes[distinct_indices], rows[distinct_indices])

    def _describe(
        self, block: pa.Table, keys: BlockKeys, totals: KeyTotals
    ) -> pa.Table:
        bounds = np.searchsorted(keys.rows, np.arange(block.num_rows + 1))
        sizes = np.diff(bounds)
        min_overlaps = -(-sizes * self.min_percent // 100)
        n_shared = np.bincount(keys.rows[totals.counts > 1], minlength=block.num_rows)
        set_keys, required_matches, shared_shingles = (
            [None] * block.num_rows for _ in range(3)
        )
        for row in np.flatnonzero((sizes > 0) & (n_shared >= min_overlaps)):
            hashes = keys.hashes[bounds[row] : bounds[row + 1]]
            frequencies = totals.counts[bounds[row] : bounds[row + 1]]
            order = np.argsort(frequencies, kind="stable")
            set_keys[row] = hashlib.blake2b(hashes, digest_size=16).digest()
            required_matches[row] = choose_required_matches(
                frequencies[order], min_overlaps[row], self.max_required
            )
            shared_shingles[row] = hashes[order[-n_shared[row] :]].view(np.int64)
        return pa.table(
            {
                "doc_id": block["doc_id"],
                "text_hash": block["text_hash"],
                "copies": block["copies"],
                "size": sizes,
                "set_key": pa.array(set_keys, pa.binary()),
                "required": pa.array(required_matches, pa.int32()),
                "centrality": np.bincount(
                    keys.rows, np.log(totals.counts), block.num_rows
                )
                / np.maximum(sizes, 1),
                "shared": pa.array(shared_shingles, pa.list_(pa.int64())),
            }
        )

    def sets(self, docs: DataFrame) -> DataFrame:
        """Return each row's key, `copies`, shingle set `size` and `centrality` (mean log shingle frequency).

        A set can only have a near-duplicate if enough of its shingles occur in other sets. Only those sets get a
        `set_key` (equal for identical sets), a `required` match count, and their `shared` shingles as 64-bit hashes,
        rarest first. Shingles unique to a set sort before the shared ones and are counted but not stored.
        """
        return with_corpus_counts(
            select_keyed_texts(docs),
            self._keys,
            self._describe,
            _SCHEMA,
            BLOCK_BYTES,
            _BYTES_PER_WORD,
        )
