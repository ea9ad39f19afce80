"""Split a corpus into passages so that identical byte windows get the same partition key (`home`).

A window's anchor is its minimizer, the fixed-length substring with the smallest hash, so identical windows have
identical anchors. A window whose anchor is unique in the corpus cannot be a duplicate and is dropped. The rest are
keyed by their anchor's `home`, which identifies one byte range of one text containing that anchor. The key stays
constant along a long match, so adjacent windows are shuffled together as a single passage.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from creditmill.llm.corpus_counts import BlockKeys, KeyTotals, with_corpus_counts
from creditmill.llm.words import flatten_bytes, pack_binary, run_starts, mix64

# Approximate interval for content-defined chunking, which gives duplicated text identical interior passages.
MAX_WINDOWS_PER_PASSAGE = 256
BYTES_PER_BUCKET = 4096
HOT_KEY_THRESHOLD = 64

_BLOCK_KEYS = 2**20
_BLOCK_BYTES = 4 * 2**20
_STRIP_BYTES = 2**14
_SCHEMA = (
    "doc_id long, text_hash long, start long, text binary, home long, crowded boolean"
)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the eight bytes starting at each offset as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)


def uint64_offsets(length: int) -> list[int]:
    """Return the offsets of the eight-byte reads needed to cover `length` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash the substring of `length` bytes starting at each offset."""
    words = sliding_uint64_view(data).copy()
    hashes = np.zeros(len(data) - length + 1, np.uint64)
    for offset in uint64_offsets(length):
        hashes = mix64(hashes ^ words[offset : offset + len(hashes)])
    return hashes


@dataclass(frozen=True, kw_only=True)
class _AnchorRuns(BlockKeys):
    """Runs of windows sharing an anchor, with block offsets (`places`), document offsets (`starts`) and lengths."""

    places: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray


@dataclass(frozen=True)
class PassageRouter:
    """Routes windows of `window` bytes by anchors of `anchor` bytes. Anchors must be at least 8 bytes long."""

    window: int
    anchor: int

    @property
    def _windows_per_run(self) -> int:
        return (self.window - self.anchor) // 2 + 1

    def _anchors(self, data: np.ndarray) -> np.ndarray:
        hashes = substring_hashes(data, self.anchor)
        n_covered = 1
        n_candidates = self.window - self.anchor + 1
        while step := min(n_covered, n_candidates - n_covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        return hashes

    def _runs(self, block: pa.Table) -> _AnchorRuns:
        data, offsets = flatten_bytes(block["text"].combine_chunks())
        chunk_starts = range(0, len(data) - self.window + 1, _STRIP_BYTES)
        anchors = np.concatenate(
            [
                self._anchors(data[i : i + _STRIP_BYTES + self.window - 1])
                for i in chunk_starts
            ]
        )
        row_ids = np.repeat(np.arange(block.num_rows, dtype=np.int32), np.diff(offsets))
        row_ids = np.where(
            row_ids[: len(anchors)] == row_ids[self.window - 1 :],
            row_ids[: len(anchors)],
            -1,
        )
        run_offsets = run_starts(anchors, row_ids)
        within_row = row_ids[run_offsets] >= 0
        run_offsets, n_windows = (
            run_offsets[within_row],
            np.diff(run_offsets, append=len(anchors))[within_row],
        )
        rows = row_ids[run_offsets]
        starts = run_offsets + (block["start"].to_numpy() - offsets[:-1])[rows]
        partition_keys = (
            block["text_hash"].to_numpy()[rows] + starts // BYTES_PER_BUCKET
        ).astype(np.uint32)
        return _AnchorRuns(
            mix64(anchors[run_offsets]),
            rows,
            partition_keys,
            places=run_offsets,
            starts=starts,
            n_windows=n_windows,
        )

    def _passages(
        self, block: pa.Table, runs: _AnchorRuns, totals: KeyTotals
    ) -> pa.Table:
        is_shared = totals.counts > 1
        is_hot_key = totals.counts > HOT_KEY_THRESHOLD
        is_boundary = (
            runs.hashes.astype(np.uint32)
            % max(MAX_WINDOWS_PER_PASSAGE // self._windows_per_run, 1)
            == 0
        )
        first_runs = run_starts(
            runs.rows, is_shared, is_hot_key, totals.labels, np.cumsum(is_boundary)
        )
        lengths = (np.add.reduceat(runs.n_windows, first_runs) + self.window - 1)[
            is_shared[first_runs]
        ]
        first_runs = first_runs[is_shared[first_runs]]
        offsets = np.concatenate([[0], np.cumsum(lengths)])
        data, _ = flatten_bytes(block["text"].combine_chunks())
        content = data[
            np.arange(offsets[-1])
            + np.repeat(runs.places[first_runs] - offsets[:-1], lengths)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"].take(runs.rows[first_runs]),
                "text_hash": block["text_hash"].take(runs.rows[first_runs]),
                "start": runs.starts[first_runs],
                "text": pack_binary(content, offsets),
                "home": totals.labels[first_runs].astype(np.int64),
                "crowded": is_hot_key[first_runs],
            }
        )

    def route(self, fragments: DataFrame) -> DataFrame:
        """Return candidate duplicate passages with their partition key (`home`) and hot-key flag (`crowded`).

        Fragments and passages both have a row key, a `start` byte offset, and at least one window of `text`.
        """
        block_bytes = min(_BLOCK_KEYS * self._windows_per_run, _BLOCK_BYTES)
        return with_corpus_counts(
            fragments,
            self._runs,
            self._passages,
            _SCHEMA,
            block_bytes,
            self._windows_per_run,
        )
