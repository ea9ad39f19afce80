"""Compute corpus-wide frequencies for the keys in each block of texts.

Each text has hundreds of keys, such as shingles, so exploding to one row per key would take several times the corpus
size. Instead, texts are shuffled once into blocks. Each block pre-aggregates its keys and sends each distinct key,
packed into four bytes, to its hash bucket. Buckets sum the partial counts and return the totals. This limits skew:
a bucket receives even a hot key at most once per block.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.llm.words import flatten_bytes, pack_binary, run_starts

BUCKET_KEYS = 2**21
_ROW_BYTES = 64


@dataclass(frozen=True)
class BlockKeys:
    """A block's keys: uniformly distributed 64-bit `hashes`, their source `rows`, and optional 32-bit `labels`."""

    hashes: np.ndarray
    rows: np.ndarray
    labels: np.ndarray | None = None


@dataclass(frozen=True)
class KeyTotals:
    """Each key's corpus-wide count (1 if it occurs in only one row) and minimum label.

    Hashes are truncated for the shuffle, so about one key in 2,000 collides with another. Equal keys always get
    equal totals, and a key shared by two rows never gets a count of 1. A key with a count of 1 gets label 0.
    """

    counts: np.ndarray
    labels: np.ndarray


def _truncate_hashes(hashes: np.ndarray, bucket_bits: int) -> np.ndarray:
    """Keep the leading bits of each hash: the bucket id followed by a 32-bit key within that bucket."""
    return hashes >> np.uint64(32 - bucket_bits)


def _unpack_uint32(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(table[column].combine_chunks())
    return data.view(np.uint32), byte_offsets // 4


def _sort_into_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(values)
    return order, run_starts(values[order])


def _assign_run_ids(order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    run_ids = np.empty(len(order), np.int32)
    run_ids[order] = np.repeat(
        np.arange(len(starts), dtype=np.int32), np.diff(starts, append=len(order))
    )
    return run_ids


def _build_count_requests(block_id: int, keys: BlockKeys, bucket_bits: int) -> pa.Table:
    truncated_hashes = _truncate_hashes(keys.hashes, bucket_bits)
    order, starts = _sort_into_runs(truncated_hashes)
    distinct_hashes = truncated_hashes[order[starts]]
    rows = keys.rows[order]
    in_single_row = np.minimum.reduceat(rows, starts) == np.maximum.reduceat(
        rows, starts
    )
    counts = np.where(in_single_row, 1, np.diff(starts, append=len(order))).astype(
        np.uint32
    )
    labels = (
        np.zeros_like(counts)
        if keys.labels is None
        else np.minimum.reduceat(keys.labels[order], starts)
    )
    buckets = (distinct_hashes >> np.uint64(32)).astype(np.int64)
    offsets = np.append(run_starts(buckets), len(buckets))
    payload = {
        "keys": distinct_hashes.astype(np.uint32),
        "counts": counts,
        "labels": labels,
    }
    routing_columns = {
        "bucket": buckets[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block_id),
    }
    return pa.table(
        routing_columns
        | {name: pack_binary(values, offsets) for name, values in payload.items()}
    )


def _aggregate_count_requests(questions: pa.Table) -> pa.Table:
    keys, offsets = _unpack_uint32(questions, "keys")
    order, starts = _sort_into_runs(keys)
    counts = np.add.reduceat(
        _unpack_uint32(questions, "counts")[0][order], starts, dtype=np.int64
    )
    counts = np.minimum(counts, np.iinfo(np.uint32).max).astype(np.uint32)
    labels = np.minimum.reduceat(
        _unpack_uint32(questions, "labels")[0][order], starts
    ) * (counts > 1)
    run_ids = _assign_run_ids(order, starts)
    totals = {
        "counts": pack_binary(counts[run_ids], offsets),
        "labels": pack_binary(labels[run_ids], offsets),
    }
    return pa.table(
        {"block": questions["block"], "bucket": questions["bucket"]} | totals
    )


def collapse_duplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each batch and add a `copies` count, so duplicates cannot skew block sizes."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(
                batch.drop_columns("text").append_column(
                    "row", pa.array(np.arange(batch.num_rows))
                )
            )
            groups = indexed.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min"), ("row", "count")]
            )
            yield batch.take(groups["row_min"].to_numpy()).append_column(
                "copies", groups["row_count"].combine_chunks()
            )

    key_columns = [name for name in df.columns if name != "text"]
    return df.mapInArrow(
        deduplicate_batches, df.withColumn("copies", F.lit(1).cast("long")).schema
    )


def with_corpus_counts(
    df: DataFrame,
    extract_keys: Callable[[pa.Table], BlockKeys],
    transform_block: Callable[[pa.Table, BlockKeys, KeyTotals], pa.Table],
    schema: str,
    block_bytes: int,
    bytes_per_key: float,
) -> DataFrame:
    """Apply `transform_block` to each block of rows, passing its keys and their corpus-wide totals.

    `df` must have a `text` column; the other columns form the row key. Blocks hold about `block_bytes` of text.
    `bytes_per_key` is an estimate used only to choose the number of buckets.
    """
    total_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
    bucket_bits = int(total_bytes / bytes_per_key / BUCKET_KEYS).bit_length()
    row_hash = F.xxhash64(*[name for name in df.columns if name != "text"])
    blocks = (
        collapse_duplicate_rows(df)
        .withColumn("block", F.pmod(row_hash, F.lit(total_bytes // block_bytes + 1)))
        .repartition("block")
    )

    def build_requests(block: pa.Table) -> pa.Table:
        return _build_count_requests(
            block["block"][0].as_py(), extract_keys(block), bucket_bits
        )

    def apply_totals(block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = extract_keys(block)
        responses = responses.sort_by("bucket")
        run_ids = _assign_run_ids(
            *_sort_into_runs(_truncate_hashes(keys.hashes, bucket_bits))
        )
        return transform_block(
            block,
            keys,
            KeyTotals(
                _unpack_uint32(responses, "counts")[0][run_ids],
                _unpack_uint32(responses, "labels")[0][run_ids],
            ),
        )

    requests = blocks.groupBy("block").applyInArrow(
        build_requests,
        "bucket long, block long, keys binary, counts binary, labels binary",
    )
    responses = requests.groupBy("bucket").applyInArrow(
        _aggregate_count_requests,
        "block long, bucket long, counts binary, labels binary",
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(apply_totals, schema)
    )
