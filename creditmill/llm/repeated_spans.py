"""Exact substring deduplication: use suffix arrays to remove long byte strings that occur in an earlier document.

The corpus is too large for a single suffix array, so text is partitioned into small shards that co-locate identical
windows (see `passage_routing`). Sorting a shard's suffixes makes identical windows adjacent, and only the occurrences
with the smallest document id are kept. Hashes only route and prefilter the text; matches are verified on the bytes.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.llm.passage_routing import (
    PassageRouter,
    sliding_uint64_view,
    substring_hashes,
    uint64_offsets,
)
from creditmill.llm.rows import (
    ROW_KEY,
    annotate,
    select_keyed_texts,
    evaluate_once,
    checkpoint_and_cleanup,
    text_or_empty,
)
from creditmill.llm.suffix_array import suffix_array
from creditmill.llm.words import flatten_bytes, find_in_sorted, run_starts

FRAGMENT_WINDOWS = 2**16
SHARD_BYTES = 2**17


def _split_into_fragments(docs: DataFrame, window: int) -> DataFrame:
    """Split texts into overlapping byte fragments of bounded length, with each window in exactly one fragment."""
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    texts = texts.filter(F.col("doc_id").isNotNull() & (F.length("text") >= window))
    starts = F.sequence(
        F.lit(0),
        F.greatest(F.length("text") - window, F.lit(0)),
        F.lit(FRAGMENT_WINDOWS),
    )

    def build_fragment(start: Column) -> Column:
        content = F.substring("text", start + 1, FRAGMENT_WINDOWS + window - 1)
        return F.struct(start.cast("long").alias("start"), content.alias("text"))

    return texts.select(*ROW_KEY, F.inline(F.transform(starts, build_fragment)))


def _route_passages(docs: DataFrame, window: int) -> DataFrame:
    """Return all candidate duplicate passages with their partition key, `home`.

    Passages around a very frequent anchor would skew its partition. They are rerouted with the whole window as the
    anchor, which trims them to the frequent text itself, so the resulting passages are identical.
    """
    coarse = checkpoint_and_cleanup(
        PassageRouter(window, max(window // 16 * 8, 8)).route(
            _split_into_fragments(docs, window)
        )
    )
    fine = checkpoint_and_cleanup(
        PassageRouter(window, window).route(
            coarse.filter("crowded").drop("home", "crowded")
        )
    )
    return coarse.filter(~F.col("crowded")).unionByName(fine)


def _filter_candidate_bytes(
    data: np.ndarray, passage_ids: np.ndarray, window_starts: np.ndarray, window: int
) -> np.ndarray:
    """Return the byte indices to sort: those of passages with a window hash that occurs more than once in the shard."""
    hashes = substring_hashes(data, window)[window_starts]
    sorted_hashes = np.sort(hashes)
    is_duplicate = (
        find_in_sorted(
            sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]], hashes
        )
        >= 0
    )
    return np.flatnonzero(
        np.isin(passage_ids, passage_ids[window_starts[is_duplicate]])
    )


def find_first_occurrences(
    passages: pa.Array, doc_ids: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Find the smallest document id containing each window, and group consecutive windows with that id into runs.

    Return four arrays with one entry per run: passage index, start offset, end offset and smallest document id.
    """
    data, bounds = flatten_bytes(passages)
    passage_ids = np.repeat(np.arange(len(passages)), np.diff(bounds))
    has_window = np.arange(len(data)) + window <= bounds[passage_ids + 1]
    window_starts = np.flatnonzero(has_window)
    candidate_indices = _filter_candidate_bytes(
        data, passage_ids, window_starts, window
    )
    order = candidate_indices[suffix_array(data[candidate_indices].tobytes())]
    order, uint64_view = order[has_window[order]], sliding_uint64_view(data)
    group_starts = run_starts(
        *[uint64_view[order + offset] for offset in uint64_offsets(window)]
    )
    min_doc_ids = doc_ids[passage_ids]
    min_doc_ids[order] = np.repeat(
        np.minimum.reduceat(doc_ids[passage_ids[order]], group_starts),
        np.diff(group_starts, append=len(order)),
    )
    runs = run_starts(passage_ids[window_starts], min_doc_ids[window_starts])
    starts = window_starts[runs]
    lengths = np.diff(runs, append=len(window_starts)) + window - 1
    offsets = starts - bounds[passage_ids[starts]]
    return passage_ids[starts], offsets, offsets + lengths, min_doc_ids[starts]


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent byte spans for each row key."""
    window_spec = Window.partitionBy(*ROW_KEY).orderBy("start", "end")
    is_run_start = F.col("start") > F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    numbered = spans.withColumn("opens", is_run_start).withColumn(
        "run", F.count_if("opens").over(window_spec)
    )
    return (
        numbered.groupBy(*ROW_KEY, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .drop("run")
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Return the row key, `start` and `end` of each maximal byte span covered by substrings from smaller doc ids."""
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8.")

    def search_shard(shard: pa.Table) -> pa.Table:
        occurrences = find_first_occurrences(
            shard["text"].combine_chunks(), shard["first_id"].to_numpy(), min_bytes
        )
        is_duplicate = occurrences[3] < shard["last_id"].to_numpy()[occurrences[0]]
        row_indices, *run_columns = (column[is_duplicate] for column in occurrences)
        return pa.table(
            [
                *shard.select(["shard", "digest"]).take(row_indices).columns,
                *run_columns,
            ],
            ["shard", "digest", "low", "high", "earliest"],
        )

    passages = _route_passages(docs, min_bytes)
    n_shards = (
        passages.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // SHARD_BYTES + 1
    passages = passages.withColumn("shard", F.pmod(F.xxhash64("home"), F.lit(n_shards)))
    digest = F.unhex(F.sha2("text", 256))
    distinct_passages = passages.groupBy("shard", "text").agg(
        F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id")
    )
    runs = distinct_passages.withColumn("digest", digest).groupBy("shard")
    runs = runs.applyInArrow(
        search_shard, "shard long, digest binary, low long, high long, earliest long"
    )
    duplicates = (
        passages.withColumn("digest", digest)
        .join(runs, ["shard", "digest"])
        .filter("earliest < doc_id")
    )
    return _merge_spans(
        duplicates.selectExpr(*ROW_KEY, "start + low AS start", "start + high AS end")
    )


def remove_repeated_spans(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add `removed`, a sorted array of duplicate byte spans (`start`, `end`), and `kept`, the remaining bytes.

    Matches are computed on the original input and never cross document boundaries. Repeats within one id are kept, so
    duplicate rows do not affect each other. Rows with a null id are excluded from matching, and null text is treated
    as empty. `kept` is binary because a span may split a multi-byte character. Existing `removed` and `kept` columns
    are replaced.
    """
    spans = find_repeated_spans(docs, min_bytes).groupBy(*ROW_KEY)
    annotated = annotate(
        docs,
        spans.agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed")
        ),
    )
    removed = F.col("removed")

    def strip_spans(content: Column) -> Column:
        starts = F.array_prepend(removed["end"], 0)
        ends = F.array_append(removed["start"], F.length(content))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(content, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.concat_ws("", parts).cast("binary")

    annotated = annotated.withColumn("removed", F.coalesce(removed, F.array()))
    return annotated.withColumn(
        "kept", evaluate_once(text_or_empty().cast("binary"), strip_spans)
    )
