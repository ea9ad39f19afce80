"""Detect benchmark items in training text, including edited copies, using seed-and-extend alignment.

An n-gram's rarity is its surprisal under corpus-wide word frequencies. Unlike the n-gram's own count, this barely
changes when a leak is duplicated thousands of times. Rare n-grams from benchmark items serve as seeds. Seed hits in
a document define candidate passages, and Smith-Waterman alignment scores each passage against its item.

Seeds are selected in Spark over the whole benchmark. Only the final table of seeds and word hashes is broadcast, so
the corpus is never shuffled. A table too large for one index is split into size-bounded chunks, and the corpus is
scanned once per chunk. Chunking does not affect the results.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.llm.alignment import MATCH, Alignment, smith_waterman
from creditmill.llm.rows import (
    ROW_KEY,
    annotate,
    select_keyed_texts,
    checkpoint_and_cleanup,
    join_aggregate,
    materialize,
)
from creditmill.llm.words import (
    TokenizedTexts,
    hash_strings,
    ngram_hashes,
    normalized_word_spans,
    split_normalized_words,
    find_in_sorted,
    run_starts,
    slice_batches,
)

INDEX_BYTES = 16 * 2**20

_ITEM_KEY = ("item_id", "text_hash", "size")
_LEAKS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*ROW_KEY, "item_id", "start", "end", "score")]
    + [("similarity", pa.float64())]
)
_LEAKS_DDL = "doc_id long, text_hash long, item_id long, start long, end long, score long, similarity double"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for seed selection and leak detection.

    A seed is an n-gram of `seed_words` words with at least `seed_bits` of surprisal; the rarer half of an item's
    n-grams always qualify. Items shorter than a seed are indistinguishable from chance matches and never reported.

    Similarity is the alignment score divided by that of an exact copy. A leak must reach `min_similarity` and the
    score of `min_words` matching words (or the whole item), or the score of `certain_words` regardless of item length.
    """

    seed_words: int = 3
    seed_bits: float = 28.0
    min_similarity: float = 0.4
    min_words: int = 6
    certain_words: int = 13

    def min_score(self, item_length: int) -> float:
        """Return the minimum alignment score that counts as a leak of an item with `item_length` words."""
        return MATCH * min(
            max(self.min_similarity * item_length, min(self.min_words, item_length)),
            self.certain_words,
        )


class _SeedIndex:
    """Sorted seed index and item word hashes for one chunk of the benchmark."""

    def __init__(self, chunk: pa.Table, rule: LeakRule):
        words = chunk["words"].combine_chunks()
        seed_lists = chunk["seeds"].combine_chunks()
        self.item_ids = chunk["item_id"].to_pylist()
        self.rule = rule
        self.words = words.flatten().to_numpy().view(np.uint64)
        self.bounds = words.offsets.to_numpy().astype(np.int64)
        seeds = seed_lists.flatten().to_numpy().view(np.uint64)
        items = seed_lists.value_parent_indices().to_numpy()
        order = np.lexsort((items, seeds))
        self.seeds = seeds[order]
        self.seed_items = items[order]
        # Prefilter on a bitmap of seed hash prefixes so that most corpus n-grams skip the binary search.
        self.shift = np.uint64(64 - (16 * len(order) + 1).bit_length())
        self.may_be_seed = np.zeros(1 << (64 - int(self.shift)), bool)
        self.may_be_seed[self.seeds >> self.shift] = True

    def _passages(
        self, ngrams: np.ndarray, hits: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the item index and start and end word offsets of each candidate passage around one text's seed hits."""
        left = np.searchsorted(self.seeds, ngrams[hits])
        right = np.searchsorted(self.seeds, ngrams[hits], "right")
        counts = right - left
        items = self.seed_items[
            np.arange(counts.sum()) + np.repeat(right - np.cumsum(counts), counts)
        ]
        order = np.argsort(items, kind="stable")
        items = items[order]
        positions = np.repeat(hits, counts)[order]
        margins = 2 * (self.bounds[items + 1] - self.bounds[items])
        starts = run_starts(
            items, np.cumsum(np.diff(positions, prepend=0) > 2 * margins)
        )
        for start, end in zip(starts, [*starts[1:], len(items)]):
            yield items[start], positions[start] - margins[start], positions[
                end - 1
            ] + margins[start]

    def alignments(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, int, int, Alignment]]:
        """Yield the text index, item id, item length and alignment of each leak in the texts."""
        hashes = tokens.hashes()
        ngrams = ngram_hashes(hashes, self.rule.seed_words)
        hits = np.flatnonzero(self.may_be_seed[(ngrams >> self.shift).view(np.int64)])
        hits = hits[find_in_sorted(self.seeds, ngrams[hits]) >= 0]
        rows = np.searchsorted(tokens.bounds, hits, "right") - 1
        for row, row_hits in zip(np.unique(rows), np.split(hits, run_starts(rows)[1:])):
            text_start, text_end = tokens.bounds[row : row + 2]
            for item, start, end in self._passages(ngrams, row_hits):
                item_words = self.words[self.bounds[item] : self.bounds[item + 1]]
                start = max(start, text_start)
                score, match_start, match_end = smith_waterman(
                    item_words, hashes[start : min(end, text_end)]
                )
                if score >= self.rule.min_score(len(item_words)):
                    offset = start - text_start
                    yield row, self.item_ids[item], len(item_words), Alignment(
                        score, offset + match_start, offset + match_end
                    )

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Scan batches of keyed texts and yield batches of detected leaks."""
        for batch in slice_batches(batches):
            leaks, spans = [], {}
            for row, item_id, item_length, (score, start, end) in self.alignments(
                split_normalized_words(batch["text"])
            ):
                if row not in spans:
                    spans = {row: normalized_word_spans(batch["text"][row].as_py())}
                key = [batch[name][row].as_py() for name in ROW_KEY]
                leak = [
                    *key,
                    item_id,
                    spans[row][start][0],
                    spans[row][end - 1][1],
                    score,
                    score / (MATCH * item_length),
                ]
                leaks.append(dict(zip(_LEAKS_SCHEMA.names, leak)))
            yield pa.RecordBatch.from_pylist(leaks, _LEAKS_SCHEMA)


def _tokenize_items(benchmark: DataFrame, seed_words: int) -> DataFrame:
    """Explode distinct items into words, with position `at` and hashes of the `word` and any `gram` starting there."""

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = split_normalized_words(batch["text"])
            hashes, row_indices, positions = (
                tokens.hashes(),
                tokens.owners(),
                np.arange(len(tokens.codes)),
            )
            ngrams = ngram_hashes(np.pad(hashes, (0, seed_words - 1)), seed_words)
            token_columns = {
                "at": positions - tokens.bounds[row_indices],
                "word": hashes.view(np.int64),
                "gram": pa.array(
                    ngrams.view(np.int64),
                    mask=positions + seed_words > tokens.bounds[row_indices + 1],
                ),
            }
            yield pa.record_batch(
                {name: batch[name].take(row_indices) for name in _ITEM_KEY}
                | token_columns
            )

    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    items = items.filter(F.col("text").isNotNull()).distinct()
    items = items.withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "size": F.octet_length("text").cast("long") + 16,
        }
    )
    return items.mapInArrow(
        tokenize_batches,
        "item_id long, text_hash long, size long, at long, word long, gram long",
    )


def _compute_word_surprisal(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Compute the surprisal in `bits` of each distinct `word` in `words` from its frequency across all texts."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = split_normalized_words(batch["text"])
            occurrences = np.bincount(tokens.codes, minlength=len(tokens.vocabulary))
            yield pa.record_batch(
                {
                    "found": hash_strings(tokens.vocabulary).view(np.int64),
                    "count": occurrences,
                }
            )

    vocabulary = words.select("word").distinct()
    counts = texts.select("text").mapInArrow(count_words, "found long, count long")
    # Words outside the benchmark vocabulary are grouped under null. Counts use add-one smoothing.
    counts = counts.join(vocabulary, F.col("found") == F.col("word"), "left").select(
        "word", "count"
    )
    counts = counts.union(vocabulary.withColumn("count", F.lit(1)))
    smoothed = checkpoint_and_cleanup(
        counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    total = (smoothed.agg(F.sum("count")).first()[0] or 0) + 1
    return smoothed.dropna().select(
        "word", F.log2(total / F.col("count")).alias("bits")
    )


def _build_seed_table(
    texts: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    """Return one row per item that has seeds, with the hashes of its ordered `words` and distinct `seeds`."""
    words = materialize(_tokenize_items(benchmark, rule.seed_words))
    ngram_counts = (
        words.dropna(subset="gram").groupBy("gram").agg(F.count("*").alias("uses"))
    )
    scored = join_aggregate(
        join_aggregate(words, _compute_word_surprisal(texts, words), "word"),
        ngram_counts,
        "gram",
        "left",
    )
    item_window = Window.partitionBy(*_ITEM_KEY)
    # Penalize phrases shared by many items, such as question templates: they are more common than their words suggest.
    bits = F.sum("bits").over(
        item_window.orderBy("at").rowsBetween(0, rule.seed_words - 1)
    ) - 2 * F.log2("uses")
    scored = scored.withColumn("bits", bits)
    scored = scored.withColumn(
        "is_seed",
        F.col("bits")
        >= F.least(F.lit(rule.seed_bits), F.median("bits").over(item_window)),
    )
    seed_table = scored.groupBy(*_ITEM_KEY).agg(
        F.sort_array(F.collect_list(F.struct("at", "word")))["word"].alias("words"),
        F.collect_set(F.when(F.col("is_seed"), F.col("gram"))).alias("seeds"),
    )
    return checkpoint_and_cleanup(seed_table.filter(F.size("seeds") > 0))


def _iter_seed_chunks(items: DataFrame, depth: int = 0) -> Iterator[pa.Table]:
    """Yield seed table chunks covering at most `INDEX_BYTES` of text, or one item. Check sizes before collecting."""
    n_items, total_bytes = items.agg(F.count("*"), F.sum("size")).first()
    if n_items > 1 and total_bytes > INDEX_BYTES:
        for bucket in (0, 1):
            yield from _iter_seed_chunks(
                items.filter(
                    F.pmod(F.xxhash64(F.lit(depth), *_ITEM_KEY), F.lit(2)) == bucket
                ),
                depth + 1,
            )
    elif n_items:
        yield items.toArrow()


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return one row per leaked passage: row key, `item_id`, `start` and `end` in code points, `score`, `similarity`.

    Case and punctuation are ignored. Null texts on either side never match, and duplicate rows count once.
    """
    texts = select_keyed_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    leaks = docs.sparkSession.createDataFrame(_LEAKS_SCHEMA.empty_table())
    for chunk in _iter_seed_chunks(_build_seed_table(texts, benchmark, rule)):
        leaks = leaks.union(
            checkpoint_and_cleanup(
                texts.mapInArrow(_SeedIndex(chunk, rule).scan, _LEAKS_DDL)
            )
        )
    return leaks.distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Add a `contaminated` flag, the leaked passage count `n_leaks`, and the most similar passage `leak` to `docs`.

    Similarity ties are broken by smallest item id, then earliest position. All rows and other columns are preserved;
    existing columns with these three names are overwritten. An empty benchmark flags nothing.
    """
    leak = F.struct("item_id", "start", "end", "score", "similarity")
    top_leak = F.min_by(leak, F.struct(-F.col("similarity"), leak)).alias("leak")
    flagged = annotate(
        docs,
        find_leaks(docs, benchmark, rule)
        .groupBy(*ROW_KEY)
        .agg(F.count("*").alias("n_leaks"), top_leak),
    )
    return flagged.withColumns(
        {
            "contaminated": F.col("n_leaks").isNotNull(),
            "n_leaks": F.zeroifnull("n_leaks"),
        }
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the rows of `docs` that contain no leaks, unchanged."""
    flagged = flag_contaminated(
        docs.select("doc_id", "text", F.struct("*").alias("row")), benchmark, rule
    )
    return flagged.filter(~F.col("contaminated")).select("row.*")
