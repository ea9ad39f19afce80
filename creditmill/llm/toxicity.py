"""Detect toxic passages as maximal-scoring segments of token log-odds and compute length-adjusted document scores.

Log-odds are estimated from word counts in labelled documents with a Dirichlet prior. A linear scan finds all maximal
segments in a text. Longer texts produce higher segment scores by chance, so each segment is tested against the
extreme-value distribution of clean text. The surprisals of significant segments are summed and mapped to a
probability. Both steps are calibrated on out-of-fold scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.llm.logistic import Calibration, sigmoid
from creditmill.llm.rows import (
    select_keyed_texts,
    sample_labels,
    checkpoint_and_cleanup,
)
from creditmill.llm.segments import ExtremeValueLaw, Segment, maximal_segments
from creditmill.llm.words import (
    ngram_hashes,
    normalized_word_spans,
    split_normalized_words,
    run_starts,
    mix64,
    slice_batches,
)

FOLDS = 5

# Word prefixes are also counted as stems, so that unseen inflections of a toxic word still match.
STEM_LENGTHS = (4, 6)

# Dirichlet prior pseudo-count per term, split between the two classes in proportion to their sizes.
PRIOR_COUNT = 1.0
MIN_LOG_ODDS = 1.0

_SIGNATURES, _SIGNATURE_WORDS = 4, 8
_PASSAGE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of toxic terms, with a background value for other words. `cut` is the stem length (0 = whole word)."""

    terms: pa.Table
    background: float

    def segments(self, texts: pa.Array) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's token count and maximal segments. Each token takes its highest matching log-odds."""
        tokens = split_normalized_words(texts)
        vocab_scores = np.full(len(tokens.vocabulary), self.background)
        for stem_length in (0, *STEM_LENGTHS):
            terms = self.terms.filter(pc.equal(self.terms["cut"], stem_length))
            stems = (
                pc.utf8_slice_codeunits(tokens.vocabulary, 0, stem_length)
                if stem_length
                else tokens.vocabulary
            )
            term_scores = terms["log_odds"].take(
                pc.index_in(stems, terms["term"].combine_chunks())
            )
            vocab_scores = np.maximum(
                vocab_scores, term_scores.fill_null(self.background).to_numpy()
            )
        for start, end in zip(tokens.bounds.tolist(), tokens.bounds[1:].tolist()):
            scores = vocab_scores[tokens.codes[start:end]]
            yield end - start, (
                maximal_segments(scores) if scores.max(initial=0) > 0 else []
            )


def _evidence_score(surprisals: np.ndarray, significance: float) -> float:
    """Return log1p of the total surprisal of significant segments, or of the maximum if none is significant."""
    return math.log1p(
        surprisals[surprisals >= -math.log(significance)].sum()
        or surprisals.max(initial=0)
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon, its segment score distribution on clean text, and an evidence-to-probability calibration."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    calibration: Calibration
    significance: float

    def _judge(
        self, text: pa.Scalar, n_tokens: int, segments: list[Segment]
    ) -> tuple[float, list[tuple]]:
        if not segments:
            return 0.0, []
        surprisals = self.law.surprisals(
            [segment.score for segment in segments], n_tokens
        )
        significant = [
            pair
            for pair in zip(segments, np.exp(-surprisals))
            if pair[1] <= self.significance
        ]
        spans = normalized_word_spans(text.as_py()) if significant else []
        passages = [
            (spans[start][0], spans[end - 1][1], score, p_val)
            for (start, end, score), p_val in significant
        ]
        return _evidence_score(surprisals, self.significance), passages

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` from 0 to 1 and the significant `passages` (code point offsets) for each row.

        Texts with no toxic term, including null and empty texts, get the minimum score. Extra columns are not read.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches):
                segmented_texts = zip(
                    batch["text"], self.lexicon.segments(batch["text"])
                )
                evidence, passages = zip(
                    *[
                        self._judge(text, *segmentation)
                        for text, segmentation in segmented_texts
                    ]
                )
                scores = sigmoid(self.calibration.log_odds(np.array(evidence)))
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": scores,
                        "passages": pa.array(passages, pa.list_(_PASSAGE)),
                    }
                )

        schema = "doc_id long, score double, passages array<struct<start long, end long, log_odds double, p_value double>>"
        return _select_utf8_texts(docs).mapInArrow(score_batches, schema)


def _select_utf8_texts(docs: DataFrame) -> DataFrame:
    return select_keyed_texts(docs).select(
        "doc_id", F.make_valid_utf8("text").alias("text")
    )


def _minhash_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield several MinHash values per text. Near-duplicates almost always share at least one."""
    for batch in slice_batches(batches):
        tokens = split_normalized_words(batch["text"])
        hashed_docs = np.split(tokens.hashes(), tokens.bounds[1:-1])
        shingles = [
            ngram_hashes(doc, min(len(doc), _SIGNATURE_WORDS)) for doc in hashed_docs
        ]
        hashes = np.concatenate(shingles)
        offsets = np.cumsum([0, *map(len, shingles[:-1])])
        for seed in range(_SIGNATURES):
            hashes = mix64(hashes + np.uint64(seed + 1))
            yield batch.drop_columns("text").append_column(
                "signature",
                pa.array(np.minimum.reduceat(hashes, offsets).view(np.int64)),
            )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicate examples, which would inflate the log-odds of harmless words in a toxic text."""
    signatures = examples.mapInArrow(
        _minhash_signatures, "doc_id long, label int, signature long"
    )
    min_ids = (
        signatures.groupBy("label", "signature")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return examples.join(
        F.broadcast(
            checkpoint_and_cleanup(min_ids.filter(F.col("count") == _SIGNATURES))
        ),
        "doc_id",
        "left_semi",
    )


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each word's document frequency per `cell` (fold and label combination)."""
    for batch in slice_batches(batches):
        tokens = split_normalized_words(batch["text"])
        encoded_vocab = tokens.vocabulary.dictionary_encode()
        vocab_size = max(len(encoded_vocab.dictionary), 1)
        doc_word_keys = np.sort(
            tokens.owners() * vocab_size
            + encoded_vocab.indices.to_numpy()[tokens.codes]
        )
        row_indices, codes = np.divmod(
            doc_word_keys[run_starts(doc_word_keys)], vocab_size
        )
        counts = np.bincount(codes * 2 * FOLDS + batch["cell"].to_numpy()[row_indices])
        codes, cells = np.divmod(np.flatnonzero(counts), 2 * FOLDS)
        yield pa.record_batch(
            {
                "word": encoded_vocab.dictionary.take(codes),
                "cell": cells,
                "count": counts[counts > 0],
            }
        )


def _fit_lexicons(examples: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by one on all folds.

    A term is included if its likelihood ratio exceeds the number of words tested. All other words are pooled.
    """
    cell_sums = [
        F.zeroifnull(F.sum(F.when(F.col("cell") == cell, F.col("count"))))
        for cell in range(2 * FOLDS)
    ]
    by_word = examples.mapInArrow(
        _document_frequencies, "word string, cell long, count long"
    ).groupBy("word")
    by_word = checkpoint_and_cleanup(by_word.agg(F.array(*cell_sums).alias("counts")))
    total_counts = F.array(
        *[F.zeroifnull(F.sum(F.col("counts")[cell])) for cell in range(2 * FOLDS)]
    ).alias("counts")
    n_words, cell_sizes = by_word.agg(F.count("*"), total_counts).first()
    cell_sizes = np.array([*cell_sizes, 0, 0]).reshape(-1, 2)
    train_sizes = cell_sizes.sum(axis=0) - cell_sizes + 1

    def count_excluding_fold(label: int) -> Column:
        held_out_count = F.zeroifnull(F.get("counts", 2 * F.col("fold") + label))
        return (
            sum(F.col("counts")[2 * fold + label] for fold in range(FOLDS))
            - held_out_count
        )

    clean = F.col("clean")
    toxic = F.col("toxic")
    share = F.col("share")
    stem_length = F.col("cut")
    log_odds = F.log(
        (toxic / share + PRIOR_COUNT) / (clean / (1 - share) + PRIOR_COUNT)
    )
    llr = sum(
        F.zeroifnull(n * F.log(n / ((clean + toxic) * p)))
        for n, p in ((toxic, share), (clean, 1 - share))
    )
    terms = (
        by_word.withColumn("cut", F.explode(F.lit([0, *STEM_LENGTHS])))
        .filter(F.length("word") >= stem_length)
        .groupBy(
            "cut",
            F.when(stem_length > 0, F.left("word", stem_length))
            .otherwise(F.col("word"))
            .alias("term"),
        )
        .agg(total_counts)
        .select(
            "*",
            F.posexplode(
                F.lit((train_sizes[:, 1] / train_sizes.sum(axis=1)).tolist())
            ).alias("fold", "share"),
        )
        .withColumns(
            {"clean": count_excluding_fold(0), "toxic": count_excluding_fold(1)}
        )
        .select(
            "fold",
            "cut",
            "term",
            "clean",
            "toxic",
            log_odds.alias("log_odds"),
            llr.alias("support"),
        )
        .filter(
            (F.col("log_odds") >= MIN_LOG_ODDS)
            & (F.col("support") >= math.log(n_words + 1))
        )
        .toArrow()
    )

    def build_lexicon(fold: int) -> Lexicon:
        fold_terms = terms.filter(pc.equal(terms["fold"], fold))
        covered_counts = [
            np.bincount(fold_terms["cut"], fold_terms[label], 1).max()
            for label in ("clean", "toxic")
        ]
        clean_oov, toxic_oov = 1 - np.array(covered_counts) / train_sizes[fold]
        return Lexicon(
            fold_terms.select(["cut", "term", "log_odds"]),
            min(math.log(toxic_oov / clean_oov), -1e-3),
        )

    return [build_lexicon(fold) for fold in range(FOLDS + 1)]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 40_000,
    significance: float = 0.01,
) -> ToxicityModel:
    """Fit a toxicity model on up to `max_labelled` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    The lexicon includes every significant term. Duplicate rows and near-duplicate texts count once. If no term is
    significant, every text gets the smoothed toxic base rate, which is 0.5 when there are no labels.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic").cast("int")
    )
    examples = _select_utf8_texts(docs).join(
        sample_labels(valid_labels, "toxic", max_labelled), "doc_id"
    )
    examples = _deduplicate_examples(
        checkpoint_and_cleanup(
            examples.groupBy("doc_id", "label").agg(F.min("text").alias("text"))
        )
    )
    examples = examples.select(
        "text",
        (2 * F.pmod(F.xxhash64("text"), F.lit(FOLDS)) + F.col("label")).alias("cell"),
    )
    *fold_lexicons, lexicon = _fit_lexicons(examples)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            folds, batch_labels = np.divmod(batch["cell"].to_numpy(), 2)
            for fold in np.unique(folds):
                token_counts, segments = zip(
                    *fold_lexicons[fold].segments(batch["text"].filter(folds == fold))
                )
                scores = pa.array(
                    [[seg.score for seg in doc_segs] for doc_segs in segments],
                    pa.list_(pa.float64()),
                )
                yield pa.record_batch(
                    {
                        "label": batch_labels[folds == fold],
                        "n_tokens": np.array(token_counts),
                        "scores": scores,
                    }
                )

    oof_rows = sorted(
        examples.mapInArrow(
            score_out_of_fold, "label long, n_tokens long, scores array<double>"
        ).collect()
    )
    clean_scores = [score for row in oof_rows if not row.label for score in row.scores]
    null_dist = ExtremeValueLaw.fit(
        sum(row.n_tokens for row in oof_rows if not row.label),
        len(clean_scores),
        sum(clean_scores),
    )
    evidence = [
        (
            _evidence_score(
                null_dist.surprisals(row.scores, row.n_tokens), significance
            )
            if row.scores
            else 0.0
        )
        for row in oof_rows
    ]
    calibration = Calibration.fit(
        np.array(evidence), np.array([row.label for row in oof_rows])
    )
    return ToxicityModel(lexicon, null_dist, calibration, significance)
