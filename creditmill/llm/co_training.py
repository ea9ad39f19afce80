"""A quality classifier that learns from unlabelled documents by co-training (Blum and Mitchell, 1998).

One classifier uses text features and the other uses page metadata. In each round, both score all unlabelled
documents on the cluster, and each one's most confident predictions become pseudo-labels for the other. Both are
calibrated on held-out labelled documents, and their log-odds are summed.

Training uses a bounded sample: at most `max_labelled` labelled rows and `exchanges * growth` pseudo-labelled rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.llm.logistic import Calibration, SparseRows, fit_weights, sigmoid
from creditmill.llm.page_views import WIDTH, metadata_view, text_view
from creditmill.llm.rows import sample_labels, checkpoint_and_cleanup, text_or_empty
from creditmill.llm.words import flatten_bytes, pack_binary, slice_batches

VIEWS = ("text", "metadata")
CALIBRATION_FOLDS = 4

_VECTOR_COLUMNS = [f"{view}_{part}" for view in VIEWS for part in ("columns", "values")]


def _attribute_hashes(attributes: Sequence[str]) -> Column:
    return F.array(
        F.lit(0).cast("long"),
        *[F.xxhash64(F.col(name).cast("string")) for name in attributes],
    )


def _vectorize(batch: pa.RecordBatch) -> dict[str, SparseRows]:
    attributes = batch["attributes"].flatten().to_numpy().reshape(batch.num_rows, -1)
    return {
        "text": text_view(batch["text"]),
        "metadata": metadata_view(batch["text"], attributes),
    }


def _pack_views(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        vectors = [
            pack_binary(part, rows.bounds)
            for rows in _vectorize(batch).values()
            for part in (rows.columns, rows.values)
        ]
        yield pa.record_batch(
            [batch["doc_id"], batch["page"], *vectors],
            ["doc_id", "page", *_VECTOR_COLUMNS],
        )


def _unpack_view(table: pa.Table, view: str) -> SparseRows:
    (columns, offsets), (values, _) = (
        flatten_bytes(table[f"{view}_{part}"].combine_chunks())
        for part in ("columns", "values")
    )
    return SparseRows(columns.view(np.uint16), values.view(np.float16), offsets // 2)


@dataclass(frozen=True)
class ViewModel:
    """One view's classifier, its calibration, and the number of pseudo-labels received from the other view."""

    weights: np.ndarray
    calibration: Calibration
    n_pseudo_labels: int

    def log_odds(self, features: SparseRows) -> np.ndarray:
        """Return the calibrated log-odds that each document is high quality."""
        return self.calibration.log_odds(features.margins(self.weights))


@dataclass(frozen=True)
class QualityModel:
    """Both view models, the calibration of their summed log-odds, and the metadata view's input columns."""

    views: dict[str, ViewModel]
    combination: Calibration
    attributes: tuple[str, ...]

    def scores(self) -> Column:
        """Return a struct of `score`, `text_score` and `metadata_score`, each a probability of high quality."""
        field_names = ["score", *[f"{view}_score" for view in VIEWS]]

        @F.arrow_udf(", ".join(f"{name} double" for name in field_names))
        def score(texts: pa.Array, attributes: pa.Array) -> pa.Array:
            chunks = [np.empty((len(VIEWS), 0))]
            for batch in slice_batches(
                [pa.record_batch({"text": texts, "attributes": attributes})]
            ):
                chunks.append(
                    [
                        self.views[view].log_odds(features)
                        for view, features in _vectorize(batch).items()
                    ]
                )
            log_odds = np.hstack(chunks)
            combined = self.combination.log_odds(log_odds.sum(axis=0))
            return pa.StructArray.from_arrays(
                [sigmoid(logits) for logits in (combined, *log_odds)], field_names
            )

        return score(text_or_empty(), _attribute_hashes(self.attributes))

    def classify(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return `doc_id`, the three scores and a `kept` flag for every row. The threshold is inclusive."""
        scored_df = docs.select("doc_id", self.scores().alias("scores")).select(
            "doc_id", "scores.*"
        )
        return scored_df.withColumn("kept", F.col("score") >= threshold)

    def keep_good(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that `classify` marks as kept, unchanged and without a shuffle."""
        return docs.filter(self.scores()["score"] >= threshold)


def _collect_vectors(
    vectors_df: DataFrame, sample_df: DataFrame, join_key: str
) -> pa.Table:
    """Collect a bounded sample to the driver as an Arrow table, with one set of feature vectors per row."""
    matched_df = vectors_df.join(F.broadcast(sample_df), join_key).groupBy(
        *sample_df.columns
    )
    matched_df = matched_df.agg(
        F.min(F.struct("page", *_VECTOR_COLUMNS)).alias("first")
    )
    return matched_df.select(
        *[name for name in sample_df.columns if name != join_key], "first.*"
    ).toArrow()


def _fit_view(
    view: str, train: pa.Table, pseudo_labelled: pa.Table, held_out: pa.Table
) -> ViewModel:
    # Arrow's memory pool would otherwise retain the memory from every earlier copy of the sample.
    pa.default_memory_pool().release_unused()
    examples = pa.concat_tables(
        [train, pseudo_labelled.select(train.column_names).cast(train.schema)]
    )
    weights = fit_weights(
        _unpack_view(examples, view), examples["label"].to_numpy(), WIDTH
    )
    calibration = Calibration.fit(
        _unpack_view(held_out, view).margins(weights), held_out["label"].to_numpy()
    )
    return ViewModel(weights, calibration, pseudo_labelled.num_rows)


def _split_for_calibration(labelled: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Deduplicate pages and split them into training and calibration sets, holding out every fourth per class.

    If either class is too small to split, all distinct pages are used for both sets.
    """
    pages, indices = np.unique(
        np.column_stack([labelled["page"], labelled["label"]]),
        axis=0,
        return_index=True,
    )
    indices_by_class = [indices[pages[:, 1] == label] for label in (0, 1)]
    if min(map(len, indices_by_class)) < 2 * CALIBRATION_FOLDS:
        return labelled.take(indices), labelled.take(indices)
    is_held_out = np.isin(
        indices,
        np.concatenate([members[::CALIBRATION_FOLDS] for members in indices_by_class]),
    )
    return labelled.take(indices[~is_held_out]), labelled.take(indices[is_held_out])


def _select_pseudo_labels(
    vectors_df: DataFrame,
    labels_df: DataFrame,
    views: dict[str, ViewModel],
    quotas: dict[int, int],
    min_confidence: float,
) -> DataFrame:
    """Return `page`, `teacher` and `label` for each view's most confident unlabelled pages, per class."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text_columns"):
            log_odds = {
                view: model.log_odds(_unpack_view(pa.table(batch), view))
                for view, model in views.items()
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "page": batch["page"]} | log_odds
            )

    scored_df = vectors_df.mapInArrow(
        score, "doc_id long, page long, text double, metadata double"
    )
    scored_df = checkpoint_and_cleanup(
        scored_df.join(labels_df, "doc_id", "left_anti")
        .drop("doc_id")
        .dropDuplicates(["page"])
    )
    pseudo_labels_df = None
    for view in VIEWS:
        for label, quota in quotas.items():
            class_log_odds = F.col(view) if label else -F.col(view)
            confident_df = scored_df.filter(
                class_log_odds >= float(np.log(min_confidence / (1 - min_confidence)))
            )
            top_df = confident_df.orderBy(class_log_odds.desc(), "page").limit(quota)
            top_df = top_df.select(
                "page", F.lit(view).alias("teacher"), F.lit(label).alias("label")
            )
            pseudo_labels_df = (
                top_df if pseudo_labels_df is None else pseudo_labels_df.union(top_df)
            )
    return pseudo_labels_df


def co_train(
    docs: DataFrame,
    labels: DataFrame,
    attributes: Sequence[str] = ("lang", "source"),
    max_labelled: int = 20_000,
    exchanges: int = 2,
    growth: int = 1_000,
    min_confidence: float = 0.9,
) -> QualityModel:
    """Fit both views on `labels` (`doc_id`, `quality`) and on each other's pseudo-labels.

    Each round reselects its pseudo-labels, taking `growth` more than the previous round in the labelled class ratio.
    Pages are deduplicated. Null text is treated as empty, and a null attribute as its own category. If only one
    class is labelled, every document gets the smoothed class prior; with no labels, every document gets 0.5.
    """
    text = text_or_empty()
    hashes = _attribute_hashes(attributes)
    pages_df = docs.select(
        F.col("doc_id").cast("long"),
        F.xxhash64(text, hashes).alias("page"),
        text.alias("text"),
        hashes.alias("attributes"),
    )
    vectors_df = checkpoint_and_cleanup(
        pages_df.mapInArrow(
            _pack_views,
            "doc_id long, page long, "
            + ", ".join(f"{name} binary" for name in _VECTOR_COLUMNS),
        )
    )
    valid_labels_df = labels.filter(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("int")
    )
    sample_df = sample_labels(valid_labels_df, "quality", max_labelled)
    train, held_out = _split_for_calibration(
        _collect_vectors(vectors_df, sample_df, "doc_id")
    )
    positive_rate = (train["label"].to_numpy().sum() + 1) / (train.num_rows + 2)
    views = {
        view: _fit_view(view, train, train.slice(0, 0), held_out) for view in VIEWS
    }
    for round_num in range(1, exchanges + 1):
        quotas = {
            1: round(round_num * growth * positive_rate),
            0: round(round_num * growth * (1 - positive_rate)),
        }
        pseudo_labelled = _collect_vectors(
            vectors_df,
            _select_pseudo_labels(
                vectors_df, valid_labels_df, views, quotas, min_confidence
            ),
            "page",
        ).sort_by("page")
        views = {
            view: _fit_view(
                view,
                train,
                pseudo_labelled.filter(pc.field("teacher") != view),
                held_out,
            )
            for view in VIEWS
        }
    total_log_odds = sum(
        model.log_odds(_unpack_view(held_out, view)) for view, model in views.items()
    )
    return QualityModel(
        views,
        Calibration.fit(total_log_odds, held_out["label"].to_numpy()),
        tuple(attributes),
    )
