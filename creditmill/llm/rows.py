"""Helpers for building row keys, checkpointing intermediate results, and joining annotations back to documents."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.session import with_defaults
from creditmill.workspace import checkpointed, new_run_folder

# `doc_id` alone is not a unique key: it may be null or shared by different texts.
ROW_KEY = ("doc_id", "text_hash")

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def row_key() -> list[Column]:
    """Return the `ROW_KEY` column expressions for a documents table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the row key and `text` columns."""
    return docs.select(*row_key(), text_or_empty().alias("text"))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Spark would re-evaluate it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared directory and clean up its upstream shuffle files."""
    with with_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return checkpointed(df.select("*"))


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to the shared directory as Parquet and read it back.

    Use this in iterative algorithms, where checkpointing would compound Spark's size estimates.
    """
    path = new_run_folder(df.sparkSession, "iteration")
    with with_defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to an aggregate on its grouping key, allowing skewed keys to be split across tasks.

    AQE only optimises a skewed join when both sides come directly from a shuffle, so the aggregate is rebalanced to
    discard its existing partitioning.
    """
    return df.join(agg_df.hint("rebalance"), join_key, how)


def annotate(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `annotations` (at most one row per row key) to `docs`, replacing columns with the same name.

    Annotations grow with the corpus, so this always uses a shuffle join. Text is shuffled only if used downstream.
    """
    new_cols = [name for name in annotations.columns if name not in ROW_KEY]
    left_hash, right_id, right_hash = (f"_{uuid.uuid4().hex}" for _ in range(3))
    annotations = checkpoint_and_cleanup(
        annotations.withColumnsRenamed({"doc_id": right_id, "text_hash": right_hash})
    )
    keyed_docs = docs.drop(*new_cols).withColumn(left_hash, F.xxhash64(text_or_empty()))
    join_cond = F.col("doc_id").cast("long").eqNullSafe(F.col(right_id)) & (
        F.col(left_hash) == F.col(right_hash)
    )
    return keyed_docs.join(annotations.hint("merge"), join_cond, "left").drop(
        left_hash, right_id, right_hash
    )


def sample_labels(labels: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Sample up to `limit` documents by id hash and return their `doc_id` and `label` with a broadcast hint.

    Null ids, null labels and documents with conflicting labels are dropped.
    """
    non_null = labels.select(
        F.col("doc_id").cast("long"), F.col(label_col).alias("label")
    ).dropna()
    consistent = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("other")
    )
    consistent = consistent.filter(F.col("label") == F.col("other")).drop("other")
    return F.broadcast(
        checkpoint_and_cleanup(
            consistent.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
        )
    )
