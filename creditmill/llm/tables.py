"""Loaders for the text tables, each stored under the data directory as a `<name>.parquet` file or directory."""

from pyspark.sql import DataFrame, SparkSession


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load labels for a subset of documents: `doc_id`, `quality` (0 or 1) and `toxic` (0 or 1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def load_language_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `doc_id` and language (aliased as `domain`) of documents labelled high quality."""
    high_quality = labels(spark, data_dir).filter("quality = 1")
    return (
        load_documents(spark, data_dir)
        .selectExpr("doc_id", "lang AS domain")
        .join(high_quality, "doc_id", "left_semi")
    )


def load_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the benchmark items that must be excluded from training data: `item_id` and `text`."""
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def load_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw web pages: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def load_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load chat turns: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(f"{data_dir}/conversations.parquet")
