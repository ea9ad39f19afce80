"""Build a training mixture from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the previous stage's output, and the data directory containing the labels
and the benchmark. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from creditmill.llm import tables
from creditmill.llm.co_training import co_train
from creditmill.llm.decontamination import drop_contaminated
from creditmill.llm.jaccard_join import drop_near_duplicates
from creditmill.llm.mixing import mix
from creditmill.llm.personal_data import redact_personal_data
from creditmill.llm.queries import LANGUAGE_WEIGHTS
from creditmill.workspace import new_run_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the co-trained quality classifier. All documents are kept if there are no labels."""
    return co_train(docs, tables.labels(spark, sf_dir)).keep_good(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Null and blank texts are not deduplicated."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. An empty benchmark drops nothing."""
    return drop_contaminated(docs, tables.load_benchmark(spark, sf_dir))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders naming their type. No rows are dropped."""
    return redact_personal_data(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the language weights; `copy` indexes each document's repeats."""
    return mix(docs, tables.load_language_examples(spark, sf_dir), LANGUAGE_WEIGHTS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("mixing", mix_languages),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each output as Parquet in the shared directory."""
    docs = tables.load_documents(spark, sf_dir)
    run_dir = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{run_dir}/{name}")
        docs = spark.read.parquet(f"{run_dir}/{name}")
    return docs
