"""Subcommands of `python -m creditmill.llm`. Each function is a subcommand that takes its input table paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.llm import mixing
from creditmill.llm.co_training import co_train
from creditmill.llm.decontamination import drop_contaminated
from creditmill.llm.jaccard_join import drop_near_duplicates
from creditmill.llm.personal_data import redact_personal_data
from creditmill.llm.quality_rules import certify_cutoffs, compute_quality_metrics
from creditmill.llm.quote_threads import reconstruct_threads
from creditmill.llm.repeated_spans import remove_repeated_spans
from creditmill.llm.shingle_sets import Shingling
from creditmill.llm.tag_paths import extract_main_text
from creditmill.llm.toxicity import fit_toxicity
from creditmill.sources.stored import read_table


def threads(spark: SparkSession, messages: str) -> DataFrame:
    """Reconstruct conversation threads from messages that quote each other, removing the quoted text."""
    return reconstruct_threads(read_table(spark, messages))


def extract(spark: SparkSession, pages: str) -> DataFrame:
    """Extract the main text from each web page."""
    return extract_main_text(read_table(spark, pages))


def keep_good(
    spark: SparkSession, documents: str, labels: str, threshold: float = 0.5
) -> DataFrame:
    """Filter documents with a co-trained quality classifier."""
    docs = read_table(spark, documents)
    return co_train(docs, read_table(spark, labels)).keep_good(docs, threshold)


def cutoffs(
    spark: SparkSession,
    documents: str,
    labels: str,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
) -> DataFrame:
    """Compute per-stratum quality rule cutoffs with a certified bound on the false rejection rate."""
    cutoffs_df = certify_cutoffs(
        compute_quality_metrics(read_table(spark, documents), stratum),
        read_table(spark, labels),
        max_false_rejection,
    )
    return cutoffs_df.select("*", "cutoffs.*").drop("cutoffs")


def toxicity(spark: SparkSession, documents: str, labels: str) -> DataFrame:
    """Score documents for toxicity and list their toxic passages."""
    docs = read_table(spark, documents)
    return fit_toxicity(docs, read_table(spark, labels)).score(docs)


def deduplicate(
    spark: SparkSession, documents: str, words: int = 5, min_percent: int = 75
) -> DataFrame:
    """Keep one document from each group of near duplicates."""
    return drop_near_duplicates(
        read_table(spark, documents), Shingling(words, min_percent)
    )


def cut_repeats(spark: SparkSession, documents: str, min_bytes: int = 50) -> DataFrame:
    """Remove spans that appear in an earlier document. Characters split at a span boundary become U+FFFD."""
    deduped_df = remove_repeated_spans(read_table(spark, documents), min_bytes)
    return deduped_df.select(
        "doc_id",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        "removed",
    )


def decontaminate(spark: SparkSession, documents: str, benchmark: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(read_table(spark, documents), read_table(spark, benchmark))


def redact(spark: SparkSession, documents: str, known: str | None = None) -> DataFrame:
    """Redact PII. `known` is an optional table of additional seeds, with `value` and `kind` columns."""
    return redact_personal_data(
        read_table(spark, documents), read_table(spark, known) if known else None
    )


def mix(
    spark: SparkSession,
    documents: str,
    examples: str,
    weights: list[str],
    scale: float = 1.0,
) -> DataFrame:
    """Resample documents to match weights given as DOMAIN=NUMBER. `examples` labels some `doc_id`s with a `domain`."""
    domain_weights = {
        domain: float(value)
        for domain, _, value in (weight.rpartition("=") for weight in weights)
    }
    return mixing.mix(
        read_table(spark, documents), read_table(spark, examples), domain_weights, scale
    )
