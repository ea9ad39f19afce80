"""Report queries that run each text operator on a data directory with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.llm import tables
from creditmill.llm.co_training import co_train
from creditmill.llm.decontamination import flag_contaminated
from creditmill.llm.jaccard_join import near_duplicate_components
from creditmill.llm.mixing import plan_mixture
from creditmill.llm.personal_data import BASE_KINDS, find_personal_data
from creditmill.llm.quality_rules import apply_quality_rules
from creditmill.llm.repeated_spans import remove_repeated_spans
from creditmill.llm.rows import text_or_empty
from creditmill.llm.tag_paths import extract_main_text
from creditmill.llm.toxicity import fit_toxicity

# Target share of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's validated entities, plus all spans as `kind:start:end`."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_personal_data(tables.load_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        (F.size("spans") - F.size(filter_by_kind(*BASE_KINDS)))
        .cast("long")
        .alias("n_added"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    return extract_main_text(tables.load_pages(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicate_components(tables.load_documents(spark, data_dir)).drop(
        "text_hash"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the location of the closest match."""
    flagged = flag_contaminated(
        tables.load_documents(spark, data_dir), tables.load_benchmark(spark, data_dir)
    )
    return flagged.select("doc_id", "contaminated", "n_leaks", "leak.*").fillna(
        0, ["score", "similarity"]
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. One fifth of the labels is held out for model evaluation."""
    docs = tables.load_documents(spark, data_dir)
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)
    )
    scored = fit_toxicity(
        docs, tables.labels(spark, data_dir).filter(~is_held_out)
    ).score(docs)
    spans = F.transform(
        "passages", lambda passage: F.concat_ws(":", passage["start"], passage["end"])
    )
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
        F.array_join(spans, ",").alias("passages"),
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language and the sampling rate needed to meet `LANGUAGE_WEIGHTS`."""
    sampling_plan = plan_mixture(
        tables.load_documents(spark, data_dir),
        tables.load_language_examples(spark, data_dir),
        LANGUAGE_WEIGHTS,
    )
    posterior = F.array_max(F.map_values("posteriors")).alias("posterior")
    return sampling_plan.select(
        "doc_id", "source", "n_tokens", "domain", posterior, "rate", "copies"
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates 50 or more bytes of an earlier one, with a digest of the rest."""
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return remove_repeated_spans(tables.load_documents(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being good, from the co-trained model and from each view separately."""
    docs = tables.load_documents(spark, data_dir)
    return co_train(docs, tables.labels(spark, data_dir)).classify(docs)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes its language's certified cutoffs."""
    results = apply_quality_rules(
        tables.load_documents(spark, data_dir), tables.labels(spark, data_dir)
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "failed_rules", "level"
    )
