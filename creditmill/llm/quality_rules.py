"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The rules tighten together over a fixed grid of strictness levels. For each stratum and level, an exact binomial
test on the good documents of a labelled holdout checks the null hypothesis that the false rejection rate exceeds
`max_false_rejection`. The levels are nested, so fixed-sequence testing needs no correction; a Bonferroni
correction is applied across strata. Any certified level can then be selected (Angelopoulos et al., "Learn
then Test", 2021). Only DataFrame functions are used, and no text is shuffled.
"""

import operator
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.llm.rows import evaluate_once, checkpoint_and_cleanup, text_or_empty
from creditmill.operators.joins import join_null_safe, join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 8
MIN_WORDS, MAX_REPEATED_PERCENT = 20, 30
NUM_LEVELS = 50

# Each rule's most lenient and strictest cutoff. A document fails a rule if its signal exceeds the cutoff.
CUTOFF_RANGES = {
    "symbols_per_word": (1.0, 0.05),
    "capital_share": (0.9, 0.2),
    "mean_word_length": (40.0, 10.0),
    "repeated_line_share": (1.0, 0.3),
    "repeated_word_share": (0.6, 0.15),
}


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), operator.add)


def _count_matches(pattern: str, text: Column) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _count_duplicates(values: Column) -> Column:
    return (F.size(values) - F.size(F.array_distinct(values))).cast("long")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. The sort only runs for texts that contain a duplicate."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.window == F.get(sorted_ngrams, i - 1).window) | (
                entry.window == F.get(sorted_ngrams, i + 1).window
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        return _array_sum(
            F.transform(
                starts,
                lambda start, i: F.least(
                    F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)
                ),
            )
        )

    def count_from_ngrams(ngrams: Column) -> Column:
        sorted_ngrams = F.sort_array(
            F.transform(
                ngrams,
                lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start")),
            )
        )
        return F.when(
            _count_duplicates(ngrams) > 0,
            evaluate_once(
                evaluate_once(sorted_ngrams, find_duplicate_starts), count_covered_words
            ),
        )

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    ngrams = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return F.coalesce(
        F.when(F.size(words) > WINDOW_WORDS, evaluate_once(ngrams, count_from_ngrams)),
        F.lit(0),
    )


def compute_quality_metrics(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Return `doc_id`, `stratum`, the counts used by the quality rules, and `base_failed` for every row.

    A null text has no words. `base_failed` flags texts with fewer than 20 words, or over 30% in duplicate n-grams.
    """
    text = text_or_empty()
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )

    def compute_counts(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
            _count_matches(r"[#*$%&|<>]", text).alias("n_symbols"),
            evaluate_once(non_blank_lines, _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
            F.size(non_blank_lines).cast("long").alias("n_lines"),
            _count_matches(r"\p{Lu}", text).alias("n_capitals"),
        )

    count_cols = F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)), compute_counts
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    metrics = docs.select("doc_id", F.col(stratum).alias("stratum"), count_cols)
    return metrics.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | too_repetitive
    )


def _quality_signals() -> dict[str, Column]:
    return {
        "symbols_per_word": F.try_divide("n_symbols", "n_words"),
        "capital_share": F.try_divide("n_capitals", "word_chars"),
        "mean_word_length": F.try_divide("word_chars", "n_words"),
        "repeated_line_share": F.try_divide("n_dup_lines", "n_lines"),
        "repeated_word_share": F.try_divide("n_repeat_words", "n_words"),
    }


def _cutoffs_at(level: Column, ranges: Mapping[str, tuple[float, float]]) -> Column:
    cutoffs = [
        (lenient * F.pow(strict / lenient, level / NUM_LEVELS)).alias(rule)
        for rule, (lenient, strict) in ranges.items()
    ]
    return F.struct(*cutoffs)


def _failed_rules(cutoffs: Column, ranges: Mapping[str, tuple[float, float]]) -> Column:
    signals = _quality_signals()
    return F.concat_ws(
        ",", *[F.when(signals[rule] > cutoffs[rule], rule) for rule in ranges]
    )


def tolerated_rejections(strata: DataFrame, rate: float) -> DataFrame:
    """Return, per `stratum`, the largest k with P(Binomial(`n_good`, rate) <= k) <= `error`, as `tolerated`.

    Strata where even k = 0 exceeds `error` are omitted. The sum only skips terms further than 12 standard
    deviations plus 50 from the mean, which are negligible at double precision.
    """
    n = F.col("n_good")
    half_width = 12 * F.sqrt(n * rate * (1 - rate)) + 50
    min_k = F.greatest(F.floor(n * rate - half_width), F.lit(0))
    k_values = F.sequence(min_k, F.least(F.ceil(n * rate + half_width), n))

    def sum_binomial_terms(limit: Column) -> Column:
        """Return the `total` of the terms, relative to the first, and the number of partial sums `within` the limit."""

        def add_term(acc: Column, k: Column) -> Column:
            total = acc.total + acc.term
            next_term = acc.term * (n - k) / (k + 1) * rate / (1 - rate)
            n_within_limit = acc.within + (total <= limit).cast("int")
            return F.struct(
                next_term.alias("term"),
                total.alias("total"),
                n_within_limit.alias("within"),
            )

        return F.aggregate(
            k_values, F.expr("struct(1D AS term, 0D AS total, 0 AS within)"), add_term
        )

    n_within_limit = evaluate_once(
        sum_binomial_terms(F.lit(0)).total * F.col("error"), sum_binomial_terms
    ).within
    return (
        strata.withColumn("within", n_within_limit)
        .filter("within > 0")
        .select("stratum", (min_k + F.col("within") - 1).alias("tolerated"))
    )


def certify_cutoffs(
    metrics: DataFrame,
    holdout: DataFrame,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    ranges: Mapping[str, tuple[float, float]] = CUTOFF_RANGES,
) -> DataFrame:
    """Return the `level`, `cutoffs` and holdout error counts for each stratum that can be certified.

    With probability `confidence`, jointly across all strata, the cutoffs reject at most `max_false_rejection` of the
    good documents that pass the base rules. Among the certified levels with the fewest holdout errors, the median
    is selected. Duplicate rows count once; a document with conflicting labels counts as good.
    """
    if not (0 < max_false_rejection <= 0.5 and 0 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 0.5, and confidence between 0 and 1."
        )
    labels = (
        holdout.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    labelled = metrics.filter(~F.col("base_failed")).distinct().join(labels, "doc_id")
    is_good = F.col("good")
    is_rejected = _failed_rules(_cutoffs_at(F.col("level"), ranges), ranges) != ""
    level_stats = checkpoint_and_cleanup(
        labelled.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(NUM_LEVELS))))
        .groupBy("stratum", "level")
        .agg(
            F.count_if(is_good).alias("n_good"),
            F.count_if(is_good & is_rejected).alias("good_rejected"),
            F.count_if(~is_good & ~is_rejected).alias("bad_kept"),
        )
    )
    strata = level_stats.filter((F.col("level") == 0) & (F.col("n_good") > 0)).select(
        "stratum", "n_good"
    )
    alpha = (1 - confidence) / max(strata.count(), 1)
    tolerances = tolerated_rejections(
        strata.withColumn("error", F.lit(alpha)), max_false_rejection
    )
    certified = join_null_safe(level_stats, tolerances, ["stratum"]).filter(
        F.col("good_rejected") <= F.col("tolerated")
    )
    by_stratum = Window.partitionBy("stratum")
    n_errors = F.col("good_rejected") + F.col("bad_kept")
    best_levels = certified.withColumn(
        "fewest", F.min(n_errors).over(by_stratum)
    ).filter(n_errors == F.col("fewest"))
    median_level = best_levels.withColumn(
        "middle", F.percentile_approx("level", 0.5).over(by_stratum)
    ).filter("level = middle")
    return median_level.drop("fewest", "middle").withColumn(
        "cutoffs", _cutoffs_at(F.col("level"), ranges)
    )


def apply_quality_rules(
    docs: DataFrame,
    holdout: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    ranges: Mapping[str, tuple[float, float]] = CUTOFF_RANGES,
) -> DataFrame:
    """Return each row's `compute_quality_metrics` columns plus its stratum's `level`, `failed_rules` and `kept`.

    `holdout` has `doc_id` and `quality` (1 is good); rows with a null in either are ignored. Null is treated as its
    own stratum. A stratum with too few good labels to be certified has a null `level`, and only the base rules
    apply to it. Other columns of `docs` are not read, and empty input produces empty output.
    """
    metrics = checkpoint_and_cleanup(compute_quality_metrics(docs, stratum))
    cutoffs = certify_cutoffs(metrics, holdout, max_false_rejection, confidence, ranges)
    results = join_lookup(
        metrics,
        cutoffs.select("stratum", "level", "cutoffs"),
        ["stratum"],
        spread_by="doc_id",
    )
    results = results.withColumn(
        "failed_rules", _failed_rules(F.col("cutoffs"), ranges)
    ).drop("cutoffs")
    return results.withColumn(
        "kept", ~F.col("base_failed") & (F.col("failed_rules") == "")
    )
