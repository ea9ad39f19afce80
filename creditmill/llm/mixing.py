"""Resample a corpus to target domain weights using probabilistic domain assignments.

A naive Bayes classifier, trained on a table of labelled examples, assigns each document a posterior over the
domains. Sampling document i at rate r[i] yields sum(r[i] * tokens[i] * posterior[i, d]) expected tokens of
domain d. Projected gradient descent fits nonnegative rates, unbounded by default, that minimise the squared error
between these totals and their targets. Rates are never collected to the driver: each step returns one total per
domain. Only DataFrame functions are used, and fitting the rates does not shuffle any text.
"""

import operator
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.llm.rows import (
    ROW_KEY,
    annotate,
    select_keyed_texts,
    sample_labels,
    evaluate_once,
    checkpoint_and_cleanup,
)

# Words are hashed into this many buckets, which bounds the size of the broadcast model.
WORD_BUCKETS = 2**15
MAX_DOMAINS = 128

# Weight of the background (all-domain) word distribution when smoothing each domain's word frequencies.
_BACKGROUND_SHARE = 0.1
_STEPS_PER_CHECKPOINT = 8


class UnmetTargetsWarning(UserWarning):
    """Issued when the fitted sampling rates miss the target token count of one or more domains."""


def _word_buckets(texts: DataFrame) -> DataFrame:
    """Explode texts into one row per word with its hash `bucket`, which is null for empty tokens."""
    words = F.split(
        reduce(
            lambda text, char: F.replace(text, F.lit(char), F.lit(" ")),
            "\t\n\v\f\r",
            F.col("text"),
        ),
        " ",
    )
    tokens = texts.select(
        *[name for name in texts.columns if name != "text"],
        F.posexplode(words).alias("at", "word"),
    )
    return tokens.withColumn(
        "bucket",
        F.when(F.col("word") != "", F.pmod(F.xxhash64("word"), F.lit(WORD_BUCKETS))),
    )


def _fit_classifier(
    texts: DataFrame, examples: DataFrame, max_examples: int
) -> tuple[dict[str, float], DataFrame]:
    """Return the domain priors and, per `bucket`, each domain's log-likelihood `ratios` against the background."""
    sample = sample_labels(
        examples.withColumn("domain", F.col("domain").cast("string")),
        "domain",
        max_examples,
    )
    counts = checkpoint_and_cleanup(
        _word_buckets(texts.join(sample, "doc_id"))
        .dropna(subset="bucket")
        .groupBy("label", "bucket")
        .count()
    )
    sizes = dict(
        counts.groupBy("label").sum("count").orderBy("label").take(MAX_DOMAINS + 1)
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"The examples name more than {MAX_DOMAINS} domains.")
    total = sum(sizes.values())

    def log_ratio(domain: str) -> Column:
        domain_freq = (
            F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0))
            / sizes[domain]
        )
        return F.log(
            (1 - _BACKGROUND_SHARE) * domain_freq / (F.sum("count") / total)
            + _BACKGROUND_SHARE
        )

    ratios = counts.groupBy("bucket").agg(
        F.array(*map(log_ratio, sizes)).cast("array<double>").alias("ratios")
    )
    return {domain: size / total for domain, size in sizes.items()}, ratios


def domain_posteriors(
    docs: DataFrame, examples: DataFrame, max_examples: int = 20_000
) -> tuple[list[str], DataFrame]:
    """Return the domains and, per distinct row key, `rows` (row count), `n_tokens` (word count) and `posterior`.

    The classifier is trained on at most `max_examples` rows of `examples` (`doc_id`, `domain`). Words are not
    independent, so a text's log-likelihood ratios are divided by the square root of its length. A text without
    words gets the prior.
    """
    texts = select_keyed_texts(docs)
    priors, ratios = _fit_classifier(texts, examples, max_examples)
    totals = (
        _word_buckets(texts)
        .join(F.broadcast(ratios), "bucket", "left")
        .groupBy(*ROW_KEY)
        .agg(
            F.count_if(F.col("at") == 0).alias("rows"),
            F.count("bucket").alias("words"),
            F.array(
                *[F.zeroifnull(F.sum(F.col("ratios")[i])) for i in range(len(priors))]
            ).alias("evidence"),
        )
    )
    n_tokens = (F.col("words") / F.col("rows")).cast("long")
    length_norm = F.col("rows") * F.sqrt(F.greatest(n_tokens, F.lit(1)))
    logits = [
        F.log(F.lit(prior)) + F.col("evidence")[i] / length_norm
        for i, prior in enumerate(priors.values())
    ]
    exp_logits = evaluate_once(
        F.array(*logits).cast("array<double>"),
        lambda arr: F.transform(arr, lambda x: F.exp(x - F.array_max(arr))),
    )
    posterior = evaluate_once(
        exp_logits,
        lambda arr: F.transform(
            arr, lambda x: x / F.aggregate(arr, F.lit(0.0), operator.add)
        ),
    )
    return list(priors), totals.select(
        *ROW_KEY, "rows", n_tokens.alias("n_tokens"), posterior.alias("posterior")
    )


def _expected_tokens(rates_df: DataFrame, n_domains: int) -> list[float]:
    tokens = F.col("rate") * F.col("rows") * F.col("n_tokens")
    totals = [
        F.zeroifnull(F.sum(tokens * F.col("posterior")[i])) for i in range(n_domains)
    ]
    return list(rates_df.agg(*totals).first()) if totals else []


def target_totals(
    token_counts: Mapping[str, float], weights: Mapping[str, float], scale: float
) -> list[float]:
    """Return scaled token targets. Weighted domains split their combined tokens by weight; others keep their own."""
    weighted_domains = [domain for domain in token_counts if domain in weights]
    pooled_tokens = sum(token_counts[d] for d in weighted_domains)
    total_weight = sum(weights[d] for d in weighted_domains) or 1
    return [
        scale
        * (
            pooled_tokens * weights[d] / total_weight
            if d in weighted_domains
            else token_counts[d]
        )
        for d in token_counts
    ]


def fit_rates(
    rates_df: DataFrame,
    token_counts: Sequence[float],
    targets: Sequence[float],
    max_rate: float | None,
    tolerance: float,
    max_steps: int,
) -> DataFrame:
    """Fit `rate` to minimise sum((expected[d] - targets[d])^2 / token_counts[d]), starting from its current value.

    Each document's gradient is normalised by its token count. Its posteriors sum to 1, so a step size of 1 never
    overshoots. Fitting stops when every total is within `tolerance * sum(targets)` of its target, or when the
    targets are unreachable: no total changes by more than `tolerance` times the largest error in one step.
    If `max_rate` is None, rates have no upper bound.
    """

    def apply_gradient(rate: Column, gradient: Column) -> Column:
        doc_gradient = F.aggregate(
            F.zip_with("posterior", gradient, operator.mul), F.lit(0.0), operator.add
        )
        new_rate = F.greatest(rate - F.signum("n_tokens") * doc_gradient, F.lit(0.0))
        return (
            new_rate if max_rate is None else F.least(new_rate, F.lit(float(max_rate)))
        )

    def max_abs_diff(left: Sequence[float], right: Sequence[float]) -> float:
        return max((abs(a - b) for a, b in zip(left, right)), default=0.0)

    fitted = rates_df
    gradients = []
    previous = targets
    for _ in range(max_steps):
        expected = _expected_tokens(fitted, len(targets))
        max_error = max_abs_diff(expected, targets)
        if (
            max_error <= tolerance * sum(targets)
            or max_abs_diff(expected, previous) <= tolerance * max_error
        ):
            break
        if len(gradients) == _STEPS_PER_CHECKPOINT:
            rates_df = checkpoint_and_cleanup(fitted)
            gradients = []
        gradients.append(
            F.lit(
                [
                    (total - target) / max(n, 1.0)
                    for total, target, n in zip(expected, targets, token_counts)
                ]
            )
        )
        fitted = rates_df.withColumn(
            "rate", F.aggregate(F.array(*gradients), "rate", apply_gradient)
        )
        previous = expected
    return fitted


def _warn_unmet_targets(
    fitted: DataFrame,
    domains: Sequence[str],
    targets: Sequence[float],
    tolerance: float,
) -> None:
    unmet = [
        f"{domain} gets {total:.0f} tokens instead of {target:.0f}"
        for domain, total, target in zip(
            domains, _expected_tokens(fitted, len(domains)), targets
        )
        if abs(total - target) > tolerance * sum(targets)
    ]
    if unmet:
        warnings.warn(
            f"The mixture misses its targets: {'; '.join(unmet)}.",
            UnmetTargetsWarning,
            stacklevel=3,
        )


def plan_mixture(
    docs: DataFrame,
    examples: DataFrame,
    weights: Mapping[str, float],
    scale: float = 1.0,
    max_rate: float | None = None,
    tolerance: float = 1e-5,
    max_steps: int = 100,
    max_examples: int = 20_000,
    seed: int = 0,
) -> DataFrame:
    """Add `n_tokens`, per-domain `posteriors`, the most likely `domain`, a sampling `rate` and `copies` to `docs`.

    The mixture targets `scale` times the corpus token count. `copies` is the rate after hash-based stochastic
    rounding, so it is unbiased and reproducible. Weights for domains without examples are ignored. With no examples,
    `domain` is null and every rate is `scale`; texts without words also get that rate. Ties go to the alphabetically
    first domain. Duplicate rows are all counted and get the same result. Existing columns with these five names
    are overwritten.

    Rates have no upper bound unless `max_rate` is set. An `UnmetTargetsWarning` lists every domain that misses its
    target, whether because of that bound, too much overlap between domains, or reaching `max_steps`.
    """
    if min([scale, max_rate or 0, *weights.values()]) < 0:
        raise ValueError("Weights, scale and max_rate cannot be negative.")
    domains, posteriors_df = domain_posteriors(docs, examples, max_examples)
    posteriors_df = checkpoint_and_cleanup(posteriors_df)
    token_counts = _expected_tokens(
        posteriors_df.withColumn("rate", F.lit(1.0)), len(domains)
    )
    targets = target_totals(dict(zip(domains, token_counts)), weights, scale)
    initial_rates = posteriors_df.withColumn(
        "rate", F.lit(float(scale if max_rate is None else min(scale, max_rate)))
    )
    fitted = fit_rates(
        initial_rates, token_counts, targets, max_rate, tolerance, max_steps
    )
    _warn_unmet_targets(fitted, domains, targets, tolerance)
    domain_names = F.lit(domains).cast("array<string>")
    posterior = F.col("posterior")
    uniform_draw = F.pmod(F.xxhash64(F.lit(seed), *ROW_KEY), F.lit(2**32)) / 2**32
    sampling_plan = fitted.select(
        *ROW_KEY,
        "n_tokens",
        F.map_from_arrays(domain_names, posterior).alias("posteriors"),
        F.get(
            domain_names,
            (F.array_position(posterior, F.array_max(posterior)) - 1).cast("int"),
        ).alias("domain"),
        "rate",
        F.floor(F.col("rate") + uniform_draw).alias("copies"),
    )
    return annotate(docs, sampling_plan)


def mix(
    docs: DataFrame,
    examples: DataFrame,
    weights: Mapping[str, float],
    scale: float = 1.0,
    max_rate: float | None = None,
) -> DataFrame:
    """Resample `docs` according to `plan_mixture`, numbering each row's copies in a 1-based `copy` column."""
    rows = docs.select("doc_id", "text", F.struct("*").alias("row"))
    sampling_plan = plan_mixture(rows, examples, weights, scale, max_rate)
    copies = sampling_plan.filter("copies > 0").select(
        "row",
        F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"),
    )
    return copies.select(
        F.col("row").withField("copy", F.col("copy")).alias("row")
    ).select("row.*")
