"""Detect applications whose values are inconsistent with each other, even when each is within its valid range.

An income with an extra zero stays far below the fixed income limit, but it is an outlier for the
borrower's occupation and loan amount. Each check measures one such relationship and compares it
with the median and spread of the loan's peer group, both of which are robust to these errors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_null, ratio
from creditmill.models.occupations import with_occupation
from creditmill.operators.joins import join_lookup
from creditmill.operators.versions import deduplicate_by_key
from creditmill.workspace import checkpointed

ALERT_THRESHOLD = 5.0

# Maps each check to the column that defines its peer groups.
PEER_GROUP_COLUMNS = {
    "income_for_occupation": "occupation",
    "amount_for_income": "purpose",
    "installment_for_amount": "term",
    "score_for_grade": "grade",
    "debt_for_grade": "grade",
    "credit_use_for_grade": "grade",
}

# Smaller peer groups fall back to the portfolio-wide baseline, regardless of portfolio size.
MIN_PEER_GROUP_SIZE = 30

# Metrics are log-scaled and bucketed into 1% bins. The spread is at least 5%, even when peers are nearly identical.
_BINS_PER_UNIT = 100
_MIN_SPREAD = 5
_MAX_INPUT_VALUE = 1e12

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_REPORT_COLUMNS = ("annual_inc", "loan_amnt", "fico_range_low", "dti")


def _safe_log(value: Column, offset: float = 1.0) -> Column:
    """Return the log of a finite value plus `offset`, which keeps small values from looking like outliers.

    Negative values are invalid and map to -1, below the result for any valid value.
    """
    return F.when(
        value >= 0, F.log(F.least(value, F.lit(_MAX_INPUT_VALUE)) + offset)
    ).when(value < 0, -1.0)


def _compute_check_metrics(loans: DataFrame) -> DataFrame:
    """Return one row per loan with its peer group columns and a binned metric column named after each check."""
    income = finite_or_null("annual_inc")
    loan_amount = finite_or_null("loan_amnt")
    monthly_rate = F.col("int_rate") / 1200
    annuity = ratio(
        F.col("funded_amnt") * monthly_rate,
        1 - F.pow(1 + monthly_rate, -F.col("term_months")),
    )
    metrics = {
        "income_for_occupation": _safe_log(income),
        "amount_for_income": _safe_log(loan_amount) - _safe_log(income),
        "installment_for_amount": _safe_log(finite_or_null("installment"))
        - _safe_log(finite_or_null("annuity")),
        "score_for_grade": _safe_log(finite_or_null("fico_range_low"), 100),
        "debt_for_grade": _safe_log(finite_or_null("dti"), 50),
        "credit_use_for_grade": _safe_log(finite_or_null("revol_util"), 200),
    }
    binned_metrics = [
        F.floor(metric * _BINS_PER_UNIT).alias(check)
        for check, metric in metrics.items()
    ]
    unique_loans = deduplicate_by_key(loans, "id").withColumn("annuity", annuity)
    return with_occupation(
        unique_loans.select(
            "id",
            "emp_title",
            "purpose",
            "term",
            "grade",
            *_REPORT_COLUMNS,
            *binned_metrics,
        )
    )


def _compute_baselines(metrics: DataFrame, min_peers: int) -> DataFrame:
    """Compute each check's median (`usual`) and `spread` for the whole portfolio and for each large peer group.

    Quartiles are exact and are computed from bin counts. Each check has at most a few thousand bins.
    """
    unpivot_expr = F.stack(
        F.lit(len(PEER_GROUP_COLUMNS)),
        *[
            arg
            for check in PEER_GROUP_COLUMNS
            for arg in (F.lit(check), PEER_GROUP_COLUMNS[check], check)
        ],
    )
    q1, median, q3 = (F.col("quartiles")[index] for index in range(3))
    spread = F.greatest((q3 - q1) / _NORMAL_IQR, F.lit(_MIN_SPREAD))
    return (
        metrics.select(unpivot_expr.alias("check", "peers", "measure"))
        .dropna(subset="measure")
        .groupBy("check", "peers", "measure")
        .count()
        .groupingSets([["check", "peers"], ["check"]], "check", "peers")
        .agg(
            (F.grouping("peers") == 1).alias("is_book"),
            F.sum("count").alias("loans"),
            F.percentile("measure", [0.25, 0.5, 0.75], F.col("count")).alias(
                "quartiles"
            ),
        )
        .withColumn("is_large", F.isnotnull("peers") & (F.col("loans") >= min_peers))
        .filter("is_book OR is_large")
        .select(
            "check",
            "peers",
            "is_book",
            F.struct(median.alias("usual"), spread.alias("spread")).alias("norm"),
        )
    )


def _compute_robust_z_scores(metrics: DataFrame, baselines: DataFrame) -> DataFrame:
    """Convert each metric to a robust z-score against its peer group, falling back to the portfolio baseline."""
    baseline_map = F.map_from_entries(F.collect_list(F.struct("check", "norm")))
    enriched = metrics.withColumn(
        "book_norms", baselines.filter("is_book").select(baseline_map).scalar()
    )
    for column in dict.fromkeys(PEER_GROUP_COLUMNS.values()):
        checks = [
            check
            for check, peer_column in PEER_GROUP_COLUMNS.items()
            if peer_column == column
        ]
        peer_groups = baselines.filter(
            ~F.col("is_book") & F.col("check").isin(checks)
        ).groupBy(F.col("peers").alias(column))
        enriched = join_lookup(
            enriched,
            peer_groups.agg(baseline_map.alias(f"{column}_norms")),
            [column],
            spread_by="id",
        )
    baseline_by_check = {
        check: F.coalesce(
            F.col(f"{peer_column}_norms")[check], F.col("book_norms")[check]
        )
        for check, peer_column in PEER_GROUP_COLUMNS.items()
    }
    return enriched.withColumns(
        {
            check: (F.col(check) - baseline["usual"]) / baseline["spread"]
            for check, baseline in baseline_by_check.items()
        }
    )


def _build_finding_struct(check: str) -> Column:
    finding = F.struct(
        F.abs(check).alias("size"),
        F.lit(check).alias("check"),
        F.col(check).alias("deviation"),
    )
    return F.when(F.isnotnull(check), finding)


def score_application_anomalies(
    loans: DataFrame,
    alert_threshold: float = ALERT_THRESHOLD,
    min_peers: int = MIN_PEER_GROUP_SIZE,
) -> DataFrame:
    """Return each loan's `anomaly_score`, its top contributing check and the input values to review.

    The score is the Euclidean norm of the loan's robust z-scores; typical loans score about 2.
    `deviation` is the z-score of the `main_reason` check, and is negative when the metric is too low.
    """
    metrics = _compute_check_metrics(loans)
    z_scores = _compute_robust_z_scores(
        metrics, checkpointed(_compute_baselines(metrics, min_peers))
    )
    score = F.sqrt(sum(F.zeroifnull(check) ** 2 for check in PEER_GROUP_COLUMNS))
    top_finding = F.greatest(*map(_build_finding_struct, PEER_GROUP_COLUMNS))
    return z_scores.select(
        "id",
        score.alias("anomaly_score"),
        (score >= alert_threshold).alias("is_anomaly"),
        top_finding["check"].alias("main_reason"),
        top_finding["deviation"].alias("deviation"),
        "occupation",
        *_REPORT_COLUMNS,
    )
