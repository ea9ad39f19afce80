"""Skew detection for loans with too many rows for one task, so that only those take a more expensive path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A loan is skewed if at least this many of its rows are sampled, which corresponds to about 20,000 rows in total.
SAMPLE_SHARE, CROWDED_SAMPLE_ROWS = 0.001, 20

# If more loans than this are skewed, all loans are treated as skewed.
MAX_LISTED_LOANS = 1000


def _is_among(ids: list[str]) -> Column:
    return F.col("id").isin(ids) if len(ids) <= MAX_LISTED_LOANS else F.lit(True)


def in_sample() -> Column:
    """Return a random sampling predicate, so that skew detection can share a pass with other work."""
    return F.rand(0) < SAMPLE_SHARE


def is_crowded(df: DataFrame, hits: str | None = None) -> Column:
    """Return a predicate for rows with a skewed `id`, which must be non-null. Runs a job reading only that column.

    The result is based on a sample, so use it only to choose how to process a row, never whether to process it.
    To reuse per-loan `in_sample` counts from another pass, pass them as `df` and name the count column in `hits`.
    """
    if hits is None:
        df = df.select("id").sample(SAMPLE_SHARE, seed=0).groupBy("id").count()
        hits = "count"
    skewed_loans = (
        df.filter(F.col(hits) >= CROWDED_SAMPLE_ROWS)
        .orderBy("id")
        .take(MAX_LISTED_LOANS + 1)
    )
    return _is_among([row.id for row in skewed_loans])


def detect_skew_and_range(
    df: DataFrame, value: Column
) -> tuple[Column, object, object]:
    """Compute the `is_crowded` predicate and the exact min and max of `value` over all rows in a single pass."""
    sampled_id = F.when(F.rand(0) < SAMPLE_SHARE, F.col("id")).alias("id")
    grouped = df.select(sampled_id, value.alias("value")).groupBy("id")
    stats_df = grouped.agg(
        F.count("*").alias("hits"),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    skewed_id = F.when(F.col("hits") >= CROWDED_SAMPLE_ROWS, F.col("id")).alias("id")
    summary = stats_df.select(skewed_id, "least", "greatest").rollup("id")
    summary = summary.agg(
        F.grouping("id").alias("is_total"), F.min("least"), F.max("greatest")
    )
    summary_rows = (
        summary.filter("is_total = 1 OR id IS NOT NULL")
        .orderBy("id")
        .take(MAX_LISTED_LOANS + 2)
    )
    return _is_among([row.id for row in summary_rows[1:]]), *(
        summary_rows[0][2:] if summary_rows else (None, None)
    )
