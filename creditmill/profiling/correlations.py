"""Pairwise correlations for finding redundant numeric columns, computed over rows where both values are present.

Sixty-seven columns produce 2,211 pairs: too many aggregates for Spark codegen, and too many rows to explode each
loan into. Instead, NumPy computes the moments of each Arrow batch and Spark merges them per pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import array_of, literal_at
from creditmill.functions.money import finite_or_null
from creditmill.functions.parsing import parse_double
from creditmill.operators.shaping import create_literal_df

# The first and last credit bureau columns in the export.
BUREAU_RANGE = ("delinq_2yrs", "num_tl_disputed")

_EPSILON = 1e-9
_MOMENTS_SCHEMA = "pair long, n double, mean_a double, mean_b double, spread_a double, spread_b double, joint double"


def bureau_columns(columns: Sequence[str]) -> list[str]:
    """Return the credit bureau columns from an export's column list."""
    first, last = map(columns.index, BUREAU_RANGE)
    return list(columns[first : last + 1])


def _compute_batch_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the row count, means, and centered sums of squares and cross products per batch and column pair."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = (
                batch[0]
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, len(columns))
                .T.copy()
            )
            for column_index, column in enumerate(values[:-1]):
                a, b = (
                    column[~np.isnan(column)],
                    values[column_index + 1 :, ~np.isnan(column)],
                )
                valid_mask = ~np.isnan(b)
                if len(b_indices := np.flatnonzero(valid_mask.any(axis=1))):
                    b, valid_mask, n = (
                        b[b_indices],
                        valid_mask[b_indices],
                        valid_mask[b_indices].sum(axis=1),
                    )
                    # Shift by the pair's first complete observation so a constant column has exactly zero variance.
                    shifts = (
                        a[valid_mask.argmax(axis=1)],
                        b[np.arange(len(b)), valid_mask.argmax(axis=1)],
                    )
                    x, y = (
                        np.where(valid_mask, side - shift[:, None], 0)
                        for side, shift in zip((a, b), shifts)
                    )
                    means = [
                        shift + side.sum(axis=1) / n
                        for side, shift in zip((x, y), shifts)
                    ]
                    centered_sums = [
                        np.einsum("ij,ij->i", p, q) - p.sum(axis=1) * q.sum(axis=1) / n
                        for p, q in ((x, x), (y, y), (x, y))
                    ]
                    pair_ids = column_index * (len(columns) + 1) + 1 + b_indices
                    yield pa.record_batch(
                        [pair_ids, n.astype(float), *means, *centered_sums],
                        _MOMENTS_SCHEMA.split()[::2],
                    )

    parsed_values = F.transform(
        array_of(columns), lambda value: finite_or_null(parse_double(value))
    )
    return df.select(parsed_values.alias("numbers")).mapInArrow(
        compute_moments, _MOMENTS_SCHEMA
    )


def _merge_moments(moments: DataFrame, *keys: str) -> DataFrame:
    """Merge per-batch moments into one row per grouping key."""
    n, total_n = F.col("n"), F.sum("n")
    offsets = {
        side: F.col(f"mean_{side}")
        - F.min(f"mean_{side}").over(Window.partitionBy(*keys))
        for side in "ab"
    }

    def merge_sums(name: str, left: str, right: str) -> Column:
        between_batch_sum = (
            F.sum(n * F.col(left) * F.col(right))
            - F.sum(n * F.col(left)) * F.sum(n * F.col(right)) / total_n
        )
        return (F.sum(name) + between_batch_sum).alias(name)

    means = [
        (F.min(f"mean_{side}") + F.sum(n * F.col(side)) / total_n).alias(f"mean_{side}")
        for side in "ab"
    ]
    centered_sums = (
        merge_sums("spread_a", "a", "a"),
        merge_sums("spread_b", "b", "b"),
        merge_sums("joint", "a", "b"),
    )
    return (
        moments.withColumns(offsets)
        .groupBy(*keys)
        .agg(total_n.alias("n"), *means, *centered_sums)
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for every pair of string columns, parsed as doubles.

    The correlation is null if a pair has fewer than two complete rows or either column is constant.
    """
    columns, num_columns = sorted(columns), len(columns)
    all_pairs = create_literal_df(df.sparkSession, "a", range(num_columns - 1))
    all_pairs = all_pairs.selectExpr(
        f"explode(sequence(a * {num_columns + 1} + 1L, (a + 1) * {num_columns} - 1L)) AS pair"
    )
    pair_moments = _merge_moments(
        _compute_batch_moments(df, columns).unionByName(
            all_pairs, allowMissingColumns=True
        ),
        "pair",
    )
    pearson = F.col("joint") / F.sqrt("spread_a") / F.sqrt("spread_b")
    clamped = F.when(F.abs(pearson) < _EPSILON, 0.0).otherwise(
        F.greatest(F.least(pearson, F.lit(1.0)), F.lit(-1.0))
    )
    return pair_moments.select(
        literal_at(columns, (F.col("pair") / num_columns).cast("int")).alias(
            "column_a"
        ),
        literal_at(columns, (F.col("pair") % num_columns).cast("int")).alias(
            "column_b"
        ),
        F.zeroifnull("n").cast("long").alias("pair_rows"),
        F.when(F.least("spread_a", "spread_b") > 0, clamped).alias("correlation"),
    )
