"""Divergence between two distributions over the same segments."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column

# Pseudocount added to every segment so that the logarithm is defined when either count is zero.
SMOOTHING = 0.5


def symmetric_kl_divergence(counts_a: ColumnOrName, counts_b: ColumnOrName) -> Column:
    """Sum `(a - b) * ln(a / b)` over segments, where `a` and `b` are a segment's shares of each distribution.

    In credit risk this is the population stability index (PSI) between two periods, or the information value (IV)
    between good and bad loans. Both distributions sum to 1, so the totals cancel out of the logarithm. The result
    is the difference of two weighted means, which avoids a second pass to compute the totals.
    """
    a = as_column(counts_a) + SMOOTHING
    b = as_column(counts_b) + SMOOTHING
    log_ratio = F.log(a / b)
    return F.greatest(
        F.sum(a * log_ratio) / F.sum(a) - F.sum(b * log_ratio) / F.sum(b), F.lit(0.0)
    )
