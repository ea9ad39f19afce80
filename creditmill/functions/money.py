"""Monetary sums and ratios that tolerate null, NaN and infinite amounts."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column

# Amounts that differ by at most this tolerance are considered equal.
HALF_A_CENT = 0.005


def is_finite(number: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), null for null, and true otherwise."""
    return F.abs(number) <= sys.float_info.max


def finite_or_null(number: ColumnOrName) -> Column:
    """Return the number if it is finite, otherwise null."""
    return F.when(is_finite(number), as_column(number))


def finite_or_zero(number: ColumnOrName) -> Column:
    """Return the number if it is finite, otherwise 0."""
    return F.coalesce(finite_or_null(number), F.lit(0.0))


def total(number: ColumnOrName, where: Column | None = None) -> Column:
    """Sum the finite amounts in rows matching `where`, returning 0 if there are none."""
    condition = is_finite(number) if where is None else where & is_finite(number)
    return F.coalesce(F.sum(F.when(condition, as_column(number))), F.lit(0.0))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return `numerator / denominator` if the denominator is positive, otherwise null."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def exposure() -> Column:
    """Return the outstanding principal, which is the loss on a charge-off before recoveries."""
    return finite_or_zero("funded_amnt") - finite_or_zero("total_rec_prncp")
