"""Represent calendar months as consecutive integers, so that ages and month offsets are simple arithmetic."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column

_EPOCH_YEAR = 1970
_SECONDS_PER_DAY = 86_400


def month_number(date: ColumnOrName) -> Column:
    """Return the number of months from January 1970 to the date's month."""
    return F.year(date) * 12 + F.month(date) - (_EPOCH_YEAR * 12 + 1)


def month_start(epoch_month: ColumnOrName) -> Column:
    """Return the first day of the month for a `month_number` value."""
    return F.add_months(F.expr(f"DATE'{_EPOCH_YEAR}-01-01'"), as_column(epoch_month))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, negative if `end` is earlier."""
    return month_number(end) - month_number(start)


def utc_date(instant: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )
