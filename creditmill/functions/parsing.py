"""Lenient parsers for the export's string columns. Unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column

# Export formats and sentinel values. Patterns end in \z because $ also matches before a trailing newline.
DIGITS = r"^[0-9]+\z"
NUMBER = r"(?i)^\s*+[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:e[+-]?[0-9]++)?[df]?|nan|infinity)\s*+\z"
MONTH_FORMAT = "MMM-yyyy"
UNDER_ONE_YEAR = "< 1 year"
UNKNOWN_YEAR = "unknown"

ACCEPTED, NULL_ID, NON_NUMERIC_ID = ID_OUTCOMES = (
    "accepted",
    "null_id",
    "non_numeric_id",
)


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the text is one or more ASCII digits (the loan id format). Null input returns null."""
    return as_column(text).rlike(DIGITS)


def id_outcome(loan_id: ColumnOrName) -> Column:
    """Classify a loan id for ingestion as one of `ID_OUTCOMES`."""
    return (
        F.when(F.isnull(loan_id), NULL_ID)
        .when(is_digits(loan_id), ACCEPTED)
        .otherwise(NON_NUMERIC_ID)
    )


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings, which represent null in CSV, to null."""
    return F.nullif(as_column(text), F.lit(""))


def parse_double(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation, NaN or Infinity. A plain cast would also accept `inf` and hexadecimals."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_month(text: ColumnOrName) -> Column:
    """Parse a month like `Mar-2016` to its first day. Parsing is case-insensitive and rejects padding."""
    text = as_column(text)
    # The date formatter alone also accepts signed years, year 0 and non-ASCII look-alike letters.
    is_well_formed = (F.octet_length(text) == len(MONTH_FORMAT)) & ~text.endswith(
        "0000"
    )
    return F.when(is_well_formed, F.try_to_date(text, MONTH_FORMAT))


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first run of digits, such as 36 in ` 36 months`; null if there is none or it overflows an int."""
    return F.regexp_extract(text, "[0-9]+", 0).try_cast("int")


def employment_years(text: ColumnOrName) -> Column:
    """Parse completed years of employment: 0 for `< 1 year`, 10 for `10+ years`."""
    return F.when(as_column(text) == UNDER_ONE_YEAR, 0).otherwise(first_integer(text))


def issue_year(text: ColumnOrName, strict: bool = False) -> Column:
    """Return the last four characters of a month string, or `unknown`. With `strict`, they must be digits."""
    suffix = F.substring(text, -4, 4)
    is_valid = suffix.rlike("[0-9]{4}") if strict else F.length(suffix) == 4
    return F.when(is_valid, suffix).otherwise(UNKNOWN_YEAR)
