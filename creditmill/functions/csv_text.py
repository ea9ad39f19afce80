"""Parse CSV text into arrays of fields, for rows whose schema varies between files.

`from_csv` requires a single schema for all rows and does not expose a record's field count. The regexes here use
only possessive quantifiers, so they run in linear time and constant stack space regardless of field length.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'
_LINE_FIELD = rf',((?:"{_QUOTED_TEXT})?+[^,]*+)'
_RECORD_FIELD = r',((?:[^,"]++|"[^"]*+"?+)*+)'


def _split_fields(text: ColumnOrName, field_pattern: str) -> Column:
    text = as_column(text)
    quote_aware_fields = F.regexp_extract_all(
        F.concat(F.lit(","), text), F.lit(field_pattern)
    )
    return F.when(text.contains('"'), quote_aware_fields).otherwise(F.split(text, ","))


def split_line(line: ColumnOrName) -> Column:
    """Split a line into raw fields. Only a field's leading quote opens quoting; if unclosed, it ends with the line."""
    return _split_fields(line, _LINE_FIELD)


def split_record(record: ColumnOrName) -> Column:
    """Split a possibly multiline record into raw fields. Every quote character toggles quoting."""
    return _split_fields(record, _RECORD_FIELD)


def field_value(raw_field: ColumnOrName) -> Column:
    """Strip a raw field's enclosing quotes and unescape doubled quotes. Empty fields become null.

    Any text after the closing quote is preserved.
    """
    raw = as_column(raw_field)
    quoted_text, suffix = (
        F.regexp_extract(raw, _QUOTED_FIELD, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
    return (
        F.when(raw.isin("", '"', '""'), None)
        .when(raw.startswith('"'), unquoted)
        .otherwise(raw)
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)` without re-evaluating `value` for each element that `func` iterates over."""
    return F.transform(F.array(value), func)[0]


def header_positions(header: ColumnOrName, column_names: Sequence[str]) -> Column:
    """Return the first zero-based position of each column name in a header line, or -1 if it is missing."""
    return _evaluate_once(
        F.transform(split_line(header), field_value),
        lambda names: F.transform(
            F.lit(list(column_names)),
            lambda name: F.array_position(names, name).cast("int") - 1,
        ),
    )


def field_values(line: ColumnOrName, positions: ColumnOrName) -> Column:
    """Extract the line's `field_value` at each position from `header_positions`. Missing fields are null."""
    return _evaluate_once(
        split_line(line),
        lambda fields: F.transform(
            F.transform(positions, lambda i: F.get(fields, i)), field_value
        ),
    )


def is_blank(line: ColumnOrName) -> Column:
    """Check whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def has_odd_quotes(line: ColumnOrName) -> Column:
    """Check for unbalanced quotes: the line opens a quoted field without closing it, or vice versa."""
    line = as_column(line)
    return (F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))) % 2 == 1
