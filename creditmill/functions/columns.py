"""Helpers for referencing columns."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Coerce a column or column name to a `Column`, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier. Names from file headers may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def array_of(names: Iterable[str]) -> Column:
    """Combine the named columns into an array, using a single JVM call regardless of the column count."""
    return F.expr(f"array({', '.join(map(quoted, names))})")


def literal_at(values: Sequence, index: ColumnOrName) -> Column:
    """Return the literal at a zero-based index of `values`, or null if the index is null or out of range."""
    return F.get(F.lit(list(values)), as_column(index))


def count_non_null(names: Iterable[str]) -> Column:
    """Count the non-null values per row across the named columns, which must share a type."""
    return F.size(F.array_compact(array_of(names)))


def any_non_null(names: Iterable[str]) -> Column:
    """Check whether any of the named columns is non-null. Supports Parquet predicate pushdown."""
    return F.expr(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "false"
    )
