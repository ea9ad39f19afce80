"""DuckDB SQL equivalents of the reports, used to validate them on a sample without Spark.

Each query is named after its report and stored in the `sql` directory next to the report's module. It reads the
input tables as views and may use the shared common table expressions (CTEs) in this package's `sql` directory.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sql"


def _resolve_shared_ctes(query: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that a query references, in dependency order."""
    ctes = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", query):
        if (file := _SHARED_SQL_DIR / f"{name}.sql").exists():
            cte_sql = file.read_text()
            ctes |= _resolve_shared_ctes(cte_sql) | {name: cte_sql}
    return ctes


def with_shared_ctes(query: str) -> str:
    """Prepend the shared CTEs that the query depends on."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_ctes(query).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query}\n)" if ctes else query


def plain_sql(report: Callable, name: str | None = None) -> str | None:
    """Return the self-contained query for a report function, or None if it has no SQL equivalent.

    `name` selects another query from the same directory, such as one for the exact part of an estimate.
    """
    file = (
        Path(inspect.getfile(report)).parent / "sql" / f"{name or report.__name__}.sql"
    )
    return with_shared_ctes(file.read_text()) if file.exists() else None
