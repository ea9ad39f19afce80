"""Ingest the raw export into bronze: filter to loan rows, cast the declared columns and add lineage."""

import uuid
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.parsing import (
    empty_to_null,
    is_digits,
    issue_year,
    parse_double,
)
from creditmill.schemas import DECLARED_SCHEMA, LINEAGE, NUMERIC_COLUMNS


@dataclass(frozen=True)
class Batch:
    """The batch ID and start time recorded on every row a run writes. Defaults to a new UUID and the current time."""

    id: str = field(default_factory=lambda: str(uuid.uuid4()))
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def filter_loan_rows(export: DataFrame) -> DataFrame:
    """Keep rows whose `id` is all digits, dropping subtotals, section headers and malformed rows."""
    return export.filter(is_digits("id"))


def require_declared_columns(export: DataFrame) -> DataFrame:
    """Return the export unchanged, or raise a ValueError listing all missing declared columns."""
    export_columns = set(export.columns)
    if missing_columns := [
        name for name in DECLARED_SCHEMA if name not in export_columns
    ]:
        raise ValueError(
            f"The export lacks declared columns: {', '.join(missing_columns)}"
        )
    return export


def select_declared_columns(
    export: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select the declared columns by name, cast them from strings and append any `extra_columns`."""
    typed_columns = [
        (parse_double(name) if name in NUMERIC_COLUMNS else empty_to_null(name)).alias(
            name
        )
        for name in DECLARED_SCHEMA
    ]
    return require_declared_columns(export).select(*typed_columns, *extra_columns)


def with_lineage(
    loans: DataFrame, source_file: Column | str, batch: Batch
) -> DataFrame:
    """Add the ingestion timestamp, source file and batch ID. A string `source_file` is a literal file name."""
    return loans.withColumns(
        {
            "_ingested_at": F.lit(batch.started_at),
            "_source_file": F.lit(source_file),
            "_batch_id": F.lit(batch.id),
        }
    )


def with_issue_year(loans: DataFrame, strict: bool = False) -> DataFrame:
    """Add the partition column for bronze and silver. With `strict`, all malformed years map to `unknown`."""
    return loans.withColumn("issue_year", issue_year("issue_d", strict))


def to_bronze(loans: DataFrame, source_file: Column | str, batch: Batch) -> DataFrame:
    """Convert raw loan rows from the export to the exact bronze schema."""
    return with_issue_year(
        select_declared_columns(with_lineage(loans, source_file, batch), *LINEAGE)
    )
