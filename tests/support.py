"""Test helpers for building small tables, comparing results and overriding Spark configuration."""

import csv
import gzip
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import Column, DataFrame, SparkSession

from creditmill import schemas

ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

NEW_YEAR = datetime(2019, 1, 1, tzinfo=UTC)
LINEAGE = {"_ingested_at": NEW_YEAR, "_source_file": "book.csv", "_batch_id": "first"}


def make_arrow_table(schema: Mapping[str, str], rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from dict rows, filling missing fields with null."""
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: ARROW_TYPES[data_type] for name, data_type in schema.items()}),
    )


def make_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[dict | tuple]
) -> DataFrame:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return spark.createDataFrame(make_arrow_table(schema, records))


def book(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, schemas.LOAN_BOOK, [LINEAGE | row for row in rows])


def updates(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a loan updates DataFrame. `exported_at` defaults to `NEW_YEAR` plus the row's `day` offset."""
    records = [
        LINEAGE | {"exported_at": NEW_YEAR + timedelta(days=row.get("day", 0))} | row
        for row in rows
    ]
    return make_df(spark, schemas.LOAN_UPDATES, records)


def snapshots(spark: SparkSession, *rows: dict) -> DataFrame:
    """Build a snapshots DataFrame dated by each row's `month` of 2018. `record_id` defaults to the row index."""
    records = [
        {
            "record_id": index,
            "snapshot_date": date(2018, row["month"], 28),
            "_ingested_at": NEW_YEAR,
        }
        | row
        for index, row in enumerate(rows)
    ]
    return make_df(spark, schemas.LOAN_SNAPSHOTS, records)


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[str], Column],
    values: Iterable,
    data_type: str = "string",
) -> list:
    """Apply a column function to each value and return the results in input order."""
    df = make_df(spark, {"number": "int", "value": data_type}, enumerate(values))
    return [
        result
        for _, result in sorted(df.select("number", expression("value")).collect())
    ]


def write_csv(
    path: Path,
    rows: Iterable[dict],
    header: Sequence[str] = tuple(schemas.DECLARED_SCHEMA),
) -> str:
    """Write a CSV export, gzipped if the suffix is `.gz`, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with (gzip.open if path.suffix == ".gz" else open)(
        path, "wt", newline="", encoding="utf-8"
    ) as file:
        writer = csv.DictWriter(file, header, lineterminator="\n")
        writer.writeheader()
        writer.writerows(rows)
    return str(path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sorted(
        (tuple(row) for row in (df.select(*columns) if columns else df).collect()),
        key=_sort_key,
    )


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return connection.sql(query).to_arrow_table()


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [
        (
            (1, str(value))
            if value is not None and not isinstance(value, float)
            else (0, "")
        )
        for value in row
    ]
    return (
        non_float_keys,
        [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return (
            math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(left)
            and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Doubles are compared with a tolerance because summation order affects rounding.
    """
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        sorted(zip(*table.to_pydict().values()), key=_sort_key)
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"
    assert len(actual_rows) == len(expected_rows)


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    assert_same_rows(actual.toArrow(), expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by `explain("formatted")`."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths: disable broadcasts and partition coalescing, and trigger skew handling."""
    with (
        pytest.MonkeyPatch.context() as monkeypatch,
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
    ):
        monkeypatch.setattr("creditmill.operators.joins.BROADCAST_LIMIT_BYTES", -1)
        monkeypatch.setattr("creditmill.operators.skew.SAMPLE_SHARE", 1.0)
        yield
