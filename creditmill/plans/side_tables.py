"""Side tables for the export's sparse column families, which are excluded from bronze."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.functions.columns import any_non_null, quoted
from creditmill.operators.ingestion import filter_loan_rows
from creditmill.operators.shaping import unpivot_columns, column_name
from creditmill.schemas import SPARSE_FAMILIES, family_columns
from creditmill.sources.stored import overwrite_and_read


def build_side_table(export: DataFrame, family: str) -> DataFrame:
    """Select `id` and the family's columns, as strings, for loans with at least one non-null value in the family."""
    columns = family_columns(family, export.columns)
    return (
        filter_loan_rows(export)
        .filter(any_non_null(columns))
        .selectExpr("id", *map(quoted, columns))
    )


def write_side_tables(export: DataFrame, target: str) -> dict[str, DataFrame]:
    """Overwrite one table under `target` for each column family in the export, and return the written tables."""
    return {
        family: overwrite_and_read(
            build_side_table(export, family).hint("rebalance"), f"{target}/{family}"
        )
        for family in SPARSE_FAMILIES
        if family_columns(family, export.columns)
    }


def _unpivot_side_table(family: str, df: DataFrame) -> DataFrame:
    columns = family_columns(family, df.columns)
    return (
        unpivot_columns(df, columns, "id")
        .filter(F.isnotnull("value"))
        .select(
            F.lit(family).alias("family"),
            "id",
            column_name(columns),
            F.col("value").alias("column_value"),
        )
    )


def unpivot_side_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot and union side tables keyed by family, returning one row per non-null value."""
    return reduce(
        DataFrame.union,
        [_unpivot_side_table(family, df) for family, df in tables.items()],
    )
