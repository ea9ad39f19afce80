"""Reshaping for reports: unpivoting, filling sequence gaps and missing keys, and adding grand totals."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, array_of, as_column, literal_at


def create_literal_df(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame from `values` without using a Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], *id_cols: ColumnOrName
) -> DataFrame:
    """Unpivot to one row per input row and column, with its zero-based `position` in `columns` and its `value`.

    Positions are cheaper to group by than names; `column_name` maps them back to names afterwards.
    """
    return df.select(
        *id_cols, F.posexplode(array_of(columns)).alias("position", "value")
    )


def column_name(columns: Sequence[str]) -> Column:
    """Map the `position` from `unpivot_columns` back to its column name."""
    return literal_at(columns, "position").alias("column_name")


def aggregate_by_column(
    counts_df: DataFrame, columns: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate counts derived from `unpivot_columns` by `position`, including columns with no input rows."""
    positions_df = create_literal_df(
        counts_df.sparkSession, "position", range(len(columns))
    )
    return (
        counts_df.unionByName(positions_df, allowMissingColumns=True)
        .groupBy("position")
        .agg(*measures)
    )


def explode_dimensions(
    df: DataFrame, dimensions: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Repeat each row per `dimension`, with its value as a string `segment`, to group by all in one scan."""
    pairs = [
        F.struct(
            F.lit(name).alias("dimension"),
            as_column(value).cast("string").alias("segment"),
        )
        for name, value in dimensions.items()
    ]
    return df.select("*", F.inline(F.array(*pairs)))


def union_and_sum(dfs: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Union the DataFrames and sum all non-key columns by `keys`, treating missing values as 0."""
    union_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    measures = [name for name in union_df.columns if name not in keys]
    return union_df.groupBy(*keys).agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in measures]
    )


def fill_missing_keys(df: DataFrame, key: str, values: Sequence) -> DataFrame:
    """Ensure that each of `values` appears in the `key` column. All other columns are sums and default to 0."""
    return union_and_sum([df, create_literal_df(df.sparkSession, key, values)], [key])


def with_grand_total(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add a grand total row and an `is_total` flag. Unlike a rollup, this emits the row even for empty input."""
    duplicated_df = df.withColumn(
        "is_total", F.explode(F.lit([False, True]))
    ).withColumns({key: F.when(~F.col("is_total"), F.col(key)) for key in keys})
    return union_and_sum(
        [duplicated_df, create_literal_df(df.sparkSession, "is_total", [True])],
        ["is_total", *keys],
    )


def fill_sequence_gaps(
    df: DataFrame,
    group: Sequence[str],
    step_col: str,
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Fill gaps in each group's integer `step_col` from `first` to `last`, defaulting to the group's min and max.

    All other columns are sums and are 0 in the added rows. Steps are months, so groups stay small.
    """
    window = Window.partitionBy(*group).orderBy(step_col)
    source_step = F.col("_own_step")
    ranges_df = df.withColumn("_own_step", F.col(step_col)).withColumns(
        {
            "_from": F.coalesce(
                F.lag(step_col).over(window) + 1,
                source_step if first is None else first,
            ),
            "_to": F.when(
                F.lead(step_col).over(window).isNull(),
                source_step if last is None else last,
            ).otherwise(source_step),
        }
    )
    measures = [name for name in df.columns if name not in (*group, step_col)]
    return ranges_df.withColumn(step_col, F.explode(F.sequence("_from", "_to"))).select(
        *group,
        step_col,
        *[
            F.when(F.col(step_col) == source_step, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ]
    )
