"""Running totals and lagged values for groups of any size.

A regular window sorts each group in a single task. These functions range-partition the rows about evenly,
apply windows within each partition, and carry state over from earlier partitions in one row per partition.
The `order` columns must uniquely identify each row within its group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName
from creditmill.operators.joins import join_null_safe
from creditmill.workspace import checkpointed


def _range_partition(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    # Partition boundaries come from a sample, so checkpoint to fix them before the rows are read twice.
    return checkpointed(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )


def _join_partition_carry(
    partitioned_df: DataFrame, carry_df: DataFrame, group: Sequence[str]
) -> DataFrame:
    # Only a partition's first group can start in an earlier one, so at most one row per partition is broadcast.
    carry_df = carry_df.filter(F.col("_carry").isNotNull()).select(
        "_slice", *group, "_carry"
    )
    return join_null_safe(
        partitioned_df, F.broadcast(carry_df), ["_slice", *group], "left"
    )


def with_running_total(
    df: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    group: Sequence[str],
    order: Sequence[ColumnOrName],
) -> DataFrame:
    """Add `output_col` with the cumulative sum of `value_col` within each group, including the current row."""
    partitioned_df = _range_partition(df, [*group, *order])
    preceding_partitions = (
        Window.partitionBy(*group)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_df = (
        partitioned_df.groupBy("_slice", *group)
        .agg(F.sum(value_col).alias("_subtotal"))
        .withColumn("_carry", F.sum("_subtotal").over(preceding_partitions))
    )
    running_window = (
        Window.partitionBy("_slice", *group)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = F.sum(value_col).over(running_window) + F.zeroifnull("_carry")
    return (
        _join_partition_carry(partitioned_df, carry_df, group)
        .withColumn(output_col, running_total)
        .drop("_slice", "_carry")
    )


def with_previous(
    df: DataFrame,
    output_col: str,
    value_col: str,
    group: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add `output_col` with `value_col` from the group's previous row, if any. `value_col` must be non-null."""
    partitioned_df = _range_partition(df, [*group, *order])
    last_rows_df = partitioned_df.groupBy("_slice").agg(
        F.max_by(
            F.struct(*group, F.col(value_col).alias("_carry")), F.struct(*group, *order)
        ).alias("_end")
    )
    carry_df = last_rows_df.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"), "_end.*"
    )
    previous = F.coalesce(
        F.lag(value_col).over(Window.partitionBy("_slice", *group).orderBy(*order)),
        "_carry",
    )
    return (
        _join_partition_carry(partitioned_df, carry_df, group)
        .withColumn(output_col, previous)
        .drop("_slice", "_carry")
    )
