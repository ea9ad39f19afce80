"""Compaction of the small files created by appends into fewer, larger files."""

from itertools import accumulate, chain

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import literal_at
from creditmill.operators.shaping import union_and_sum
from creditmill.sources.stored import StoredTable
from creditmill.workspace import checkpointed

TARGET_FILE_BYTES = 128 * 2**20


def _find_small_files(
    files: DataFrame, partition_col: str, target_bytes: int
) -> list[Row]:
    """Return the small files' `addresses` and the `new_files` count for each partition worth compacting.

    A file is small if it is under half the target size, or if its whole partition is under the target size.
    """
    is_small = (F.col("length") < target_bytes / 2) | (
        F.sum("length").over(Window.partitionBy(partition_col)) < target_bytes
    )
    new_file_count = F.greatest(F.round(F.sum("length") / target_bytes), F.lit(1)).cast(
        "int"
    )
    small_files = (
        files.withColumn("is_small", is_small).filter("is_small").groupBy(partition_col)
    )
    candidates_df = small_files.agg(
        F.collect_list("address").alias("addresses"), new_file_count.alias("new_files")
    )
    return candidates_df.filter(F.size("addresses") > F.col("new_files")).collect()


def compact(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact each partition's small files into files of about the target size, leaving larger files untouched.

    Rows are unchanged, and readers see the old files until all new ones are written. Returns each
    partition's `files_before` and `files_after` counts.
    """
    table = StoredTable(spark, path)
    partition_col = table.partition_by
    if not partition_col:
        raise ValueError(f"There is no partitioned table at {path}.")
    files_before = checkpointed(table.files())
    if partitions := _find_small_files(files_before, partition_col, target_bytes):
        partition_values, file_paths, new_file_counts = zip(*partitions)
        entries = [table.entry_of(file_path) for file_path in chain(*file_paths)]
        # Use one task per output file. Assign rows by read position rather than content, which
        # distributes even exact duplicates and gives a retried task the same rows.
        partition_index = (
            F.array_position(F.lit(list(partition_values)), F.col(partition_col)).cast(
                "int"
            )
            - 1
        )
        first_task = literal_at(
            list(accumulate(new_file_counts, initial=0)), partition_index
        )
        task_offset = F.pmod(
            F.hash(F.monotonically_increasing_id()),
            literal_at(new_file_counts, partition_index),
        )
        df = table.read_entries(entries).withColumn("_task", first_task + task_offset)
        table.replace_entries(
            df.repartitionById(sum(new_file_counts), "_task").drop("_task"), entries
        )
    count_dfs = [
        files.select(partition_col, F.lit(1).alias(name))
        for name, files in (
            ("files_before", files_before),
            ("files_after", table.files()),
        )
    ]
    return union_and_sum(count_dfs, [partition_col])


def compact_update_archive(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a table of appended loan updates and return file counts and row statistics per issue year."""
    file_counts_df = compact(spark, path, target_bytes)
    by_year = StoredTable(spark, path).read().groupBy("issue_year")
    stats_df = by_year.agg(
        F.count("*").alias("row_count"),
        F.count_distinct("id").alias("loans"),
        F.count_distinct("_batch_id").alias("batches"),
        F.min("update_id").alias("first_update_id"),
        F.max("update_id").alias("last_update_id"),
    )
    return stats_df.join(file_counts_df, "issue_year")
