"""Copy-on-write upserts for partitioned tables, rewriting only the files that contain affected rows.

The `settled` predicate identifies cold rows that rarely change. They are written to separate files, which merges
can then skip.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.operators.joins import (
    estimate_broadcast_bytes,
    is_broadcastable,
    join_null_safe,
    filter_by_ids,
)
from creditmill.sources.stored import StoredTable, cluster_for_write
from creditmill.workspace import checkpointed


def row_location(settled: Column | None = None) -> Column:
    """Return a `place` struct with a row's source `file` and `settled` flag. Requires a direct table scan."""
    is_settled = F.lit(False) if settled is None else settled.eqNullSafe(True)
    return F.struct(
        F.col("_metadata.file_path").alias("file"), is_settled.alias("settled")
    ).alias("place")


def cluster_for_upsert(
    df: DataFrame, partition_by: str, keys: Sequence[str], settled: Column | None = None
) -> DataFrame:
    """Apply `cluster_for_write` to settled and unsettled rows separately, so that they go to different files."""
    subsets = (
        [df]
        if settled is None
        else [df.filter(settled), df.filter(~settled.eqNullSafe(True))]
    )
    return reduce(
        DataFrame.union,
        [cluster_for_write(subset, partition_by, keys) for subset in subsets],
    )


def _exclude_rows(
    df: DataFrame, delete_keys: DataFrame, keys: Sequence[str], use_broadcast: bool
) -> DataFrame:
    """Anti-join `df` with `delete_keys`, keeping each file's rows together and shuffling them at most once."""
    if use_broadcast:
        return join_null_safe(
            df, F.broadcast(delete_keys.select(*keys)), keys, "left_anti"
        )
    by_file = df.withColumn("_file", F.col("_metadata.file_path")).repartition("_file")
    delete_keys = delete_keys.repartition("_file")
    join_condition = [
        by_file["_file"] == delete_keys["_file"],
        *[by_file[key].eqNullSafe(delete_keys[key]) for key in keys],
    ]
    return by_file.join(delete_keys, join_condition, "left_anti").drop("_file")


def replace_rows(
    table: StoredTable,
    deletes: DataFrame,
    inserts: DataFrame,
    keys: Sequence[str],
    settled: Column | None = None,
) -> None:
    """Apply `deletes`, identified by `keys` and `row_location`, and `inserts` in a single commit.

    Both DataFrames should be checkpointed, since they are read more than once.
    """
    by_file = deletes.select("place.*", *keys).groupBy("file")
    file_stats = by_file.agg(
        F.min("settled").alias("settled"), estimate_broadcast_bytes(keys).alias("bytes")
    ).collect()
    delete_keys = deletes.select(*keys, F.col("place.file").alias("_file"))
    use_broadcast = is_broadcastable(sum(stats.bytes for stats in file_stats))
    output_df = cluster_for_upsert(inserts, table.partition_by, keys, settled)
    for is_settled in {stats.settled for stats in file_stats}:
        files = [
            table.entry_of(stats.file)
            for stats in file_stats
            if stats.settled == is_settled
        ]
        output_df = output_df.unionByName(
            _exclude_rows(table.read_entries(files), delete_keys, keys, use_broadcast)
        )
    table.replace_entries(
        output_df, [table.entry_of(stats.file) for stats in file_stats]
    )


def find_newer_rows(
    table: StoredTable,
    source_df: DataFrame,
    version_cols: Sequence[str],
    *previous_cols: str,
    settled: Column | None = None,
    ids: DataFrame | None = None,
) -> DataFrame:
    """Return source rows that are new to the table or have a higher version. Both sides must be unique on `id`.

    For a matched ID, the `previous` struct holds the existing row's `place`, `version` and any `previous_cols`.
    If the source is wide and already partitioned by `id`, pass its checkpointed `ids`. The join then reuses that
    partitioning; checkpointing the source itself would lose it and force another shuffle.
    """
    if ids is None:
        ids = source_df = checkpointed(source_df)
    previous = F.struct(
        row_location(settled), F.struct(*version_cols).alias("version"), *previous_cols
    )
    existing_df = filter_by_ids(
        table.read().select("id", previous.alias("previous")), ids
    )
    is_newer = F.isnull("previous") | (
        F.struct(*version_cols) > F.col("previous.version")
    )
    return checkpointed(source_df.join(existing_df, "id", "left").filter(is_newer))


def upsert_newer_rows(
    table: StoredTable, newer_df: DataFrame, settled: Column | None = None
) -> None:
    """Upsert the output of `find_newer_rows`, replacing any previous versions."""
    deletes = newer_df.filter(F.isnotnull("previous")).select("id", "previous.place")
    replace_rows(table, deletes, newer_df.drop("previous"), ["id"], settled)
