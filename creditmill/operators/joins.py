"""Skew-resistant joins for data in which one key holds a large share of the rows.

A side is broadcast only after it has been materialized and measured; larger inputs fall back to a shuffle join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.operators.skew import is_crowded
from creditmill.workspace import checkpointed

BROADCAST_LIMIT_BYTES = 64 * 2**20
NUM_SALTS = 4096

# Per-row and per-field overhead in a broadcast hash table.
_BYTES_PER_ROW, _BYTES_PER_FIELD = 32, 8


def estimate_broadcast_bytes(columns: Sequence[str]) -> Column:
    """Return an aggregate expression that estimates the broadcast size of `columns` in bytes."""
    as_text = F.concat_ws("", *[F.col(name).cast("string") for name in columns])
    return F.zeroifnull(
        F.sum(
            F.octet_length(as_text) + _BYTES_PER_FIELD * len(columns) + _BYTES_PER_ROW
        )
    )


def is_broadcastable(size_bytes: int) -> bool:
    """Return whether a size from `estimate_broadcast_bytes` is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def fits_broadcast(df: DataFrame) -> bool:
    """Measure whether `df` is small enough to broadcast. Checkpoint it first to avoid computing it twice."""
    return is_broadcastable(df.agg(estimate_broadcast_bytes(df.columns)).first()[0])


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left or anti join on `keys`, keeping the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, salting the join key with a hash of `spread_by`.

    Lookup rows are replicated only for the salts their key actually uses, so rare keys cost nothing extra.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    replicated_df = join_null_safe(
        salted_df.select(*keys, "_salt").distinct(), lookup_df, keys
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join `df` to a lookup table with one row per key. Broadcast it if it fits; otherwise use a salted join."""
    lookup_df = checkpointed(lookup_df)
    if fits_broadcast(lookup_df):
        return join_null_safe(df, F.broadcast(lookup_df), keys, how)
    return salted_join(df, lookup_df, keys, spread_by, how)


def filter_by_ids(df: DataFrame, filter_df: DataFrame) -> DataFrame:
    """Return the rows whose `id` is in `filter_df`, which is read twice and should be stored or checkpointed.

    A small id set is broadcast to avoid a shuffle. A large one uses a shuffle join, with the rows of
    skewed loans joined separately against just the skewed ids.
    """
    ids = filter_df.select("id")
    if fits_broadcast(ids):
        return df.join(F.broadcast(ids), "id", "left_semi")
    is_skewed = is_crowded(df)
    skewed_ids = ids.filter(is_skewed).distinct()
    skewed_ids = F.broadcast(skewed_ids) if fits_broadcast(skewed_ids) else skewed_ids
    non_skewed_df = df.filter(~is_skewed).join(ids, "id", "left_semi")
    return non_skewed_df.unionByName(
        df.filter(is_skewed).join(skewed_ids, "id", "left_semi")
    )
