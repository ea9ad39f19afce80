"""Referential integrity and reconciliation checks across tables."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import HALF_A_CENT, finite_or_zero
from creditmill.functions.status import OPEN_STAGES, normalized_status, status_in
from creditmill.operators.joins import filter_by_ids
from creditmill.operators.snapshots import latest_states
from creditmill.workspace import checkpointed


def orphan_loan_ids(
    book: DataFrame,
    updates: DataFrame,
    child_tables: Mapping[str, tuple[DataFrame, str]],
) -> DataFrame:
    """Return loan ids in child tables that are missing from the loan book, flagging those present in `updates`.

    `child_tables` maps each table name to its DataFrame and record key column.
    """
    references = reduce(
        DataFrame.union,
        [
            df.select(
                F.lit(name).alias("source_table"), "id", F.col(key).alias("record")
            )
            for name, (df, key) in child_tables.items()
        ],
    )
    id_occurrences = (
        references.select(
            "id", F.lit(False).alias("in_book"), F.lit(False).alias("in_updates")
        )
        .union(book.select("id", F.lit(True), F.lit(False)))
        .union(updates.select("id", F.lit(False), F.lit(True)))
    )
    in_book = F.col("in_book")
    in_updates = F.col("in_updates")
    orphans = checkpointed(
        id_occurrences.groupBy("id")
        .agg(
            (~F.bool_or(in_book) & ~F.bool_and(in_updates)).alias("is_orphan"),
            F.bool_or(in_updates).alias("in_updates"),
        )
        .filter("is_orphan")
        .drop("is_orphan")
    )
    return (
        filter_by_ids(references, orphans)
        .groupBy("source_table", "id")
        .agg(F.count_distinct("record").alias("records"))
        .join(orphans, "id")
        .select("source_table", "id", "records", "in_updates")
    )


def balance_reconciliation(book: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return loans whose presence, status or balance differs between the loan book and the latest snapshot month."""

    def select_for_comparison(prefix: str, df: DataFrame) -> DataFrame:
        return df.select(
            "id",
            normalized_status().alias(f"{prefix}_status"),
            finite_or_zero("out_prncp").alias(f"{prefix}_balance"),
        )

    in_book = F.isnotnull("book_balance")
    in_snapshot = F.isnotnull("snapshot_balance")
    finding = (
        F.when(
            ~in_snapshot,
            F.when(status_in(*OPEN_STAGES, status="book_status"), "not_in_snapshot"),
        )
        .when(
            ~in_book,
            F.when(status_in(*OPEN_STAGES, status="snapshot_status"), "not_in_book"),
        )
        .when(~F.col("book_status").eqNullSafe(F.col("snapshot_status")), "status")
        .when(
            F.abs(F.col("book_balance") - F.col("snapshot_balance")) > HALF_A_CENT,
            "balance",
        )
    )
    return (
        select_for_comparison("book", book.dropDuplicates(["id"]))
        .join(select_for_comparison("snapshot", latest_states(snapshots)), "id", "full")
        .select(
            "id",
            finding.alias("finding"),
            "book_status",
            "snapshot_status",
            "book_balance",
            "snapshot_balance",
        )
        .filter(F.isnotnull("finding"))
    )
