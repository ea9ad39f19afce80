"""Upserts into bronze or silver tables that hold the latest version of each loan.

These tables store each loan's `exported_at` and `update_id`, and a merge applies only newer versions, making
loads idempotent and order-independent. Repaid loans are stored in separate files, so a merge rewrites only
files of loans that can still change, and only those that contain a replaced row.

The ids of a loan book or load are read before its rows, so checkpoint any input that can change between reads.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.functions.status import Stage, bucket_label, stage_of, status_in
from creditmill.operators.cleaning import to_silver
from creditmill.operators.ingestion import Batch, with_issue_year
from creditmill.operators.joins import fits_broadcast, join_null_safe, filter_by_ids
from creditmill.operators.shaping import union_and_sum
from creditmill.operators.snapshots import distinct_loan_ids
from creditmill.operators.versions import union_versions, latest_versions
from creditmill.schemas import LOAN_BOOK, VERSION
from creditmill.sources.layers import PARTITION_COLUMN, open_layer
from creditmill.sources.stored import StoredTable
from creditmill.sources.upserts import (
    upsert_newer_rows,
    cluster_for_upsert,
    find_newer_rows,
    row_location,
    replace_rows,
)
from creditmill.workspace import checkpointed

MERGED_LAYERS = ("bronze", "silver")


def _is_repaid() -> Column:
    return status_in(Stage.PAID_OFF)


def _to_layer_schema(versions: DataFrame, layer: str) -> DataFrame:
    df = versions.selectExpr(*LOAN_BOOK, *VERSION)
    return to_silver(df, Batch()) if layer == "silver" else with_issue_year(df)


def _deduplicate_loans(versions: DataFrame) -> DataFrame:
    """Return the `latest_versions` of a loan book. Most loans have a single row, which needs no shuffle.

    Falls back to ranking all rows if there are too many duplicate ids to broadcast.
    """
    duplicate_ids = checkpointed(
        versions.groupBy("id").count().filter(F.col("count") > 1).select("id")
    )
    if not fits_broadcast(duplicate_ids):
        return latest_versions(versions)
    unique_df = join_null_safe(
        versions, F.broadcast(duplicate_ids), ["id"], "left_anti"
    )
    duplicates_df = join_null_safe(
        versions, F.broadcast(duplicate_ids), ["id"], "left_semi"
    )
    return unique_df.unionByName(latest_versions(duplicates_df))


def _open(spark: SparkSession, path: str) -> StoredTable:
    table = open_layer(spark, path)
    if "merged_layer" not in table.notes:
        raise ValueError(
            f"{path} is not a merged table. Start one from the loan book first."
        )
    return table


def initialize_merged_table(
    book: DataFrame,
    target: str,
    layer: str = "bronze",
    updates: DataFrame | None = None,
) -> None:
    """Overwrite the table at `target` with the latest version of each loan in the loan book and any `updates`."""
    if layer not in MERGED_LAYERS:
        raise ValueError(
            f"A merged table is {' or '.join(MERGED_LAYERS)}, not {layer}."
        )
    versions = union_versions(book, updates)
    latest_df = (
        _deduplicate_loans(versions) if updates is None else latest_versions(versions)
    )
    # Cleaning makes the rows wider, so it runs after the shuffle.
    loans = cluster_for_upsert(
        with_issue_year(latest_df), PARTITION_COLUMN, ["id"], _is_repaid()
    )
    open_layer(book.sparkSession, target).replace(
        _to_layer_schema(loans, layer), merged_layer=layer, withdrawn=[]
    )


def merge_updates(updates: DataFrame, target: str) -> DataFrame:
    """Upsert loan versions into the table, rewriting only the files that contain a replaced loan.

    For a silver table, the versions are first cleaned and assigned a new silver batch. Returns the applied
    rows, with the `previous` year and status of existing loans.
    """
    table = _open(updates.sparkSession, target)
    valid_df = updates.filter(~F.col("_source_file").isin(table.notes["withdrawn"]))
    incoming_df = _to_layer_schema(
        latest_versions(valid_df), table.notes["merged_layer"]
    )
    ids = distinct_loan_ids(valid_df)
    applied_df = find_newer_rows(
        table,
        incoming_df,
        list(VERSION),
        PARTITION_COLUMN,
        "loan_status",
        settled=_is_repaid(),
        ids=ids,
    )
    upsert_newer_rows(table, applied_df, _is_repaid())
    return applied_df


def merge_and_report(updates: DataFrame, target: str) -> DataFrame:
    """Upsert loan versions into the table and return merge metrics per issue year."""
    by_year = _open(updates.sparkSession, target).read().groupBy("issue_year")
    counts_before_df = checkpointed(by_year.agg(F.count("*").alias("rows_before")))
    applied_df = merge_updates(updates, target)
    merged_df = _open(updates.sparkSession, target).read()
    is_existing = F.isnotnull("previous")
    is_same_year = F.col("previous.issue_year") == F.col("issue_year")
    bucket_changed = bucket_label(stage_of()) != bucket_label(
        stage_of("previous.loan_status")
    )
    count_dfs = [
        counts_before_df,
        applied_df.groupBy("issue_year").agg(
            F.count_if(~is_existing).alias("inserted"),
            F.count_if(is_same_year).alias("updated"),
            F.count_if(~is_same_year).alias("moved_in"),
            F.count_if(is_existing & bucket_changed).alias("bucket_changed"),
        ),
        applied_df.filter(~is_same_year)
        .select("previous.issue_year")
        .groupBy("issue_year")
        .agg(F.count("*").alias("moved_out")),
        merged_df.groupBy("issue_year").agg(F.count("*").alias("rows_after")),
    ]
    return union_and_sum(count_dfs, ["issue_year"]).select(
        "issue_year",
        "rows_before",
        "inserted",
        "updated",
        "moved_in",
        "moved_out",
        "bucket_changed",
        "rows_after",
    )


def roll_back_delivery(
    book: DataFrame, updates: DataFrame, target: str, source_file: str
) -> DataFrame:
    """Revert all changes made by a delivery and return the loans whose stored version came from it.

    `book` and `updates` are the inputs the table was built from. The rollback is recorded in the table's notes,
    so neither replaying the feed nor rolling back another delivery restores the withdrawn versions.
    """
    table = _open(book.sparkSession, target)
    withdrawn_files = sorted({*table.notes["withdrawn"], source_file})
    table.annotate(withdrawn=withdrawn_files)
    affected_df = checkpointed(
        table.read()
        .withColumn("place", row_location(_is_repaid()))
        .filter(F.isnotnull("update_id") & (F.col("_source_file") == source_file))
        .selectExpr(
            "id",
            "place",
            "update_id AS withdrawn_update_id",
            "loan_status AS withdrawn_status",
        )
    )
    remaining_df = union_versions(
        book, updates.filter(~F.col("_source_file").isin(withdrawn_files))
    )
    restored_df = checkpointed(
        latest_versions(filter_by_ids(remaining_df, affected_df))
    )
    replace_rows(
        table,
        affected_df,
        _to_layer_schema(restored_df, table.notes["merged_layer"]),
        ["id"],
        _is_repaid(),
    )
    outcomes_df = restored_df.select(
        "id",
        F.when(F.isnull("update_id"), "book")
        .otherwise("earlier_update")
        .alias("outcome"),
        F.col("update_id").alias("restored_update_id"),
        F.col("loan_status").alias("restored_status"),
    )
    return (
        affected_df.drop("place")
        .join(outcomes_df, "id", "left")
        .fillna({"outcome": "removed"})
    )
