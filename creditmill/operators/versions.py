"""Loan versioning: the loan book row comes first, followed by updates ordered by `exported_at` and `update_id`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import array_of, literal_at
from creditmill.operators.ordering import with_previous
from creditmill.operators.skew import is_crowded
from creditmill.schemas import LOAN_BOOK, VERSION

TRACKED_COLUMNS = (
    "loan_status",
    "pymnt_plan",
    "issue_d",
    "term",
    "grade",
    "emp_title",
    "zip_code",
    "addr_state",
)


def get_latest_records(
    df: DataFrame, key: str | list[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest record for each `key` according to `order`, treating nulls as oldest.

    Spark also applies the rank filter before the shuffle, so each task emits only one row per key.
    For wide rows this is cheaper than an aggregation.
    """
    latest_first = Window.partitionBy(key).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_rank", F.row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a wide table by `key`, assuming rows that share a key are exact duplicates."""
    return get_latest_records(df, key, [key])


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each loan."""
    return get_latest_records(versions, "id", list(VERSION))


def union_versions(book: DataFrame, updates: DataFrame | None = None) -> DataFrame:
    """Union the loan book with any updates. Book rows get null version columns, so they sort before all updates."""
    base_df = book.selectExpr(
        *LOAN_BOOK,
        *[
            f"CAST(NULL AS {data_type}) AS {name}"
            for name, data_type in VERSION.items()
        ],
    )
    return (
        base_df
        if updates is None
        else base_df.union(updates.selectExpr(*base_df.columns))
    )


def build_change_log(
    book: DataFrame, updates: DataFrame, tracked_cols: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return one row per update and tracked string column that differs from the loan's previous version.

    Duplicates of a version are identical and sort next to each other, so they add no rows.
    """
    versions = union_versions(book, updates).select(
        "id", *VERSION, "_batch_id", array_of(tracked_cols).alias("new")
    )
    is_skewed = is_crowded(versions)
    non_skewed_df = versions.filter(~is_skewed).withColumn(
        "old", F.lag("new").over(Window.partitionBy("id").orderBy(*VERSION))
    )
    skewed_df = with_previous(
        versions.filter(is_skewed).distinct(),
        "old",
        "new",
        group=["id"],
        order=list(VERSION),
    )
    return (
        non_skewed_df.unionByName(skewed_df)
        .filter(F.col("old").isNotNull())
        .select("*", F.posexplode(F.arrays_zip("old", "new")).alias("position", "pair"))
        .filter(~F.col("pair.old").eqNullSafe(F.col("pair.new")))
        .select(
            "update_id",
            literal_at(tracked_cols, "position").alias("column_name"),
            "id",
            "_batch_id",
            F.col("pair.old").alias("old_value"),
            F.col("pair.new").alias("new_value"),
        )
    )
