"""Star schema with a loan fact table and product, place and borrower dimensions.

Each dimension's surrogate key is a 63-bit hash of its attributes. Keys are therefore stable across loads and can be
assigned to facts without a join, avoiding skew from common ZIP codes. A hash collision would match one fact to
multiple dimension rows, so every load checks for collisions before publishing anything.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.errors import AmbiguousKeyError
from creditmill.functions.status import Stage, status_in
from creditmill.operators.cleaning import clean_loans
from creditmill.operators.joins import join_null_safe, join_lookup
from creditmill.operators.versions import latest_versions
from creditmill.schemas import VERSION
from creditmill.sources.layers import PARTITION_COLUMN, open_layer
from creditmill.sources.stored import StoredTable, read_table
from creditmill.sources.upserts import upsert_newer_rows, find_newer_rows
from creditmill.workspace import checkpointed

DIMENSIONS = {
    "product": ("grade", "sub_grade", "term_months", "purpose"),
    "place": ("addr_state", "zip_code"),
    "borrower": (
        "emp_title",
        "emp_length_years",
        "home_ownership",
        "verification_status",
    ),
}
FACTS = (
    "id",
    *[f"{name}_key" for name in DIMENSIONS],
    "issue_d_parsed",
    "loan_status_normalized",
    "delinquency_bucket",
    "loan_amnt",
    "funded_amnt",
    "out_prncp",
    "total_rec_prncp",
    "recoveries",
)


def _key(dimension: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.to_json(F.struct(*DIMENSIONS[dimension]))), 1
    )


def _extend_dimensions(loans: DataFrame, target: str) -> None:
    new_rows_by_table, all_keys = {}, []
    for name, columns in DIMENSIONS.items():
        table = StoredTable(loans.sparkSession, f"{target}/{name}")
        incoming_df = loans.select(f"{name}_key", *columns).distinct()
        existing_df = table.read() if table.exists else incoming_df.limit(0)
        new_rows_by_table[table] = checkpointed(
            join_null_safe(
                incoming_df, existing_df, incoming_df.columns, "left_anti"
            ).hint("rebalance")
        )
        all_keys.append(
            existing_df.union(new_rows_by_table[table]).select(
                F.lit(name).alias("dimension"), F.col(f"{name}_key").alias("key")
            )
        )
    if (
        collision := reduce(DataFrame.union, all_keys)
        .groupBy("dimension", "key")
        .count()
        .filter("count > 1")
        .first()
    ):
        raise AmbiguousKeyError(
            f"Nothing was loaded: key {collision.key} would lead to several rows of {collision.dimension}."
        )
    for table, new_rows in new_rows_by_table.items():
        table.append(new_rows)


def load_star_schema(versions: DataFrame, target: str) -> None:
    """Upsert loan versions, which may be late-arriving or replayed, into the star schema under `target`.

    Dimensions are loaded first, so an interrupted load leaves no orphaned facts.
    """
    keyed_loans = clean_loans(latest_versions(versions)).withColumns(
        {f"{name}_key": _key(name) for name in DIMENSIONS}
    )
    loans = checkpointed(
        keyed_loans.select(
            *FACTS,
            *VERSION,
            PARTITION_COLUMN,
            *[name for columns in DIMENSIONS.values() for name in columns],
        )
    )
    _extend_dimensions(loans, target)
    fact_table = open_layer(versions.sparkSession, f"{target}/loans")
    incoming_df = loans.select(*FACTS, *VERSION, PARTITION_COLUMN)
    is_paid_off = status_in(Stage.PAID_OFF, status="loan_status_normalized")
    fact_table.create(incoming_df.schema)
    upsert_newer_rows(
        fact_table,
        find_newer_rows(fact_table, incoming_df, list(VERSION), settled=is_paid_off),
        is_paid_off,
    )


def read_star_schema(spark: SparkSession, target: str) -> DataFrame:
    """Read the fact table and join it to each dimension."""
    loans = read_table(spark, f"{target}/loans").select(*FACTS)
    for name in DIMENSIONS:
        loans = join_lookup(
            loans,
            read_table(spark, f"{target}/{name}"),
            [f"{name}_key"],
            spread_by="id",
        )
    return loans
