"""Build and backfill silver from bronze. Bronze is already partitioned by year, so neither job shuffles."""

from collections.abc import Collection
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.operators.cleaning import INCOME_LIMIT, to_silver
from creditmill.operators.ingestion import Batch
from creditmill.plans.loads import CountedLoad, LoadReport
from creditmill.schemas import BRONZE
from creditmill.sources.layers import open_layer, read_layer, write_layer


def build_silver(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    income_limit: float = INCOME_LIMIT,
    batch: Batch | None = None,
    table_format: str | None = None,
    built_from: str | None = None,
) -> LoadReport:
    """Clean all bronze rows and overwrite silver. Readers see the previous table until the write completes."""
    batch = batch or Batch()
    bronze_df = read_layer(spark, source, BRONZE)
    load = CountedLoad(to_silver(bronze_df, batch, income_limit), batch)
    write_layer(
        load.rows,
        target,
        lambda: asdict(load.report()) | {"built_from": built_from},
        table_format,
    )
    return load.report().logged(target)


def backfill_years(
    spark: SparkSession,
    source: str,
    target: str,
    years: Collection[str],
    *,
    income_limit: float = INCOME_LIMIT,
    batch: Batch | None = None,
) -> LoadReport:
    """Rebuild the given issue years of silver after a rule change. No other partitions are read or written."""
    batch = batch or Batch()
    silver_layer = open_layer(spark, target)
    if not silver_layer.exists:
        raise FileNotFoundError(
            f"There is no stored silver table at {target} to backfill."
        )
    load = CountedLoad(
        to_silver(read_layer(spark, source, BRONZE, years), batch, income_limit), batch
    )
    silver_layer.replace_partitions(load.rows, years, batch_id=batch.id)
    return load.report().logged(target)


def cleaning_summary(silver_df: DataFrame) -> DataFrame:
    """Count loans, income outliers and clean incomes per issue year and silver batch, to verify a backfill."""
    return silver_df.groupBy(
        "issue_year", F.col("_silver_batch_id").alias("silver_batch_id")
    ).agg(
        F.count("*").alias("loans"),
        F.count_if("is_income_outlier").alias("income_outliers"),
        F.count("annual_inc_clean").alias("clean_incomes"),
    )
