"""Profile the columns of a CSV export before ingestion and write the results as a single report."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditmill.functions.parsing import is_digits
from creditmill.operators.shaping import (
    unpivot_columns,
    column_name,
    aggregate_by_column,
)
from creditmill.sources.csv_export import read_export
from creditmill.sources.stored import overwrite_and_read
from creditmill.workspace import checkpointed

COLUMNS = (
    "id",
    "issue_d",
    "loan_status",
    "int_rate",
    "revol_util",
    "term",
    "emp_length",
)
REJECTED_COLUMNS = ("id", "loan_amnt", "issue_d", "loan_status", "grade")
TOP_MONTHS = 10


def _build_summary_sections(value_counts: DataFrame) -> DataFrame:
    """Build the report sections with one metric per column. These are present even for an empty export."""

    def count_rows_where(condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count"))))

    sections = {
        "rows": (["id"], count_rows_where(F.lit(True))),
        "nulls": (COLUMNS[:5], count_rows_where(F.isnull("value"))),
        "distinct": (["id", "issue_d"], F.count("count")),
        "non_numeric": (["id"], count_rows_where(~is_digits("value"))),
        "percent": (
            ["int_rate", "revol_util"],
            count_rows_where(F.col("value").contains("%")),
        ),
    }
    metrics = aggregate_by_column(
        value_counts,
        COLUMNS,
        *[metric.alias(section) for section, (_, metric) in sections.items()],
    )
    applicable_metrics = [
        F.when(column_name(COLUMNS).isin(*columns), F.col(name)).alias(name)
        for name, (columns, _) in sections.items()
    ]
    return (
        metrics.select(column_name(COLUMNS), *applicable_metrics)
        .unpivot("column_name", list(sections), "section", "figure")
        .dropna()
    )


def _build_frequency_sections(value_counts: DataFrame) -> DataFrame:
    """Build the report sections that list values with their row counts."""
    name = F.col("column_name")
    frequencies = value_counts.select(
        column_name(COLUMNS),
        F.col("value").alias("column_value"),
        F.col("count").alias("figure"),
    )
    rank = F.row_number().over(
        Window.partitionBy(name).orderBy(F.desc("figure"), "column_value")
    )
    top_months = (
        frequencies.filter(name == "issue_d")
        .withColumn("rank", rank)
        .filter(F.col("rank") <= TOP_MONTHS)
        .drop("rank")
    )
    is_rejected = (name == "id") & ~is_digits("column_value")
    section = F.when(is_rejected, "rejected").when(
        name.isin("loan_status", "term", "emp_length"), "frequency"
    )
    return (
        frequencies.withColumn("section", section)
        .dropna(subset="section")
        .union(top_months.withColumn("section", F.lit("top")))
    )


def column_analysis(export: DataFrame) -> DataFrame:
    """Return one metric (`figure`) per `section`, `column_name` and `column_value`.

    `id` is profiled over all rows, and the other columns over loan rows only.
    """
    unpivoted_df = unpivot_columns(
        export, COLUMNS, is_digits("id").alias("is_loan")
    ).filter("is_loan OR position = 0")
    value_counts = checkpointed(unpivoted_df.groupBy("position", "value").count())
    sections = _build_summary_sections(value_counts).unionByName(
        _build_frequency_sections(value_counts), allowMissingColumns=True
    )
    return sections.select("section", "column_name", "column_value", "figure")


def analyze_export(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Parse a CSV export once, write its `report` and `rejected_rows` under `target`, and return the report."""
    export = checkpointed(
        read_export(spark, source).select(*dict.fromkeys(COLUMNS + REJECTED_COLUMNS))
    )
    overwrite_and_read(
        export.filter(~is_digits("id")).select(*REJECTED_COLUMNS).hint("rebalance"),
        f"{target}/rejected_rows",
    )
    return overwrite_and_read(column_analysis(export), f"{target}/report")
