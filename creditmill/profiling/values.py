"""Value profiling for string columns. Values are compared without normalization."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.columns import literal_at, quoted
from creditmill.functions.money import ratio
from creditmill.functions.parsing import (
    first_integer,
    is_digits,
    parse_double,
    parse_month,
)
from creditmill.operators.ordering import with_running_total
from creditmill.operators.shaping import (
    unpivot_columns,
    column_name,
    aggregate_by_column,
)
from creditmill.schemas import DECLARED_SCHEMA, MONTH_COLUMNS, NUMERIC_COLUMNS

# Maps each target type to the parser used in bronze or silver and the columns it applies to.
_CONVERSIONS = {
    "double": (parse_double, NUMERIC_COLUMNS),
    "date": (parse_month, MONTH_COLUMNS),
    "int": (first_integer, ("term", "emp_length")),
}


def _count_values(unpivoted: DataFrame) -> DataFrame:
    return unpivoted.groupBy("position", "value").agg(F.count("*").alias("rows"))


def _sum_row_counts(condition: Column | None = None) -> Column:
    return F.zeroifnull(
        F.sum("rows" if condition is None else F.when(condition, F.col("rows")))
    )


def column_profile(
    export: DataFrame, columns: Sequence[str] = tuple(DECLARED_SCHEMA)
) -> DataFrame:
    """Return each column's null, distinct, non-digit and percent-sign counts and its most frequent value.

    `id` is profiled over all rows because it identifies valid loans; other columns use loan rows only.
    Null counts as a distinct value.
    """
    value = F.col("value")
    unpivoted = unpivot_columns(
        export, columns, is_digits("id").alias("is_loan")
    ).filter(
        F.col("is_loan") | literal_at([name == "id" for name in columns], "position")
    )
    most_frequent = F.min(
        F.when(value.isNotNull(), F.struct((-F.col("rows")).alias("rarity"), value))
    )
    profile = aggregate_by_column(
        _count_values(unpivoted),
        columns,
        _sum_row_counts().alias("row_count"),
        _sum_row_counts(value.isNull()).alias("null_count"),
        F.count("rows").alias("distinct_count"),
        _sum_row_counts(~is_digits(value)).alias("non_digit_count"),
        _sum_row_counts(value.contains("%")).alias("percent_count"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rarity"]).alias("top_count"),
    )
    return profile.select(column_name(columns), "*").drop("position")


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count of each column, counting null as a value."""
    counts = aggregate_by_column(
        _count_values(unpivot_columns(df, columns)),
        columns,
        F.count("rows").alias("distinct_count"),
    )
    return counts.select(column_name(columns), "distinct_count")


def symbol_counts(
    df: DataFrame, columns: Sequence[str], symbol: str = "%"
) -> DataFrame:
    """Count, per column, the nulls and the values containing a symbol that would break a numeric cast."""
    column_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(quoted(name))).alias("null_count"),
            F.count_if(F.col(quoted(name)).contains(symbol)).alias("symbol_count"),
        )
        for name in columns
    ]
    return df.agg(F.array(*column_stats).alias("counts")).select(F.inline("counts"))


def value_frequency(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, share and rank of every value per column. Ties are broken by value, nulls first."""
    ranked = with_running_total(
        _count_values(unpivot_columns(df, columns)),
        "value_rank",
        F.lit(1),
        ["position"],
        [F.desc("rows"), "value"],
    )
    return ranked.select(
        column_name(columns),
        F.col("value").alias("column_value"),
        F.col("rows").alias("row_count"),
        ratio(
            "rows", ranked.filter("position = 0").select(F.sum("rows")).scalar()
        ).alias("row_share"),
        "value_rank",
    )


def top_values(df: DataFrame, columns: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the most frequent values per column. Each task shuffles only its local top values for ranking."""
    frequency_window = Window.partitionBy("position").orderBy(F.desc("rows"), "value")
    return (
        _count_values(unpivot_columns(df, columns))
        .withColumn("value_rank", F.row_number().over(frequency_window))
        .filter(F.col("value_rank") <= limit)
        .select(
            column_name(columns),
            "value_rank",
            F.col("value").alias("column_value"),
            F.col("rows").alias("row_count"),
        )
    )


def sample_values(df: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Return the requested number of untruncated values per column, from whichever rows are read first."""
    columns = list(sizes)
    sample_rows = (
        df.select(*map(quoted, columns))
        .limit(max(sizes.values()))
        .withColumn(
            "sample_no", F.row_number().over(Window.orderBy(*map(quoted, columns)))
        )
    )
    return (
        unpivot_columns(sample_rows, columns, "sample_no")
        .filter(F.col("sample_no") <= literal_at(list(sizes.values()), "position"))
        .select(column_name(columns), "sample_no", F.col("value").alias("column_value"))
    )


def format_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's format patterns, such as `Aaa-9999` for `Mar-2016`, with counts and an example."""
    pattern = F.translate(
        "value",
        digits + ascii_uppercase + ascii_lowercase,
        "9" * 10 + "A" * 26 + "a" * 26,
    )
    return (
        _count_values(unpivot_columns(df, columns).filter(F.isnotnull("value")))
        .groupBy(column_name(columns), pattern.alias("shape"))
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("distinct_values"),
            F.min("value").alias("example_value"),
        )
    )


def cast_loss_report(loans: DataFrame) -> DataFrame:
    """Report, per converted column of the exported loans, the non-empty values that lenient parsing sets to null."""
    column_types = {
        name: dtype for dtype, (_, names) in _CONVERSIONS.items() for name in names
    }
    columns = list(column_types)
    target_type = literal_at(list(column_types.values()), "position")
    parse_failed = F.coalesce(
        *[
            F.when(target_type == dtype, parse("value").isNull())
            for dtype, (parse, _) in _CONVERSIONS.items()
        ]
    )
    # Group all parseable values under null so that only the few unparseable values are shuffled.
    non_empty = (
        unpivot_columns(loans, columns)
        .filter(F.col("value") != "")
        .withColumn("value", F.when(parse_failed, F.col("value")))
    )
    report = aggregate_by_column(
        _count_values(non_empty),
        columns,
        _sum_row_counts().alias("given_count"),
        _sum_row_counts(F.isnotnull("value")).alias("lost_count"),
        F.count("value").alias("lost_distinct"),
        F.min("value").alias("lost_example"),
    )
    return report.select(
        column_name(columns),
        target_type.alias("target_type"),
        "*",
        ratio("lost_count", "given_count").alias("lost_share"),
    ).drop("position")
