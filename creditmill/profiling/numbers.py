"""Summary statistics for numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_null, ratio
from creditmill.operators.quantiles import (
    histogram,
    percentile_position,
    compute_order_statistics,
)
from creditmill.operators.shaping import (
    unpivot_columns,
    column_name,
    aggregate_by_column,
)
from creditmill.schemas import NUMERIC_COLUMNS
from creditmill.workspace import checkpointed


def numeric_ranges(
    df: DataFrame,
    columns: Sequence[str] = NUMERIC_COLUMNS,
    percentiles: Sequence[int] = (1, 50, 99),
) -> DataFrame:
    """Compute each column's null, non-finite, zero and negative counts, min, max, mean and exact percentiles."""
    unpivoted_df = unpivot_columns(df, columns)
    finite_value = finite_or_null("value")
    count_conditions = {
        "null_count": F.isnull("value"),
        "non_finite_count": F.isnotnull("value") & finite_value.isNull(),
        "finite_count": finite_value.isNotNull(),
        "zero_count": finite_value == 0,
        "negative_count": finite_value < 0,
    }
    histogram_df = checkpointed(
        histogram(
            unpivoted_df,
            ["position"],
            *[
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
            F.min(finite_value).alias("least"),
            F.max(finite_value).alias("greatest"),
            F.sum(finite_value).alias("sum"),
        )
    )
    summary = aggregate_by_column(
        histogram_df,
        columns,
        *[F.zeroifnull(F.sum(name)).alias(name) for name in count_conditions],
        F.min("least").alias("min_value"),
        F.max("greatest").alias("max_value"),
        ratio(F.sum("sum"), F.sum("finite_count")).alias("mean_value"),
    )
    positions = {
        f"p{percentile:02d}": percentile_position(percentile)
        for percentile in percentiles
    }
    return (
        summary.join(
            compute_order_statistics(
                unpivoted_df, histogram_df, ["position"], positions
            ),
            "position",
            "left",
        )
        .select(column_name(columns), "*")
        .drop("position")
    )
