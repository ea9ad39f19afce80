"""Logistic regression scorecards, fitted with MLlib, stored as a weights table and applied as one column expression.

The per-row cost of a training iteration is linear in the number of terms, so all features are used. Scoring
needs no model runtime and returns a prediction for every row, even when features are missing.
"""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditmill.functions.columns import quoted
from creditmill.functions.money import is_finite
from creditmill.operators.shaping import unpivot_columns
from creditmill.sources.stored import StoredTable

# Minimum row count for a categorical level or missing-value indicator to get a weight, regardless of table size.
MIN_LEVEL_ROWS = 20

# L2 regularization shrinks weights towards 0, as if this many additional rows had shown no effect.
PRIOR_ROWS = 100
_MIN_PENALTY = 1e-4

# Clip numeric features to this many standard deviations so that a data entry error cannot dominate a score.
_MAX_Z_SCORE = 4

_TERM_SCHEMA = "kind string, column string, level string, center double, scale double, weight double"


@dataclass(frozen=True)
class Term:
    """A scorecard term: the `intercept`, a standardized `number`, a `missing` indicator or a categorical `level`."""

    kind: str
    column: str = ""
    level: str = ""
    center: float = 0.0
    scale: float = 1.0
    weight: float = 0.0

    def sql(self) -> str:
        """Return a SQL expression for the term's value, which is never null."""
        column = quoted(self.column)
        is_finite_sql = f"abs({column}) < double('Infinity')"
        z_score_sql = f"({column} - {self.center!r}D) * {1 / self.scale!r}D"
        return {
            "intercept": "1D",
            "number": f"if({is_finite_sql}, greatest(least({z_score_sql}, {_MAX_Z_SCORE}D), -{_MAX_Z_SCORE}D), 0D)",
            "missing": f"if({is_finite_sql}, 0D, 1D)",
            "level": f"if({column} = string(X'{self.level.encode().hex()}'), 1D, 0D)",
        }[self.kind]


@dataclass(frozen=True)
class Scorecard:
    """Weighted terms whose sum is the log-odds of the outcome."""

    terms: tuple[Term, ...]

    def estimate(self) -> Column:
        """Return the predicted probability or rate, between 0 and 1."""
        weighted_terms = ", ".join(
            f"{term.weight!r}D * {term.sql()}" for term in self.terms
        )
        return F.expr(
            f"1 / (1 + exp(-aggregate(array({weighted_terms}), 0D, (total, part) -> total + part)))"
        )

    def save(self, spark: SparkSession, path: str, **metadata) -> None:
        """Overwrite the table at `path` with one row per term."""
        terms = pa.Table.from_pylist([asdict(term) for term in self.terms])
        StoredTable(spark, path).replace(
            spark.createDataFrame(terms, _TERM_SCHEMA).coalesce(1), **metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scorecard":
        """Load the scorecard most recently saved at `path`."""
        return cls(
            tuple(
                Term(**row.asDict())
                for row in StoredTable(spark, path).read().collect()
            )
        )


def _build_numeric_terms(
    train: DataFrame, columns: Sequence[str], row_count: int, min_rows: int
) -> list[Term]:
    finite_by_column = (
        unpivot_columns(train, columns).filter(is_finite("value")).groupBy("position")
    )
    terms = []
    for position, finite_count, center, scale in sorted(
        finite_by_column.agg(
            F.count("*"), F.avg("value"), F.stddev_pop("value")
        ).collect()
    ):
        if 0 < scale < math.inf:
            terms.append(Term("number", columns[position], center=center, scale=scale))
        if row_count - finite_count >= min_rows:
            terms.append(Term("missing", columns[position]))
    return terms


def _build_categorical_terms(
    train: DataFrame, columns: Sequence[str], row_count: int, min_rows: int
) -> list[Term]:
    level_counts = (
        unpivot_columns(train, columns).dropna().groupBy("position", "value").count()
    )
    eligible_levels = level_counts.filter(
        F.col("count").between(min_rows, row_count - 1)
    )
    return [
        Term("level", columns[position], level)
        for position, level, _ in sorted(eligible_levels.collect())
    ]


def fit_scorecard(
    train: DataFrame,
    label_col: str,
    numbers: Sequence[str],
    categories: Sequence[str],
    min_level_rows: int = MIN_LEVEL_ROWS,
) -> Scorecard:
    """Fit a scorecard to a boolean or fractional (0 to 1) label using numeric and categorical columns.

    A fractional label `y` becomes a positive example with weight `y` and a negative one with weight `1 - y`. If the
    label is constant or no feature is usable, return an intercept-only model that predicts the smoothed label mean.
    """
    label = F.col(label_col).cast("double")
    row_count, label_sum, label_varies = train.agg(
        F.count("*"), F.zeroifnull(F.sum(label)), F.min(label) < F.max(label)
    ).first()
    terms = (
        _build_numeric_terms(train, numbers, row_count, min_level_rows)
        if label_varies and numbers
        else []
    )
    terms += (
        _build_categorical_terms(train, categories, row_count, min_level_rows)
        if label_varies and categories
        else []
    )
    if not terms:
        return Scorecard(
            (
                Term(
                    "intercept",
                    weight=math.log((label_sum + 1) / (row_count - label_sum + 1)),
                ),
            )
        )
    features = array_to_vector(
        F.expr(f"array({', '.join(term.sql() for term in terms)})")
    )
    weighted_labels = F.posexplode(F.array(1 - label, label)).alias("label", "weight")
    examples = train.select(features.alias("features"), weighted_labels).filter(
        "weight > 0"
    )
    penalty = max(PRIOR_ROWS / row_count, _MIN_PENALTY)
    model = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=penalty,
        standardization=False,
        tol=1e-4,
    ).fit(examples)
    fitted_terms = [
        replace(term, weight=float(weight))
        for term, weight in zip(terms, model.coefficients.toArray())
    ]
    return Scorecard((Term("intercept", weight=model.intercept), *fitted_terms))


def evaluate(
    scores: DataFrame, label_col: str, prediction_col: str
) -> dict[str, float | None]:
    """Compute metrics on rows whose `data_role` is `test`, alongside a baseline that predicts the `train` mean.

    `auc`, the area under the ROC curve, is computed only for boolean labels with both classes present.
    """
    label = F.col(label_col).cast("double")
    split = F.col("data_role")
    train_mean = scores.filter(split == "train").select(F.avg(label)).scalar()
    test = scores.filter(split == "test").select(
        label.alias("label"), prediction_col, train_mean.alias("guess")
    )
    metrics = test.agg(
        F.count("*").alias("test_rows"),
        F.avg("label").alias("mean_outcome"),
        F.avg(prediction_col).alias("mean_estimate"),
        F.avg((F.col(prediction_col) - F.col("label")) ** 2).alias("squared_error"),
        F.avg((F.col("guess") - F.col("label")) ** 2).alias("baseline_squared_error"),
    ).first()
    has_both_classes = (
        dict(scores.dtypes)[label_col] == "boolean"
        and 0 < (metrics.mean_outcome or 0) < 1
    )
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol=prediction_col).evaluate(test)
        if has_both_classes
        else None
    )
    return metrics.asDict() | {"auc": auc}
