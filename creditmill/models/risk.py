"""Scorecards for charge-off probability, cure probability and recovery rate.

Each job assigns its rows a `data_role`: `train`, `test`, or `score` for rows that have no label yet. The model
is fitted on training rows only. Each job writes `scores` and `model` tables under `target`, with the test
metrics stored in the model's metadata.
"""

import logging
from collections.abc import Sequence
from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.columns import quoted
from creditmill.functions.money import finite_or_zero, exposure, ratio
from creditmill.functions.months import month_number, month_start, month_diff
from creditmill.functions.parsing import employment_years, first_integer, parse_month
from creditmill.functions.status import (
    CLOSED_STAGES,
    OVERDUE_STAGES,
    DISTRESSED_STAGES,
    Stage,
    stage_label,
    status_in,
)
from creditmill.metrics.measures import is_charged_off
from creditmill.models.scorecard import Scorecard, evaluate, fit_scorecard
from creditmill.operators.ingestion import filter_loan_rows
from creditmill.operators.snapshots import (
    preceding_months_window,
    next_month_value,
    previous_month_value,
    last_month,
    loan_attributes,
    loan_histories,
    loan_ids_ever_in_stages,
    loan_history_window,
)
from creditmill.sources.stored import overwrite_and_read
from creditmill.workspace import checkpointed

log = logging.getLogger(__name__)

# Identifiers and post-origination columns, excluded from the features to prevent target leakage.
LEAKAGE_COLUMNS = (
    "id",
    "member_id",
    "url",
    "loan_status",
    "out_prncp",
    "recoveries",
    "collection_fee",
    "*pymnt*",
    "total_rec_*",
    "last_*",
    "hardship_*",
    "settlement_*",
)
APPLICATION_CATEGORICAL_COLUMNS = (
    "grade",
    "home_ownership",
    "verification_status",
    "application_type",
    "purpose",
    "list_status",
    "channel",
    "payout_method",
    "autopay",
)
APPLICATION_TEXT_COLUMNS = (
    "term",
    "sub_grade",
    "emp_*",
    "title",
    "loan_desc",
    "zip_code",
    "addr_state",
    "issue_d",
    "*earliest_cr_line",
    "verification_status_joint",
)

CURE_TEST_MONTHS = 3

# Linear spline knots, in months. Recoveries grow after a charge-off and then level off.
_RECOVERY_SPLINE_KNOTS = (3, 6, 12)


def _assign_split(label_col: str, is_holdout: Column) -> Column:
    return (
        F.when(F.isnull(label_col), "score").when(is_holdout, "test").otherwise("train")
    )


def _is_holdout_id() -> Column:
    return F.substring("id", -1, 1).isin("0", "5")


def _train_and_score(
    examples: DataFrame,
    passthrough_cols: Sequence[str],
    label_col: str,
    prediction_col: str,
    target: str,
) -> DataFrame:
    """Fit on the training rows using all columns except `passthrough_cols`, then write and return scores for all rows.

    Training rows are deduplicated so that duplicates carry no extra weight, but every row is scored.
    """
    examples = checkpointed(examples)
    feature_types = {
        name: dtype for name, dtype in examples.dtypes if name not in passthrough_cols
    }
    scorecard = fit_scorecard(
        checkpointed(examples.filter(F.col("data_role") == "train").distinct()),
        label_col,
        numbers=[name for name, dtype in feature_types.items() if dtype != "string"],
        categories=[name for name, dtype in feature_types.items() if dtype == "string"],
    )
    scores = overwrite_and_read(
        examples.select(*passthrough_cols, scorecard.estimate().alias(prediction_col)),
        f"{target}/scores",
    )
    metrics = evaluate(scores, label_col, prediction_col)
    scorecard.save(examples.sparkSession, f"{target}/model", quality=metrics)
    log.info("Quality of %s on the test rows: %s", prediction_col, metrics)
    return scores


def _sub_grade_rank() -> Column:
    rank = (F.ascii("sub_grade") - ord("A")) * 5 + F.substring(
        "sub_grade", 2, 1
    ).try_cast("int")
    return F.when(F.col("sub_grade").rlike(r"^[A-G][1-5]\z"), rank).alias(
        "sub_grade_rank"
    )


def _application_features(columns: Sequence[str]) -> list[Column]:
    """Build application features from the given export columns. Unlisted columns are treated as numeric."""

    def matches_any(name: str, patterns: Sequence[str]) -> bool:
        return any(fnmatchcase(name, pattern) for pattern in patterns)

    excluded_patterns = (
        *LEAKAGE_COLUMNS,
        *APPLICATION_CATEGORICAL_COLUMNS,
        *APPLICATION_TEXT_COLUMNS,
    )
    # Log-transform numeric features, since counts, balances and incomes are all heavily skewed.
    numeric_columns = [
        quoted(name) for name in columns if not matches_any(name, excluded_patterns)
    ]
    return [
        *[
            F.expr(f"log1p(try_cast({name} AS double)) AS {name}")
            for name in numeric_columns
        ],
        *[F.col(name) for name in APPLICATION_CATEGORICAL_COLUMNS if name in columns],
        _sub_grade_rank(),
        first_integer("term").cast("string").alias("term_months"),
        employment_years("emp_length").alias("emp_length_years"),
        F.log1p(
            month_diff(parse_month("earliest_cr_line"), parse_month("issue_d"))
        ).alias("credit_history"),
    ]


def charge_off_model(export: DataFrame, target: str) -> DataFrame:
    """Train a charge-off model on the export's closed loans and score every loan in the export."""
    label = F.when(status_in(*CLOSED_STAGES), is_charged_off())
    examples = (
        filter_loan_rows(export)
        .select(
            "id", label.alias("charged_off"), *_application_features(export.columns)
        )
        .withColumn("data_role", _assign_split("charged_off", _is_holdout_id()))
    )
    return _train_and_score(
        examples,
        ["id", "data_role", "charged_off"],
        "charged_off",
        "charge_off_chance",
        target,
    )


def score_applications(export: DataFrame, target: str) -> DataFrame:
    """Score a new export with the `charge_off_model` saved under `target`. Missing columns are filled with nulls."""
    scorecard = Scorecard.load(export.sparkSession, f"{target}/model")
    features = filter_loan_rows(export).select(
        "id", *_application_features(export.columns)
    )
    missing_columns = {term.column for term in scorecard.terms if term.column} - set(
        features.columns
    )
    return features.select(
        "*", *[F.lit(None).alias(name) for name in missing_columns]
    ).select("id", scorecard.estimate().alias("charge_off_chance"))


def _borrower_features() -> list[Column]:
    """Build features from the silver columns that are known at origination."""
    return [
        *[
            F.log1p(name).alias(name)
            for name in ("funded_amnt", "annual_inc_clean", "dti", "revol_util")
        ],
        *map(F.col, ("fico_range_low", "int_rate", "emp_length_years")),
        *map(F.col, ("home_ownership", "verification_status", "purpose")),
        F.col("term_months").cast("string"),
    ]


def recovery_model(loans: DataFrame, target: str) -> DataFrame:
    """Train a principal recovery rate model on charged-off loans and predict the rate for currently overdue loans.

    Recent charge-offs have had little time to accumulate recoveries, so months since the last payment is a
    feature. Overdue loans are scored as if the full recovery period had elapsed, giving their ultimate recovery rate.
    """
    recovery_rate = F.least(
        F.greatest(ratio(finite_or_zero("recoveries"), exposure()), F.lit(0.0)),
        F.lit(1.0),
    )
    last_payment_month = month_number(
        F.coalesce("last_pymnt_d_parsed", "issue_d_parsed")
    )
    distressed_loans = loan_attributes(
        loans.filter(status_in(*DISTRESSED_STAGES) & (exposure() > 0)),
        exposure().alias("exposure"),
        F.when(is_charged_off(), recovery_rate).alias("recovered_share"),
        F.when(is_charged_off(), last_payment_month).alias("last_paid"),
        F.log(exposure()).alias("log_exposure"),
        *_borrower_features(),
    ).withColumn("data_role", _assign_split("recovered_share", _is_holdout_id()))
    # Measure elapsed time relative to the latest charge-offs. Unlike the max, a percentile ignores a few mistyped years.
    reference_month = (
        distressed_loans.filter(F.col("data_role") == "train")
        .select(F.percentile("last_paid", 0.99))
        .scalar()
    )
    # `waited` is null for overdue loans and `least` skips nulls, so each spline feature takes its knot value.
    examples = (
        distressed_loans.withColumn("waited", reference_month - F.col("last_paid"))
        .withColumns(
            {
                f"waited_up_to_{knot}": F.least("waited", F.lit(knot))
                for knot in _RECOVERY_SPLINE_KNOTS
            }
        )
        .drop("last_paid", "waited")
    )
    passthrough_cols = ["id", "data_role", "exposure", "recovered_share"]
    return _train_and_score(
        examples, passthrough_cols, "recovered_share", "predicted_share", target
    )


def cure_model(loans: DataFrame, snapshots: DataFrame, target: str) -> DataFrame:
    """Train a model that predicts from an overdue loan's history whether it is current or paid off a month later.

    The latest labeled months are held out as an out-of-time test set, which matches how the model will be used.
    """
    month = F.col("month")
    next_stage = F.col("next_stage")
    is_overdue = F.col("stage").isin(*OVERDUE_STAGES)
    last_current_month = F.max(F.when(F.col("stage") == Stage.CURRENT, month)).over(
        preceding_months_window()
    )
    history_features = {
        "stage_now": stage_label("stage"),
        "stage_path": F.concat_ws(
            " to ", stage_label(previous_month_value("stage")), stage_label("stage")
        ),
        "overdue_in_past_year": F.count_if(is_overdue).over(
            loan_history_window().rangeBetween(-12, -1)
        ),
        "since_good_standing": F.log(month - last_current_month),
        "paid_this_month": F.signum(
            F.col("total_pymnt") - previous_month_value("total_pymnt")
        ),
    }
    is_cured = F.when(
        next_stage != Stage.UNKNOWN, next_stage.isin(Stage.CURRENT, Stage.PAID_OFF)
    )
    borrowers = loan_attributes(
        loans, month_number("issue_d_parsed").alias("issued"), *_borrower_features()
    )
    examples = (
        loan_histories(
            snapshots, only=loan_ids_ever_in_stages(snapshots, *OVERDUE_STAGES)
        )
        .withColumns(history_features | {"next_stage": next_month_value("stage")})
        .filter(is_overdue)
        .select(
            "id",
            month,
            is_cured.alias("cured"),
            *history_features,
            F.log1p(month - month_number(parse_month("last_pymnt_d"))).alias(
                "months_unpaid"
            ),
            F.log1p("balance").alias("log_balance"),
        )
        .join(borrowers, "id", "left")
        .withColumns(
            {
                "report_month": month_start(month),
                "age": F.log1p(month - F.col("issued")),
                "data_role": _assign_split(
                    "cured", month >= last_month(snapshots) - CURE_TEST_MONTHS
                ),
            }
        )
        .drop("month", "issued")
    )
    return _train_and_score(
        examples,
        ["id", "report_month", "data_role", "cured"],
        "cured",
        "cure_chance",
        target,
    )
