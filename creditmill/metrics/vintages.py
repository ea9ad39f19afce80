"""Vintage analysis: cohort delinquency and losses by loan age. Curves end at each cohort's maximum observed age.

The loan book has no charge-off date, so metrics based on it measure age from issue date to last payment.
"""

from collections.abc import Sequence
from datetime import date

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditmill.functions.money import exposure, ratio, total
from creditmill.functions.months import month_number, month_start, month_diff
from creditmill.functions.status import (
    KNOWN_STAGES,
    OVERDUE_31_STAGES,
    DISTRESSED_STAGES,
    Stage,
    status_in,
)
from creditmill.metrics.measures import is_charged_off, loan_count
from creditmill.operators.shaping import fill_sequence_gaps
from creditmill.operators.snapshots import (
    profile_snapshot_feed,
    loan_attributes,
    loan_histories,
    monthly_transitions,
)

AGE_COLUMN = "months_on_book"
AGE_BAND_MONTHS = 6

# Reporting lag, in months, between a loan's last payment and its charge-off appearing in the loan book.
CHARGE_OFF_DELAY = 5


def _with_age(loans: DataFrame) -> DataFrame:
    age = F.greatest(month_diff("issue_d_parsed", "last_pymnt_d_parsed"), F.lit(0))
    return loans.where(F.col("issue_d_parsed").isNotNull()).withColumn(AGE_COLUMN, age)


def _partition_total(value_col: str, *partition_cols: str) -> Column:
    return F.sum(value_col).over(Window.partitionBy(*partition_cols))


def _cumulative_sum(value_col: str, *partition_cols: str) -> Column:
    return F.sum(value_col).over(
        Window.partitionBy(*partition_cols).orderBy(AGE_COLUMN)
    )


def vintage_curve(loans: DataFrame) -> DataFrame:
    """Compute the cumulative charge-off rate by issue month and age, up to each cohort's maximum observed age."""
    counts_by_age = (
        _with_age(loans)
        .groupBy(F.col("issue_d_parsed").alias("issue_month"), AGE_COLUMN)
        .agg(loan_count(), F.count_if(is_charged_off()).alias("charge_offs"))
    )
    return (
        fill_sequence_gaps(counts_by_age, ["issue_month"], AGE_COLUMN, first=F.lit(0))
        .select(
            "issue_month",
            AGE_COLUMN,
            _partition_total("loans", "issue_month").alias("cohort_loans"),
            "charge_offs",
            _cumulative_sum("charge_offs", "issue_month").alias(
                "cumulative_charge_offs"
            ),
        )
        .withColumn("cumulative_rate", ratio("cumulative_charge_offs", "cohort_loans"))
    )


def vintage_loss_curve(loans: DataFrame) -> DataFrame:
    """Compute cumulative principal loss, gross and net of recoveries, by vintage year, term and age."""
    cohort_cols = ("vintage_year", "term_months")
    totals_by_age = (
        _with_age(loans)
        .groupBy(
            F.year("issue_d_parsed").alias("vintage_year"), "term_months", AGE_COLUMN
        )
        .agg(
            total("funded_amnt").alias("lent"),
            total(exposure(), is_charged_off()).alias("lost"),
            total("recoveries", is_charged_off()).alias("recovered"),
        )
    )
    return (
        fill_sequence_gaps(totals_by_age, cohort_cols, AGE_COLUMN, first=F.lit(0))
        .select(
            *cohort_cols,
            AGE_COLUMN,
            _partition_total("lent", *cohort_cols).alias("funded"),
            _cumulative_sum("lost", *cohort_cols).alias("gross_loss"),
            (
                _cumulative_sum("lost", *cohort_cols)
                - _cumulative_sum("recovered", *cohort_cols)
            ).alias("net_loss"),
        )
        .withColumn("net_loss_rate", ratio("net_loss", "funded"))
    )


def vintage_loss_projection(loans: DataFrame, reporting_month: date) -> DataFrame:
    """Project lifetime principal loss by vintage year and term as loss to date plus estimated future loss.

    Uses the additive chain-ladder method: at each unobserved age, a cohort's funded amount is multiplied by the
    pooled loss rate of all cohorts with the same term observed at that age. Ages are capped at the term;
    otherwise a few loans with mistyped years would determine the rates at higher ages for every cohort.
    """
    cohort_cols = ["vintage_year", "term_months"]
    age = F.col(AGE_COLUMN)
    observed_months = (
        month_diff("issue_d_parsed", F.lit(reporting_month)) - CHARGE_OFF_DELAY
    )
    max_observed_age = F.least(F.greatest(observed_months, F.lit(-1)), "term_months")
    # Stack into two rows: the funded amount at the cohort's last observed age, and the loss at the age it occurred.
    stacked_amounts = F.stack(
        F.lit(2),
        "known_until",
        "lent",
        F.lit(0.0),
        F.least(age, "known_until"),
        F.lit(0.0),
        "lost",
    )
    age_desc_window = Window.partitionBy("term_months").orderBy(age.desc())
    remaining_loss_rate = F.sum("rate").over(
        age_desc_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        _with_age(loans)
        .groupBy(
            F.year("issue_d_parsed").alias("vintage_year"),
            "term_months",
            max_observed_age.alias("known_until"),
            age,
        )
        .agg(
            total("funded_amnt").alias("lent"),
            total(exposure(), is_charged_off()).alias("lost"),
        )
        .select(*cohort_cols, stacked_amounts.alias(AGE_COLUMN, "lent", "lost"))
        .withColumn("rate", ratio("lost", F.sum("lent").over(age_desc_window)))
        .withColumn("to_come", F.col("lent") * F.zeroifnull(remaining_loss_rate))
        .groupBy(*cohort_cols)
        .agg(
            F.sum("lent").alias("funded"),
            F.sum("lost").alias("loss_to_date"),
            F.sum(F.col("lost") + F.col("to_come")).alias("projected_loss"),
        )
        .withColumn("projected_loss_rate", ratio("projected_loss", "funded"))
    )


def early_default_rate(
    loans: DataFrame,
    horizon_months: int = 6,
    by: Sequence[str] = ("verification_status",),
) -> DataFrame:
    """Compute the early payment default rate, a fraud indicator, by vintage year.

    Charge-offs are reported with a lag of several months, so the latest vintage's rate is understated. Charge-offs
    whose last payment date is unparseable or precedes the issue date cannot be classified and are counted separately.
    """
    has_valid_dates = F.isnull("last_pymnt_d") | (
        F.col("last_pymnt_d_parsed") >= F.col("issue_d_parsed")
    ).eqNullSafe(True)
    is_early_default = (
        is_charged_off() & has_valid_dates & (F.col(AGE_COLUMN) < horizon_months)
    )
    return (
        _with_age(loans)
        .groupBy(F.year("issue_d_parsed").alias("vintage_year"), *by)
        .agg(
            loan_count(),
            F.count_if(is_early_default).alias("early_defaults"),
            F.count_if(is_charged_off() & F.isnull("last_pymnt_d")).alias("never_paid"),
            F.count_if(is_charged_off() & ~has_valid_dates).alias(
                "undated_charge_offs"
            ),
            total(exposure(), is_early_default).alias("early_loss"),
        )
        .withColumn("early_default_rate", ratio("early_defaults", "loans"))
    )


def charge_off_survival(loans: DataFrame) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve for each grade. Open and repaid loans are treated as censored."""
    counts_by_age = (
        _with_age(loans.where(status_in(*KNOWN_STAGES)))
        .groupBy("grade", AGE_COLUMN)
        .agg(loan_count(), F.count_if(is_charged_off()).alias("charge_offs"))
    )
    return (
        counts_by_age.select(
            "grade",
            AGE_COLUMN,
            (
                _partition_total("loans", "grade")
                - _cumulative_sum("loans", "grade")
                + F.col("loans")
            ).alias("at_risk"),
            "charge_offs",
            (F.col("loans") - F.col("charge_offs")).alias("censored"),
        )
        .withColumn("hazard", ratio("charge_offs", "at_risk"))
        .withColumn(
            "survival",
            F.product(1 - F.col("hazard")).over(
                Window.partitionBy("grade").orderBy(AGE_COLUMN)
            ),
        )
    )


def vintage_delinquency_curve(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the share of loans ever 31+ days past due by age, for each cohort observed since origination."""
    min_month, max_month, crowded = profile_snapshot_feed(snapshots)
    cohorts = loan_attributes(loans, month_number("issue_d_parsed").alias("issued"))
    cohorts = cohorts.where(F.col("issued").between(min_month, max_month))
    delinquent_months = loan_histories(snapshots, crowded=crowded).where(
        F.col("stage").isin(*OVERDUE_31_STAGES, Stage.CHARGED_OFF)
    )
    age = F.col("month") - F.col("issued")
    counts_by_age = (
        cohorts.join(delinquent_months.select("id", "month"), "id", "left")
        .groupBy("id", "issued")
        .agg(F.min(F.when(age >= 0, age)).alias("age_when_bad"))
        .groupBy("issued", F.zeroifnull("age_when_bad").alias(AGE_COLUMN))
        .agg(loan_count(), F.count("age_when_bad").alias("turned_bad"))
    )
    return (
        fill_sequence_gaps(
            counts_by_age,
            ["issued"],
            AGE_COLUMN,
            first=F.lit(0),
            last=max_month - F.col("issued"),
        )
        .select(
            month_start("issued").alias("issue_month"),
            AGE_COLUMN,
            _partition_total("loans", "issued").alias("cohort_loans"),
            _cumulative_sum("turned_bad", "issued").alias("ever_bad"),
        )
        .withColumn("ever_bad_rate", ratio("ever_bad", "cohort_loans"))
    )


def vintage_age_period_fit(
    loans: DataFrame, snapshots: DataFrame, iterations: int = 20
) -> DataFrame:
    """Return observed and fitted new delinquencies by vintage, age band and month from an age-period-cohort model.

    Uses iterative proportional fitting. Spark first aggregates the loans to at most three age bands per vintage
    year and month, regardless of portfolio size, so only those rows are shuffled to the single fitting task.
    """
    factor_cols = ["vintage_year", "age_band", "report_month"]
    loan_vintages = loan_attributes(
        loans,
        F.year("issue_d_parsed").alias("vintage_year"),
        month_number("issue_d_parsed").alias("issued"),
    )
    age = F.col("next_month") - F.col("issued")
    counts = (
        monthly_transitions(snapshots)
        .where(F.col("stage") == Stage.CURRENT)
        .join(loan_vintages, "id")
        .where(age >= 0)
        .groupBy(
            "vintage_year",
            F.floor(age / AGE_BAND_MONTHS).cast("int").alias("age_band"),
            month_start("next_month").alias("report_month"),
        )
        .agg(
            F.count("*").alias("observations"),
            F.count_if(F.col("next_stage").isin(*DISTRESSED_STAGES)).alias("entries"),
        )
        .withColumn("fitted_entries", F.col("observations").cast("double"))
    )

    def fit_marginals(pdf: pd.DataFrame) -> pd.DataFrame:
        fitted = pdf["fitted_entries"]
        factor_codes = [pd.factorize(pdf[name])[0] for name in factor_cols]
        target_marginals = [
            pdf["entries"].groupby(codes).transform("sum") for codes in factor_codes
        ]
        for _ in range(iterations):
            for codes, target_marginal in zip(factor_codes, target_marginals):
                fitted_marginal = fitted.groupby(codes).transform("sum")
                fitted = (fitted * target_marginal / fitted_marginal).where(
                    fitted_marginal > 0, 0.0
                )
        return pdf.assign(fitted_entries=fitted)

    return counts.groupBy().applyInPandas(fit_marginals, counts.schema)
