"""Borrower metrics: employment, home ownership, income and joint applications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditmill.functions.columns import quoted
from creditmill.functions.money import finite_or_null, ratio, total
from creditmill.functions.months import month_diff
from creditmill.functions.parsing import parse_double
from creditmill.metrics.measures import charge_off_rate, is_charged_off, loan_count
from creditmill.operators.cleaning import INCOME_LIMIT
from creditmill.operators.ingestion import (
    filter_loan_rows,
    select_declared_columns,
    with_issue_year,
)
from creditmill.operators.joins import join_null_safe
from creditmill.operators.quantiles import histogram, compute_order_statistics
from creditmill.schemas import family_columns
from creditmill.workspace import checkpointed

_MEDIAN_RANKS = {
    "lower": lambda n: F.shiftright(n + 1, 1),
    "upper": lambda n: F.shiftright(n, 1) + 1,
}


def borrower_profile(loans: DataFrame) -> DataFrame:
    """Compute mean and exact median income, credit age and charge-off rate by employment length and home ownership."""
    group_cols = ["emp_length_years", "home_ownership"]
    incomes = loans.withColumns(
        {
            "value": finite_or_null("annual_inc_clean"),
            "history": month_diff("earliest_cr_line_parsed", "issue_d_parsed"),
        }
    )
    has_history = F.col("history") >= 0
    # Compute the other aggregates in the same pass as the median's histogram to avoid an extra scan of the loans.
    income_hist = checkpointed(
        histogram(
            incomes,
            group_cols,
            F.count_if("is_income_outlier").alias("outliers"),
            F.count("value").alias("incomes"),
            F.sum("value").alias("income"),
            F.count_if(has_history).alias("histories"),
            F.sum(F.when(has_history, F.col("history"))).alias("history"),
            F.count_if(is_charged_off()).alias("charge_offs"),
        )
    )
    stats = income_hist.groupBy(*group_cols).agg(
        F.sum("rows").alias("loans"),
        F.sum("outliers").alias("income_outliers"),
        ratio(F.sum("income"), F.sum("incomes")).alias("mean_income"),
        ratio(F.sum("history"), F.sum("histories")).alias("mean_history_months"),
        ratio(F.sum("charge_offs"), F.sum("rows")).alias("charge_off_rate"),
    )
    return join_null_safe(
        stats,
        compute_order_statistics(incomes, income_hist, group_cols, _MEDIAN_RANKS),
        group_cols,
        "left",
    ).select(
        *group_cols,
        "loans",
        "income_outliers",
        "mean_income",
        (F.col("lower") / 2 + F.col("upper") / 2).alias("median_income"),
        "mean_history_months",
        "charge_off_rate",
    )


def joint_application_performance(export: DataFrame) -> DataFrame:
    """Compare loans with and without a second applicant by issue year and grade.

    Reads the wide export because the bronze layer drops the second applicant's columns.
    """
    has_second_applicant = (
        F.concat_ws("", *map(quoted, family_columns("joint", export.columns))) != ""
    )
    loans = select_declared_columns(
        filter_loan_rows(export),
        has_second_applicant.alias("has_second_applicant"),
        parse_double("annual_inc_joint").alias("joint_income"),
    )
    household_income = F.coalesce("joint_income", "annual_inc")
    return (
        with_issue_year(loans)
        .groupBy("issue_year", "grade", "has_second_applicant")
        .agg(
            loan_count(),
            total("funded_amnt").alias("funded"),
            F.avg(
                F.when(household_income.between(0, INCOME_LIMIT), household_income)
            ).alias("mean_household_income"),
            charge_off_rate(),
        )
    )
