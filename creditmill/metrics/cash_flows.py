"""Portfolio cash flow metrics: prepayment speed, scheduled runoff and pricing adequacy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import (
    finite_or_zero,
    exposure,
    finite_or_null,
    ratio,
    total,
)
from creditmill.functions.months import month_number, month_start
from creditmill.functions.status import CLOSED_STAGES, OPEN_STAGES, Stage, status_in
from creditmill.metrics.measures import is_charged_off, loan_count
from creditmill.operators.shaping import fill_missing_keys
from creditmill.operators.snapshots import loan_attributes, monthly_transitions


def prepayment_speed(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the monthly and annualized share of open balance paid off before maturity, by month and term."""
    loan_terms = loan_attributes(
        loans, "term_months", month_number("issue_d_parsed").alias("issued")
    ).dropna()
    is_before_maturity = F.col("next_month") - F.col("issued") < F.col("term_months")
    is_prepaid = (F.col("next_stage") == Stage.PAID_OFF) & is_before_maturity
    return (
        monthly_transitions(snapshots)
        .filter(F.col("stage").isin(*OPEN_STAGES))
        .join(loan_terms, "id")
        .groupBy(month_start("next_month").alias("report_month"), "term_months")
        .agg(
            F.count("*").alias("exposed_loans"),
            F.count_if(is_prepaid).alias("prepaid_loans"),
            total("balance").alias("exposed_balance"),
            total("balance", is_prepaid).alias("prepaid_balance"),
        )
        .withColumn("monthly_rate", ratio("prepaid_balance", "exposed_balance"))
        .withColumn("annual_rate", 1 - F.pow(1 - F.col("monthly_rate"), 12))
    )


def scheduled_runoff(loans: DataFrame, months: int = 60) -> DataFrame:
    """Project interest, principal and closing balance for performing loans, assuming every installment is paid.

    A loan's monthly principal payment grows at its interest rate until payoff. Until then, its balance is linear
    in the starting balance and first principal payment, so loans are pre-aggregated by rate and final month, and
    only those pools are exploded into monthly rows.
    """
    rate = F.col("rate")
    balance = F.col("balance")
    first_principal = F.col("first_principal")
    performing = loans.filter(
        status_in(Stage.CURRENT)
        & (finite_or_zero("out_prncp") > 0)
        & (finite_or_zero("installment") > 0)
        & F.col("int_rate").between(0, 100)
    ).select(
        "installment",
        F.col("out_prncp").alias("balance"),
        (F.col("int_rate") / 1200).alias("rate"),
    )
    linear_term = ratio(balance, first_principal)
    payoff_term = F.when(
        rate > 0, F.try_divide(F.log1p(linear_term * rate), F.log1p(rate))
    ).otherwise(linear_term)
    pools = (
        performing.withColumn(
            "first_principal",
            F.greatest(F.col("installment") - balance * rate, F.lit(0.0)),
        )
        .groupBy(
            "rate",
            F.greatest(
                F.ceil(F.least(payoff_term, F.lit(months + 1.0))), F.lit(1)
            ).alias("final_month"),
        )
        .agg(
            F.sum(balance).alias("balance"),
            F.sum(first_principal).alias("first_principal"),
        )
    )

    def project_balance(month: Column) -> Column:
        annuity_factor = F.when(
            rate > 0, F.try_divide(F.expm1(month * F.log1p(rate)), rate)
        ).otherwise(month)
        remaining_balance = F.greatest(
            balance - first_principal * annuity_factor, F.lit(0.0)
        )
        return F.when(month < F.col("final_month"), remaining_balance).otherwise(0.0)

    month = F.col("months_ahead")
    schedule = (
        pools.withColumn("months_ahead", F.explode(F.sequence(F.lit(1), F.lit(months))))
        .withColumns(
            {"opening": project_balance(month - 1), "closing": project_balance(month)}
        )
        .groupBy(month)
        .agg(
            F.sum(F.col("opening") * rate).alias("interest_due"),
            F.sum(F.col("opening") - F.col("closing")).alias("principal_due"),
            F.sum("closing").alias("closing_balance"),
        )
    )
    return fill_missing_keys(schedule, "months_ahead", range(1, months + 1))


def pricing_adequacy(
    loans: DataFrame, by: Sequence[str] = ("sub_grade", "term_months")
) -> DataFrame:
    """Compare interest and fee income on closed loans with their losses net of recoveries."""
    income = F.col("income")
    net_loss = F.col("net_loss")
    return (
        loans.filter(status_in(*CLOSED_STAGES))
        .groupBy(*by)
        .agg(
            loan_count(),
            F.avg(finite_or_null("int_rate")).alias("mean_rate"),
            total("funded_amnt").alias("funded"),
            (total("total_rec_int") + total("total_rec_late_fee")).alias("income"),
            total(exposure() - finite_or_zero("recoveries"), is_charged_off()).alias(
                "net_loss"
            ),
        )
        .withColumns(
            {
                "margin": ratio(income - net_loss, "funded"),
                "loss_cover": ratio(income, net_loss),
            }
        )
    )
