"""Credit metric reports that read from a data directory. Reports that accept a `target` also write to it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditmill.metrics import (
    borrowers,
    cash_flows,
    collecting,
    forecasts,
    hardship,
    lifecycle,
    origination,
    portfolio,
    recoveries,
    roll_rates,
    servicing,
    vintages,
    yields,
)
from creditmill.operators.cleaning import clean_loans
from creditmill.sources.inputs import (
    hardship_plans,
    loan_book,
    loan_export,
    loan_snapshots,
    settlements,
)
from creditmill.sources.stored import overwrite_and_read
from creditmill.workspace import new_run_folder

BOOK_MONTH = date(2018, 12, 1)


def _load_silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_loans(loan_book(spark, data_dir))


def origination_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly origination volume, with a running total and year-over-year ratio."""
    return origination.origination_volume(_load_silver_loans(spark, data_dir))


def origination_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly originations by grade, purpose and state."""
    return origination.origination_mix(_load_silver_loans(spark, data_dir))


def origination_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year drift in the origination mix."""
    return origination.origination_mix_drift(_load_silver_loans(spark, data_dir))


def portfolio_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the past-due shares of open balance by grade, with a grand total row."""
    return portfolio.portfolio_at_risk(loan_book(spark, data_dir))


def bucket_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count and balance by delinquency bucket, with ratios to the preceding, less severe bucket."""
    return portfolio.bucket_flow(loan_book(spark, data_dir))


def segment_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize size, risk and recoveries by grade, sub-grade, state, FICO band and DTI band."""
    return portfolio.segment_performance(loan_book(spark, data_dir))


def concentration_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of open balance by grade, purpose, state and ZIP code."""
    return portfolio.concentration_risk(loan_book(spark, data_dir))


def cohort_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize funding, payments, balances and charge-offs by issue month."""
    return portfolio.cohort_performance(_load_silver_loans(spark, data_dir))


def gold_portfolio_cube(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the dashboard cube: volume and risk by year, grade, purpose and state, with all subtotals."""
    return overwrite_and_read(
        portfolio.portfolio_cube(_load_silver_loans(spark, data_dir)),
        target or new_run_folder(spark, "portfolio-cube"),
    )


def payment_aging(
    spark: SparkSession, data_dir: str, reporting_month: date = BOOK_MONTH
) -> DataFrame:
    """Compare months since last payment with the lender-reported delinquency bucket."""
    return portfolio.payment_aging(_load_silver_loans(spark, data_dir), reporting_month)


def par_trend_by_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly portfolio at risk by ZIP code."""
    return portfolio.par_trend(loan_snapshots(spark, data_dir))


def borrower_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize income, credit history and charge-offs by employment length and home ownership."""
    return borrowers.borrower_profile(_load_silver_loans(spark, data_dir))


def joint_application_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare loan performance for joint and individual applications."""
    return borrowers.joint_application_performance(loan_export(spark, data_dir))


def vintage_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative charge-off rate by issue month and months on book."""
    return vintages.vintage_curve(_load_silver_loans(spark, data_dir))


def vintage_loss_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative gross and net loss by vintage year, term and months on book."""
    return vintages.vintage_loss_curve(_load_silver_loans(spark, data_dir))


def vintage_loss_projection(
    spark: SparkSession, data_dir: str, reporting_month: date = BOOK_MONTH
) -> DataFrame:
    """Project lifetime loss by vintage year and term using the loss rates of older vintages."""
    return vintages.vintage_loss_projection(
        _load_silver_loans(spark, data_dir), reporting_month
    )


def early_default_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate in the first six months on book, by vintage year and income verification status."""
    return vintages.early_default_rate(_load_silver_loans(spark, data_dir))


def charge_off_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of surviving to each loan age without a charge-off, by grade."""
    return vintages.charge_off_survival(_load_silver_loans(spark, data_dir))


def vintage_delinquency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each recent cohort that has ever been 31+ days past due."""
    return vintages.vintage_delinquency_curve(
        _load_silver_loans(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def vintage_age_period_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and fitted new delinquencies from an age-period-cohort model."""
    return vintages.vintage_age_period_fit(
        _load_silver_loans(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def roll_rate_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly transitions between delinquency buckets, by loan count and balance."""
    return roll_rates.roll_rate_matrix(loan_snapshots(spark, data_dir))


def roll_rates_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payoff, forward roll, stay and backward roll rates by grade and bucket."""
    return roll_rates.roll_rates_by_grade(
        loan_book(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def balance_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each month's opening and closing outstanding principal."""
    return roll_rates.balance_rollforward(loan_snapshots(spark, data_dir))


def bucket_balance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast three years of balances by state and stage using observed transition rates."""
    return forecasts.bucket_balance_forecast(loan_snapshots(spark, data_dir))


def lifetime_charge_off_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lifetime charge-off probability by sub-grade and stage."""
    return forecasts.lifetime_charge_off_probability(
        loan_book(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 12-month expected credit loss by grade and bucket."""
    return forecasts.expected_loss(
        loan_book(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def prepayment_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate at which open balances are paid off before maturity."""
    return cash_flows.prepayment_speed(
        _load_silver_loans(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def scheduled_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project five years of scheduled interest and principal payments on performing loans."""
    return cash_flows.scheduled_runoff(loan_book(spark, data_dir))


def pricing_adequacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare interest and fees with net losses on closed loans, by sub-grade and term."""
    return cash_flows.pricing_adequacy(_load_silver_loans(spark, data_dir))


def realized_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal rate of return (IRR) of each loan observed since origination."""
    return yields.realized_yield(
        _load_silver_loans(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def recovery_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recovery rate on charged-off principal by issue year and grade, with a grand total row."""
    return recoveries.recovery_rate(_load_silver_loans(spark, data_dir))


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative recoveries over the 12 months after charge-off."""
    return recoveries.recovery_curve(loan_snapshots(spark, data_dir))


def net_charge_off_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annualized gross and net charge-off rates by month."""
    return recoveries.net_charge_off_rate(loan_snapshots(spark, data_dir))


def settlement_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recoveries by settlement status: active, completed, broken or no settlement."""
    return recoveries.settlement_recovery(
        loan_book(spark, data_dir), settlements(spark, data_dir)
    )


def status_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 status history of each loan."""
    status_periods = servicing.status_history(loan_snapshots(spark, data_dir))
    return overwrite_and_read(
        status_periods, target or new_run_folder(spark, "status-history")
    )


def loan_lifecycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the loan lifecycle fact table: origination, delinquency, hardship, closure and recovery."""
    tables = [
        load(spark, data_dir)
        for load in (_load_silver_loans, loan_snapshots, hardship_plans, settlements)
    ]
    return overwrite_and_read(
        lifecycle.loan_lifecycle(*tables),
        target or new_run_folder(spark, "loan-lifecycle"),
    )


def delinquency_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delinquency episode with its worst bucket and outcome."""
    return servicing.delinquency_episodes(loan_snapshots(spark, data_dir))


def hardship_outcomes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the hardship fact table, with each loan's state before and after its hardship plan."""
    hardship_facts = hardship.hardship_outcomes(
        hardship_plans(spark, data_dir), loan_snapshots(spark, data_dir)
    )
    return overwrite_and_read(
        hardship_facts, target or new_run_folder(spark, "hardship-outcomes")
    )


def hardship_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare charge-offs by hardship plan type against equally delinquent loans without a plan."""
    return hardship.hardship_effect(
        hardship_plans(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def collections_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority delinquent loans in each ZIP code."""
    return collecting.collections_worklist(
        loan_snapshots(spark, data_dir), hardship_plans(spark, data_dir)
    )


def collection_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare installments collected with installments due, by month and delinquency bucket."""
    return collecting.collection_efficiency(
        loan_book(spark, data_dir), loan_snapshots(spark, data_dir)
    )


def redefault_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of cured loans that become delinquent again within 3, 6 and 12 months."""
    return collecting.redefault_rate(loan_snapshots(spark, data_dir))
