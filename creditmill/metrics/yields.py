"""Realized yield per loan, computed from the payments in its snapshots."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.money import finite_or_zero
from creditmill.functions.months import month_number
from creditmill.operators.snapshots import (
    preceding_months_window,
    first_month,
    loan_attributes,
    loan_histories,
    loan_history_window,
)

# Newton's method converges quadratically, so the error after a step within tolerance is below double precision.
_NEWTON_STEPS = 32
_CONVERGENCE_TOLERANCE = 1e-10


def _monthly_cash_flows(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return each loan's `funded` amount and its cash `flow` at each `age`, in months since issue."""
    issue_month = month_number("issue_d_parsed")
    eligible_loans = loans.filter(
        (finite_or_zero("funded_amnt") > 0) & (issue_month >= first_month(snapshots))
    )
    age = F.col("age")
    total_paid = F.when(age > 0, finite_or_zero("total_pymnt"))
    payment = F.greatest(
        total_paid
        - F.greatest(F.max(total_paid).over(preceding_months_window()), F.lit(0.0)),
        F.lit(0.0),
    )
    is_last_snapshot = F.lead("month").over(loan_history_window()).isNull()
    terminal_balance = F.when(
        is_last_snapshot & (age > 0), F.greatest("balance", F.lit(0.0))
    ).otherwise(0.0)
    return (
        loan_histories(snapshots)
        .join(
            loan_attributes(
                eligible_loans,
                F.col("funded_amnt").alias("funded"),
                issue_month.alias("issued"),
            ),
            "id",
        )
        .withColumn("age", F.col("month") - F.col("issued"))
        .filter(age >= 0)
        .select("id", "funded", age, (payment + terminal_balance).alias("flow"))
    )


def _newton_step(flows: Column, guess: Column) -> Column:
    """Run one Newton iteration and return the updated log factor (`guess`) and the `step` taken."""

    def accumulate(acc: Column, flow: Column) -> Column:
        present_value = F.exp(flow["log_share"] - flow["age"] * guess)
        return F.struct(
            (acc["value"] + present_value).alias("value"),
            (acc["aged"] + present_value * flow["age"]).alias("aged"),
        )

    def update_guess(acc: Column) -> Column:
        step = F.log(acc["value"]) * acc["value"] / acc["aged"]
        return F.struct((guess + step).alias("guess"), step.alias("step"))

    return F.aggregate(
        flows,
        F.struct(F.lit(0.0).alias("value"), F.lit(0.0).alias("aged")),
        accumulate,
        update_guess,
    )


def _solve_log_factor(flows: Column, lower_bound: Column) -> Column:
    """Solve for the log of the monthly factor that discounts the (`age`, `log_share`) flows to a present value of 1.

    The log present value is convex and decreasing in the log factor, so Newton's method converges from any
    point below the root. The largest factor implied by a single cash flow is such a point. Starting there
    also keeps every discounted flow at or below 1, which prevents overflow.
    """

    def iterate(state: Column, _: Column) -> Column:
        return F.when(
            state["step"] > _CONVERGENCE_TOLERANCE, _newton_step(flows, state["guess"])
        ).otherwise(state)

    single_flow_bound = F.array_max(
        F.transform(flows, lambda flow: flow["log_share"] / flow["age"])
    )
    initial_state = F.struct(
        F.greatest(single_flow_bound, lower_bound).alias("guess"),
        F.lit(1.0).alias("step"),
    )
    return F.aggregate(F.array_repeat(F.lit(0), _NEWTON_STEPS), initial_state, iterate)[
        "guess"
    ]


def realized_yield(loans: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Compute the internal rate of return, as a `monthly_factor`, for each loan observed since its issue month.

    A month's cash flow is the increase in cumulative payments over their previous maximum, which avoids double
    counting when the total drops and recovers. The outstanding balance is treated as repaid at the last snapshot.
    """
    age = F.col("age")
    flow = F.col("flow")
    total_flow = F.col("total_flow")
    scaled_flow = F.struct(age, (F.log(flow) - F.log("funded")).alias("log_share"))
    # Treating all flows as a lump sum paid at their weighted mean age gives a close lower bound on the factor.
    lump_sum_bound = (F.log(total_flow) - F.log("funded")) / (
        F.col("aged_flow") / total_flow
    )
    return (
        _monthly_cash_flows(loans, snapshots)
        .groupBy("id", "funded")
        .agg(
            F.min(age).alias("first_age"),
            F.max(age).alias("months_observed"),
            F.sum(flow).alias("total_flow"),
            F.sum(flow * age).alias("aged_flow"),
            F.collect_list(F.when(flow > 0, scaled_flow)).alias("flows"),
        )
        .filter((F.col("first_age") == 0) & (total_flow > 0))
        .withColumn(
            "monthly_factor", F.exp(_solve_log_factor(F.col("flows"), lump_sum_bound))
        )
        .select("id", "months_observed", total_flow, "monthly_factor")
    )
