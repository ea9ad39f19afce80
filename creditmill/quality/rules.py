"""Row-level validation rules, reported as counts or enforced as a quality gate.

A rule is a name and a condition that is true for failing rows. A condition that evaluates to null passes.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column
from creditmill.functions.money import finite_or_zero, finite_or_null
from creditmill.functions.parsing import first_integer, parse_month
from creditmill.functions.status import STATUS_STAGES, Stage, stage_of

Rules = Mapping[str, Column]

TERMS = (36, 60)
GRADE_PATTERN = "[A-G]"
ISSUE_YEARS = (2007, 2018)

# The sum of four amounts, each rounded to cents, can differ from the reported total by a cent.
PAYMENT_TOLERANCE = 0.015


def expect(condition: Column) -> Column:
    """Build a rule that fails when the condition is false or null."""
    return ~condition.eqNullSafe(True)


def not_null(column: ColumnOrName) -> Column:
    """Build a rule that fails on null values."""
    return F.isnull(column)


def accepted_values(column: ColumnOrName, values: Collection) -> Column:
    """Build a rule that fails on values not in `values`."""
    return ~as_column(column).isin(*values)


def within(column: ColumnOrName, min_value: float, max_value: float) -> Column:
    """Build a rule that fails on values outside the inclusive range."""
    return ~as_column(column).between(min_value, max_value)


def matches_pattern(column: ColumnOrName, pattern: str) -> Column:
    """Build a rule that fails on strings that do not fully match the regular expression."""
    return ~as_column(column).rlike(rf"\A(?:{pattern})\z")


def silver_rules() -> Rules:
    """Return the validation rules for cleaned loans."""
    expected_total = (
        finite_or_null("total_rec_prncp")
        + finite_or_null("total_rec_int")
        + finite_or_null("total_rec_late_fee")
        + finite_or_null("recoveries")
    )
    return {
        "issue_d_present": not_null("issue_d"),
        "issue_d_format": F.isnotnull("issue_d") & F.isnull("issue_d_parsed"),
        "issue_d_range": within(F.year("issue_d_parsed"), *ISSUE_YEARS),
        "status_present": not_null("loan_status"),
        "status_known": accepted_values("loan_status_normalized", STATUS_STAGES),
        "term_known": F.isnotnull("term") & expect(F.col("term_months").isin(*TERMS)),
        "grade_known": matches_pattern("grade", GRADE_PATTERN),
        "income_plausible": F.col("is_income_outlier"),
        "balance_not_negative": F.col("out_prncp") < 0,
        "payments_add_up": F.abs(finite_or_null("total_pymnt") - expected_total)
        > PAYMENT_TOLERANCE,
    }


def update_rules() -> Rules:
    """Return the validation rules that a raw loan update must pass before it is merged."""
    issue_date = parse_month("issue_d")
    return {
        "bad_issue_d": issue_date.isNull(),
        "bad_status": stage_of() == Stage.UNKNOWN,
        "bad_term": expect(first_integer("term").isin(*TERMS)),
        "bad_amount": finite_or_zero("funded_amnt") <= 0,
        "bad_balance": expect(finite_or_null("out_prncp") >= 0),
        "paid_before_issue": parse_month("last_pymnt_d") < issue_date,
    }


def evaluate_rules(
    df: DataFrame, rules: Rules, unique: Sequence[str] = ()
) -> DataFrame:
    """Return checked and failed row counts per rule. Each column in `unique` adds a uniqueness rule."""

    def build_result(name: str, checked: Column, failed: Column) -> Column:
        return F.struct(
            F.lit(name).alias("rule_name"),
            checked.alias("checked_rows"),
            failed.alias("failed_rows"),
        )

    results = df.agg(
        F.array(
            *[
                build_result(name, F.count("*"), F.count_if(rule))
                for name, rule in rules.items()
            ]
        )
    )
    for name in unique:
        row_count = F.col("count")
        checked, duplicates = F.zeroifnull(F.sum(row_count)), F.zeroifnull(
            F.sum(F.when(row_count > 1, row_count))
        )
        uniqueness = (
            df.groupBy(name)
            .count()
            .agg(F.array(build_result(f"{name}_unique", checked, duplicates)))
        )
        results = results.union(uniqueness)
    return (
        results.toDF("findings")
        .select(F.inline("findings"))
        .withColumn("passed", F.col("failed_rows") == 0)
    )


def split_by_rules(df: DataFrame, rules: Rules) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows unchanged, and the invalid rows with a `failed_rules` column listing their failures."""
    failed_rules = F.concat_ws(
        ",", *[F.when(rule, name) for name, rule in rules.items()]
    )
    return df.filter(failed_rules == ""), df.filter(failed_rules != "").withColumn(
        "failed_rules", failed_rules
    )
