"""Metric and profiling tests on small datasets whose results can be verified by hand."""

import math
from datetime import UTC, date, datetime

import pytest

from creditmill.metrics import (
    cash_flows,
    collecting,
    forecasts,
    hardship,
    portfolio,
    recoveries,
    roll_rates,
    servicing,
    vintages,
    yields,
)
from creditmill.operators.cleaning import clean_loans
from creditmill.profiling.missing import profile_text_table
from creditmill.profiling.relevance import information_value
from creditmill.quality.histories import par_restatement, snapshot_history_audit
from creditmill.schemas import HARDSHIP_PLANS
from tests.support import book, make_df, snapshots, collect_sorted_tuples

STATUSES = {
    "c": "Current",
    "e": "Late (16-30 days)",
    "l": "Late (31-120 days)",
    "d": "Default",
    "x": "Charged Off",
    "p": "Fully Paid",
    "?": None,
}


def make_loan_histories(spark, *status_sequences: str):
    """Build monthly snapshots for one loan per status sequence, with a balance of 100 while open.

    Each character is a `STATUSES` code for one month, starting in January. A space marks a missing month.
    """
    records = [
        {
            "id": str(loan_id),
            "month": month,
            "loan_status": STATUSES[code],
            "out_prncp": 0 if code in "xp" else 100,
        }
        for loan_id, sequence in enumerate(status_sequences)
        for month, code in enumerate(sequence, 1)
        if code != " "
    ]
    return snapshots(spark, *records)


def test_portfolio_at_risk_excludes_fully_paid_and_unknown_statuses(spark):
    balances = {"c": 700, "e": 100, "l": 150, "d": 50, "p": 5000, "?": 5000}
    loans = book(
        spark,
        *[
            {"loan_status": STATUSES[code], "out_prncp": balance}
            for code, balance in balances.items()
        ],
    )
    assert collect_sorted_tuples(
        portfolio.portfolio_at_risk(loans).filter("is_total"), "par16", "par31"
    ) == [(0.3, 0.2)]


def test_effective_segments_equals_segment_count_for_equal_balances(spark):
    loans = book(
        spark,
        *[
            {"loan_status": "Current", "out_prncp": 10, "addr_state": state}
            for state in "abcd"
        ],
    )
    risk = portfolio.concentration_risk(loans, ["addr_state", "grade"])
    assert collect_sorted_tuples(risk, "dimension", "effective_segments") == [
        ("addr_state", 4),
        ("grade", 1),
    ]


def test_vintage_curve_has_no_gaps_and_ends_at_max_months_on_book(spark):
    outcomes = [("Feb-2018", "x"), ("Apr-2018", "c"), (None, "x"), ("Dec-2017", "p")]
    rows = [
        {
            "issue_d": "Jan-2018",
            "last_pymnt_d": last_payment_date,
            "loan_status": STATUSES[code],
        }
        for last_payment_date, code in outcomes
    ]
    curve = vintages.vintage_curve(clean_loans(book(spark, *rows)))
    assert collect_sorted_tuples(curve, "months_on_book", "cumulative_rate") == [
        (0, 0.25),
        (1, 0.5),
        (2, 0.5),
        (3, 0.5),
    ]


def compute_projected_losses(spark, *loans: tuple) -> dict[int, float]:
    columns = ("issue_d", "last_pymnt_d", "loan_status", "funded_amnt")
    rows = [dict(zip(columns, loan)) | {"term": " 36 months"} for loan in loans]
    projection = vintages.vintage_loss_projection(
        clean_loans(book(spark, *rows)), date(2018, 12, 1)
    )
    return dict(collect_sorted_tuples(projection, "vintage_year", "projected_loss"))


def test_loss_projection_extrapolates_recent_vintage_from_older_vintage(spark):
    assert compute_projected_losses(
        spark,
        ("Jan-2016", "Mar-2016", "Charged Off", 50),
        ("Jan-2016", "Sep-2017", "Charged Off", 100),
        ("Jan-2016", "Dec-2018", "Fully Paid", 850),
        ("Jan-2018", "Dec-2018", "Current", 2000),
    ) == {2016: 150, 2018: 200}


def test_loss_with_mistyped_issue_year_is_averaged_over_all_matured_loans(spark):
    assert compute_projected_losses(
        spark,
        ("Jan-1916", "Mar-2016", "Charged Off", 10),
        ("Jan-2012", "Jan-2015", "Fully Paid", 990),
        ("Jan-2018", "Dec-2018", "Current", 2000),
    ) == {1916: 10, 2012: 0, 2018: 20}


def test_hardship_plan_is_compared_with_peers_in_same_delinquency_bucket(spark):
    plans = make_df(
        spark,
        HARDSHIP_PLANS,
        [{"hardship_id": 1, "id": "0", "hardship_start_date": "Jan-2018"}] * 2,
    )
    effect = hardship.hardship_effect(
        plans, make_loan_histories(spark, "dc", "dx", "dd", "ex"), months=1
    )
    assert collect_sorted_tuples(
        effect, "delinquency_bucket", "plans", "charge_off_rate", "peer_rate"
    ) == [("default", 1, 0, 0.5)]


def test_roll_rates_are_normalized_by_opening_bucket(spark):
    matrix = roll_rates.roll_rate_matrix(
        make_loan_histories(spark, "cc", "cp", "ce", "c?", "e e")
    )
    assert collect_sorted_tuples(matrix, "to_bucket", "loan_rate") == [
        ("current", 0.5),
        ("late_early", 0.25),
        ("unknown", 0.25),
    ]


def test_net_charge_off_rate_is_annualized(spark):
    assert collect_sorted_tuples(
        recoveries.net_charge_off_rate(
            make_loan_histories(spark, "cc", "cc", "cp", "dx", "xx")
        ),
        "net_rate",
    ) == [(3,)]


def test_lifetime_charge_off_probability_handles_cycles_with_and_without_exits(spark):
    histories = make_loan_histories(spark, "ce", "cp", "ec", "ex", "ld", "dl")
    probabilities = dict(
        collect_sorted_tuples(
            forecasts.lifetime_charge_off_probability(book(spark), histories),
            "stage",
            "charge_off_chance",
        )
    )
    assert probabilities == pytest.approx(
        {"current": 1 / 3, "late_early": 2 / 3, "late_late": 0, "default": 0}
    )


def test_balance_forecast_applies_transition_rates_each_month(spark):
    forecast = forecasts.bucket_balance_forecast(
        make_loan_histories(spark, "dd", "dx"), months=2
    ).filter("stage = 'charged_off'")
    assert collect_sorted_tuples(forecast, "months_ahead", "balance") == [
        (0, 0),
        (1, 50),
        (2, 75),
    ]


def test_delinquency_episodes_end_on_cure_gap_or_closure(spark):
    episodes = servicing.delinquency_episodes(make_loan_histories(spark, "elec e ldx"))
    assert collect_sorted_tuples(
        episodes, "episode_no", "month_count", "worst_bucket", "outcome"
    ) == [
        (1, 3, "late_late", "cured"),
        (2, 1, "late_early", "unobserved"),
        (3, 2, "default", "charged_off"),
    ]


def test_status_period_spans_missing_months(spark):
    assert collect_sorted_tuples(
        servicing.status_history(make_loan_histories(spark, "c c??")),
        "valid_from",
        "valid_to",
        "months_seen",
    ) == [
        (date(2018, 1, 1), date(2018, 4, 1), 2),
        (date(2018, 4, 1), None, 2),
    ]


def test_redefault_rate_counts_cures_only_for_fully_observed_horizons(spark):
    rates = collecting.redefault_rate(
        make_loan_histories(spark, "ecce", "eccc", "cecc"), horizons=[1, 2]
    )
    assert collect_sorted_tuples(rates, "horizon_months", "cures", "redefaults") == [
        (1, 3, 0),
        (2, 2, 1),
    ]


def test_collection_efficiency_does_not_offset_missed_installment_with_payoff(spark):
    loans = book(spark, {"id": "a", "installment": 10}, {"id": "b", "installment": 10})
    payments = [("a", 1, 0), ("a", 2, 500), ("b", 1, 30), ("b", 2, 30)]
    rows = [
        {"id": loan_id, "month": month, "total_pymnt": total, "loan_status": "Current"}
        for loan_id, month, total in payments
    ]
    efficiency = collecting.collection_efficiency(loans, snapshots(spark, *rows))
    assert collect_sorted_tuples(efficiency, "received", "efficiency") == [(500, 0.5)]


def test_pooled_runoff_matches_per_loan_amortization(spark):
    loan_terms = [
        (1000, 12, 300),
        (1010, 12, 300),
        (900, 0, 300),
        (5000, 24, 50),
        (10, 100, 999),
        (35_000, 7.5, 701.33),
    ]
    expected = [[0.0, 0.0, 0.0] for _ in range(60)]
    for balance, rate, installment in loan_terms:
        for month_totals in expected:
            interest = balance * rate / 1200
            principal = min(max(installment - interest, 0), balance)
            balance -= principal
            month_totals[:] = (
                month_totals[0] + interest,
                month_totals[1] + principal,
                month_totals[2] + balance,
            )
    columns = ("out_prncp", "int_rate", "installment", "loan_status")
    loans = book(
        spark, *[dict(zip(columns, (*loan, "Current"))) for loan in loan_terms]
    )
    actual = sorted(cash_flows.scheduled_runoff(loans).collect())
    assert [row[1:] for row in actual] == [
        pytest.approx(month_totals, abs=1e-7) for month_totals in expected
    ]


def test_realized_yield_matches_interest_rate(spark):
    loans = clean_loans(
        book(
            spark,
            *[
                {"id": loan_id, "funded_amnt": 1000, "issue_d": "Jan-2018"}
                for loan_id in "ab"
            ],
        )
    )
    rows = [
        ("a", 1, 0, 1000),
        ("a", 2, 10, 1000),
        ("a", 3, 20, 1000),
        ("b", 1, 0, 1000),
        ("b", 3, 10, math.nan),
    ]
    histories = snapshots(
        spark,
        *[dict(zip(("id", "month", "total_pymnt", "out_prncp"), row)) for row in rows],
    )
    factors = dict(
        collect_sorted_tuples(
            yields.realized_yield(loans, histories), "id", "monthly_factor"
        )
    )
    assert factors == pytest.approx({"a": 1.01, "b": 0.1}, rel=1e-12)


def test_profile_infers_narrowest_compatible_type(spark):
    columns = {
        "string_empty": [None, None],
        "int_edges": ["+7", "-2147483648"],
        "bigint_edge": ["1", "2147483648"],
        "double_padded": ["1", " 2"],
        "double_huge": ["NaN", "9" * 20],
        "boolean_cased": ["TRUE", None],
        "string_mixed": ["true", "1"],
    }
    profile = profile_text_table(
        make_df(spark, dict.fromkeys(columns, "string"), zip(*columns.values()))
    )
    assert dict(collect_sorted_tuples(profile, "column_name", "inferred_type")) == {
        name: name.split("_")[0] for name in columns
    }
    assert collect_sorted_tuples(
        profile.filter("missing_rank <= 3"),
        "missing_rank",
        "column_name",
        "missing_pct",
    ) == [
        (1, "string_empty", 100),
        (2, "boolean_cased", 50),
        (3, "int_edges", 0),
    ]


def test_information_value_detects_target_leakage(spark):
    rows = [
        (STATUSES["xp"[n % 2]], "xp"[n % 2], str(n // 2 % 10), f"page {n}")
        for n in range(200)
    ]
    loans = make_df(
        spark,
        dict.fromkeys(["loan_status", "leak", "unrelated", "unique"], "string"),
        rows,
    )
    assert collect_sorted_tuples(information_value(loans, loans.columns[1:])) == [
        ("leak", 2, pytest.approx(2 * 100 / 101 * math.log(201))),
        ("unique", 1, 0),
        ("unrelated", 10, 0),
    ]


def test_information_value_bins_months_chronologically(spark):
    rows = [
        (STATUSES["xp"[n < 100]], f"{date(1990 + n // 12, n % 12 + 1, 1):%b-%Y}")
        for n in range(200)
    ]
    loans = make_df(spark, {"loan_status": "string", "opened": "string"}, rows)
    assert collect_sorted_tuples(information_value(loans, ["opened"])) == [
        ("opened", 10, pytest.approx(2 * 20 / 21 * math.log(41)))
    ]


def test_information_value_keeps_minority_category_bin_in_large_dataset(spark):
    loans = spark.range(20_000).selectExpr(
        "if(id < 50, 'Charged Off', 'Fully Paid') loan_status", "string(id < 50) flag"
    )
    assert collect_sorted_tuples(information_value(loans, ["flag"]), "bins") == [(2,)]


def test_charge_off_after_gap_is_counted_in_month_first_observed(spark):
    monthly_rates = recoveries.net_charge_off_rate(
        make_loan_histories(spark, "d x", "d?xx", "cx", "ccc")
    )
    assert collect_sorted_tuples(
        monthly_rates, "report_month", "opening_balance", "charged_off"
    ) == [
        (date(2018, 2, 1), 200, 100),
        (date(2018, 3, 1), 300, 200),
        (date(2018, 4, 1), 0, 0),
    ]


def make_recovering_loan(spark):
    """Build snapshots for a loan of 200 charged off in February, with 50 recovered by May. March is missing."""
    rows = [
        (1, "Default", 200, 0),
        (2, "Charged Off", 0, 10),
        (4, "Charged Off", 0, 30),
        (5, "Charged Off", 0, 50),
    ]
    return snapshots(
        spark,
        *[
            dict(zip(("month", "loan_status", "out_prncp", "recoveries"), row), id="1")
            for row in rows
        ],
    )


def test_monthly_recoveries_accumulate_across_gaps(spark):
    monthly_rates = recoveries.net_charge_off_rate(make_recovering_loan(spark))
    assert [
        recovered
        for _, recovered in collect_sorted_tuples(
            monthly_rates, "report_month", "recovered"
        )
    ] == [10, 20, 20]


def test_recovery_curve_forward_fills_missing_month(spark):
    curve = recoveries.recovery_curve(make_recovering_loan(spark))
    assert collect_sorted_tuples(curve, "months_since", "recovery_rate") == [
        (0, 0.05),
        (1, 0.05),
        (2, 0.15),
        (3, 0.25),
    ]


def test_invalid_last_payment_date_is_not_counted_as_early_default(spark):
    charged_off_loan = {
        "issue_d": "Jan-2012",
        "loan_status": "Charged Off",
        "funded_amnt": 1000,
        "total_rec_prncp": 900,
    }
    loans = book(
        spark,
        *[
            charged_off_loan | {"last_pymnt_d": last_payment_date}
            for last_payment_date in (
                "Mar-16",
                "Jan-2011",
                "Jun-2012",
                "Jul-2012",
                None,
            )
        ],
    )
    assert collect_sorted_tuples(vintages.early_default_rate(clean_loans(loans))) == [
        (2012, None, 5, 2, 1, 2, 200, 0.4)
    ]


def make_closed_loans(spark):
    """Build three closed loans and one current loan of 1,000 each.

    Of the closed loans, one is fully paid, one has 600 charged off with 150 recovered,
    and one has 400 charged off with no recovery.
    """
    outcomes = [
        ("Fully Paid", 1000, 300, 0),
        ("Charged Off", 400, 100, 150),
        ("Charged Off", 600, 25, None),
        ("Current", 5, 9, 7),
    ]
    columns = ("loan_status", "total_rec_prncp", "total_rec_int", "recoveries")
    return clean_loans(
        book(
            spark,
            *[
                dict(zip(columns, row), id=str(n), funded_amnt=1000, out_prncp=800)
                for n, row in enumerate(outcomes)
            ],
        )
    )


def test_recovery_rate_is_relative_to_charged_off_principal(spark):
    totals = recoveries.recovery_rate(make_closed_loans(spark)).filter("is_total")
    assert collect_sorted_tuples(
        totals, "loans", "loans_with_recovery", "exposure", "recovery_rate"
    ) == [(2, 1, 1000, 0.15)]


def test_pricing_margin_is_negative_when_losses_exceed_interest(spark):
    pricing = cash_flows.pricing_adequacy(make_closed_loans(spark))
    assert collect_sorted_tuples(
        pricing, "loans", "income", "net_loss", "margin", "loss_cover"
    ) == [(3, 425, 850, -425 / 3000, 0.5)]


def test_expected_loss_is_product_of_exposure_pd_and_lgd(spark):
    losses = forecasts.expected_loss(
        make_closed_loans(spark),
        make_loan_histories(spark, "ccp", "cdx", "cld", "ccc"),
        horizon=2,
    )
    assert collect_sorted_tuples(losses) == [(None, "current", 800, 4, 0.25, 0.85, 170)]


def test_payoff_at_maturity_is_not_counted_as_prepayment(spark):
    issue_months = ["Jan-2017", "Feb-2015", "Jan-2017", "Jan-2017"]
    loans = clean_loans(
        book(
            spark,
            *[
                {"id": str(n), "issue_d": month, "term": " 36 months"}
                for n, month in enumerate(issue_months)
            ],
        )
    )
    speeds = cash_flows.prepayment_speed(
        loans, make_loan_histories(spark, "cp", "cp", "cc", "cx")
    )
    assert collect_sorted_tuples(
        speeds, "exposed_loans", "prepaid_loans", "annual_rate"
    ) == [(4, 1, pytest.approx(1 - 0.75**12))]


def test_fitted_entries_match_vintage_and_month_marginal_totals(spark):
    issue_months = ["Jan-2016"] * 4 + ["Jan-2017"] * 4
    loans = clean_loans(
        book(
            spark,
            *[{"id": str(n), "issue_d": month} for n, month in enumerate(issue_months)],
        )
    )
    fit = vintages.vintage_age_period_fit(
        loans,
        make_loan_histories(spark, "ce", "ce", " ce", " cc", "cc", "cc", " ce", " cc"),
    )
    cells = [
        row[2:]
        for row in collect_sorted_tuples(
            fit, "vintage_year", "report_month", "entries", "fitted_entries"
        )
    ]
    assert cells == [
        pytest.approx(cell) for cell in [(2, 1.5), (1, 1.5), (0, 0.5), (1, 0.5)]
    ]


def test_history_audit_counts_invalid_transitions_by_month(spark):
    audit = snapshot_history_audit(make_loan_histories(spark, "c?c", "c d", "cd", "pc"))
    assert collect_sorted_tuples(
        audit,
        "report_month",
        "unknown_status",
        "after_gap",
        "reopened",
        "skipped_buckets",
        "balance_rose",
    ) == [
        (date(2018, 1, 1), 0, 0, 0, 0, 0),
        (date(2018, 2, 1), 1, 0, 1, 1, 1),
        (date(2018, 3, 1), 0, 1, 0, 0, 0),
    ]


def test_late_arriving_loan_and_correction_restate_reported_month(spark):
    arrivals = [
        ("a", "Current", 10),
        ("b", "Current", 10),
        ("b", "Default", 11),
        ("c", "Current", 11),
        ("d", "Current", 20),
    ]
    rows = [
        {
            "id": loan_id,
            "month": 1,
            "loan_status": status,
            "out_prncp": 100,
            "_ingested_at": datetime(2018, 2, day, tzinfo=UTC),
        }
        for loan_id, status, day in arrivals
    ]
    assert collect_sorted_tuples(par_restatement(snapshots(spark, *rows))) == [
        (date(2018, 1, 1), 4, 2, 1, 200, 400, 0, 0.25)
    ]
