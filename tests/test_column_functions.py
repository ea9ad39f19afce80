"""Tests for the parsing, status, money and CSV column functions on malformed values seen in real exports."""

import csv
import io
import math
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from creditmill.functions import csv_text, money, months, parsing, status
from creditmill.operators.cleaning import clean_loans
from tests.support import evaluate_expression, make_df, collect_sorted_tuples

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)

CASES = {
    parsing.is_digits: {
        "123": True,
        "007": True,
        "": False,
        " 1": False,
        "1\n": False,
        "１": False,
        None: None,
    },
    parsing.id_outcome: {"12": "accepted", "12a": "non_numeric_id", None: "null_id"},
    parsing.parse_double: {
        **{
            "13.5": 13.5,
            " 13.5\t": 13.5,
            "7.25E4": 72_500,
            "2d": 2,
            "4F": 4,
            ".5": 0.5,
            "-infinity": -math.inf,
        },
        **dict.fromkeys(["", "13.9%", "1,000", "$5", "n/a", "0x1p3", "1e", None]),
    },
    parsing.parse_month: {
        **dict.fromkeys(["Dec-2018", "dec-2018", "DEC-2018"], date(2018, 12, 1)),
        **dict.fromkeys(
            [
                " Dec-2018",
                "Dec-2018 ",
                "Dec-18",
                "Sept-2018",
                "2018-12",
                "Abc-2018",
                "",
                None,
            ]
        ),
    },
    parsing.first_integer: {
        " 36 months": 36,
        "60m 12": 60,
        "n/a": None,
        "99999999999 months": None,
        None: None,
    },
    parsing.employment_years: {
        "< 1 year": 0,
        "<1 year": 1,
        "1 year": 1,
        "10+ years": 10,
        "n/a": None,
        None: None,
    },
    parsing.issue_year: {
        "Dec-2018": "2018",
        "2018": "2018",
        "bad date": "date",
        "18": "unknown",
        None: "unknown",
    },
    status.normalized_status: {
        "Does not meet the credit policy. Status:Fully Paid": "Fully Paid",
        "Does not meet the credit policy. Status:Charged Off": "Charged Off",
        **{
            text: text
            for text in [
                "Does not meet the credit policy. Status:Current",
                "Default",
                "current ",
                "",
                None,
            ]
        },
    },
    csv_text.is_blank: {"": True, "   ": True, "\t": False, ",": False},
    csv_text.has_odd_quotes: {'a,"b': True, '"a""b"': False, "": False},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_handles_dirty_input_regardless_of_ansi_mode(spark, configure, function, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    assert (
        dict(
            zip(CASES[function], evaluate_expression(spark, function, CASES[function]))
        )
        == CASES[function]
    )


def test_strict_issue_year_requires_four_digits(spark):
    years = evaluate_expression(
        spark,
        lambda column: parsing.issue_year(column, strict=True),
        ["Dec-2018", "bad date", "Mar-16"],
    )
    assert years == ["2018", "unknown", "unknown"]


def test_buckets_match_statuses_exactly(spark):
    bucket_by_status = {
        **dict.fromkeys(["Current", "Fully Paid", "In Grace Period"], "current"),
        "Does not meet the credit policy. Status:Fully Paid": "current",
        "Late (16-30 days)": "late_early",
        "Late (31-120 days)": "late_late",
        "Default": "default",
        **dict.fromkeys(
            ["Charged Off", "Does not meet the credit policy. Status:Charged Off"],
            "charged_off",
        ),
        **dict.fromkeys(
            ["current", "Default ", "Current,Default", "", None], "unknown"
        ),
    }
    assert evaluate_expression(
        spark,
        lambda column: status.bucket_label(status.stage_of(column)),
        bucket_by_status,
    ) == list(bucket_by_status.values())


def test_income_outliers_are_nulled_and_flagged(spark):
    loans_df = make_df(
        spark,
        {"id": "string", "annual_inc": "double"},
        zip("abcd", [None, 1e7, 2e7, math.nan]),
    )
    derived_columns = ["is_income_outlier", "annual_inc_clean"]
    assert collect_sorted_tuples(
        clean_loans(loans_df, *derived_columns), "id", *derived_columns
    ) == [
        ("a", None, None),
        ("b", False, 1e7),
        ("c", True, None),
        ("d", True, None),
    ]


def test_total_ignores_null_and_non_finite_amounts(spark):
    amounts_df = make_df(
        spark, {"amount": "double"}, zip([1.5, None, math.nan, math.inf, -0.5])
    )
    empty_total = money.total("amount", F.lit(False))
    assert amounts_df.agg(
        money.total("amount"), empty_total, money.ratio(F.lit(1), empty_total)
    ).first() == (1.0, 0.0, None)


def test_utc_date_ignores_the_session_time_zone(spark, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    timestamps = [
        datetime(2019, 1, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 1, tzinfo=UTC),
    ]
    assert evaluate_expression(spark, months.utc_date, timestamps, "timestamp") == [
        date(2019, 1, 1),
        date(1969, 12, 31),
    ]


@few_examples
@given(st.lists(st.dates(date(1900, 1, 1), date(2200, 1, 1)), min_size=20))
def test_month_number_round_trips_to_month_start(spark, dates):
    month_starts = evaluate_expression(
        spark,
        lambda column: months.month_start(months.month_number(column)),
        dates,
        "date",
    )
    assert month_starts == [day.replace(day=1) for day in dates]


@few_examples
@given(st.lists(st.floats(allow_nan=False), min_size=20))
def test_parse_double_round_trips_formatted_floats(spark, numbers):
    assert (
        evaluate_expression(
            spark,
            parsing.parse_double,
            [repr(x).replace("inf", "Infinity") for x in numbers],
        )
        == numbers
    )


@few_examples
@given(st.lists(st.text() | st.text("0123456789+-.eE mDc"), min_size=30))
def test_parsers_do_not_raise_on_arbitrary_text(spark, texts):
    parsers = [
        parsing.first_integer,
        parsing.parse_double,
        parsing.parse_month,
        status.stage_of,
    ]
    results = evaluate_expression(
        spark, lambda column: F.struct(*[parse(column) for parse in parsers]), texts
    )
    digit_matches = [re.search("[0-9]+", text) for text in texts]
    assert [result[0] for result in results] == [
        int(match[0]) if match and int(match[0]) < 2**31 else None
        for match in digit_matches
    ]


@few_examples
@given(st.lists(st.lists(st.text('a ,"\\é'), min_size=2), min_size=20))
@pytest.mark.parametrize("split", [csv_text.split_line, csv_text.split_record])
def test_split_round_trips_csv_writer_output(spark, split, records):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    fields = evaluate_expression(
        spark,
        lambda line: F.transform(split(line), csv_text.field_value),
        buffer.getvalue().splitlines(),
    )
    assert fields == [[field or None for field in record] for record in records]


def test_split_line_handles_stray_unclosed_and_many_escaped_quotes(spark):
    fields_by_line = {
        'a"b,c"d': ['a"b', 'c"d'],
        '1,"open, and': ["1", "open, and"],
        '"' + 'x""' * 100_000 + '",2': ['x"' * 100_000, "2"],
    }
    fields = evaluate_expression(
        spark,
        lambda line: F.transform(csv_text.split_line(line), csv_text.field_value),
        fields_by_line,
    )
    assert fields == list(fields_by_line.values())


def test_header_positions_use_first_exact_match(spark):
    headers = ['x,"id",id, grade', "grade"]
    column_names = ["id", "grade"]
    assert evaluate_expression(
        spark, lambda line: csv_text.header_positions(line, column_names), headers
    ) == [[1, -1], [-1, 0]]
