"""Generate a small synthetic test dataset with far more data quality issues than real data."""

import csv
import io
import random
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from creditmill import schemas
from creditmill.functions.status import LEGACY_STATUSES, STATUS_STAGES
from tests.support import LINEAGE, NEW_YEAR, make_arrow_table

EXTRA_COLUMNS = (
    "member_id",
    "loan_desc",
    "autopay",
    "open_acc",
    "revol_bal",
    "hardship_type",
    "hardship_amount",
    "settlement_status",
    "annual_inc_joint",
    "sec_app_open_acc",
)
BUREAU_COLUMNS = ("delinq_2yrs", "tot_cur_bal", "pub_rec", "num_tl_disputed")
EXPORT_SCHEMA = dict.fromkeys(
    [*schemas.DECLARED_SCHEMA, *EXTRA_COLUMNS, *BUREAU_COLUMNS], "string"
)
TABLE_SCHEMAS = {
    "loan_export": EXPORT_SCHEMA,
    "export_lines": schemas.EXPORT_LINES,
    "loan_book": schemas.LOAN_BOOK,
    "loan_updates": schemas.LOAN_UPDATES,
    "loan_snapshots": schemas.LOAN_SNAPSHOTS,
    "hardship_plans": schemas.HARDSHIP_PLANS,
    "settlements": schemas.SETTLEMENTS,
}

EDGE_CASE_NUMBERS = [
    None,
    0.0,
    -25.5,
    float("nan"),
    float("inf"),
    float("-inf"),
    1e7,
    2e7,
]
EDGE_CASE_NUMERIC_STRINGS = [
    "",
    " 12.5 ",
    "13.5%",
    "1,000",
    "7.25e2",
    "4f",
    "NaN",
    "-infinity",
    "inf",
    "0x1p3",
    ".5",
    "+3.",
]
EDGE_CASE_MONTHS = [
    None,
    "",
    "n/a",
    "2016",
    "Mar-16",
    " Mar-2018",
    "Mar-2018 ",
    "DEC-2017",
    "a/b%c*",
    "Jan-1999",
    "Sep-2031",
]
EDGE_CASE_IDS = [
    None,
    "",
    " 7",
    "7 ",
    "7\n",
    "007",
    "12a",
    "１２",
    "-4",
    "Subtotal: 5, of 6",
]
EDGE_CASE_STATUSES = ["current", "Default ", "Current,Default", "", None]
FREE_TEXT_VALUES = [
    None,
    "",
    " ",
    "Nurse",
    " nurse\t",
    "NURSE",
    'say "hi", ok',
    "a\\b",
    "two\nlines",
    "倉庫係",
    "𝒳",
    "null",
]
VALUES_BY_COLUMN = {
    "term": [
        " 36 months",
        " 36 months",
        " 60 months",
        "3 months",
        "n/a",
        "99999999999 months",
        None,
    ],
    "grade": ["A", "A", "B", "G", "a", "", None],
    "sub_grade": ["A1", "B2", "G5", None],
    "emp_length": ["< 1 year", "<1 year", "2 years", "10+ years", "n/a", None],
    "home_ownership": ["RENT", "RENT", "OWN", "rent", None],
    "purpose": ["vehicle", "travel", None],
    "zip_code": ["280xx", "280xx", "280xx", "101xx", "280", "", None],
    "addr_state": ["QA", "QA", "QB", "qa", "", None],
    "pymnt_plan": ["n", "y", "Y", None],
    "loan_status": [
        *STATUS_STAGES,
        *STATUS_STAGES,
        *LEGACY_STATUSES,
        *EDGE_CASE_STATUSES,
    ],
}
NUM_LOANS = 300


def _random_month(rng: random.Random) -> str | None:
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_MONTHS)
    return date(
        rng.choice([2014, 2016, 2017, 2017, 2018]), rng.randint(1, 12), 1
    ).strftime("%b-%Y")


def _random_number(rng: random.Random, max_value: int = 20_000) -> float | None:
    return (
        rng.choice(EDGE_CASE_NUMBERS)
        if rng.random() < 0.12
        else rng.randint(0, max_value * 4) / 4
    )


def _generate_loan(rng: random.Random, loan_id: str | None) -> dict:
    max_values = {
        "int_rate": 40,
        "installment": 900,
        "dti": 60,
        "fico_range_low": 1100,
        "annual_inc": 400_000,
    }
    return (
        {
            name: rng.choice(VALUES_BY_COLUMN.get(name, FREE_TEXT_VALUES))
            for name in schemas.DECLARED_SCHEMA
        }
        | {
            name: _random_number(rng, max_values.get(name, 20_000))
            for name in schemas.NUMERIC_COLUMNS
        }
        | {name: _random_month(rng) for name in schemas.MONTH_COLUMNS}
        | {"id": loan_id}
    )


def _generate_export_row(rng: random.Random) -> dict:
    loan_id = rng.choice(
        [rng.choice(EDGE_CASE_IDS), "1", *[str(rng.randint(2, 900))] * 5]
    )
    row = _generate_loan(rng, loan_id)
    for name in schemas.NUMERIC_COLUMNS:
        row[name] = (
            rng.choice(EDGE_CASE_NUMERIC_STRINGS)
            if rng.random() < 0.15
            else row[name] and str(row[name]) or None
        )
    sparse_fields = {
        name: rng.choice(["", "12", "80000.5", *[None] * 40])
        for name in EXTRA_COLUMNS[5:]
    }
    bureau_fields = dict(
        zip(
            BUREAU_COLUMNS,
            (row["dti"], row["int_rate"], "0.1", sparse_fields[EXTRA_COLUMNS[-1]]),
        )
    )
    return (
        row
        | sparse_fields
        | bureau_fields
        | {
            "loan_desc": rng.choice(
                [*FREE_TEXT_VALUES, 'first, "line"\n\n  \nlast,\n']
            ),
            "autopay": rng.choice(["true", "FALSE", None]),
            "open_acc": rng.choice(["3", "-2", "+7", None]),
            "revol_bal": rng.choice(["1", "9999999999"]),
        }
    )


def _to_csv_lines(values: list) -> list[str]:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(values)
    return buffer.getvalue().split("\n")[:-1]


def _generate_export_lines(rng: random.Random) -> list[dict]:
    all_columns = list(EXPORT_SCHEMA)
    file_specs = {
        "full.csv": (all_columns, 120),
        "header only.csv": (all_columns, 0),
        "older+100%.csv": (all_columns[:30], 25),
        "_mixed/up:[é].csv": (
            ["grade", *rng.sample(all_columns, len(all_columns)), "id"],
            40,
        ),
        "007": (all_columns[1:], 5),
    }
    rows = []
    for file_name, (header, num_records) in file_specs.items():
        lines = [",".join(header)]
        for _ in range(num_records):
            record = _generate_export_row(rng)
            values = [record.get(column) for column in header]
            lines += _to_csv_lines(
                rng.choice([values] * 8 + [values[:5], [*values, "more"]])
            )
            lines += rng.choice([[]] * 12 + [[""], ["   "], ["\t"], [lines[0]]])
        delivered_at = NEW_YEAR + timedelta(days=rng.randint(0, 2))
        rows += [
            {
                "file_name": file_name,
                "line_no": 3 + 2 * index,
                "line_text": line,
                "delivered_at": delivered_at,
            }
            for index, line in enumerate(lines)
        ]
    return rows


def _random_skewed_loan_id(rng: random.Random) -> str:
    """Return a loan ID that may be missing from the loan book. One hot key accounts for about a third of all rows."""
    return "1" if rng.random() < 1 / 3 else str(rng.randint(1, NUM_LOANS + 30))


def _generate_update(rng: random.Random, update_id: int) -> dict:
    week = rng.choice([15, 16, 17, 18, 19, 20, 20, 20, 21, 22])
    return _generate_loan(rng, _random_skewed_loan_id(rng)) | {
        "update_id": update_id,
        "exported_at": NEW_YEAR
        + timedelta(weeks=week, hours=-rng.choice([0, 1, 24, 168, 169, 500])),
        "_ingested_at": NEW_YEAR + timedelta(weeks=week),
        "_source_file": f"changes_2019_w{week}.csv.gz",
        "_batch_id": f"week-{week}",
    }


def _generate_history(rng: random.Random) -> list[dict]:
    rows = []
    for loan_id in range(1, NUM_LOANS + 20):
        status, first_month = "Current", rng.randint(0, 12)
        for month in range(first_month, min(first_month + rng.randint(1, 30), 22)):
            status = (
                status
                if rng.random() < 0.5
                else rng.choice(VALUES_BY_COLUMN["loan_status"])
            )
            num_versions = (
                0
                if month == 17
                else 60 if loan_id == 1 else rng.choice([0, 1, 1, 1, 1, 1, 1, 1, 2])
            )
            rows += [
                {
                    "id": str(loan_id),
                    "snapshot_date": date(
                        2017 + month // 12, month % 12 + 1, rng.choice([1, 15, 28])
                    ),
                    "loan_status": (
                        status
                        if version == 0
                        else rng.choice(VALUES_BY_COLUMN["loan_status"])
                    ),
                    "last_pymnt_d": _random_month(rng),
                    "_ingested_at": NEW_YEAR
                    + timedelta(days=30 * (month - 24) + (loan_id + 7 * version) % 45),
                }
                | {
                    name: rng.choice(VALUES_BY_COLUMN[name])
                    for name in ("zip_code", "addr_state")
                }
                | {
                    name: _random_number(rng)
                    for name in ("out_prncp", "total_pymnt", "recoveries")
                }
                for version in range(num_versions)
            ]
    return [
        row | {"record_id": record_id}
        for record_id, row in enumerate(rng.sample(rows, len(rows)))
    ]


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    statuses = ["ACTIVE", "COMPLETED", "BROKEN", "active", None]
    return {
        "loan_export": [_generate_export_row(rng) for _ in range(NUM_LOANS)],
        "export_lines": _generate_export_lines(rng),
        "loan_book": [
            _generate_loan(rng, str(loan_id)) | LINEAGE
            for loan_id in range(1, NUM_LOANS)
        ],
        "loan_updates": [
            _generate_update(rng, update_id) for update_id in range(NUM_LOANS)
        ],
        "loan_snapshots": _generate_history(rng),
        "hardship_plans": [
            {
                "hardship_id": hardship_id,
                "id": _random_skewed_loan_id(rng),
                "hardship_reason": rng.choice(FREE_TEXT_VALUES),
                "hardship_status": rng.choice(statuses),
                "hardship_start_date": _random_month(rng),
            }
            for hardship_id in range(150)
        ],
        "settlements": [
            {
                "settlement_id": settlement_id,
                "id": _random_skewed_loan_id(rng),
                "settlement_status": rng.choice(statuses),
                "settlement_date": _random_month(rng),
                "settlement_amount": _random_number(rng),
            }
            for settlement_id in range(400)
        ],
    }


def write_messy_tables(data_dir: Path, seed: int = 7) -> None:
    """Write Parquet tables with edge-case values, random row order and, where a table allows them, exact duplicates."""
    rng = random.Random(seed)
    for name, rows in _generate_tables(rng).items():
        if name != "export_lines":
            rows = (
                rows
                + rng.choices(rows, k=len(rows) // 10)
                + rows[:1] * (len(rows) // 2)
            )
        pq.write_table(
            make_arrow_table(TABLE_SCHEMAS[name], rng.sample(rows, len(rows))),
            data_dir / f"{name}.parquet",
        )


def write_empty_tables(data_dir: Path) -> None:
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table(schema, []), data_dir / f"{name}.parquet")
