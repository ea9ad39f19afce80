"""Column names and Spark SQL types of the tables that the library reads and writes."""

from collections.abc import Iterable, Mapping

# The 33 columns of the lender's export that the lakehouse keeps, in table order.
# Month columns remain strings until silver so that malformed values cannot fail ingestion.
DECLARED_SCHEMA = {
    "id": "string",
    "loan_amnt": "double",
    "funded_amnt": "double",
    "term": "string",
    "int_rate": "double",
    "installment": "double",
    "grade": "string",
    "sub_grade": "string",
    "emp_title": "string",
    "emp_length": "string",
    "home_ownership": "string",
    "annual_inc": "double",
    "verification_status": "string",
    "dti": "double",
    "application_type": "string",
    "purpose": "string",
    "title": "string",
    "zip_code": "string",
    "addr_state": "string",
    "issue_d": "string",
    "last_pymnt_d": "string",
    "earliest_cr_line": "string",
    "loan_status": "string",
    "pymnt_plan": "string",
    "out_prncp": "double",
    "total_pymnt": "double",
    "total_rec_prncp": "double",
    "total_rec_int": "double",
    "total_rec_late_fee": "double",
    "recoveries": "double",
    "fico_range_low": "double",
    "fico_range_high": "double",
    "revol_util": "double",
}

NUMERIC_COLUMNS = tuple(
    name for name, dtype in DECLARED_SCHEMA.items() if dtype == "double"
)
MONTH_COLUMNS = ("issue_d", "last_pymnt_d", "earliest_cr_line")

LINEAGE = {"_ingested_at": "timestamp", "_source_file": "string", "_batch_id": "string"}

# Sort keys for the versions of a loan, in order of precedence.
VERSION = {"exported_at": "timestamp", "update_id": "bigint"}

LOAN_BOOK = DECLARED_SCHEMA | LINEAGE
LOAN_UPDATES = {"update_id": "bigint", "exported_at": "timestamp"} | LOAN_BOOK

BRONZE = LOAN_BOOK | {"issue_year": "string"}
SILVER = BRONZE | {
    "issue_d_parsed": "date",
    "last_pymnt_d_parsed": "date",
    "earliest_cr_line_parsed": "date",
    "term_months": "int",
    "emp_length_years": "int",
    "loan_status_normalized": "string",
    "delinquency_bucket": "string",
    "is_income_outlier": "boolean",
    "annual_inc_clean": "double",
    "_silver_processed_at": "timestamp",
    "_silver_batch_id": "string",
}

LOAN_SNAPSHOTS = {
    "record_id": "bigint",
    "id": "string",
    "snapshot_date": "date",
    "zip_code": "string",
    "addr_state": "string",
    "loan_status": "string",
    "last_pymnt_d": "string",
    "out_prncp": "double",
    "total_pymnt": "double",
    "recoveries": "double",
    "_ingested_at": "timestamp",
}

HARDSHIP_PLANS = {
    "hardship_id": "bigint",
    "id": "string",
    "hardship_type": "string",
    "hardship_reason": "string",
    "hardship_status": "string",
    "hardship_start_date": "string",
    "hardship_end_date": "string",
    "hardship_length": "int",
    "hardship_amount": "double",
    "hardship_dpd": "int",
}

SETTLEMENTS = {
    "settlement_id": "bigint",
    "id": "string",
    "settlement_status": "string",
    "settlement_date": "string",
    "settlement_amount": "double",
    "settlement_percentage": "double",
    "settlement_term": "int",
}

EXPORT_LINES = {
    "file_name": "string",
    "line_no": "bigint",
    "line_text": "string",
    "delivered_at": "timestamp",
}

# Maps each sparse column family in the wide export to its column name prefixes and suffixes.
SPARSE_FAMILIES = {
    "hardship": (("hardship_",), ()),
    "settlement": (("settlement_",), ()),
    "joint": (("sec_app_",), ("_joint",)),
}


def family_columns(family: str, columns: Iterable[str]) -> list[str]:
    """Return the columns that belong to the given family in `SPARSE_FAMILIES`."""
    prefixes, suffixes = SPARSE_FAMILIES[family]
    return [
        name for name in columns if name.startswith(prefixes) or name.endswith(suffixes)
    ]


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in schema.items())
