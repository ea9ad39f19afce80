"""Map loan statuses to stages and delinquency buckets."""

from collections.abc import Iterable
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.columns import ColumnOrName, as_column, literal_at


class Stage(IntEnum):
    """Loan lifecycle stage. Severity increases with the value from CURRENT to CHARGED_OFF.

    Stages match the delinquency buckets, except that paid-off loans have their own stage while sharing the
    `current` bucket with performing loans. Integer values make stages cheap to shuffle and compare.
    """

    UNKNOWN = 0
    CURRENT = 1
    LATE_EARLY = 2
    LATE_LATE = 3
    DEFAULT = 4
    CHARGED_OFF = 5
    PAID_OFF = 6

    @property
    def label(self) -> str:
        return self.name.lower()

    @property
    def bucket(self) -> str:
        return Stage.CURRENT.label if self is Stage.PAID_OFF else self.label


# Statuses reported by the lender (matched exactly), and legacy aliases for two of them.
STATUS_STAGES = {
    "Current": Stage.CURRENT,
    "In Grace Period": Stage.CURRENT,
    "Late (16-30 days)": Stage.LATE_EARLY,
    "Late (31-120 days)": Stage.LATE_LATE,
    "Default": Stage.DEFAULT,
    "Charged Off": Stage.CHARGED_OFF,
    "Fully Paid": Stage.PAID_OFF,
}
LEGACY_STATUSES = {
    "Does not meet the credit policy. Status:Fully Paid": "Fully Paid",
    "Does not meet the credit policy. Status:Charged Off": "Charged Off",
}

OVERDUE_31_STAGES = (Stage.LATE_LATE, Stage.DEFAULT)
OVERDUE_STAGES = (Stage.LATE_EARLY, *OVERDUE_31_STAGES)
OPEN_STAGES = (Stage.CURRENT, *OVERDUE_STAGES)
CLOSED_STAGES = (Stage.CHARGED_OFF, Stage.PAID_OFF)
KNOWN_STAGES = (*OPEN_STAGES, *CLOSED_STAGES)
DISTRESSED_STAGES = (*OVERDUE_STAGES, Stage.CHARGED_OFF)

_ALL_STATUS_STAGES = STATUS_STAGES | {
    old: STATUS_STAGES[new] for old, new in LEGACY_STATUSES.items()
}


def _find_in_set(candidates: Iterable[str], text: ColumnOrName) -> Column:
    """Return the 1-based position of `text` in the comma-free `candidates`, or 0 if it is null or not found."""
    return F.coalesce(
        F.find_in_set(as_column(text), F.lit(",".join(candidates))), F.lit(0)
    )


def normalized_status(status: ColumnOrName = "loan_status") -> Column:
    """Replace legacy statuses with their current names, leaving other values unchanged."""
    return F.coalesce(
        literal_at(
            [None, *LEGACY_STATUSES.values()], _find_in_set(LEGACY_STATUSES, status)
        ),
        status,
    )


def stage_of(status: ColumnOrName = "loan_status") -> Column:
    """Map a raw or normalized status to its `Stage` value. Null and unrecognized statuses map to UNKNOWN."""
    return literal_at(
        [Stage.UNKNOWN, *_ALL_STATUS_STAGES.values()],
        _find_in_set(_ALL_STATUS_STAGES, status),
    )


def status_in(*stages: Stage, status: ColumnOrName = "loan_status") -> Column:
    """Check whether the status maps to one of `stages` (null for null input). Supports Parquet predicate pushdown."""
    return as_column(status).isin(
        [name for name, stage in _ALL_STATUS_STAGES.items() if stage in stages]
    )


def stage_label(stage: ColumnOrName) -> Column:
    """Return the label for a `Stage` value."""
    return literal_at([member.label for member in Stage], stage)


def bucket_label(stage: ColumnOrName) -> Column:
    """Return the delinquency bucket for a `Stage` value."""
    return literal_at([member.bucket for member in Stage], stage)


def severity(stage: ColumnOrName) -> Column:
    """Rank a stage's bucket from 1 for `current` to 5 for `charged_off`; null for `unknown`."""
    return literal_at(
        [Stage[member.bucket.upper()].value or None for member in Stage], stage
    )
