"""Shared aggregate expressions over silver loans, defined once for reuse across metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from creditmill.functions.money import exposure, ratio, total
from creditmill.functions.status import OPEN_STAGES, OVERDUE_31_STAGES, Stage, status_in


def is_charged_off() -> Column:
    """Return whether the loan is charged off, matching either spelling of that status."""
    return status_in(Stage.CHARGED_OFF)


def loan_count() -> Column:
    """Return the row count, aliased as `loans`."""
    return F.count("*").alias("loans")


def charge_off_rate() -> Column:
    """Return the share of rows that are charged off, aliased as `charge_off_rate`."""
    return (F.count_if(is_charged_off()) / F.count("*")).alias("charge_off_rate")


def balance_in(*stages: Stage) -> Column:
    """Return the total outstanding principal of loans in the given stages."""
    return total("out_prncp", status_in(*stages))


def par31() -> Column:
    """Return portfolio at risk, the share of open balance 31 or more days past due, aliased as `par31`."""
    return ratio(balance_in(*OVERDUE_31_STAGES), balance_in(*OPEN_STAGES)).alias(
        "par31"
    )


def recovered_share() -> Column:
    """Return the recovery rate: recoveries on charged-off loans as a share of their charged-off principal."""
    return ratio(
        total("recoveries", is_charged_off()), total(exposure(), is_charged_off())
    )
