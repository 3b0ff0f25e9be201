"""Lender status codes and credit risk expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from creditlake.functions.numbers import fraction_of_non_null

# Terminal `loan_status` values for funded loans. Any other status means the loan is still open.
BAD_STATUSES = ("Defaulted", "Written off")
GOOD_STATUSES = ("Repaid", "Prepaid")

# `loan_status` values for open loans that are past their grace period.
ARREARS_STATUSES = ("Late 16-30", "Late 31-120")

# Monthly credit bureau `status` codes: closed, unknown, then on time ("0") and increasing delinquency levels.
CLOSED = "C"
UNKNOWN = "X"
RATED_STATUSES = ("0", "1", "2", "3", "4", "5")
BUREAU_STATUSES = (CLOSED, UNKNOWN, *RATED_STATUSES)

# Contract types of previous applications, in alphabetical order.
CONTRACT_TYPES = ("Cash loans", "Consumer loans", "Revolving loans")


def is_bad(bad_statuses: Sequence[str] = BAD_STATUSES) -> Column:
    """Return whether a funded loan has defaulted, or null if its status is unknown."""
    return col("loan_status").isin(*bad_statuses)


def default_rate(bad_statuses: Sequence[str] = BAD_STATUSES) -> Column:
    """Aggregate: return the fraction of bad loans among loans with a known status."""
    return fraction_of_non_null(is_bad(bad_statuses))


def outcome(
    bad_statuses: Sequence[str] = BAD_STATUSES,
    good_statuses: Sequence[str] = GOOD_STATUSES,
) -> Column:
    """Return 1 for a defaulted loan, 0 for a repaid loan, or null if the outcome is not yet known."""
    return when(is_bad(bad_statuses), 1).when(
        col("loan_status").isin(*good_statuses), 0
    )


def is_open() -> Column:
    """Return whether a funded loan has a known, non-terminal status. Both default and repayment are terminal."""
    return col("loan_status").isNotNull() & outcome().isNull()


def credit_score() -> Column:
    """Return the midpoint of a funded loan's FICO range."""
    return (col("fico_range_low") + col("fico_range_high")) / 2


def delinquency_level() -> Column:
    """Return the monthly bureau delinquency level, from 0 (on time) to 5, or null if the month is not rated."""
    status = col("status")
    return when(status.isin(*RATED_STATUSES), status.try_cast("int"))


def paid_late() -> Column:
    """Return whether a payment was made after its due date, or null if either date is unknown."""
    return col("days_entry_payment") > col("days_instalment")
