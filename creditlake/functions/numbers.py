"""Ratios, binning, correlations and exact monetary arithmetic. None of these raises on division by zero."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    count_if,
    covar_pop,
    lit,
    signum,
    stddev_pop,
    try_divide,
    when,
)

from creditlake.functions.columns import ColumnOrName, column


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the quotient as a double, or null if the denominator is 0."""
    return try_divide(column(numerator).cast("double"), column(denominator))


def fraction_of_rows(condition: Column) -> Column:
    """Aggregate: return the fraction of all rows where `condition` is true, treating null as false."""
    return safe_divide(count_if(condition), count("*"))


def fraction_of_non_null(condition: Column) -> Column:
    """Aggregate: return the fraction of rows where `condition` is true, excluding rows where it is null."""
    return avg(condition.cast("int"))


def ratio_of_sums(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Aggregate: return the ratio of two sums, using only rows where both values are non-null."""
    masked_numerator, masked_denominator = _mask_incomplete_pairs(
        numerator, denominator
    )
    return safe_divide(F.sum(masked_numerator), F.sum(masked_denominator))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: return the sum, or 0 if there are no non-null values."""
    return coalesce(F.sum(column(value)), lit(0))


def correlation(col1: ColumnOrName, col2: ColumnOrName) -> Column:
    """Aggregate: return the Pearson correlation of complete pairs, or null if either column is constant over them.

    `F.corr` raises on a constant column in ANSI mode. Constant columns are detected with min and max because
    merging partial variances leaves rounding error instead of an exact zero.
    """
    x, y = _mask_incomplete_pairs(col1, col2)
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return when(both_vary, safe_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)))


def _mask_incomplete_pairs(
    col1: ColumnOrName, col2: ColumnOrName
) -> tuple[Column, Column]:
    x, y = column(col1), column(col2)
    return when(y.isNotNull(), x), when(x.isNotNull(), y)


def clip_at_zero(value: Column) -> Column:
    """Clip negative values to 0. Unlike `F.greatest`, this preserves nulls."""
    return when(value <= 0, 0).otherwise(value)


def snap_to_zero(value: Column, tolerance: float) -> Column:
    """Remove floating-point noise by setting values with magnitude below `tolerance` to 0."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def bin_label(value: ColumnOrName, edges: Sequence[float], labels: Sequence) -> Column:
    """Return the label of the bin containing the value, or null if the value is null.

    `edges` must be ascending, and `labels` must have one more entry than `edges`. Bins include their lower edge.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError(
            f"need ascending edges and one label more than edges, got {edges} and {labels}"
        )
    value = column(value)
    case_expr = when(value.isNull(), None)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(value < edge, label)
    return case_expr.otherwise(labels[-1])


def bin_lower_bound(value: ColumnOrName, edges: Sequence[float]) -> Column:
    """Return the inclusive lower edge of the value's bin as a string, or null below the first edge."""
    return bin_label(value, edges, [None, *map(str, edges)])


def thousandths(amount: ColumnOrName) -> Column:
    """Convert an amount to integer thousandths, rounding half away from zero.

    Integers add and compare exactly, and the conversion costs a tenth of a double-to-decimal cast. Magnitudes
    above 9.2e15 overflow and fail the job rather than silently corrupting a total.
    """
    amount = column(amount)
    return (amount * 1000 + signum(amount) * 0.5).cast("long")


def exact_sum(integer_col: ColumnOrName) -> Column:
    """Aggregate: sum 64-bit integers as a decimal to avoid overflow, returning 0 if there are no values."""
    return sum_or_zero(column(integer_col).cast("decimal(20, 0)"))


def from_thousandths(amount_in_thousandths: ColumnOrName) -> Column:
    """Convert thousandths back to currency units."""
    return column(amount_in_thousandths).cast("double") / 1000


def whole_number(value: ColumnOrName) -> Column:
    """Cast a number to a 64-bit integer, returning null if it has a fractional part or is out of range."""
    value = column(value)
    integer = value.try_cast("long")
    return when((integer == value) & (value < 2.0**63), integer)
