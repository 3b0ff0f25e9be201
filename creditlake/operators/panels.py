"""Status transitions and trends in monthly panel data.

A panel has one row per credit and month. Window partitions by credit are therefore bounded by the number
of months, regardless of the number of credits or customers, and need no further splitting.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    lead,
    lit,
    posexplode,
    regr_slope,
    struct,
    transform,
    when,
    zip_with,
)

from creditlake.functions.columns import ColumnOrName, column, nested_literal
from creditlake.functions.numbers import safe_divide, snap_to_zero


def _status_transitions(
    panel: DataFrame, credit: str, month: str, status: ColumnOrName
) -> DataFrame:
    """Return each month's `from_status`, the next calendar month's `to_status` and an `is_latest` flag."""
    credit_window = Window.partitionBy(credit).orderBy(month)
    next_month = lead(month).over(credit_window)
    status_df = panel.select(credit, month, column(status).alias("from_status"))
    return status_df.filter(col("from_status").isNotNull()).select(
        "from_status",
        when(
            next_month == col(month) + 1, lead("from_status").over(credit_window)
        ).alias("to_status"),
        next_month.isNull().alias("is_latest"),
    )


def status_transitions(
    panel: DataFrame, credit: str, month: str, status: ColumnOrName
) -> DataFrame:
    """Return counts and rates of status transitions between consecutive months, excluding those across gaps."""
    transition_counts = (
        _status_transitions(panel, credit, month, status)
        .filter(col("to_status").isNotNull())
        .groupBy("from_status", "to_status")
        .agg(F.count("*").alias("moves"))
    )
    return transition_counts.withColumn(
        "move_share",
        safe_divide("moves", F.sum("moves").over(Window.partitionBy("from_status"))),
    )


def project_statuses(
    panel: DataFrame,
    credit: str,
    month: str,
    status: str,
    statuses: Sequence[str],
    horizon: int = 12,
) -> DataFrame:
    """Project `expected_credits` in each of `statuses` for 0 to `horizon` months ahead using a Markov chain.

    The chain starts from each credit's latest status and applies the observed monthly transition rates.
    A status with no observed transitions from it is treated as absorbing. The panel is aggregated to
    counts per pair of listed statuses, which fit in a single row, and the chain is evaluated on that row.
    """
    status_names = nested_literal(list(statuses), "array<string>")
    states = nested_literal(list(range(len(statuses))), "array<int>")
    state_index = when(
        column(status).isin(*statuses),
        array_position(status_names, column(status)).cast("int") - 1,
    )

    def append_next_distribution(acc: Column, _month: Column) -> Column:
        def expected_count(target: Column) -> Column:
            return _array_sum(
                zip_with(
                    element_at(acc, -1),
                    "chances",
                    lambda count, row: count * row[target],
                )
            )

        return concat(acc, array(transform(states, expected_count)))

    distributions = aggregate(
        nested_literal(list(range(horizon)), "array<int>"),
        array("start"),
        append_next_distribution,
    )
    return (
        _markov_chain(_status_transitions(panel, credit, month, state_index), states)
        .select(posexplode(distributions).alias("months_ahead", "mix"))
        .select("months_ahead", posexplode("mix").alias("state", "expected_credits"))
        .select(
            "months_ahead",
            status_names[col("state")].alias("status"),
            "expected_credits",
        )
    )


def _markov_chain(transitions: DataFrame, states: Column) -> DataFrame:
    """Return one row with the initial credit count per state (`start`) and the transition matrix (`chances`)."""

    def count_matching(predicate: Callable[[Column], Column]) -> Column:
        return _array_sum(F.filter("tallies", predicate)["count"])

    def count_latest_in(source: Column) -> Column:
        return count_matching(lambda row: (row.from_status == source) & row.is_latest)

    def count_transitions_from(source: Column) -> Column:
        return transform(
            states,
            lambda target: count_matching(
                lambda row: (row.from_status == source) & (row.to_status == target)
            ),
        )

    def to_probabilities(counts: Column, source: Column) -> Column:
        return transform(
            counts,
            lambda count, target: coalesce(
                safe_divide(count, _array_sum(counts)),
                (source == target).cast("double"),
            ),
        )

    transition_counts = transitions.groupBy(
        "from_status", "to_status", "is_latest"
    ).count()
    return transition_counts.agg(collect_list(struct("*")).alias("tallies")).select(
        transform(states, count_latest_in).alias("start"),
        transform(transform(states, count_transitions_from), to_probabilities).alias(
            "chances"
        ),
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def monthly_trend(
    panel: DataFrame, credit: str, month: str, value: str, span: int = 3
) -> DataFrame:
    """Return each row's `span`-month moving average, running maximum and per-credit least-squares slope.

    Missing months count towards the span. Null values are ignored.
    """
    credit_window = Window.partitionBy(credit).orderBy(month)
    unbounded_window = credit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    trend = panel.select(
        credit,
        month,
        avg(value).over(credit_window.rangeBetween(1 - span, 0)).alias("trailing_mean"),
        F.max(value).over(credit_window).alias("running_peak"),
        regr_slope(value, month).over(unbounded_window).alias("slope"),
    )
    return trend.withColumns(
        {name: snap_to_zero(col(name), 1e-6) for name in ("trailing_mean", "slope")}
    )
