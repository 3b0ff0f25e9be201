"""Point-in-time arrears features: lookback window aggregates and monthly observations for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from creditlake.functions.frames import alias_columns
from creditlake.functions.numbers import safe_divide
from creditlake.operators.joins import lookup
from creditlake.storage import checkpoint_dataframe

WINDOW_MONTHS = (3, 6, 12)
DEFAULT_DAYS_PAST_DUE = 90
CREDIT_LOOKBACK_MONTHS = 6
CUSTOMER_LOOKBACK_MONTHS = 12
OUTCOME_MONTHS = 12


def arrears_windows(
    panel: DataFrame,
    keys: Sequence[str],
    months_ago: Column,
    level: Column,
    lookbacks: Sequence[int] = WINDOW_MONTHS,
) -> DataFrame:
    """Return one row per credit (`keys`) with a `windows` array of month counts within and before each lookback.

    `months_ago` is 0 for the latest month. A month is rated if `level` is not null, and late if it is above 0.
    """

    def aggregate_window(lookback: int) -> Column:
        within = when(months_ago.between(0, lookback - 1), level)
        earlier = when(months_ago >= lookback, level)
        metrics = {
            "window_months": lit(lookback),
            "rated": count(within),
            "late": count_if(within > 0),
            "worst": F.max(within).cast("long"),
            "earlier_rated": count(earlier),
            "earlier_late": count_if(earlier > 0),
        }
        return struct(*alias_columns(metrics))

    return panel.groupBy(*keys).agg(
        array(*map(aggregate_window, lookbacks)).alias("windows")
    )


def recent_arrears(credits: DataFrame) -> DataFrame:
    """Aggregate `arrears_windows` output per customer and window, including the late rate before the window."""
    return (
        credits.select("sk_id_curr", inline("windows"))
        .groupBy("sk_id_curr", "window_months")
        .agg(
            F.sum("rated").alias("rated_months"),
            F.sum("late").alias("late_months"),
            count_if(col("late") > 0).alias("late_credits"),
            F.max("worst").alias("worst_level"),
            safe_divide(F.sum("late"), F.sum("rated")).alias("late_rate"),
            safe_divide(F.sum("earlier_late"), F.sum("earlier_rated")).alias(
                "earlier_late_rate"
            ),
        )
    )


def default_dataset(panel: DataFrame, credit: Sequence[str]) -> DataFrame:
    """Build one row per credit and month before default, with point-in-time features and a 12-month default label.

    A credit defaults when it first exceeds 90 days past due. `defaults_within_year` is 0 only if the credit was
    observed a year later or was completed; censored outcomes are null. No other column uses future data.

    Window partitions hold one row per month for a credit or customer, so the number of months bounds their size.
    """
    month = col("months_balance")
    days_past_due = col("sk_dpd")
    credit_window = Window.partitionBy(*credit).orderBy(month)
    lookback_window = credit_window.rangeBetween(1 - CREDIT_LOOKBACK_MONTHS, 0)
    full_window = credit_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    default_month = F.min(when(days_past_due > DEFAULT_DAYS_PAST_DUE, month)).over(
        full_window
    )
    last_completed = F.max(
        when(col("name_contract_status") == "Completed", month)
    ).over(full_window)
    is_outcome_known = (F.max(month).over(full_window) >= month + OUTCOME_MONTHS) | (
        last_completed >= month
    )
    observations = panel.select(
        *credit,
        month,
        "sk_id_curr",
        (month - F.min(month).over(full_window)).alias("months_on_book"),
        count(when(days_past_due > 0, 1)).over(lookback_window).alias("late_months"),
        F.max(days_past_due).over(lookback_window).alias("worst_dpd"),
        when(default_month <= month + OUTCOME_MONTHS, 1)
        .when(is_outcome_known, 0)
        .alias("defaults_within_year"),
        coalesce(month < default_month, lit(True)).alias("is_performing"),
    ).filter("is_performing")

    join_keys = ["sk_id_curr", "months_balance"]
    customer_window = (
        Window.partitionBy("sk_id_curr")
        .orderBy(month)
        .rangeBetween(1 - CUSTOMER_LOOKBACK_MONTHS, 0)
    )
    late_counts = panel.groupBy(*join_keys).agg(
        count_if(days_past_due > 0).alias("late")
    )
    in_arrears = late_counts.select(
        *join_keys, F.sum("late").over(customer_window).alias("late")
    ).filter("late > 0")
    return lookup(observations, checkpoint_dataframe(in_arrears), join_keys).select(
        *observations.drop("defaults_within_year", "is_performing").columns,
        zeroifnull("late").alias("customer_late_months"),
        "defaults_within_year",
    )
