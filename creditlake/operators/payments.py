"""Repayment metrics derived from payment events.

An instalment may have several partial payments, each of which repeats the full amount due. Identical rows
represent separate payments of the same amount, so they are intentionally not deduplicated.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from creditlake.functions.numbers import (
    exact_sum,
    from_thousandths,
    clip_at_zero,
    safe_divide,
    fraction_of_non_null,
    fraction_of_rows,
    sum_or_zero,
    thousandths,
)
from creditlake.schemas import INSTALMENT_KEY


def payment_timeliness(payments: DataFrame) -> DataFrame:
    """Add each payment's delay in days and its `timeliness`. If either day is null, the delay is null, not 0."""
    due_day = col("days_instalment")
    paid_day = col("days_entry_payment")
    timeliness = (
        when(paid_day < due_day, "early")
        .when(paid_day == due_day, "on_time")
        .when(paid_day > due_day, "late")
    )
    return payments.withColumns(
        {
            "delay_days": paid_day - due_day,
            "days_late": clip_at_zero(paid_day - due_day),
            "days_early": clip_at_zero(due_day - paid_day),
            "timeliness": timeliness.otherwise("unrecorded"),
        }
    )


def _aggregate_instalments(payments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate payments to one row per instalment, with the `due` and `paid` amounts in thousandths."""
    return (
        payments.groupBy(*keys)
        .agg(
            count("amt_payment").alias("payments"),
            thousandths(F.max("amt_instalment")).alias("due"),
            sum_or_zero(thousandths("amt_payment")).alias("paid"),
            F.max("days_instalment").alias("due_day"),
            F.max("days_entry_payment").alias("paid_day"),
        )
        .withColumn("days_late", clip_at_zero(col("paid_day") - col("due_day")))
    )


def settle_instalments(payments: DataFrame) -> DataFrame:
    """Return each instalment's amounts due and paid, days late at its last payment, and `settlement` status."""
    amount_due = col("due")
    amount_paid = col("paid")
    return _aggregate_instalments(payments, INSTALMENT_KEY).select(
        *INSTALMENT_KEY,
        "payments",
        from_thousandths(amount_due).alias("amount_due"),
        from_thousandths(amount_paid).alias("amount_paid"),
        "due_day",
        "paid_day",
        "days_late",
        when(amount_due.isNull(), "unknown")
        .when(amount_paid == amount_due, "full")
        .when(amount_paid <= 0, "unpaid")
        .when(amount_paid < amount_due, "partial")
        .otherwise("overpaid")
        .alias("settlement"),
    )


def payment_behaviour(payments: DataFrame) -> DataFrame:
    """Summarise instalment payments and delays per customer. Punctual means paid in full and on time."""
    amount_paid = col("paid")
    days_late = col("days_late")
    total_paid = from_thousandths(exact_sum(amount_paid))
    return (
        _aggregate_instalments(payments, ["sk_id_curr", *INSTALMENT_KEY])
        .groupBy("sk_id_curr")
        .agg(
            count("*").alias("instalments"),
            count_if(amount_paid > 0).alias("instalments_paid"),
            total_paid.alias("total_paid"),
            safe_divide(total_paid, count("*")).alias("mean_paid"),
            avg(days_late).alias("mean_days_late"),
            F.max(days_late).alias("worst_days_late"),
            fraction_of_non_null(days_late > 0).alias("late_rate"),
            fraction_of_rows((days_late == 0) & (amount_paid >= col("due"))).alias(
                "punctual_rate"
            ),
        )
    )
