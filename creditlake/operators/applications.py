"""Indicators derived from customers' previous applications at this lender."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    dense_rank,
    desc,
    greatest,
    lit,
    when,
)

from creditlake.functions.columns import snake_case
from creditlake.functions.credit import CONTRACT_TYPES
from creditlake.functions.numbers import safe_divide, fraction_of_rows
from creditlake.operators.grouping import explode_segments
from creditlake.operators.ordering import with_previous_row


def _has_status(status: str) -> Column:
    return col("name_contract_status") == status


def application_history(applications: DataFrame) -> DataFrame:
    """Aggregate decision counts and rates, mean requested and granted amounts, and recency per customer."""
    is_approved, is_refused, is_canceled = map(
        _has_status, ("Approved", "Refused", "Canceled")
    )
    return applications.groupBy("sk_id_curr").agg(
        F.count("*").alias("applications"),
        count_if(is_approved).alias("approved"),
        count_if(is_refused).alias("refused"),
        count_if(is_canceled).alias("canceled"),
        fraction_of_rows(is_approved).alias("approval_rate"),
        fraction_of_rows(is_refused).alias("refusal_rate"),
        fraction_of_rows(is_canceled).alias("cancel_rate"),
        avg("amt_application").alias("mean_asked"),
        avg(when(is_approved, col("amt_credit"))).alias("mean_granted"),
        (-F.max("days_decision")).alias("days_since_last"),
    )


def application_cadence(applications: DataFrame) -> DataFrame:
    """Number each customer's dated applications and compute the days and amount change since the previous one.

    The number of applications per customer is unbounded, so they are sequenced in blocks instead of a single window.
    """
    day = col("days_decision")
    amount = col("amt_application")
    dated = applications.select("sk_id_prev", "sk_id_curr", day, amount).filter(
        day.isNotNull()
    )
    ordered = with_previous_row(
        dated, ["sk_id_curr"], ["days_decision", "sk_id_prev"], ["amt_application"]
    )
    return ordered.select(
        "sk_id_prev",
        "sk_id_curr",
        col("position").alias("application_no"),
        (day - col("previous.days_decision")).alias("days_since_previous"),
        (amount - col("previous.amt_application")).alias("amount_change"),
    )


def product_preference(
    applications: DataFrame, products: Sequence[str] = CONTRACT_TYPES
) -> DataFrame:
    """Count each customer's applications by product and pick the most requested, breaking ties by `products` order."""
    counts = {
        product: count_if(col("name_contract_type") == product) for product in products
    }
    max_count = greatest(lit(1), *counts.values())
    top_products = [
        when(count == max_count, product) for product, count in counts.items()
    ]
    return applications.groupBy("sk_id_curr").agg(
        *(count.alias(snake_case(product)) for product, count in counts.items()),
        (F.count("*") - sum(counts.values())).alias("other_loans"),
        coalesce(*top_products).alias("preferred_type"),
    )


def decision_breakdown(applications: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each segment's approval rate and rank its refusal reasons.

    A segment with no refusals gets one row with a null reason. Applications are aggregated first, so each
    window partition holds only one row per reason code.
    """
    reason = when(
        _has_status("Refused"), coalesce("code_reject_reason", lit("unstated"))
    )
    decisions = applications.withColumns(
        {"reason": reason, "is_approved": _has_status("Approved")}
    )
    counts = (
        explode_segments(
            decisions, {name: name for name in by}, keep=["reason", "is_approved"]
        )
        .groupBy("segment_by", "segment", "reason")
        .agg(
            F.count("*").alias("rows"),
            count_if("is_approved").alias("approvals"),
            F.count("reason").alias("refusals"),
        )
    )
    window = Window.partitionBy("segment_by", "segment")
    has_reason = col("refusals") > 0
    return (
        counts.select(
            "segment_by",
            "segment",
            "reason",
            F.sum("rows").over(window).alias("applications"),
            safe_divide(
                F.sum("approvals").over(window), F.sum("rows").over(window)
            ).alias("approval_rate"),
            "refusals",
            dense_rank().over(window.orderBy(desc("refusals"))).alias("reason_rank"),
        )
        .filter(has_reason | (col("reason_rank") == 1))
        .withColumn("reason_rank", when(has_reason, col("reason_rank")))
    )
