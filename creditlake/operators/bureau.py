"""Indicators derived from credit bureau data: customers' credits at other lenders and their monthly statuses."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from creditlake.functions.credit import delinquency_level
from creditlake.functions.numbers import safe_divide, ratio_of_sums, sum_or_zero
from creditlake.operators.grouping import aggregate_with_subtotals
from creditlake.operators.joins import lookup


def bureau_summary(bureau: DataFrame) -> DataFrame:
    """Aggregate credit counts by status, unconverted credit and debt totals, and worst arrears per customer."""
    status = col("credit_active")
    return bureau.groupBy("sk_id_curr").agg(
        count("*").alias("credits"),
        count_if(status == "Active").alias("active_credits"),
        count_if(status == "Closed").alias("closed_credits"),
        F.sum("amt_credit_sum").alias("total_credit"),
        F.sum("amt_credit_sum_debt").alias("total_debt"),
        F.max("credit_day_overdue").alias("worst_days_overdue"),
        count_if(col("amt_credit_sum_debt").isNull()).alias("unknown_debt_credits"),
        ratio_of_sums("amt_credit_sum_debt", "amt_credit_sum").alias("debt_ratio"),
    )


def exposure(bureau: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Sum credit and debt in the base currency by type and status, by type, and overall.

    Credits with no exchange rate are counted as unconverted and excluded from both sums.
    """
    rate = col("rate_to_base")
    with_rates = lookup(bureau, exchange_rates, ["credit_currency"]).withColumn(
        "unconverted", rate.isNull()
    )
    return aggregate_with_subtotals(
        with_rates,
        {
            "detail": ["credit_type", "credit_active"],
            "type": ["credit_type"],
            "total": [],
        },
        count_as="credits",
        unconverted_credits=count_if("unconverted"),
        credit_base=F.sum(col("amt_credit_sum") * rate),
        debt_base=F.sum(col("amt_credit_sum_debt") * rate),
    )


def exposure_by_currency(bureau: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum credit and debt per currency with subtotals along `by`, for use when exchange rates are unavailable."""
    keys = ["credit_currency", *by]
    return aggregate_with_subtotals(
        bureau,
        {key: keys[: depth + 1] for depth, key in enumerate(keys)},
        count_as="credits",
        total_credit=F.sum("amt_credit_sum"),
        total_debt=F.sum("amt_credit_sum_debt"),
    )


def _aggregate_months_by_credit(balance: DataFrame) -> DataFrame:
    level = col("level")
    return (
        balance.withColumn("level", delinquency_level())
        .groupBy("sk_id_bureau")
        .agg(
            count("*").alias("months_observed"),
            count_if(level > 0).alias("months_late"),
            F.max(level).alias("worst_level"),
            count(level).alias("months_rated"),
        )
    )


def _delinquency_rates() -> dict[str, Column]:
    late = col("months_late")
    rated = col("months_rated")
    return {
        "late_rate": safe_divide(late, rated),
        "on_time_rate": safe_divide(rated - late, rated),
    }


def _longest_late_streaks(balance: DataFrame) -> DataFrame:
    """Return the length of each credit's longest streak of consecutive late months.

    Uses gaps and islands: the month minus its row number is constant within a streak. Only late months are
    shuffled, and a credit has at most one row per calendar month.
    """
    row_number = F.row_number().over(
        Window.partitionBy("sk_id_bureau").orderBy("months_balance")
    )
    return (
        balance.filter(delinquency_level() > 0)
        .select("sk_id_bureau", (col("months_balance") - row_number).alias("run"))
        .groupBy("sk_id_bureau", "run")
        .count()
        .groupBy("sk_id_bureau")
        .agg(F.max("count").alias("longest_late_run"))
    )


def delinquency_history(balance: DataFrame) -> DataFrame:
    """Summarise each credit's observed and late months, worst level, rates over rated months and longest late streak."""
    summary = (
        _aggregate_months_by_credit(balance)
        .withColumns(_delinquency_rates())
        .drop("months_rated")
    )
    return summary.join(_longest_late_streaks(balance), "sk_id_bureau", "left").fillna(
        {"longest_late_run": 0}
    )


def customer_delinquency(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Aggregate arrears history per customer, including credits with no history. Rates pool all their rated months."""
    credits = bureau.select("sk_id_bureau", "sk_id_curr")
    return (
        credits.join(_aggregate_months_by_credit(balance), "sk_id_bureau", "left")
        .groupBy("sk_id_curr")
        .agg(
            count("*").alias("credits"),
            count("months_observed").alias("credits_with_history"),
            count_if(col("months_late") > 0).alias("credits_ever_late"),
            sum_or_zero("months_observed").alias("months_observed"),
            sum_or_zero("months_late").alias("months_late"),
            F.max("worst_level").alias("worst_level"),
            F.sum("months_rated").alias("months_rated"),
        )
        .withColumns(_delinquency_rates())
        .drop("months_rated")
    )
