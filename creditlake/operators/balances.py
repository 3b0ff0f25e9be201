"""Indicators derived from the monthly balances of credit cards, point-of-sale (POS) loans and cash loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    max_by,
    when,
)

from creditlake.functions.numbers import (
    exact_sum,
    from_thousandths,
    safe_divide,
    ratio_of_sums,
    fraction_of_rows,
    snap_to_zero,
    thousandths,
)


def card_utilisation(cards: DataFrame) -> DataFrame:
    """Aggregate card utilisation, debt, repayments and the share of months in arrears per customer."""
    credit_limit = col("amt_credit_limit_actual")
    utilisation = when(credit_limit > 0, safe_divide("amt_balance", credit_limit))
    return cards.groupBy("sk_id_curr").agg(
        count_distinct("sk_id_prev").alias("cards"),
        count("*").alias("card_months"),
        avg(utilisation).alias("mean_utilisation"),
        F.max(utilisation).alias("peak_utilisation"),
        avg("amt_balance").alias("mean_balance"),
        avg("amt_total_receivable").alias("mean_debt"),
        F.max("amt_total_receivable").alias("peak_debt"),
        ratio_of_sums("amt_payment_current", "amt_balance").alias("payment_ratio"),
        fraction_of_rows(col("amt_payment_current") > 0).alias("paying_month_rate"),
        fraction_of_rows(col("sk_dpd") > 0).alias("late_month_rate"),
    )


def drawing_mix(cards: DataFrame) -> DataFrame:
    """Compute each customer's total card drawings and the shares made at ATMs, at POS and elsewhere."""
    total, atm, pos = (
        exact_sum(thousandths(name))
        for name in (
            "amt_drawings_current",
            "amt_drawings_atm_current",
            "amt_drawings_pos_current",
        )
    )
    return cards.groupBy("sk_id_curr").agg(
        from_thousandths(total).alias("total_drawn"),
        safe_divide(atm, total).alias("atm_share"),
        safe_divide(pos, total).alias("pos_share"),
        safe_divide(total - atm - pos, total).alias("other_share"),
    )


def loan_progress(loans: DataFrame) -> DataFrame:
    """Aggregate loan counts by latest status, repayment progress and the share of months in arrears per customer."""
    status = col("name_contract_status")
    remaining_instalments = col("cnt_instalment_future")

    def get_latest(value: Column) -> Column:
        return max_by(value, "months_balance")

    per_loan = loans.groupBy("sk_id_curr", "sk_id_prev").agg(
        get_latest(status == "Active").alias("is_active"),
        get_latest(status == "Completed").alias("is_completed"),
        get_latest(1 - safe_divide(remaining_instalments, "cnt_instalment")).alias(
            "progress"
        ),
        get_latest(remaining_instalments).alias("pending"),
        count("*").alias("months"),
        count_if(col("sk_dpd") > 0).alias("late_months"),
    )
    return per_loan.groupBy("sk_id_curr").agg(
        count("*").alias("loans"),
        count_if("is_active").alias("active_loans"),
        count_if("is_completed").alias("completed_loans"),
        snap_to_zero(avg("progress"), 1e-12).alias("mean_progress"),
        snap_to_zero(avg("pending"), 1e-12).alias("mean_pending"),
        safe_divide(F.sum("late_months"), F.sum("months")).alias("late_month_rate"),
    )


def risk_by_status(panel: DataFrame) -> DataFrame:
    """Aggregate arrears metrics by contract status. Metrics based on `sk_dpd_def` ignore small debts."""
    return panel.groupBy("name_contract_status").agg(
        count("*").alias("credit_months"),
        count_distinct("sk_id_prev").alias("credits"),
        fraction_of_rows(col("sk_dpd") > 0).alias("late_rate"),
        fraction_of_rows(col("sk_dpd_def") > 0).alias("material_late_rate"),
        avg("sk_dpd").alias("mean_dpd"),
        F.max("sk_dpd").alias("max_dpd"),
        avg("sk_dpd_def").alias("mean_dpd_def"),
        F.max("sk_dpd_def").alias("max_dpd_def"),
    )
