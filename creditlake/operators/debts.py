"""Applicants' outstanding debt at other lenders and on this lender's cards and loans.

Each debt source returns one row per active credit, with the customer id and `debt`, which is null if it cannot be
valued. Debts are aggregated per customer before the join to applications, so hot keys do not skew the join.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, struct, when

from creditlake.functions.frames import union_with_label
from creditlake.functions.numbers import clip_at_zero, safe_divide
from creditlake.operators.joins import lookup

# Contract statuses in which a card or loan can have an outstanding balance.
ACTIVE_STATUSES = ("Active", "Demand")

_CREDIT_KEYS = ["sk_id_curr", "sk_id_prev"]


def external_debts(bureau: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Return the debt, in the base currency, on each credit at another lender that is not marked as closed."""
    active_df = lookup(
        bureau.filter(~col("credit_active").eqNullSafe("Closed")),
        exchange_rates,
        ["credit_currency"],
    )
    return active_df.select(
        "sk_id_curr", (col("amt_credit_sum_debt") * col("rate_to_base")).alias("debt")
    )


def _get_active_credits(panel: DataFrame, value_column: str) -> DataFrame:
    """Return the credits that are active in their latest month, with that month's `value_column`."""
    is_active = max_by(
        col("name_contract_status").isin(*ACTIVE_STATUSES), "months_balance"
    )
    latest = panel.groupBy(*_CREDIT_KEYS).agg(
        is_active.alias("is_live"),
        max_by(value_column, "months_balance").alias(value_column),
    )
    return latest.filter("is_live")


def card_debts(cards: DataFrame) -> DataFrame:
    """Return the total receivable on each active card."""
    return _get_active_credits(cards, "amt_total_receivable").selectExpr(
        "sk_id_curr", "amt_total_receivable AS debt"
    )


def loan_debts(loans: DataFrame, payments: DataFrame) -> DataFrame:
    """Estimate each active loan's debt as remaining instalments times the amount of its highest-numbered instalment."""
    latest = payments.groupBy(*_CREDIT_KEYS).agg(
        F.max(struct("num_instalment_number", "amt_instalment")).alias("latest")
    )
    active_df = _get_active_credits(loans, "cnt_instalment_future").join(
        latest, _CREDIT_KEYS, "left"
    )
    return active_df.select(
        "sk_id_curr",
        (col("cnt_instalment_future") * col("latest.amt_instalment")).alias("debt"),
    )


def debt_profile(applications: DataFrame, debts: Mapping[str, DataFrame]) -> DataFrame:
    """Compute active and unvalued credit counts, debt by type, total debt and debt-to-income ratio per application.

    Negative debts are clipped to 0, so an overpaid card does not offset other debt.
    """
    outstanding = clip_at_zero(col("debt"))
    totals = (
        union_with_label(debts, "kind")
        .groupBy("sk_id_curr")
        .agg(
            count("*").alias("live_credits"),
            count_if(outstanding.isNull()).alias("unvalued_credits"),
            *(
                F.sum(when(col("kind") == debt_type, outstanding)).alias(debt_type)
                for debt_type in debts
            ),
        )
    )
    total_debt = sum(map(col, debts))
    income = col("amt_income_total")
    debt_to_income = when(income > 0, safe_divide(total_debt, income))
    return (
        applications.join(totals, "sk_id_curr", "left")
        .fillna(0, totals.columns[1:])
        .select(
            *totals.columns,
            total_debt.alias("total_debt"),
            debt_to_income.alias("debt_to_income"),
        )
    )
