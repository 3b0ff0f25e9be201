"""Wide feature tables built from the credit history tables.

Each table is aggregated to one row per key before joining. This prevents join fan-out, removes skew
from hot keys, and lets the joins reuse the partitioning produced by the aggregations.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by

from creditlake.functions.credit import paid_late
from creditlake.functions.numbers import fraction_of_non_null
from creditlake.operators.applications import application_history
from creditlake.operators.balances import card_utilisation, loan_progress
from creditlake.operators.bureau import bureau_summary, customer_delinquency
from creditlake.schemas import INSTALMENT_KEY

HISTORY_FEATURES = (
    "bureau_credits",
    "debt_ratio",
    "bureau_late_rate",
    "earlier_applications",
    "refusal_rate",
    "instalments",
    "instalment_late_rate",
    "total_paid",
    "mean_utilisation",
    "card_late_rate",
    "pos_loans",
    "pos_late_rate",
)


def join_summaries(
    base_df: DataFrame, join_key: str, *summary_dfs: DataFrame
) -> DataFrame:
    """Left-join each summary to `base_df`. All inputs must have one row per join key."""
    return reduce(
        lambda acc, summary_df: acc.join(summary_df, join_key, "left"),
        summary_dfs,
        base_df,
    )


def credit_history(
    previous_df: DataFrame,
    payments_df: DataFrame,
    cards_df: DataFrame,
    loans_df: DataFrame,
) -> DataFrame:
    """Join each previous application to aggregates of its payments and monthly card and loan balances."""
    return join_summaries(
        previous_df.select("sk_id_prev", "sk_id_curr", "name_contract_status"),
        "sk_id_prev",
        payments_df.groupBy("sk_id_prev").agg(
            count("*").alias("payment_rows"),
            F.sum("amt_payment").alias("total_paid"),
            count_if(paid_late()).alias("late_payments"),
        ),
        cards_df.groupBy("sk_id_prev").agg(
            count("*").alias("card_months"),
            F.max("amt_balance").alias("peak_balance"),
            F.max("sk_dpd").alias("card_max_dpd"),
        ),
        loans_df.groupBy("sk_id_prev").agg(
            count("*").alias("pos_months"),
            F.max("sk_dpd").alias("pos_max_dpd"),
            max_by("cnt_instalment_future", "months_balance").alias("instalments_left"),
        ),
    ).fillna(0, ["payment_rows", "late_payments", "card_months", "pos_months"])


def _instalment_features(payments_df: DataFrame) -> DataFrame:
    instalments_df = payments_df.groupBy("sk_id_curr", *INSTALMENT_KEY).agg(
        (F.max("days_entry_payment") > F.max("days_instalment")).alias("is_late"),
        F.sum("amt_payment").alias("paid"),
    )
    return instalments_df.groupBy("sk_id_curr").agg(
        count("*").alias("instalments"),
        fraction_of_non_null(col("is_late")).alias("instalment_late_rate"),
        F.sum("paid").alias("total_paid"),
    )


def customer_features(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add `HISTORY_FEATURES` to the current applications, given the seven source tables keyed by name.

    If a customer has no rows in a history table, its counts are 0 and its rates and amounts are null.
    """
    bureau_df = tables["bureau"]

    def select_features(summary_df: DataFrame, **features: str) -> DataFrame:
        return summary_df.select(
            "sk_id_curr",
            *(col(source).alias(name) for name, source in features.items())
        )

    return join_summaries(
        tables["application_train"],
        "sk_id_curr",
        select_features(
            bureau_summary(bureau_df), bureau_credits="credits", debt_ratio="debt_ratio"
        ),
        select_features(
            customer_delinquency(bureau_df, tables["bureau_balance"]),
            bureau_late_rate="late_rate",
        ),
        select_features(
            application_history(tables["previous_application"]),
            earlier_applications="applications",
            refusal_rate="refusal_rate",
        ),
        _instalment_features(tables["installments_payments"]),
        select_features(
            card_utilisation(tables["credit_card_balance"]),
            mean_utilisation="mean_utilisation",
            card_late_rate="late_month_rate",
        ),
        select_features(
            loan_progress(tables["pos_cash_balance"]),
            pos_loans="loans",
            pos_late_rate="late_month_rate",
        ),
    ).fillna(0, ["bureau_credits", "earlier_applications", "instalments", "pos_loans"])
