"""Credit history risk indicators at the payment, credit or customer level."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from creditlake.functions.credit import delinquency_level
from creditlake.functions.frames import union_with_label
from creditlake.operators import (
    applications,
    arrears,
    balances,
    bureau,
    debts,
    features,
    panels,
    payments,
)
from creditlake.sources.tables import read_table, read_tables, build_table_reports


def bureau_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate bureau credits, debt and arrears per customer."""
    return bureau.bureau_summary(read_table(spark, tables_dir, "bureau"))


def bureau_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum bureau credit and debt in the base currency, by product and status."""
    return bureau.exposure(
        *read_tables(spark, tables_dir, ["bureau", "currency_rates"]).values()
    )


def delinquency_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute delinquency frequency, severity and duration for each bureau credit."""
    return bureau.delinquency_history(read_table(spark, tables_dir, "bureau_balance"))


def customer_delinquency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate monthly bureau delinquency to the customer level."""
    return bureau.customer_delinquency(
        *read_tables(spark, tables_dir, ["bureau", "bureau_balance"]).values()
    )


def status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count month-over-month status transitions for bureau credits, cards and loans."""
    transitions = partial(panels.status_transitions, month="months_balance")
    contract_transitions = partial(
        transitions, credit="sk_id_prev", status="name_contract_status"
    )
    reports = {
        "bureau_balance": partial(transitions, credit="sk_id_bureau", status="status"),
        "credit_card_balance": contract_transitions,
        "pos_cash_balance": contract_transitions,
    }
    return build_table_reports(spark, tables_dir, reports)


def application_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise the decisions, amounts and recency of each customer's previous applications."""
    return applications.application_history(
        read_table(spark, tables_dir, "previous_application")
    )


def application_cadence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the days elapsed and change in amount between each customer's consecutive applications."""
    return applications.application_cadence(
        read_table(spark, tables_dir, "previous_application")
    )


def product_preference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each customer's applications by product and identify the most frequent product."""
    return applications.product_preference(
        read_table(spark, tables_dir, "previous_application")
    )


def decision_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the approval rate and rank rejection reasons for each sales channel and client type."""
    applications_df = read_table(spark, tables_dir, "previous_application")
    return applications.decision_breakdown(
        applications_df, by=["channel_type", "name_client_type"]
    )


def payment_timeliness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each payment as early, on time, late or unrecorded."""
    return payments.payment_timeliness(
        read_table(spark, tables_dir, "installments_payments")
    ).select(
        "sk_id_prev",
        "sk_id_curr",
        "num_instalment_version",
        "num_instalment_number",
        "amt_payment",
        "delay_days",
        "days_late",
        "days_early",
        "timeliness",
    )


def settle_instalments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate payments per instalment and derive its settlement status."""
    return payments.settle_instalments(
        read_table(spark, tables_dir, "installments_payments")
    )


def payment_behaviour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise payment completeness and timeliness per customer."""
    return payments.payment_behaviour(
        read_table(spark, tables_dir, "installments_payments")
    )


def card_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise credit card utilisation, debt, repayments and arrears per customer."""
    return balances.card_utilisation(
        read_table(spark, tables_dir, "credit_card_balance")
    )


def drawing_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each customer's card drawings into cash, purchases and other use."""
    return balances.drawing_mix(read_table(spark, tables_dir, "credit_card_balance"))


def loan_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each customer's repayment progress on point-of-sale and cash loans."""
    return balances.loan_progress(read_table(spark, tables_dir, "pos_cash_balance"))


def card_balance_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the three-month rolling mean, running maximum and overall slope of each card's balance."""
    cards_df = read_table(spark, tables_dir, "credit_card_balance")
    return panels.monthly_trend(
        cards_df, "sk_id_prev", "months_balance", "amt_balance", span=3
    )


def risk_by_contract_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute arrears metrics by contract status for cards and loans."""
    table_names = ("credit_card_balance", "pos_cash_balance")
    return build_table_reports(
        spark, tables_dir, dict.fromkeys(table_names, balances.risk_by_status)
    )


def credit_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join each previous application to its payment, card balance and loan balance aggregates."""
    table_names = (
        "previous_application",
        "installments_payments",
        "credit_card_balance",
        "pos_cash_balance",
    )
    return features.credit_history(
        *read_tables(spark, tables_dir, table_names).values()
    )


def recent_arrears(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each customer's arrears over the last 3, 6 and 12 months with their earlier history.

    The latest `months_balance` is 0 for bureau data and -1 for cards and loans.
    """
    tables = read_tables(
        spark,
        tables_dir,
        ["bureau", "bureau_balance", "pos_cash_balance", "credit_card_balance"],
    )
    customer_lookup_df = tables.pop("bureau").select("sk_id_bureau", "sk_id_curr")
    month = col("months_balance")
    bureau_df = arrears.arrears_windows(
        tables.pop("bureau_balance"), ["sk_id_bureau"], -month, delinquency_level()
    )
    arrears_dfs = {
        "bureau_balance": bureau_df.join(customer_lookup_df, "sk_id_bureau")
    } | {
        name: arrears.arrears_windows(
            balance_df, ["sk_id_curr", "sk_id_prev"], -1 - month, col("sk_dpd")
        )
        for name, balance_df in tables.items()
    }
    return union_with_label(
        {name: arrears.recent_arrears(df) for name, df in arrears_dfs.items()},
        "table_name",
    )


def customer_debt_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum each applicant's bureau, card and loan debt, and count credits that cannot be valued."""
    names = "application_train bureau currency_rates credit_card_balance pos_cash_balance installments_payments"
    applicants_df, bureau_df, rates_df, cards_df, loans_df, payments_df = read_tables(
        spark, tables_dir, names.split()
    ).values()
    debt_dfs = {
        "outside_debt": debts.external_debts(bureau_df, rates_df),
        "card_debt": debts.card_debts(cards_df),
        "loan_debt": debts.loan_debts(loans_df, payments_df),
    }
    return debts.debt_profile(applicants_df, debt_dfs)
