"""Data quality checks for the source tables: keys, referential integrity, domains, consistency and timeliness."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from creditlake.functions.credit import BUREAU_STATUSES, CONTRACT_TYPES
from creditlake.functions.frames import union_all, union_with_label
from creditlake.functions.parsing import iso_date, month_index, month_start
from creditlake.operators import quality
from creditlake.operators.quality import not_above, null_together, one_of, within
from creditlake.operators.silver import PASSING_PAYMENT_VERDICTS, validate_payments
from creditlake.schemas import HISTORY_TABLES, INSTALMENT_KEY, KEYS, LIFE_CYCLE_DAYS
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table, read_tables, build_table_reports

_CONTRACT_TABLES = ("installments_payments", "credit_card_balance", "pos_cash_balance")

# Maps each parent table to the tables that reference it by foreign key.
CHILD_TABLES = {
    "application_train": ("bureau", "previous_application", *_CONTRACT_TABLES),
    "previous_application": _CONTRACT_TABLES,
    "bureau": ("bureau_balance",),
}


def check_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that each table's declared or candidate key is non-null and unique."""
    checks = {
        table: partial(quality.check_key, keys=keys) for table, keys in KEYS.items()
    }
    return build_table_reports(spark, tables_dir, checks)


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count orphans and unreferenced parent rows for each foreign key between the credit-history tables."""
    tables = read_tables(spark, tables_dir, HISTORY_TABLES)

    def check_child_tables(parent: str) -> DataFrame:
        children = {child: tables[child] for child in CHILD_TABLES[parent]}
        return quality.check_references(tables[parent], KEYS[parent][0], children)

    report = union_with_label(
        {parent: check_child_tables(parent) for parent in CHILD_TABLES}, "parent_table"
    )
    return report.select(
        "child_table", *(name for name in report.columns if name != "child_table")
    )


def _check_rules(
    spark: SparkSession, tables_dir: str, rules: dict[str, dict[str, quality.Rule]]
) -> DataFrame:
    checks = {
        table: partial(quality.check_rules, rules=table_rules)
        for table, table_rules in rules.items()
    }
    return build_table_reports(spark, tables_dir, checks)


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count values outside each column's allowed set or range."""
    domains = {
        "application_train": {"target": one_of("target", 0, 1)},
        "bureau": {
            "credit_active": one_of(
                "credit_active", "Active", "Closed", "Sold", "Bad debt"
            ),
            "amt_credit_sum_debt": within("amt_credit_sum_debt", low=0),
        },
        "bureau_balance": {
            "status": one_of("status", *BUREAU_STATUSES),
            "months_balance": within("months_balance", high=0),
        },
        "previous_application": {
            "name_contract_status": one_of(
                "name_contract_status",
                "Approved",
                "Canceled",
                "Refused",
                "Unused offer",
            ),
            "name_contract_type": one_of("name_contract_type", *CONTRACT_TYPES),
            "amt_down_payment": within("amt_down_payment", low=0),
        },
        "installments_payments": {"amt_payment": within("amt_payment", low=0)},
        "accepted_loans": {"dti": within("dti", 0, 100)},
        "rejected_applications": {"risk_score": within("risk_score", 300, 850)},
    }
    return _check_rules(spark, tables_dir, domains).withColumnRenamed(
        "rule_name", "column_name"
    )


def check_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count consistency violations across columns and across payments for the same instalment."""
    rules = {
        "installments_payments": {
            "payment_pair": null_together("days_entry_payment", "amt_payment")
        },
        "pos_cash_balance": {
            "count_pair": null_together("cnt_instalment", "cnt_instalment_future"),
            "pending_within_term": not_above("cnt_instalment_future", "cnt_instalment"),
        },
        "previous_application": {
            "life_cycle": null_together(*LIFE_CYCLE_DAYS),
            "due_order": not_above("days_first_due", "days_last_due"),
        },
        "credit_card_balance": {"dpd_order": not_above("sk_dpd_def", "sk_dpd")},
        "accepted_loans": {
            "funded_within_request": not_above("funded_amnt", "loan_amnt"),
            "score_order": not_above("fico_range_low", "fico_range_high"),
        },
    }
    payments = read_table(spark, tables_dir, "installments_payments")
    amount_due_report = quality.check_single_value(
        payments, INSTALMENT_KEY, "amt_instalment", "one_amount_due"
    )
    return union_all(
        [_check_rules(spark, tables_dir, rules).drop("table_name"), amount_due_report]
    )


def classify_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify nulls as expected (the column does not apply to the row) or unexpected."""
    contract_status = col("name_contract_status")
    is_joint = col("application_type") == "Joint"
    conditions = {
        "bureau": {"days_enddate_fact": col("credit_active") == "Closed"},
        "previous_application": {
            "code_reject_reason": contract_status == "Refused",
            "days_first_due": contract_status == "Approved",
            "amt_down_payment": col("name_contract_type") == "Consumer loans",
        },
        "accepted_loans": {
            "hardship_reason": col("hardship_flag") == "Y",
            "settlement_amount": col("debt_settlement_flag") == "Y",
            "annual_inc_joint": is_joint,
            "dti_joint": is_joint,
            "annual_inc": lit(True),
        },
    }
    checks = {
        table: partial(quality.classify_nulls, applies_when=rules)
        for table, rules in conditions.items()
    }
    return build_table_reports(spark, tables_dir, checks)


def check_month_continuity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List credits with missing or duplicate months in their history."""
    panel_keys = {
        "bureau_balance": ("sk_id_bureau", "months_balance"),
        "credit_card_balance": ("sk_id_prev", "months_balance"),
        "pos_cash_balance": ("sk_id_prev", "months_balance"),
        "loan_snapshots": ("loan_id", month_index("snapshot_date")),
    }
    checks = {
        table: partial(quality.check_continuity, credit=id_col, month=month_col)
        for table, (id_col, month_col) in panel_keys.items()
    }
    return build_table_reports(spark, tables_dir, checks)


def check_freshness(
    spark: SparkSession,
    tables_dir: str,
    as_of: date = date(2019, 4, 15),
    max_age_days: int = 90,
) -> DataFrame:
    """Check that each dated source has a row no older than `max_age_days` on the `as_of` date."""
    date_cols = {
        "accepted_loans": month_start("issue_d"),
        "rejected_applications": iso_date("application_date"),
        "loan_snapshots": "loaded_at",
        "landing_files": "arrived_at",
    }
    checks = {
        table: partial(
            quality.check_freshness,
            dated=date_col,
            as_of=as_of,
            max_age_days=max_age_days,
        )
        for table, date_col in date_cols.items()
    }
    return build_table_reports(spark, tables_dir, checks)


def payments_quality_gate(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Route payments to Silver or quarantine, reconcile row counts with the source, and return totals by verdict."""
    lake = Lake(spark, lake_dir)
    tables = {
        layer: f"{layer}/installments_payments" for layer in ("silver", "quarantine")
    }
    payments = read_table(spark, tables_dir, "installments_payments")
    validated_df = validate_payments(
        payments, read_table(spark, tables_dir, "previous_application")
    )
    with lake.release() as release:
        is_valid = col("verdict").isin(*PASSING_PAYMENT_VERDICTS)
        release.write_split(
            validated_df, is_valid, tables["silver"], tables["quarantine"]
        )
        rows_written = sum(release.row_counts().values())
        quality.require_equal(
            "payments in Silver and quarantine", payments.count(), rows_written
        )
    return (
        union_with_label(
            {layer: lake.read(table) for layer, table in tables.items()}, "destination"
        )
        .groupBy("verdict", "destination")
        .agg(
            count("*").alias("row_count"),
            count_if("is_orphan").alias("orphan_rows"),
            F.sum("amt_payment").alias("paid_total"),
        )
    )
