"""DuckDB reference queries for the data quality checks."""

from creditlake.plans.common_sql import iso_date, month_start, union_all

_KEYS = {
    "application_train": "sk_id_curr",
    "bureau": "sk_id_bureau",
    "bureau_balance": "sk_id_bureau, months_balance",
    "previous_application": "sk_id_prev",
    "installments_payments": "sk_id_prev, num_instalment_version, num_instalment_number",
    "credit_card_balance": "sk_id_prev, months_balance",
    "pos_cash_balance": "sk_id_prev, months_balance",
    "accepted_loans": "id",
    "rejected_applications": "application_date, amount_requested, loan_title, state, zip_code",
    "loan_snapshots": "loan_id, snapshot_date",
}

KEY_CHECKS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
        count(*) FILTER ({key.replace(",", " IS NULL OR")} IS NULL) AS null_key_rows,
        count(*) FILTER (copy > 1) AS surplus_rows, count(*) FILTER (copy = 2) AS repeated_keys,
        null_key_rows = 0 AND surplus_rows = 0 AS passed
    FROM (SELECT *, row_number() OVER (PARTITION BY {key}) AS copy FROM {table})"""
    for table, key in _KEYS.items()
)

_CONTRACT_TABLES = ("installments_payments", "credit_card_balance", "pos_cash_balance")

REFERENCE_CHECKS = union_all(
    f"""SELECT '{child}' AS child_table, '{parent}' AS parent_table, coalesce(sum(n), 0)::BIGINT AS child_rows,
        coalesce(sum(n) FILTER (p.id IS NULL), 0)::BIGINT AS orphan_rows,
        count(*) FILTER (p.id IS NULL) AS orphan_keys, count(*) FILTER (n IS NULL) AS childless_parents,
        coalesce(max(n) FILTER (p.id IS NOT NULL), 0) AS max_children,
        if(max_children > 1, '1:N', '1:1') AS link_kind
    FROM (SELECT {_KEYS[parent]} AS id, count(*) AS n FROM {child} GROUP BY 1) c
    FULL JOIN (SELECT {_KEYS[parent]} AS id FROM {parent}) p ON c.id = p.id"""
    for child, parent in [
        *(
            (child, "application_train")
            for child in ("bureau", "previous_application", *_CONTRACT_TABLES)
        ),
        *((child, "previous_application") for child in _CONTRACT_TABLES),
        ("bureau_balance", "bureau"),
    ]
)

DOMAIN_CHECKS = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count({column}) AS checked,
        count(*) FILTER (NOT ({column} {constraint})) AS failed, failed = 0 AS passed FROM {table}"""
    for table, column, constraint in [
        ("application_train", "target", "IN (0, 1)"),
        ("bureau", "credit_active", "IN ('Active', 'Closed', 'Sold', 'Bad debt')"),
        ("bureau", "amt_credit_sum_debt", ">= 0"),
        ("bureau_balance", "status", "SIMILAR TO '[CX0-5]'"),
        ("bureau_balance", "months_balance", "<= 0"),
        (
            "previous_application",
            "name_contract_status",
            "SIMILAR TO 'Approved|Canceled|Refused|Unused offer'",
        ),
        (
            "previous_application",
            "name_contract_type",
            "SIMILAR TO '(Cash|Consumer|Revolving) loans'",
        ),
        ("previous_application", "amt_down_payment", ">= 0"),
        ("installments_payments", "amt_payment", ">= 0"),
        ("accepted_loans", "dti", "BETWEEN 0 AND 100"),
        ("rejected_applications", "risk_score", "BETWEEN 300 AND 850"),
    ]
)


def _partly_null(columns: str) -> str:
    return f"list_count([{columns}]) BETWEEN 1 AND {columns.count(',')}"


CONSISTENCY_CHECKS = union_all(
    f"""SELECT '{rule}' AS rule_name, count({violation}) AS checked, count(*) FILTER ({violation}) AS failed,
        failed = 0 AS passed FROM {source}"""
    for rule, source, violation in [
        (
            "payment_pair",
            "installments_payments",
            _partly_null("days_entry_payment, amt_payment"),
        ),
        (
            "count_pair",
            "pos_cash_balance",
            _partly_null("cnt_instalment, cnt_instalment_future"),
        ),
        (
            "life_cycle",
            "previous_application",
            _partly_null(
                "days_first_drawing, days_first_due, days_last_due_1st_version, days_last_due, days_termination"
            ),
        ),
        ("due_order", "previous_application", "days_first_due > days_last_due"),
        (
            "pending_within_term",
            "pos_cash_balance",
            "cnt_instalment_future > cnt_instalment",
        ),
        ("dpd_order", "credit_card_balance", "sk_dpd_def > sk_dpd"),
        ("funded_within_request", "accepted_loans", "funded_amnt > loan_amnt"),
        ("score_order", "accepted_loans", "fico_range_low > fico_range_high"),
        (
            "one_amount_due",
            f"""(SELECT count(DISTINCT amt_instalment) AS amounts FROM installments_payments
                GROUP BY {_KEYS["installments_payments"]})""",
            "amounts > 1",
        ),
    ]
)

NULL_CLASSES = union_all(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) FILTER ({applies_when}) AS applicable_rows,
        count(*) FILTER ({applies_when} AND {column} IS NULL) AS unexpected_nulls,
        count(*) - count({column}) - unexpected_nulls AS expected_nulls FROM {table}"""
    for table, column, applies_when in [
        ("bureau", "days_enddate_fact", "credit_active = 'Closed'"),
        (
            "previous_application",
            "code_reject_reason",
            "name_contract_status = 'Refused'",
        ),
        ("previous_application", "days_first_due", "name_contract_status = 'Approved'"),
        (
            "previous_application",
            "amt_down_payment",
            "name_contract_type = 'Consumer loans'",
        ),
        ("accepted_loans", "hardship_reason", "hardship_flag = 'Y'"),
        ("accepted_loans", "settlement_amount", "debt_settlement_flag = 'Y'"),
        ("accepted_loans", "annual_inc_joint", "application_type = 'Joint'"),
        ("accepted_loans", "dti_joint", "application_type = 'Joint'"),
        ("accepted_loans", "annual_inc", "true"),
    ]
)

MONTH_GAPS = union_all(
    f"""SELECT '{table}' AS table_name, credit::VARCHAR AS credit_id, count(DISTINCT month) AS observed_months,
        sum(gap)::BIGINT AS missing_months, count(*) FILTER (gap > 0) AS gaps, max(gap) AS longest_gap,
        count(*) - observed_months AS surplus_rows
    FROM (
        SELECT *, greatest(month - lag(month) OVER (PARTITION BY credit ORDER BY month) - 1, 0) AS gap
        FROM (SELECT {id_col} AS credit, {month_expr} AS month FROM {table})
    )
    GROUP BY credit HAVING missing_months > 0 OR surplus_rows > 0"""
    for table, id_col, month_expr in [
        ("bureau_balance", "sk_id_bureau", "months_balance"),
        ("credit_card_balance", "sk_id_prev", "months_balance"),
        ("pos_cash_balance", "sk_id_prev", "months_balance"),
        (
            "loan_snapshots",
            "loan_id",
            "datediff('month', DATE '2000-01-01', snapshot_date)",
        ),
    ]
)

FRESHNESS = union_all(
    f"""SELECT '{table}' AS table_name, count(*) - count(day) AS undated_rows,
        count(*) FILTER (day > DATE '2019-04-15') AS future_rows,
        max(day) FILTER (day <= DATE '2019-04-15') AS newest_date,
        (DATE '2019-04-15' - newest_date)::INT AS age_days, coalesce(age_days <= 90, false) AS is_fresh
    FROM (SELECT {date_expr} AS day FROM {table})"""
    for table, date_expr in [
        ("accepted_loans", month_start("issue_d")),
        ("rejected_applications", iso_date("application_date")),
        ("loan_snapshots", "loaded_at::DATE"),
        ("landing_files", "arrived_at::DATE"),
    ]
)

PAYMENT_VERDICTS = """
SELECT verdict, if(verdict IN ('pending', 'accepted'), 'silver', 'quarantine') AS destination,
    count(*) AS row_count, count(*) FILTER (is_orphan) AS orphan_rows, sum(amt_payment) AS paid_total
FROM (
    SELECT amt_payment, p.sk_id_prev IS NULL AS is_orphan,
        CASE WHEN days_instalment IS NULL OR amt_instalment IS NULL THEN 'no_schedule'
            WHEN list_count([days_entry_payment, amt_payment]) = 1 THEN 'half_recorded'
            WHEN least(amt_payment, amt_instalment) < 0 THEN 'negative_amount'
            WHEN p.sk_id_curr <> i.sk_id_curr THEN 'wrong_customer'
            WHEN days_entry_payment IS NULL AND amt_payment IS NULL THEN 'pending'
            ELSE 'accepted' END AS verdict
    FROM installments_payments i LEFT JOIN previous_application p ON i.sk_id_prev = p.sk_id_prev
)
GROUP BY verdict
"""
