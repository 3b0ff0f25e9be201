"""DuckDB reference queries for the Gold jobs. Implementation-defined surrogate keys are omitted."""

from creditlake.plans.common_sql import (
    IS_BAD,
    LATE_LEVEL,
    LOANS,
    iso_date,
    month_start,
    union_all,
)

CALENDAR = f"""
WITH dates AS (
    SELECT {iso_date("application_date")} AS day FROM rejected_applications
    UNION ALL SELECT {month_start("issue_d")} FROM accepted_loans
)
SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS calendar_date, year(day)::INT AS year_no,
    quarter(day)::INT AS quarter_no, month(day)::INT AS month_no, day(day)::INT AS day_no,
    isodow(day)::INT AS weekday_no, day(day + 1) = 1 AS is_month_end
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM dates)
"""

LOAN_MART = f"""
SELECT id, coalesce(strftime({month_start("issue_d")}, '%Y%m')::INT, -1) AS month_key, addr_state, zip_code,
    grade, sub_grade, term, purpose, funded_amnt, total_pymnt,
    if({IS_BAD}, coalesce(recoveries, 0) - coalesce(collection_recovery_fee, 0), NULL) AS net_recovered
FROM {LOANS}
"""

REJECTION_MART = f"""
SELECT year({iso_date("application_date")})::INT AS application_year, state, employment_length,
    CASE WHEN risk_score >= 700 THEN 'high' WHEN risk_score >= 600 THEN 'medium'
        WHEN risk_score < 600 THEN 'low' END AS score_band,
    count(*) AS applications, count(DISTINCT zip_code) AS zip_areas, sum(amount_requested) AS amount_total
FROM rejected_applications GROUP BY 1, 2, 3, 4
"""

CREDIT_HISTORY_MART = union_all(
    f"""SELECT '{source.split()[0]}' AS fact_name, a.sk_id_curr IS NOT NULL AS known_customer, income_type,
        count(*) AS fact_rows, sum(coalesce(measure, 0))::DOUBLE AS measure_total
    FROM (SELECT sk_id_curr, {measure} AS measure FROM {source}) f
    LEFT JOIN application_train a ON f.sk_id_curr = a.sk_id_curr
    GROUP BY 2, 3"""
    for source, measure in {
        "application_train": "amt_credit",
        "bureau": "amt_credit_sum",
        "bureau_balance LEFT JOIN bureau USING (sk_id_bureau)": "(status SIMILAR TO '[1-5]')::INT",
        "previous_application": "amt_credit",
        "installments_payments": "amt_payment",
        "credit_card_balance": "amt_balance",
        "pos_cash_balance": "cnt_instalment_future",
    }.items()
)

LOAN_VERSIONS = """
WITH corrected AS (
    SELECT * FROM loan_snapshots
    QUALIFY row_number() OVER (PARTITION BY loan_id, snapshot_date ORDER BY loaded_at DESC) = 1
), starts AS (
    SELECT * FROM corrected WINDOW own AS (PARTITION BY loan_id ORDER BY snapshot_date)
    QUALIFY row_number() OVER own = 1 OR loan_status IS DISTINCT FROM lag(loan_status) OVER own
        OR grade IS DISTINCT FROM lag(grade) OVER own
)
SELECT loan_id, (row_number() OVER own)::INT AS version_no, loan_status, grade, snapshot_date AS valid_from,
    lead(snapshot_date) OVER own AS valid_to, valid_to IS NULL AS is_current
FROM starts WINDOW own AS (PARTITION BY loan_id ORDER BY snapshot_date)
"""


def _per_customer(agg_expr: str, table: str) -> str:
    return f"(SELECT {agg_expr} FROM {table} h WHERE h.sk_id_curr = a.sk_id_curr)"


_LATE_MONTHS = "avg(coalesce(sk_dpd > 0, false)::INT)"

CUSTOMER_FEATURES = f"""
WITH priced AS (SELECT * FROM bureau WHERE amt_credit_sum + amt_credit_sum_debt IS NOT NULL),
bureau_months AS (SELECT sk_id_curr, {LATE_LEVEL} AS level FROM bureau JOIN bureau_balance USING (sk_id_bureau)),
instalments AS (
    SELECT sk_id_curr, max(days_entry_payment) > max(days_instalment) AS late FROM installments_payments
    GROUP BY sk_id_curr, sk_id_prev, num_instalment_version, num_instalment_number
), limited AS (SELECT * FROM credit_card_balance WHERE amt_credit_limit_actual > 0)
SELECT sk_id_curr, target,
    {_per_customer("count(*)", "bureau")} AS bureau_credits,
    {_per_customer("sum(amt_credit_sum_debt) / nullif(sum(amt_credit_sum), 0)", "priced")} AS debt_ratio,
    {_per_customer("avg((level > 0)::INT)", "bureau_months")} AS bureau_late_rate,
    {_per_customer("count(*)", "previous_application")} AS earlier_applications,
    {_per_customer("avg(if(name_contract_status = 'Refused', 1, 0))", "previous_application")} AS refusal_rate,
    {_per_customer("count(*)", "instalments")} AS instalments,
    {_per_customer("avg(late::INT)", "instalments")} AS instalment_late_rate,
    {_per_customer("sum(amt_payment)", "installments_payments")} AS total_paid,
    {_per_customer("avg(amt_balance / amt_credit_limit_actual)", "limited")} AS mean_utilisation,
    {_per_customer(_LATE_MONTHS, "credit_card_balance")} AS card_late_rate,
    {_per_customer("count(DISTINCT sk_id_prev)", "pos_cash_balance")} AS pos_loans,
    {_per_customer(_LATE_MONTHS, "pos_cash_balance")} AS pos_late_rate
FROM application_train a
"""

DEFAULT_DATASET = """
WITH months AS (
    SELECT table_name, sk_id_prev, months_balance AS m, sk_id_curr, sk_dpd, name_contract_status,
        table_name || sk_id_prev AS credit
    FROM (
        SELECT 'credit_card_balance' AS table_name, * FROM credit_card_balance
        UNION ALL BY NAME SELECT 'pos_cash_balance' AS table_name, * FROM pos_cash_balance
    )
)
SELECT a.table_name, a.sk_id_prev, a.m AS months_balance, a.sk_id_curr, a.m - min(b.m) AS months_on_book,
    count(*) FILTER (b.m BETWEEN a.m - 5 AND a.m AND b.sk_dpd > 0) AS late_months,
    max(b.sk_dpd) FILTER (b.m BETWEEN a.m - 5 AND a.m) AS worst_dpd,
    (SELECT count(*) FROM months c WHERE c.sk_id_curr = a.sk_id_curr AND c.m BETWEEN a.m - 11 AND a.m AND c.sk_dpd > 0)
        AS customer_late_months,
    CASE WHEN bool_or(b.sk_dpd > 90 AND b.m <= a.m + 12) THEN 1
        WHEN bool_or(b.m >= a.m + 12 OR b.m >= a.m AND b.name_contract_status = 'Completed') THEN 0
    END AS defaults_within_year
FROM months a JOIN months b USING (credit)
GROUP BY 1, 2, 3, 4
HAVING count(*) FILTER (b.sk_dpd > 90 AND b.m <= a.m) = 0
"""
