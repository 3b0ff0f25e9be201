"""DuckDB reference queries for the credit history jobs."""

from creditlake.plans.common_sql import LATE_LEVEL, money, union_all

BUREAU_SUMMARY = """
SELECT sk_id_curr, count(*) AS credits, count(*) FILTER (credit_active = 'Active') AS active_credits,
    count(*) FILTER (credit_active = 'Closed') AS closed_credits, sum(amt_credit_sum) AS total_credit,
    sum(amt_credit_sum_debt) AS total_debt, max(credit_day_overdue) AS worst_days_overdue,
    count(*) - count(amt_credit_sum_debt) AS unknown_debt_credits,
    sum(amt_credit_sum_debt) FILTER (amt_credit_sum IS NOT NULL)
        / nullif(sum(amt_credit_sum) FILTER (amt_credit_sum_debt IS NOT NULL), 0) AS debt_ratio
FROM bureau GROUP BY 1
"""

BUREAU_EXPOSURE = """
SELECT CASE grouping(credit_type, credit_active) WHEN 0 THEN 'detail' WHEN 1 THEN 'type' ELSE 'total' END
        AS grain,
    credit_type, credit_active, count(*) AS credits, count(*) - count(rate_to_base) AS unconverted_credits,
    sum(amt_credit_sum * rate_to_base) AS credit_base, sum(amt_credit_sum_debt * rate_to_base) AS debt_base
FROM bureau LEFT JOIN currency_rates USING (credit_currency)
GROUP BY ROLLUP (credit_type, credit_active)
"""

_LEVELS = f"(SELECT *, {LATE_LEVEL} AS level FROM bureau_balance)"
_ARREARS_AGGREGATES = """count(months_balance) AS months_observed, count(*) FILTER (level > 0) AS months_late,
    max(level) AS worst_level, avg((level > 0)::INT) AS late_rate, avg((level = 0)::INT) AS on_time_rate"""

DELINQUENCY_HISTORY = f"""
WITH RECURSIVE late AS (SELECT sk_id_bureau, months_balance FROM {_LEVELS} WHERE level > 0),
runs AS (
    SELECT *, 1::BIGINT AS months FROM late
    UNION ALL
    SELECT late.*, months + 1 FROM runs JOIN late
        ON late.sk_id_bureau = runs.sk_id_bureau AND late.months_balance = runs.months_balance + 1
)
SELECT sk_id_bureau, {_ARREARS_AGGREGATES}, coalesce(max(longest), 0) AS longest_late_run
FROM {_LEVELS} LEFT JOIN (SELECT sk_id_bureau, max(months) AS longest FROM runs GROUP BY 1) USING (sk_id_bureau)
GROUP BY 1
"""

CUSTOMER_DELINQUENCY = f"""
SELECT sk_id_curr, count(DISTINCT sk_id_bureau) AS credits,
    count(DISTINCT sk_id_bureau) FILTER (months_balance IS NOT NULL) AS credits_with_history,
    count(DISTINCT sk_id_bureau) FILTER (level > 0) AS credits_ever_late, {_ARREARS_AGGREGATES}
FROM bureau LEFT JOIN {_LEVELS} USING (sk_id_bureau)
GROUP BY 1
"""

STATUS_TRANSITIONS = union_all(
    f"""SELECT '{table}' AS table_name, a.{status_col} AS from_status, b.{status_col} AS to_status, count(*) AS moves,
        count(*) / sum(count(*)) OVER (PARTITION BY a.{status_col}) AS move_share
    FROM {table} a JOIN {table} b ON a.{join_key} = b.{join_key} AND a.months_balance + 1 = b.months_balance
    WHERE a.{status_col} IS NOT NULL AND b.{status_col} IS NOT NULL
    GROUP BY a.{status_col}, b.{status_col}"""
    for table, join_key, status_col in [
        ("bureau_balance", "sk_id_bureau", "status"),
        ("credit_card_balance", "sk_id_prev", "name_contract_status"),
        ("pos_cash_balance", "sk_id_prev", "name_contract_status"),
    ]
)

APPLICATION_HISTORY = """
SELECT sk_id_curr, count(*) AS applications,
    count(*) FILTER (name_contract_status = 'Approved') AS approved,
    count(*) FILTER (name_contract_status = 'Refused') AS refused,
    count(*) FILTER (name_contract_status = 'Canceled') AS canceled,
    approved / applications AS approval_rate, refused / applications AS refusal_rate,
    canceled / applications AS cancel_rate, avg(amt_application) AS mean_asked,
    avg(amt_credit) FILTER (name_contract_status = 'Approved') AS mean_granted,
    -max(days_decision) AS days_since_last
FROM previous_application GROUP BY 1
"""

APPLICATION_CADENCE = """
SELECT sk_id_prev, sk_id_curr, row_number() OVER own AS application_no,
    days_decision - lag(days_decision) OVER own AS days_since_previous,
    amt_application - lag(amt_application) OVER own AS amount_change
FROM previous_application WHERE days_decision IS NOT NULL
WINDOW own AS (PARTITION BY sk_id_curr ORDER BY days_decision, sk_id_prev)
"""

PRODUCT_PREFERENCE = """
SELECT sk_id_curr, count(*) FILTER (name_contract_type = 'Cash loans') AS cash_loans,
    count(*) FILTER (name_contract_type = 'Consumer loans') AS consumer_loans,
    count(*) FILTER (name_contract_type = 'Revolving loans') AS revolving_loans,
    count(*) - cash_loans - consumer_loans - revolving_loans AS other_loans,
    CASE greatest(cash_loans, consumer_loans, revolving_loans) WHEN 0 THEN NULL
        WHEN cash_loans THEN 'Cash loans' WHEN consumer_loans THEN 'Consumer loans'
        ELSE 'Revolving loans' END AS preferred_type
FROM previous_application GROUP BY 1
"""

DECISION_BREAKDOWN = union_all(
    f"""SELECT '{segment_col}' AS segment_by, s.segment, reason, applications, approval_rate,
        coalesce(refusals, 0) AS refusals, reason_rank
    FROM (
        SELECT {segment_col} AS segment, count(*) AS applications,
            count(*) FILTER (name_contract_status = 'Approved') / count(*) AS approval_rate
        FROM previous_application GROUP BY 1
    ) s LEFT JOIN (
        SELECT {segment_col} AS segment, coalesce(code_reject_reason, 'unstated') AS reason, count(*) AS refusals,
            (dense_rank() OVER (PARTITION BY {segment_col} ORDER BY count(*) DESC))::INT AS reason_rank
        FROM previous_application WHERE name_contract_status = 'Refused' GROUP BY 1, 2
    ) r ON s.segment IS NOT DISTINCT FROM r.segment"""
    for segment_col in ("channel_type", "name_client_type")
)

PAYMENT_TIMELINESS = """
SELECT sk_id_prev, sk_id_curr, num_instalment_version, num_instalment_number, amt_payment,
    days_entry_payment - days_instalment AS delay_days,
    (abs(delay_days) + delay_days) / 2 AS days_late, (abs(delay_days) - delay_days) / 2 AS days_early,
    CASE sign(delay_days) WHEN -1 THEN 'early' WHEN 0 THEN 'on_time' WHEN 1 THEN 'late'
        ELSE 'unrecorded' END AS timeliness
FROM installments_payments
"""

_INSTALMENT_COLUMNS = f"""sk_id_prev, num_instalment_version, num_instalment_number, count(amt_payment) AS payments,
    max(amt_instalment::DECIMAL(24, 3)) AS due, sum({money("amt_payment")}) AS paid,
    max(days_instalment) AS due_day, max(days_entry_payment) AS paid_day,
    if(paid_day < due_day, 0, paid_day - due_day) AS days_late"""

SETTLED_INSTALMENTS = f"""
SELECT sk_id_prev, num_instalment_version, num_instalment_number, payments, due::DOUBLE AS amount_due,
    paid::DOUBLE AS amount_paid, due_day, paid_day, days_late,
    CASE WHEN due IS NULL THEN 'unknown' WHEN paid = due THEN 'full' WHEN paid <= 0 THEN 'unpaid'
        WHEN paid < due THEN 'partial' ELSE 'overpaid' END AS settlement
FROM (SELECT {_INSTALMENT_COLUMNS} FROM installments_payments GROUP BY 1, 2, 3)
"""

PAYMENT_BEHAVIOUR = f"""
SELECT sk_id_curr, count(*) AS instalments, count(*) FILTER (paid > 0) AS instalments_paid,
    sum(paid)::DOUBLE AS total_paid, total_paid / instalments AS mean_paid, avg(days_late) AS mean_days_late,
    max(days_late) AS worst_days_late,
    count(*) FILTER (days_late > 0) / nullif(count(days_late), 0) AS late_rate,
    count(*) FILTER (days_late = 0 AND paid >= due) / instalments AS punctual_rate
FROM (SELECT sk_id_curr, {_INSTALMENT_COLUMNS} FROM installments_payments GROUP BY 1, 2, 3, 4)
GROUP BY 1
"""

CARD_UTILISATION = """
SELECT sk_id_curr, count(DISTINCT sk_id_prev) AS cards, count(*) AS card_months,
    avg(amt_balance / amt_credit_limit_actual) FILTER (amt_credit_limit_actual > 0) AS mean_utilisation,
    max(amt_balance / amt_credit_limit_actual) FILTER (amt_credit_limit_actual > 0) AS peak_utilisation,
    avg(amt_balance) AS mean_balance, avg(amt_total_receivable) AS mean_debt,
    max(amt_total_receivable) AS peak_debt,
    sum(amt_payment_current) FILTER (amt_balance IS NOT NULL)
        / nullif(sum(amt_balance) FILTER (amt_payment_current IS NOT NULL), 0) AS payment_ratio,
    count(*) FILTER (amt_payment_current > 0) / card_months AS paying_month_rate,
    count(*) FILTER (sk_dpd > 0) / card_months AS late_month_rate
FROM credit_card_balance GROUP BY 1
"""

DRAWING_MIX = f"""
SELECT sk_id_curr, total::DOUBLE AS total_drawn, atm / nullif(total_drawn, 0) AS atm_share,
    pos / nullif(total_drawn, 0) AS pos_share, (total - atm - pos) / nullif(total_drawn, 0) AS other_share
FROM (
    SELECT sk_id_curr, sum({money("amt_drawings_current")}) AS total,
        sum({money("amt_drawings_atm_current")}) AS atm, sum({money("amt_drawings_pos_current")}) AS pos
    FROM credit_card_balance GROUP BY 1
)
"""

LOAN_PROGRESS = """
SELECT sk_id_curr, count(*) FILTER (is_latest) AS loans,
    count(*) FILTER (is_latest AND name_contract_status = 'Active') AS active_loans,
    count(*) FILTER (is_latest AND name_contract_status = 'Completed') AS completed_loans,
    if(abs(avg(progress)) < 1e-12, 0, avg(progress)) AS mean_progress,
    avg(cnt_instalment_future) FILTER (is_latest) AS mean_pending,
    count(*) FILTER (sk_dpd > 0) / count(*) AS late_month_rate
FROM (
    SELECT *, months_balance = max(months_balance) OVER (PARTITION BY sk_id_curr, sk_id_prev) AS is_latest,
        if(is_latest, 1 - cnt_instalment_future / nullif(cnt_instalment, 0), NULL) AS progress
    FROM pos_cash_balance
)
GROUP BY 1
"""

CARD_BALANCE_TREND = """
SELECT sk_id_prev, months_balance, if(abs(mean) < 1e-6, 0, mean) AS trailing_mean, running_peak,
    if(abs(fit) < 1e-6, 0, fit) AS slope
FROM (
    SELECT a.sk_id_prev, a.months_balance,
        avg(b.amt_balance) FILTER (a.months_balance - b.months_balance BETWEEN 0 AND 2) AS mean,
        max(b.amt_balance) FILTER (b.months_balance <= a.months_balance) AS running_peak,
        if(count(b.amt_balance) > 1, regr_slope(b.amt_balance, b.months_balance), NULL) AS fit
    FROM credit_card_balance a JOIN credit_card_balance b USING (sk_id_prev)
    GROUP BY 1, 2
)
"""

RISK_BY_CONTRACT_STATUS = union_all(
    f"""SELECT '{table}' AS table_name, name_contract_status, count(*) AS credit_months,
        count(DISTINCT sk_id_prev) AS credits, count(*) FILTER (sk_dpd > 0) / credit_months AS late_rate,
        count(*) FILTER (sk_dpd_def > 0) / credit_months AS material_late_rate,
        avg(sk_dpd) AS mean_dpd, max(sk_dpd) AS max_dpd,
        avg(sk_dpd_def) AS mean_dpd_def, max(sk_dpd_def) AS max_dpd_def
    FROM {table} GROUP BY name_contract_status"""
    for table in ("credit_card_balance", "pos_cash_balance")
)

CREDIT_HISTORY = """
SELECT sk_id_prev, sk_id_curr, name_contract_status, coalesce(payments, 0) AS payment_rows, total_paid,
    coalesce(late, 0) AS late_payments, coalesce(cards.months, 0) AS card_months, peak_balance, card_max_dpd,
    coalesce(loans.months, 0) AS pos_months, pos_max_dpd, instalments_left
FROM previous_application
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS payments, sum(amt_payment) AS total_paid,
        count(*) FILTER (days_entry_payment > days_instalment) AS late
    FROM installments_payments GROUP BY 1
) USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS months, max(amt_balance) AS peak_balance, max(sk_dpd) AS card_max_dpd
    FROM credit_card_balance GROUP BY 1
) cards USING (sk_id_prev)
LEFT JOIN (
    SELECT sk_id_prev, count(*) AS months, max(sk_dpd) AS pos_max_dpd,
        last(cnt_instalment_future ORDER BY months_balance) AS instalments_left
    FROM pos_cash_balance GROUP BY 1
) loans USING (sk_id_prev)
"""

RECENT_ARREARS = f"""
WITH months AS (
    SELECT 'bureau_balance' AS table_name, sk_id_curr, sk_id_bureau AS credit, -months_balance AS age,
        {LATE_LEVEL} AS level
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
    UNION ALL SELECT 'pos_cash_balance', sk_id_curr, sk_id_prev, -1 - months_balance, sk_dpd FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', sk_id_curr, sk_id_prev, -1 - months_balance, sk_dpd FROM credit_card_balance
)
SELECT table_name, sk_id_curr, window_months, count(level) FILTER (recent) AS rated_months,
    count(*) FILTER (recent AND level > 0) AS late_months,
    count(DISTINCT credit) FILTER (recent AND level > 0) AS late_credits, max(level) FILTER (recent) AS worst_level,
    late_months / nullif(rated_months, 0) AS late_rate,
    avg((level > 0)::INT) FILTER (age >= window_months) AS earlier_late_rate
FROM (SELECT *, age >= 0 AND age < window_months AS recent FROM months, (VALUES (3), (6), (12)) spans(window_months))
GROUP BY 1, 2, 3
"""

DEBT_PROFILE = """
WITH instalments AS (
    SELECT sk_id_curr, sk_id_prev, max(amt_instalment) AS instalment
    FROM (
        FROM installments_payments
        QUALIFY num_instalment_number = max(num_instalment_number) OVER (PARTITION BY sk_id_curr, sk_id_prev)
    )
    GROUP BY 1, 2
), months AS (
    SELECT 'card' AS kind, *, amt_total_receivable AS debt FROM credit_card_balance
    UNION ALL BY NAME
    SELECT 'loan' AS kind, *, cnt_instalment_future * instalment AS debt
    FROM pos_cash_balance LEFT JOIN instalments USING (sk_id_curr, sk_id_prev)
), live AS (
    SELECT kind, sk_id_curr, debt FROM months
    QUALIFY months_balance = max(months_balance) OVER (PARTITION BY kind, sk_id_curr, sk_id_prev)
        AND name_contract_status IN ('Active', 'Demand')
    UNION ALL
    SELECT 'outside', sk_id_curr, amt_credit_sum_debt * rate_to_base
    FROM bureau LEFT JOIN currency_rates USING (credit_currency) WHERE credit_active IS DISTINCT FROM 'Closed'
)
SELECT sk_id_curr, count(kind) AS live_credits, count(kind) - count(debt) AS unvalued_credits,
    coalesce(sum(debt) FILTER (kind = 'outside' AND debt > 0), 0) AS outside_debt,
    coalesce(sum(debt) FILTER (kind = 'card' AND debt > 0), 0) AS card_debt,
    coalesce(sum(debt) FILTER (kind = 'loan' AND debt > 0), 0) AS loan_debt,
    outside_debt + card_debt + loan_debt AS total_debt,
    if(amt_income_total > 0, total_debt / amt_income_total, NULL) AS debt_to_income
FROM application_train LEFT JOIN live USING (sk_id_curr)
GROUP BY sk_id_curr, amt_income_total
"""
