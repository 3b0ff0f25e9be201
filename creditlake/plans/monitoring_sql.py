"""DuckDB reference queries for the recurring risk reports."""

from creditlake.plans.common_sql import IS_BAD, LOANS, month_start
from creditlake.plans.models_sql import CUSTOMER_SCORES

_MONTH_END_STATES = """(
    SELECT *, date_trunc('month', snapshot_date)::DATE AS month FROM loan_snapshots
    QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY snapshot_date DESC, loaded_at DESC) = 1
)"""

PORTFOLIO_AT_RISK = f"""
SELECT month, grade, count(*) FILTER (running) AS loans, coalesce(sum(out_prncp) FILTER (running), 0) AS principal,
    count(*) FILTER (at_risk) AS loans_at_risk, coalesce(sum(out_prncp) FILTER (at_risk), 0) AS principal_at_risk,
    principal_at_risk / nullif(principal, 0) AS at_risk_share,
    coalesce(sum(out_prncp) FILTER (loan_status = 'Defaulted'), 0) AS defaulted_principal,
    coalesce(sum(out_prncp) FILTER (loan_status = 'Written off'), 0) AS written_off_principal,
    (principal_at_risk + defaulted_principal + written_off_principal)
        / nullif(principal + defaulted_principal + written_off_principal, 0) AS troubled_share,
    coalesce(sum(out_prncp) FILTER (loan_status IS NULL), 0) AS principal_without_status
FROM (
    SELECT *, loan_status IN ('Late 16-30', 'Late 31-120') AS at_risk,
        loan_status NOT IN ('Defaulted', 'Written off', 'Repaid', 'Prepaid') AS running
    FROM {_MONTH_END_STATES}
)
GROUP BY 1, 2
"""

ROLL_RATES = f"""
WITH states AS MATERIALIZED {_MONTH_END_STATES}
SELECT *, principal / nullif(sum(principal) OVER (PARTITION BY month, from_status), 0) AS roll_rate
FROM (
    SELECT a.month, a.loan_status AS from_status, b.loan_status AS to_status, count(*) AS loans,
        coalesce(sum(a.out_prncp), 0) AS principal
    FROM states a JOIN states b ON a.loan_id = b.loan_id AND a.month + INTERVAL 1 MONTH = b.month
    WHERE a.loan_status IS NOT NULL AND b.loan_status IS NOT NULL
    GROUP BY 1, 2, 3
)
"""

DEFAULT_CURVES = f"""
WITH dated AS (
    SELECT {month_start("issue_d")} AS issued,
        CASE WHEN loan_id IS NOT NULL THEN default_date
            WHEN {IS_BAD} THEN coalesce({month_start("last_pymnt_d")}, issued) END AS defaulted_on
    FROM {LOANS} LEFT JOIN (
        FROM loan_defaults
        QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY reported_at DESC, notice_id DESC) = 1
    ) ON id = loan_id
), aged AS (
    SELECT year(issued)::INT AS issue_year,
        if(defaulted_on <= DATE '2019-03-31', greatest(datediff('month', issued, defaulted_on), 0), NULL) AS age,
        unnest(range(datediff('month', issued, DATE '2019-04-01')))::INT AS months_on_book
    FROM dated
)
SELECT issue_year, months_on_book, count(*) AS loans, count(*) FILTER (age = months_on_book) AS defaults,
    count(*) FILTER (age <= months_on_book) AS cumulative_defaults,
    cumulative_defaults / loans AS cumulative_default_rate
FROM aged GROUP BY 1, 2
"""

EXPECTED_LOSS = f"""
SELECT grade, count(*) FILTER (ended) AS ended_loans,
    count(*) FILTER (bad) / nullif(ended_loans, 0) AS default_probability,
    1 - sum(recovered) FILTER (bad) / nullif(sum(unpaid) FILTER (bad), 0) AS loss_given_default,
    count(*) FILTER (NOT ended) AS open_loans, coalesce(sum(unpaid) FILTER (NOT ended), 0) AS exposure,
    if(default_probability = 0, 0, exposure * default_probability * loss_given_default) AS expected_loss
FROM (
    SELECT grade, {IS_BAD} AS bad, bad OR loan_status IN ('Repaid', 'Prepaid') AS ended,
        greatest(funded_amnt - coalesce(total_rec_prncp, 0), 0) AS unpaid,
        coalesce(recoveries, 0) - coalesce(collection_recovery_fee, 0) AS recovered
    FROM {LOANS}
)
GROUP BY 1
"""

SCORECARD_CALIBRATION = f"""
SELECT risk_band, count(*) AS customers, avg(p) AS predicted_rate, avg(target) AS observed_rate,
    avg((p - target) ^ 2) AS brier_score, (sum(target) - sum(p)) / nullif(sqrt(sum(p - p * p)), 0) AS z_score
FROM (SELECT *, default_probability AS p FROM ({CUSTOMER_SCORES})) JOIN application_train USING (sk_id_curr)
WHERE target IN (0, 1) GROUP BY 1
"""
