"""DuckDB reference queries for the portfolio and origination reports."""

from creditlake.plans.common_sql import (
    BAD_LOANS,
    DEFAULT_RATE,
    IS_BAD,
    LOANS,
    iso_date,
    money,
    month_start,
    percent,
    tenure_years,
    trimmed,
    union_all,
    zip_prefix,
)

_SEGMENT_METRICS = f"""count(*) AS loans, count(*) / (SELECT nullif(count(*), 0) FROM {LOANS}) AS portfolio_share,
    avg(funded_amnt) AS mean_funded, {BAD_LOANS} AS bad_loans, {DEFAULT_RATE} AS default_rate FROM {LOANS}"""

DEFAULT_RATE_BY_SEGMENT = union_all(
    [
        *(
            f"SELECT '{name}' AS segment_by, {name} AS segment, {_SEGMENT_METRICS} GROUP BY {name}"
            for name in ("grade", "purpose", "home_ownership", "verification_status")
        ),
        f"SELECT 'all', NULL, {_SEGMENT_METRICS}",
    ]
)

FUNDING_GAP = f"""
SELECT purpose, count(*) AS loans, sum(loan_amnt) AS requested_total, sum(funded_amnt) AS funded_total,
    funded_total / nullif(requested_total, 0) AS funded_ratio,
    count(*) FILTER (funded_amnt < loan_amnt) AS short_loans,
    sum(greatest(loan_amnt - funded_amnt, 0)) AS shortfall_total,
    max(greatest(loan_amnt - funded_amnt, 0)) AS max_shortfall
FROM {LOANS} WHERE loan_amnt IS NOT NULL GROUP BY 1
"""

PRICING_BY_GRADE = f"""
SELECT CASE grouping(grade, sub_grade) WHEN 0 THEN 'sub_grade' WHEN 1 THEN 'grade' ELSE 'total' END AS grain,
    grade, sub_grade, count(*) AS loans, avg(int_rate) AS mean_rate,
    sum(int_rate * funded_amnt) / nullif(sum(funded_amnt), 0) AS weighted_rate,
    min(int_rate) AS min_rate, max(int_rate) AS max_rate
FROM {LOANS} WHERE int_rate IS NOT NULL GROUP BY ROLLUP (grade, sub_grade)
"""


def _correlation(x: str, y: str) -> str:
    return f"""CASE WHEN count(DISTINCT {x}) FILTER ({y} IS NOT NULL) > 1
        AND count(DISTINCT {y}) FILTER ({x} IS NOT NULL) > 1 THEN corr({x}, {y}) END"""


AFFORDABILITY = f"""
SELECT coalesce(band, 'all') AS income_band, count(*) AS loans,
    avg(12 * installment / annual_inc) FILTER (annual_inc > 0) AS mean_burden,
    {_correlation("annual_inc", "dti")} AS corr_income_dti,
    {_correlation("annual_inc", "funded_amnt")} AS corr_income_amount,
    {_correlation("dti", "funded_amnt")} AS corr_dti_amount
FROM (
    SELECT *, CASE WHEN coalesce(annual_inc, 0) <= 0 THEN 'none' WHEN annual_inc < 40000 THEN 'low'
        WHEN annual_inc < 80000 THEN 'middle' WHEN annual_inc < 120000 THEN 'upper' ELSE 'high' END AS band
    FROM {LOANS}
)
GROUP BY ROLLUP (band)
"""

HISTORY_BY_GRADE = f"""
SELECT grade, count(*) AS loans, avg((fico_range_low + fico_range_high) / 2) AS mean_score,
    avg(delinq_2yrs) AS mean_delinquencies, avg(pub_rec) AS mean_public_records,
    avg(inq_last_6mths) AS mean_enquiries,
    count(*) FILTER (delinq_2yrs > 0) / nullif(count(delinq_2yrs), 0) AS delinquent_share
FROM {LOANS} GROUP BY 1
"""

TERM_RATE_RISK = f"""
SELECT coalesce(months, 'all') AS term_band, coalesce(rate, 'all') AS rate_band, count(*) AS loans,
    {BAD_LOANS} AS bad_loans, {DEFAULT_RATE} AS default_rate
FROM (
    SELECT loan_status,
        CASE {trimmed("term")} WHEN '36 months' THEN '36' WHEN '60 months' THEN '60'
            ELSE 'unknown' END AS months,
        CASE WHEN int_rate >= 20 THEN '20_up' WHEN int_rate >= 15 THEN '15_20' WHEN int_rate >= 10 THEN '10_15'
            WHEN int_rate < 10 THEN 'under_10' ELSE 'unknown' END AS rate
    FROM {LOANS}
)
GROUP BY CUBE (months, rate)
"""

RECOVERY = f"""
SELECT grade, settlement_status, count(*) AS bad_loans,
    sum({money("funded_amnt")} - {money("total_rec_prncp")})::DOUBLE AS unpaid_principal,
    sum({money("recoveries")} - {money("collection_recovery_fee")})::DOUBLE AS net_recovered,
    net_recovered / nullif(unpaid_principal, 0) AS recovery_rate,
    sum({money("settlement_amount")})::DOUBLE AS settlement_total
FROM {LOANS} WHERE {IS_BAD} GROUP BY 1, 2
"""

VINTAGES = f"""
SELECT issue_month, count(*) AS loans, sum(funded_amnt) AS funded_total,
    sum(sum(funded_amnt)) OVER (ORDER BY issue_month) AS cumulative_funded, {DEFAULT_RATE} AS default_rate,
    avg(datediff('month', issue_month, {month_start("last_pymnt_d")})) AS mean_months_to_last_payment,
    avg(datediff('month', {month_start("earliest_cr_line")}, issue_month)) AS mean_file_age_months
FROM (SELECT *, {month_start("issue_d")} AS issue_month FROM {LOANS})
WHERE issue_month IS NOT NULL GROUP BY 1
"""

REGIONAL_RISK = f"""
SELECT * EXCLUDE (p), (default_rate - p) / nullif(sqrt(p * (1 - p) / loans), 0) AS z_score,
    rank() OVER (PARTITION BY grain ORDER BY default_rate DESC) AS risk_rank
FROM (
    SELECT if(grouping(zip_code) = 1, 'state', 'zip') AS grain, addr_state, zip_code, count(*) AS loans,
        {BAD_LOANS} AS bad_loans, {DEFAULT_RATE} AS default_rate, (SELECT {DEFAULT_RATE} FROM {LOANS}) AS p
    FROM {LOANS} WHERE loan_status IS NOT NULL
    GROUP BY GROUPING SETS ((addr_state), (addr_state, zip_code))
)
"""

PORTFOLIO_RETURN = f"""
SELECT grade, loan_status, count(*) AS loans, sum({money("funded_amnt")})::DOUBLE AS funded_total,
    sum({money("total_pymnt")} - {money("funded_amnt")}) / nullif(funded_total, 0) AS net_return,
    sum({money("total_rec_int")}) / nullif(funded_total, 0) AS interest_yield,
    sum({money("total_rec_prncp")}) / nullif(funded_total, 0) AS principal_repaid
FROM {LOANS} GROUP BY 1, 2
"""

_APPLICATIONS = f"""(
    SELECT 'approved' AS decision, loan_amnt AS amount, {month_start("issue_d")} AS event_date,
        (fico_range_low + fico_range_high) / 2 AS score, dti, addr_state AS state,
        {zip_prefix("zip_code")} AS zip3, emp_length AS tenure
    FROM {LOANS}
    UNION ALL
    SELECT 'rejected', amount_requested, {iso_date("application_date")}, risk_score,
        {percent("debt_to_income_ratio")}, state, {zip_prefix("zip_code")}, employment_length
    FROM rejected_applications
)"""

UNIFIED_APPLICATIONS = f"SELECT * EXCLUDE (tenure), {tenure_years('tenure')} AS emp_years FROM {_APPLICATIONS}"

_BANDS = {
    "amount": "list_max([edge FOR edge IN [0, 5000, 10000, 20000, 30000] IF edge <= amount])",
    "dti": "list_max([edge FOR edge IN [0, 10, 20, 30, 40, 50] IF edge <= dti])",
}
_RATE_STEP = "rejection_rate - lag(rejection_rate) OVER (PARTITION BY value IS NULL ORDER BY value)"

REJECTION_RATES = union_all(
    f"""SELECT '{name}' AS segment_by, value::VARCHAR AS segment, applications, rejected, rejection_rate,
        {_RATE_STEP if name in _BANDS else "NULL::DOUBLE"} AS rate_step
    FROM (
        SELECT {expr} AS value, count(*) AS applications, count(*) FILTER (decision = 'rejected') AS rejected,
            rejected / applications AS rejection_rate
        FROM {_APPLICATIONS} GROUP BY 1
    )"""
    for name, expr in {"state": "state", "tenure": "tenure", **_BANDS}.items()
)

SCORE_BY_DECISION = f"""
SELECT decision, count(*) AS applications, count(score) AS scored, scored / applications AS coverage,
    avg(score) AS mean_score, quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.5) AS q2,
    quantile_cont(score, 0.75) AS q3
FROM {_APPLICATIONS} GROUP BY 1
"""

REJECTED_SEGMENTS = union_all(
    f"""SELECT '{name}' AS segment_by, {expr}::VARCHAR AS segment, count(*) AS applications,
        avg(amount) AS mean_amount, avg(score) AS mean_score, count(score) / count(*) AS score_coverage
    FROM {_APPLICATIONS} WHERE decision = 'rejected' GROUP BY 2"""
    for name, expr in {
        "state": "state",
        "tenure": "tenure",
        "year": "strftime(event_date, '%Y')",
        "month": "strftime(event_date, '%m')",
        **_BANDS,
    }.items()
)

SCORE_DRIFT = f"""
WITH yearly AS (
    SELECT year(event_date)::INT AS year_no, count(*) AS applications, count(score) / count(*) AS score_coverage,
        [count(*) FILTER (score IS NULL), count(*) FILTER (score < 550),
            count(*) FILTER (score >= 550 AND score < 600), count(*) FILTER (score >= 600 AND score < 650),
            count(*) FILTER (score >= 650 AND score < 700), count(*) FILTER (score >= 700)] AS bins
    FROM {_APPLICATIONS} WHERE decision = 'rejected' AND event_date IS NOT NULL GROUP BY 1
), shares AS (
    SELECT *, lag(share) OVER (PARTITION BY bin ORDER BY year_no) AS earlier
    FROM (SELECT *, (unnest(bins) + 0.5) / (applications + 3) AS share, unnest(range(6)) AS bin FROM yearly)
)
SELECT year_no, applications, score_coverage, sum((share - earlier) * ln(share / earlier)) AS stability_index
FROM shares GROUP BY ALL
"""
