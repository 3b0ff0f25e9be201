"""DuckDB reference queries for the expected output of the cleaning jobs, excluding implementation-defined keys."""

from creditlake.plans.common_sql import (
    LATE_LEVEL,
    cells,
    iso_date,
    month_start,
    percent,
    tenure_years,
    clean_text,
    trimmed,
    zip_prefix,
)


def _clean_text_column(column: str) -> str:
    return f"nullif(nullif({trimmed(column)}, ''), 'XNA') AS {column}"


def _count_non_null(*columns: str) -> str:
    return " + ".join(f"({column} IS NOT NULL)::INT" for column in columns)


STANDARDISED_APPLICATIONS = f"""
SELECT sk_id_prev, sk_id_curr, {_clean_text_column("name_contract_type")}, {_clean_text_column("name_contract_status")},
    {_clean_text_column("name_client_type")}, {_clean_text_column("code_reject_reason")}, {_clean_text_column("name_type_suite")},
    {_clean_text_column("name_seller_industry")}, {_clean_text_column("name_goods_category")}, amt_application,
    {", ".join(
        f"CASE WHEN {column} = floor({column}) THEN try_cast({column} AS BIGINT) END AS {column}"
        for column in ("cnt_payment", "days_first_due", "days_termination")
    )},
    len([1 FOR text IN [
        p.name_contract_type, p.name_contract_status, p.code_reject_reason, p.channel_type, p.name_client_type,
        p.flag_last_appl_per_contract, p.name_product_type, p.name_payment_type, p.weekday_appr_process_start,
        p.name_type_suite, p.name_seller_industry, p.product_combination, p.name_cash_loan_purpose,
        p.name_goods_category
    ] IF {trimmed("text")} IN ('', 'XNA')])::INT AS nulled_fields
FROM previous_application p
"""

TYPED_LOANS = f"""
SELECT id, funded_amnt, loan_status,
    try_cast(regexp_extract({trimmed("term")}, '^([0-9]{{1,3}}) months$', 1) AS INT) AS term_months,
    {tenure_years(trimmed("emp_length"))} AS emp_years,
    {zip_prefix(trimmed("zip_code"))} AS zip3,
    {month_start(trimmed("issue_d"))} AS issue_month,
    {month_start(trimmed("earliest_cr_line"))} AS first_credit_month,
    {month_start(trimmed("last_pymnt_d"))} AS last_payment_month,
    {_count_non_null("term", "emp_length", "zip_code", "issue_d", "earliest_cr_line", "last_pymnt_d")} - (
        {_count_non_null("term_months", "emp_years", "zip3", "issue_month", "first_credit_month", "last_payment_month")}
    ) AS unparsed_fields
FROM accepted_loans WHERE regexp_full_match(id, '[0-9]+')
"""

TYPED_REJECTIONS = f"""
SELECT amount_requested, {iso_date(trimmed("application_date"))} AS applied_on, loan_title, risk_score,
    {percent(trimmed("debt_to_income_ratio"))} AS dti, {zip_prefix(trimmed("zip_code"))} AS zip3, state,
    {tenure_years(trimmed("employment_length"))} AS emp_years, policy_code, copies,
    {_count_non_null("application_date", "debt_to_income_ratio", "zip_code", "employment_length")}
        - ({_count_non_null("applied_on", "dti", "zip3", "emp_years")}) AS unparsed_fields
FROM (SELECT *, count(*) AS copies FROM rejected_applications GROUP BY ALL)
"""

BUREAU_STATUSES = f"""
SELECT sk_id_bureau, months_balance,
    CASE WHEN status = 'C' THEN 'closed' WHEN status = 'X' THEN 'unknown' WHEN status = '0' THEN 'current'
        WHEN status IN ('1', '2', '3', '4', '5') THEN 'late' ELSE 'invalid' END AS status_group,
    {LATE_LEVEL} AS late_level,
    sk_id_bureau IN (SELECT sk_id_bureau FROM bureau) AS has_credit
FROM bureau_balance
"""

BEST_ROW_PER_APPLICATION = """
SELECT application_date, amount_requested, loan_title, state, zip_code, risk_score, debt_to_income_ratio,
    employment_length, policy_code, count(*) OVER same_key AS key_rows
FROM rejected_applications
WINDOW same_key AS (PARTITION BY application_date, amount_requested, loan_title, state, zip_code)
QUALIFY 1 = row_number() OVER (same_key ORDER BY risk_score DESC NULLS LAST,
    debt_to_income_ratio NULLS LAST, employment_length NULLS LAST, policy_code NULLS LAST)
"""

NUMBERED_COPIES = "SELECT r.*, row_number() OVER (PARTITION BY r) AS copy_no FROM rejected_applications r"

SPARSE_COLUMNS = f"""
SELECT column_name, null_pct,
    coalesce(null_pct, 0) <= 90 OR column_name IN ('settlement_status', 'settlement_amount') AS kept
FROM (DESCRIBE accepted_loans) LEFT JOIN (
    SELECT column_name, 100 * count(*) FILTER (value IS NULL) / count(*) AS null_pct
    FROM {cells("accepted_loans")} GROUP BY 1
) USING (column_name)
"""

IMPUTED_APPLICATIONS = """
SELECT sk_id_curr, coalesce(a.own_car_age, 0) AS own_car_age,
    coalesce(a.home_living_area_avg, avg(a.home_living_area_avg) OVER ()) AS home_living_area_avg,
    coalesce(a.ext_score_1, median(a.ext_score_1) OVER (PARTITION BY income_type)) AS ext_score_1,
    coalesce(a.occupation_type, usual.occupation_type) AS occupation_type,
    a.own_car_age IS NULL AS car_age_missing, a.home_living_area_avg IS NULL AS living_area_missing,
    a.ext_score_1 IS NULL AS score_missing, a.occupation_type IS NULL AS occupation_missing
FROM application_train a LEFT JOIN (
    SELECT education_type, occupation_type FROM application_train WHERE occupation_type IS NOT NULL
    GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY education_type ORDER BY count(*) DESC, occupation_type) = 1
) usual ON a.education_type IS NOT DISTINCT FROM usual.education_type
"""

JOB_GROUPS = r"""
SELECT id, job_title,
    CASE WHEN job_title IS NULL OR count(*) OVER (PARTITION BY job_title) >= 5 THEN job_title
        ELSE 'other' END AS job_group
FROM (
    SELECT id, nullif(trim(regexp_replace(lower(emp_title), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS job_title
    FROM accepted_loans
)
"""


def _code(column: str) -> str:
    return f"""(SELECT code FROM (
        SELECT {column} AS value, (row_number() OVER (ORDER BY count(*) DESC, {column}) - 1)::INT AS code
        FROM application_train WHERE {column} IS NOT NULL GROUP BY {column}
    ) WHERE value = a.{column})"""


CATEGORY_CODES = f"""
SELECT sk_id_curr, {_code("name_contract_type")} AS contract_code, {_code("income_type")} AS income_code,
    {_code("education_type")} AS education_code, {_code("family_status")} AS family_code,
    {_code("occupation_type")} AS occupation_code, {_code("organization_type")} AS organization_code
FROM application_train a
"""

TITLE_PURPOSES = """
SELECT loan_title,
    CASE WHEN coalesce(len(words), 0) = 0 THEN 'unknown'
        WHEN list_bool_or([word LIKE 'debt%' OR word LIKE 'consolidat%' FOR word IN words])
            THEN 'debt_consolidation'
        WHEN words && ['card', 'cards'] THEN 'credit_card'
        WHEN 'wedding' IN words THEN 'wedding'
        WHEN 'business' IN words THEN 'small_business'
        WHEN words && ['home', 'kitchen', 'roof'] OR list_bool_or([word LIKE 'renovat%' FOR word IN words])
            THEN 'home_improvement'
        WHEN words && ['car', 'medical', 'moving', 'vacation'] THEN 'personal'
        ELSE 'other' END AS purpose,
    applications
FROM (
    SELECT loan_title, [lower(word) FOR word IN regexp_extract_all(loan_title, '[A-Za-z]+')] AS words,
        count(*) AS applications
    FROM rejected_applications GROUP BY loan_title
)
"""

MONTHLY_BALANCES = f"""
WITH cards AS (
    SELECT 'credit_card_balance' AS table_name, sk_id_prev, months_balance, sk_id_curr,
        {clean_text("name_contract_status")} AS status,
        coalesce(amt_drawings_atm_current, if(amt_drawings_current = 0, 0, NULL)) AS atm,
        coalesce(amt_drawings_pos_current, if(amt_drawings_current = 0, 0, NULL)) AS pos,
        coalesce(amt_payment_current, if(amt_payment_total_current = 0, 0, NULL)) AS paid,
        3 - list_count([amt_drawings_atm_current, amt_drawings_pos_current, amt_payment_current]) AS gaps,
        3 - list_count([atm, pos, paid]) AS faulty
    FROM credit_card_balance WHERE (sk_dpd_def > sk_dpd) IS NOT TRUE
), loans AS (
    SELECT 'pos_cash_balance' AS table_name, sk_id_prev, months_balance, sk_id_curr,
        {clean_text("name_contract_status")} AS status, cnt_instalment AS term, cnt_instalment_future AS pending,
        2 - list_count([term, pending]) AS gaps, if(status IN ('Completed', 'Canceled'), 0, gaps) AS faulty
    FROM pos_cash_balance WHERE (cnt_instalment_future > cnt_instalment) IS NOT TRUE
)
SELECT table_name, sk_id_prev, months_balance, sk_id_curr, status AS name_contract_status,
    atm AS amt_drawings_atm_current, pos AS amt_drawings_pos_current, paid AS amt_payment_current,
    if(term = floor(term), try_cast(term AS BIGINT), NULL) AS cnt_instalment,
    if(pending = floor(pending), try_cast(pending AS BIGINT), NULL) AS cnt_instalment_future,
    (gaps - faulty)::INT AS expected_nulls, faulty::INT AS faulty_nulls
FROM (FROM cards UNION ALL BY NAME FROM loans)
"""
