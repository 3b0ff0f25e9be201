"""DuckDB reference query for the expected output of the medallion refresh."""

from creditlake.plans.common_sql import DEFAULT_RATE, LOANS, iso_date, month_start

PORTFOLIO_RISK = f"""
SELECT year(day)::INT AS year_no, state, count(funded_amnt) AS loans, count(*) - loans AS rejections,
    loans / count(*) AS approval_rate, coalesce(sum(funded_amnt), 0) AS funded_total,
    {DEFAULT_RATE} AS default_rate
FROM (
    SELECT {month_start("issue_d")} AS day, addr_state AS state, funded_amnt, loan_status FROM {LOANS}
    UNION ALL
    SELECT {iso_date("application_date")}, state, NULL, NULL FROM (SELECT DISTINCT * FROM rejected_applications)
)
WHERE day IS NOT NULL GROUP BY 1, 2
"""
