"""DuckDB reference query for the quality-gated release report, assuming an empty lake."""

from creditlake.plans.common_sql import union_all

# (table, dimension, failed row count expression, allowed percentage, direct and transitive dependencies)
_GATES = [
    ("application_train", "completeness", "count(*) - count(amt_annuity)", 1, []),
    (
        "bureau",
        "accuracy",
        "count(*) FILTER (amt_credit_sum_debt < 0)",
        0,
        ["application_train"],
    ),
    (
        "bureau_balance",
        "integrity",
        "count(*) FILTER (sk_id_bureau NOT IN (SELECT sk_id_bureau FROM bureau))",
        10,
        ["bureau", "application_train"],
    ),
    (
        "installments_payments",
        "consistency",
        "count(*) FILTER ((days_entry_payment IS NULL) <> (amt_payment IS NULL))",
        1,
        ["application_train"],
    ),
    (
        "rejected_applications",
        "uniqueness",
        "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rejected_applications))",
        1,
        [],
    ),
    (
        "loan_snapshots",
        "timeliness",
        "count(*) FILTER (loaded_at::DATE - snapshot_date > 30)",
        1,
        [],
    ),
]

_RESULTS = union_all(
    f"""SELECT '{table}' AS table_name, '{dimension}' AS dimension, count(*) AS checked, {failed_count_expr} AS failed,
        {allowed_percent} AS allowed, {dependencies}::VARCHAR[] AS needs FROM {table}"""
    for table, dimension, failed_count_expr, allowed_percent, dependencies in _GATES
)

RELEASE_OUTCOMES = f"""
WITH results AS (SELECT *, 100 * failed <= allowed * checked AS passed FROM ({_RESULTS})),
stopped AS (SELECT list(table_name) AS blocked FROM results WHERE NOT passed AND dimension <> 'timeliness')
SELECT table_name, dimension, checked, failed, passed,
    CASE WHEN list_contains(blocked, table_name) THEN 'blocked' WHEN list_has_any(blocked, needs) THEN 'held'
        ELSE 'published' END AS outcome,
    if(outcome = 'published', checked, 0) AS published_rows
FROM results, stopped
"""
