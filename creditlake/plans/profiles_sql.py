"""DuckDB reference queries for the expected output of the profiling jobs."""

from collections.abc import Sequence

from creditlake.plans.common_sql import SOURCE_TABLES, cells, union_all


def _columns(table: str) -> str:
    """Build a subquery returning each column's position, data type, and row, non-null and distinct counts."""
    return f"""(
    SELECT '{table}' AS table_name, column_name, column_no, data_type, (SELECT count(*) FROM {table}) AS row_count,
        count(value) AS non_null, count(DISTINCT value) AS distinct_count
    FROM (
        SELECT column_name, (row_number() OVER ())::INT AS column_no,
            CASE column_type WHEN 'BIGINT' THEN 'long' WHEN 'DOUBLE' THEN 'double' ELSE 'string' END AS data_type
        FROM (DESCRIBE {table})
    ) LEFT JOIN {cells(table)} USING (column_name)
    GROUP BY column_name, column_no, data_type)"""


def _duplicate_count(table: str, columns: str) -> str:
    return f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT {columns} FROM {table})))"


def _profile(
    table: str,
    ids: Sequence[str] = (),
    keys: Sequence[str] = (),
    categories: Sequence[str] = (),
    more: Sequence[str] = (),
) -> str:
    metric_queries = [
        f"SELECT 'row_count' AS metric, '*' AS item, count(*)::DOUBLE AS metric_value FROM {table}",
        "SELECT 'column_count', '*', count(*) FROM cols",
        f"SELECT 'duplicate_rows', '*', {_duplicate_count(table, '*')}",
        "SELECT 'non_null', column_name, non_null FROM cols",
        "SELECT 'null_pct', column_name, pct FROM cols",
        f"""SELECT 'distinct_count', column_name, distinct_count FROM cols
            WHERE data_type = 'string' OR column_name IN {list(ids)}""",
        "SELECT 'null_band', 'high', count(*) FROM cols WHERE pct > 50",
        "SELECT 'null_band', 'medium', count(*) FROM cols WHERE pct > 20 AND pct <= 50",
        "SELECT 'null_band', 'low', count(*) FROM cols WHERE pct > 0 AND pct <= 20",
        "SELECT 'type_count', data_type, count(*) FROM cols GROUP BY data_type",
        *(
            f"SELECT 'key_duplicates', '{key}', {_duplicate_count(table, key)}"
            for key in keys
        ),
        *(
            f"""SELECT 'value_pct', '{column}=' || {column},
                round_even(count(*) * 10000 / sum(count(*)) OVER (), 0) / 100
            FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
            for column in categories
        ),
        *more,
    ]
    return f"""
WITH cols AS (SELECT *, 100 * (row_count - non_null) / nullif(row_count, 0) AS pct FROM {_columns(table)})
SELECT * FROM ({union_all(metric_queries)})
"""


_CONTRACT_IDS = ("sk_id_prev", "sk_id_curr")

APPLICATION_PROFILE = _profile(
    "application_train",
    ids=["sk_id_curr"],
    keys=["sk_id_curr"],
    more=[
        "SELECT 'value_count', 'target=' || target, count(*) FROM application_train GROUP BY target",
        """SELECT 'value_pct', 'target=' || target, 100 * count(*) / sum(count(*)) OVER ()
        FROM application_train GROUP BY target""",
    ],
)
BUREAU_PROFILE = _profile(
    "bureau",
    ids=["sk_id_bureau", "sk_id_curr"],
    keys=["sk_id_bureau"],
    more=[
        "SELECT 'rows_per_parent', 'sk_id_curr', count(*) / nullif(count(DISTINCT sk_id_curr), 0) FROM bureau"
    ],
)
BUREAU_BALANCE_PROFILE = _profile(
    "bureau_balance",
    ["sk_id_bureau"],
    ["sk_id_bureau", "sk_id_bureau,months_balance"],
    ["status"],
)
PREVIOUS_APPLICATION_PROFILE = _profile(
    "previous_application",
    _CONTRACT_IDS,
    ["sk_id_prev"],
    ["name_contract_status", "name_contract_type"],
)
PAYMENTS_PROFILE = _profile(
    "installments_payments",
    _CONTRACT_IDS,
    ["sk_id_prev,num_instalment_number,num_instalment_version"],
)
CARD_BALANCE_PROFILE = _profile(
    "credit_card_balance",
    _CONTRACT_IDS,
    ["sk_id_prev,months_balance"],
    ["name_contract_status"],
)
POS_BALANCE_PROFILE = _profile(
    "pos_cash_balance",
    _CONTRACT_IDS,
    ["sk_id_prev,months_balance"],
    ["name_contract_status"],
)
ACCEPTED_PROFILE = _profile("accepted_loans", ids=["member_id"])
REJECTED_PROFILE = _profile(
    "rejected_applications",
    more=[
        f"""SELECT 'duplicate_pct', '*', 100 * {_duplicate_count("rejected_applications", "*")} / nullif(count(*), 0)
        FROM rejected_applications"""
    ],
)

FIRST_LOANS = """
SELECT id, loan_amnt, funded_amnt, term, int_rate, installment, purpose FROM accepted_loans ORDER BY id LIMIT 5
"""

_ALL_COLUMNS = union_all(f"FROM {_columns(table)}" for table in SOURCE_TABLES)

SCHEMA_CATALOGUE = f"""
SELECT table_name, column_name, column_no, data_type, data_type = 'string' AS is_categorical, row_count, non_null
FROM ({_ALL_COLUMNS})
"""

NULL_RANKING = f"""
SELECT table_name, column_name,
    (row_number() OVER (PARTITION BY table_name ORDER BY non_null, column_name))::INT AS place,
    row_count - non_null AS null_count, 100 * null_count / nullif(row_count, 0) AS null_pct
FROM ({_ALL_COLUMNS})
QUALIFY place <= 20 OR null_count > 0
"""

NULL_PATTERNS = """
SELECT array_to_string(flags, '') AS null_pattern, list_sum(flags)::INT AS missing_columns,
    count(*) AS row_count, count(*) / sum(count(*)) OVER () AS row_share
FROM (
    SELECT [(value IS NULL)::INT FOR value IN [
        amt_down_payment, rate_down_payment, rate_interest_primary, rate_interest_privileged,
        days_first_drawing, days_first_due, days_last_due_1st_version, days_last_due, days_termination
    ]] AS flags
    FROM previous_application
)
GROUP BY flags
"""

CARDINALITY_CLASSES = union_all(
    f"""SELECT table_name, column_name, distinct_count,
        CASE WHEN distinct_count > 0 AND distinct_count >= 0.99 * row_count THEN 'identifier'
            WHEN distinct_count <= 15 THEN 'low' WHEN distinct_count <= 800 THEN 'medium'
            ELSE 'high' END AS cardinality_class
    FROM {_columns(table)} WHERE data_type = 'string'"""
    for table in ("previous_application", "accepted_loans", "rejected_applications")
)

DUPLICATE_IMPACT = """
SELECT a.state, a.n AS rows_before, d.n AS rows_after, a.amount AS amount_before, d.amount AS amount_after,
    100 * (a.n - d.n) / a.n AS surplus_pct
FROM (SELECT state, count(*) AS n, sum(amount_requested) AS amount FROM rejected_applications GROUP BY 1) a
JOIN (
    SELECT state, count(*) AS n, sum(amount_requested) AS amount
    FROM (SELECT DISTINCT * FROM rejected_applications) GROUP BY 1
) d ON a.state IS NOT DISTINCT FROM d.state
"""
