"""DuckDB SQL fragments shared by the reference queries.

The `*_sql` modules import nothing from the Spark code, so a bug there cannot affect both and go undetected.
"""

from collections.abc import Iterable

SOURCE_TABLES = (
    "application_train",
    "bureau",
    "bureau_balance",
    "previous_application",
    "installments_payments",
    "credit_card_balance",
    "pos_cash_balance",
    "accepted_loans",
    "rejected_applications",
)

# CSV values treated as null.
NULL_MARKERS = """('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
    '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')"""

LOANS = "(SELECT * FROM accepted_loans WHERE funded_amnt IS NOT NULL)"
IS_BAD = "loan_status IN ('Defaulted', 'Written off')"
BAD_LOANS = f"count(*) FILTER ({IS_BAD})"
DEFAULT_RATE = f"{BAD_LOANS} / nullif(count(loan_status), 0)"
LATE_LEVEL = "CASE WHEN regexp_full_match(status, '[0-5]') THEN status::INT END"


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def cells(table: str) -> str:
    """Return a subquery that unpivots a table into `(column_name, value)` rows, with values cast to text."""
    return f"""(SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM {table})
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*))))"""


def null_if_missing(expr: str) -> str:
    return f"CASE WHEN {expr} NOT IN {NULL_MARKERS} THEN {expr} END"


def is_number(expr: str) -> str:
    return rf"regexp_full_match({expr}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"


def iso_date(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} NOT LIKE '0000%' THEN try_cast({expr} AS DATE) END"""


def month_start(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '[A-Z][a-z][a-z]-[0-9]{{4}}')
        AND {expr} NOT LIKE '%0000' THEN try_strptime({expr}, '%b-%Y')::DATE END"""


def percent(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?%') THEN rtrim({expr}, '%')::DOUBLE END"


def zip_prefix(expr: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({expr}, '[0-9]{{3}}xx') THEN left({expr}, 3) END"
    )


def tenure_years(expr: str) -> str:
    return f"""CASE WHEN {expr} = '< 1 year' THEN 0 WHEN {expr} = '10+ years' THEN 10
        WHEN regexp_full_match({expr}, '1 year|[2-9] years') THEN left({expr}, 1)::INT END"""


def trimmed(expr: str) -> str:
    return f"trim({expr}, ' ')"


def money(amount: str) -> str:
    """Return SQL that casts an amount to an exact decimal, treating null as 0."""
    return f"coalesce({amount}, 0)::DECIMAL(24, 3)"


def clean_text(expr: str) -> str:
    return f"nullif(nullif({trimmed(expr)}, ''), 'XNA')"
