"""DuckDB reference queries for the landing jobs."""

from creditlake.plans.common_sql import (
    LOANS,
    NULL_MARKERS,
    is_number,
    iso_date,
    null_if_missing,
)

_HEADERS = {
    "amount_requested": "Amount Requested",
    "application_date": "Application Date",
    "loan_title": "Loan Title",
    "risk_score": "Risk_Score",
    "debt_to_income_ratio": "Debt-To-Income Ratio",
    "zip_code": "Zip Code",
    "state": "State",
    "employment_length": "Employment Length",
    "policy_code": "Policy Code",
}
_NUMBERS = ("amount_requested", "risk_score", "policy_code")

# Splitting on double quotes yields alternating unquoted and quoted segments. Commas and newlines are
# delimiters only in unquoted segments, so replace them there with control characters and split on those.
DELIVERED_RECORDS = f"""
WITH marked AS (
    SELECT file_id, array_to_string(list_transform(string_split(csv_text, '"'), lambda part, i:
        CASE WHEN i % 2 = 0 THEN part
        ELSE replace(regexp_replace(part, '\\r?\\n', chr(30), 'g'), ',', chr(31)) END), '"') AS text
    FROM landing_files WHERE csv_text <> ''
), files AS (
    SELECT file_id, list_transform(list_filter(string_split(text, chr(30)), lambda line: line <> ''),
        lambda line: list_transform(string_split(line, chr(31)), lambda field:
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END)) AS lines
    FROM marked
), numbered AS (
    SELECT file_id, lines[1] AS header, unnest(lines[2:]) AS fields, unnest(range(1, len(lines))) AS record_no
    FROM files
), named AS (
    SELECT *, len(fields) <> len(header) AS ragged,
        {", ".join(
            f"{null_if_missing(f"fields[list_position(header, '{header}')]")} AS {name}"
            for name, header in _HEADERS.items()
        )}
    FROM numbered
), records AS (
    SELECT *, {" + ".join(f"coalesce(NOT {is_number(name)}, false)::INT" for name in _NUMBERS)} AS bad
    FROM named
)"""

CSV_COLUMN_TYPES = f"""{DELIVERED_RECORDS},
headers AS (
    SELECT file_id, unnest(lines[1]) AS column_name, generate_subscripts(lines[1], 1) AS column_no FROM files
), fields AS (
    SELECT file_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS column_no
    FROM records WHERE NOT ragged
)
SELECT file_id, column_no::INT AS column_no, column_name, count(field) AS record_count,
    count(*) FILTER (field IN {NULL_MARKERS}) AS missing_count,
    CASE WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]{{1,18}}')) THEN 'long'
        WHEN bool_or(field NOT IN {NULL_MARKERS} AND NOT {is_number("field")}) THEN 'string'
        ELSE 'double' END AS data_type
FROM headers LEFT JOIN fields USING (file_id, column_no)
GROUP BY ALL
"""

DELIVERY_VERDICTS = f"""{DELIVERED_RECORDS}
SELECT file_id, record_no,
    CASE WHEN ragged THEN 'bad_field_count' WHEN bad > 0 THEN 'bad_number' ELSE 'loaded' END AS verdict,
    {", ".join(
        f"CASE WHEN verdict = 'loaded' THEN {name}{'::DOUBLE' if name in _NUMBERS else ''} END AS {name}"
        for name in _HEADERS
    )}
FROM records
"""

DELIVERY_CHECKS = f"""{DELIVERED_RECORDS},
headers AS (SELECT file_id, coalesce(lines[1], []) AS header, {list(_HEADERS.values())} AS declared FROM files)
SELECT file_id,
    array_to_string(list_sort([name FOR name IN declared IF name NOT IN h.header]), '|') AS missing_columns,
    array_to_string(list_sort(list_distinct([name FOR name IN h.header IF name NOT IN declared])), '|')
        AS extra_columns,
    count(record_no) AS record_count,
    count(*) FILTER (ragged) AS ragged_records,
    coalesce(sum(bad) FILTER (NOT ragged), 0)::BIGINT AS bad_values,
    missing_columns = '' AND extra_columns = '' AND ragged_records = 0 AND bad_values = 0 AS passed
FROM headers h LEFT JOIN records USING (file_id)
GROUP BY file_id, h.header, declared
"""

YEARLY_PUBLICATION = f"""
WITH dated AS (
    SELECT *, coalesce(strftime({iso_date("application_date")}, '%Y'), 'unknown') AS application_year
    FROM rejected_applications
)
SELECT application_year, count(*) AS row_count, count(risk_score) AS scored_rows,
    sum(amount_requested) AS amount_total
FROM (
    SELECT * FROM dated WHERE application_year <> '2018'
    UNION ALL SELECT DISTINCT * FROM dated WHERE application_year = '2018'
)
GROUP BY ALL
"""

EXPORT_TOTALS = f"""
SELECT unnest(['csv', 'parquet']) AS export_format, * FROM (
    SELECT nullif(grade, '') AS grade, count(*) AS loans, sum(funded_amnt) AS funded_total,
        count(nullif(title, '')) AS titled_loans, coalesce(sum(length(title)), 0)::BIGINT AS title_chars
    FROM {LOANS} GROUP BY 1
)
"""
