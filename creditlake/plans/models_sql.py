"""DuckDB reference queries for the scoring and evaluation jobs. Trained models have no SQL equivalent."""

from creditlake.plans.common_sql import IS_BAD, union_all

# Compute the AUC as the normalised Mann-Whitney U statistic, using the midranks of the bad loans.
SCORE_EVALUATION = union_all(
    f"""SELECT '{name}' AS score_name,
        (avg(place) FILTER (bad) - (count(*) FILTER (bad) + 1) / 2)
            / nullif(count(*) FILTER (NOT bad), 0) AS auc,
        count(*) FILTER (flagged AND bad) AS true_positives,
        count(*) FILTER (flagged AND NOT bad) AS false_positives,
        count(*) FILTER (NOT flagged AND bad) AS false_negatives,
        count(*) FILTER (NOT flagged AND NOT bad) AS true_negatives
    FROM (
        SELECT {IS_BAD} AS bad, {name} {cutoff_condition} AS flagged,
            rank() OVER (ORDER BY {name} {sort_order}) + (count(*) OVER (PARTITION BY {name}) - 1) / 2 AS place
        FROM accepted_loans WHERE {name} IS NOT NULL AND ({IS_BAD} OR loan_status IN ('Repaid', 'Prepaid'))
    )"""
    for name, sort_order, cutoff_condition in [
        ("int_rate", "ASC", ">= 15"),
        ("dti", "ASC", ">= 25"),
        ("fico_range_low", "DESC", "<= 680"),
    ]
)

CUSTOMER_SCORES = """
SELECT sk_id_curr, 1 / (1 + exp(1 + 3.5 * e - 0.8 * r - 2 * p - 0.4 * o)) AS default_probability,
    CASE WHEN default_probability < 0.05 THEN 'low' WHEN default_probability < 0.15 THEN 'medium'
        ELSE 'high' END AS risk_band
FROM (
    SELECT sk_id_curr, coalesce(list_avg([ext_score_1, ext_score_2, ext_score_3]), 0.5) AS e,
        (SELECT coalesce(avg(if(name_contract_status = 'Refused', 1, 0)), 0)
            FROM previous_application h WHERE h.sk_id_curr = a.sk_id_curr) AS r,
        (SELECT coalesce(avg((days_entry_payment > days_instalment)::INT), 0)
            FROM installments_payments h WHERE h.sk_id_curr = a.sk_id_curr) AS p,
        (sk_id_curr IN (SELECT sk_id_curr FROM bureau WHERE credit_day_overdue > 0))::INT AS o
    FROM application_train a
)
"""

DEFAULT_ASSOCIATIONS = """
SELECT column_name, count(value) AS value_count, avg(value) FILTER (target = 1) AS mean_default,
    avg(value) FILTER (target = 0) AS mean_no_default,
    CASE WHEN count(DISTINCT value) > 1 AND count(DISTINCT target) > 1
        THEN if(abs(corr(value, target)) < 1e-9, 0, corr(value, target)) END AS target_correlation
FROM (DESCRIBE application_train) LEFT JOIN (
    FROM (SELECT try_cast(COLUMNS(*) AS DOUBLE) FROM application_train WHERE target IN (0, 1))
    UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
) USING (column_name)
WHERE column_type <> 'VARCHAR' AND column_name NOT IN ('sk_id_curr', 'target')
GROUP BY 1
"""

STATUS_PROJECTION = """
WITH RECURSIVE statuses AS (SELECT unnest(['C', 'X', '0', '1', '2', '3', '4', '5']) AS status),
valid AS (SELECT * FROM bureau_balance SEMI JOIN statuses USING (status)),
observed AS (
    SELECT a.status, b.status AS next_status, count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS chance
    FROM valid a JOIN valid b ON a.sk_id_bureau = b.sk_id_bureau AND a.months_balance + 1 = b.months_balance
    GROUP BY 1, 2
), chances AS (
    FROM observed UNION ALL SELECT status, status, (status NOT IN (SELECT status FROM observed))::INT FROM statuses
), mix AS (
    SELECT 0 AS months_ahead, status, count(sk_id_bureau)::DOUBLE AS expected_credits
    FROM statuses
    LEFT JOIN (SELECT sk_id_bureau, arg_max(status, months_balance) AS status FROM valid GROUP BY 1) USING (status)
    GROUP BY status
    UNION ALL
    SELECT months_ahead + 1, next_status, sum(expected_credits * chance)
    FROM mix JOIN chances USING (status) WHERE months_ahead < 12 GROUP BY 1, 2
)
FROM mix
"""

# Additive smoothing: each category gets `added` pseudo-counts, split according to the overall class distribution.
CATEGORY_EVIDENCE = """
WITH labelled AS (SELECT * FROM application_train WHERE target IN (0, 1)),
prior AS (SELECT avg(target) AS risk, 0.5 / nullif(least(risk, 1 - risk), 0) AS added FROM labelled),
counts AS (
    SELECT column_name, value, count(*) AS row_count, count(*) FILTER (target = '1') AS defaults
    FROM (SELECT COLUMNS(*)::VARCHAR FROM labelled)
        UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
    GROUP BY 1, 2
), smoothed AS (
    SELECT counts.*, row_count - defaults + added * (1 - risk) AS goods, defaults + added * risk AS bads
    FROM counts JOIN (DESCRIBE application_train) USING (column_name), prior
    WHERE column_type = 'VARCHAR'
), evidence AS (
    SELECT column_name, value, row_count, defaults, defaults / row_count AS default_rate,
        ln(good / bad) AS weight_of_evidence, (good - bad) * ln(good / bad) AS information_value,
        sum((good - bad) * ln(good / bad)) OVER (PARTITION BY column_name) AS column_information_value
    FROM (
        SELECT *, goods / sum(goods) OVER whole AS good, bads / sum(bads) OVER whole AS bad
        FROM smoothed WINDOW whole AS (PARTITION BY column_name)
    )
)
SELECT *, if(column_information_value IS NULL, NULL, 1 + (
    SELECT count(DISTINCT column_name) FROM evidence other
    WHERE round(other.column_information_value, 12) > round(evidence.column_information_value, 12)
))::INT AS column_rank
FROM evidence
"""
