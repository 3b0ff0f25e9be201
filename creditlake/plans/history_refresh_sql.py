"""DuckDB reference query for the features published by the credit history refresh."""

from creditlake.plans.common_sql import clean_text

VALIDATED_FEATURES = f"""
WITH outside AS (FROM bureau WHERE (amt_credit_sum_debt < 0) IS NOT TRUE),
payments AS (
    FROM installments_payments p
    WHERE days_instalment IS NOT NULL AND amt_instalment >= 0 AND (days_entry_payment IS NULL) = (amt_payment IS NULL)
        AND coalesce(amt_payment, 0) >= 0
        AND NOT EXISTS (FROM previous_application o WHERE o.sk_id_prev = p.sk_id_prev AND o.sk_id_curr <> p.sk_id_curr)
)
SELECT sk_id_curr, {clean_text("income_type")} AS income_type,
    (SELECT coalesce(sum(amt_credit_sum_debt), 0) FROM outside WHERE sk_id_curr = a.sk_id_curr) AS bureau_debt,
    (SELECT count(*) FROM outside JOIN bureau_balance USING (sk_id_bureau)
        WHERE sk_id_curr = a.sk_id_curr AND regexp_full_match(status, '[1-5]')) AS bureau_late_months,
    (SELECT count(*) FROM previous_application
        WHERE sk_id_curr = a.sk_id_curr AND {clean_text("name_contract_status")} = 'Refused') AS refusals,
    (SELECT coalesce(sum(amt_payment), 0) FROM payments WHERE sk_id_curr = a.sk_id_curr) AS total_paid,
    (SELECT count(*) FROM payments WHERE sk_id_curr = a.sk_id_curr AND days_entry_payment > days_instalment)
        AS late_payments,
    (SELECT count(*) FROM credit_card_balance
        WHERE sk_id_curr = a.sk_id_curr AND sk_dpd > 0 AND (sk_dpd_def > sk_dpd) IS NOT TRUE) AS card_late_months,
    (SELECT count(*) FROM pos_cash_balance
        WHERE sk_id_curr = a.sk_id_curr AND sk_dpd > 0 AND (cnt_instalment_future > cnt_instalment) IS NOT TRUE)
        AS pos_late_months
FROM application_train a WHERE target IN (0, 1)
"""
