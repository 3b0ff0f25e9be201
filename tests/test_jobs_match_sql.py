"""Compare every job expressible in SQL with its reference query, on both dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from creditlake.plans import (
    checks,
    checks_sql,
    gated_release,
    gated_release_sql,
    history,
    history_refresh,
    history_refresh_sql,
    history_sql,
    landing,
    landing_sql,
    lending,
    lending_sql,
    loan_scoring,
    marts,
    marts_sql,
    models,
    models_sql,
    monitoring,
    monitoring_sql,
    profiles,
    profiles_sql,
    refresh,
    refresh_sql,
    silver,
    silver_sql,
)
from creditlake.plans.catalogue import jobs
from tests.support import assert_matches_sql, get_physical_plan

REFERENCE_SQL = {
    landing.infer_csv_types: landing_sql.CSV_COLUMN_TYPES,
    landing.load_deliveries_with_quarantine: landing_sql.DELIVERY_VERDICTS,
    landing.check_delivery_contract: landing_sql.DELIVERY_CHECKS,
    landing.publish_by_year: landing_sql.YEARLY_PUBLICATION,
    landing.export_portfolio_mart: landing_sql.EXPORT_TOTALS,
    profiles.profile_application_train: profiles_sql.APPLICATION_PROFILE,
    profiles.profile_bureau: profiles_sql.BUREAU_PROFILE,
    profiles.profile_bureau_balance: profiles_sql.BUREAU_BALANCE_PROFILE,
    profiles.profile_previous_application: profiles_sql.PREVIOUS_APPLICATION_PROFILE,
    profiles.profile_installments_payments: profiles_sql.PAYMENTS_PROFILE,
    profiles.profile_credit_card_balance: profiles_sql.CARD_BALANCE_PROFILE,
    profiles.profile_pos_cash_balance: profiles_sql.POS_BALANCE_PROFILE,
    profiles.profile_accepted_loans: profiles_sql.ACCEPTED_PROFILE,
    profiles.profile_rejected_applications: profiles_sql.REJECTED_PROFILE,
    profiles.preview_business_columns: profiles_sql.FIRST_LOANS,
    profiles.schema_catalogue: profiles_sql.SCHEMA_CATALOGUE,
    profiles.null_ranking: profiles_sql.NULL_RANKING,
    profiles.null_patterns: profiles_sql.NULL_PATTERNS,
    profiles.cardinality_classes: profiles_sql.CARDINALITY_CLASSES,
    profiles.duplicate_impact: profiles_sql.DUPLICATE_IMPACT,
    silver.silver_previous_application: silver_sql.STANDARDISED_APPLICATIONS,
    silver.silver_accepted_loans: silver_sql.TYPED_LOANS,
    silver.silver_bureau_status: silver_sql.BUREAU_STATUSES,
    silver.dedupe_by_business_key: silver_sql.BEST_ROW_PER_APPLICATION,
    silver.drop_sparse_columns: silver_sql.SPARSE_COLUMNS,
    silver.impute_applications: silver_sql.IMPUTED_APPLICATIONS,
    silver.group_rare_job_titles: silver_sql.JOB_GROUPS,
    silver.encode_categories: silver_sql.CATEGORY_CODES,
    silver.categorize_loan_titles: silver_sql.TITLE_PURPOSES,
    checks.check_keys: checks_sql.KEY_CHECKS,
    checks.check_references: checks_sql.REFERENCE_CHECKS,
    checks.check_domains: checks_sql.DOMAIN_CHECKS,
    checks.check_consistency: checks_sql.CONSISTENCY_CHECKS,
    checks.classify_nulls: checks_sql.NULL_CLASSES,
    checks.check_month_continuity: checks_sql.MONTH_GAPS,
    checks.check_freshness: checks_sql.FRESHNESS,
    checks.payments_quality_gate: checks_sql.PAYMENT_VERDICTS,
    history.bureau_summary: history_sql.BUREAU_SUMMARY,
    history.bureau_exposure: history_sql.BUREAU_EXPOSURE,
    history.delinquency_history: history_sql.DELINQUENCY_HISTORY,
    history.customer_delinquency: history_sql.CUSTOMER_DELINQUENCY,
    history.status_transitions: history_sql.STATUS_TRANSITIONS,
    history.application_history: history_sql.APPLICATION_HISTORY,
    history.application_cadence: history_sql.APPLICATION_CADENCE,
    history.product_preference: history_sql.PRODUCT_PREFERENCE,
    history.decision_breakdown: history_sql.DECISION_BREAKDOWN,
    history.payment_timeliness: history_sql.PAYMENT_TIMELINESS,
    history.settle_instalments: history_sql.SETTLED_INSTALMENTS,
    history.payment_behaviour: history_sql.PAYMENT_BEHAVIOUR,
    history.card_utilisation: history_sql.CARD_UTILISATION,
    history.drawing_mix: history_sql.DRAWING_MIX,
    history.loan_progress: history_sql.LOAN_PROGRESS,
    history.card_balance_trend: history_sql.CARD_BALANCE_TREND,
    history.risk_by_contract_status: history_sql.RISK_BY_CONTRACT_STATUS,
    history.credit_history: history_sql.CREDIT_HISTORY,
    lending.default_rate_by_segment: lending_sql.DEFAULT_RATE_BY_SEGMENT,
    lending.funding_gap: lending_sql.FUNDING_GAP,
    lending.pricing_by_grade: lending_sql.PRICING_BY_GRADE,
    lending.affordability: lending_sql.AFFORDABILITY,
    lending.history_by_grade: lending_sql.HISTORY_BY_GRADE,
    lending.term_rate_risk: lending_sql.TERM_RATE_RISK,
    lending.recovery_effectiveness: lending_sql.RECOVERY,
    lending.vintages: lending_sql.VINTAGES,
    lending.regional_risk: lending_sql.REGIONAL_RISK,
    lending.portfolio_return: lending_sql.PORTFOLIO_RETURN,
    lending.unify_applications: lending_sql.UNIFIED_APPLICATIONS,
    lending.rejection_rate: lending_sql.REJECTION_RATES,
    lending.score_by_decision: lending_sql.SCORE_BY_DECISION,
    lending.rejected_segments: lending_sql.REJECTED_SEGMENTS,
    lending.score_drift: lending_sql.SCORE_DRIFT,
    marts.dim_time: marts_sql.CALENDAR,
    marts.rejection_star: marts_sql.REJECTION_MART,
    marts.credit_history_star: marts_sql.CREDIT_HISTORY_MART,
    marts.loan_history_scd2: marts_sql.LOAN_VERSIONS,
    marts.customer_features: marts_sql.CUSTOMER_FEATURES,
    refresh.lake_refresh: refresh_sql.PORTFOLIO_RISK,
    models.evaluate_risk_score: models_sql.SCORE_EVALUATION,
    models.score_customers: models_sql.CUSTOMER_SCORES,
    models.default_drivers: models_sql.DEFAULT_ASSOCIATIONS,
    models.delinquency_projection: models_sql.STATUS_PROJECTION,
    models.category_evidence: models_sql.CATEGORY_EVIDENCE,
    monitoring.portfolio_at_risk: monitoring_sql.PORTFOLIO_AT_RISK,
    monitoring.loan_roll_rates: monitoring_sql.ROLL_RATES,
    monitoring.vintage_default_curves: monitoring_sql.DEFAULT_CURVES,
    monitoring.expected_loss_by_grade: monitoring_sql.EXPECTED_LOSS,
    monitoring.scorecard_backtest: monitoring_sql.SCORECARD_CALIBRATION,
    history_refresh.credit_history_refresh: history_refresh_sql.VALIDATED_FEATURES,
    gated_release.quality_gated_release: gated_release_sql.RELEASE_OUTCOMES,
    silver.silver_monthly_balances: silver_sql.MONTHLY_BALANCES,
    history.recent_arrears: history_sql.RECENT_ARREARS,
    marts.credit_default_dataset: marts_sql.DEFAULT_DATASET,
    history.customer_debt_profile: history_sql.DEBT_PROFILE,
    silver.silver_rejected_applications: silver_sql.TYPED_REJECTIONS,
    silver.surrogate_keys: silver_sql.NUMBERED_COPIES,
    marts.loan_star: marts_sql.LOAN_MART,
}

# Surrogate keys have no prescribed format; their properties are tested separately.
SURROGATE_KEYS = (
    "application_key",
    "row_key",
    "geography_key",
    "risk_key",
    "credit_key",
)

# Sketches and fitted models are tested against error bounds and holdout accuracy instead.
APPROXIMATE_JOBS = {
    profiles.approx_distinct_counts,
    lending.approx_score_quantiles,
    models.customer_default_model,
    models.loan_default_model,
    models.approval_model,
    models.segment_borrowers,
    loan_scoring.score_open_loans,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, job, tables_dir):
    result = job(spark, tables_dir).drop(*SURROGATE_KEYS)
    assert_matches_sql(result, REFERENCE_SQL[job], tables_dir)
    plan = get_physical_plan(result)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons concurrently, since one job on tiny tables cannot saturate the cores."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["job"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, tables): pool.submit(compare, spark, job, request.getfixturevalue(tables))
        for job, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["rough_tables", "empty_tables"])
@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


def test_every_job_is_covered():
    assert set(jobs().values()) == set(REFERENCE_SQL) | APPROXIMATE_JOBS
