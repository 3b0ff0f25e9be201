"""Tests for physical plan properties that affect scalability: column pruning, pushdown, shuffles and windows."""

import re

import pytest

from creditlake.plans import checks, history, lending, silver
from tests.support import get_physical_plan


def parse_scanned_columns(plan):
    return [
        set(re.findall(r"(\w+):", fields))
        for fields in re.findall(r"ReadSchema: struct<(.*)", plan)
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_tables):
    plan = get_physical_plan(lending.funding_gap(spark, sample_tables))
    assert parse_scanned_columns(plan) == [{"loan_amnt", "funded_amnt", "purpose"}]
    assert "IsNotNull(funded_amnt)" in plan


def test_unified_view_parses_only_required_columns(spark, sample_tables):
    plan = get_physical_plan(lending.approx_score_quantiles(spark, sample_tables))
    assert {"amount_requested", "risk_score"} in parse_scanned_columns(plan)
    assert "RLIKE" not in plan


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (history.payment_timeliness, 0),
        (lending.unify_applications, 0),
        (history.settle_instalments, 1),
        (history.card_balance_trend, 1),
        (lending.pricing_by_grade, 1),
        (lending.rejected_segments, 1),
        (silver.dedupe_by_business_key, 1),
        (history.payment_behaviour, 2),
        (checks.check_references, 3),
    ],
    ids=lambda param: getattr(param, "__name__", None),
)
def test_jobs_have_expected_hash_shuffle_count(spark, sample_tables, job, shuffles):
    assert (
        get_physical_plan(job(spark, sample_tables)).count("Exchange hashpartitioning")
        == shuffles
    )


@pytest.mark.parametrize(
    "job",
    [
        silver.dedupe_by_business_key,
        silver.surrogate_keys,
        history.loan_progress,
        checks.check_month_continuity,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_window_functions_over_unbounded_groups(spark, sample_tables, job):
    assert "Window" not in get_physical_plan(job(spark, sample_tables))
