"""Tests for portfolio and origination reports, using four loans with hand-calculated expected values."""

import math
from datetime import date

import pytest

from creditlake.operators import marts, origination, portfolio
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def accepted(spark):
    """Return four accepted loans and a trailer row."""
    return table(
        spark,
        loan_amnt=[1000.0, 5000.0, 1500.0, None, None],
        funded_amnt=[1000.0, 3000.0, 2000.0, 2000.0, None],
        loan_status=["Repaid", "Written off", "Open", None, None],
        grade=["A", "A", None, None, None],
        sub_grade=["A1", "A2", "B1", None, None],
        int_rate=[6.0, 10.0, 20.0, None, None],
        term=[" 36 months", "36 months", "60 months", "5 years", None],
        installment=[100.0, 500.0, 50.0, None, None],
        annual_inc=[12_000.0, 20_000.0, 0.0, 40_000.0, None],
        dti=[30.0, 10.0, None, None, None],
        fico_range_low=[700.0, 660.0, 640.0, None, None],
        fico_range_high=[704.0, 664.0, None, None, None],
        delinq_2yrs=[0.0, 3.0, None, None, None],
        pub_rec=[1.0, None, 0.0, None, None],
        inq_last_6mths=[1.0, 2.0, None, 4.0, None],
        total_pymnt=[1100.0, 1500.0, 500.0, None, None],
        total_rec_prncp=[1000.0, 1000.0, 300.0, None, None],
        total_rec_int=[100.0, 200.0, 200.0, None, None],
        recoveries=[0.0, 300.0, None, None, None],
        collection_recovery_fee=[0.0, 50.0, None, None, None],
        settlement_amount=[None, 900.0, None, None, None],
        issue_d=["Dec-2015", "Dec-2015", "Mar-2016", "mar-2016", None],
        last_pymnt_d=["Dec-2016", "Jun-2016", "Feb-2016", None, None],
        earliest_cr_line=["Dec-2005", "unknown", None, None, None],
        addr_state=["QA", "QA", "QB", "QB", None],
        zip_code=["001xx", "002xx", None, "4xx", None],
        emp_length=["< 1 year", "10+ years", "1 years", None, None],
    )


@pytest.fixture(scope="module")
def loans(accepted):
    return portfolio.funded_loans(accepted)


@pytest.fixture(scope="module")
def rejected(spark):
    return table(
        spark,
        amount_requested=[5000.0, 5000.0, 35_000.0],
        application_date=["2016-03-14", "2016-03-14", "2016-02-30"],
        risk_score=[600.0, 600.0, None],
        debt_to_income_ratio=["30.5%", "30.5%", "-1%"],
        state=["QA", "QA", "QA"],
        zip_code=["005xx", "005xx", None],
        employment_length=["2 years", "2 years", None],
    )


def test_default_rates_exclude_unknown_statuses(loans):
    expected = [
        ("grade", "A", 2, 0.5, 2000.0, 1, 0.5),
        ("grade", None, 2, 0.5, 2000.0, 0, 0.0),
        ("all", None, 4, 1.0, 2000.0, 1, 1 / 3),
    ]
    assert_rows(portfolio.default_rate_by_segment(loans, ["grade"]), expected)


def test_overfunding_does_not_offset_shortfall(loans):
    expected = [
        ("A", 2, 6000.0, 4000.0, 2 / 3, 1, 2000.0, 2000.0),
        (None, 1, 1500.0, 2000.0, 4 / 3, 0, 0.0, 0.0),
    ]
    assert_rows(portfolio.funding_gap(loans, ["grade"]), expected)


def test_pricing_distinguishes_null_grade_from_subtotal(loans):
    expected = [
        ("sub_grade", "A", "A1", 1, 6.0, 6.0, 6.0, 6.0),
        ("sub_grade", "A", "A2", 1, 10.0, 10.0, 10.0, 10.0),
        ("sub_grade", None, "B1", 1, 20.0, 20.0, 20.0, 20.0),
        ("grade", "A", None, 2, 8.0, 9.0, 6.0, 10.0),
        ("grade", None, None, 1, 20.0, 20.0, 20.0, 20.0),
        ("total", None, None, 3, 12.0, 76 / 6, 6.0, 20.0),
    ]
    assert_rows(portfolio.pricing_by_grade(loans), expected)


def test_payment_burden_requires_income_and_correlations_require_two_loans(loans):
    expected = [
        ("low", 2, 0.2, -1.0, 1.0, -1.0),
        ("none", 1, None, None, None, None),
        ("middle", 1, None, None, None, None),
        ("all", 4, 0.2, -1.0, 8 / math.sqrt(848 * 2), -1.0),
    ]
    assert_rows(portfolio.affordability(loans), expected)


def test_fico_score_requires_both_range_bounds(loans):
    expected = [
        ("A", 2, 682.0, 1.5, 1.0, 1.5, 0.5),
        (None, 2, None, None, 0.0, 4.0, None),
    ]
    assert_rows(portfolio.history_by_grade(loans), expected)


def test_term_rate_risk_includes_subtotals_and_grand_total(loans):
    cells = [
        ("36", "under_10", 1, 0, 0.0),
        ("36", "10_15", 1, 1, 1.0),
        ("60", "20_up", 1, 0, 0.0),
    ]
    cells += [("unknown", "unknown", 1, 0, None)]
    by_term = [
        ("36", "all", 2, 1, 0.5),
        ("60", "all", 1, 0, 0.0),
        ("unknown", "all", 1, 0, None),
    ]
    by_rate = [("all", *cell[1:]) for cell in cells]
    assert_rows(
        portfolio.term_rate_risk(loans),
        [*cells, *by_term, *by_rate, ("all", "all", 4, 1, 1 / 3)],
    )


def test_recoveries_are_net_of_fees(loans):
    assert_rows(
        portfolio.recovery(loans, ["grade"]), [("A", 1, 2000.0, 250.0, 0.125, 900.0)]
    )


def test_vintages_report_cumulative_funding_and_keep_negative_durations(loans):
    expected = [
        (date(2015, 12, 1), 2, 4000.0, 4000.0, 0.5, 9.0, 120.0),
        (date(2016, 3, 1), 1, 2000.0, 6000.0, 0.0, -1.0, None),
    ]
    assert_rows(portfolio.vintages(loans), expected)


def test_tied_regions_share_a_rank(loans):
    expected = [
        ("state", "QA", None, 2, 1, 0.5, 0.5, 1),
        ("state", "QB", None, 1, 0, 0.0, -math.sqrt(0.5), 2),
        ("zip", "QA", "002xx", 1, 1, 1.0, math.sqrt(2), 1),
        ("zip", "QA", "001xx", 1, 0, 0.0, -math.sqrt(0.5), 2),
        ("zip", "QB", None, 1, 0, 0.0, -math.sqrt(0.5), 2),
    ]
    assert_rows(portfolio.regional_risk(loans), expected)


def test_returns_are_ratios_of_sums_with_nulls_as_zero(loans):
    expected = [
        ("A", 2, 4000.0, -0.35, 0.075, 0.5),
        (None, 2, 4000.0, -0.875, 0.05, 0.075),
    ]
    assert_rows(portfolio.portfolio_return(loans, ["grade"]), expected)


def test_accepted_and_rejected_applications_are_unified_into_one_schema(
    accepted, rejected
):
    expected = [
        ("approved", 1000.0, date(2015, 12, 1), 702.0, 30.0, "QA", "001", 0),
        ("approved", 5000.0, date(2015, 12, 1), 662.0, 10.0, "QA", "002", 10),
        ("approved", 1500.0, date(2016, 3, 1), None, None, "QB", None, None),
        ("approved", None, None, None, None, "QB", None, None),
        *[("rejected", 5000.0, date(2016, 3, 14), 600.0, 30.5, "QA", "005", 2)] * 2,
        ("rejected", 35_000.0, None, None, -1.0, "QA", None, None),
    ]
    assert_rows(
        origination.unify_applications(accepted, rejected).drop("tenure", "date_text"),
        expected,
    )


def test_rejection_rate_change_is_relative_to_previous_non_empty_band(
    accepted, rejected
):
    rates = origination.rejection_rate(
        origination.unify_applications(accepted, rejected)
    )
    expected = [
        ("state", "QA", 5, 3, 0.6, None),
        ("state", "QB", 2, 0, 0.0, None),
        ("amount", None, 1, 0, 0.0, None),
        ("amount", "0", 2, 0, 0.0, None),
        ("amount", "5000", 3, 2, 2 / 3, 2 / 3),
        ("amount", "30000", 1, 1, 1.0, 1 / 3),
        ("dti", None, 3, 1, 1 / 3, None),
        ("dti", "10", 1, 0, 0.0, None),
        ("dti", "30", 3, 2, 2 / 3, 2 / 3),
    ]
    assert_rows(rates.filter("segment_by <> 'tenure'"), expected)


def test_rejected_profile_reports_mean_score_and_score_coverage(rejected):
    profile = origination.rejected_profile(origination.refused_applications(rejected))
    duplicate_row_segments = {
        "tenure": "2 years",
        "year": "2016",
        "month": "03",
        "amount": "5000",
        "dti": "30",
    }
    unique_row_segments = dict.fromkeys(duplicate_row_segments) | {"amount": "30000"}
    expected = [
        (*segment, 2, 5000.0, 600.0, 1.0) for segment in duplicate_row_segments.items()
    ]
    expected += [
        (*segment, 1, 35_000.0, None, 0.0) for segment in unique_row_segments.items()
    ]
    assert_rows(profile, [("state", "QA", 3, 15_000.0, 600.0, 2 / 3), *expected])


def test_score_drift_compares_each_year_with_previous_available_year(spark):
    applications = table(
        spark,
        event_date=[date(2015, 1, 1), date(2017, 1, 1), None],
        score=[600.0, None, 700.0],
    )
    # Smoothing adds 0.5 to each of the six bin counts, so two bins swap proportions 3/8 and 1/8.
    assert_rows(
        origination.score_drift(applications),
        [(2015, 1, 1.0, None), (2017, 1, 0.0, math.log(3) / 2)],
    )


def test_rejection_star_keeps_duplicates_and_rows_with_unknown_dimension_members(
    rejected,
):
    star = marts.build_rejection_star(rejected)
    assert (
        star.facts["fact_rejection"].count() == 3 and star.unresolved_keys().isEmpty()
    )
    expected = [
        (2016, "QA", "2 years", "medium", 2, 1, 10_000.0),
        (None, "QA", None, None, 1, 0, 35_000.0),
    ]
    assert_rows(marts.rejection_report(star), expected)
