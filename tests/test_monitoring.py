"""Tests for risk monitoring reports, using small inputs with hand-calculated expected values."""

import math
from datetime import date, datetime

from creditlake.operators import evaluation, monitoring, scorecard
from tests.support import assert_rows, table


def test_default_curves_cover_each_observed_age_and_exclude_younger_loans(spark):
    loans = table(
        spark,
        issue_d=[
            "Nov-2018",
            "Nov-2018",
            "Dec-2018",
            "Dec-2018",
            "Jan-2019",
            "Mar-2019",
            "unreadable",
        ],
        defaulted_on=[
            date(2019, 2, 5),
            None,
            date(2019, 1, 31),
            date(2019, 2, 20),
            None,
            None,
            date(2019, 1, 1),
        ],
    )
    expected = [
        (2018, 0, 4, 0, 0, 0.0),
        (2018, 1, 4, 1, 1, 0.25),
        (2018, 2, 4, 0, 1, 0.25),
        (2018, 3, 2, 1, 1, 0.5),
        (2019, 0, 1, 0, 0, 0.0),
        (2019, 1, 1, 0, 0, 0.0),
    ]
    assert_rows(monitoring.default_curves(loans, as_of=date(2019, 2, 15)), expected)


def test_latest_notice_sets_or_clears_default_date(spark):
    loans = table(
        spark,
        id=["corrected", "withdrawn", "never notified", "sound"],
        loan_status=["Defaulted", "Open", "Written off", "Repaid"],
        issue_d=["Jan-2018"] * 4,
        last_pymnt_d=["May-2018"] * 4,
    )
    notices = table(
        spark,
        notice_id=[4, 3, 2, 1, 5],
        loan_id=["corrected", "corrected", "withdrawn", "withdrawn", "unknown"],
        reported_at=[datetime(2018, month, 1) for month in (7, 8, 7, 8, 8)],
        default_date=[
            date(2018, 6, 1),
            date(2018, 4, 9),
            date(2018, 6, 1),
            None,
            date(2018, 6, 1),
        ],
    )
    expected = {
        "corrected": date(2018, 4, 9),
        "withdrawn": None,
        "never notified": date(2018, 5, 1),
        "sound": None,
    }
    assert_rows(
        monitoring.with_default_dates(loans, notices).select("id", "defaulted_on"),
        expected.items(),
    )


def test_portfolio_at_risk_reports_write_offs_separately_from_outstanding_principal(
    spark,
):
    snapshots = table(
        spark,
        month=[1, 1, 1, 2, 2, 2, 2, 2],
        grade=["A"] * 8,
        loan_status=[
            "Open",
            "Late 16-30",
            "Late 31-120",
            "Open",
            "Late 16-30",
            "Written off",
            "Repaid",
            None,
        ],
        out_prncp=[600.0, 200.0, 200.0, 600.0, 200.0, 200.0, 0.0, 50.0],
    )
    expected = [
        (1, "A", 3, 1000.0, 2, 400.0, 0.4, 0.0, 0.0, 0.4, 0.0),
        (2, "A", 2, 800.0, 1, 200.0, 0.25, 0.0, 200.0, 0.4, 50.0),
    ]
    assert_rows(monitoring.portfolio_at_risk(snapshots), expected)


def test_rare_category_without_defaults_has_positive_weight_of_evidence(spark):
    df = table(
        spark, target=[1] + [0] * 9, job=["common"] * 9 + ["rare"], same=["x"] * 10
    )
    # Smoothing adds 0.5 bad and 4.5 good rows per category, so `job` totals 2 bad and 18 good.
    common_woe = math.log((12.5 / 18) / (1.5 / 2))
    rare_woe = math.log((5.5 / 18) / (0.5 / 2))
    expected = [
        (
            "job",
            "common",
            9,
            1,
            1 / 9,
            common_woe,
            -common_woe / 18,
            (rare_woe - common_woe) / 18,
            1,
        ),
        (
            "job",
            "rare",
            1,
            0,
            0.0,
            rare_woe,
            rare_woe / 18,
            (rare_woe - common_woe) / 18,
            1,
        ),
        ("same", "x", 10, 1, 0.1, 0.0, 0.0, 0.0, 2),
    ]
    assert rare_woe > 0
    assert_rows(evaluation.information_values(df, "target", ["job", "same"]), expected)


def test_calibration_compares_scorecard_predictions_with_observed_defaults(spark):
    indicators = table(
        spark,
        target=[1, 1, 0],
        outside_score=[0.0, 0.0, 1.0],
        refusal_rate=[0.0, 0.75, 0.0],
        late_payment_rate=[0.5, 0.0, 0.0],
        overdue_elsewhere=[0, 1, 0],
    )
    scored = scorecard.apply_scorecard(indicators, scorecard.Scorecard())
    low_prob = 1 / (1 + math.exp(4.5))
    expected = [
        ("high", 2, 0.5, 1.0, 0.25, math.sqrt(2)),
        ("low", 1, low_prob, 0.0, low_prob**2, -math.exp(-2.25)),
    ]
    assert_rows(
        monitoring.calibration(scored, "target", "default_probability", ["risk_band"]),
        expected,
    )
