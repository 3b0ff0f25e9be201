"""Test credit indicators on datasets small enough to verify by hand."""

from datetime import date

from creditlake.operators import (
    applications,
    balances,
    bureau,
    monitoring,
    panels,
    payments,
)
from tests.support import assert_rows

PAYMENTS_SCHEMA = """
    sk_id_curr long, sk_id_prev long, num_instalment_version double, num_instalment_number long,
    days_instalment double, days_entry_payment double, amt_instalment double, amt_payment double
"""


def create_bureau_months(spark, **histories):
    """Build monthly bureau statuses with one credit per keyword argument.

    Each character is one month's status, starting at month -20. A dot marks a missing month.
    """
    rows = [
        (credit_id, month_index - 20, status)
        for credit_id, statuses in enumerate(histories.values(), 1)
        for month_index, status in enumerate(statuses)
        if status != "."
    ]
    return spark.createDataFrame(
        rows, "sk_id_bureau long, months_balance long, status string"
    )


def test_delinquency_rate_excludes_unrated_months_and_gap_ends_streak(spark):
    balance_df = create_bureau_months(
        spark, mixed="CX0015", gapped="11.1110", unrated="CX?"
    )
    assert_rows(
        bureau.delinquency_history(balance_df),
        [
            (1, 6, 2, 5, 0.5, 0.5, 2),
            (2, 6, 5, 1, 5 / 6, 1 / 6, 3),
            (3, 3, 0, None, None, None, 0),
        ],
    )


def test_customer_rates_are_ratios_of_sums(spark):
    credits_df = spark.createDataFrame(
        [(1, 10), (2, 10), (8, 10), (9, 20)], "sk_id_bureau long, sk_id_curr long"
    )
    balance_df = create_bureau_months(spark, short="2", long="000C", orphan="555")
    assert_rows(
        bureau.customer_delinquency(credits_df, balance_df),
        [(10, 3, 2, 1, 5, 1, 2, 0.25, 0.75), (20, 1, 0, 0, 0, 0, None, None, None)],
    )


def test_exposure_without_exchange_rates_never_sums_across_currencies(spark):
    rows = [
        ("C0", "Card", 10.0, 1.0),
        ("C0", None, 20.0, None),
        ("C1", "Card", 5.0, 2.0),
    ]
    schema = "credit_currency string, credit_type string, amt_credit_sum double, amt_credit_sum_debt double"
    assert_rows(
        bureau.exposure_by_currency(
            spark.createDataFrame(rows, schema), ["credit_type"]
        ),
        [
            *(
                ("credit_type", currency, credit_type, 1, credit, debt)
                for currency, credit_type, credit, debt in rows
            ),
            ("credit_currency", "C0", None, 2, 30.0, 1.0),
            ("credit_currency", "C1", None, 1, 5.0, 2.0),
        ],
    )


def test_status_transitions_do_not_span_missing_months(spark):
    transitions_df = panels.status_transitions(
        create_bureau_months(spark, only="001.5"),
        "sk_id_bureau",
        "months_balance",
        "status",
    )
    assert_rows(transitions_df, [("0", "0", 1, 0.5), ("0", "1", 1, 0.5)])


def test_projection_applies_transition_rates_and_treats_unobserved_statuses_as_absorbing(
    spark,
):
    balance_df = create_bureau_months(spark, slipped="001", new="0?")
    projection_df = panels.project_statuses(
        balance_df,
        "sk_id_bureau",
        "months_balance",
        "status",
        ["0", "1", "C"],
        horizon=2,
    )
    expected = {"0": [1.0, 0.5, 0.25], "1": [1.0, 1.5, 1.75], "C": [0.0, 0.0, 0.0]}
    assert_rows(
        projection_df,
        [
            (step, status, n)
            for status, counts in expected.items()
            for step, n in enumerate(counts)
        ],
    )


def test_rolling_mean_window_spans_calendar_months_not_rows(spark):
    rows = [(1, -4, 10.0), (1, -3, 20.0), (1, -1, 40.0), (1, 0, None), (2, 0, 5.0)]
    panel_df = spark.createDataFrame(rows, "card long, month long, balance double")
    assert_rows(
        panels.monthly_trend(panel_df, "card", "month", "balance"),
        [
            (1, -4, 10.0, 10.0, 10.0),
            (1, -3, 15.0, 20.0, 10.0),
            (1, -1, 30.0, 40.0, 10.0),
            (1, 0, 40.0, 40.0, 10.0),
            (2, 0, 5.0, 5.0, None),
        ],
    )


def test_split_payments_settle_one_instalment(spark):
    payments_df = spark.createDataFrame(
        [
            (7, 1, 1.0, 1, -30.0, -32.0, 0.3, 0.1),
            (7, 1, 1.0, 1, -30.0, -25.0, 0.3, 0.2),
            (7, 1, 1.0, 2, -20.0, -20.0, 100.0, 50.0),
            (7, 1, 1.0, 2, -20.0, -20.0, 100.0, 50.0),
            (7, 1, 1.0, 3, -10.0, None, 100.0, None),
        ],
        PAYMENTS_SCHEMA,
    )
    settled_df = payments.settle_instalments(payments_df).select(
        "payments", "amount_paid", "days_late", "settlement"
    )
    assert_rows(
        settled_df,
        [(2, 0.3, 5.0, "full"), (2, 100.0, 0.0, "full"), (0, 0.0, None, "unpaid")],
    )
    assert_rows(
        payments.payment_behaviour(payments_df),
        [(7, 3, 2, 100.3, 100.3 / 3, 2.5, 5.0, 0.5, 1 / 3)],
    )
    assert_rows(
        payments.payment_timeliness(payments_df)
        .select("days_late", "days_early", "timeliness")
        .distinct(),
        [
            (0.0, 2.0, "early"),
            (5.0, 0.0, "late"),
            (0.0, 0.0, "on_time"),
            (None, None, "unrecorded"),
        ],
    )


def test_loan_progress_uses_latest_month_even_with_null_values(spark):
    rows = [
        (7, 1, -2, 10.0, 5.0, "Active", 3),
        (7, 1, -1, None, None, None, 0),
        (7, 2, -1, 8.0, 2.0, "Active", None),
    ]
    schema = """
        sk_id_curr long, sk_id_prev long, months_balance long, cnt_instalment double,
        cnt_instalment_future double, name_contract_status string, sk_dpd long
    """
    assert_rows(
        balances.loan_progress(spark.createDataFrame(rows, schema)),
        [(7, 2, 1, 0, 0.75, 2.0, 1 / 3)],
    )


def test_segment_without_refusals_keeps_one_row(spark):
    rows = [
        ("web", "Approved", None),
        (None, "Refused", None),
        (None, "Refused", "XNA"),
        (None, None, "HC"),
    ]
    applications_df = spark.createDataFrame(
        rows, "channel string, name_contract_status string, code_reject_reason string"
    )
    assert_rows(
        applications.decision_breakdown(applications_df, ["channel"]).drop(
            "segment_by"
        ),
        [
            ("web", None, 1, 1.0, 0, None),
            (None, "unstated", 3, 0.0, 1, 1),
            (None, "XNA", 3, 0.0, 1, 1),
        ],
    )


def test_roll_rates_are_principal_weighted_and_use_corrected_snapshots(spark):
    july = date(2018, 7, 31)
    august = date(2018, 8, 31)
    october = date(2018, 10, 31)
    rows = [
        ("a", july, 1, "Open", 300.0),
        ("a", august, 1, "Late 16-30", 290.0),
        ("a", august, 2, "Open", 290.0),
        ("b", july, 1, "Open", 100.0),
        ("b", august, 1, "Late 16-30", 100.0),
        ("b", october, 1, "Defaulted", 100.0),
    ]
    schema = "loan_id string, snapshot_date date, loaded_at int, loan_status string, out_prncp double"
    states_df = monitoring.month_end_states(
        spark.createDataFrame(rows, schema).selectExpr("*", "'A' AS grade")
    )
    expected = [
        ("Open", "Open", 1, 300.0, 0.75),
        ("Open", "Late 16-30", 1, 100.0, 0.25),
    ]
    assert_rows(monitoring.roll_rates(states_df).drop("month"), expected)


def test_expected_loss_applies_realised_pd_and_lgd_to_outstanding_principal(spark):
    rows = [
        ("Written off", 100.0, 20.0, 25.0, 5.0),
        *[("Repaid", 100.0, 100.0, None, None)] * 3,
    ]
    rows += [("Open", 1000.0, 200.0, None, None), (None, 1000.0, 0.0, None, None)]
    schema = """
        loan_status string, funded_amnt double, total_rec_prncp double, recoveries double,
        collection_recovery_fee double
    """
    assert_rows(
        monitoring.expected_loss(spark.createDataFrame(rows, schema), []),
        [(4, 0.25, 0.75, 1, 800.0, 150.0)],
    )
