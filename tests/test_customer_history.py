"""Test indicators and lake layers against hand-calculated results for customers with and without credit history."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from creditlake.errors import ReconciliationError
from creditlake.operators import arrears
from creditlake.plans import history, history_refresh, marts, silver
from tests.support import assert_rows, table

TABLES = {
    "application_train": {
        "sk_id_curr": [1, 2, 3],
        "target": [1, 0, 7],
        "income_type": [" Working ", "XNA", " refused "],
        "amt_income_total": [1000.0, 0.0, 10.0],
    },
    "bureau": {
        "sk_id_bureau": [10, 11, 12, 13],
        "sk_id_curr": [1] * 4,
        "credit_active": ["Active", None, "Closed", "Sold"],
        "credit_type": ["Card"] * 4,
        "credit_currency": ["C1", "C3", "C1", "C1"],
        "credit_day_overdue": [0, 9, None, 0],
        "amt_credit_sum": [400.0, None, 50.0, 80.0],
        "amt_credit_sum_debt": [130.0, 30.0, None, -10.0],
    },
    "currency_rates": {"credit_currency": ["C1"], "rate_to_base": [2.0]},
    "bureau_balance": {
        "sk_id_bureau": [10, 10, 10, 10, 13, 99],
        "months_balance": [0, -2, -3, -12, -1, 0],
        "status": ["0", " 1", "2", "5", "1", "3"],
    },
    "previous_application": {
        "sk_id_prev": [20, 21, 22, 23],
        "sk_id_curr": [1, 1, 1, 9],
        "name_contract_status": ["Approved", "Refused", " Refused", "Canceled"],
        "name_contract_type": ["Revolving loans", "Consumer loans", "XNA", None],
        "amt_application": [300.0, 0.0, None, None],
        "amt_credit": [250.0, 900.0, None, None],
        "days_decision": [-400, -30, None, None],
    },
    "installments_payments": {
        "sk_id_curr": [1] * 4,
        "sk_id_prev": [20, 20, 20, 23],
        "num_instalment_version": [1.0] * 4,
        "num_instalment_number": [1, 1, 2, 1],
        "days_instalment": [-60.0, -60.0, -30.0, -30.0],
        "days_entry_payment": [-61.0, -55.0, -30.0, -1.0],
        "amt_instalment": [70.0, 70.0, 50.0, 999.0],
        "amt_payment": [40.0, 30.0, 50.0, 999.0],
    },
    "credit_card_balance": {
        "sk_id_curr": [1] * 3,
        "sk_id_prev": [30] * 3,
        "months_balance": [-4, -3, -1],
        "name_contract_status": ["Signed", "Active", "Active"],
        "sk_dpd": [5, None, 0],
        "sk_dpd_def": [9, None, 0],
        "amt_balance": [150.0, 50.0, 80.0],
        "amt_credit_limit_actual": [100.0, 100.0, 0.0],
        "amt_total_receivable": [160.0, None, 40.0],
        "amt_payment_current": [23.0, None, 0.0],
        "amt_payment_total_current": [23.0, 5.0, 0.0],
        "amt_drawings_current": [100.0, 0.0, 100.0],
        "amt_drawings_atm_current": [50.0, None, None],
        "amt_drawings_pos_current": [30.0, None, 70.0],
    },
    "pos_cash_balance": {
        "sk_id_curr": [1] * 4,
        "sk_id_prev": [20, 20, 41, 42],
        "months_balance": [-2, -1, -20, -20],
        "name_contract_status": ["Active", "Active", "Completed ", "Demand"],
        "sk_dpd": [3, 0, 0, 0],
        "sk_dpd_def": [0, 0, 0, 0],
        "cnt_instalment": [12.0, 12.5, None, None],
        "cnt_instalment_future": [5.0, 4.0, None, 2.0],
    },
}


def write_tables(output_dir, tables):
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def tables_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("history"), TABLES)


EXPECTED = {
    history.bureau_summary: [(1, 4, 1, 1, 530.0, 150.0, 9, 1, 0.25)],
    history.bureau_exposure: [
        ("detail", "Card", "Active", 1, 0, 800.0, 260.0),
        ("detail", "Card", None, 1, 1, None, None),
        ("detail", "Card", "Closed", 1, 0, 100.0, None),
        ("detail", "Card", "Sold", 1, 0, 160.0, -20.0),
        ("type", "Card", None, 4, 1, 1060.0, 240.0),
        ("total", None, None, 4, 1, 1060.0, 240.0),
    ],
    history.application_history: [
        (1, 3, 1, 1, 0, 1 / 3, 1 / 3, 0.0, 150.0, 250.0, 30),
        (9, 1, 0, 0, 1, 0.0, 0.0, 1.0, None, None, None),
    ],
    history.product_preference: [
        (1, 0, 1, 1, 1, "Consumer loans"),
        (9, 0, 0, 0, 1, None),
    ],
    history.card_utilisation: [
        (1, 1, 3, 1.0, 1.5, 280 / 3, 100.0, 160.0, 0.1, 1 / 3, 1 / 3)
    ],
    history.drawing_mix: [(1, 200.0, 0.25, 0.5, 0.25)],
    history.risk_by_contract_status: [
        ("credit_card_balance", "Signed", 1, 1, 1.0, 1.0, 5.0, 5, 9.0, 9),
        ("credit_card_balance", "Active", 2, 1, 0.0, 0.0, 0.0, 0, 0.0, 0),
        ("pos_cash_balance", "Active", 2, 1, 0.5, 0.0, 1.5, 3, 0.0, 0),
        ("pos_cash_balance", "Completed ", 1, 1, 0.0, 0.0, 0.0, 0, 0.0, 0),
        ("pos_cash_balance", "Demand", 1, 1, 0.0, 0.0, 0.0, 0, 0.0, 0),
    ],
    history.customer_debt_profile: [
        (1, 6, 2, 260.0, 40.0, 200.0, 500.0, 0.5),
        (2, 0, 0, 0.0, 0.0, 0.0, 0.0, None),
        (3, 0, 0, 0.0, 0.0, 0.0, 0.0, 0.0),
    ],
    history.recent_arrears: [
        ("bureau_balance", 1, 3, 2, 1, 1, 1, 0.5, 1.0),
        ("bureau_balance", 1, 6, 3, 2, 2, 2, 2 / 3, 1.0),
        ("bureau_balance", 1, 12, 3, 2, 2, 2, 2 / 3, 1.0),
        ("credit_card_balance", 1, 3, 1, 0, 0, 0, 0.0, 1.0),
        ("credit_card_balance", 1, 6, 2, 1, 1, 5, 0.5, None),
        ("credit_card_balance", 1, 12, 2, 1, 1, 5, 0.5, None),
        *(
            ("pos_cash_balance", 1, months, 2, 1, 1, 3, 0.5, 0.0)
            for months in (3, 6, 12)
        ),
    ],
    history.credit_history: [
        (20, 1, "Approved", 3, 120.0, 1, 0, None, None, 2, 3, 4.0),
        (21, 1, "Refused", 0, None, 0, 0, None, None, 0, None, None),
        (22, 1, " Refused", 0, None, 0, 0, None, None, 0, None, None),
        (23, 9, "Canceled", 1, 999.0, 1, 0, None, None, 0, None, None),
    ],
    silver.silver_bureau_status: [
        (10, 0, "current", 0, True),
        (10, -2, "invalid", None, True),
        (10, -3, "late", 2, True),
        (10, -12, "late", 5, True),
        (13, -1, "late", 1, True),
        (99, 0, "late", 3, False),
    ],
    marts.customer_features: [
        (1, 1, 4, 0.25, 0.75, 3, 1 / 3, 3, 2 / 3, 1119.0, 1.0, 1 / 3, 3, 0.25),
        (2, 0, 0, None, None, 0, None, 0, None, None, None, None, 0, None),
        (3, 7, 0, None, None, 0, None, 0, None, None, None, None, 0, None),
    ],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_indicator_matches_expected_rows(spark, tables_dir, job):
    assert_rows(job(spark, tables_dir), EXPECTED[job])


def test_nulls_are_expected_only_for_inactive_cards_and_closed_loans(
    spark, tables_dir, lake
):
    balances_df = silver.silver_monthly_balances(spark, tables_dir, lake.root).drop(
        "table_name", "sk_id_curr"
    )
    expected = [
        (30, -3, "Active", 0.0, 0.0, None, None, None, 2, 1),
        (30, -1, "Active", None, 70.0, 0.0, None, None, 0, 1),
        (20, -2, "Active", None, None, None, 12, 5, 0, 0),
        (20, -1, "Active", None, None, None, None, 4, 0, 0),
        (41, -20, "Completed", None, None, None, None, None, 2, 0),
        (42, -20, "Demand", None, None, None, None, 2, 0, 1),
    ]
    assert_rows(balances_df, expected)
    assert_rows(
        lake.read("quarantine/credit_card_balance").select("reason"),
        [("material_arrears_above_all",)],
    )
    report_df = lake.read("reports/monthly_balance_nulls").filter(
        "column_name LIKE 'cnt%'"
    )
    expected_counts = [("cnt_instalment", 1, 1), ("cnt_instalment_future", 1, 0)]
    assert_rows(
        report_df.select("column_name", "expected_nulls", "faulty_nulls"),
        expected_counts,
    )


def test_features_exclude_quarantined_rows_and_refresh_resumes_without_bronze(
    tables_dir, lake
):
    assert history_refresh.refresh_history(
        lake, tables_dir, "nightly", up_to="silver"
    ) == ["silver"]
    assert history_refresh.refresh_history(lake, "/not/read/again", "nightly") == [
        "intermediate",
        "gold",
        "diamond",
    ]
    # The late payment of 999 is excluded because it references another customer's credit.
    # The credit with negative debt is excluded together with its monthly balances.
    expected = [
        (1, "Working", 160.0, 2, 2, 120.0, 1, 0, 1),
        (2, None, 0.0, 0, 0, 0.0, 0, 0, 0),
    ]
    assert_rows(lake.read(history_refresh.FEATURES), expected)

    quarantine_dfs = {
        name: lake.read(table_path)
        for name, table_path in history_refresh.QUARANTINE.items()
    }
    assert_rows(
        quarantine_dfs["installments_payments"].select("amt_payment", "reason"),
        [(999.0, "wrong_customer")],
    )
    assert_rows(
        quarantine_dfs["application_train"].select("income_type", "reason"),
        [(" refused ", "target_not_binary")],
    )
    expected_lineage = {
        history_refresh.CUSTOMERS: {"inputs": [history_refresh.CREDITS], "rows": 2}
    }
    assert lake.read_record("runs/nightly/credit_history/gold") == expected_lineage


def test_failed_check_is_recorded_and_aborts_refresh(lake, tmp_path):
    duplicate_applications = TABLES["application_train"] | {"sk_id_curr": [1, 1, 3]}
    with pytest.raises(ReconciliationError, match="customers with several rows"):
        history_refresh.refresh_history(
            lake,
            write_tables(
                tmp_path, TABLES | {"application_train": duplicate_applications}
            ),
            "nightly",
        )
    checks = lake.read_record("runs/nightly/credit_history/diamond_checks")
    assert checks["customers with several rows"] == {
        "expected": 0,
        "found": 1,
        "passed": False,
    }
    assert lake.exists(history_refresh.CUSTOMERS) and not lake.exists(
        history_refresh.FEATURES
    )


def test_default_dataset_features_do_not_leak_future_data(spark):
    balances_df = table(
        spark,
        credit=["bad"] * 4 + ["repaid"] * 2 + ["young"],
        sk_id_curr=[1] * 7,
        months_balance=[-20, -19, -7, -6, -9, -8, -1],
        sk_dpd=[4, 90, 91, 0, None, 0, 2],
        name_contract_status=["Active"] * 5 + ["Completed", "Active"],
    )
    expected = [
        ("bad", -20, 1, 0, 1, 4, 1, 0),
        ("bad", -19, 1, 1, 2, 90, 2, 1),
        ("repaid", -9, 1, 0, 0, None, 2, 0),
        ("repaid", -8, 1, 1, 0, 0, 1, 0),
        ("young", -1, 1, 0, 1, 2, 2, None),
    ]
    assert_rows(arrears.default_dataset(balances_df, ["credit"]), expected)
    point_in_time_df = arrears.default_dataset(
        balances_df.filter(col("months_balance") <= -9), ["credit"]
    )
    assert_rows(point_in_time_df, [(*row[:-1], None) for row in expected[:3]])
