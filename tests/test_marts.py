"""Tests for star schema grain, SCD Type 2 history merges and resumable layer refreshes."""

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from creditlake.errors import ReconciliationError
from creditlake.operators import dimensions
from creditlake.operators.dimensions import StarSchema, build_time_dimension
from creditlake.operators.marts import (
    HISTORY_MEASURES,
    LOAN_DIMENSIONS,
    credit_history_report,
    build_credit_history_star,
    build_loan_star_schema,
    loan_view,
)
from creditlake.plans import marts, refresh
from creditlake.plans.loan_history import merge_snapshots
from creditlake.sources.lake import Lake, Release
from creditlake.sources.tables import read_table
from tests.support import assert_rows, table

SNAPSHOTS_SCHEMA = "loan_id string, snapshot_date date, loaded_at timestamp_ntz, loan_status string, grade string"


@pytest.fixture
def source(spark, sample_tables):
    """Return a factory that builds a source table, filling unspecified columns with nulls."""

    def build_table(name, **columns):
        empty_df = read_table(spark, sample_tables, name).limit(0)
        return empty_df.unionByName(table(spark, **columns), allowMissingColumns=True)

    return build_table


def test_loan_star_keeps_all_loans_and_limits_collections_to_bad_loans(source):
    loans = source(
        "accepted_loans",
        id=["1", "2", "3", "4"],
        loan_status=["Defaulted", "Written off", "Repaid", None],
        issue_d=["Nov-2015", "Jan-2016", "jan-2016", None],
        addr_state=["QA", "QA", "QA", None],
        zip_code=["005xx", "005xx", None, None],
        total_pymnt=[10.0, None, 330.0, 0.0],
        recoveries=[50.0, None, 7.0, None],
        collection_recovery_fee=[8.0, 2.0, None, None],
    )
    star = build_loan_star_schema(loans)
    assert [fact.count() for fact in star.facts.values()] == [
        4,
        4,
        2,
    ] and star.unresolved_keys().isEmpty()
    assert_rows(
        star.dimensions["dim_geography"].drop("geography_key"),
        [("QA", "005xx"), ("QA", None), (None, None)],
    )
    assert_rows(
        star.dimensions["dim_month"].select("month_key"),
        [(201511,), (201512,), (201601,), (-1,)],
    )
    assert_rows(
        loan_view(star).select(
            "id", "month_key", "addr_state", "zip_code", "total_pymnt", "net_recovered"
        ),
        [
            ("1", 201511, "QA", "005xx", 10.0, 42.0),
            ("2", 201601, "QA", "005xx", None, -2.0),
            ("3", -1, "QA", None, 330.0, None),
            ("4", -1, None, None, 0.0, None),
        ],
    )


def test_history_star_keeps_duplicates_and_maps_orphans_to_unknown_customer(source):
    columns_by_table = {
        "application_train": {
            "sk_id_curr": [1, 2],
            "income_type": ["Working", None],
            "amt_credit": [100.0, None],
        },
        "bureau": {
            "sk_id_bureau": [10, 11],
            "sk_id_curr": [1, 9],
            "amt_credit_sum": [40.0, 5.0],
        },
        "bureau_balance": {
            "sk_id_bureau": [10, 10, 10, 11, 12],
            "status": ["1", "5", "9", "2", "C"],
        },
        "previous_application": {"sk_id_curr": [2, 2], "amt_credit": [30.0, -10.0]},
        "installments_payments": {
            "sk_id_curr": [1, 1, 9],
            "amt_payment": [7.5, 7.5, None],
        },
        "credit_card_balance": {"sk_id_curr": [9], "amt_balance": [12.0]},
        "pos_cash_balance": {"sk_id_curr": [1, 2], "cnt_instalment_future": [3.0, 4.0]},
    }
    star = build_credit_history_star(
        {name: source(name, **columns_by_table[name]) for name in HISTORY_MEASURES}
    )
    assert (
        star.dimensions["dim_customer"].count() == 3
        and star.unresolved_keys().isEmpty()
    )
    assert_rows(
        credit_history_report(star),
        [
            ("application_train", True, "Working", 1, 100.0),
            ("application_train", True, None, 1, 0.0),
            ("bureau", True, "Working", 1, 40.0),
            ("bureau", False, None, 1, 5.0),
            ("bureau_balance", True, "Working", 3, 2.0),
            ("bureau_balance", False, None, 2, 1.0),
            ("previous_application", True, None, 2, 20.0),
            ("installments_payments", True, "Working", 2, 15.0),
            ("installments_payments", False, None, 1, 0.0),
            ("credit_card_balance", False, None, 1, 12.0),
            ("pos_cash_balance", True, "Working", 1, 3.0),
            ("pos_cash_balance", True, None, 1, 4.0),
        ],
    )


def test_dimension_keys_are_deterministic_and_map_one_to_one_to_attributes(
    spark, rough_tables
):
    loans = marts.loan_star(spark, rough_tables).collect()
    for dimension in LOAN_DIMENSIONS.values():
        pairs = {
            (
                loan[dimension.key_name],
                tuple(loan[name] for name in dimension.attributes),
            )
            for loan in loans
        }
        keys, members = map(set, zip(*pairs))
        assert len(keys) == len(members) == len(pairs) and None not in keys
    assert_rows(marts.loan_star(spark, rough_tables), loans)


def test_unresolved_keys_reports_missing_and_duplicate_dimension_rows(spark):
    def make_keys_df(*values):
        return spark.createDataFrame([(value,) for value in values], "risk_key long")

    star = StarSchema(
        {"dim_risk": make_keys_df(1, 2, 2, 4)}, {"fact": make_keys_df(1, 1, 2, 3, None)}
    )
    assert_rows(
        star.unresolved_keys(),
        [("risk_key", 2, 2), ("risk_key", 3, 0), ("risk_key", None, 0)],
    )


def test_surrogate_key_collision_aborts_mart_build(
    spark, sample_tables, lake, monkeypatch
):
    monkeypatch.setattr(dimensions, "compact_key", lambda names: lit(1))
    with pytest.raises(ReconciliationError, match="exactly one dimension row"):
        marts.rejection_star(spark, sample_tables, lake.root)
    assert not lake.exists("gold")


def test_time_dimension_has_no_gaps(spark):
    days = spark.createDataFrame(
        [(date(2016, 3, 1),), (None,), (date(2016, 2, 28),)], "day date"
    )
    calendar = build_time_dimension(days, "day").select(
        "date_key", "weekday_no", "is_month_end"
    )
    assert_rows(
        calendar, [(20160228, 7, False), (20160229, 1, True), (20160301, 2, False)]
    )


def test_late_arriving_rows_split_scd2_versions_and_corrections_merge_them(spark, lake):
    def merge(*rows):
        snapshots = [
            ("a", date(2018, month, 1), datetime(2019, 1, day), status, None)
            for month, day, status in rows
        ]
        history = merge_snapshots(
            lake, spark.createDataFrame(snapshots, SNAPSHOTS_SCHEMA)
        )
        return history.select(
            "version_no",
            "loan_status",
            F.month("valid_from"),
            F.month("valid_to"),
            "is_current",
        )

    assert_rows(merge((1, 1, "Open"), (3, 1, "Open")), [(1, "Open", 1, None, True)])
    assert_rows(
        merge((2, 2, None)),
        [(1, "Open", 1, 2, False), (2, None, 2, 3, False), (3, "Open", 3, None, True)],
    )
    assert_rows(merge((2, 3, "Open")), [(1, "Open", 1, None, True)])
    dirs_before_replay = lake.storage.names_in(lake.path("gold/loan_history"))
    assert_rows(merge((2, 2, None), (2, 3, "Open")), [(1, "Open", 1, None, True)])
    assert lake.storage.names_in(lake.path("gold/loan_history")) == dirs_before_replay


def test_out_of_order_incremental_merges_match_full_build(spark, lake):
    rng = random.Random(2)
    rows = [
        (
            loan_id,
            date(2018, month, 1),
            datetime(2019, 1, day),
            rng.choice(["Open", "Late", None]),
            rng.choice("AAAB"),
        )
        for loan_id in "abcdefgh"
        for month in rng.sample(range(1, 13), 8)
        for day in rng.sample(range(1, 20), rng.randint(1, 3))
    ]
    rng.shuffle(rows)
    for batch_index in range(3):
        merged = merge_snapshots(
            lake, spark.createDataFrame(rows[batch_index::3], SNAPSHOTS_SCHEMA)
        )
    assert_rows(
        merged,
        merge_snapshots(
            Lake(spark), spark.createDataFrame(rows, SNAPSHOTS_SCHEMA)
        ).collect(),
    )


@pytest.mark.parametrize("renames", [0, 1, 2])
def test_merge_interrupted_during_publish_recovers_on_retry(
    spark, lake, monkeypatch, renames
):
    def make_snapshot(month, status):
        return spark.createDataFrame(
            [("a", date(2018, month, 1), datetime(2019, 1, 1), status, None)],
            SNAPSHOTS_SCHEMA,
        )

    def publish_until_interrupted(release):
        for name, staging_path in list(release.waiting.items())[:renames]:
            lake.storage.move(staging_path, lake.path(name))
        raise KeyboardInterrupt

    merge_snapshots(lake, make_snapshot(1, "Open"))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Release, "publish", publish_until_interrupted)
        merge_snapshots(lake, make_snapshot(2, "Defaulted"))
    history = merge_snapshots(Lake(spark, lake.root), make_snapshot(2, "Defaulted"))
    assert_rows(
        history.select("version_no", "loan_status", "is_current"),
        [(1, "Open", False), (2, "Defaulted", True)],
    )


def test_resumed_refresh_skips_completed_layers(spark, rough_tables, lake):
    assert refresh.refresh(lake, rough_tables, "nightly", up_to="silver") == ["silver"]
    assert not lake.exists(refresh.INDICATORS)
    assert refresh.refresh(lake, "/bronze/is/not/read/again", "nightly") == [
        "intermediate",
        "gold",
    ]
    assert refresh.refresh(lake, rough_tables, "nightly") == []
    record = {
        "inputs": [refresh.DECISIONS],
        "rows": lake.read(refresh.INDICATORS).count(),
    }
    assert lake.read_record("runs/nightly/gold") == {refresh.INDICATORS: record}
    assert_rows(
        lake.read(refresh.QUARANTINED_LOANS).select("reason").distinct(),
        [("not_funded",), ("unreadable_date",)],
    )
