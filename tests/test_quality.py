"""Tests that data quality checks detect and correctly count known violations."""

from datetime import date

from creditlake.operators import quality
from tests.support import assert_rows, table


def test_rules_count_violations_and_return_failing_rows(spark):
    df = spark.createDataFrame(
        [(1, 0, 5), (2, 9, 5), (3, None, 5), (4, None, None)],
        "id int, low int, high int",
    )
    rules = {
        "range": quality.within("low", 0, 5),
        "set": quality.one_of("high", 5),
        "pair": quality.null_together("low", "high"),
        "order": quality.not_above("low", "high"),
    }
    expected = [
        ("range", 2, 1, False),
        ("set", 3, 0, True),
        ("pair", 4, 1, False),
        ("order", 2, 1, False),
    ]
    assert_rows(quality.check_rules(df, rules), expected)
    assert_rows(
        quality.failing_rows(df, rules).select("id", "broken_rules"),
        [(2, ["range", "order"]), (3, ["pair"])],
    )


def test_key_checks_use_null_safe_comparison(spark):
    df = spark.createDataFrame(
        [(1, None), (1, None), (1, None), (None, 1), (2, 2)], "a int, b int"
    )
    assert_rows(quality.check_key(df, ["a", "b"]), [(5, 4, 2, 1, False)])
    assert_rows(quality.find_invalid_keys(df, ["a", "b"]), [(1, None, 3), (None, 1, 1)])


def test_referential_integrity_treats_null_foreign_key_as_orphan(spark):
    def make_keys_df(*values):
        return spark.createDataFrame([(value,) for value in values], "key int")

    child_tables = {
        "many": make_keys_df(1, 1, 9, 9, 9, None),
        "one": make_keys_df(1, 2),
    }
    report = quality.check_references(make_keys_df(1, 2, 3, None), "key", child_tables)
    assert_rows(report, [("many", 6, 4, 2, 2, 2, "1:N"), ("one", 2, 0, 0, 1, 1, "1:1")])
    assert_rows(
        quality.orphan_rows(make_keys_df(1, 1, None), "key", child_tables["many"]),
        [(9,), (9,), (9,), (None,)],
    )


def test_continuity_reports_only_histories_with_gaps_or_duplicates(spark):
    histories = {1: [-3, -2, 0], 2: [-1, 0], 3: [-9, -5, -5, -3], 4: [0, 0]}
    df = spark.createDataFrame(
        [(c, m) for c, months in histories.items() for m in months],
        "credit int, month int",
    )
    expected = [("1", 3, 1, 1, 1, 0), ("3", 3, 4, 2, 3, 1), ("4", 1, 0, 0, 0, 1)]
    assert_rows(quality.check_continuity(df, "credit", "month"), expected)


def test_future_dated_rows_do_not_count_toward_freshness(spark):
    df = spark.createDataFrame(
        [(date(2019, 1, 1),), (date(2030, 1, 1),), (None,)], "day date"
    )
    for max_age_days, is_fresh in [(10, True), (9, False)]:
        report = quality.check_freshness(df, "day", date(2019, 1, 11), max_age_days)
        assert_rows(report, [(1, 1, date(2019, 1, 1), 10, is_fresh)])


def test_contract_reports_missing_extra_and_mistyped_columns(spark):
    rows = [(1, "2.5", "x"), (2, "many", "y"), (3, None, "z")]
    df = spark.createDataFrame(rows, "id long, amount string, note string")
    assert_rows(
        quality.check_contract(
            df, {"id": "long", "amount": "double", "state": "string"}
        ),
        [
            ("id", "long", "long", "ok", 0),
            ("amount", "double", "string", "mistyped", 1),
            ("state", "string", None, "missing", 0),
            ("note", None, "string", "extra", 0),
        ],
    )


def test_null_is_a_violation_only_when_column_is_known_to_apply(spark):
    credits = table(
        spark,
        status=["Closed", "Closed", "Active", None],
        closed_on=[-5, None, None, None],
    )
    assert_rows(
        quality.classify_nulls(credits, {"closed_on": credits.status == "Closed"}),
        [("closed_on", 2, 1, 2)],
    )
