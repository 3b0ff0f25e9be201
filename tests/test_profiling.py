"""Tests that profiling results match pandas and approximate metrics stay within their error bounds."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from creditlake.operators import profiling
from creditlake.plans import lending, profiles
from tests.support import assert_rows, get_physical_plan, table

SCHEMA = "`row id` long, `a.b` double, `kind-of` string, `we``ird` string, nothing double, count long"


@pytest.fixture(scope="module")
def frames(spark):
    """Return the same random data in Spark and pandas, with special-character names, NaNs and an all-null column."""
    rng = random.Random(5)
    choices = [
        [*range(9), None],
        [0.0, -0.0, 1.5, float("nan"), None],
        ["x", "X", "", None],
        ["y"],
        [None],
        [1, 2],
    ]
    rows = [tuple(rng.choice(values) for values in choices) for _ in range(300)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df, pd.DataFrame(rows, columns=df.columns).astype({"nothing": float})


def test_shape_and_dtypes(frames):
    df, expected = frames
    assert_rows(profiling.shape(df), [expected.shape])
    assert_rows(profiling.dtype_counts(df), [("long", 2), ("double", 2), ("string", 2)])
    assert profiling.select_categorical(df).columns == list(
        expected.select_dtypes("object")
    )
    assert_rows(
        profiling.schema_summary(df).select("column_name", "non_null"),
        expected.count().items(),
    )


def test_control_totals_sum_absolute_values_and_string_lengths(spark):
    df = spark.createDataFrame(
        [(-2, "😀é", None), (3, None, float("nan"))], "n long, text string, gap double"
    )
    expected = [
        ("n", "long", 2, 0, 5.0),
        ("text", "string", 2, 1, 2.0),
        ("gap", "double", 2, 2, 0.0),
    ]
    assert_rows(profiling.control_totals(df), expected)


def test_missing_values(frames):
    df, expected = frames
    null_pct = expected.isna().mean() * 100
    assert_rows(
        profiling.null_counts(df), zip(expected, expected.isna().sum(), null_pct)
    )
    assert_rows(
        profiling.columns_with_nulls(df).drop("null_count"),
        null_pct[null_pct > 0].items(),
    )
    assert_rows(
        profiling.null_ranking(df, top=2).select("column_name", "null_pct"),
        null_pct.nlargest(2).items(),
    )


def test_distinct_values_and_duplicates(frames):
    df, expected = frames
    ids = expected["row id"]
    composite_key = ["row id", "a.b"]
    assert_rows(profiling.distinct_counts(df, df.columns), expected.nunique().items())
    assert_rows(
        profiling.categorical_cardinality(df),
        expected.select_dtypes("object").nunique().items(),
    )
    assert_rows(
        profiling.key_profile(df, "row id"),
        [(len(ids), ids.nunique(), int(ids.duplicated().sum()))],
    )
    assert_rows(profiling.fanout(df, "row id"), [(len(ids) / ids.nunique(),)])
    assert (
        profiling.key_duplicates(df, composite_key).first().surplus_rows
        == expected.duplicated(composite_key).sum()
    )
    assert (
        profiling.duplicate_rows(df).first().surplus_rows == expected.duplicated().sum()
    )


@pytest.mark.parametrize("name", ["kind-of", "a.b"])
def test_frequencies(frames, name):
    df, expected = frames
    shares = (expected[name].value_counts(normalize=True) * 100).round(2)
    assert_rows(profiling.value_counts(df, name), expected[name].value_counts().items())
    assert_rows(profiling.value_shares(df, name).drop("value_count"), shares.items())


def test_full_profile_handles_special_characters_in_column_names(frames):
    df, expected = frames
    report = profiling.profile(
        df,
        keys=[["row id"], ["a.b", "count"]],
        parents=["row id"],
        categories=["we`ird"],
    )
    metrics = {(metric, item): value for metric, item, value in report.collect()}
    assert metrics["duplicate_rows", "*"] == expected.duplicated().sum()
    assert metrics["key_duplicates", "row id"] == expected.duplicated("row id").sum()
    assert (
        metrics["key_duplicates", "a.b,count"]
        == expected.duplicated(["a.b", "count"]).sum()
    )
    assert metrics["rows_per_parent", "row id"] == 300 / 9
    assert metrics["value_pct", "we`ird=y"] == 100


def test_unique_column_avoids_full_row_shuffle(spark, sample_tables):
    assert "FileScan" not in get_physical_plan(
        profiles.profile_accepted_loans(spark, sample_tables)
    )
    assert "FileScan" in get_physical_plan(
        profiles.profile_rejected_applications(spark, sample_tables)
    )


def test_null_bands_include_their_upper_bound(spark):
    columns = [
        when(col("id") >= null_count, 1).alias(f"gaps_{null_count}")
        for null_count in (0, 2, 3, 5, 6)
    ]
    assert_rows(
        profiling.null_bands(spark.range(10).select(columns)),
        [("high", 1), ("medium", 2), ("low", 1)],
    )


def test_value_shares_round_half_to_even(spark):
    df = spark.range(32).select(when(col("id") == 0, "a").otherwise("b").alias("kind"))
    assert_rows(profiling.value_shares(df, "kind"), [("a", 1, 3.12), ("b", 31, 96.88)])


def test_null_ranking_breaks_ties_by_column_name(spark):
    df = spark.range(1).select(
        [lit(1).alias(f"c{number:02d}") for number in reversed(range(25))]
    )
    assert_rows(
        profiling.null_ranking(df).select("column_name", "place"),
        [(f"c{n:02d}", n + 1) for n in range(20)],
    )


def test_categorical_cardinality_is_empty_without_string_columns(spark):
    assert_rows(profiling.categorical_cardinality(spark.range(3)), [])


def test_distinct_estimates_are_within_five_percent(spark, frames):
    large_df = spark.range(300_000).selectExpr(
        "id", "id % 20000 / 7 AS fraction", "repeat('x', int(id % 50)) AS text"
    )
    for df, exact in [
        (large_df, {"id": 300_000, "fraction": 20_000, "text": 50}),
        (frames[0], frames[1].nunique()),
    ]:
        rows = profiling.approx_distinct_counts(df).collect()
        assert len(rows) == len(df.columns)
        for name, non_null, estimate in rows:
            assert (
                abs(estimate - exact[name]) <= 0.05 * exact[name]
                and estimate <= non_null
            )


def test_distinct_estimates_of_empty_tables_are_zero(spark, empty_tables):
    estimates = profiles.approx_distinct_counts(spark, empty_tables)
    assert_rows(estimates.select("non_null", "distinct_estimate"), [(0, 0)] * 77)


def test_quantile_estimates_are_within_one_percent_rank_error(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    applications = lending.unify_applications(spark, tables_dir).toArrow().to_pandas()
    rows = lending.approx_score_quantiles(spark, tables_dir).collect()
    assert len(rows) == 2 * 2 * 7
    for decision, measure, percentile, count, estimate in rows:
        values = (
            applications.loc[applications.decision == decision, measure]
            .dropna()
            .to_numpy()
        )
        assert count == len(values) and estimate in values
        assert 100 * np.mean(values < estimate) <= percentile + 1
        assert 100 * np.mean(values <= estimate) >= percentile - 1


def test_null_patterns_report_co_occurring_missing_values(spark):
    df = table(
        spark, first=[1.0, None, None, float("nan")], last=[2.0, None, None, 3.0]
    )
    expected = [("00", 0, 1, 0.25), ("11", 2, 2, 0.5), ("10", 1, 1, 0.25)]
    assert_rows(profiling.null_patterns(df, ["first", "last"]), expected)


def test_cardinality_classes_include_their_upper_bound(spark):
    df = table(
        spark,
        id=list("abcde"),
        title=list("abcdd"),
        state=list("abccc"),
        flag=[*"yyyn", None],
    )
    expected = [
        ("id", 5, "identifier"),
        ("title", 4, "high"),
        ("state", 3, "medium"),
        ("flag", 2, "low"),
    ]
    assert_rows(profiling.cardinality_classes(df, low=2, medium=3), expected)


def test_duplicate_impact_counts_identical_rows_once(spark):
    df = table(spark, state=["QA"] * 4 + [None], amount=[10.0, 10.0, 10.0, 5.0, None])
    expected = [("QA", 4, 2, 35.0, 15.0, 50.0), (None, 1, 1, None, None, 0.0)]
    assert_rows(profiling.duplicate_impact(df, ["state"], "amount"), expected)
