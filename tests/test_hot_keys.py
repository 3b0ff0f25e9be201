"""Test that skew-aware operators match Python reference results and spread hot keys across partitions."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, greatest, lit, spark_partition_id, when

from creditlake.operators import cleaning, joins, ordering
from creditlake.operators.evaluation import Cutoff, evaluate
from creditlake.plans import checks, checks_sql
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

pytestmark = pytest.mark.usefixtures("many_tasks")


@pytest.fixture(scope="module")
def rows():
    """Return `(key, id, value)` rows with a hot key on half of them, plus null keys, ties and null values."""
    rng = random.Random(11)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b", "z"]
    values = [None, *(number / 4 for number in range(-20, 60))]
    return [(rng.choice(keys), row_id, rng.choice(values)) for row_id in range(700)] + [
        ("lone", 700, None)
    ]


@pytest.fixture
def df(spark, rows):
    return spark.createDataFrame(rows, "key string, id long, value double")


@pytest.fixture
def no_automatic_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def max_partition_fraction(df):
    sizes = Counter(
        df.select(spark_partition_id().alias("task"), "*").toArrow()["task"].to_pylist()
    )
    return max(sizes.values()) / sizes.total()


def test_previous_row_carries_across_partitions(df, rows):
    expected, previous_by_key = [], {}
    for key, row_id, value in rows:
        position, previous_id, previous_value = previous_by_key.get(
            key, (0, None, None)
        )
        expected.append((row_id, position + 1, previous_id, previous_value))
        previous_by_key[key] = (position + 1, row_id, value)
    result = ordering.with_previous_row(df, ["key"], ["id"], ["value"])
    assert_rows(result.select("id", "position", "previous.*"), expected)
    assert max_partition_fraction(result.filter("key = 'hot'")) < 0.6


def test_previous_row_is_stable_after_shuffle_output_loss(spark, df):
    result = ordering.with_previous_row(df.repartition(5), ["key"], ["id"], ["value"])
    expected = result.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows(result, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_carry_across_partitions_and_exclude_ties(df, rows, keys):
    non_null_rows = [row for row in rows if row[2] is not None]
    expected = []
    for key, row_id, value in non_null_rows:
        group = [row for row in non_null_rows if not keys or row[0] == key]
        expected.append(
            (
                row_id,
                sum(w for _, w, other in group if other > value),
                sum(w for _, w, _ in group),
            )
        )
    result = ordering.with_running_total(
        df.dropna(subset="value"), keys, [desc("value")], "id"
    )
    assert_rows(result.select("id", "before", "total"), expected)


def test_exact_quantiles_match_numpy(df, rows):
    quantiles = {"least": 0.0, "q1": 0.25, "median": 0.5, "p93": 0.93, "most": 1.0}
    expected = []
    for key, count in Counter(key for key, _, _ in rows).items():
        values = [
            value for row_key, _, value in rows if row_key == key and value is not None
        ]
        stats = (
            [
                float(np.mean(values)),
                *np.quantile(values, list(quantiles.values())).tolist(),
            ]
            if values
            else []
        )
        expected.append((key, count, len(values), *(stats or [None] * 6)))
    assert_rows(ordering.exact_quantiles(df, ["key"], "value", quantiles), expected)


def test_auc_matches_pairwise_calculation(df, rows):
    bad_scores = [
        value for _, row_id, value in rows if value is not None and row_id % 3 == 1
    ]
    good_scores = [
        value for _, row_id, value in rows if value is not None and row_id % 3 == 0
    ]
    auc = (
        sum((b < g) + (b == g) / 2 for b in bad_scores for g in good_scores)
        / len(bad_scores)
        / len(good_scores)
    )
    tp = sum(value <= 2 for value in bad_scores)
    fp = sum(value <= 2 for value in good_scores)
    result = evaluate(df, col("id") % 3, {"value": Cutoff(2, higher_is_riskier=False)})
    assert_rows(
        result, [("value", auc, tp, fp, len(bad_scores) - tp, len(good_scores) - fp)]
    )


@pytest.mark.usefixtures("no_automatic_broadcast")
@pytest.mark.parametrize("hot_key", [7, None])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_lookup_above_broadcast_threshold_uses_salted_join(spark, hot_key, match_nulls):
    join_key = when(col("id") % 2 == 0, hot_key).otherwise(col("id") % 500)
    fact_df = spark.range(20_000, numPartitions=16).select("id", join_key.alias("key"))
    names = {number: f"name {number}" for number in [*range(400), None]}
    lookup_df = spark.createDataFrame(list(names.items()), "key int, name string")
    expected = [
        (n, k, names.get(k) if match_nulls or k is not None else None)
        for n, k in fact_df.collect()
    ]

    salted_df = joins.lookup_all(
        fact_df, [(lookup_df, ["key"])], broadcast_bytes=1000, match_nulls=match_nulls
    )
    assert_rows(salted_df, expected)
    assert "Broadcast" not in get_physical_plan(salted_df)
    assert max_partition_fraction(salted_df) < 0.3

    broadcast_df = joins.lookup_all(
        fact_df, [(lookup_df, ["key"])], match_nulls=match_nulls
    )
    assert_rows(broadcast_df, expected)
    assert "hashpartitioning" not in get_physical_plan(broadcast_df)


@pytest.mark.usefixtures("no_automatic_broadcast")
def test_job_matches_reference_sql_with_salted_join(spark, rough_tables, monkeypatch):
    monkeypatch.setattr(
        joins,
        "_sizes",
        lambda tables: [joins.BROADCAST_THRESHOLD_BYTES + 1] * len(tables),
    )
    assert_matches_sql(
        checks.payments_quality_gate(spark, rough_tables),
        checks_sql.PAYMENT_VERDICTS,
        rough_tables,
    )


def test_duplicate_rows_are_numbered_across_partitions(spark):
    df = spark.range(5_003).select(greatest("id", lit(5_000)).alias("value"))
    keyed_df = cleaning.with_surrogate_key(df, copies_per_slice=100)
    assert_rows(
        keyed_df.drop("row_key"),
        [(5_001, 1), (5_002, 1), *((5_000, copy) for copy in range(1, 5_002))],
    )
    assert max_partition_fraction(keyed_df) < 0.3
