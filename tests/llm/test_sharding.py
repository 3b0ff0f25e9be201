"""Tests that shards are balanced, have contiguous slots and preserve the overall source distribution."""

from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from creditlake.llm.sharding import assign_shards, write_shards
from tests.llm.support import collect_and_assert_passthrough, create_documents_df
from tests.support import get_physical_plan

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot"] * 11 + ["a"] * 5 + ["b"] * 3 + [None]
ROWS = [(doc_id, f"text {doc_id % 50}", SOURCES[doc_id % 20]) for doc_id in range(400)]
ROWS += [
    (None, None, "rare"),
    (None, "", "rare"),
    (1, "long " * 100_000, "a"),
    *[(7, "repeated", "b")] * 30,
]


def sort_by_shard_and_slot(rows):
    return [
        tuple(row[:3]) for row in sorted(rows, key=lambda row: (row.shard, row.slot))
    ]


@pytest.mark.usefixtures("many_tasks")
def test_shards_are_balanced_and_interleave_sources_evenly(spark, tmp_path):
    sharded_df = assign_shards(create_documents_df(spark, ROWS, SCHEMA), shards=7)
    rows = collect_and_assert_passthrough(sharded_df)
    assert Counter(sort_by_shard_and_slot(rows)) == Counter(ROWS)
    shard_sizes = [62] * 6 + [61]
    assert sorted(row[-2:] for row in rows) == [
        (shard, slot) for shard in range(7) for slot in range(shard_sizes[shard])
    ]

    source_counts = Counter(source for _, _, source in ROWS)
    interleaved = sorted(
        (Fraction(2 * rank + 1, n), name or "")
        for name, n in source_counts.items()
        for rank in range(n)
    )
    assert [source or "" for _, _, source in sort_by_shard_and_slot(rows)] == [
        source for _, source in interleaved
    ]
    for (shard, source), count in Counter(
        (row.shard, row.source) for row in rows
    ).items():
        assert abs(count - shard_sizes[shard] * source_counts[source] / len(ROWS)) < 2

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("*.parquet"))
    assert len(files) > 1
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(62))


@pytest.mark.usefixtures("many_tasks")
def test_heavily_duplicated_row_is_spread_across_partitions(spark):
    docs_df = spark.range(4_000, numPartitions=8).selectExpr(
        "greatest(id, 3900) AS doc_id", "'same' text", "'a' source"
    )
    rows = (
        assign_shards(docs_df, shards=4)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted((row.shard, row.slot) for row in rows) == [
        divmod(position, 1_000) for position in range(4_000)
    ]
    assert max(Counter(row.task for row in rows).values()) < 2_000


@pytest.mark.usefixtures("many_tasks")
def test_row_order_is_stable_after_shuffle_output_loss(spark):
    sharded_df = assign_shards(
        create_documents_df(spark, ROWS, SCHEMA).repartition(5), shards=3
    )
    original_order = sort_by_shard_and_slot(sharded_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sort_by_shard_and_slot(sharded_df.collect()) == original_order


def test_texts_are_shuffled_once(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = get_physical_plan(
            assign_shards(create_documents_df(spark, ROWS, SCHEMA), shards=2)
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan[: plan.index("Scan ExistingRDD[doc_id")].count("Exchange") == 1


def test_row_order_depends_on_seed_not_input_order(spark):
    def get_row_order(rows, seed):
        return sort_by_shard_and_slot(
            assign_shards(
                create_documents_df(spark, rows, SCHEMA), 3, seed=seed
            ).collect()
        )

    assert (
        get_row_order(ROWS[::-1], seed=1)
        == get_row_order(ROWS, seed=1)
        != get_row_order(ROWS, seed=2)
    )


@pytest.mark.parametrize("count", [0, 2])
def test_small_input_fills_first_shards(spark, count):
    sharded_df = assign_shards(
        create_documents_df(spark, ROWS[:count], SCHEMA), shards=16
    )
    assert sorted(row[-2:] for row in sharded_df.collect()) == [
        (shard, 0) for shard in range(count)
    ]
