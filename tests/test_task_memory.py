"""Test that split writes and lookup joins stream their rows, keeping task memory bounded."""

import time

from pyspark.sql.functions import col

from creditlake.operators import joins
from tests.support import assert_rows, to_local_path, get_physical_plan


def test_write_split_starts_writing_before_input_is_exhausted(spark, lake):
    root = to_local_path(lake.root)

    def yield_then_wait_for_output_file(batches):
        yield from batches
        deadline = time.monotonic() + 15
        while not any(root.rglob("part-*")):
            if time.monotonic() > deadline:
                raise TimeoutError("the task holds back all of its rows")
            time.sleep(0.05)

    df = spark.range(100_000, numPartitions=1).mapInArrow(
        yield_then_wait_for_output_file, "id long"
    )
    with lake.release() as release:
        release.write_split(df, col("id") % 4 > 0, "good", "bad")
        assert release.row_counts() == {"good": 75_000, "bad": 25_000}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


def test_large_lookup_uses_sort_merge_join_only_above_per_task_hash_limit(
    spark, monkeypatch
):
    df = spark.range(100)
    lookup_df = spark.range(50).withColumn("double", col("id") * 2)
    expected = [(n, 2 * n if n < 50 else None) for n in range(100)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hash_join_df = joins.lookup(df, lookup_df, ["id"], broadcast_bytes=0)
        assert_rows(hash_join_df, expected)
        assert "Sort" not in get_physical_plan(hash_join_df)

        monkeypatch.setattr(joins, "HASHED_BYTES_PER_TASK", 1)
        sort_merge_join_df = joins.lookup(df, lookup_df, ["id"], broadcast_bytes=0)
        assert_rows(sort_merge_join_df, expected)
        assert "SortMergeJoin" in get_physical_plan(sort_merge_join_df)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
