"""Skew-resistant lookup joins against tables with one row per join key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from creditlake.functions.columns import (
    column,
    nested_literal,
    quoted,
    get_string_columns,
)
from creditlake.functions.frames import join_on_keys, union_all
from creditlake.session import shuffle_partitions

BROADCAST_THRESHOLD_BYTES = 32 << 20
HASHED_BYTES_PER_TASK = 64 << 20
MAX_HOT_KEYS = 256
HOT_KEY_SAMPLE_FRACTION = 0.01


def lookup(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left-join `rows` to `lookup_df`, which must be unique on the join key `on`.

    The lookup table is scanned first to estimate its size, so it should be materialized or checkpointed.
    Tables up to `broadcast_bytes` are broadcast, which avoids shuffling `rows`. Larger tables use a shuffle
    hash join with hot keys salted. If the estimated size per partition exceeds `HASHED_BYTES_PER_TASK`,
    the join falls back to sort-merge, which can spill to disk.
    """
    return lookup_all(rows, [(lookup_df, on)], broadcast_bytes)


def lookup_all(
    rows: DataFrame,
    tables: Sequence[tuple[DataFrame, Sequence[str]]],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
    match_nulls: bool = False,
) -> DataFrame:
    """Left-join `rows` to each `(lookup_df, join_keys)` in `tables`, estimating all table sizes in one job."""
    for (lookup_df, join_keys), size_bytes in zip(
        tables, _sizes([df for df, _ in tables])
    ):
        if size_bytes <= broadcast_bytes:
            rows = join_on_keys(
                rows, broadcast(lookup_df), join_keys, match_nulls=match_nulls
            )
        else:
            rows, lookup_df = _salt_hot_keys(rows, lookup_df, join_keys)
            if size_bytes <= HASHED_BYTES_PER_TASK * shuffle_partitions(
                rows.sparkSession
            ):
                lookup_df = lookup_df.hint("shuffle_hash")
            rows = join_on_keys(
                rows, lookup_df, [*join_keys, "_salt"], match_nulls=match_nulls
            ).drop("_salt")
    return rows


def _sizes(tables: Sequence[DataFrame]) -> list[int]:
    """Estimate each flat table's in-memory size in bytes: 8 per field and 16 per row, plus string data."""

    def estimate_size(index: int, df: DataFrame) -> DataFrame:
        length_exprs = [
            f"coalesce(octet_length({quoted(name)}), 0)"
            for name in get_string_columns(df)
        ]
        row_bytes_expr = " + ".join([f"{8 * (len(df.columns) + 2)}L", *length_exprs])
        return df.selectExpr(
            f"{index} AS place", f"coalesce(sum({row_bytes_expr}), 0) AS bytes"
        )

    sizes_by_index = dict(
        union_all(estimate_size(index, df) for index, df in enumerate(tables)).collect()
    )
    return [sizes_by_index[index] for index in range(len(tables))]


def _salt_hot_keys(
    rows: DataFrame, lookup_df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys to spread their rows across partitions, and replicate their lookup rows for each salt.

    Sampling only determines which keys are salted; it does not affect the join result.
    """
    num_salts = shuffle_partitions(rows.sparkSession)
    key_hash = xxhash64(
        *(column(key).try_cast(rows.schema[key].dataType) for key in on)
    )
    counts_df = (
        rows.select(key_hash.alias("key"))
        .sample(HOT_KEY_SAMPLE_FRACTION, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts_df.filter(col("count") > 2)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .collect()
    )
    is_hot_key = key_hash.isin([row.key for row in hot_keys])
    all_salts = nested_literal(list(range(num_salts)), "array<int>")
    return (
        rows.withColumn(
            "_salt", when(is_hot_key, spark_partition_id() % num_salts).otherwise(0)
        ),
        lookup_df.withColumn(
            "_salt", explode(when(is_hot_key, all_salts).otherwise(array(lit(0))))
        ),
    )
