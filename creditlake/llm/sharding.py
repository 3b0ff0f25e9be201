"""Stratified sharding: split a corpus into shards that all have the same source proportions.

The rows of each source are shuffled by a seeded hash and ranked. Rank r of n rows maps to the fractional rank
(r + 1/2) / n, so sorting all rows by it interleaves the sources evenly. Any contiguous range of that order
then matches the source mixture, including each shard and each batch read from a shard.

Both rankings are range-partitioned and use only the keys, so a source can be any size. Texts are shuffled once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    element_at,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from creditlake.functions.columns import ColumnOrName, column
from creditlake.llm.rows import document_key, pack_row, unpacked
from creditlake.operators.joins import lookup
from creditlake.operators.ordering import with_running_total
from creditlake.storage import checkpoint_dataframe, materialise_as_parquet

MAX_ROWS_PER_KEY = 1000


def assign_shards(
    docs: DataFrame,
    shards: int,
    source: ColumnOrName = "source",
    seed: int = 0,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Shard sizes differ by at most one row, with the larger shards first. The result depends on the seed and
    the rows, not on their order or partitioning. Null is treated as a separate source, and ties in fractional
    rank are broken by source name. Rows with null ids or texts are assigned like any other, and duplicate
    rows get consecutive ranks. If there are fewer rows than shards, the last shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    doc_key = document_key(id_column, text)
    key = struct(
        column(source).alias("source"),
        xxhash64(lit(seed), doc_key).alias("draw"),
        doc_key,
    )
    keyed_docs = _split_hot_keys(pack_row(docs, key=key, draw=key["draw"]))
    keyed_docs = keyed_docs.withColumn(
        "copy", row_number().over(Window.partitionBy("key").orderBy("key"))
    )

    keys = checkpoint_dataframe(keyed_docs.select("key.source", "key", "copy"))
    source_ranks = with_running_total(keys, ["source"], ["key", "copy"], lit(1))
    fractional_ranks = checkpoint_dataframe(
        source_ranks.select(
            "key", "copy", ((col("before") + 0.5) / col("total")).alias("at")
        )
    )
    global_ranks = with_running_total(fractional_ranks, [], ["at", "key"], lit(1))

    base_size, num_larger_shards = divmod(keys.count(), shards)
    in_larger_shard = col("before") < num_larger_shards * (base_size + 1)
    shard = when(in_larger_shard, expr(f"before div {base_size + 1}")).otherwise(
        expr(f"(before - {num_larger_shards}) div {max(base_size, 1)}")
    )
    slot = col("before") - shard * base_size - least(shard, lit(num_larger_shards))
    # Aggregate to one row per key so that the join can reuse the partitioning of the row_number window.
    assignments = global_ranks.groupBy("key").agg(
        sort_array(
            collect_list(struct(shard.cast("int").alias("shard"), slot.alias("slot")))
        ).alias("places")
    )
    assignment = element_at("places", col("copy"))
    return unpacked(
        keyed_docs.join(assignments, "key"),
        shard=assignment["shard"],
        slot=assignment["slot"],
    )


def _split_hot_keys(df: DataFrame) -> DataFrame:
    """Give each copy of a heavily duplicated row a unique key. Those rows are materialised to keep the keys stable."""
    hot_keys = checkpoint_dataframe(
        df.groupBy("draw").count().filter(col("count") > MAX_ROWS_PER_KEY)
    )
    if hot_keys.isEmpty():
        return df
    flagged = lookup(df, hot_keys, ["draw"])
    is_hot = col("count").isNotNull()
    key = col("key")
    hot_rows = materialise_as_parquet(
        flagged.filter(is_hot).withColumn("serial", monotonically_increasing_id())
    )
    other_rows = flagged.filter(~is_hot).withColumn("serial", lit(0))
    return other_rows.unionByName(hot_rows).withColumn(
        "key", key.withField("serial", col("serial"))
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard.

    Each shard is written by multiple tasks. Reading its files in filename order yields its rows in slot order.
    """
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(path)
