"""Ordered window operations for groups that are too large for a single task.

A window partitioned by key sends all of a key's rows to one task. These operators first range-partition
the rows into similarly sized blocks by key and sort order, so a large group spans many blocks. Windows
run within each block and are then adjusted with offsets carried over from earlier blocks. Only groups that
cross a block boundary need offsets, and each such group is the first in some block. Only those groups are
aggregated, giving at most two offset rows per block regardless of the data, so the offsets are broadcast.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lag,
    row_number,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from creditlake.functions.columns import ColumnOrName, column
from creditlake.functions.frames import join_on_keys
from creditlake.functions.numbers import safe_divide
from creditlake.storage import checkpoint_dataframe

_BLOCK = "_block"


def _assign_range_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition rows and add ordered block IDs. Boundaries are sampled, so checkpoint to keep them stable."""
    return checkpoint_dataframe(
        df.repartitionByRange(*keys, *order_by).withColumn(_BLOCK, spark_partition_id())
    )


def _filter_boundary_groups(blocks_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return all rows, across blocks, of the groups that sort first in any block."""
    if not keys:
        return blocks_df
    first_keys_df = (
        blocks_df.groupBy(_BLOCK)
        .agg(F.min(struct(*keys)).alias("_first"))
        .select("_first.*")
    )
    return join_on_keys(blocks_df, broadcast(first_keys_df), keys, "left_semi")


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str] = (),
) -> DataFrame:
    """Add `position`, the 1-based row number within the group, and the preceding row as the struct `previous`.

    `order_by` sorts ascending and must be unique within a group. `previous` contains `order_by` and `value_cols`.
    """
    blocks_df = _assign_range_blocks(df, keys, order_by)
    row_struct = struct(*order_by, *value_cols)
    group_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    offsets_df = (
        _filter_boundary_groups(blocks_df, keys)
        .groupBy(*keys, _BLOCK)
        .agg(count("*").alias("_rows"), F.max(row_struct).alias("_last"))
        .select(
            *keys,
            _BLOCK,
            (F.sum("_rows").over(group_window) - col("_rows")).alias("_rows_before"),
            lag("_last").over(group_window).alias("_last_before"),
        )
        .filter(col("_rows_before") > 0)
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    return join_on_keys(blocks_df, broadcast(offsets_df), [*keys, _BLOCK]).select(
        *map(column, df.columns),
        (zeroifnull("_rows_before") + row_number().over(block_window)).alias(
            "position"
        ),
        coalesce(lag(row_struct).over(block_window), "_last_before").alias("previous"),
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: ColumnOrName,
) -> DataFrame:
    """Add `before`, the cumulative weight of strictly preceding rows in the group, and the group's `total`.

    With a weight of 1, `before + 1` is the rank. Tied rows stay in one block, so pre-aggregate large
    sets of ties to avoid skew. Weights must not be null.
    """
    blocks_df = _assign_range_blocks(
        df.withColumn("_weight", column(weight)), keys, order_by
    )
    weight = col("_weight")
    group_window = Window.partitionBy(*keys)
    offsets_df = (
        _filter_boundary_groups(blocks_df, keys)
        .groupBy(*keys, _BLOCK)
        .agg(F.sum(weight).alias("_weight"))
        .select(
            *keys,
            _BLOCK,
            (F.sum(weight).over(group_window.orderBy(_BLOCK)) - weight).alias(
                "_earlier"
            ),
            (F.sum(weight).over(group_window) - weight).alias("_elsewhere"),
            count("*").over(group_window).alias("_blocks"),
        )
        .filter(col("_blocks") > 1)
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    ties_window = block_window.rangeBetween(Window.currentRow, Window.currentRow)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return join_on_keys(blocks_df, broadcast(offsets_df), [*keys, _BLOCK]).select(
        *map(column, df.columns),
        (
            zeroifnull("_earlier")
            + F.sum(weight).over(block_window)
            - F.sum(weight).over(ties_window)
        ).alias("before"),
        (zeroifnull("_elsewhere") + F.sum(weight).over(full_block_window)).alias(
            "total"
        ),
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute each group's `row_count`, `value_count`, `mean` and one interpolated quantile per named probability.

    `F.percentile` collects all of a group's distinct values in one task. This function counts them in
    parallel and uses the cumulative counts to find the values at each target rank.
    """
    value = col("_value")
    frequency = col("count")
    preceding_count = col("before")
    histogram_df = df.groupBy(*keys, column(value_col).alias("_value")).count()
    non_null_count = when(value.isNull(), 0).otherwise(frequency)

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(
            when(
                (preceding_count <= rank) & (rank < preceding_count + non_null_count),
                value,
            )
        )

    def interpolate_quantile(probability: float) -> Column:
        rank = (col("total") - 1) * probability
        lower = get_value_at_rank(floor(rank))
        upper = get_value_at_rank(ceil(rank))
        return when(lower == upper, lower).otherwise(
            lower + (upper - lower) * F.max(rank - floor(rank))
        )

    return (
        with_running_total(histogram_df, keys, ["_value"], non_null_count)
        .groupBy(*keys)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(non_null_count).alias("value_count"),
            safe_divide(F.sum(value * frequency), F.sum(non_null_count)).alias("mean"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in probabilities.items()
            ),
        )
    )
