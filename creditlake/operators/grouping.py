"""Helpers for aggregating a table by multiple groupings in a single scan."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, grouping_id, lit, when

from creditlake.functions.columns import ColumnOrName, column
from creditlake.functions.frames import alias_columns, with_null_row


def aggregate_with_subtotals(
    df: DataFrame,
    grains: Mapping[str, Sequence[str]],
    count_as: str,
    **measures: Column
) -> DataFrame:
    """Count and aggregate at each named grain. The `grain` column distinguishes subtotals from null groups.

    A grain with no columns is the grand total. Spark omits it for empty input, so a placeholder row of
    nulls is added; `measures` must therefore ignore nulls, as aggregate functions normally do.
    """
    keys = list(dict.fromkeys(key for grain in grains.values() for key in grain))

    def get_grouping_id(grain: Sequence[str]) -> int:
        return sum(
            1 << bit for bit, key in enumerate(reversed(keys)) if key not in grain
        )

    grain_labels = [
        when(grouping_id() == get_grouping_id(grain), name)
        for name, grain in grains.items()
    ]
    grand_total_names = [name for name, grain in grains.items() if not grain]
    return (
        with_null_row(df.withColumn("_counted", lit(1)))
        .groupingSets([list(grain) for grain in grains.values()], *keys)
        .agg(
            coalesce(*grain_labels).alias("grain"),
            count("_counted").alias(count_as),
            *alias_columns(measures)
        )
        .filter((col(count_as) > 0) | col("grain").isin(grand_total_names))
        .select("grain", *keys, count_as, *measures)
    )


def explode_segments(
    df: DataFrame, segments: Mapping[str, ColumnOrName], keep: Sequence[str]
) -> DataFrame:
    """Unpivot `segments` into rows, with the name in `segment_by` and the string value in `segment`."""
    segment_cols = [
        column(value).cast("string").alias(name) for name, value in segments.items()
    ]
    return df.select(*keep, *segment_cols).unpivot(
        list(keep), list(segments), "segment_by", "segment"
    )
