"""Derive the latest records and SCD Type 2 history from snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number, struct


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by `order_cols`. Uses an aggregation, so it also supports streaming."""
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*").select(*df.columns)


def scd2(
    snapshots: DataFrame, key: str, tracked_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Build SCD Type 2 history, starting a version at each key's first snapshot and whenever a tracked value changes.

    `snapshots` must have one row per key and `date_col`, so window partition size is bounded by the number of dates.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    tracked_values = struct(*tracked_cols)
    valid_to = lead(date_col).over(window)
    return (
        snapshots.withColumn(
            "_changed", ~tracked_values.eqNullSafe(lag(tracked_values).over(window))
        )
        .filter("_changed")
        .select(
            key,
            row_number().over(window).alias("version_no"),
            *tracked_cols,
            col(date_col).alias("valid_from"),
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )
