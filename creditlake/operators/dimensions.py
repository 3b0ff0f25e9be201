"""Building blocks for star schemas.

Dimension keys are computed from their attribute values. Fact tables therefore get their foreign keys without
a join, so no rows are dropped or duplicated and the keys are deterministic across runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    last_day,
    lit,
    month,
    quarter,
    sequence,
    trunc,
    weekday,
    when,
    year,
)

from creditlake.functions.columns import ColumnOrName, any_of, column
from creditlake.functions.frames import create_literal_df, union_all
from creditlake.functions.keys import compact_key
from creditlake.operators.joins import lookup_all

UNKNOWN_KEY = -1


@dataclass(frozen=True)
class Dimension:
    """A dimension with one member per distinct attribute combination. All-null attributes map to the unknown member."""

    key_name: str
    attributes: tuple[str, ...]

    def key(self) -> Column:
        """Return the surrogate key computed from a row's attribute columns."""
        is_known = any_of(column(name).isNotNull() for name in self.attributes)
        return (
            when(is_known, compact_key(self.attributes))
            .otherwise(UNKNOWN_KEY)
            .alias(self.key_name)
        )

    def members(self, df: DataFrame) -> DataFrame:
        """Build the dimension table from `df`, always including the unknown member."""
        known_members = df.select(*self.attributes).dropna("all").distinct()
        return with_unknown_member(known_members.select(self.key(), *self.attributes))


def with_unknown_member(dimension: DataFrame, key: int = UNKNOWN_KEY) -> DataFrame:
    """Append a row with the given `key` and null attributes. The dimension's first column must be its key."""
    key_field = dimension.schema[0]
    unknown = create_literal_df(
        dimension.sparkSession,
        [(key,)],
        **{key_field.name: key_field.dataType.simpleString()},
    )
    return union_all([dimension, unknown])


def fact(
    df: DataFrame,
    grain: Sequence[ColumnOrName],
    dimensions: Sequence[Dimension],
    measures: Sequence[ColumnOrName],
) -> DataFrame:
    """Build a fact table of grain columns, dimension keys and measures, with one row per input row."""
    return df.select(*grain, *(dimension.key() for dimension in dimensions), *measures)


def month_key(date: Column) -> Column:
    """Return the date as a yyyyMM integer, or `UNKNOWN_KEY` if it is null."""
    return coalesce(year(date) * 100 + month(date), lit(UNKNOWN_KEY)).alias("month_key")


def date_key(date: Column) -> Column:
    """Return the date as a yyyyMMdd integer, or `UNKNOWN_KEY` if it is null."""
    key = year(date) * 10_000 + month(date) * 100 + F.day(date)
    return coalesce(key, lit(UNKNOWN_KEY)).alias("date_key")


def build_time_dimension(df: DataFrame, date: ColumnOrName) -> DataFrame:
    """Build a date dimension with calendar attributes for every day from the earliest to the latest date in `df`."""
    day = col("calendar_date")
    date_range = df.select(column(date).alias("day")).agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    return date_range.select(
        explode(sequence("first", "last")).alias("calendar_date")
    ).select(
        date_key(day),
        day,
        year(day).alias("year_no"),
        quarter(day).alias("quarter_no"),
        month(day).alias("month_no"),
        F.day(day).alias("day_no"),
        (weekday(day) + 1).alias("weekday_no"),
        (day == last_day(day)).alias("is_month_end"),
    )


def build_month_dimension(df: DataFrame, date: ColumnOrName) -> DataFrame:
    """Build a dimension with one row per month, covering the earliest to the latest date in `df`."""
    month_starts = build_time_dimension(df, trunc(column(date), "month")).filter(
        col("day_no") == 1
    )
    start = col("calendar_date")
    return month_starts.select(
        month_key(start),
        start.alias("month_start"),
        "year_no",
        "quarter_no",
        "month_no",
    )


@dataclass(frozen=True)
class StarSchema:
    """Dimension and fact tables by name. Each foreign key has the same name as its dimension's first column."""

    dimensions: dict[str, DataFrame]
    facts: dict[str, DataFrame]

    def with_attributes(self, rows: DataFrame) -> DataFrame:
        """Join fact rows to every dimension for which they have a foreign key."""
        lookups = [(table, table.columns[:1]) for table in self.dimensions.values()]
        return lookup_all(
            rows,
            [
                (table, join_keys)
                for table, join_keys in lookups
                if join_keys[0] in rows.columns
            ],
        )

    def unresolved_keys(self) -> DataFrame:
        """The keys that do not lead to exactly one dimension row: `key_name`, `key` and `members`.

        Two members that hash to the same key show up here too, so a collision cannot pass unnoticed.
        """
        key_names = [table.columns[0] for table in self.dimensions.values()]

        def unpivot_keys(table: DataFrame, member_count: int) -> DataFrame:
            key_columns = [name for name in key_names if name in table.columns]
            return table.unpivot([], key_columns, "key_name", "key").withColumn(
                "members", lit(member_count)
            )

        dim_keys = [unpivot_keys(table, 1) for table in self.dimensions.values()]
        fact_keys = [unpivot_keys(table, 0) for table in self.facts.values()]
        counts = (
            union_all([*dim_keys, *fact_keys])
            .groupBy("key_name", "key")
            .agg(F.sum("members").alias("members"))
        )
        return counts.filter(col("members") != 1)
