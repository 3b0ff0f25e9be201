"""Helpers to union, join and reshape DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, count, expr, inline, lit, struct

from creditlake.functions.columns import nested_literal, quoted


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, prepending a `label_col` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def join_on_keys(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "left",
    match_nulls: bool = True,
) -> DataFrame:
    """Equi-join two DataFrames, preserving the left column order. The join is null-safe if `match_nulls` is set."""
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(on)}
    operator = "<=>" if match_nulls else "="
    join_condition = expr(
        " AND ".join(
            f"{quoted(key)} {operator} {alias}" for key, alias in key_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [value.alias(name) for name, value in columns.items()]


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Build a generator for `select` that explodes each input row into one row per mapping of named expressions."""
    return inline(array(*(struct(*alias_columns(row)) for row in rows)))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], /, **column_types: str
) -> DataFrame:
    """Create a small DataFrame of metadata, such as column names, without using a Python worker."""
    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in column_types.items()
    )
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(records, f"array<struct<{fields}>>"))
    )


def with_null_row(df: DataFrame) -> DataFrame:
    """Append an all-null row. Aggregates skip it, but it ensures a group exists even if the table is empty."""
    return union_all([df, df.sparkSession.range(1, numPartitions=1).drop("id")])


def row_count_subquery(df: DataFrame) -> Column:
    """Return the row count of `df` as a scalar subquery, for use as a denominator in another DataFrame."""
    return df.select(count("*")).scalar()


def row_counts(dfs: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each named DataFrame, computed in a single action."""
    return dict(
        union_with_label(
            {name: df.groupBy().count() for name, df in dfs.items()}, "name"
        ).collect()
    )
