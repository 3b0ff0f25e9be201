"""Data profiling for flat tables: shape, types, keys, missing values, duplicates and categories.

Follows pandas conventions: NaN is treated as missing, and nulls are equal when comparing rows but are
excluded from distinct counts. Duplicate counts exclude the first occurrence, so three identical rows
count as two duplicates. Each statistic covers all columns in one scan and returns one row per column.
"""

from collections.abc import Callable, Sequence
from itertools import batched, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    expr,
    floor,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    posexplode,
    regexp_count,
    rint,
    row_number,
    spark_partition_id,
    when,
)

from creditlake.functions.columns import (
    ColumnOrName,
    column,
    nested_literal,
    replace_nan_with_null,
    get_numeric_columns,
    quoted,
    get_string_columns,
)
from creditlake.functions.frames import (
    alias_columns,
    explode_rows,
    create_literal_df,
    row_count_subquery,
    union_all,
    with_null_row,
)
from creditlake.functions.numbers import safe_divide, sum_or_zero
from creditlake.storage import checkpoint_dataframe

# Null percentage bands as (exclusive lower bound, inclusive upper bound).
NULL_BANDS = {"high": (50, 100), "medium": (20, 50), "low": (0, 20)}

# 2^14 HyperLogLog registers give a standard error of 0.8% using 16 KB per column.
SKETCH_BITS = 14
SKETCHES_PER_MERGE = 256

# Much wider aggregations exceed the codegen size limit and cost several times as much per value.
COLUMNS_PER_AGGREGATION = 16


def shape(df: DataFrame) -> DataFrame:
    """Return the table's `row_count` and `column_count`."""
    return df.agg(
        count("*").alias("row_count"), lit(len(df.columns)).alias("column_count")
    )


def select_columns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    return df.selectExpr(*map(quoted, column_names))


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] = ()) -> DataFrame:
    """Return the first `n` rows sorted by `order_by`. The remaining columns break ties deterministically."""
    sort_columns = dict.fromkeys([*order_by, *df.columns])
    return df.orderBy(*(column(name).asc_nulls_last() for name in sort_columns)).limit(
        n
    )


def select_categorical(df: DataFrame) -> DataFrame:
    """Select the string columns, if any."""
    return select_columns(df, get_string_columns(df))


def dtype_counts(df: DataFrame) -> DataFrame:
    """Return the `column_count` per `data_type`, using only the schema."""
    type_names = sorted(field.dataType.typeName() for field in df.schema)
    counts = [(name, len(list(group))) for name, group in groupby(type_names)]
    return create_literal_df(
        df.sparkSession, counts, data_type="string", column_count="long"
    )


def _aggregate_per_column(
    df: DataFrame, build_agg_expr: Callable[[str], str]
) -> DataFrame:
    """Return one row per column with the `result` of the SQL aggregate `build_agg_expr(column_name)`."""
    column_index = col("place")
    return (
        replace_nan_with_null(df)
        .selectExpr(
            "count(*) AS row_count",
            f"array({', '.join(map(build_agg_expr, df.columns))}) AS results",
        )
        .select("row_count", posexplode("results").alias("place", "result"))
        .select(
            nested_literal(df.columns, "array<string>")[column_index].alias(
                "column_name"
            ),
            (column_index + 1).alias("column_no"),
            nested_literal(
                [field.dataType.typeName() for field in df.schema], "array<string>"
            )[column_index].alias("data_type"),
            "row_count",
            "result",
        )
    )


def schema_summary(df: DataFrame) -> DataFrame:
    """Return each column's `column_no` (1-based), `data_type`, `is_categorical`, `row_count` and `non_null`."""
    return _aggregate_per_column(df, lambda name: f"count({quoted(name)})").selectExpr(
        "column_name",
        "column_no",
        "data_type",
        "data_type = 'string' AS is_categorical",
        "row_count",
        "result AS non_null",
    )


def control_totals(df: DataFrame) -> DataFrame:
    """Return each column's `data_type`, `row_count`, `null_count` and `total` to reconcile a load with its source.

    The total is the sum of absolute values for numeric columns, and of string lengths for all others.
    Wide tables are scanned once per batch of columns, so the input should be materialised.
    """

    def build_totals_expr(name: str) -> str:
        magnitude_expr = (
            f"abs(double({quoted(name)}))"
            if name in numeric_columns
            else f"length(string({quoted(name)}))"
        )
        return f"struct(count(*) - count({quoted(name)}) AS null_count, double(coalesce(sum({magnitude_expr}), 0)) AS total)"

    numeric_columns = set(get_numeric_columns(df))
    batch_totals = (
        _aggregate_per_column(select_columns(df, batch), build_totals_expr)
        for batch in batched(df.columns, COLUMNS_PER_AGGREGATION)
    )
    return union_all(batch_totals).select(
        "column_name", "data_type", "row_count", "result.*"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return each column's `null_count` and unrounded `null_pct`, which is null for an empty table."""
    return schema_summary(df).select(
        "column_name", _null_count().alias("null_count"), _null_pct().alias("null_pct")
    )


def _null_count() -> Column:
    return col("row_count") - col("non_null")


def _null_pct() -> Column:
    return safe_divide(_null_count() * 100, "row_count")


def null_ranking(
    df: DataFrame, top: int = 20, all_with_gaps: bool = False
) -> DataFrame:
    """Return the `top` columns by null count, breaking ties by name. `all_with_gaps` adds all others with nulls."""
    # An unpartitioned window is safe here: there is only one row per column.
    rank = row_number().over(Window.orderBy(desc("null_count"), "column_name"))
    ranked_df = null_counts(df).select(
        "column_name", rank.alias("place"), "null_count", "null_pct"
    )
    return ranked_df.filter(
        (col("place") <= top) | (lit(all_with_gaps) & (col("null_count") > 0))
    )


def columns_with_nulls(df: DataFrame, threshold_pct: float = 0) -> DataFrame:
    """Return the columns whose null percentage exceeds `threshold_pct`."""
    return null_counts(df).filter(col("null_pct") > threshold_pct)


def null_bands(df: DataFrame) -> DataFrame:
    """Return the `column_count` per null percentage `band`. Columns without nulls are excluded."""
    return _count_null_bands(schema_summary(df))


def _count_null_bands(summary: DataFrame) -> DataFrame:
    null_pct = _null_pct()
    counts = {
        band: count_if((null_pct > low) & (null_pct <= high))
        for band, (low, high) in NULL_BANDS.items()
    }
    return summary.agg(*alias_columns(counts)).unpivot([], None, "band", "column_count")


def null_patterns(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Count rows per combination of nulls in the given columns. `null_pattern` has a 1 for each null column."""
    null_flags = ", ".join(
        f"if({quoted(name)} IS NULL, '1', '0')" for name in column_names
    )
    counts = (
        replace_nan_with_null(select_columns(df, column_names))
        .groupBy(expr(f"concat({null_flags}) AS null_pattern"))
        .count()
    )
    return counts.select(
        "null_pattern",
        regexp_count("null_pattern", lit("1")).alias("missing_columns"),
        col("count").alias("row_count"),
        safe_divide("count", row_count_subquery(df)).alias("row_share"),
    )


def distinct_counts(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return the exact `distinct_count` of each named column.

    Multiple `count_distinct` calls would expand every row once per column at full width, whereas unpivoting
    produces narrow rows. Columns are unpivoted per data type to avoid casts and read each column only once.
    """
    indices_by_type: dict[str, list[int]] = {}
    for index, name in enumerate(column_names):
        indices_by_type.setdefault(df.schema[name].dataType.simpleString(), []).append(
            index
        )

    def get_distinct_values(indices: list[int]) -> DataFrame:
        indexed_df = replace_nan_with_null(
            df.selectExpr(
                *(f"{quoted(column_names[index])} AS `{index}`" for index in indices)
            )
        )
        unpivoted_df = indexed_df.unpivot([], None, "place", "value").dropna(
            subset="value"
        )
        return unpivoted_df.distinct().select(
            col("place").cast("int"), lit(True).alias("is_value")
        )

    all_indices_df = create_literal_df(
        df.sparkSession, [(index,) for index in range(len(column_names))], place="int"
    )
    return (
        union_all(
            [
                *map(get_distinct_values, indices_by_type.values()),
                all_indices_df.withColumn("is_value", lit(False)),
            ]
        )
        .groupBy(
            nested_literal(list(column_names), "array<string>")[col("place")].alias(
                "column_name"
            )
        )
        .agg(count_if("is_value").alias("distinct_count"))
    )


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact `non_null` count and HyperLogLog `distinct_estimate` without shuffling raw values.

    Sketches are merged in two stages so that no single task receives the sketches of every input partition.
    """
    quoted_names = [quoted(name) for name in df.columns]
    hashed_df = replace_nan_with_null(df).selectExpr(
        *(
            f"if({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in quoted_names
        )
    )
    sketch_exprs = (
        f"struct(count({name}) AS non_null, hll_sketch_agg({name}, {SKETCH_BITS}) AS sketch)"
        for name in quoted_names
    )
    return (
        with_null_row(hashed_df)
        .withColumn("_merge", floor(spark_partition_id() / SKETCHES_PER_MERGE))
        .groupBy("_merge")
        .agg(expr(f"array({', '.join(sketch_exprs)}) AS sketches"))
        .select(posexplode("sketches").alias("place", "part"))
        .groupBy(
            nested_literal(df.columns, "array<string>")[col("place")].alias(
                "column_name"
            )
        )
        .agg(
            F.sum("part.non_null").alias("non_null"),
            hll_union_agg("part.sketch").alias("sketch"),
        )
        .withColumn(
            "distinct_estimate", least(hll_sketch_estimate("sketch"), "non_null")
        )
        .drop("sketch")
    )


def categorical_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact `distinct_count` of every string column."""
    return distinct_counts(df, get_string_columns(df))


def cardinality_classes(df: DataFrame, low: int = 15, medium: int = 800) -> DataFrame:
    """Classify string columns as low, medium or high cardinality, or as identifier if at least 99% distinct."""
    distinct_count = col("distinct_count")
    return categorical_cardinality(df).withColumn(
        "cardinality_class",
        when(
            (distinct_count > 0)
            & (distinct_count * 100 >= row_count_subquery(df) * 99),
            "identifier",
        )
        .when(distinct_count <= low, "low")
        .when(distinct_count <= medium, "medium")
        .otherwise("high"),
    )


def _rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return (
        replace_nan_with_null(select_columns(df, keys))
        .groupBy(*map(quoted, keys))
        .agg(count("*").alias("_rows"))
    )


def _duplicate_count() -> Column:
    return sum_or_zero(col("_rows") - 1)


def key_profile(df: DataFrame, key: str) -> DataFrame:
    """Return `row_count`, `distinct_keys` and the duplicate count (`surplus_rows`) for a single-column key."""
    return _rows_per_key(df, [key]).agg(
        sum_or_zero("_rows").alias("row_count"),
        count(column(key)).alias("distinct_keys"),
        _duplicate_count().alias("surplus_rows"),
    )


def key_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicates (rows minus distinct keys) as a count, `surplus_rows`, and a percentage, `surplus_pct`."""
    return _rows_per_key(df, keys).agg(
        _duplicate_count().alias("surplus_rows"),
        safe_divide(_duplicate_count() * 100, F.sum("_rows")).alias("surplus_pct"),
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Return the count (`surplus_rows`) and percentage (`surplus_pct`) of exact duplicate rows."""
    return key_duplicates(df, df.columns)


def duplicate_impact(df: DataFrame, by: Sequence[str], measure: str) -> DataFrame:
    """Return the row count and sum of `measure` per segment, before and after deduplicating identical rows."""
    rows_before = F.sum("_rows")
    rows_after = count("*")
    return (
        _rows_per_key(df, df.columns)
        .groupBy(*map(quoted, by))
        .agg(
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            F.sum(column(measure) * col("_rows")).alias("amount_before"),
            F.sum(column(measure)).alias("amount_after"),
            safe_divide((rows_before - rows_after) * 100, rows_before).alias(
                "surplus_pct"
            ),
        )
    )


def fanout(df: DataFrame, parent_key: str) -> DataFrame:
    """Return `rows_per_parent`: the row count, including null-key rows, divided by the distinct parent key count."""
    return key_profile(df, parent_key).select(
        safe_divide("row_count", "distinct_keys").alias("rows_per_parent")
    )


def _non_null_values(df: DataFrame, column_name: str) -> DataFrame:
    return replace_nan_with_null(df.select(column(column_name).alias("value"))).filter(
        col("value").isNotNull()
    )


def value_counts(df: DataFrame, column_name: str) -> DataFrame:
    """Return the `value_count` of each non-null `value` in a column, most frequent first."""
    counts = (
        _non_null_values(df, column_name)
        .groupBy("value")
        .agg(count("*").alias("value_count"))
    )
    return counts.orderBy(desc("value_count"), "value")


def value_shares(
    df: DataFrame, column_name: str, decimals: int | None = 2
) -> DataFrame:
    """Return each `value` with its `value_count` and `value_pct` of non-null rows, using half-even rounding."""
    return _value_shares(
        df, column_name, row_count_subquery(_non_null_values(df, column_name)), decimals
    )


def _value_shares(
    df: DataFrame, column_name: str, total: Column, decimals: int | None
) -> DataFrame:
    counts = (
        _non_null_values(df, column_name)
        .groupBy("value")
        .agg(count("*").alias("value_count"))
    )
    # Scale the count before dividing so that floating-point error does not affect rounding ties.
    scale = 10 ** (decimals or 0)
    scaled_pct = safe_divide(col("value_count") * (100 * scale), total)
    return counts.withColumn(
        "value_pct", scaled_pct if decimals is None else rint(scaled_pct) / scale
    )


def profile(
    df: DataFrame,
    keys: Sequence[Sequence[str]] = (),
    identifiers: Sequence[str] = (),
    parents: Sequence[str] = (),
    categories: Sequence[str] = (),
    label: str | None = None,
    duplicate_pct: bool = False,
) -> DataFrame:
    """Return a full table profile as rows of `metric`, `item` and `metric_value`.

    Always reports shape, duplicate rows, column counts per type and null band, column completeness, and
    distinct counts of string columns. Column and key statistics are computed first: if any column or key
    is unique, there can be no duplicate rows, so the only full-row shuffle is skipped.

    keys: candidate keys to report `key_duplicates` for.
    identifiers: additional columns to report `distinct_count` for.
    parents: foreign keys to report `rows_per_parent` for.
    categories: columns to report `value_pct` for, per value and rounded to two decimals.
    label: the target column, reported with a `value_count` and an unrounded `value_pct` per class.
    duplicate_pct: whether to also report duplicate rows as a percentage.
    """
    distinct_count_columns = [*get_string_columns(df), *identifiers]
    stats = checkpoint_dataframe(
        _column_and_key_stats(df, [*distinct_count_columns, *parents], keys)
    )
    item = col("column_name")
    table_item = lit("*")
    column_stats = stats.filter(col("non_null").isNotNull())
    shape_df = column_stats.filter(item == df.columns[0]).withColumn(
        "column_count", lit(len(df.columns))
    )
    if stats.filter(col("surplus_rows") == 0).isEmpty():
        duplicate_stats = duplicate_rows(df)
    else:
        duplicate_stats = shape_df.withColumns(
            {"surplus_rows": lit(0), "surplus_pct": safe_divide(lit(0), "row_count")}
        )
    optional_metrics = {"duplicate_pct": "surplus_pct"} if duplicate_pct else {}

    def get_item_metrics(items: Sequence[str], **metrics: ColumnOrName) -> DataFrame:
        is_requested = array_contains(
            nested_literal(list(items), "array<string>"), item
        )
        return _unpivot_metrics(stats.filter(is_requested), item, **metrics)

    def get_value_metrics(
        column_name: str, decimals: int | None, *metrics: str
    ) -> DataFrame:
        shares = _value_shares(
            df,
            column_name,
            column_stats.filter(item == column_name).select("non_null").scalar(),
            decimals,
        )
        value_item = concat(lit(f"{column_name}="), col("value").cast("string"))
        return _unpivot_metrics(
            shares, value_item, **{metric: metric for metric in metrics}
        )

    return union_all(
        [
            _unpivot_metrics(
                shape_df, table_item, row_count="row_count", column_count="column_count"
            ),
            _unpivot_metrics(
                duplicate_stats,
                table_item,
                duplicate_rows="surplus_rows",
                **optional_metrics,
            ),
            _unpivot_metrics(
                dtype_counts(df), col("data_type"), type_count="column_count"
            ),
            _unpivot_metrics(
                column_stats, item, non_null="non_null", null_pct=_null_pct()
            ),
            _unpivot_metrics(
                _count_null_bands(column_stats), col("band"), null_band="column_count"
            ),
            get_item_metrics(distinct_count_columns, distinct_count="distinct_count"),
            get_item_metrics(
                [",".join(key) for key in keys], key_duplicates="surplus_rows"
            ),
            get_item_metrics(
                parents, rows_per_parent=safe_divide("row_count", "distinct_count")
            ),
            *(get_value_metrics(name, 2, "value_pct") for name in categories),
            *(
                [get_value_metrics(label, None, "value_count", "value_pct")]
                if label
                else []
            ),
        ]
    )


def _column_and_key_stats(
    df: DataFrame, distinct_count_columns: Sequence[str], keys: Sequence[Sequence[str]]
) -> DataFrame:
    """Return one row per column and composite key. A column's duplicate count is derived from its other counts."""
    distinct_count_columns = list(
        dict.fromkeys(
            [*distinct_count_columns, *(key[0] for key in keys if len(key) == 1)]
        )
    )
    composite_key_stats = [
        key_duplicates(df, key).withColumn("column_name", lit(",".join(key)))
        for key in keys
        if len(key) > 1
    ]
    summary = schema_summary(df).withColumn("surplus_rows", lit(None).cast("long"))
    metric_columns = ("row_count", "non_null", "distinct_count", "surplus_rows")
    derived_duplicate_count = (
        col("row_count") - col("distinct_count") - (_null_count() > 0).cast("long")
    )
    return (
        union_all(
            [summary, distinct_counts(df, distinct_count_columns), *composite_key_stats]
        )
        .groupBy("column_name")
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .withColumn("surplus_rows", coalesce("surplus_rows", derived_duplicate_count))
    )


def _unpivot_metrics(df: DataFrame, item: Column, **metrics: ColumnOrName) -> DataFrame:
    return df.select(
        explode_rows(
            {
                "metric": lit(metric),
                "item": item,
                "metric_value": column(value).cast("double"),
            }
            for metric, value in metrics.items()
        )
    )
