"""Generic cleaning steps: standardisation, deduplication, surrogate keys, imputation and categorical encoding."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    least,
    lit,
    min_by,
    sequence,
    struct,
    trim,
    when,
)

from creditlake.functions.columns import (
    ColumnOrName,
    column,
    count_true,
    quoted,
    with_snake_case_names,
)
from creditlake.functions.keys import row_hash
from creditlake.functions.numbers import whole_number
from creditlake.operators.joins import lookup, lookup_all
from creditlake.operators.ordering import exact_quantiles, with_running_total
from creditlake.operators.profiling import null_counts, select_columns
from creditlake.operators.quality import require_schema
from creditlake.session import concurrently, shuffle_partitions
from creditlake.storage import checkpoint_dataframe

# Strings treated as missing values after trimming.
PLACEHOLDERS = ("", "XNA")

COPIES_PER_SLICE = 10_000


def clean_text(
    text: ColumnOrName, placeholders: Sequence[str] = PLACEHOLDERS
) -> Column:
    """Trim leading and trailing spaces, then replace placeholders with null."""
    trimmed = trim(column(text))
    return when(~trimmed.isin(*placeholders), trimmed)


def standardize(
    df: DataFrame,
    expected_schema: Mapping[str, str],
    integers: Sequence[str] = (),
    placeholders: Sequence[str] = PLACEHOLDERS,
) -> DataFrame:
    """Rename columns to snake_case, validate them against `expected_schema` and clean the columns it declares.

    Strings are trimmed and placeholders become null; `nulled_fields` counts those replacements per row.
    `integers` are converted to 64-bit integers. Other columns pass through, and cleaning a column is idempotent.
    """
    df = with_snake_case_names(df)
    require_schema(df, expected_schema)
    string_columns = [
        name for name, data_type in expected_schema.items() if data_type == "string"
    ]
    return df.withColumns(
        {
            **{name: clean_text(name, placeholders) for name in string_columns},
            **{name: whole_number(name) for name in integers},
            "nulled_fields": count_true(
                trim(name).isin(*placeholders) for name in string_columns
            ),
        }
    )


def count_copies(df: DataFrame, count_as: str = "copies") -> DataFrame:
    """Return the distinct rows with their occurrence counts."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias(count_as))


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    prefer: Sequence[ColumnOrName] = (),
) -> DataFrame:
    """Keep one whole row per key and record the key's original row count in `key_rows`.

    Keeps the first row in ascending `prefer` order, with nulls last; negate a numeric column to sort descending.
    The remaining columns break ties. Without keys, only exact duplicates are removed. Uses an aggregate instead
    of a window, so each task reduces a hot key to one row before the shuffle.
    """
    value_columns = [
        name for name in df.columns if keys is not None and name not in keys
    ]
    if not value_columns:
        return count_copies(df, "key_rows")
    sort_exprs = [
        expr for value in map(column, prefer) for expr in (value.isNull(), value)
    ]
    sort_fields = [
        expr.alias(f"order_{index}") for index, expr in enumerate(sort_exprs)
    ]
    first_row = F.min(
        struct(*sort_fields, struct(*map(quoted, value_columns)).alias("row"))
    )
    return (
        df.groupBy(*map(quoted, keys))
        .agg(first_row.alias("_first"), count("*").alias("key_rows"))
        .select(*map(quoted, keys), "_first.row.*", "key_rows")
    )


def with_surrogate_key(
    df: DataFrame, copies_per_slice: int = COPIES_PER_SLICE
) -> DataFrame:
    """Add `copy_no`, which numbers identical rows, and a unique `row_key` built from the row hash and `copy_no`.

    Duplicates are counted and then exploded instead of being numbered in a window. Heavily duplicated rows
    are exploded in slices, which are repartitioned across the cluster to avoid skew.
    """
    columns = [quoted(name) for name in df.columns]
    counts = count_copies(df, "_copies").withColumn("_digest", row_hash(df.schema))
    copies, start = col("_copies"), col("_start")
    regular_df = counts.filter(copies <= copies_per_slice).withColumn(
        "_start", lit(1).cast("long")
    )
    skewed_df = (
        counts.filter(copies > copies_per_slice)
        .withColumn("_start", explode(sequence(lit(1), copies, lit(copies_per_slice))))
        .repartition(shuffle_partitions(df.sparkSession), "_digest", "_start")
    )
    return (
        regular_df.unionByName(skewed_df)
        .withColumn(
            "copy_no",
            explode(sequence(start, least(start + (copies_per_slice - 1), copies))),
        )
        .select(
            concat_ws("-", "_digest", "copy_no").alias("row_key"), *columns, "copy_no"
        )
    )


def drop_sparse(
    df: DataFrame, above: float = 90, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Drop the columns that are more than `above` percent missing, unless they are in `keep`.

    Returns the pruned DataFrame and a report of `column_name`, `null_pct` and `kept`.
    """
    is_sparse = (col("null_pct") > above).eqNullSafe(True)
    is_retained = ~is_sparse | col("column_name").isin(list(keep))
    report = checkpoint_dataframe(
        null_counts(df).select("column_name", "null_pct", is_retained.alias("kept"))
    )
    retained_columns = {row.column_name for row in report.filter("kept").collect()}
    return (
        select_columns(df, [name for name in df.columns if name in retained_columns]),
        report,
    )


@dataclass(frozen=True)
class ImputationSpec:
    """Imputation settings for one column: a constant `value`, or a statistic computed per `by` group.

    `flag` names the missing-value indicator column and defaults to `<column>_missing`.
    """

    column: str
    method: Literal["constant", "mean", "median", "mode"]
    by: tuple[str, ...] = ()
    value: object = None
    flag: str | None = None


def impute(df: DataFrame, specs: Sequence[ImputationSpec]) -> DataFrame:
    """Impute nulls and add missing-value flags. Statistics are exact and computed before any imputation.

    Nulls in a `by` column form their own group. Groups with no non-null values are left null.
    """
    stat_specs = [spec for spec in specs if spec.method != "constant"]
    stats = concurrently(
        df.sparkSession,
        lambda spec: checkpoint_dataframe(_compute_fill_values(df, spec)),
        stat_specs,
    )
    lookups = [(stats[spec], spec.by) for spec in stat_specs if spec.by]

    def get_fill_value(spec: ImputationSpec) -> Column:
        if spec.method == "constant":
            return lit(spec.value)
        return column(_fill_column_name(spec)) if spec.by else stats[spec].scalar()

    imputed = {
        spec.column: coalesce(column(spec.column), get_fill_value(spec))
        for spec in specs
    }
    flags = {
        spec.flag or f"{spec.column}_missing": column(spec.column).isNull()
        for spec in specs
    }
    joined = lookup_all(df, lookups, match_nulls=True) if lookups else df
    return joined.withColumns({**imputed, **flags}).drop(
        *map(_fill_column_name, stat_specs)
    )


def _fill_column_name(fill: ImputationSpec) -> str:
    return f"_fill_{fill.column}"


def _compute_fill_values(df: DataFrame, fill: ImputationSpec) -> DataFrame:
    """Compute the fill value for each group. Ties for the mode are broken by smallest value."""
    value = column(fill.column)
    name = _fill_column_name(fill)
    non_null_df = df.filter(value.isNotNull())
    match fill.method:
        case "mean":
            return non_null_df.groupBy(*fill.by).agg(avg(value).alias(name))
        case "median":
            return exact_quantiles(
                non_null_df, fill.by, fill.column, {name: 0.5}
            ).select(*fill.by, quoted(name))
        case "mode":
            counts = non_null_df.groupBy(*fill.by, value).agg(count("*").alias("_rows"))
            return counts.groupBy(*fill.by).agg(
                min_by(value, struct(-col("_rows"), value)).alias(name)
            )
    raise ValueError(f"unknown fill method: {fill.method}")


def group_rare_categories(
    df: DataFrame, name: str, group_as: str, min_count: int, other: str = "other"
) -> DataFrame:
    """Copy a column to `group_as`, replacing non-null values that occur fewer than `min_count` times with `other`."""
    value = column(name)
    counts = df.groupBy(value).agg(count("*").alias("_rows"))
    frequent = checkpoint_dataframe(counts.filter(col("_rows") >= min_count))
    is_rare = value.isNotNull() & col("_rows").isNull()
    return (
        lookup(df, frequent, [name])
        .withColumn(group_as, when(is_rare, other).otherwise(value))
        .drop("_rows")
    )


def build_category_catalogue(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `column_name`, `value`, `code` and `row_count` for each non-null category.

    Codes start at 0 and are assigned by descending frequency, with ties broken by value.
    """
    counts = (
        select_columns(df, columns)
        .unpivot([], None, "column_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(count("*").alias("row_count"))
    )
    ranked = with_running_total(
        counts, ["column_name"], [desc("row_count"), "value"], lit(1)
    )
    return ranked.select(
        "column_name", "value", col("before").cast("int").alias("code"), "row_count"
    )


def encode_categories(
    df: DataFrame, catalogue: DataFrame, code_names: Mapping[str, str]
) -> DataFrame:
    """Add the catalogue code for each column in `code_names`. Null and unseen values are encoded as null."""

    def build_code_lookup(name: str) -> DataFrame:
        entries = catalogue.filter(col("column_name") == name)
        return entries.select(
            col("value").alias(name), col("code").alias(code_names[name])
        )

    return lookup_all(df, [(build_code_lookup(name), [name]) for name in code_names])


def categorize_text(text: ColumnOrName, rules: Mapping[str, Sequence[str]]) -> Column:
    """Return the first category with a matching keyword, `other` if none match, or `unknown` if there are no words.

    Words are runs of ASCII letters, matched case-insensitively. A keyword ending in `*` matches a word prefix.
    """
    text = column(text)
    category = when(text.isNull() | ~text.rlike("[A-Za-z]"), "unknown")
    for name, keywords in rules.items():
        pattern = "|".join(
            word[:-1] if word.endswith("*") else f"{word}(?![a-z])" for word in keywords
        )
        category = category.when(text.rlike(f"(?i)(?<![a-z])(?:{pattern})"), name)
    return category.otherwise("other")
