"""Data quality checks that report counts instead of raising on invalid data.

Only the `require_*` functions raise on failure; jobs call them before publishing.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_size,
    collect_set,
    count,
    count_if,
    datediff,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from creditlake.errors import ReconciliationError, SchemaError
from creditlake.functions.columns import ColumnOrName, any_of, column, quoted
from creditlake.functions.frames import alias_columns, explode_rows, union_all
from creditlake.functions.numbers import sum_or_zero
from creditlake.operators.joins import lookup


@dataclass(frozen=True)
class Rule:
    """A row-level validation rule. A row is checked if `applies` is true, and fails if `broken` is also true."""

    applies: Column
    broken: Column

    @property
    def fails(self) -> Column:
        return self.applies & self.broken


def one_of(column_name: str, *allowed_values: object) -> Rule:
    """Build a rule requiring non-null values to exactly match one of `allowed_values`."""
    return Rule(
        column(column_name).isNotNull(), ~column(column_name).isin(*allowed_values)
    )


def within(
    column_name: str, low: float = float("-inf"), high: float = float("inf")
) -> Rule:
    """Build a rule requiring non-null values to be between `low` and `high`, inclusive."""
    return Rule(
        column(column_name).isNotNull(), ~column(column_name).between(low, high)
    )


def null_together(*column_names: str) -> Rule:
    """Build a rule requiring the given columns to be all null or all non-null in each row."""
    columns = [column(name) for name in column_names]
    any_null = any_of(col.isNull() for col in columns)
    return Rule(lit(True), any_null & any_of(col.isNotNull() for col in columns))


def not_above(left: str, right: str) -> Rule:
    """Build a rule requiring `left <= right` when both columns are non-null."""
    exceeds = column(left) > column(right)
    return Rule(exceeds.isNotNull(), exceeds)


def _with_passed_flag(counts: DataFrame) -> DataFrame:
    return counts.withColumn("passed", F.col("failed") == 0)


def _aggregate_as_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute all aggregates in a single scan and return one row per mapping in `row_exprs`."""
    structs = array(*(struct(*alias_columns(exprs)) for exprs in row_exprs))
    return df.agg(structs.alias("rows")).select(inline("rows"))


def check_rules(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Evaluate all rules in a single scan and return `checked`, `failed` and `passed` per `rule_name`."""
    row_exprs = [
        {
            "rule_name": lit(name),
            "checked": count_if(rule.applies),
            "failed": count_if(rule.fails),
        }
        for name, rule in rules.items()
    ]
    return _with_passed_flag(_aggregate_as_rows(df, row_exprs))


def failing_rows(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return rows that fail at least one rule, with the failed rule names in `broken_rules`."""
    failed_rules = array_compact(
        array(*(when(rule.fails, name) for name, rule in rules.items()))
    )
    return df.filter(any_of(rule.fails for rule in rules.values())).withColumn(
        "broken_rules", failed_rules
    )


def check_single_value(
    df: DataFrame, keys: Sequence[str], column_name: str, rule_name: str
) -> DataFrame:
    """Check that each key has at most one distinct non-null value in `column_name`."""
    per_key = df.groupBy(*map(quoted, keys)).agg(
        (F.min(column(column_name)) < F.max(column(column_name))).alias("differ")
    )
    return check_rules(per_key, {rule_name: Rule(lit(True), F.col("differ"))})


def classify_nulls(df: DataFrame, applies_when: Mapping[str, Column]) -> DataFrame:
    """Count each column's nulls as unexpected where its `applies_when` condition is true, and expected otherwise."""

    def build_null_counts(column_name: str, condition: Column) -> dict[str, Column]:
        is_applicable = condition.eqNullSafe(True)
        is_null = column(column_name).isNull()
        return {
            "column_name": lit(column_name),
            "applicable_rows": count_if(is_applicable),
            "unexpected_nulls": count_if(is_applicable & is_null),
            "expected_nulls": count_if(~is_applicable & is_null),
        }

    return _aggregate_as_rows(
        df,
        [
            build_null_counts(name, condition)
            for name, condition in applies_when.items()
        ],
    )


def check_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Check that a key is non-null and unique. Duplicate detection uses null-safe equality."""
    row_count = F.col("_rows")
    return (
        df.groupBy(*map(quoted, keys))
        .agg(count("*").alias("_rows"))
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            sum_or_zero(
                when(any_of(column(key).isNull() for key in keys), row_count)
            ).alias("null_key_rows"),
            sum_or_zero(row_count - 1).alias("surplus_rows"),
            count_if(row_count > 1).alias("repeated_keys"),
        )
        .withColumn("passed", F.col("null_key_rows") + F.col("surplus_rows") == 0)
    )


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that fail `check_key` (duplicated or containing a null), with their `row_count`."""
    counts = df.groupBy(*map(quoted, keys)).agg(count("*").alias("row_count"))
    return counts.filter(
        (F.col("row_count") > 1) | any_of(column(key).isNull() for key in keys)
    )


def check_references(
    parent: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> DataFrame:
    """Check referential integrity on `key`, reporting orphans, childless parents and cardinality per `child_table`.

    All tables are counted per key in a single aggregation, which avoids join skew from hot keys.
    Child rows with a null key count as orphans.
    """
    tables = [parent.filter(column(key).isNotNull()), *children.values()]
    counts_per_key = (
        union_all(
            df.select(quoted(key), lit(index).alias("_side"))
            for index, df in enumerate(tables)
        )
        .groupBy(quoted(key))
        .agg(
            *(
                count_if(F.col("_side") == index).alias(f"_rows_{index}")
                for index in range(len(tables))
            )
        )
    )
    parent_count = F.col("_rows_0")
    has_parent = parent_count > 0

    def build_child_metrics(index: int, child_name: str) -> dict[str, Column]:
        child_count = F.col(f"_rows_{index}")
        return {
            "child_table": lit(child_name),
            "child_rows": sum_or_zero(child_count),
            "orphan_rows": sum_or_zero(when(~has_parent, child_count)),
            "orphan_keys": count_if(~has_parent & (child_count > 0)),
            "childless_parents": sum_or_zero(when(child_count == 0, parent_count)),
            "max_children": zeroifnull(F.max(when(has_parent, child_count))),
        }

    metrics = _aggregate_as_rows(
        counts_per_key,
        [build_child_metrics(index, name) for index, name in enumerate(children, 1)],
    )
    return metrics.withColumn(
        "link_kind", when(F.col("max_children") > 1, "1:N").otherwise("1:1")
    )


def orphan_rows(parent: DataFrame, key: str, child: DataFrame) -> DataFrame:
    """Return child rows with no matching key in the parent table."""
    parent_keys = parent.select(quoted(key), lit(True).alias("_has_parent")).distinct()
    return (
        lookup(child, parent_keys, [key])
        .filter(F.col("_has_parent").isNull())
        .drop("_has_parent")
    )


def check_continuity(panel: DataFrame, credit: str, month: ColumnOrName) -> DataFrame:
    """Return credits with missing or duplicate months. `month` must be an integer month index.

    Partial aggregation deduplicates months before the shuffle, and each set is bounded by the number of months.
    """
    per_credit = panel.groupBy(column(credit).alias("credit")).agg(
        sort_array(collect_set(column(month).cast("long"))).alias("months"),
        count("*").alias("rows"),
    )
    observed_months = array_size("months").cast("long")
    gap_lengths = transform(
        "months", lambda value, index: value - get("months", index - 1) - 1
    )
    return (
        per_credit.withColumns(
            {
                "missing_months": array_max("months")
                - array_min("months")
                + 1
                - observed_months,
                "surplus_rows": F.col("rows") - observed_months,
            }
        )
        .filter((F.col("missing_months") > 0) | (F.col("surplus_rows") > 0))
        .withColumn("gap_lengths", F.filter(gap_lengths, lambda length: length > 0))
        .select(
            F.col("credit").cast("string").alias("credit_id"),
            observed_months.alias("observed_months"),
            "missing_months",
            array_size("gap_lengths").cast("long").alias("gaps"),
            zeroifnull(array_max("gap_lengths")).alias("longest_gap"),
            "surplus_rows",
        )
    )


def check_freshness(
    df: DataFrame, dated: ColumnOrName, as_of: date, max_age_days: int
) -> DataFrame:
    """Check that the latest row is at most `max_age_days` old on `as_of`. Future-dated rows do not affect freshness."""
    row_date = F.col("day")
    as_of_date = lit(as_of.isoformat()).cast("date")
    return (
        df.select(column(dated).cast("date").alias("day"))
        .agg(
            count_if(row_date.isNull()).alias("undated_rows"),
            count_if(row_date > as_of_date).alias("future_rows"),
            F.max(when(row_date <= as_of_date, row_date)).alias("newest_date"),
        )
        .withColumn("age_days", datediff(as_of_date, "newest_date"))
        .withColumn("is_fresh", (F.col("age_days") <= max_age_days).eqNullSafe(True))
    )


def check_contract(df: DataFrame, expected_types: Mapping[str, str]) -> DataFrame:
    """Compare a table's schema with the expected schema, column by column.

    `finding` is ok, missing, extra or mistyped, and `bad_values` counts the values of a mistyped column
    that cannot be cast to the expected type.
    """
    actual_types = {field.name: field.dataType.typeName() for field in df.schema}

    def classify_column(name: str) -> str:
        if name not in actual_types or name not in expected_types:
            return "extra" if name in actual_types else "missing"
        return "ok" if actual_types[name] == expected_types[name] else "mistyped"

    def count_cast_failures(name: str) -> Column:
        if classify_column(name) != "mistyped":
            return lit(0).cast("long")
        return count(column(name)) - count(column(name).try_cast(expected_types[name]))

    column_names = list({**expected_types, **actual_types})
    counts = df.agg(
        count("*"), array(*map(count_cast_failures, column_names)).alias("bad_values")
    )
    return counts.select(
        explode_rows(
            {
                "column_name": lit(name),
                "declared_type": lit(expected_types.get(name)).cast("string"),
                "stored_type": lit(actual_types.get(name)).cast("string"),
                "finding": lit(classify_column(name)),
                "bad_values": F.col("bad_values")[index],
            }
            for index, name in enumerate(column_names)
        )
    )


def require_schema(df: DataFrame, expected_types: Mapping[str, str]) -> None:
    """Raise `SchemaError` if an expected column is missing or has the wrong type. A long is accepted for a double."""
    actual_types = {field.name: field.dataType.typeName() for field in df.schema}
    errors = [
        f"{name} is {actual_types.get(name, 'missing')} but declared {data_type}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
        and (actual_types.get(name), data_type) != ("long", "double")
    ]
    if errors:
        raise SchemaError("; ".join(errors))


def require_equal(description: str, expected: object, actual: object) -> None:
    """Raise `ReconciliationError` if `actual` does not equal `expected`."""
    if expected != actual:
        raise ReconciliationError(f"{description}: expected {expected}, found {actual}")
