"""Publish tables only when their data quality gates pass."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
    when,
)

from creditlake.errors import QualityError
from creditlake.functions.frames import create_literal_df, row_counts
from creditlake.operators import quality
from creditlake.session import concurrently
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table, read_tables

# Aggregates a table into a single row: (checked row count, failed row count).
type Measure = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class QualityGate:
    """A table-level check that passes if at most `allowed_percent` of rows fail. Non-blocking gates only warn."""

    table: str
    dimension: str
    measure: Measure
    allowed_percent: float = 0
    blocking: bool = True

    def passes(self, checked: int, failed: int) -> bool:
        return 100 * failed <= Fraction(str(self.allowed_percent)) * checked


def rows_where(condition: Column) -> Measure:
    """Return a measure that counts rows matching `condition` as failures."""
    return lambda df: df.agg(count("*"), count_if(condition))


def repeated_rows(df: DataFrame) -> DataFrame:
    """Count exact duplicate rows as failures, excluding the first occurrence."""
    return quality.check_key(df, df.columns).select("row_count", "surplus_rows")


def orphans_of(parent: DataFrame, key: str) -> Measure:
    """Return a measure that counts rows with no matching `key` in `parent` as failures."""
    return lambda df: quality.check_references(parent, key, {"child": df}).select(
        "child_rows", "orphan_rows"
    )


def validate_and_publish(
    lake: Lake,
    tables: Mapping[str, DataFrame],
    gates: Sequence[QualityGate],
    depends_on: Mapping[str, Sequence[str]],
    strict: bool = False,
    folder: str = "released",
) -> DataFrame:
    """Evaluate each gate against its full table and publish eligible tables to `<folder>/<table>`.

    A table is `blocked` if one of its blocking gates fails, or `held` if an upstream dependency is not `published`.
    In both cases its previous release is kept. Returns one row per gate, where `published_rows` is the table's
    currently readable row count. Results are written to `reports/<folder>_gates` before anything is published.
    With `strict`, a blocked table raises `QualityError` after the eligible tables are published.
    """
    counts = concurrently(
        lake.spark, lambda gate: tuple(gate.measure(tables[gate.table]).first()), gates
    )
    blocked_tables = {
        gate.table for gate in gates if gate.blocking and not gate.passes(*counts[gate])
    }
    outcomes = {}
    for table in TopologicalSorter(
        {table: depends_on.get(table, ()) for table in tables}
    ).static_order():
        is_ready = table in tables and all(
            outcomes[parent] == "published" for parent in depends_on.get(table, ())
        )
        outcomes[table] = (
            "blocked"
            if table in blocked_tables
            else "published" if is_ready else "held"
        )

    results = [
        (g.table, g.dimension, *counts[g], g.passes(*counts[g]), outcomes[g.table])
        for g in gates
    ]
    schema = dict(
        table_name="string",
        dimension="string",
        checked="long",
        failed="long",
        passed="boolean",
    )
    report = lake.write(
        f"reports/{folder}_gates",
        create_literal_df(lake.spark, results, **schema, outcome="string"),
    )
    with lake.release() as release:
        release.write_all(
            {
                f"{folder}/{name}": df
                for name, df in tables.items()
                if outcomes[name] == "published"
            }
        )
    if strict and blocked_tables:
        raise QualityError(
            f"blocked by their quality rules: {', '.join(sorted(blocked_tables))}"
        )

    released_tables = {
        name: lake.read(f"{folder}/{name}")
        for name in tables
        if lake.exists(f"{folder}/{name}")
    }
    table_counts = row_counts(released_tables) if released_tables else {}
    published_rows = coalesce(
        *(when(col("table_name") == name, n) for name, n in table_counts.items()),
        lit(0),
    )
    return report.withColumn("published_rows", published_rows.cast("long"))


def quality_gated_release(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Validate six tables, one per data quality dimension, and publish the eligible ones. Timeliness only warns."""
    bureau = read_table(spark, tables_dir, "bureau")
    is_incomplete = quality.null_together("days_entry_payment", "amt_payment").fails
    loaded_late = datediff(to_date("loaded_at"), "snapshot_date") > 30
    gates = [
        QualityGate(
            "application_train",
            "completeness",
            rows_where(col("amt_annuity").isNull()),
            1,
        ),
        QualityGate(
            "bureau", "accuracy", rows_where(col("amt_credit_sum_debt") < 0), 0
        ),
        QualityGate(
            "bureau_balance", "integrity", orphans_of(bureau, "sk_id_bureau"), 10
        ),
        QualityGate(
            "installments_payments", "consistency", rows_where(is_incomplete), 1
        ),
        QualityGate("rejected_applications", "uniqueness", repeated_rows, 1),
        QualityGate(
            "loan_snapshots", "timeliness", rows_where(loaded_late), 1, blocking=False
        ),
    ]
    depends_on = {
        "bureau": ["application_train"],
        "installments_payments": ["application_train"],
        "bureau_balance": ["bureau"],
    }
    tables = read_tables(spark, tables_dir, [gate.table for gate in gates])
    return validate_and_publish(
        Lake(spark, lake_dir), tables, gates, depends_on, strict
    )
