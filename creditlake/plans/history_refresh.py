"""Medallion refresh of the seven credit history tables: Bronze, Silver, Intermediate, Gold, Diamond.

Each layer reads only published upstream layers, so quarantined rows are excluded from all features. Check results
are written to `runs/<run_id>/credit_history/<layer>_checks.json`. A failed check aborts the run before that layer
is published.
"""

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from creditlake.functions.columns import get_string_columns
from creditlake.functions.credit import delinquency_level, paid_late
from creditlake.functions.frames import alias_columns, row_counts, union_all
from creditlake.functions.numbers import sum_or_zero
from creditlake.operators.cleaning import clean_text
from creditlake.operators.quality import check_key, require_equal
from creditlake.operators.silver import update_valid_rows, with_quarantine_reason
from creditlake.plans.layers import TableRecord, build_layers
from creditlake.schemas import HISTORY_TABLES
from creditlake.session import concurrently
from creditlake.sources.lake import Lake, Release
from creditlake.sources.tables import read_tables, resolve_table_path

SILVER = {name: f"silver/credit_history/{name}" for name in HISTORY_TABLES}
QUARANTINE = {name: f"quarantine/credit_history/{name}" for name in HISTORY_TABLES}
CREDITS = "intermediate/customer_credits"
CUSTOMERS = "gold/customer_history"
FEATURES = "diamond/credit_history_features"

MEASURES = (
    "bureau_debt",
    "bureau_late_months",
    "refusals",
    "total_paid",
    "late_payments",
    "card_late_months",
    "pos_late_months",
)


class StagedLayer(NamedTuple):
    """Metadata for a staged layer: the inputs of each table and the (expected, actual) values of each check."""

    inputs: Mapping[str, list[str]]
    checks: Mapping[str, tuple[int, int]]


def _stage_silver(release: Release, tables_dir: str) -> StagedLayer:
    spark = release.lake.spark
    bronze_dfs = read_tables(spark, tables_dir, HISTORY_TABLES)

    def validate_and_write(name: str) -> None:
        cleaned_columns = {
            column: clean_text(column)
            for column in get_string_columns(bronze_dfs[name])
        }
        validated_df = update_valid_rows(
            with_quarantine_reason(name, bronze_dfs), cleaned_columns
        )
        release.write_split(
            validated_df, col("reason").isNull(), SILVER[name], QUARANTINE[name]
        )

    concurrently(spark, validate_and_write, bronze_dfs)
    counts = release.row_counts()
    return StagedLayer(
        {
            layer[name]: [resolve_table_path(spark, tables_dir, name)]
            for layer in (SILVER, QUARANTINE)
            for name in bronze_dfs
        },
        {
            f"rows of {name} in Silver and quarantine": (
                bronze_count,
                counts[SILVER[name]] + counts[QUARANTINE[name]],
            )
            for name, bronze_count in row_counts(bronze_dfs).items()
        },
    )


def _stage_intermediate(release: Release) -> StagedLayer:
    """Stage one row per customer and credit (internal or bureau), with its input row count in `source_rows`."""
    silver_dfs = {
        name: release.lake.read(table)
        for name, table in SILVER.items()
        if name != "application_train"
    }
    inputs = [SILVER[name] for name in silver_dfs]
    late_months_df = (
        silver_dfs.pop("bureau_balance")
        .filter(delinquency_level() > 0)
        .groupBy("sk_id_bureau")
        .count()
    )
    bureau_df = silver_dfs["bureau"].join(late_months_df, "sk_id_bureau", "left")

    def select_measures(name: str, **measures: Column) -> DataFrame:
        return silver_dfs[name].select(
            "sk_id_curr", "sk_id_prev", *alias_columns(measures)
        )

    is_late = (col("sk_dpd") > 0).cast("int")
    measure_dfs = [
        bureau_df.selectExpr(
            "sk_id_curr",
            "sk_id_bureau",
            "amt_credit_sum_debt bureau_debt",
            "count bureau_late_months",
        ),
        select_measures(
            "previous_application",
            refusals=(col("name_contract_status") == "Refused").cast("int"),
        ),
        select_measures(
            "installments_payments",
            total_paid=col("amt_payment"),
            late_payments=paid_late().cast("int"),
        ),
        select_measures("credit_card_balance", card_late_months=is_late),
        select_measures("pos_cash_balance", pos_late_months=is_late),
    ]
    combined_df = union_all(measure_dfs).withColumn("source_rows", lit(1))
    release.write(
        CREDITS, _sum_measures(combined_df, "sk_id_curr", "sk_id_bureau", "sk_id_prev")
    )
    row_count_check = sum(row_counts(silver_dfs).values()), _count_source_rows(
        release.read(CREDITS)
    )
    return StagedLayer(
        {CREDITS: inputs}, {"Silver rows in Intermediate": row_count_check}
    )


def _stage_gold(release: Release) -> StagedLayer:
    credits_df = release.lake.read(CREDITS)
    release.write(CUSTOMERS, _sum_measures(credits_df, "sk_id_curr"))
    row_count_check = _count_source_rows(credits_df), _count_source_rows(
        release.read(CUSTOMERS)
    )
    return StagedLayer({CUSTOMERS: [CREDITS]}, {"Silver rows in Gold": row_count_check})


def _stage_diamond(release: Release) -> StagedLayer:
    inputs = [SILVER["application_train"], CUSTOMERS]
    applications_df, customers_df = map(release.lake.read, inputs)
    joined_df = applications_df.select("sk_id_curr", "income_type").join(
        customers_df, "sk_id_curr", "left"
    )
    release.write(FEATURES, joined_df.drop("source_rows").fillna(0, MEASURES))
    stats = check_key(release.read(FEATURES), ["sk_id_curr"]).first()
    return StagedLayer(
        {FEATURES: inputs},
        {
            "feature rows": (applications_df.count(), stats.row_count),
            "customers with several rows": (0, stats.repeated_keys),
        },
    )


def _sum_measures(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(sum_or_zero(name).alias(name) for name in (*MEASURES, "source_rows"))
    )


def _count_source_rows(summary_df: DataFrame) -> int:
    return summary_df.agg(sum_or_zero("source_rows")).first()[0]


def _stage_with_checks(
    stage: Callable[[Release], StagedLayer], record: str, release: Release
) -> dict[str, TableRecord]:
    """Stage and validate a layer, writing check results in a separate release so they persist on failure."""
    inputs, checks = stage(release)
    results = {
        check_name: {"expected": a, "found": b, "passed": a == b}
        for check_name, (a, b) in checks.items()
    }
    with release.lake.release() as checks_release:
        checks_release.write_record(record, results)
    for check_name, (expected, actual) in checks.items():
        require_equal(check_name, expected, actual)
    return {
        table: {"inputs": inputs[table], "rows": row_count}
        for table, row_count in release.row_counts().items()
    }


def refresh_history(
    lake: Lake, tables_dir: str, run_id: str, up_to: str = "diamond"
) -> list[str]:
    """Build this run's pending layers through `up_to` (inclusive) and return their names."""
    run_path = f"{run_id}/credit_history"
    stage_silver = partial(_stage_silver, tables_dir=tables_dir)
    stages = {
        "silver": stage_silver,
        "intermediate": _stage_intermediate,
        "gold": _stage_gold,
        "diamond": _stage_diamond,
    }
    layers = {
        layer: partial(_stage_with_checks, stage, f"runs/{run_path}/{layer}_checks")
        for layer, stage in stages.items()
    }
    return build_layers(lake, run_path, layers, up_to)


def credit_history_refresh(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh applicant features from validated history in two phases: Silver, then the remaining layers.

    The second phase resumes only from state persisted in the lake, like a run restarted with the same `run_id`.
    """
    run_id = run_id or uuid.uuid4().hex
    initial_lake = Lake(spark, lake_dir)
    refresh_history(initial_lake, tables_dir, run_id, up_to="silver")
    resumed_lake = Lake(spark, initial_lake.root)
    refresh_history(resumed_lake, tables_dir, run_id)
    return resumed_lake.read(FEATURES)
