"""Medallion pipeline that refreshes the portfolio risk indicators: Bronze, Silver, Intermediate, Gold.

Each layer is built from the previous layer's published tables and reconciled against them before publishing.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, lit, when, year

from creditlake.functions.credit import default_rate
from creditlake.functions.frames import row_counts, union_with_label
from creditlake.functions.numbers import fraction_of_rows, sum_or_zero
from creditlake.functions.parsing import iso_date, month_start
from creditlake.operators.cleaning import count_copies
from creditlake.operators.quality import require_equal
from creditlake.plans.layers import TableRecord, build_layers
from creditlake.sources.lake import Lake, Release
from creditlake.sources.tables import read_tables, resolve_table_path

LOANS = "silver/portfolio_loans"
REJECTIONS = "silver/portfolio_rejections"
QUARANTINED_LOANS = "quarantine/portfolio_loans"
QUARANTINED_REJECTIONS = "quarantine/portfolio_rejections"
DECISIONS = "intermediate/credit_decisions"
INDICATORS = "gold/portfolio_risk"


def _stage_silver(release: Release, tables_dir: str) -> dict[str, TableRecord]:
    bronze = read_tables(
        release.lake.spark, tables_dir, ["accepted_loans", "rejected_applications"]
    )
    accepted_df, rejected_df = bronze.values()
    issue_month = month_start("issue_d")
    applied_on = iso_date("application_date")
    quarantine_reason = when(col("funded_amnt").isNull(), "not_funded").when(
        issue_month.isNull(), "unreadable_date"
    )
    release.write_all(
        {
            LOANS: accepted_df.filter(quarantine_reason.isNull()).select(
                "id",
                issue_month.alias("issue_month"),
                "addr_state",
                "grade",
                "funded_amnt",
                "loan_status",
            ),
            QUARANTINED_LOANS: accepted_df.filter(
                quarantine_reason.isNotNull()
            ).withColumn("reason", quarantine_reason),
            REJECTIONS: count_copies(
                rejected_df.filter(applied_on.isNotNull())
            ).withColumn("applied_on", applied_on),
            QUARANTINED_REJECTIONS: rejected_df.filter(applied_on.isNull()).withColumn(
                "reason", lit("unreadable_date")
            ),
        }
    )
    counts = release.row_counts()
    pre_dedup_count = release.read(REJECTIONS).agg(sum_or_zero("copies")).first()[0]
    processed_counts = {
        "accepted_loans": counts[LOANS] + counts[QUARANTINED_LOANS],
        "rejected_applications": pre_dedup_count + counts[QUARANTINED_REJECTIONS],
    }
    require_equal(
        "Bronze rows in Silver and quarantine", row_counts(bronze), processed_counts
    )
    outputs = {
        "accepted_loans": [LOANS, QUARANTINED_LOANS],
        "rejected_applications": [REJECTIONS, QUARANTINED_REJECTIONS],
    }
    return {
        table: {
            "inputs": [resolve_table_path(release.lake.spark, tables_dir, source)],
            "rows": counts[table],
        }
        for source, tables in outputs.items()
        for table in tables
    }


def _stage_intermediate(release: Release) -> dict[str, TableRecord]:
    loans_df = release.lake.read(LOANS)
    rejections_df = release.lake.read(REJECTIONS)
    dfs_by_decision = {
        "approved": loans_df.select(
            col("issue_month").alias("event_date"),
            col("addr_state").alias("state"),
            "funded_amnt",
            "loan_status",
        ),
        "rejected": rejections_df.select(
            col("applied_on").alias("event_date"), "state"
        ),
    }
    release.write(DECISIONS, union_with_label(dfs_by_decision, "decision"))
    counts = row_counts({**dfs_by_decision, "written": release.read(DECISIONS)})
    require_equal(
        "Silver rows in Intermediate",
        counts["approved"] + counts["rejected"],
        counts["written"],
    )
    return {DECISIONS: {"inputs": [LOANS, REJECTIONS], "rows": counts["written"]}}


def _stage_gold(release: Release) -> dict[str, TableRecord]:
    decisions_df = release.lake.read(DECISIONS)
    is_approved = col("decision") == "approved"
    indicators_df = decisions_df.groupBy(
        year("event_date").alias("year_no"), "state"
    ).agg(
        count_if(is_approved).alias("loans"),
        count_if(~is_approved).alias("rejections"),
        fraction_of_rows(is_approved).alias("approval_rate"),
        sum_or_zero("funded_amnt").alias("funded_total"),
        default_rate().alias("default_rate"),
    )
    release.write(INDICATORS, indicators_df)
    row_count, decision_count = (
        release.read(INDICATORS)
        .agg(count("*"), sum_or_zero(expr("loans + rejections")))
        .first()
    )
    require_equal("Intermediate rows in Gold", decisions_df.count(), decision_count)
    return {INDICATORS: {"inputs": [DECISIONS], "rows": row_count}}


def refresh(lake: Lake, tables_dir: str, run_id: str, up_to: str = "gold") -> list[str]:
    """Build this run's pending layers up to and including `up_to`, and return the names of those built."""
    layers = {
        "silver": partial(_stage_silver, tables_dir=tables_dir),
        "intermediate": _stage_intermediate,
        "gold": _stage_gold,
    }
    return build_layers(lake, run_id, layers, up_to)


def lake_refresh(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Refresh approval, volume and default metrics by year and state, stopping after Silver and then resuming.

    The second phase relies only on state persisted in the lake, like a run restarted with the same `run_id`.
    """
    run_id = run_id or uuid.uuid4().hex
    initial_lake = Lake(spark, lake_dir)
    refresh(initial_lake, tables_dir, run_id, up_to="silver")
    resumed_lake = Lake(spark, initial_lake.root)
    refresh(resumed_lake, tables_dir, run_id)
    return resumed_lake.read(INDICATORS)
