"""Aggregate rejected applications by month and state from a feed with late and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, trunc, unhex, when
from pyspark.sql.streaming import StreamingQuery

from creditlake.functions.keys import row_hash
from creditlake.functions.numbers import safe_divide
from creditlake.functions.parsing import iso_date
from creditlake.sources.keyed import KeyedTable
from creditlake.sources.lake import Lake, Release
from creditlake.streaming import runner

QUARANTINE = "quarantine/undated_rejections"


def _table(lake: Lake) -> KeyedTable:
    return KeyedTable(
        lake,
        "gold/monthly_rejections",
        ["application_month", "state"],
        nullable_keys=True,
    )


def _deduplicate_and_flag_new(rejected: DataFrame) -> DataFrame:
    """Deduplicate each batch, setting `is_new` to true only in the batch where a row first appears.

    `dropDuplicates` would shuffle every copy of a row to one task, whereas an aggregation combines them map-side.
    There is no watermark because late rows are always accepted; state holds a digest and four small values per row.
    """
    month = trunc(iso_date("application_date"), "month")
    keyed_df = rejected.select(
        unhex(row_hash(rejected.schema)).alias("digest"),
        month.alias("application_month"),
        "state",
        "amount_requested",
        "risk_score",
        when(month.isNull(), struct(*rejected.columns)).alias("undated_row"),
    )
    is_new = runner.is_first_occurrence().alias("is_new")
    return (
        runner.with_batch_time(keyed_df)
        .groupBy(*keyed_df.columns)
        .agg(is_new)
        .drop("digest")
    )


def start(rejected: DataFrame, lake: Lake, every: str | None = None) -> StreamingQuery:
    """Count each distinct row once in its application month. Rows without a parseable date are quarantined."""
    table = _table(lake)

    def accumulate_batch(release: Release, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = release.materialised(
            batch_df.filter("is_new")
            .groupBy(*table.keys, "undated_row")
            .agg(
                count("*").alias("applications"),
                F.sum("amount_requested").alias("amount_total"),
                F.sum("risk_score").alias("score_total"),
                count("risk_score").alias("scores"),
            )
        )
        has_valid_date = col("application_month").isNotNull()
        quarantine_df = totals_df.filter(~has_valid_date).select(
            "undated_row.*", lit("unreadable_date").alias("reason")
        )
        increments_df = totals_df.filter(has_valid_date).drop("undated_row")
        table.accumulate(release, increments_df, batch_id)
        release.write(f"{QUARANTINE}/batch_id={batch_id}", quarantine_df)

    return runner.start(
        _deduplicate_and_flag_new(rejected),
        lake,
        "monthly_rejections",
        accumulate_batch,
        every,
    )


def read(lake: Lake) -> DataFrame:
    """Return the application count, amount requested and mean score per month and state, as of the last batch."""
    table = _table(lake)
    mean_score = safe_divide("score_total", "scores").alias("mean_score")
    return table.read().select(*table.keys, "applications", "amount_total", mean_score)
