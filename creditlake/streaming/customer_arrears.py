"""Incrementally maintain each customer's total paid and underpaid instalments from payment events.

Partial payments for an instalment can arrive in any batch, so its running totals are kept in the state store.
Arrears are a chained aggregation over those totals, which the streaming query cannot support. They are maintained in
the target table instead: each batch subtracts the previous shortfalls of the instalments it updates and adds the new ones.
A customer's full history is never re-aggregated.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, grouping_id, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from creditlake.functions.frames import union_all
from creditlake.functions.numbers import (
    exact_sum,
    from_thousandths,
    clip_at_zero,
    sum_or_zero,
    thousandths,
)
from creditlake.schemas import INSTALMENT_KEY
from creditlake.session import concurrently
from creditlake.sources.keyed import KeyedTable
from creditlake.sources.lake import Lake, Release
from creditlake.streaming import runner

CUSTOMER_KEY = ["sk_id_curr"]
CUSTOMER_INSTALMENT_KEY = [*CUSTOMER_KEY, *INSTALMENT_KEY]

_THOUSANDTHS_TYPE = "decimal(30, 0)"


def _get_shortfalls_table(lake: Lake) -> KeyedTable:
    """Return the table of instalments that are or were underpaid, keyed by credit first to avoid customer skew."""
    return KeyedTable(
        lake, "intermediate/instalment_shortfalls", [*INSTALMENT_KEY, *CUSTOMER_KEY]
    )


def _get_customer_arrears_table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "gold/customer_arrears", CUSTOMER_KEY)


def _compute_running_totals(payments_df: DataFrame) -> DataFrame:
    """Compute running totals, in thousandths, for each instalment and each customer updated by a batch."""
    due = thousandths(F.max(zeroifnull("amt_instalment")))
    paid = exact_sum(thousandths("amt_payment"))
    return (
        runner.with_batch_time(payments_df)
        .groupingSets([CUSTOMER_INSTALMENT_KEY, CUSTOMER_KEY], *CUSTOMER_INSTALMENT_KEY)
        .agg(
            (grouping_id() == 0).alias("is_instalment"),
            runner.is_first_occurrence().alias("is_new"),
            count("*").alias("payment_rows"),
            paid.alias("total_paid"),
            clip_at_zero(due - paid).cast(_THOUSANDTHS_TYPE).alias("arrears"),
        )
    )


def _build_customer_arrears(
    totals_df: DataFrame, previous_shortfalls_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    is_underpaid = (col("arrears") > 0).cast("int")
    contributions = [
        totals_df.filter("NOT is_instalment").select(
            *CUSTOMER_KEY, "payment_rows", "total_paid"
        ),
        totals_df.filter("is_instalment").select(
            *CUSTOMER_KEY,
            col("is_new").cast("int").alias("instalments"),
            is_underpaid.alias("short_instalments"),
            "arrears"
        ),
        previous_shortfalls_df.select(
            *CUSTOMER_KEY,
            (-is_underpaid).alias("short_instalments"),
            (-col("arrears")).alias("arrears")
        ),
        existing_df.drop("payment_rows", "total_paid"),
    ]
    return (
        union_all(contributions)
        .groupBy(*CUSTOMER_KEY)
        .agg(
            F.sum("payment_rows").alias("payment_rows"),
            F.sum("total_paid").cast(_THOUSANDTHS_TYPE).alias("total_paid"),
            F.sum("instalments").alias("instalments"),
            F.sum("short_instalments").alias("short_instalments"),
            F.sum("arrears").cast(_THOUSANDTHS_TYPE).alias("arrears"),
        )
    )


def start(
    payments_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Start the arrears query. Duplicate rows count as separate payments, and late rows are never dropped."""
    shortfalls_table = _get_shortfalls_table(lake)
    arrears_table = _get_customer_arrears_table(lake)

    def upsert_batch(release: Release, batch_df: DataFrame, batch_id: int) -> None:
        totals_df = release.materialised(batch_df)
        instalments_df = totals_df.filter("is_instalment").select(
            *CUSTOMER_INSTALMENT_KEY, "arrears"
        )
        previous_shortfalls_df = release.materialised(
            shortfalls_table.rows_matching(
                instalments_df, CUSTOMER_INSTALMENT_KEY, batch_id
            )
        )
        settled_or_underpaid_df = union_all(
            [
                previous_shortfalls_df.select(*CUSTOMER_INSTALMENT_KEY),
                instalments_df.filter("arrears > 0"),
            ]
        )
        shortfalls_df = settled_or_underpaid_df.groupBy(*CUSTOMER_INSTALMENT_KEY).agg(
            sum_or_zero("arrears").cast(_THOUSANDTHS_TYPE).alias("arrears")
        )
        existing_df = arrears_table.rows_matching(
            totals_df.filter("NOT is_instalment").select(*CUSTOMER_KEY),
            CUSTOMER_KEY,
            batch_id,
        )
        updates = {
            shortfalls_table: shortfalls_df,
            arrears_table: _build_customer_arrears(
                totals_df, previous_shortfalls_df, existing_df
            ),
        }
        concurrently(
            lake.spark,
            lambda table: table.upsert(release, updates[table], batch_id),
            updates,
        )

    return runner.start(
        _compute_running_totals(payments_df),
        lake,
        "customer_arrears",
        upsert_batch,
        every,
    )


def read(lake: Lake) -> DataFrame:
    """Return one row per customer, as of the last batch. Overpaying one instalment does not offset another."""
    return (
        _get_customer_arrears_table(lake)
        .read()
        .withColumns(
            {name: from_thousandths(name) for name in ("total_paid", "arrears")}
        )
    )


def read_short_instalments(lake: Lake) -> DataFrame:
    """Return the underpaid instalments with their outstanding amounts."""
    return (
        _get_shortfalls_table(lake)
        .read()
        .filter("arrears > 0")
        .withColumn("arrears", from_thousandths("arrears"))
    )
