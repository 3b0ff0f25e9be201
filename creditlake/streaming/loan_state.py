"""Maintain the current state of each loan from month-end extracts that may be late, duplicated or corrected."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from creditlake.operators.versions import latest_per_key
from creditlake.sources.keyed import KeyedTable
from creditlake.sources.lake import Lake
from creditlake.streaming import runner


def _table(lake: Lake) -> KeyedTable:
    return KeyedTable(lake, "gold/loan_state", ["loan_id"])


def start(
    snapshots_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest record for each loan by snapshot date, breaking ties by the latest load time.

    The state store holds each loan's latest record, so a batch neither reads nor rewrites unaffected loans.
    """
    table = _table(lake)
    latest_df = latest_per_key(snapshots_df, table.keys, ["snapshot_date", "loaded_at"])
    return runner.start(latest_df, lake, "loan_state", table.upsert, every)


def read(lake: Lake) -> DataFrame:
    """Return one row per loan, as of the last batch."""
    return _table(lake).read()
