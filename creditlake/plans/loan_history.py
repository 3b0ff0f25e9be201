"""Merge month-end snapshots into the SCD Type 2 history of each loan's status and grade.

A late-arriving or corrected snapshot can split or merge existing versions, and the history alone is not
enough to recompute them. The latest load of every snapshot is therefore stored alongside the history.
A merge rebuilds versions only for loans with new or updated snapshots.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from creditlake.operators.versions import latest_per_key, scd2
from creditlake.sources.keyed import KeyedTable
from creditlake.sources.lake import Lake

TRACKED_COLUMNS = ("loan_status", "grade")


def merge_snapshots(lake: Lake, snapshots: DataFrame) -> DataFrame:
    """Merge snapshots in any order and return the history. Idempotent: replaying the same rows writes nothing."""
    history_table = KeyedTable(lake, "gold/loan_history", ["loan_id"])
    snapshot_table = KeyedTable(
        lake, "silver/loan_snapshots", ["loan_id", "snapshot_date"]
    )
    batch_id = snapshot_table.next_batch_id()

    def get_latest_loads(df: DataFrame) -> DataFrame:
        return latest_per_key(df, snapshot_table.keys, ["loaded_at"])

    incoming = get_latest_loads(
        snapshots.select(*snapshot_table.keys, "loaded_at", *TRACKED_COLUMNS)
    )
    existing = snapshot_table.rows_matching(
        incoming, snapshot_table.keys, batch_id
    ).select(*snapshot_table.keys, col("loaded_at").alias("since"))
    is_new_or_updated = col("since").isNull() | (col("loaded_at") > col("since"))
    with lake.release() as release:
        updates = release.materialised(
            incoming.join(existing, snapshot_table.keys, "left")
            .filter(is_new_or_updated)
            .drop("since")
        )
        if batch_id == 0 or not updates.isEmpty():
            affected_snapshots = get_latest_loads(
                snapshot_table.rows_matching(
                    updates, history_table.keys, batch_id
                ).unionByName(updates)
            )
            versions = scd2(
                affected_snapshots, "loan_id", TRACKED_COLUMNS, "snapshot_date"
            )
            # The snapshot table is the merge's commit marker, so it is staged, and therefore published, last.
            history_table.upsert(release, versions, batch_id)
            snapshot_table.upsert(release, updates, batch_id)
    return history_table.read()
