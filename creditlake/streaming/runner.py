"""Run streaming queries that publish their micro-batches to the lake.

Spark's checkpoint records which input each batch covers, and after a crash it replays the last batch
with the same batch ID. Every job here derives its output only from that ID and earlier batches, so replays
are idempotent: the same rows are written to the same location and nothing is lost or double-counted.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from creditlake.session import session_defaults
from creditlake.sources.lake import Lake, Release

# Keyed state grows with the data, so keep it on disk in RocksDB and upload only the changelog for each batch.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A backlog is processed in batches of this many files, each committed separately.
FILES_PER_BATCH = 1000


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files that arrive anywhere under `inbox` as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(inbox)


def with_batch_time(stream_df: DataFrame) -> DataFrame:
    """Add a `batch_time` column that is constant within a batch and stable across replays."""
    return stream_df.withColumn("batch_time", current_timestamp())


def is_first_occurrence() -> Column:
    """Return an aggregate that is true only in the batch where a group first appears. Requires `with_batch_time`."""
    return F.min("batch_time") == F.max("batch_time")


def start(
    stream_df: DataFrame,
    lake: Lake,
    name: str,
    write_batch: Callable[[Release, DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Publish each batch as a separate release, resuming from `_checkpoints/<name>` in the lake.

    The query processes all available data and then stops, unless `every` sets a processing-time
    trigger interval such as `5 minutes`.
    """
    checkpoint = f"_checkpoints/{name}"
    run_record = f"runs/streams/{name}"
    if lake.read_record(run_record) and not lake.exists(checkpoint):
        raise FileNotFoundError(
            f"{lake.path(checkpoint)} is gone; starting afresh would count rows twice"
        )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with lake.release() as release:
            write_batch(release, batch_df, batch_id)
            if batch_id == 0:
                release.write_record(run_record, {"checkpoint": lake.path(checkpoint)})

    writer = (
        stream_df.writeStream.foreachBatch(publish_batch)
        .outputMode("update")
        .option("checkpointLocation", lake.path(checkpoint))
    )
    # The query copies the session configuration at startup.
    with session_defaults(lake.spark, STATE_STORE_SETTINGS):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()
