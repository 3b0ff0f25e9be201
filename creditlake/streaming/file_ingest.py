"""Streaming ingestion of CSV deliveries into Bronze."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from creditlake.schemas import REJECTED_HEADERS
from creditlake.sources.deliveries import as_deliveries, parse_deliveries
from creditlake.sources.lake import Lake, Release
from creditlake.streaming import runner

BRONZE_TABLE = "bronze/deliveries/streamed_applications"
QUARANTINE_TABLE = "quarantine/streamed_applications"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def read_delivery_stream(
    spark: SparkSession, inbox: str, files_per_batch: int = runner.FILES_PER_BATCH
) -> DataFrame:
    """Read the `.csv` files that land in `inbox` as a stream of deliveries identified by path.

    Each file becomes one row, so this is intended for daily files; use `sources.ingestion` for bulk extracts.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return as_deliveries(
        reader.load(inbox, "binaryFile", _BINARY_FILE_SCHEMA, pathGlobFilter="*.csv")
    )


def start(
    deliveries_df: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append the records of each new `(file_id, csv_text)` to Bronze, with their source file and record number.

    Records whose field count differs from the header's are quarantined instead. A non-numeric value
    in a numeric column is loaded as null, and the record keeps its raw text.
    """

    def append_batch(release: Release, batch_df: DataFrame, batch_id: int) -> None:
        release.write_split(
            parse_deliveries(batch_df, REJECTED_HEADERS),
            col("verdict") != "bad_field_count",
            f"{BRONZE_TABLE}/batch_id={batch_id}",
            f"{QUARANTINE_TABLE}/batch_id={batch_id}",
        )

    return runner.start(
        deliveries_df.select("file_id", "csv_text"),
        lake,
        "file_ingest",
        append_batch,
        every,
    )


def read(lake: Lake) -> DataFrame:
    """Summarise Bronze by source file: record count, records with a title, and total amount requested."""
    return (
        lake.read(BRONZE_TABLE)
        .groupBy("file_id")
        .agg(
            count("*").alias("record_count"),
            count("loan_title").alias("titled_records"),
            F.sum("amount_requested").alias("amount_total"),
        )
    )
