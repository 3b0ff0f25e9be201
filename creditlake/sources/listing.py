"""File listings as DataFrames, built from Spark's file index without passing entries through Python."""

from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    lit,
    regexp_replace,
    replace,
    url_decode,
    when,
    xxhash64,
)

from creditlake.functions.columns import ColumnOrName, any_of, column
from creditlake.sources.task_io import DECOMPRESSORS

# Approximate compression ratio for CSV data.
COMPRESSION_RATIO = 5


class FileListing(NamedTuple):
    """A DataFrame with one `path` row per file, and the file count."""

    paths: DataFrame
    count: int


class DeliveryListing(NamedTuple):
    """Like `FileListing`, with an estimate of the total uncompressed size."""

    paths: DataFrame
    count: int
    text_bytes: int


def decoded_path(uri: ColumnOrName) -> Column:
    """Convert a file URI to a Hadoop path by decoding percent-escapes and dropping an empty authority."""
    return url_decode(
        replace(
            regexp_replace(column(uri), r"^(\w+):///", "$1:/"), lit("+"), lit("%2B")
        )
    )


def list_input_uris(source_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the `uri` of each file in a file-backed DataFrame's index, and the file count."""
    spark = source_df.sparkSession
    uris = source_df._jdf.inputFiles()
    uri_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(uris)
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    uris_df = DataFrame(
        spark._jsparkSession.createDataset(uri_seq, string_encoder), spark
    )
    return uris_df.toDF("uri"), len(uris)


def list_input_files(source_df: DataFrame) -> FileListing:
    """List the input files of a file-backed DataFrame, including empty files that its tasks skip."""
    uris_df, file_count = list_input_uris(source_df)
    return FileListing(uris_df.select(decoded_path("uri").alias("path")), file_count)


def compute_folder_fingerprint(spark: SparkSession, folder: str) -> int | None:
    """Return a hash that changes when a file under the folder is added, removed or rewritten. No file is opened.

    Hidden and empty files are skipped, as in Spark's readers. Returns None if there are no other files.
    """
    files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def list_delivery_files(spark: SparkSession, pattern: str) -> DeliveryListing:
    """List the files matching a path, glob or folder. Raises if there are none or if any file is empty."""
    try:
        files_df = spark.read.load(pattern, "binaryFile")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(f"no such file: {pattern}") from error
    listing = list_input_files(files_df)
    if not listing.count:
        raise FileNotFoundError(f"no file in {pattern}")
    size_factor = when(
        any_of(col("path").endswith(suffix) for suffix in DECOMPRESSORS),
        COMPRESSION_RATIO,
    ).otherwise(1)
    non_empty_count, text_bytes = files_df.agg(
        F.count("*"), F.sum(col("length") * size_factor)
    ).first()
    if non_empty_count < listing.count:
        raise ValueError(
            f"empty file: {listing.paths.join(files_df, 'path', 'anti').first().path}"
        )
    return DeliveryListing(*listing, text_bytes)
