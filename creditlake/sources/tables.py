"""Readers for the source tables that jobs take as input."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from creditlake.functions.frames import union_with_label
from creditlake.schemas import SOURCE_OF_TABLE
from creditlake.session import concurrently
from creditlake.storage import Storage


def resolve_table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Return `<tables_dir>/<source>/<name>` if the table was ingested there, else `<tables_dir>/<name>.parquet`."""
    if name in SOURCE_OF_TABLE:
        ingested_path = f"{tables_dir}/{SOURCE_OF_TABLE[name]}/{name}"
        if Storage(spark, ingested_path).exists(ingested_path):
            return ingested_path
    return f"{tables_dir}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from a Bronze layer or from a plain folder of Parquet tables."""
    return spark.read.parquet(resolve_table_path(spark, tables_dir, name))


def read_tables(
    spark: SparkSession, tables_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    """Read several tables by name, listing their files concurrently."""
    return concurrently(spark, lambda name: read_table(spark, tables_dir, name), names)


def build_table_reports(
    spark: SparkSession,
    tables_dir: str,
    report_fns: Mapping[str, Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Apply each table's report function and union the results, labelled by `table_name`."""
    reports = concurrently(
        spark,
        lambda name: report_fns[name](read_table(spark, tables_dir, name)),
        report_fns,
    )
    return union_with_label(reports, "table_name")
