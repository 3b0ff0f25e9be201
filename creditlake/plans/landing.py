"""Ingestion and export jobs: validate landing files and publish tables for downstream consumers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, when

from creditlake.functions.columns import snake_case
from creditlake.functions.frames import union_with_label
from creditlake.functions.numbers import sum_or_zero
from creditlake.functions.parsing import iso_date
from creditlake.operators.portfolio import funded_loans
from creditlake.schemas import REJECTED_HEADERS
from creditlake.sources import deliveries
from creditlake.sources.exports import export, replace_partition
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table

MART_COLUMNS = (
    "id",
    "issue_d",
    "grade",
    "purpose",
    "title",
    "loan_status",
    "funded_amnt",
    "total_pymnt",
)


def infer_csv_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer the column types of each landing file from all values, without sampling."""
    return deliveries.infer_delivery_types(
        read_table(spark, tables_dir, "landing_files")
    )


def check_delivery_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate each landing file's columns, field counts and numeric values against the data contract."""
    return deliveries.check_deliveries(
        read_table(spark, tables_dir, "landing_files"), REJECTED_HEADERS
    )


def load_deliveries_with_quarantine(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Load valid records from landing files into Bronze and quarantine invalid ones.

    Quarantined records retain their file ID, record number, raw text and `verdict`, but their parsed values
    are set to null. Returns the union of both tables without the raw text.
    """
    lake = Lake(spark, lake_dir)
    bronze_table = "bronze/deliveries/rejected_applications"
    quarantine_table = "quarantine/deliveries"
    parsed_df = deliveries.parse_deliveries(
        read_table(spark, tables_dir, "landing_files"), REJECTED_HEADERS
    )
    is_valid = col("verdict") == "loaded"
    value_columns = {
        name: when(is_valid, col(name)) for name in map(snake_case, REJECTED_HEADERS)
    }
    with lake.release() as release:
        release.write_split(
            parsed_df.withColumns(value_columns),
            is_valid,
            bronze_table,
            quarantine_table,
        )
    return (
        lake.read(bronze_table)
        .unionByName(lake.read(quarantine_table))
        .drop("raw_record")
    )


def publish_by_year(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    corrected_year: int = 2018,
) -> DataFrame:
    """Publish rejected applications partitioned by year, then overwrite `corrected_year` with deduplicated rows.

    Rows with a missing or unparseable date go to the `unknown` partition. The overwrite leaves other partitions
    untouched. Returns the row count, scored row count and total requested amount per partition.
    """
    lake = Lake(spark, lake_dir)
    table = "published/rejected_applications"
    rejected_df = read_table(spark, tables_dir, "rejected_applications")
    date_text = col("application_date")
    has_valid_date = iso_date("application_date").isNotNull()
    year = when(has_valid_date, date_text.substr(1, 4)).otherwise("unknown")
    lake.write(
        table,
        rejected_df.withColumn("application_year", year),
        partition_by=["application_year"],
    )
    deduplicated_df = rejected_df.filter(
        date_text.startswith(f"{corrected_year:04d}") & has_valid_date
    ).distinct()
    replace_partition(
        lake, table, f"application_year={corrected_year:04d}", deduplicated_df
    )
    return (
        lake.read(table)
        .groupBy("application_year")
        .agg(
            count("*").alias("row_count"),
            count("risk_score").alias("scored_rows"),
            F.sum("amount_requested").alias("amount_total"),
        )
    )


def export_portfolio_mart(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Export funded loans to CSV and Parquet, and return totals by format and grade for reconciliation."""
    mart_df = funded_loans(read_table(spark, tables_dir, "accepted_loans")).select(
        *MART_COLUMNS
    )
    return (
        union_with_label(
            export(Lake(spark, lake_dir), "portfolio", mart_df), "export_format"
        )
        .groupBy("export_format", "grade")
        .agg(
            count("*").alias("loans"),
            F.sum("funded_amnt").alias("funded_total"),
            count("title").alias("titled_loans"),
            sum_or_zero(length("title")).alias("title_chars"),
        )
    )
