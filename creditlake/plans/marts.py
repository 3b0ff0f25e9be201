"""Gold jobs: star schemas, the SCD Type 2 loan history, the feature store and the credit default dataset."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from creditlake.functions.credit import is_bad
from creditlake.functions.frames import row_counts, union_with_label
from creditlake.functions.parsing import iso_date, month_start
from creditlake.operators import arrears, features, marts
from creditlake.operators.dimensions import StarSchema, build_time_dimension
from creditlake.operators.portfolio import funded_loans
from creditlake.operators.quality import check_key, require_equal
from creditlake.plans.loan_history import merge_snapshots
from creditlake.schemas import HISTORY_TABLES
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table, read_tables


def _publish_star(
    lake: Lake, mart_dir: str, star: StarSchema, sources: Mapping[str, DataFrame]
) -> StarSchema:
    """Publish a star schema if each foreign key matches exactly one dimension row and fact row counts match `sources`."""

    def read_star(reader: Callable[[str], DataFrame]) -> StarSchema:
        return StarSchema(
            {name: reader(f"{mart_dir}/{name}") for name in star.dimensions},
            {name: reader(f"{mart_dir}/{name}") for name in star.facts},
        )

    with lake.release() as release:
        release.write_all(
            {
                f"{mart_dir}/{name}": df
                for name, df in (star.facts | star.dimensions).items()
            }
        )
        staged = read_star(release.read)
        require_equal(
            "keys without exactly one dimension row",
            0,
            staged.unresolved_keys().count(),
        )
        require_equal("fact rows", row_counts(sources), row_counts(staged.facts))
    return read_star(lake.read)


def dim_time(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the time dimension covering the date range of all accepted and rejected applications."""
    accepted, rejected = read_tables(
        spark, tables_dir, ["accepted_loans", "rejected_applications"]
    ).values()
    dates = accepted.select(month_start("issue_d").alias("day")).union(
        rejected.select(iso_date("application_date"))
    )
    return Lake(spark, lake_dir).write(
        "gold/dim_time", build_time_dimension(dates, "day")
    )


def loan_star(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the funded-loan mart and return a denormalised view with one row per loan."""
    loans = funded_loans(read_table(spark, tables_dir, "accepted_loans"))
    sources = {
        "fact_application": loans,
        "fact_performance": loans,
        "fact_collections": loans.filter(is_bad()),
    }
    return marts.loan_view(
        _publish_star(
            Lake(spark, lake_dir),
            "gold/loan_mart",
            marts.build_loan_star_schema(loans),
            sources,
        )
    )


def rejection_star(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the rejected-application mart and aggregate it by year, state, employment length and score band."""
    rejected = read_table(spark, tables_dir, "rejected_applications")
    star = marts.build_rejection_star(rejected)
    sources = {"fact_rejection": rejected}
    return marts.rejection_report(
        _publish_star(Lake(spark, lake_dir), "gold/rejection_mart", star, sources)
    )


def credit_history_star(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the credit-history mart and aggregate its seven fact tables by customer income type."""
    tables = read_tables(spark, tables_dir, HISTORY_TABLES)
    star = marts.build_credit_history_star(tables)
    sources = {f"fact_{name}": df for name, df in tables.items()}
    return marts.credit_history_report(
        _publish_star(Lake(spark, lake_dir), "gold/credit_history_mart", star, sources)
    )


def loan_history_scd2(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    backfill_until: date = date(2019, 1, 1),
) -> DataFrame:
    """Maintain the SCD Type 2 history of loan status and grade: backfill the early loads, then merge the rest."""
    lake = Lake(spark, lake_dir)
    snapshots = read_table(spark, tables_dir, "loan_snapshots")
    is_backfill = col("loaded_at") < lit(backfill_until.isoformat()).cast(
        "timestamp_ntz"
    )
    merge_snapshots(lake, snapshots.filter(is_backfill))
    return merge_snapshots(lake, snapshots.filter(~is_backfill))


def customer_features(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish the feature store: each application's label and its features from six history tables."""
    lake = Lake(spark, lake_dir)
    table = "diamond/customer_features"
    tables = read_tables(spark, tables_dir, HISTORY_TABLES)
    features_df = features.customer_features(tables).select(
        "sk_id_curr", "target", *features.HISTORY_FEATURES
    )
    with lake.release() as release:
        release.write(table, features_df)
        key_stats = check_key(release.read(table), ["sk_id_curr"]).first()
        require_equal(
            "feature rows", tables["application_train"].count(), key_stats.row_count
        )
        require_equal("customers with several feature rows", 0, key_stats.repeated_keys)
    return lake.read(table)


def credit_default_dataset(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish monthly card and loan records with point-in-time features and a 12-month default label."""
    lake = Lake(spark, lake_dir)
    table = "diamond/credit_default_dataset"
    monthly_balances = union_with_label(
        read_tables(spark, tables_dir, ["credit_card_balance", "pos_cash_balance"]),
        "table_name",
    )
    label = col("defaults_within_year")
    with lake.release() as release:
        release.write(
            table,
            arrears.default_dataset(monthly_balances, ["table_name", "sk_id_prev"]),
        )
        label_counts = release.read(table).agg(
            count_if(label == 1).alias("defaulting_rows"),
            count_if(label == 0).alias("sound_rows"),
            count_if(label.isNull()).alias("undecided_rows"),
        )
        release.write("reports/credit_default_dataset", label_counts)
    return lake.read(table)
