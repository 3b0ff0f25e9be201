"""Data profiling jobs for exploring the source tables before building downstream layers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import profiling
from creditlake.schemas import KEYS, LIFE_CYCLE_DAYS, SOURCE_TABLES
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table, build_table_reports

BUSINESS_COLUMNS = (
    "id",
    "loan_amnt",
    "funded_amnt",
    "term",
    "int_rate",
    "installment",
    "purpose",
)
OFFER_TERMS = (
    "amt_down_payment",
    "rate_down_payment",
    "rate_interest_primary",
    "rate_interest_privileged",
)


def profile_application_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile current applications, including key uniqueness and target class balance."""
    applications_df = read_table(spark, tables_dir, "application_train")
    return profiling.profile(
        applications_df,
        keys=[KEYS["application_train"]],
        identifiers=["sk_id_curr"],
        label="target",
    )


def profile_bureau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile credits held with other lenders, including key uniqueness and credits per customer."""
    return profiling.profile(
        read_table(spark, tables_dir, "bureau"),
        keys=[KEYS["bureau"]],
        identifiers=["sk_id_bureau", "sk_id_curr"],
        parents=["sk_id_curr"],
    )


def profile_bureau_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile monthly bureau balances and their status distribution. The key needs both credit ID and month."""
    return profiling.profile(
        read_table(spark, tables_dir, "bureau_balance"),
        keys=[["sk_id_bureau"], KEYS["bureau_balance"]],
        identifiers=["sk_id_bureau"],
        categories=["status"],
    )


def profile_previous_application(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile previous applications, including the contract status and contract type distributions."""
    return _profile_contracts(
        spark, tables_dir, "previous_application", "name_contract_type"
    )


def profile_credit_card_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile monthly credit card balances, including composite key uniqueness and the status distribution."""
    return _profile_contracts(spark, tables_dir, "credit_card_balance")


def profile_pos_cash_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile monthly POS and cash loan balances, including composite key uniqueness and the status distribution."""
    return _profile_contracts(spark, tables_dir, "pos_cash_balance")


def _profile_contracts(
    spark: SparkSession, tables_dir: str, name: str, *categories: str
) -> DataFrame:
    return profiling.profile(
        read_table(spark, tables_dir, name),
        keys=[KEYS[name]],
        identifiers=["sk_id_prev", "sk_id_curr"],
        categories=["name_contract_status", *categories],
    )


def profile_installments_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile payments, including the number of duplicate instalment keys caused by split payments."""
    return profiling.profile(
        read_table(spark, tables_dir, "installments_payments"),
        keys=[["sk_id_prev", "num_instalment_number", "num_instalment_version"]],
        identifiers=["sk_id_prev", "sk_id_curr"],
    )


def profile_accepted_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile the wide accepted loans table, including trailer rows."""
    return profiling.profile(
        read_table(spark, tables_dir, "accepted_loans"), identifiers=["member_id"]
    )


def profile_rejected_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rejected applications, which have no primary key, including the percentage of duplicate rows."""
    return profiling.profile(
        read_table(spark, tables_dir, "rejected_applications"), duplicate_pct=True
    )


def preview_business_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the main business columns of the first five accepted loans, ordered by ID."""
    loans_df = profiling.select_columns(
        read_table(spark, tables_dir, "accepted_loans"), BUSINESS_COLUMNS
    )
    return profiling.preview(loans_df, 5, order_by=["id"])


def schema_catalogue(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a catalogue of all source columns with their position, data type and non-null count."""
    catalogue_df = build_table_reports(
        spark, tables_dir, dict.fromkeys(SOURCE_TABLES, profiling.schema_summary)
    )
    return Lake(spark, lake_dir).write("metadata/schema_catalogue", catalogue_df)


def null_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank each source table's columns by null count, returning the top 20 and any others that contain nulls."""
    rank_by_nulls = partial(profiling.null_ranking, top=20, all_with_gaps=True)
    return build_table_reports(
        spark, tables_dir, dict.fromkeys(SOURCE_TABLES, rank_by_nulls)
    )


def null_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find which offer term and life-cycle day columns of previous applications are null together."""
    previous_df = read_table(spark, tables_dir, "previous_application")
    return profiling.null_patterns(previous_df, [*OFFER_TERMS, *LIFE_CYCLE_DAYS])


def cardinality_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify string columns by cardinality to help choose dimensions and encodings."""
    tables = ("previous_application", "accepted_loans", "rejected_applications")
    return build_table_reports(
        spark, tables_dir, dict.fromkeys(tables, profiling.cardinality_classes)
    )


def duplicate_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much duplicates inflate the count and requested amount of rejected applications per state."""
    rejected_df = read_table(spark, tables_dir, "rejected_applications")
    return profiling.duplicate_impact(rejected_df, ["state"], "amount_requested")


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate distinct counts for every column of the large tables. Cheap enough to run daily."""
    tables = ("installments_payments", "accepted_loans", "rejected_applications")
    return build_table_reports(
        spark, tables_dir, dict.fromkeys(tables, profiling.approx_distinct_counts)
    )
