"""Cleaning jobs: typed Silver tables, deduplication, imputation and categorical encoding."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from creditlake.functions.frames import row_counts, union_with_label
from creditlake.functions.numbers import sum_or_zero
from creditlake.functions.parsing import normalised_text
from creditlake.operators import cleaning, silver
from creditlake.operators.cleaning import ImputationSpec
from creditlake.operators.quality import classify_nulls, require_equal
from creditlake.schemas import KEYS
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table, read_tables

APPLICATION_FILLS = (
    ImputationSpec("own_car_age", "constant", value=0.0, flag="car_age_missing"),
    ImputationSpec("home_living_area_avg", "mean", flag="living_area_missing"),
    ImputationSpec("ext_score_1", "median", by=("income_type",), flag="score_missing"),
    ImputationSpec(
        "occupation_type", "mode", by=("education_type",), flag="occupation_missing"
    ),
)

APPLICATION_CODES = {
    "name_contract_type": "contract_code",
    "income_type": "income_code",
    "education_type": "education_code",
    "family_status": "family_code",
    "occupation_type": "occupation_code",
    "organization_type": "organization_code",
}


def silver_previous_application(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish previous applications with strings trimmed, placeholders set to null and days cast to integers."""
    previous_df = silver.clean_previous_applications(
        read_table(spark, tables_dir, "previous_application")
    )
    published_df = Lake(spark, lake_dir).write(
        "silver/previous_application", previous_df
    )
    return published_df.select(
        "sk_id_prev",
        "sk_id_curr",
        "name_contract_type",
        "name_contract_status",
        "name_client_type",
        "code_reject_reason",
        "name_type_suite",
        "name_seller_industry",
        "name_goods_category",
        "amt_application",
        "cnt_payment",
        "days_first_due",
        "days_termination",
        "nulled_fields",
    )


def silver_accepted_loans(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish accepted loans with parsed terms, employment lengths, ZIP codes and months; quarantine trailer rows."""
    lake = Lake(spark, lake_dir)
    table = "silver/accepted_loans"
    accepted_df = read_table(spark, tables_dir, "accepted_loans")
    loans_df, trailers_df = silver.accepted_loans(accepted_df)
    with lake.release() as release:
        release.write_all({table: loans_df, "quarantine/accepted_loans": trailers_df})
        require_equal(
            "rows in Silver and quarantine",
            accepted_df.count(),
            sum(release.row_counts().values()),
        )
    return lake.read(table).select(
        "id", "funded_amnt", "loan_status", *silver.ACCEPTED_FIELDS, "unparsed_fields"
    )


def silver_rejected_applications(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish deduplicated rejected applications with typed columns, a surrogate key and an occurrence count."""
    lake = Lake(spark, lake_dir)
    table = "silver/rejected_applications"
    rejected_df = read_table(spark, tables_dir, "rejected_applications")
    with lake.release() as release:
        release.write(table, silver.rejected_applications(rejected_df))
        pre_dedup_count = release.read(table).agg(sum_or_zero("copies")).first()[0]
        require_equal("copies in Silver", rejected_df.count(), pre_dedup_count)
    return lake.read(table).select(
        "application_key",
        "amount_requested",
        "applied_on",
        "loan_title",
        "risk_score",
        "dti",
        "zip3",
        "state",
        "emp_years",
        "policy_code",
        "copies",
        "unparsed_fields",
    )


def silver_bureau_status(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish monthly bureau balances with normalised statuses, and a report of invalid codes and orphan rows."""
    lake = Lake(spark, lake_dir)
    table = "silver/bureau_status"
    balance_df = read_table(spark, tables_dir, "bureau_balance")
    bureau_df = read_table(spark, tables_dir, "bureau")
    with lake.release() as release:
        release.write(table, silver.bureau_months(balance_df, bureau_df))
        report_df = release.read(table).agg(
            count("*").alias("row_count"),
            count_if(col("status_group") == "invalid").alias("invalid_rows"),
            count_if(~col("has_credit")).alias("orphan_rows"),
        )
        release.write("reports/bureau_status", report_df)
    return lake.read(table).select(
        "sk_id_bureau", "months_balance", "status_group", "late_level", "has_credit"
    )


def silver_monthly_balances(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish monthly card and loan balances, classifying nulls as expected (no activity, closed loan) or unexpected.

    Inconsistent rows are quarantined, and `reports/monthly_balance_nulls` counts both kinds of null per column.
    """
    lake = Lake(spark, lake_dir)
    bronze = read_tables(spark, tables_dir, ["credit_card_balance", "pos_cash_balance"])
    tables = {}
    null_reports = {}
    is_valid = col("reason").isNull()
    for name in bronze:
        flagged_df = silver.with_quarantine_reason(name, bronze)
        tables[f"silver/{name}"] = silver.monthly_balances(
            name, flagged_df.filter(is_valid).drop("reason")
        )
        tables[f"quarantine/{name}"] = flagged_df.filter(~is_valid)
        required_when = {
            column: ~condition
            for column, condition in silver.expected_nulls(name).items()
        }
        null_reports[name] = classify_nulls(flagged_df.filter(is_valid), required_when)
    report_df = union_with_label(null_reports, "table_name").withColumnRenamed(
        "unexpected_nulls", "faulty_nulls"
    )
    with lake.release() as release:
        release.write_all(tables | {"reports/monthly_balance_nulls": report_df})
        counts = release.row_counts()
        written_counts = {
            name: counts[f"silver/{name}"] + counts[f"quarantine/{name}"]
            for name in bronze
        }
        require_equal(
            "rows in Silver and quarantine", row_counts(bronze), written_counts
        )
    return union_with_label(
        {name: lake.read(f"silver/{name}") for name in bronze}, "table_name"
    ).select(
        "table_name",
        "sk_id_prev",
        "months_balance",
        "sk_id_curr",
        "name_contract_status",
        *(column for name in bronze for column in silver.expected_nulls(name)),
        "expected_nulls",
        "faulty_nulls",
    )


def dedupe_by_business_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate rejected applications by business key, keeping the row with the highest `risk_score`."""
    return cleaning.deduplicate(
        read_table(spark, tables_dir, "rejected_applications"),
        KEYS["rejected_applications"],
        prefer=[
            -col("risk_score"),
            "debt_to_income_ratio",
            "employment_length",
            "policy_code",
        ],
    )


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign a unique, deterministic surrogate key to every rejected application, including duplicates."""
    return cleaning.with_surrogate_key(
        read_table(spark, tables_dir, "rejected_applications")
    )


def drop_sparse_columns(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish accepted loans without the columns that are over 90% null, and return a per-column report.

    The two settlement columns are retained because the recovery analysis needs them.
    """
    accepted_df = read_table(spark, tables_dir, "accepted_loans")
    pruned_df, report_df = cleaning.drop_sparse(
        accepted_df, above=90, keep=["settlement_status", "settlement_amount"]
    )
    Lake(spark, lake_dir).write("silver/accepted_loans_narrow", pruned_df)
    return report_df


def impute_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impute nulls in four columns of current applications and add a missing-value flag for each."""
    imputed_df = cleaning.impute(
        read_table(spark, tables_dir, "application_train"), APPLICATION_FILLS
    )
    return imputed_df.select(
        "sk_id_curr",
        *(spec.column for spec in APPLICATION_FILLS),
        *(spec.flag for spec in APPLICATION_FILLS),
    )


def group_rare_job_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalise borrowers' job titles and group those with fewer than five loans as `other`."""
    accepted_df = read_table(spark, tables_dir, "accepted_loans")
    titles_df = accepted_df.select(
        "id", normalised_text("emp_title").alias("job_title")
    )
    return cleaning.group_rare_categories(
        titles_df, "job_title", group_as="job_group", min_count=5
    )


def encode_categories(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Publish a category catalogue and use it to label-encode the applications' categorical columns."""
    applications_df = read_table(spark, tables_dir, "application_train")
    catalogue_df = cleaning.build_category_catalogue(
        applications_df, list(APPLICATION_CODES)
    )
    published_catalogue_df = Lake(spark, lake_dir).write(
        "metadata/category_catalogue", catalogue_df
    )
    encoded_df = cleaning.encode_categories(
        applications_df, published_catalogue_df, APPLICATION_CODES
    )
    return encoded_df.select("sk_id_curr", *APPLICATION_CODES.values())


def categorize_loan_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each distinct loan title in the rejected applications by loan purpose."""
    return silver.title_purposes(read_table(spark, tables_dir, "rejected_applications"))
