"""Star schemas for the loan, rejection and credit history marts, and their reporting views."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, zeroifnull

from creditlake.functions.credit import is_bad, delinquency_level
from creditlake.functions.frames import union_with_label
from creditlake.functions.numbers import bin_label, sum_or_zero
from creditlake.functions.parsing import iso_date, month_start
from creditlake.operators.dimensions import (
    Dimension,
    StarSchema,
    date_key,
    fact,
    build_month_dimension,
    month_key,
    build_time_dimension,
    with_unknown_member,
)
from creditlake.operators.joins import lookup
from creditlake.schemas import KEYS
from creditlake.session import concurrently

LOAN_DIMENSIONS = {
    "dim_geography": Dimension("geography_key", ("addr_state", "zip_code")),
    "dim_risk": Dimension("risk_key", ("grade", "sub_grade")),
    "dim_credit": Dimension("credit_key", ("term", "purpose")),
}
REJECTION_DIMENSIONS = {
    "dim_geography": Dimension("geography_key", ("state", "zip_code")),
    "dim_employment": Dimension("employment_key", ("employment_length",)),
    "dim_risk": Dimension("risk_key", ("score_band",)),
}

# Customers use their ID as a natural key, so the unknown member needs a sentinel outside the plausible ID range.
UNKNOWN_CUSTOMER_KEY = -(2**63)
CUSTOMER_ATTRIBUTES = (
    "income_type",
    "education_type",
    "family_status",
    "occupation_type",
    "organization_type",
)

# Measures for each credit history fact table. The first measure is used to reconcile the mart.
HISTORY_MEASURES = {
    "application_train": ("amt_credit", "amt_annuity", "amt_income_total", "target"),
    "bureau": ("amt_credit_sum", "amt_credit_sum_debt", "credit_day_overdue"),
    "bureau_balance": ("is_late", "late_level"),
    "previous_application": ("amt_credit", "amt_application", "days_decision"),
    "installments_payments": (
        "amt_payment",
        "amt_instalment",
        "days_instalment",
        "days_entry_payment",
    ),
    "credit_card_balance": (
        "amt_balance",
        "amt_credit_limit_actual",
        "amt_payment_current",
        "sk_dpd",
    ),
    "pos_cash_balance": ("cnt_instalment_future", "cnt_instalment", "sk_dpd"),
}


def build_loan_star_schema(loans_df: DataFrame) -> StarSchema:
    """Build a star schema with application and performance facts for all loans and collections facts for bad loans."""
    issue_month = month_start("issue_d")
    grain = ["id", month_key(issue_month)]
    dimensions = list(LOAN_DIMENSIONS.values())
    net_recovered = (
        zeroifnull("recoveries") - zeroifnull("collection_recovery_fee")
    ).alias("net_recovered")
    fact_specs = {
        "fact_application": (
            loans_df,
            [
                "loan_amnt",
                "funded_amnt",
                "int_rate",
                "installment",
                "annual_inc",
                "dti",
            ],
        ),
        "fact_performance": (
            loans_df,
            [
                "total_pymnt",
                "total_rec_prncp",
                "total_rec_int",
                is_bad().alias("is_bad"),
            ],
        ),
        "fact_collections": (
            loans_df.filter(is_bad()),
            ["recoveries", "collection_recovery_fee", net_recovered],
        ),
    }
    return StarSchema(
        dimensions={
            **{
                name: dimension.members(loans_df)
                for name, dimension in LOAN_DIMENSIONS.items()
            },
            "dim_month": with_unknown_member(
                build_month_dimension(loans_df, issue_month)
            ),
        },
        facts={
            name: fact(df, grain, dimensions, measures)
            for name, (df, measures) in fact_specs.items()
        },
    )


def loan_view(star: StarSchema) -> DataFrame:
    """Return one denormalised row per loan with its keys, dimension attributes and a measure from each fact table."""
    loans_df = (
        star.facts["fact_application"]
        .join(star.facts["fact_performance"].select("id", "total_pymnt"), "id", "left")
        .join(
            star.facts["fact_collections"].select("id", "net_recovered"), "id", "left"
        )
    )
    return star.with_attributes(loans_df).select(
        "id",
        *(
            col(dimension.key_name).cast("string")
            for dimension in LOAN_DIMENSIONS.values()
        ),
        "month_key",
        *(
            name
            for dimension in LOAN_DIMENSIONS.values()
            for name in dimension.attributes
        ),
        "funded_amnt",
        "total_pymnt",
        "net_recovered",
    )


def build_rejection_star(rejected_df: DataFrame) -> StarSchema:
    """Build a star schema with one fact row per rejected application, by day, geography, employment and score band."""
    enriched_df = rejected_df.withColumns(
        {
            "applied_on": iso_date("application_date"),
            "score_band": bin_label(
                "risk_score", (600, 700), ("low", "medium", "high")
            ),
        }
    )
    day_key = date_key(col("applied_on"))
    return StarSchema(
        dimensions={
            **{
                name: dimension.members(enriched_df)
                for name, dimension in REJECTION_DIMENSIONS.items()
            },
            "dim_time": with_unknown_member(
                build_time_dimension(enriched_df, "applied_on")
            ),
        },
        facts={
            "fact_rejection": fact(
                enriched_df,
                [day_key],
                list(REJECTION_DIMENSIONS.values()),
                ["amount_requested"],
            )
        },
    )


def rejection_report(star: StarSchema) -> DataFrame:
    """Aggregate rejection counts, distinct ZIP areas and amounts by year, state, employment and score band."""
    fact_df = star.facts["fact_rejection"]
    totals_df = fact_df.groupBy(*fact_df.drop("amount_requested").columns).agg(
        count("*").alias("applications"),
        F.sum("amount_requested").alias("amount_requested"),
    )
    return (
        star.with_attributes(totals_df)
        .groupBy(
            col("year_no").alias("application_year"),
            "state",
            "employment_length",
            "score_band",
        )
        .agg(
            F.sum("applications").alias("applications"),
            count_distinct("zip_code").alias("zip_areas"),
            F.sum("amount_requested").alias("amount_total"),
        )
    )


def build_credit_history_star(tables: Mapping[str, DataFrame]) -> StarSchema:
    """Build a customer dimension and one fact table per history table. Orphan rows map to the unknown member."""
    applications_df = tables["application_train"]
    natural_key = col("sk_id_curr").alias("customer_key")
    customer_keys_df = applications_df.select("sk_id_curr", natural_key)

    def build_history_fact(name: str) -> DataFrame:
        df = tables[name]
        if name == "application_train":
            df = df.select("*", natural_key)
        elif name == "bureau_balance":
            df = df.withColumns(
                {
                    "late_level": delinquency_level(),
                    "is_late": (delinquency_level() > 0).cast("int"),
                }
            )
            bureau_keys_df = tables["bureau"].select("sk_id_bureau", "sk_id_curr")
            df = lookup(
                df,
                lookup(bureau_keys_df, customer_keys_df, ["sk_id_curr"]),
                ["sk_id_bureau"],
            )
        else:
            df = lookup(df, customer_keys_df, ["sk_id_curr"])
        customer_key = coalesce("customer_key", lit(UNKNOWN_CUSTOMER_KEY)).alias(
            "customer_key"
        )
        return df.select(
            customer_key,
            *dict.fromkeys(["sk_id_curr", *KEYS[name]]),
            *HISTORY_MEASURES[name],
        )

    facts = concurrently(
        applications_df.sparkSession, build_history_fact, HISTORY_MEASURES
    )
    customers_df = applications_df.select(natural_key, *CUSTOMER_ATTRIBUTES)
    return StarSchema(
        dimensions={
            "dim_customer": with_unknown_member(customers_df, UNKNOWN_CUSTOMER_KEY)
        },
        facts={f"fact_{name}": df for name, df in facts.items()},
    )


def credit_history_report(star: StarSchema) -> DataFrame:
    """Count each fact table's rows and sum its first measure by customer income type.

    Facts are pre-aggregated per customer to avoid skew in the dimension join.
    """
    measure_dfs = {
        name: star.facts[f"fact_{name}"].select(
            "customer_key", col(measure_col).cast("double").alias("measure")
        )
        for name, (measure_col, *_) in HISTORY_MEASURES.items()
    }
    customer_totals_df = (
        union_with_label(measure_dfs, "fact_name")
        .groupBy("customer_key", "fact_name")
        .agg(count("*").alias("rows"), F.sum("measure").alias("measure"))
    )
    return (
        customer_totals_df.join(star.dimensions["dim_customer"], "customer_key")
        .groupBy(
            "fact_name",
            (col("customer_key") != UNKNOWN_CUSTOMER_KEY).alias("known_customer"),
            "income_type",
        )
        .agg(
            F.sum("rows").alias("fact_rows"),
            sum_or_zero("measure").alias("measure_total"),
        )
    )
