"""Bronze-to-Silver transformations: type conversion, cleaning and validation."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, trim, when

from creditlake import schemas
from creditlake.functions import credit, parsing
from creditlake.functions.columns import column, count_true
from creditlake.functions.keys import row_hash
from creditlake.functions.numbers import whole_number
from creditlake.operators.cleaning import (
    categorize_text,
    count_copies,
    standardize,
    clean_text,
)
from creditlake.operators.joins import lookup

type TextFields = Mapping[str, tuple[str, Callable[[Column], Column]]]

# Maps each typed output column to its source text column and parser.
ACCEPTED_FIELDS: TextFields = {
    "term_months": ("term", parsing.term_months),
    "emp_years": ("emp_length", parsing.tenure_years),
    "zip3": ("zip_code", parsing.zip_prefix),
    "issue_month": ("issue_d", parsing.month_start),
    "first_credit_month": ("earliest_cr_line", parsing.month_start),
    "last_payment_month": ("last_pymnt_d", parsing.month_start),
}
REJECTED_FIELDS: TextFields = {
    "applied_on": ("application_date", parsing.iso_date),
    "dti": ("debt_to_income_ratio", parsing.percent),
    "zip3": ("zip_code", parsing.zip_prefix),
    "emp_years": ("employment_length", parsing.tenure_years),
}

# Loan purposes in order of precedence, with the title keywords that identify them.
PURPOSE_KEYWORDS = {
    "debt_consolidation": ("debt*", "consolidat*"),
    "credit_card": ("card", "cards"),
    "wedding": ("wedding",),
    "small_business": ("business",),
    "home_improvement": ("home", "kitchen", "roof", "renovat*"),
    "personal": ("car", "medical", "moving", "vacation"),
}

PASSING_PAYMENT_VERDICTS = ("accepted", "pending")


def parse_text_fields(df: DataFrame, fields: TextFields) -> DataFrame:
    """Parse trimmed text into typed columns. `unparsed_fields` counts non-null inputs that failed to parse."""
    parsed_df = df.withColumns(
        {
            name: parser(trim(column(source)))
            for name, (source, parser) in fields.items()
        }
    )
    parse_failures = (
        column(source).isNotNull() & column(name).isNull()
        for name, (source, _) in fields.items()
    )
    return parsed_df.withColumn("unparsed_fields", count_true(parse_failures))


def clean_previous_applications(df: DataFrame) -> DataFrame:
    """Clean the text columns of previous applications and cast the term and life-cycle days to integers."""
    return standardize(
        df, schemas.PREVIOUS_APPLICATION, ["cnt_payment", *schemas.LIFE_CYCLE_DAYS]
    )


def accepted_loans(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the extract into parsed loans and trailer rows (non-numeric id), tagging the latter with a `reason`."""
    is_loan = parsing.full_match("id", r"\d+").eqNullSafe(True)
    quarantined_df = df.filter(~is_loan).withColumn("reason", lit("id_not_numeric"))
    return parse_text_fields(df.filter(is_loan), ACCEPTED_FIELDS), quarantined_df


def rejected_applications(df: DataFrame) -> DataFrame:
    """Deduplicate and parse rejected applications, adding a `copies` count and a deterministic `application_key`."""
    deduplicated_df = count_copies(df).select(
        row_hash(df.schema).alias("application_key"), "*"
    )
    return parse_text_fields(deduplicated_df, REJECTED_FIELDS)


def title_purposes(rejected_applications: DataFrame) -> DataFrame:
    """Classify each distinct loan title by `purpose`. Titles are aggregated first so each is matched only once."""
    title_counts = rejected_applications.groupBy("loan_title").agg(
        count("*").alias("applications")
    )
    purpose = categorize_text("loan_title", PURPOSE_KEYWORDS)
    return title_counts.select("loan_title", purpose.alias("purpose"), "applications")


def normalize_status(bureau_balance: DataFrame) -> DataFrame:
    """Add `status_group` and `late_level` to monthly bureau balances. Status codes must match exactly."""
    status = col("status")
    level = credit.delinquency_level()
    status_group = (
        when(status == credit.CLOSED, "closed")
        .when(status == credit.UNKNOWN, "unknown")
        .when(level == 0, "current")
        .when(level > 0, "late")
        .otherwise("invalid")
    )
    return bureau_balance.withColumns(
        {"status_group": status_group, "late_level": level}
    )


def bureau_months(bureau_balance: DataFrame, bureau: DataFrame) -> DataFrame:
    """Normalise monthly bureau balances and add `has_credit`, which is false for rows with no match in `bureau`."""
    credit_keys = bureau.select("sk_id_bureau", lit(True).alias("has_credit"))
    return lookup(
        normalize_status(bureau_balance), credit_keys, ["sk_id_bureau"]
    ).fillna({"has_credit": False})


def validate_payments(
    payments: DataFrame, previous_applications: DataFrame
) -> DataFrame:
    """Add `verdict`, naming the first failed rule if any, and `is_orphan`, which does not itself fail validation."""
    amount_due = col("amt_instalment")
    amount_paid = col("amt_payment")
    owner_id = col("_owner")
    verdict = (
        when(col("days_instalment").isNull() | amount_due.isNull(), "no_schedule")
        .when(
            col("days_entry_payment").isNull() != amount_paid.isNull(), "half_recorded"
        )
        .when((amount_paid < 0) | (amount_due < 0), "negative_amount")
        .when(owner_id != col("sk_id_curr"), "wrong_customer")
        .when(amount_paid.isNull(), "pending")
        .otherwise("accepted")
    )
    contract_owners = previous_applications.select(
        "sk_id_prev", col("sk_id_curr").alias("_owner")
    )
    joined_df = lookup(payments, contract_owners, ["sk_id_prev"])
    return joined_df.withColumns(
        {"verdict": verdict, "is_orphan": owner_id.isNull()}
    ).drop("_owner")


def with_quarantine_reason(
    table_name: str, bronze: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a quarantine `reason` to a credit-history table. It is null for rows that are valid for Silver.

    Duplicates and orphans are allowed, and nulls fail only rules that explicitly check for them.
    """
    if table_name == "installments_payments":
        validated_df = validate_payments(
            bronze[table_name], bronze["previous_application"]
        )
        verdict = col("verdict")
        reason = when(~verdict.isin(*PASSING_PAYMENT_VERDICTS), verdict)
        return validated_df.withColumn("reason", reason).drop("verdict", "is_orphan")
    quarantine_rules = {
        "application_train": ("target_not_binary", ~col("target").isin(0, 1)),
        "bureau": ("negative_debt", col("amt_credit_sum_debt") < 0),
        "bureau_balance": (
            "invalid_status",
            ~col("status").isin(*credit.BUREAU_STATUSES),
        ),
        "credit_card_balance": (
            "material_arrears_above_all",
            col("sk_dpd_def") > col("sk_dpd"),
        ),
        "pos_cash_balance": (
            "more_left_than_term",
            col("cnt_instalment_future") > col("cnt_instalment"),
        ),
    }
    reason, is_invalid = quarantine_rules.get(table_name, ("", lit(False)))
    return bronze[table_name].withColumn("reason", when(is_invalid, reason))


def update_valid_rows(df: DataFrame, updates: Mapping[str, Column]) -> DataFrame:
    """Apply column updates to rows with a null `reason`, leaving quarantined rows unchanged."""
    is_valid = col("reason").isNull()
    return df.withColumns(
        {
            name: when(is_valid, value).otherwise(column(name))
            for name, value in updates.items()
        }
    )


def expected_nulls(table_name: str) -> dict[str, Column]:
    """Map card or loan balance columns to the condition under which a null is expected.

    An expected null means no drawings or payments for a card, and an ended contract for a loan.
    """
    if table_name == "credit_card_balance":
        no_drawings = col("amt_drawings_current") == 0
        no_payments = col("amt_payment_total_current") == 0
        drawing_conditions = dict.fromkeys(
            ("amt_drawings_atm_current", "amt_drawings_pos_current"), no_drawings
        )
        conditions = drawing_conditions | {"amt_payment_current": no_payments}
    else:
        has_ended = clean_text("name_contract_status").isin("Completed", "Canceled")
        conditions = dict.fromkeys(
            ("cnt_instalment", "cnt_instalment_future"), has_ended
        )
    return {
        field: condition.eqNullSafe(True) for field, condition in conditions.items()
    }


def monthly_balances(table_name: str, balances: DataFrame) -> DataFrame:
    """Clean the status of monthly card or loan balances and count `expected_nulls` and `faulty_nulls` per row.

    For cards, expected nulls are filled with 0. For loans, counts are cast to integers and nulls are preserved.
    """
    null_rules = expected_nulls(table_name)
    if table_name == "credit_card_balance":
        updates = {
            field: coalesce(field, when(condition, 0.0))
            for field, condition in null_rules.items()
        }
    else:
        updates = {field: whole_number(field) for field in null_rules}
    return balances.withColumns(
        {
            "name_contract_status": clean_text("name_contract_status"),
            **updates,
            "expected_nulls": count_true(
                column(field).isNull() & condition
                for field, condition in null_rules.items()
            ),
            "faulty_nulls": count_true(
                column(field).isNull() & ~condition
                for field, condition in null_rules.items()
            ),
        }
    )
