"""Source table definitions: the source, key columns and declared schema of each table.

A declared schema maps column names to types. It may be partial: readers infer the remaining types.
"""

# Maps each member of the credit history ZIP archive to its table name.
ARCHIVE_MEMBERS = {
    "application_train.csv": "application_train",
    "bureau.csv": "bureau",
    "bureau_balance.csv": "bureau_balance",
    "previous_application.csv": "previous_application",
    "installments_payments.csv": "installments_payments",
    "credit_card_balance.csv": "credit_card_balance",
    "POS_CASH_balance.csv": "pos_cash_balance",
}

HISTORY_TABLES = tuple(ARCHIVE_MEMBERS.values())

SOURCE_OF_TABLE = {
    **dict.fromkeys(HISTORY_TABLES, "credit_archive"),
    "accepted_loans": "accepted",
    "rejected_applications": "rejected",
}

SOURCE_TABLES = tuple(SOURCE_OF_TABLE)

INSTALMENT_KEY = ("sk_id_prev", "num_instalment_version", "num_instalment_number")

# Declared keys. Uniqueness is not guaranteed for payments, rejected applications or snapshots.
KEYS = {
    "application_train": ("sk_id_curr",),
    "bureau": ("sk_id_bureau",),
    "bureau_balance": ("sk_id_bureau", "months_balance"),
    "previous_application": ("sk_id_prev",),
    "installments_payments": INSTALMENT_KEY,
    "credit_card_balance": ("sk_id_prev", "months_balance"),
    "pos_cash_balance": ("sk_id_prev", "months_balance"),
    "accepted_loans": ("id",),
    "rejected_applications": (
        "application_date",
        "amount_requested",
        "loan_title",
        "state",
        "zip_code",
    ),
    "loan_snapshots": ("loan_id", "snapshot_date"),
}

# Rejected applications schema, keyed by source CSV header. Tables use the snake_case form of these names.
REJECTED_HEADERS = {
    "Amount Requested": "double",
    "Application Date": "string",
    "Loan Title": "string",
    "Risk_Score": "double",
    "Debt-To-Income Ratio": "string",
    "Zip Code": "string",
    "State": "string",
    "Employment Length": "string",
    "Policy Code": "double",
}

LIFE_CYCLE_DAYS = (
    "days_first_drawing",
    "days_first_due",
    "days_last_due_1st_version",
    "days_last_due",
    "days_termination",
)


def _build_schema(**names_by_type: str) -> dict[str, str]:
    return {
        name: data_type
        for data_type, names in names_by_type.items()
        for name in names.split()
    }


PREVIOUS_APPLICATION = _build_schema(
    long="sk_id_prev sk_id_curr days_decision",
    double=f"""
        amt_application amt_credit amt_down_payment rate_down_payment rate_interest_primary
        rate_interest_privileged cnt_payment {" ".join(LIFE_CYCLE_DAYS)}
    """,
    string="""
        name_contract_type name_contract_status code_reject_reason channel_type name_client_type
        flag_last_appl_per_contract name_product_type name_payment_type weekday_appr_process_start
        name_type_suite name_seller_industry product_combination name_cash_loan_purpose
        name_goods_category
    """,
)

ACCEPTED_LOANS = _build_schema(
    double="""
        member_id loan_amnt funded_amnt int_rate installment annual_inc dti delinq_2yrs fico_range_low
        fico_range_high inq_last_6mths pub_rec total_pymnt total_rec_prncp total_rec_int recoveries
        collection_recovery_fee annual_inc_joint dti_joint sec_app_fico_range_low hardship_amount
        hardship_length hardship_dpd settlement_amount settlement_percentage settlement_term
    """,
    string="""
        id term grade sub_grade emp_title emp_length home_ownership verification_status issue_d
        loan_status pymnt_plan url loan_desc purpose title zip_code addr_state earliest_cr_line
        last_pymnt_d next_pymnt_d last_credit_pull_d application_type verification_status_joint
        sec_app_earliest_cr_line hardship_flag hardship_type hardship_reason hardship_status
        hardship_start_date hardship_end_date debt_settlement_flag debt_settlement_flag_date
        settlement_status settlement_date
    """,
)
