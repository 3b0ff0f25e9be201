"""Risk, pricing and return metrics for the funded-loan portfolio.

All metrics expect the output of `funded_loans`. `bad_statuses` lists the loan statuses that count as a
default. String columns are grouped without normalisation, and nulls form their own group.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    sqrt,
    trim,
    when,
)

from creditlake.functions.credit import BAD_STATUSES, credit_score, default_rate, is_bad
from creditlake.functions.frames import row_count_subquery
from creditlake.functions.numbers import (
    bin_label,
    correlation,
    exact_sum,
    from_thousandths,
    clip_at_zero,
    safe_divide,
    fraction_of_non_null,
    thousandths,
)
from creditlake.functions.parsing import month_index, month_start
from creditlake.operators.grouping import aggregate_with_subtotals
from creditlake.operators.ordering import with_running_total

INCOME_EDGES = (40_000, 80_000, 120_000)
INCOME_BANDS = ("low", "middle", "upper", "high")
RATE_EDGES = (10, 15, 20)
TERMS = (36, 60)


def funded_loans(accepted_loans: DataFrame) -> DataFrame:
    """Filter to rows with a non-null funded amount, which excludes trailer rows."""
    return accepted_loans.filter(col("funded_amnt").isNotNull())


def _sum_amount(column_name: str) -> Column:
    return exact_sum(thousandths(column_name))


def default_rate_by_segment(
    loans: DataFrame, by: Sequence[str], bad_statuses: Sequence[str] = BAD_STATUSES
) -> DataFrame:
    """Return loan count, portfolio share, mean amount and default rate per value of each `by` column and for `all`."""
    segments = aggregate_with_subtotals(
        loans,
        {**{name: [name] for name in by}, "all": []},
        count_as="loans",
        mean_funded=avg("funded_amnt"),
        bad_loans=count_if(is_bad(bad_statuses)),
        default_rate=default_rate(bad_statuses),
    )
    return segments.select(
        col("grain").alias("segment_by"),
        coalesce(*(col(name).cast("string") for name in by)).alias("segment"),
        "loans",
        safe_divide("loans", row_count_subquery(loans)).alias("portfolio_share"),
        "mean_funded",
        "bad_loans",
        "default_rate",
    )


def funding_gap(loans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare funded and requested amounts per group. Overfunded loans do not offset shortfalls."""
    shortfall = clip_at_zero(col("loan_amnt") - col("funded_amnt"))
    return (
        loans.filter(col("loan_amnt").isNotNull())
        .groupBy(*by)
        .agg(
            count("*").alias("loans"),
            F.sum("loan_amnt").alias("requested_total"),
            F.sum("funded_amnt").alias("funded_total"),
            safe_divide(F.sum("funded_amnt"), F.sum("loan_amnt")).alias("funded_ratio"),
            count_if(shortfall > 0).alias("short_loans"),
            F.sum(shortfall).alias("shortfall_total"),
            F.max(shortfall).alias("max_shortfall"),
        )
    )


def pricing_by_grade(loans: DataFrame) -> DataFrame:
    """Return the mean, amount-weighted mean and range of interest rates by sub-grade, by grade and overall."""
    rate = col("int_rate")
    return aggregate_with_subtotals(
        loans.filter(rate.isNotNull()),
        {"sub_grade": ["grade", "sub_grade"], "grade": ["grade"], "total": []},
        count_as="loans",
        mean_rate=avg(rate),
        weighted_rate=safe_divide(
            F.sum(rate * col("funded_amnt")), F.sum("funded_amnt")
        ),
        min_rate=F.min(rate),
        max_rate=F.max(rate),
    )


def affordability(
    loans: DataFrame,
    bin_edges: Sequence[float] = INCOME_EDGES,
    labels: Sequence[str] = INCOME_BANDS,
) -> DataFrame:
    """Return the mean payment-to-income ratio and income, DTI and amount correlations per income band and for `all`."""
    has_income = col("annual_inc") > 0
    income_band = when(
        has_income, bin_label("annual_inc", bin_edges, labels)
    ).otherwise("none")
    metrics = aggregate_with_subtotals(
        loans.withColumn("income_band", income_band),
        {"band": ["income_band"], "all": []},
        count_as="loans",
        mean_burden=avg(
            when(has_income, safe_divide(col("installment") * 12, "annual_inc"))
        ),
        corr_income_dti=correlation("annual_inc", "dti"),
        corr_income_amount=correlation("annual_inc", "funded_amnt"),
        corr_dti_amount=correlation("dti", "funded_amnt"),
    )
    return metrics.drop("grain").fillna({"income_band": "all"})


def history_by_grade(loans: DataFrame) -> DataFrame:
    """Return borrowers' mean credit score, delinquencies, public records and enquiries at origination, per grade."""
    return loans.groupBy("grade").agg(
        count("*").alias("loans"),
        avg(credit_score()).alias("mean_score"),
        avg("delinq_2yrs").alias("mean_delinquencies"),
        avg("pub_rec").alias("mean_public_records"),
        avg("inq_last_6mths").alias("mean_enquiries"),
        fraction_of_non_null(col("delinq_2yrs") > 0).alias("delinquent_share"),
    )


def term_rate_risk(
    loans: DataFrame,
    bin_edges: Sequence[float] = RATE_EDGES,
    bad_statuses: Sequence[str] = BAD_STATUSES,
) -> DataFrame:
    """Return default rates by term and rate band, with `all` for subtotals and `unknown` for unmatched values."""
    labels = [
        f"under_{bin_edges[0]}",
        *(f"{low}_{high}" for low, high in pairwise(bin_edges)),
        f"{bin_edges[-1]}_up",
    ]
    term_cases = [
        when(trim("term") == f"{months} months", str(months)) for months in TERMS
    ]
    unknown = lit("unknown")
    binned_loans = loans.withColumns(
        {
            "term_band": coalesce(*term_cases, unknown),
            "rate_band": coalesce(bin_label("int_rate", bin_edges, labels), unknown),
        }
    )
    cube = aggregate_with_subtotals(
        binned_loans,
        {
            "cell": ["term_band", "rate_band"],
            "term": ["term_band"],
            "rate": ["rate_band"],
            "all": [],
        },
        count_as="loans",
        bad_loans=count_if(is_bad(bad_statuses)),
        default_rate=default_rate(bad_statuses),
    )
    return cube.drop("grain").fillna("all", ["term_band", "rate_band"])


def recovery(
    loans: DataFrame, by: Sequence[str], bad_statuses: Sequence[str] = BAD_STATUSES
) -> DataFrame:
    """Return unpaid principal, recoveries net of collection fees and the recovery rate for defaulted loans."""
    unpaid_principal = _sum_amount("funded_amnt") - _sum_amount("total_rec_prncp")
    net_recovered = _sum_amount("recoveries") - _sum_amount("collection_recovery_fee")
    return (
        loans.filter(is_bad(bad_statuses))
        .groupBy(*by)
        .agg(
            count("*").alias("bad_loans"),
            from_thousandths(unpaid_principal).alias("unpaid_principal"),
            from_thousandths(net_recovered).alias("net_recovered"),
            safe_divide(net_recovered, unpaid_principal).alias("recovery_rate"),
            from_thousandths(_sum_amount("settlement_amount")).alias(
                "settlement_total"
            ),
        )
    )


def vintages(loans: DataFrame, bad_statuses: Sequence[str] = BAD_STATUSES) -> DataFrame:
    """Return volume, cumulative volume, default rate and mean durations in months for each issue month."""
    loans_with_dates = loans.withColumns(
        {
            "issue_month": month_start("issue_d"),
            "last_payment": month_start("last_pymnt_d"),
            "first_credit": month_start("earliest_cr_line"),
        }
    )
    issue_month_index = month_index("issue_month")
    monthly_metrics = loans_with_dates.groupBy("issue_month").agg(
        count("issue_month").alias("loans"),
        F.sum("funded_amnt").alias("funded_total"),
        default_rate(bad_statuses).alias("default_rate"),
        avg(month_index("last_payment") - issue_month_index).alias(
            "mean_months_to_last_payment"
        ),
        avg(issue_month_index - month_index("first_credit")).alias(
            "mean_file_age_months"
        ),
    )
    # An unpartitioned window is safe here: there is only one row per calendar month.
    cumulative_funded = F.sum("funded_total").over(Window.orderBy("issue_month"))
    return monthly_metrics.filter(col("loans") > 0).select(
        "issue_month",
        "loans",
        "funded_total",
        cumulative_funded.alias("cumulative_funded"),
        "default_rate",
        "mean_months_to_last_payment",
        "mean_file_age_months",
    )


def regional_risk(
    loans: DataFrame, bad_statuses: Sequence[str] = BAD_STATUSES
) -> DataFrame:
    """Rank states and ZIP areas by default rate, with a z-score against the portfolio default rate."""
    regions = aggregate_with_subtotals(
        loans.filter(col("loan_status").isNotNull()),
        {"state": ["addr_state"], "zip": ["addr_state", "zip_code"]},
        count_as="loans",
        bad_loans=count_if(is_bad(bad_statuses)),
    ).withColumn("default_rate", safe_divide("bad_loans", "loans"))
    portfolio_rate = col("portfolio_rate")
    standard_error = sqrt(safe_divide(portfolio_rate * (1 - portfolio_rate), "loans"))
    return (
        with_running_total(regions, ["grain"], [desc("default_rate")], lit(1))
        .withColumn("portfolio_rate", loans.select(default_rate(bad_statuses)).scalar())
        .select(
            *regions.columns,
            safe_divide(col("default_rate") - portfolio_rate, standard_error).alias(
                "z_score"
            ),
            (col("before") + 1).alias("risk_rank"),
        )
    )


def portfolio_return(loans: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute realised return, interest and repaid principal as fractions of the funded amount, not annualised."""
    funded_total = _sum_amount("funded_amnt")
    return loans.groupBy(*by).agg(
        count("*").alias("loans"),
        from_thousandths(funded_total).alias("funded_total"),
        safe_divide(_sum_amount("total_pymnt") - funded_total, funded_total).alias(
            "net_return"
        ),
        safe_divide(_sum_amount("total_rec_int"), funded_total).alias("interest_yield"),
        safe_divide(_sum_amount("total_rec_prncp"), funded_total).alias(
            "principal_repaid"
        ),
    )
