"""Portfolio and scorecard monitoring: arrears, roll rates, loss and calibration."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lead,
    lit,
    sequence,
    sqrt,
    trunc,
    when,
    year,
    zeroifnull,
)

from creditlake.functions.credit import ARREARS_STATUSES, is_bad, is_open, outcome
from creditlake.functions.numbers import clip_at_zero, safe_divide, sum_or_zero
from creditlake.functions.parsing import month_index, month_start
from creditlake.operators.versions import latest_per_key


def month_end_states(snapshots_df: DataFrame) -> DataFrame:
    """Return the latest snapshot per loan and calendar `month`, breaking ties by latest load time."""
    monthly_df = snapshots_df.withColumn(
        "month", trunc("snapshot_date", "month")
    ).select(
        "loan_id",
        "month",
        "snapshot_date",
        "loaded_at",
        "loan_status",
        "grade",
        "out_prncp",
    )
    return latest_per_key(
        monthly_df, ["loan_id", "month"], ["snapshot_date", "loaded_at"]
    )


def portfolio_at_risk(
    states_df: DataFrame, at_risk_statuses: Sequence[str] = ARREARS_STATUSES
) -> DataFrame:
    """Aggregate open loan counts and principal by month and grade, both in total and in arrears.

    Closed loans are excluded from both. Outstanding principal on bad loans is reported separately as
    `defaulted_principal` and `written_off_principal`. `troubled_share` includes it in both the numerator and
    the denominator, so writing off a delinquent loan does not improve the ratio.
    """
    status = col("loan_status")

    def sum_principal(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("out_prncp")))

    open_balance = sum_principal(is_open())
    at_risk_balance = sum_principal(status.isin(*at_risk_statuses))
    bad_balance = sum_principal(is_bad())
    return states_df.groupBy("month", "grade").agg(
        count_if(is_open()).alias("loans"),
        open_balance.alias("principal"),
        count_if(status.isin(*at_risk_statuses)).alias("loans_at_risk"),
        at_risk_balance.alias("principal_at_risk"),
        safe_divide(at_risk_balance, open_balance).alias("at_risk_share"),
        sum_principal(status == "Defaulted").alias("defaulted_principal"),
        sum_principal(status == "Written off").alias("written_off_principal"),
        safe_divide(at_risk_balance + bad_balance, open_balance + bad_balance).alias(
            "troubled_share"
        ),
        sum_principal(status.isNull()).alias("principal_without_status"),
    )


def roll_rates(states_df: DataFrame) -> DataFrame:
    """Aggregate loan counts and principal for each status transition between consecutive months.

    `roll_rate` is the share of the source status's principal that made the transition. Each loan has one
    row per month, so window partition size is bounded by the number of months.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("month")
    is_consecutive = lead("month").over(loan_window) == add_months("month", 1)
    transitions_df = (
        states_df.select(
            "month",
            col("loan_status").alias("from_status"),
            when(is_consecutive, lead("loan_status").over(loan_window)).alias(
                "to_status"
            ),
            "out_prncp",
        )
        .dropna(subset=["from_status", "to_status"])
        .groupBy("month", "from_status", "to_status")
        .agg(count("*").alias("loans"), sum_or_zero("out_prncp").alias("principal"))
    )
    from_status_principal = F.sum("principal").over(
        Window.partitionBy("month", "from_status")
    )
    return transitions_df.withColumn(
        "roll_rate", safe_divide("principal", from_status_principal)
    )


def with_default_dates(loans_df: DataFrame, notices_df: DataFrame) -> DataFrame:
    """Add `defaulted_on` from each loan's latest notice, or null if that notice withdraws the default.

    Bad loans without a notice fall back to their last payment month, then to their issue month.
    """
    latest_df = latest_per_key(notices_df, ["loan_id"], ["reported_at", "notice_id"])
    fallback_date = when(
        is_bad(), coalesce(month_start("last_pymnt_d"), month_start("issue_d"))
    )
    joined_df = loans_df.join(
        latest_df.select(col("loan_id").alias("id"), "notice_id", "default_date"),
        "id",
        "left",
    )
    default_date = when(col("notice_id").isNull(), fallback_date).otherwise(
        col("default_date")
    )
    return joined_df.withColumn("defaulted_on", default_date).drop(
        "notice_id", "default_date"
    )


def default_curves(loans_df: DataFrame, as_of: date) -> DataFrame:
    """Compute the cumulative default rate by vintage (issue year) and months on book.

    `loans_df` is the output of `with_default_dates`. Each age includes only loans that had reached it by `as_of`,
    so recent and older vintages are comparable. Ages not yet observed have no row. Defaults dated before
    the issue date are counted at age 0.
    """
    issue_month_index = month_index("issued")
    as_of_date = lit(as_of.isoformat()).cast("date")
    default_age = when(
        col("defaulted_on") <= as_of_date,
        clip_at_zero(month_index("defaulted_on") - issue_month_index),
    )
    cohorts_df = (
        loans_df.withColumn("issued", month_start("issue_d"))
        .groupBy(
            year("issued").alias("issue_year"),
            (month_index(as_of_date) - issue_month_index).alias("age_reached"),
            default_age.alias("default_age"),
        )
        .count()
    )
    age = col("months_on_book")
    loan_count = col("count")
    max_age = col("age_reached")
    return (
        cohorts_df.withColumn(
            "months_on_book", explode(when(max_age >= 0, sequence(lit(0), max_age)))
        )
        .groupBy("issue_year", "months_on_book")
        .agg(
            F.sum(loan_count).alias("loans"),
            sum_or_zero(when(col("default_age") == age, loan_count)).alias("defaults"),
            sum_or_zero(when(col("default_age") <= age, loan_count)).alias(
                "cumulative_defaults"
            ),
        )
        .withColumn(
            "cumulative_default_rate", safe_divide("cumulative_defaults", "loans")
        )
    )


def expected_loss(loans_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute expected loss on open loans: exposure * probability of default (PD) * loss given default (LGD).

    PD and LGD are the realised values for the segment's closed loans. Exposure is the outstanding principal.
    """
    unpaid_principal = clip_at_zero(col("funded_amnt") - zeroifnull("total_rec_prncp"))
    net_recovered = zeroifnull("recoveries") - zeroifnull("collection_recovery_fee")

    def sum_if_bad(amount: Column) -> Column:
        return F.sum(when(is_bad(), amount))

    factors_df = loans_df.groupBy(*by).agg(
        count(outcome()).alias("ended_loans"),
        avg(outcome()).alias("default_probability"),
        (
            1 - safe_divide(sum_if_bad(net_recovered), sum_if_bad(unpaid_principal))
        ).alias("loss_given_default"),
        count_if(is_open()).alias("open_loans"),
        sum_or_zero(when(is_open(), unpaid_principal)).alias("exposure"),
    )
    loss_rate = when(col("default_probability") == 0, 0.0).otherwise(
        col("default_probability") * col("loss_given_default")
    )
    return factors_df.withColumn("expected_loss", col("exposure") * loss_rate)


def calibration(
    scored_df: DataFrame, label_col: str, probability_col: str, by: Sequence[str]
) -> DataFrame:
    """Compare predicted and observed default rates per group and compute the Brier score.

    `z_score` is observed minus expected defaults, in standard deviations. An absolute value above about
    2 indicates that the group's probabilities are miscalibrated.
    """
    predicted = col(probability_col)
    observed = col(label_col)
    return (
        scored_df.filter(observed.isin(0, 1))
        .groupBy(*by)
        .agg(
            count("*").alias("customers"),
            avg(predicted).alias("predicted_rate"),
            avg(observed).alias("observed_rate"),
            avg(F.pow(predicted - observed, 2)).alias("brier_score"),
            safe_divide(
                F.sum(observed - predicted), sqrt(F.sum(predicted * (1 - predicted)))
            ).alias("z_score"),
        )
    )
