"""Loan origination analysis comparing funded and rejected applications.

The two sources have no shared ID and are only roughly comparable. Funded loans have a score range and an
issue month; rejected applications have an application date, and about a third have a single score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    log,
    percentile_approx,
    posexplode,
    when,
    year,
    zeroifnull,
    zip_with,
)

from creditlake.functions import parsing
from creditlake.functions.columns import nested_literal
from creditlake.functions.credit import credit_score
from creditlake.functions.frames import union_with_label
from creditlake.functions.numbers import (
    bin_label,
    bin_lower_bound,
    safe_divide,
    fraction_of_rows,
)
from creditlake.operators.grouping import explode_segments
from creditlake.operators.ordering import exact_quantiles
from creditlake.operators.portfolio import funded_loans

AMOUNT_EDGES = (0, 5_000, 10_000, 20_000, 30_000)
DTI_EDGES = (0, 10, 20, 30, 40, 50)
SCORE_EDGES = (550, 600, 650, 700)
PERCENTILES = (1, 10, 25, 50, 75, 90, 99)


def approved_applications(accepted_df: DataFrame) -> DataFrame:
    """Map funded loans to the common application schema."""
    return funded_loans(accepted_df).select(
        col("loan_amnt").alias("amount"),
        parsing.month_start("issue_d").alias("event_date"),
        credit_score().alias("score"),
        "dti",
        col("addr_state").alias("state"),
        *_applicant_columns("emp_length", "issue_d"),
    )


def refused_applications(rejected_df: DataFrame) -> DataFrame:
    """Map rejected applications to the common application schema."""
    return rejected_df.select(
        col("amount_requested").alias("amount"),
        parsing.iso_date("application_date").alias("event_date"),
        col("risk_score").alias("score"),
        parsing.percent("debt_to_income_ratio").alias("dti"),
        "state",
        *_applicant_columns("employment_length", "application_date"),
    )


def _applicant_columns(tenure_col: str, date_col: str) -> list[Column]:
    return [
        parsing.zip_prefix("zip_code").alias("zip3"),
        parsing.tenure_years(tenure_col).alias("emp_years"),
        col(tenure_col).alias("tenure"),
        col(date_col).alias("date_text"),
    ]


def unify_applications(accepted_df: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Union both sources into a typed schema with a `decision` column. `tenure` and `date_text` stay raw strings."""
    dfs_by_decision = {
        "approved": approved_applications(accepted_df),
        "rejected": refused_applications(rejected_df),
    }
    return union_with_label(dfs_by_decision, "decision")


def _banded_segments() -> dict[str, Column]:
    return {
        "amount": bin_lower_bound("amount", AMOUNT_EDGES),
        "dti": bin_lower_bound("dti", DTI_EDGES),
    }


def rejection_rate(applications_df: DataFrame) -> DataFrame:
    """Compute rejection rates by state, tenure, amount band and DTI band.

    `rate_step` is the change from the next lower band; a large step indicates an underwriting cutoff.
    """
    bands = _banded_segments()
    flagged_df = applications_df.withColumn(
        "is_rejected", col("decision") == "rejected"
    )
    rates_df = (
        explode_segments(
            flagged_df,
            {"state": "state", "tenure": "tenure", **bands},
            keep=["is_rejected"],
        )
        .groupBy("segment_by", "segment")
        .agg(
            count("*").alias("applications"), count_if("is_rejected").alias("rejected")
        )
        .withColumn("rejection_rate", safe_divide("rejected", "applications"))
    )
    # A column's bands share a window partition. Every other segment gets its own, so its `rate_step` is null.
    lower_bound = when(
        col("segment_by").isin(*bands), col("segment").try_cast("double")
    )
    band_window = Window.partitionBy(
        "segment_by", lower_bound.isNull(), when(lower_bound.isNull(), col("segment"))
    )
    previous_rate = lag("rejection_rate").over(band_window.orderBy(lower_bound))
    return rates_df.withColumn("rate_step", col("rejection_rate") - previous_rate)


def score_by_decision(applications_df: DataFrame) -> DataFrame:
    """Compute score coverage, mean score and exact quartiles for each decision."""
    quartiles = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    return exact_quantiles(applications_df, ["decision"], "score", quartiles).select(
        "decision",
        col("row_count").alias("applications"),
        col("value_count").alias("scored"),
        safe_divide("value_count", "row_count").alias("coverage"),
        col("mean").alias("mean_score"),
        *quartiles,
    )


def approx_quantiles(
    applications_df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles per decision and measure using mergeable sketches, with at most 0.1% rank error."""
    estimates = percentile_approx(
        "value", [percentile / 100 for percentile in percentiles], 1000
    )
    return (
        applications_df.unpivot(["decision"], list(measures), "measure_name", "value")
        .filter(col("value").isNotNull())
        .groupBy("decision", "measure_name")
        .agg(count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn(
            "pct", nested_literal(list(percentiles), "array<int>")[col("place")]
        )
        .select("decision", "measure_name", "pct", "value_count", "estimate")
    )


def rejected_profile(rejected_df: DataFrame) -> DataFrame:
    """Compute rejection volume, mean amount, mean score and score coverage by state, tenure, year, month and band."""
    segments = {
        "state": "state",
        "tenure": "tenure",
        "year": when(col("event_date").isNotNull(), col("date_text").substr(1, 4)),
        "month": when(col("event_date").isNotNull(), col("date_text").substr(6, 2)),
        **_banded_segments(),
    }
    return (
        explode_segments(
            rejected_df.withColumn("requested", col("amount")),
            segments,
            keep=["requested", "score"],
        )
        .groupBy("segment_by", "segment")
        .agg(
            count("*").alias("applications"),
            avg("requested").alias("mean_amount"),
            avg("score").alias("mean_score"),
            fraction_of_rows(col("score").isNotNull()).alias("score_coverage"),
        )
    )


def score_drift(
    applications_df: DataFrame, bin_edges: Sequence[float] = SCORE_EDGES
) -> DataFrame:
    """Compute the population stability index (PSI) of each year's scores against the previous year with data.

    Null scores have their own bin. A pseudocount of 0.5 is added to each bin to avoid empty bins.
    """
    bins = range(len(bin_edges) + 2)
    binned_df = applications_df.select(
        year("event_date").alias("year_no"),
        zeroifnull(bin_label("score", bin_edges, bins[1:])).alias("bin"),
    )
    row_count = count("year_no")
    shares = [
        safe_divide(count_if(col("bin") == bin_id) + 0.5, row_count + len(bins) / 2)
        for bin_id in bins
    ]
    yearly_df = binned_df.groupBy("year_no").agg(
        row_count.alias("applications"),
        fraction_of_rows(col("bin") > 0).alias("score_coverage"),
        array(*shares).alias("shares"),
    )
    # The unpartitioned window has only one row per calendar year.
    previous_shares = lag("shares").over(Window.orderBy("year_no"))
    psi_terms = zip_with(
        "shares", "earlier", lambda curr, prev: (curr - prev) * log(curr / prev)
    )
    return (
        yearly_df.filter(col("applications") > 0)
        .withColumn("earlier", previous_shares)
        .withColumn(
            "stability_index",
            aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term),
        )
        .drop("shares", "earlier")
    )
