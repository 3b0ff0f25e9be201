"""Reports on the funded loan portfolio and rejected applications."""

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import origination, portfolio
from creditlake.sources.tables import read_table, read_tables


def _read_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio.funded_loans(read_table(spark, tables_dir, "accepted_loans"))


def _read_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = read_tables(spark, tables_dir, ["accepted_loans", "rejected_applications"])
    return origination.unify_applications(*tables.values())


def _read_refused_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return origination.refused_applications(
        read_table(spark, tables_dir, "rejected_applications")
    )


def default_rate_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute portfolio share and default rate by grade, purpose, home ownership and verification status."""
    segment_cols = ["grade", "purpose", "home_ownership", "verification_status"]
    return portfolio.default_rate_by_segment(
        _read_loans(spark, tables_dir), segment_cols
    )


def funding_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the shortfall between requested and funded amounts by loan purpose."""
    return portfolio.funding_gap(_read_loans(spark, tables_dir), by=["purpose"])


def pricing_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise interest rates by grade and sub-grade."""
    return portfolio.pricing_by_grade(_read_loans(spark, tables_dir))


def affordability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise loan payment burden by borrower income band."""
    return portfolio.affordability(_read_loans(spark, tables_dir))


def history_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise borrower credit history at origination by grade."""
    return portfolio.history_by_grade(_read_loans(spark, tables_dir))


def term_rate_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute default rates by term and interest rate to identify the highest-risk combinations."""
    return portfolio.term_rate_risk(_read_loans(spark, tables_dir))


def recovery_effectiveness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise recoveries on defaulted loans by grade and settlement status."""
    return portfolio.recovery(
        _read_loans(spark, tables_dir), by=["grade", "settlement_status"]
    )


def vintages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise loan volume, defaults and timelines by issue month."""
    return portfolio.vintages(_read_loans(spark, tables_dir))


def regional_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank states and ZIP areas by default rate, and test each against the portfolio rate."""
    return portfolio.regional_risk(_read_loans(spark, tables_dir))


def portfolio_return(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the realised return to date by grade and loan status."""
    return portfolio.portfolio_return(
        _read_loans(spark, tables_dir), by=["grade", "loan_status"]
    )


def unify_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Union funded and rejected applications into one typed table of decisions."""
    return _read_applications(spark, tables_dir).drop("tenure", "date_text")


def rejection_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute rejection rates by state, tenure, amount and debt-to-income ratio, with the change between bands."""
    return origination.rejection_rate(_read_applications(spark, tables_dir))


def score_by_decision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact score quartiles and score coverage for funded and rejected applicants."""
    return origination.score_by_decision(_read_applications(spark, tables_dir))


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute approximate amount and score quantiles for funded and rejected applicants."""
    return origination.approx_quantiles(
        _read_applications(spark, tables_dir), ["amount", "score"]
    )


def rejected_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rejected applicants by amount, debt-to-income ratio, tenure, state, year and month."""
    return origination.rejected_profile(_read_refused_applications(spark, tables_dir))


def score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure year-over-year score drift for rejected applicants."""
    return origination.score_drift(_read_refused_applications(spark, tables_dir))
