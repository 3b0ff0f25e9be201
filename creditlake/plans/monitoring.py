"""Recurring risk reports: monthly arrears, expected loss and scorecard backtesting."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from creditlake.operators import monitoring, scorecard
from creditlake.operators.portfolio import funded_loans
from creditlake.sources.tables import read_table, read_tables


def _read_month_end_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.month_end_states(read_table(spark, tables_dir, "loan_snapshots"))


def portfolio_at_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the share of open-loan principal in arrears, by month and grade."""
    return monitoring.portfolio_at_risk(_read_month_end_states(spark, tables_dir))


def loan_roll_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute monthly roll rates between loan statuses, weighted by outstanding principal."""
    return monitoring.roll_rates(_read_month_end_states(spark, tables_dir))


def vintage_default_curves(
    spark: SparkSession, tables_dir: str, as_of: date = date(2019, 3, 31)
) -> DataFrame:
    """Compute cumulative default rates by issue year and months on book, to compare vintages at the same age."""
    accepted, default_notices = read_tables(
        spark, tables_dir, ["accepted_loans", "loan_defaults"]
    ).values()
    return monitoring.default_curves(
        monitoring.with_default_dates(funded_loans(accepted), default_notices), as_of
    )


def expected_loss_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate expected loss on each grade's open loans from the default and loss rates of its closed loans."""
    return monitoring.expected_loss(
        funded_loans(read_table(spark, tables_dir, "accepted_loans")), by=["grade"]
    )


def scorecard_backtest(
    spark: SparkSession,
    tables_dir: str,
    card: scorecard.Scorecard = scorecard.Scorecard(),
) -> DataFrame:
    """Compare a scorecard's predicted probabilities with observed default rates, by risk band."""
    indicators = scorecard.scorecard_indicators(
        read_tables(spark, tables_dir, scorecard.INPUT_TABLES)
    )
    scored = scorecard.apply_scorecard(indicators, card)
    return monitoring.calibration(
        scored, "target", "default_probability", by=["risk_band"]
    )
