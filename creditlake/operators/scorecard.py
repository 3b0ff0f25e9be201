"""Score applicants using a logistic scorecard with predefined (not fitted) coefficients."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, exp, expr, lit

from creditlake.functions.credit import paid_late
from creditlake.functions.numbers import bin_label, fraction_of_non_null
from creditlake.operators.applications import application_history
from creditlake.operators.bureau import bureau_summary
from creditlake.operators.features import join_summaries

INPUT_TABLES = (
    "application_train",
    "bureau",
    "previous_application",
    "installments_payments",
)
EXTERNAL_SCORES = ("ext_score_1", "ext_score_2", "ext_score_3")
NEUTRAL_EXTERNAL_SCORE = 0.5

# SQL expression for the mean of an application's non-null external scores.
MEAN_EXTERNAL_SCORE = "try_divide({}, {})".format(
    " + ".join(f"zeroifnull({name})" for name in EXTERNAL_SCORES),
    " + ".join(f"int({name} IS NOT NULL)" for name in EXTERNAL_SCORES),
)


@dataclass(frozen=True)
class Scorecard:
    """Indicator coefficients (log-odds of default per unit) and probability thresholds for the risk bands."""

    intercept: float = -1.0
    outside_score: float = -3.5
    refusal_rate: float = 0.8
    late_payment_rate: float = 2.0
    overdue_elsewhere: float = 0.4
    band_edges: Sequence[float] = (0.05, 0.15)
    bands: Sequence[str] = ("low", "medium", "high")


def scorecard_indicators(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Add the four scorecard inputs to each application, using neutral defaults for missing history or scores."""
    applications, bureau, previous_applications, payments = (
        tables[name] for name in INPUT_TABLES
    )
    overdue_flag = (col("worst_days_overdue") > 0).cast("int")
    return join_summaries(
        applications.withColumn(
            "outside_score",
            coalesce(expr(MEAN_EXTERNAL_SCORE), lit(NEUTRAL_EXTERNAL_SCORE)),
        ),
        "sk_id_curr",
        application_history(previous_applications).select("sk_id_curr", "refusal_rate"),
        payments.groupBy("sk_id_curr").agg(
            fraction_of_non_null(paid_late()).alias("late_payment_rate")
        ),
        bureau_summary(bureau).select(
            "sk_id_curr", overdue_flag.alias("overdue_elsewhere")
        ),
    ).fillna(0, ["refusal_rate", "late_payment_rate", "overdue_elsewhere"])


def apply_scorecard(indicators: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add each applicant's `default_probability` and `risk_band`."""
    log_odds = (
        scorecard.intercept
        + scorecard.outside_score * col("outside_score")
        + scorecard.refusal_rate * col("refusal_rate")
        + scorecard.late_payment_rate * col("late_payment_rate")
        + scorecard.overdue_elsewhere * col("overdue_elsewhere")
    )
    scored_df = indicators.withColumn("default_probability", 1 / (1 + exp(-log_odds)))
    return scored_df.withColumn(
        "risk_band",
        bin_label("default_probability", scorecard.band_edges, scorecard.bands),
    )
