"""Diamond jobs: training, evaluating and applying risk models."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    left,
    lit,
    log,
    right,
    when,
)

from creditlake.functions.columns import get_numeric_columns, get_string_columns
from creditlake.functions.credit import BUREAU_STATUSES, default_rate, outcome
from creditlake.functions.parsing import full_match
from creditlake.operators import evaluation, features, origination, panels, scorecard
from creditlake.operators.classifier import (
    ModelSpec,
    fit_classifier,
    predict,
    signed_log,
)
from creditlake.operators.evaluation import Cutoff
from creditlake.operators.segmentation import segment_rows
from creditlake.schemas import HISTORY_TABLES
from creditlake.sources.lake import Lake
from creditlake.sources.tables import read_table, read_tables


def _passthrough_features(*names: str) -> dict[str, str]:
    return {name: name for name in names}


def _log_features(*names: str) -> dict[str, str]:
    return {name: signed_log(name) for name in names}


CUSTOMER_DEFAULT = ModelSpec(
    label="target",
    numbers={
        **_passthrough_features(
            *scorecard.EXTERNAL_SCORES, "days_birth", "cnt_children"
        ),
        **_log_features(
            "days_employed",
            "amt_income_total",
            "amt_credit",
            *features.HISTORY_FEATURES,
        ),
        "outside_score": scorecard.MEAN_EXTERNAL_SCORE,
        "annuity_burden": signed_log("try_divide(amt_annuity, amt_income_total)"),
    },
    categories=_passthrough_features("income_type"),
)

LOAN_DEFAULT = ModelSpec(
    label="is_bad",
    numbers={
        **_passthrough_features(
            "int_rate", "fico_range_low", "delinq_2yrs", "pub_rec", "inq_last_6mths"
        ),
        **_log_features("loan_amnt", "annual_inc"),
        "dti": "if(dti BETWEEN 0 AND 100, dti, NULL)",
        "payment_burden": signed_log("try_divide(12 * installment, annual_inc)"),
    },
    categories={
        "term": "trim(term)",
        **_passthrough_features(
            "grade", "emp_length", "home_ownership", "purpose", "addr_state"
        ),
    },
)

# Exclude the credit score to avoid target leakage: it is missing for most rejected applications.
APPROVAL = ModelSpec(
    label="approved",
    numbers=_log_features("amount", "dti"),
    categories={
        **_passthrough_features("tenure", "state"),
        "amount_band": "width_bucket(amount, 1, 40001, 8)",
        "dti_band": "width_bucket(dti, 0, 60, 12)",
    },
    shrinkage=100,
)

BORROWER_FEATURES = ("int_rate", "fico_range_low", "dti", "log_income")
BORROWER_SEGMENTS = 5


def _train_and_test(
    lake: Lake,
    name: str,
    spec: ModelSpec,
    rows: DataFrame,
    is_test: Column,
    output_columns: Sequence[str],
) -> DataFrame:
    """Fit a model on the training split, save it, and score the test split with the reloaded model.

    Publishes `pipeline`, `predictions` and `metrics` under `models/<name>`. The predictions contain
    `output_columns`, the last of which names the probability column.
    """
    model_dir = f"models/{name}"
    probability_column = output_columns[-1]
    with lake.release() as release:
        pipeline_path = release.stage(f"{model_dir}/pipeline")
        fit_classifier(rows.filter(~is_test), spec).save(pipeline_path)
        predictions = predict(
            PipelineModel.load(pipeline_path), rows.filter(is_test), probability_column
        )
        release.write(f"{model_dir}/predictions", predictions.select(*output_columns))
        metrics = evaluation.evaluate(
            release.read(f"{model_dir}/predictions"),
            spec.label,
            {probability_column: Cutoff(0.5)},
        )
        release.write(f"{model_dir}/metrics", metrics)
    return lake.read(f"{model_dir}/predictions")


def customer_default_model(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a default-risk model on applications and credit history, and score a 20% holdout of customers."""
    lake = Lake(spark, lake_dir)
    examples = features.customer_features(
        read_tables(spark, tables_dir, HISTORY_TABLES)
    )
    saved_examples = lake.write("models/customer_default/examples", examples)
    is_test = col("sk_id_curr") % 5 == 0
    output_columns = ["sk_id_curr", "target", "default_probability"]
    return _train_and_test(
        lake,
        "customer_default",
        CUSTOMER_DEFAULT,
        saved_examples,
        is_test,
        output_columns,
    )


def loan_default_model(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Train a default-risk model on the origination features of closed loans, and score a 20% holdout."""
    closed_loans = (
        read_table(spark, tables_dir, "accepted_loans")
        .withColumn("is_bad", outcome())
        .dropna(subset="is_bad")
    )
    is_test = right("id", lit(1)).isin("0", "5")
    output_columns = ["id", "is_bad", "default_probability"]
    return _train_and_test(
        Lake(spark, lake_dir),
        "loan_default",
        LOAN_DEFAULT,
        closed_loans,
        is_test,
        output_columns,
    )


def approval_model(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    test_year: int = 2018,
) -> DataFrame:
    """Train an approval model and score an out-of-time holdout of applications from `test_year` onwards."""
    tables = read_tables(spark, tables_dir, ["accepted_loans", "rejected_applications"])
    is_approved = col("decision") == "approved"
    date_text = col("date_text")
    applications = origination.unify_applications(*tables.values()).withColumn(
        "approved", is_approved.cast("int")
    )
    year = when(is_approved, right(date_text, lit(4))).otherwise(
        left(date_text, lit(4))
    )
    is_test = ((year >= f"{test_year:04d}") & full_match(year, r"\d{4}")).eqNullSafe(
        True
    )
    output_columns = ["approved", "amount", "tenure", "state", "approval_probability"]
    return _train_and_test(
        Lake(spark, lake_dir),
        "approval",
        APPROVAL,
        applications,
        is_test,
        output_columns,
    )


def evaluate_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how well interest rate, debt-to-income ratio and credit score each separate bad and repaid loans."""
    cutoffs = {
        "int_rate": Cutoff(15),
        "dti": Cutoff(25),
        "fico_range_low": Cutoff(680, higher_is_riskier=False),
    }
    return evaluation.evaluate(
        read_table(spark, tables_dir, "accepted_loans"), outcome(), cutoffs
    )


def score_customers(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    card: scorecard.Scorecard = scorecard.Scorecard(),
) -> DataFrame:
    """Publish every applicant's default probability and risk band under a given scorecard."""
    indicators = scorecard.scorecard_indicators(
        read_tables(spark, tables_dir, scorecard.INPUT_TABLES)
    )
    scores = scorecard.apply_scorecard(indicators, card).select(
        "sk_id_curr", "default_probability", "risk_band"
    )
    return Lake(spark, lake_dir).write("diamond/customer_scores", scores)


def segment_borrowers(
    spark: SparkSession, tables_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Cluster borrowers by interest rate, credit score, DTI and income, and publish each segment's profile."""
    borrowers = (
        read_table(spark, tables_dir, "accepted_loans")
        .filter(col("dti").between(0, 100) & (col("annual_inc") > 0))
        .withColumn("log_income", log("annual_inc"))
        .select("id", "loan_status", *BORROWER_FEATURES)
        .dropna(subset=BORROWER_FEATURES)
    )
    segmented = segment_rows(borrowers, BORROWER_FEATURES, BORROWER_SEGMENTS)
    profiles = segmented.groupBy("segment").agg(
        count("*").alias("loans"),
        *(avg(name).alias(f"mean_{name}") for name in BORROWER_FEATURES),
        default_rate().alias("segment_default_rate"),
    )
    segment_lookup = Lake(spark, lake_dir).write("diamond/borrower_segments", profiles)
    enriched = segmented.join(broadcast(segment_lookup), "segment", "left")
    return enriched.select("id", "segment", "segment_default_rate")


def default_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure the association between each numeric application column and default, for feature selection."""
    applications = read_table(spark, tables_dir, "application_train")
    feature_columns = [
        name
        for name in get_numeric_columns(applications)
        if name not in ("sk_id_curr", "target")
    ]
    return evaluation.default_associations(applications, "target", feature_columns)


def category_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute weight of evidence (WoE) and information value (IV) for the categorical application columns."""
    applications = read_table(spark, tables_dir, "application_train")
    return evaluation.information_values(
        applications, "target", get_string_columns(applications)
    )


def delinquency_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project the number of bureau credits in each status over the next twelve months."""
    bureau_balance = read_table(spark, tables_dir, "bureau_balance")
    return panels.project_statuses(
        bureau_balance,
        "sk_id_bureau",
        "months_balance",
        "status",
        BUREAU_STATUSES,
        horizon=12,
    )
