"""Batch scoring of open loans. Training and scoring are separate steps that share only a saved model version."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditlake.errors import SchemaError
from creditlake.functions.credit import outcome
from creditlake.operators.classifier import fit_classifier, score
from creditlake.operators.portfolio import funded_loans
from creditlake.plans.models import LOAN_DEFAULT
from creditlake.sources.lake import Lake
from creditlake.sources.model_store import load_model, save_model
from creditlake.sources.tables import read_table

MODEL = "loan_book"
SCORES = "diamond/open_loan_scores"

# Features available at loan origination.
INPUT_COLUMNS = (
    "loan_amnt",
    "term",
    "int_rate",
    "installment",
    "grade",
    "emp_length",
    "home_ownership",
    "annual_inc",
    "purpose",
    "addr_state",
    "dti",
    "fico_range_low",
    "delinq_2yrs",
    "pub_rec",
    "inq_last_6mths",
)
BAND_EDGES = (0.1, 0.25)
BANDS = ("low", "medium", "high")


def train_model_version(lake: Lake, loans: DataFrame) -> str:
    """Train a probability-of-default model on closed loans and save it as the next version."""
    examples = loans.select(outcome().alias(LOAN_DEFAULT.label), *INPUT_COLUMNS)
    return save_model(
        lake,
        MODEL,
        fit_classifier(examples, replace(LOAN_DEFAULT, balanced=False)),
        INPUT_COLUMNS,
    )


def score_with_version(
    lake: Lake, loans: DataFrame, version: str | None = None
) -> DataFrame:
    """Publish each open loan's default probability and risk band, using the given or latest model version.

    No model is trained. Null inputs and unseen categories are scored, but a missing model or column raises an error.
    """
    model = load_model(lake, MODEL, version)
    if missing_columns := [name for name in model.inputs if name not in loans.columns]:
        raise SchemaError(
            f"version {model.version} of {MODEL} needs the columns {', '.join(missing_columns)}"
        )
    scored = score(
        model.pipeline,
        loans.filter(outcome().isNull()).select("id", *model.inputs),
        BAND_EDGES,
        BANDS,
    )
    versioned = scored.select(
        "id",
        "default_probability",
        "risk_band",
        lit(model.version).alias("model_version"),
    )
    return lake.write(SCORES, versioned)


def score_open_loans(
    spark: SparkSession,
    tables_dir: str,
    lake_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Score open loans with a saved model `version`. If none is given, train and save a new version first."""
    lake = Lake(spark, lake_dir)
    loans = funded_loans(read_table(spark, tables_dir, "accepted_loans"))
    return score_with_version(lake, loans, version or train_model_version(lake, loans))
