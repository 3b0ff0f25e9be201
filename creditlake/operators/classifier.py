"""Logistic regression models, packaged with their preprocessing as a single Spark ML pipeline."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, lit, when

from creditlake.functions.columns import quoted
from creditlake.functions.frames import create_literal_df, union_all
from creditlake.functions.numbers import bin_label
from creditlake.storage import checkpoint_dataframe

CATEGORY_HASH_BUCKETS = 1 << 12
CLIP_STDDEVS = 3


@dataclass(frozen=True)
class ModelSpec:
    """A model's binary (0/1) label column and its features, defined as named SQL expressions.

    The SQL expressions are saved with the pipeline, so it can score raw rows anywhere.
    `shrinkage` is the L2 regularisation strength in rows: it stabilises small samples and has less effect as
    the data grows. A `balanced` model gives both classes the same total weight, so an average risk scores near
    0.5; an unweighted model predicts the actual frequency of label 1.
    """

    label: str
    numbers: Mapping[str, str]
    categories: Mapping[str, str] = field(default_factory=dict)
    shrinkage: float = 1500
    balanced: bool = True


def signed_log(expression: str) -> str:
    """Return SQL for a sign-preserving log transform of a long-tailed value."""
    return f"sign({expression}) * log1p(abs({expression}))"


def fit_classifier(train: DataFrame, spec: ModelSpec) -> PipelineModel:
    """Fit the preprocessing stages and logistic regression using only `train`, which is evaluated once.

    Numeric features are standardised and clipped; missing values are mean-imputed and flagged. Categorical
    features are hashed, so no vocabulary is collected and unseen values do not fail. One placeholder row with
    null inputs is added per class, so the model can be fitted even if the training data lacks a class.
    """
    placeholder_rows = create_literal_df(
        train.sparkSession, [(0,), (1,)], **{spec.label: "int"}
    )
    features = _numeric_expressions(spec) | _categorical_expressions(spec)
    extractor = SQLTransformer(
        statement=f"SELECT *, {_build_select_list(features)} FROM __THIS__"
    )
    labelled = union_all([train.filter(col(spec.label).isin(0, 1)), placeholder_rows])
    train = checkpoint_dataframe(
        extractor.transform(labelled).select(spec.label, *features)
    )
    moments = _compute_moments(train, spec)
    preprocessor = _build_preprocessing_pipeline(spec, moments)
    class_count = when(col(spec.label) == 1, moments.positives).otherwise(
        moments.rows - moments.positives
    )
    weight = moments.rows / 2 / class_count if spec.balanced else lit(1.0)
    examples = preprocessor.transform(train).select(
        spec.label, "features", weight.alias("weight")
    )
    regression = LogisticRegression(
        labelCol=spec.label,
        weightCol="weight",
        family="binomial",
        regParam=spec.shrinkage / moments.rows,
        tol=1e-4,
    )
    return PipelineModel([extractor, *preprocessor.stages, regression.fit(examples)])


def _build_select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def _numeric_expressions(spec: ModelSpec) -> dict[str, str]:
    return {
        f"_value_{name}": f"double({expression})"
        for name, expression in spec.numbers.items()
    }


def _categorical_expressions(spec: ModelSpec) -> dict[str, str]:
    return {
        f"_category_{name}": f"coalesce(string({expr}), '(missing)')"
        for name, expr in spec.categories.items()
    }


def _is_finite(expression: str) -> str:
    return f"abs({expression}) < double('inf')"


def _compute_moments(train: DataFrame, spec: ModelSpec) -> Row:
    """Compute the row and positive counts, and each numeric feature's mean and standard deviation over finite values."""
    columns = _numeric_expressions(spec)

    def build_agg_array(aggregate: str) -> str:
        return f"array({', '.join(f'{aggregate}(if({_is_finite(name)}, {name}, NULL))' for name in columns)})"

    return train.selectExpr(
        "count(*) AS rows",
        f"count_if({spec.label} = 1) AS positives",
        f"{build_agg_array('avg')} AS means",
        f"{build_agg_array('stddev_pop')} AS deviations",
    ).first()


def _build_preprocessing_pipeline(spec: ModelSpec, moments: Row) -> PipelineModel:
    columns, features = _numeric_expressions(spec), {}
    for name, mean, stddev in zip(columns, moments.means, moments.deviations):
        features[f"{name}_missing"] = f"if({_is_finite(name)}, 0D, 1D)"
        if stddev and stddev > 1e-9 * abs(mean):
            scaled = f"({name} - {mean!r}D) * {1 / stddev!r}D"
            clipped = f"greatest(-{CLIP_STDDEVS}, least({CLIP_STDDEVS}, {scaled}))"
            features[f"{name}_scaled"] = f"if({_is_finite(name)}, {clipped}, 0D)"
    categories = _categorical_expressions(spec)
    statement = f"SELECT *, {_build_select_list(features)} FROM __THIS__"
    stages = [SQLTransformer(statement=statement)]
    input_columns = list(features)
    if categories:
        stages.append(
            FeatureHasher(
                inputCols=list(categories),
                outputCol="_hashed",
                numFeatures=CATEGORY_HASH_BUCKETS,
            )
        )
        input_columns.append("_hashed")
    return PipelineModel(
        [*stages, VectorAssembler(inputCols=input_columns, outputCol="features")]
    )


def predict(model: PipelineModel, df: DataFrame, probability_as: str) -> DataFrame:
    """Add the predicted probability of label 1 in the column named by `probability_as`."""
    probability = vector_to_array(col("probability"))[1]
    return model.transform(df).select(
        *map(quoted, df.columns), probability.alias(probability_as)
    )


def score(
    model: PipelineModel,
    df: DataFrame,
    bin_edges: Sequence[float],
    band_labels: Sequence[str],
) -> DataFrame:
    """Add `default_probability` and its `risk_band`."""
    scored = predict(model, df, "default_probability")
    return scored.withColumn(
        "risk_band", bin_label("default_probability", bin_edges, band_labels)
    )
