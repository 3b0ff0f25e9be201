"""Tests for model training, scoring and segmentation, including holdout evaluation against simple baselines."""

import re
import shutil

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit, randn, when

from creditlake.errors import SchemaError
from creditlake.operators.classifier import ModelSpec, fit_classifier, predict, score
from creditlake.operators.segmentation import segment_rows
from creditlake.plans import loan_scoring, models
from creditlake.sources.tables import read_table
from tests.support import assert_rows, run_sql

SPEC = ModelSpec(
    "label", numbers={"x": "x", "same": "0.1"}, categories={"kind": "kind"}, shrinkage=5
)


def auc(labels, scores):
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    is_positive = np.asarray(labels) == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def copy_tables_with_overrides(spark, tables_dir, copy, name, **columns):
    """Copy `tables_dir` to `copy`, overriding `columns` in table `name`, and return the new path."""
    shutil.copytree(tables_dir, copy, ignore=shutil.ignore_patterns(f"{name}.parquet"))
    read_table(spark, tables_dir, name).withColumns(columns).coalesce(1).write.parquet(
        f"{copy}/{name}.parquet"
    )
    return str(copy)


def assert_same_probabilities(left, right):
    left, right = (
        dict(df.select(df.columns[0], df.columns[-1]).collect()) for df in (left, right)
    )
    assert left == pytest.approx(right, abs=1e-9) and all(
        0 <= value <= 1 for value in left.values()
    )


@pytest.fixture
def large_tables(data_dir):
    return str(data_dir / "sf0.1")


def test_classifier_learns_synthetic_signal_with_balanced_class_weights(spark):
    df = spark.range(6_000).selectExpr(
        "id", "int(id % 10 = 0) AS label", "string(id % 3) AS kind"
    )
    df = df.withColumn("x", col("label") * 2 + randn(1))
    model = fit_classifier(df.filter("id < 4000"), SPEC)
    holdout = predict(model, df.filter("id >= 4000"), "p").toPandas()
    assert auc(holdout.label, holdout.p) > 0.9
    assert holdout.groupby("label").p.mean().mean() == pytest.approx(0.5, abs=0.03)
    extremes = spark.createDataFrame([(-3.0, "0"), (5.0, "0")], "x double, kind string")
    assert_rows(
        score(model, extremes, [0.5], ["low", "high"]).select("x", "risk_band"),
        [(-3.0, "low"), (5.0, "high")],
    )


@pytest.mark.parametrize(
    "training_rows",
    [[], [(0, 1.0, "a"), (0, 2.0, "b")], [(0, 1.0, "a"), (1, np.nan, None)]],
)
def test_edge_cases_get_valid_probabilities_with_degenerate_training_data(
    spark, training_rows
):
    model = fit_classifier(
        spark.createDataFrame(training_rows, "label int, x double, kind string"), SPEC
    )
    edge_cases = spark.createDataFrame(
        [(None, None), (float("inf"), "unseen"), (-1e300, "")], "x double, kind string"
    )
    assert [0 <= row.p <= 1 for row in predict(model, edge_cases, "p").collect()] == [
        True
    ] * 3


def test_customer_model_beats_external_score_baseline(spark, large_tables):
    predictions = models.customer_default_model(spark, large_tables).toPandas()
    holdout = pd.read_parquet(f"{large_tables}/application_train.parquet").query(
        "sk_id_curr % 5 == 0"
    )
    assert sorted(predictions.sk_id_curr) == sorted(holdout.sk_id_curr)
    baseline_auc = auc(holdout.target, -holdout.ext_score_2.fillna(0.5))
    assert (
        auc(predictions.target, predictions.default_probability) >= baseline_auc + 0.02
    )


def test_loan_model_beats_interest_rate_baseline_and_is_saved_with_metrics(
    spark, large_tables, lake
):
    loans = read_table(spark, large_tables, "accepted_loans")
    result = models.loan_default_model(spark, large_tables, lake.root)
    predictions = result.join(loans.select("id", "int_rate"), "id").toPandas()
    model_auc = auc(predictions.is_bad, predictions.default_probability)
    assert model_auc >= auc(predictions.is_bad, predictions.int_rate.fillna(0))

    metrics = lake.read("models/loan_default/metrics").first()
    assert metrics.auc == pytest.approx(model_auc) and sum(metrics[2:]) == len(
        predictions
    )
    saved_model = PipelineModel.load(lake.path("models/loan_default/pipeline"))
    assert_same_probabilities(
        result, predict(saved_model, loans.join(result, "id", "left_semi"), "p")
    )


def test_approval_model_beats_tenure_baseline(spark, large_tables):
    predictions = models.approval_model(spark, large_tables).toArrow().to_pandas()
    baseline_auc = auc(predictions.approved, predictions.tenure != "< 1 year")
    assert auc(predictions.approved, predictions.approval_probability) >= baseline_auc


def test_approval_model_scores_applications_from_test_year_onward(spark, rough_tables):
    query = """
        SELECT right(issue_d, 4) AS year FROM accepted_loans WHERE funded_amnt IS NOT NULL
        UNION ALL SELECT left(application_date, 4) FROM rejected_applications
    """
    test_years = [
        year
        for (year,) in run_sql(query, rough_tables)[1]
        if re.fullmatch("2018|2019|20[2-9][0-9]", year or "")
    ]
    assert "2020" in test_years and models.approval_model(
        spark, rough_tables
    ).count() == len(test_years)


def test_open_loan_scores_match_historical_default_rate_and_predict_delinquency(
    spark, large_tables
):
    loans = pd.read_parquet(f"{large_tables}/accepted_loans.parquet").dropna(
        subset="funded_amnt"
    )
    labels = loans.loan_status.map(
        {"Defaulted": 1, "Written off": 1, "Repaid": 0, "Prepaid": 0}
    )
    scores = (
        loan_scoring.score_open_loans(spark, large_tables)
        .toPandas()
        .merge(loans, on="id")
    )
    assert sorted(scores.id) == sorted(loans.id[labels.isna()])
    assert scores.default_probability.mean() == pytest.approx(labels.mean(), abs=0.05)
    bands = pd.cut(
        scores.default_probability,
        [0, 0.1, 0.25, 2],
        right=False,
        labels=["low", "medium", "high"],
    )
    assert list(bands) == list(scores.risk_band)

    active_loans = scores[
        scores.loan_status.isin(["Open", "Late 16-30", "Late 31-120"])
    ]
    is_late = active_loans.loan_status != "Open"
    assert (
        auc(is_late, active_loans.default_probability)
        >= auc(is_late, active_loans.int_rate.fillna(0)) - 0.03
    )


def test_scoring_uses_saved_model_version_without_retraining(
    spark, rough_tables, lake, monkeypatch
):
    loans = read_table(spark, rough_tables, "accepted_loans")
    with pytest.raises(FileNotFoundError, match="no version of the model"):
        loan_scoring.score_with_version(lake, loans)
    v1_scores = loan_scoring.score_open_loans(spark, rough_tables, lake.root).collect()
    assert loan_scoring.train_model_version(lake, loans.filter("grade = 'B'")) == "v2"

    monkeypatch.setattr(loan_scoring, "fit_classifier", None)
    assert_rows(
        loan_scoring.score_with_version(lake, loans).select("model_version").distinct(),
        [("v2",)],
    )
    assert_rows(
        loan_scoring.score_open_loans(spark, rough_tables, lake.root, version="v1"),
        v1_scores,
    )
    with pytest.raises(FileNotFoundError, match="no v3"):
        loan_scoring.score_with_version(lake, loans, "v3")
    with pytest.raises(SchemaError, match="needs the columns dti"):
        loan_scoring.score_with_version(lake, loans.drop("dti"))


def test_holdout_labels_do_not_leak_into_model(spark, rough_tables, tmp_path):
    flipped = when(col("sk_id_curr") % 5 == 0, 1 - col("target")).otherwise(
        col("target")
    )
    modified = copy_tables_with_overrides(
        spark, rough_tables, tmp_path / "tables", "application_train", target=flipped
    )
    assert_same_probabilities(
        *(
            models.customer_default_model(spark, tables)
            for tables in (rough_tables, modified)
        )
    )


def test_post_origination_columns_do_not_leak_into_model(spark, rough_tables, tmp_path):
    overrides = dict.fromkeys(
        ["total_pymnt", "total_rec_prncp", "total_rec_int", "recoveries"], lit(0.0)
    )
    modified = copy_tables_with_overrides(
        spark, rough_tables, tmp_path / "tables", "accepted_loans", **overrides
    )
    assert_same_probabilities(
        *(
            models.loan_default_model(spark, tables)
            for tables in (rough_tables, modified)
        )
    )


def test_borrower_segments_are_compact_ordered_and_report_default_rates(
    spark, large_tables, lake
):
    loans = pd.read_parquet(f"{large_tables}/accepted_loans.parquet").dropna(
        subset=["int_rate", "fico_range_low"]
    )
    eligible = loans.query("0 <= dti <= 100 and annual_inc > 0").sort_values(
        ["int_rate", "id"]
    )
    members = eligible.merge(
        models.segment_borrowers(spark, large_tables, lake.root).toPandas(),
        how="left",
        on="id",
    )
    features = members[["int_rate", "fico_range_low", "dti"]].assign(
        income=np.log(members.annual_inc)
    )
    features = (features - features.mean()) / features.std()

    def compute_inertia(cluster_labels):
        return (
            ((features - features.groupby(cluster_labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(members.segment).mean()
    nearest_segment = (
        np.linalg.norm(
            features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        ).argmin(axis=1)
        + 1
    )
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.int_rate.is_monotonic_increasing
    )
    assert np.mean(nearest_segment == members.segment) >= 0.95
    assert compute_inertia(members.segment) < compute_inertia(
        np.arange(len(features)) * 5 // len(features)
    )

    labeled = members.dropna(subset="loan_status")
    default_rates = (
        labeled.loan_status.isin(["Defaulted", "Written off"])
        .groupby(labeled.segment)
        .mean()
    )
    assert np.allclose(members.segment_default_rate, members.segment.map(default_rates))
    profiles = lake.read("diamond/borrower_segments")
    assert_rows(
        profiles.select("segment", "loans"), members.segment.value_counts().items()
    )


@pytest.mark.parametrize(
    "values", [[], [3.0], [1.0, 2.0, 3.0], [0.0, 1.0, 1e2, 1e4, 1e6]]
)
def test_assigns_one_segment_per_distinct_point_up_to_k(spark, values):
    rows = [(value, 0.1) for value in values + values[:1] * 500]
    segments = segment_rows(
        spark.createDataFrame(rows, "x double, same double"), ["x", "same"], k=5
    )
    assert_rows(
        segments.select("x", "segment").distinct(),
        [(x, rank) for rank, x in enumerate(values, 1)],
    )
