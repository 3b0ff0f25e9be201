"""Tests for intermediate table cleanup and checkpoint recovery in pipeline runs, using stub stages."""

import pytest
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from creditlake.sources.lake import Lake
from creditlake.storage import get_shared_folder
from tests.support import assert_rows, to_local_path

RETAINED_IDS = [(1,), (7,), (11,)]


@pytest.fixture
def tables_dir(spark, tmp_path):
    spark.range(12).toDF("doc_id").write.parquet(
        str(tmp_path / "tables" / "documents.parquet")
    )
    return str(tmp_path / "tables")


@pytest.fixture
def started(monkeypatch):
    """Patch in stages that drop multiples of 2, 3 and 5, and return a list recording each started stage's divisor."""
    divisors = []

    def make_filter_stage(divisor):
        def stage(spark, docs, sf_dir):
            divisors.append(divisor)
            return docs.filter(col("doc_id") % divisor != 0)

        return stage

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(f"by_{n}", make_filter_stage(n)) for n in (2, 3, 5)],
    )
    return divisors


def test_run_retains_only_final_table(spark, tables_dir, started):
    shared_dir = to_local_path(get_shared_folder(spark))
    existing_markers = set(shared_dir.rglob("_SUCCESS"))
    assert_rows(corpus_pipeline.run(spark, tables_dir), RETAINED_IDS)
    assert (
        started == [2, 3, 5]
        and len(set(shared_dir.rglob("_SUCCESS")) - existing_markers) == 1
    )


def test_run_resumes_from_failed_stage(
    spark, tables_dir, started, tmp_path, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        return docs.filter(assert_true(col("doc_id") < 5, "the stage fails").isNull())

    output_dir, (first_stage, (stage_name, _), last_stage) = (
        str(tmp_path / "output"),
        corpus_pipeline.STAGES,
    )
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="the stage fails"
    ):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [first_stage, (stage_name, failing_stage), last_stage],
        )
        corpus_pipeline.run_with_checkpoints(spark, tables_dir, output_dir)
    for _run in range(2):
        assert_rows(
            corpus_pipeline.run_with_checkpoints(spark, tables_dir, output_dir)["by_5"],
            RETAINED_IDS,
        )
        assert started == [2, 3, 5]


def test_recomputes_stages_downstream_of_missing_checkpoint(
    spark, tables_dir, started, tmp_path, capsys
):
    Lake(spark, str(tmp_path / "output")).write("by_5", spark.range(100).toDF("doc_id"))
    corpus_pipeline.main(["--tables", tables_dir, "--output", str(tmp_path / "output")])
    assert capsys.readouterr().out.splitlines() == [
        "by_2: 6 rows",
        "by_3: 4 rows",
        "by_5: 3 rows",
    ]
