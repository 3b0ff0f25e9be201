"""Test that streaming output is independent of batching, restarts and batch replays."""

import shutil
from contextlib import contextmanager
from datetime import date, datetime

import pytest

from creditlake import cli
from creditlake.sources.lake import Lake
from creditlake.streaming import (
    customer_arrears,
    file_ingest,
    loan_state,
    monthly_rejections,
)
from creditlake.streaming.runner import read_parquet_stream
from tests.support import assert_rows, to_local_path


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Return a helper that appends input rows and runs a job from its checkpoint.

    With `crash`, the first attempt fails after publishing and the job is restarted.
    """

    def run_batch(job, schema, rows, crash=False):
        input_dir = str(tmp_path / "inbox")
        df = spark.createDataFrame(rows, schema)
        df.coalesce(1).write.parquet(input_dir, mode="append")
        if crash:
            with pytest.raises(Exception, match="stopped after publishing"):
                job.start(
                    read_parquet_stream(spark, input_dir, df.schema),
                    CrashingLake(spark, lake.root),
                ).awaitTermination()
        restarted_lake = Lake(spark, lake.root)
        job.start(
            read_parquet_stream(spark, input_dir, df.schema), restarted_lake
        ).awaitTermination()
        return job.read(restarted_lake)

    return run_batch


class CrashingLake(Lake):
    """Lake that forces a replay by failing after a batch is published but before Spark commits it."""

    @contextmanager
    def release(self):
        with super().release() as release:
            yield release
        raise RuntimeError("stopped after publishing")


def test_each_file_is_ingested_exactly_once(feed, lake):
    def run_batch(*files, crash=False):
        return feed(file_ingest, "file_id long, csv_text string", list(files), crash)

    csv_text = 'Loan Title,Amount Requested\n"car,\nused",100\nN/A,see note\nragged\n'
    assert_rows(
        run_batch((1, csv_text), (2, None), (3, "Loan Title\n")), [(1, 2, 1, 100.0)]
    )
    expected = [(1, 2, 1, 100.0), (4, 2, 1, 100.0), (5, 1, 0, None)]
    assert_rows(run_batch((4, csv_text), (5, "State\r\nQA"), crash=True), expected)
    assert_rows(
        lake.read(file_ingest.QUARANTINE_TABLE).select("file_id", "raw_record"),
        [(1, "ragged"), (4, "ragged")],
    )


def test_stream_fails_to_start_when_tables_exist_without_checkpoint(
    spark, feed, lake, tmp_path
):
    feed(file_ingest, "file_id long, csv_text string", [(1, "State\nQA")])
    restored_root = shutil.copytree(
        to_local_path(lake.root),
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("_checkpoints"),
    )
    with pytest.raises(FileNotFoundError, match="count rows twice"):
        file_ingest.start(
            file_ingest.read_delivery_stream(spark, str(tmp_path / "inbox")),
            Lake(spark, str(restored_root)),
        )


def test_csv_files_are_ingested_once_from_directory(lake, tmp_path):
    input_dir = tmp_path / "in box"
    input_dir.mkdir()
    for new_files in (["a.csv"], [], ["b c.csv", "ignored.txt"]):
        for name in new_files:
            (input_dir / name).write_text("Amount Requested\n5\n")
        cli.main(
            ["stream", "file_ingest", "--inbox", str(input_dir), "--lake", lake.root]
        )
    assert_rows(
        file_ingest.read(lake),
        [(f"file:{input_dir}/{name}", 1, 0, 5.0) for name in ("a.csv", "b c.csv")],
    )


def test_backlog_processing_respects_files_per_batch_limit(lake, tmp_path):
    (input_dir := tmp_path / "backlog").mkdir()
    for name in "abc":
        (input_dir / f"{name}.csv").write_text("Amount Requested\n5\n")
    cli.main(
        [
            "stream",
            "file_ingest",
            "--inbox",
            str(input_dir),
            "--lake",
            lake.root,
            "--files-per-batch",
            "2",
        ]
    )
    assert_rows(
        lake.read(file_ingest.BRONZE_TABLE).groupBy("batch_id").count(),
        [(0, 2), (1, 1)],
    )


def test_monthly_rejections_deduplicates_and_includes_late_rows(feed, lake):
    def run_batch(*rows, crash=False):
        schema = "application_date string, state string, amount_requested double, risk_score double, loan_title string"
        return feed(monthly_rejections, schema, list(rows), crash)

    march_row = ("2018-03-14", None, 100.0, None, None)
    invalid_date_row = ("2018-02-30", "QA", 1.0, 1.0, "x")
    assert_rows(
        run_batch(march_row, march_row, invalid_date_row),
        [(date(2018, 3, 1), None, 1, 100.0, None)],
    )
    run_batch(
        march_row,
        invalid_date_row,
        (*march_row[:4], ""),
        ("2018-03-01", None, 0.0, 600.0, None),
        crash=True,
    )
    result_df = run_batch(
        march_row,
        ("2018-03-01", None, -0.0, 600.0, None),
        ("2009-01-05", "QA", None, None, None),
    )
    assert_rows(
        result_df,
        [
            (date(2018, 3, 1), None, 3, 200.0, 600.0),
            (date(2009, 1, 1), "QA", 1, None, None),
        ],
    )
    assert_rows(
        lake.read(monthly_rejections.QUARANTINE),
        [(*invalid_date_row, "unreadable_date", 0)],
    )


def test_late_correction_does_not_overwrite_newer_state(feed):
    def run_batch(*rows, crash=False):
        schema = "loan_id string, snapshot_date date, loaded_at timestamp_ntz, loan_status string"
        return feed(loan_state, schema, list(rows), crash)

    def make_snapshot_row(loan_id, snapshot_month, loaded_month, status):
        return (
            loan_id,
            date(2018, snapshot_month, 28),
            datetime(2018, loaded_month, 1),
            status,
        )

    repaid_row = make_snapshot_row("b", 7, 8, "Repaid")
    august_row = make_snapshot_row("a", 8, 9, "Open")
    corrected_row = make_snapshot_row("a", 8, 10, None)
    run_batch(repaid_row, august_row, august_row)
    assert_rows(
        run_batch(make_snapshot_row("a", 7, 12, "Late"), crash=True),
        [august_row, repaid_row],
    )
    assert_rows(run_batch(corrected_row, august_row), [corrected_row, repaid_row])


def test_arrears_track_instalments_across_batches(feed, lake):
    def run_batch(*rows, crash=False):
        schema = """
            sk_id_curr long, sk_id_prev long, num_instalment_version double, num_instalment_number long,
            amt_instalment double, amt_payment double
        """
        return feed(
            customer_arrears,
            schema,
            [(customer_id, 1, 1.0, *rest) for customer_id, *rest in rows],
            crash,
        )

    assert_rows(
        run_batch((7, 1, 0.3, 0.1), (7, 2, 10.0, 50.0)), [(7, 2, 50.1, 2, 1, 0.2)]
    )
    settled_df = run_batch((7, 1, 0.3, 0.2), (8, 1, None, -5.0), crash=True)
    assert_rows(settled_df, [(7, 3, 50.3, 2, 0, 0.0), (8, 1, -5.0, 1, 1, 5.0)])
    increased_instalment_df = run_batch(
        (7, 2, 80.0, 10.0), (7, 2, 80.0, 10.0), (7, 1, None, None)
    )
    assert_rows(
        increased_instalment_df, [(7, 6, 70.3, 2, 1, 10.0), (8, 1, -5.0, 1, 1, 5.0)]
    )
    assert_rows(
        customer_arrears.read_short_instalments(lake),
        [(7, 1, 1.0, 2, 10.0), (8, 1, 1.0, 1, 5.0)],
    )
