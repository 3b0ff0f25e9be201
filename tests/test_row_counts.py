"""Tests for Parquet footer row counts in manifests and run reports. All input, including corrupt files, is synthetic."""

import shutil

import pyarrow.parquet as pq
import pytest

from creditlake.sources import ingestion
from creditlake.sources.lake import Lake
from creditlake.sources.manifests import stage_manifest
from tests.support import assert_rows, to_local_path, count_scanned_rows
from tests.test_ingestion import create_archive_source

ROWS = 5_000
NUMBERS_CSV = "n\n" + "".join(f"{number}\n" for number in range(ROWS))


def ingest_and_collect_outcomes(lake, source, run_id="monday"):
    return [
        (row.outcome, row.bronze_rows)
        for row in ingestion.run_ingestion(lake, [source], run_id).collect()
    ]


def test_manifest_counts_rows_without_scanning_tables(spark, lake):
    with lake.release() as release:
        release.write("numbers", spark.range(ROWS, numPartitions=2))
        assert (
            count_scanned_rows(
                spark, lambda: stage_manifest(release, "numbers", ["numbers"])
            )
            < 100
        )
    assert_rows(
        lake.read("manifests/numbers").select("rows", "file_status"),
        [(ROWS // 2, "ok")] * 2,
    )


def test_run_report_counts_rows_without_scanning_bronze(spark, tmp_path, lake):
    source = create_archive_source(tmp_path, a=NUMBERS_CSV, B=NUMBERS_CSV)
    assert ingest_and_collect_outcomes(lake, source) == [("loaded", ROWS)] * 2
    assert (
        count_scanned_rows(spark, lambda: ingest_and_collect_outcomes(lake, source))
        < 100
    )


def test_row_counts_handle_nulls_duplicates_multiline_records_and_empty_tables(
    tmp_path, lake
):
    source = create_archive_source(
        tmp_path, a='id,text\n1,x\n1,x\n,\nNA,"two\nlines"\ntrailer\n', B="n\n"
    )
    assert ingest_and_collect_outcomes(lake, source) == [("loaded", 5), ("loaded", 0)]
    manifest = lake.read("manifests/history").groupBy("table_name").sum("rows")
    assert_rows(manifest, [("bronze/history/a", 5), ("bronze/history/b", 0)])


def test_reports_existing_row_count_when_table_is_not_overwritten(tmp_path, lake):
    assert (
        ingest_and_collect_outcomes(lake, create_archive_source(tmp_path, a="n\n1\n"))
        == [("failed", 0)] * 2
    )
    assert ingest_and_collect_outcomes(
        lake, create_archive_source(tmp_path, a="n\n1\n", B="n\n1\n2\n")
    ) == [("loaded", 1), ("loaded", 2)]
    assert ingest_and_collect_outcomes(
        lake, create_archive_source(tmp_path, a=NUMBERS_CSV), "tuesday"
    ) == [("failed", 1), ("failed", 2)]
    assert ingest_and_collect_outcomes(
        lake, create_archive_source(tmp_path, strict=False, a=NUMBERS_CSV), "tuesday"
    ) == [("loaded", ROWS), ("absent", 2)]


def test_resumed_run_counts_rows_in_files_currently_visible_to_spark(
    spark, tmp_path, lake
):
    source = create_archive_source(tmp_path, a="n\n1\n2\n", B="n\n1\n")
    ingest_and_collect_outcomes(lake, source)
    table_dir = to_local_path(lake.path("bronze/history/a"))
    (part_file,) = table_dir.glob("part-*")
    shutil.copy(part_file, table_dir / "copy 100%.parquet")
    (table_dir / "empty.parquet").touch()
    pq.read_metadata(part_file).write_metadata_file(table_dir / "_metadata")
    lake.storage.move(lake.path("bronze/history/b"), lake.path("set_aside"))
    assert lake.read("bronze/history/a").count() == 4
    assert ingest_and_collect_outcomes(Lake(spark, lake.root), source) == [
        ("skipped", 4),
        ("skipped", 0),
    ]


def test_reports_row_count_for_cached_table(tmp_path, lake):
    source = create_archive_source(tmp_path, a="n\n1\n2\n", B="n\n1\n")
    ingest_and_collect_outcomes(lake, source)
    cached_df = lake.read("bronze/history/a").cache()
    try:
        assert ingest_and_collect_outcomes(lake, source) == [
            ("skipped", 2),
            ("skipped", 1),
        ]
    finally:
        cached_df.unpersist()


def test_truncated_parquet_file_aborts_release(spark, lake):
    with pytest.raises(
        Exception, match="(?i)footer|FAILED_READ_FILE"
    ), lake.release() as release:
        release.write("numbers", spark.range(10, numPartitions=1))
        (part_file,) = to_local_path(release.stage("numbers")).glob("part-*")
        part_file.write_bytes(part_file.read_bytes()[:-20])
        stage_manifest(release, "numbers", ["numbers"])
    assert not lake.exists("numbers")
