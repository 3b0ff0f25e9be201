"""Test atomic publishing, idempotent upserts and manifest accuracy."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit

from creditlake.errors import ReconciliationError
from creditlake.operators.quality import require_equal
from creditlake.plans import landing
from creditlake.sources.exports import export
from creditlake.sources.keyed import KeyedTable
from creditlake.sources.lake import Lake
from creditlake.sources.manifests import audit_files, stage_manifest
from creditlake.storage import (
    get_shared_folder,
    materialise_as_parquet,
    temporary_tables,
)
from tests.support import assert_rows, to_local_path


def test_overwriting_table_from_itself_archives_previous_version(spark, lake):
    original_df = lake.write("silver/numbers", spark.range(3))
    assert_rows(
        lake.write("silver/numbers", original_df.select(col("id").cast("string"))),
        [("0",), ("1",), ("2",)],
    )
    (archived_path,) = to_local_path(lake.path("_history")).glob("*/silver/numbers")
    assert_rows(spark.read.parquet(str(archived_path)), [(0,), (1,), (2,)])


@pytest.mark.parametrize("already_published", [False, True])
def test_failed_check_rolls_back_release(spark, lake, already_published):
    lake.write("old", spark.range(1))
    with pytest.raises(ReconciliationError), lake.release() as release:
        release.write_all({"old": spark.range(5), "new": spark.range(5)})
        release.write_record("runs/done", {})
        rows_written = sum(release.row_counts().values())
        if already_published:
            release.publish()
        require_equal("rows", 11, rows_written)
    assert_rows(lake.read("old"), [(0,)])
    assert not lake.exists("new") and lake.read_record("runs/done") is None
    assert lake.storage.names_in(lake.path("_staging")) == []


def test_write_split_treats_null_condition_as_false_and_writes_empty_tables(
    spark, lake
):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "n int")
    with lake.release() as release:
        release.write_split(df, col("n") > 0, "good", "bad")
        release.write_split(df, lit(True), "all", "none")
        staged_counts = release.row_counts()
    assert staged_counts == {"good": 1, "bad": 2, "all": 3, "none": 0}
    assert {
        name: Lake(spark, lake.root).read(name).count() for name in staged_counts
    } == staged_counts


def test_temporary_tables_are_deleted_on_exit_and_materialised_tables_persist(spark):
    with temporary_tables(spark) as write_temp_table:
        temp_df = write_temp_table(spark.range(3))
        result = materialise_as_parquet(temp_df)
    assert not any(to_local_path(file).exists() for file in temp_df.inputFiles())
    assert result.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def create_stub_session(master, checkpoint_dir):
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda _: None,
        )
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        get_shared_folder(create_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert Path(get_shared_folder(create_stub_session("local[2]", None))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(create_stub_session("yarn", None))


@pytest.mark.parametrize(
    "range_bytes", [1 << 20, 600], ids=["one range", "many ranges"]
)
def test_upserts_are_idempotent_across_replays_and_compaction(spark, lake, range_bytes):
    table, expected = (
        KeyedTable(
            lake, "totals", ["key"], nullable_keys=True, range_bytes=range_bytes
        ),
        {},
    )
    for batch_id, keys in enumerate(
        [["a", None], [None, "b"], [], ["a", None], ["b"], ["b", "c"]]
    ):
        increments_df = spark.createDataFrame(
            [(key, batch_id + 1) for key in keys], "key string, total long"
        )
        expected |= {key: expected.get(key, 0) + batch_id + 1 for key in keys}
        for _attempt in range(2):
            with lake.release() as release:
                table.accumulate(release, increments_df, batch_id)
        assert_rows(table.read(), expected.items())
    assert len(table.runs()) < table.next_batch_id() == 6


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, lake):
    table = KeyedTable(lake, "totals", ["id"], range_bytes=20_000)
    with lake.release() as release:
        table.upsert(release, spark.range(50_000).withColumn("total", col("id")), 0)
    (initial_run,) = table.runs()
    assert initial_run.ranges >= 16

    for batch_id in range(1, 11):
        single_key_df = spark.range(batch_id, batch_id + 1, numPartitions=1).withColumn(
            "total", -col("id")
        )
        scanned_files = table.rows_matching(
            single_key_df, ["id"], batch_id
        ).inputFiles()
        assert sum("/0000000000/" in file for file in scanned_files) == 1
        with lake.release() as release:
            table.accumulate(release, single_key_df, batch_id)
    assert table.runs()[0] == initial_run and len(table.runs()) <= 6
    assert lake.storage.total_bytes(lake.path("totals")) < 1.1 * initial_run.size
    assert_rows(
        table.read().selectExpr("count(*)", "count_if(total = 0)"), [(50_000, 11)]
    )


def test_concurrent_writes_preserve_publish_order(spark, lake):
    names = [f"table_{number}" for number in range(8)]
    with lake.release() as release:
        release.write_all(dict.fromkeys(names, spark.range(1, numPartitions=1)))
        assert list(release.waiting) == names


def test_audit_distinguishes_empty_and_missing_files(spark, tmp_path):
    (tmp_path / "good file.csv").write_text("é\n", encoding="utf-8")
    (tmp_path / "empty.csv").touch()

    def create_manifest(*names):
        return spark.createDataFrame(
            [(name, f"file:{tmp_path}/{name}") for name in names],
            "name string, path string",
        )

    audit_df = audit_files(
        create_manifest("good file.csv", "empty.csv", "absent.csv")
    ).drop("path")
    assert_rows(
        audit_df,
        [
            ("good file.csv", 3, "ok"),
            ("empty.csv", 0, "empty"),
            ("absent.csv", None, "missing"),
        ],
    )
    audit_files(create_manifest("good file.csv"), strict=True)
    with pytest.raises(ValueError, match="1 file.* is empty"):
        audit_files(create_manifest("good file.csv", "empty.csv"), strict=True)
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        audit_files(create_manifest("empty.csv", "absent.csv"), strict=True)
    with pytest.raises(Exception, match="File name too long"):
        audit_files(create_manifest("x" * 5_000)).collect()


def test_zero_byte_file_aborts_release_before_any_rename(spark, lake, monkeypatch):
    monkeypatch.setattr(
        lake.storage,
        "move",
        lambda source, target: pytest.fail(f"{target} became visible"),
    )
    with pytest.raises(ValueError, match="parquet is empty"), lake.release() as release:
        release.write("numbers", spark.range(10, numPartitions=2))
        next(to_local_path(release.stage("numbers")).glob("part-*")).write_bytes(b"")
        stage_manifest(release, "numbers", ["numbers"])
    assert not lake.exists("numbers")


def test_overwriting_year_partition_leaves_other_partitions_unchanged(
    spark, rough_tables, lake
):
    report = landing.publish_by_year(spark, rough_tables, lake.root)
    replaced_partitions = to_local_path(lake.path("_history")).glob(
        "*/published/rejected_applications/*"
    )
    assert [folder.name for folder in replaced_partitions] == ["application_year=2018"]
    manifest = lake.read("manifests/published/rejected_applications").collect()
    file_sizes = {
        path: path.stat().st_size
        for path in to_local_path(lake.path("published")).rglob("part-*.parquet")
    }
    assert {
        to_local_path(entry.path): entry.size_bytes for entry in manifest
    } == file_sizes
    assert sum(entry.rows for entry in manifest) == sum(
        row.row_count for row in report.collect()
    )


def test_export_overwrites_previous_output_and_is_consistent_across_formats(
    spark, lake
):
    export(lake, "titles", spark.range(9))
    titles_df = spark.createDataFrame(
        [(1, ""), (2, "N/A"), (3, ' a,"b"\r\n')], "id long, title string"
    )
    for exported_df in export(lake, "titles", titles_df).values():
        assert_rows(exported_df, [(1, None), (2, "N/A"), (3, ' a,"b"\r\n')])
    with pytest.raises(ValueError, match="xlsx"):
        export(lake, "titles", titles_df, ["xlsx"])


def test_quarantined_records_keep_their_raw_text(spark, rough_tables, lake):
    landing.load_deliveries_with_quarantine(spark, rough_tables, lake.root)
    quarantined_df = lake.read("quarantine/deliveries").filter("file_id = 1004")
    assert_rows(
        quarantined_df.select("record_no", "verdict", "raw_record"),
        [
            (1, "bad_number", '"a ""b"",\r\nc",1d,,'),
            (2, "bad_number", "lone\rreturn, 7,1234567890123456789,-3"),
            (4, "bad_field_count", ","),
        ],
    )
