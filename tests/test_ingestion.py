"""Test ingestion of raw deliveries into Bronze via the Python API and the CLI. All input is synthetic."""

import gzip
import zipfile

import pytest

from creditlake import cli, schemas
from creditlake.errors import SchemaError
from creditlake.sources import ingestion
from creditlake.sources.tables import read_table
from tests.support import assert_rows

REJECTED_CSV = (
    "Amount Requested,Application Date,Loan Title,Risk_Score,Debt-To-Income Ratio,Zip Code,State,"
    "Employment Length,Policy Code\n"
    + '1000,2018-03-14,"new roof,\nsoon",N/A,21.4%,005xx,QA,< 1 year,0\n' * 2
)
MEMBERS = {"a.csv": "a", "B.csv": "b"}


def create_archive_source(tmp_path, strict=True, **members):
    with zipfile.ZipFile(tmp_path / "delivery.zip", "w") as archive:
        for name, content in members.items():
            archive.writestr(f"{name}.csv", content)
    return ingestion.ArchiveSource(
        "history", str(tmp_path / "delivery.zip"), MEMBERS, strict
    )


def write_rejected_delivery(tmp_path):
    (tmp_path / "rejected.csv.gz").write_bytes(gzip.compress(REJECTED_CSV.encode()))


def test_rerun_overwrites_bronze_with_readable_table(spark, tmp_path, lake):
    write_rejected_delivery(tmp_path)
    for _run in range(2):
        manifest = ingestion.ingest(
            lake, ingestion.rejected_extract(str(tmp_path / "rejected.csv.gz"))
        )
    assert_rows(
        manifest.select("table_name", "rows"),
        [("bronze/rejected/rejected_applications", 2)],
    )
    bronze_df = read_table(spark, lake.path("bronze"), "rejected_applications")
    assert bronze_df.columns[:2] == ["amount_requested", "application_date"]
    assert_rows(
        bronze_df,
        [
            (
                1000.0,
                "2018-03-14",
                "new roof,\nsoon",
                None,
                "21.4%",
                "005xx",
                "QA",
                "< 1 year",
                0.0,
            )
        ]
        * 2,
    )


def test_file_with_wrong_schema_is_not_published(tmp_path, lake):
    write_rejected_delivery(tmp_path)
    with pytest.raises(SchemaError, match="none of the columns of accepted_loans"):
        ingestion.ingest(
            lake, ingestion.accepted_extract(str(tmp_path / "rejected.csv.gz"))
        )
    assert not lake.exists("bronze")


def test_missing_archive_member_is_reported_and_fails_only_in_strict_mode(
    tmp_path, lake
):
    with pytest.raises(FileNotFoundError, match="lacks B.csv"):
        ingestion.ingest(lake, create_archive_source(tmp_path, a="n\n", notes="x"))
    assert not lake.exists("bronze")
    manifest = ingestion.ingest(
        lake, create_archive_source(tmp_path, strict=False, a="n\n", notes="x")
    )
    assert_rows(manifest.select("table_name", "rows"), [("bronze/history/a", 0)])
    statuses = [("a.csv", "converted"), ("B.csv", "missing"), ("notes.csv", "ignored")]
    assert_rows(lake.read("reports/history_members"), statuses)


def test_unzipped_delivery_uses_archive_member_list(tmp_path, lake):
    folder = tmp_path / "unzipped"
    (folder / "bureau.csv").mkdir(parents=True)
    (folder / "bureau.csv" / "bureau_balance.csv").write_text("in_a_subfolder\n")
    (folder / "POS_CASH_balance.csv").write_text(
        "SK_ID_PREV,CNT_INSTALMENT\n1,12\n2,\n"
    )
    (folder / "notes.csv").write_text("note\n")
    ingestion.ingest(lake, ingestion.credit_folder(str(folder), strict=False))
    bronze_df = lake.read("bronze/credit_archive/pos_cash_balance")
    assert bronze_df.columns == ["sk_id_prev", "cnt_instalment"]
    assert_rows(bronze_df, [(1, 12.0), (2, None)])
    status_counts = (
        lake.read("reports/credit_archive_members").groupBy("status").count()
    )
    assert_rows(status_counts, [("converted", 1), ("ignored", 1), ("missing", 6)])


def test_malformed_member_leaves_all_existing_source_tables_unchanged(tmp_path, lake):
    ingestion.ingest(lake, create_archive_source(tmp_path, a="n\n1\n", B="n\n1\n"))
    with pytest.raises(Exception, match="more fields"):
        ingestion.ingest(
            lake, create_archive_source(tmp_path, a="n\n2\n", B="n\n2,3\n")
        )
    assert_rows(
        lake.read("bronze/history/a").union(lake.read("bronze/history/b")), [(1,), (1,)]
    )


def test_resumed_run_retries_only_failed_sources(tmp_path, lake):
    sources = [
        create_archive_source(tmp_path, a="n\n1\n", B="n\n"),
        ingestion.rejected_extract(str(tmp_path / "rejected.csv.gz")),
    ]

    def ingest_sources(run_id):
        return ingestion.run_ingestion(lake, sources, run_id).select(
            "outcome", "bronze_rows"
        )

    assert_rows(ingest_sources("monday"), [("loaded", 1), ("loaded", 0), ("failed", 0)])
    assert "FileNotFoundError" in lake.read_record("runs/monday/rejected")["error"]
    write_rejected_delivery(tmp_path)
    assert_rows(
        ingest_sources("monday"), [("skipped", 1), ("skipped", 0), ("loaded", 2)]
    )
    assert lake.read_record("runs/monday/rejected")["attempt"] == 2
    assert_rows(
        ingest_sources("tuesday"), [("loaded", 1), ("loaded", 0), ("loaded", 2)]
    )


def test_cli_end_to_end_from_ingestion_to_report(tmp_path, lake, capsys):
    extract_path = str(tmp_path / "rejected.csv.gz")
    ingest_args = [
        "ingest",
        "--lake",
        lake.root,
        "--run-id",
        "first",
        "--rejected",
        extract_path,
    ]
    assert cli.main(ingest_args) == 1
    write_rejected_delivery(tmp_path)
    assert cli.main(ingest_args) == 0
    assert cli.main(["audit", lake.path("manifests/rejected")]) == 0

    publish_args = [
        "run",
        "publish_by_year",
        "--tables",
        lake.path("bronze"),
        "--lake",
        lake.root,
    ]
    assert (
        cli.main(
            [
                *publish_args,
                "--set",
                "corrected_year=2017",
                "--save-as",
                "reports/years",
            ]
        )
        == 0
    )
    assert_rows(lake.read("reports/years"), [("2018", 2, 0, 2000.0)])
    with pytest.raises(SystemExit, match="no option colour"):
        cli.main([*publish_args, "--set", "colour=red"])

    capsys.readouterr()
    cli.main(["profile", extract_path, "--format", "csv", "--key", "State,Zip Code"])
    cli.main(["jobs"])
    stdout = capsys.readouterr().out
    assert "State,Zip Code" in stdout and "customer_features" in stdout


def test_incomplete_delivery_fails_without_changing_bronze_and_can_be_retried(
    tmp_path, lake
):
    def write_and_ingest(value, *members):
        (folder := tmp_path / f"delivery-{value}").mkdir(exist_ok=True)
        for member in members:
            (folder / member).write_text(f"n\n{value}\n")
        return cli.main(
            [
                "ingest",
                "--lake",
                lake.root,
                "--run-id",
                f"run-{value}",
                "--unzipped",
                str(folder),
            ]
        )

    def read_bronze():
        return lake.spark.read.parquet(lake.path("bronze"), recursiveFileLookup=True)

    assert write_and_ingest(1, *schemas.ARCHIVE_MEMBERS) == 0
    assert write_and_ingest(2, *schemas.ARCHIVE_MEMBERS.keys() - {"bureau.csv"}) == 1
    assert set(lake.read_record("runs/run-2/credit_archive")["tables"].values()) == {
        "failed"
    }
    status_counts = (
        lake.read("reports/credit_archive_members").groupBy("status").count()
    )
    assert_rows(status_counts, [("withheld", 6), ("missing", 1)])
    assert_rows(read_bronze(), [(1,)] * 7)
    assert write_and_ingest(2, "bureau.csv") == 0
    assert_rows(read_bronze(), [(2,)] * 7)


def test_partial_load_reports_missing_table_and_is_retried_on_resume(tmp_path, lake):
    def ingest_archive(**members):
        report = ingestion.run_ingestion(
            lake, [create_archive_source(tmp_path, strict=False, **members)], "monday"
        )
        return report.select("table_name", "outcome")

    assert_rows(ingest_archive(a="n\n1\n"), [("a", "loaded"), ("b", "absent")])
    assert_rows(
        ingest_archive(a="n\n1\n", B="n\n1\n"), [("a", "loaded"), ("b", "loaded")]
    )
