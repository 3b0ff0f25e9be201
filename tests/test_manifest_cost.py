"""Test that manifest path decoding scales with file count rather than row count."""

import zipfile

import pytest
from pyspark.sql.functions import udf

from creditlake.sources import ingestion, manifests
from creditlake.sources.listing import decoded_path
from tests.support import assert_rows

ROWS = 2_000
CSV = "id\n" + "".join(f"{number}\r\n" for number in range(ROWS))
MEMBERS = {"loans.csv": "loans", "cards.csv": "cards"}


@pytest.fixture
def decodings(spark, monkeypatch):
    """Return an accumulator that counts path decoding calls made while building a manifest."""
    call_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_calls(uri):
        call_count.add(1)
        return uri

    monkeypatch.setattr(
        manifests, "decoded_path", lambda uri: decoded_path(count_calls(uri))
    )
    return call_count


def test_paths_are_decoded_per_file_and_not_per_row(spark, lake, decodings):
    with lake.release() as release:
        release.write("numbers", spark.range(ROWS, numPartitions=2))
        manifests.stage_manifest(release, "numbers", ["numbers"])
    assert_rows(
        lake.read("manifests/numbers").select("table_name", "rows"),
        [("numbers", ROWS // 2)] * 2,
    )
    assert 0 < decodings.value < 20


def test_folder_ingestion_does_not_decode_paths_per_row(lake, tmp_path, decodings):
    for member in MEMBERS:
        (tmp_path / member).write_bytes(CSV.encode())
    manifest = ingestion.ingest(
        lake, ingestion.ArchiveSource("folder", str(tmp_path), MEMBERS, unpacked=True)
    )
    expected = [("bronze/folder/loans", ROWS), ("bronze/folder/cards", ROWS)]
    assert_rows(manifest.groupBy("table_name").sum("rows"), expected)
    assert 0 < decodings.value < 40


def test_archive_ingestion_does_not_decode_paths_per_row(lake, tmp_path, decodings):
    with zipfile.ZipFile(tmp_path / "delivery.zip", "w") as archive:
        for member in MEMBERS:
            archive.writestr(member, CSV)
    manifest = ingestion.ingest(
        lake, ingestion.ArchiveSource("zip", archive.filename, MEMBERS)
    )
    expected = [("bronze/zip/loans", ROWS), ("bronze/zip/cards", ROWS)]
    assert_rows(manifest.groupBy("table_name").sum("rows"), expected)
    assert 0 < decodings.value < 40
