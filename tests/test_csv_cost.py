"""Test parallel splitting and columnar parsing of large CSV inputs. All malformed data is synthetic."""

import gzip
import io
import random
import re

import pytest

from creditlake.errors import SchemaError
from creditlake.operators.profiling import control_totals
from creditlake.session import session_defaults
from creditlake.sources import csv_files, task_io
from creditlake.sources.archives import list_archives, list_folder, read_archive_members
from creditlake.sources.task_io import (
    read_csv_chunk,
    iter_csv_chunks,
    probe_section,
    find_record_boundaries,
)
from creditlake.sources.unpack import split_uncompressed_csv, split_csv_streams
from tests.support import assert_rows, get_physical_plan, count_scanned_rows
from tests.test_csv_files import (
    to_csv_bytes,
    generate_edge_case_rows,
    write_file,
    write_zip,
)

ROWS = [
    (f'a "{number}",\r\nb', number, None if number % 3 else "é")
    for number in range(2_000)
]


@pytest.fixture
def no_reading_by_row(monkeypatch):
    monkeypatch.setattr(
        csv_files,
        "_fields",
        lambda *_, **__: pytest.fail("regular CSV was read row by row"),
    )


def read_folder(spark, folder, content, **options):
    write_file(folder / "loans.csv", content)
    return read_archive_members(
        list_folder(spark, str(folder)), {"loans.csv": "loans"}, **options
    ).tables["loans"]


def split_by_sections(content, section_bytes):
    stream = io.BytesIO(content)
    boundaries = [
        0,
        *find_record_boundaries(
            probe_section(stream, offset, section_bytes)
            for offset in range(0, len(content) - section_bytes, section_bytes)
        ),
        None,
    ]
    return [
        read_csv_chunk(stream, start, end)
        for start, end in zip(boundaries, boundaries[1:])
    ]


def test_folder_input_uses_columnar_parsing_without_staging_chunks(
    spark, tmp_path, no_reading_by_row
):
    scratch_dir = tmp_path / "scratch"
    df = read_folder(
        spark,
        tmp_path,
        to_csv_bytes(ROWS, ["\n", "\r\n"]),
        scratch_dir=str(scratch_dir),
        piece_bytes=2_000,
    )
    assert_rows(df, ROWS)
    assert not list(scratch_dir.rglob("pieces"))


def test_uncompressed_file_is_split_across_tasks(spark, tmp_path):
    content = to_csv_bytes(ROWS)
    chunks = split_uncompressed_csv(
        spark,
        write_file(tmp_path / "loans.csv", content),
        len(content),
        piece_bytes=2_000,
    )
    assert chunks.rows.count() == len(content) // 2_000 + 1
    assert chunks.rows.rdd.getNumPartitions() == 8


@pytest.mark.parametrize("length", [1, 2, 5, 17])
def test_split_boundaries_match_sequential_reader(length):
    rng = random.Random(length)
    for _ in range(500):
        content = (
            b"\na,b\r\n"
            + b"".join(rng.choices([b"x", b'"', b'""', b",", b"\n", b"\r\n"], k=40))
            + b"x"
        )
        chunks = split_by_sections(content, length)
        expected = list(iter_csv_chunks(io.BytesIO(content), 1))
        actual = [
            record
            for chunk in [*chunks[:-1], chunks[-1][:-1]]
            for record in iter_csv_chunks(io.BytesIO(chunk), 1)
        ]
        assert actual == expected


def test_unclosed_quote_raises_when_record_size_limit_is_exceeded(monkeypatch):
    monkeypatch.setattr(task_io, "LONGEST_RECORD_BYTES", 100)
    with pytest.raises(ValueError, match="unclosed quote"):
        split_by_sections(b'a,b\n"1,2\n' + b"3,4\n" * 100, 20)


@pytest.mark.parametrize(
    "content",
    [
        to_csv_bytes(generate_edge_case_rows(40))
        + b'"a"b,1,c\n5" nail,2,x\nshort\n \n "q",3,a\rb\n"",4,""\n,,\n#x,5,NA\n"open,6',
        b'only\n1\n""\n \n\n"a\n"\n\t\n#\nNA\n',
    ],
    ids=["ragged and stray", "one column"],
)
def test_columnar_parsing_matches_row_based_parsing(spark, tmp_path, content):
    row_based_df = read_folder(
        spark, tmp_path, content, declared={"loans": {"absent": "string"}}
    )
    columnar_df = read_folder(spark, tmp_path, content, piece_bytes=3)
    assert columnar_df.dtypes == row_based_df.dtypes
    assert_rows(columnar_df, row_based_df.collect())


def test_folder_input_with_extra_fields_or_missing_header_is_rejected(spark, tmp_path):
    with pytest.raises(Exception, match="more fields than its header"):
        read_folder(
            spark, tmp_path, to_csv_bytes(ROWS) + b"a,1,b,c\n", piece_bytes=20_000
        )
    with pytest.raises(SchemaError, match="no CSV header"):
        read_folder(spark, tmp_path, b"")


def test_single_zip_member_uses_parallel_columnar_parsing(
    spark, tmp_path, no_reading_by_row
):
    listing = list_archives(
        spark, write_zip(tmp_path / "a.zip", {"loans.csv": to_csv_bytes(ROWS)})
    )
    scratch_dir = tmp_path / "s"
    contents = read_archive_members(
        listing, {"loans.csv": "loans"}, scratch_dir=str(scratch_dir), piece_bytes=2_000
    )
    assert_rows(contents.tables["loans"], ROWS)
    assert len(list(scratch_dir.rglob("text/part-*"))) > 1


def read_archives(spark, folder, contents, **options):
    for index, content in enumerate(contents):
        write_zip(folder / f"{index}.zip", {"loans.csv": content})
    return read_archive_members(
        list_archives(spark, str(folder / "*.zip")), {"loans.csv": "loans"}, **options
    ).tables["loans"]


def test_multipart_input_is_parsed_without_staging_chunks(
    spark, tmp_path, no_reading_by_row
):
    scratch_dir = tmp_path / "scratch"
    df = read_archives(
        spark,
        tmp_path,
        [to_csv_bytes(ROWS)] * 4,
        scratch_dir=str(scratch_dir),
        piece_bytes=20_000,
    )
    assert_rows(df, ROWS * 4)
    assert not list(scratch_dir.rglob("pieces"))
    assert len(list(scratch_dir.rglob("text/part-*"))) == 4


@pytest.mark.parametrize(
    ("others", "split_bytes"),
    [(ROWS[:5], "128m"), (ROWS, "4k")],
    ids=["uneven", "all large"],
)
def test_skewed_or_oversized_parts_are_split_across_tasks(
    spark, tmp_path, others, split_bytes
):
    scratch_dir = tmp_path / "scratch"
    contents = [to_csv_bytes(ROWS), *[to_csv_bytes(others)] * 3]
    with session_defaults(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        df = read_archives(
            spark, tmp_path, contents, scratch_dir=str(scratch_dir), piece_bytes=20_000
        )
    assert_rows(df, ROWS + others * 3)
    assert len(list(scratch_dir.rglob("pieces/part-*"))) > len(contents)


def test_empty_duplicate_and_ragged_parts_load_into_one_table(spark, tmp_path):
    contents = [
        "",
        "id,note",
        *["\ufeff\r\nid,note\r\n1,x\r\n1,x\r\n,NA\r\n"] * 2,
        'id,note\n2\n3,5" nail',
    ]
    df = read_archives(spark, tmp_path, contents)
    assert df.dtypes == [("id", "double"), ("note", "string")]
    assert_rows(
        df, [*[(1.0, "x")] * 4, *[(None, None)] * 2, (2.0, None), (3.0, '5" nail')]
    )


@pytest.mark.parametrize(
    "start", [b"", b"\n", b"a,b", b"a,b\r", b'\xef\xbb\xbf\r\n\n"a",b\r\n1,2\r\n']
)
def test_header_matches_first_line_of_chunk(start):
    chunk = next(iter_csv_chunks(io.BytesIO(start), 100))
    assert (
        task_io.read_csv_header(io.BytesIO(start)) == chunk.decode().partition("\n")[0]
    )


@pytest.mark.parametrize(("count", "tasks"), [(12, 12), (12, 5), (12, 1), (1_000, 50)])
def test_streams_are_partitioned_evenly_with_single_listing_scan(spark, count, tasks):
    streams_df = spark.range(count, numPartitions=7).selectExpr(
        "string(id) AS path", "string(NULL) AS member"
    )
    partitioned_df = split_csv_streams(streams_df, tasks, count=count).rows
    partitions = []
    assert (
        count_scanned_rows(
            spark, lambda: partitions.extend(partitioned_df.rdd.glom().collect())
        )
        == count
    )
    assert sorted(
        int(stream.path) for partition in partitions for stream in partition
    ) == list(range(count))
    assert (
        len(partitions) == tasks
        and max(map(len, partitions)) - min(map(len, partitions)) <= 1
    )
    assert ("Exchange" in get_physical_plan(partitioned_df)) == (tasks > 1)


def test_large_stream_listing_is_partitioned_in_parallel(spark):
    streams_df = spark.range(35_000, numPartitions=7).selectExpr(
        "string(id) AS path", "string(NULL) AS member"
    )
    chunks = split_csv_streams(streams_df, 9, count=35_000)
    partition_sizes = chunks.rows.rdd.glom().map(len).collect()
    assert chunks.streams.rdd.getNumPartitions() == 4
    assert (
        sum(partition_sizes) == 35_000
        and len(partition_sizes) == 9
        and max(partition_sizes) - min(partition_sizes) <= 4
    )


@pytest.mark.parametrize(
    "piece_bytes", [1 << 20, 500, 1], ids=["one task", "some tasks", "a task each"]
)
def test_distributed_gzip_read_preserves_null_duplicate_and_short_records(
    spark, tmp_path, piece_bytes
):
    records = b'1,x\n1,x\n,\nNA,"two\nlines"\ntrailer\n'
    for index, content in enumerate([records, b"", records, records]):
        write_file(tmp_path / f"{index}.csv.gz", gzip.compress(b"id,note\n" + content))
    df = csv_files.read_csv(
        spark,
        str(tmp_path),
        {"id": "string", "note": "string"},
        piece_bytes=piece_bytes,
    )
    assert_rows(
        df,
        [("1", "x"), ("1", "x"), (None, None), (None, "two\nlines"), ("trailer", None)]
        * 3,
    )


def test_parsed_blocks_are_scanned_once(spark, tmp_path):
    listing = list_archives(
        spark, write_zip(tmp_path / "a.zip", {"loans.csv": to_csv_bytes(ROWS)})
    )
    scratch_dir = tmp_path / "s"
    options = {"scratch_dir": str(scratch_dir), "piece_bytes": 1_000}
    scanned_rows = count_scanned_rows(
        spark, lambda: read_archive_members(listing, {"loans.csv": "loans"}, **options)
    )
    num_chunks, num_blocks = (
        spark.read.parquet(str(scratch_dir / "loans" / name)).count()
        for name in ("pieces", "text")
    )
    assert num_chunks + num_blocks <= scanned_rows < num_chunks + 2 * num_blocks


@pytest.mark.parametrize(
    ("records", "types", "expected"),
    [
        ("", ["double", "double"], []),
        ("1,\n1,\n2,NA\n", ["bigint", "double"], [(1, None), (1, None), (2, None)]),
        ("1\n1\n", ["bigint", "double"], [(1, None), (1, None)]),
        ("1,2\nx\n", ["string", "double"], [("1", 2.0), ("x", None)]),
        ("x,y\n,\n1\n", ["string", "string"], [("x", "y"), (None, None), ("1", None)]),
    ],
    ids=[
        "no record",
        "nulls and repeats",
        "only irregular",
        "irregular is wider",
        "regular is wider",
    ],
)
def test_schema_inference_covers_regular_and_irregular_chunks(
    spark, tmp_path, records, types, expected
):
    listing = list_archives(
        spark, write_zip(tmp_path / "a.zip", {"loans.csv": f"id,note\n{records}"})
    )
    df = read_archive_members(listing, {"loans.csv": "loans"}, piece_bytes=1).tables[
        "loans"
    ]
    assert [dtype for _, dtype in df.dtypes] == types
    assert_rows(df, expected)


def test_members_with_same_name_require_matching_headers(spark, tmp_path):
    write_zip(tmp_path / "a.zip", {"loans.csv": "id,amount\n1,2\n"})
    write_zip(tmp_path / "b.zip", {"loans.csv": "amount,id\n1,2\n"})
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_archive_members(
            list_archives(spark, str(tmp_path / "*.zip")), {"loans.csv": "loans"}
        )


def test_control_totals_batches_wide_table_and_scans_each_column_once(spark, lake):
    wide_df = lake.write(
        "wide",
        spark.range(4).selectExpr(
            *(f"nullif(id, 1) * -{n} AS c{n}" for n in range(60))
        ),
    )
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]", get_physical_plan(control_totals(wide_df))
    )
    assert sorted(len(scan.split(",")) for scan in scans) == [12, 16, 16, 16]
    assert_rows(
        control_totals(wide_df), [(f"c{n}", "long", 4, 1, 5.0 * n) for n in range(60)]
    )
