"""Test reading CSV from uncompressed files, compressed files and ZIP archives. All malformed files are synthetic."""

import bz2
import csv
import gzip
import io
import lzma
import random
import zipfile
from itertools import cycle

import pandas as pd
import pyarrow as pa
import pytest

from creditlake.errors import SchemaError
from creditlake.functions.csv_text import NULL_MARKERS
from creditlake.session import concurrently
from creditlake.sources.archives import (
    list_archives,
    read_archive_members,
    read_zip_csv,
)
from creditlake.sources.csv_files import read_csv, read_exported_csv, write_csv
from creditlake.sources.task_io import iter_csv_chunks
from tests.support import assert_rows


def generate_edge_case_rows(count):
    rng = random.Random(count)
    alphabet = [
        "a",
        " ",
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        "\t",
        "é",
        "😀",
        "#",
        "\0",
    ]

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randint(0, 6))) or None

    return [(generate_text(), index, generate_text()) for index in range(count)]


def to_csv_bytes(rows, line_endings=("\n",)):
    buffer = io.StringIO()
    for row, line_ending in zip(
        [("Loan Title", "no.", "note"), *rows], cycle(line_endings)
    ):
        csv.writer(buffer, lineterminator=line_ending).writerow(row)
    return buffer.getvalue().encode()


def write_file(path, content):
    path.write_bytes(content)
    return str(path)


def write_zip(path, members):
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return str(path)


PARAMETRIZE_LINE_ENDINGS = pytest.mark.parametrize(
    "line_ends", [["\n"], ["\r\n"], ["\n", "\r\n", "\r\n"]], ids=["LF", "CRLF", "mixed"]
)


@PARAMETRIZE_LINE_ENDINGS
@pytest.mark.parametrize("piece_bytes", [1 << 20, 4_000], ids=["whole", "in pieces"])
def test_text_is_preserved_for_uncompressed_gzip_and_zip_input(
    spark, tmp_path, line_ends, piece_bytes
):
    rows = generate_edge_case_rows(3_000)
    content = to_csv_bytes(rows, line_ends).removesuffix(b"\n").removesuffix(b"\r")
    input_paths = {
        "plain": write_file(tmp_path / "loans.csv", content),
        "gzip": write_file(tmp_path / "loans.csv.gz", gzip.compress(content)),
        "zip": write_zip(tmp_path / "loans.zip", {"loans.csv": content}),
    }

    def check_format(file_format):
        options = {
            "scratch_dir": str(tmp_path / file_format),
            "piece_bytes": piece_bytes,
        }
        if file_format == "zip":
            df = read_archive_members(
                list_archives(spark, input_paths[file_format]),
                {"loans.csv": "loans"},
                **options,
            ).tables["loans"]
        else:
            df = read_csv(spark, input_paths[file_format], **options)
        assert df.dtypes == [
            ("Loan Title", "string"),
            ("no.", "bigint"),
            ("note", "string"),
        ]
        assert (len(list((tmp_path / file_format).rglob("pieces/part-*"))) > 5) == (
            piece_bytes < len(content)
        )
        assert_rows(df, rows)
        assert df.count() == len(rows)

    concurrently(spark, check_format, input_paths)


def test_large_uncompressed_file_loads_with_default_arguments(spark, tmp_path):
    content = b"id,note,amount\n" + b"".join(
        b'%d,"a\n%b",999\r\n' % (n, b"x" * 200) for n in range(70_000)
    )
    df = read_csv(spark, write_file(tmp_path / "large.csv", content))
    assert len(content) > 14_000_000 and [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "string",
        "bigint",
    ]
    assert_rows(
        df.selectExpr("count(DISTINCT id)", "max(length(note))", "min(amount)"),
        [(70_000, 202, 999)],
    )


def test_chunked_read_supports_all_compression_codecs(spark, tmp_path):
    rows = generate_edge_case_rows(300)
    codecs = {
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "xz": lzma.compress,
        "zst": lambda b: pa.compress(b, "zstd"),
    }
    for extension, compress in codecs.items():
        write_file(tmp_path / f"loans.csv.{extension}", compress(to_csv_bytes(rows)))
    assert_rows(read_csv(spark, str(tmp_path), piece_bytes=2_000), rows * len(codecs))


def test_read_fails_on_invalid_utf8(spark, tmp_path):
    with pytest.raises(Exception, match="can't decode byte 0xe9"):
        read_csv(
            spark, write_file(tmp_path / "latin.csv", "title\ncafé\n".encode("latin-1"))
        )


@PARAMETRIZE_LINE_ENDINGS
def test_uncompressed_file_without_multiline_fields_is_read_in_place(
    spark, tmp_path, line_ends
):
    rows = [('a,"b"', index, None) for index in range(500)]
    path = write_file(tmp_path / "plain.csv", to_csv_bytes(rows, line_ends))
    column_types = {"Loan Title": "string", "no.": "long", "note": "string"}
    df = read_csv(spark, path, column_types, piece_bytes=100, multi_line=False)
    assert df.inputFiles() == [f"file://{path}"]
    assert_rows(df, rows)


@pytest.mark.parametrize("piece_bytes", [1, 7, 100])
def test_chunks_contain_complete_records(piece_bytes):
    content = (
        b"\n"
        + to_csv_bytes(generate_edge_case_rows(200))
        + b'a 5" nail,200,x\n"two\nlines",201,y'
    )

    def parse_records(data):
        return [
            row for row in csv.reader(io.StringIO(data.decode(), newline="")) if row
        ]

    header, *expected = parse_records(content)
    chunks = [
        parse_records(chunk)
        for chunk in iter_csv_chunks(io.BytesIO(content), piece_bytes)
    ]
    assert all(chunk[0] == header for chunk in chunks)
    assert [row for chunk in chunks for row in chunk[1:]] == expected


def test_inferred_types_and_values_match_pandas(spark, tmp_path):
    lines = ["whole,gappy,nothing,day,trailer,real,huge,coded"]
    lines += [
        f'{n},{n or ""},"{marker}",2016-03-{n + 1:02d},{n},{n}e-1,{2**63 - 1 - n},XNA'
        for n, marker in enumerate(NULL_MARKERS)
    ]
    path = write_file(
        tmp_path / "table.csv",
        "\n".join([*lines, "-1,+2,,x,Total,-inf,0, NA"]).encode(),
    )
    df = read_csv(spark, path)
    expected = pd.read_csv(path)
    pandas_to_spark_types = {"int64": "bigint", "float64": "double", "object": "string"}
    assert df.dtypes == [
        (name, pandas_to_spark_types[str(dtype)])
        for name, dtype in expected.dtypes.items()
    ]
    assert_rows(
        df,
        expected.astype(object).where(expected.notna(), None).itertuples(index=False),
    )


def test_numeric_formats_are_parsed_and_last_row_widens_column_type(spark, tmp_path):
    float_literals = [
        "+1e3",
        ".5",
        "5.",
        "-Infinity",
        "+INF",
        "1e999",
        "1e-999",
        str(2**63),
    ]
    lines = [
        "whole,real,late",
        *(f"+007,{literal},1" for literal in float_literals),
        *["-0,0,1"] * 25_000,
        "1,0,x",
    ]
    df = read_csv(
        spark, write_file(tmp_path / "numbers.csv", "\n".join(lines).encode())
    ).distinct()
    assert_rows(
        df,
        {
            *((7, float(literal), "1") for literal in float_literals),
            (0, 0.0, "1"),
            (1, 0.0, "x"),
        },
    )


def test_short_records_are_padded_and_bom_is_skipped(spark, tmp_path):
    df = read_csv(
        spark,
        write_file(tmp_path / "t.csv", "﻿id,amount\n1,2\n\nEnd of export\n".encode()),
    )
    assert df.columns == ["id", "amount"]
    assert_rows(df, [("1", 2.0), ("End of export", None)])


@pytest.mark.parametrize(
    ("second_file", "message"),
    [
        (b"id,amount\n1,2,3\n", "more fields than its header"),
        (b"id,amount\n1,many\n", "not a double: many"),
        (b"amount,id\n1,2\n", "FAILED_READ_FILE"),
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, second_file, message):
    write_file(tmp_path / "a.csv", b"id,amount\n1,2\n")
    write_file(tmp_path / "b.csv", second_file)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), {"id": "long", "amount": "double"}).collect()


@pytest.mark.parametrize("piece_bytes", [1 << 20, 50_000], ids=["whole", "in pieces"])
def test_read_fails_on_truncated_gzip(spark, tmp_path, piece_bytes):
    content = gzip.compress(to_csv_bytes(generate_edge_case_rows(30_000)))
    path = write_file(tmp_path / "cut.csv.gz", content[: len(content) // 2])
    with pytest.raises(Exception, match="FAILED_READ_FILE|end-of-stream"):
        read_csv(spark, path, piece_bytes=piece_bytes).collect()


def test_invalid_input_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_csv(spark, str(tmp_path / "absent.csv.gz"))
    with pytest.raises(ValueError, match="empty file"):
        read_csv(spark, write_file(tmp_path / "empty.csv", b""))
    with pytest.raises(SchemaError, match="twice"):
        read_csv(spark, write_file(tmp_path / "twice.csv", b"id,ID\n1,2\n"))
    with pytest.raises(FileNotFoundError):
        read_zip_csv(spark, str(tmp_path / "absent.zip"), "a.csv")
    with pytest.raises(ValueError, match="not a file"):
        read_zip_csv(spark, str(tmp_path), "a.csv")


def test_archives_produce_one_table_per_requested_member(spark, tmp_path):
    rows = generate_edge_case_rows(400)
    write_zip(
        tmp_path / "part 1.zip",
        {"loans.csv": to_csv_bytes(rows[:300]), "notes.csv": "x", "old/cards.csv": "x"},
    )
    write_zip(
        tmp_path / "part 2.zip",
        {"loans.csv": to_csv_bytes(rows[300:]), "bare.csv": "a,b", "LOANS.csv": "x"},
    )
    member_to_table = {"loans.csv": "loans", "cards.csv": "cards", "bare.csv": "bare"}
    tables, missing, members_df = read_archive_members(
        list_archives(spark, str(tmp_path / "*.zip")),
        member_to_table,
        piece_bytes=1_000,
    )
    assert list(tables) == ["loans", "bare"] and missing == ["cards.csv"]
    assert_rows(tables["loans"], rows)
    assert (
        tables["bare"].dtypes == [("a", "double"), ("b", "double")]
        and tables["bare"].isEmpty()
    )
    ignored = [
        (name, "ignored") for name in ("notes.csv", "old/cards.csv", "LOANS.csv")
    ]
    assert_rows(
        members_df,
        [
            ("loans.csv", "converted"),
            ("bare.csv", "converted"),
            ("cards.csv", "missing"),
            *ignored,
        ],
    )


def test_single_zip_member_is_read_with_declared_types(spark, tmp_path):
    path = write_zip(tmp_path / "one.zip", {"a.csv": "zip,n\n005,1\n"})
    assert_rows(read_zip_csv(spark, path, "a.csv", {"zip": "string"}), [("005", 1)])


def test_csv_export_round_trip_is_lossless(spark, tmp_path):
    rows = [*generate_edge_case_rows(2_000), ("N/A", -1, "null")]
    df = spark.createDataFrame(rows, "title string, number long, note string")
    write_csv(df, str(tmp_path / "export"))
    assert_rows(read_exported_csv(spark, str(tmp_path / "export"), df.schema), rows)
