"""Executor-side file I/O for operations that Spark's built-in readers do not support.

Tasks access storage through `pyarrow.fs`. This module is pickled by value with the tasks that use it, so
executors do not need the package installed. It must therefore not import anything else from the package.
"""

import bz2
import codecs
import gzip
import io
import lzma
import os
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from contextlib import ExitStack, contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Decompressors by file extension.
DECOMPRESSORS = {
    ".gz": gzip.open,
    ".bz2": bz2.open,
    ".xz": lzma.open,
    ".zst": lambda file: io.BufferedReader(pa.CompressedInputStream(file, "zstd")),
}

LONGEST_RECORD_BYTES = 1 << 30

_HADOOP_PATH = re.compile(r"(?:([a-zA-Z][\w+.-]*):(?://([^/]*))?)?(.*)", re.DOTALL)

# Matches CSV bytes up to the first unterminated quoted field. An opening quote only counts at the start of a field.
_BALANCED_QUOTES = re.compile(
    rb'(?:[^"]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+'
)
_COMPLETE_RECORDS = re.compile(
    rb'(?:(?:[^"\n]++|(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])")*+\n)*+'
)
_QUOTED_FIELD = re.compile(rb'("(?<![^,\n]")(?:[^"]++|"")*+")')


class FileSystemResolver:
    """Resolves Hadoop-style paths to Arrow file systems, caching one connection per scheme and authority."""

    def __init__(self):
        self._stores = {"file": (fs.LocalFileSystem(), "")}

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, uri_path = _HADOOP_PATH.fullmatch(path).groups()
        if scheme in (None, "file"):
            return self._stores["file"][0], uri_path
        root_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        if root_uri not in self._stores:
            self._stores[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, base_path = self._stores[root_uri]
        return filesystem, base_path.rstrip("/") + uri_path

    def file_size(self, path: str) -> int | None:
        """Return the file size in bytes, or None if there is no such file. Other storage errors propagate."""
        filesystem, fs_path = self.resolve(path)
        info = filesystem.get_file_info(fs_path)
        return info.size if info.is_file else None

    def member_sizes(self, path: str) -> dict[str, int]:
        """Return the uncompressed size of each file in a ZIP archive, reading only its central directory."""
        filesystem, fs_path = self.resolve(path)
        with filesystem.open_input_file(fs_path) as file, zipfile.ZipFile(
            file
        ) as archive:
            members = [member for member in archive.infolist() if not member.is_dir()]
        sizes = {member.filename: member.file_size for member in members}
        if len(sizes) < len(members):
            raise ValueError(f"{path} holds two members of the same name")
        return sizes

    def file_sizes(self, folder: str) -> dict[str, int]:
        """Return the size of each file directly in a folder. As in Hadoop, skip names starting with `.` or `_`."""
        filesystem, fs_path = self.resolve(folder)
        entries = filesystem.get_file_info(fs.FileSelector(fs_path))
        return {
            entry.base_name: entry.size
            for entry in entries
            if entry.is_file and entry.base_name[0] not in "._"
        }

    @contextmanager
    def open_content(self, path: str, member: str | None = None) -> Iterator[BinaryIO]:
        """Open a ZIP member, compressed file or plain file as a stream of uncompressed bytes."""
        filesystem, fs_path = self.resolve(path)
        with ExitStack() as stack:
            stream = stack.enter_context(filesystem.open_input_file(fs_path))
            if member is not None:
                stream = stack.enter_context(
                    stack.enter_context(zipfile.ZipFile(stream)).open(member)
                )
            else:
                stream = stack.enter_context(
                    DECOMPRESSORS.get(os.path.splitext(path)[1], io.BufferedReader)(
                        stream
                    )
                )
            yield stream


def iter_csv_chunks(stream: BinaryIO, piece_bytes: int) -> Iterator[bytes]:
    """Split a CSV stream into chunks that each contain the stream's header and only complete records.

    Any mix of LF and CRLF record terminators is normalised to LF. Raises on invalid UTF-8.
    """
    header = _read_header_line(stream)
    remainder = b""
    chunk_count = 0
    while block := stream.read(piece_bytes):
        data = b"".join((header, remainder, block))
        end = max(_find_last_record_end(data), len(header))
        remainder = data[end:]
        if end > len(header):
            chunk_count += 1
            yield _normalise_line_endings(data[:end])
        else:
            _validate_record_length(len(remainder))
    if remainder or not chunk_count:
        yield _normalise_line_endings(header + remainder + b"\n")


def read_csv_header(stream: BinaryIO) -> str:
    """Return the header line that `iter_csv_chunks` emits, without its line ending. Empty if the stream is empty."""
    return (
        _normalise_line_endings(_read_header_line(stream) + b"\n")
        .partition(b"\n")[0]
        .decode()
    )


def probe_section(
    file: BinaryIO, offset: int, length: int
) -> tuple[int, int | None, int | None]:
    """Scan the lines of an uncompressed CSV file that start within `length` bytes after `offset`.

    Returns their end offset (0 if there are no lines) and two candidates for the last record boundary (None if absent):
    the first assumes that the lines start at a record boundary, the second that they start inside a quoted field.
    """
    file.seek(0)
    _read_header_line(file)
    header_end = file.tell()
    start, stop = (
        _seek_line_start(file, pos) if pos > header_end else header_end
        for pos in (offset, offset + length)
    )
    file.seek(start)
    lines = file.read(stop - start)
    candidate_ends = _find_last_record_end(lines), (
        _find_last_record_end(b'"' + lines) - 1 if b'"' in lines else 0
    )
    return stop if lines else 0, *(
        start + end if end > 0 else None for end in candidate_ends
    )


def find_record_boundaries(
    probes: Iterable[tuple[int, int | None, int | None]],
) -> Iterator[int]:
    """Yield safe split offsets, given `probe_section` results for consecutive sections from the start of a file."""
    last_record_end = last_section_end = 0
    for section_end, unquoted_end, quoted_end in probes:
        if (
            end := unquoted_end if last_record_end == last_section_end else quoted_end
        ) is not None:
            yield (last_record_end := end)
        last_section_end = section_end or last_section_end
        _validate_record_length(last_section_end - last_record_end)


def read_csv_chunk(file: BinaryIO, start: int, end: int | None) -> bytes:
    """Read an uncompressed file between two offsets from `find_record_boundaries`, or to EOF if `end` is None.

    The chunk has the same format as those from `iter_csv_chunks`.
    """
    file.seek(0)
    header = _read_header_line(file)
    start = file.seek(max(start, file.tell()))
    return _normalise_line_endings(
        header + (file.read() + b"\n" if end is None else file.read(end - start))
    )


def _read_header_line(stream: BinaryIO) -> bytes:
    header = stream.readline().removeprefix(codecs.BOM_UTF8)
    while header in (b"\n", b"\r\n"):
        header = stream.readline()
    return header


def _seek_line_start(file: BinaryIO, offset: int) -> int:
    file.seek(offset - 1)
    file.readline()
    return file.tell()


def _validate_record_length(partial_record_bytes: int) -> None:
    if partial_record_bytes > LONGEST_RECORD_BYTES:
        raise ValueError(
            "a CSV record does not end; the file probably has an unclosed quote"
        )


def _normalise_line_endings(records: bytes) -> bytes:
    if not records.isascii():
        records.decode()
    if b"\r" not in records:
        return records
    parts = _QUOTED_FIELD.split(records)
    parts[::2] = [unquoted.replace(b"\r\n", b"\n") for unquoted in parts[::2]]
    return b"".join(parts)


def _find_last_record_end(data: bytes) -> int:
    """Return the offset after the last line break outside a quoted field, or 0 if there is none."""
    end = data.rfind(b"\n") + 1
    if b'"' not in data or _BALANCED_QUOTES.match(data, 0, end).end() == end:
        return end
    return _COMPLETE_RECORDS.match(data).end()
