"""Decompress and parse archived CSV files, which Spark has no built-in function for.

This module runs in executor tasks. It imports nothing from the package and is serialized with the task, so executors
do not need the package installed.
"""

from __future__ import annotations

import csv
import gzip
import io
import itertools
import lzma
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Callable, Iterator, Sequence
from typing import IO, Any

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]
Record = list[str]
Columns = dict[str, Sequence[Any]]
ChunkFormatter = Callable[[Record, list[Record]], Columns]

RECORDS_PER_CHUNK = 5_000

# Errors raised while opening, decompressing, decoding or parsing a corrupt file. The bytes are already in memory, so
# none of these can be a transient I/O error.
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    csv.Error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# `csv` treats a lone CR as a record terminator. Mask it with an unpaired surrogate, which cannot occur in valid UTF-8.
_LONE_CR, _MASK = re.compile(r"\r(?!\n)"), "\ud800"


class _UnreadableFileError(Exception):
    """Raised when a file cannot be read completely. The message is the file's status."""


def decode(
    files: Batches,
    schema: pa.Schema,
    layout: ChunkFormatter | None,
    required: Sequence[str] | None,
) -> Batches:
    """Parse batches of (file name, content) rows into Arrow record batches using `parse_file_in_chunks`.

    The first output column holds the file name. Columns missing from a chunk are filled with nulls.
    """
    for names, contents in (batch.columns for batch in files):
        for name, content in zip(names.to_pylist(), contents, strict=True):
            for chunk in parse_file_in_chunks(name, content.as_py(), layout, required):
                n_rows = len(next(iter(chunk.values())))
                columns = [
                    chunk.get(column.name) or pa.nulls(n_rows, column.type)
                    for column in schema
                ]
                yield pa.record_batch([[name] * n_rows, *columns[1:]], schema=schema)


def parse_file_in_chunks(
    name: str,
    content: bytes,
    layout: ChunkFormatter | None,
    required: Sequence[str] | None,
) -> Iterator[Columns]:
    """Parse a file in one pass, yielding chunks formatted by `layout`, then a final row with `status` and `n_records`.

    Corruption may only be detected at the end of the file, so the chunks are valid only if the final status is "loaded".
    If `required` is given, the header must contain those columns and no record may have more fields than the header.
    Otherwise, the header is skipped without validation.
    """
    n_records = 0
    try:
        for header, chunk in _iter_chunks(name, content):
            if required is not None and max(map(len, chunk), default=0) > len(header):
                raise _UnreadableFileError("bad_member")
            n_records += len(chunk)
            if layout:
                yield layout(header, chunk)
        status = "loaded" if set(required or ()) <= set(header) else "missing_column"
    except _UnreadableFileError as exc:
        status, n_records = str(exc), 0
    yield {"status": [status], "n_records": [n_records]}


def by_name(header: Record, chunk: list[Record], names: Sequence[str]) -> Columns:
    """Format a chunk as one row per record, selecting the columns in `names`. Missing columns are null."""
    columns = _records_to_columns(header, chunk)
    return {name: columns.get(name, [None] * len(chunk)) for name in names}


def by_column(header: Record, chunk: list[Record]) -> Columns:
    """Format a chunk as one row per header column, with its name in `column_name` and its values in `fields`."""
    columns = _records_to_columns(header, chunk)
    return {"column_name": list(columns), "fields": list(columns.values())}


def by_position(header: Record, chunk: list[Record]) -> Columns:
    """Format a chunk as one row per record, with all its values in a `fields` array."""
    return {"fields": chunk}


def _records_to_columns(header: Record, chunk: list[Record]) -> Columns:
    """Transpose records into columns, padding short records with nulls. For duplicate column names, keep the first."""
    return {
        column[0]: column[1:]
        for column in reversed(list(itertools.zip_longest(header, *chunk)))
    }


def _iter_chunks(name: str, content: bytes) -> Iterator[tuple[Record, list[Record]]]:
    """Yield (header, chunk) pairs. A header-only file yields one empty chunk."""
    try:
        records = _iter_csv_records(_open_decompressed(name, content))
        header, n_records = next(records, None), RECORDS_PER_CHUNK
        if header is None:
            raise csv.Error("there is no header")
        while n_records == RECORDS_PER_CHUNK:
            chunk = list(itertools.islice(records, RECORDS_PER_CHUNK))
            n_records = len(chunk)
            yield header, chunk
    except _CORRUPT_FILE_ERRORS as exc:
        raise _UnreadableFileError("bad_member") from exc


def _open_decompressed(name: str, content: bytes) -> IO[bytes]:
    """Open a plain, gzip or ZIP file. For a ZIP file, open the member named after the archive without `.zip`."""
    buffer = io.BytesIO(content)
    if not name.endswith(".zip"):
        return gzip.open(buffer) if name.endswith(".gz") else buffer
    try:
        archive = zipfile.ZipFile(buffer)
    except _CORRUPT_FILE_ERRORS as exc:
        raise _UnreadableFileError("corrupt") from exc
    member = name.rpartition("/")[2].removesuffix(".zip")
    if member not in archive.namelist():
        raise _UnreadableFileError("no_member")
    return archive.open(member)


def _iter_csv_records(stream: IO[bytes]) -> Iterator[Record]:
    """Yield CSV records terminated by LF or CRLF, skipping blank lines."""
    csv.field_size_limit(2**31 - 1)
    # Append a sentinel line to detect unclosed quotes: it is parsed as its own record only if all quotes are closed.
    sentinel, n_masked = uuid.uuid4().hex, 0

    def iter_masked_lines() -> Iterator[str]:
        nonlocal n_masked
        for line in io.TextIOWrapper(stream, encoding="utf-8-sig", newline="\n"):
            if "\r" in line:
                line, n_replaced = _LONE_CR.subn(_MASK, line)
                n_masked += n_replaced
            yield line
        yield sentinel

    for record in filter(None, csv.reader(iter_masked_lines())):
        if record[0] == sentinel:
            return
        yield [field.replace(_MASK, "\r") for field in record] if n_masked else record
        n_masked = 0
    raise csv.Error("the text ends inside a quoted field")
