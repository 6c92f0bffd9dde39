"""Steps with no Spark built-in: decompressing a zip member and splitting multi-line CSV at record boundaries.

These functions run on the executors. They take rows that hold either a file's ``content`` or its ``path``, and stream
the file in blocks of bounded size, regardless of the file size. All further processing happens in the JVM.
"""

import hashlib
import io
import re
import sys
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from placesieve.sources.merged_csv import FIELDS_PATTERN
from placesieve.task_storage import resolve_arrow_path

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20

_SINGLE_RECORD_RE = re.compile(rf"{FIELDS_PATTERN}\n?".encode())
_COMPLETE_RECORDS_RE = re.compile(rf"(?:{FIELDS_PATTERN}\n)*+".encode())


class StorageError(Exception):
    """A read from storage failed. This does not imply a corrupt file, so the task fails and is retried."""


def flat_map_files(
    files_df: DataFrame,
    unpack_fn: Callable[[dict], Iterator[dict]],
    added_schema: StructType,
) -> DataFrame:
    """Flat-map ``unpack_fn`` over files. Output rows have the file's identifying columns, then ``added_schema``."""
    schema = StructType([*files_df.drop("content", "path").schema, *added_schema])
    arrow_schema = to_arrow_schema(schema)

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, buffered_size = [], 0
            for file_row in batch.to_pylist():
                for row in unpack_fn(file_row):
                    rows.append(file_row | row)
                    buffered_size += len(row.get("text", ""))
                    if buffered_size >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_size = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(unpack_batches, schema)


class _StorageFileWrapper(io.RawIOBase):
    """Raises :class:`StorageError` on storage failures, since decompressors raise ``OSError`` for corrupt data."""

    def __init__(self, uri: str) -> None:
        self._uri, self._position = uri, 0
        with self._fetching():
            file_system, path = resolve_arrow_path(uri)
            self._file = file_system.open_input_file(path)
            self._size = self._file.size()

    @contextmanager
    def _fetching(self) -> Iterator[None]:
        try:
            yield
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"cannot read {self._uri}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        with self._fetching():
            data = self._file.read_at(
                min(len(buffer), self._size - self._position), self._position
            )
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


def _open(file_row: dict) -> BinaryIO:
    if "path" in file_row:
        return io.BufferedReader(_StorageFileWrapper(file_row["path"]), BLOCK_BYTES)
    return io.BytesIO(file_row["content"])


def unpack_archive(archive: dict) -> Iterator[dict]:
    """Yield the archive's dump as ``text`` blocks of complete lines, with ``first_line_no``, ``lines`` and ``bytes``.

    Corruption may not be detected until the checksum is verified at the end. A final row with a ``rejection``
    invalidates all preceding blocks.
    """
    line_no = 1
    member = f"{archive['file_name']}.json"
    try:
        with _open(archive) as file, zipfile.ZipFile(file) as zip_file, zip_file.open(
            member
        ) as dump:
            while block := dump.read(BLOCK_BYTES) + dump.readline():
                sizes = {
                    "lines": block.count(b"\n") + (not block.endswith(b"\n")),
                    "bytes": len(block),
                }
                yield {
                    "first_line_no": line_no,
                    "text": block.decode(errors="replace"),
                    **sizes,
                }
                line_no += sizes["lines"]
    except (StorageError, MemoryError):
        raise
    except Exception as error:
        # Catch broadly because each decompressor raises different exceptions for corrupt data.
        yield {
            "rejection": "no_member" if isinstance(error, KeyError) else "unreadable",
            "text": repr(error),
        }


def examine_archive(archive: dict) -> Iterator[dict]:
    """Yield one row with the archive's ``digest`` and ``status`` and its dump's ``member_bytes`` and ``line_count``."""
    with _open(archive) as file:
        digest = hashlib.file_digest(file, "sha256").hexdigest()
    member_bytes = line_count = 0
    for block in unpack_archive(archive):
        if "rejection" in block:
            yield {"digest": digest, "status": block["rejection"]}
            return
        member_bytes = member_bytes + block["bytes"]
        line_count = line_count + block["lines"]
    yield {
        "digest": digest,
        "status": "ok" if member_bytes else "empty",
        "member_bytes": member_bytes,
        "line_count": line_count,
    }


def _iter_record_blocks(file: BinaryIO) -> Iterator[bytes]:
    """Yield one or more blocks, split at record boundaries using the same pattern as the CSV parser."""
    buffer = file.read(BLOCK_BYTES)
    while chunk := file.read(max(BLOCK_BYTES, len(buffer) // 2)):
        if end := _COMPLETE_RECORDS_RE.match(buffer).end():
            yield buffer[:end]
        buffer = buffer[end:] + chunk
    yield buffer


def cut_csv(saved: dict) -> Iterator[dict]:
    """Split a CSV file into ``text`` blocks of complete records, numbered by ``seq``, each starting with the header."""
    header = b""
    with _open(saved) as file:
        for seq, block in enumerate(_iter_record_blocks(file)):
            yield {"seq": seq, "text": (header + block).decode(errors="replace")}
            header = header or _SINGLE_RECORD_RE.match(block)[0]
