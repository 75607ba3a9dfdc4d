"""I/O for multi-member compressed files in shared storage, which tasks write in full and read by byte range."""

import gzip
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

from pyarrow import NativeFile, fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tonemill.storage import HadoopPath

# Columns that identify a member's file and byte range.
LOCATION_COLUMNS = ["file", "offset", "length"]
LOCATION_SCHEMA = "file STRING, offset BIGINT, length BIGINT"

_gzip_member = partial(gzip.compress, compresslevel=3, mtime=0)


def resolve_task_uri(spark: SparkSession, folder: str) -> str:
    """Resolve a Spark folder path to an absolute URI that Arrow can open from any task."""
    return quote(
        re.sub("^s3[an]:", "s3:", HadoopPath(spark, folder).qualified()), safe="/:@"
    )


def open_file(uri: str) -> NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


def read_file(uri: str) -> bytes:
    """Read the entire contents of a file."""
    with open_file(uri) as file:
        return file.read()


def write_file(uri: str, content: bytes) -> None:
    """Write ``content`` to a file, creating its parent directory if needed."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(path, compression=None) as file:
        file.write(content)


class MemberWriter:
    """Appends separately compressed members to files in a folder, rolling over at ``file_bytes``.

    Every file starts with ``header``. File names sort by partition ID and then by write order, and end in
    a UUID. A failed, retried or speculative task therefore never overwrites another attempt's file, and
    only files referenced by a table that Spark has committed are ever read.
    """

    def __init__(
        self,
        folder: str,
        suffix: str,
        file_bytes: int,
        compress: Callable[[bytes], bytes] = _gzip_member,
        header: bytes = b"",
    ):
        self._store, self._folder = fs.FileSystem.from_uri(folder)
        self._suffix = suffix
        self._file_bytes = file_bytes
        self._compress, self._header = compress, header
        self._name = self._stream = None
        self._file_count = 0

    def append(self, content: bytes) -> dict[str, str | int]:
        """Write one compressed member and return its location."""
        if self._stream is None or self._stream.tell() >= self._file_bytes:
            self._start_file()
        offset = self._stream.tell()
        self._stream.write(self._compress(content))
        return {
            "file": self._name,
            "offset": offset,
            "length": self._stream.tell() - offset,
        }

    def close(self) -> None:
        if self._stream is not None:
            self._stream.close()

    def _start_file(self) -> None:
        self.close()
        self._name = f"{TaskContext.get().partitionId():08}-{self._file_count:05}-{uuid.uuid4().hex}{self._suffix}"
        self._file_count += 1
        self._store.create_dir(self._folder)
        self._stream = self._store.open_output_stream(
            f"{self._folder}/{self._name}", compression=None
        )
        self._stream.write(self._header)


def read_members(folder: str, rows: Iterable[dict]) -> Iterator[tuple[dict, bytes]]:
    """Yield each row with the decompressed member at its location.

    Consecutive rows that point to the same file or member reuse the open file or decompressed content.
    """
    filesystem, path = fs.FileSystem.from_uri(folder)
    for file_name, file_rows in groupby(rows, itemgetter("file")):
        with filesystem.open_input_file(f"{path}/{file_name}") as file:
            for (length, offset), member_rows in groupby(
                file_rows, itemgetter("length", "offset")
            ):
                content = gzip.decompress(file.read_at(length, offset))
                yield from ((row, content) for row in member_rows)
