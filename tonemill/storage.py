"""Storage for tables, reports and scratch data on any Hadoop-compatible file system."""

import json
import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tonemill.functions.sizes import estimate_table_bytes
from tonemill.functions.sql import quoted

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_PUBLISH_MARKER = "_PUBLISHED"

_scoped_scratch_folders: ContextVar[list[str] | None] = ContextVar(
    "scratch folders", default=None
)
_write_metrics: WeakKeyDictionary[DataFrame, Mapping[str, Any]] = WeakKeyDictionary()


class HadoopPath:
    """A file or folder accessed through the Hadoop file system for its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._new_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, so equivalent paths compare equal."""
        return self._files.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match the glob pattern."""
        statuses = self._files.globStatus(
            self._new_path(escape_glob(self._path.toString()), pattern)
        )
        return [status.getPath().toString() for status in statuses or []]

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders created by this run."""
        self._files.delete(self._path, True)

    def read_json(self) -> Any:
        stream = self._files.open(self._path)
        try:
            content = getattr(self._jvm, "org.apache.commons.io.IOUtils").toByteArray(
                stream
            )
        finally:
            stream.close()
        return json.loads(content)

    def write_json(self, value: Any) -> None:
        stream = self._files.create(self._path, True)
        try:
            stream.write(json.dumps(value, indent=2, ensure_ascii=False).encode())
        finally:
            stream.close()


class VersionedFolder:
    """A folder of numbered versions that gives readers a complete snapshot while the next is written.

    A version is published once its marker file exists. Of the versions created by this run, the last
    two are retained.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._made: list[str] = []

    def current(self) -> str | None:
        """Return the folder of the latest published version, or None if there is none."""
        version = self._latest()
        return None if version < 0 else f"{self._path}/version={version}"

    @contextmanager
    def next_version(self) -> Iterator[str]:
        """Yield the folder for the next version, and publish it if the block succeeds."""
        version = self._latest() + 1
        folder = f"{self._path}/version={version}"
        yield folder
        HadoopPath(self._spark, f"{folder}/{_PUBLISH_MARKER}").write_json(version)
        self._made.append(folder)
        if len(self._made) > 2:
            HadoopPath(self._spark, self._made.pop(0)).remove()

    def _latest(self) -> int:
        markers = HadoopPath(self._spark, self._path).glob(
            f"version=*/{_PUBLISH_MARKER}"
        )
        return max(
            (int(marker.split("/")[-2].removeprefix("version=")) for marker in markers),
            default=-1,
        )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark readers treat every path as a glob pattern."""
    return re.sub(r"[\\\[\]{}*?]", r"\\\g<0>", path)


def new_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a new folder that every executor can reach, below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        root = _local_scratch_root()
    path = (
        f"{root.rstrip('/')}/tonemill-{sc.applicationId}/{purpose}-{uuid.uuid4().hex}"
    )
    if (scratch_folders := _scoped_scratch_folders.get()) is not None:
        scratch_folders.append(path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders created in the block, invalidating DataFrames backed by them."""
    scratch_folders = []
    token = _scoped_scratch_folders.set(scratch_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for path in scratch_folders:
            HadoopPath(spark, path).remove()


@cache
def _local_scratch_root() -> str:
    return tempfile.mkdtemp(prefix="tonemill-")


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output folder, defaulting to a new scratch folder."""
    return output.rstrip("/") if output else new_scratch_folder(spark, "output")


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = (), **figures: str
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back.

    Row count, estimated size and the SQL aggregates in ``figures`` are observed during the write;
    see ``get_write_metrics``.
    """
    observation = Observation()
    metric_exprs = {
        "row_count": "count(*)",
        "row_bytes": estimate_table_bytes(rows.schema),
        **figures,
    }
    observed = rows.observe(
        observation,
        *(F.expr(f"{expr} AS {name}") for name, expr in metric_exprs.items()),
    )
    writer = observed.write.option("partitionOverwriteMode", "static")
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
    stored = stored.selectExpr(*map(quoted, rows.columns)) if partition_by else stored
    _write_metrics[stored] = observation.get
    return stored


def checkpoint(rows: DataFrame, **figures: str) -> DataFrame:
    """Materialize a DataFrame to shared storage, for plans that read it more than once.

    Unlike a cache, the table survives executor loss and gives downstream joins accurate size statistics.
    """
    return write_table(
        rows, new_scratch_folder(rows.sparkSession, "checkpoint"), **figures
    )


def get_write_metrics(table: DataFrame) -> Mapping[str, Any]:
    """Return ``row_count``, ``row_bytes`` and any custom write metrics, without running a Spark job.

    Only the exact DataFrame returned by ``write_table`` has metrics. For any other, even a filtered
    copy, the result is empty.
    """
    return _write_metrics.get(table, {})


def write_report(rows: DataFrame, path: str) -> None:
    """Overwrite the report at ``path`` as JSON Lines, which is both human- and machine-readable."""
    rows.write.json(path, mode="overwrite", ignoreNullFields=False)
