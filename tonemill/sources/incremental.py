"""Incremental Parquet tables with idempotent, exactly-once writes of numbered batches.

Each batch is written to a folder named after its number and depends only on earlier batches. Replaying
it, as a stream does after a crash, overwrites that folder with the same rows. Folders without
Spark's ``_SUCCESS`` marker are ignored, so readers never see a partial batch.

Folders superseded by two later snapshots are deleted, but only by the run that wrote them.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tonemill.settings import REWRITE_BYTES
from tonemill.storage import HadoopPath, escape_glob

_MAX_PENDING_BATCHES = 200
_MAX_PENDING_RATIO = 0.5


class _TablePart(NamedTuple):
    batch_no: int
    is_snapshot: bool
    path: str


class IncrementalTable(ABC):
    """A table at ``path`` with a declared schema, stored as its latest snapshot (if any) plus later deltas."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._written: list[_TablePart] = []

    @abstractmethod
    def apply(self, batch_no: int, df: DataFrame) -> None:
        """Apply the next batch, numbered from 0, or replay the latest one."""

    def is_empty(self) -> bool:
        """Return True if no batch has been committed yet."""
        return not self._finished()

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch."""
        return self._read(self._live_parts(before))

    def number_for(self, source: DataFrame, *, may_recur: bool) -> int:
        """Assign a batch number to the source rows when there is no stream to provide one.

        A digest of the rows is stored with each number. Rows matching the latest batch reuse its number
        and any others get the next, so a batch never overwrites a different one. Rows matching an
        older batch raise ``ValueError`` unless ``may_recur`` is set.
        """
        digest = source.selectExpr(
            "concat(count(*), ' ', nvl(sum(CAST(xxhash64(*) AS DECIMAL(28))), 0))"
        ).first()[0]
        latest = max((part.batch_no for part in self._finished()), default=-1)
        digest_files = [
            HadoopPath(self._spark, f"{self._path}/sources/{batch_no}.json")
            for batch_no in range(latest + 2)
        ]
        matching_batches = [
            batch_no
            for batch_no, file in enumerate(digest_files[:-1])
            if file.exists() and file.read_json() == digest
        ]
        if latest in matching_batches:
            return latest
        if matching_batches and not may_recur:
            raise ValueError(
                f"{self._path} already holds these rows, as batch {matching_batches[0]}."
            )
        digest_files[-1].write_json(digest)
        return latest + 1

    def _write(self, kind: str, batch_no: int, df: DataFrame) -> None:
        latest = max(
            (part.batch_no for part in self._written[-1:] or self._finished()),
            default=-1,
        )
        if batch_no not in (latest, latest + 1):
            raise ValueError(
                f"{self._path} expects batch {latest + 1}, not {batch_no}. "
                "A stream's output and progress folders must be kept, or started anew, together."
            )
        part = _TablePart(
            batch_no, kind == "snapshots", f"{self._path}/{kind}/batch={batch_no}"
        )
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(part.path, mode="overwrite")
        if part.is_snapshot:
            self._remove_obsolete(batch_no)
        self._written.append(part)

    def _remove_obsolete(self, batch_no: int) -> None:
        """Delete obsolete parts, keeping the previous snapshot and its deltas so this batch can be replayed."""
        snapshots = [
            p.batch_no for p in self._written if p.is_snapshot and p.batch_no < batch_no
        ]
        while snapshots and self._written[0].batch_no < snapshots[-1]:
            HadoopPath(self._spark, self._written.pop(0).path).remove()

    def _finished(self) -> list[_TablePart]:
        parts = []
        for marker in HadoopPath(self._spark, self._path).glob("*/batch=*/_SUCCESS"):
            *_, kind, batch_folder, _ = marker.split("/")
            batch_no = int(batch_folder.removeprefix("batch="))
            parts.append(
                _TablePart(
                    batch_no, kind == "snapshots", marker.removesuffix("/_SUCCESS")
                )
            )
        return sorted(parts)

    def _live_parts(self, before: int | None) -> list[_TablePart]:
        """Return the latest snapshot, if any, and the deltas after it."""
        parts = [p for p in self._finished() if before is None or p.batch_no < before]
        return parts[
            max((i for i, part in enumerate(parts) if part.is_snapshot), default=0) :
        ]

    def _read(self, parts: list[_TablePart]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(escape_glob(part.path) for part in parts)
        )


class AppendTable(IncrementalTable):
    """An append-only table that stores each batch under ``changes/batch=N``."""

    def apply(self, batch_no: int, df: DataFrame) -> None:
        self._write("changes", batch_no, df)


class SnapshotTable(IncrementalTable):
    """A table that each batch replaces with a full snapshot under ``snapshots/batch=N``."""

    def apply(self, batch_no: int, df: DataFrame) -> None:
        self._write("snapshots", batch_no, df)


class UpsertTable(IncrementalTable):
    """A table that upserts each batch, usually keeping one row per key.

    ``merge`` must reduce any mix of new rows and its own earlier output to table rows. While the table
    is small, every batch rewrites it under ``snapshots/batch=N``. Once it is large, a batch stores
    only its merged delta. Deltas are merged on read and compacted when they reach half the snapshot's
    size, so the amortised cost per batch scales with the batch size rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, schema)
        self._merge = merge

    def apply(self, batch_no: int, df: DataFrame) -> None:
        existing_parts = self._live_parts(batch_no)
        should_rewrite = not existing_parts or self._is_worth_rewriting(existing_parts)
        # Put the stored side first, even if it is empty, so the plan runs in the table's session. A stream's
        # session has adaptive query execution disabled and would write one file per shuffle partition.
        combined = self._read(existing_parts if should_rewrite else []).unionByName(
            df, allowMissingColumns=True
        )
        self._write(
            "snapshots" if should_rewrite else "changes",
            batch_no,
            self._merge(combined),
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state before the given batch, merging any pending deltas."""
        parts = self._live_parts(before)
        return self._merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def _is_worth_rewriting(self, parts: list[_TablePart]) -> bool:
        snapshot_size, *delta_sizes = (
            HadoopPath(self._spark, part.path).size() for part in parts
        )
        return (
            snapshot_size <= REWRITE_BYTES.of(self._spark)
            or sum(delta_sizes) >= snapshot_size * _MAX_PENDING_RATIO
            or len(delta_sizes) >= _MAX_PENDING_BATCHES
        )
