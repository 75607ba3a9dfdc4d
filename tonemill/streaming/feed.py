"""Consume incoming files as a stream of micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tonemill.inputs import Inputs, assign_delivery_numbers
from tonemill.operators.relational import aggregate, project, repartition_if_small
from tonemill.session import ROCKSDB_STATE_SETTINGS, default_settings
from tonemill.sources import tables
from tonemill.storage import (
    HadoopPath,
    get_write_metrics,
    escape_glob,
    new_scratch_folder,
    scratch_scope,
    write_table,
)

# Approximate number of batches for a single-file table, so an interruption loses only part of the work.
SINGLE_FILE_SPLIT_COUNT = 3


@dataclass(frozen=True)
class Pacing:
    """Checkpoint, batch size and trigger settings for a streaming query.

    Attributes:
        progress: the streaming checkpoint folder; defaults to ``progress`` in the job's output
            folder.
        files_per_batch: the maximum number of new files per batch, oldest first, regardless of file
            size or backlog.
        interval: the processing-time trigger interval, such as ``"1 minute"``, for a long-running query.
            By default the job processes the available files and returns.
    """

    progress: str | None = None
    files_per_batch: int = 100
    interval: str | None = None

    def progress_in(self, folder: str) -> str:
        """Return the streaming checkpoint folder for a job with the given output folder."""
        return self.progress or f"{folder}/progress"


def consume_table_stream(
    inputs: Inputs,
    table: str,
    folder: str,
    pacing: Pacing,
    handler: Callable[[DataFrame, int], None],
    *,
    whole_files: bool = False,
) -> None:
    """Stream the table's incoming files, calling ``handler`` with each micro-batch and its ID.

    After a failure, the latest batch is replayed with the same ID and rows. Checkpoints created by
    ``handler`` are deleted when its batch ends. Set ``whole_files`` if the result depends on batch
    boundaries; a single-file table is then processed as one batch.
    """
    key = tables.column_names(table)[0]
    stream = _read_table_stream(inputs, table, folder, pacing, whole_files)
    _run_streaming_query(
        stream,
        "append",
        folder,
        pacing,
        lambda batch, batch_id: handler(repartition_if_small(batch, key), batch_id),
    )


def consume_text_stream(
    spark: SparkSession,
    path: str,
    folder: str,
    pacing: Pacing,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Stream a folder of text files like ``consume_table_stream``, with one ``message`` row per line."""
    lines = _create_stream_reader(spark, "message STRING", pacing.files_per_batch).text(
        escape_glob(path)
    )
    _run_streaming_query(lines, "append", folder, pacing, handler)


def consume_comment_stream(
    inputs: Inputs,
    folder: str,
    pacing: Pacing,
    handler: Callable[[DataFrame, DataFrame, int], None],
) -> None:
    """Stream comments like ``consume_table_stream``, allowing for redelivery at any later time.

    ``handler`` receives the deliveries, each with a ``delivery_no``, and the ``comment_id`` values not
    seen in earlier batches. The on-disk state store tracks IDs but no messages. Messages are read
    afterwards, directly from their source files, so they are never shuffled for deduplication.
    """
    spark = inputs.spark
    arrivals = project(
        _read_table_stream(inputs, "comment_feed", folder, pacing, whole_files=False),
        "comment_id",
        file="_metadata.file_path",
        batch_time="current_timestamp()",
    )
    # Unlike dropDuplicates, an aggregation combines duplicates map-side, before the shuffle.
    comment_state = aggregate(
        arrivals,
        ["comment_id"],
        file="min(file)",
        is_new="min(batch_time) = max(batch_time)",
    )

    def process_new_comments(batch: DataFrame, batch_id: int) -> None:
        path = new_scratch_folder(spark, "arrivals")
        files = get_write_metrics(
            write_table(batch.filter("is_new"), path, files="collect_set(file)")
        )["files"]
        source_paths = [escape_glob(unquote(file)) for file in sorted(files)]
        deliveries = spark.read.schema(tables.SCHEMAS["comment_feed"]).parquet(
            *source_paths
        )
        # Read the IDs back in the job's session to restore adaptive query execution, which streaming disables.
        new_ids = spark.read.schema("comment_id BIGINT").parquet(escape_glob(path))
        handler(assign_delivery_numbers(deliveries), new_ids, batch_id)

    _run_streaming_query(comment_state, "update", folder, pacing, process_new_comments)


def _run_streaming_query(
    stream: DataFrame,
    output_mode: str,
    folder: str,
    pacing: Pacing,
    handler: Callable[[DataFrame, int], None],
) -> None:
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            handler(batch, batch_id)

    trigger = (
        {"processingTime": pacing.interval}
        if pacing.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with default_settings(spark, ROCKSDB_STATE_SETTINGS):
        query = writer.option(
            "checkpointLocation", f"{pacing.progress_in(folder)}/stream"
        ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def _create_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # Raise maxFileAge: by default Spark ignores files more than a week older than the newest one.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def _read_table_stream(
    inputs: Inputs, table: str, folder: str, pacing: Pacing, whole_files: bool
) -> DataFrame:
    """Read the table's folder as a stream. A single-file table is first staged, once, as part files."""
    spark = inputs.spark
    path = inputs.locations.path_of(table)
    schema = tables.SCHEMAS[table]
    source_path = HadoopPath(spark, path)
    if source_path.is_folder():
        return _create_stream_reader(spark, schema, pacing.files_per_batch).parquet(
            escape_glob(path)
        )

    staging_path = f"{pacing.progress_in(folder)}/arrivals"
    fingerprint_file = HadoopPath(spark, f"{staging_path}/_origin.json")
    fingerprint = [source_path.size(), source_path.modified_at()]
    if not fingerprint_file.exists():
        # Each input split is copied by its own task, without a shuffle.
        rows = inputs.table(table)
        rows_per_file = math.ceil(rows.count() / SINGLE_FILE_SPLIT_COUNT)
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_path, mode="overwrite"
        )
        fingerprint_file.write_json(fingerprint)
    elif fingerprint_file.read_json() != fingerprint:
        raise ValueError(
            f"{path} has changed since this stream began. Deliver new rows as new files in a folder, "
            "or start again with new output and progress folders."
        )
    file_count = len(HadoopPath(spark, staging_path).glob("part-*"))
    files_per_batch = (
        file_count if whole_files else file_count // SINGLE_FILE_SPLIT_COUNT
    )
    return _create_stream_reader(spark, schema, max(files_per_batch, 1)).parquet(
        escape_glob(staging_path)
    )
