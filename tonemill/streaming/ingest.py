"""Streaming ingestion of dump records."""

from pyspark.sql import DataFrame, SparkSession

from tonemill.inputs import Inputs, Source
from tonemill.operators.relational import aggregate
from tonemill.session import run_concurrently
from tonemill.sources import dump
from tonemill.sources.incremental import AppendTable, UpsertTable
from tonemill.storage import resolve_output_folder
from tonemill.streaming.feed import Pacing, consume_table_stream

REVIEW_SCHEMA = """record_id BIGINT, review_pos INT, user_id BIGINT, rating INT, business_id BIGINT,
    message STRING"""
QUARANTINE_SCHEMA = "record_id BIGINT, review_pos INT, reason STRING, content STRING"
DIRECTORY_SCHEMA = """business_id BIGINT, record_id BIGINT, name STRING, category STRING,
    cities STRING, record_count BIGINT, review_count BIGINT"""


def stream_ingest_review_dump(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Ingest incoming dump records, appending reviews and upserting the business directory.

    Maintains the ``reviews``, ``quarantine`` and ``directory`` tables, and returns ``directory``. Business
    attributes come from the record with the highest ``record_id``, regardless of arrival order.
    """
    folder = resolve_output_folder(spark, output)
    reviews = AppendTable(spark, f"{folder}/reviews", REVIEW_SCHEMA)
    quarantine = AppendTable(spark, f"{folder}/quarantine", QUARANTINE_SCHEMA)
    directory = UpsertTable(
        spark, f"{folder}/directory", DIRECTORY_SCHEMA, _merge_directory_entries
    )
    accepted_count = (
        f"bigint(size(filter(reviews, r -> {dump.rejection_reason('r')} IS NULL)))"
    )

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = dump.parse_records(batch).persist()
        entries = dump.directory(parsed, record_count="1L", review_count=accepted_count)
        try:
            run_concurrently(
                batch.sparkSession,
                lambda: reviews.apply(batch_id, dump.accepted_reviews(parsed)),
                lambda: quarantine.apply(batch_id, dump.rejected_rows(parsed)),
                lambda: directory.apply(batch_id, entries),
            )
        finally:
            parsed.unpersist()

    consume_table_stream(
        Inputs(spark, source), "business_dump", folder, pacing, ingest_batch
    )
    return directory.read()


def _merge_directory_entries(entries: DataFrame) -> DataFrame:
    return aggregate(
        entries,
        ["business_id"],
        record_id="max(record_id)",
        name="max_by(name, record_id)",
        category="max_by(category, record_id)",
        cities="max_by(cities, record_id)",
        record_count="sum(record_count)",
        review_count="sum(review_count)",
    )
