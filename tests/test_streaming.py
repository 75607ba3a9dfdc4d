"""Streams that stop or crash and restart with new input must produce the same results as an uninterrupted run."""

import math
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force, sample_data
from tests.support import run_analysis_query, assert_same_rows, expected_rows
from tonemill import Inputs, Locations, Model, Pacing
from tonemill.operators.relational import aggregate, project
from tonemill.sources.incremental import AppendTable, IncrementalTable, UpsertTable
from tonemill.storage import VersionedFolder
from tonemill.streaming import comments, feed, ingest, reviews

FEEDS = {
    "classify_comment_stream": "comment_feed",
    "stream_hourly_polarity": "comment_feed",
    "stream_business_scoreboard": "comment_feed",
    "stream_complaint_bursts": "comment_feed",
    "stream_unknown_stems": "comment_feed",
    "stream_polarity_lexicon": "reviews",
    "stream_model_quality": "reviews",
}


@contextmanager
def crash_after_write(monkeypatch):
    original_write = IncrementalTable._write

    def write_and_crash(*args):
        original_write(*args)
        raise RuntimeError("crash made up for the test")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made up"
    ):
        patch.setattr(IncrementalTable, "_write", write_and_crash)
        yield


@pytest.fixture
def run_with_crash(spark, sample, tmp_path, monkeypatch):
    """Return a runner that streams a table in two batches, crashing and restarting after the first write."""

    def run_job(job, table_name: str):
        input_dir = tmp_path / "arrivals.parquet"
        rows = sample_data.TABLES[table_name]
        source = Locations(sample, {table_name: str(input_dir)})
        output = str(tmp_path / "out")
        pacing = Pacing(progress=str(tmp_path / "progress"), files_per_batch=1)
        sample_data.write_table(input_dir / "first.parquet", table_name, rows[1::2])
        with crash_after_write(monkeypatch):
            job(spark, source, output, pacing=pacing)
        sample_data.write_table(input_dir / "second.parquet", table_name, rows[::2])
        return job(spark, source, output, pacing=pacing)

    return run_job


def test_large_single_file_is_copied_with_one_task_per_split(spark, sample, tmp_path):
    session = spark.newSession()
    path = tmp_path / "reviews.parquet"
    session.conf.set("spark.sql.files.maxPartitionBytes", 2000)
    pq.write_table(pq.read_table(f"{sample}/reviews.parquet"), path, row_group_size=10)
    inputs = Inputs(session, Locations(sample, {"reviews": str(path)}))
    batch_sizes = []
    feed.consume_table_stream(
        inputs,
        "reviews",
        str(tmp_path),
        Pacing(),
        lambda df, _: batch_sizes.append(df.count()),
    )
    task_prefixes = {
        file.name[:10] for file in (tmp_path / "progress" / "arrivals").glob("part-*")
    }
    assert (
        len(task_prefixes) > 5
        and 3 <= len(batch_sizes) <= 4
        and sum(batch_sizes) == len(sample_data.TABLES["reviews"])
    )


def test_byte_order_mark_is_stripped_only_at_file_start(spark, sample, tmp_path):
    (tmp_path / "[1].txt").write_text("\ufeff\ufeffедно\n\ufeffдве\n", "utf-8")
    predictions_df = comments.classify_text_line_stream(
        spark, sample, lines=str(tmp_path)
    )
    assert_same_rows(
        predictions_df.select("message"), [("\ufeffедно",), ("\ufeffдве",)]
    )


def test_streaming_ingest_matches_batch_ingest(spark, run_with_crash, tmp_path):
    directory_df = run_with_crash(ingest.stream_ingest_review_dump, "business_dump")
    records, parse_errors = brute_force.parse_dump(sample_data.TABLES["business_dump"])
    expected = []
    for business_id, latest in brute_force.get_latest_records(
        sample_data.TABLES["business_dump"]
    ).items():
        business_records = [
            record for record in records if record.business_id == business_id
        ]
        counts = len(business_records), len(
            brute_force.flatten_reviews(business_records)
        )
        expected.append(
            (
                business_id,
                latest.record_id,
                latest.name,
                latest.category,
                " ".join(latest.cities),
                *counts,
            )
        )
    assert_same_rows(directory_df, expected)

    reviews_df = AppendTable(
        spark, f"{tmp_path}/out/reviews", ingest.REVIEW_SCHEMA
    ).read()
    assert_same_rows(reviews_df, brute_force.flatten_reviews(records))
    rejected_count = sum(
        not review.is_accepted for record in records for review in record.reviews
    )
    quarantine_df = AppendTable(
        spark, f"{tmp_path}/out/quarantine", ingest.QUARANTINE_SCHEMA
    ).read()
    assert quarantine_df.count() == len(parse_errors) + rejected_count


def test_online_training_resumes_from_stored_weights(
    spark, sample, run_with_crash, tmp_path
):
    result = run_with_crash(reviews.stream_update_classifier, "reviews").collect()
    query = """SELECT id, label, feature_index, feature_value FROM features JOIN verdicts USING (origin, id)
        WHERE origin = 'reviews' AND stem_count > 0 AND label IS NOT NULL"""
    feature_rows = run_analysis_query(sample, query)
    initial_weights = dict(sample_data.TABLES["saved_weights"])
    weights = np.array([initial_weights.get(index, 0.0) for index in range(41)])
    for offset, steps in ((1, (1, 2, 3)), (0, (4, 5, 6))):
        review_ids = {row[0] for row in sample_data.TABLES["reviews"][offset::2]}
        signed_matrix = brute_force.build_signed_matrix(
            [row for row in feature_rows if row[0] in review_ids], 41
        )
        *_, weights = brute_force.descent(
            signed_matrix, weights, (0.01 / math.sqrt(t) for t in steps)
        )

    expected = [
        (index, initial_weights.get(index, 0.0), weight)
        for index, weight in enumerate(weights.tolist())
    ]
    assert_same_rows(
        [(row.feature_index, row.initial_weight, row.weight) for row in result],
        expected,
    )
    assert_same_rows(
        Model.load(spark, f"{tmp_path}/out/model").weights, enumerate(weights.tolist())
    )


def test_restart_without_new_input_is_noop(spark, sample, tmp_path):
    for _ in range(2):
        monthly_quality_df = reviews.stream_model_quality(spark, sample, str(tmp_path))
        assert_same_rows(
            monthly_quality_df, expected_rows(sample, "stream_model_quality")
        )
    assert len(list((tmp_path / "progress" / "stream" / "commits").glob("[0-9]*"))) == 3


def test_restart_rejects_modified_single_file_source(spark, tmp_path):
    rows = sample_data.TABLES["comment_feed"]
    folder = sample_data.write_tables(tmp_path, comment_feed=rows[:50])
    comments.classify_comment_stream(spark, folder, f"{tmp_path}/out")
    assert list(
        (tmp_path / "out" / "progress" / "stream" / "state").rglob("*.changelog")
    ), "ids are not in RocksDB"

    sample_data.write_table(tmp_path / "comment_feed.parquet", "comment_feed", rows)
    with pytest.raises(ValueError, match="has changed"):
        comments.classify_comment_stream(spark, folder, f"{tmp_path}/out")


def test_online_training_matches_for_single_and_multi_file_input(
    spark, sample, tmp_path
):
    for part in range(4):
        sample_data.write_table(
            tmp_path / f"{part}.parquet",
            "reviews",
            sample_data.TABLES["reviews"][part::4],
        )
    multi_file_df = reviews.stream_update_classifier(
        spark, Locations(sample, {"reviews": str(tmp_path)})
    )
    assert_same_rows(
        multi_file_df, reviews.stream_update_classifier(spark, sample).collect()
    )


def test_text_lines_are_scored_exactly_once_after_crash_recovery(
    spark, sample, tmp_path, monkeypatch
):
    predictions = {
        comment_id: rest
        for comment_id, *rest in expected_rows(sample, "classify_comments")
    }
    expected = [
        (
            (message or "").replace("\r", " ").replace("\n", " "),
            *predictions[comment_id],
        )
        for comment_id, _, message, *_ in sample_data.TABLES["comment_feed"]
    ]

    def write_and_classify(filename: str, rows: list[tuple]):
        (tmp_path / "lines").mkdir(exist_ok=True)
        (tmp_path / "lines" / filename).write_text(
            "".join(f"{row[0]}\n" for row in rows), "utf-8"
        )
        return comments.classify_text_line_stream(
            spark, sample, f"{tmp_path}/out", lines=f"{tmp_path}/lines"
        )

    with crash_after_write(monkeypatch):
        write_and_classify("first.txt", expected[::2])
    assert_same_rows(write_and_classify("second.txt", expected[1::2]), expected)


def test_readers_see_previous_version_until_publish_completes(spark, tmp_path):
    versioned_folder = VersionedFolder(spark, str(tmp_path))
    for version in range(4):
        with versioned_folder.next_version() as folder:
            assert versioned_folder.current() == (
                f"{tmp_path}/version={version - 1}" if version else None
            )
        assert VersionedFolder(spark, str(tmp_path)).current() == folder
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [
        "version=2",
        "version=3",
    ]


def make_counter_table(session, path: Path) -> UpsertTable:
    schema = "id BIGINT, total BIGINT"
    return UpsertTable(
        session, str(path), schema, lambda df: aggregate(df, ["id"], total="sum(total)")
    )


def make_unit_increments(session, count: int):
    return project(session.range(count), id="xxhash64(id)", total="1L")


def test_small_upserts_do_not_rewrite_large_table(spark_beyond_limits, tmp_path):
    table = make_counter_table(spark_beyond_limits, tmp_path)
    for batch_no, count in enumerate([20_000, 10, 15_000, 10]):
        table.apply(batch_no, make_unit_increments(spark_beyond_limits, count))
    batch_dirs = sorted(
        str(folder.relative_to(tmp_path)) for folder in tmp_path.glob("*/batch=*")
    )
    assert batch_dirs == [
        "changes/batch=1",
        "changes/batch=2",
        "snapshots/batch=0",
        "snapshots/batch=3",
    ]
    assert table.read(before=3).selectExpr("count(*)", "sum(total)").first() == (
        20_000,
        35_010,
    )
    assert table.read().selectExpr("count(*)", "sum(total)").first() == (20_000, 35_020)


def test_read_ignores_uncommitted_batch(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.apply(0, make_unit_increments(spark, 5))
    uncommitted_dir = tmp_path / "snapshots" / "batch=1"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("cut off; made up for the test")
    assert table.read().count() == 5


@pytest.mark.parametrize("stored", [2, 4])
def test_table_rejects_batch_zero_after_checkpoint_loss(spark, tmp_path, stored):
    table = make_counter_table(spark, tmp_path)
    for batch_no in range(stored):
        table.apply(batch_no, make_unit_increments(spark, 5))
    for table_instance in (table, make_counter_table(spark, tmp_path)):
        with pytest.raises(ValueError, match=f"expects batch {stored}, not 0"):
            table_instance.apply(0, make_unit_increments(spark, 5))


def test_table_rejects_batch_when_earlier_batches_are_missing(spark, tmp_path):
    with pytest.raises(ValueError, match="expects batch 0, not 3"):
        make_counter_table(spark, tmp_path).apply(3, make_unit_increments(spark, 5))


def test_cleanup_removes_only_obsolete_snapshots_from_current_run(spark, tmp_path):
    make_counter_table(spark, tmp_path).apply(0, make_unit_increments(spark, 5))
    table = make_counter_table(spark, tmp_path)
    for batch_no in (1, 2, 3, 4, 4):
        table.apply(batch_no, make_unit_increments(spark, 5))
    assert sorted(folder.name for folder in tmp_path.glob("*/batch=*")) == [
        "batch=0",
        "batch=3",
        "batch=4",
    ]
    assert table.read().selectExpr("sum(total)").first() == (25,)
