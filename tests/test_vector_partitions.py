"""Tests that feature vectors are assembled in partitions of bounded size, using synthetic reviews."""

import re

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import sample_data
from tests.support import assert_same_rows, expected_rows
from tonemill.operators import relational
from tonemill.plans.features import assemble_feature_vectors
from tonemill.settings import BROADCAST_BYTES, ENCODE_BYTES

RESOURCES = {
    "stop_words": [("the",)],
    "lexicon_lines": [(1, "corpus", "good\t2"), (2, "emoticon", ":)\t1")],
    "saved_vocabulary": [
        ("good", 0, 9),
        ("food", 1, 3),
        *((f"rare{index}", index, 3) for index in range(2, 1000)),
    ],
}

# Thresholds at which all of these resources, only the lexicons, or none of them are broadcast.
ALL_FIT = BROADCAST_BYTES.default
LEXICONS_FIT = 10_000
NOTHING_FITS = 0


def session_with_limits(
    spark: SparkSession, encode_bytes: int, broadcast_bytes: int = ALL_FIT
) -> SparkSession:
    session = spark.newSession()
    session.conf.set(ENCODE_BYTES.key, encode_bytes)
    session.conf.set(BROADCAST_BYTES.key, broadcast_bytes)
    return session


def build_feature_vectors(session: SparkSession, folder, messages) -> DataFrame:
    reviews = [(review_id, 1, 5, 1, message, None) for review_id, message in messages]
    return assemble_feature_vectors(
        session, sample_data.write_tables(folder, reviews=reviews, **RESOURCES)
    )


def review_shuffle_partition_counts(plan: str) -> list[int]:
    """Return the partition count of each shuffle on ``review_id`` in the plan."""
    return [
        int(count)
        for count in re.findall(
            r"Exchange hashpartitioning\(review_id#\w+, (\d+)\)", plan
        )
    ]


@pytest.mark.parametrize("broadcast_bytes", [ALL_FIT, LEXICONS_FIT])
@pytest.mark.parametrize("read_in_splits", [False, True])
def test_partition_count_scales_with_input_using_one_shuffle_before_explode(
    spark, tmp_path, capsys, monkeypatch, broadcast_bytes, read_in_splits
):
    if read_in_splits:
        monkeypatch.setattr(relational, "_BYTES_PER_CORE", 0)
    session = session_with_limits(spark, 1000, broadcast_bytes)
    partition_counts = []
    for size in (1000, 4000):
        build_feature_vectors(
            session,
            tmp_path / str(size),
            [(key, f"good food {key}") for key in range(size)],
        ).explain()
        post_explode_plan, pre_explode_plan = capsys.readouterr().out.split(
            "Generate posexplode(items"
        )
        assert review_shuffle_partition_counts(post_explode_plan) == []
        partition_counts += review_shuffle_partition_counts(pre_explode_plan)
    small_count, large_count = partition_counts
    assert (
        small_count > spark.sparkContext.defaultParallelism
        and 3 * small_count <= large_count <= 5 * small_count
    )


@pytest.mark.parametrize("broadcast_bytes", [ALL_FIT, LEXICONS_FIT, NOTHING_FITS])
def test_groups_reviews_with_duplicate_or_null_ids(spark, tmp_path, broadcast_bytes):
    messages = [
        (1, "good"),
        (None, "food :)"),
        (2, None),
        (3, ""),
        (4, "the :)"),
        (None, ":)"),
        (1, "good"),
    ]
    duplicate_id_features = [
        (1, 2, 2.0),
        (1, 4, 4.0),
        (1, 5, 4.0),
        (1, 7, 4.0),
        (1, 8, 2.0),
        (1, 9, 2.0),
        *[(1, 18, 1.0)] * 2,
    ]
    vectors_df = build_feature_vectors(
        session_with_limits(spark, 200, broadcast_bytes), tmp_path, messages
    )
    assert_same_rows(
        vectors_df,
        [*duplicate_id_features, (None, 0, 2.0), (None, 19, 1.0), (4, 0, 1.0)],
    )


def test_small_partitions_give_expected_vectors_for_edge_cases_and_empty_input(
    spark, sample, empty
):
    for folder in (sample, empty):
        vectors_df = assemble_feature_vectors(session_with_limits(spark, 2000), folder)
        assert_same_rows(vectors_df, expected_rows(folder, "assemble_feature_vectors"))
