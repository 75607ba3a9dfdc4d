"""Tests for joins, ranking and medians on skewed data, where over a third of the rows share one key."""

import statistics
from collections import Counter, defaultdict

import pytest

from tests.support import assert_same_rows
from tonemill.operators.ranking import (
    exact_median,
    add_row_numbers,
    range_partition,
    top_n_per_group,
)
from tonemill.operators.relational import (
    fits_broadcast,
    lookup_join,
    project,
    row_count,
    estimate_stored_bytes,
    in_memory_bytes,
)
from tonemill.settings import BROADCAST_BYTES, MEBIBYTE
from tonemill.storage import checkpoint, get_write_metrics


def make_skewed_df(session):
    key_expr = "CASE WHEN id % 2 = 0 THEN 1 WHEN id % 7 = 0 THEN NULL ELSE id % 40 END"
    return project(
        session.range(4000, numPartitions=8),
        "id",
        key=key_expr,
        value="double(hash(id) % 9)",
    )


def collect_groups(df) -> dict:
    groups = defaultdict(list)
    for row in df.collect():
        groups[row.key].append(row)
    return groups


def max_partition_rows(df) -> int:
    partition_counts_df = (
        project(df, "*", task="spark_partition_id()").groupBy("task").count()
    )
    return max(row["count"] for row in partition_counts_df.collect())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark_beyond_limits, how):
    df = make_skewed_df(spark_beyond_limits)
    lookup_df = project(spark_beyond_limits.range(20), key="id", name="string(id)")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how),
        df.join(lookup_df, "key", how).collect(),
    )


def test_salted_join_splits_hot_key(spark_beyond_limits):
    lookup_df = project(spark_beyond_limits.range(20), key="id", name="string(id)")
    assert (
        max_partition_rows(
            lookup_join(make_skewed_df(spark_beyond_limits), lookup_df, ["key"])
        )
        < 2000
    )


def test_adaptive_execution_further_splits_salted_hot_key(spark):
    session = spark.newSession()
    for key, value in {
        BROADCAST_BYTES.key: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "128",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(key, value)
    df = project(
        session.range(400_000, numPartitions=32), "id", key="IF(id % 2 = 0, 1, id)"
    )
    joined_df = lookup_join(
        df, project(session.range(20), key="id", name="string(id)"), ["key"]
    )
    partition_ids = (
        project(joined_df, "*", task="spark_partition_id()")
        .toArrow()["task"]
        .to_pylist()
    )
    assert max(Counter(partition_ids).values()) < 200_000 / 16


@pytest.mark.parametrize("partitions", [8, 32])
def test_hot_key_salting_scales_with_shuffle_partitions(spark, partitions):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    df = project(
        session.range(64_000, numPartitions=32), "id", key="IF(id % 2 = 0, 1, id)"
    )
    joined_df = lookup_join(
        df, project(session.range(20), key="int(id)", name="string(id)"), ["key"]
    )
    assert max_partition_rows(joined_df) < 3 * 64_000 / partitions
    assert joined_df.filter("name = '1'").count() == 32_001


def test_highly_compressible_table_is_not_broadcast(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES.key, MEBIBYTE)
    df = checkpoint(
        project(session.range(2000), key="id", notes="array(repeat('x', 1000))")
    )
    assert estimate_stored_bytes(df) < MEBIBYTE / 20
    assert not fits_broadcast(df)
    assert fits_broadcast(df.select("key"))


@pytest.mark.parametrize("count", [0, 50])
def test_checkpoint_collects_write_metrics(spark, count):
    nested = "array(struct(array('ab', NULL) AS `c d`, id), NULL) AS `a.b`"
    df = checkpoint(
        spark.range(count).selectExpr(
            "id", "'é' AS name", "array(1, 2) AS pair", nested
        ),
        top="max(id)",
    )
    row_bytes = 8 + (8 + 2) + (8 + 16) + (8 + (8 + (8 + 10 + 8) + 8) + (8 + 8 + 8))
    assert get_write_metrics(df) == {
        "row_count": count,
        "row_bytes": count * row_bytes,
        "top": 49 if count else None,
    }
    derived_df = df.filter("id % 2 = 0")
    assert (
        get_write_metrics(derived_df),
        row_count(derived_df),
        in_memory_bytes(derived_df),
    ) == ({}, count / 2, count / 2 * row_bytes)


def test_range_partition_splits_hot_key(spark_beyond_limits):
    assert (
        max_partition_rows(
            range_partition(make_skewed_df(spark_beyond_limits), ["key", "value", "id"])
        )
        < 1500
    )


def test_row_numbers_continue_across_partitions(spark_beyond_limits):
    df = make_skewed_df(spark_beyond_limits)
    expected = [
        (*row, row_no, len(group))
        for group in collect_groups(df).values()
        for row_no, row in enumerate(
            sorted(group, key=lambda row: (-row.value, row.id))
        )
    ]
    assert_same_rows(add_row_numbers(df, ["key"], ["value DESC", "id"]), expected)


def test_global_row_numbers_are_contiguous(spark_beyond_limits):
    numbered_df = add_row_numbers(make_skewed_df(spark_beyond_limits), [], ["id DESC"])
    assert_same_rows(
        numbered_df.select("id", "row_no"), [(id, 3999 - id) for id in range(4000)]
    )


def test_medians_are_exact(spark_beyond_limits):
    df = make_skewed_df(spark_beyond_limits)
    expected = [
        (key, statistics.median(r.value for r in group))
        for key, group in collect_groups(df).items()
    ]
    assert_same_rows(exact_median(df, ["key"], "value", "id"), expected)


def test_top_n_applies_partial_limit_before_shuffle(spark, capsys):
    top_n_per_group(make_skewed_df(spark), ["key"], ["value DESC", "id"], 3).explain()
    assert "Partial" in capsys.readouterr().out.split("Exchange")[1]
