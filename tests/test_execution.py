"""Tests for query plan properties that determine how jobs behave on a cluster."""

import re
from types import SimpleNamespace

import pytest

from tonemill import Inputs
from tonemill.operators import relational
from tonemill.plans import lexicons, scoring, text
from tonemill.session import run_concurrently
from tonemill.storage import HadoopPath, checkpoint, new_scratch_folder, scratch_scope


def get_explain_output(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_scoring_stems_once_in_jvm_and_shuffles_only_partial_sums(
    spark, generated, capsys
):
    inputs = Inputs(spark, str(generated / "sf0.001"))
    reviews_df = (
        inputs.table("reviews").filter("rating = 5").select("review_id", "message")
    )
    plan = get_explain_output(
        inputs.model.score(reviews_df).filter("stem_count > 0"), capsys
    )
    assert plan.count(r"[\p{L}\p{Nd}]+") == 1
    assert re.findall(r"[- ]Exchange (\w+\(\w+)", plan) == [
        "hashpartitioning(review_id"
    ]
    assert (
        "EqualTo(rating,5)" in plan
        and "struct<review_id:bigint,rating:int,message:string>" in plan
    )
    assert not re.search("Python|Cartesian|NestedLoop|SortMergeJoin", plan)


def test_filter_does_not_recompute_stems(spark, sample, capsys):
    plan = get_explain_output(
        text.stem_reviews(spark, sample).filter("stem_count > 2"), capsys
    )
    assert plan.count(r"[\p{L}\p{Nd}]+") == 1


def test_word_reports_apply_stemming_after_aggregation(spark, sample, capsys):
    plan = get_explain_output(text.stem_rule_usage(spark, sample), capsys)
    after_shuffle, before_shuffle = plan.split("Exchange hashpartitioning(word")
    rule_suffix = "ната"
    assert rule_suffix in after_shuffle and rule_suffix not in before_shuffle


def test_class_totals_reuse_word_count_exchange(spark, sample, capsys):
    words_df = lexicons.top_polar_words(spark, sample)
    words_df.collect()
    assert "ReusedExchange" in get_explain_output(words_df, capsys)


def test_only_hot_keys_are_broadcast_above_size_limit(
    spark_beyond_limits, sample, capsys
):
    inputs = Inputs(spark_beyond_limits, sample)
    plan = get_explain_output(inputs.scored_comments(), capsys)
    assert all(
        "key_slot" in line for line in plan.splitlines() if "BroadcastHashJoin" in line
    )


@pytest.mark.parametrize(
    "job", [scoring.least_certain_comments, scoring.explain_comment_predictions]
)
def test_deduplication_does_not_sort_or_shuffle_message_column(
    spark, sample, capsys, monkeypatch, job
):
    monkeypatch.setattr(relational, "_BYTES_PER_CORE", 0)
    job(spark, sample).explain("formatted")
    nodes = re.findall(
        r"\(\d+\) (?:Exchange|Sort\w*)\nInput.*", capsys.readouterr().out
    )
    assert any("comment_id" in node for node in nodes) and not any(
        "message" in node for node in nodes
    )


def test_checkpoint_uses_configured_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in checkpoint(session.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_checkpoints(spark):
    unscoped_df = checkpoint(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: checkpoint(spark.range(3)))
    assert not any(HadoopPath(spark, file).exists() for file in scoped_df.inputFiles())
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "anything")
