"""Streaming jobs that use review ratings as labels to update the lexicon and to monitor and update the model."""

from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.dates import month_start
from tonemill.functions.metrics import confusion_counts, quality_scores
from tonemill.inputs import Inputs, Source
from tonemill.operators import lexicon
from tonemill.operators.descent import StepSchedule
from tonemill.operators.evaluation import NEGATIVE
from tonemill.operators.model import Model
from tonemill.operators.relational import aggregate, project
from tonemill.operators.splits import add_polarity_labels
from tonemill.operators.training import adaptation_steps
from tonemill.plans.lexicons import class_count_table
from tonemill.sources.incremental import SnapshotTable, UpsertTable
from tonemill.storage import (
    VersionedFolder,
    checkpoint,
    resolve_output_folder,
    write_table,
)
from tonemill.streaming.feed import Pacing, consume_table_stream


def stream_polarity_lexicon(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Incrementally update the induced lexicon as rated reviews arrive.

    Maintains ``class_counts`` for all stems, and publishes versions of the ``lexicon`` table from it.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    language = inputs.language
    class_counts = class_count_table(spark, f"{folder}/class_counts")
    lexicon_versions = VersionedFolder(spark, f"{folder}/lexicon")

    def update_class_counts(batch: DataFrame, batch_id: int) -> None:
        class_counts.apply(
            batch_id, lexicon.stem_class_counts(add_polarity_labels(batch), language)
        )
        if pacing.interval:
            publish_lexicon()

    def publish_lexicon() -> DataFrame:
        scored = lexicon.add_polarity_scores(class_counts.read()).filter(
            "score IS NOT NULL"
        )
        with lexicon_versions.next_version() as version_path:
            return write_table(scored, version_path)

    consume_table_stream(inputs, "reviews", folder, pacing, update_class_counts)
    return publish_lexicon()


def stream_model_quality(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Track the model's monthly precision, recall and F1 for the negative (low-rated) class.

    Maintains the ``months`` table.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    schema = """month_start DATE, review_count BIGINT, actual_count BIGINT, predicted_count BIGINT,
        correct_count BIGINT, precision_score DOUBLE, recall_score DOUBLE, f1_score DOUBLE"""
    count_exprs = {"review_count": "count(*)", **confusion_counts(NEGATIVE)}

    def merge_monthly_metrics(partial_counts: DataFrame) -> DataFrame:
        totals = aggregate(
            partial_counts,
            ["month_start"],
            **{name: f"sum({name})" for name in count_exprs},
        )
        return project(totals, "*", **quality_scores())

    monthly_metrics = UpsertTable(
        spark, f"{folder}/months", schema, merge_monthly_metrics
    )
    scorer = inputs.model.scorer.pinned()

    def evaluate_batch(batch: DataFrame, batch_id: int) -> None:
        dated_reviews = add_polarity_labels(batch).filter("posted_at IS NOT NULL")
        texts = project(
            dated_reviews,
            "review_id",
            "label",
            "message",
            month_start=month_start("posted_at"),
        )
        scored = scorer.score(texts).filter("stem_count > 0")
        monthly_metrics.apply(
            batch_id, aggregate(scored, ["month_start"], **count_exprs)
        )

    consume_table_stream(inputs, "reviews", folder, pacing, evaluate_batch)
    return monthly_metrics.read()


def stream_update_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    steps_per_batch: int = 3,
    step_size: float = 0.01,
    pacing: Pacing = Pacing(),
) -> DataFrame:
    """Update the model's weights with a few gradient descent steps on each batch of incoming reviews.

    Maintains the ``weights`` table, from which it resumes, and publishes versions of the ``model`` bundle.
    Each batch contains up to ``files_per_batch`` whole files, and the step size decays across batches.
    Returns each feature's updated ``weight`` and its ``initial_weight``.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    initial_model = replace(inputs.model, lexicons=checkpoint(inputs.lexicons))
    weight_snapshots = SnapshotTable(
        spark, f"{folder}/weights", "feature_index BIGINT, weight DOUBLE"
    )
    model_versions = VersionedFolder(spark, f"{folder}/model")

    def train_on_batch(batch: DataFrame, batch_id: int) -> None:
        current_model = (
            replace(initial_model, weights=weight_snapshots.read(before=batch_id))
            if batch_id
            else initial_model
        )
        weights = current_model.weights
        schedule = StepSchedule(step_size, first_step=batch_id * steps_per_batch + 1)
        with adaptation_steps(
            current_model, add_polarity_labels(batch), schedule
        ) as steps:
            for step in islice(steps, steps_per_batch):
                weights = step.weights("moved")
        weight_snapshots.apply(batch_id, weights)
        if pacing.interval:
            publish_model()

    def publish_model() -> Model:
        latest_model = (
            initial_model
            if weight_snapshots.is_empty()
            else replace(initial_model, weights=weight_snapshots.read())
        )
        with model_versions.next_version() as version_path:
            return latest_model.save(version_path)

    consume_table_stream(
        inputs, "reviews", folder, pacing, train_on_batch, whole_files=True
    )
    initial_weights = project(
        initial_model.weights, "feature_index", initial_weight="weight"
    )
    return project(
        publish_model().features().join(initial_weights, "feature_index", "left"),
        "feature_index",
        "feature_block",
        "feature_name",
        initial_weight="nvl(initial_weight, 0D)",
        weight="nvl(weight, 0D)",
    )
