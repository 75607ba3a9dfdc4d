"""Semi-supervised self-training: each model pseudo-labels unrated texts for the next generation."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Row

from tonemill.functions.polarity import DECISION_THRESHOLD
from tonemill.operators.evaluation import quality
from tonemill.operators.language import Language
from tonemill.operators.model import Model
from tonemill.operators.relational import project
from tonemill.operators.svm import Trainer
from tonemill.operators.training import encode_groups, fit_weights, predict
from tonemill.session import run_concurrently
from tonemill.storage import checkpoint


class Generation(NamedTuple):
    """A model, its number of pseudo-labelled training examples, and its validation and test metrics."""

    model: Model
    adopted_count: int
    validation: Row
    test: Row


def self_train(
    examples: DataFrame,
    language: Language,
    lexicons: DataFrame,
    trainer: Trainer,
    generations: int,
    min_confidence: float,
) -> Iterator[Generation]:
    """Yield the supervised model, followed by up to ``generations`` self-trained models.

    ``examples`` must be prepared, with ``dataset`` 'train', 'validation', 'test' or 'unrated'. Each later
    model trains on the training set plus the unrated texts whose margin under the previous model is at
    least ``min_confidence`` from the threshold. All unrated texts are rescored each generation, so a wrong
    pseudo-label can be dropped later. All generations share one vocabulary, so texts are encoded once.
    """
    vocabulary, encoded = encode_groups(
        examples, language, lexicons, trainer=trainer, learn_from=("train", "unrated")
    )
    labelled = encoded.filter("dataset = 'train'")
    unrated = encoded.filter("dataset = 'unrated'").drop("label")
    training_set, pseudo_label_count = labelled, 0
    for _ in range(generations + 1):
        weights = fit_weights(training_set, trainer=trainer)
        scored = checkpoint(predict(encoded.filter("dataset <> 'train'"), weights))
        confident = scored.filter(
            f"dataset = 'unrated' AND abs(margin - {DECISION_THRESHOLD}) >= {min_confidence}"
        )
        validation, test, confident_count = run_concurrently(
            examples.sparkSession,
            quality(scored.filter("dataset = 'validation'")).first,
            quality(scored.filter("dataset = 'test'")).first,
            confident.count,
        )
        yield Generation(
            Model(language, lexicons, vocabulary, weights),
            pseudo_label_count,
            validation,
            test,
        )
        if confident_count == 0:
            return
        pseudo_labelled = unrated.join(
            project(confident, "example_id", label="prediction"), "example_id"
        )
        training_set = labelled.unionByName(pseudo_labelled)
        pseudo_label_count = confident_count
