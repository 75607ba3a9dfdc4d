"""Classifier training jobs. Each job saves its model as a bundle that the scoring jobs can load."""

from dataclasses import replace
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions import polarity, text
from tonemill.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tonemill.inputs import Inputs, Source
from tonemill.operators import descent, evaluation, training
from tonemill.operators.features import Layout
from tonemill.operators.model import Model
from tonemill.operators.naive_bayes import naive_bayes
from tonemill.operators.relational import (
    aggregate,
    literal_dataframe,
    lookup_join,
    project,
    repartition_if_small,
)
from tonemill.operators.self_training import self_train
from tonemill.operators.svm import MAX_ITERATIONS, Trainer
from tonemill.operators.training import prepare_examples, train_model, training_count
from tonemill.session import run_concurrently
from tonemill.sources.review_files import read_rated_file
from tonemill.storage import (
    checkpoint,
    resolve_output_folder,
    write_report,
    write_table,
)


def train_and_evaluate_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Build the vocabulary and features, train the polarity classifier, and score the test set.

    Writes the ``model`` bundle, the ``predictions`` table, and the reports ``class_sizes`` and
    ``quality`` (precision, recall and F1 of the negative class).
    """
    return _train_and_test(
        Inputs(spark, source), resolve_output_folder(spark, output), trainer, Layout()
    )


def train_from_plain_files(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    training_file: str | None = None,
    test_file: str | None = None,
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Train on one file of ``rating~message`` lines, evaluate on another, and score the lines of both.

    Either path may be a folder of part files. They default to ``train.txt`` and ``test.txt`` in the
    input folder. Lines without stems get a null label and prediction. Writes the same outputs as
    ``train_and_evaluate_classifier``.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    training_lines, test_lines = (
        read_rated_file(
            spark, path or inputs.locations.in_folder(f"{dataset}.txt"), dataset
        )
        for dataset, path in (("train", training_file), ("test", test_file))
    )
    lines = checkpoint(
        project(
            training_lines.union(test_lines),
            "*",
            example_id="monotonically_increasing_id()",
        )
    )
    texts = project(
        repartition_if_small(lines, "example_id"),
        "example_id",
        "dataset",
        "message",
        label=polarity.label(),
    )
    examples = prepare_examples(texts, inputs.language)
    training_set = examples.filter("dataset = 'train'")
    model = train_model(
        training_set,
        inputs.language,
        inputs.lexicons,
        trainer,
        count=training_count(examples),
    )

    scored = checkpoint(model.scorer.score_analysed(examples))
    scored_lines = lines.join(
        scored.drop("dataset", "stem_count").hint("merge"), "example_id", "left"
    )
    predictions, *_ = run_concurrently(
        spark,
        lambda: write_table(scored_lines.drop("example_id"), f"{folder}/predictions"),
        lambda: model.save(f"{folder}/model"),
        lambda: write_report(
            evaluation.quality(scored.filter("dataset = 'test'")), f"{folder}/quality"
        ),
        lambda: write_report(
            evaluation.class_sizes(scored, ["dataset"]), f"{folder}/class_sizes"
        ),
    )
    return predictions


def train_fixed_width_classifier(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    slots: int = 262_144,
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Train with feature hashing into ``slots`` buckets, for when a vocabulary would be too large.

    Writes the same outputs as ``train_and_evaluate_classifier``. A text's ``slot_count`` is less than
    its ``term_count`` when its terms have hash collisions.
    """
    return _train_and_test(
        Inputs(spark, source),
        resolve_output_folder(spark, output),
        trainer,
        Layout(term_slots=slots),
        term_count=f"size({text.distinct_terms('stems')})",
        slot_count=f"size({text.term_slots('stems', slots)})",
    )


def svm_descent_weights(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Train with reproducible full-batch gradient descent and return the weights by feature name.

    Writes the ``model`` bundle.
    """
    inputs = Inputs(spark, source)
    examples = prepare_examples(inputs.rated_texts("train"), inputs.language)
    trainer = Trainer(solver="descent", max_iterations=steps)
    model = train_model(examples, inputs.language, inputs.lexicons, trainer)
    features = model.save(f"{resolve_output_folder(spark, output)}/model").features()
    return project(features, "feature_block", "feature_name", weight="nvl(weight, 0D)")


def continue_training_saved_model(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    steps: int = 20,
    step_size: float = 0.01,
) -> DataFrame:
    """Fine-tune the saved model on the review history and return the loss at each step.

    Writes a new ``model`` bundle and leaves the input bundle unchanged.
    """
    inputs = Inputs(spark, source)
    model = inputs.model
    schedule = descent.StepSchedule(step_size)
    rows = []
    with training.adaptation_steps(
        model, inputs.polar_reviews(), schedule
    ) as iterations:
        for step_no, step in enumerate(islice(iterations, steps + 1)):
            loss, norm = step.loss_and_norm()
            rows.append((step_no, loss, norm, loss + schedule.penalty / 2 * norm**2))
            model = replace(model, weights=step.weights("weight"))
    model.save(f"{resolve_output_folder(spark, output)}/model")
    schema = "round_no INT, hinge_loss DOUBLE, weight_norm DOUBLE, objective DOUBLE"
    return literal_dataframe(spark, rows, schema)


def naive_bayes_baseline(spark: SparkSession, source: Source) -> DataFrame:
    """Classify the test set with bag-of-words naive Bayes, as a baseline for the linear classifier."""
    inputs = Inputs(spark, source)
    examples = prepare_examples(inputs.rated_texts("train", "test"), inputs.language)
    training_set = examples.filter("dataset = 'train'")
    test_set = examples.filter("dataset = 'test'")
    return naive_bayes(training_set, test_set.drop("dataset"), inputs.stop_words)


def train_category_classifiers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Train a classifier per business category on two thirds of its reviews, and score all reviews.

    Writes the ``models`` bundle (see ``Model.member``), the ``predictions`` table and the ``quality``
    report. A category whose training rows are missing a class gets no model and null margins.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    group_cols = ("category",)
    reviews = project(
        inputs.categorised_reviews(),
        "review_id AS example_id",
        "category",
        "label",
        "message",
        dataset=f"IF({deterministic_uniform('review_id', seed=seed)} < 2 / 3, 'train', 'test')",
    )
    examples = prepare_examples(reviews, inputs.language)
    class_coverage = aggregate(
        examples.filter("dataset = 'train'"),
        group_cols,
        mixed="min(label) < max(label)",
    )
    trainable_groups = checkpoint(class_coverage.filter("mixed").select(*group_cols))

    vocabulary, encoded = training.encode_groups(
        lookup_join(examples, trainable_groups, group_cols, "left_semi"),
        inputs.language,
        inputs.lexicons,
        group_cols,
        trainer,
    )
    weights = training.fit_weights(
        encoded.filter("dataset = 'train'"), group_cols, trainer
    )
    models = Model(
        inputs.language, inputs.lexicons, vocabulary, weights, groups=group_cols
    )
    unscored = lookup_join(examples, trainable_groups, group_cols, "left_anti")
    review_predictions = (
        training.predict(encoded, weights, group_cols)
        .unionByName(unscored, allowMissingColumns=True)
        .selectExpr(
            "example_id AS review_id",
            "category",
            "label",
            "dataset",
            "margin",
            "prediction",
        )
    )
    predictions, _ = run_concurrently(
        spark,
        lambda: write_table(review_predictions, f"{folder}/predictions"),
        lambda: models.save(f"{folder}/models"),
    )
    test_predictions = predictions.filter("dataset = 'test' AND margin IS NOT NULL")
    write_report(evaluation.quality(test_predictions, group_cols), f"{folder}/quality")
    return predictions


def self_train_on_unrated_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    generations: int = 2,
    confidence: float = 1.0,
    seed: int = DEFAULT_SEED,
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Iteratively expand the training set by pseudo-labelling high-confidence unrated reviews.

    A review is added once its margin is at least ``confidence`` from the decision threshold.
    Self-training can reinforce errors, so 10% of the training texts are held out for validation, and
    the generation with the best negative-class validation F1 is saved as the ``model`` bundle. Returns
    one row per generation, starting at 0. Its test metrics are not used for model selection.
    """
    inputs = Inputs(spark, source)
    is_validation = (
        f"dataset = 'train' AND {deterministic_uniform('example_id', seed=seed)} < 0.1"
    )
    rated = project(
        inputs.rated_texts("train", "test"),
        "message",
        "label",
        example_id="concat('text ', example_id)",
        dataset=f"IF({is_validation}, 'validation', dataset)",
    )
    unrated = project(
        inputs.reviews("rating").filter("nvl(rating, 0) < 1"),
        "message",
        label="NULL",
        example_id="concat('review ', review_id)",
        dataset="'unrated'",
    )
    examples = prepare_examples(rated.union(unrated), inputs.language)
    history = list(
        self_train(
            examples, inputs.language, inputs.lexicons, trainer, generations, confidence
        )
    )
    best_generation = max(
        history, key=lambda generation: generation.validation.f1_score or 0.0
    )
    best_generation.model.save(f"{resolve_output_folder(spark, output)}/model")
    rows = [
        (
            generation_no,
            generation.adopted_count,
            generation.validation.f1_score,
            generation.test.precision_score,
            generation.test.recall_score,
            generation.test.f1_score,
            generation is best_generation,
        )
        for generation_no, generation in enumerate(history)
    ]
    schema = """generation_no INT, adopted_count BIGINT, validation_f1 DOUBLE,
        precision_score DOUBLE, recall_score DOUBLE, f1_score DOUBLE, is_chosen BOOLEAN"""
    return literal_dataframe(spark, rows, schema)


def _train_and_test(
    inputs: Inputs, folder: str, trainer: Trainer, layout: Layout, /, **extra_cols: str
) -> DataFrame:
    """Train and save a model, and score the test set with the same scorer as downstream jobs."""
    examples = prepare_examples(inputs.rated_texts("train", "test"), inputs.language)
    training_set = examples.filter("dataset = 'train'")
    test_set = project(
        examples.filter("dataset = 'test'"),
        "example_id",
        "label",
        "stems",
        "emoticons",
        **extra_cols,
    )
    model = train_model(
        training_set,
        inputs.language,
        inputs.lexicons,
        trainer,
        layout,
        training_count(examples),
    )

    def evaluate_test_set() -> DataFrame:
        scored = model.scorer.score_analysed(test_set).drop("stem_count")
        predictions = write_table(scored, f"{folder}/predictions")
        write_report(evaluation.quality(predictions), f"{folder}/quality")
        return predictions

    predictions, *_ = run_concurrently(
        inputs.spark,
        evaluate_test_set,
        lambda: model.save(f"{folder}/model"),
        lambda: write_report(
            evaluation.class_sizes(examples, ["dataset"]), f"{folder}/class_sizes"
        ),
    )
    return predictions
