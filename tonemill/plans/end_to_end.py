"""End-to-end pipeline: from the raw dump to a saved classifier and a prediction for every review."""

import hashlib
import json
from collections.abc import Callable
from dataclasses import asdict, replace
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tonemill.functions.numbers import DEFAULT_SEED
from tonemill.inputs import Inputs, Source
from tonemill.operators.lexicon import min_score_per_term
from tonemill.operators.model import Model
from tonemill.operators.relational import repartition_if_small
from tonemill.operators.splits import stratified_split
from tonemill.operators.svm import Trainer
from tonemill.plans.ingest import ingest_review_dump
from tonemill.plans.lexicons import induce_polarity_lexicon
from tonemill.plans.training import train_and_evaluate_classifier
from tonemill.plans.translation import translate_lexicon
from tonemill.session import run_concurrently
from tonemill.sources import dump, review_files
from tonemill.storage import HadoopPath, resolve_output_folder, write_table

_REVIEW_KEY = ("record_id", "review_pos")
_INPUT_TABLES = (
    "business_dump",
    "source_lexicon_lines",
    "translation_lines",
    "stop_words",
    "stem_rule_lines",
    "lexicon_lines",
)


def dump_to_scored_reviews(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Ingest, split, induce and translate lexicons, train, and score every review in the dump.

    Each stage writes to its own subfolder and reads the output of upstream stages. Translation has no
    upstream dependencies and runs concurrently with the first three. Completed stages are recorded in
    ``progress.json``, so an interrupted run resumes at the first incomplete stage. Changing the input
    files or settings triggers a full rerun.
    """
    inputs = Inputs(spark, source)
    folder = resolve_output_folder(spark, output)
    input_locations = inputs.locations
    derived_locations = replace(
        input_locations,
        files={**input_locations.files, "rated_texts": f"{folder}/split/sets"},
        lexicons={
            **input_locations.lexicons,
            "corpus": f"{folder}/induce/lexicon",
            "translated": f"{folder}/translate/scores.parquet",
        },
    )

    def load_split_reviews() -> DataFrame:
        reviews = dump.accepted_reviews(spark.read.parquet(f"{folder}/ingest/records"))
        return stratified_split(
            reviews.selectExpr(*_REVIEW_KEY, "rating", "message"), _REVIEW_KEY, seed
        )

    def split(stage_dir: str) -> None:
        train_and_validation = load_split_reviews().filter(
            "dataset IN ('train', 'validation')"
        )
        review_files.write_rated_texts(train_and_validation, f"{stage_dir}/sets")

    def translate(stage_dir: str) -> None:
        write_table(
            min_score_per_term(translate_lexicon(spark, input_locations, stage_dir)),
            f"{stage_dir}/scores.parquet",
        )

    def score(stage_dir: str) -> None:
        model = Model.load(spark, f"{folder}/train/model")
        predictions = model.score(
            repartition_if_small(load_split_reviews(), *_REVIEW_KEY)
        )
        write_table(predictions.drop("stem_count"), f"{stage_dir}/reviews")

    def run_dump_stages() -> None:
        tracker.run(
            "ingest",
            lambda stage_dir: ingest_review_dump(spark, input_locations, stage_dir),
        )
        tracker.run("split", split)
        tracker.run(
            "induce",
            lambda stage_dir: induce_polarity_lexicon(
                spark, derived_locations, stage_dir
            ),
        )

    tracker = _StageTracker(spark, folder, _fingerprint(inputs, seed, trainer))
    run_concurrently(
        spark, run_dump_stages, lambda: tracker.run("translate", translate)
    )
    tracker.run(
        "train",
        lambda stage_dir: train_and_evaluate_classifier(
            spark, derived_locations, stage_dir, trainer=trainer
        ),
    )
    tracker.run("score", score)
    return spark.read.parquet(f"{folder}/score/reviews")


class _StageTracker:
    """Track the completed stages in an output folder for a given run fingerprint."""

    def __init__(self, spark: SparkSession, folder: str, fingerprint: str):
        self._folder = folder
        self._fingerprint = fingerprint
        self._noting = Lock()
        self._note = HadoopPath(spark, f"{folder}/progress.json")
        try:
            state = self._note.read_json() if self._note.exists() else {}
        except json.JSONDecodeError:
            state = {}
        self._finished = (
            state["finished"] if state.get("fingerprint") == fingerprint else []
        )
        # Invalidate stages recorded under a different fingerprint before overwriting any of their files.
        self._add()

    def run(self, name: str, stage: Callable[[str], object]) -> None:
        """Run the stage in its own subfolder, skipping it if already completed."""
        if name not in self._finished:
            stage(f"{self._folder}/{name}")
            self._add(name)

    def _add(self, *names: str) -> None:
        with self._noting:
            self._finished += names
            self._note.write_json(
                {"fingerprint": self._fingerprint, "finished": self._finished}
            )


def _fingerprint(inputs: Inputs, seed: int, trainer: Trainer) -> str:
    """Hash the run settings and the size and modification time of each input."""
    locations = inputs.locations
    paths = [locations.path_of(table) for table in _INPUT_TABLES if inputs.has(table)]
    hadoop_paths = [
        HadoopPath(inputs.spark, path)
        for path in (*paths, *locations.lexicons.values())
    ]
    payload = [
        asdict(locations),
        seed,
        asdict(trainer),
        [(p.size(), p.modified_at()) for p in hadoop_paths],
    ]
    return hashlib.sha256(json.dumps(payload, sort_keys=True).encode()).hexdigest()
