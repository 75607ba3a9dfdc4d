"""A linear polarity model, its preprocessing resources, and persistence as a model bundle."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession

from tonemill.functions.sql import literal
from tonemill.operators.features import Layout, Statistic, encode
from tonemill.operators.language import Language
from tonemill.operators.relational import aggregate, project, row_count
from tonemill.operators.scoring import Scorer, weights_by_term
from tonemill.operators.term_table import TermTable
from tonemill.session import run_concurrently
from tonemill.storage import HadoopPath, VersionedFolder, write_table

FORMAT_VERSION = 1
CLASS_COUNT = 2

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """Model weights with the vocabulary, lexicons and language used to train them.

    ``weights`` has ``feature_index`` and ``weight``; a missing weight defaults to 0, and there is no
    intercept. ``vocabulary`` has ``term``, ``term_index`` and ``term_count``, and is None if the
    layout hashes terms. A family of models, such as one per category, has its ``groups`` columns in
    both tables; ``member`` selects one for scoring. ``calibration``, if set, is the slope and
    intercept of the logistic function that maps margins to probabilities.
    """

    language: Language
    lexicons: DataFrame
    vocabulary: DataFrame | None
    weights: DataFrame
    layout: Layout = Layout()
    groups: tuple[str, ...] = ()
    loaded_from: str | None = None
    calibration: Sequence[float] | None = None

    @cached_property
    def scorer(self) -> Scorer:
        """The model in a form optimized for inference."""
        if self.groups:
            raise ValueError(
                f"This is one model per {', '.join(self.groups)}; pick a member."
            )
        statistic_count = self.layout.term_offset
        statistic_weights = self.weights.filter(
            f"feature_index BETWEEN 0 AND {statistic_count - 1}"
        )
        weight_by_index = dict(
            statistic_weights.selectExpr("feature_index", "weight").collect()
        )
        return Scorer(
            self.language,
            self.lexicons,
            self.layout,
            statistic_weights=[
                weight_by_index.get(index, 0.0) for index in range(statistic_count)
            ],
            term_weights=TermTable.of(
                weights_by_term(self.vocabulary, self.weights, self.layout),
                no_larger_than=(
                    self.weights if self.vocabulary is None else self.vocabulary
                ),
            ),
        )

    def score(self, texts: DataFrame, **extra_statistics: Statistic) -> DataFrame:
        """Replace ``message`` with ``stem_count``, ``margin`` and ``prediction``; see ``Scorer``."""
        return self.scorer.score(texts, **extra_statistics)

    def probability(self) -> str:
        """Return SQL for the positive-class probability given ``margin``; null if the model is uncalibrated."""
        slope, intercept = map(literal, self.calibration or (None, None))
        return f"1 / (1 + exp(-({slope} * margin + {intercept})))"

    def encode(self, texts: DataFrame) -> DataFrame:
        """Replace ``message`` with ``stem_count`` and the sparse ``features`` vector for this model."""
        analysed = self.language.analyse(texts)
        return encode(
            analysed, self.lexicons, self.vocabulary, self.layout, self.groups
        )

    def member(self, **key: str | int) -> "Model":
        """Select one model from a family by group key, such as ``member(category="food")``."""
        group_filter = " AND ".join(
            f"{name} = {literal(key[name])}" for name in self.groups
        )
        vocabulary, weights = (
            None if table is None else table.filter(group_filter).drop(*self.groups)
            for table in (self.vocabulary, self.weights)
        )
        return replace(self, vocabulary=vocabulary, weights=weights, groups=())

    def terms(self) -> DataFrame:
        """Return the vocabulary's ``feature_index``, ``term`` and ``term_count``; empty if terms are hashed."""
        if self.vocabulary is None:
            empty = self.weights.limit(0)
            return project(
                empty, "feature_index", term="string(NULL)", term_count="bigint(NULL)"
            )
        feature_index = f"{self.layout.term_offset} + term_index AS feature_index"
        return self.vocabulary.selectExpr(feature_index, "term", "term_count")

    def features(self) -> DataFrame:
        """Return every feature in the layout, vocabulary or weights, with its available metadata and weight."""
        statistic_indexes = self.weights.sparkSession.range(
            self.layout.term_offset, numPartitions=1
        )
        defined_features = statistic_indexes.toDF("feature_index").join(
            self.terms(), "feature_index", "full"
        )
        return project(
            defined_features.join(self.weights, "feature_index", "full"),
            "*",
            feature_block=self.layout.block_of("feature_index"),
            feature_name=self.layout.name_of("feature_index", "term"),
        )

    @cached_property
    def width_check(self) -> Row:
        """A row with ``weight_count``, the ``feature_count`` of the layout and vocabulary, and whether they match."""
        entries = project(self.weights, *self.groups, is_weight="true")
        if self.vocabulary is not None:
            entries = entries.union(
                project(self.vocabulary, *self.groups, is_weight="false")
            )
        model_count = (
            f"count(DISTINCT struct({', '.join(self.groups)}))" if self.groups else "1"
        )
        fixed_feature_count = self.layout.term_offset + (self.layout.term_slots or 0)
        counts = aggregate(
            entries,
            weight_count="count_if(is_weight)",
            feature_count=f"{model_count} * {fixed_feature_count} + count_if(NOT is_weight)",
        )
        return project(
            counts, "*", is_consistent="weight_count = feature_count"
        ).first()

    def save(self, path: str) -> "Model":
        """Overwrite the bundle at ``path`` and return the model reloaded from it.

        The metadata marks the bundle as unfinished while tables are being overwritten, so an
        interrupted save cannot leave a loadable mix of stale weights and a new vocabulary.
        """
        spark = self.weights.sparkSession
        metadata_path = HadoopPath(spark, f"{path}/metadata.json")
        if metadata_path.qualified() == self.loaded_from:
            raise ValueError(
                f"The model is being read from {path}; save it somewhere else."
            )
        tables = {
            "weights": self.weights,
            "lexicons": self.lexicons,
            "stem_rules": self.language.rules,
            "stop_words": self.language.stop_words,
        }
        if self.vocabulary is not None:
            tables["vocabulary"] = self.vocabulary
        metadata = {
            "format_version": FORMAT_VERSION,
            "finished": False,
            "class_count": CLASS_COUNT,
            "lexicons": self.layout.lexicons,
            "term_slots": self.layout.term_slots,
            "groups": self.groups,
            "vowels": self.language.vowels,
            "calibration": self.calibration,
            "tables": {name: table.schema.toDDL() for name, table in tables.items()},
        }
        metadata_path.write_json(metadata)
        writes = [
            partial(write_table, table, f"{path}/{name}")
            for name, table in tables.items()
        ]
        row_counts = dict(
            zip(tables, map(row_count, run_concurrently(spark, *writes)), strict=True)
        )
        vector_size = self.layout.term_offset + (
            self.layout.term_slots or row_counts["vocabulary"]
        )
        feature_count = self.width_check.feature_count if self.groups else vector_size
        metadata_path.write_json(
            {**metadata, "finished": True, "feature_count": feature_count}
        )
        return Model._open(spark, path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Model":
        """Load a bundle, or the latest version published by a stream; warn if weight and feature counts differ."""
        model = Model._open(spark, VersionedFolder(spark, path).current() or path)
        weight_count, feature_count, is_consistent = model.width_check
        level = logging.INFO if is_consistent else logging.WARNING
        _log.log(
            level,
            "The model at %s has %d weights for %d features.",
            path,
            weight_count,
            feature_count,
        )
        return model

    @staticmethod
    def _open(spark: SparkSession, path: str) -> "Model":
        metadata_path = HadoopPath(spark, f"{path}/metadata.json")
        metadata = metadata_path.read_json()
        if metadata["format_version"] != FORMAT_VERSION:
            raise ValueError(
                f"{path} has the unknown format {metadata['format_version']}."
            )
        if not metadata["finished"]:
            raise ValueError(f"{path} was not saved to the end.")
        tables = {
            name: spark.read.schema(schema).parquet(f"{path}/{name}")
            for name, schema in metadata["tables"].items()
        }
        return Model(
            Language(tables["stop_words"], tables["stem_rules"], metadata["vowels"]),
            tables["lexicons"],
            tables.get("vocabulary"),
            tables["weights"],
            Layout(tuple(metadata["lexicons"]), metadata["term_slots"]),
            tuple(metadata["groups"]),
            metadata_path.qualified(),
            metadata.get("calibration"),
        )
