"""Document quality grading with ordinal regression on hashed text features.

All grades share one weight per feature, and ordered thresholds divide the resulting score:
P(grade >= g) = sigmoid(score - threshold of g). This is the cumulative-link model of McCullagh,
"Regression models for ordinal data", 1980. A single inference pass gives each document its expected grade,
for ranking, and the probability that it reaches a given grade, for filtering.

In a long text, the many harmless words would outweigh a bad passage, so passages are also scored
individually and the minimum score is used.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from tonemill.llm.arrays import find, parent_indices, to_struct_array, segment_sums
from tonemill.llm.corpus import (
    Columns,
    join_materialized,
    map_chunks,
    apply_text_udf,
    select_one_row_per_key,
    materialize,
    with_struct_fields,
)
from tonemill.llm.ordinal_fit import fit_cumulative_link, sigmoid
from tonemill.llm.text_features import SLOT_BITS, TextFeatures
from tonemill.llm.words import WORD_PATTERN
from tonemill.operators.relational import aggregate, project
from tonemill.storage import get_write_metrics, scratch_scope


@dataclass(frozen=True)
class FitConfig:
    """Training hyperparameters.

    The model is trained on at most ``max_examples`` rated documents, sampled by a seeded hash of their
    ids, using every feature in the sample. ``penalty`` is the L1 regularisation strength relative to the
    total log loss; it keeps most weights at 0, so that long texts do not accumulate noise. Training stops
    when the relative improvement falls below ``tolerance``, or after ``max_passes``.
    """

    max_examples: int = 20_000
    penalty: float = 0.3
    tolerance: float = 0.02
    max_passes: int = 300
    seed: int = 0


@dataclass(frozen=True)
class OrdinalModel:
    """A fitted model: sorted ``grades``, the ``thresholds`` between them, and the ``weights`` of active hash ``slots``.

    Passages are windows of ``passage_words`` words with 50% overlap.
    """

    grades: np.ndarray
    thresholds: np.ndarray
    slots: np.ndarray
    weights: np.ndarray
    passage_words: int = 160

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the minimum of each text's full-text score and its passage scores."""
        is_active = np.zeros(1 << SLOT_BITS, bool)
        is_active[self.slots] = True
        features = TextFeatures(texts, is_active)
        passage_starts, passage_offsets = features.passages(
            self.passage_words, (self.passage_words + 1) // 2
        )
        slots, offsets = features.of_ranges(
            np.append(features.bounds[:-1], passage_starts),
            np.append(features.bounds[1:], passage_starts + self.passage_words),
        )
        scores = segment_sums(
            np.append(self.weights, 0)[find(self.slots, slots)], offsets, np.float64
        )
        min_scores, passage_scores = np.split(scores, [len(texts)])
        np.minimum.at(min_scores, parent_indices(passage_offsets), passage_scores)
        return min_scores

    def tails(self, texts: pa.Array) -> np.ndarray:
        """Return the tail probability P(grade >= g) for each text and grade g."""
        return sigmoid(
            self.scores(texts)[:, None] - np.append(-np.inf, self.thresholds)
        )


def fit_ordinal_model(
    docs: DataFrame, ratings: DataFrame, config: FitConfig = FitConfig()
) -> OrdinalModel:
    """Train on the documents that have an integer ``grade`` in ``ratings``, where higher is better.

    Ratings with a null id or grade, or with no matching document text, are ignored. A document with
    multiple ratings takes its lowest grade, and documents are deduplicated by id. Texts are never
    truncated, and their features stay on the executors. With only one distinct grade, the model always
    predicts that grade; with none (e.g. empty input), it makes no predictions. Other columns are ignored.
    """
    join_key = {"rated_id": "bigint(doc_id)"}
    texts = project(docs, "doc_id", text="string(text)")
    labels = aggregate(
        project(ratings.dropna(subset=["grade"]), "grade", **join_key),
        list(join_key),
        grade="min(int(grade))",
    )
    matched = aggregate(
        project(texts, **join_key), list(join_key), row_count="count(*)"
    ).join(labels, list(join_key))
    with scratch_scope(docs.sparkSession):
        sampled = materialize(
            matched.orderBy(xxhash64(lit(config.seed), *join_key), *join_key).limit(
                config.max_examples
            )
        )
        rated_docs = join_materialized(
            select_one_row_per_key(texts, sampled, join_key), sampled, "inner", join_key
        ).filter("text IS NOT NULL")
        examples = materialize(
            map_chunks(
                project(rated_docs, "grade", "text", **join_key),
                _featurize_batch,
                "rated_id BIGINT, grade INT, slots BINARY",
            ),
            grades="collect_set(grade)",
        )
        grades = np.sort(get_write_metrics(examples)["grades"])
        if len(grades) < 2:
            return OrdinalModel(grades, np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
        fit = fit_cumulative_link(
            examples, grades, config.penalty, config.tolerance, config.max_passes
        )
    return OrdinalModel(grades, *fit)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``min_grade``) and ``kept`` to each row.

    A row is kept if that probability is at least ``min_probability``. Rows are graded independently on
    their full text. A null or blank text gets null predictions and is not kept. A model fitted on no
    examples also gives null predictions, but keeps all non-blank texts. Other columns pass through unless
    a new column has the same name. Duplicate rows are preserved, and empty input gives an empty result.
    """
    return with_struct_fields(
        docs, _prediction_column(docs, model, min_grade, min_probability)
    )


def filter_by_quality(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Return the rows that ``grade_documents`` marks as kept, without adding columns."""
    return docs.filter(
        _prediction_column(docs, model, min_grade, min_probability)["kept"]
    )


def _featurize_batch(piece: pa.RecordBatch) -> Columns:
    features = TextFeatures(piece["text"])
    slots, offsets = features.of_ranges(features.bounds[:-1], features.bounds[1:])
    packed = [doc_slots.tobytes() for doc_slots in np.split(slots, offsets[1:-1])]
    return {"rated_id": piece["rated_id"], "grade": piece["grade"], "slots": packed}


def _prediction_column(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float
) -> Column:
    def predict(texts: pa.Array) -> pa.StructArray:
        has_words = pc.match_substring_regex(
            texts.fill_null(""), WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        if not len(model.grades):
            nulls = pa.nulls(len(texts), pa.float64())
            return to_struct_array(
                expected_grade=nulls, tail_probability=nulls, kept=has_words
            )
        grade_probs = -np.diff(model.tails(texts), append=0)
        tail_probs = grade_probs[:, model.grades >= min_grade].sum(axis=1)
        return to_struct_array(
            expected_grade=pa.array(grade_probs @ model.grades, mask=~has_words),
            tail_probability=pa.array(tail_probs, mask=~has_words),
            kept=has_words & (tail_probs >= min_probability),
        )

    return apply_text_udf(
        docs.sparkSession,
        predict,
        "expected_grade DOUBLE, tail_probability DOUBLE, kept BOOLEAN",
    )
