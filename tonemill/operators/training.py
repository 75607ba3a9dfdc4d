"""Train a single model, or one model per group, from labelled texts."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tonemill.functions import polarity
from tonemill.functions.sql import literal, literals, struct
from tonemill.operators import descent
from tonemill.operators.features import (
    Layout,
    encode,
    aggregate_lexicon_statistics,
    compute_margins,
)
from tonemill.operators.language import Language
from tonemill.operators.model import Model
from tonemill.operators.relational import (
    aggregate,
    literal_dataframe,
    project,
    row_count,
)
from tonemill.operators.svm import Trainer
from tonemill.operators.vectors import Shape
from tonemill.operators.vocabulary import learn_vocabulary
from tonemill.session import run_concurrently
from tonemill.storage import checkpoint, get_write_metrics

# Each model is a separate distributed fit launched from the driver, so their number must be capped.
MAX_MODELS = 1000

_LAST_FEATURE_INDEX = "try_element_at(features.feature_index, -1)"


def prepare_examples(texts: DataFrame, language: Language) -> DataFrame:
    """Analyse labelled texts, drop those without stems, and checkpoint the result for later passes.

    The ``training_count`` write metric counts the 'train' rows, or all rows if there is no ``dataset`` column.
    """
    is_training = "dataset = 'train'" if "dataset" in texts.columns else "true"
    return checkpoint(
        language.analyse(texts).filter("size(stems) > 0"),
        training_count=f"count_if({is_training})",
    )


def training_count(prepared: DataFrame) -> int:
    """Return the number of training examples written by ``prepare_examples``."""
    return get_write_metrics(prepared)["training_count"]


def learn_resources(
    examples: DataFrame,
    language: Language,
    lexicons: DataFrame,
    groups: Sequence[str] = (),
    max_terms: int | None = None,
) -> list[DataFrame]:
    """Return the learned vocabulary and the lexicons, both checkpointed because training reads them repeatedly."""
    return run_concurrently(
        examples.sparkSession,
        lambda: checkpoint(
            learn_vocabulary(examples, language.stop_words, groups, max_terms=max_terms)
        ),
        lambda: lexicons if get_write_metrics(lexicons) else checkpoint(lexicons),
    )


def train_model(
    examples: DataFrame,
    language: Language,
    lexicons: DataFrame,
    trainer: Trainer = Trainer(),
    layout: Layout = Layout(),
    count: int | None = None,
) -> Model:
    """Learn vocabulary and weights from prepared examples with ``example_id`` and ``label``.

    Pass ``count`` if the number of examples is already known, to avoid counting them.
    """
    count = row_count(examples) if count is None else count
    examples = examples.selectExpr("example_id", "label", "stems", "emoticons")
    vocabulary = None
    if not layout.term_slots:
        vocabulary, lexicons = learn_resources(
            examples, language, lexicons, max_terms=trainer.max_terms
        )
    num_features = layout.term_offset + (layout.term_slots or row_count(vocabulary))
    weights = trainer.fit(
        encode(examples, lexicons, vocabulary, layout), count, num_features
    )
    return Model(language, lexicons, vocabulary, weights, layout)


def lexicon_model_margins(
    examples: DataFrame,
    lexicons: DataFrame,
    layouts: Mapping[str, Layout],
    trainer: Trainer = Trainer(),
) -> DataFrame:
    """Fit a lexicon-only model per named layout and return ``config``, ``label`` and ``margin`` for the test set.

    All statistics are computed in one pass over the prepared examples. Each model has only a few weights, so
    they are inlined in the margin's SQL expression.
    """
    stat_cols = {
        stat: f"{stat.lexicon}_{stat.name}"
        for layout in layouts.values()
        for stat in layout.statistics
    }
    lexicon_names = sorted({stat.lexicon for stat in stat_cols})
    lexicon_stats = checkpoint(
        aggregate_lexicon_statistics(
            examples,
            lexicons,
            lexicon_names,
            **{name: s.sql for s, name in stat_cols.items()},
        )
    )

    def build_features_sql(layout: Layout) -> str:
        structs = (
            struct(feature_index=n, feature_value=stat_cols[stat])
            for n, stat in enumerate(layout.statistics)
        )
        return f"array({', '.join(structs)})"

    def build_margin_sql(layout: Layout, weights: np.ndarray) -> str:
        return " + ".join(
            f"{literal(w)} * {stat_cols[stat]}"
            for stat, w in zip(layout.statistics, weights.tolist())
        )

    layout_features = f"posexplode(array({', '.join(map(build_features_sql, layouts.values()))})) AS (fit_no, features)"
    shapes = [
        Shape(training_count(examples), layout.term_offset, trainer.penalty)
        for layout in layouts.values()
    ]
    fitted_weights = trainer.solve_each(
        lexicon_stats.filter("dataset = 'train'").selectExpr("*", layout_features),
        shapes,
    )
    margins = dict(
        zip(
            layouts,
            map(build_margin_sql, layouts.values(), fitted_weights),
            strict=True,
        )
    )
    return project(
        lexicon_stats.filter("dataset = 'test'"), "label", **margins
    ).unpivot("label", None, "config", "margin")


def encode_groups(
    examples: DataFrame,
    language: Language,
    lexicons: DataFrame,
    groups: Sequence[str] = (),
    trainer: Trainer = Trainer(),
    learn_from: Sequence[str] = ("train",),
) -> tuple[DataFrame, DataFrame]:
    """Return each group's vocabulary, learned from the ``learn_from`` datasets, and all rows encoded with it."""
    training = examples.filter(f"dataset IN ({literals(learn_from)})")
    vocabulary, lexicons = learn_resources(
        training, language, lexicons, groups, trainer.max_terms
    )
    return vocabulary, checkpoint(
        encode(examples, lexicons, vocabulary, groups=groups).drop("stem_count")
    )


def fit_weights(
    encoded: DataFrame, groups: Sequence[str] = (), trainer: Trainer = Trainer()
) -> DataFrame:
    """Fit one model per group of encoded examples and return its ``feature_index`` and ``weight`` rows.

    Each model is a separate distributed fit, so a group may hold any fraction of the data and never
    influences another; several fits run concurrently. A ``penalty`` column, constant within each
    group, overrides the trainer's penalty.
    """
    spark = encoded.sparkSession
    shapes = aggregate(
        encoded,
        groups,
        example_count="count(*)",
        width=f"greatest({Layout().term_offset}, max({_LAST_FEATURE_INDEX}) + 1)",
        penalty=(
            "max(penalty)"
            if "penalty" in encoded.columns
            else f"double({trainer.penalty})"
        ),
    )
    shape_rows = shapes.take(MAX_MODELS + 1)
    if len(shape_rows) > MAX_MODELS:
        raise ValueError(
            f"There are more than {MAX_MODELS} values of {', '.join(groups)} to train models for."
        )
    if not groups:
        return trainer.fit(encoded, shape_rows[0].example_count, shape_rows[0].width)

    keys = [(*row[: len(groups)], fit_no) for fit_no, row in enumerate(shape_rows)]
    fit_ids = broadcast(
        literal_dataframe(
            spark,
            keys,
            project(shapes, *groups, fit_no="0").schema.toNullable().toDDL(),
        )
    )
    weights = trainer.fit_each(
        encoded.join(fit_ids, list(groups)),
        [Shape(*row[len(groups) :]) for row in shape_rows],
    )
    return checkpoint(
        weights.join(fit_ids, "fit_no").select(*groups, "feature_index", "weight")
    )


def adaptation_steps(
    model: Model, reviews: DataFrame, schedule: descent.StepSchedule
) -> closing[Iterator[descent.DescentStep]]:
    """Return gradient descent steps that fine-tune the model's weights on labelled reviews.

    Use the result in a ``with`` block. The vocabulary is unchanged.
    """
    texts = reviews.selectExpr("review_id AS example_id", "label", "message")
    return closing(
        descent.run_gradient_descent(
            checkpoint(model.encode(texts).filter("stem_count > 0")),
            model.weights,
            schedule,
        )
    )


def predict(
    encoded: DataFrame, weights: DataFrame, groups: Sequence[str] = ()
) -> DataFrame:
    """Replace ``features`` with ``margin`` and ``prediction``, using the model for each row's group."""
    return project(
        compute_margins(encoded, weights, groups), "*", prediction=polarity.prediction()
    )
