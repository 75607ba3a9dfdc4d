"""Label reviews and split them into training and validation sets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tonemill.functions import polarity
from tonemill.functions.numbers import DEFAULT_SEED, deterministic_uniform
from tonemill.operators.relational import project


@dataclass(frozen=True)
class SplitRatios:
    """Relative sizes of a class's train, validation and unused splits."""

    train: float
    validation: float
    unused: float = 0

    def dataset(self, random_value: str) -> str:
        """Return SQL that maps a random value in [0, 1) to a dataset name."""
        total = self.train + self.validation + self.unused
        return f"""CASE
            WHEN {random_value} < {self.train / total}D THEN 'train'
            WHEN {random_value} < {(self.train + self.validation) / total}D THEN 'validation'
            ELSE 'unused' END"""


# Positive reviews far outnumber negative ones, so downsample them by leaving out two in five.
POSITIVE_SPLIT_RATIOS = SplitRatios(train=2, validation=1, unused=2)
NEGATIVE_SPLIT_RATIOS = SplitRatios(train=2, validation=1)


def add_polarity_labels(reviews: DataFrame) -> DataFrame:
    """Filter to reviews with a clearly positive or negative rating and add ``label``."""
    return project(reviews.filter(polarity.is_polar()), "*", label=polarity.label())


def stratified_split(
    reviews: DataFrame,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
    positive: SplitRatios = POSITIVE_SPLIT_RATIOS,
    negative: SplitRatios = NEGATIVE_SPLIT_RATIOS,
) -> DataFrame:
    """Add ``dataset``: 'train', 'validation', 'unused', or 'excluded' if a review lacks text or a polar rating.

    The assignment depends only on the seed and the row's key, so it is deterministic and needs
    no shuffle.
    """
    random_value = deterministic_uniform(*key, seed=seed)
    split_expr = f"IF({polarity.label()} = 1, {positive.dataset(random_value)}, {negative.dataset(random_value)})"
    is_eligible = f"message <> '' AND {polarity.is_polar()}"
    return project(reviews, "*", dataset=f"IF({is_eligible}, {split_expr}, 'excluded')")
