"""Sentiment polarity expressions for star ratings, terms and classifier margins."""

NEUTRAL_RATING = 3

# A margin is a raw weighted sum, not a probability. Only margins above this threshold are predicted positive.
DECISION_THRESHOLD = 0.5


def is_polar(rating: str = "rating") -> str:
    """Check whether a rating is positive or negative, rather than unrated or neutral."""
    return f"({rating} > 0 AND {rating} <> {NEUTRAL_RATING})"


def label(rating: str = "rating", cutoff: int = NEUTRAL_RATING) -> str:
    """Return 1 if the rating is above the cutoff, otherwise 0."""
    return f"int({rating} > {cutoff})"


def prediction(margin: str = "margin", threshold: float = DECISION_THRESHOLD) -> str:
    """Return 1 if the margin is strictly above the threshold, otherwise 0."""
    return f"int({margin} > {threshold}D)"


def pmi_score(n_pos: str, n_neg: str, total_pos: str, total_neg: str) -> str:
    """Compute a term's pointwise mutual information (PMI) score: PMI(positive) minus PMI(negative).

    A class in which the term never occurs contributes 0. No smoothing is applied, so this is not
    equivalent to a single log odds ratio.
    """
    term_probability = f"(({n_pos} + {n_neg}) / ({total_pos} + {total_neg}))"

    def class_pmi(count: str, total: str) -> str:
        return f"IF({count} > 0, log2({count} / {total} / {term_probability}), 0D)"

    return f"({class_pmi(n_pos, total_pos)} - {class_pmi(n_neg, total_neg)})"
