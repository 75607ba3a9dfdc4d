"""Brute-force reference implementations of computations that cannot be expressed in SQL."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from xml.etree import ElementTree

import numpy as np

SPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def parse_integer(text: str | None, bits: int = 64) -> int | None:
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def clean(message: str) -> str:
    return "".join(
        c
        for line in message.split("\n")
        for c in line.strip(SPACE_AND_CONTROL_CHARS)
        if c >= " "
    )


def stem(word: str, rules: dict[str, str], vowels: str) -> str:
    for stem_len in range(2, len(word)):
        if set(word[: stem_len - 1]) & set(vowels) and word[stem_len:] in rules:
            return word[:stem_len] + rules[word[stem_len:]]
    return word


@dataclass
class Review:
    user_id: int | None
    rating: int | None
    message: str
    is_unrated: bool

    @property
    def is_accepted(self) -> bool:
        return self.user_id is not None and self.rating is not None


@dataclass
class Record:
    record_id: int
    business_id: int
    name: str
    category: str
    cities: list[str]
    reviews: list[Review]


def field(parent: ElementTree.Element, tag: str) -> str:
    return "".join(
        text for element in parent.findall(tag) for text in element.itertext()
    )


def parse_dump(
    rows: Iterable[tuple[int, str | None]],
) -> tuple[list[Record], dict[int, str]]:
    """Return the valid records sorted by record ID, and the error code for each invalid record."""
    records, errors = [], {}
    for record_id, xml in sorted(rows):
        try:
            root = ElementTree.fromstring(xml or "")
        except ElementTree.ParseError:
            errors[record_id] = "malformed"
            continue
        business_id = parse_integer(field(root, "id"))
        if business_id is None:
            errors[record_id] = "bad_id"
            continue
        reviews = [
            Review(
                parse_integer(field(review, "user_id")),
                parse_integer(field(review, "rating") or "-1", bits=32),
                clean(field(review, "message")),
                not field(review, "rating"),
            )
            for review in root.findall("reviews/review")
        ]
        name, category = (
            field(root, tag).strip(SPACE_AND_CONTROL_CHARS)
            for tag in ("name", "category")
        )
        cities = [field(city, ".") for city in root.findall("cities/city")]
        records.append(Record(record_id, business_id, name, category, cities, reviews))
    return records, errors


def flatten_reviews(records: list[Record]) -> list[tuple]:
    return [
        (
            record.record_id,
            position,
            review.user_id,
            review.rating,
            record.business_id,
            review.message,
        )
        for record in records
        for position, review in enumerate(record.reviews)
        if review.is_accepted
    ]


def get_latest_records(rows: Iterable[tuple[int, str | None]]) -> dict[int, Record]:
    return {record.business_id: record for record in parse_dump(rows)[0]}


def lexicon(
    occurrences: Iterable[tuple[str, int]],
) -> list[tuple[str, int, int, float]]:
    """Compute (term, positive count, negative count, PMI score) rows from (term, label) occurrences."""
    counts = Counter(occurrences)
    vocabulary = {term for term, _ in counts if counts[term, 0] + counts[term, 1] > 5}
    totals = [sum(counts[term, label] for term in vocabulary) for label in (0, 1)]

    def pmi(term: str, label: int) -> float:
        if not counts[term, label]:
            return 0.0
        frequency = counts[term, 0] + counts[term, 1]
        return math.log2(
            counts[term, label] * sum(totals) / (frequency * totals[label])
        )

    return [(t, counts[t, 1], counts[t, 0], pmi(t, 1) - pmi(t, 0)) for t in vocabulary]


def roc_auc(rows: Iterable) -> float:
    """Compute ROC AUC by comparing every positive row with every negative row."""
    rows = list(rows)
    positives, negatives = (
        [row.margin for row in rows if row.label == label] for label in (1, 0)
    )
    return float(np.mean((np.sign(np.subtract.outer(positives, negatives)) + 1) / 2))


def negative_f1(rows: Iterable) -> float:
    confusion = Counter((row.label, row.prediction) for row in rows)
    return (
        2 * confusion[0, 0] / (2 * confusion[0, 0] + confusion[0, 1] + confusion[1, 0])
    )


def build_signed_matrix(
    entries: list[tuple[int, int, int, float]], num_features: int
) -> np.ndarray:
    """Build a dense matrix from (id, label, feature, value) entries: one row per example, negated for label 0."""
    row_by_id = {
        example_id: row
        for row, example_id in enumerate({entry[0] for entry in entries})
    }
    matrix = np.zeros((len(row_by_id), num_features))
    for example_id, label, feature, value in entries:
        matrix[row_by_id[example_id], feature] = value if label else -value
    return matrix


def descent(
    signed_matrix: np.ndarray, weights: np.ndarray, step_sizes: Iterable[float]
) -> Iterator[np.ndarray]:
    """Yield the weights after each subgradient descent step on the L2-regularized hinge loss."""
    for step_size in step_sizes:
        neg_gradient = signed_matrix[signed_matrix @ weights < 1].sum(axis=0)
        weights = weights * (1 - 0.01 * step_size) + step_size * neg_gradient / len(
            signed_matrix
        )
        yield weights


def hinge_loss(signed_matrix: np.ndarray, weights: np.ndarray) -> float:
    return float(np.maximum(0, 1 - signed_matrix @ weights).mean())


def objective_lower_bound(signed_matrix: np.ndarray, reg_param: float) -> float:
    """Compute a lower bound within 0.0002 of the minimum training objective using dual coordinate ascent."""
    duals = np.zeros(len(signed_matrix))
    weights = np.zeros(signed_matrix.shape[1])
    rows = [
        (np.flatnonzero(row), row[row != 0], max(row @ row, 1e-12))
        for row in signed_matrix
    ]
    rng = np.random.default_rng(0)
    while True:
        for i in rng.permutation(len(rows)):
            indices, values, squared_norm = rows[i]
            unclipped_dual = duals[i] + (1 - values @ weights[indices]) / squared_norm
            delta = min(max(unclipped_dual, 0), 1 / (reg_param * len(rows))) - duals[i]
            duals[i] += delta
            weights[indices] += delta * values
        bound = reg_param * (duals.sum() - weights @ weights / 2)
        if (
            hinge_loss(signed_matrix, weights)
            + reg_param / 2 * weights @ weights
            - bound
            < 0.0002
        ):
            return float(bound)
