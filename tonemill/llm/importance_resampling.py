"""Select documents that resemble a target corpus using importance resampling.

A hashed bag-of-n-grams model is fitted to both the corpus and the target (Xie et al., "Data selection for
language models via importance resampling", 2023). A document's weight is the mean log-likelihood ratio
of its n-grams. Adding Gumbel noise and taking the top scores then samples without replacement, with
probability proportional to the exponential of the weight.

Log ratios, weights and scores are integer thousandths of a nat, so sums are exact in any order. Texts are
read twice, to count and to score; only bucket counts and one narrow row per document are shuffled.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tonemill.llm.arrays import segment_sums
from tonemill.llm.corpus import (
    ROW_KEY,
    Columns,
    join_materialized,
    select_keyed_texts,
    map_batches,
    map_chunks,
    select_one_row_per_key,
    materialize,
)
from tonemill.llm.words import Terms
from tonemill.operators.ranking import add_row_numbers
from tonemill.operators.relational import aggregate, project, repartition_if_small
from tonemill.session import run_concurrently

SCALE = 1000

# After ASCII lowercasing, this matches every non-alphanumeric ASCII character.
_SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MAX_BUCKETS = 1 << 22


@dataclass(frozen=True)
class Features:
    """Feature hashing settings. Each n-gram of up to ``max_words`` words is space-joined and bucketed by CRC-32."""

    max_words: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.max_words < 1 or not 0 < self.buckets <= _MAX_BUCKETS:
            raise ValueError(
                f"Features need at least one word, and from 1 to {_MAX_BUCKETS} buckets."
            )


@dataclass(frozen=True)
class SamplingConfig:
    """Sample ``percent`` of the documents that have at least ``min_words`` words, rounded down."""

    percent: int = 25
    min_words: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError("The percentage lies between 0 and 100.")


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (``gains``) of the target relative to the corpus."""

    features: Features
    gains: np.ndarray

    def weigh(self, texts: pa.Array) -> Columns:
        """Return each text's ``n_words``, ``n_features`` and ``weight`` (floored mean log ratio; 0 if no features)."""
        ngram_counts, log_ratio_sums = [], 0
        for buckets, offsets in ngram_buckets(texts, self.features):
            ngram_counts.append(np.diff(offsets))
            log_ratio_sums = log_ratio_sums + segment_sums(
                self.gains.take(buckets), offsets
            )
        n_features = sum(ngram_counts)
        return {
            "n_words": ngram_counts[0],
            "n_features": n_features,
            "weight": log_ratio_sums // np.maximum(n_features, 1),
        }


def fit_importance(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit an importance model on the ``text`` of all corpus and target rows, with add-one smoothing.

    Duplicate rows count each time and null texts are ignored. An empty table yields a uniform distribution.
    """
    count_jobs = (partial(_smoothed_counts, rows, features) for rows in (docs, target))
    corpus_counts, target_counts = run_concurrently(docs.sparkSession, *count_jobs)
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    # NumPy's logarithm can differ in the last bit between processors, which could change the floored value.
    return ImportanceModel(
        features,
        np.array([math.floor(SCALE * math.log(ratio)) for ratio in ratios.tolist()]),
    )


def rank_documents(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score``, ``rank`` and ``n_words`` for each row.

    Sampled rows are ranked from 1 by descending score, then ascending id; the others have a null rank.
    The noise is derived from the seed and the id, so results are reproducible; a row with a null id uses
    its text hash instead and sorts last on ties. Null or empty text has no features and a weight of 0, and
    long text is not truncated. Duplicate rows are separate documents with consecutive ranks. Other columns
    are ignored, and empty input produces an empty result.
    """
    return _rank_with_row_keys(docs, model, config).drop(*ROW_KEY)


def resample(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig = SamplingConfig()
) -> DataFrame:
    """Return the rows sampled by ``rank_documents`` with all their columns, adding or replacing ``rank``."""
    ranked = _rank_with_row_keys(docs, model, config)
    key_counts = aggregate(
        ranked, list(ROW_KEY), row_count="count(*)", draws="count(rank)"
    )
    sampled_docs = select_one_row_per_key(
        docs, materialize(key_counts.filter("draws > 0"))
    )
    return join_materialized(
        sampled_docs,
        materialize(ranked.filter("rank IS NOT NULL").select(*ROW_KEY, "rank")),
        "inner",
    )


def ngram_buckets(
    texts: pa.Array, features: Features
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the buckets of all n-grams and their per-text offsets, for each n from 1 to ``max_words``.

    An n-gram is encoded as a pair of its prefix and its last word. Only distinct pairs are checksummed,
    incrementally from the checksum of the prefix.
    """
    words = Terms(
        pc.split_pattern_regex(pc.ascii_lower(texts.fill_null("")), _SEPARATOR_PATTERN)
    )
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    space_prefixed_words = np.array([b" " + word for word in vocabulary], object)
    text_ends = np.repeat(words.bounds[1:], np.diff(words.bounds))

    starts = np.arange(len(text_ends))
    ngram_ids = words.indices
    checksums = np.fromiter(map(zlib.crc32, vocabulary), np.int64)
    for shift in range(features.max_words):
        if shift:
            in_bounds = starts + shift < text_ends[starts]
            starts = starts[in_bounds]
            pairs = pc.dictionary_encode(
                ngram_ids[in_bounds].astype(np.int64) << 32
                | words.indices[starts + shift]
            )
            ngram_ids = pairs.indices.to_numpy()
            distinct_pairs = pairs.dictionary.to_numpy()
            extended_checksums = map(
                zlib.crc32,
                space_prefixed_words[distinct_pairs & 0xFFFFFFFF],
                checksums[distinct_pairs >> 32].tolist(),
            )
            checksums = np.fromiter(extended_checksums, np.int64, len(distinct_pairs))
        yield (checksums % features.buckets).take(ngram_ids), np.searchsorted(
            starts, words.bounds
        )


def _smoothed_counts(rows: DataFrame, features: Features) -> np.ndarray:
    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for buckets, _ in ngram_buckets(batch["text"], features):
                counts += np.bincount(buckets, minlength=features.buckets)
        yield {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}

    partial_counts = map_batches(
        project(repartition_if_small(rows), text="string(text)"),
        count_buckets,
        "bucket BIGINT, count BIGINT",
    )
    totals = aggregate(partial_counts, ["bucket"], count="sum(count)").toArrow()
    return (
        np.bincount(
            totals["bucket"].to_numpy(), totals["count"].to_numpy(), features.buckets
        )
        + 1.0
    )


def _rank_with_row_keys(
    docs: DataFrame, model: ImportanceModel, config: SamplingConfig
) -> DataFrame:
    def compute_weights(batch: pa.RecordBatch) -> Columns:
        return {name: batch[name] for name in ("doc_id", *ROW_KEY)} | model.weigh(
            batch["text"]
        )

    weighted = map_chunks(
        select_keyed_texts(repartition_if_small(docs), "bigint(doc_id) AS doc_id"),
        compute_weights,
        "doc_id BIGINT, doc_key BIGINT, text_hash BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT",
    )
    noise_key_expr = (
        f"concat('{config.seed}:', nvl(string(doc_id), concat('text ', text_hash)))"
    )
    uniform_expr = f"(bigint(conv(left(sha2({noise_key_expr}, 256), 8), 16, 10)) + 0.5D) / {1 << 32}D"
    scored = project(
        weighted,
        "*",
        score=f"weight + floor(-{SCALE}D * ln(-ln({uniform_expr})))",
        is_eligible=f"n_words >= {config.min_words}",
        copy_no="monotonically_increasing_id()",
    )
    numbered = add_row_numbers(
        materialize(scored), ["is_eligible"], ["score DESC", *ROW_KEY, "copy_no"]
    )
    rank_expr = f"IF(is_eligible AND row_no < group_size * {config.percent} DIV 100, row_no + 1, NULL) AS rank"
    return project(
        numbered,
        "doc_id",
        "n_features",
        "weight",
        "score",
        rank_expr,
        "n_words",
        *ROW_KEY,
    )
