"""Language identification using one character-level language model per language.

Each model is an interpolated Kneser-Ney model (Chen and Goodman, 1998) over lowercase letters, with
every run of other characters collapsed to one separator. A text is assigned the language with the lowest
cross-entropy per character. Held-out texts calibrate a cross-entropy threshold for each
language, above which the prediction is rejected.

An n-gram is packed into a 64-bit integer, 16 bits per symbol, with the last symbol in the lowest bits.
Shifting it gives its context, and masking it gives the n-gram of the next lower order.

Each model is partitioned by context into shards of sorted hash arrays, which tasks build and store. Texts are
scored without a shuffle, one language and one shard at a time, so models can be of any size.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from tonemill.llm.arrays import (
    counts_to_offsets,
    find,
    concat_ranges,
    run_start_mask,
    hash_integers,
    to_struct_array,
    segment_sums,
)
from tonemill.llm.characters import SymbolSequences, symbol_table
from tonemill.llm.corpus import (
    Columns,
    limit_arrow_batch_size,
    map_chunks,
    iter_chunks,
    materialize,
    with_struct_fields,
)
from tonemill.llm.shards import (
    BATCH_GROUP_BYTES,
    ShardStore,
    create_shard_store,
    group_batches_by_size,
)
from tonemill.operators.relational import aggregate, lookup_join, project, row_count

ORDER = 4
MAX_LANGUAGES = 10_000
UNDETERMINED = "und"

_SYMBOL_BITS = 16
_PREDICTION_SCHEMA = (
    "lang_pred STRING, score DOUBLE, cross_entropy DOUBLE, accepted BOOLEAN"
)
# A context modulo this prime depends on all of its symbols and is used as the shard key.
_SHARD_HASH_PRIME = 1_000_003


@dataclass(frozen=True)
class TrainingConfig:
    """Settings for training the language models.

    No texts are sampled out and no n-grams pruned. A language gets one shard per ``shard_entries``
    highest-order n-grams; sharding does not affect results. One in ``calibrate_one_in`` texts is also scored by
    models trained on the rest, and each language's threshold is set so that ``rejection_rate`` of its
    calibration texts would be rejected.
    """

    discount: float = 0.75
    shard_entries: int = 1_000_000
    calibrate_one_in: int = 10
    rejection_rate: float = 0.01


class NgramTable:
    """One shard's contexts and n-grams of a single order, each stored as sorted hashes and their values."""

    def __init__(self, entries: pa.Table, discount: float):
        entries = entries.sort_by("gram")
        grams = entries["gram"].to_numpy().view(np.uint64)
        counts = entries["count"].to_numpy()
        contexts = grams >> np.uint64(_SYMBOL_BITS)
        offsets = np.append(np.flatnonzero(run_start_mask(contexts)), len(grams))
        totals = segment_sums(counts, offsets)
        successor_counts = np.diff(offsets)
        self._grams, self._shares = _build_hash_lookup(
            grams, (counts - discount) / np.repeat(totals, successor_counts), 0
        )
        self._contexts, self._backoffs = _build_hash_lookup(
            contexts[offsets[:-1]], discount * successor_counts / totals, 1
        )

    def look_up(
        self, gram_hashes: np.ndarray, context_hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the discounted probabilities of the n-grams and the backoff weights of their contexts."""
        return (
            self._shares[find(self._grams, gram_hashes)],
            self._backoffs[find(self._contexts, context_hashes)],
        )


class _NgramLookup(NamedTuple):
    """Hashes, context hashes, shard keys and lower-order suffix indices of the distinct n-grams of one order."""

    grams: np.ndarray
    contexts: np.ndarray
    lots: np.ndarray
    endings: np.ndarray


@dataclass(frozen=True)
class LanguageModels:
    """Sorted ``languages``, each with its cross-entropy threshold and shard names (None for an empty shard)."""

    languages: list[str]
    limits: np.ndarray
    shards: list[list[str | None]]
    shelf: ShardStore
    table: np.ndarray

    def probabilities(self, grams: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each language, the probability of each n-gram's last symbol given its context."""
        lookups = []
        for suffix_length in reversed(range(ORDER)):
            suffixes, suffix_indices = np.unique(
                grams & np.uint64((1 << _SYMBOL_BITS * suffix_length) - 1),
                return_inverse=True,
            )
            contexts = grams >> np.uint64(_SYMBOL_BITS)
            lookups.insert(
                0,
                _NgramLookup(
                    hash_integers(grams),
                    hash_integers(contexts),
                    contexts.view(np.int64) % _SHARD_HASH_PRIME,
                    suffix_indices,
                ),
            )
            grams = suffixes
        return (self._interpolate(shard_names, lookups) for shard_names in self.shards)

    def predict(self, text_chunks: Sequence[pa.Array]) -> pa.StructArray:
        """Compute the output columns of ``identify_languages`` for every text in the chunks."""
        has_letter = (
            pc.match_substring_regex(pa.chunked_array(text_chunks), r"\p{L}")
            .fill_null(False)
            .to_numpy()
        )
        is_scorable = has_letter & bool(self.languages)
        grams = _NgramBatch(text_chunks, self.table)
        best_index = np.full(len(is_scorable), -1)
        min_entropy = np.full(len(is_scorable), np.inf)
        # Adjacent symbols are strongly correlated, so evidence is scaled by the square root of the length.
        weight = np.sqrt(grams.lengths)
        log_evidence = -min_entropy
        for language_index, probabilities in enumerate(
            self.probabilities(grams.distinct)
        ):
            entropies = grams.sum_by_text(-np.log2(probabilities)) / np.maximum(
                grams.lengths, 1
            )
            best_index[is_scorable & (entropies < min_entropy)] = language_index
            min_entropy = np.minimum(min_entropy, entropies)
            log_evidence = np.logaddexp2(log_evidence, -entropies * weight)
        score = np.zeros(len(is_scorable))
        score[is_scorable] = np.exp2(
            -min_entropy[is_scorable] * weight[is_scorable] - log_evidence[is_scorable]
        )
        return to_struct_array(
            lang_pred=np.array([*self.languages, UNDETERMINED], object)[best_index],
            score=score,
            cross_entropy=pa.array(min_entropy, mask=~is_scorable),
            accepted=min_entropy <= np.append(self.limits, -np.inf)[best_index],
        )

    def _interpolate(
        self, shard_names: list[str | None], lookups: list[_NgramLookup]
    ) -> np.ndarray:
        terms = [
            (np.zeros(len(lookup.grams)), np.ones(len(lookup.grams)))
            for lookup in lookups
        ]
        for shard_index, name in enumerate(shard_names):
            for ngram_table, lookup, (discounted_probs, backoffs) in zip(
                self.shelf.get(name) if name else [], lookups, terms
            ):
                in_shard = lookup.lots % len(shard_names) == shard_index
                discounted_probs[in_shard], backoffs[in_shard] = ngram_table.look_up(
                    lookup.grams[in_shard], lookup.contexts[in_shard]
                )
        probabilities = np.array([2.0**-_SYMBOL_BITS])
        for lookup, (discounted_probs, backoffs) in zip(lookups, terms, strict=True):
            probabilities = discounted_probs + backoffs * probabilities[lookup.endings]
        return probabilities


class _NgramBatch:
    """The ``distinct`` n-grams across several chunks of texts, and the text ``lengths`` in symbols."""

    def __init__(self, text_chunks: Sequence[pa.Array], table: np.ndarray):
        self._pieces, dictionaries = [], []
        for symbols in (SymbolSequences(texts, table) for texts in text_chunks):
            encoded = pc.dictionary_encode(_grams(symbols))
            self._pieces.append((encoded.indices.to_numpy(), symbols.bounds))
            dictionaries.append(encoded.dictionary)
        merged = pc.dictionary_encode(pa.concat_arrays(dictionaries))
        self._places = np.split(
            merged.indices.to_numpy(),
            counts_to_offsets(list(map(len, dictionaries)))[1:-1],
        )
        self.distinct = merged.dictionary.to_numpy()
        self.lengths = np.concatenate([np.diff(offsets) for _, offsets in self._pieces])

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, given per distinct n-gram, over the n-grams of each text."""
        chunks = zip(self._places, self._pieces, strict=True)
        return np.concatenate(
            [
                segment_sums(
                    values[merged_indices].take(local_indices), offsets, np.float64
                )
                for merged_indices, (local_indices, offsets) in chunks
            ]
        )


def train_language_models(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModels:
    """Train on all rows with non-null ``text`` and ``lang``; no other column is read.

    Duplicate rows are counted each time. A language with no text in the calibration split rejects nothing.
    Shards are stored in scratch space, so the models are only valid within the scope that created them.
    """
    # Split by text hash so that duplicates of a calibration text cannot leak into the training split.
    labelled = project(
        docs.dropna(subset=["text", "lang"]),
        text="string(text)",
        lang="string(lang)",
        calibrates=f"pmod(xxhash64(text), {config.calibrate_one_in}) = 0",
    )
    partial_counts = map_chunks(
        labelled,
        partial(_count, symbol_table("LM")),
        "lang STRING, calibrates BOOLEAN, gram BIGINT, count BIGINT",
    )
    counts = materialize(
        aggregate(
            partial_counts,
            ["lang", "gram"],
            count="sum(count)",
            rest="sum(IF(calibrates, 0, count))",
        )
    )

    calibration_models = _estimate_models(
        project(counts.filter("rest > 0"), "lang", "gram", count="rest"), config
    )
    correct_predictions = identify_languages(
        labelled.filter("calibrates"), calibration_models
    ).filter("lang_pred = lang")
    # Rounding up to hundredths of a bit keeps the exact percentile's aggregation state small.
    quantile = (
        f"percentile(ceil(100 * cross_entropy), {1 - config.rejection_rate}D) / 100"
    )
    thresholds = dict(
        aggregate(correct_predictions, ["lang"], limit=quantile).dropna().collect()
    )
    models = _estimate_models(counts, config)
    return replace(
        models,
        limits=np.array(
            [thresholds.get(language, np.inf) for language in models.languages]
        ),
    )


def identify_languages(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """Add a language prediction to each row, based only on its full ``text``.

    ``lang_pred`` is the language with the lowest ``cross_entropy``, with ties broken by name, and ``score``
    is its confidence relative to the others, from 0 to 1. ``accepted`` is false if the cross-entropy exceeds
    that language's threshold. A text that is null or has no letters is 'und' with score 0, as is every text if no
    language was trained. Other columns pass through unless a new column has the same name. Duplicate rows
    are preserved, and empty input gives an empty result.
    """
    limit_arrow_batch_size(docs.sparkSession)
    batch_group_bytes = BATCH_GROUP_BYTES.of(docs.sparkSession)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch_group in group_batches_by_size(
            iter_chunks(pa.record_batch({"text": texts}) for texts in batches),
            batch_group_bytes,
        ):
            yield models.predict([chunk["text"] for chunk in batch_group])

    # Spark inlines a deterministic UDF into every filter on its result, which would evaluate it twice.
    return with_struct_fields(
        docs,
        arrow_udf(predict, _PREDICTION_SCHEMA).asNondeterministic()(
            col("text").cast("string")
        ),
    )


def _estimate_models(counts: DataFrame, config: TrainingConfig) -> LanguageModels:
    """Estimate the models from the highest-order n-gram counts.

    Lower orders use continuation counts: the number of distinct symbols that precede the n-gram.
    """
    shard_counts = materialize(
        aggregate(counts, ["lang"], shards=f"ceil(count(*) / {config.shard_entries})")
    )
    if row_count(shard_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} values; it cannot name languages."
        )

    lower_orders = project(
        counts, "lang", "gram", level=f"explode(sequence(1, {ORDER - 1}))"
    )
    extensions = project(
        lower_orders, "lang", "level", gram=_gram_suffix("level + 1")
    ).distinct()
    entries = aggregate(
        extensions,
        ["lang", "level", f"{_gram_suffix('level')} AS gram"],
        count="count(*)",
    ).union(counts.selectExpr("lang", str(ORDER), "gram", "count"))
    shard_expr = (
        f"shiftrightunsigned(gram, {_SYMBOL_BITS}) % {_SHARD_HASH_PRIME} % shards"
    )
    by_shard = project(
        lookup_join(entries, shard_counts, ["lang"], "inner"),
        *entries.columns,
        shard=shard_expr,
    ).groupBy("lang", "shard")
    shard_store = create_shard_store(counts.sparkSession)

    def build_shard(shard_entries: pa.Table) -> pa.Table:
        ngram_tables = [
            NgramTable(
                shard_entries.filter(pc.field("level") == order), config.discount
            )
            for order in range(1, ORDER + 1)
        ]
        return (
            shard_entries.select(["lang", "shard"])
            .slice(0, 1)
            .append_column("name", [[shard_store.put(ngram_tables)]])
        )

    shard_names = {
        language: [None] * count for language, count in sorted(shard_counts.collect())
    }
    for language, shard_index, name in by_shard.applyInArrow(
        build_shard, "lang STRING, shard BIGINT, name STRING"
    ).collect():
        shard_names[language][shard_index] = name
    return LanguageModels(
        list(shard_names),
        np.full(len(shard_names), np.inf),
        list(shard_names.values()),
        shard_store,
        symbol_table("LM"),
    )


def _gram_suffix(length_expr: str) -> str:
    """Return a SQL expression for the last ``length_expr`` symbols of ``gram``."""
    return f"gram & shiftrightunsigned(-1L, 64 - {_SYMBOL_BITS} * ({length_expr}))"


def _grams(symbols: SymbolSequences) -> np.ndarray:
    """Return the highest-order n-gram ending at each symbol, zero-padded at the start of each text."""
    grams = symbols.values.astype(np.uint64)
    lengths = np.diff(symbols.bounds)
    for lag in range(1, ORDER):
        lagged = np.roll(symbols.values, lag).astype(np.uint64)
        lagged[concat_ranges(symbols.bounds[:-1], np.minimum(lengths, lag))] = 0
        lagged <<= np.uint64(_SYMBOL_BITS * lag)
        grams |= lagged
    return grams


def _count(table: np.ndarray, piece: pa.RecordBatch) -> Columns:
    groups = (
        pa.table(piece)
        .group_by(["lang", "calibrates"], use_threads=False)
        .aggregate([("text", "list")])
    )
    group_counts = [
        np.unique(_grams(SymbolSequences(texts.values, table)), return_counts=True)
        for texts in groups["text_list"]
    ]
    grams, counts = map(np.concatenate, zip(*group_counts, strict=True))
    group_indices = np.repeat(
        np.arange(len(group_counts)),
        [len(group_grams) for group_grams, _ in group_counts],
    )
    labels = {
        name: groups[name].combine_chunks().take(group_indices)
        for name in ("lang", "calibrates")
    }
    return labels | {"gram": grams.view(np.int64), "count": counts}


def _build_hash_lookup(
    keys: np.ndarray, values: np.ndarray, default: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted key hashes and their values, with ``default`` appended for missing keys."""
    hashes = hash_integers(keys)
    order = np.argsort(hashes)
    return hashes[order], np.append(values[order], default).astype(np.float32)
