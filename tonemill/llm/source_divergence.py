"""Audit how term distributions differ between the sources of each language.

A term is a run of ASCII letters and non-ASCII characters, with A to Z lowercased. The first pass selects
each language's vocabulary and compiles it into a minimal acyclic transducer. The second pass streams the
texts through the transducer to encode each term as an ordinal: an integer that preserves the terms' sort
order and can therefore break ties. Only the reported terms are decoded back to strings.

Shares (relative frequencies) are fixed-point integers in parts per billion, and all arithmetic is exact.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tonemill.llm.arrays import parent_indices, run_start_mask
from tonemill.llm.corpus import Columns, map_batches, materialize
from tonemill.llm.shards import BATCH_GROUP_BYTES, group_batches_by_size
from tonemill.llm.transducer import Vocabulary, build_vocabulary
from tonemill.llm.words import Terms
from tonemill.operators.ranking import window_clause, top_n_per_group
from tonemill.operators.relational import (
    aggregate,
    lookup_join,
    project,
    repartition_if_small,
)
from tonemill.settings import MEBIBYTE

SCALE = 1_000_000_000

_GROUP_KEYS = ["lang", "source"]
_LETTERS_ONLY_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
# Each vocabulary word is a language and a term separated by this byte, which never occurs in a term.
_MARKER_BYTE = b"\0"


@dataclass(frozen=True)
class AuditConfig:
    """Settings for the source divergence audit.

    A language's vocabulary contains the terms that occur in at least ``min_documents`` of its documents.
    ``smoothing`` is added to every count, and up to ``top_terms`` terms are reported per source.

    The remaining settings limit per-task memory and do not affect results. Each transducer holds
    ``shard_bytes`` of terms, and distances are summed for two tiles of about ``tile_sources`` sources
    over ``block_terms`` terms at a time.
    """

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    shard_bytes: int = 4 * MEBIBYTE
    tile_sources: int = 128
    block_terms: int = 2048

    def share(self, count: str, total: str) -> str:
        """Return SQL for ``count``'s share of ``total``, smoothed over the language's ``terms`` and never 0."""
        numerator = f"({count} + {self.smoothing})"
        denominator = f"greatest({total} + {self.smoothing} * terms, 1)"
        # Fall back to DECIMAL because the product overflows 64 bits above about nine billion occurrences.
        return f"1 + nvl(try_multiply({numerator}, {SCALE}L) DIV {denominator}, CAST({numerator} AS DECIMAL(20)) * {SCALE} DIV {denominator})"


def audit_sources(docs: DataFrame, config: AuditConfig = AuditConfig()) -> DataFrame:
    """Compute pairwise distances and overrepresented terms for the sources of each language.

    ``docs`` must have ``lang``, ``source`` and ``text`` columns. The result has ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``.

    Where ``part`` is 'pair', there is one item for every other source of the language, and the value is
    the L1 distance between the two sources' shares over the vocabulary. Where it is 'term', the items are
    the terms occurring in the source whose share there most exceeds their share in the language. Ranks
    start at 1 for each source and part, ordered by descending value and then by the item's UTF-8 bytes.

    Nulls in the three input columns are treated as empty strings. Each row is one document, with no
    deduplication or truncation. A source without terms has a uniform distribution, and all distances
    are 0 for a language with an empty vocabulary. Other columns are ignored, and empty input produces
    an empty result.
    """
    texts = project(
        repartition_if_small(docs),
        **{name: f"nvl(string({name}), '')" for name in (*_GROUP_KEYS, "text")},
    )
    frequent_words = materialize(
        _document_frequencies(texts)
        .filter(f"documents >= {config.min_documents}")
        .select("lang", "word")
    )
    vocabulary = build_vocabulary(frequent_words, config.shard_bytes)
    counts = materialize(_term_counts(texts, vocabulary))

    source_totals = aggregate(counts, _GROUP_KEYS, total="sum(count)")
    language_stats = aggregate(
        source_totals.unionByName(frequent_words, allowMissingColumns=True),
        ["lang"],
        lang_total="sum(total)",
        sources="count(source)",
        terms="count(word)",
    )
    source_stats = materialize(source_totals.join(language_stats, "lang"))
    nonzero_counts = lookup_join(
        counts.filter("count > 0"), source_stats, _GROUP_KEYS, "inner"
    )
    shares = project(nonzero_counts, "*", share=config.share("count", "total"))
    return _pairwise_distances(shares, source_stats, config).unionByName(
        _overrepresented_terms(shares, vocabulary, config)
    )


class _TermBatch:
    """Tokenized texts from a list of record batches.

    ``groups`` holds the distinct values of the ``key`` columns, and each text belongs to one group.
    """

    def __init__(self, batches: list[pa.RecordBatch], key: Sequence[str]):
        rows = pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        lowercased = pc.ascii_lower(rows["text"])
        *layout_buffers, data = lowercased.buffers()
        letters_only = pa.py_buffer(data.to_pybytes().translate(_LETTERS_ONLY_TABLE))
        self.terms = Terms(
            pc.ascii_split_whitespace(
                pa.Array.from_buffers(
                    lowercased.type, len(rows), [*layout_buffers, letters_only]
                )
            )
        )

        codes = [pc.dictionary_encode(rows[name]).indices.to_numpy() for name in key]
        _, first_indices, group_ids = np.unique(
            codes, axis=1, return_index=True, return_inverse=True
        )
        self.groups = rows.select(key).take(first_indices)
        self._group_of_text = group_ids.ravel()

    def tally(self, once_per_text: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the group IDs, term IDs and counts of all observed (group, term) pairs."""
        text_ids = parent_indices(self.terms.bounds)
        term_ids = self.terms.indices
        if once_per_text:
            text_term_pairs = np.sort(text_ids << 32 | term_ids)
            text_ids, term_ids = np.divmod(
                text_term_pairs[run_start_mask(text_term_pairs)], 1 << 32
            )
        pairs, counts = np.unique(
            self._group_of_text[text_ids] << 32 | term_ids, return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, counts

    def words(self, group_ids: np.ndarray, term_ids: np.ndarray) -> pa.Array:
        """Return the language-prefixed vocabulary word for each (group, term) pair."""
        languages = self.groups["lang"].cast(pa.binary()).take(group_ids)
        return pc.binary_join_element_wise(
            languages, self.terms.distinct.take(term_ids), _MARKER_BYTE
        )


def _document_frequencies(texts: DataFrame) -> DataFrame:
    """Count the ``documents`` containing each ``word``, per ``lang``."""
    batch_group_bytes = BATCH_GROUP_BYTES.of(texts.sparkSession)

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in group_batches_by_size(batches, batch_group_bytes):
            term_batch = _TermBatch(batch_group, ["lang"])
            group_ids, term_ids, counts = term_batch.tally(once_per_text=True)
            yield {
                "lang": term_batch.groups["lang"].take(group_ids),
                "word": term_batch.words(group_ids, term_ids),
                "count": counts,
            }

    partial_counts = map_batches(
        texts.drop("source"), count_documents, "lang STRING, word BINARY, count BIGINT"
    )
    return aggregate(partial_counts, ["lang", "word"], documents="sum(count)")


def _term_counts(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count occurrences of each vocabulary ``ordinal`` per (lang, source) group.

    Every group also gets a sentinel row with a ``count`` of 0, so groups without vocabulary terms are retained.
    """
    batch_group_bytes = BATCH_GROUP_BYTES.of(texts.sparkSession)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch_group in group_batches_by_size(batches, batch_group_bytes):
            term_batch = _TermBatch(batch_group, _GROUP_KEYS)
            group_ids, term_ids, counts = term_batch.tally(once_per_text=False)
            words = pc.dictionary_encode(term_batch.words(group_ids, term_ids))
            ordinals = vocabulary.ordinals(
                words.dictionary.to_numpy(zero_copy_only=False)
            )[words.indices.to_numpy()]
            in_vocabulary = ordinals >= 0
            zeros = np.zeros(len(term_batch.groups), np.int64)
            for group_keys, ordinal, total in (
                (term_batch.groups, zeros - 1, zeros),
                (
                    term_batch.groups.take(group_ids[in_vocabulary]),
                    ordinals[in_vocabulary],
                    counts[in_vocabulary],
                ),
            ):
                yield {
                    "lang": group_keys["lang"],
                    "source": group_keys["source"],
                    "ordinal": ordinal,
                    "count": total,
                }

    partial_counts = map_batches(
        texts, count_terms, "lang STRING, source STRING, ordinal BIGINT, count BIGINT"
    )
    return aggregate(partial_counts, [*_GROUP_KEYS, "ordinal"], count="sum(count)")


def _overrepresented_terms(
    shares: DataFrame, vocabulary: Vocabulary, config: AuditConfig
) -> DataFrame:
    def decode_ordinals(ordinals: pa.Array) -> pa.Array:
        terms = (
            word.rpartition(_MARKER_BYTE)[2]
            for word in vocabulary.spell(ordinals.to_numpy())
        )
        return pa.array([term.decode(errors="replace") for term in terms], pa.string())

    # Each ordinal belongs to one language, so a window partition has at most one row per source.
    with_lang_counts = project(
        shares, "*", lang_count=f"sum(count) {window_clause(['ordinal'])}"
    )
    share_diffs = project(
        with_lang_counts,
        *_GROUP_KEYS,
        "ordinal",
        value=f"share - ({config.share('lang_count', 'lang_total')})",
    )
    top_terms = top_n_per_group(
        share_diffs.filter("value > 0"),
        _GROUP_KEYS,
        ["value DESC", "ordinal"],
        config.top_terms,
    )
    decoded = top_terms.withColumn(
        "item", arrow_udf(decode_ordinals, "STRING")("ordinal")
    )
    return project(
        decoded, *_GROUP_KEYS, "'term' AS part", "item", "value", rank="rank_no"
    )


def _pairwise_distances(
    shares: DataFrame, source_stats: DataFrame, config: AuditConfig
) -> DataFrame:
    """Build the 'pair' rows with a blocked matrix computation. Each cell covers two source tiles and one term block.

    Only the shares of observed terms are shuffled. Each source's default share, used for terms it does not
    contain, is also replicated to each of its cells.
    """
    num_blocks = f"greatest(ceil(terms / {config.block_terms}), 1)"
    num_tiles = f"ceil(sources / {config.tile_sources})"
    tile_columns = [
        *_GROUP_KEYS,
        "terms",
        f"{num_tiles} AS tiles",
        f"pmod(xxhash64(source), {num_tiles}) AS tile",
    ]
    default_shares = project(
        source_stats,
        *tile_columns,
        share=config.share("0L", "total"),
        ordinal="NULL",
        block=f"explode(sequence(0, {num_blocks} - 1))",
    )
    entries = project(
        shares, *tile_columns, "share", "ordinal", block=f"ordinal % {num_blocks}"
    ).union(default_shares)
    replicated = project(
        project(entries, "*", partner="explode(sequence(0, tiles - 1))"),
        *entries.drop("tiles").columns,
        low_tile="least(tile, partner)",
        high_tile="greatest(tile, partner)",
    )
    cells = replicated.groupBy("lang", "block", "low_tile", "high_tile")
    partial_distances = cells.applyInArrow(
        _block_distances, "lang STRING, source STRING, item STRING, value BIGINT"
    )
    distances = aggregate(partial_distances, [*_GROUP_KEYS, "item"], value="sum(value)")
    rank = f"row_number() {window_clause(_GROUP_KEYS, 'value DESC, item')}"
    return project(
        distances, *_GROUP_KEYS, "'pair' AS part", "item", "value", rank=rank
    )


def _block_distances(cell: pa.Table) -> pa.Table:
    """Compute one term block's contribution to the L1 distances between the sources of two tiles.

    Block 0 adds a baseline distance that assumes the default share for every term. Each block then corrects
    that baseline for its own observed terms.
    """
    first_row = cell.slice(0, 1).to_pylist()[0]
    sources = cell.filter(pc.field("ordinal").is_null())
    observed = cell.filter(pc.field("ordinal").is_valid())
    default_shares = sources["share"].to_numpy()
    ordinals, column_indices = np.unique(
        observed["ordinal"].to_numpy(), return_inverse=True
    )
    matrix = np.repeat(default_shares[:, None], len(ordinals), axis=1)
    matrix[
        pc.index_in(observed["source"], sources["source"]).to_numpy(), column_indices
    ] = observed["share"].to_numpy()

    tiles = sources["tile"].to_numpy()
    is_pair = (
        tiles[:, None] + tiles == first_row["low_tile"] + first_row["high_tile"]
    ) & ~np.eye(len(tiles), dtype=bool)
    left, right = np.nonzero(is_pair)
    distances = np.concatenate(
        [
            np.abs(matrix[pair_mask] - row).sum(axis=1)
            for row, pair_mask in zip(matrix, is_pair)
        ]
    )
    distances += np.abs(default_shares[left] - default_shares[right]) * (
        (0 if first_row["block"] else first_row["terms"]) - len(ordinals)
    )
    key_columns = {
        "lang": sources["lang"].take(left),
        "source": sources["source"].take(left),
    }
    return pa.table(
        key_columns | {"item": sources["source"].take(right), "value": distances}
    )
