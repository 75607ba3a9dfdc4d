"""Detect benchmark contamination in a corpus, including edited or reformatted copies.

By the q-gram lemma, an excerpt of m characters and a copy with at most k edits share at least
m + 1 - (k + 1) q of their q-grams, all on k + 1 neighbouring diagonals of the alignment matrix. Shared
q-grams are counted in overlapping bands of diagonals (Rasmussen, Stoye and Myers, "Efficient q-gram
filters for finding all epsilon-matches", 2006). In each band that reaches the threshold, a sliding count
of shorter grams identifies candidate start offsets in the item, and only those are aligned. The filters
produce no false negatives. Items too short to allow any edit must match exactly and in full.

Tasks index the benchmark in blocks. Documents are read once, regardless of the number of blocks, and are
searched without being shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

from tonemill.llm.arrays import (
    counts_to_offsets,
    find,
    parent_indices,
    slice_by_budget,
    concat_ranges,
    run_start_mask,
    hash_integers,
)
from tonemill.llm.characters import SEPARATOR_SYMBOL, SymbolSequences, symbol_table
from tonemill.llm.corpus import (
    MAX_DOC_ID,
    ROW_KEY,
    Columns,
    join_materialized,
    select_keyed_texts,
    map_batches,
    materialize,
)
from tonemill.llm.shards import (
    BATCH_GROUP_BYTES,
    create_shard_store,
    group_batches_by_size,
)
from tonemill.operators.relational import aggregate, project

_HITS_AT_ONCE = 1 << 20
_BAND_BATCH_SIZE = 1 << 9
_EXCERPT_BATCH_SIZE = 1 << 12
_SECTION_STEP = 512
_SHORT_GRAM_CHARS = 4


@dataclass(frozen=True)
class MatchConfig:
    """Settings for fuzzy matching of benchmark items against documents.

    Texts are lowercased, and each run of characters other than letters, marks and numbers collapses to one
    space. Every excerpt of at least ``excerpt_chars`` characters is searched for, at any offset in its
    item; a shorter item is treated as a single excerpt. An excerpt matches with up to ``edit_percent``
    insertions, deletions and substitutions per hundred characters, so a whole item with that many edits
    always matches. For very short excerpts, the edit budget is capped so at least one q-gram stays intact.
    An item shorter than ``exact_below`` characters must match exactly and in full, on word boundaries if
    its script uses spaces. Every item containing a letter or number is therefore searched for.

    The benchmark is indexed in blocks of about ``block_chars`` characters, which bounds per-task memory
    and does not change the result.
    """

    gram_chars: int = 8
    edit_percent: int = 10
    excerpt_chars: int = 80
    exact_below: int = 24
    block_chars: int = 2_000_000

    def __post_init__(self) -> None:
        if not 0 < self.gram_chars <= min(self.exact_below, self.excerpt_chars):
            raise ValueError("Every excerpt must be at least one q-gram long.")
        if not 0 <= self.gram_chars * self.edit_percent < 100:
            raise ValueError(
                "So many edits could destroy every q-gram; choose shorter q-grams."
            )


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the best match for each matching pair of document and benchmark item.

    The columns are ``doc_id``, ``item_id``, ``edits`` (minimum edit distance of any matching excerpt),
    ``end_offset`` (exclusive end of the match in the text, in code points) and ``match_chars`` (number of
    normalised item characters matched). Ties go to the earliest match, then the shortest. Duplicate input
    rows produce a single result row.
    """
    leaks = _materialize_leaks(docs, benchmark, config)
    return project(
        leaks, f"nullif(doc_key, {MAX_DOC_ID}) AS doc_id", *leaks.drop(*ROW_KEY).columns
    ).distinct()


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, ``min_edits`` and ``match_chars`` to every row.

    ``match_chars`` is the length of the longest match, which helps identify trivial items such as "yes".
    Documents require ``doc_id`` and ``text``; the benchmark requires ``item_id`` and ``text``. Each row is
    evaluated on its full text, regardless of its id. Null and empty texts are never flagged, and an empty
    benchmark flags nothing. An item with a null id flags a row but is omitted from ``item_ids``. Existing
    columns pass through unless they share a name with an added column.
    """
    flags_df = aggregate(
        _materialize_leaks(docs, benchmark, config),
        list(ROW_KEY),
        contaminated="true",
        item_ids="sort_array(collect_set(item_id))",
        min_edits="min(edits)",
        match_chars="max(match_chars)",
    )
    null_fill_exprs = {
        "contaminated": expr("nvl(contaminated, false)"),
        "item_ids": expr("nvl(item_ids, array())"),
    }
    return join_materialized(docs, materialize(flags_df)).withColumns(null_fill_exprs)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    min_match_chars: int = 1,
) -> DataFrame:
    """Drop rows that ``flag_contaminated`` would flag with a match of at least ``min_match_chars`` characters."""
    leaks = _materialize_leaks(docs, benchmark, config)
    return join_materialized(
        docs, leaks, "left_anti", where=f"match_chars >= {min_match_chars}"
    )


def _materialize_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    symbol_lookup = symbol_table("LMN")
    shard_store = create_shard_store(docs.sparkSession)
    group_bytes = BATCH_GROUP_BYTES.of(docs.sparkSession)

    def build_index(block: pa.Table) -> pa.Table:
        return pa.table(
            {"name": [shard_store.put(ItemIndex(block, symbol_lookup, config))]}
        )

    items = (
        project(benchmark, item_id="bigint(item_id)", text="string(text)")
        .filter("text <> ''")
        .distinct()
    )
    total_chars = aggregate(items, length="nvl(sum(length(text)), 1)").first().length
    blocks = items.groupBy(
        pmod(xxhash64("item_id", "text"), math.ceil(total_chars / config.block_chars))
    )
    shard_names = [
        row.name for row in blocks.applyInArrow(build_index, "name STRING").collect()
    ]

    def search_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk_group in group_batches_by_size(chunks, group_bytes):
            texts = [
                SymbolSequences(chunk["text"], symbol_lookup) for chunk in chunk_group
            ]
            for index in map(shard_store.get, shard_names):
                yield from (
                    _search(index, *chunk_and_texts)
                    for chunk_and_texts in zip(chunk_group, texts, strict=True)
                )

    schema = "doc_key BIGINT, text_hash BIGINT, item_id BIGINT, edits BIGINT, end_offset BIGINT, match_chars BIGINT"
    return materialize(map_batches(select_keyed_texts(docs), search_partition, schema))


class ItemIndex:
    """A hashed q-gram index over one block of benchmark items.

    A matching excerpt of twice the minimum length has a matching half, so only shorter ones are aligned.
    Long items are indexed in sections that overlap enough for each such excerpt to fit within one section.
    """

    def __init__(self, items: pa.Table, symbol_lookup: np.ndarray, config: MatchConfig):
        self._q = q = config.gram_chars
        symbols = SymbolSequences(items["text"], symbol_lookup)
        self._symbols = symbols.values
        self.item_ids = items["item_id"].combine_chunks()

        lengths = np.diff(symbols.bounds) - 1
        max_excerpt_length = 2 * config.excerpt_chars - 1
        self._short = _ShortItemIndex(
            symbols, np.flatnonzero((lengths > 0) & (lengths < config.exact_below))
        )
        section_counts = np.where(
            lengths >= config.exact_below,
            np.maximum(lengths - max_excerpt_length, 0) // _SECTION_STEP + 1,
            0,
        )
        self._items = parent_indices(counts_to_offsets(section_counts))
        section_offsets = (
            concat_ranges(np.zeros_like(section_counts), section_counts) * _SECTION_STEP
        )
        self._starts = symbols.bounds[self._items] + section_offsets
        self._lengths = np.minimum(
            lengths[self._items] - section_offsets,
            _SECTION_STEP + max_excerpt_length - 1,
        )
        self._shortest = np.minimum(self._lengths, config.excerpt_chars)

        # Edit budgets depend on excerpt length. A section's hit threshold is the minimum over its excerpts.
        excerpt_lengths = np.arange(max_excerpt_length + 1)
        self._edit_percent = config.edit_percent
        self._budgets = np.minimum(
            excerpt_lengths * config.edit_percent // 100, excerpt_lengths // q - 1
        )
        min_hits = excerpt_lengths + 1 - (self._budgets + 1) * q
        min_hits[config.excerpt_chars :] = np.minimum.accumulate(
            min_hits[config.excerpt_chars :]
        )
        self._needed = min_hits[np.minimum(self._lengths, max_excerpt_length)]

        # A band is two bins of diagonals, and a bin is wider than any edit budget, so every match fits in a band.
        self._bin_bits = int(self._budgets.max(initial=0)).bit_length()
        self._margin = int(self._lengths.max(initial=0)) + (4 << self._bin_bits)

        gram_counts = self._lengths - q + 1
        self._slot_bits = min(max(int(gram_counts.sum()).bit_length() + 4, 8), 23)
        slots = self._slots(self._symbols)[concat_ranges(self._starts, gram_counts)]
        order = np.argsort(slots)
        self._slot_bounds = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._is_filled = np.diff(self._slot_bounds) > 0
        self._gram_sections = parent_indices(counts_to_offsets(gram_counts))[
            order
        ].astype(np.int32)
        self._gram_offsets = concat_ranges(np.zeros_like(gram_counts), gram_counts)[
            order
        ].astype(np.int32)

    def matches(self, texts: SymbolSequences) -> np.ndarray:
        """Return the best match per text and item as (text, item, edits, last symbol position, length) rows."""
        match_batches = [np.empty((0, 5), np.int64), *self._short.matches(texts)]
        for bands in self._promising_bands(texts):
            for excerpts in self._promising_excerpts(texts, bands):
                for start in range(0, len(excerpts), _EXCERPT_BATCH_SIZE):
                    match_batches.append(
                        _best_match_per_pair(
                            self._align(
                                texts, *excerpts[start : start + _EXCERPT_BATCH_SIZE].T
                            )
                        )
                    )
        return _best_match_per_pair(np.concatenate(match_batches))

    def _slots(self, symbols: np.ndarray) -> np.ndarray:
        """Return the hash slot of the q-gram at each position. Collisions only add hits, so no match is missed."""
        hashes = np.zeros(max(len(symbols) - self._q + 1, 0), np.uint32)
        for offset in range(self._q):
            hashes += symbols[offset : offset + len(hashes)]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> np.uint32(32 - self._slot_bits)

    def _promising_bands(self, texts: SymbolSequences) -> Iterator[np.ndarray]:
        """Yield batches of (text, section, lowest diagonal) rows for the bands with enough shared q-grams."""
        slots = self._slots(texts.values)
        positions = np.flatnonzero(self._is_filled[slots])
        slot_starts = self._slot_bounds[slots[positions]]
        hit_counts = self._slot_bounds[slots[positions] + 1] - slot_starts

        # Separate the texts by a margin so that no band spans two of them.
        shifts = self._margin * (1 + 2 * np.arange(len(texts.bounds) - 1))
        positions += np.repeat(
            shifts, np.diff(np.searchsorted(positions, texts.bounds))
        )
        for batch_slice in slice_by_budget(hit_counts, _HITS_AT_ONCE):
            # Extend the slice by the margin to include all hits of any band whose first hit is in this batch.
            extended_slice = slice(
                batch_slice.start,
                np.searchsorted(
                    positions, positions[batch_slice.stop - 1] + self._margin
                ),
            )
            gram_indices = concat_ranges(
                slot_starts[extended_slice], hit_counts[extended_slice]
            )
            diagonals = (
                np.repeat(positions[extended_slice], hit_counts[extended_slice])
                - self._gram_offsets[gram_indices]
            )
            bin_keys = (
                self._gram_sections[gram_indices].astype(np.int64) << 32
                | diagonals >> self._bin_bits
            )
            bins, hits = np.unique(bin_keys, return_counts=True)

            # At least one of a candidate band's two bins must contain half of the required hits.
            candidate_bins = bins[2 * hits >= self._needed[bins >> 32]]
            bands = np.union1d(candidate_bins - 1, candidate_bins)
            hits = np.append(hits, 0)
            bands = bands[
                hits[find(bins, bands)] + hits[find(bins, bands + 1)]
                >= self._needed[bands >> 32]
            ]
            min_diagonal = (bands & 0xFFFFFFFF) << self._bin_bits
            text_indices = (
                np.searchsorted(
                    texts.bounds[:-1] + shifts - self._margin, min_diagonal, "right"
                )
                - 1
            )
            yield np.column_stack(
                [text_indices, bands >> 32, min_diagonal - shifts[text_indices]]
            )

    def _promising_excerpts(
        self, texts: SymbolSequences, bands: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate excerpts as (text, section, lowest diagonal, start offset in section) rows."""
        text_windows = sliding_window_view(
            np.pad(texts.values, self._margin), self._margin
        )
        patterns = sliding_window_view(
            np.pad(self._symbols, (0, self._margin)), self._margin
        )
        bands = bands[np.argsort(self._lengths[bands[:, 1]])]
        buffer = np.empty((0, 4), np.int64)
        for start in range(0, len(bands), _BAND_BATCH_SIZE):
            _, section, min_diagonal = bands[start : start + _BAND_BATCH_SIZE].T
            can_start = self._can_start(
                text_windows[min_diagonal + self._margin],
                patterns[self._starts[section]],
                section,
            )
            offset, band = np.nonzero(can_start)
            buffer = np.concatenate(
                [buffer, np.column_stack([bands[start + band], offset])]
            )
            if len(buffer) >= _EXCERPT_BATCH_SIZE:
                yield buffer
                buffer = buffer[:0]
        yield buffer

    def _can_start(
        self, text_windows: np.ndarray, patterns: np.ndarray, section: np.ndarray
    ) -> np.ndarray:
        """Return an (offset, band) mask of excerpt starts where the edit budget covers the missing short grams."""
        lengths = self._lengths[section]
        band_width = 2 << self._bin_bits
        q = min(self._q, _SHORT_GRAM_CHARS)
        max_length = lengths.max()
        text_windows = text_windows[:, : max_length + band_width].T.copy()
        patterns = patterns[:, :max_length].T.copy()
        is_shared = np.zeros((max_length - q + 1, len(section)), bool)
        for diagonal in range(band_width):
            is_equal = text_windows[diagonal : diagonal + max_length] == patterns
            is_shared |= reduce(
                np.logical_and,
                (is_equal[offset : offset + len(is_shared)] for offset in range(q)),
            )

        # Scores are in hundredths of a gram. One edit can destroy q grams, so allow q * edit_percent per character.
        allowance_per_char = q * self._edit_percent
        prefix_scores = np.zeros((len(is_shared) + 1, len(section)), np.int32)
        np.cumsum(
            allowance_per_char - np.int32(100) * ~is_shared,
            axis=0,
            dtype=np.int32,
            out=prefix_scores[1:],
        )
        suffix_max = np.maximum.accumulate(prefix_scores[::-1])[::-1][
            self._shortest[section].min() - q + 1 :
        ]
        fits_in_section = (
            np.arange(len(suffix_max))[:, None] <= lengths - self._shortest[section]
        )
        return fits_in_section & (
            suffix_max + allowance_per_char * (q - 1)
            >= prefix_scores[: len(suffix_max)]
        )

    def _align(
        self,
        texts: SymbolSequences,
        text: np.ndarray,
        section: np.ndarray,
        min_diagonal: np.ndarray,
        offset: np.ndarray,
    ) -> np.ndarray:
        """Verify candidates with banded edit distance and return the shortest match of each, if any.

        All excerpts are extended together, one symbol at a time. Row j of ``costs`` is diagonal j.
        """
        min_lengths = self._shortest[section]
        max_lengths = np.minimum(
            self._lengths[section] - offset, len(self._budgets) - 1
        )
        band_width = 2 << self._bin_bits
        positions = (
            min_diagonal + offset + np.arange(max_lengths.max() + band_width)[:, None]
        )
        in_bounds = (positions >= texts.bounds[text]) & (
            positions < texts.bounds[text + 1] - 1
        )
        text_windows = np.where(in_bounds, texts.values.take(positions, mode="clip"), 0)
        patterns = self._symbols.take(
            self._starts[section] + offset + np.arange(max_lengths.max())[:, None],
            mode="clip",
        )

        costs = np.zeros((band_width, len(text)), np.min_scalar_type(len(positions)))
        edits, last_positions, match_lengths = np.full((3, len(text)), -1)
        for row, symbols in enumerate(patterns):
            deletion_costs = costs[1:] + 1
            costs += text_windows[row : row + band_width] != symbols
            np.minimum(costs[:-1], deletion_costs, out=costs[:-1])
            # Power-of-two steps cover any run of insertions within the edit budget.
            for step in (1 << bit for bit in range(self._bin_bits)):
                np.minimum(costs[step:], costs[:-step] + step, out=costs[step:])
            can_end = (edits < 0) & (min_lengths <= row + 1) & (row < max_lengths)
            match_indices = np.flatnonzero(
                can_end & (costs.min(axis=0) <= self._budgets[row + 1])
            )
            edits[match_indices], match_lengths[match_indices] = (
                costs[:, match_indices].min(axis=0),
                row + 1,
            )
            last_positions[match_indices] = positions[row, match_indices] + costs[
                :, match_indices
            ].argmin(axis=0)
        last_positions = np.minimum(last_positions, texts.bounds[text + 1] - 2)
        return np.column_stack(
            [text, self._items[section], edits, last_positions, match_lengths]
        )[edits >= 0]


class _ShortItemIndex:
    """A prefix hash index for short items, which must match exactly and in full."""

    def __init__(self, symbols: SymbolSequences, items: np.ndarray):
        starts = symbols.bounds[items]
        lengths = np.diff(symbols.bounds)[items] - 1
        hashes = np.zeros(len(items), np.uint64)
        self._beginnings = []
        for offset in range(lengths.max(initial=0)):
            in_bounds = lengths > offset
            hashes[in_bounds] = hash_integers(
                hashes[in_bounds] ^ symbols.values[starts[in_bounds] + offset]
            )
            self._beginnings.append(np.unique(hashes[in_bounds]))
        self._wholes = np.sort(hashes)
        self._items = items[np.argsort(hashes)]

    def matches(self, texts: SymbolSequences) -> Iterator[np.ndarray]:
        """Yield the first match of each item in each text, scanning from every word start while a prefix matches."""
        if not self._beginnings:
            return
        is_word_boundary = texts.word_edges()
        positions = np.flatnonzero(
            is_word_boundary & (texts.values != SEPARATOR_SYMBOL)
        )
        text_indices = parent_indices(np.searchsorted(positions, texts.bounds))
        hashes = np.zeros(len(positions), np.uint64)
        for length, prefix_hashes in enumerate(self._beginnings, 1):
            hashes = hash_integers(hashes ^ texts.values[positions])
            is_candidate = (find(prefix_hashes, hashes) >= 0) & (
                positions + 1 < texts.bounds[text_indices + 1]
            )
            positions = positions[is_candidate] + 1
            text_indices = text_indices[is_candidate]
            hashes = hashes[is_candidate]

            hash_indices = find(self._wholes, hashes)
            match_indices = np.flatnonzero(
                (hash_indices >= 0) & is_word_boundary[positions]
            )
            match_indices = match_indices[
                np.unique(
                    text_indices[match_indices] << 32 | hash_indices[match_indices],
                    return_index=True,
                )[1]
            ]
            duplicate_counts = (
                np.searchsorted(self._wholes, hashes[match_indices], "right")
                - hash_indices[match_indices]
            )
            item_indices = self._items[
                concat_ranges(hash_indices[match_indices], duplicate_counts)
            ]
            match_indices = np.repeat(match_indices, duplicate_counts)
            yield np.column_stack(
                np.broadcast_arrays(
                    text_indices[match_indices],
                    item_indices,
                    0,
                    positions[match_indices] - 1,
                    length,
                )
            )


def _best_match_per_pair(matches: np.ndarray) -> np.ndarray:
    sorted_matches = matches[np.lexsort(matches.T[::-1])]
    return sorted_matches[run_start_mask(sorted_matches[:, 0], sorted_matches[:, 1])]


def _search(index: ItemIndex, piece: pa.RecordBatch, texts: SymbolSequences) -> Columns:
    text_indices, item_indices, edits, last_positions, match_lengths = index.matches(
        texts
    ).T
    return {name: piece[name].take(text_indices) for name in ROW_KEY} | {
        "item_id": index.item_ids.take(item_indices),
        "edits": edits,
        "end_offset": texts.offsets(last_positions, text_indices) + 1,
        "match_chars": match_lengths,
    }
