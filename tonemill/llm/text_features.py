"""Feature hashing for texts and their passages.

The features of a word range are its lowercased letter runs, their five-byte prefixes (stems shared by
inflected forms), and thresholded ratios of uppercase letters, digits, each other ASCII character and
consecutively repeated words.
"""

import numpy as np
import pyarrow as pa

from tonemill.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_integers,
)
from tonemill.llm.words import Words, hash_spans, is_between, lowercase_bytes

SLOT_BITS = 22

_STEM_BYTES = 5
_RATIO_THRESHOLDS = (0.1, 0.2, 0.4, 0.8)


class TextFeatures:
    """Feature extractor for a batch of texts. ``bounds`` holds the word offsets of each text."""

    def __init__(self, texts: pa.Array, slot_mask: np.ndarray | None = None):
        """Index the texts. ``slot_mask`` selects which word and stem slots to include (all by default)."""
        self._words = words = Words(texts)
        self.bounds = words.bounds
        lowercased = lowercase_bytes(words.data)
        is_letter = is_between(lowercased, "a", "z") | (lowercased >= 0x80)
        is_digit = is_between(lowercased, "0", "9")
        run_bounds = np.flatnonzero(np.diff(is_letter, prepend=False))
        starts, ends = run_bounds[0::2], run_bounds[1::2]
        stem_starts = starts[ends - starts > _STEM_BYTES]

        # All feature occurrences are indexed by byte position.
        self._slots = []
        for firsts, stops in ((starts, ends), (stem_starts, stem_starts + _STEM_BYTES)):
            slots = _hashes_to_slots(hash_spans(lowercased, firsts, stops))
            selection = slice(None) if slot_mask is None else slot_mask[slots]
            self._slots.append((firsts[selection], slots[selection]))
        self._marks = np.flatnonzero(words.in_word & ~is_letter & ~is_digit)
        self._stutters = words.starts[
            ~run_start_mask(words.hashes, parent_indices(words.bounds))
        ]
        self._capitals = np.flatnonzero(lowercased != words.data)
        self._digits = np.flatnonzero(is_digit)

    def passages(self, width: int, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Cover each text longer than ``width`` words with sliding windows of that width.

        Return the index of each window's first word and the offsets that group the windows by text.
        """
        excess_words = np.diff(self.bounds) - width
        counts = np.where(excess_words > 0, -(-excess_words // step) + 1, 0)
        text_indices = parent_indices(counts_to_offsets(counts))
        offsets = np.minimum(
            concat_ranges(np.zeros_like(counts), counts) * step,
            excess_words[text_indices],
        )
        return self.bounds[text_indices] + offsets, counts_to_offsets(counts)

    def of_ranges(
        self, firsts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct feature slots of each word range and the offsets that group them by range."""
        byte_starts = np.append(self._words.starts, 0)[firsts]
        byte_ends = np.where(
            stops > firsts, np.append(0, self._words.ends)[stops], byte_starts
        )

        def count_in_ranges(positions: np.ndarray) -> np.ndarray:
            return np.searchsorted(positions, byte_ends) - np.searchsorted(
                positions, byte_starts
            )

        def find_in_ranges(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return parallel arrays of range indices and the indices of the positions within those ranges."""
            return parent_indices(
                counts_to_offsets(count_in_ranges(positions))
            ), concat_ranges(
                np.searchsorted(positions, byte_starts), count_in_ranges(positions)
            )

        range_indices, symbol_indices = find_in_ranges(self._marks)
        symbol_counts = np.bincount(
            range_indices * 128 + self._words.data[self._marks[symbol_indices]],
            minlength=128 * len(firsts),
        )
        # Smooth the denominators so that very short ranges do not produce extreme ratios.
        per_word = (
            np.column_stack(
                [symbol_counts.reshape(-1, 128), count_in_ranges(self._stutters)]
            )
            / (stops - firsts + 10)[:, None]
        )
        per_byte = (
            np.column_stack(
                [count_in_ranges(self._capitals), count_in_ranges(self._digits)]
            )
            / (byte_ends - byte_starts + 60)[:, None]
        )
        ratios = np.hstack([per_word, per_byte])
        range_indices, ratio_features = np.nonzero(
            np.hstack([ratios >= threshold for threshold in _RATIO_THRESHOLDS])
        )

        packed_keys = [
            range_indices << SLOT_BITS
            | _hashes_to_slots(hash_integers(ratio_features + 1))
        ]
        for positions, slots in self._slots:
            range_indices, position_indices = find_in_ranges(positions)
            packed_keys.append(range_indices << SLOT_BITS | slots[position_indices])
        packed_keys = np.sort(np.concatenate(packed_keys))
        packed_keys = packed_keys[run_start_mask(packed_keys)]
        offsets = np.searchsorted(packed_keys, np.arange(len(firsts) + 1) << SLOT_BITS)
        return (packed_keys & (1 << SLOT_BITS) - 1).astype(np.int32), offsets


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
