"""Vectorized tokenization and word shingling of text batches into arrays of 64-bit hashes.

Words are delimited by spaces and the characters U+0009 to U+000D. A null text has no words.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tonemill.llm.arrays import (
    counts_to_offsets,
    to_list_array,
    matrix_to_list_array,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_integers,
    segment_sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SKETCH_LONGS = 16

# An odd base is invertible modulo 2^64, so the hash of any range can be derived from one prefix sum array.
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch.

    ``data`` holds the UTF-8 texts, each followed by a line feed, at the offsets in ``byte_bounds``.
    Word i is ``data[starts[i]:ends[i]]`` with hash ``hashes[i]``; ``bounds`` holds the word offsets of each text.
    With ``fold_case``, hashing is case-insensitive for ASCII letters.
    """

    def __init__(self, texts: pa.Array, fold_case: bool = True):
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.byte_bounds = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = data = np.frombuffer(
            terminated.buffers()[2], np.uint8, self.byte_bounds[-1]
        )
        self.in_word = (data != ord(" ")) & ~is_between(data, "\t", "\r")
        boundaries = np.flatnonzero(np.diff(self.in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.hashes = hash_spans(
            lowercase_bytes(data) if fold_case else data, self.starts, self.ends
        )

        word_count = len(self.hashes)
        weighted = self.hashes * np.cumprod(np.full(word_count, _HASH_BASE, np.uint64))
        self._running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._unweight = np.cumprod(
            np.full(word_count, pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

    def hash_ranges(self, firsts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Hash each non-empty word range. Equal word sequences have the same hash regardless of position."""
        return hash_integers(
            (self._running[stops] - self._running[firsts]) * self._unweight[firsts]
        )

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices of all ``width``-word sliding windows within each text, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts_to_offsets(counts)

    def line_bounds(self) -> np.ndarray:
        """Return the word offsets of each line, skipping lines with no words."""
        return np.unique(
            np.searchsorted(
                self.starts, np.append(0, np.flatnonzero(self.data == ord("\n")))
            )
        )


class Terms:
    """Dictionary-encoded non-empty tokens: the ``distinct`` values as bytes, and ``indices`` into them.

    ``bounds`` holds each text's offsets into ``indices``.
    """

    def __init__(self, tokens: pa.ListArray):
        flat = pc.list_flatten(tokens).cast(pa.binary())
        is_term = pc.binary_length(flat).to_numpy() > 0
        encoded = pc.dictionary_encode(flat.filter(is_term))
        self.distinct = encoded.dictionary
        self.indices = encoded.indices.to_numpy()
        self.bounds = counts_to_offsets(
            segment_sums(
                is_term, counts_to_offsets(pc.list_value_length(tokens).to_numpy())
            )
        )


class ShingleSets:
    """The distinct shingles of each word range, stored as sorted ``hashes`` with per-set ``bounds`` and ``sizes``.

    A range with fewer than ``width`` words yields a single shingle, and an empty range yields none.
    """

    def __init__(self, words: Words, firsts: np.ndarray, stops: np.ndarray, width: int):
        widths = np.minimum(stops - firsts, width)
        counts = np.where(widths > 0, stops - firsts - widths + 1, 0)
        starts = concat_ranges(firsts, counts)
        offsets = counts_to_offsets(counts)
        hashes = words.hash_ranges(starts, starts + np.repeat(widths, counts))
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first_occurrence = run_start_mask(hashes, parent_indices(offsets))
        self.hashes = hashes[is_first_occurrence]
        self.sizes = segment_sums(is_first_occurrence, offsets)
        self.bounds = counts_to_offsets(self.sizes)

    @classmethod
    def of_texts(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build one shingle set per text."""
        words = Words(texts)
        return cls(words, words.bounds[:-1], words.bounds[1:], width)

    def digests(self) -> dict[str, np.ndarray]:
        """Return each set's 128-bit fingerprint as the columns ``digest_high`` and ``digest_low``."""
        hashes_by_column = {
            "digest_high": self.hashes,
            "digest_low": hash_integers(self.hashes),
        }
        return {
            name: segment_sums(hashes, self.bounds, np.uint64).view(np.int64)
            for name, hashes in hashes_by_column.items()
        }

    def contents(self) -> dict[str, pa.Array]:
        """Return the ``shingles`` and ``sketch`` columns.

        Each shingle flips one bit of its set's sketch. Shared shingles flip the same bits, so the Hamming
        distance between two sketches is a lower bound on the size of the sets' symmetric difference.
        """
        bit_count = 64 * SKETCH_LONGS
        set_count = len(self.sizes)
        bit_indices = parent_indices(self.bounds) * bit_count + (
            self.hashes % np.uint64(bit_count)
        ).view(np.int64)
        sketches = np.zeros(set_count * SKETCH_LONGS, np.int64)
        np.bitwise_xor.at(sketches, bit_indices >> 6, 1 << (bit_indices & 63))
        return {
            "shingles": to_list_array(self.hashes.view(np.int64), self.bounds),
            "sketch": matrix_to_list_array(sketches.reshape(set_count, SKETCH_LONGS)),
        }


def is_between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive character range."""
    return data - np.uint8(ord(low)) <= ord(high) - ord(low)


def lowercase_bytes(data: np.ndarray) -> np.ndarray:
    """Return the bytes with ASCII letters lowercased."""
    return data + is_between(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full byte span, vectorized across spans in eight-byte chunks."""
    padded = np.append(data, np.zeros(8, np.uint8))
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    hashes = hash_integers(
        hash_integers(lengths)
        ^ (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining_bytes = lengths[pending] - offset
        chunk = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        hashes[pending] = hash_integers(hashes[pending] ^ chunk)
        pending = pending[remaining_bytes > 8]
    for span in pending:
        digest = hashlib.blake2b(
            data[starts[span] : ends[span]], digest_size=8
        ).digest()
        hashes[span] = int.from_bytes(digest, "little")
    return hashes
