"""Encode texts as arrays of 16-bit symbols, normalising case, punctuation and whitespace."""

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from tonemill.llm.arrays import counts_to_offsets

SEPARATOR_SYMBOL = ord(" ")

# Unicode's first four planes contain all its letters and digits.
_CODE_POINT_COUNT = 0x40000
# Surrogates and private-use characters are never letters, so their codes can be reused for supplementary planes.
_SPARE_SYMBOLS = range(0xD800, 0xF900)
# Scripts without spaces between words: Thai, Lao, Tibetan and Myanmar; Khmer; Chinese and Japanese; the
# supplementary planes (mostly ideographs) and the compatibility ideographs; and half-width kana.
_UNSPACED_SCRIPT_RANGES = tuple(
    np.s_[0x0E00:0x10A0, 0x1780:0x1800, 0x2E80:0xA000, 0xD800:0xFB00, 0xFF66:0xFFA0]
)


@cache
def symbol_table(kept_categories: str) -> np.ndarray:
    """Map each code point to its lowercase symbol, or to ``SEPARATOR_SYMBOL`` outside the given Unicode categories.

    Categories are identified by their first letter: L for letters, M for marks and N for numbers.
    """
    symbol_lookup = np.full(_CODE_POINT_COUNT, SEPARATOR_SYMBOL, np.uint16)
    for code_point in range(_CODE_POINT_COUNT):
        if unicodedata.category(chr(code_point))[0] in kept_categories:
            lowercase = ord(chr(code_point).lower()[0])
            symbol_lookup[code_point] = (
                lowercase
                if lowercase <= 0xFFFF
                else _SPARE_SYMBOLS[lowercase % len(_SPARE_SYMBOLS)]
            )
    return symbol_lookup


class SymbolSequences:
    """A batch of encoded texts, stored as a flat ``values`` array with per-text offsets in ``bounds``.

    Each run of dropped characters collapses to one ``SEPARATOR_SYMBOL``. A sequence never starts with a
    separator, and always ends with one unless it is empty.
    """

    def __init__(self, texts: pa.Array, symbol_lookup: np.ndarray):
        terminated_texts = [f"{text or ''} " for text in texts.to_pylist()]
        code_points = np.frombuffer(
            "".join(terminated_texts).encode("utf-32-le"), np.uint32
        )
        symbols = symbol_lookup.take(code_points, mode="clip")
        self._is_kept = symbols != SEPARATOR_SYMBOL
        self._is_kept[1:] |= symbols[:-1] != SEPARATOR_SYMBOL
        self._text_starts = counts_to_offsets([len(text) for text in terminated_texts])
        source_positions = np.flatnonzero(self._is_kept)
        self.values, self.bounds = symbols[source_positions], np.searchsorted(
            source_positions, self._text_starts
        )

    def offsets(self, positions: np.ndarray, texts: np.ndarray) -> np.ndarray:
        """Convert symbol positions to code point offsets within their original texts."""
        return (
            np.flatnonzero(self._is_kept)[positions] - self._text_starts[texts]
            if len(positions)
            else positions
        )

    def word_edges(self) -> np.ndarray:
        """Return a mask of the symbols preceded by a word boundary.

        Boundaries occur on either side of a separator and at every position in a script without spaces.
        """
        delimiter_lookup = np.zeros(1 << 16, bool)
        for code_points in ([SEPARATOR_SYMBOL], *_UNSPACED_SCRIPT_RANGES):
            delimiter_lookup[code_points] = True
        is_delimiter = delimiter_lookup[self.values]
        return is_delimiter | np.append(True, is_delimiter)[:-1]
