"""Split texts into segments that repeat more often than words do, for tokenizers with CLIP-style preprocessing.

These tokenizers lowercase the text and end a token wherever a run of letters ends. So "Word," has the token ids of
"word" and ",", and a run of lowercase letters reaches the model as one pre-token, regardless of its context.
"""

import json
import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tonemill.llm.arrays import counts_to_offsets, to_list_array
from tonemill.llm.words import is_between, lowercase_bytes

_NORMALISERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_PRE_TOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _PRE_TOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Latin, Greek and Cyrillic letters of at most two UTF-8 bytes. Normalisation leaves any sequence of them unchanged.
LOWERCASE_LETTERS = "".join(
    letter for letter in map(chr, range(0x500)) if unicodedata.category(letter) == "Ll"
)
_IS_LOWERCASE_LETTER = np.isin(np.arange(1 << 11), list(map(ord, LOWERCASE_LETTERS)))


class LetterRunEncoder:
    """Splits texts for a compatible tokenizer (see ``suits``) and encodes lowercase letter runs with its model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenize = tokenizer.model.tokenize
        self._added = [
            token.content.encode().lower()
            for token in tokenizer.get_added_tokens_decoder().values()
        ]
        # The byte-level model represents each byte as a printable character.
        ((byte_level_chars, _),) = tokenizer.pre_tokenizer.pre_tokenize_str(
            LOWERCASE_LETTERS
        )
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[list(LOWERCASE_LETTERS.encode())] = list(
            map(ord, byte_level_chars)
        )

    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Return whether the tokenizer uses exactly the preprocessing steps for which splitting preserves token ids."""
        config = json.loads(tokenizer_json)
        return (
            config.get("normalizer")
            == {"type": "Sequence", "normalizers": _NORMALISERS}
            and config.get("pre_tokenizer")
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and not any(
                token["normalized"] or token["content"].isalpha()
                for token in config.get("added_tokens", ())
            )
        )

    def cut(self, texts: pa.Array) -> pa.ListArray:
        """Split each text into segments whose concatenated token ids equal the text's. Texts must not be null."""
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        offsets = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        data = np.frombuffer(terminated.buffers()[2], np.uint8, offsets[-1])
        lowercased = lowercase_bytes(data)
        in_word = (data != ord(" ")) & ~is_between(data, "\t", "\r")
        in_letter = _lowercase_byte_mask(lowercased)

        # Don't split or lowercase next to other characters: an accent may combine with only a letter's lowercase form.
        is_safe = (in_letter | (data < 0x80)) & ~self._near_added_token(
            lowercased, offsets
        )
        is_safe_pair = is_safe & np.roll(is_safe, -1)
        ends_segment = ~in_word | (
            is_safe_pair & (in_letter != np.roll(in_letter, -1)) & (data != ord("'"))
        )
        starts = np.flatnonzero(in_word & np.roll(ends_segment, 1))
        ends = np.flatnonzero(in_word & (ends_segment | ~np.roll(in_word, -1))) + 1

        content = (data + (lowercased - data) * is_safe_pair).compress(in_word)
        buffers = [
            None,
            pa.py_buffer(counts_to_offsets(ends - starts)),
            pa.py_buffer(content),
        ]
        return to_list_array(
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            np.searchsorted(starts, offsets),
        )

    @staticmethod
    def are_runs(segments: pa.BinaryArray) -> np.ndarray:
        """Return a mask of the segments that contain only lowercase letters."""
        matches = pc.match_substring_regex(
            segments.view(pa.string()), f"^[{LOWERCASE_LETTERS}]+$"
        )
        return matches.to_numpy(zero_copy_only=False)

    def encode(self, runs: list[bytes]) -> list[list[int]]:
        """Return the token ids of each run of lowercase letters. Requires at least one run."""
        byte_level_text = (
            self._spelling.take(np.frombuffer(b" ".join(runs), np.uint8))
            .tobytes()
            .decode("utf-16-le")
        )
        return [
            [token.id for token in tokens]
            for tokens in map(self._tokenize, byte_level_text.split(" "))
        ]

    def _near_added_token(
        self, lowercased: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a byte mask of the texts where splitting could break an added token or lowercasing could create one."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(lowercased)]
        texts = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        mask = np.zeros(len(texts), bool)
        joined = lowercased.tobytes()
        for token in self._added:
            if token in joined:
                mask |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return mask.repeat(np.diff(offsets))


def _lowercase_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that encode lowercase letters. The UTF-8 input must end with a line feed."""
    mask = is_between(data, "a", "z")
    lead_indices = np.flatnonzero(is_between(data, "\xc2", "\xdf"))
    continuation_bytes = data[lead_indices + 1]
    code_points = (data[lead_indices] & 0x1F).astype(
        np.int64
    ) << 6 | continuation_bytes & 0x3F
    lead_indices = lead_indices[
        _IS_LOWERCASE_LETTER[code_points]
        & is_between(continuation_bytes, "\x80", "\xbf")
    ]
    mask[lead_indices] = mask[lead_indices + 1] = True
    return mask
