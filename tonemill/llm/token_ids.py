"""Encode texts as serialised arrays of token ids using the ``tokenizers`` library."""

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tonemill.llm.arrays import counts_to_offsets, to_list_array
from tonemill.llm.letter_runs import LetterRunEncoder
from tonemill.llm.words import Terms

_CACHE_BYTES = 192 << 20
_CACHE_ENTRY_BYTES = 128
_ENCODE_BATCH_SIZE = 1024
_PROBE_TEXT = " A probe:\tit's  1,234 words,\r\n\nnot two\u00a0 lines.\n e \u0301 "


@dataclass(frozen=True)
class Encoding:
    """A tokenizer's JSON ``definition`` and the end-of-document token id appended to every document.

    Set ``wordwise`` if the tokenizer discards whitespace and encodes each word independently. Each task then
    encodes a distinct word only once, which is several times faster and produces the same ids. When the definition
    shows it is safe, words that differ only in case or surrounding punctuation also share cached results.
    """

    definition: str = field(repr=False)
    end_id: int
    wordwise: bool = False

    def __post_init__(self) -> None:
        if not 0 <= self.end_id < 1 << 32:
            raise ValueError("The end id must fit 32 bits without a sign.")

    @classmethod
    def from_file(cls, path: str, end_id: int, wordwise: bool = False) -> "Encoding":
        """Load the definition from a local file. It is serialised with the job, so executors do not need the file."""
        return cls(Path(path).read_text("utf-8"), end_id, wordwise)

    @property
    def digest(self) -> str:
        """The SHA-256 hex digest of the definition."""
        return hashlib.sha256(self.definition.encode()).hexdigest()


class Encoder:
    """A loaded tokenizer. ``id_type`` is little-endian uint16 if all token ids fit, otherwise little-endian uint32."""

    def __init__(self, encoding: Encoding):
        # Disable tokenizer parallelism by default because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_id = max(encoding.end_id, *self._tokenizer.get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._end = np.array([encoding.end_id], self.id_type).tobytes()
        self._is_wordwise = encoding.wordwise
        use_letter_runs = encoding.wordwise and LetterRunEncoder.suits(
            encoding.definition
        )
        self._runs = LetterRunEncoder(self._tokenizer) if use_letter_runs else None
        self._words: dict[bytes, bytes] = {}
        self._remembered = 0
        if encoding.wordwise and list(
            self._word_by_word(pa.array([_PROBE_TEXT]))
        ) != self._whole([_PROBE_TEXT.encode()]):
            raise ValueError(
                "This tokenizer does not encode word by word; use it without wordwise."
            )

    def serialise(self, texts: pa.Array) -> list[bytes]:
        """Serialise each text's token ids, untruncated and followed by the end id. Nulls are treated as empty."""
        texts = texts.fill_null("")
        if self._is_wordwise:
            return [ids + self._end for ids in self._word_by_word(texts)]
        return [
            ids + self._end for ids in self._whole(texts.cast(pa.binary()).to_pylist())
        ]

    def _whole(self, texts: list[bytes]) -> list[bytes]:
        return self._packed(self._encode, texts)

    def _encode(self, texts: list[bytes]) -> list[list[int]]:
        decoded = [text.decode(errors="replace") for text in texts]
        return [
            encoded.ids
            for encoded in self._tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            )
        ]

    def _packed(
        self, encode: Callable[[list[bytes]], list[list[int]]], texts: list[bytes]
    ) -> list[bytes]:
        serialised = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            ids = encode(texts[start : start + _ENCODE_BATCH_SIZE])
            packed = np.fromiter(chain.from_iterable(ids), self.id_type).tobytes()
            byte_offsets = (
                counts_to_offsets(list(map(len, ids))) * self.id_type.itemsize
            )
            serialised += [
                packed[first:stop] for first, stop in pairwise(byte_offsets.tolist())
            ]
        return serialised

    def _word_by_word(self, texts: pa.Array) -> np.ndarray:
        if self._remembered > _CACHE_BYTES:
            self._words, self._remembered = {}, 0
        words = Terms(
            self._runs.cut(texts) if self._runs else pc.ascii_split_whitespace(texts)
        )
        cached_ids = pa.array(
            list(map(self._words.get, words.distinct.to_numpy(zero_copy_only=False))),
            pa.binary(),
        )
        ids_by_word = pc.replace_with_mask(
            cached_ids,
            cached_ids.is_null(),
            self._learn(words.distinct.filter(cached_ids.is_null())),
        )
        return pc.binary_join(
            to_list_array(ids_by_word.take(words.indices), words.bounds), b""
        ).to_numpy(zero_copy_only=False)

    def _learn(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Encode uncached words, add them to the cache and return their serialised token ids."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        ids = np.empty(len(words), object)
        is_letter_run = np.zeros(len(words), bool)
        if self._runs:
            is_letter_run = self._runs.are_runs(words)
            ids[is_letter_run] = np.array(
                self._packed(self._runs.encode, word_bytes[is_letter_run].tolist()),
                object,
            )
        ids[~is_letter_run] = np.array(
            self._whole(word_bytes[~is_letter_run].tolist()), object
        )
        self._words.update(zip(word_bytes, ids, strict=True))
        encoded = pa.array(ids, pa.binary())
        self._remembered += (
            _CACHE_ENTRY_BYTES * len(words)
            + words.total_values_length
            + encoded.total_values_length
        )
        return encoded
