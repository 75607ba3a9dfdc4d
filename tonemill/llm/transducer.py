"""A minimal acyclic finite-state transducer (FST) that maps sorted words to their ordinals and back.

Words share common prefixes and suffixes. Each arc outputs the number of words skipped by following
it, so the outputs along a word's path sum to its ordinal in byte order (Daciuk, Mihov, Watson and
Watson, "Incremental construction of minimal acyclic finite-state automata", 2000).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tonemill.llm.arrays import counts_to_offsets, find, group_indices_by_value
from tonemill.llm.corpus import Columns, map_batches
from tonemill.llm.shards import ShardStore, create_shard_store, group_batches_by_size
from tonemill.operators.relational import in_memory_bytes

# A state is an is-final flag followed by its outgoing arcs, each encoded as target << 8 | byte.
_State = tuple[int, ...]


class Transducer:
    """An FST built from distinct words in ascending order. ``size`` is the number of words."""

    def __init__(self, words: Iterable[bytes]):
        states = _build_minimal_automaton(words)
        sizes, keys, targets, outputs = [], [], [], []
        for state, (size, *arcs) in enumerate(states):
            for arc in arcs:
                keys.append(state << 8 | arc & 0xFF)
                targets.append(arc >> 8)
                outputs.append(size)
                size += sizes[arc >> 8]
            sizes.append(size)
        self.size = sizes[-1]
        self.state_count = len(states)
        self._is_final = np.array([state[0] for state in states], bool)
        self._keys = np.array(keys, np.int64)
        self._targets = np.array(targets, np.int32)
        self._outputs = np.array(outputs, np.int32)

    def ordinals(self, words: np.ndarray) -> np.ndarray:
        """Return each word's ordinal, or -1 if unknown. Traversal is vectorized across words, one byte per step."""
        data = np.frombuffer(b"".join(words) + b"\0", np.uint8)
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64, len(words)))
        result = np.full(len(words), -1)
        active = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), self.state_count - 1)
        totals = np.zeros(len(words), np.int64)
        while len(active):
            has_ended = positions == offsets[active + 1]
            is_accepted = has_ended & self._is_final[states]
            result[active[is_accepted]] = totals[is_accepted]
            arcs = find(self._keys, states.astype(np.int64) << 8 | data[positions])
            can_advance = ~has_ended & (arcs >= 0)
            active = active[can_advance]
            positions = positions[can_advance] + 1
            arcs = arcs[can_advance]
            states = self._targets[arcs]
            totals = totals[can_advance] + self._outputs[arcs]
        return result

    def spell(self, ordinal: int) -> bytes:
        """Return the word with the given ordinal."""
        state, word = self.state_count - 1, bytearray()
        while ordinal or not self._is_final[state]:
            start, stop = np.searchsorted(self._keys, [state << 8, state + 1 << 8])
            arc = (
                start + np.searchsorted(self._outputs[start:stop], ordinal, "right") - 1
            )
            word.append(self._keys[arc] & 0xFF)
            state = int(self._targets[arc])
            ordinal = ordinal - self._outputs[arc]
        return bytes(word)


@dataclass(frozen=True)
class Vocabulary:
    """A range-sharded vocabulary with one transducer per shard. Ordinals are contiguous across shards."""

    shelf: ShardStore
    names: list[str]
    first_words: np.ndarray
    first_ordinals: np.ndarray

    def ordinals(self, words: np.ndarray) -> np.ndarray:
        """Return each word's ordinal, or -1 if it is out of vocabulary."""
        result = np.full(len(words), -1)
        for shard, indices in group_indices_by_value(
            np.searchsorted(self.first_words, words, "right") - 1
        ):
            if shard >= 0:
                local_ordinals = self.shelf.get(self.names[shard]).ordinals(
                    words[indices]
                )
                result[indices] = np.where(
                    local_ordinals < 0, -1, local_ordinals + self.first_ordinals[shard]
                )
        return result

    def spell(self, ordinals: np.ndarray) -> np.ndarray:
        """Return the words with the given ordinals."""
        words = np.empty(len(ordinals), object)
        for shard, indices in group_indices_by_value(
            np.searchsorted(self.first_ordinals, ordinals, "right") - 1
        ):
            transducer = self.shelf.get(self.names[shard])
            for index in indices:
                words[index] = transducer.spell(
                    ordinals[index] - self.first_ordinals[shard]
                )
        return words


def build_vocabulary(words: DataFrame, shard_bytes: int) -> Vocabulary:
    """Build a vocabulary from a materialized table of distinct binary ``word`` values.

    The words are range-partitioned and sorted, and tasks build one transducer per shard of about
    ``shard_bytes``. Only each shard's first word, size and name are collected to the driver.
    """
    store = create_shard_store(words.sparkSession)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for shard_batches in group_batches_by_size(batches, shard_bytes, "word"):
            shard_words = pa.Table.from_batches(shard_batches)["word"].to_numpy()
            yield {
                "first_word": [shard_words[0]],
                "size": [len(shard_words)],
                "name": [store.put(Transducer(shard_words))],
            }

    num_partitions = max(1, math.ceil(in_memory_bytes(words) / shard_bytes))
    sorted_words = (
        words.select("word")
        .repartitionByRange(num_partitions, "word")
        .sortWithinPartitions("word")
    )
    shards = sorted(
        map_batches(
            sorted_words,
            build_shards,
            "first_word BINARY, size BIGINT, name STRING",
            "word",
        ).collect()
    )
    first_words = np.array([bytes(shard.first_word) for shard in shards], object)
    return Vocabulary(
        store,
        [shard.name for shard in shards],
        first_words,
        counts_to_offsets([shard.size for shard in shards]),
    )


def _build_minimal_automaton(words: Iterable[bytes]) -> list[_State]:
    """Return the minimal automaton's states in reverse topological order, with the start state last.

    Only states on the most recent word's path are mutable. A state removed from that path is replaced
    by an equivalent registered state if one exists.
    """
    state_ids: dict[_State, int] = {}
    path, previous_word = [[0]], b""

    def minimize_suffix(depth: int) -> None:
        while len(path) > depth + 1:
            target = state_ids.setdefault(tuple(path.pop()), len(state_ids))
            path[-1].append(target << 8 | previous_word[len(path) - 1])

    for word in words:
        if path[-1][0] and word <= previous_word:
            raise ValueError("The words must be distinct and ascending.")
        prefix_length = len(commonprefix([previous_word, word]))
        minimize_suffix(prefix_length)
        path.extend([0] for _ in word[prefix_length:])
        path[-1][0], previous_word = 1, word
    minimize_suffix(0)
    return [*state_ids, tuple(path[0])]
