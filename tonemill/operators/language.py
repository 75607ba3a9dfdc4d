"""Stop-word removal and suffix stemming for any language whose resources are given as tables."""

import json
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, Row

from tonemill.functions import text
from tonemill.functions.sql import pushdown_barrier, literal, literals
from tonemill.operators.relational import (
    aggregate,
    columns_except,
    lookup_join,
    project,
    with_totals,
)
from tonemill.settings import INLINE_ENTRIES
from tonemill.storage import checkpoint

# The vowels of Bulgarian, the default language.
VOWELS = "аъоуеиюя"


@dataclass(frozen=True)
class Language:
    """A stop-word list (``word``) and suffix rules (``suffix``, ``replacement``; one row per suffix).

    Stemming preserves a word's prefix up to and including the character after its first vowel. The
    longest matching suffix that does not overlap that prefix is replaced, once.

    Small resources are inlined as literals in the query plan, so stemming runs map-side without a
    shuffle. Above ``spark.tonemill.inlineEntries``, joins are used instead and give the same results.

    Methods that take ``texts`` expect a ``message`` column, and other columns that together form a
    unique key. They keep the key columns and replace the message.
    """

    stop_words: DataFrame
    rules: DataFrame
    vowels: str = VOWELS

    @classmethod
    def without_stemming(cls, stop_words: DataFrame) -> "Language":
        """Create a language with no suffix rules, so stemming leaves words unchanged."""
        return cls(
            stop_words, project(stop_words.limit(0), suffix="word", replacement="word")
        )

    def content_words(self, texts: DataFrame) -> DataFrame:
        """Tokenize messages into ``words`` with stop words removed; ``token_count`` includes stop words."""
        key_cols = columns_except(texts, "message")
        tokenized = project(texts, *key_cols, tokens=text.tokens("message"))
        if self._inlined:
            words = self._inlined.content_words("tokens")
            return project(
                tokenized, *key_cols, token_count="size(tokens)", words=words
            )
        words = tokenized.selectExpr(
            *key_cols,
            "size(tokens) AS token_count",
            "posexplode_outer(tokens) AS (pos, word)",
        )
        flagged = self.mark_stop_words(words)
        return aggregate(
            flagged, [*key_cols, "token_count"], words=_collect_content_words("word")
        )

    def analyse(self, texts: DataFrame) -> DataFrame:
        """Extract ``stems`` and ``emoticons`` in text order; downstream steps need nothing else from a message."""
        key_cols = columns_except(texts, "message")
        tokens = text.tokens("message")
        emoticons = text.emoticons("message")
        if self._inlined:
            stems = self._inlined.stems(self._inlined.content_words(tokens))
            return project(
                texts, *key_cols, stems=pushdown_barrier(stems), emoticons=emoticons
            )
        words = texts.selectExpr("*", f"posexplode_outer({tokens}) AS (pos, word)")
        words = project(
            words, *key_cols, "pos", "word", emoticons=f"IF(pos > 0, NULL, {emoticons})"
        )
        stemmed = self.mark_stop_words(self.stem_words(words))
        return aggregate(
            stemmed,
            key_cols,
            stems=_collect_content_words("stem"),
            emoticons="any_value(emoticons, true)",
        )

    def mark_stop_words(self, words: DataFrame) -> DataFrame:
        """Add an ``is_stop_word`` flag for each ``word``."""
        flagged = lookup_join(
            words, project(self._stop_list, "word", is_stop_word="true"), ["word"]
        )
        return flagged.fillna(False, ["is_stop_word"])

    def drop_stop_words(self, words: DataFrame) -> DataFrame:
        """Filter out rows whose ``word`` is a stop word."""
        if self._inlined:
            return words.filter(self._inlined.is_content("word"))
        return lookup_join(words, self._stop_list, ["word"], "left_anti")

    def stem_words(self, words: DataFrame, with_suffix: bool = False) -> DataFrame:
        """Add the ``stem`` of ``word`` and, optionally, the matching rule's ``suffix`` (null if none matches)."""
        output_cols = columns_except(words) + (["suffix"] if with_suffix else [])
        if self._inlined:
            with_max_length = project(
                words, "*", room=_max_suffix_length("word", self.vowels)
            )
            if with_suffix:
                with_max_length = project(
                    with_max_length,
                    "*",
                    suffix=pushdown_barrier(self._inlined.suffix("word", "room")),
                )
            return project(
                with_max_length,
                *output_cols,
                stem=pushdown_barrier(self._inlined.stem("word", "room")),
            )
        stem_lookup = checkpoint(self._rewrites(words.select("word").distinct()))
        return project(
            lookup_join(words, stem_lookup, ["word"]),
            *output_cols,
            stem="nvl(stem, word)",
        )

    def _rewrites(self, words: DataFrame) -> DataFrame:
        """Join each distinct word's candidate suffixes to the rules and apply the longest match."""
        with_longest_rule = with_totals(
            words, self.rules, longest="nvl(max(length(suffix)), 0)"
        )
        with_max_length = project(
            with_longest_rule,
            "word",
            room=f"least({_max_suffix_length('word', self.vowels)}, longest)",
        )
        suffix_lengths = project(
            with_max_length.filter("room > 0"), "word", cut="explode(sequence(1, room))"
        )
        candidates = project(suffix_lengths, "*", suffix="right(word, cut)")
        return aggregate(
            lookup_join(candidates, self.rules, ["suffix"], "inner"),
            ["word"],
            suffix="max_by(suffix, cut)",
            stem="max_by(concat(left(word, length(word) - cut), replacement), cut)",
        )

    @property
    def _stop_list(self) -> DataFrame:
        return project(self.stop_words, word=text.lower_case("word")).distinct()

    @cached_property
    def _inlined(self) -> "_InlinedResources | None":
        """The resources as query plan literals, or None if they exceed the inline limit."""
        limit = INLINE_ENTRIES.of(self.rules.sparkSession)
        rules = project(
            self.rules, entry="suffix", replacement="replacement", code="hash(suffix)"
        )
        stop_words = project(
            self.stop_words,
            entry=text.lower_case("word"),
            replacement="NULL",
            code="NULL",
        )
        entries = rules.union(stop_words).coalesce(1).take(limit + 1)
        return (
            _InlinedResources(entries, self.vowels) if len(entries) <= limit else None
        )


class _InlinedResources:
    """A builder for SQL expressions that embed the stop words and suffix rules as literals."""

    def __init__(self, entries: list[Row], vowels: str):
        self._vowels = vowels
        self._stop_words = sorted(
            {row.entry for row in entries if row.replacement is None}
        )
        by_length = defaultdict(list)
        for suffix, replacement, suffix_hash in entries:
            if replacement is not None:
                by_length[len(suffix)].append((suffix, replacement, suffix_hash))
        self._rules_by_length = {
            length: _build_rule_hash_maps(by_length[length])
            for length in sorted(by_length, reverse=True)
        }

    def is_content(self, word: str) -> str:
        return (
            f"{word} NOT IN ({literals(self._stop_words)})"
            if self._stop_words
            else "true"
        )

    def content_words(self, tokens: str) -> str:
        return f"filter({tokens}, token -> {self.is_content('token')})"

    def stems(self, words: str) -> str:
        with_max_length = f"transform({words}, word -> struct(word, {_max_suffix_length('word', self._vowels)} AS room))"
        return f"transform({with_max_length}, entry -> {self.stem('entry.word', 'entry.room')})"

    def stem(self, word: str, max_length: str) -> str:
        candidate_stems = [
            f"IF({max_length} >= {length}, overlay({word} PLACING {self._replacement(word, length)} "
            f"FROM length({word}) - {length - 1} FOR {length}), NULL)"
            for length in self._rules_by_length
        ]
        return f"coalesce({', '.join([*candidate_stems, word])})"

    def suffix(self, word: str, max_length: str) -> str:
        suffixes = [
            f"IF({max_length} >= {length} AND {self._replacement(word, length)} IS NOT NULL, "
            f"substring({word}, -{length}), NULL)"
            for length in self._rules_by_length
        ]
        return f"coalesce({', '.join([*suffixes, 'string(NULL)'])})"

    def _replacement(self, word: str, length: int) -> str:
        """Return SQL for the replacement of the word's last ``length`` characters; null if no rule matches."""
        buckets, mask = self._rules_by_length[length]
        suffix = f"substring({word}, -{length})"
        return f"{buckets}[hash({suffix}) & {mask}][{suffix}]"


def _build_rule_hash_maps(rules: list[tuple[str, str, int]]) -> tuple[str, int]:
    """Bucket rules by hash; return SQL for a constant array of small maps and the bit mask that selects one.

    Spark map lookups are linear scans, so a single map of all rules would be a thousand times slower.
    """
    mask = (1 << (len(rules) // 3).bit_length()) - 1
    buckets = [{} for _ in range(mask + 1)]
    for suffix, replacement, suffix_hash in sorted(rules):
        buckets[suffix_hash & mask][suffix] = replacement
    buckets_json = json.dumps(buckets, ensure_ascii=False, separators=(",", ":"))
    return f"from_json({literal(buckets_json)}, 'array<map<string, string>>')", mask


def _max_suffix_length(word: str, vowels: str) -> str:
    """Return SQL for the number of trailing characters of the word that a rule may replace."""
    suffix_pattern = rf"(?s)[\Q{vowels}\E].(.+)"
    return f"length(regexp_extract({word}, {literal(suffix_pattern)}, 1))"


def _collect_content_words(value_col: str) -> str:
    """Return a SQL aggregate that collects ``value_col`` in token order, excluding stop words."""
    entry = f"IF(word IS NOT NULL AND NOT is_stop_word, struct(pos, {value_col}), NULL)"
    return f"sort_array(collect_list({entry})).{value_col}"
