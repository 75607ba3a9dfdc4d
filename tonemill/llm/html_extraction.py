"""Extract the main text of web pages by detecting each site's template with a suffix array.

The token streams of a host's pages are concatenated and their suffixes sorted. Adjacent suffixes with a
long common prefix are repeated n-grams, and the number of distinct pages in such a group is the n-gram's
document frequency. Blocks covered by frequent n-grams are the template; the unique text between them
is the article. A large host is sharded into several suffix arrays, whose page counts are summed. In both
cases, the pages' compressed text is shuffled once and never persisted.

Markup resolves the cases that frequency cannot. User comments and rotating ads are unique but not part
of the article, while a paragraph quoted by a few articles is repeated but belongs to each of them.
"""

import hashlib
import json
import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from tonemill.llm.arrays import (
    counts_to_offsets,
    find,
    parent_indices,
    concat_ranges,
    run_start_mask,
    hash_integers,
    segment_sums,
)
from tonemill.llm.corpus import Columns, map_chunks, materialize
from tonemill.llm.html_blocks import Block, Zone, split_blocks
from tonemill.llm.urls import extract_host
from tonemill.llm.words import Words
from tonemill.operators.ranking import window_clause
from tonemill.operators.relational import (
    aggregate,
    lookup_join,
    project,
    row_count,
    shuffle_partitions,
)
from tonemill.settings import MEBIBYTE

_SHARD_KEY = ["host", "shard"]
_TEXTS_SCHEMA = (
    "page_id BIGINT, url STRING, text STRING, template_words BIGINT, copies BIGINT"
)
# Counts and words are summed by key. Totals with count >= floor go to the given shard, or to all if it is null.
_COUNTS_SCHEMA = "host STRING, shards BIGINT, shard BIGINT, key BIGINT, count BIGINT, words BIGINT, floor BIGINT"
# Reserved key for the page count, which is aggregated like an n-gram that occurs on every page.
_PAGE_COUNT_KEY = 0
_SHARDS_PER_RELAY = 1024


@dataclass(frozen=True)
class TemplateConfig:
    """Thresholds for classifying a block as part of a site's template.

    At least 75% of its tokens must be in repeats of ``min_tokens`` or more that occur on at least two pages
    and ``min_share`` of the host's pages. Inside a marked-up article the thresholds rise to ``article_pages``
    and ``article_share``, unless the class or id of an enclosing element suggests boilerplate.

    A host with more than ``shard_bytes`` of HTML is hash-partitioned into shards of about that size, each
    with its own suffix array. Counts and shares cover the whole host, so sharding does not affect results.
    """

    min_tokens: int = 6
    min_share: float = 0.005
    article_pages: int = 10
    article_share: float = 0.8
    shard_bytes: int = 4 * MEBIBYTE

    def least_pages(self, page_count: int) -> int:
        """Return the minimum number of a host's pages an n-gram must occur on to count as template."""
        return max(2, math.ceil(self.min_share * page_count))


def extract_main_text(
    pages: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Extract the main text from rows with ``page_id``, ``url`` and ``html`` columns.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and ``template_words`` for each row. The text is the
    retained blocks in document order, joined by newlines. ``template_words`` counts the words that the
    suffix array identified as template. Duplicate and near-duplicate pages keep their article, since
    template text must be more frequent than the page's own text.

    Null or empty HTML produces empty text, and long pages are not truncated. Pages without a host are
    treated as one site. Null and duplicate ids pass through, duplicate rows are preserved, other columns
    are ignored, and empty input produces an empty result.
    """
    pages_with_host = project(
        pages,
        page_id="bigint(page_id)",
        url="string(url)",
        html="string(html)",
        host=extract_host("string(url)"),
    )
    hosts = aggregate(
        pages_with_host,
        ["host"],
        shards=f"ceil(sum(nvl(octet_length(html), 0) + 256) / {config.shard_bytes})",
    )
    large_hosts = materialize(hosts.filter("shards > 1"))
    pages_with_shards = lookup_join(pages_with_host, large_hosts, ["host"]).fillna(
        {"shards": 1}
    )
    small_host_groups = _packed(pages_with_shards.filter("shards = 1")).groupBy("host")
    extracted = small_host_groups.applyInArrow(
        lambda rows: _Shard(rows, config).texts(), _TEXTS_SCHEMA
    )
    if row_count(large_hosts):
        extracted = extracted.union(
            _extract_from_shards(
                _packed(pages_with_shards.filter("shards > 1")), config
            )
        )
    with_duplicates = project(extracted, "*", copy="explode(sequence(1, copies))")
    return project(
        with_duplicates,
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "template_words",
    )


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` tokens, and a mask of where each new prefix starts.

    Each pass of prefix doubling ranks prefixes by the ranks of their two, possibly overlapping, halves.
    """
    keys, sorted_length = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        is_run_start = run_start_mask(keys[suffixes])
        if sorted_length >= depth:
            return suffixes, is_run_start
        ranks = np.empty(len(tokens), np.int64)
        ranks[suffixes] = np.cumsum(is_run_start)
        step = min(sorted_length, depth - sorted_length)
        keys = ranks << 32
        keys[:-step] |= ranks[step:]
        sorted_length += step


def count_pages_sharing_ngram(
    tokens: np.ndarray, offsets: np.ndarray, min_tokens: int
) -> np.ndarray:
    """Return, for each token, the highest document frequency of any ``min_tokens``-gram that covers it."""
    ngram_ids, page_counts = _count_ngrams(
        tokens, offsets, min_tokens, np.ones(len(offsets) - 1, bool)
    )
    return _max_covering_count(page_counts[ngram_ids], min_tokens)


def _count_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, min_tokens: int, is_counted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id of the n-gram starting at each token, and the number of counted pages with each n-gram."""
    page_indices = parent_indices(offsets)
    # Terminate each page with a unique sentinel token so that repeats cannot span pages.
    page_ends = offsets[1:]
    stream = np.insert(tokens, page_ends, np.arange(len(page_ends), dtype=tokens.dtype))
    suffixes, is_run_start = suffix_array(stream, min_tokens)

    sorted_ngram_ids = np.cumsum(is_run_start) - 1
    postings = np.sort(
        sorted_ngram_ids << 32
        | np.insert(page_indices, page_ends, np.arange(len(page_ends)))[suffixes]
    )
    postings = postings[run_start_mask(postings) & is_counted[postings & 0xFFFFFFFF]]
    ngram_ids = np.empty(len(stream), np.int64)
    ngram_ids[suffixes] = sorted_ngram_ids
    return ngram_ids[np.arange(len(tokens)) + page_indices], np.bincount(
        postings >> 32, minlength=is_run_start.sum()
    )


def _max_covering_count(ngram_counts: np.ndarray, min_tokens: int) -> np.ndarray:
    """Return the highest count among the n-grams covering each token, given counts by n-gram start position."""
    max_counts = ngram_counts.copy()
    for shift in range(1, min_tokens):
        np.maximum(max_counts[shift:], ngram_counts[:-shift], out=max_counts[shift:])
    return max_counts


def _packed(pages: DataFrame) -> DataFrame:
    return map_chunks(
        project(pages, "*", shard="pmod(xxhash64(page_id, url, html), shards)"),
        _parse_and_compress,
        "host STRING, shards BIGINT, shard BIGINT, page_id BIGINT, url STRING, "
        "blocks BINARY, size BIGINT, copies BIGINT",
        "html",
    )


def _parse_and_compress(piece: pa.RecordBatch) -> Columns:
    """Parse pages map-side, so that only their compressed text is shuffled."""
    key_columns = ["host", "shards", "shard", "page_id", "url"]
    deduplicated = (
        pa.table(piece)
        .group_by([*key_columns, "html"], use_threads=False)
        .aggregate([([], "count_all")])
    )
    encoded = [
        json.dumps(split_blocks(html), ensure_ascii=False).encode()
        for html in deduplicated["html"].to_pylist()
    ]
    return {name: deduplicated[name].combine_chunks() for name in key_columns} | {
        "blocks": [pa.compress(blocks, "zstd", asbytes=True) for blocks in encoded],
        "size": [len(blocks) for blocks in encoded],
        "copies": deduplicated["count_all"].combine_chunks(),
    }


def _extract_from_shards(
    compressed_pages: DataFrame, config: TemplateConfig
) -> DataFrame:
    """Extract text for large hosts in several passes over their shards, each using the previous pass's totals.

    All passes belong to one query, so Spark reuses the same shuffle files.
    """
    partitioned = compressed_pages.repartition(
        shuffle_partitions(compressed_pages.sparkSession), *_SHARD_KEY
    )

    def apply_to_shards(
        counts: DataFrame,
        shard_func: Callable[[_Shard], pa.Table],
        schema: str = _COUNTS_SCHEMA,
    ) -> DataFrame:
        cogrouped = partitioned.groupBy(*_SHARD_KEY).cogroup(
            _route_counts_to_shards(counts).groupBy(*_SHARD_KEY)
        )
        return cogrouped.applyInArrow(
            lambda rows, totals: shard_func(_Shard(rows, config, _ShardTotals(totals))),
            schema,
        )

    # Count identical pages once: the lowest-numbered shard counts the page and the others flag it as a duplicate.
    page_keys = partitioned.groupBy(*_SHARD_KEY).applyInArrow(
        _list_page_keys, _COUNTS_SCHEMA
    )
    counts = project(
        project(
            page_keys,
            "*",
            is_first=f"shard = min(shard) {window_clause(['host', 'key'])}",
        ),
        *page_keys.drop("shard", "key").columns,
        shard="IF(is_first, NULL, shard)",
        key=f"IF(is_first, {_PAGE_COUNT_KEY}, key)",
    )
    for shard_func in (_Shard.frequent_runs, _Shard.run_counts, _Shard.slot_counts):
        counts = apply_to_shards(counts, shard_func)
    return apply_to_shards(counts, _Shard.texts, _TEXTS_SCHEMA)


def _route_counts_to_shards(counts: DataFrame) -> DataFrame:
    """Sum counts by key and return arrays of ``keys``, ``counts`` and ``words`` for each destination shard."""
    routing_columns = ["host", "shards", "shard"]
    totals = aggregate(
        counts,
        [*routing_columns, "key"],
        count="sum(count)",
        words="sum(words)",
        floor="max(floor)",
    )
    payloads = aggregate(
        totals.filter("count >= floor"),
        routing_columns,
        entries="collect_list(struct(key, count, words))",
    )
    # Fan out in two stages so that no single task replicates a payload to every shard of a very large host.
    relay_expr = (
        f"explode(sequence(nvl(shard, 0), nvl(shard, shards - 1), {_SHARDS_PER_RELAY}))"
    )
    return project(
        project(payloads, "*", relay=relay_expr).repartition("host", "relay"),
        "host",
        shard=f"explode(sequence(relay, nvl(shard, least(relay + {_SHARDS_PER_RELAY}, shards) - 1)))",
        keys="entries.key",
        counts="entries.count",
        words="entries.words",
    )


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy()


class _ShardTotals:
    """Lookup table of the totals routed to one shard. Missing keys map to 0."""

    def __init__(self, rows: pa.Table):
        self.keys, first_indices = np.unique(
            _flatten_to_numpy(rows["keys"]), return_index=True
        )
        self._sums = {
            name: np.append(_flatten_to_numpy(rows[name])[first_indices], 0)
            for name in ("counts", "words")
        }

    def of(self, keys: np.ndarray, column: str = "counts") -> np.ndarray:
        return self._sums[column][find(self.keys, keys)]


class _Shard:
    """One shard of a host's pages, or the whole host without ``totals``. Pages are deduplicated by their blocks."""

    def __init__(
        self, rows: pa.Table, config: TemplateConfig, totals: _ShardTotals | None = None
    ):
        self._rows = rows
        self._templates = config
        self._totals = totals
        compressed_pages = list(
            zip(rows["blocks"].to_pylist(), rows["size"].to_pylist(), strict=True)
        )
        page_to_index = {
            row: index for index, row in enumerate(dict.fromkeys(compressed_pages))
        }
        self._page_of_row = np.array(
            [page_to_index[row] for row in compressed_pages], np.int64
        )
        self._page_keys = _page_keys(blocks for blocks, _ in page_to_index)
        self._page_count = (
            totals.of([_PAGE_COUNT_KEY])[0] if totals else len(page_to_index)
        )
        self._least = config.least_pages(self._page_count)
        decompress = partial(pa.decompress, codec="zstd", asbytes=True)
        self._pages = [
            list(map(Block._make, json.loads(decompress(*row))))
            for row in page_to_index
        ]
        self._blocks = [block for page in self._pages for block in page]
        self._by_page = counts_to_offsets([len(page) for page in self._pages])

        # Include each block's tag as a token, so that a list of short menu entries forms one long repeat.
        tagged_texts = pa.array(
            [f"<{block.element}> {block.text}" for block in self._blocks], pa.string()
        )
        self._words = Words(tagged_texts, fold_case=False)
        self._token_bounds = self._words.bounds[self._by_page]

    def frequent_runs(self) -> pa.Table:
        """Return candidate frequent n-grams, with their page counts in excess of this shard's local threshold.

        The local thresholds sum to less than half of the host-wide minimum. Every frequent n-gram therefore
        exceeds them by more than the other half, and the long tail of rare n-grams can be pruned.
        """
        is_counted = self._is_counted()
        local_threshold = max(
            math.ceil(self._templates.min_share * is_counted.sum() / 2) - 1, 0
        )
        ngram_ids, counts = _count_ngrams(
            self._words.hashes,
            self._token_bounds,
            self._templates.min_tokens,
            is_counted,
        )
        starts = self._run_starts()
        starts = starts[counts[ngram_ids[starts]] > local_threshold]
        candidate_ids, first_indices = np.unique(ngram_ids[starts], return_index=True)
        return self._with_census(
            self._run_keys(starts[first_indices]),
            counts[candidate_ids] - local_threshold,
            self._least // 2 + 1,
        )

    def run_counts(self) -> pa.Table:
        """Count the pages that contain each candidate frequent n-gram."""
        starts = self._run_starts()
        page_indices = parent_indices(self._token_bounds)[starts]
        keys = self._run_keys(starts)
        ngram_ids = find(self._totals.keys, keys)
        postings = np.unique(
            (ngram_ids << 32 | page_indices)[
                (ngram_ids >= 0) & self._is_counted()[page_indices]
            ]
        )
        candidate_ids, counts = np.unique(postings >> 32, return_counts=True)
        return self._with_census(self._totals.keys[candidate_ids], counts, self._least)

    def slot_counts(self) -> pa.Table:
        """Return each slot's block count and word total, and forward the n-gram totals to the next pass."""
        _, keys, block_counts, slot_words = self._slots(self._weigh()[1])
        ngram_totals = _build_counts_table(
            self._rows,
            self._totals.keys,
            self._totals.of(self._totals.keys),
            to_self=True,
        )
        return pa.concat_tables(
            [
                _build_counts_table(
                    self._rows, keys, block_counts, slot_words, self._least
                ),
                ngram_totals,
            ]
        )

    def texts(self) -> pa.Table:
        """Return each row's main text and template word count."""
        is_unique, container_words, template_words = self._weigh()

        # The article's container has a high word count on this page, and its slot has a high site-wide average.
        slot_indices, keys, block_counts, slot_words = self._slots(container_words)
        if self._totals:
            block_counts = self._totals.of(keys)
            slot_words = self._totals.of(keys, "words")
        mean_words = np.where(
            block_counts[slot_indices] >= self._least,
            (slot_words / np.maximum(block_counts, 1))[slot_indices],
            container_words,
        )
        scores = (container_words + mean_words) * is_unique
        articles = pa.array(
            map(_extract_article, self._pages, np.split(scores, self._by_page[1:-1])),
            pa.string(),
        )
        extracted_columns = {
            "text": articles.take(self._page_of_row),
            "template_words": template_words[self._page_of_row],
        }
        rows = self._rows
        return pa.table(
            {name: rows[name] for name in ("page_id", "url")}
            | extracted_columns
            | {"copies": rows["copies"]}
        )

    def _is_counted(self) -> np.ndarray:
        """Return a mask of the pages that do not occur in a lower-numbered shard."""
        return self._totals.of(self._page_keys) == 0

    def _with_census(
        self, keys: np.ndarray, counts: np.ndarray, floor: int
    ) -> pa.Table:
        """Build a counts table that also carries the page count and duplicate page keys to the next pass."""
        is_counted = self._is_counted()
        page_total = _build_counts_table(
            self._rows, [_PAGE_COUNT_KEY], is_counted.sum()
        )
        duplicates = _build_counts_table(
            self._rows, self._page_keys[~is_counted], 1, to_self=True
        )
        return pa.concat_tables(
            [
                _build_counts_table(self._rows, keys, counts, floor=floor),
                page_total,
                duplicates,
            ]
        )

    def _run_starts(self) -> np.ndarray:
        """Return the start position of every n-gram that fits within a page."""
        lengths = np.diff(self._token_bounds)
        return concat_ranges(
            self._token_bounds[:-1],
            np.maximum(lengths - self._templates.min_tokens + 1, 0),
        )

    def _run_keys(self, starts: np.ndarray) -> np.ndarray:
        return self._words.hash_ranges(
            starts, starts + self._templates.min_tokens
        ).view(np.int64)

    def _spread(self) -> np.ndarray:
        """Return host-wide ``count_pages_sharing_ngram`` values. In a shard, counts below the minimum are 0."""
        if not self._totals:
            return count_pages_sharing_ngram(
                self._words.hashes, self._token_bounds, self._templates.min_tokens
            )
        starts = self._run_starts()
        ngram_counts = np.zeros(len(self._words.hashes), np.int64)
        ngram_counts[starts] = self._totals.of(self._run_keys(starts))
        return _max_covering_count(ngram_counts, self._templates.min_tokens)

    def _weigh(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of unique blocks, their word count in each block's container, and template words per page."""
        if not self._blocks:
            return np.zeros(0, bool), np.zeros(0), np.zeros(len(self._pages), np.int64)
        _, zones, _, _, *layout = zip(*self._blocks, strict=True)
        zones, depths, common_depths, is_suspect = map(np.array, (zones, *layout))
        word_counts = np.diff(self._words.bounds) - 1
        page_indices = parent_indices(self._by_page)
        is_main_content = (zones >= Zone.MAIN) & ~is_suspect
        is_template = _flag_template_blocks(
            self._words,
            self._by_page,
            is_main_content,
            self._spread(),
            self._page_count,
            self._templates,
        )

        effective_zones = np.where(is_template, Zone.FURNITURE, zones)
        max_zones = np.full(len(self._pages), Zone.UNDECLARED)
        np.maximum.at(max_zones, page_indices, effective_zones)
        is_unique = effective_zones == max_zones[page_indices]
        container_ids = np.cumsum(common_depths < depths) - 1
        return (
            is_unique,
            np.bincount(container_ids, word_counts * is_unique)[container_ids],
            segment_sums(word_counts * is_template, self._by_page),
        )

    def _slots(self, container_words: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each block's slot index, and each slot's key, block count and sum of ``container_words``."""
        slots, slot_indices = np.unique(
            np.array([block.slot for block in self._blocks], np.int64),
            return_inverse=True,
        )
        return (
            slot_indices,
            hash_integers(slots + 1).view(np.int64),
            np.bincount(slot_indices),
            np.bincount(slot_indices, container_words),
        )


def _page_keys(compressed_pages: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(
        b"".join(
            hashlib.blake2b(page, digest_size=8).digest() for page in compressed_pages
        ),
        np.int64,
    )


def _list_page_keys(rows: pa.Table) -> pa.Table:
    """Return a counts table with the keys of a shard's distinct pages."""
    return _build_counts_table(
        rows, np.unique(_page_keys(rows["blocks"].to_pylist())), 1, to_self=True
    )


def _build_counts_table(
    rows: pa.Table,
    keys: ArrayLike,
    counts: ArrayLike,
    words: ArrayLike = 0,
    floor: int = 0,
    to_self: bool = False,
) -> pa.Table:
    """Build a shard's keyed counts, routed to all shards of its host or only to itself. Empty if ``rows`` is empty."""
    num_rows = len(keys) if len(rows) else 0
    source = rows.select(["host", "shards", "shard"]).take(np.zeros(num_rows, np.int64))
    routing_columns = [
        source["host"],
        source["shards"],
        source["shard"] if to_self else pa.nulls(num_rows, pa.int64()),
    ]
    value_columns = [
        np.full(len(keys), value, np.int64)[:num_rows]
        for value in (keys, counts, words, floor)
    ]
    return pa.table(
        [*routing_columns, *value_columns],
        [*source.column_names, "key", "count", "words", "floor"],
    )


def _flag_template_blocks(
    words: Words,
    page_offsets: np.ndarray,
    is_main_content: np.ndarray,
    doc_freqs: np.ndarray,
    page_count: int,
    config: TemplateConfig,
) -> np.ndarray:
    """Return a mask of the blocks covered by n-grams with a high document frequency."""
    page_indices = parent_indices(page_offsets)
    token_offsets = words.bounds[page_offsets]
    block_freqs = _lower_quartiles(doc_freqs, words.bounds)
    min_pages = config.least_pages(page_count)
    site_wide_threshold = max(
        min_pages, config.article_pages, config.article_share * page_count
    )

    # A page's own text recurs in its near-duplicates, so template must exceed that baseline frequency. When
    # template dominates a short article, it is still detected if it is site-wide and some other block is not.
    exceeds_baseline = (
        block_freqs > _lower_quartiles(doc_freqs, token_offsets)[page_indices]
    )
    has_rarer_block = (
        segment_sums(block_freqs < site_wide_threshold, page_offsets)[page_indices] > 0
    )
    is_site_boilerplate = (
        (block_freqs >= site_wide_threshold) & ~is_main_content & has_rarer_block
    )
    return (
        block_freqs >= np.where(is_main_content, site_wide_threshold, min_pages)
    ) & exceeds_baseline | is_site_boilerplate


def _extract_article(blocks: list[Block], merit: np.ndarray) -> str:
    """Join the unique blocks (nonzero ``merit``) from the headline to the end of the top-scoring container.

    The range is limited because other template slots also hold unique text: teasers above, user comments below.
    """
    unique_indices = np.flatnonzero(merit).tolist()
    if not unique_indices:
        return ""
    best_block = blocks[merit.argmax()]
    body_indices = [
        index for index in unique_indices if blocks[index].slot == best_block.slot
    ]
    start, stop = body_indices[0], body_indices[-1] + 1
    depth = min(
        [best_block.depth, *(block.common_depth for block in blocks[start + 1 : stop])]
    )
    while start and blocks[start].common_depth >= depth:
        start -= 1
    while stop < len(blocks) and blocks[stop].common_depth >= depth:
        stop += 1
    headline_index = next(
        (index for index in unique_indices if blocks[index].element == "h1"), 0
    )
    return "\n".join(
        blocks[index].text
        for index in unique_indices
        if min(start, headline_index) <= index < stop
    )


def _lower_quartiles(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the lower quartile of each segment. The result for an empty segment is arbitrary."""
    sorted_values = np.sort(parent_indices(offsets) << 32 | values) & 0xFFFFFFFF
    return sorted_values.take(offsets[:-1] + np.diff(offsets) // 4, mode="clip")
