"""A two-level index from URLs to record locations in an archive.

Captures are range-sorted by a key that starts with the reversed host, and stored as separately
compressed blocks of lines. Each sorted partition also writes a sparse block index with one line per block,
and the small ``shards`` table has one row per block index. A lookup binary-searches the shards, then a block
index, and reads only the blocks that may contain its keys. A domain and its subdomains form one key range.
"""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from contextlib import closing
from functools import partial
from itertools import islice
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession

from tonemill.llm.corpus import map_records
from tonemill.llm.files import (
    LOCATION_COLUMNS,
    LOCATION_SCHEMA,
    MemberWriter,
    read_members,
    resolve_task_uri,
)
from tonemill.storage import write_table

_ENTRY_COLUMNS = ["first_key", "last_key", *LOCATION_COLUMNS]
_ENTRY_SCHEMA = f"first_key STRING, last_key STRING, {LOCATION_SCHEMA}"
_SEARCH_SCHEMA = f"low STRING, high STRING, {LOCATION_SCHEMA}"
_MAX_FILE_BYTES = 1 << 30


def write_index(captures: DataFrame, folder: str, block_lines: int) -> None:
    """Index a materialized table of ``url_key`` and location columns, with one shard per sorted partition.

    Locations break ties in the sort key, so even a heavily skewed URL spreads over many blocks and shards.
    """
    sort_columns = ["url_key", *LOCATION_COLUMNS]
    sorted_df = (
        captures.select(*sort_columns)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
    )
    write_shard = partial(
        _write_shard,
        resolve_task_uri(captures.sparkSession, f"{folder}/blocks"),
        block_lines,
    )
    write_table(map_records(sorted_df, write_shard, _ENTRY_SCHEMA), f"{folder}/shards")


def search_index(spark: SparkSession, folder: str, key_ranges: DataFrame) -> DataFrame:
    """Return ``low``, ``high`` and the location of every capture in each inclusive key range.

    Only the shard entries are collected, at most one per shuffle partition of the writing session. At each
    lower level, searches are partitioned by location so that each block index or block is read about once.
    """
    shards = sorted(
        map(
            tuple,
            spark.read.schema(_ENTRY_SCHEMA).parquet(f"{folder}/shards").collect(),
        )
    )
    matches_df = map_records(
        key_ranges.select("low", "high").distinct(),
        partial(_route_to_shards, shards),
        _SEARCH_SCHEMA,
    )
    search_level = partial(
        _search_next_level, resolve_task_uri(spark, f"{folder}/blocks")
    )
    for _ in ("directories", "blocks"):
        matches_df = map_records(
            matches_df.hint("rebalance", *LOCATION_COLUMNS).sortWithinPartitions(
                *LOCATION_COLUMNS
            ),
            search_level,
            _SEARCH_SCHEMA,
        )
    return matches_df


def _write_shard(
    folder: str, block_lines: int, captures: Iterator[dict]
) -> Iterator[dict]:
    """Write a partition's blocks and block index, and return its shard entry, if any.

    Entries have the same layout at every level: first key, last key and location.
    """
    entries = (
        [capture[name] for name in ("url_key", "url_key", *LOCATION_COLUMNS)]
        for capture in captures
    )
    with closing(MemberWriter(folder, ".jsonl.gz", _MAX_FILE_BYTES)) as writer:
        block_index = []
        while block := list(islice(entries, block_lines)):
            block_index.append(_write_entries(writer, block))
        shards = [_write_entries(writer, block_index)] if block_index else []
    return (dict(zip(_ENTRY_COLUMNS, shard, strict=True)) for shard in shards)


def _write_entries(writer: MemberWriter, entries: list[list]) -> list:
    """Write sorted entries as one compressed member and return their parent index entry."""
    location = writer.append(
        "".join(f"{json.dumps(entry)}\n" for entry in entries).encode()
    )
    return [entries[0][0], entries[-1][1], *location.values()]


def _route_to_shards(shards: list[tuple], searches: Iterable[dict]) -> Iterator[dict]:
    for search in searches:
        yield from _find_overlapping_entries(shards, search)


def _search_next_level(folder: str, searches: Iterable[dict]) -> Iterator[dict]:
    """Read the member each search points to and yield the child locations that overlap its key range."""
    cached_content = entries = None
    for search, content in read_members(folder, searches):
        if content is not cached_content:
            cached_content = content
            entries = [json.loads(line) for line in content.splitlines()]
        yield from _find_overlapping_entries(entries, search)


def _find_overlapping_entries(entries: list, search: dict) -> Iterator[dict]:
    start = bisect_left(entries, search["low"], key=itemgetter(1))
    stop = bisect_right(entries, search["high"], key=itemgetter(0))
    return (
        search | dict(zip(LOCATION_COLUMNS, entry[2:], strict=True))
        for entry in entries[start:stop]
    )
