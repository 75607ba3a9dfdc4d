"""Sharded storage for lookup structures that may not fit on one machine: models, indexes and vocabularies.

Tasks build the structure in shards and write them to shared storage. The tasks that process the texts
then load the shards sequentially. This avoids shuffling or collecting either the structure or the texts,
and the shards survive executor loss.

Each task caches as many shards as fit. It reloads the rest once per *batch group*, a run of record batches
that it processes together. Both settings trade memory for reads and do not affect results.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tonemill.llm.files import read_file, resolve_task_uri, write_file
from tonemill.settings import MEBIBYTE, IntSetting
from tonemill.storage import new_scratch_folder

CACHE_BYTES = IntSetting("spark.tonemill.shardCacheBytes", 256 * MEBIBYTE)
BATCH_GROUP_BYTES = IntSetting("spark.tonemill.sweepBytes", 16 * MEBIBYTE)


class ShardStore:
    """A folder of shards that any task can add to and read from."""

    def __init__(self, folder: str, cache_bytes: int):
        self._folder = folder
        self._cache_bytes = cache_bytes
        self._cache: dict[str, Any] = {}
        self._used = 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": {}, "_used": 0}

    def put(self, shard: Any) -> str:
        """Store a shard and return its name. Names are random, so a rerun task never overwrites an existing shard."""
        name = uuid.uuid4().hex
        write_file(f"{self._folder}/{name}", cloudpickle.dumps(shard))
        return name

    def get(self, name: str) -> Any:
        """Load a shard by name. Access is cyclic, so the cache keeps the first shards that fit and never evicts."""
        if name in self._cache:
            return self._cache[name]
        content = read_file(f"{self._folder}/{name}")
        shard = cloudpickle.loads(content)
        if self._used + len(content) <= self._cache_bytes:
            self._cache[name] = shard
            self._used += len(content)
        return shard


def create_shard_store(spark: SparkSession) -> ShardStore:
    """Create an empty shard store in the session's scratch space."""
    return ShardStore(
        resolve_task_uri(spark, new_scratch_folder(spark, "shards")),
        CACHE_BYTES.of(spark),
    )


def group_batches_by_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int, column: str = "text"
) -> Iterator[list[pa.RecordBatch]]:
    """Yield lists of consecutive batches, each list holding about ``target_bytes`` bytes in ``column``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch[column].nbytes
        if buffered_bytes >= target_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer
