import pytest
from pyspark.sql import SparkSession

from tonemill.llm.shards import CACHE_BYTES, BATCH_GROUP_BYTES
from tonemill.settings import BROADCAST_BYTES


@pytest.fixture(scope="session")
def spark_without_memory(spark) -> SparkSession:
    """Session with shard caching and table broadcasts disabled, whose tasks process a few rows per batch."""
    session = spark.newSession()
    for limit in (CACHE_BYTES, BATCH_GROUP_BYTES, BROADCAST_BYTES):
        session.conf.set(limit.key, "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session
