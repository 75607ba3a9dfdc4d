"""SparkSession setup and helpers for running independent actions concurrently."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8

RECOMMENDED_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Comment streams keep every seen id in state, so store that state on disk rather than on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of active ``default_settings`` contexts, across all threads, per session and setting.
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_settings_lock = Lock()


def start_session(app_name: str) -> SparkSession:
    """Get or create a session and apply any recommended settings that are not already configured."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the given settings, except those explicitly configured on the session."""
    with _settings_lock:
        managed_keys = [
            key
            for key in settings
            if _setting_ref_counts[id(spark), key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            _setting_ref_counts[id(spark), key] += 1
            spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _settings_lock:
            for key in managed_keys:
                _setting_ref_counts[id(spark), key] -= 1
                if not _setting_ref_counts[id(spark), key]:
                    spark.conf.unset(key)


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Result],
    max_workers: int = MAX_CONCURRENT_ACTIONS
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [_submit_action(spark, pool, action) for action in actions]
        return [future.result() for future in futures]


@contextmanager
def meanwhile(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Callable[[], Result]]:
    """Run the action in the background and yield a blocking result getter. Errors propagate even if it is not called."""
    with ThreadPoolExecutor(1) as pool:
        future = _submit_action(spark, pool, action)
        yield future.result
        future.result()


def _submit_action(
    spark: SparkSession, pool: ThreadPoolExecutor, action: Callable[[], Result]
) -> Future[Result]:
    return pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
