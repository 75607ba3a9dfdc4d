import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import sample_data
from tonemill import settings

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    builder = SparkSession.builder.master("local[*]").config(
        map={
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # The suite runs thousands of tiny jobs, too short to benefit from the JVM's C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.default.parallelism": "2",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with an unusual one.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        }
    )
    with builder.getOrCreate() as session:
        session.sparkContext.setLogLevel("ERROR")
        if session.conf.get("spark.checkpoint.dir", None) is None:
            session.sparkContext.setCheckpointDir(
                str(tmp_path_factory.mktemp("shared"))
            )
        yield session


@pytest.fixture(scope="session")
def spark_beyond_limits(spark) -> SparkSession:
    """Session in which every table exceeds the size thresholds for the in-memory strategies."""
    session = spark.newSession()
    for limit in (
        settings.BROADCAST_BYTES,
        settings.INLINE_ENTRIES,
        settings.REWRITE_BYTES,
    ):
        session.conf.set(limit.key, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session")
def generated() -> Path:
    """The folder that holds the generated data sets sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(tmp_path_factory) -> str:
    """Directory containing a small version of every input table, with many edge-case rows."""
    return sample_data.write_tables(tmp_path_factory.mktemp("sample"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Directory in which every input table is empty."""
    data_dir = tmp_path_factory.mktemp("empty")
    (data_dir / "comment_lines").mkdir()
    for name in ("train.txt", "test.txt"):
        (data_dir / name).touch()
    return sample_data.write_tables(
        data_dir, **{name: [] for name in sample_data.TABLES}
    )
