from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfcast.session import build_session
from shelfcast.sources.workspace import CHECKPOINT_DIR_KEY
from tests import shop

# The tests run thousands of tiny jobs, for which the JVM's optimizing JIT compiler costs more than it saves.
_SPARK_CONF = {
    "spark.master": "local[*]",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(cores=8, settings=_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Path to the smallest sample dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Path to a sample dataset large enough for model evaluation."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_shop_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return shop.write_tables(tmp_path_factory.mktemp("odd-shop"), **shop.odd_shop())


@pytest.fixture(scope="session")
def spread_spark(spark: SparkSession) -> SparkSession:
    """A session that mimics large-table query plans by disabling auto-broadcast joins and AQE partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    return session
