from __future__ import annotations

import os
import pickle
from collections.abc import Iterator

import pytest
from pyspark import RDD
from pyspark.sql import SparkSession

from modelframes.session import build_session
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    overrides = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("modelframes-tests", "local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and AQE partition coalescing to reproduce large-table query plans."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def collected_bytes(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Record the pickled size of each ``RDD.collect`` result returned to the driver."""
    sizes, original_collect = [], RDD.collect

    def collect_spy(rdd: RDD) -> list:
        results = original_collect(rdd)
        sizes.append(len(pickle.dumps(results)))
        return results

    monkeypatch.setattr(RDD, "collect", collect_spy)
    return sizes
