import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from calltrail.operators import joins
from calltrail.session import build_session, temporary_settings
from tests.awkward_data import generate_edge_case_tables
from tests.support import write_tables

_SMALL_QUERY_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.retainedJobs": "10",
    "spark.ui.retainedStages": "10",
}

# Disable partition coalescing and broadcast joins so small inputs execute like large ones.
# The time zone has a DST gap on 8 March 2026, which must not affect any result.
_CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "America/St_Johns",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[*]", _SMALL_QUERY_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark: SparkSession, monkeypatch: pytest.MonkeyPatch) -> Iterator[None]:
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with temporary_settings(spark, _CLUSTER_LIKE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the data directories that every plan must handle correctly."""
    if request.param == "awkward":
        request.getfixturevalue("scattered")
    return request.getfixturevalue(f"{request.param}_dir")
