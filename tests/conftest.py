import contextlib
import os
from pathlib import Path

import pytest

from hazecast.operators import chunks
from hazecast.plans.staging import stage_features
from hazecast.session import build_session
from hazecast.tracking import aliases
from hazecast.tracking.registry import Registry
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.log.level": "ERROR",
    }
    # Start Spark outside the repository so Python workers cannot import the package, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("elsewhere")):
        session = build_session("local[*]", conf)
    yield session
    session.stop()


def get_sample_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_tables() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def tiny_chunks(monkeypatch):
    """Make chunks smaller than the window frames so that small inputs cross many chunk boundaries."""
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 50)
    monkeypatch.setattr(chunks, "CHUNK_HOURS", 60)
    monkeypatch.setattr(chunks, "BLOCK_HOURS", 4)
    monkeypatch.setattr(aliases, "REPLAY_BLOCK_VERSIONS", 8)


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session with broadcast joins disabled, in a time zone with a half-hour offset and DST."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_features(spark, small_tables) -> str:
    return stage_features(spark, small_tables)


@pytest.fixture(scope="session")
def medium_features(spark, medium_tables) -> str:
    return stage_features(spark, medium_tables)


@pytest.fixture
def registry(spark, tmp_path) -> Registry:
    return Registry(spark, str(tmp_path / "registry"))
