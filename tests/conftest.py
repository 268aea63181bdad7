"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from stayscope.operators import joins
from stayscope.session import get_session
from tests import made_up


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _standard_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Return the directory of the standard dataset with 1,000 subscribers."""
    return _standard_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the standard dataset with 10,000 subscribers."""
    return _standard_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic tables with nulls, ties, unexpected labels and hot keys (a third of rows)."""
    output_dir = tmp_path_factory.mktemp("awkward")
    made_up.write_tables(output_dir, made_up.make_edge_case_tables())
    return str(output_dir)


@pytest.fixture(scope="session")
def eventful_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write synthetic feeds spanning several months, with late rows and rows on every boundary."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("eventful"), made_up.make_event_stream_tables()
    )


@pytest.fixture(scope="session")
def abroad(spark: SparkSession) -> SparkSession:
    """Return a session in a time zone far from UTC, with a DST change in the feeds' date range."""
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture
def like_a_cluster(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Force large-input code paths by disabling partition coalescing and automatic broadcasts."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
