import os
from pathlib import Path

import pytest

from soilbreath.session import build_session
from soilbreath.sources.archive import Archive
from tests.made_up import write_fleet_archive, write_edge_case_archive


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with daylight saving exposes any arithmetic that depends on the zone.
            "spark.sql.session.timeZone": "Europe/London",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def salting_spark(spark):
    """Return a session with auto-broadcast disabled, to simulate oversized lookup tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def sample_archive(spark, name: str) -> Archive:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of sample archives")
    return Archive(spark, str(Path(os.environ["TEST_DATA_DIR"], name)))


@pytest.fixture(scope="session")
def small(spark) -> Archive:
    return sample_archive(spark, "sf0.001")


@pytest.fixture(scope="session")
def medium(spark) -> Archive:
    return sample_archive(spark, "sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Archive:
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_archive(spark, folder)
    return Archive(spark, str(folder))


@pytest.fixture(scope="session")
def fleet(spark, tmp_path_factory) -> Archive:
    folder = tmp_path_factory.mktemp("fleet")
    write_fleet_archive(spark, folder)
    return Archive(spark, str(folder))
