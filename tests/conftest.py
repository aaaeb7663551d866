from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from duewatch import build_session
from tests.awkward import generate_edge_case_rows
from tests.building import write_tables
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone far from UTC to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/Bogota",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def database_url(spark: SparkSession) -> str:
    """Return a JDBC URL for Spark's embedded Derby database (no server needed, log disabled)."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return "jdbc:derby:memory:members;create=true"


@pytest.fixture
def expect(spark: SparkSession, tmp_path: Path) -> Callable[..., None]:
    """Return a helper asserting that a job produces exactly the expected rows from given tables."""

    def assert_job_output(job: Callable, expected: list[tuple], **tables: list) -> None:
        assert_same_rows(
            collect_sorted_rows(job(spark, write_tables(tmp_path, **tables))), expected
        )

    return assert_job_output


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark settings for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
