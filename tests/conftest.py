"""Shared fixtures: the Spark session, sample extracts and factories for test tables and runs."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from scanroom.plans.run import Run
from scanroom.session import build_session
from tests.support.awkward import generate_edge_case_tables
from tests.support.rows import NOW, make_tables, write_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": (
            f"-XX:+UseParallelGC -Duser.timezone=UTC -Dderby.stream.error.file={temp_dir}/derby.log"
        ),
        "spark.sql.shuffle.partitions": "8",
        # A zone with daylight saving exposes any result that depends on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        # These only speed up the many small jobs. End-to-end query tests still use codegen.
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "10000",
        "spark.sql.leafNodeDefaultParallelism": "2",
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def samples():
    """The folder that holds the sample extracts sf0.001, sf0.01 and sf0.1."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_extract(tmp_path_factory):
    return write_extract(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_extract(tmp_path_factory):
    return write_extract(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tables(spark):
    """Return a factory that builds input tables from lists of rows. Omitted tables are empty."""
    return lambda **rows: make_tables(spark, **rows)


@pytest.fixture
def run(tables, tmp_path):
    """Return a factory that builds a `Run` from lists of rows. A test's runs share an output path."""
    return lambda as_of=NOW, **rows: Run(tables(**rows), str(tmp_path / "out"), as_of)


@pytest.fixture
def plan_of(capsys, configure):
    """Return a function that captures a DataFrame's physical plan as a string."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain
