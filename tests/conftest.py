"""Shared fixtures for the Spark session and test data directories."""

import pytest

from demandlab.cli import discover_jobs
from demandlab.session import build_session
from tests import awkward
from tests.support import get_sample_dir, write_tables


@pytest.fixture(scope="session")
def spark():
    """Create a local session in a time zone with DST, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.retainedExecutions": "20",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable AQE coalescing so small tables span multiple partitions, as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def collected_sums(spark, monkeypatch):
    """Capture the Arrow tables of block sums collected to the driver during a test."""
    dataframe_cls, tables = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        if "cells" in table.column_names:
            tables.append(table)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return tables


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job by name on input tables passed as records."""
    return lambda name, **tables: discover_jobs()[name](
        spark, write_tables(tmp_path, **tables)
    )


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of sample tables with a few thousand rows."""
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    """Return the directory of sample tables large enough for model evaluation."""
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates and extreme values."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())
