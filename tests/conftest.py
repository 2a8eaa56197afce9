"""Shared fixtures for the Spark session and input data."""

import os
from pathlib import Path

import pytest

from barflow.session import build_session
from tests.awkward import write_edge_case_market
from tests.builders import make_raw_rows, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data():
    """Return the sample data paths under ``TEST_DATA_DIR`` for three scale factors."""
    root = Path(os.environ["TEST_DATA_DIR"])
    scale_dirs = {"small": "sf0.001", "medium": "sf0.01", "large": "sf0.1"}
    return {size: str(root / name) for size, name in scale_dirs.items()}


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return write_edge_case_market(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def run_job(spark, tmp_path):
    """Run a job on the given raw bars and other input tables, passing ``options`` as kwargs."""

    def run(job, *bars, options=None, **tables):
        data_dir = write_tables(
            tmp_path / "data", raw_bars=make_raw_rows(*bars), **tables
        )
        return job(spark, data_dir, **options or {})

    return run
