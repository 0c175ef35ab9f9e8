"""Shared pytest fixtures for the Spark session and input folders."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from loanmart import Feeds, Mart, run_backfill
from loanmart.session import build_session, configured
from tests.awkward_rows import EDGE_CASE_ROWS
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session that retries failed tasks, as a cluster would."""
    options = {
        "spark.master": "local[*, 2]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-Xms3g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(options=options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the folder containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_dir(test_data, tmp_path_factory) -> str:
    """Return a folder containing the smallest sample tables plus the edge-case rows."""
    return write_inputs(
        tmp_path_factory.mktemp("dirty"), EDGE_CASE_ROWS, base=test_data / "sf0.001"
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Return a folder of empty input tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def stored_mart(spark, dirty_dir, tmp_path_factory) -> Mart:
    """Build all twelve mart tables from the dirty inputs. Tests must not modify them."""
    mart = Mart(Feeds(spark, dirty_dir), str(tmp_path_factory.mktemp("mart")))
    run_backfill(mart)
    return mart


@pytest.fixture(params=["ansi", "lenient"])
def any_mode(spark, request):
    """Run a test with ANSI mode on and off."""
    with configured(spark, {"spark.sql.ansi.enabled": request.param == "ansi"}):
        yield
