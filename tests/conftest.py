import os
from pathlib import Path

import pytest

from tests.support.books import Books
from tests.support.roughen import create_dirty_copy
from tests.support.session import build_test_session
from tieout.session import ROWS_PER_TASK


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def rough_dir(samples, tmp_path_factory) -> str:
    """Return the path to a copy of sf0.01 with extra nulls, duplicate rows and duplicate keys."""
    return create_dirty_copy(samples / "sf0.01", tmp_path_factory.mktemp("rough"))


@pytest.fixture
def books() -> Books:
    return Books().with_employer()


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tiny_tasks(settings):
    """Lower the rows-per-task limit so small inputs exceed it, and disable partition coalescing."""
    settings(
        {ROWS_PER_TASK: "5", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
