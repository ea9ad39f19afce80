"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

import pytest

from creditmill.session import build_session
from creditmill.sources.stored import StoredTable
from tests.messy import write_empty_tables, write_messy_tables
from tests.support import large_table_paths, setting


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        # Disable the optimizing JIT compiler: it never pays off for thousands of tiny plans that each run once.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("creditmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark config value until the test ends."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def as_if_large(spark):
    with large_table_paths(spark):
        yield


@pytest.fixture
def stop_publishing(monkeypatch):
    """Return a context manager that crashes a job after it writes its rows but before it publishes the given table."""

    @contextmanager
    def crash_before_publish(
        table_name: str, expected_error: type[Exception] = SimulatedCrash
    ) -> Iterator[None]:
        original_publish = StoredTable.publish

        def publish_or_raise(table: StoredTable, *args, **kwargs) -> None:
            if table.path.endswith(f"/{table_name}"):
                raise SimulatedCrash("stopped on purpose")
            original_publish(table, *args, **kwargs)

        with monkeypatch.context() as patches, pytest.raises(
            expected_error, match="stopped on purpose"
        ):
            patches.setattr(StoredTable, "publish", publish_or_raise)
            yield

    return crash_before_publish


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("messy")
    write_messy_tables(directory)
    return str(directory)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("empty")
    write_empty_tables(directory)
    return str(directory)


@pytest.fixture(params=["sample", "messy", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the data directories. The messy dataset uses the large-table code paths."""
    if request.param == "messy":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(f"{request.param}_dir")
