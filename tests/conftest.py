import os
from itertools import count

import pytest

from landfall.session import create_session
from tests import made_up

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "3g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "4",
        "spark.buffer.pageSize": "1m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recovery tests drop shuffle output in every job, so concurrent jobs can fail one stage many times in a row.
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
    }
    session = create_session("landfall tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of a test."""
    original_values = {}

    def override_settings(overrides: dict[str, str]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Return the path to a one-year sample dataset of 35,000 arrivals."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_tables() -> str:
    """Return the path to a one-year sample dataset of 350,000 arrivals."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    rows = made_up.make_edge_case_rows()
    next_rows = made_up.make_edge_case_rows(seed=2)
    folder = made_up.write_tables(tmp_path_factory.mktemp("awkward"), **rows)
    return made_up.write_next_snapshots(
        folder,
        next_rows["cities"],
        rows["airports"][:100] + next_rows["airports"][100:180],
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_next_snapshots(
        made_up.write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.fixture
def tables_of(tmp_path):
    """Return a factory that writes the given rows as tables in a new folder."""
    counter = count()
    return lambda **rows: made_up.write_tables(
        tmp_path / f"tables {next(counter)}", **rows
    )
