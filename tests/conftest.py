import os

import pytest

from feedlens.session import build_session
from tests.builders import TABLES, add_rows
from tests.odd_tables import make_edge_case_tables

pytest.register_assert_rewrite("tests.compare", "tests.brute_force", "tests.plans")

JAVA_OPTIONS = "-Duser.timezone=UTC -XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "feedlens tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # Deliberately not UTC: the DST transition on 2023-03-12 must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, ()))


@pytest.fixture(params=["sample", "odd"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that appends rows to this test's data directory and returns its path."""
    return lambda **rows_by_table: add_rows(tmp_path / "data", **rows_by_table)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
