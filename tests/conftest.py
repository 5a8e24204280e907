import os
from pathlib import Path

import pytest

from quarterwatt.session import build_session
from tests.builders import write_tables
from tests.odd_portfolio import generate_edge_case_portfolio
from tests.worked_portfolio import build_example_portfolio


@pytest.fixture(scope="session")
def spark():
    """Spark session whose time zone is neither UTC nor plant-local, to catch any reliance on it."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.codegen.useIdInClassName": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.driver.memory": "2g",
            "spark.driver.extraJavaOptions": (
                "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
            ),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample tables at the smallest scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Input tables with frequent data quality issues of every kind."""
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_portfolio()
    )


@pytest.fixture(scope="session")
def worked_dir(tmp_path_factory) -> str:
    """Input tables whose expected results can all be calculated by hand."""
    return write_tables(tmp_path_factory.mktemp("worked"), **build_example_portfolio())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Empty input tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))
