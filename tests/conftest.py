import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from orderloom.operators import baskets, graph, joins, ordered
from orderloom.session import build_session
from orderloom.sources.scratch import clear_scratch
from tests.awkward_shop import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "orderloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many short queries that do not benefit from the optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    clear_scratch(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with hot keys, ties, nulls and duplicates, and return its directory."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a dataset of empty tables and return its directory."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def small_limits() -> Iterator[None]:
    """Lower the size thresholds so that a few dozen rows trigger the skew-handling code paths."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "MIN_SLICE_ROWS", 4)
        patch.setattr(ordered, "SAMPLES_PER_SLICE", 2)
        patch.setattr(joins, "HOT_KEY_ROWS", 8)
        patch.setattr(joins, "BROADCAST_BYTES", 100)
        patch.setattr(baskets, "NARROW_BASKET", 6)
        patch.setattr(graph, "LINKS_PER_LANE", 2)
        yield
