from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.support.chain import (
    generate_boundary_tables,
    generate_skewed_tables,
    generate_edge_case_tables,
)
from tests.support.files import generate_dirty_csv_lines
from tests.support.tables import write_tables
from tillbook.session import build_session, child_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Allow two attempts per task so tests can inject a failure into the first.
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cluster_like(spark):
    """A session with auto-broadcast joins and partition coalescing off, to mimic large tables."""
    session = child_session(spark)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        **generate_edge_case_tables(),
        csv_lines=generate_dirty_csv_lines(),
    )


@pytest.fixture(scope="session")
def lopsided_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("lopsided"), **generate_skewed_tables())


@pytest.fixture(scope="session")
def extreme_tables(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("extreme"), **generate_boundary_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
