import os
import random
from pathlib import Path

import pytest

from ringlift.session import build_session
from tests.support import brute_force, tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("ringlift-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span partition boundaries, as they do at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), **tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return tables.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def uniform_data(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("uniform"), **tables.make_uniform_tables()
    )


@pytest.fixture(scope="session")
def misspelt_data(tmp_path_factory) -> str:
    """Contacts with a high-cardinality `job` column: 5,000 generated values, some of which occur twice."""
    rng = random.Random(0)
    contacts = [tables.make_contact(index, rng) for index in range(7_500)]
    for index, contact in enumerate(contacts[:6_500]):
        contact["job"] = f"job {index % 5_000}"
    return tables.write_tables(tmp_path_factory.mktemp("misspelt"), contacts=contacts)


@pytest.fixture(scope="session")
def awkward_split(spark, awkward_data):
    return brute_force.split_table(spark, awkward_data)


@pytest.fixture(scope="session")
def medium_split(spark, medium_data):
    return brute_force.split_table(spark, medium_data)
