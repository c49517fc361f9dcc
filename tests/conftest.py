import os
from pathlib import Path
from uuid import uuid4

import pytest

from driftload.session import build_session
from driftload.sinks.warehouse import Warehouse
from driftload.sources.archive import open_archive
from tests.feed import append_uploads, make_listings
from tests.odd_tables import write_edge_case_tables

pytest.register_assert_rewrite("tests.sql_check")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "processed"), f"ads_{uuid4().hex[:8]}")


@pytest.fixture
def archive(spark, tmp_path):
    """Return a factory that writes uploads to a new archive, with IDs from 1, and opens it."""

    def create_archive(*uploads):
        archive_dir = tmp_path / uuid4().hex
        append_uploads(archive_dir, uploads)
        return open_archive(spark, str(archive_dir))

    return create_archive


@pytest.fixture
def table_of(spark, warehouse):
    """Return a factory that publishes listings as the warehouse's feed table."""

    def publish(*rows):
        table = warehouse.table()
        table.replace(make_listings(spark, *rows))
        return table

    return publish


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
