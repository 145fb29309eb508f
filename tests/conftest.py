from __future__ import annotations

import uuid

import pytest

from demandcycles.runtime import build_session
from tests.odd_warehouse import write_edge_case_warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "2",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={tmp_dir / 'derby.log'}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def warehouse(tmp_path_factory) -> str:
    """Return the path to the smallest warehouse, with edge-case rows added to every table."""
    return write_edge_case_warehouse(tmp_path_factory.mktemp("warehouse"))
