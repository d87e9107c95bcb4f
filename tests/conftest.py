from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.made_up import make_dirty_tables, write_tables
from tillhouse.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "tillhouse-tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            # The tests run thousands of tiny jobs, so tune for startup time.
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.buffer.pageSize": "2m",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


class DataFolders(dict):
    def __missing__(self, size: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"], size))


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory) -> dict[str, str]:
    """Map names to raw table directories: two generated datasets, plus realistic data looked up by scale factor."""
    return DataFolders(
        unruly=write_tables(tmp_path_factory.mktemp("unruly"), make_dirty_tables()),
        empty=write_tables(tmp_path_factory.mktemp("empty"), {}),
    )
