from __future__ import annotations

import os
from pathlib import Path

import pytest

from paycohort.runtime import build_session
from tests.support import FORCE_DISTRIBUTED_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.buffer.pageSize": "1m",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the generated tables for each scale."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def spread_out(spark):
    """Force small tables through the distributed code paths used for large tables."""
    with settings(spark, FORCE_DISTRIBUTED_SETTINGS):
        yield
