from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from holdfast.session import build_session
from tests.awkward import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    spark_conf = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        # Use a large UTC offset, so any job that relies on the session time zone assigns rows to the wrong day.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset of about 300 customers."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset of about 3,000 customers, enough for a model to learn the signal."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
