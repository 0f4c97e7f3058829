import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shelfcast.queries.features_sql import MODEL_INPUTS
from shelfcast.session import build_session
from tests.awkward_shop import write_edge_case_dataset
from tests.expectations import run_duckdb_query


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        # Use a large UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_shop() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_dataset(tmp_path_factory.mktemp("awkward-shop"))


@pytest.fixture(scope="session")
def expected_inputs(awkward_shop: str) -> pd.DataFrame:
    """Expected model inputs for the edge-case dataset, computed independently with DuckDB."""
    return (
        run_duckdb_query(MODEL_INPUTS, awkward_shop)
        .to_pandas()
        .sort_values(["sku_id", "sale_date"])
    )
