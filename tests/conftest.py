"""Shared Spark and data fixtures, plus config overrides to test large-scale paths on small data."""

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from oxywarn.runtime import build_session
from oxywarn.sources.tables import read_table
from tests import odd_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, so the optimising JIT compiler is not worth its cost.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    return build_session("oxywarn-tests", "local[*]", **conf)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def ward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("ward")
    odd_tables.write_cohort(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def ward(spark: SparkSession, ward_dir: str) -> DataFrame:
    return read_table(spark, ward_dir, "vital_samples")


def override_settings(spark: SparkSession, **values: int) -> AbstractContextManager:
    """Temporarily override ``spark.oxywarn.*`` settings within a ``with`` block."""
    return spark_conf(
        spark, {f"spark.oxywarn.{name}": value for name, value in values.items()}
    )


@contextmanager
def spark_conf(spark: SparkSession, values: Mapping[str, int | str]) -> Iterator[None]:
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)
