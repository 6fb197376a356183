"""Fixtures shared by all tests."""

import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from basketline.operators.groups import HOT_GROUP_SETTING
from basketline.session import build_session
from basketline.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving time; results must not depend on it.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.log.level": "OFF",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A directory of small input tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture
def database(spark: SparkSession, tmp_path: Path) -> Warehouse:
    """A warehouse that is registered in the catalog."""
    return Warehouse(spark, tmp_path / "database", f"prices_{uuid.uuid4().hex}")


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Treat keys with more than three rows as hot, so small tables exercise both the skewed and regular code paths."""
    spark.conf.set(HOT_GROUP_SETTING, "3")
    yield
    spark.conf.unset(HOT_GROUP_SETTING)
