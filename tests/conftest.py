import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stockproof import Ledger, read_ledger
from stockproof.session import build_session
from tests.edge_ledger import EDGE_TABLES
from tests.support import write_tables

# Test data is tiny, so compilation time dominates execution time.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseTransparentHugePages"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def cluster_like(spark: SparkSession) -> SparkSession:
    """Return a non-UTC session with auto-broadcast disabled, so joins are planned as for large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def edge_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("edge"), EDGE_TABLES)


@pytest.fixture(scope="session")
def edge(spark: SparkSession, edge_folder: str) -> Ledger:
    return read_ledger(spark, edge_folder)


@pytest.fixture(scope="session")
def empty(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> Ledger:
    return read_ledger(spark, write_tables(tmp_path_factory.mktemp("empty"), {}))


@pytest.fixture(scope="session")
def ledger_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Ledger]:
    """Return a factory that builds a ledger from lists of dicts. Omitted tables are empty; omitted columns are null."""
    return lambda **tables: read_ledger(
        spark, write_tables(tmp_path_factory.mktemp("ledger"), tables)
    )
