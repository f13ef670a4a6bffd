from collections.abc import Callable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from tests.llm.corpora import SCHEMAS, write_corpus
from tests.support import read_rows


@pytest.fixture(scope="session")
def sample(data_dir) -> list[dict]:
    return read_rows(data_dir / "sf0.01", "documents")


@pytest.fixture(scope="session")
def docs_of(spark) -> Callable[[list[dict]], DataFrame]:
    """Return a factory that builds a documents DataFrame from dicts. Omitted columns are null."""
    return lambda records: spark.createDataFrame(
        pa.Table.from_pylist(records, SCHEMAS["documents"])
    ).coalesce(2)


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes a source folder from lists of dicts. Omitted tables are empty."""
    return lambda **tables: write_corpus(tmp_path_factory.mktemp("corpus"), tables)
