"""Test helpers for writing small tables and comparing results."""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import ROUND_HALF_UP, Decimal
from pathlib import Path
from typing import Any
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from stockproof.sources import files
from stockproof.sources.schemas import SCHEMAS

Rows = Sequence[Mapping[str, Any]]

ARROW_SCHEMAS = {name: to_arrow_schema(schema) for name, schema in SCHEMAS.items()} | {
    "orders": pa.schema({"o_orderkey": pa.int64(), "o_totalprice": pa.float64()}),
    "lineitem": pa.schema({"l_orderkey": pa.int64(), "l_extendedprice": pa.float64()}),
}


def write_rows(path: Path, table_name: str, records: Rows) -> None:
    """Write one Parquet file using the table's schema. Decimal values may be given as numbers or strings."""
    schema = ARROW_SCHEMAS[table_name]
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    converted_records = [
        {
            name: (
                round_half_up(value, 6)
                if name in decimal_columns and value is not None
                else value
            )
            for name, value in row.items()
        }
        for row in records
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(converted_records, schema), path)


def write_tables(folder: Path, tables: Mapping[str, Rows]) -> str:
    """Write all source tables to a folder and return its path. Omitted tables are written empty."""
    for name in ARROW_SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: Path | str, table_name: str) -> list[dict[str, Any]]:
    return pq.read_table(Path(folder) / f"{table_name}.parquet").to_pylist()


def round_half_up(value: Any, scale: int = 2) -> Decimal:
    return Decimal(str(value)).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as sorted tuples, with nulls last."""
    return _sorted_tuples((df.select(*columns) if columns else df).toArrow())


def values(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows(df, column)]


def operator_row_counts(df: DataFrame, operator: str = "") -> list[int]:
    """Return the output row count of each plan node whose name contains ``operator``. Collect ``df`` first."""
    counts = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif operator in node.nodeName() and node.metrics().contains("numOutputRows"):
            counts.append(node.metrics().apply("numOutputRows").value())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return counts


def count_shuffled_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the total shuffle records written by its jobs."""
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def count_scanned_rows(spark: SparkSession, action: Callable[[], Any]) -> int:
    """Run an action and return the total input records read by its jobs."""
    return _sum_stage_metric(spark, action, "inputRecords")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], Any], metric_name: str
) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()

    def get_stage_metric(stage_id: int) -> int:
        try:
            return getattr(
                sc._jsc.sc().statusStore().lastStageAttempt(stage_id), metric_name
            )()
        except Py4JJavaError as error:
            # Long-running sessions evict skipped stages from the status store. They did no work, so count them as 0.
            if (
                error.java_exception.getClass().getSimpleName()
                != "NoSuchElementException"
            ):
                raise
            return 0

    jobs = map(
        sc.statusTracker().getJobInfo,
        sc.statusTracker().getJobIdsForGroup(job_group_id),
    )
    total = sum(
        map(get_stage_metric, {stage_id for job in jobs for stage_id in job.stageIds})
    )
    assert total, f"no {metric_name} were observed"
    return total


@contextmanager
def stopping_before_publication() -> Iterator[None]:
    """Inject a failure after data is written but before the transaction commits, and expect the block to raise."""
    with mock.patch.object(files, "create_whole", side_effect=OSError("power cut")):
        with pytest.raises(Exception, match="power cut"):
            yield


def run_sql(folder: Path | str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each table in the source folder registered as a view."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in ARROW_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(statement).to_arrow_table()


def sql_rows(folder: Path | str, statement: str) -> list[tuple]:
    return _sorted_tuples(run_sql(folder, statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Floats are compared with a small tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    for actual_row, expected_row in zip(
        _sorted_tuples(actual), _sorted_tuples(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def _values_match(ours: Any, theirs: Any) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs


def _sorted_tuples(table: pa.Table) -> list[tuple]:
    tuples = zip(*(column.to_pylist() for column in table.columns))
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])
