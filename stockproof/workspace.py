"""Intermediate tables stored in the cluster's shared checkpoint directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. These tables survive executor loss and
give Spark accurate size statistics for planning downstream joins.
"""

import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from stockproof.sources.files import literal, resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the shared folder. It is deleted when the application exits."""
    folder = f"{get_shared_folder(spark)}/stockproof-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared folder and read them back, so they are computed only once."""
    return _write_and_reload(rows, create_scratch_folder(rows.sparkSession))


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics over the whole materialized table."""
    stored_df = materialize(rows)
    return (
        stored_df,
        stored_df.agg(*(expr.alias(name) for name, expr in metrics.items()))
        .first()
        .asDict(),
    )


class GrowingTable:
    """An append-only intermediate table, so each iteration of a loop adds rows without rewriting earlier ones."""

    def __init__(self) -> None:
        self._parts: list[tuple[str, DataFrame]] = []

    def __len__(self) -> int:
        """Return the number of appended batches."""
        return len(self._parts)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append a batch of rows and return only that batch, read back from storage."""
        folder = create_scratch_folder(rows.sparkSession)
        self._parts.append((folder, _write_and_reload(rows, folder)))
        return self._parts[-1][1]

    def read(self) -> DataFrame:
        """Read all appended batches in a single scan."""
        _, first_df = self._parts[0]
        return first_df.sparkSession.read.schema(first_df.schema).parquet(
            *(literal(path) for path, _ in self._parts)
        )


def _write_and_reload(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(literal(folder))
