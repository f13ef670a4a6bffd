"""Ingestion jobs that read a folder of Parquet tables. They write to a scratch folder if ``output`` is omitted."""

from pyspark.sql import DataFrame, SparkSession

from stockproof.config import AuditConfig
from stockproof.defaults import DEFAULTS
from stockproof.sources.export import load_export
from stockproof.sources.ledger import read_ledger, read_table
from stockproof.sources.replica import MovementReplica
from stockproof.sources.store import Store
from stockproof.workspace import create_scratch_folder


def movement_export_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Parse the text export into a typed table and a quarantine table, and return each record's load status."""
    return load_export(
        read_table(spark, source, "movement_export"), Store(spark, output)
    )


def movement_changes_merge(
    spark: SparkSession, source: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the change log into a replica of the movements table and return the updated table."""
    replica = MovementReplica(Store(spark, output)).start_from(
        read_table(spark, source, "movements")
    )
    replica.catch_up(read_table(spark, source, "movement_changes"), batches)
    return replica.read()
