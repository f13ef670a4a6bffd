"""Incremental lot value check, using the lot id as a high-water mark."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stockproof.audit.faults import find_drifted_lots
from stockproof.config import AuditConfig
from stockproof.functions.numeric import TOTAL_TYPE
from stockproof.sources.schemas import DAY, ID, schema_of
from stockproof.sources.store import Store

TABLE = "lot_findings"
SCHEMA = schema_of(lot_id=ID, run_date=DAY, floor_id=ID, drift=TOTAL_TYPE)


def audit_new_lots(lots: DataFrame, store: Store, cfg: AuditConfig) -> None:
    """Check the lots above the stored watermark, up to the highest lot id dated on or before the run date.

    The watermark starts at ``cfg.min_lot_id``. It advances in the same transaction that writes the findings,
    so an interrupted run never causes a lot to be skipped or checked twice.
    """
    watermark = store.properties.get("lot_floor", cfg.min_lot_id)
    unchecked = lots.filter(col("lot_id") > watermark)
    new_watermark = (
        unchecked.filter(col("lot_date") <= cfg.as_of).agg(F.max("lot_id")).first()[0]
    )
    if new_watermark is None:
        return
    findings = find_drifted_lots(
        unchecked.filter(col("lot_id") <= new_watermark), cfg
    ).select(
        "lot_id",
        lit(cfg.as_of).alias("run_date"),
        lit(watermark).cast(ID).alias("floor_id"),
        (col("current_value") - col("initial_value")).cast(TOTAL_TYPE).alias("drift"),
    )
    with store.transaction():
        store.append(TABLE, findings)
        store.properties["lot_floor"] = new_watermark


def read_lot_findings(store: Store) -> DataFrame:
    """Return the findings of all runs so far, each with its run date and starting watermark."""
    return (
        store.read(TABLE)
        if TABLE in store.names
        else store.spark.createDataFrame([], SCHEMA)
    )
