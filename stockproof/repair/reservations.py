"""Release stock held by orphaned reservations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from stockproof.audit.faults import find_orphaned_reservations
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import total
from stockproof.operators.joins import union_all
from stockproof.sources.replica import MovementReplica

ARCHIVE_TABLE = "released_reservations"


def release_reservations(
    replica: MovementReplica, owners: DataFrame, cfg: AuditConfig
) -> None:
    """Move dangling reservations from the copy into the archive table of its store.

    Both happen in one transaction, so every movement is in exactly one of the two wherever a run stops.
    """
    with replica.store.transaction():
        released = replica.store.append(
            ARCHIVE_TABLE, find_orphaned_reservations(replica.read(), owners, cfg)
        )
        replica.remove(released)


def summarize_released_stock(replica: MovementReplica, cfg: AuditConfig) -> DataFrame:
    """Return released and remaining counts and quantities for each lot and product with archived reservations."""
    is_released = col("is_released")
    reservations = [
        replica.store.read(ARCHIVE_TABLE).withColumn("is_released", lit(True)),
        replica.read()
        .filter(rules.is_reservation(cfg))
        .withColumn("is_released", lit(False)),
    ]
    return (
        union_all(reservations)
        .groupBy("lot_id", "product_id")
        .agg(
            count_if(is_released).alias("released"),
            total(when(is_released, col("qty"))).alias("released_qty"),
            count_if(~is_released).alias("remaining"),
            total(when(~is_released, col("qty"))).alias("remaining_qty"),
        )
        .filter(col("released") > 0)
    )
