"""Streaming price and reservation checks on incoming movements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from stockproof.audit.faults import NO_OWNER, WRONG_PRICE
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import ratio
from stockproof.operators.changes import get_latest_versions
from stockproof.operators.joins import join_group_summary
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.sources.keyed import KeyedTable, with_version
from stockproof.sources.ledger import Ledger
from stockproof.sources.store import Store
from stockproof.streaming.job import StreamJob, read_committed


class MovementAudit(StreamJob):
    """Runs checks 2 and 5 on a stream of movements against the ledger's lots and owners, and upserts the findings.

    Joins run per micro-batch so that large lot and owner tables can be prefiltered to that batch's IDs.
    """

    def __init__(self, store: Store, ledger: Ledger, cfg: AuditConfig) -> None:
        super().__init__(store)
        self._lots = ledger.lots.select(
            "lot_id", "lot_code", col("unit_price").alias("lot_price")
        )
        self._owners = ledger.reservation_owners.dropna()
        self._cfg = cfg
        self._findings = KeyedTable(store, "findings", ["movement_id"])

    def prepare(self, movements: DataFrame) -> DataFrame:
        cfg = self._cfg
        return movements.filter(
            (rules.is_stock(cfg) & rules.has_significant_qty(cfg))
            | rules.is_reservation(cfg)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        cfg = self._cfg
        lots = prefilter_by_ids(self._lots, "lot_id", batch.select("lot_id"))
        owners = prefilter_by_ids(
            self._owners,
            "owner_id",
            batch.filter(rules.is_reservation(cfg)).select("owner_id"),
        )
        known_owners = owners.distinct().withColumn("has_owner", lit(True))
        check_no = when(
            rules.is_stock(cfg) & rules.is_mispriced(cfg), WRONG_PRICE
        ).when(rules.is_reservation(cfg) & col("has_owner").isNull(), NO_OWNER)
        findings = (
            join_group_summary(
                batch.join(lots, "lot_id", "left"), known_owners, "owner_id"
            )
            .select(
                "movement_id",
                check_no.alias("check_no"),
                "lot_id",
                "lot_code",
                "movement_date",
                when(rules.is_stock(cfg), ratio("amount", "qty")).alias(
                    "movement_price"
                ),
            )
            .dropna(subset="check_no")
        )
        self._findings.merge(
            get_latest_versions(with_version(findings, batch_id), self._findings.keys)
        )

    def result(self) -> DataFrame:
        return read_committed(self._findings)
