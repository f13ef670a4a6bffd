"""Repair stock issues that were posted at the wrong price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, equal_null, lit

from stockproof.audit.faults import find_mispriced_movements, with_correction_flag
from stockproof.config import AuditConfig
from stockproof.functions import rules
from stockproof.functions.numeric import TOTAL_TYPE
from stockproof.operators.joins import filter_by_ids, union_all
from stockproof.operators.narrowing import prefilter_by_ids
from stockproof.sources.ledger import Ledger
from stockproof.sources.schemas import MONEY_COLUMNS
from stockproof.sources.store import Store
from stockproof.workspace import materialize

JOURNAL_TABLE = "journal"
REPAIRED_COLUMNS = MONEY_COLUMNS


def price_repair_journal(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return the changes a price repair makes: ``table_name``, ``row_id``, ``old_value`` and ``new_value``.

    Each mispriced issue is repriced at its lot's price, and its line and lot totals are recomputed. Lots with
    a price correction are skipped because their earlier issues may have been correct when posted.
    """
    ledger.require("movements", "lots", "doc_lines")
    uncorrected = with_correction_flag(ledger.lots, ledger.movements, cfg).filter(
        ~col("is_corrected")
    )
    mispriced = find_mispriced_movements(
        ledger.movements.filter(rules.is_issue(cfg)), uncorrected, cfg
    )
    repaired = materialize(
        mispriced.select(
            "movement_id",
            "owner_id",
            "lot_id",
            "amount",
            rules.amount_at_lot_price(cfg).alias("new_value"),
        )
    )
    stock = ledger.movements.filter(rules.is_stock(cfg))

    def recompute_totals(parents: DataFrame, foreign_key: str) -> DataFrame:
        key = parents.columns[0]
        affected_ids = repaired.select(foreign_key)
        deltas = repaired.select(
            foreign_key,
            (col("new_value").cast(TOTAL_TYPE) - col("amount")).alias("amount"),
        )
        amounts = (
            filter_by_ids(stock, foreign_key, affected_ids)
            .select(foreign_key, "amount")
            .unionByName(deltas)
        )
        totals = amounts.groupBy(col(foreign_key).alias(key)).agg(
            F.sum("amount").alias("new_value")
        )
        return prefilter_by_ids(parents, key, affected_ids).join(totals, key)

    changes = {
        "movements": repaired,
        "doc_lines": recompute_totals(
            ledger.doc_lines.filter(rules.must_balance(cfg)), "owner_id"
        ),
        "lots": recompute_totals(ledger.lots, "lot_id"),
    }
    journal = union_all(
        df.select(
            lit(name).alias("table_name"),
            col(df.columns[0]).alias("row_id"),
            col(REPAIRED_COLUMNS[name]).cast(TOTAL_TYPE).alias("old_value"),
            col("new_value").cast(TOTAL_TYPE),
        )
        for name, df in changes.items()
    )
    return journal.filter(~equal_null("old_value", "new_value"))


def repair_prices(ledger: Ledger, store: Store, cfg: AuditConfig) -> DataFrame:
    """Atomically publish the repaired movements, lines and lots with their journal, and return the journal.

    A new value can overflow the ledger's decimal type, so the three repaired columns are always ``decimal(38,6)``.
    A ledger accepts this wider type, so the copy can be audited and repaired again.
    """
    with store.transaction():
        journal = store.replace(JOURNAL_TABLE, price_repair_journal(ledger, cfg))

        def apply_journal(table_name: str, column: str) -> DataFrame:
            df = ledger.table(table_name)
            key = df.columns[0]
            entries = journal.filter(col("table_name") == table_name).select(
                col("row_id").alias(key), "new_value"
            )
            value = coalesce("new_value", column).cast(TOTAL_TYPE)
            return (
                df.join(entries, key, "left")
                .withColumn(column, value)
                .select(*df.columns)
            )

        store.replace_all(
            {
                name: apply_journal(name, column)
                for name, column in REPAIRED_COLUMNS.items()
            }
        )
    return journal
