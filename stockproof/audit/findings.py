"""Combine the results of built-in and custom checks into a single findings table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    when,
)

from stockproof.audit import checks, faults
from stockproof.config import AuditConfig
from stockproof.functions.numeric import zero_if_null
from stockproof.functions.text import format_text, replace_line_breaks
from stockproof.operators.joins import join_evidence, union_all
from stockproof.session import run_concurrently
from stockproof.sources.ledger import Ledger
from stockproof.sources.schemas import ID, TEXT, conform, schema_of

CheckFunction = Callable[[Ledger, AuditConfig], DataFrame]

CHECK_RESULT_SCHEMA = schema_of(
    entity_id=ID, note_id=ID, product_code=TEXT, message=TEXT
)

DRIFT_MESSAGE = (
    "Lot {lot_code} (id {lot_id}, dated {lot_date}) of product {product_code} in warehouse {warehouse_code} "
    "is untouched, yet its value went from {initial_value:money} to {current_value:money}."
)
PRICE_MESSAGE = (
    "Movement {movement_id} of product {product_code} on document {doc_code} is priced at "
    "{movement_price:money}, while its lot {lot_code} (id {lot_id}, dated {lot_date}) costs {lot_price:money}."
)
CORRECTION_MESSAGE = (
    "Possible explanation: correction {correction_doc_code} changed the lot's value by "
    "{correction_amount:money} and set its price to {correction_price:money}."
)
UNPOSTED_MESSAGE = "Line {line_id} for product {product_code} on document {doc_code} of {doc_date} moved no stock."
UNBALANCED_MESSAGE = (
    "The movements of line {line_id} for product {product_code} on document {doc_code} of {line_date} "
    "differ from its value by {difference:money}."
)
RESERVATION_MESSAGE = "Reservation {movement_id} holds product {product_code} in lot {lot_code} for nobody."


@dataclass(frozen=True)
class Check:
    """A numbered ledger integrity check.

    ``find`` returns one row per finding, with ``entity_id`` (bigint), ``product_code`` and ``message``. It
    may also return note rows that annotate a finding. ``note_id`` (bigint) is set for notes and null for findings.
    """

    number: int
    name: str
    find: CheckFunction

    def run(self, ledger: Ledger, cfg: AuditConfig) -> DataFrame:
        """Run the check and conform its output to the findings schema. Raises ``SchemaError`` on a mismatch."""
        results = self.find(ledger, cfg)
        if "note_id" not in results.columns:
            results = results.withColumn("note_id", lit(None).cast(ID))
        message = when(col("message") != "", replace_line_breaks("message")).otherwise(
            self.name
        )
        return conform(results, self.name, CHECK_RESULT_SCHEMA).select(
            lit(self.number).alias("check_no"),
            lit(self.name).alias("check_name"),
            "entity_id",
            "note_id",
            "product_code",
            message.alias("message"),
        )


def worded(
    check_fn: CheckFunction, entity_col: str, template: str, keep: Sequence[str] = ()
) -> CheckFunction:
    """Wrap a function for use in a :class:`Check`, given its id column and a ``format_text`` message template.

    Columns in ``keep`` are passed through, but are not included in the findings table.
    """

    def find_with_messages(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
        return check_fn(ledger, cfg).select(
            col(entity_col).alias("entity_id"),
            "product_code",
            format_text(template).alias("message"),
            *keep,
        )

    return find_with_messages


def _build_price_findings_and_notes(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Explode each mismatch into two rows: the finding, with a null ``lot_id``, and one that joins to corrections.

    Both sides are enriched and formatted before the join, so the joined rows need no further processing.
    """
    raw_mismatches, mismatches, corrections = checks.find_mismatches_and_corrections(
        ledger, cfg
    )
    findings = mismatches.select(
        "movement_id",
        "movement_date",
        "lot_id",
        "product_code",
        format_text(PRICE_MESSAGE).alias("finding"),
    )
    exploded = findings.withColumn("lot_id", explode(array(lit(None), "lot_id")))
    notes = corrections.select(
        "correction_id", "lot_id", format_text(CORRECTION_MESSAGE).alias("note")
    )
    return (
        join_evidence(exploded, notes, ["lot_id"], "movement_id", raw_mismatches)
        .filter(col("lot_id").isNull() | col("correction_id").isNotNull())
        .select(
            col("movement_id").alias("entity_id"),
            col("correction_id").alias("note_id"),
            "product_code",
            coalesce("note", "finding").alias("message"),
            "movement_date",
        )
    )


NIGHTLY_CHECKS = (
    Check(
        1, "lot_value_drift", worded(checks.lot_value_drift, "lot_id", DRIFT_MESSAGE)
    ),
    Check(2, "issue_price_mismatches", _build_price_findings_and_notes),
    Check(
        3,
        "lines_without_movements",
        worded(
            checks.lines_without_movements,
            "line_id",
            UNPOSTED_MESSAGE,
            keep=["doc_date"],
        ),
    ),
    Check(
        4,
        "line_value_mismatches",
        worded(checks.line_value_mismatches, "line_id", UNBALANCED_MESSAGE),
    ),
    Check(
        5,
        "dangling_reservations",
        worded(checks.dangling_reservations, "movement_id", RESERVATION_MESSAGE),
    ),
)


def validate_unique_check_numbers(suite: Sequence[Check]) -> None:
    """Reject an empty suite or duplicate check numbers, since findings are keyed by check number."""
    if not suite:
        raise ValueError("an audit needs at least one check")
    names_by_number: dict[int, str] = {}
    for check in suite:
        if check.number in names_by_number:
            raise ValueError(
                f"{check.name} cannot be check {check.number}: {names_by_number[check.number]} has that number"
            )
        names_by_number[check.number] = check.name


def audit_findings(
    ledger: Ledger, cfg: AuditConfig, suite: Sequence[Check] = NIGHTLY_CHECKS
) -> DataFrame:
    """Validate all ledger schemas, then return the findings and notes of every check in ``suite``.

    Columns: ``check_no``, ``check_name``, ``entity_id``, ``note_id``, ``product_code`` and ``message``.
    """
    validate_unique_check_numbers(suite)
    ledger.require()
    return union_all(
        run_concurrently(ledger.spark, lambda check: check.run(ledger, cfg), suite)
    )


def count_findings(findings: DataFrame) -> DataFrame:
    """Return one row with the ``finding_count`` and ``note_count`` of a findings table."""
    return findings.agg(
        count_if(col("note_id").isNull()).alias("finding_count"),
        count("note_id").alias("note_count"),
    )


def get_finding_keys(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Return only the keys of the nightly findings, without notes: ``check_no``, ``entity_id``, check 2's ``lot_id``."""
    ledger.require()
    check_specs = {
        faults.VALUE_DRIFT: (checks.drifted_above_floor, "lot_id"),
        faults.WRONG_PRICE: (checks.recent_mismatches, "movement_id", "lot_id"),
        faults.NO_MOVEMENT: (checks.lines_without_movements, "line_id"),
        faults.UNBALANCED: (checks.recent_imbalances, "line_id"),
        faults.NO_OWNER: (checks.ownerless, "movement_id"),
    }

    def get_keys_for_check(check_no: int) -> DataFrame:
        check_fn, entity_col, *foreign_keys = check_specs[check_no]
        return check_fn(ledger, cfg).select(
            lit(check_no).alias("check_no"),
            col(entity_col).alias("entity_id"),
            *foreign_keys,
        )

    return union_all(run_concurrently(ledger.spark, get_keys_for_check, check_specs))


def count_nightly_findings(ledger: Ledger, cfg: AuditConfig) -> DataFrame:
    """Compute the nightly :func:`count_findings` without building notes: each lot has mismatches times corrections."""
    finding_keys = get_finding_keys(ledger, cfg)
    corrections = checks.get_correction_movements(ledger, cfg).select(
        "lot_id", "correction_id"
    )
    note_count = count_if(col("check_no") == faults.WRONG_PRICE) * count(
        "correction_id"
    )
    counts_by_lot = (
        union_all([finding_keys, corrections])
        .groupBy("lot_id")
        .agg(count("check_no").alias("finding_count"), note_count.alias("note_count"))
    )
    return counts_by_lot.agg(
        *(
            zero_if_null(F.sum(name)).alias(name)
            for name in ("finding_count", "note_count")
        )
    )
