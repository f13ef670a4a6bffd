"""A nightly audit that can be interrupted at any point and resumes after its last completed check."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct, to_json, xxhash64

from stockproof.audit.findings import (
    NIGHTLY_CHECKS,
    Check,
    validate_unique_check_numbers,
)
from stockproof.config import AuditConfig
from stockproof.plans.archive import AuditArchive
from stockproof.sources.files import fingerprint, is_plain_scan
from stockproof.sources.ledger import Ledger
from stockproof.sources.store import Store


class ResumableAudit:
    """A single audit attempt. A new instance with the same arguments resumes where this one stopped.

    Progress is keyed by a fingerprint of the config, checks and tables, so results from different parameters or
    data are never reused. A table read directly from files is identified by its file metadata. Any other table,
    such as a filtered one, is identified by a checksum of its rows, which costs a scan on every attempt.
    """

    def __init__(
        self,
        ledger: Ledger,
        archive: AuditArchive,
        cfg: AuditConfig,
        suite: Sequence[Check] = NIGHTLY_CHECKS,
    ) -> None:
        validate_unique_check_numbers(suite)
        self._ledger = ledger.require()
        self._archive = archive
        self._cfg = cfg
        self._suite = suite
        self._run_id = self._fingerprint()
        self.progress = Store(
            ledger.spark, f"{archive.progress_root}/as_of={cfg.as_of}/{self._run_id}"
        )
        self.attempt = self.progress.properties.get("attempts", 0) + 1
        if not self.is_published:
            with self.progress.transaction():
                self.progress.properties["attempts"] = self.attempt

    @property
    def is_published(self) -> bool:
        """Whether this run's findings and report are archived and are still the latest for the run date."""
        return self._archive.run_id(self._cfg.as_of) == self._run_id

    @property
    def pending(self) -> list[Check]:
        """The checks still to run. A check that completed with no findings is not pending."""
        return [
            check for check in self._suite if table_of(check) not in self.progress.names
        ]

    def finish_check(self, check: Check) -> None:
        """Run one check. It counts as complete only once all its rows are stored."""
        findings = check.run(self._ledger, self._cfg).withColumn(
            "attempt", lit(self.attempt)
        )
        self.progress.publish(table_of(check), findings)

    def run(self) -> DataFrame:
        """Run pending checks, publish the audit, and return its findings with the ``attempt`` that computed each."""
        for check in self.pending:
            self.finish_check(check)
        findings = self.progress.read(*map(table_of, self._suite))
        if not self.is_published:
            self._archive.publish(findings, self._cfg, self._run_id)
        self._archive.post_digest(self._cfg.as_of)
        return findings

    def _fingerprint(self) -> str:
        tables = self._ledger.tables().values()
        signatures = [
            sorted(table.inputFiles()) if is_plain_scan(table) else _checksum(table)
            for table in tables
        ]
        files_hash = fingerprint(self._ledger.spark, tables)
        checks = [(check.number, check.name) for check in self._suite]
        return hashlib.sha256(
            repr((self._cfg, checks, signatures, files_hash)).encode()
        ).hexdigest()[:24]


def _checksum(df: DataFrame) -> tuple:
    """Return the row count and the sum of the row hashes.

    Rows are hashed as JSON because a hash of the raw values does not distinguish which column is null.
    """
    return tuple(
        df.agg(
            count("*"), F.sum(xxhash64(to_json(struct("*"))).cast("decimal(20,0)"))
        ).first()
    )


def table_of(check: Check) -> str:
    """Return the name of the progress store table that holds a completed check's findings."""
    return f"check_{check.number}"
