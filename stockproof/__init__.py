"""Integrity audits for warehouse ledgers, on Apache Spark."""

from stockproof.audit.findings import NIGHTLY_CHECKS, Check, audit_findings, worded
from stockproof.config import AuditConfig
from stockproof.sources.ledger import (
    Ledger,
    read_ledger,
    read_ledger_catalog,
    scan_ledger,
)
from stockproof.sources.schemas import SchemaError
from stockproof.sources.store import Store
from stockproof.sources.versions import VersionHistory

__all__ = [
    "NIGHTLY_CHECKS",
    "AuditConfig",
    "Check",
    "Ledger",
    "SchemaError",
    "Store",
    "VersionHistory",
    "audit_findings",
    "read_ledger",
    "read_ledger_catalog",
    "scan_ledger",
    "worded",
]
