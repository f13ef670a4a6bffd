"""Default configuration for the built-in queries.

The values are fixed so that a query called with only a source folder is deterministic. Scheduled
runs and the CLI pass their own configuration.
"""

from datetime import date

from stockproof.config import AuditConfig

DEFAULTS = AuditConfig(
    as_of=date(2024, 1, 30),
    history_start=date(2023, 9, 1),
    closed_month=date(2023, 9, 1),
    label="main ledger",
)
