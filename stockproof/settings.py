"""Load settings for scheduled runs from a TOML file."""

import os
import tomllib
from dataclasses import dataclass, field, fields
from pathlib import Path
from typing import Any

from stockproof.config import AuditConfig
from stockproof.sources.jdbc import Database, SourceTable
from stockproof.sources.schemas import LEDGER_SCHEMAS


@dataclass(frozen=True)
class Settings:
    """Parsed settings: :class:`AuditConfig` arguments from ``[audit]``, and the optional ``[database]`` section."""

    audit: dict[str, Any] = field(default_factory=dict)
    database: Database | None = None


def read_settings(path: Path) -> Settings:
    """Parse a settings file. Unknown keys raise ``ValueError`` so that typos are not silently ignored.

    ``database.password_variable`` names the environment variable that holds the password.
    """
    sections = tomllib.loads(path.read_text(encoding="utf-8"))
    _reject_unknown_keys(sections, {"audit", "database"}, path.name)
    audit = sections.get("audit", {})
    _reject_unknown_keys(
        audit, {config_field.name for config_field in fields(AuditConfig)}, "[audit]"
    )
    return Settings(
        audit, _parse_database(sections["database"]) if "database" in sections else None
    )


def _parse_database(section: dict[str, Any]) -> Database:
    _reject_unknown_keys(
        section,
        {"password_variable", *(db_field.name for db_field in fields(Database))},
        "[database]",
    )
    tables = section.pop("tables", {})
    _reject_unknown_keys(tables, set(LEDGER_SCHEMAS), "[database.tables]")
    options = section.pop("options", {})
    if env_var := section.pop("password_variable", None):
        if env_var not in os.environ:
            raise ValueError(f"the environment variable {env_var} is not set")
        options["password"] = os.environ[env_var]
    return Database(
        tables={name: SourceTable(**table) for name, table in tables.items()},
        options=options,
        **section,
    )


def _reject_unknown_keys(
    section: dict[str, Any], allowed_keys: set[str], location: str
) -> None:
    if unknown_keys := sorted(section.keys() - allowed_keys):
        raise ValueError(f"unknown in {location}: {', '.join(unknown_keys)}")
