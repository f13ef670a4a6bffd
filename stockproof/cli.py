"""Command-line interface. Findings are results, not failures, so a run with findings still exits with 0."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from pathlib import Path

from stockproof.audit.extra_checks import EXTRA_CHECKS
from stockproof.audit.findings import NIGHTLY_CHECKS, audit_findings
from stockproof.audit.report import audit_digest
from stockproof.catalog import discover_queries
from stockproof.config import AuditConfig
from stockproof.plans.archive import AuditArchive
from stockproof.plans.nightly import run_nightly
from stockproof.plans.resumable import ResumableAudit
from stockproof.session import build_session
from stockproof.settings import Settings, read_settings
from stockproof.sources.extract import read_window_jdbc
from stockproof.sources.jdbc import Database, read_ledger_jdbc
from stockproof.sources.ledger import Ledger, read_ledger
from stockproof.sources.snapshot import land_snapshot, read_snapshot, snapshot_folder
from stockproof.sources.store import Store
from stockproof.sources.versions import VersionHistory

EXIT_BAD_INPUT = 2
_CONFIG_OPTIONS = (
    "as_of",
    "days_back",
    "min_lot_id",
    "history_start",
    "closed_month",
    "label",
    "force",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except (ValueError, LookupError) as error:
        print(f"stockproof: {error}", file=sys.stderr)
        return EXIT_BAD_INPUT
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--settings",
        type=Path,
        help="TOML file with codes, thresholds and the database",
    )
    common.add_argument(
        "--as-of", type=date.fromisoformat, help="run date (default: today)"
    )
    common.add_argument(
        "--days-back", type=int, help="length of the nightly window (default: 3)"
    )
    common.add_argument(
        "--min-lot-id",
        type=int,
        help="check the value of lots above this id (default: 0)",
    )
    common.add_argument(
        "--history-start",
        type=date.fromisoformat,
        help="first day of day-by-day reports",
    )
    common.add_argument(
        "--closed-month",
        type=date.fromisoformat,
        help="a day of the month that was exported",
    )
    common.add_argument(
        "--label", help="name of the database, for the report's subject"
    )
    common.add_argument(
        "--force",
        action="store_true",
        default=None,
        help="write a report even without findings",
    )
    common.add_argument(
        "--explain", action="store_true", help="also print Spark's plan"
    )

    parser = argparse.ArgumentParser(
        prog="stockproof", description="Integrity audits for warehouse ledgers."
    )
    subparsers = parser.add_subparsers(required=True)

    nightly = subparsers.add_parser(
        "nightly", parents=[common], help="run the checks, store findings and report"
    )
    nightly.add_argument(
        "--source",
        help="folder of Parquet tables (default: the database in the settings)",
    )
    nightly.add_argument(
        "--output",
        required=True,
        help="folder that keeps findings and reports by run date",
    )
    nightly.add_argument(
        "--extra-checks",
        action="store_true",
        help="add the checks on cancelled and kit lines",
    )
    nightly.add_argument(
        "--derive-line-index",
        action="store_true",
        help="for a source without line_index",
    )
    nightly.add_argument(
        "--resume",
        action="store_true",
        help="record finished checks and skip them on a restart",
    )
    nightly.add_argument(
        "--window-only",
        action="store_true",
        help="fetch only what tonight's five checks need",
    )
    nightly.add_argument(
        "--history", help="folder that keeps every version of the lines and movements"
    )
    nightly.set_defaults(command=_run_nightly)

    query = subparsers.add_parser(
        "query", parents=[common], help="run one of the ready-made queries"
    )
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    source_group = query.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--source", help="folder of Parquet tables")
    source_group.add_argument(
        "--snapshots",
        help="folder of landed snapshots, of which that of the run date is read",
    )
    query.add_argument(
        "--output",
        help="folder for the result and the query's own tables (default: only preview)",
    )
    query.set_defaults(command=_run_query)

    expirable = subparsers.add_parser(
        "expirable", help="name the stored folders that are no longer needed"
    )
    expirable.add_argument(
        "--output", required=True, help="the output folder of the nightly runs"
    )
    expirable.add_argument(
        "--copies-before",
        type=date.fromisoformat,
        help="also name ledger copies before this date",
    )
    expirable.set_defaults(command=_list_expirable)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _load_config(options: argparse.Namespace) -> tuple[AuditConfig, Settings]:
    settings = read_settings(options.settings) if options.settings else Settings()
    overrides = {
        name: value
        for name in _CONFIG_OPTIONS
        if (value := getattr(options, name)) is not None
    }
    return (
        AuditConfig(**{"as_of": date.today(), **settings.audit, **overrides}),
        settings,
    )


def _run_nightly(options: argparse.Namespace) -> None:
    cfg, settings = _load_config(options)
    if not options.source and not settings.database:
        raise ValueError("give --source, or a settings file with a [database] section")
    if options.window_only and (
        options.source or options.extra_checks or options.history
    ):
        raise ValueError(
            "--window-only needs a database, and serves only the five nightly checks"
        )
    archive = AuditArchive(build_session(), options.output)
    ledger = _load_nightly_ledger(options, settings.database, archive, cfg)

    suite = NIGHTLY_CHECKS + EXTRA_CHECKS if options.extra_checks else NIGHTLY_CHECKS
    if options.explain:
        audit_findings(ledger, cfg, suite).explain("formatted")
    if options.resume:
        findings = ResumableAudit(ledger, archive, cfg, suite).run()
    else:
        findings = run_nightly(ledger, archive, cfg, suite)
    digest = audit_digest(findings, cfg).first()
    print(
        f"{digest.subject}: {digest.finding_count} findings and {digest.note_count} notes as of {cfg.as_of}"
    )
    print(f"Report: {archive.report_folder(cfg.as_of) or 'none needed'}")
    print(f"Digest: {archive.digest_path(cfg.as_of)}")
    if options.history:
        snapshots = {"doc_lines": ledger.doc_lines, "movements": ledger.movements}
        VersionHistory(Store(ledger.spark, options.history)).merge(cfg.as_of, snapshots)


def _load_nightly_ledger(
    options: argparse.Namespace,
    database: Database | None,
    archive: AuditArchive,
    cfg: AuditConfig,
) -> Ledger:
    """Read the ledger directly from Parquet, or land a snapshot first if the source is a database."""
    spark = archive.store.spark
    if options.source:
        ledger = read_ledger(spark, options.source)
        return ledger.with_derived_index() if options.derive_line_index else ledger
    if options.derive_line_index:
        database = replace(
            database,
            tables={**database.tables, "line_index": database.table("doc_lines")},
        )
    if options.window_only:
        return land_snapshot(
            read_window_jdbc(spark, database, cfg), archive.extract_root, cfg.as_of
        )
    return land_snapshot(
        read_ledger_jdbc(spark, database),
        archive.snapshot_root,
        cfg.as_of,
        options.resume,
    )


def _run_query(options: argparse.Namespace) -> None:
    cfg, _ = _load_config(options)
    spark = build_session()
    query = discover_queries()[options.name]
    all_kwargs = {"cfg": cfg, "output": options.output}
    query_kwargs = {
        name: all_kwargs[name]
        for name in all_kwargs.keys() & inspect.signature(query).parameters
    }
    if options.snapshots:
        read_snapshot(spark, options.snapshots, cfg.as_of).require()
    result = query(
        spark,
        options.source or snapshot_folder(options.snapshots, cfg.as_of),
        **query_kwargs,
    )
    if options.explain:
        result.explain("formatted")
    if options.output:
        store = Store(spark, f"{options.output}/results")
        store.publish(options.name, result)
        print(f"Result: {store.folders(options.name)[0]}")
    else:
        result.show(truncate=120)


def _list_expirable(options: argparse.Namespace) -> None:
    folders = AuditArchive(build_session(), options.output).expirable(
        options.copies_before
    )
    sys.stdout.write("".join(f"{folder}\n" for folder in folders))


def _list_queries(_: argparse.Namespace) -> None:
    descriptions = {
        name: inspect.getdoc(query).splitlines()[0]
        for name, query in discover_queries().items()
    }
    sys.stdout.write(
        "".join(
            f"{name:34} {description}\n" for name, description in descriptions.items()
        )
    )
