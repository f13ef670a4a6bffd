"""Readers for the eight tables of a warehouse ledger."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stockproof.operators.changes import apply_changes
from stockproof.session import run_concurrently
from stockproof.sources.schemas import LEDGER_SCHEMAS, SCHEMAS, SchemaError, conform
from stockproof.sources.store import Store

_MISSING_TABLE_ERRORS = (
    "PATH_NOT_FOUND",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)


class EditLogs(NamedTuple):
    """Change logs for document lines and movements, which share one ``change_id`` sequence."""

    lines: DataFrame
    movements: DataFrame


def _table_property(name: str, description: str) -> property:
    return property(lambda ledger: ledger.table(name), doc=description)


class Ledger:
    """A ledger whose tables are loaded lazily and validated against their schemas.

    Each table is loaded once. Spark lists its files at load time, so all checks see the same rows.
    """

    lots = _table_property(
        "lots", "Deliveries of one product to one warehouse, with what is left of them."
    )
    movements = _table_property(
        "movements", "Quantities booked on a lot, for a document line or a reservation."
    )
    stock_docs = _table_property("stock_docs", "Headers of warehouse documents.")
    doc_lines = _table_property("doc_lines", "Lines of warehouse documents.")
    line_index = _table_property("line_index", "The source's index of lines by date.")
    products = _table_property("products", "Product codes.")
    warehouses = _table_property("warehouses", "Warehouse codes.")
    reservation_owners = _table_property(
        "reservation_owners", "What reservations belong to."
    )

    def __init__(
        self, spark: SparkSession, table_loader: Callable[[str], DataFrame | None]
    ) -> None:
        """``table_loader`` returns a table by name, or ``None`` if the source has no such table."""
        self.spark = spark
        self._open_table = table_loader
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return a table by name, loading it on first access."""
        if name not in self._opened:
            self._opened.setdefault(name, _load_validated_table(self._open_table, name))
        return self._opened[name]

    def require(self, *names: str) -> "Ledger":
        """Load and validate the named tables concurrently (all eight by default) and return this ledger.

        Raises a single :class:`SchemaError` listing the errors from all tables, before any processing starts.
        """

        def get_schema_errors(name: str) -> list[str]:
            try:
                self.table(name)
            except SchemaError as error:
                return error.problems
            return []

        pending = [name for name in names or LEDGER_SCHEMAS if name not in self._opened]
        errors = [
            msg
            for messages in run_concurrently(self.spark, get_schema_errors, pending)
            for msg in messages
        ]
        if errors:
            raise SchemaError(errors)
        return self

    def tables(self) -> dict[str, DataFrame]:
        """Return all eight tables, keyed by name."""
        self.require()
        return {name: self.table(name) for name in LEDGER_SCHEMAS}

    def replace(self, **tables: DataFrame) -> "Ledger":
        """Return a new ledger with the given tables replaced."""
        return Ledger(
            self.spark,
            lambda name: tables[name] if name in tables else self.table(name),
        )

    def with_derived_index(self) -> "Ledger":
        """Return a ledger with ``line_index`` derived from ``doc_lines``, for sources without a date index."""
        return self.replace(line_index=self.doc_lines)

    def after(self, logs: EditLogs) -> "Ledger":
        """Return a ledger with both change logs applied. The index has no change log, so it is rebuilt."""
        return self.replace(
            doc_lines=apply_changes(self.doc_lines, logs.lines, "line_id"),
            movements=apply_changes(self.movements, logs.movements, "movement_id"),
        ).with_derived_index()


def _load_validated_table(
    table_loader: Callable[[str], DataFrame | None], name: str
) -> DataFrame:
    try:
        df = table_loader(name)
    except AnalysisException as error:
        if error.getCondition() not in _MISSING_TABLE_ERRORS:
            raise
        df = None
    if df is None:
        raise SchemaError([f"table {name} is missing"])
    return conform(df, name, SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    """Return the path of a table in a source folder. The path may be a single file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Read a ledger from a landed snapshot or a folder containing ``lots.parquet``, ``movements.parquet``, etc."""
    store = Store(spark, str(folder))
    return Ledger(
        spark,
        lambda name: (
            store.read(name)
            if name in store.names
            else spark.read.parquet(table_path(folder, name))
        ),
    )


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read and validate one table from a source folder. Also supports the change logs, export and reviews."""
    return read_ledger(spark, folder).table(name)


def read_edit_logs(spark: SparkSession, folder: str) -> EditLogs:
    """Read the line and movement change logs from a source folder."""
    return EditLogs(
        read_table(spark, folder, "line_changes"),
        read_table(spark, folder, "movement_changes"),
    )


def read_ledger_catalog(spark: SparkSession, database: str) -> Ledger:
    """Read a ledger from a database in the session catalog."""
    return Ledger(spark, lambda name: spark.table(f"{database}.{name}"))


def scan_ledger(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    column_map: Mapping[str, Mapping[str, str]] | None = None,
) -> Ledger:
    """Build a ledger from existing DataFrames.

    ``column_map`` maps ledger column names to source column names, per table, where they differ.
    """
    renamed = {
        name: df.withColumns(
            {
                target: df[source]
                for target, source in (column_map or {}).get(name, {}).items()
            }
        )
        for name, df in tables.items()
    }
    return Ledger(spark, renamed.get)
