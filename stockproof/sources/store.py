"""Atomic commits for Parquet tables, so readers never see a partial write.

Spark writes every result to a new folder. A small versioned manifest, written last, lists the folders that
make up each table. An interrupted job leaves orphaned folders, and a rerun supersedes earlier output without
modifying it. Data folders are hidden from plain Parquet readers, which would otherwise mix versions.
This module never deletes data; :meth:`Store.expirable` lists the folders that the storage owner can clean up.
"""

import copy
import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stockproof.session import run_concurrently
from stockproof.sources import files
from stockproof.workspace import create_scratch_folder

ALL_LAYERS = slice(None)

# Spark, Hive and Arrow ignore folders whose names start with an underscore.
MANIFESTS = "_manifests"
VERSIONS = "_versions"


class Store:
    """A single-writer store of named tables and ``properties`` under one root path.

    An instance sees the snapshot that was current when it was opened, plus its own writes. If ``root`` is
    omitted, the store uses a scratch folder that lasts for the lifetime of the application.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = (root or create_scratch_folder(spark)).rstrip("/")
        self._manifest = self._newest_manifest()
        self._in_transaction = False

    @property
    def version(self) -> int:
        """The number of committed transactions."""
        return self._manifest["version"]

    @property
    def properties(self) -> dict[str, Any]:
        """JSON metadata committed together with the tables, such as job progress."""
        return self._manifest["properties"]

    @property
    def names(self) -> list[str]:
        """The table names, in alphabetical order."""
        return sorted(self._manifest["tables"])

    def reopened(self) -> "Store":
        """Return a new instance for the same root at the latest committed version."""
        return Store(self.spark, self.root)

    def folders(self, name: str) -> list[str]:
        """Return a table's layer paths, oldest first. Each layer is the Parquet folder from one write."""
        return [f"{self.root}/{folder}" for folder in self._entry(name)["folders"]]

    def read(self, *names: str, layers: slice = ALL_LAYERS) -> DataFrame:
        """Read a table, or the union of several tables with the same schema."""
        schema = StructType.fromJson(self._entry(names[0])["schema"])
        folders = [folder for name in names for folder in self.folders(name)[layers]]
        return self.spark.read.schema(schema).parquet(*map(files.literal, folders))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Atomically commit the block's writes and property changes, or roll back if it raises."""
        if self._in_transaction:
            raise RuntimeError("transactions cannot be nested")
        previous_manifest = copy.deepcopy(self._manifest)
        self._in_transaction = True
        try:
            yield
            self._manifest["version"] += 1
            files.create_whole(
                self.spark,
                self._manifest_path(self.version),
                json.dumps(self._manifest),
            )
        except BaseException:
            self._manifest = previous_manifest
            raise
        finally:
            self._in_transaction = False

    def new_folder(self, name: str) -> str:
        """Return a unique folder path for the current transaction, relative to the root."""
        if not self._in_transaction:
            raise RuntimeError("write inside `with store.transaction():`")
        return f"{name}/{VERSIONS}/v{self.version + 1:06d}-{uuid.uuid4().hex[:12]}"

    def replace(
        self,
        name: str,
        rows: DataFrame,
        keep_layers: int = 0,
        partition_by: Sequence[str] = (),
        options: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Replace all but the table's oldest ``keep_layers`` layers with ``rows`` and return the written rows."""
        folder = self.new_folder(name)
        rows.write.options(**options or {}).partitionBy(*partition_by).parquet(
            f"{self.root}/{folder}"
        )
        retained_folders = (
            self._entry(name)["folders"][:keep_layers] if keep_layers else []
        )
        self._manifest["tables"][name] = {
            "schema": rows.schema.jsonValue(),
            "folders": [*retained_folders, folder],
        }
        return self.read(name, layers=slice(-1, None))

    def replace_all(
        self, tables: Mapping[str, DataFrame], keep_layers: int = 0
    ) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name], keep_layers),
            tables,
        )

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to a table as a new layer and return the written rows."""
        return self.replace(
            name, rows, keep_layers=len(self.folders(name)) if name in self.names else 0
        )

    def publish(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one table in its own transaction and return the written rows."""
        with self.transaction():
            return self.replace(name, rows, partition_by=partition_by)

    def expirable(self) -> list[str]:
        """List superseded and orphaned folders, which are safe to delete once readers of older snapshots finish.

        Folders from :meth:`new_folder` that a property references are excluded. All manifests must be retained.
        """
        in_use = {
            folder for name in self.names for folder in self._entry(name)["folders"]
        }
        in_use |= {
            value for value in self.properties.values() if isinstance(value, str)
        }
        return [
            f"{self.root}/{name}/{VERSIONS}/{version}"
            for name in sorted({*self.names, *self.properties})
            for version in files.names_in(self.spark, f"{self.root}/{name}/{VERSIONS}")
            if f"{name}/{VERSIONS}/{version}" not in in_use
            and int(version[1:].partition("-")[0]) <= self.version
        ]

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/{MANIFESTS}/{version:012d}.json"

    def _newest_manifest(self) -> dict[str, Any]:
        """Load the latest manifest. Versions are contiguous, so exponential search avoids a directory listing."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_version:
            return {"version": 0, "tables": {}, "properties": {}}
        return json.loads(
            files.read_text(self.spark, self._manifest_path(latest_version))
        )

    def _entry(self, name: str) -> dict[str, Any]:
        if name not in self._manifest["tables"]:
            raise LookupError(f"{self.root} holds no published table {name}")
        return self._manifest["tables"][name]
