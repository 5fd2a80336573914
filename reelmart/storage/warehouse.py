"""A catalog database of Parquet tables with staged writes and manifest-based commits.

Parquet tables cannot be merged into or replaced while they are read, so every write goes to a new folder.
Publishing commits the folders to a small manifest and then points the catalog at them. A job that stops
before it publishes makes no changes visible to readers, and the next run recovers its state from the manifest.
Each database supports only one writer at a time.
"""

import json
import re
import time
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import run_concurrently
from reelmart.storage import files
from reelmart.storage.parquet import Snapshot, part_name, partition_for_key
from reelmart.storage.scratch import scratch_folder

# Maximum folders per table before appends are compacted. Keeps the table location short enough for any catalog.
MAX_FOLDERS = 32
# Default partition count for tables updated by key. An update rewrites only the partitions containing its keys.
PARTS = 16

# Delete callbacks for the table and partition folders created by this process, keyed by path.
# Only these paths are ever deleted, regardless of what a manifest or caller references.
_made_in_this_run: dict[str, Callable[[], None]] = {}


class WarehouseError(RuntimeError):
    """Raised when a job aborts, leaving the published tables unchanged."""


class TableExistsError(WarehouseError):
    """Raised when a job would unintentionally overwrite an existing table."""


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise WarehouseError(
            f"A database or table name takes letters, digits and underscores: {name!r}"
        )
    return name


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class CleanupResult:
    """Expired folders that were deleted (`removed`) or skipped because another process created them (`left`)."""

    removed: list[str]
    left: list[str]


class Warehouse:
    """Open a database, creating it if needed. `location` defaults to the catalog's warehouse folder.

    With `read_only`, neither the catalog nor the folder is modified, so a reader cannot interfere with a writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        read_only: bool = False,
    ):
        self.spark = spark
        self.database = _validate_identifier(database)
        self._read_only = read_only
        requested_uri = location and files.qualify_path(spark, location)
        if not read_only:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {database}"
                + (
                    f" LOCATION {_quote_literal(requested_uri)}"
                    if requested_uri
                    else ""
                )
            )
        self.location = (
            requested_uri
            if read_only and requested_uri
            else unquote(spark.catalog.getDatabase(database).locationUri)
        )
        if requested_uri and requested_uri != self.location:
            raise WarehouseError(
                f"Database {database} already lies at {self.location}, not at {requested_uri}."
            )

        self.tables: dict[str, Snapshot] = {}
        self.notes: dict[str, object] = {}
        self._written: set[str] = set()
        latest_manifest_name = files.last_match(
            spark, f"{self.location}/_manifests/*.json"
        )
        self._version = (
            int(latest_manifest_name.removesuffix(".json"))
            if latest_manifest_name
            else 0
        )
        if self._version:
            manifest = self._manifest(self._version)
            self.tables = {
                name: Snapshot.from_json(entry)
                for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]
        if not read_only:
            for name, snapshot in self.tables.items():
                self._register(name, snapshot)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create a database in the shared scratch folder, for tables needed only during the current run."""
        return cls(
            spark, files.unique_name("reelmart"), scratch_folder(spark, "warehouse")
        )

    def snapshot(self, name: str) -> Snapshot:
        if name not in self.tables:
            raise WarehouseError(
                f"Database {self.database} has no published table {name}."
            )
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read a table's current published snapshot. Replacing the table does not affect the returned DataFrame."""
        return self.snapshot(name).read(self.spark)

    def write(
        self, name: str, df: DataFrame, part_key: str | None = None, parts: int = PARTS
    ) -> Snapshot:
        """Write an unpublished snapshot, optionally partitioned by `part_key` for updates through `rewritten`."""
        if part_key:
            return Snapshot.write_parts(
                df, self.new_folder(name, parts), part_key, parts
            )
        return Snapshot.write(df, self.new_folder(name))

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, Snapshot]:
        return run_concurrently(
            self.spark,
            {name: partial(self.write, name, df) for name, df in tables.items()},
        )

    def new_folder(self, name: str, parts: int = 0) -> str:
        self._refuse_readers()
        folder = files.OwnedFolder(
            self.spark, self.location, _validate_identifier(name)
        )
        self._written.add(folder.path)
        _made_in_this_run[folder.path] = folder.remove
        for partition_name in map(part_name, range(parts)):
            _made_in_this_run[f"{folder.path}/{partition_name}"] = partial(
                folder.remove, partition_name
            )
        return folder.path

    def rewritten(
        self, name: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> Snapshot:
        """Apply `transform` to the partitions containing `keys` and return the snapshot without publishing it.

        `keys` must contain only the table's key column. Only affected partitions are read and rewritten, so empty
        `keys` is a no-op. A table not yet partitioned by that key is fully rewritten into partitions.
        """
        snapshot, (key_column,) = self.snapshot(name), keys.columns
        num_partitions = len(snapshot.folders)
        affected_partitions = {
            partition
            for (partition,) in keys.select(
                partition_for_key(key_column, num_partitions)
            )
            .distinct()
            .collect()
        }
        if not affected_partitions:
            return snapshot
        if snapshot.part_key != key_column:
            return self.write(name, transform(self.read(name)), key_column)
        affected_df = replace(
            snapshot,
            folders=[snapshot.folders[partition] for partition in affected_partitions],
        ).read(self.spark)
        new_snapshot = self.write(
            name, transform(affected_df), key_column, num_partitions
        )
        unaffected_row_count = (
            snapshot.row_count - affected_df.count()
            if len(affected_partitions) < num_partitions
            else 0
        )
        folders = tuple(
            (new_snapshot if partition in affected_partitions else snapshot).folders[
                partition
            ]
            for partition in range(num_partitions)
        )
        return replace(
            new_snapshot,
            folders=folders,
            row_count=unaffected_row_count + new_snapshot.row_count,
        )

    def appended(self, name: str, new_snapshot: Snapshot) -> Snapshot:
        """Return an unpublished snapshot with `new_snapshot` appended, compacting recent folders if over `MAX_FOLDERS`."""
        combined = (
            self.tables[name].plus(new_snapshot)
            if name in self.tables
            else new_snapshot
        )
        if len(combined.folders) <= MAX_FOLDERS:
            return combined
        older_folders = combined.folders[: MAX_FOLDERS // 2]
        recent_folders = combined.folders[MAX_FOLDERS // 2 :]
        compacted = self.write(
            name, replace(combined, folders=recent_folders).read(self.spark)
        )
        return replace(combined, folders=older_folders + compacted.folders)

    def publish(
        self,
        tables: Mapping[str, Snapshot],
        drop: Iterable[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> None:
        """Create or replace `tables`, drop any existing tables in `drop` and record job metadata (`notes`) in one commit."""
        self._refuse_readers()
        manifest_path = self._manifest_path(self._version + 1)
        if files.exists(self.spark, manifest_path):
            raise WarehouseError(
                f"Database {self.database} was changed by another job since this one opened it."
            )
        for name in tables.keys() - self.tables.keys():
            if self.spark.catalog.tableExists(self._qualified(name)):
                raise TableExistsError(
                    f"{self._qualified(name)} belongs to something else and is left alone."
                )
        dropped = {
            name: self.tables[name]
            for name in drop
            if name in self.tables and name not in tables
        }
        changed = {
            name: snapshot
            for name, snapshot in tables.items()
            if snapshot != self.tables.get(name)
        }
        published = {
            name: snapshot
            for name, snapshot in self.tables.items()
            if name not in dropped
        } | changed
        manifest = {
            "tables": {
                name: snapshot.to_json() for name, snapshot in published.items()
            },
            "notes": {**self.notes, **(notes or {})},
            "published_at": time.time(),
        }
        for name in dropped:
            self._unregister(name)
        files.create_file(self.spark, manifest_path, json.dumps(manifest).encode())
        self._version += 1
        self.tables, self.notes = published, manifest["notes"]
        for name, snapshot in changed.items():
            self._register(name, snapshot)
        self.release(dropped.values())

    def save(
        self,
        name: str,
        df: DataFrame,
        overwrite: bool = False,
        part_key: str | None = None,
    ) -> DataFrame:
        """Write and publish `df` as a table, then read it back."""
        if name in self.tables and not overwrite:
            raise TableExistsError(
                f"{self._qualified(name)} exists; ask for overwrite to replace it."
            )
        self.publish({name: self.write(name, df, part_key)})
        return self.read(name)

    def drop(self, names: Iterable[str]) -> None:
        self.publish({}, drop=names)

    def release(
        self, snapshots: Iterable[Snapshot], spare: Iterable[Snapshot] = ()
    ) -> None:
        """Delete unpublished snapshot files written by this job, except those in `spare`. Others are left for `clean_up`."""
        owned_paths = [
            path
            for snapshot in snapshots
            for path in snapshot.folders
            if self._table_folder(path) in self._written
        ]
        self._remove(
            self._unneeded(
                owned_paths, [path for snapshot in spare for path in snapshot.folders]
            )
        )

    def expired_folders(self, retention: timedelta) -> list[str]:
        """List the table and partition folders that this database dropped or replaced at least `retention` ago."""
        superseded_at: dict[str, float] = {}
        referenced_paths: set[str] = set()
        for manifest in map(self._manifest, range(1, self._version + 1)):
            superseded_at |= dict.fromkeys(
                referenced_paths, manifest.get("published_at", 0)
            )
            referenced_paths = {
                path
                for table in manifest["tables"].values()
                for path in table["folders"]
            }
        cutoff = time.time() - retention.total_seconds()
        retained_paths = [
            path for path, timestamp in superseded_at.items() if timestamp > cutoff
        ]
        expired_paths = self._unneeded(
            [
                path
                for path in superseded_at
                if files.contains_any_path(self.location, [path])
            ],
            spare=retained_paths,
        )
        return [path for path in expired_paths if files.exists(self.spark, path)]

    def clean_up(self, retention: timedelta) -> CleanupResult:
        """Delete the `expired_folders` created by this process and report those created by others.

        The library never deletes a path it did not create, so those must be removed with the storage system's tools.
        """
        self._refuse_readers()
        expired_paths = self.expired_folders(retention)
        skipped_paths = [
            path for path in expired_paths if path not in _made_in_this_run
        ]
        return CleanupResult(self._remove(expired_paths), skipped_paths)

    def unused_folders(self) -> list[str]:
        """List superseded folders and those orphaned by interrupted runs. Safe to delete once nothing reads or writes them."""
        folders = files.list_folder(self.spark, self.location)
        return [
            path
            for path in folders
            if files.has_unique_name(path) and not self._in_use(path)
        ]

    def _table_folder(self, path: str) -> str:
        """Return the top-level folder of the write that produced `path`."""
        return f"{self.location}/{path.removeprefix(f'{self.location}/').partition('/')[0]}"

    def _unneeded(self, paths: Iterable[str], spare: Iterable[str] = ()) -> list[str]:
        """Return each path that is neither published nor in `spare`, or its whole table folder if that also qualifies."""

        def is_unreferenced(folder: str) -> bool:
            return not self._in_use(folder) and not files.contains_any_path(
                folder, spare
            )

        unreferenced_paths = filter(is_unreferenced, paths)
        return sorted(
            {
                (
                    table_folder
                    if is_unreferenced(table_folder := self._table_folder(path))
                    else path
                )
                for path in unreferenced_paths
            }
        )

    @staticmethod
    def _remove(paths: list[str]) -> list[str]:
        owned_paths = [path for path in paths if path in _made_in_this_run]
        for path in owned_paths:
            _made_in_this_run[path]()
            for deleted_path in [
                tracked_path
                for tracked_path in list(_made_in_this_run)
                if files.contains_any_path(path, [tracked_path])
            ]:
                del _made_in_this_run[deleted_path]
        return owned_paths

    def _refuse_readers(self) -> None:
        if self._read_only:
            raise WarehouseError(
                f"Database {self.database} was opened for reading only."
            )

    def _manifest(self, version: int) -> dict:
        return json.loads(files.read_text(self.spark, self._manifest_path(version)))

    def _in_use(self, folder: str) -> bool:
        return any(
            files.contains_any_path(folder, snapshot.folders)
            for snapshot in self.tables.values()
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:010d}.json"

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{_validate_identifier(name)}"

    def _register(self, name: str, snapshot: Snapshot) -> None:
        """Register a snapshot as an external table for SQL access. Multiple folders are combined into one glob pattern."""
        table = self._qualified(name)
        folders = [
            folder.removeprefix(f"{self.location}/") for folder in snapshot.folders
        ]
        path = (
            snapshot.folders[0]
            if len(folders) == 1
            else f"{self.location}/{{{','.join(folders)}}}"
        )
        if (
            self.spark.catalog.tableExists(table)
            and self.spark.table(table).schema == snapshot.schema
        ):
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote_literal(path)}")
        else:
            self._unregister(name)
            self.spark.sql(
                f"CREATE TABLE {table} ({snapshot.schema.toDDL()}) USING parquet LOCATION {_quote_literal(path)}"
            )

    def _unregister(self, name: str) -> None:
        """Drop an external table from the catalog. Managed tables are skipped, since dropping them deletes their files."""
        table = self._qualified(name)
        if (
            self.spark.catalog.tableExists(table)
            and self.spark.catalog.getTable(table).tableType == "EXTERNAL"
        ):
            self.spark.sql(f"DROP TABLE {table}")
