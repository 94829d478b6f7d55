"""Parquet tables with atomic incremental updates.

An incremental job reads the tables it writes, so overwriting them in place would lose data if
the job failed midway. Each update therefore writes to new folders and commits with a single
journal record that lists the active folders. Until then, readers and reruns see the old snapshot.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.frames import create_literal_df
from blotter.storage.files import Journal, ScratchPath, SharedPath
from blotter.storage.scratch import staging_scope

# Compaction interval: on every Nth update, an append merges recent updates' folders into its own.
FOLD_EVERY = 8


@dataclass(frozen=True)
class Folders:
    """A subset of a table's folders, such as ``update=<id>`` or ``update=<id>/year=2019``."""

    table: SharedPath
    schema: str
    names: list[str]

    def only(self, partitions: Iterable[Any] | None) -> "Folders":
        if partitions is None:
            return self
        selected = set(map(str, partitions))
        return Folders(
            self.table,
            self.schema,
            [n for n in self.names if _parse_partition_value(n) in selected],
        )

    def since(self, update_number: int) -> "Folders":
        recent = [name for name in self.names if name >= _update_prefix(update_number)]
        return Folders(self.table, self.schema, recent)

    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self.names))

    def files(self) -> DataFrame:
        """List each data file's ``length`` and partition without reading its contents."""
        spark = self.table.spark
        base_path = self.table.location
        if not self.names:
            return create_literal_df(spark, [], f"length bigint, {self.schema}")
        reader = spark.read.format("binaryFile").option("basePath", base_path)
        return reader.load([f"{base_path}/{name}" for name in self.names]).drop(
            "content", "update"
        )

    def rows(self) -> DataFrame:
        spark = self.table.spark
        base_path = self.table.location
        if not self.names:
            return create_literal_df(spark, [], self.schema)
        reader = spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{name}" for name in self.names)).drop(
            "update"
        )


class IncrementalTables:
    """A set of named tables that are updated together atomically, by one writer at a time.

    A table may be partitioned by a single numeric or date column.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        self.path = SharedPath(spark, root)
        self.journal = Journal(spark, root)
        self._own_folders: dict[str, list[ScratchPath]] = {}

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    @property
    def _tables(self) -> dict[str, dict[str, Any]]:
        return self.journal.latest.get("tables", {})

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata accumulated from committed updates, such as a stream's last batch ID."""
        return self.journal.latest.get("notes", {})

    def folders(self, name: str) -> Folders:
        if name not in self:
            raise LookupError(f"{self.root} has no table {name} yet")
        return Folders(self.path / name, **self._tables[name])

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table's current snapshot, optionally limited to the given partitions."""
        return self.folders(name).only(partitions).rows()

    def compact(self, name: str, partition_by: str | None = None) -> None:
        """Rewrite a table to merge the small files left by repeated appends."""
        columns = [partition_by] if partition_by else []
        with self.update() as update:
            update.replace(
                name, self.read(name).hint("rebalance", *columns), partition_by
            )

    def superseded_folders(self, name: str) -> list[str]:
        """List folders that a retention job may delete once readers of older snapshots finish."""
        table = self.path / name
        active = set(self.folders(name).names)
        past_updates = [
            update
            for update in table.children()
            if update < _update_prefix(self.journal.number + 1)
        ]
        written = (
            folder
            for update in past_updates
            for folder in _list_partitions(table, update) or [update]
        )
        return [
            f"{table.location}/{folder}" for folder in written if folder not in active
        ]

    def remove_own_superseded(self, name: str) -> None:
        """Delete superseded folders written by this instance. They must have no active readers."""
        active = [folder.partition("/") for folder in self.folders(name).names]
        for owned_folder in self._own_folders.get(name, []):
            active_partitions = {
                partition
                for update, _, partition in active
                if update == owned_folder.name
            }
            if "" not in active_partitions:
                owned_folder.remove(keep=active_partitions)

    def new_folder(self, name: str, update_number: int) -> str:
        """Generate an update's folder name. A random suffix avoids collisions between attempts."""
        folder = ScratchPath(
            self.path.spark, (self.path / name).location, _update_prefix(update_number)
        )
        self._own_folders.setdefault(name, []).append(folder)
        return folder.name

    @contextmanager
    def update(self, **notes: Any) -> Iterator["Update"]:
        """Open a transaction that commits all its writes if the block exits without an error."""
        update = Update(self, self.notes | notes)
        with staging_scope():
            yield update
        changed_tables = {
            name: {"schema": folders.schema, "names": folders.names}
            for name, folders in update.tables.items()
        }
        self.journal.record(tables=self._tables | changed_tables, notes=update.notes)


class Update:
    """A pending transaction. Each table may be written once; a write returns its new folders."""

    def __init__(self, store: IncrementalTables, notes: dict[str, Any]):
        self.store = store
        self.notes = notes
        self.tables: dict[str, Folders] = {}
        self._number = store.journal.number + 1

    def read(self, name: str, partitions: Iterable[Any] | None = None) -> DataFrame:
        """Read a table written by this update, including its uncommitted changes."""
        return self.tables[name].only(partitions).rows()

    def replace(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Folders:
        return self.replace_partitions(name, df, partition_by, None)

    def add(self, name: str, df: DataFrame, partition_by: str | None = None) -> Folders:
        """Append rows as new files, without compaction."""
        return self._write(name, df, partition_by, [])

    def append(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> Folders:
        """Append rows and periodically compact recent updates.

        Every 8th update merges the previous 7, every 64th the previous 63, and so on.
        Both the folder count and write amplification therefore grow only logarithmically.
        """
        compaction_span = 1
        while self._number % (compaction_span * FOLD_EVERY) == 0:
            compaction_span *= FOLD_EVERY
        if compaction_span == 1 or name not in self.store:
            return self.add(name, df, partition_by)
        recent = self.store.folders(name).since(self._number - compaction_span + 1)
        columns = [partition_by] if partition_by else []
        compacted = df.unionByName(recent.rows()).hint("rebalance", *columns)
        return self._write(name, compacted, partition_by, recent.names)

    def replace_partitions(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        partitions: Iterable[Any] | None,
    ) -> Folders:
        """Overwrite the given partitions (all if ``None``), even those with no rows in ``df``."""
        replaced = (
            self.store.folders(name).only(partitions).names
            if name in self.store
            else []
        )
        return self._write(name, df, partition_by, replaced)

    def _write(
        self, name: str, df: DataFrame, partition_by: str | None, replaced: list[str]
    ) -> Folders:
        if name in self.tables:
            raise ValueError(f"{name} was already written in this update")
        table = self.store.path / name
        folder = self.store.new_folder(name, self._number)
        df.write.parquet(f"{table.location}/{folder}", partitionBy=partition_by)
        new_folders = _list_partitions(table, folder) if partition_by else [folder]
        schema = df.schema.toNullable().toDDL()

        active = self.store.folders(name).names if name in self.store else []
        self.tables[name] = Folders(
            table, schema, sorted(set(active) - set(replaced)) + new_folders
        )
        return Folders(table, schema, new_folders)


def collect_partition_values(df: DataFrame, column: str) -> list[Any]:
    """Collect distinct partition values to the driver. Their cardinality must be bounded."""
    return [value for value, in df.select(column).distinct().collect()]


def _update_prefix(update_number: int) -> str:
    """Return a folder prefix, zero-padded so that folders sort by update number."""
    return f"update={update_number:010d}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _list_partitions(table: SharedPath, update: str) -> list[str]:
    return [
        f"{update}/{child}" for child in (table / update).children() if "=" in child
    ]
