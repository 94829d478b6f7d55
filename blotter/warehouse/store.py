"""Warehouse storage: seven Parquet tables and a journal that tracks their consistency."""

from collections.abc import Iterable, Mapping
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.functions.columns import quoted
from blotter.functions.dates import date_key, month_of_key
from blotter.period import Period
from blotter.sources.extracts import CityConfig
from blotter.storage.files import SharedPath
from blotter.storage.tables import TableFolder
from blotter.warehouse.schema import (
    EXTRACT_BY_TABLE,
    COLUMNS,
    INCIDENT_FACT,
    SCHEMAS,
    TABLES,
)

# The incident fact is partitioned by month (e.g. 201901) to enable partition pruning in reports.
MONTH_PARTITION_COLUMN = "fact_month"


class IncompleteBuildError(RuntimeError):
    """Raised when the tables are incomplete or their keys come from different builds."""


class Warehouse:
    """A warehouse directory. Readers should use ``open``, which checks that it is safe to read."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = TableFolder(spark, root)
        self.journal = self._folder.journal
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        warehouse = cls(spark, root)
        if not warehouse.finished:
            raise IncompleteBuildError(
                f"{root} holds no finished build; run the build again"
            )
        return warehouse

    @property
    def loaded(self) -> dict[str, str]:
        """The fully written tables, each mapped to the fingerprint of its input."""
        return self.journal.latest.get("loaded", {})

    @property
    def city(self) -> CityConfig:
        """The configuration of the city whose indicators are stored in the warehouse."""
        return CityConfig(**self.journal.latest.get("city", {}))

    @property
    def finished(self) -> bool:
        """Whether all tables are loaded and consistent.

        Surrogate keys change with the incidents, so tables that share them must have the same
        input fingerprint.
        """
        incident_fingerprints = {
            self.loaded.get(name)
            for name in TABLES
            if EXTRACT_BY_TABLE.get(name) == "incidents"
        }
        return set(self.loaded) == set(TABLES) and len(incident_fingerprints) == 1

    def table(self, name: str, period: Period | None = None) -> DataFrame:
        """Read a table, optionally filtered to a period (requires a ``date_id`` column)."""
        is_partitioned = name == INCIDENT_FACT
        if name not in self._opened:
            schema = (
                f"{SCHEMAS[name]}, {MONTH_PARTITION_COLUMN} int"
                if is_partitioned
                else SCHEMAS[name]
            )
            self._opened[name] = self._folder.read(name, schema)
        df = self._opened[name]
        if period is not None:
            first_key, last_key = (
                date_key(lit(day)) for day in (period.first, period.last)
            )
            df = df.filter(col("date_id").between(first_key, last_key))
            if is_partitioned:
                df = df.filter(
                    col(MONTH_PARTITION_COLUMN).between(
                        *map(month_of_key, (first_key, last_key))
                    )
                )
        return df.drop(MONTH_PARTITION_COLUMN)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLES}

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for use in ``spark.sql``."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(name)

    def register(self, database: str, replace: bool = False) -> None:
        """Register the seven tables in the session catalog, or refresh them after a load.

        They are external tables, so dropping one leaves its files. An existing table with the same
        name but a different location raises an error unless ``replace`` is set.
        """
        catalog = self.spark.catalog
        root = SharedPath(self.spark, self.root).qualified()
        create_database_sql = (
            f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION :root"
        )
        self.spark.sql(create_database_sql, {"root": root})
        for name in TABLES:
            table = f"{quoted(database)}.{name}"
            location = f"{root}/{name}"
            table_comment = f"{name} in {location}"
            is_partitioned = name == INCIDENT_FACT
            if replace:
                self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            elif (
                catalog.tableExists(table)
                and catalog.getTable(table).description != table_comment
            ):
                raise ValueError(f"{table} exists and is not the table in {self.root}")
            partition_clause = (
                f"PARTITIONED BY ({MONTH_PARTITION_COLUMN} int)"
                if is_partitioned
                else ""
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({SCHEMAS[name]}) USING parquet {partition_clause}"
                " LOCATION :folder COMMENT :origin",
                {"folder": location, "origin": table_comment},
            )
            if is_partitioned:
                self.spark.sql(f"REPAIR TABLE {table} SYNC PARTITIONS")
            catalog.refreshTable(table)

    def vacate(self, database: str) -> None:
        """Drop views and managed tables whose names conflict with a warehouse table.

        This must run before a load, because dropping a managed table deletes its directory.
        """
        for table in (f"{quoted(database)}.{name}" for name in TABLES):
            if self.spark.catalog.tableExists(table):
                table_type = self.spark.catalog.getTable(table).tableType
                if table_type != "EXTERNAL":
                    self.spark.sql(
                        f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {table}"
                    )

    def require_unchanged(self) -> None:
        """Raise if a load started after this instance was created, as reads may be inconsistent."""
        if Warehouse(self.spark, self.root).journal.number != self.journal.number:
            raise IncompleteBuildError(
                f"{self.root} was reloaded while it was being read"
            )

    def write(self, name: str, df: DataFrame) -> None:
        """Overwrite a table. Callers must call ``withdraw`` before and ``confirm`` after."""
        df = df.select(*COLUMNS[name])
        if name == INCIDENT_FACT:
            # Rebalance by month so that each task writes a few large files, not one per month.
            df = df.withColumn(MONTH_PARTITION_COLUMN, month_of_key("date_id"))
            df = df.hint("rebalance", MONTH_PARTITION_COLUMN).sortWithinPartitions(
                MONTH_PARTITION_COLUMN, "date_id"
            )
        self._folder.overwrite(
            name, df, MONTH_PARTITION_COLUMN if name == INCIDENT_FACT else None
        )
        self._opened.pop(name, None)

    def withdraw(self, names: Iterable[str]) -> None:
        """Invalidate these tables in the journal before they are overwritten."""
        remaining_tables = self.loaded.keys() - names
        if len(remaining_tables) < len(self.loaded):
            loaded = {name: self.loaded[name] for name in sorted(remaining_tables)}
            self.journal.record(loaded=loaded, city=asdict(self.city))

    def confirm(
        self, fingerprints: Mapping[str, str], city: CityConfig, **reports: Any
    ) -> None:
        """Mark these tables as fully written in the journal."""
        self.journal.record(
            loaded={**self.loaded, **fingerprints}, city=asdict(city), **reports
        )
