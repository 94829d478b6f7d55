"""Batch build of the seven warehouse tables from the landed sources."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from blotter.period import CALENDAR_PERIOD
from blotter.session import map_concurrently, run_concurrently
from blotter.sources.extracts import EXTRACTS, INDICATORS, Extracts
from blotter.storage.scratch import new_folder, staging_scope
from blotter.warehouse.dimensions import (
    CODE_DIMENSION,
    LOCATION_DIMENSION,
    Dimension,
    build_incident_dimensions,
    calendar,
)
from blotter.warehouse.facts import build_indicator_fact, add_dimension_keys
from blotter.warehouse.schema import (
    EXTRACT_BY_TABLE,
    DATE_DIM,
    DIMENSIONS,
    FACTS,
    INCIDENT_FACT,
    INDICATOR_FACTS,
    TABLES,
)
from blotter.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def resolve_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Warehouse:
    """Return the target warehouse at ``warehouse_dir``, defaulting to a new directory."""
    return Warehouse(spark, warehouse_dir or new_folder(spark, "warehouse"))


def run_build(
    extracts: Extracts,
    warehouse: Warehouse,
    report: bool = True,
    dimensions_only: bool = False,
) -> list[str]:
    """Overwrite the dimensions and then the facts, and return the names of the tables written.

    An empty extract fails the build before any table is modified. A finished warehouse is fully
    rebuilt. An unfinished build is resumed, skipping tables already built from the current
    sources. If ``report`` is set, extract profiles and cleaning metrics are also logged and
    recorded in the warehouse journal.
    """
    stale_tables = find_stale_tables(extracts, warehouse, *TABLES)
    pending_tables = TABLES if warehouse.finished else stale_tables
    tables_to_write = [
        name for name in pending_tables if name in DIMENSIONS or not dimensions_only
    ]
    with staging_scope():
        extracts = extracts.staged(*INDICATORS) if report else extracts
        extracts.require_rows()
        warehouse.withdraw(
            name for name in pending_tables if name not in tables_to_write
        )
        load = partial(load_tables, extracts, warehouse, *tables_to_write)
        if report:
            _, profile_report, cleaning_report = run_concurrently(
                extracts.spark,
                load,
                lambda: _log_report("profile", extracts.profile(*EXTRACTS)),
                lambda: _log_report("cleaning", extracts.cleaning_report(*EXTRACTS)),
            )
            warehouse.confirm(
                {}, extracts.city, profile=profile_report, cleaning=cleaning_report
            )
        else:
            load()
    log.info(
        "%s is %s", warehouse.root, "finished" if warehouse.finished else "unfinished"
    )
    return tables_to_write


def load_tables(extracts: Extracts, warehouse: Warehouse, *names: str) -> None:
    """Overwrite the named tables, dimensions first because the facts reference their keys.

    The fact queries are planned while the dimensions are being written.
    """
    spark = extracts.spark
    fingerprints = _stamps(extracts, names)
    dimensions: dict[str, DataFrame] = {}

    def get_members(dimension: Dimension) -> DataFrame:
        rebuilt_df = dimensions.get(dimension.name)
        return warehouse.table(dimension.name) if rebuilt_df is None else rebuilt_df

    def build_layer(layer: Sequence[str]) -> dict[str, DataFrame]:
        pending_tables = (
            name for name in layer if name in names and name not in dimensions
        )
        return map_concurrently(
            spark,
            lambda name: derive_table(extracts, name, get_members),
            pending_tables,
        )

    def write_tables(tables: dict[str, DataFrame]) -> None:
        if tables:
            map_concurrently(
                spark, lambda name: warehouse.write(name, tables[name]), tables
            )
            warehouse.confirm(
                {name: fingerprints[name] for name in tables}, extracts.city
            )
            log.info("stored %s", ", ".join(tables))

    with staging_scope():
        if CODE_DIMENSION.name in names and LOCATION_DIMENSION.name in names:
            dimensions.update(build_incident_dimensions(extracts.clean("incidents")))
        dimensions.update(build_layer(DIMENSIONS))
        warehouse.withdraw(names)
        _, facts = run_concurrently(
            spark, partial(write_tables, dimensions), partial(build_layer, FACTS)
        )
        write_tables(facts)


def derive_table(
    extracts: Extracts,
    name: str,
    members: Callable[[Dimension], DataFrame] | None = None,
) -> DataFrame:
    """Build one table. The incident fact gets its dimensions from ``members``, or builds them."""
    if name == DATE_DIM:
        return calendar(extracts.spark)
    cleaned_df = extracts.clean(EXTRACT_BY_TABLE[name])
    if name in INDICATOR_FACTS:
        return build_indicator_fact(name, cleaned_df)
    if name == INCIDENT_FACT:
        dimensions = {} if members else build_incident_dimensions(cleaned_df)
        return add_dimension_keys(
            cleaned_df, members or (lambda dimension: dimensions[dimension.name])
        )
    return (
        CODE_DIMENSION if name == CODE_DIMENSION.name else LOCATION_DIMENSION
    ).build(cleaned_df)


def find_stale_tables(
    extracts: Extracts, warehouse: Warehouse, *names: str
) -> list[str]:
    """Return the named tables that are missing or whose inputs changed since they were built."""
    fingerprints = _stamps(extracts, names)
    return [name for name in names if warehouse.loaded.get(name) != fingerprints[name]]


def open_or_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None
) -> Warehouse:
    """Open the warehouse at ``warehouse_dir`` if given, otherwise build one from the sources."""
    if warehouse_dir is not None:
        return Warehouse.open(spark, warehouse_dir)
    warehouse = resolve_warehouse(spark, None)
    load_tables(Extracts(spark, source_dir), warehouse, *TABLES)
    return warehouse


def _stamps(extracts: Extracts, names: Sequence[str]) -> dict[str, str]:
    sources = {EXTRACT_BY_TABLE[name] for name in names if name != DATE_DIM}
    fingerprints = map_concurrently(extracts.spark, extracts.stamp, sources)
    return {
        name: (
            str(CALENDAR_PERIOD)
            if name == DATE_DIM
            else fingerprints[EXTRACT_BY_TABLE[name]]
        )
        for name in names
    }


def _log_report(title: str, report: DataFrame) -> list[dict[str, Any]]:
    """Collect, log and return a small report with one row per extract or per column."""
    records = [row.asDict() for row in report.collect()]
    for record in records:
        log.info("%s: %s", title, record)
    return records
