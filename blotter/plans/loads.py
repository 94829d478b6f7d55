"""Jobs for full warehouse builds, single-table loads and post-load validation."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.frames import create_literal_df, require_rows
from blotter.functions.columns import replace_nan_with_null, quoted
from blotter.functions.dates import in_half_open_range
from blotter.period import CALENDAR_PERIOD, Period
from blotter.session import map_concurrently, run_concurrently
from blotter.sources.extracts import EXTRACTS, CityConfig, Extracts
from blotter.sources.graduation import CITY_SHEET
from blotter.sources.incidents import filter_by_period
from blotter.sources.labor import CITY_SERIES
from blotter.sources.landing import read_source
from blotter.sources.weather import CITY_STATION
from blotter.storage.scratch import new_folder, stage, staging_scope
from blotter.storage.tables import TableFolder
from blotter.warehouse import inspection, schema
from blotter.warehouse.build import (
    load_tables,
    open_or_build,
    find_stale_tables,
    run_build,
    resolve_warehouse,
)
from blotter.warehouse.dimensions import Dimension, calendar
from blotter.warehouse.facts import add_dimension_keys
from blotter.warehouse.store import Warehouse

log = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    station_id: str = CITY_STATION,
    series_id: str = CITY_SERIES,
    sheet_id: str = CITY_SHEET,
    prcp_unit: str = "mm",
    database: str | None = None,
) -> DataFrame:
    """Extract, profile and clean the four sources, and overwrite the seven warehouse tables.

    Returns a summary of the stored tables. Rerunning resumes an interrupted build. The station,
    series, sheet and unit are saved with the warehouse for later single-table loads. If
    ``database`` is set, the tables are also registered in the session catalog.
    """
    warehouse = resolve_warehouse(spark, warehouse_dir)
    city_config = CityConfig(station_id, series_id, sheet_id, prcp_unit)
    run_build(Extracts(spark, source_dir, city_config), warehouse)
    if database:
        warehouse.register(database)
    return inspection.summarise_tables(warehouse.tables())


def publish_warehouse_catalog(
    spark: SparkSession,
    source_dir: str,
    database: str = "incident_warehouse",
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Load the seven tables into a catalog database so that analysts can query them by name.

    The database is created at ``warehouse_dir`` if it does not exist. Tables with matching names
    are fully overwritten unless an extract is empty; other tables are untouched. Returns metadata
    for every column, read back through the catalog.
    """
    warehouse = resolve_warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, source_dir, warehouse.city)
    map_concurrently(spark, extracts.stamp, EXTRACTS)
    extracts.require_rows()
    warehouse.vacate(database)
    load_tables(extracts, warehouse, *schema.TABLES)
    warehouse.register(database, replace=True)
    log.info("published all %d tables in %s", len(schema.TABLES), database)
    published_tables = {
        name: spark.table(f"{quoted(database)}.{name}") for name in schema.TABLES
    }
    return stage(inspection.describe_columns(published_tables))


def resume_warehouse_build(
    spark: SparkSession,
    source_dir: str,
    earlier_cutoff: datetime = datetime(2019, 1, 1),
) -> DataFrame:
    """Test recovery by interrupting a rebuild, resuming it and counting orphaned fact rows.

    The rebuild stops after the dimensions are written. This is the worst case, as the old facts
    then reference reassigned surrogate keys. The test runs in its own directory, seeded with the
    incidents published before ``earlier_cutoff``.
    """
    root = new_folder(spark, "recovery-drill")
    initial_extracts = Extracts(spark, source_dir, published_before=earlier_cutoff)
    load_tables(initial_extracts, Warehouse(spark, root), *schema.TABLES)
    initial_counts = inspection.count_table_rows(Warehouse.open(spark, root).tables())

    extracts = Extracts(spark, source_dir)
    run_build(extracts, Warehouse(spark, root), report=False, dimensions_only=True)
    if Warehouse(spark, root).finished:
        raise RuntimeError("the stopped build was not recognised as unfinished")
    rebuilt_tables = run_build(extracts, Warehouse(spark, root), report=False)

    history = [
        {
            "table_name": name,
            "rows_before": row_count,
            "written_on_restart": name in rebuilt_tables,
        }
        for name, row_count in initial_counts.items()
    ]
    history_schema = "table_name string, rows_before bigint, written_on_restart boolean"
    return (
        inspection.count_orphans(Warehouse.open(spark, root).tables())
        .withColumnRenamed("row_count", "rows_after")
        .join(create_literal_df(spark, history, history_schema), "table_name")
        .select(
            "table_name",
            "rows_before",
            "rows_after",
            "orphan_rows",
            "written_on_restart",
        )
    )


def load_date_dim(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = CALENDAR_PERIOD,
) -> DataFrame:
    """Load the date dimension shared by all four facts, with one row per day in the period.

    The number of incidents outside the period is logged and recorded in the warehouse journal.
    """
    warehouse = resolve_warehouse(spark, warehouse_dir)
    date_dim = require_rows(calendar(spark, period), "calendar")
    incidents = read_source(spark, source_dir, "incidents")
    outside_count = incidents.filter(
        ~in_half_open_range("occurred_at", period.start, period.end)
    ).count()
    warehouse.withdraw([schema.DATE_DIM])
    warehouse.write(schema.DATE_DIM, date_dim)
    warehouse.confirm(
        {schema.DATE_DIM: str(period)}, warehouse.city, outside_calendar=outside_count
    )
    level = logging.WARNING if outside_count else logging.INFO
    log.log(level, "%d incidents lie outside the calendar %s", outside_count, period)
    return warehouse.table(schema.DATE_DIM)


def load_crime_code_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the offence dimension, assigning surrogate keys from 1000 in first-seen order.

    The natural key is (code, type), so a code with two types produces two rows.
    """
    return _load_dimension(
        source_dir, resolve_warehouse(spark, warehouse_dir), schema.CODE_DIM
    )


def load_location_dim(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the location dimension, assigning surrogate keys from 1000 in first-seen order.

    Each row is a distinct combination of all ten location columns in the clean incidents.
    """
    return _load_dimension(
        source_dir, resolve_warehouse(spark, warehouse_dir), schema.LOCATION_DIM
    )


def load_crime_incident_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the incident fact, first reloading the offence and location dimensions if stale.

    The fact has one row per clean incident, with foreign keys for date, offence and location.
    """
    warehouse = resolve_warehouse(spark, warehouse_dir)
    extracts = Extracts(spark, source_dir, warehouse.city)
    stale_dimensions = find_stale_tables(
        extracts, warehouse, schema.CODE_DIM, schema.LOCATION_DIM
    )
    return _load_tables(extracts, warehouse, *stale_dimensions, schema.INCIDENT_FACT)


def load_unemployment_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the unemployment fact, expanding each monthly rate to every day of its month.

    The daily grain lets it share the date dimension with the incidents. Rates are not interpolated
    or deduplicated, so a month released twice has two rows per day.
    """
    return _load_indicator(
        source_dir, resolve_warehouse(spark, warehouse_dir), schema.UNEMPLOYMENT_FACT
    )


def load_graduation_rate_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the graduation fact, expanding each yearly rate to every day of its calendar year.

    The daily grain lets it share the date dimension with the incidents. Years without a rate have
    no rows.
    """
    return _load_indicator(
        source_dir, resolve_warehouse(spark, warehouse_dir), schema.GRADUATION_FACT
    )


def load_weather_fact(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the city's weather for days with both temperature and precipitation readings.

    Missing readings are not imputed. Duplicate dates are reported but kept.
    """
    return _load_indicator(
        source_dir, resolve_warehouse(spark, warehouse_dir), schema.WEATHER_FACT
    )


def _load_tables(extracts: Extracts, warehouse: Warehouse, *tables: str) -> DataFrame:
    """Overwrite tables built from a single extract and return the last one.

    Fails rather than overwriting previously loaded tables with an empty extract.
    """
    source = schema.EXTRACT_BY_TABLE[tables[-1]]
    extracts.stamp(source)
    if warehouse.loaded.keys() & tables:
        require_rows(extracts[source], source)
    load_tables(extracts, warehouse, *tables)
    return warehouse.table(tables[-1])


def _load_dimension(source_dir: str, warehouse: Warehouse, table: str) -> DataFrame:
    return _load_tables(
        Extracts(warehouse.spark, source_dir, warehouse.city), warehouse, table
    )


def _load_indicator(source_dir: str, warehouse: Warehouse, table: str) -> DataFrame:
    source = schema.EXTRACT_BY_TABLE[table]
    with staging_scope():
        extracts = Extracts(warehouse.spark, source_dir, warehouse.city)
        extracts.stamp(source)
        extracts = extracts.staged(source)
        load = partial(_load_tables, extracts, warehouse, table)
        fact, report = run_concurrently(
            extracts.spark, load, extracts.cleaning_report(source).first
        )
    log.info("cleaning: %s", report.asDict())
    return fact


def build_natural_order_keys(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign dimension keys to all extracted incidents, including incomplete ones.

    Surrogate keys follow natural key order, so they do not depend on the order in which incidents
    were recorded. Both dimensions are written to ``out_dir``.
    """
    incidents = replace_nan_with_null(
        filter_by_period(read_source(spark, source_dir, "incidents"))
    )
    folder = TableFolder(spark, out_dir or new_folder(spark, "natural-keys"))

    def build_and_write_dimension(dimension: Dimension) -> DataFrame:
        members = dimension.build_in_key_order(incidents)
        folder.overwrite(dimension.name, members.select(dimension.columns))
        return members

    return add_dimension_keys(incidents, build_and_write_dimension).select(
        "unique_key", "location_id", "code_id"
    )


def warehouse_preview(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    rows: int = 5,
) -> DataFrame:
    """Return the first rows of each warehouse table in a deterministic order.

    Useful for spot-checking a build. Each row contains its keys and all its columns as JSON.
    """
    return inspection.preview_tables(
        open_or_build(spark, source_dir, warehouse_dir).tables(), rows
    )


def audit_warehouse_integrity(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Check the stored tables for key uniqueness, referential integrity and indicator coverage.

    The reporting model assumes all three. Returns one row per check with its failures. Failed
    checks do not fail the job.
    """
    return inspection.audit_integrity(
        open_or_build(spark, source_dir, warehouse_dir).tables()
    )


def calendar_coverage(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count each fact's rows per calendar day to locate gaps and duplicates found by an audit."""
    tables = open_or_build(spark, source_dir, warehouse_dir).tables()
    row_counts = inspection.count_rows_by_key(tables, "date_id").select(
        "date_id", *(col(fact).alias(f"{fact}_rows") for fact in schema.FACTS)
    )
    return tables[schema.DATE_DIM].join(row_counts, "date_id")
