"""Extraction jobs for the four sources. An empty extract indicates a failed delivery and raises."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from blotter.frames import EmptyExtractError, require_rows
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.sources.graduation import CITY_SHEET, graduation_extract
from blotter.sources.incidents import extract_incident_columns
from blotter.sources.labor import CITY_SERIES, unemployment_extract
from blotter.sources.landing import read_source
from blotter.sources.weather import (
    CITY_STATION,
    read_payloads,
    extract_weather_readings,
)
from blotter.storage.scratch import stage

log = logging.getLogger(__name__)


def extract_incidents(
    spark: SparkSession,
    source_dir: str,
    start: datetime = WAREHOUSE_PERIOD.start,
    end: datetime = WAREHOUSE_PERIOD.end,
) -> DataFrame:
    """Extract the sixteen warehouse columns for incidents from ``start`` to ``end`` (exclusive).

    Values, including missing ones, pass through unchanged so that profiling sees the raw data.
    """
    extract = extract_incident_columns(
        read_source(spark, source_dir, "incidents"), start, end
    )
    row_count = extract.count()
    if row_count == 0:
        raise EmptyExtractError("incidents")
    log.info("extracted %d incidents", row_count)
    return extract


def extract_graduation_rates(
    spark: SparkSession, source_dir: str, sheet_id: str = CITY_SHEET
) -> DataFrame:
    """Unpivot the city's wide graduation sheet into one (year, rate) row per column.

    Suppressed or unparseable rates are null. A year that appears in two headers yields two rows.
    """
    sheets = read_source(spark, source_dir, "graduation_sheets")
    return require_rows(stage(graduation_extract(sheets, sheet_id)), "graduation")


def extract_unemployment_rates(
    spark: SparkSession,
    source_dir: str,
    series_id: str = CITY_SERIES,
    period: Period = WAREHOUSE_PERIOD,
) -> DataFrame:
    """Extract the city's monthly unemployment rates, keeping every release for each month.

    Annual figures and malformed periods are skipped. Months with no value are kept as null.
    """
    series = read_source(spark, source_dir, "labor_series")
    return require_rows(unemployment_extract(series, series_id, period), "unemployment")


def extract_daily_weather(
    spark: SparkSession,
    source_dir: str,
    station_id: str = CITY_STATION,
    period: Period = WAREHOUSE_PERIOD,
    prcp_unit: str = "mm",
) -> DataFrame:
    """Extract daily temperature and precipitation from the city station's yearly API responses.

    Returns one row per pair of readings: a day with only one reading type has no rows, and a day
    fetched twice has several. Temperatures are in degrees Fahrenheit.
    """
    payloads = read_payloads(spark, source_dir, station_id)
    return require_rows(
        stage(extract_weather_readings(payloads, period, prcp_unit)), "weather"
    )
