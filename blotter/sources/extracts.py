"""The four source extracts used to build a city's warehouse."""

from copy import copy
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from blotter.frames import require_rows, union_with_label
from blotter.functions.dates import timestamp_ntz_literal
from blotter.operators.cleaning import cleaning_report, drop_incomplete
from blotter.operators.profiling import profile_tables
from blotter.session import map_concurrently
from blotter.sources.graduation import CITY_SHEET, graduation_extract
from blotter.sources.incidents import (
    SELECTIVE_COLUMNS,
    extract_incident_columns,
    filter_clean_incidents,
)
from blotter.sources.labor import CITY_SERIES, unemployment_extract
from blotter.sources.landing import read_source, source_path
from blotter.sources.weather import (
    CITY_STATION,
    read_payloads,
    extract_weather_readings,
)
from blotter.storage.files import SharedPath
from blotter.storage.scratch import stage

LANDED_TABLES = {
    "incidents": "incidents",
    "graduation": "graduation_sheets",
    "unemployment": "labor_series",
    "weather": "weather_payloads",
}
# Indicator duplicates are detected by time key. Incidents have no key, so full rows are compared.
TIME_KEYS = {
    "graduation": ["year"],
    "unemployment": ["month_start"],
    "weather": ["reading_date"],
}
EXTRACTS = tuple(LANDED_TABLES)
INDICATORS = tuple(TIME_KEYS)


@dataclass(frozen=True)
class CityConfig:
    """A city's weather station, labor series, graduation sheet and precipitation unit."""

    station_id: str = CITY_STATION
    series_id: str = CITY_SERIES
    sheet_id: str = CITY_SHEET
    prcp_unit: str = "mm"


class Extracts:
    """Lazily loaded extracts from a source directory, accessed by name.

    If ``published_before`` is set, only incidents published before that time are included.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        city: CityConfig = CityConfig(),
        published_before: datetime | None = None,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.city = city
        self.published_before = published_before
        self._opened: dict[str, DataFrame] = {}
        self._stamps: dict[str, str] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._extract(name)
        return self._opened[name]

    def clean(self, name: str) -> DataFrame:
        """Return an extract's complete rows. Incidents retain ``unique_key`` for ordering."""
        return (
            filter_clean_incidents(self._incidents)
            if name == "incidents"
            else drop_incomplete(self[name])
        )

    def staged(self, *names: str) -> "Extracts":
        """Return a copy with the named extracts staged for reuse within a job.

        Staging is worthwhile for indicators, which are small subsets of large source tables.
        """
        staged_extracts = copy(self)
        staged_extracts._opened = self._opened | map_concurrently(
            self.spark, lambda name: stage(self[name]), names
        )
        return staged_extracts

    def require_rows(self) -> None:
        """Fail if any of the four extracts is empty."""
        map_concurrently(
            self.spark, lambda name: require_rows(self[name], name), EXTRACTS
        )

    def profile(self, *names: str) -> DataFrame:
        """Profile the value columns of the named extracts, excluding time keys."""

        def drop_time_keys(name: str) -> DataFrame:
            return self[name].drop(*TIME_KEYS.get(name, ()))

        return profile_tables(map_concurrently(self.spark, drop_time_keys, names))

    def cleaning_report(self, *names: str) -> DataFrame:
        """Report the rows dropped by cleaning and the remaining duplicates for each extract."""

        def build_report(name: str) -> DataFrame:
            return cleaning_report(
                self[name], TIME_KEYS.get(name), screen_by=SELECTIVE_COLUMNS
            )

        return union_with_label(
            map_concurrently(self.spark, build_report, names), "source_name"
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint of an extract's input, cached on the first call.

        Call before reading the extract, so a file arriving in between is later seen as a change.
        """
        if name not in self._stamps:
            path = SharedPath(
                self.spark, source_path(self.source_dir, LANDED_TABLES[name])
            )
            filter_config = self.published_before if name == "incidents" else self.city
            self._stamps[name] = f"{path.stamp()}; {filter_config}"
        return self._stamps[name]

    @cached_property
    def _incidents(self) -> DataFrame:
        incidents = read_source(self.spark, self.source_dir, "incidents")
        if self.published_before is None:
            return incidents
        return incidents.filter(
            col("updated_on") < timestamp_ntz_literal(self.published_before)
        )

    def _extract(self, name: str) -> DataFrame:
        if name == "incidents":
            return extract_incident_columns(self._incidents)
        if name == "weather":
            payloads = read_payloads(self.spark, self.source_dir, self.city.station_id)
            return extract_weather_readings(payloads, prcp_unit=self.city.prcp_unit)
        source_df = read_source(self.spark, self.source_dir, LANDED_TABLES[name])
        if name == "graduation":
            return graduation_extract(source_df, self.city.sheet_id)
        return unemployment_extract(source_df, self.city.series_id)
