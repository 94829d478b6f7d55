"""The four fact tables, built from cleaned extracts and sharing the date key ``date_id``."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from blotter.frames import union_with_label
from blotter.functions.dates import date_key
from blotter.operators.timeseries import expand_to_days
from blotter.period import CALENDAR_PERIOD
from blotter.session import map_concurrently
from blotter.warehouse.dimensions import INCIDENT_DIMENSIONS, Dimension, KeyIndex
from blotter.warehouse.schema import COLUMNS, FACTS, UNEMPLOYMENT_FACT, WEATHER_FACT

FACT_UNION_COLUMNS = (
    "date_id",
    "unemployment_rate",
    "location_id",
    "code_id",
    "arrest",
    "domestic",
    "description",
    "grad_rate",
    "temp",
    "prcp",
    "table_name",
)


def add_dimension_keys(
    incidents_df: DataFrame, get_members: Callable[[Dimension], DataFrame]
) -> DataFrame:
    """Replace the offence and location columns with surrogate ids, and add ``date_id``.

    ``get_members`` returns a dimension's rows and is called concurrently for both dimensions.
    """

    def build_key_index(dimension: Dimension) -> KeyIndex:
        return KeyIndex(dimension, get_members(dimension))

    for index in map_concurrently(
        incidents_df.sparkSession, build_key_index, INCIDENT_DIMENSIONS
    ).values():
        incidents_df = index.swap_key(incidents_df)
    return incidents_df.withColumn("date_id", date_key("occurred_at"))


def to_daily_grain(fact_name: str, extract_df: DataFrame) -> DataFrame:
    """Key a cleaned indicator by ``full_date``, repeating monthly and yearly rates for each day."""
    if fact_name == WEATHER_FACT:
        return extract_df.withColumnRenamed("reading_date", "full_date")
    if fact_name == UNEMPLOYMENT_FACT:
        return expand_to_days(extract_df, "month_start", "month", CALENDAR_PERIOD).drop(
            "month_start"
        )
    return expand_to_days(
        extract_df, expr("make_date(year, 1, 1)"), "year", CALENDAR_PERIOD
    ).drop("year")


def build_indicator_fact(fact_name: str, extract_df: DataFrame) -> DataFrame:
    daily_df = to_daily_grain(fact_name, extract_df)
    return daily_df.withColumn("date_id", date_key("full_date")).drop("full_date")


def union_facts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union all fact tables. Facts of different grains are never joined to each other."""
    facts = {name: tables[name].select(*COLUMNS[name]) for name in FACTS}
    return union_with_label(facts, "table_name").select(*FACT_UNION_COLUMNS)
