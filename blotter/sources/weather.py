"""Parse the weather service's JSON responses and pair temperature and precipitation readings."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_json,
    get,
    greatest,
    isnotnull,
    lit,
    nanvl,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from blotter.frames import repartition_if_few_files
from blotter.functions.columns import with_pushdown_barrier
from blotter.functions.dates import extract_date, in_half_open_range
from blotter.functions.text import parse_iso_timestamp
from blotter.functions.units import (
    precipitation_to_inches,
    tenths_celsius_to_fahrenheit,
)
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.sources.landing import read_source

CITY_STATION = "WX0000001"
# The service's datatype codes for observed temperature and precipitation.
TEMPERATURE, PRECIPITATION = "TOBS", "PRCP"
PAIR_JOIN_KEY = ("station_id", "observed_at")
# Maximum number of readings of each type that one task pairs at a time.
PAIR_TILE_SIZE = 256

_ITEM_SCHEMA = "struct<date string, datatype string, value double>"
_METADATA_SCHEMA = "struct<resultset struct<count bigint>>"
_RESPONSE_SCHEMA = (
    f"metadata {_METADATA_SCHEMA}, message string, results array<{_ITEM_SCHEMA}>"
)
# Randomized so that it cannot collide with a JSON key in any payload.
_SENTINEL = f"mark_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def read_payloads(
    spark: SparkSession, source_dir: str, station_id: str | None = None
) -> DataFrame:
    """Read the raw weather payloads, optionally filtered to one station."""
    payloads = read_source(spark, source_dir, "weather_payloads")
    if station_id is None:
        return repartition_if_few_files(payloads, "payload_id")
    return payloads.filter(col("station_id") == station_id)


def parse_responses(payloads: DataFrame) -> DataFrame:
    """Parse each payload into ``answer``, or null if it is not exactly one complete JSON object.

    Most payloads need only one parse. Valid JSON with a type mismatch falls back to
    field-by-field parsing, so that one malformed item does not invalidate the others.
    """
    parsed = payloads.withColumn("_typed", _parse_complete_json(_RESPONSE_SCHEMA))
    response = coalesce(_accepted(col("_typed")), _parse_by_field())
    return parsed.withColumn("answer", response).drop("_typed")


def _parse_complete_json(fields: str) -> Column:
    """Parse a payload wrapped in an array, with a sentinel as the second element.

    ``from_json`` ignores text after the first value. Finding the sentinel in the second position
    confirms that the payload was exactly one value.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL}":['), "payload", lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    schema = (
        f"{_SENTINEL} array<struct<{fields}, {_SENTINEL} boolean>>, rejected string"
    )
    return from_json(wrapped, schema, _STRICT_JSON_OPTIONS)


def _accepted(parsed: Column) -> Column:
    response, sentinel = (get(parsed[_SENTINEL], index) for index in (0, 1))
    return when(
        sentinel[_SENTINEL] & parsed["rejected"].isNull(),
        response.dropFields(_SENTINEL),
    )


def _parse_by_field() -> Column:
    envelope = _accepted(_parse_complete_json("message string"))
    items = _accepted(_parse_complete_json("results array<string>"))["results"]
    response = struct(
        _accepted(_parse_complete_json(f"metadata {_METADATA_SCHEMA}"))[
            "metadata"
        ].alias("metadata"),
        envelope["message"].alias("message"),
        transform(items, _parse_item).alias("results"),
    )
    return when(envelope.isNotNull(), response)


def _parse_item(text: Column) -> Column:
    """Parse any JSON value into an item struct, accepting quoted numbers as numeric."""
    item = from_json(text, "date string, datatype string, value string")
    return item.withField("value", nanvl(item["value"].try_cast("double"), lit(None)))


def flatten_items(payloads: DataFrame) -> DataFrame:
    """Explode results into one row per item. A payload with no items gets a null ``item_no``."""
    items = parse_responses(payloads).select(
        *payloads.columns, posexplode_outer("answer.results").alias("item_no", "item")
    )
    return items.select(
        *payloads.columns,
        col("item_no").cast("long"),
        "item.datatype",
        with_pushdown_barrier(parse_iso_timestamp(col("item.date"))).alias(
            "observed_at"
        ),
        col("item.value").alias("raw_value"),
    )


def get_readings_in_period(
    payloads: DataFrame, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Return the period's temperature and precipitation readings, including null values."""
    is_supported_type = col("datatype").isin(TEMPERATURE, PRECIPITATION)
    in_period = in_half_open_range("observed_at", period.start, period.end)
    return flatten_items(payloads).filter(is_supported_type & in_period).drop("payload")


def get_valid_readings(
    payloads: DataFrame, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Return the rows of ``get_readings_in_period`` that have a non-null value."""
    return get_readings_in_period(payloads, period).filter(isnotnull("raw_value"))


def raw_value_of(datatype: str) -> Column:
    """Return ``raw_value`` for readings of the given datatype, otherwise null."""
    return when(col("datatype") == datatype, col("raw_value"))


def pair_readings(
    readings: DataFrame, prcp_unit: str = "mm", wanted: Column | None = None
) -> DataFrame:
    """Pair temperature and precipitation readings by station and timestamp.

    As in an inner join, unmatched readings are dropped and duplicates fan out. Skewed keys are
    split into tiles to spread their pairs across tasks. If the ``wanted`` predicate is given, a
    pair is returned only if at least one of its readings satisfies it.
    """
    is_temp, is_prcp = (
        col("datatype") == name for name in (TEMPERATURE, PRECIPITATION)
    )
    key_window = Window.partitionBy(*PAIR_JOIN_KEY)
    row_number = F.row_number().over(key_window.orderBy("datatype", "reading"))

    def assign_tiles(is_axis_type: Column) -> Column:
        """Assign a reading to one tile on its datatype's axis and replicate it along the other."""
        num_tiles = greatest(
            ceil(count_if(is_axis_type).over(key_window) / PAIR_TILE_SIZE), lit(1)
        )
        return when(is_axis_type, array(row_number % num_tiles)).otherwise(
            sequence(lit(0), num_tiles - 1)
        )

    def collect_readings(condition: Column) -> Column:
        return collect_list(when(condition, col("reading")))

    reading = struct(
        "raw_value", lit(True if wanted is None else wanted).alias("wanted")
    )
    return (
        readings.select(*PAIR_JOIN_KEY, "datatype", reading.alias("reading"))
        .withColumns({"row": assign_tiles(is_temp), "column": assign_tiles(is_prcp)})
        .withColumns({axis: explode(axis) for axis in ("row", "column")})
        .repartition(*PAIR_JOIN_KEY, "row", "column")
        .groupBy(*PAIR_JOIN_KEY, "row", "column")
        .agg(
            collect_readings(is_temp).alias("temp"),
            collect_readings(is_prcp).alias("prcp"),
        )
        .withColumns({side: explode(side) for side in ("temp", "prcp")})
        .filter("temp.wanted OR prcp.wanted")
        .select(
            *PAIR_JOIN_KEY,
            tenths_celsius_to_fahrenheit(col("temp.raw_value")).alias("temp"),
            precipitation_to_inches(col("prcp.raw_value"), prcp_unit).alias("prcp"),
        )
    )


def extract_weather_readings(
    payloads: DataFrame, period: Period = WAREHOUSE_PERIOD, prcp_unit: str = "mm"
) -> DataFrame:
    """Extract ``reading_date`` and nullable ``temp`` and ``prcp`` from one station's payloads."""
    pairs = pair_readings(get_readings_in_period(payloads, period), prcp_unit)
    return pairs.select(
        extract_date("observed_at").alias("reading_date"), "temp", "prcp"
    )


def get_max_paired_readings(
    payloads: DataFrame, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Return max ``temp`` and ``prcp`` per station and timestamp with both, avoiding fan-out."""
    max_readings = (
        get_valid_readings(payloads, period)
        .groupBy(*PAIR_JOIN_KEY)
        .agg(
            tenths_celsius_to_fahrenheit(F.max(raw_value_of(TEMPERATURE))).alias(
                "temp"
            ),
            precipitation_to_inches(F.max(raw_value_of(PRECIPITATION))).alias("prcp"),
        )
    )
    return max_readings.dropna().select(
        extract_date("observed_at").alias("full_date"), "temp", "prcp"
    )
