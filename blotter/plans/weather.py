"""Jobs that process raw API responses for all weather stations. Each parses every payload once."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    isnotnull,
    isnull,
    lag,
    lit,
    struct,
    when,
)

from blotter.functions.dates import extract_date, period_start
from blotter.functions.units import (
    precipitation_to_inches,
    tenths_celsius_to_fahrenheit,
)
from blotter.operators.joins import lookup_join
from blotter.sources.weather import (
    PAIR_JOIN_KEY,
    PRECIPITATION,
    TEMPERATURE,
    flatten_items,
    parse_responses,
    raw_value_of,
    read_payloads,
    get_valid_readings,
)
from blotter.storage.scratch import new_folder, stage
from blotter.storage.tables import TableFolder

OBSERVATIONS = "weather_observations"
READINGS = "readings"
BAD_ITEMS = "quarantined_items"
BAD_PAYLOADS = "quarantined_payloads"


def ingest_weather_observations(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten responses into typed readings and write them, quarantining bad items and payloads.

    A single write replaces the three partitions of ``weather_observations``: ``shelf=readings``,
    ``shelf=quarantined_items`` and ``shelf=quarantined_payloads``, which retains the raw text.
    Returns the stored items from the first two.
    """
    no_items = isnull("item_no")
    status = (
        when(no_items, "no_items")
        .when(isnull("observed_at"), "bad_date")
        .when(isnull("raw_value"), "no_value")
        .otherwise("ok")
    )
    partition_value = (
        when(no_items, BAD_PAYLOADS).when(status == "ok", READINGS).otherwise(BAD_ITEMS)
    )
    items = flatten_items(read_payloads(spark, source_dir)).select(
        "payload_id",
        "item_no",
        "station_id",
        "datatype",
        "observed_at",
        "raw_value",
        status.alias("status"),
        when(no_items, col("payload")).alias("payload"),
        partition_value.alias("shelf"),
    )
    folder = TableFolder(spark, out_dir or new_folder(spark, "weather"))
    observations = folder.overwrite(OBSERVATIONS, items, partition_by="shelf")
    return observations.filter(col("shelf") != BAD_PAYLOADS).drop("payload", "shelf")


def audit_weather_payloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each raw response and flag requests that have no successful response yet.

    The status is ``missing``, ``unreadable``, ``service_error``, ``empty``, ``short`` (fewer items
    than declared) or ``ok``. An empty response counts as successful: the station had no readings.
    """
    request_key = ["station_id", "datatype_id", "request_year"]
    item_count = coalesce(array_size("answer.results"), lit(0)).cast("long")
    declared_count = col("answer.metadata.resultset.count")
    status = (
        when(isnull("payload"), "missing")
        .when(isnull("answer"), "unreadable")
        .when(isnotnull("answer.message"), "service_error")
        .when(item_count == 0, "empty")
        .when(declared_count > item_count, "short")
        .otherwise("ok")
    )
    audited = stage(
        parse_responses(read_payloads(spark, source_dir)).select(
            "payload_id",
            *request_key,
            item_count.alias("item_count"),
            declared_count.alias("declared_count"),
            status.alias("status"),
        )
    )
    failed_requests = (
        audited.groupBy(*request_key)
        .agg(bool_and(~col("status").isin("ok", "empty")).alias("needs_refetch"))
        .filter("needs_refetch")
    )
    return lookup_join(audited, failed_requests, request_key, ["payload_id"]).fillna(
        False, "needs_refetch"
    )


def all_station_daily_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per station and day, using the most recently fetched readings.

    A day requires both temperature and precipitation. Failed fetches and missing values do not
    overwrite earlier readings.
    """

    def get_latest_value(datatype: str) -> Column:
        versioned_value = struct("fetched_at", "payload_id", "item_no", "raw_value")
        return F.max(when(col("datatype") == datatype, versioned_value))["raw_value"]

    return (
        get_valid_readings(read_payloads(spark, source_dir))
        .groupBy("station_id", extract_date("observed_at").alias("reading_date"))
        .agg(
            tenths_celsius_to_fahrenheit(get_latest_value(TEMPERATURE)).alias("temp"),
            precipitation_to_inches(get_latest_value(PRECIPITATION)).alias("prcp"),
            (count("*") - 2).alias("superseded_readings"),
        )
        .dropna()
    )


def weather_monthly_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly summary statistics over each station's temperature/precipitation pairs.

    Duplicate readings would fan out a join. Instead of materializing the pairs, each reading is
    weighted by the number of readings of the other type at the same timestamp.
    """
    precipitation = raw_value_of(PRECIPITATION)
    reading_stats = (
        get_valid_readings(read_payloads(spark, source_dir))
        .groupBy(*PAIR_JOIN_KEY, raw_value_of(TEMPERATURE).alias("reading"))
        .agg(
            count("*").alias("copies"),
            count(precipitation).alias("rain_count"),
            F.sum(precipitation).alias("rain_sum"),
            F.max(precipitation).alias("rain_max"),
        )
        .withColumn("month_start", period_start("observed_at", "month"))
    )
    group_columns = ["station_id", "month_start"]
    # One row holds a timestamp's precipitation stats; the window copies them to its temperature rows.
    timestamp_window = Window.partitionBy(*group_columns, "observed_at")
    precipitation_stats = {
        name: F.max(name).over(timestamp_window)
        for name in ("rain_count", "rain_sum", "rain_max")
    }
    pair_count = col("copies") * col("rain_count")
    temp = tenths_celsius_to_fahrenheit("reading")
    return (
        reading_stats.repartition(*group_columns)
        .withColumns(precipitation_stats)
        .filter(isnotnull("reading") & (pair_count > 0))
        .groupBy(*group_columns)
        .agg(
            F.sum(pair_count).alias("temp_count"),
            count_distinct("reading").alias("distinct_temps"),
            (F.sum(temp * pair_count) / F.sum(pair_count)).alias("avg_temp"),
            F.min(temp).alias("min_temp"),
            F.max(temp).alias("max_temp"),
            precipitation_to_inches(F.sum(col("rain_sum") * col("copies"))).alias(
                "sum_prcp"
            ),
            precipitation_to_inches(F.max("rain_max")).alias("max_prcp"),
        )
    )


def weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each station's gaps: runs of days missing one or both readings between complete days.

    These days are excluded from the daily weather. The counts of days with only one reading type
    show which request to retry.
    """
    daily_coverage = (
        get_valid_readings(read_payloads(spark, source_dir))
        .groupBy("station_id", extract_date("observed_at").alias("day"))
        .agg(
            bool_or(col("datatype") == TEMPERATURE).alias("tobs"),
            bool_or(col("datatype") == PRECIPITATION).alias("prcp"),
        )
    )
    # There is now one row per station and day. The difference in running totals between
    # consecutive complete days gives the counts for each gap.
    station_window = Window.partitionBy("station_id").orderBy("day")
    complete_days = daily_coverage.withColumns(
        {
            "tobs_only": count_if(~col("prcp")).over(station_window),
            "prcp_only": count_if(~col("tobs")).over(station_window),
        }
    ).filter(col("tobs") & col("prcp"))
    previous_day = lag("day").over(station_window)
    return complete_days.select(
        "station_id",
        date_add(previous_day, 1).alias("gap_start"),
        date_sub("day", 1).alias("gap_end"),
        (datediff("day", previous_day) - 1).cast("long").alias("gap_days"),
        *(
            (col(name) - lag(name).over(station_window)).alias(f"{name}_days")
            for name in ("tobs_only", "prcp_only")
        ),
    ).filter(col("gap_days") > 0)
