"""Column selection, period filters and cleaning rules for reported incidents."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from blotter.functions.columns import ColumnOrName
from blotter.functions.dates import in_half_open_range
from blotter.functions.geo import is_finite_point
from blotter.operators.cleaning import drop_incomplete
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.sources.landing import read_source
from blotter.storage.scratch import stage

log = logging.getLogger(__name__)

CODE_COLUMNS = ("fbi_code", "primary_type")
LOCATION_COLUMNS = (
    "location_description",
    "community_area",
    "district",
    "ward",
    "beat",
    "block",
    "latitude",
    "longitude",
    "x_coordinate",
    "y_coordinate",
)
EXTRACTED_COLUMNS = (
    "arrest",
    "domestic",
    "description",
    "primary_type",
    "fbi_code",
    *LOCATION_COLUMNS,
    "occurred_at",
)
# High-cardinality columns: incidents rarely match on both unless they are duplicates.
SELECTIVE_COLUMNS = ("occurred_at", "x_coordinate")


def filter_by_period(
    incidents: DataFrame, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Filter incidents to ``period``, using the raw timestamp to allow predicate pushdown."""
    return incidents.filter(in_half_open_range("occurred_at", period.start, period.end))


def extract_incident_columns(
    incidents: DataFrame,
    start: datetime = WAREHOUSE_PERIOD.start,
    end: datetime = WAREHOUSE_PERIOD.end,
) -> DataFrame:
    """Select the 16 warehouse columns, unmodified, for incidents in ``[start, end)``."""
    return incidents.filter(in_half_open_range("occurred_at", start, end)).select(
        *EXTRACTED_COLUMNS
    )


def filter_clean_incidents(incidents: DataFrame) -> DataFrame:
    """Return incidents in the warehouse period with all 16 required values, keeping every column.

    Duplicate rows are kept because they may be separate incidents. Value ranges are not validated.
    """
    return drop_incomplete(filter_by_period(incidents), EXTRACTED_COLUMNS)


def read_clean_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_clean_incidents(read_source(spark, source_dir, "incidents"))


def read_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read clean incidents with positive projected ``x`` and ``y`` coordinates.

    Points at the origin are excluded because they represent addresses that failed geocoding.
    """
    incidents = read_clean_incidents(spark, source_dir)
    points = incidents.withColumnsRenamed({"x_coordinate": "x", "y_coordinate": "y"})
    return points.filter((col("x") > 0) & (col("y") > 0))


def aggregate_points(
    points: DataFrame, keys: Sequence[ColumnOrName], *aggregations: Column
) -> DataFrame:
    """Aggregate points into a staged table.

    Points with infinite coordinates cannot be binned or averaged, and are dropped with a warning.
    """
    is_finite = is_finite_point("x", "y")
    flagged = points.withColumns(
        {"_finite": is_finite, **{axis: when(is_finite, col(axis)) for axis in "xy"}}
    )
    aggregated = stage(
        flagged.groupBy("_finite", *keys).agg(
            count("*").alias("_points"), *aggregations
        )
    )
    if (
        infinite_count := aggregated.filter("NOT _finite")
        .agg(F.sum("_points"))
        .first()[0]
    ):
        log.warning(
            "%d incidents have an infinite coordinate and are not on the map",
            infinite_count,
        )
    return aggregated.filter("_finite").drop("_finite", "_points")
