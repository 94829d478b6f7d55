"""Aggregates for the incident map and data quality checks on its points."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    size,
    split,
    sqrt,
    struct,
    when,
)

from blotter.functions.dates import extract_year
from blotter.functions.geo import (
    mercator_x,
    mercator_y,
    squared_distance,
    tile_x,
    tile_y,
)
from blotter.functions.measures import arrest_count_aggs, sum_counts
from blotter.operators.distribution import Distribution
from blotter.operators.joins import lookup_join
from blotter.operators.sketches import build_distinct_sketches, find_frequent_items
from blotter.period import Period
from blotter.plans.kpis import MAP_PERIOD, MAP_POINT_COLUMNS, kpi_location_counts
from blotter.sources.incidents import LOCATION_COLUMNS, read_clean_incidents
from blotter.storage.scratch import new_folder, stage
from blotter.storage.tables import TableFolder

# Default map bounding box in Web Mercator metres: (west, east, south, north).
VIEWPORT = (
    -9755575.2261185329,
    -9753875.1307578292,
    5142500.6081899423,
    5143839.1758383997,
)
THREE_MILES_IN_FEET = 15840.0


def map_district_viewport(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    district: float = 1.0,
    period: Period = MAP_PERIOD,
    viewport: tuple[float, ...] = VIEWPORT,
) -> DataFrame:
    """Return one district's map points that fall within the viewport.

    Both filters are on grouping keys, so Spark pushes them down below the aggregation.
    """
    west, east, south, north = viewport
    x = mercator_x("longitude")
    y = mercator_y("latitude")
    points = kpi_location_counts(spark, source_dir, warehouse_dir, period)
    is_visible = (
        (col("district") == district) & x.between(west, east) & y.between(south, north)
    )
    return points.filter(is_visible).select(
        *MAP_POINT_COLUMNS,
        x.alias("mercator_x"),
        y.alias("mercator_y"),
        *points.drop(*MAP_POINT_COLUMNS).columns,
    )


def map_tile_counts(
    spark: SparkSession, source_dir: str, zooms: tuple[int, ...] = (10, 12, 14, 16)
) -> DataFrame:
    """Count incidents per year and map tile at each zoom level, for drawing a bubble map.

    Incidents are aggregated once at the maximum zoom, then rolled up by halving the tile
    coordinates for each lower level.
    """
    max_zoom = max(zooms)
    coord_columns = ("latitude", "longitude")
    max_zoom_counts = (
        read_clean_incidents(spark, source_dir)
        .filter((F.abs("latitude") < 85) & (F.abs("longitude") < 180))
        .groupBy(
            tile_x("longitude", max_zoom).alias("x"),
            tile_y("latitude", max_zoom).alias("y"),
            extract_year("occurred_at").alias("year"),
        )
        .agg(*arrest_count_aggs(), *sum_counts(*coord_columns))
    )
    tile_keys = (
        expr(f"shiftright({axis}, {max_zoom} - zoom) AS tile_{axis}") for axis in "xy"
    )
    return (
        max_zoom_counts.withColumn("zoom", explode(lit(sorted(set(zooms)))))
        .groupBy(col("zoom").cast("long").alias("zoom"), *tile_keys, "year")
        .agg(*sum_counts("incident_count", "arrest_count", *coord_columns))
        .withColumns(
            {f"avg_{name}": col(name) / col("incident_count") for name in coord_columns}
        )
        .drop(*coord_columns)
    )


def area_centroids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the centroid of each community area's distinct locations, unweighted by incidents."""
    locations = (
        read_clean_incidents(spark, source_dir).groupBy(*LOCATION_COLUMNS).count()
    )
    return locations.groupBy("community_area").agg(
        count("*").alias("location_count"),
        F.sum("count").alias("incident_count"),
        avg("latitude").alias("avg_latitude"),
        avg("longitude").alias("avg_longitude"),
    )


def map_point_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find points assigned to multiple districts, beats, wards or community areas.

    The map shows only one of these values. ``usual_beat`` is the beat with the most incidents at
    the point, for comparison with ``max_beat``, which the map displays.
    """
    point_keys = ["latitude", "longitude"]
    area_columns = {
        "district": "district",
        "beat": "beat",
        "ward": "ward",
        "area": "community_area",
    }
    # Pre-aggregate to one row per point and combination of area codes to avoid skew.
    assignments = (
        read_clean_incidents(spark, source_dir)
        .groupBy(*LOCATION_COLUMNS)
        .count()
        .groupBy(*point_keys, *area_columns.values())
        .agg(F.sum("count").alias("incident_count"), count("*").alias("location_count"))
    )
    beat_total = F.sum("incident_count").over(Window.partitionBy(*point_keys, "beat"))
    return (
        assignments.withColumn(
            "bookings", count("*").over(Window.partitionBy(*point_keys))
        )
        .filter(col("bookings") > 1)
        .withColumn("in_beat", beat_total)
        .groupBy(*point_keys)
        .agg(
            *sum_counts("incident_count", "location_count"),
            *(
                size(collect_set(column)).cast("long").alias(f"{area_type}_count")
                for area_type, column in area_columns.items()
            ),
            F.max("beat").alias("max_beat"),
            F.max(struct("in_beat", "beat"))["beat"].alias("usual_beat"),
        )
    )


def find_coordinate_outliers(
    spark: SparkSession, source_dir: str, max_distance_feet: float = THREE_MILES_IN_FEET
) -> DataFrame:
    """Find incidents geocoded more than ``max_distance_feet`` from their beat's median point.

    These outliers pass cleaning and distort the map. The median is exact and, unlike the mean,
    robust to outliers.
    """
    incidents = read_clean_incidents(spark, source_dir).select(
        "unique_key", "beat", "x_coordinate", "y_coordinate"
    )
    axes = ["x_coordinate", "y_coordinate"]
    coordinates = incidents.unpivot("beat", axes, "axis", "value")
    centres = (
        Distribution(
            coordinates.groupBy("beat", "axis", "value").count(), by=["beat", "axis"]
        )
        .quantiles({"median": 0.5})
        .groupBy("beat")
        .agg(*(F.max(when(col("axis") == axis, col("median"))) for axis in axes))
        .toDF("beat", "centre_x", "centre_y")
    )
    offsets = (col(f"{axis}_coordinate") - col(f"centre_{axis}") for axis in "xy")
    return (
        lookup_join(incidents, stage(centres), ["beat"], spread_by=["unique_key"])
        .withColumn("distance_feet", sqrt(squared_distance(*offsets)))
        .filter(col("distance_feet") > max_distance_feet)
    )


def distinct_locations_approx(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct location counts per district and year, with subtotals and a grand total.

    One HyperLogLog sketch per district and year is written to ``out_dir``. Totals merge these
    sketches, which avoids double-counting locations across years and rescanning the incidents.
    """
    incidents = read_clean_incidents(spark, source_dir).withColumn(
        "year", extract_year("occurred_at")
    )
    sketches = build_distinct_sketches(
        incidents, ["district", "year"], LOCATION_COLUMNS
    )
    folder = TableFolder(spark, out_dir or new_folder(spark, "sketches"))
    return (
        folder.overwrite("location_sketches", sketches)
        .cube("district", "year")
        .agg(
            F.sum("count").alias("incident_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("location_estimate"),
        )
    )


def busiest_points_approx(
    spark: SparkSession,
    source_dir: str,
    sure_share: float = 0.001,
    floor_share: float = 0.0005,
    error_share: float = 0.0005,
) -> DataFrame:
    """Find heavy-hitter points, such as default addresses, using approximate incident counts.

    Points with at least ``sure_share`` of all incidents are always included, and points below
    ``floor_share`` are always excluded.
    """
    # Doubles round-trip through strings exactly; adding 0.0 normalises -0.0 to 0.0.
    point_key = concat_ws(" ", col("latitude") + 0.0, col("longitude") + 0.0)
    incidents = read_clean_incidents(spark, source_dir)
    coordinates = split("item", " ").cast("array<double>")
    return find_frequent_items(
        incidents, point_key, sure_share, floor_share, error_share
    ).select(
        coordinates[0].alias("latitude"),
        coordinates[1].alias("longitude"),
        col("estimate").alias("count_estimate"),
        col("total").alias("total_incidents"),
    )
