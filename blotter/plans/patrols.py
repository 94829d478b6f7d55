"""Spatial clustering of incidents for patrol planning, using planar coordinates in feet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, lit, unix_date

from blotter.frames import full_outer_join_all
from blotter.functions.dates import extract_date
from blotter.functions.geo import grid_cell_index
from blotter.operators.joins import lookup_join
from blotter.operators.kmeans import (
    assign_to_centres,
    fit_centres,
    compute_weighted_centres,
)
from blotter.operators.proximity import count_recent_neighbours
from blotter.operators.regions import label_regions
from blotter.sources.incidents import read_points, aggregate_points
from blotter.storage.scratch import stage, stage_result


def near_repeat_counts(
    spark: SparkSession, source_dir: str, radius_feet: float = 500.0, days: int = 7
) -> DataFrame:
    """For each incident, count the incidents within ``radius_feet`` in the preceding ``days``.

    High counts indicate a near-repeat pattern. Same-day incidents are excluded.
    ``same_point_count`` distinguishes repeats at the same address from nearby ones. Incidents with
    an infinite coordinate have no neighbours.
    """
    epoch_day = unix_date(extract_date("occurred_at")).alias("day")
    events = read_points(spark, source_dir).select("unique_key", "x", "y", epoch_day)
    return count_recent_neighbours(events, "unique_key", radius_feet, days)


def hotspot_regions(
    spark: SparkSession, source_dir: str, cell_feet: float = 500.0
) -> DataFrame:
    """Find connected regions of grid cells with at least the mean incident count.

    Regions can cross district boundaries. Returns one row per dense cell, with its region's id
    (the region's minimum cell coordinates), cell count and incident count.
    """
    cell_keys = [
        grid_cell_index(axis, cell_feet).alias(f"cell_{axis}") for axis in "xy"
    ]
    cells = aggregate_points(
        read_points(spark, source_dir), cell_keys, count("*").alias("incident_count")
    )
    mean_count = cells.agg(avg("incident_count")).first()[0]
    labelled_cells = stage(
        label_regions(cells.filter(col("incident_count") >= lit(mean_count)))
    )
    region_keys = ["region_x", "region_y"]
    region_sizes = labelled_cells.groupBy(*region_keys).agg(
        count("*").alias("region_cells"),
        F.sum("incident_count").alias("region_incidents"),
    )
    return lookup_join(
        labelled_cells, region_sizes, region_keys, spread_by=["cell_x", "cell_y"]
    )


def patrol_centres(
    spark: SparkSession, source_dir: str, iterations: int = 10
) -> DataFrame:
    """Fit one patrol centre per district with k-means and report its workload.

    Each centre is initialised at the centroid of a district's incidents and keeps that district as
    its id.
    """
    weight = count("*").alias("weight")

    def build_report() -> DataFrame:
        points = aggregate_points(
            read_points(spark, source_dir), ["district", "x", "y"], weight
        )
        centres = fit_centres(
            points, stage(compute_weighted_centres(points, "district")), iterations
        )
        cluster_stats = (
            assign_to_centres(points, centres, centres.count())
            .groupBy("centre")
            .agg(
                F.sum("weight").alias("incident_count"),
                expr("sum(distance * weight) / sum(weight) AS mean_distance_feet"),
            )
        )
        centre_coords = centres.selectExpr("centre", "x AS centre_x", "y AS centre_y")
        return full_outer_join_all([centre_coords, cluster_stats], ["centre"]).fillna(
            0, "incident_count"
        )

    return stage_result(build_report).withColumnRenamed("centre", "start_district")
