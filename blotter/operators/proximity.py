"""Count the recent events near each event, without materialising event pairs.

Events with the same point and day are first aggregated into a weighted site. Sites are then
shuffled into space-time buckets, and replicated to the neighbouring buckets within range. A skewed
bucket is split into spatially compact patches, so that every task has a bounded number of sites.
A patch that lies entirely within the radius of another is counted from its daily totals, and only
patches on the boundary are compared site by site.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    struct,
)

from blotter.frames import stack
from blotter.functions.geo import grid_cell_index, is_finite_point, squared_distance
from blotter.functions.measures import sum_counts
from blotter.operators.joins import broadcast_if_small, lookup_join, salted_join
from blotter.operators.kernels import count_neighbours
from blotter.operators.numbering import add_sequential_ids
from blotter.storage.scratch import stage

SITES_PER_BUCKET = 40_000
# A bucket is split when it exceeds the target number of sites by this factor.
BUCKET_SKEW_FACTOR = 10
# Bounds on a bucket's side length, in radii. Narrower buckets would replicate sites too often.
MIN_SIDE, MAX_SIDE = 4, 1024
# Patches follow a Z-order curve through a grid with this many cells per radius and bits per axis.
CURVE_CELLS, CURVE_BITS = 1024, 22

_SITE_COLUMNS = ["x", "y", "day"]
_BUCKET_COLUMNS = ["bucket_x", "bucket_y", "bucket_day"]
_COUNT_COLUMNS = ["near_count", "same_point_count"]
_RESULT_SCHEMA = "x double, y double, day int, near_count long, same_point_count long"


def count_recent_neighbours(
    events: DataFrame,
    id_column: str,
    radius: float,
    days: int,
    bucket_size: int = SITES_PER_BUCKET,
) -> DataFrame:
    """For each event at ``x``, ``y`` on the integer ``day``, count the recent events near it.

    ``near_count`` counts events within ``radius`` and 1 to ``days`` days earlier, and
    ``same_point_count`` the subset with identical coordinates. Non-finite points get counts of 0.
    """
    if radius < 0 or days < 1:
        raise ValueError("the radius must not be negative, and days must be at least 1")
    events = stage(events)
    sites = stage(
        events.filter(is_finite_point("x", "y")).groupBy(*_SITE_COLUMNS).count()
    )
    replicas = _replicate_to_buckets(sites, radius, days, bucket_size)
    site_counts = replicas.groupBy(*_BUCKET_COLUMNS).agg(count("*").alias("sites"))
    skewed_buckets = stage(
        site_counts.filter(col("sites") > BUCKET_SKEW_FACTOR * bucket_size)
    )

    def count_in_bucket(bucket: pa.Table) -> pa.Table:
        return count_neighbours(bucket, radius, days)

    if skewed_buckets.isEmpty():
        counts = replicas.groupBy(*_BUCKET_COLUMNS).applyInArrow(
            count_in_bucket, _RESULT_SCHEMA
        )
    else:
        flagged = lookup_join(
            replicas, skewed_buckets, _BUCKET_COLUMNS, spread_by=_SITE_COLUMNS
        )
        unskewed_counts = (
            flagged.filter("sites IS NULL")
            .groupBy(*_BUCKET_COLUMNS)
            .applyInArrow(count_in_bucket, _RESULT_SCHEMA)
        )
        patches = _assign_patches(
            flagged.filter("sites IS NOT NULL"),
            radius,
            BUCKET_SKEW_FACTOR * bucket_size,
        )
        partial_counts = stack(
            [
                unskewed_counts,
                *_count_in_patches(patches, radius, days, count_in_bucket),
            ]
        )
        counts = partial_counts.groupBy(*_SITE_COLUMNS).agg(
            *sum_counts(*_COUNT_COLUMNS)
        )
    events_with_counts = salted_join(
        events, counts, _SITE_COLUMNS, [id_column], key_counts=sites
    )
    return events_with_counts.select(id_column, *_COUNT_COLUMNS).fillna(
        0, _COUNT_COLUMNS
    )


def _choose_bucket_dimensions(
    sites: DataFrame, radius: float, days: int, size: int
) -> tuple[float, int]:
    """Return the side length and number of days that give about ``size`` sites per bucket.

    Sites are partitioned by time first, and also by space if the buckets are still too large.
    """
    site_count, total_days, x_bounds, y_bounds = sites.selectExpr(
        "count(*)",
        "max(day) - min(day) + 1",
        *(f"percentile_approx({axis}, array(0.05, 0.95), 100)" for axis in "xy"),
    ).first()
    unit = radius or 1.0
    if site_count == 0:
        return MAX_SIDE * unit, days
    bucket_days = max(2 * days, math.ceil(size * total_days / site_count))
    num_tiles = site_count / total_days * min(bucket_days, total_days) / size
    side = (
        math.sqrt((x_bounds[1] - x_bounds[0]) * (y_bounds[1] - y_bounds[0]) / num_tiles)
        if num_tiles > 2
        else math.inf
    )
    return min(max(side, MIN_SIDE * unit), MAX_SIDE * unit), bucket_days


def _replicate_to_buckets(
    sites: DataFrame, radius: float, days: int, size: int
) -> DataFrame:
    """Replicate each site to every bucket in which it is a candidate neighbour (``counted``).

    A site is a query point (``asks``) only in its own bucket.
    """
    side, bucket_days = _choose_bucket_dimensions(sites, radius, days, size)
    xy_offsets = (-radius, radius)
    replicas = sites.withColumns({"asks": lit(True), "counted": lit(True)})
    for axis, extent, offsets in (
        ("x", side, xy_offsets),
        ("y", side, xy_offsets),
        ("day", bucket_days, (0, days)),
    ):
        first, last = (
            grid_cell_index(col(axis) + offset, extent) for offset in offsets
        )
        replicas = replicas.withColumn(f"bucket_{axis}", explode(sequence(first, last)))
        is_own_bucket = col(f"bucket_{axis}") == grid_cell_index(axis, extent)
        replicas = replicas.withColumn("asks", col("asks") & is_own_bucket)
    return replicas


def _assign_patches(replicas: DataFrame, radius: float, size: int) -> DataFrame:
    """Assign each site in a bucket to a ``patch`` of at most ``size`` nearby sites, in Z-order."""
    cells = {
        f"cell_{axis}": grid_cell_index(axis, (radius or 1.0) / CURVE_CELLS)
        for axis in "xy"
    }
    interleaved_bits = (
        f"shiftleft(2L * getbit(cell_x, {b}) + getbit(cell_y, {b}), {2 * b})"
        for b in range(CURVE_BITS)
    )
    z_indexed = (
        replicas.withColumns(cells)
        .withColumn("curve", expr(" + ".join(interleaved_bits)))
        .drop(*cells)
    )
    numbered = add_sequential_ids(
        z_indexed, [*_BUCKET_COLUMNS, "curve", *_SITE_COLUMNS], "place", 0
    )
    return numbered.select(
        *_BUCKET_COLUMNS,
        *_SITE_COLUMNS,
        "count",
        "asks",
        expr(f"place div {size} AS patch"),
    )


def _count_in_patches(
    sites: DataFrame, radius: float, days: int, count_fn: Callable[[pa.Table], pa.Table]
) -> list[DataFrame]:
    """Return partial counts per site from interior patches, boundary patches and the same point."""
    patch_keys = [*_BUCKET_COLUMNS, "patch"]
    pairs = stage(_find_patch_pairs(sites, radius))

    daily_totals = sites.groupBy(
        *_BUCKET_COLUMNS, col("patch").alias("other"), "day"
    ).agg(*sum_counts("count"))
    interior_totals = (
        daily_totals.join(pairs.filter("is_inside"), [*_BUCKET_COLUMNS, "other"])
        .withColumn("day", expr(f"explode(sequence(day + 1, day + {days}))"))
        .groupBy(*patch_keys, "day")
        .agg(F.sum("count").alias("near_count"))
    )
    interior_counts = sites.filter("asks").join(
        broadcast_if_small(stage(interior_totals)), [*patch_keys, "day"]
    )

    # Each boundary pair is a block: query points from the first patch, candidates from the other.
    member_patches = explode(array_distinct(array("patch", "other"))).alias("patch")
    block_members = pairs.filter("NOT is_inside").select(
        *_BUCKET_COLUMNS, col("patch").alias("one"), "other", member_patches
    )
    blocks = sites.join(broadcast_if_small(block_members), patch_keys).withColumns(
        {"asks": expr("asks AND patch = one"), "counted": expr("patch = other")}
    )
    boundary_sites = blocks.filter("asks OR counted")
    boundary_counts = boundary_sites.groupBy(
        *_BUCKET_COLUMNS, "one", "other"
    ).applyInArrow(count_fn, _RESULT_SCHEMA)

    lookback_window = (
        Window.partitionBy(*_BUCKET_COLUMNS, "x", "y")
        .orderBy("day")
        .rangeBetween(-days, -1)
    )
    same_point_counts = sites.withColumn(
        "same_point_count", F.sum("count").over(lookback_window)
    ).filter("asks")
    near_counts = [
        df.select(*_SITE_COLUMNS, "near_count")
        for df in (interior_counts, boundary_counts)
    ]
    return [*near_counts, same_point_counts.select(*_SITE_COLUMNS, "same_point_count")]


def _find_patch_pairs(sites: DataFrame, radius: float) -> DataFrame:
    """Pair each ``patch`` with every ``other`` whose bounding box is within ``radius`` of its own.

    ``is_inside`` is true when the boxes guarantee that every pair of their sites is in range.
    """
    bounds = (
        expr(f"{agg}({axis}) AS {agg}_{axis}")
        for agg in ("min", "max")
        for axis in "xy"
    )
    box_aggs = (struct(*bounds).alias("a"), bool_or("asks").alias("asks"))
    boxes = stage(sites.groupBy(*_BUCKET_COLUMNS, "patch").agg(*box_aggs))
    pairs = boxes.filter("asks").join(
        boxes.selectExpr(*_BUCKET_COLUMNS, "patch other", "a b"), _BUCKET_COLUMNS
    )

    def is_within_radius(distance_template: str) -> Column:
        return (
            squared_distance(*(expr(distance_template.format(axis)) for axis in "xy"))
            <= radius**2
        )

    is_in_range = is_within_radius(
        "greatest(a.min_{0} - b.max_{0}, b.min_{0} - a.max_{0}, 0D)"
    )
    is_inside = is_within_radius(
        "greatest(a.max_{0} - b.min_{0}, b.max_{0} - a.min_{0})"
    )
    return pairs.filter(is_in_range).select(
        *_BUCKET_COLUMNS, "patch", "other", is_inside.alias("is_inside")
    )
