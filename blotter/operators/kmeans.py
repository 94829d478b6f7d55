"""K-means on weighted 2D points, from given initial centres.

MLlib's DataFrame API does not accept initial centres. Here the centres are a table of ``centre``,
``x`` and ``y`` of any size, and each iteration is a scan of the points with a map-side sum.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, least, lit, pmod, sqrt

from blotter.frames import stack
from blotter.operators.kernels import find_nearest_centres
from blotter.storage.scratch import stage

# Approximate number of centres sent to the tasks per pass. Larger sets take multiple passes.
CENTRES_PER_PASS = 100_000


def assign_to_centres(
    points: DataFrame,
    centres: DataFrame,
    centre_count: int,
    per_pass: int = CENTRES_PER_PASS,
) -> DataFrame:
    """Add the ``centre`` nearest to ``x``, ``y`` and its ``distance``; ties go to the lowest ID."""
    num_passes = max(math.ceil(centre_count / per_pass), 1)
    result_type = f"struct<square double, centre {centres.schema['centre'].dataType.simpleString()}>"
    assigned = points.withColumn("_nearest", lit(None).cast(result_type))
    for pass_index in range(num_passes):
        batch = centres.filter(
            pmod(F.hash("centre"), lit(num_passes)) == pass_index
        ).toArrow()
        if len(batch):
            nearest = least(
                "_nearest", _nearest_centre(batch.sort_by("centre"), result_type)
            )
            assigned = (stage(assigned) if pass_index else assigned).withColumn(
                "_nearest", nearest
            )
    return assigned.select(
        *points.columns, "_nearest.centre", sqrt("_nearest.square").alias("distance")
    )


def fit_centres(points: DataFrame, centres: DataFrame, iterations: int) -> DataFrame:
    """Run Lloyd's algorithm on stored or staged ``x``, ``y``, ``weight`` rows.

    A centre with no assigned points keeps its previous position.
    """
    centre_count = centres.count()
    new_coords = [
        coalesce(_weighted_mean(axis), F.max(f"old_{axis}")).alias(axis)
        for axis in "xy"
    ]
    for _ in range(iterations):
        old_centres = centres.selectExpr("centre", "x AS old_x", "y AS old_y")
        assigned = assign_to_centres(points, centres, centre_count)
        centres = stage(
            stack([assigned, old_centres]).groupBy("centre").agg(*new_coords)
        )
    return centres


def compute_weighted_centres(points: DataFrame, key: str) -> DataFrame:
    """Return one centre per value of ``key``, at the weighted mean of its points."""
    return points.groupBy(col(key).alias("centre")).agg(
        *(_weighted_mean(a).alias(a) for a in "xy")
    )


def _nearest_centre(centres: pa.Table, result_type: str) -> Column:
    def find_nearest(x: pa.Array, y: pa.Array) -> pa.Array:
        return find_nearest_centres(x, y, centres)

    return arrow_udf(find_nearest, result_type)("x", "y")


def _weighted_mean(axis: str) -> Column:
    return expr(f"sum({axis} * weight) / sum(weight)")
