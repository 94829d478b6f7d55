"""NumPy kernels that each process one bounded-size Spark batch or group.

The module is pickled by value, so executors need numpy and pyarrow but not this package.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_links(links: pa.Table) -> pa.Table:
    """Map each link endpoint (``a`` and ``b``) to the smallest cell in its connected component."""
    xs, ys = (np.concatenate([links[f"a_{axis}"], links[f"b_{axis}"]]) for axis in "xy")
    cells, endpoints = np.unique(np.column_stack([xs, ys]), axis=0, return_inverse=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(cells))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table([*cells.T, *cells[root].T], names=["x", "y", "to_x", "to_y"])


def find_nearest_centres(x: pa.Array, y: pa.Array, centres: pa.Table) -> pa.Array:
    """Return each point's nearest centre and squared distance. Ties go to the first centre."""
    x, y, centre_x, centre_y = (
        values.to_numpy() for values in (x, y, centres["x"], centres["y"])
    )
    min_dist_sq = np.full(len(x), np.inf)
    nearest = np.zeros(len(x), dtype=int)
    for index in range(len(centres)):
        dist_sq = (x - centre_x[index]) ** 2 + (y - centre_y[index]) ** 2
        nearest[dist_sq < min_dist_sq] = index
        np.minimum(min_dist_sq, dist_sq, out=min_dist_sq)
    centre_ids = centres["centre"].combine_chunks().take(nearest)
    return pa.StructArray.from_arrays([min_dist_sq, centre_ids], ["square", "centre"])


def count_neighbours(sites: pa.Table, radius: float, days: int) -> pa.Table:
    """Sum the weights of ``counted`` sites within ``radius`` over the preceding ``days``.

    Only query sites (flagged by ``asks``) with a positive total are returned.
    """
    x, y, day, count, is_query, is_counted = (
        sites[name].to_numpy() for name in ("x", "y", "day", "count", "asks", "counted")
    )
    weight = count * is_counted
    near_count = _count_within_radius(x, y, day, weight, is_query, radius, days)
    same_point_count = _count_at_same_point(x, y, day, weight, days)
    result = pa.table(
        {
            "x": x,
            "y": y,
            "day": day,
            "near_count": near_count,
            "same_point_count": same_point_count,
        }
    )
    return result.filter(near_count > 0)


def _count_at_same_point(x, y, day, weight, days):
    point_id = np.unique(x + 1j * y, return_inverse=True)[1]
    sort_key = point_id * (int(np.ptp(day)) + days + 1) + day
    order = sort_key.argsort()
    prefix_sums = np.append(0, weight[order].cumsum())
    start, end = (sort_key[order].searchsorted(sort_key - lag) for lag in (days, 0))
    return prefix_sums[end] - prefix_sums[start]


def _count_within_radius(x, y, day, weight, is_query, radius, days):
    """Sum neighbour weights using a 1-D index sorted by day, horizontal strip and x.

    Prefix sums cover the part of each strip guaranteed to be within the radius, so only sites near
    the boundary need an exact distance check. Denser data uses thinner strips.
    """
    # Lengths are in units of ``cell_size``. Too small a unit would make the sort keys too large
    # for double precision.
    cell_size = max(radius * 1.001, np.ptp(x) / 1000, np.ptp(y) / 1000, 0.001)
    scaled_y = (y - y.min()) / cell_size
    scaled_x = (x - x.min()) / cell_size
    width = scaled_x.max() // 1 + 3
    cells = (day * (scaled_y.max() // 1 + 1) + scaled_y // 1) * width + scaled_x // 1
    density = (np.unique(cells, return_counts=True)[1] ** 2).sum() / len(cells)
    strips_per_cell = int(np.sqrt(density) / 2) + 1
    strip, offset_in_strip = np.divmod(scaled_y * strips_per_cell, 1)
    day_stride = (strip.max() + strips_per_cell + 1) * width
    sort_key = (day - day.min()) * day_stride + strip * width + scaled_x

    order = sort_key.argsort()
    sorted_keys = sort_key[order]
    prefix_sums = np.append(0, weight[order].cumsum())
    queries = order[is_query[order]]
    near_count = np.zeros_like(weight)

    def add_boundary_weights(query, cursor, end):
        while (active := cursor < end).any():
            query = query[active]
            candidate = order[cursor[active]]
            cursor = cursor[active] + 1
            end = end[active]
            in_radius = (x[query] - x[candidate]) ** 2 + (
                y[query] - y[candidate]
            ) ** 2 <= radius**2
            near_count[query] += weight[candidate] * in_radius

    # The outer radius is slightly padded and the inner one shrunk to absorb rounding error.
    inner_radius_sq = 0.999 * (radius / cell_size) ** 2
    max_step = min(strips_per_cell, int(strip.max()))
    for step in range(-max_step, max_step + 1):
        strip_dist = np.abs(step + 0.5 - offset_in_strip[queries])
        outer = np.sqrt(1 - (np.maximum(strip_dist - 0.5, 0) / strips_per_cell) ** 2)
        inner = np.sqrt(
            np.maximum(inner_radius_sq - ((strip_dist + 0.5) / strips_per_cell) ** 2, 0)
        )
        for lag in range(1, days + 1):
            centre = sort_key[queries] + step * width - lag * day_stride
            start, end = sorted_keys.searchsorted([centre - outer, centre + outer])
            hit = np.flatnonzero(start < end)
            inner_start, inner_end = sorted_keys.searchsorted(
                [centre[hit] - inner[hit], centre[hit] + inner[hit]]
            )
            near_count[queries[hit]] += (
                prefix_sums[inner_end] - prefix_sums[inner_start]
            )
            add_boundary_weights(queries[hit], start[hit], inner_start)
            add_boundary_weights(queries[hit], inner_end, end[hit])
    return near_count
