"""Connected-component labelling of grid cells into contiguous regions.

Regions are first found within square tiles of bounded size. Tiles sixteen times as wide then
merge the regions that touch across tile borders, and so on. Those later levels process only the
edges that cross borders, and the number of levels is logarithmic in the grid's width, regardless
of a region's length or shape.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from blotter.operators.joins import lookup_join
from blotter.operators.kernels import merge_links
from blotter.storage.scratch import stage

TILE_SIDE = 256
TILE_GROWTH_FACTOR = 16
# Half of a cell's eight neighbours; adjacency is symmetric, so the other half are redundant.
FORWARD_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

_CELL_COLUMNS = ["cell_x", "cell_y"]
_REGION_COLUMNS = ["region_x", "region_y"]
_ENDPOINT_COLUMNS = (["a_x", "a_y"], ["b_x", "b_y"])


def label_regions(cells: DataFrame, tile_side: int = TILE_SIDE) -> DataFrame:
    """Label distinct ``cell_x``, ``cell_y`` rows with the smallest cell in their region.

    Cells that touch at a side or corner share a region, labelled by ``region_x`` and ``region_y``.
    ``cells`` is read several times, so it should be stored or staged.
    """
    labelled = cells.withColumns({"region_x": col("cell_x"), "region_y": col("cell_y")})
    min_x, max_x, min_y, max_y = cells.agg(
        F.min("cell_x"), F.max("cell_x"), F.min("cell_y"), F.max("cell_y")
    ).first()
    if min_x is None:
        return labelled

    def get_tile_key(x: str, y: str, side: int) -> Column:
        return expr(
            f"concat_ws(' ', ({x} - {min_x}L) div {side}, ({y} - {min_y}L) div {side})"
        )

    edges = _find_adjacent_cells(cells)
    while True:
        src_tile, dst_tile = (
            get_tile_key(*endpoint, tile_side) for endpoint in _ENDPOINT_COLUMNS
        )
        edges_by_tile = (
            edges.filter(src_tile == dst_tile)
            .withColumn("tile", src_tile)
            .groupBy("tile")
        )
        merges = stage(
            edges_by_tile.applyInArrow(
                merge_links, "x long, y long, to_x long, to_y long"
            )
        )
        labelled = _apply_region_merges(
            labelled, _REGION_COLUMNS, merges, spread_by=_CELL_COLUMNS
        )
        if tile_side > max(max_x - min_x, max_y - min_y):
            return labelled
        edges = edges.filter(src_tile != dst_tile)
        for endpoint, other_endpoint in (
            _ENDPOINT_COLUMNS,
            reversed(_ENDPOINT_COLUMNS),
        ):
            edges = _apply_region_merges(
                edges, endpoint, merges, spread_by=other_endpoint
            )
        labelled = stage(labelled)
        edges = stage(edges.distinct())
        tile_side *= TILE_GROWTH_FACTOR


def _find_adjacent_cells(cells: DataFrame) -> DataFrame:
    neighbours_sql = ", ".join(
        f"(cell_x + {dx}, cell_y + {dy})" for dx, dy in FORWARD_NEIGHBOUR_OFFSETS
    )
    candidate_edges = cells.selectExpr(
        "cell_x AS a_x", "cell_y AS a_y", f"inline(array({neighbours_sql}))"
    )
    existing_cells = cells.select(*_CELL_COLUMNS).toDF(*_ENDPOINT_COLUMNS[1])
    return candidate_edges.toDF(*_ENDPOINT_COLUMNS[0], *_ENDPOINT_COLUMNS[1]).join(
        existing_cells, _ENDPOINT_COLUMNS[1], "left_semi"
    )


def _apply_region_merges(
    df: DataFrame, label_columns: list[str], merges: DataFrame, spread_by: list[str]
) -> DataFrame:
    """Replace each region label with the label of the region it was merged into, if any."""
    joined = lookup_join(
        df, merges.toDF(*label_columns, "to_x", "to_y"), label_columns, spread_by
    )
    new_labels = {
        name: coalesce(target, name)
        for name, target in zip(label_columns, ("to_x", "to_y"))
    }
    return joined.withColumns(new_labels).drop("to_x", "to_y")
