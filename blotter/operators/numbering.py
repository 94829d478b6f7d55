"""Gap-free row numbers for tables of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from blotter.storage.scratch import stage

# monotonically_increasing_id stores the position within a partition in its lowest 33 bits.
POSITION_BITS = 33


def add_sequential_ids(
    df: DataFrame, order_by: Sequence[str], id_column: str, first_id: int = 1
) -> DataFrame:
    """Add consecutive IDs from ``first_id``. ``order_by`` must be a unique key; nulls sort first.

    A global ``row_number`` would send every row through one task. Instead, each range partition of
    a distributed sort numbers its own rows, offset by the sizes of the preceding partitions. The
    sorted rows are staged because their range bounds are sampled, and could differ if the sort
    were recomputed. Only one count per partition is collected.
    """
    sorted_df = stage(
        df.orderBy(*order_by).withColumn("_place", monotonically_increasing_id())
    )
    partition_id = shiftright("_place", POSITION_BITS).cast("int")
    position = col("_place").bitwiseAND(2**POSITION_BITS - 1)

    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=first_id
    )
    offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.select((offset + position).alias(id_column), *df.columns)
