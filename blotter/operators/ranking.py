"""Top-N rows of a table or of each of its groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from blotter.functions.columns import ColumnOrName


def get_top_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows with their ``position``. Each task keeps only its local top N."""
    top = df.orderBy(*order_by).limit(limit)
    return top.withColumn(
        "position", row_number().over(Window.orderBy(*order_by)).cast("long")
    )


def get_top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``position``.

    Spark applies the limit within each task before the shuffle, which reduces skew from hot keys.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    ranked = df.withColumn("position", position).filter(col("position") <= limit)
    return ranked.withColumn("position", col("position").cast("long"))


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the highest version; nulls rank lowest."""
    return get_top_per_group(
        df, keys, [desc(name) for name in version_columns], 1
    ).drop("position")
