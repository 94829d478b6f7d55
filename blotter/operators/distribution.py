"""Exact quantiles of groups that may be too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    exists,
    floor,
    spark_partition_id,
    when,
)

from blotter.storage.scratch import stage


class Distribution:
    """Per-group value frequencies, range-partitioned into slices of about one task each.

    Spark's built-in ``percentile`` buffers all of a group's values in memory. This class only
    processes a group one slice at a time, or as one summary row per slice.

    ``frequencies`` must have the non-null grouping columns ``by``, a double ``value`` (null if
    missing), and the ``count`` of rows with that value.
    """

    def __init__(self, frequencies: DataFrame, by: Sequence[str]):
        self.by = list(by)
        partitioned_df = frequencies.repartitionByRange(*by, "value")
        self.frequencies = stage(
            partitioned_df.withColumn("slice", spark_partition_id())
        )

    def quantiles(
        self, fractions: Mapping[str, float], few_groups: bool = False
    ) -> DataFrame:
        """Return one column per named fraction p, interpolated at position p * (n - 1).

        Only slices containing a quantile position are sorted. Set ``few_groups`` to broadcast the
        list of those slices, which also avoids shuffling the others.
        """
        values_df = self.frequencies.filter(col("value").isNotNull())
        positions = {name: (col("size") - 1) * p for name, p in fractions.items()}
        slice_key = [*self.by, "slice"]

        group_window = Window.partitionBy(*self.by)
        slices_df = (
            values_df.groupBy(*slice_key)
            .agg(F.sum("count").alias("held"))
            .withColumn("size", F.sum("held").over(group_window))
            .withColumn(
                "before",
                F.sum("held").over(group_window.orderBy("slice")) - col("held"),
            )
        )
        contains_quantile = exists(
            array(*positions.values()),
            lambda pos: (pos > col("before") - 1) & (pos < col("before") + col("held")),
        )
        target_slices_df = slices_df.filter(contains_quantile)

        slice_window = Window.partitionBy(*slice_key).orderBy("value")
        cumulative_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return (
            values_df.join(
                broadcast(target_slices_df) if few_groups else target_slices_df,
                slice_key,
            )
            .withColumn(
                "through", col("before") + F.sum("count").over(cumulative_window)
            )
            .groupBy(*self.by)
            .agg(
                *(
                    _interpolate_quantile(pos).alias(name)
                    for name, pos in positions.items()
                )
            )
        )


def _interpolate_quantile(position: Column) -> Column:
    lower, upper = (
        F.min(when(col("through") > rank, col("value")))
        for rank in (floor(position), ceil(position))
    )
    weight = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(lower + (upper - lower) * weight)
