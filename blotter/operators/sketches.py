"""Single-pass estimates from fixed-size, mergeable sketches. No input row is shuffled."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType, StructField

from blotter.functions.columns import replace_nan_with_null, quoted
from blotter.operators.profiling import QUARTILES

# A distinct count's standard error is at most 0.8%, and a quantile's rank error about 0.25%.
HLL_LOG_BUCKETS = 14
KLL_SIZE = 1200
# The largest frequent-items sketch that Spark accepts.
MAX_TRACKED_ITEMS = 1_000_000
# The number of tasks that merge the partial sketches produced by the scan tasks.
MERGE_TASKS = 256


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return each group's row ``count`` and an HLL ``sketch`` of the distinct ``columns`` values.

    Sketches can be merged with ``hll_union_agg``.
    """
    # With many groups Spark falls back to sort-based aggregation, so narrow the rows first.
    hashed = df.select(*keys, xxhash64(*columns).alias("_hash"))
    return hashed.groupBy(*keys).agg(
        count("*").alias("count"),
        hll_sketch_agg("_hash", HLL_LOG_BUCKETS).alias("sketch"),
    )


def approximate_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return each column's exact null count, min and max, and estimated cardinality and quartiles."""
    df = replace_nan_with_null(df.drop(*exclude))
    partial_aggs = [
        _partial_summary(field).alias(f"part{i}") for i, field in enumerate(df.schema)
    ]
    summaries = _group_by_merge_task(df).agg(count("*").alias("rows"), *partial_aggs)
    final_aggs = [
        _merge_summaries(field, f"part{i}") for i, field in enumerate(df.schema)
    ]
    return summaries.agg(array(*final_aggs).alias("columns")).select(inline("columns"))


def _partial_summary(field: StructField) -> Column:
    """Partially aggregate a column into a struct that ``_merge_summaries`` can combine."""
    column = quoted(field.name)
    aggs = [
        f"count({column}) AS known",
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_LOG_BUCKETS}) AS hll",
    ]
    if isinstance(field.dataType, NumericType):
        aggs += [
            f"double(min({column})) AS low",
            f"double(max({column})) AS high",
            f"kll_sketch_agg_double(double({column}), {KLL_SIZE}) AS kll",
        ]
    return expr(f"struct({', '.join(aggs)})")


def _merge_summaries(field: StructField, summary_column: str) -> Column:
    """Merge the partial summaries in ``summary_column`` into the profile row for ``field``."""
    metrics = {
        "row_count": "nvl(sum(rows), 0)",
        "null_values": f"nvl(sum(rows - {summary_column}.known), 0)",
        "distinct_estimate": f"nvl(hll_sketch_estimate(hll_union_agg({summary_column}.hll)), 0)",
        **dict.fromkeys(("min_value", *QUARTILES, "max_value"), "double(NULL)"),
    }
    if isinstance(field.dataType, NumericType):
        sketch = f"if(sum({summary_column}.known) > 0, kll_merge_agg_double({summary_column}.kll, {KLL_SIZE}), NULL)"
        metrics.update(
            min_value=f"min({summary_column}.low)",
            max_value=f"max({summary_column}.high)",
        )
        for name, fraction in QUARTILES.items():
            metrics[name] = f"kll_sketch_get_quantile_double({sketch}, {fraction}D)"
    fields = (expr(f"{metric} AS {name}") for name, metric in metrics.items())
    return struct(lit(field.name).alias("column_name"), *fields)


def find_frequent_items(
    df: DataFrame,
    item: Column,
    sure_share: float,
    floor_share: float,
    error_share: float,
) -> DataFrame:
    """Return the frequent values of the string ``item``, with their ``estimate`` and ``total``.

    Items in at least ``sure_share`` of the rows are always returned, and those below ``floor_share``
    never are; the estimation error is at most ``error_share`` of the rows. Falls back to exact
    counts when these tolerances are too tight for a sketch.
    """
    if not 0 <= floor_share <= sure_share <= 1 or error_share < 0:
        raise ValueError("shares must satisfy 0 <= floor_share <= sure_share <= 1")
    # A sketch with n counters has an error below 3.5 / n of the rows.
    tolerance = min(error_share, (sure_share - floor_share) / 2, sure_share / 4)
    if tolerance * MAX_TRACKED_ITEMS < 4:
        return _find_exact_frequent_items(df, item, sure_share)

    sketch_size = math.ceil(4 / tolerance)
    summaries = _group_by_merge_task(df.select(item.alias("item"))).agg(
        expr(f"approx_top_k_accumulate(item, {sketch_size}) AS summary"),
        expr("count(*) AS rows"),
    )
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(summary, {sketch_size}), {sketch_size})"
    # Group by a constant so that empty input, which has no sketch to estimate from, yields no row.
    return (
        summaries.groupBy(lit("all"))
        .agg(expr(top_k_sql).alias("top"), F.sum("rows").alias("total"))
        .select(inline("top").alias("item", "estimate"), "total")
        .filter(col("estimate") >= col("total") * ((sure_share + floor_share) / 2))
    )


def _find_exact_frequent_items(
    df: DataFrame, item: Column, min_share: float
) -> DataFrame:
    total = df.count()
    counts = df.groupBy(item.alias("item")).agg(count("*").alias("estimate"))
    return counts.filter(col("estimate") >= min_share * total).withColumn(
        "total", lit(total).cast("long")
    )


def _group_by_merge_task(df: DataFrame) -> GroupedData:
    """Group whole partitions, so that no single task merges all the sketches of a large scan."""
    return df.withColumn("_merger", spark_partition_id() % MERGE_TASKS).groupBy(
        "_merger"
    )
