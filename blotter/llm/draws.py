"""Deterministic hash keys for assigning rows to groups of bounded size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnull,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from blotter.operators.joins import lookup_join
from blotter.storage.scratch import stage

MAX_ROWS_PER_HASH = 16


def stage_with_hash_key(df: DataFrame, hash_key: Column) -> DataFrame:
    """Stage ``df`` with ``hash_key`` as its ``draw`` column, which is independent of partitioning.

    Heavily duplicated rows would all land in one group. Only these hot keys are salted, using the
    row id stored in the staged table, which is stable across task retries.
    """
    staged_df = stage(
        df.withColumns({"draw": hash_key, "_place": monotonically_increasing_id()})
    )
    hot_keys_df = (
        staged_df.groupBy("draw").count().filter(col("count") > MAX_ROWS_PER_HASH)
    )
    if hot_keys_df.isEmpty():
        return staged_df.drop("_place")
    hot_keys_df = stage(hot_keys_df)
    joined_df = lookup_join(
        staged_df, hot_keys_df, ["draw"], ["_place"], key_counts=hot_keys_df
    )
    salted_key = when(isnull("count"), col("draw")).otherwise(
        xxhash64("draw", "_place")
    )
    return joined_df.withColumn("draw", salted_key).drop("_place", "count")
