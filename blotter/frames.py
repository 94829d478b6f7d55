"""Helpers for creating, combining and validating DataFrames."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit


class EmptyExtractError(RuntimeError):
    """Raised when a source extract has no rows, which is treated as a failed delivery."""

    def __init__(self, name: str):
        super().__init__(f"the {name} extract is empty")


def require_rows(df: DataFrame, name: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyExtractError(name)
    return df


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers of ``createDataFrame``."""
    decoded = from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )
    return spark.range(1, numPartitions=1).select(inline(decoded))


def count_input_files(df: DataFrame) -> int:
    """Count input files in the JVM, to avoid sending possibly millions of paths to Python."""
    return len(df._jdf.inputFiles())


def repartition_if_few_files(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition if there are fewer input files than cores, to parallelise costly per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, *columns)
        if count_input_files(df) < parallelism
        else df
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with ``stack``, recording each one's name in ``label_column``."""
    return stack(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def full_outer_join_all(
    dfs: Sequence[DataFrame], join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join DataFrames that have one row per key, in one shuffle; null keys match."""
    if len(dfs) == 1:
        return dfs[0]
    union_df = stack(dfs)
    value_columns = [name for name in union_df.columns if name not in join_keys]
    return union_df.groupBy(*join_keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
