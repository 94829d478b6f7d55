"""Exact column profiles for any flat table.

All metrics are derived from per-column value counts. The counts are partially aggregated on the
map side and shuffled by value, so neither a wide table nor a skewed column overloads a task.
Columns of the same type are unpivoted together, and each column is read once.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import chain

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    posexplode,
    when,
)
from pyspark.sql.types import BooleanType, DataType, NumericType

from blotter.frames import create_literal_df, stack
from blotter.functions.columns import replace_nan_with_null, quoted, is_variable_length
from blotter.functions.measures import percentage, round_hundredths, total
from blotter.operators.distribution import Distribution
from blotter.session import run_concurrently

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")

_KEY_COLUMNS = ["source_name", "column_name"]
_COUNT_COLUMNS = ["row_count", "non_null_values", "distinct_values", "bytes"]
_NON_NULL_COUNT_SQL = "sum(count) FILTER (WHERE value IS NOT NULL)"
_METRICS_SCHEMA = ", ".join(
    [f"{name} string" for name in (*_KEY_COLUMNS, "col_data_type")]
    + [f"{name} bigint" for name in _COUNT_COLUMNS]
    + [f"{name} double" for name in STATISTICS]
)


def profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its type, size, completeness, cardinality and statistics.

    Sizes are logical: UTF-8 bytes for strings, one byte per row for booleans and eight for other
    types. Summary statistics are rounded to two decimals and are null for non-numeric columns.
    """
    return profile_tables({"table": df.drop(*exclude)}).drop("source_name")


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``profile`` for multiple tables at once, identifying each by ``source_name``."""
    spark = next(iter(tables.values())).sparkSession
    numeric_counts, non_numeric_actions = [], []
    for source_name, df in tables.items():
        for data_type, unpivoted_df in _unpivot_by_type(df).items():
            counts_df = unpivoted_df.groupBy(
                lit(source_name).alias("source_name"), "column_name", "value"
            ).count()
            if isinstance(data_type, NumericType):
                numeric_counts.append(
                    counts_df.withColumn("value", col("value").cast("double"))
                )
            else:
                non_numeric_actions.append(
                    counts_df.groupBy(*_KEY_COLUMNS)
                    .agg(*_common_metric_aggs(data_type))
                    .collect
                )

    metrics_by_column = {
        (source_name, column): {
            "source_name": source_name,
            "column_name": column,
            "col_data_type": dtype,
        }
        for source_name, df in tables.items()
        for column, dtype in df.dtypes
    }
    # Each row summarizes one column, so the data collected to the driver is bounded by the column count.
    for row in chain(
        *run_concurrently(
            spark, partial(_collect_numeric_stats, numeric_counts), *non_numeric_actions
        )
    ):
        metrics_by_column[row.source_name, row.column_name] |= row.asDict()
    return _format_profile(
        create_literal_df(
            spark, list(metrics_by_column.values()), _METRICS_SCHEMA
        ).fillna(0, _COUNT_COLUMNS)
    )


def profile_by_period(
    df: DataFrame, period_column: str, periods: Sequence[int]
) -> DataFrame:
    """Compute the completeness and cardinality of each column for each non-empty period in ``periods``.

    ``new_values`` counts the distinct values that first appear in a column in that period. Each
    distinct value is shuffled once, with one count per period.
    """
    period_count_aggs = [
        expr(f"count_if({quoted(period_column)} = {period})") for period in periods
    ]
    counts_df = stack(
        unpivoted_df.groupBy("column_name", "value")
        .agg(
            array(*period_count_aggs).alias("counts"),
            F.min(period_column).alias("first_period"),
        )
        .withColumn("known", isnotnull("value"))
        .drop("value")
        for unpivoted_df in _unpivot_by_type(df, ids=[period_column]).values()
    )
    is_first_period = col("first_period") == col(period_column)
    return (
        counts_df.select("*", posexplode("counts").alias("at", "rows"))
        .filter(col("rows") > 0)
        .withColumn(period_column, lit(list(periods)).cast("array<long>")[col("at")])
        .groupBy(period_column, "column_name")
        .agg(
            F.sum("rows").alias("row_count"),
            total(when(~col("known"), col("rows"))).alias("null_values"),
            count_if("known").alias("distinct_values"),
            count_if(col("known") & is_first_period).alias("new_values"),
        )
        .select(
            period_column,
            "column_name",
            "row_count",
            "null_values",
            percentage("null_values", "row_count").alias("pct_null"),
            "distinct_values",
            "new_values",
        )
    )


def _unpivot_by_type(
    df: DataFrame, ids: Sequence[str] = ()
) -> dict[DataType, DataFrame]:
    """Unpivot columns into ``column_name`` and ``value``, returning one DataFrame per data type."""
    columns_by_type = defaultdict(list)
    for field in df.drop(*ids).schema:
        columns_by_type[field.dataType].append(quoted(field.name))
    df = replace_nan_with_null(df)
    return {
        data_type: df.unpivot(
            list(ids), columns_by_type[data_type], "column_name", "value"
        )
        for data_type in columns_by_type
    }


def _common_metric_aggs(data_type: DataType) -> list[Column]:
    """Build expressions that aggregate value counts into the metrics common to all data types."""
    fixed_width = 1 if isinstance(data_type, BooleanType) else 8
    byte_width = "octet_length(value)" if is_variable_length(data_type) else fixed_width
    return [
        expr("sum(count) AS row_count"),
        expr(f"{_NON_NULL_COUNT_SQL} AS non_null_values"),
        expr("count(value) AS distinct_values"),
        expr(f"sum({byte_width} * count) AS bytes"),
    ]


def _collect_numeric_stats(counts: Sequence[DataFrame]) -> list[Row]:
    """Collect summary statistics and quartiles from the value counts of numeric columns.

    The standard deviation uses a two-pass algorithm, which is numerically stable for large values
    with low variance.
    """
    if not counts:
        return []
    distribution = Distribution(stack(counts), _KEY_COLUMNS)
    frequencies_df = distribution.frequencies
    means_df = frequencies_df.groupBy(*_KEY_COLUMNS).agg(
        expr(f"sum(value * count) / {_NON_NULL_COUNT_SQL} AS mean")
    )
    # There is one mean per column, so the broadcast size is bounded by the column count.
    stats_df = (
        frequencies_df.join(broadcast(means_df), _KEY_COLUMNS)
        .groupBy(*_KEY_COLUMNS, "mean")
        .agg(
            *_common_metric_aggs(frequencies_df.schema["value"].dataType),
            expr(
                f"sqrt(try_divide(sum(pow(value - mean, 2) * count), {_NON_NULL_COUNT_SQL} - 1)) AS std"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles_df = distribution.quantiles(QUARTILES, few_groups=True)
    return list(
        chain(
            *run_concurrently(
                frequencies_df.sparkSession, stats_df.collect, quartiles_df.collect
            )
        )
    )


def _format_profile(metrics_df: DataFrame) -> DataFrame:
    null_values = col("row_count") - col("non_null_values")
    table_bytes = F.sum("bytes").over(Window.partitionBy("source_name"))
    return metrics_df.select(
        *_KEY_COLUMNS,
        "col_data_type",
        (col("bytes") / 2**20).alias("size_mib"),
        percentage("bytes", table_bytes).alias("pct_of_total_size"),
        "non_null_values",
        percentage("non_null_values", "row_count").alias("pct_non_null"),
        null_values.alias("null_values"),
        percentage(null_values, "row_count").alias("pct_null"),
        "distinct_values",
        "row_count",
        *(round_hundredths(name).alias(name) for name in STATISTICS),
    )
