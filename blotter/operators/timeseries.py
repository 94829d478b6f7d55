"""Resampling, gap filling and sessionisation of time series.

The windows here are partitioned by series and hold at most one row per day, month or time slot.
Their size therefore depends on the length of the calendar, and not on the number of events.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from blotter.functions.columns import ColumnOrName, as_column
from blotter.functions.dates import period_start
from blotter.functions.measures import sum_counts
from blotter.period import Period


def build_date_spine(spark: SparkSession, period: Period) -> DataFrame:
    """Return one ``full_date`` row for each day of the period."""
    days = spark.range(0, (period.last - period.first).days + 1, numPartitions=1)
    return days.select(
        date_add(lit(period.first), col("id").cast("int")).alias("full_date")
    )


def expand_to_days(
    df: DataFrame, start: ColumnOrName, grain: str, calendar: Period
) -> DataFrame:
    """Explode each row to every ``full_date`` of its ``month`` or ``year`` within the calendar."""
    start = as_column(start)
    first_day = greatest(start, lit(calendar.first))
    last_day = least(date_sub(start + _step(grain), 1), lit(calendar.last))
    in_range_df = df.filter(start.isNotNull() & (first_day <= last_day))
    return in_range_df.withColumn("full_date", explode(sequence(first_day, last_day)))


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], date_column: str, grain: str, period: Period
) -> DataFrame:
    """Zero-fill every series so that it has a row for each ``day`` or ``month`` of the period.

    ``counts`` has one row per key and ``date_column``, all within the period. Each row fills the
    gap that follows it, which avoids a cross join of all keys and dates.
    """
    window = Window.partitionBy(*keys).orderBy(date_column)
    step = _step(grain)
    first_date, last_date = (
        period_start(lit(day), grain) for day in (period.first, period.last)
    )
    fill_ranges = counts.withColumns(
        {
            "_from": when(lag(date_column).over(window).isNull(), first_date).otherwise(
                col(date_column)
            ),
            "_to": coalesce(
                (lead(date_column).over(window) - step).cast("date"), last_date
            ),
        }
    )
    filled = fill_ranges.withColumn("_at", explode(sequence("_from", "_to", step)))
    is_observed = col("_at") == col(date_column)
    measures = [name for name in counts.columns if name not in (*keys, date_column)]
    return filled.select(
        *keys,
        col("_at").alias(date_column),
        *(when(is_observed, col(name)).otherwise(0).alias(name) for name in measures),
    )


def build_event_spans(
    events: DataFrame,
    keys: Sequence[str],
    time_column: str,
    gap: timedelta,
    count_aggs: Sequence[Column],
) -> DataFrame:
    """Aggregate events into one ``started_at`` to ``ended_at`` span per key and tumbling window.

    Each window has length ``gap``, so its events always belong to the same session.
    """
    time_window = F.window(
        time_column, f"{gap // timedelta(microseconds=1)} microseconds"
    )
    spans = events.groupBy(*keys, time_window).agg(
        F.min(time_column).alias("started_at"),
        F.max(time_column).alias("ended_at"),
        *count_aggs,
    )
    return spans.drop("window")


def merge_spans(spans: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` apart, summing their counts."""
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    count_columns = [
        name for name in spans.columns if name not in (*keys, "started_at", "ended_at")
    ]
    return (
        spans.withColumn("_opens", col("started_at") > max_previous_end + lit(gap))
        .withColumn("_run", count_if("_opens").over(window))
        .groupBy(*keys, "_run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_counts(*count_columns),
        )
        .drop("_run")
    )


def _step(grain: str) -> Column:
    if grain not in ("day", "month", "year"):
        raise ValueError(f"unknown grain: {grain}")
    return expr(f"INTERVAL 1 {grain}")
