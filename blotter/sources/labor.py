"""Monthly labor statistics. A series may have multiple rows per month, one for each release."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull

from blotter.functions.columns import with_pushdown_barrier, replace_nan_with_null
from blotter.functions.text import parse_year_month
from blotter.period import WAREHOUSE_PERIOD, Period

CITY_SERIES = "LM0000001UR"
UNEMPLOYMENT_SUFFIX = "UR"


def get_monthly_releases(
    series: DataFrame, period: Period | None = WAREHOUSE_PERIOD
) -> DataFrame:
    """Return rows with a valid month, adding ``month_start`` and excluding annual figures.

    NaN values become null. If ``period`` is None, all years are kept.
    """
    month_start = with_pushdown_barrier(parse_year_month("period_month"))
    releases = replace_nan_with_null(series).withColumn("month_start", month_start)
    return releases.filter(
        period.covers("month_start") if period else isnotnull("month_start")
    )


def get_valid_releases(
    series: DataFrame, period: Period | None = WAREHOUSE_PERIOD
) -> DataFrame:
    """Return the rows from ``get_monthly_releases`` that have a non-null value."""
    return get_monthly_releases(series, period).filter(isnotnull("series_value"))


def unemployment_extract(
    series: DataFrame, series_id: str = CITY_SERIES, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Extract ``month_start`` and ``unemployment_rate`` for every release of one series."""
    releases = get_monthly_releases(
        series.filter(col("series_id") == series_id), period
    )
    return releases.select(
        "month_start", col("series_value").alias("unemployment_rate")
    )
