"""Jobs that process all raw labor series and graduation sheets, not just the city's."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, isnull, when

from blotter.frames import repartition_if_few_files
from blotter.operators.cleaning import drop_incomplete, find_duplicate_candidates
from blotter.operators.regression import fit_time_trend
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.sources.graduation import parse_sheet_rates
from blotter.sources.labor import UNEMPLOYMENT_SUFFIX, get_valid_releases
from blotter.sources.landing import read_source
from blotter.warehouse.facts import build_indicator_fact
from blotter.warehouse.schema import UNEMPLOYMENT_FACT


def all_area_unemployment_days(
    spark: SparkSession, source_dir: str, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Expand each area's monthly unemployment rates to the daily grain of the city's fact table."""
    series = read_source(spark, source_dir, "labor_series")
    rates = get_valid_releases(
        series.filter(col("series_id").endswith(UNEMPLOYMENT_SUFFIX)), period
    )
    return build_indicator_fact(
        UNEMPLOYMENT_FACT, repartition_if_few_files(rates, "series_id", "month_start")
    ).select("series_id", "date_id", col("series_value").alias("unemployment_rate"))


def all_series_trends(
    spark: SparkSession, source_dir: str, period: Period = WAREHOUSE_PERIOD
) -> DataFrame:
    """Fit the dashboard's linear time trend to the monthly maximums of each labor series."""
    monthly_max = (
        get_valid_releases(read_source(spark, source_dir, "labor_series"), period)
        .groupBy("series_id", "month_start")
        .agg(F.max("series_value").alias("series_value"))
    )
    return fit_time_trend(monthly_max, ["series_id"], "month_start", "series_value")


def duplicate_series_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods that a labor series holds more than once, which would multiply daily rows."""
    series = read_source(spark, source_dir, "labor_series").select(
        "*", "_metadata.row_index"
    )
    key_columns = ["series_id", "period_month"]
    return (
        find_duplicate_candidates(
            drop_incomplete(series, ["series_value"]),
            key_columns,
            spread_by=["row_index"],
        )
        .groupBy(*key_columns)
        .agg(
            count("*").alias("row_count"),
            (count("*") - 1).alias("surplus_rows"),
            count_distinct("series_value").alias("distinct_values"),
            count_distinct("released_on").alias("distinct_releases"),
            F.min("series_value").alias("min_value"),
            F.max("series_value").alias("max_value"),
        )
        .filter(col("row_count") > 1)
    )


def all_sheet_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse all graduation sheets into year and rate rows with a validation status.

    Each sheet yields nine rows, marked ``no_year``, ``no_rate``, ``repeated_year`` or ``ok``.
    """
    status = (
        when(isnull("year"), "no_year")
        .when(isnull("grad_rate"), "no_rate")
        .when(col("year_uses") > 1, "repeated_year")
        .otherwise("ok")
    )
    rates = parse_sheet_rates(read_source(spark, source_dir, "graduation_sheets"))
    return rates.withColumn("status", status).drop("year_uses")
