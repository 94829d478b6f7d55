"""Reports on incidents and arrests by offence, district and beat."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnotnull, lit, when

from blotter.functions.dates import (
    extract_date,
    is_weekday,
    sunday_week_of_year,
    extract_year,
)
from blotter.functions.measures import (
    arrest_count_aggs,
    count_false,
    percentage,
    percentage_arrested,
    percentage_true,
    sum_counts,
)
from blotter.operators.timeseries import fill_gaps
from blotter.period import WAREHOUSE_PERIOD
from blotter.sources.extracts import Extracts
from blotter.sources.incidents import read_clean_incidents


def arrest_counts_by_offence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count arrests by offence type and domestic flag, including rows that cleaning would drop.

    A null type or flag forms its own group. A null outcome counts as neither arrest nor non-arrest.
    """
    return (
        Extracts(spark, source_dir)["incidents"]
        .groupBy("primary_type", "domestic")
        .agg(
            *arrest_count_aggs(),
            count_false("arrest").alias("no_arrest_count"),
            percentage_true("arrest").alias("percentage_arrested"),
        )
    )


def arrest_rate_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up the arrest percentage to beat, district and city level, per year and overall.

    Subtotals use yearly counts pre-aggregated by beat, to avoid replicating incidents per level.
    """
    beat_year_counts = (
        read_clean_incidents(spark, source_dir)
        .groupBy("district", "beat", extract_year("occurred_at").alias("year"))
        .agg(*arrest_count_aggs())
    )
    area_groupings = [[], ["district"], ["district", "beat"]]
    grouping_sets = area_groupings + [
        [*area_cols, "year"] for area_cols in area_groupings
    ]
    totals = beat_year_counts.groupingSets(
        grouping_sets, "district", "beat", "year"
    ).agg(*sum_counts("incident_count", "arrest_count"))
    level = when(isnotnull("beat"), "beat").when(isnotnull("district"), "district")
    return totals.select(
        level.otherwise("city").alias("area_level"), "*", percentage_arrested()
    )


def rolling_arrest_rate(
    spark: SparkSession, source_dir: str, days: int = 28
) -> DataFrame:
    """Compute each district's rolling arrest percentage for every day that ends a full window.

    The window smooths out daily variation. The percentage is null if the window has no incidents.
    """
    if days < 1:
        raise ValueError("the moving period needs at least one day")
    daily_counts = (
        read_clean_incidents(spark, source_dir)
        .groupBy("district", extract_date("occurred_at").alias("full_date"))
        .agg(*arrest_count_aggs())
    )
    rolling_window = (
        Window.partitionBy("district").orderBy("full_date").rowsBetween(1 - days, 0)
    )
    return (
        fill_gaps(daily_counts, ["district"], "full_date", "day", WAREHOUSE_PERIOD)
        .select(
            "district",
            "full_date",
            col("incident_count").alias("day_incidents"),
            F.sum("incident_count").over(rolling_window).alias("window_incidents"),
            F.sum("arrest_count").over(rolling_window).alias("window_arrests"),
        )
        .filter(col("full_date") >= WAREHOUSE_PERIOD.first + timedelta(days - 1))
        .withColumn(
            "percentage_arrested", percentage("window_arrests", "window_incidents")
        )
    )


def weekly_district_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count weekly incidents per district, with a weekday/weekend split and year-over-year change.

    Weeks follow the warehouse calendar: they start on Sunday and never cross a year boundary.
    """
    day = extract_date("occurred_at")
    weekly_counts = (
        read_clean_incidents(spark, source_dir)
        .groupBy(
            "district",
            extract_year(day).alias("year"),
            sunday_week_of_year(day).alias("year_week"),
        )
        .agg(
            count("*").alias("incident_count"),
            count_if(is_weekday(day)).alias("weekday_count"),
            count_false(is_weekday(day)).alias("weekend_count"),
        )
    )
    prior_year_window = (
        Window.partitionBy("district", "year_week").orderBy("year").rangeBetween(-1, -1)
    )
    prior_count = coalesce(F.sum("incident_count").over(prior_year_window), lit(0))
    change = col("incident_count") - col("prior_year_count")
    return weekly_counts.withColumn(
        "prior_year_count", when(col("year") > WAREHOUSE_PERIOD.first.year, prior_count)
    ).withColumn("change_pct", percentage(change, "prior_year_count"))
