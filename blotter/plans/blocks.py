"""Street block reports. Each pre-aggregates to counts, so a very busy block does not cause skew."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct, unix_date

from blotter.functions.dates import period_start, extract_year
from blotter.functions.measures import only_value, percentage
from blotter.operators.ranking import get_top_per_group
from blotter.operators.regression import sparse_line_fit
from blotter.period import WAREHOUSE_PERIOD
from blotter.sources.incidents import CODE_COLUMNS, read_clean_incidents


def block_code_variety(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the distinct offence codes per block, and report the code and type where unique.

    If a block has several codes or types, that column is shown as ``*``.
    """
    offence_counts = (
        read_clean_incidents(spark, source_dir).groupBy("block", *CODE_COLUMNS).count()
    )
    return offence_counts.groupBy("block").agg(
        F.sum("count").alias("incident_count"),
        count("*").alias("distinct_codes"),
        *(only_value(name).alias(f"only_{name}") for name in CODE_COLUMNS),
    )


def block_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit a linear trend to each block's monthly counts to show where incidents rise or fall.

    Months with no incidents are included in the fit with a count of 0.
    """
    monthly_counts = (
        read_clean_incidents(spark, source_dir)
        .groupBy("block", period_start("occurred_at", "month").alias("month_start"))
        .count()
    )
    month_epoch_days = [
        (month - date(1970, 1, 1)).days for month in WAREHOUSE_PERIOD.months
    ]
    fit = sparse_line_fit(unix_date("month_start"), "count", month_epoch_days)
    return monthly_counts.groupBy("block").agg(
        F.sum("count").alias("incident_count"),
        count("*").alias("active_months"),
        fit["slope"].alias("slope_per_day"),
        fit["intercept"].alias("intercept"),
        fit["r_squared"].alias("r_squared"),
    )


def top_blocks_per_district(
    spark: SparkSession, source_dir: str, top: int = 10
) -> DataFrame:
    """Return the busiest blocks per district and year, with their share and most common offence."""
    group_keys = ["district", "year"]
    offence_counts = (
        read_clean_incidents(spark, source_dir)
        .groupBy(
            "district",
            extract_year("occurred_at").alias("year"),
            "block",
            "primary_type",
        )
        .count()
    )
    most_frequent_type = F.min(struct(-col("count"), "primary_type"))["primary_type"]
    block_counts = offence_counts.groupBy(*group_keys, "block").agg(
        F.sum("count").alias("incident_count"),
        most_frequent_type.alias("top_primary_type"),
    )
    # Use an aggregate: a window sum would shuffle all of a district's blocks into one task.
    district_totals = offence_counts.groupBy(*group_keys).agg(
        F.sum("count").alias("district_count")
    )
    top_blocks = get_top_per_group(
        block_counts, group_keys, [desc("incident_count"), "block"], top
    )
    running_total = F.sum("incident_count").over(
        Window.partitionBy(*group_keys).orderBy("position")
    )
    return top_blocks.join(district_totals, group_keys).select(
        *group_keys,
        "position",
        "block",
        "incident_count",
        percentage("incident_count", "district_count").alias("pct_of_district"),
        percentage(running_total, "district_count").alias("cumulative_pct"),
        "top_primary_type",
    )
