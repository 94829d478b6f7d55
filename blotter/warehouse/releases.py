"""A stored table with one current value per labor series and month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from blotter.functions.dates import extract_year
from blotter.sources.labor import get_valid_releases
from blotter.storage.incremental import IncrementalTables, collect_partition_values
from blotter.storage.scratch import stage


class SeriesTable:
    """Stores each month's latest and earliest release, breaking ties by the larger value.

    Both are min/max aggregates, so merges are idempotent and order-independent. The table is
    partitioned by the year of ``month_start``, and a merge rewrites only the changed partitions.
    """

    NAME = "series_months"

    def __init__(self, spark: SparkSession, root: str):
        self.store = IncrementalTables(spark, root)

    @property
    def exists(self) -> bool:
        return self.NAME in self.store

    def merge(self, series_df: DataFrame) -> None:
        """Upsert new and revised months. Rows without a valid value are ignored."""
        months_df = get_valid_releases(series_df, period=None).select(
            "series_id",
            "month_start",
            "series_value",
            "released_on",
            col("series_value").alias("first_value"),
            col("released_on").alias("first_released_on"),
            extract_year("month_start").alias("year"),
        )
        months_df = months_df.withColumn("is_stored", lit(False))
        if self.exists:
            existing_df = self.store.read(
                self.NAME, collect_partition_values(months_df, "year")
            )
            months_df = months_df.unionByName(
                existing_df.withColumn("is_stored", lit(True))
            )

        # Prefer the stored row on ties, so a month changes only if a new release supersedes it.
        latest = F.max(struct("released_on", "series_value", "is_stored"))
        is_new = (~col("is_stored")).alias("is_new")
        earliest = F.min(
            struct("first_released_on", -col("first_value"), "first_value", is_new)
        )
        merged_df = months_df.groupBy("series_id", "month_start", "year").agg(
            *(latest[name].alias(name) for name in ("series_value", "released_on")),
            *(
                earliest[name].alias(name)
                for name in ("first_value", "first_released_on")
            ),
            (~latest["is_stored"] | earliest["is_new"]).alias("has_changed"),
        )
        with self.store.update() as update:
            merged_df = stage(merged_df)
            changed_years = collect_partition_values(
                merged_df.filter("has_changed"), "year"
            )
            replacement_df = merged_df.filter(col("year").isin(changed_years)).drop(
                "has_changed"
            )
            update.replace_partitions(self.NAME, replacement_df, "year", changed_years)

    def rows(self) -> DataFrame:
        return self.store.read(self.NAME).drop("year", "first_released_on")
