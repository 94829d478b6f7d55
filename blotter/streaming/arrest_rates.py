"""Streaming arrest rates, updated as incidents and their revisions arrive."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from blotter.frames import stack
from blotter.functions.columns import replace_nan_with_null
from blotter.functions.dates import extract_date
from blotter.functions.measures import count_false, percentage_arrested, sum_counts
from blotter.operators.cleaning import is_complete
from blotter.session import run_concurrently
from blotter.sources.incidents import EXTRACTED_COLUMNS, filter_by_period
from blotter.sources.landing import read_source
from blotter.storage.incremental import Update, collect_partition_values
from blotter.storage.scratch import stage
from blotter.streaming.backfill import DEFAULT_BATCHES, backfill
from blotter.streaming.feed import MicroBatchJob
from blotter.warehouse.revisions import (
    ROWS_PER_KEY_RANGE,
    VERSION_COLUMNS,
    KeyRanges,
    to_change_feed,
    counted_month,
    get_superseding_changes,
)


class DailyArrestRate(MicroBatchJob):
    """A streaming aggregation with one state row per day and district in the warehouse period."""

    source = "incidents"
    output_mode = "complete"
    TABLE = "daily_arrest_rate"
    # The state is small, so avoid spreading it over a large cluster's thousands of partitions.
    stream_settings = {"spark.sql.shuffle.partitions": "4"}

    def transform(self, stream: DataFrame) -> DataFrame:
        incidents = replace_nan_with_null(filter_by_period(stream))
        return (
            incidents.withColumn("clean", is_complete(incidents, EXTRACTED_COLUMNS))
            .groupBy(extract_date("occurred_at").alias("full_date"), "district")
            .agg(
                count_if("clean").alias("incident_count"),
                count_if(col("clean") & col("arrest")).alias("arrest_count"),
                count_false("clean").alias("dropped_count"),
            )
            .select("*", percentage_arrested())
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        update.replace(self.TABLE, batch)

    def result(self) -> DataFrame:
        return self.store.read(self.TABLE)


class RevisedArrestRate(MicroBatchJob):
    """Maintains monthly totals per district, adding revisions and retracting superseded versions.

    A narrow, append-only log records the contribution of each version of each key. A batch reads
    only the key ranges that contain its keys, and writes only its changes and the totals table.
    """

    source = "incident_revisions"
    LOG, TABLE = "incident_versions", "monthly_arrest_rate"

    def seed(
        self, incidents: DataFrame, rows_per_range: int = ROWS_PER_KEY_RANGE
    ) -> None:
        """Initialize state from the unrevised incidents, unless it is already initialized."""
        if self.LOG not in self.store:
            ranges = KeyRanges.of(incidents, rows_per_range)
            versions = ranges.place(self.transform(to_change_feed(incidents)))
            with self.store.update(layout=asdict(ranges)) as update:
                update.append(
                    self.LOG, versions.hint("rebalance", "key_range"), "key_range"
                )
                update.replace(
                    self.TABLE, _sum_deltas([_signed_deltas(update.read(self.LOG), 1)])
                )

    def transform(self, stream: DataFrame) -> DataFrame:
        month = counted_month(stream).alias("month_start")
        return stream.select(
            "unique_key", *VERSION_COLUMNS, month, "district", "arrest"
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        if self.LOG not in self.store:
            raise RuntimeError(
                "seed the job with the incidents before it follows their revisions"
            )
        batch = KeyRanges(**self.store.notes["layout"]).place(batch)
        stored_versions = self.store.read(
            self.LOG, collect_partition_values(batch, "key_range")
        )
        changes = stage(
            get_superseding_changes(batch, stored_versions).hint(
                "rebalance", "key_range"
            )
        )
        retractions = _signed_deltas(changes.select("previous.*"), -1)
        totals = _sum_deltas([self.result(), retractions, _signed_deltas(changes, 1)])
        run_concurrently(
            self.spark,
            partial(update.append, self.LOG, changes.drop("previous"), "key_range"),
            partial(update.replace, self.TABLE, totals),
        )

    def result(self) -> DataFrame:
        return self.store.read(self.TABLE)


def _signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    return versions.dropna(subset="month_start").select(
        "month_start",
        "district",
        lit(sign).alias("incident_count"),
        (col("arrest").cast("int") * sign).alias("arrest_count"),
    )


def _sum_deltas(deltas: list[DataFrame]) -> DataFrame:
    return (
        stack(deltas)
        .groupBy("month_start", "district")
        .agg(*sum_counts("incident_count", "arrest_count"))
        .filter(col("incident_count") > 0)
        .select("*", percentage_arrested())
    )


def stream_daily_arrest_rate(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally compute daily incident counts, arrest rates and dropped rows per district."""
    return backfill(DailyArrestRate(spark, out_dir), source_dir, batches)


def stream_revised_kpi(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain the monthly arrest KPI as revisions update or delete incidents.

    The result has one row per month and district. Only a record's latest version is counted, and
    only if it is clean.
    """
    job = RevisedArrestRate(spark, out_dir)
    job.seed(read_source(spark, source_dir, "incidents"))
    return backfill(job, source_dir, batches)
