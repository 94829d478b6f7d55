"""Detect flare-ups by sessionizing closely spaced incidents on each block."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from blotter.functions.measures import arrest_count_aggs
from blotter.operators.timeseries import build_event_spans, merge_spans
from blotter.sources.incidents import filter_clean_incidents
from blotter.storage.incremental import Update, collect_partition_values
from blotter.storage.scratch import stage
from blotter.streaming.backfill import DEFAULT_BATCHES, backfill
from blotter.streaming.feed import NUM_SHARDS, MicroBatchJob

GAP_HOURS = 72.0
MIN_INCIDENTS = 3


class BlockFlareups(MicroBatchJob):
    """Stores all incident sessions, however short, because late data may extend or merge them.

    Only aggregates are stored per session. Sessions are separated by more than the gap, so their
    number per block is bounded regardless of incident volume. The table is hash-partitioned into
    ``shards`` by block, and a batch reads and rewrites only the shards that it affects.
    """

    source = "incidents"
    TABLE = "block_runs"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str | None = None,
        gap_hours: float = GAP_HOURS,
        min_incidents: int = MIN_INCIDENTS,
        shards: int = NUM_SHARDS,
    ):
        if gap_hours <= 0:
            raise ValueError("the gap must be positive")
        super().__init__(spark, out_dir, gap_hours=gap_hours, shards=shards)
        self.gap = timedelta(hours=gap_hours)
        self.min_incidents = min_incidents
        self.shards = shards

    def transform(self, stream: DataFrame) -> DataFrame:
        return filter_clean_incidents(stream).select("block", "occurred_at", "arrest")

    def apply(self, batch: DataFrame, update: Update) -> None:
        spans = build_event_spans(
            batch, ["block"], "occurred_at", self.gap, arrest_count_aggs()
        )
        spans = stage(
            spans.withColumn("shard", pmod(xxhash64("block"), lit(self.shards)))
        )
        affected_shards = collect_partition_values(spans, "shard")
        if self.TABLE in self.store:
            spans = spans.unionByName(self.store.read(self.TABLE, affected_shards))
        sessions = merge_spans(spans, ["shard", "block"], self.gap).hint(
            "rebalance", "shard"
        )
        update.replace_partitions(self.TABLE, sessions, "shard", affected_shards)

    def result(self) -> DataFrame:
        sessions = self.store.read(self.TABLE).drop("shard")
        return sessions.filter(col("incident_count") >= self.min_incidents)


def stream_block_flareups(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    gap_hours: float = GAP_HOURS,
    min_incidents: int = MIN_INCIDENTS,
) -> DataFrame:
    """Sessionize incidents by block as they arrive and return the flare-ups.

    A session continues while consecutive incidents are at most ``gap_hours`` apart. Sessions with
    at least ``min_incidents`` are reported as flare-ups, which inform patrol allocation.
    """
    return backfill(
        BlockFlareups(spark, out_dir, gap_hours, min_incidents), source_dir, batches
    )
