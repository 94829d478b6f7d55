"""Streaming join of temperature and precipitation readings that arrive in separate payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from blotter.functions.dates import date_key, extract_year
from blotter.operators.joins import broadcast_if_small
from blotter.sources.weather import PAIR_JOIN_KEY, pair_readings, get_valid_readings
from blotter.storage.incremental import Update, collect_partition_values
from blotter.storage.scratch import stage
from blotter.streaming.backfill import DEFAULT_BATCHES, backfill
from blotter.streaming.feed import NUM_SHARDS, MicroBatchJob


class WeatherPairs(MicroBatchJob):
    """Micro-batch job that appends new temperature and precipitation pairs.

    All readings are retained because a match can arrive arbitrarily late. A pair is new if either
    of its readings is new. Readings are hash-partitioned into ``shards`` by station and year. Each
    batch reads only the affected shards, once, and filters them to the batch's join keys.
    """

    source = "weather_payloads"
    READINGS, TABLE = "weather_readings", "weather_pairs"

    def __init__(
        self, spark: SparkSession, out_dir: str | None = None, shards: int = NUM_SHARDS
    ):
        super().__init__(spark, out_dir, shards=shards)
        self.shards = shards

    def transform(self, stream_df: DataFrame) -> DataFrame:
        shard = pmod(
            xxhash64("station_id", extract_year("observed_at")), lit(self.shards)
        )
        return get_valid_readings(stream_df).select(
            *PAIR_JOIN_KEY, "datatype", "raw_value", shard.alias("shard")
        )

    def apply(self, batch_df: DataFrame, update: Update) -> None:
        incoming_df = stage(batch_df.hint("rebalance", "shard"))
        update.append(self.READINGS, incoming_df, "shard")
        readings_df = incoming_df.withColumn("is_new", lit(True))
        if self.READINGS in self.store:
            stored_df = self.store.read(
                self.READINGS, collect_partition_values(incoming_df, "shard")
            )
            batch_keys_df = broadcast_if_small(incoming_df.select(*PAIR_JOIN_KEY))
            matched_df = stored_df.join(batch_keys_df, list(PAIR_JOIN_KEY), "left_semi")
            readings_df = readings_df.unionByName(
                matched_df.withColumn("is_new", lit(False))
            )
        pairs_df = pair_readings(readings_df, wanted=col("is_new"))
        date_id = date_key("observed_at").alias("date_id")
        update.append(
            self.TABLE, pairs_df.select("station_id", date_id, "temp", "prcp")
        )

    def result(self) -> DataFrame:
        return self.store.read(self.TABLE)


def stream_weather_pairs(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Backfill temperature and precipitation pairs for all stations, including late arrivals."""
    return backfill(WeatherPairs(spark, out_dir), source_dir, num_batches)
