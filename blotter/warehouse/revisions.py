"""Resolve current incident versions and maintain an incident table from the change feed.

The current version of each ``unique_key`` has the latest ``updated_on``. Ties prefer a revision
over the original, then the highest ``revision_id``. Withdrawn records are kept as tombstones so
that a late-arriving older change cannot restore them. The result is therefore independent of how
the feed is ordered or batched.
"""

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    floor,
    isnull,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
)

from blotter.frames import stack
from blotter.functions.dates import in_half_open_range, period_start
from blotter.operators.cleaning import is_complete
from blotter.operators.joins import broadcast_if_small, anti_join_parts
from blotter.operators.ranking import get_latest_per_key
from blotter.period import WAREHOUSE_PERIOD
from blotter.session import with_settings
from blotter.sources.incidents import EXTRACTED_COLUMNS
from blotter.storage.incremental import IncrementalTables
from blotter.storage.scratch import stage

log = logging.getLogger(__name__)

VERSION_COLUMNS = ("updated_on", "revision_id")
ROWS_PER_KEY_RANGE = 2_000_000
MAX_KEY_RANGES = 10_000
# Up to this many ranges per task, writing a few extra files is cheaper than a shuffle.
SMALL_RANGE_COUNT = 4
# With one open writer per range, a task avoids sorting its rows and the resulting spill.
_CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": str(SMALL_RANGE_COUNT + 1)
}


def to_change_feed(incidents_df: DataFrame) -> DataFrame:
    """Convert incidents to the change feed schema."""
    return incidents_df.selectExpr(
        "*", "bigint(NULL) AS revision_id", "false AS withdrawn"
    )


def get_superseding_changes(feed_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return each key's latest change in ``feed_df`` if it is newer than all existing versions.

    The ``previous`` struct holds the superseded row, and is null for a new key.
    """
    # Filter to the feed's keys first so that a small feed does not shuffle all existing rows.
    keys_df = broadcast_if_small(feed_df.select("unique_key").distinct())
    affected_df = existing_df.join(keys_df, "unique_key", "left_semi")
    previous_df = get_latest_per_key(
        affected_df, ["unique_key"], VERSION_COLUMNS
    ).select("unique_key", struct(*existing_df.columns).alias("previous"))
    is_newer = struct(*VERSION_COLUMNS) > struct(
        *(f"previous.{name}" for name in VERSION_COLUMNS)
    )
    changes_df = get_latest_per_key(feed_df, ["unique_key"], VERSION_COLUMNS).join(
        previous_df, "unique_key", "left"
    )
    return changes_df.filter(isnull("previous.unique_key") | is_newer)


def exclude_changed_keys(changes_df: DataFrame, df: DataFrame) -> DataFrame:
    """Anti-join ``df`` against the staged ``changes_df``. Keys must be unique in both inputs."""
    return stack(anti_join_parts(df, changes_df, ["unique_key"]))


def upsert_versions(versions_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Upsert ``changes_df`` into ``versions_df`` by ``unique_key``."""
    return exclude_changed_keys(changes_df, versions_df).unionByName(
        changes_df.select(*versions_df.columns)
    )


def get_revised_incidents(incidents_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Return the incidents with the whole feed applied, without materializing a copy of them."""
    versions_df = to_change_feed(incidents_df)
    changes_df = stage(
        get_superseding_changes(
            feed_df, versions_df.select("unique_key", *VERSION_COLUMNS)
        ).drop("previous")
    )
    return (
        upsert_versions(versions_df, changes_df)
        .filter(~col("withdrawn"))
        .select(*incidents_df.columns)
    )


def counted_month(versions_df: DataFrame) -> Column:
    """Return a version's reporting month, or null if it is withdrawn or not a clean incident."""
    in_period = in_half_open_range(
        "occurred_at", WAREHOUSE_PERIOD.start, WAREHOUSE_PERIOD.end
    )
    is_counted = (
        ~col("withdrawn") & in_period & is_complete(versions_df, EXTRACTED_COLUMNS)
    )
    return when(is_counted, period_start("occurred_at", "month"))


@dataclass(frozen=True)
class KeyRanges:
    """Range partitioning of ``unique_key``, initially into ``count`` ranges of equal ``width``."""

    low: float
    width: float
    count: int = 1

    @classmethod
    def of(cls, incidents_df: DataFrame, rows_per_range: int) -> "KeyRanges":
        key = col("unique_key")
        row_count, min_key, max_key = (
            incidents_df.agg(F.count(key), F.min(key), F.max(key)).fillna(0).first()
        )
        range_count = min(max(math.ceil(row_count / rows_per_range), 1), MAX_KEY_RANGES)
        return cls(
            float(min_key),
            float(
                max(math.ceil((max_key - min_key + 1) / range_count), rows_per_range)
            ),
            range_count,
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add the ``key_range`` partition column: the range index modulo ``MAX_KEY_RANGES``."""
        range_index = floor((col("unique_key") - self.low) / self.width)
        return df.withColumn("key_range", pmod(range_index, lit(MAX_KEY_RANGES)))


class IncidentTable:
    """Stores the current version of every incident, clean or not.

    The table is range-partitioned by ``unique_key``. Keys increase in booking order and most
    changes affect recent records, so a merge rewrites only the ranges with a superseding change.
    Rows that are already co-located by range are rewritten without a shuffle.
    """

    NAME = "incidents"

    def __init__(self, spark: SparkSession, root: str):
        self.store = IncrementalTables(spark, root)

    @property
    def exists(self) -> bool:
        return self.NAME in self.store

    def create(
        self, incidents_df: DataFrame, rows_per_range: int = ROWS_PER_KEY_RANGE
    ) -> None:
        ranges = KeyRanges.of(incidents_df, rows_per_range)
        versions_df = ranges.place(to_change_feed(incidents_df))
        if _is_fragmented(versions_df, ranges.count):
            versions_df = _repartition_by_key_range(versions_df, ranges.count)
        with self.store.update(layout=asdict(ranges)) as update:
            update.replace(
                self.NAME,
                with_settings(versions_df, _CONCURRENT_WRITER_SETTINGS),
                "key_range",
            )

    def merge(self, feed_df: DataFrame) -> None:
        """Atomically apply inserts, updates and withdrawals; an interrupted merge has no effect."""
        feed_df = KeyRanges(**self.store.notes["layout"]).place(feed_df)
        existing_df = self.store.read(self.NAME, _count_rows_per_range(feed_df)).select(
            "unique_key", *VERSION_COLUMNS
        )
        with self.store.update() as update:
            changes_df = stage(
                get_superseding_changes(feed_df, existing_df).drop("previous")
            )
            changes_per_range = _count_rows_per_range(changes_df)
            if changes_per_range:
                merged_df = _upsert_ranges(
                    self.store.read(self.NAME, changes_per_range),
                    changes_df,
                    len(changes_per_range),
                )
                merged_df = with_settings(merged_df, _CONCURRENT_WRITER_SETTINGS)
                update.replace_partitions(
                    self.NAME, merged_df, "key_range", changes_per_range
                )
        log.info(
            "merged %d changes into %d key ranges",
            sum(changes_per_range.values()),
            len(changes_per_range),
        )

    def rows(self) -> DataFrame:
        """Return the incidents that are not withdrawn, with their ``revision_id``, if any."""
        return (
            self.store.read(self.NAME)
            .filter(~col("withdrawn"))
            .drop("withdrawn", "key_range")
        )


def _count_rows_per_range(df: DataFrame) -> dict[int, int]:
    """Collect row counts by key range. The result has at most ``MAX_KEY_RANGES`` entries."""
    return dict(df.groupBy("key_range").count().collect())


def _upsert_ranges(
    existing_df: DataFrame, changes_df: DataFrame, range_count: int
) -> DataFrame:
    """Like ``upsert_versions``, but avoid shuffling unchanged rows unless they are fragmented."""
    if _is_fragmented(existing_df, range_count):
        return _repartition_by_key_range(
            upsert_versions(existing_df, changes_df), range_count
        )
    unshuffled_df, *shuffled_dfs = anti_join_parts(
        existing_df, changes_df, ["unique_key"]
    )
    return stack(
        [
            unshuffled_df,
            _repartition_by_key_range(
                stack([*shuffled_dfs, changes_df.select(*existing_df.columns)]),
                range_count,
            ),
        ]
    )


def _is_fragmented(df: DataFrame, range_count: int) -> bool:
    """Return whether writing ``df`` as is would create many files both per task and per range."""
    if range_count <= SMALL_RANGE_COUNT:
        return False
    files_df = df.select(spark_partition_id().alias("task"), "key_range").distinct()
    file_count, task_count = files_df.agg(F.count("*"), count_distinct("task")).first()
    return file_count > SMALL_RANGE_COUNT * max(task_count, range_count)


def _repartition_by_key_range(df: DataFrame, range_count: int) -> DataFrame:
    """Rebalance by key range, if there are many, so tasks do not each write a file per range."""
    return df.hint("rebalance", "key_range") if range_count > SMALL_RANGE_COUNT else df
