"""Incident version history with a validity interval for each version (SCD Type 2)."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    struct,
)

from blotter.frames import stack
from blotter.functions.dates import timestamp_ntz_literal, extract_date
from blotter.operators.joins import broadcast_if_small
from blotter.operators.ranking import get_latest_per_key
from blotter.sources.incidents import EXTRACTED_COLUMNS
from blotter.storage.scratch import stage, staging_scope
from blotter.storage.tables import TableFolder
from blotter.warehouse.revisions import to_change_feed

RECORD_COLUMNS = ("case_number", *EXTRACTED_COLUMNS)
VALIDITY_COLUMNS = ("version_no", "valid_from", "valid_to", "ended_by", "revision_id")

# Partition windows by key and day to limit skew. Cross-day windows use one summary row per day.
_KEY_DAY_COLUMNS = ["unique_key", "day"]


class IncidentHistory:
    """Persisted incident history for point-in-time reporting."""

    NAME = "incident_history"

    def __init__(self, spark: SparkSession, root: str):
        self._folder = TableFolder(spark, root)

    def rebuild(self, incidents_df: DataFrame, feed_df: DataFrame) -> None:
        """Overwrite the history. Incidents absent from the feed are copied without sorting."""
        originals_df = to_change_feed(incidents_df)
        with staging_scope():
            revised_keys_df = broadcast_if_small(
                stage(feed_df.select("unique_key").distinct())
            )
            unrevised_df = originals_df.join(
                revised_keys_df, "unique_key", "anti"
            ).withColumns({"version_no": lit(1), "valid_from": col("updated_on")})
            events_df = originals_df.join(
                revised_keys_df, "unique_key", "semi"
            ).unionByName(feed_df)
            deduplicated_df = get_latest_per_key(
                events_df, ["unique_key", "updated_on"], ["revision_id"]
            )
            changes_df = _drop_unchanged_versions(
                stage(deduplicated_df.withColumn("day", extract_date("updated_on")))
            )
            versions_df = stack([_with_validity(stage(changes_df)), unrevised_df])
            self._folder.overwrite(
                self.NAME,
                versions_df.select("unique_key", *VALIDITY_COLUMNS, *RECORD_COLUMNS),
            )

    def rows(self) -> DataFrame:
        return self._folder.read(self.NAME)

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return a snapshot of the incidents at ``timestamp``, with the landed table's columns."""
        as_of_ts = timestamp_ntz_literal(timestamp)
        not_expired = isnull("valid_to") | (col("valid_to") > as_of_ts)
        snapshot_df = self.rows().filter((col("valid_from") <= as_of_ts) & not_expired)
        return snapshot_df.select(
            "unique_key", *RECORD_COLUMNS, col("valid_from").alias("updated_on")
        )


def _drop_unchanged_versions(df: DataFrame) -> DataFrame:
    """Drop versions identical to the previous one for the same key. Withdrawals are always kept."""
    state = struct("withdrawn", *RECORD_COLUMNS)
    daily_df = df.groupBy(*_KEY_DAY_COLUMNS).agg(
        max_by(state, "updated_on").alias("closing")
    )
    opening_state_df = daily_df.select(
        *_KEY_DAY_COLUMNS, lag("closing").over(_across_days_window()).alias("opening")
    )
    previous_state = coalesce(lag(state).over(_within_day_window()), "opening")
    flagged_df = df.join(opening_state_df, _KEY_DAY_COLUMNS).withColumn(
        "restates", state.eqNullSafe(previous_state)
    )
    return flagged_df.filter("withdrawn OR NOT restates").select(*df.columns)


def _with_validity(changes_df: DataFrame) -> DataFrame:
    """Add per-key version numbers and validity intervals ending at the next change or withdrawal."""
    event = struct("updated_on", "withdrawn")
    is_record = ~col("withdrawn")
    daily_df = changes_df.groupBy(*_KEY_DAY_COLUMNS).agg(
        F.min(event).alias("first_event"), count_if(is_record).alias("records")
    )
    cross_day_df = daily_df.select(
        *_KEY_DAY_COLUMNS,
        lead("first_event").over(_across_days_window()).alias("later_event"),
        (F.sum("records").over(_across_days_window()) - col("records")).alias(
            "earlier_records"
        ),
    )
    versioned_df = changes_df.join(cross_day_df, _KEY_DAY_COLUMNS).select(
        "*",
        (col("earlier_records") + count_if(is_record).over(_within_day_window())).alias(
            "version_no"
        ),
        coalesce(lead(event).over(_within_day_window()), "later_event").alias("next"),
    )
    return versioned_df.filter(is_record).selectExpr(
        "*",
        "updated_on AS valid_from",
        "next.updated_on AS valid_to",
        "CASE next.withdrawn WHEN true THEN 'withdrawal' WHEN false THEN 'change' END AS ended_by",
    )


def _within_day_window() -> WindowSpec:
    return Window.partitionBy(*_KEY_DAY_COLUMNS).orderBy("updated_on")


def _across_days_window() -> WindowSpec:
    return Window.partitionBy("unique_key").orderBy("day")
