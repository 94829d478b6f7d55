"""Streaming load of the incident fact table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if

from blotter.functions.measures import count_false
from blotter.operators.cleaning import is_complete
from blotter.operators.joins import lookup_join
from blotter.session import run_concurrently
from blotter.sources.incidents import EXTRACTED_COLUMNS, filter_by_period
from blotter.storage.incremental import Update
from blotter.streaming.backfill import DEFAULT_BATCHES, backfill
from blotter.streaming.feed import MicroBatchJob
from blotter.warehouse.dimensions import INCIDENT_DIMENSIONS
from blotter.warehouse.growing import KEYED_FACT_COLUMNS, extend_dimensions_and_add_keys
from blotter.warehouse.schema import INCIDENT_FACT

log = logging.getLogger(__name__)


class IncidentFact(MicroBatchJob):
    """Appends to the fact table and both dimensions atomically to prevent orphaned fact rows."""

    source = "incidents"

    def transform(self, stream: DataFrame) -> DataFrame:
        is_clean = is_complete(stream, EXTRACTED_COLUMNS).alias("clean")
        return filter_by_period(stream).select(
            "unique_key", *EXTRACTED_COLUMNS, is_clean
        )

    def apply(self, batch: DataFrame, update: Update) -> None:
        def load_batch() -> None:
            facts = extend_dimensions_and_add_keys(update, batch.filter("clean"))
            update.append(INCIDENT_FACT, facts.select(*KEYED_FACT_COLUMNS))

        counts = batch.agg(count_if("clean"), count_false("clean"))
        _, (loaded_count, dropped_count) = run_concurrently(
            self.spark, load_batch, counts.first
        )
        update.notes["rows_dropped"] = (
            update.notes.get("rows_dropped", 0) + dropped_count
        )
        log.info(
            "loaded %d incidents and dropped %d incomplete ones",
            loaded_count,
            dropped_count,
        )

    def result(self) -> DataFrame:
        facts = self.store.read(INCIDENT_FACT).drop("description")
        for dimension in INCIDENT_DIMENSIONS:
            dim_df = self.store.read(dimension.name)
            facts = lookup_join(
                facts, dim_df, [dimension.id_column], spread_by=["unique_key"]
            )
        return facts


def stream_incident_fact(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Load the incident fact table incrementally, extending dimensions with stable surrogate keys.

    Return the stored fact table joined to its dimensions, with one row per clean incident.
    """
    return backfill(IncidentFact(spark, out_dir), source_dir, batches)
