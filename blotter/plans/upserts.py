"""Incremental jobs that update stored tables without a full rebuild.

Each job creates its table in ``out_dir`` if it does not exist, then merges the source changes.
Merges are idempotent, so a job can safely be rerun after a failure or when new changes
arrive.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from blotter.functions.dates import timestamp_ntz_literal
from blotter.sources.incidents import filter_clean_incidents, read_clean_incidents
from blotter.sources.landing import read_source
from blotter.storage.incremental import IncrementalTables
from blotter.storage.scratch import new_folder, stage_result
from blotter.warehouse.dimensions import LOCATION_DIMENSION
from blotter.warehouse.growing import RevisableFact
from blotter.warehouse.releases import SeriesTable
from blotter.warehouse.revisions import IncidentTable


def upsert_incident_revisions(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the change feed of late reports, corrections and withdrawals into the incident table.

    Returns the updated table. ``revision_id`` is null where the original record is still
    current.
    """
    table = IncidentTable(spark, out_dir or new_folder(spark, "incidents"))
    if not table.exists:
        table.create(read_source(spark, source_dir, "incidents"))
    table.merge(read_source(spark, source_dir, "incident_revisions"))
    return table.rows()


def extend_location_dim(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append new locations from the change feed to the dimension, keeping existing surrogate keys.

    Returns the full dimension, with ``is_new`` flagging rows added from a change feed.
    """
    store = IncrementalTables(spark, out_dir or new_folder(spark, "locations"))
    columns = [*LOCATION_DIMENSION.columns, "is_new"]
    if LOCATION_DIMENSION.name not in store:
        with store.update() as update:
            initial_dim = LOCATION_DIMENSION.build(
                read_clean_incidents(spark, source_dir)
            )
            update.replace(
                LOCATION_DIMENSION.name,
                initial_dim.withColumn("is_new", lit(False)).select(columns),
            )

    revisions = read_source(spark, source_dir, "incident_revisions").filter(
        ~col("withdrawn")
    )
    with store.update() as update:
        extended_dim = LOCATION_DIMENSION.extend(
            store.read(LOCATION_DIMENSION.name),
            filter_clean_incidents(revisions),
            "revision_id",
        )
        update.append(
            LOCATION_DIMENSION.name, extended_dim.filter("is_new").select(columns)
        )
    return store.read(LOCATION_DIMENSION.name)


def refresh_changed_fact_months(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    since: datetime = datetime(2019, 1, 1),
) -> DataFrame:
    """Apply pending revisions to the fact table, reloading only the affected month partitions.

    The initial load uses the incidents and the revisions before ``since``. Late-arriving revisions
    are processed regardless of their date. Returns a before/after comparison for every month.
    """
    revisions = read_source(spark, source_dir, "incident_revisions")
    fact = RevisableFact(spark, out_dir or new_folder(spark, "revisable-fact"))
    if not fact.exists:
        initial_revisions = revisions.filter(
            col("updated_on") < timestamp_ntz_literal(since)
        )
        fact.create(read_source(spark, source_dir, "incidents"), initial_revisions)
    return stage_result(lambda: fact.refresh(revisions))


def upsert_series_releases(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    since: date = date(2016, 1, 1),
) -> DataFrame:
    """Upsert labor releases, keeping one current value per series and month.

    The initial load uses releases before ``since``. Late-arriving releases are processed regardless
    of their date. ``first_value`` retains the earliest release to show how much a value changed.
    """
    series = read_source(spark, source_dir, "labor_series")
    table = SeriesTable(spark, out_dir or new_folder(spark, "series"))
    if not table.exists:
        table.merge(series.filter(col("released_on") < since))
    table.merge(series)
    return table.rows()
