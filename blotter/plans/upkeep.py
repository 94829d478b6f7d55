"""Warehouse maintenance jobs: compaction, version history, record recovery and key mapping."""

import logging
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    to_date,
    when,
)

from blotter.frames import create_literal_df, stack, union_with_label
from blotter.functions.dates import month_of_key, extract_year
from blotter.operators.cleaning import is_complete
from blotter.plans.model import TRACKED_CODES
from blotter.session import map_concurrently
from blotter.sources.extracts import Extracts
from blotter.sources.incidents import (
    EXTRACTED_COLUMNS,
    filter_clean_incidents,
    filter_by_period,
)
from blotter.sources.landing import read_source
from blotter.storage.compaction import (
    TARGET_FILE_BYTES,
    compact_partitions,
    get_partition_file_stats,
)
from blotter.storage.incremental import IncrementalTables, collect_partition_values
from blotter.storage.scratch import new_folder, stage, stage_result, staging_scope
from blotter.storage.tables import TableFolder
from blotter.warehouse.build import derive_table
from blotter.warehouse.dimensions import (
    INCIDENT_DIMENSIONS,
    LOCATION_DIMENSION,
    Dimension,
    build_incident_dimensions,
)
from blotter.warehouse.facts import add_dimension_keys
from blotter.warehouse.history import IncidentHistory
from blotter.warehouse.inspection import Tables
from blotter.warehouse.recovery import ESTIMATE_COLUMNS, recover_locations
from blotter.warehouse.revisions import get_revised_incidents
from blotter.warehouse.schema import CODE_DIM, COLUMNS, INCIDENT_FACT
from blotter.warehouse.store import MONTH_PARTITION_COLUMN

log = logging.getLogger(__name__)


def compact_incident_fact(
    spark: SparkSession,
    source_dir: str,
    out_dir: str | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact small files left by incremental loads of the incident fact, preserving all rows.

    First loads any batches missing from ``out_dir``, one per publication year. Only partitions with
    more files than ``target_bytes`` requires are rewritten. Replaced files are deleted if this run
    wrote them, and otherwise left for retention cleanup. Returns statistics for each month.
    """
    store = IncrementalTables(spark, out_dir or new_folder(spark, "delivered-fact"))
    _load_pending_fact_batches(Extracts(spark, source_dir), store)

    def compact_and_summarize() -> DataFrame:
        stats_before = compact_partitions(
            store, INCIDENT_FACT, MONTH_PARTITION_COLUMN, "date_id", target_bytes
        )
        stats_after = get_partition_file_stats(
            store.folders(INCIDENT_FACT), MONTH_PARTITION_COLUMN
        )
        monthly_counts = (
            store.read(INCIDENT_FACT)
            .groupBy(MONTH_PARTITION_COLUMN)
            .agg(
                F.count("*").alias("row_count"),
                count_if("arrest").alias("arrest_count"),
                count_distinct("location_id").alias("location_count"),
            )
        )
        summary = (
            _delivery_counts(spark, store)
            .join(monthly_counts, MONTH_PARTITION_COLUMN)
            .join(
                stats_before.toDF(
                    MONTH_PARTITION_COLUMN, "files_before", "bytes_before"
                ),
                MONTH_PARTITION_COLUMN,
            )
            .join(
                stats_after.selectExpr(MONTH_PARTITION_COLUMN, "files AS files_after"),
                MONTH_PARTITION_COLUMN,
            )
        )
        month_start = to_date(col(MONTH_PARTITION_COLUMN).cast("string"), "yyyyMM")
        return summary.select(month_start.alias("month_start"), "*").drop(
            MONTH_PARTITION_COLUMN
        )

    return stage_result(compact_and_summarize)


def _load_pending_fact_batches(extracts: Extracts, store: IncrementalTables) -> None:
    """Load pending batches. A changed source invalidates the ids and forces a full reload."""
    fingerprint = extracts.stamp("incidents")
    is_current = store.notes.get("source") == fingerprint
    if is_current and not store.notes["outstanding"]:
        return
    with staging_scope():
        fact_with_batches = derive_table(extracts, INCIDENT_FACT).select(
            *COLUMNS[INCIDENT_FACT],
            month_of_key("date_id").alias(MONTH_PARTITION_COLUMN),
            extract_year("updated_on").alias("delivery"),
        )
        fact = stage(fact_with_batches)
        if not is_current:
            years = sorted(collect_partition_values(fact, "delivery"))
            with store.update(
                source=fingerprint, outstanding=years, deliveries={}
            ) as update:
                update.replace(
                    INCIDENT_FACT,
                    fact.drop("delivery").limit(0),
                    MONTH_PARTITION_COLUMN,
                )
        for year in store.notes["outstanding"]:
            batch = fact.filter(col("delivery") == year).hint(
                "rebalance", MONTH_PARTITION_COLUMN
            )
            with store.update(outstanding=store.notes["outstanding"][1:]) as update:
                added = update.add(
                    INCIDENT_FACT, batch.drop("delivery"), MONTH_PARTITION_COLUMN
                )
                batch_counts = Counter(store.notes["deliveries"])
                update.notes["deliveries"] = batch_counts + Counter(added.partitions())


def _delivery_counts(spark: SparkSession, store: IncrementalTables) -> DataFrame:
    counts = [
        {MONTH_PARTITION_COLUMN: int(month), "delivery_count": count}
        for month, count in store.notes["deliveries"].items()
    ]
    return create_literal_df(
        spark, counts, f"{MONTH_PARTITION_COLUMN} int, delivery_count bigint"
    )


def incident_version_history(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 incident history, with each version's start time and end reason.

    No-op changes create no version, and duplicate or out-of-order messages do not affect the
    result. Use ``IncidentHistory(spark, out_dir).as_of(timestamp)`` for point-in-time queries.
    """
    history = IncidentHistory(spark, out_dir or new_folder(spark, "history"))
    history.rebuild(
        read_source(spark, source_dir, "incidents"),
        read_source(spark, source_dir, "incident_revisions"),
    )
    return history.rows()


def recover_dropped_incidents(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Impute locations for incidents dropped by cleaning, using their block's most frequent match.

    Recovered rows are flagged as estimates and written to ``recovered_incidents``, separate from
    the fact table. The rest go to ``quarantined_incidents`` with a reason. Returns one row per
    recovered or quarantined incident.
    """
    incidents = filter_by_period(read_source(spark, source_dir, "incidents"))
    folder = TableFolder(spark, out_dir or new_folder(spark, "recovered"))
    with staging_scope():
        dropped = stage(incidents.filter(~is_complete(incidents, EXTRACTED_COLUMNS)))
        classified = stage(
            recover_locations(
                dropped, LOCATION_DIMENSION.build(filter_clean_incidents(incidents))
            )
        )
        recovered = classified.filter("status = 'recovered'").withColumn(
            "is_estimated", lit(True)
        )
        quarantined = classified.filter("status != 'recovered'").select(
            *incidents.columns, "status"
        )
        recovered, quarantined = folder.publish(
            {"recovered_incidents": recovered, "quarantined_incidents": quarantined}
        ).values()
    status_columns = ("unique_key", "status")
    return stack(
        [
            recovered.select(*status_columns, *ESTIMATE_COLUMNS),
            quarantined.select(*status_columns),
        ]
    )


def map_rebuilt_keys(
    spark: SparkSession, source_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map surrogate keys built from the raw incidents to those of a rebuild with all revisions.

    A rebuild reassigns offence and location ids, so ids stored elsewhere become stale. Both builds
    are written to ``out_dir`` as ``old`` and ``new``, and the mapping as ``id_mapping``.
    """
    root = out_dir or new_folder(spark, "rebuilt-keys")
    raw_incidents = read_source(spark, source_dir, "incidents")
    with staging_scope():
        revisions = read_source(spark, source_dir, "incident_revisions")
        inputs = {
            "old": raw_incidents,
            "new": get_revised_incidents(raw_incidents, revisions),
        }
        builds = map_concurrently(
            spark,
            lambda version: _write_star_schema(inputs[version], f"{root}/{version}"),
            inputs,
        )
    for version, tables in builds.items():
        for offence in (
            tables[CODE_DIM].filter(col("code_id").isin(*TRACKED_CODES)).collect()
        ):
            log.info("tracked in the %s build: %s", version, offence.asDict())
    mappings = {
        dimension.name: _map_ids(dimension, **builds)
        for dimension in INCIDENT_DIMENSIONS
    }
    return TableFolder(spark, root).overwrite(
        "id_mapping", union_with_label(mappings, "table_name")
    )


def _write_star_schema(incidents: DataFrame, root: str) -> Tables:
    """Write the incident fact table and its two dimensions."""
    clean_incidents = filter_clean_incidents(incidents)
    dimensions = build_incident_dimensions(clean_incidents)
    tables = dimensions | {
        INCIDENT_FACT: add_dimension_keys(
            clean_incidents, lambda dim: dimensions[dim.name]
        )
    }
    folder = TableFolder(incidents.sparkSession, root)
    return folder.publish(
        {name: df.select(*COLUMNS[name]) for name, df in tables.items()}
    )


def _map_ids(dimension: Dimension, old: Tables, new: Tables) -> DataFrame:
    def get_members_with_counts(version: str, tables: Tables) -> DataFrame:
        fact_counts = tables[INCIDENT_FACT].groupBy(dimension.id_column).count()
        renames = {
            dimension.id_column: f"{version}_id",
            "count": f"{version}_fact_rows",
        }
        return (
            tables[dimension.name]
            .join(fact_counts, dimension.id_column)
            .withColumnsRenamed(renames)
        )

    status = (
        when(isnull("old_id"), "added")
        .when(isnull("new_id"), "removed")
        .when(col("old_id") == col("new_id"), "kept")
        .otherwise("renumbered")
    )
    joined = get_members_with_counts("old", old).join(
        get_members_with_counts("new", new), list(dimension.natural_key), "full"
    )
    count_columns = ["old_fact_rows", "new_fact_rows"]
    return joined.select(
        "old_id", "new_id", *count_columns, status.alias("status")
    ).fillna(0, count_columns)
