"""Incremental dimension loads with stable surrogate ids, and upserts into the incident fact."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    explode,
    isnotnull,
    lit,
)

from blotter.frames import stack
from blotter.functions.measures import total
from blotter.session import run_concurrently
from blotter.storage.incremental import IncrementalTables, Update
from blotter.storage.scratch import stage
from blotter.warehouse.dimensions import Dimension
from blotter.warehouse.facts import add_dimension_keys
from blotter.warehouse.revisions import (
    VERSION_COLUMNS,
    to_change_feed,
    counted_month,
    upsert_versions,
    get_superseding_changes,
    exclude_changed_keys,
)
from blotter.warehouse.schema import COLUMNS, INCIDENT_FACT

KEYED_FACT_COLUMNS = ("unique_key", *COLUMNS[INCIDENT_FACT])


def extend_dimensions_and_add_keys(
    update: Update, incidents_df: DataFrame
) -> DataFrame:
    """Append new offences and locations to the dimensions, and add keys to cleaned incidents.

    Each dimension's maximum id is recorded in the journal to avoid scanning for it.
    """

    def extend_dimension(dimension: Dimension) -> DataFrame:
        journal_key = f"last_{dimension.id_column}"
        last_id = update.notes.get(journal_key)
        if dimension.name in update.store:
            stored_df = update.store.read(dimension.name)
            members_df = dimension.extend(
                stored_df, incidents_df, "unique_key", last_id
            )
            new_members_df = members_df.filter("is_new")
        else:
            members_df = new_members_df = dimension.build(incidents_df)
        update.append(dimension.name, new_members_df.select(dimension.columns))
        update.notes[journal_key] = (
            new_members_df.agg(F.max(dimension.id_column)).first()[0] or last_id
        )
        return members_df

    return add_dimension_keys(incidents_df, extend_dimension)


class RevisableFact:
    """The incident fact, partitioned by month so revisions rewrite only the affected partitions.

    A narrow version log records each key's versions and the month each was counted in. It
    determines whether a change supersedes the stored version, and which partition a moved or
    withdrawn incident must be removed from.
    """

    LOG = "incident_versions"
    LOG_COLUMNS = ("unique_key", *VERSION_COLUMNS, "month_start")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = IncrementalTables(spark, root)

    @property
    def exists(self) -> bool:
        return INCIDENT_FACT in self.store

    def rows(self) -> DataFrame:
        return self.store.read(INCIDENT_FACT)

    def create(self, incidents_df: DataFrame, feed_df: DataFrame) -> None:
        """Create the fact and its dimensions from ``incidents_df`` with ``feed_df`` applied."""
        if self.exists:
            raise FileExistsError(f"{self.store.root} already holds a fact")
        versions_df = to_change_feed(incidents_df)
        with self.store.update() as update:
            changes_df = stage(
                get_superseding_changes(
                    feed_df, versions_df.select("unique_key", *VERSION_COLUMNS)
                )
            )
            current_df = upsert_versions(versions_df, changes_df).withColumn(
                "month_start", counted_month(versions_df)
            )
            self._store(update, current_df, kept=[], replaced=[])

    def refresh(self, feed_df: DataFrame) -> DataFrame:
        """Apply a batch of revisions and return monthly row and arrest counts before and after."""
        superseding_df = get_superseding_changes(feed_df, self.store.read(self.LOG))
        superseding_df = superseding_df.withColumn(
            "month_start", counted_month(feed_df)
        )
        before_df, changes_df = run_concurrently(
            self.spark, self.rows, partial(stage, superseding_df)
        )
        months = array_compact(
            array_distinct(array("month_start", "previous.month_start"))
        )
        change_months_df = changes_df.select(explode(months).alias("month_start"))
        # Safe to collect: only months within the warehouse period are included.
        affected_months = [
            row.month_start for row in change_months_df.distinct().collect()
        ]
        unchanged_df = exclude_changed_keys(
            changes_df, before_df.filter(col("month_start").isin(affected_months))
        )
        with self.store.update() as update:
            self._store(update, changes_df, [unchanged_df], affected_months)
        return _build_monthly_report(before_df, self.rows(), change_months_df)

    def _store(
        self,
        update: Update,
        versions_df: DataFrame,
        kept: list[DataFrame],
        replaced: list[date],
    ) -> None:
        def write_fact() -> None:
            keyed_df = extend_dimensions_and_add_keys(
                update, versions_df.filter(isnotnull("month_start"))
            )
            # Rebalance new rows by month to avoid small files. Unchanged rows need no shuffle.
            new_df = keyed_df.select(*KEYED_FACT_COLUMNS, "month_start").hint(
                "rebalance", "month_start"
            )
            update.replace_partitions(
                INCIDENT_FACT, stack([new_df, *kept]), "month_start", replaced
            )

        write_log = partial(
            update.append, self.LOG, versions_df.select(*self.LOG_COLUMNS)
        )
        run_concurrently(self.spark, write_fact, write_log)


def _build_monthly_report(
    before_df: DataFrame, after_df: DataFrame, change_months_df: DataFrame
) -> DataFrame:
    def select_metrics(fact_df: DataFrame, suffix: str) -> DataFrame:
        return fact_df.selectExpr(
            "month_start", f"1 AS rows_{suffix}", f"int(arrest) AS arrests_{suffix}"
        )

    metric_dfs = [
        select_metrics(before_df, "before"),
        select_metrics(after_df, "after"),
    ]
    count_columns = (
        "rows_before",
        "rows_after",
        "arrests_before",
        "arrests_after",
        "changed_keys",
    )
    return (
        stack([*metric_dfs, change_months_df.withColumn("changed_keys", lit(1))])
        .groupBy("month_start")
        .agg(*(total(name).alias(name) for name in count_columns))
    )
