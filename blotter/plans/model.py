"""Tables, views and ad hoc queries for the reporting model."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, isnotnull, lit, when

from blotter.frames import create_literal_df, stack
from blotter.functions.dates import date_key, extract_year, year_from_date_key
from blotter.functions.measures import sum_counts, total
from blotter.functions.text import flag_as_text
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.session import map_concurrently
from blotter.sources.extracts import Extracts
from blotter.sources.incidents import (
    CODE_COLUMNS,
    LOCATION_COLUMNS,
    read_clean_incidents,
)
from blotter.storage.scratch import new_folder, stage
from blotter.warehouse.build import derive_table, open_or_build
from blotter.warehouse.dimensions import CODE_DIMENSION, KeyIndex
from blotter.warehouse.facts import union_facts
from blotter.warehouse.model import Measure, StarModel
from blotter.warehouse.schema import FACTS, INDICATOR_FACTS
from blotter.warehouse.snapshot import REFRESH_LOG_SCHEMA, refresh_snapshot

STAR_VIEW_FIELDS = (
    "full_date",
    "year_week",
    "fiscal_qtr",
    "day_name",
    *CODE_COLUMNS,
    *LOCATION_COLUMNS,
    "arrest",
    "domestic",
    "description",
    "unemployment_rate",
    "grad_rate",
    "temp",
    "prcp",
)
OVERVIEW_MEASURES = (
    "incident_count=count:code_id",
    "percentage_arrested=percentage_true:arrest",
    "location_count=count:location_dim.location_id",
    "avg_latitude=avg:latitude",
    "avg_longitude=avg:longitude",
    "max_temp=max:temp",
    "unemployment_rate=max:unemployment_rate",
    "grad_rate=max:grad_rate",
)

# Surrogate keys of the offences tracked by the reporting model.
TRACKED_CODES = (1001, 1002)


def fact_union(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union the four facts by column name, converting flags to text for reporting tools.

    A union lets one table hold measures of different grains without join fan-out. ``table_name``
    identifies each row's source fact.
    """
    derive_fact = partial(derive_table, Extracts(spark, source_dir))
    all_facts = union_facts(map_concurrently(spark, derive_fact, FACTS))
    return all_facts.withColumns(
        {flag: flag_as_text(flag) for flag in ("arrest", "domestic")}
    )


def model_table_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the unioned fact rows and the distinct dimension rows they reference, per year.

    The output has no location ids, so locations are counted by natural key without assigning
    surrogate keys.
    """
    extracts = Extracts(spark, source_dir)
    incidents = extracts.clean("incidents").withColumn(
        "date_id", date_key("occurred_at")
    )
    group_keys = ["year", "date_id", *CODE_COLUMNS]
    # A single scan produces one row per offence and day, plus one location count row per year.
    counts = stage(
        incidents.withColumn("year", extract_year("occurred_at"))
        .groupingSets(
            [group_keys, ["year", *LOCATION_COLUMNS]], *group_keys, *LOCATION_COLUMNS
        )
        .agg(count("*").alias("rows"), F.min("unique_key").alias("unique_key"))
        .groupBy(*group_keys)
        .agg(
            *sum_counts("rows"),
            F.min("unique_key").alias("unique_key"),
            expr("count(*) locations"),
        )
    )
    offence_counts = counts.filter("date_id IS NOT NULL").drop("locations")
    indicators = stack(derive_table(extracts, name) for name in INDICATOR_FACTS)
    union_inputs = [
        KeyIndex(CODE_DIMENSION, CODE_DIMENSION.build(offence_counts)).swap_key(
            offence_counts
        ),
        counts.filter("date_id IS NULL").select("year", "locations"),
        indicators.withColumns({"year": year_from_date_key("date_id"), "rows": lit(1)}),
    ]
    return (
        stack(union_inputs)
        .groupBy("year")
        .agg(
            total("rows").alias("union_rows"),
            total(when(isnotnull("code_id"), col("rows"))).alias("incident_count"),
            count("temp").alias("temp_count"),
            count_distinct("date_id").alias("date_rows"),
            count_distinct("code_id").alias("code_rows"),
            total("locations").alias("location_rows"),
            F.min("code_id").alias("min_code_id"),
            F.max("code_id").alias("max_code_id"),
        )
    )


def star_view(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    view_name: str = "star_view",
) -> DataFrame:
    """Denormalise all facts and dimensions into one wide table and register it as a temp view.

    Indicator rows are kept with null offence and location columns, so they can be queried together
    with the incidents.
    """
    view = StarModel(open_or_build(spark, source_dir, warehouse_dir)).wide_view(
        STAR_VIEW_FIELDS
    )
    view.createOrReplaceTempView(view_name)
    return view


def adhoc_model_query(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    by: tuple[str, ...] = ("year", "district"),
    measures: tuple[str, ...] = OVERVIEW_MEASURES,
    period: Period = WAREHOUSE_PERIOD,
    only: tuple[str, ...] = (),
) -> DataFrame:
    """Query any dimensions, measures and period, aggregating each measure at its table's grain.

    Measures use the format ``name=aggregate:field``, or ``name=field`` for the field's default
    aggregate. Filters in ``only`` use ``field=value``. ``table_name`` is also a valid field. The
    default query is a yearly overview per district. ``StarModel.query`` is the Python equivalent.
    """
    measure_specs = (measure.split("=", 1) for measure in measures)
    parsed_measures = {name: Measure.parse(formula) for name, formula in measure_specs}
    model = StarModel(open_or_build(spark, source_dir, warehouse_dir))
    return model.query(
        by, parsed_measures, period, dict(condition.split("=", 1) for condition in only)
    )


def tracked_code_counts(
    spark: SparkSession, source_dir: str, code_ids: tuple[int, ...] = TRACKED_CODES
) -> DataFrame:
    """Count incidents by district and year, in total and for each tracked offence code.

    ``code_ids`` are surrogate keys of the offence dimension. Unknown ids get a count of 0.
    """
    offence_counts = stage(
        read_clean_incidents(spark, source_dir)
        .groupBy("district", extract_year("occurred_at").alias("year"), *CODE_COLUMNS)
        .agg(count("*").alias("incidents"), F.min("unique_key").alias("unique_key"))
    )
    tracked_code_aggs = (
        total(when(col("code_id") == code, col("incidents"))).alias(
            f"code_{code}_count"
        )
        for code in code_ids
    )
    return (
        KeyIndex(CODE_DIMENSION, CODE_DIMENSION.build(offence_counts))
        .swap_key(offence_counts)
        .groupBy("district", "year")
        .agg(F.sum("incidents").alias("incident_count"), *tracked_code_aggs)
    )


def refresh_model_snapshot(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Overwrite the reporting snapshot of the unioned facts and dimensions, and record row counts.

    Reporting tools read the snapshot, which isolates them from later warehouse builds.
    """
    warehouse = open_or_build(spark, source_dir, warehouse_dir)
    refresh_log = refresh_snapshot(
        warehouse, snapshot_dir or new_folder(spark, "snapshot")
    )
    return create_literal_df(spark, refresh_log, REFRESH_LOG_SCHEMA)
