"""Data quality reports on incident records: late arrivals, revisions and spelling variants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    expr,
    inline,
    isnull,
    lit,
    regexp_replace,
    struct,
    trim,
    upper,
    when,
)

from blotter.functions.dates import extract_date
from blotter.functions.measures import percentage
from blotter.operators.joins import lookup_join
from blotter.sources.incidents import (
    CODE_COLUMNS,
    LOCATION_COLUMNS,
    read_clean_incidents,
)
from blotter.sources.landing import read_source
from blotter.storage.scratch import stage
from blotter.warehouse.revisions import (
    to_change_feed,
    counted_month,
    get_superseding_changes,
)

DIMENSION_TEXTS = (*CODE_COLUMNS, "location_description", "block")


def reporting_delays(
    spark: SparkSession, source_dir: str, waits: tuple[int, ...] = (1, 7, 30, 90, 365)
) -> DataFrame:
    """Return the percentage of each district's incidents published within each of ``waits`` days.

    This shows how long to wait for late-arriving records before a period's KPIs are reliable.
    """
    delay_days = datediff(extract_date("updated_on"), extract_date("occurred_at"))
    published_aggs = (
        struct(
            lit(wait_days).cast("long").alias("wait_days"),
            count_if(delay_days <= wait_days).alias("published_count"),
        )
        for wait_days in waits
    )
    return (
        read_clean_incidents(spark, source_dir)
        .groupBy("district")
        .agg(count("*").alias("incident_count"), array(*published_aggs).alias("waits"))
        .select("district", inline("waits"), "incident_count")
        .withColumn("pct_published", percentage("published_count", "incident_count"))
    )


def revision_effects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise superseding revisions by change type, with net incident and arrest count changes.

    This reconciles a warehouse built from the incidents alone with one that applies the change
    feed. Each record is classified by the first change type it matches.
    """

    def add_count_flags(df: DataFrame) -> DataFrame:
        is_counted = counted_month(df).isNotNull()
        flags = {"incidents": is_counted, "arrests": is_counted & col("arrest")}
        return df.withColumns({name: flag.cast("int") for name, flag in flags.items()})

    def has_changed(*columns: str) -> Column:
        return struct(*columns) != struct(*(f"previous.{name}" for name in columns))

    baseline = to_change_feed(
        read_source(spark, source_dir, "incidents").drop("case_number")
    )
    revisions = read_source(spark, source_dir, "incident_revisions")
    change_type = (
        when(col("withdrawn"), "withdrawn")
        .when(isnull("previous"), "reported_late")
        .when(has_changed("occurred_at"), "redated")
        .when(has_changed(*LOCATION_COLUMNS), "relocated")
        .when(has_changed(*CODE_COLUMNS), "reclassified")
        .when(has_changed("arrest"), "arrest_changed")
        .otherwise("other")
    )
    deltas = (
        expr(f"sum({name} - nvl(previous.{name}, 0)) AS net_{name}")
        for name in ("incidents", "arrests")
    )
    changes = get_superseding_changes(
        add_count_flags(revisions), add_count_flags(baseline)
    )
    return changes.groupBy(change_type.alias("change")).agg(
        count("*").alias("record_count"), *deltas
    )


def spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find dimension values that differ from the most frequent spelling only in case or whitespace.

    The warehouse matches strings exactly, so each variant duplicates an offence, location or block.
    """
    normalised_text = upper(trim(regexp_replace("spelling", r"\s+", " ")))
    match_keys = ["column_name", "folded"]
    spelling_counts = stage(
        read_clean_incidents(spark, source_dir)
        .unpivot([], list(DIMENSION_TEXTS), "column_name", "spelling")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("incident_count"))
        .withColumn("folded", normalised_text)
    )
    most_frequent_spelling = F.min(struct(-col("incident_count"), "spelling"))[
        "spelling"
    ]
    variant_groups = (
        spelling_counts.groupBy(*match_keys)
        .agg(
            most_frequent_spelling.alias("usual_spelling"),
            F.max("incident_count").alias("usual_count"),
            count("*").alias("spellings"),
        )
        .filter(col("spellings") > 1)
    )
    variants = lookup_join(
        spelling_counts, variant_groups, match_keys, spread_by=["spelling"]
    )
    return variants.filter(col("spelling") != col("usual_spelling")).drop(
        "folded", "spellings"
    )
