"""Profiling and integrity checks for warehouse tables."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    lit,
    struct,
    to_json,
    when,
)

from blotter.frames import create_literal_df, stack, union_with_label
from blotter.functions.measures import total
from blotter.operators.joins import lookup_join
from blotter.operators.ranking import get_top_rows
from blotter.session import map_concurrently
from blotter.warehouse.schema import (
    COLUMNS,
    DIMENSION_KEYS,
    FACTS,
    INCIDENT_FACT,
    INDICATOR_FACTS,
    TABLES,
)

Tables = Mapping[str, DataFrame]


def count_table_rows(tables: Tables) -> dict[str, int]:
    """Count the rows of each table in a single job."""
    labels_df = union_with_label(
        {name: df.select() for name, df in tables.items()}, "table_name"
    )
    return dict.fromkeys(tables, 0) | dict(
        labels_df.groupBy("table_name").count().collect()
    )


def describe_columns(tables: Tables) -> DataFrame:
    """Return the data type, table row count and exact distinct count for each table column."""

    def describe_table(name: str) -> DataFrame:
        dtypes = dict(tables[name].dtypes)
        column_stats = (
            struct(
                lit(column).alias("column_name"),
                lit(dtypes[column]).alias("data_type"),
                count("*").alias("row_count"),
                count_distinct(column).alias("distinct_values"),
            )
            for column in COLUMNS[name]
        )
        return (
            tables[name]
            .agg(array(*column_stats).alias("lines"))
            .select(inline("lines"))
        )

    return union_with_label(
        {name: describe_table(name) for name in tables}, "table_name"
    )


def summarise_tables(tables: Tables) -> DataFrame:
    """Return each table's row count, distinct key count (``date_id`` for facts) and date range."""
    keys_by_table = {
        name: tables[name].select(DIMENSION_KEYS.get(name, "date_id"))
        for name in TABLES
    }
    key_counts_df = (
        union_with_label(keys_by_table, "table_name")
        .groupBy("table_name", *DIMENSION_KEYS.values())
        .count()
    )
    placeholders_df = create_literal_df(
        key_counts_df.sparkSession,
        [{"table_name": name} for name in TABLES],
        "table_name string",
    )
    return (
        stack([key_counts_df, placeholders_df])
        .groupBy("table_name")
        .agg(
            total("count").alias("row_count"),
            sum(map(count, DIMENSION_KEYS.values())).alias("distinct_keys"),
            F.min("date_id").alias("first_date_id"),
            F.max("date_id").alias("last_date_id"),
        )
    )


def preview_tables(tables: Tables, num_rows: int) -> DataFrame:
    """Return each table's first ``num_rows`` rows, ordered by all columns, as keys and JSON."""

    def preview_table(df: DataFrame) -> DataFrame:
        row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
        key_columns = [key for key in DIMENSION_KEYS.values() if key in df.columns]
        top_rows_df = get_top_rows(df, df.columns, num_rows)
        return top_rows_df.select("position", *key_columns, row_json.alias("row_json"))

    previews_df = union_with_label(
        {name: preview_table(tables[name]) for name in TABLES}, "table_name"
    )
    return previews_df.select(
        "table_name", "position", "date_id", "location_id", "code_id", "row_json"
    )


def count_rows_by_key(tables: Tables, key: str) -> DataFrame:
    """Return one row per ``key`` value, with a row count column for each table that has the key."""
    keys_by_table = {
        name: tables[name].select(key) for name in TABLES if key in COLUMNS[name]
    }
    count_exprs = (
        expr(f"count_if(table_name = '{name}') AS {name}") for name in keys_by_table
    )
    return union_with_label(keys_by_table, "table_name").groupBy(key).agg(*count_exprs)


def audit_integrity(tables: Tables) -> DataFrame:
    """Count the rows that violate each integrity constraint of the reporting model.

    All checks on a key are computed from ``count_rows_by_key``, which avoids joining fact rows.
    """

    def run_checks(dimension: str, key: str) -> DataFrame:
        checks_sql = ", ".join(
            f"('{check}' AS check_name, '{table}' AS table_name, '{target}' AS target, "
            f"nvl(sum({table}), 0) AS checked_rows, nvl(sum({failed_count_sql}), 0) AS failed_rows)"
            for check, table, target, failed_count_sql in _integrity_checks(
                dimension, key
            )
        )
        results_df = count_rows_by_key(tables, key).selectExpr(
            f"array({checks_sql}) AS findings"
        )
        return results_df.select(inline("findings"))

    return stack(
        run_checks(dimension, key) for dimension, key in DIMENSION_KEYS.items()
    )


def _integrity_checks(dimension: str, key: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield each check's name, table, target and SQL for its failed row count per key value."""
    facts = [name for name in FACTS if key in COLUMNS[name]]
    indicators = [name for name in facts if name in INDICATOR_FACTS]

    def build_unmatched_sql(table: str, target: str) -> str:
        return f"if({target} = 0 OR {key} IS NULL, {table}, 0)"

    for table in (dimension, *indicators):
        yield "unique", table, key, f"greatest({table} - int({key} IS NOT NULL), 0)"
    for fact in facts:
        yield "references", fact, dimension, build_unmatched_sql(fact, dimension)
    for fact in indicators:
        yield "coverage", INCIDENT_FACT, fact, build_unmatched_sql(INCIDENT_FACT, fact)


def count_orphans(tables: Tables) -> DataFrame:
    """Count each table's total rows and rows with any foreign key missing from its dimension."""

    def count_table_orphans(name: str) -> DataFrame:
        if name not in FACTS:
            return tables[name].selectExpr("count(*) AS row_count", "0L AS orphan_rows")
        foreign_keys = {
            dimension: key
            for dimension, key in DIMENSION_KEYS.items()
            if key in COLUMNS[name]
        }
        key_counts_df = tables[name].groupBy(*foreign_keys.values()).count()
        for dimension, key in foreign_keys.items():
            lookup_df = tables[dimension].select(key, lit(1).alias(dimension))
            key_counts_df = lookup_join(
                key_counts_df, lookup_df, [key], spread_by=list(foreign_keys.values())
            )
        orphan_count = when(sum(map(col, foreign_keys)).isNull(), col("count"))
        return key_counts_df.agg(
            total("count").alias("row_count"), total(orphan_count).alias("orphan_rows")
        )

    spark = tables[INCIDENT_FACT].sparkSession
    return union_with_label(
        map_concurrently(spark, count_table_orphans, TABLES), "table_name"
    )
