"""Star schema reporting model that joins facts only to the dimensions a query requires."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from blotter.frames import stack, union_with_label
from blotter.functions import measures as aggregates
from blotter.functions.dates import period_start
from blotter.operators.joins import broadcast_if_small, lookup_join
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.storage.scratch import stage
from blotter.warehouse.dimensions import INCIDENT_DIMENSIONS
from blotter.warehouse.schema import (
    COLUMNS,
    DATE_DIM,
    DIMENSION_KEYS,
    DIMENSIONS,
    FACTS,
    INCIDENT_FACT,
    INDICATOR_FACTS,
)
from blotter.warehouse.store import Warehouse

# Derived calendar fields, each mapped to the grain that the date is truncated to.
PERIOD_FIELDS = {
    "month_start": "month",
    "quarter_start": "quarter",
    "year_start": "year",
}
CALENDAR_FIELDS = (*COLUMNS[DATE_DIM], *PERIOD_FIELDS)
INDICATOR_FIELDS = ("temp", "prcp", "unemployment_rate", "grad_rate")
_DATE_TABLES = (DATE_DIM, *INDICATOR_FACTS)
# Columns holding a row's source table in the fact union, and the number of rows it represents.
TABLE_NAME, WEIGHT = "table_name", "row_count"

AGGREGATES: dict[str, Callable[[str], Column]] = {
    "count": count,
    "count_distinct": count_distinct,
    "sum": F.sum,
    "avg": avg,
    "min": F.min,
    "max": F.max,
    "only_value": aggregates.only_value,
    "count_true": aggregates.count_true,
    "count_false": aggregates.count_false,
    "percentage_true": aggregates.percentage_true,
}

# Variants for pre-aggregated rows, weighted by ``WEIGHT``. Duplicates do not affect the others.
_WEIGHTED_AGGREGATES: dict[str, Callable[[str], Column]] = {
    "count": lambda field: _weighted_count_if(isnotnull(field)),
    "sum": lambda field: F.sum(col(field) * col(WEIGHT)),
    "avg": lambda field: try_divide(
        _WEIGHTED_AGGREGATES["sum"](field), _WEIGHTED_AGGREGATES["count"](field)
    ),
    "count_true": lambda field: _weighted_count_if(col(field)),
    "count_false": lambda field: _weighted_count_if(~col(field)),
    "percentage_true": lambda field: aggregates.percentage(
        _WEIGHTED_AGGREGATES["count_true"](field), _WEIGHTED_AGGREGATES["count"](field)
    ),
}

# Rates and readings repeat across rows and must not be summed. Unlisted fields default to count.
DEFAULT_AGGREGATES = {
    **dict.fromkeys(INDICATOR_FIELDS, "max"),
    **dict.fromkeys(("latitude", "longitude", "x_coordinate", "y_coordinate"), "avg"),
    **dict.fromkeys(("arrest", "domestic"), "percentage_true"),
}


class Model(Protocol):
    """Data access interface for KPIs, backed by either a stored warehouse or the raw sources."""

    def incident_rows(self, fields: Sequence[str], period: Period) -> DataFrame:
        """Return one row per clean incident in the period; ``fields`` may include ``full_date``."""

    def incident_counts(self, fields: Sequence[str], period: Period) -> DataFrame:
        """Like ``incident_rows``, but a row may represent ``row_count`` identical rows."""

    def indicator_rows(
        self, period: Period, facts: Sequence[str] = INDICATOR_FACTS
    ) -> DataFrame:
        """Return indicators by ``full_date``. Values repeat, so aggregate only with ``max``."""


@dataclass(frozen=True)
class Measure:
    """An aggregation of a field, given as a name from ``AGGREGATES`` or a custom function.

    Key columns resolve to the incident fact unless qualified, as in ``location_dim.location_id``.
    Counting ``table_name`` counts the rows of all four fact tables.
    """

    aggregate: str | Callable[[str], Column]
    field: str

    @classmethod
    def default(cls, field: str) -> "Measure":
        """Return a field's default measure, e.g. ``max`` for a rate or ``avg`` for a coordinate."""
        return cls(DEFAULT_AGGREGATES.get(field.rpartition(".")[2], "count"), field)

    @classmethod
    def parse(cls, spec: str) -> "Measure":
        """Parse ``aggregate:field``, or just ``field`` to use its default aggregate."""
        return cls(*spec.split(":", 1)) if ":" in spec else cls.default(spec)

    @property
    def column(self) -> str:
        return self.field.rpartition(".")[2]

    @property
    def table(self) -> str:
        qualifier = self.field.rpartition(".")[0]
        for table in FACTS + DIMENSIONS:
            if qualifier in ("", table) and self.column in (
                *COLUMNS[table],
                TABLE_NAME,
            ):
                return table
        raise ValueError(f"the model has no field {self.field}")

    def of(self, column: str) -> Column:
        agg_func = (AGGREGATES | _WEIGHTED_AGGREGATES).get(
            self.aggregate, self.aggregate
        )
        if not callable(agg_func):
            raise ValueError(
                f"unknown aggregate {agg_func}; choose from {', '.join(AGGREGATES)}"
            )
        return agg_func(column)


class StarModel:
    """Runs reporting queries against a stored warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def incident_rows(self, fields: Sequence[str], period: Period) -> DataFrame:
        return self._related(INCIDENT_FACT, fields, period).select(*fields)

    def incident_counts(self, fields: Sequence[str], period: Period) -> DataFrame:
        return self._tallied(INCIDENT_FACT, fields, period).select(*fields, WEIGHT)

    def indicator_rows(
        self, period: Period, facts: Sequence[str] = INDICATOR_FACTS
    ) -> DataFrame:
        df = stack(self.warehouse.table(name, period) for name in facts)
        return self._with_calendar(df, ["full_date"]).drop("date_id")

    def wide_view(self, fields: Sequence[str]) -> DataFrame:
        """Union all facts, labeled by ``table_name``, with nulls for fields that do not apply.

        Each fact is joined to its dimensions before the union, which keeps the indicators' null
        keys out of the joins.
        """
        fact_dfs = {name: self._related(name, fields, None) for name in FACTS}
        return union_with_label(fact_dfs, TABLE_NAME).select(TABLE_NAME, *fields)

    def query(
        self,
        group_by: Sequence[str],
        measures: Mapping[str, Measure],
        period: Period = WAREHOUSE_PERIOD,
        only: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Compute named measures grouped by any calendar, offence, location or incident fields.

        Each measure is computed at the grain of its own table. Location and offence measures count
        each dimension member once per group, however many incidents reference it. Indicators and
        the calendar join to incidents only by date, so their measures are the same for all areas
        and offences. ``only`` specifies equality filters as a mapping of field to value.

        A query that references ``table_name`` runs against the union of all facts instead. Each
        fact is then joined to dimensions on its own keys, and all other fields are null.
        """
        only = only or {}
        if not measures:
            raise ValueError("a query needs at least one measure")
        valid_fields = {
            field for table in (INCIDENT_FACT, *DIMENSIONS) for field in COLUMNS[table]
        }
        if (
            unknown_fields := {*group_by, *only}
            - valid_fields
            - {*PERIOD_FIELDS, TABLE_NAME}
        ):
            raise ValueError(
                f"cannot group or filter by {', '.join(sorted(unknown_fields))}"
            )

        if TABLE_NAME in (
            *group_by,
            *only,
            *(measure.column for measure in measures.values()),
        ):
            return _aggregate(
                self._fact_inputs(FACTS, group_by, measures, period, only),
                group_by,
                measures,
            )

        date_fields = [field for field in group_by if field in CALENDAR_FIELDS]
        date_measures = {
            name: m for name, m in measures.items() if m.table in _DATE_TABLES
        }
        incident_measures = {
            name: m for name, m in measures.items() if name not in date_measures
        }
        tables = sorted({measure.table for measure in date_measures.values()})
        incident_inputs = self._fact_inputs(
            [INCIDENT_FACT], group_by, incident_measures, period, only
        )
        if len(date_fields) == len(group_by) or not date_measures:
            date_inputs = self._date_inputs(
                tables, group_by, date_measures, period, only
            )
            return _aggregate(
                [*(incident_inputs if incident_measures else ()), *date_inputs],
                group_by,
                measures,
            )
        date_inputs = self._date_inputs(
            sorted({DATE_DIM, *tables}), date_fields, date_measures, period, only
        )
        date_measures_df = _aggregate(date_inputs, date_fields, date_measures)
        return _join_calendar_measures(
            _aggregate(incident_inputs, group_by, incident_measures),
            date_measures_df,
            date_fields,
        ).select(*group_by, *measures)

    def _fact_inputs(
        self,
        facts: Sequence[str],
        group_by: Sequence[str],
        measures: Mapping[str, Measure],
        period: Period,
        only: Mapping[str, Any],
    ) -> Iterator[DataFrame]:
        """Yield the fact rows, then each group's distinct dimension members. Reads each fact once.

        Identical rows are pre-aggregated, unless a custom aggregate function needs every row.
        """
        fields = [*group_by, *only, *(measure.column for measure in measures.values())]
        dimensions = sorted({m.table for m in measures.values()} & set(DIMENSIONS))
        fields += [DIMENSION_KEYS[name] for name in dimensions]
        needs_raw_rows = any(
            callable(m.aggregate) and m.table in FACTS for m in measures.values()
        )

        def read_fact(fact: str) -> DataFrame:
            if needs_raw_rows:
                return self._related(fact, fields, period).withColumn(WEIGHT, lit(1))
            return self._tallied(fact, fields, period)

        df = _apply_filters(
            union_with_label({fact: read_fact(fact) for fact in facts}, TABLE_NAME),
            only,
        )
        df = stage(df.select(*dict.fromkeys(fields), WEIGHT)) if dimensions else df
        yield df.select(*group_by, *_measure_columns(measures, FACTS), WEIGHT)
        for name in dimensions:
            member_key = col(DIMENSION_KEYS[name]).alias("_member")
            members_df = df.select(
                member_key, *group_by, *_measure_columns(measures, [name])
            ).distinct()
            yield members_df.withColumn(WEIGHT, lit(1))

    def _date_inputs(
        self,
        tables: Sequence[str],
        group_by: Sequence[str],
        measures: Mapping[str, Measure],
        period: Period,
        only: Mapping[str, Any],
    ) -> Iterator[DataFrame]:
        """Yield the rows of calendar or indicator tables, applying only the date filters."""
        only = {
            field: value for field, value in only.items() if field in CALENDAR_FIELDS
        }
        for table in tables:
            df = _apply_filters(self._related(table, [*group_by, *only], period), only)
            yield df.select(
                *group_by, *_measure_columns(measures, [table]), lit(1).alias(WEIGHT)
            )

    def _related(
        self, table: str, fields: Sequence[str], period: Period | None
    ) -> DataFrame:
        """Read a table and join only the dimensions that provide any of ``fields``."""
        df = self.warehouse.table(table, period)
        if table != INCIDENT_FACT:
            return self._with_calendar(df, fields)
        # The fact has no primary key, so use the file row index to distinguish identical rows.
        df = self._with_calendar(
            df.withColumn("_place", col("_metadata.row_index")), fields
        )
        for key, dimension_df in self._members_with(fields).items():
            df = lookup_join(df, dimension_df, [key], spread_by=["_place"])
        return df.drop("_place")

    def _tallied(self, fact: str, fields: Sequence[str], period: Period) -> DataFrame:
        """Like ``_related``, but pre-aggregate identical rows into counts before joining.

        This reduces a high-volume address to a few rows, so the joins need no skew detection.
        """
        df = self._with_calendar(self.warehouse.table(fact, period), fields)
        dimensions = self._members_with(fields) if fact == INCIDENT_FACT else {}
        group_by = [name for name in df.columns if name in fields or name in dimensions]
        counts_df = (
            df.groupBy(*group_by).agg(count("*").alias(WEIGHT)).filter(col(WEIGHT) > 0)
        )
        for key, dimension_df in dimensions.items():
            counts_df = counts_df.join(broadcast_if_small(dimension_df), key, "left")
        return counts_df

    def _members_with(self, fields: Sequence[str]) -> dict[str, DataFrame]:
        """Return the incident dimensions that provide any of ``fields``, indexed by join key."""
        return {
            dimension.id_column: self.warehouse.table(dimension.name).select(
                dimension.id_column, *requested_fields
            )
            for dimension in INCIDENT_DIMENSIONS
            if (
                requested_fields := [
                    field for field in dimension.natural_key if field in fields
                ]
            )
        }

    def _with_calendar(self, df: DataFrame, fields: Iterable[str]) -> DataFrame:
        missing_fields = [
            name
            for name in CALENDAR_FIELDS
            if name in fields and name not in df.columns
        ]
        if not missing_fields:
            return df
        period_starts = {
            name: period_start("full_date", grain)
            for name, grain in PERIOD_FIELDS.items()
        }
        calendar_df = (
            self.warehouse.table(DATE_DIM)
            .withColumns(period_starts)
            .select("date_id", *missing_fields)
        )
        # Safe to broadcast: the calendar has one row per day, regardless of fact table size.
        return df.join(broadcast(calendar_df), "date_id", "left")


def _weighted_count_if(condition: Column) -> Column:
    return aggregates.total(when(condition, col(WEIGHT)))


def _apply_filters(df: DataFrame, only: Mapping[str, Any]) -> DataFrame:
    for field, value in only.items():
        df = df.filter(col(field) == value)
    return df


def _measure_columns(
    measures: Mapping[str, Measure], tables: Sequence[str]
) -> list[Column]:
    """Return an aliased input column for each measure defined on ``tables``."""
    return [
        col(m.column).alias(f"_of_{name}")
        for name, m in measures.items()
        if m.table in tables
    ]


def _aggregate(
    inputs: Iterable[DataFrame],
    group_by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Union and aggregate the inputs. Each measure's column is null in rows from other tables."""
    agg_exprs = [
        measure.of(f"_of_{name}").alias(name) for name, measure in measures.items()
    ]
    df = stack(inputs)
    return (
        df.groupBy(*group_by).agg(*agg_exprs)
        if agg_exprs
        else df.select(*group_by).distinct()
    )


def _join_calendar_measures(
    groups_df: DataFrame, date_measures_df: DataFrame, date_fields: Sequence[str]
) -> DataFrame:
    """Join measures that depend only on calendar fields, and so have at most one row per day."""
    if date_fields:
        return groups_df.join(broadcast(date_measures_df), list(date_fields), "left")
    overall_measures = date_measures_df.select(
        struct(*date_measures_df.columns)
    ).scalar()
    return groups_df.withColumn("_overall", overall_measures).select(
        *groups_df.columns, "_overall.*"
    )
