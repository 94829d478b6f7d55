"""Reporting model that queries the landed sources directly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from blotter.frames import stack
from blotter.functions.dates import extract_date, period_start
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.session import map_concurrently
from blotter.sources.extracts import Extracts
from blotter.sources.incidents import filter_by_period
from blotter.sources.weather import get_max_paired_readings, read_payloads
from blotter.warehouse.facts import to_daily_grain
from blotter.warehouse.model import WEIGHT, Model, StarModel
from blotter.warehouse.schema import EXTRACT_BY_TABLE, INDICATOR_FACTS, WEATHER_FACT
from blotter.warehouse.store import Warehouse


class DirectModel:
    """Model that returns the same results as a newly built warehouse without building one.

    Queries that expose no surrogate ids can skip id assignment and dimension joins, so they scan
    the incidents only once.
    """

    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    def incident_rows(self, fields: Sequence[str], period: Period) -> DataFrame:
        incidents_df = filter_by_period(self.extracts.clean("incidents"), period)
        return incidents_df.withColumn("full_date", extract_date("occurred_at")).select(
            *fields
        )

    def incident_counts(self, fields: Sequence[str], period: Period) -> DataFrame:
        return self.incident_rows(fields, period).withColumn(WEIGHT, lit(1))

    def indicator_rows(
        self, period: Period, facts: Sequence[str] = INDICATOR_FACTS
    ) -> DataFrame:
        indicators = map_concurrently(self.extracts.spark, self._indicator, facts)
        return stack(indicators.values()).filter(period.covers("full_date"))

    def _indicator(self, fact_name: str) -> DataFrame:
        extracts = self.extracts
        if fact_name == WEATHER_FACT:
            station_id = extracts.city.station_id
            return get_max_paired_readings(
                read_payloads(extracts.spark, extracts.source_dir, station_id)
            )
        return to_daily_grain(fact_name, extracts.clean(EXTRACT_BY_TABLE[fact_name]))


def open_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> Model:
    """Return a model backed by ``warehouse_dir`` if given, otherwise by the sources."""
    if warehouse_dir is None:
        return DirectModel(Extracts(spark, source_dir))
    return StarModel(Warehouse.open(spark, warehouse_dir))


def get_indicator_maxima(
    model: Model,
    grain: str,
    period: Period = WAREHOUSE_PERIOD,
    facts: Sequence[str] = INDICATOR_FACTS,
) -> DataFrame:
    """Return the maximum value of each indicator per ``period_start``.

    There is at most one row per day of the period, so the result is safe to broadcast.
    """
    indicators_df = model.indicator_rows(period, facts)
    max_exprs = (
        F.max(name).alias(name) for name in indicators_df.drop("full_date").columns
    )
    return indicators_df.groupBy(
        period_start("full_date", grain).alias("period_start")
    ).agg(*max_exprs)
