"""The five dashboard KPIs and the sheets derived from them.

Each KPI is defined once against a reporting model. Jobs read from the stored warehouse when
``warehouse_dir`` is set and directly from the sources otherwise. Both give the same result.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    regr_intercept,
    regr_slope,
    row_number,
    unix_date,
    when,
)

from blotter.frames import create_literal_df, stack, union_with_label
from blotter.functions.dates import period_start
from blotter.functions.measures import percentage, percentage_arrested, total
from blotter.functions.text import format_area_label, two_decimals
from blotter.operators.regression import fit_time_trend
from blotter.operators.timeseries import build_date_spine
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.storage.scratch import new_folder
from blotter.storage.tables import TableFolder
from blotter.warehouse.build import open_or_build
from blotter.warehouse.direct import open_model
from blotter.warehouse.model import WEIGHT, Model, StarModel
from blotter.warehouse.schema import WEATHER_FACT

# Default periods for the dashboard sheets. The arrest period intentionally includes 1 February.
ARREST_PERIOD = Period(date(2019, 1, 1), date(2019, 2, 1))
MAP_PERIOD = Period(date(2019, 1, 1), date(2019, 3, 31))
TEMPERATURE_PERIOD = Period.of_years(2015, 2019)

MAP_POINT_COLUMNS = ("district", "latitude", "longitude", "block")
MAP_AREA_COLUMNS = ("beat", "community_area", "ward")

# Dashboard display name for each measure.
DISPLAY_NAMES = {
    "incident_count": "Number of Crimes",
    "temp": "Temperature",
    "unemployment_rate": "Unemployment Rate",
    "grad_rate": "Graduation Rate",
}
MAIN_MEASURES = {
    "kpi_arrest_rate": "percentage_arrested",
    "kpi_vs_temperature": "max_temp",
    "kpi_location_counts": "incident_count",
    "kpi_vs_graduation": "grad_rate",
    "kpi_vs_unemployment": "unemployment_rate",
}


def arrests_by_district(model: Model, period: Period) -> DataFrame:
    return (
        model.incident_counts(["district", "arrest"], period)
        .groupBy("district")
        .agg(
            total(WEIGHT).alias("incident_count"),
            total(when(col("arrest"), col(WEIGHT))).alias("arrest_count"),
        )
        .select("*", percentage_arrested())
    )


def incidents_by_map_point(model: Model, period: Period) -> DataFrame:
    return (
        model.incident_counts([*MAP_POINT_COLUMNS, *MAP_AREA_COLUMNS], period)
        .groupBy(*MAP_POINT_COLUMNS)
        .agg(
            total(WEIGHT).alias("incident_count"),
            *(F.max(area).alias(f"max_{area}") for area in MAP_AREA_COLUMNS),
        )
    )


def build_timeline(
    model: Model, period: Period, grain: str, indicators: DataFrame | None = None
) -> DataFrame:
    """Return the incident count and the maximum of each indicator per ``<grain>_start``.

    Incidents and indicators are unioned rather than joined, so duplicate readings cannot inflate
    counts and a period appears if any fact has a row in it. The result has at most one row per
    day, so unpartitioned windows over it are safe.
    """
    indicators = model.indicator_rows(period) if indicators is None else indicators
    daily_counts = (
        model.incident_rows(["full_date"], period).groupBy("full_date").count()
    )
    return (
        stack([daily_counts, indicators])
        .groupBy(period_start("full_date", grain).alias(f"{grain}_start"))
        .agg(
            total("count").alias("incident_count"),
            *(
                F.max(name).alias(name)
                for name in indicators.columns
                if name != "full_date"
            ),
        )
    )


def incidents_and_temperature(
    model: Model, period: Period, grain: str = "month"
) -> DataFrame:
    return build_timeline(model, period, grain).select(
        f"{grain}_start", "incident_count", col("temp").alias("max_temp")
    )


def incidents_and_graduation(model: Model, period: Period) -> DataFrame:
    return build_timeline(model, period, "year").select(
        "year_start", "incident_count", "grad_rate"
    )


def incidents_and_unemployment(model: Model, period: Period) -> DataFrame:
    epoch_day = unix_date("month_start")
    global_window = Window.partitionBy()

    def fit_trend(measure: str) -> Column:
        slope = regr_slope(measure, epoch_day).over(global_window)
        return (
            regr_intercept(measure, epoch_day).over(global_window) + slope * epoch_day
        )

    return build_timeline(model, period, "month").select(
        "month_start",
        "incident_count",
        "unemployment_rate",
        fit_trend("incident_count").alias("incident_trend"),
        fit_trend("unemployment_rate").alias("unemployment_trend"),
    )


def unpivot_measures(df: DataFrame, keys: list[str], measures: list[str]) -> DataFrame:
    """Unpivot to one row per key and ``measure``, using display names and keeping nulls."""
    value_columns = [
        col(name).cast("double").alias(DISPLAY_NAMES[name]) for name in measures
    ]
    return df.unpivot(keys, value_columns, "measure", "measure_value")


def kpi_arrest_rate(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = ARREST_PERIOD,
) -> DataFrame:
    """Return the percentage of each district's incidents that led to an arrest.

    The result has one row per district with a clean incident in the period. Values are not rounded.
    """
    return arrests_by_district(open_model(spark, source_dir, warehouse_dir), period)


def kpi_location_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = MAP_PERIOD,
) -> DataFrame:
    """Return the incident count and maximum beat, community area and ward per map point.

    A point is identified by district, block and exact coordinates, and is drawn as one map bubble.
    """
    return incidents_by_map_point(open_model(spark, source_dir, warehouse_dir), period)


def kpi_vs_temperature(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = TEMPERATURE_PERIOD,
    grain: str = "month",
) -> DataFrame:
    """Return the incident count and maximum temperature per ``grain`` (monthly by default).

    Used to check incidents for seasonality. The temperature is null for periods without a complete
    pair of temperature and precipitation readings.
    """
    return incidents_and_temperature(
        open_model(spark, source_dir, warehouse_dir), period, grain
    )


def kpi_vs_graduation(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = WAREHOUSE_PERIOD,
) -> DataFrame:
    """Return the incident count and graduation rate per year.

    The rate is the maximum if a year has several, and null if it has none.
    """
    return incidents_and_graduation(
        open_model(spark, source_dir, warehouse_dir), period
    )


def kpi_vs_unemployment(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = WAREHOUSE_PERIOD,
) -> DataFrame:
    """Return the monthly incident count and unemployment rate, each with its linear trend.

    The trends show whether the measures move together. Each is regressed on time, not on the other.
    """
    return incidents_and_unemployment(
        open_model(spark, source_dir, warehouse_dir), period
    )


def kpi_trend_lines(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = WAREHOUSE_PERIOD,
) -> DataFrame:
    """Return the slope, intercept and goodness of fit of the unemployment sheet's two trend lines.

    Time is in days since 1970-01-01. Months without a rate are excluded from the rate's fit only.
    """
    timeline = build_timeline(
        open_model(spark, source_dir, warehouse_dir), period, "month"
    )
    # An all-null row affects neither fit, but keeps both measures in the output for empty input.
    timeline = stack([timeline, create_literal_df(spark, [{}], "month_start date")])
    points = unpivot_measures(
        timeline, ["month_start"], ["incident_count", "unemployment_rate"]
    )
    return fit_time_trend(points, ["measure"], "month_start", "measure_value")


def kpi_vs_daily_temperature(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = TEMPERATURE_PERIOD,
) -> DataFrame:
    """Return daily incident counts, temperature and precipitation, including days without data."""
    model = open_model(spark, source_dir, warehouse_dir)
    weather = stack(
        [model.indicator_rows(period, [WEATHER_FACT]), build_date_spine(spark, period)]
    )
    return build_timeline(model, period, "day", weather).select(
        col("day_start").alias("full_date"),
        "incident_count",
        col("temp").alias("max_temp"),
        col("prcp").alias("max_prcp"),
    )


def measures_long_form(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = WAREHOUSE_PERIOD,
) -> DataFrame:
    """Return the four monthly measures as a long-format time series with display names and labels.

    This lets charts use the measure as a dimension. Nulls are kept, so each month has four rows.
    """
    timeline = build_timeline(
        open_model(spark, source_dir, warehouse_dir), period, "month"
    )
    indexed = timeline.withColumn(
        "position", row_number().over(Window.orderBy("month_start"))
    )
    return unpivot_measures(
        indexed, ["month_start", "position"], list(DISPLAY_NAMES)
    ).select(
        "month_start",
        "measure",
        "measure_value",
        col("position").cast("long"),
        two_decimals("measure_value").alias("value_label"),
    )


def arrest_treemap(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    period: Period = ARREST_PERIOD,
) -> DataFrame:
    """Rank districts by arrest percentage and add each one's label and share of treemap area."""
    rate = col("percentage_arrested")
    # Unpartitioned windows are safe here because the input has only one row per district.
    rank_window = Window.orderBy(rate.desc(), "district")
    global_window = Window.partitionBy()
    return kpi_arrest_rate(spark, source_dir, warehouse_dir, period).select(
        "district",
        rate,
        row_number().over(rank_window).cast("long").alias("position"),
        percentage(rate, F.sum(rate).over(global_window)).alias("area_pct"),
        format_area_label("District", "district").alias("label"),
    )


def refresh_dashboard(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    dashboard_dir: str | None = None,
    arrest_period: Period = ARREST_PERIOD,
    temperature_period: Period = TEMPERATURE_PERIOD,
    map_period: Period = MAP_PERIOD,
    graduation_period: Period = WAREHOUSE_PERIOD,
    unemployment_period: Period = WAREHOUSE_PERIOD,
) -> DataFrame:
    """Compute all five KPIs from a consistent warehouse state and overwrite their tables."""
    warehouse = open_or_build(spark, source_dir, warehouse_dir)
    model = StarModel(warehouse)
    sheets = {
        "kpi_arrest_rate": arrests_by_district(model, arrest_period),
        "kpi_vs_temperature": incidents_and_temperature(model, temperature_period),
        "kpi_location_counts": incidents_by_map_point(model, map_period),
        "kpi_vs_graduation": incidents_and_graduation(model, graduation_period),
        "kpi_vs_unemployment": incidents_and_unemployment(model, unemployment_period),
    }
    dashboard = TableFolder(spark, dashboard_dir or new_folder(spark, "dashboard"))
    dashboard.journal.record(finished=False)
    published_tables = dashboard.publish(sheets)
    warehouse.require_unchanged()
    dashboard.journal.record(
        finished=True, warehouse=warehouse.root, inputs=warehouse.loaded
    )

    summaries = {
        kpi: published_tables[kpi].agg(
            count("*").alias("row_count"),
            total("incident_count").alias("incident_total"),
            F.min(measure).cast("double").alias("measure_min"),
            F.max(measure).cast("double").alias("measure_max"),
        )
        for kpi, measure in MAIN_MEASURES.items()
    }
    return union_with_label(summaries, "kpi")
