"""Analyze how incident volume varies with weather, unemployment and graduation rates.

Incidents are aggregated by day or month before they are joined to indicators, which are reduced
to one row per day or month. Duplicate readings therefore cause no join fan-out, and broadcast
size is bounded by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, count, count_if, floor, lag

from blotter.functions.dates import is_weekday, period_start
from blotter.functions.measures import arrest_count_aggs, total
from blotter.operators.regression import LineFit, fit_shared_design
from blotter.operators.timeseries import fill_gaps
from blotter.period import WAREHOUSE_PERIOD
from blotter.storage.scratch import stage
from blotter.warehouse.direct import get_indicator_maxima, open_model
from blotter.warehouse.model import INDICATOR_FIELDS, Model
from blotter.warehouse.schema import WEATHER_FACT

MONTHLY_INDICATORS = ("temp", "unemployment_rate", "grad_rate")


def aggregate_by_period(
    model: Model, grain: str, keys: list[str], *measures: Column
) -> DataFrame:
    """Aggregate incidents by ``keys`` and ``period_start``, by default into ``incident_count``."""
    incidents = model.incident_rows(
        ["full_date", "arrest", "domestic", *keys], WAREHOUSE_PERIOD
    )
    grouped = incidents.groupBy(
        *keys, period_start("full_date", grain).alias("period_start")
    )
    return grouped.agg(*(measures or [count("*").alias("incident_count")]))


def incidents_by_weather_band(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    band_degrees: int = 10,
) -> DataFrame:
    """Compute average daily incidents by temperature band, for wet and dry days.

    Only days with both readings are included, whether or not they had any incidents.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    count_aggs = [count("*").alias("incidents"), count_if("domestic").alias("domestic")]
    return (
        get_indicator_maxima(model, "day", facts=[WEATHER_FACT])
        .join(
            broadcast(aggregate_by_period(model, "day", [], *count_aggs)),
            "period_start",
            "left",
        )
        .groupBy(
            (floor(col("temp") / band_degrees) * band_degrees).alias("temp_band"),
            (col("prcp") > 0).alias("is_wet"),
        )
        .agg(
            count("*").alias("day_count"),
            total("incidents").alias("incident_count"),
            total("domestic").alias("domestic_count"),
        )
        .withColumn("incidents_per_day", col("incident_count") / col("day_count"))
    )


def beat_month_panel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build a gap-filled panel of incident counts, lags and indicators by beat and month.

    Intended as input for analysis and prediction. Months with no incidents are zero-filled, while
    missing indicators stay null and are never forward-filled.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    domestic_count = count_if("domestic").alias("domestic_count")
    monthly_counts = aggregate_by_period(
        model, "month", ["beat"], *arrest_count_aggs(), domestic_count
    )
    beat_window = Window.partitionBy("beat").orderBy("period_start")
    return (
        fill_gaps(monthly_counts, ["beat"], "period_start", "month", WAREHOUSE_PERIOD)
        .join(broadcast(get_indicator_maxima(model, "month")), "period_start", "left")
        .select(
            "beat",
            col("period_start").alias("month_start"),
            "incident_count",
            "arrest_count",
            "domestic_count",
            lag("incident_count", 1).over(beat_window).alias("prior_month_count"),
            lag("incident_count", 12).over(beat_window).alias("prior_year_count"),
            col("temp").alias("max_temp"),
            "unemployment_rate",
            "grad_rate",
        )
    )


def indicator_correlations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Correlate each offence type's monthly volume with each indicator.

    All months with a value are weighted equally. The correlation is null if either series is
    constant.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    monthly_counts = aggregate_by_period(model, "month", ["primary_type"])
    fit = LineFit("level", "incident_count")
    return (
        fill_gaps(
            monthly_counts, ["primary_type"], "period_start", "month", WAREHOUSE_PERIOD
        )
        .join(broadcast(get_indicator_maxima(model, "month")), "period_start", "left")
        .unpivot(
            ["primary_type", "incident_count"],
            list(MONTHLY_INDICATORS),
            "indicator",
            "level",
        )
        .groupBy("primary_type", "indicator")
        .agg(
            fit.point_count.alias("month_count"),
            fit.correlation.alias("correlation"),
            fit.slope.alias("slope"),
        )
    )


def get_daily_indicators(model: Model) -> DataFrame:
    """Return the indicators and a weekday flag for each day with at least one known indicator."""
    weekday_flag = is_weekday("period_start").cast("int").alias("day_is_weekday")
    return get_indicator_maxima(model, "day").select(
        "period_start", *INDICATOR_FIELDS, weekday_flag
    )


def daily_count_regression(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit an OLS regression of daily incidents on all indicators and a weekday flag, per district.

    Uses the days on which every indicator is known, including those with no incidents.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    daily_features = stage(get_daily_indicators(model).dropna())
    daily_counts = aggregate_by_period(model, "day", ["district"])
    fits = fit_shared_design(
        daily_counts, ["district"], "incident_count", daily_features, on="period_start"
    )
    terms = ["intercept", *daily_features.drop("period_start").columns]
    coefficients = fits.unpivot(
        ["district", "observations", "r_squared"], terms, "term", "coefficient"
    )
    return coefficients.select(
        "district",
        "term",
        "coefficient",
        col("observations").alias("day_count"),
        "r_squared",
    )
