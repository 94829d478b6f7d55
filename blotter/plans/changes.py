"""Attribute each area's year-over-year change in incidents to contributing factors."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    row_number,
    struct,
    try_divide,
    unix_date,
)

from blotter.functions.dates import extract_year
from blotter.functions.measures import percentage, sum_counts, total
from blotter.operators.joins import lookup_join
from blotter.operators.regression import fit_shared_design
from blotter.period import WAREHOUSE_PERIOD
from blotter.plans.factors import aggregate_by_period, get_daily_indicators
from blotter.session import run_concurrently
from blotter.storage.scratch import stage
from blotter.warehouse.direct import open_model
from blotter.warehouse.model import INDICATOR_FIELDS, Model

# Maps each factor that the regression attributes changes to onto its predictor columns.
FITTED_FACTORS = {
    "weather": ("temp", "prcp"),
    "unemployment": ("unemployment_rate",),
    "graduation": ("grad_rate",),
    "long_term_trend": ("years",),
}
PREDICTORS = (*INDICATOR_FIELDS, "years")
# Prior strength: the incident count at which area and citywide slopes have equal weight.
SLOPE_PRIOR = 10_000


def explain_incident_changes(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    area: str = "community_area",
) -> DataFrame:
    """Decompose each area's year-over-year change in incidents into six factors.

    Daily counts are regressed on the indicators, a weekday flag and time. ``weather``,
    ``unemployment``, ``graduation`` and ``long_term_trend`` are the effects predicted from the
    change in their yearly averages; each is null if its input is missing in either year, or if the
    fit is not unique. ``offence_mix`` is the effect of having an above-average share of the
    offence types that grew faster than the citywide total. ``unexplained`` is the residual, so the
    contributions sum to the change. They are associations and do not imply causation.
    ``leading_offence`` is the type with the largest absolute change in the area.

    ``noise_band`` estimates random variation as two standard deviations of the difference between
    two Poisson counts, and ``beyond_noise`` flags contributions that exceed it. An ``unexplained``
    contribution suggests a missing factor only when that flag is true.
    """
    model = open_model(spark, source_dir, warehouse_dir)
    changes, factor_effects = run_concurrently(
        spark,
        lambda: _yearly_incident_changes(model, area),
        lambda: _compute_factor_effects(model, area),
    )
    factors = [*FITTED_FACTORS, "offence_mix"]
    explained = sum(coalesce(name, lit(0.0)) for name in factors)
    id_cols = [
        area,
        "year",
        "prior_count",
        "incident_count",
        "change",
        "leading_offence",
    ]
    magnitude = F.abs("contribution")
    area_year_window = Window.partitionBy(area, "year")
    rank_window = area_year_window.orderBy(magnitude.desc(), "factor")
    return (
        changes.join(factor_effects, [area, "year"], "left")
        .withColumn("unexplained", col("change") - explained)
        .unpivot(id_cols, [*factors, "unexplained"], "factor", "contribution")
        .withColumn(
            "pct_of_movement",
            percentage(magnitude, F.sum(magnitude).over(area_year_window)),
        )
        .withColumn("position", row_number().over(rank_window).cast("long"))
        .withColumn("noise_band", expr("2 * sqrt(prior_count + incident_count)"))
        .withColumn("beyond_noise", magnitude > col("noise_band"))
    )


def _compute_factor_effects(model: Model, area: str) -> DataFrame:
    """Compute the change attributed to each fitted factor, per area and year."""
    daily_features = stage(
        get_daily_indicators(model).withColumn(
            "years", unix_date("period_start") / 365.25
        )
    )
    slopes = _fit_pooled_slopes(
        aggregate_by_period(model, "day", [area]), daily_features.dropna(), area
    )
    # There is only one row of deltas per year, so they fit in an array from a scalar subquery.
    deltas = (
        _yearly_predictor_deltas(daily_features)
        .agg(collect_list(struct("year", *PREDICTORS)))
        .scalar()
    )
    effects = (
        sum(col(name) * col(f"move.{name}") for name in predictors).alias(factor)
        for factor, predictors in FITTED_FACTORS.items()
    )
    slopes_with_deltas = slopes.withColumn("moves", deltas).withColumn(
        "move", explode("moves")
    )
    return slopes_with_deltas.select(area, "move.year", *effects)


def _fit_pooled_slopes(
    daily_counts: DataFrame, daily_features: DataFrame, area: str
) -> DataFrame:
    """Fit slopes per area, shrinking low-volume areas toward their share of the citywide slopes.

    The slowly changing indicators are nearly collinear, so a small area alone cannot separate them.
    """
    fits = stage(
        fit_shared_design(
            daily_counts, [area], "incident_count", daily_features, on="period_start"
        )
    )
    city_slopes = fits.agg(
        *((F.sum(name) / F.sum("total")).alias(name) for name in PREDICTORS)
    ).first()

    def shrink_slope(name: str) -> Column:
        area_weight = col("total") / (col("total") + SLOPE_PRIOR)
        scaled_city_slope = col("total") * lit(city_slopes[name])
        return (area_weight * col(name) + (1 - area_weight) * scaled_city_slope).alias(
            name
        )

    return fits.select(area, *map(shrink_slope, PREDICTORS))


def _yearly_predictor_deltas(daily_features: DataFrame) -> DataFrame:
    """Compute the year-over-year change in each predictor's mean, times the days in the year."""
    yearly_averages = (
        daily_features.groupBy(extract_year("period_start").alias("year"))
        .agg(*(avg(name).alias(name) for name in INDICATOR_FIELDS))
        .withColumn("years", col("year"))
    )
    prior_year_window = Window.orderBy("year").rangeBetween(-1, -1)
    days_in_year = expr("dayofyear(make_date(year, 12, 31))")
    return yearly_averages.withColumns(
        {
            name: (col(name) - F.max(name).over(prior_year_window)) * days_in_year
            for name in PREDICTORS
        }
    )


def _yearly_incident_changes(model: Model, area: str) -> DataFrame:
    """Compute year-over-year counts and the offence mix effect per area, from the second year on."""
    # Emit each count twice: as the current value for its year and the prior value for the next.
    stacked_counts = expr(
        "stack(2, 0, incident_count, 0L, 1, 0L, incident_count) AS (ahead, now, prior)"
    )
    offence_counts = stage(
        aggregate_by_period(model, "year", [area, "primary_type"])
        .select(area, "primary_type", "period_start", stacked_counts)
        .groupBy(
            area,
            "primary_type",
            (extract_year("period_start") + col("ahead")).alias("year"),
        )
        .agg(*sum_counts("now", "prior"))
        .filter(col("year").isin(*WAREHOUSE_PERIOD.years[1:]))
    )
    growth_ratio = try_divide(F.sum("now"), F.sum("prior"))
    type_growth = offence_counts.groupBy("primary_type", "year").agg(
        growth_ratio.alias("type_growth")
    )
    city_growth = offence_counts.groupBy("year").agg(growth_ratio.alias("city_growth"))
    largest_change = F.min(struct(expr("-abs(now - prior)"), "primary_type"))
    return (
        lookup_join(
            offence_counts, type_growth, ["primary_type", "year"], spread_by=[area]
        )
        .join(broadcast(city_growth), "year")
        .groupBy(area, "year")
        .agg(
            F.sum("prior").alias("prior_count"),
            F.sum("now").alias("incident_count"),
            expr("sum(now - prior) AS change"),
            largest_change["primary_type"].alias("leading_offence"),
            total(expr("prior * (type_growth - city_growth)")).alias("offence_mix"),
        )
    )
