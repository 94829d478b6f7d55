"""Forecasts for a holdout year, trained only on earlier years and evaluated against actuals."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    desc,
    expr,
    floor,
    greatest,
    hour,
    isnotnull,
    least,
    lit,
    median,
    month,
    sort_array,
    sqrt,
    try_divide,
    when,
)

from blotter.functions.dates import extract_year
from blotter.functions.geo import grid_cell_index
from blotter.functions.measures import (
    arrest_count_aggs,
    percentage,
    percentage_arrested,
    sum_counts,
)
from blotter.operators.joins import lookup_join
from blotter.operators.odds import (
    MIN_CELL_EVIDENCE,
    LogOddsModel,
    laplace_rate,
    log_loss,
)
from blotter.operators.ranking import get_top_rows
from blotter.operators.smoothing import choose_smoother
from blotter.period import WAREHOUSE_PERIOD, Period
from blotter.session import run_concurrently
from blotter.sources.incidents import (
    CODE_COLUMNS,
    filter_by_period,
    read_clean_incidents,
    read_points,
    aggregate_points,
)
from blotter.storage.scratch import new_folder, stage, stage_result, staging_scope
from blotter.storage.tables import TableFolder

log = logging.getLogger(__name__)

FORECAST_YEAR = WAREHOUSE_PERIOD.last.year
# Prior strength: the incident count at which district and citywide seasonality have equal weight.
SEASON_PRIOR = 20_000
# Surge threshold: this multiple of a month's typical count, plus this many standard deviations.
SURGE_FACTOR, SURGE_DEVIATIONS = 1.5, 4
# Maximum size of the adjustment to last year's counts, relative to the adjustment in the backtest.
MAX_SURGE_RATIO = 2
ARREST_FACTORS = (
    "description",
    "location_description",
    "domestic",
    "time_of_day",
    "era",
)


def forecast_district_months(
    spark: SparkSession, source_dir: str, year: int = FORECAST_YEAR
) -> DataFrame:
    """Forecast a year of monthly incidents per district, with actuals and a prior-year baseline.

    The yearly total is forecast by exponential smoothing and allocated to months by the district's
    seasonality, shrunk toward the citywide pattern for low-volume districts. One-off surges are
    replaced with typical counts. The result blends last year's counts with this model, weighted
    by the district's own backtest on the previous year.
    """
    training_years = _training_period(year).years
    features = stage(
        _build_district_month_features(read_clean_incidents(spark, source_dir), year)
    )
    city_totals = features.groupBy("month").agg(
        *sum_counts(*_year_column_names("usual", training_years))
    )
    smoother, city_rows = run_concurrently(
        spark,
        partial(choose_smoother, features, _year_column_names("total", training_years)),
        city_totals.collect,
    )

    def predict_change(years: range) -> Column:
        """Return the forecast from ``years`` minus the surge-adjusted count of their last year."""
        prediction = smoother.forecast(
            _year_column_names("total", years)
        ) * _seasonal_share(years, city_rows)
        return prediction - col(f"usual_{years[-1]}")

    features = features.withColumn("planned", predict_change(training_years))
    model_weight = lit(1.0)
    if len(training_years) > 1:
        actual_change = expr(f"usual_{training_years[-1]} - usual_{training_years[-2]}")
        features = features.withColumns(
            {"needed": actual_change, "tested": predict_change(training_years[:-1])}
        )
        model_weight = _shrinkage_factor()
    forecasts = features.select(
        "district",
        expr(f"make_date({year}, month, 1) AS month_start"),
        (col(f"usual_{year - 1}") + model_weight * col("planned")).alias(
            "predicted_count"
        ),
        col(f"in_{year}").alias("actual_count"),
        col(f"in_{year - 1}").alias("baseline_count"),
    )
    errors = forecasts.agg(
        _forecast_rmse("predicted_count"), _forecast_rmse("baseline_count")
    ).first()
    log.info(
        "%s for %d: RMSE %s, against %s for last year's counts", smoother, year, *errors
    )
    return forecasts


def forecast_hot_cells(
    spark: SparkSession,
    source_dir: str,
    year: int = FORECAST_YEAR,
    cell_feet: float = 1000.0,
    patrols: int = 100,
) -> DataFrame:
    """Forecast each grid cell's incidents for a year, and select the busiest cells for patrols."""
    years = [*_training_period(year).years, year]
    history_cols = _year_column_names("in", years[:-1])
    cell_keys = ["cell_x", "cell_y"]
    cell_counts = aggregate_points(
        read_points(spark, source_dir).withColumn("year", extract_year("occurred_at")),
        [grid_cell_index(axis, cell_feet).alias(f"cell_{axis}") for axis in "xy"],
        *(expr(f"count_if(year = {y}) AS in_{y}") for y in years),
    )
    smoother = choose_smoother(cell_counts, history_cols)
    scored = cell_counts.filter(sum(map(col, history_cols)) > 0).select(
        *cell_keys,
        col(f"in_{year - 1}").alias("prior_count"),
        col(f"in_{year}").alias("actual_count"),
        smoother.forecast(history_cols).alias("predicted_count"),
    )
    top_cells = get_top_rows(
        scored, [desc("predicted_count"), *cell_keys], patrols
    ).select(*cell_keys, "position")
    forecasts = (
        scored.join(top_cells, cell_keys, "left")
        .withColumn("is_selected", isnotnull("position"))
        .drop("position")
    )
    covered_incidents = expr("sum(actual_count) FILTER (WHERE is_selected)")
    total_incidents = cell_counts.agg(F.sum(f"in_{year}")).scalar()
    coverage_pct = forecasts.agg(
        percentage(covered_incidents, total_incidents)
    ).first()[0]
    log.info(
        "%s for %d: the selected cells hold %s%% of the incidents",
        smoother,
        year,
        coverage_pct,
    )
    return forecasts


def expected_arrest_rate(
    spark: SparkSession,
    source_dir: str,
    year: int = FORECAST_YEAR,
    out_dir: str | None = None,
    cell_evidence: float = MIN_CELL_EVIDENCE,
) -> DataFrame:
    """Predict each incident's arrest probability from its offence, location type and time.

    District is not a feature, so comparing a district's arrests with its summed probabilities
    controls for its incident mix. The scores and that comparison are written to ``out_dir``.

    The model is trained on all earlier incidents. Those with identical features may be duplicates,
    so their combined weight stays below ``cell_evidence`` incidents; ``inf`` disables this cap.
    """
    folder = TableFolder(spark, out_dir or new_folder(spark, "arrest-model"))
    with staging_scope():
        scored = _score_arrests(spark, source_dir, year, cell_evidence)
        scores = folder.overwrite("arrest_probabilities", scored)
    losses = scores.agg(
        log_loss("arrest", "arrest_probability"),
        log_loss("arrest", "baseline_probability"),
    )
    write_comparison = partial(
        folder.overwrite, "district_arrests", _compare_districts(scores)
    )
    loss_row, _ = run_concurrently(spark, losses.first, write_comparison)
    log.info(
        "log loss for %d: %s, against %s for the offence type alone", year, *loss_row
    )
    log.info(
        "actual and expected percentages by district: %s/district_arrests", folder.root
    )
    return scores


def district_arrest_comparison(
    spark: SparkSession,
    source_dir: str,
    year: int = FORECAST_YEAR,
    cell_evidence: float = MIN_CELL_EVIDENCE,
) -> DataFrame:
    """Compare each district's actual arrest percentage with that expected from its incident mix.

    ``z_score`` is the difference in standard deviations, to distinguish real effects from noise.
    See ``expected_arrest_rate`` for the model and ``cell_evidence``.
    """
    compute_scores = partial(_score_arrests, spark, source_dir, year, cell_evidence)
    return stage_result(lambda: _compare_districts(compute_scores()))


def _training_period(year: int) -> Period:
    if year not in WAREHOUSE_PERIOD.years[1:]:
        raise ValueError(f"{year} must be one of the warehouse years after the first")
    return Period.of_years(WAREHOUSE_PERIOD.first.year, year - 1)


def _year_column_names(prefix: str, years: Iterable[int]) -> list[str]:
    return [f"{prefix}_{year}" for year in years]


def _build_district_month_features(incidents: DataFrame, year: int) -> DataFrame:
    """Build twelve rows per district seen before ``year``, with three columns per training year.

    ``in`` is the raw monthly count. ``usual`` replaces surges with a typical count; a surge is an
    outlier far above both the same month in other years and the other months of its year.
    ``total`` is the yearly sum of ``usual``.
    """
    training_years = _training_period(year).years
    years = [*training_years, year]
    date_parts = [
        extract_year("occurred_at").alias("year"),
        month("occurred_at").alias("seen_in"),
    ]
    district_window = Window.partitionBy("district")
    median_across_years = sort_array(array(*_year_column_names("in", training_years)))[
        len(training_years) // 2
    ]

    def replace_outliers(count_col: str) -> Column:
        typical = greatest(
            median_across_years, ceil(median(count_col).over(district_window))
        )
        is_surge = col(count_col) > SURGE_FACTOR * typical + SURGE_DEVIATIONS * sqrt(
            typical + 1
        )
        return when(is_surge, typical).otherwise(col(count_col))

    return (
        incidents.groupBy("district", *date_parts)
        .count()
        .withColumn("month", expr("explode(sequence(1, 12))"))
        .groupBy("district", "month")
        .agg(
            *(
                expr(f"sum(count * int(year = {y} AND seen_in = month)) in_{y}")
                for y in years
            )
        )
        .withColumn(
            "seen",
            F.sum(expr(" + ".join(_year_column_names("in", training_years)))).over(
                district_window
            ),
        )
        .withColumns(
            {f"usual_{y}": replace_outliers(f"in_{y}") for y in training_years}
        )
        .withColumns(
            {
                f"total_{y}": F.sum(f"usual_{y}").over(district_window)
                for y in training_years
            }
        )
        .filter("seen > 0")
    )


def _shrinkage_factor() -> Column:
    """Return the weight, from 0 to 1, applied to a district's predicted change (``planned``).

    In the prior-year backtest, ``tested`` is the predicted change and ``needed`` the actual change.
    The best-fitting backtest weight is averaged with 1, since twelve months is a small sample.
    """

    def sum_over_district(product_expr: str) -> Column:
        return F.round(
            F.sum(expr(product_expr)).over(Window.partitionBy("district")), 6
        )

    backtest_sum_sq, forecast_sum_sq = (
        sum_over_district(f"{name} * {name}") for name in ("tested", "planned")
    )
    optimal_weight = coalesce(
        try_divide(sum_over_district("needed * tested"), backtest_sum_sq), lit(1.0)
    )
    max_weight = MAX_SURGE_RATIO * sqrt(
        try_divide(backtest_sum_sq + 12, forecast_sum_sq)
    )
    return greatest(least((optimal_weight + 1) / 2, max_weight, lit(1.0)), lit(0.0))


def _seasonal_share(years: range, city_rows: list[Row]) -> Column:
    """Return each month's share of a district's yearly total, shrunk toward the citywide share."""
    count_cols = _year_column_names("usual", years)
    city_counts = [
        1 + sum(row[name] for name in count_cols) for row in sorted(city_rows)
    ]
    prior = lit(
        [SEASON_PRIOR * count / sum(city_counts) for count in city_counts]
    ).cast("array<double>")
    month_total, district_total = (
        expr(" + ".join(names))
        for names in (count_cols, _year_column_names("total", years))
    )
    return (month_total + prior[col("month") - 1]) / (district_total + SEASON_PRIOR)


def _forecast_rmse(forecast_col: str) -> Column:
    return sqrt(avg((col(forecast_col) - col("actual_count")) ** 2))


def _score_arrests(
    spark: SparkSession, source_dir: str, year: int, cell_evidence: float
) -> DataFrame:
    # The forecast year uses the last training year's era, so that year's drift carries over.
    incidents = read_clean_incidents(spark, source_dir).withColumns(
        {
            "time_of_day": floor(hour("occurred_at") / 3),
            "era": least(extract_year("occurred_at"), lit(year - 1)),
        }
    )
    training = filter_by_period(incidents, _training_period(year))
    model = LogOddsModel(
        training, "arrest", CODE_COLUMNS, ARREST_FACTORS, cell_evidence
    )
    baseline_rates = model.groups.groupBy("primary_type").agg(
        laplace_rate().alias("baseline_probability")
    )
    holdout = filter_by_period(incidents, Period.of_years(year, year))
    scored = model.score(holdout, "unique_key", "arrest_probability")
    return (
        lookup_join(scored, baseline_rates, ["primary_type"], spread_by=["unique_key"])
        .select(
            "unique_key",
            "district",
            "arrest",
            "arrest_probability",
            "baseline_probability",
        )
        .fillna(0.5, "baseline_probability")
    )


def _compare_districts(scores: DataFrame) -> DataFrame:
    probability = col("arrest_probability")
    totals = scores.groupBy("district").agg(
        *arrest_count_aggs(),
        F.sum(probability).alias("expected_arrests"),
        sqrt(F.sum(probability * (1 - probability))).alias("deviation"),
    )
    return totals.select(
        *totals.drop("deviation").columns,
        percentage_arrested(),
        percentage("expected_arrests", "incident_count").alias("expected_percentage"),
        expr("(arrest_count - expected_arrests) / deviation AS z_score"),
    )
