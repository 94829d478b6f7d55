"""Validate clustering, regression and forecasts against brute-force results or a holdout year."""

import logging
import math
import random
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from blotter.plans import changes, factors, forecasts, patrols
from tests.support import (
    answer,
    assert_rows_equal,
    at,
    flood_fill,
    incident,
    item,
    payload,
    release,
    run_sql,
    sheet,
    tuples,
    write_sources,
)

PREDICTORS = ["temp", "prcp", "unemployment_rate", "grad_rate", "day_is_weekday"]


@pytest.fixture(params=["small_city", "awkward_city"])
def city(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1"])
def generated_city(request, data_dir):
    return str(data_dir / request.param)


def run_sql_to_pandas(source_dir: str, query_name: str) -> pd.DataFrame:
    return run_sql(source_dir, query_name).to_pandas()


def get_complete_days(source_dir: str) -> pd.DataFrame:
    days = run_sql_to_pandas(source_dir, "daily_indicators").set_index("full_date")
    days = days[[2011 <= day.year <= 2019 for day in days.index]]
    return days.assign(
        day_is_weekday=[int(day.weekday() < 5) for day in days.index], intercept=1
    )


def test_hotspot_regions(spark, city):
    geolocated = run_sql_to_pandas(city, "placed_incidents")
    counts = Counter(
        (int(x // 500), int(y // 500)) for x, y in zip(geolocated.x, geolocated.y)
    )
    regions = flood_fill(
        {cell for cell in counts if counts[cell] * len(counts) >= len(geolocated)}
    )
    region_sizes = Counter(regions.values())
    region_totals = Counter()
    for cell, region in regions.items():
        region_totals[region] += counts[cell]
    assert_rows_equal(
        patrols.hotspot_regions(spark, city),
        [
            (*cell, counts[cell], *r, region_sizes[r], region_totals[r])
            for cell, r in regions.items()
        ],
    )


def test_patrol_centres(spark, city):
    geolocated = run_sql_to_pandas(city, "placed_incidents")
    initial_centroids = geolocated.groupby("district")[["x", "y"]].mean()
    points = geolocated[["x", "y"]].to_numpy()
    centroids = initial_centroids.to_numpy().copy()
    for iteration in range(11):
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        nearest = distances.argmin(axis=1)
        for index in set(nearest) if iteration < 10 else ():
            centroids[index] = points[nearest == index].mean(axis=0)
    cluster_distances = [
        distances[nearest == index, index] for index in range(len(centroids))
    ]
    assert_rows_equal(
        patrols.patrol_centres(spark, city),
        [
            (
                district,
                *centroid,
                len(dists),
                float(dists.mean()) if len(dists) else None,
            )
            for district, centroid, dists in zip(
                initial_centroids.index, centroids.tolist(), cluster_distances
            )
        ],
    )


def test_patrol_centres_scale_to_many_districts(spark, tmp_path):
    rows = [incident(n, district=float(n), x_coordinate=1.0 + n) for n in range(10_001)]
    centres = patrols.patrol_centres(
        spark, write_sources(tmp_path, incidents=rows), iterations=1
    )
    assert_rows_equal(
        centres, [(float(n), 1.0 + n, 1900000.0, 1, 0.0) for n in range(10_001)]
    )


def test_rows_with_infinite_coordinates_are_retained_or_logged(spark, tmp_path, caplog):
    rows = [incident(key, f"2018-01-0{key}") for key in (1, 2)]
    rows += [incident(key, f"2018-01-0{key}", x_coordinate=math.inf) for key in (3, 4)]
    sources = write_sources(tmp_path, incidents=rows)
    assert_rows_equal(
        patrols.near_repeat_counts(spark, sources),
        [(1, 0, 0), (2, 1, 1), (3, 0, 0), (4, 0, 0)],
    )
    for job in (
        patrols.hotspot_regions,
        patrols.patrol_centres,
        forecasts.forecast_hot_cells,
    ):
        caplog.clear()
        assert job(spark, sources).count() == 1
        assert "2 incidents have an infinite coordinate" in caplog.text


def test_daily_count_regression(spark, city):
    days = get_complete_days(city).dropna()
    terms = ["intercept", *PREDICTORS]
    expected = []
    for district, incidents in run_sql_to_pandas(city, "complete_incidents").groupby(
        "district"
    ):
        counts = incidents.full_date.value_counts().reindex(days.index, fill_value=0)
        coefs, residual, rank, _ = np.linalg.lstsq(
            days[terms].to_numpy(), counts.to_numpy()
        )
        if counts.any() and rank < len(terms):
            expected += [(district, term, None, len(days), None) for term in terms]
        elif counts.any():
            r_squared = float(1 - residual[0] / ((counts - counts.mean()) ** 2).sum())
            expected += [
                (district, *t, len(days), r_squared) for t in zip(terms, coefs.tolist())
            ]
    assert_rows_equal(factors.daily_count_regression(spark, city), expected)


def test_factor_contributions_sum_to_total_change(spark, small_city):
    result = changes.explain_incident_changes(spark, small_city).toPandas()
    contributions = result.pivot(
        index=["community_area", "year"], columns="factor", values="contribution"
    )
    totals = result.groupby(["community_area", "year"]).first()
    assert np.allclose(contributions.sum(axis=1), totals.change)

    incidents = run_sql_to_pandas(small_city, "complete_incidents")
    yearly_counts = pd.crosstab(incidents.community_area, incidents.year)
    assert (yearly_counts.diff(axis=1).stack().loc[totals.index] == totals.change).all()

    area = yearly_counts.sum(axis=1).idxmax()
    area_incidents = incidents[incidents.community_area == area]
    area_counts = pd.crosstab(area_incidents.primary_type, area_incidents.year)
    city_counts = pd.crosstab(incidents.primary_type, incidents.year)
    excess_growth = (
        city_counts[2019] / city_counts[2018]
        - city_counts[2019].sum() / city_counts[2018].sum()
    )
    assert contributions.offence_mix[area, 2019] == pytest.approx(
        (area_counts[2018] * excess_growth).sum()
    )
    assert (
        totals.leading_offence[area, 2019]
        == (area_counts[2019] - area_counts[2018]).abs().idxmax()
    )


def test_change_is_attributed_to_simulated_cause(spark, tmp_path):
    """Simulate incident counts that depend only on temperature, with 2019 warmer than 2018."""
    rng = random.Random(6)
    readings = []
    incidents = []
    for day in pd.date_range("2017-01-01", "2019-12-31"):
        date_str = str(day.date())
        temp_level = rng.randrange(3) + (day.year == 2019)
        readings += [
            item(date_str, "TOBS", 100 * temp_level),
            item(date_str, "PRCP", rng.randrange(9)),
        ]
        for area in [1.0, 2.0, 2.0] * temp_level:
            incidents.append(incident(len(incidents), date_str, community_area=area))
    months = pd.period_range("2017-01", "2019-12", freq="M")
    sources = write_sources(
        tmp_path,
        incidents=incidents,
        weather_payloads=[payload(1, answer(*readings))],
        labor_series=[release(str(month), rng.uniform(4, 9)) for month in months],
        graduation_sheets=sheet([("2017", "70"), ("2018", "75"), ("2019", "72")]),
    )
    result = changes.explain_incident_changes(spark, sources)
    top_factors = result.where("year = 2019 AND position = 1").collect()
    assert [row.factor for row in top_factors] == ["weather", "weather"]
    assert all(
        row.change > 300 and row.contribution == pytest.approx(row.change)
        for row in top_factors
    )
    assert (
        tuples(result.where("year = 2019 AND beyond_noise").select("factor"))
        == [("weather",)] * 2
    )


def forecast_rmse(result: pd.DataFrame) -> list[float]:
    errors = result[["predicted_count", "baseline_count"]].sub(
        result.actual_count, axis=0
    )
    return np.sqrt((errors**2).mean()).tolist()


def test_district_forecasts_beat_prior_year_baseline(spark, generated_city, caplog):
    with caplog.at_level(logging.INFO, "blotter"):
        result = forecasts.forecast_district_months(spark, generated_city).toPandas()
    incidents = run_sql_to_pandas(generated_city, "complete_incidents")
    counts = Counter(zip(incidents.district, incidents.month_start))
    assert len(result) == 12 * incidents[incidents.year < 2019].district.nunique()
    for row in result.itertuples():
        assert row.actual_count == counts[row.district, row.month_start]
        assert (
            row.baseline_count
            == counts[row.district, row.month_start.replace(year=2018)]
        )
    model_rmse, baseline_rmse = forecast_rmse(result)
    assert (result.predicted_count >= 0).all() and model_rmse < baseline_rmse
    assert "RMSE" in caplog.text


@pytest.mark.parametrize("when", ["2016-05-01", "2018-05-01"])
def test_district_forecasts_are_robust_to_historical_spike(
    spark, small_city, tmp_path, when
):
    rows = pq.read_table(f"{small_city}/incidents.parquet").to_pylist()
    spike_rows = [incident(-key, when) for key in range(1, 10_000)]
    control, result = (
        forecasts.forecast_district_months(spark, sources)
        .sort("district", "month_start")
        .toPandas()
        for sources in (
            small_city,
            write_sources(tmp_path, incidents=rows + spike_rows),
        )
    )
    model_rmse, baseline_rmse = forecast_rmse(result)
    assert model_rmse < 0.9 * baseline_rmse
    assert ((result.predicted_count - result.baseline_count).abs() > 0.5).mean() > 0.7
    assert (result.predicted_count - control.predicted_count)[
        control.district != 1
    ].abs().max() < 0.5


def test_new_district_forecast_stays_near_prior_year_level(spark, small_city, tmp_path):
    rows = pq.read_table(f"{small_city}/incidents.parquet").to_pylist()
    rows += [
        incident(-key, f"2018-{key % 12 + 1:02d}-01", district=99.0)
        for key in range(1, 1201)
    ]
    result = forecasts.forecast_district_months(
        spark, write_sources(tmp_path, incidents=rows)
    )
    assert (
        result.where("district = 99").toPandas().predicted_count.between(90, 110).all()
    )


def test_hot_cell_hit_rate_is_comparable_to_prior_year_baseline(spark, generated_city):
    result = forecasts.forecast_hot_cells(spark, generated_city).toPandas()
    geolocated = run_sql_to_pandas(generated_city, "placed_incidents")
    counts = Counter(zip(geolocated.x // 1000, geolocated.y // 1000, geolocated.year))
    assert set(zip(result.cell_x, result.cell_y)) == {
        key[:2] for key in counts if key[2] < 2019
    }
    for row in result.itertuples():
        assert row.prior_count == counts[row.cell_x, row.cell_y, 2018]
        assert row.actual_count == counts[row.cell_x, row.cell_y, 2019]

    def get_top_cells(score_col):
        return result.sort_values(
            [score_col, "cell_x", "cell_y"], ascending=[False, True, True]
        )[:100]

    assert set(get_top_cells("predicted_count").index) == set(
        result.index[result.is_selected]
    )
    hit_count = get_top_cells("predicted_count").actual_count.sum()
    assert hit_count >= 0.99 * get_top_cells("prior_count").actual_count.sum()


def log_losses(result: pd.DataFrame) -> list[float]:
    probabilities = (result.arrest_probability, result.baseline_probability)
    return [-np.log(np.where(result.arrest, p, 1 - p)).mean() for p in probabilities]


def test_arrest_probabilities_are_robust_to_many_duplicates(
    spark, small_city, tmp_path
):
    rows = run_sql(
        small_city, "complete_incidents", "FROM result ORDER BY unique_key"
    ).to_pylist()
    duplicates = [
        {**rows[0], "unique_key": -key, "arrest": False} for key in range(1, 10_000)
    ]
    result = forecasts.expected_arrest_rate(
        spark, write_sources(tmp_path, incidents=rows + duplicates)
    )
    model_loss, baseline_loss = log_losses(result.toPandas())
    assert model_loss < baseline_loss


def test_arrest_probabilities_beat_offence_type_baseline(
    spark, generated_city, tmp_path
):
    result = forecasts.expected_arrest_rate(
        spark, generated_city, out_dir=str(tmp_path)
    ).toPandas()
    incidents = run_sql_to_pandas(generated_city, "complete_incidents").set_index(
        "unique_key"
    )
    holdout = incidents[incidents.year == 2019]
    result = result.set_index("unique_key")
    rates = (
        incidents[incidents.year < 2019]
        .groupby("primary_type")
        .arrest.agg(lambda a: (a.sum() + 1) / (len(a) + 2))
    )
    assert sorted(result.index) == sorted(holdout.index)
    assert np.allclose(
        result.baseline_probability[holdout.index],
        holdout.primary_type.map(rates).fillna(0.5),
    )
    assert result.arrest_probability.between(0, 1, inclusive="neither").all()
    model_loss, baseline_loss = log_losses(result)
    assert model_loss < baseline_loss or len(result) < 1000

    district_arrests = spark.read.parquet(f"{tmp_path}/district_arrests")
    expected = result.groupby("district")[["arrest", "arrest_probability"]].mean() * 100
    assert_rows_equal(
        district_arrests.select(
            "district", "percentage_arrested", "expected_percentage"
        ),
        expected.itertuples(name=None),
    )
    assert_rows_equal(
        forecasts.district_arrest_comparison(spark, generated_city),
        tuples(district_arrests),
    )


def test_writing_arrest_probabilities_leaves_no_staging_tables(
    spark, tiny_city, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("*/staged-*"))
    assert forecasts.expected_arrest_rate(
        spark, tiny_city, out_dir=str(tmp_path)
    ).count()
    assert set(checkpoint_dir.glob("*/staged-*")) == staged_before


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            forecasts.forecast_district_months,
            ["district", "month_start", "predicted_count"],
        ),
        (
            forecasts.forecast_hot_cells,
            ["cell_x", "cell_y", "predicted_count", "is_selected"],
        ),
        (forecasts.expected_arrest_rate, ["unique_key", "arrest_probability"]),
    ],
)
def test_holdout_year_does_not_leak_into_forecast(
    spark, tiny_city, tmp_path, configure, job, columns
):
    expected = tuples(job(spark, tiny_city).select(columns))
    rows = pq.read_table(f"{tiny_city}/incidents.parquet").to_pylist()[::-1]
    holdout = [
        row
        for row in rows
        if row["occurred_at"] and row["occurred_at"] >= at("2019-01-01")
    ]
    for row in holdout:
        row["arrest"] = row["arrest"] if row["arrest"] is None else not row["arrest"]
    extra = [
        incident(-key, "2019-07-04", district=99.0, primary_type="UNSEEN")
        for key in range(1, 50)
    ]
    extra += [{**row, "unique_key": -row["unique_key"]} for row in holdout]
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = tuples(
        job(spark, write_sources(tmp_path, incidents=rows + extra)).select(columns)
    )
    assert [row for row in actual if row[0] >= 0] == expected
