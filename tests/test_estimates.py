"""Check that approximate jobs stay within their stated error bounds."""

import math

import numpy as np
import pytest

from blotter.operators.sketches import approximate_profile
from blotter.plans import maps, profiles
from blotter.sources.incidents import LOCATION_COLUMNS
from tests.support import assert_rows_equal, run_sql, tuples


@pytest.fixture(params=["sf0.1", "awkward"])
def city(request, data_dir, awkward_city):
    """Return a dataset path. The cardinality of sf0.1 exceeds the capacity of every sketch."""
    return awkward_city if request.param == "awkward" else str(data_dir / request.param)


def is_close_count(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approximate_profile(spark, city):
    incidents = run_sql(city, "extract_incidents").to_pandas()
    profile_rows = profiles.profile_incidents_approx(spark, city).collect()
    assert [row.column_name for row in profile_rows] == list(incidents.columns)
    for row in profile_rows:
        values = incidents[row.column_name].dropna()
        assert (row.row_count, row.null_values) == (
            len(incidents),
            len(incidents) - len(values),
        )
        assert is_close_count(row.distinct_estimate, values.nunique())
        if not np.issubdtype(values.dtype, np.number):
            assert row[4:] == (None,) * 5
            continue
        assert (row.min_value, row.max_value) == (values.min(), values.max())
        for quantile, estimate in zip((0.25, 0.5, 0.75), (row.p25, row.p50, row.p75)):
            assert (values < estimate).mean() <= quantile + 0.01
            assert (values <= estimate).mean() >= quantile - 0.01


@pytest.mark.parametrize("rows", [0, 3])
def test_approximate_profile_handles_empty_or_all_nan_column(spark, rows):
    nan_df = spark.range(rows).selectExpr("double('NaN') AS blank")
    assert_rows_equal(
        approximate_profile(nan_df), [("blank", rows, rows, 0, *[None] * 5)]
    )


def test_distinct_locations(spark, city, tmp_path):
    exact = run_sql(
        city,
        "complete_incidents",
        f"SELECT district, year, count(*), count(DISTINCT ({', '.join(LOCATION_COLUMNS)})) "
        "FROM result GROUP BY CUBE (district, year)",
    )
    expected = {row[:3]: row[3] for row in tuples(exact)}
    result = maps.distinct_locations_approx(spark, city, str(tmp_path))
    assert all(f"{tmp_path}/location_sketches/" in file for file in result.inputFiles())
    actual = {row[:3]: row[3] for row in tuples(result)}
    assert actual.keys() == expected.keys()
    assert all(is_close_count(actual[group], expected[group]) for group in expected)


@pytest.mark.parametrize(
    ("sure", "floor", "error"),
    [(0.001, 0.0005, 0.0005), (0.05, 0.01, 0.01), (0.001, 0.001, 0)],
)
def test_busiest_points(spark, city, sure, floor, error):
    exact = run_sql(
        city,
        "complete_incidents",
        "SELECT latitude, longitude, count(*) FROM result GROUP BY ALL",
    )
    counts = {row[:2]: row[2] for row in tuples(exact)}
    exact_total = sum(counts.values())
    actual = {
        row[:2]: row[2:]
        for row in tuples(maps.busiest_points_approx(spark, city, sure, floor, error))
    }
    heavy_hitters = {
        point for point, count in counts.items() if count >= sure * exact_total
    }
    assert heavy_hitters and heavy_hitters <= actual.keys()
    for point, (estimate, total) in actual.items():
        assert total == exact_total and counts[point] >= floor * exact_total
        assert abs(estimate - counts[point]) <= math.ceil(error * exact_total)
