"""Test jobs with non-default parameters on a dataset small enough to verify by hand."""

import pytest

from blotter.period import Period
from blotter.plans import blocks, districts, extracts, kpis, maps, model, patrols
from blotter.streaming.flareups import stream_block_flareups
from tests.support import assert_rows_equal, day, incident, write_sources


@pytest.fixture(scope="module")
def city(tmp_path_factory):
    other_location = {
        "block": "ELSEWHERE",
        "x_coordinate": 1176900.0,
        "longitude": 0.0,
        "latitude": 0.0,
    }
    incidents = [
        incident(1, "2019-01-01", arrest=True),
        incident(2, "2019-01-02"),
        incident(3, "2019-01-11", fbi_code="07", **other_location),
    ]
    return write_sources(tmp_path_factory.mktemp("landed"), incidents=incidents)


def test_precipitation_is_converted_from_tenth_mm_to_inches(spark, city):
    result = extracts.extract_daily_weather(spark, city, prcp_unit="tenth_mm")
    assert_rows_equal(result, [(day("2019-01-15"), 50.0, 1.0)])


def test_quarterly_kpi_with_partial_month_period(spark, city):
    period = Period.parse("2019-01-02..2019-04-01")
    result = kpis.kpi_vs_temperature(spark, city, period=period, grain="quarter")
    assert_rows_equal(
        result, [(day("2019-01-01"), 2, 50.0), (day("2019-04-01"), 0, None)]
    )


def test_unknown_tracked_code_has_zero_count(spark, city):
    result = model.tracked_code_counts(spark, city, code_ids=(1000, 5000))
    assert result.columns[-2:] == ["code_1000_count", "code_5000_count"]
    assert_rows_equal(result, [(1.0, 2019, 3, 2, 0)])


def test_rolling_arrest_rate_with_two_day_window(spark, city):
    result = districts.rolling_arrest_rate(spark, city, days=2).dropna()
    assert_rows_equal(
        result.selectExpr("day(full_date)", "percentage_arrested"),
        [(1, 100.0), (2, 50.0), (3, 0.0), (11, 0.0), (12, 0.0)],
    )


def test_top_block_percentage_is_relative_to_all_blocks(spark, city):
    result = blocks.top_blocks_per_district(spark, city, top=1)
    assert_rows_equal(result.select("incident_count", "cumulative_pct"), [(2, 200 / 3)])


def test_map_filters_to_custom_viewport(spark, city):
    result = maps.map_district_viewport(spark, city, viewport=(0.0, 1.0, -1.0, 1.0))
    assert_rows_equal(result.select("block"), [("ELSEWHERE",)])


@pytest.mark.parametrize(("limit", "expected"), [(899.0, [(3, 900.0)]), (900.0, [])])
def test_outlier_distance_must_strictly_exceed_limit(spark, city, limit, expected):
    result = maps.find_coordinate_outliers(spark, city, max_distance_feet=limit)
    assert_rows_equal(result.select("unique_key", "distance_feet"), expected)


def test_near_repeat_counts_with_larger_radius_and_time_window(spark, city):
    result = patrols.near_repeat_counts(spark, city, radius_feet=900.0, days=9)
    assert_rows_equal(result, [(1, 0, 0), (2, 1, 1), (3, 1, 0)])


def test_flareups_with_shorter_gap_and_lower_incident_threshold(spark, city):
    result = stream_block_flareups(
        spark, city, batches=1, gap_hours=24, min_incidents=2
    )
    assert_rows_equal(result.select("incident_count", "arrest_count"), [(2, 1)])
