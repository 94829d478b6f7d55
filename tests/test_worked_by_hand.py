"""Tests that compare reports on a small dataset against hand-calculated expected results."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.support import (
    answer,
    assert_rows_equal,
    at,
    day,
    incident,
    item,
    payload,
    release,
    revision,
    sheet,
    start_jobs,
    withdrawal,
    write_sources,
)

STATION, SERIES = "WX0000001", "LM0000001UR"
BASE_LOCATION = {"block": "A ST"}
ARSON = {
    **BASE_LOCATION,
    "beat": 112,
    "primary_type": "ARSON",
    "fbi_code": "09",
    "domestic": True,
}
ELSEWHERE = {
    "block": "a st",
    "district": 2.0,
    "beat": 211,
    "community_area": 8.0,
    "latitude": 42.5,
}

SMALL_SOURCES = {
    "incidents": [
        incident(1, arrest=True, **BASE_LOCATION),
        incident(2, arrest=True, **BASE_LOCATION),
        incident(3, "2019-01-19 12:00", **ARSON),
        incident(4, "2019-02-01 23:59", updated_on=at("2019-02-02"), **ELSEWHERE),
        incident(5, "2018-01-16 12:00", updated_on=at("2018-02-01"), **BASE_LOCATION),
        incident(6, arrest=None, ward=None, **BASE_LOCATION),
        incident(7, "2020-01-01", **BASE_LOCATION),
    ],
    "incident_revisions": [
        revision(1, 3, "2020-01-01", "2019-01-19 12:00", arrest=True, **ARSON),
        withdrawal(2, 1, "2020-01-01"),
        revision(3, 9, "2020-01-01"),
        revision(4, 5, "2017-01-01", arrest=True),
    ],
    # Jan 15: 50 F, 68 F and 10 in of precipitation. Jan 19: -4 F. Jan 16: no matching PRCP reading.
    "weather_payloads": [
        payload(
            1, answer(item("2019-01-15", "TOBS", 100), item("2019-01-15", "PRCP", 254))
        ),
        payload(
            2, answer(item("2019-01-19", "TOBS", -200), item("2019-01-19", "PRCP", 0))
        ),
        payload(
            3,
            answer(
                item("2019-01-15", "TOBS", 200), item("2019-01-16", "TOBS", 0), count=3
            ),
        ),
        payload(4, None, "WX0000002"),
    ],
    "labor_series": [
        release("2019-01", 4.0, "2019-02-01"),
        release("2019-01", 5.0, "2019-03-01"),
        release("2019-02", 8.1),
        release("2019-01", 100.0, series="LM0000002LF"),
    ],
    "graduation_sheets": sheet([("2018", " 70"), ("2019", "*")]),
}

JAN_18, JAN_19, FEB_19 = map(day, ("2018-01-01", "2019-01-01", "2019-02-01"))
ALL_MONTHS = [
    date(year, month, 1) for year in range(2011, 2020) for month in range(1, 13)
]
MONTHS = [month for month in ALL_MONTHS if JAN_18 <= month <= FEB_19]
COUNTS = {JAN_18: 1, JAN_19: 3, FEB_19: 1}
RATES = {JAN_19: 5.0, FEB_19: 8.1}


def days_since_1970(month: date) -> int:
    return (month - date(1970, 1, 1)).days


def fit_linear_trend(counts: dict[date, int], months: list[date]) -> tuple[float, ...]:
    """Return the slope, intercept and R-squared of a linear fit of monthly counts over time."""
    x = list(map(days_since_1970, months))
    y = [counts.get(month, 0) for month in months]
    return (*np.polyfit(x, y, 1).tolist(), float(np.corrcoef(x, y)[0, 1] ** 2))


def predict_trend(fit: tuple[float, ...], month: date) -> float:
    return fit[0] * days_since_1970(month) + fit[1]


COUNT_LINE = fit_linear_trend(COUNTS, MONTHS)
RATE_LINE = (0.1, 5 - 0.1 * days_since_1970(JAN_19), 1.0)
TWO_THIRDS_PCT = 200 / 3

EXPECTED_FULL_RESULTS = {
    "duplicate_incident_groups": [
        (1, 2, at("2019-01-15 12:00"), "A ST", "THEFT", 2, 1, 2)
    ],
    "missing_value_patterns": [
        ("THEFT", "none", 4, 80.0),
        ("THEFT", "arrest,ward", 1, 20.0),
        ("ARSON", "none", 1, 100.0),
    ],
    "reporting_delays": [
        *(
            (1.0, delay_days, n, 4, 25.0 * n)
            for delay_days, n in {1: 0, 7: 0, 30: 1, 90: 1, 365: 4}.items()
        ),
        *((2.0, delay_days, 1, 1, 100.0) for delay_days in (1, 7, 30, 90, 365)),
    ],
    "revision_effects": [
        ("arrest_changed", 1, 0, 1),
        ("withdrawn", 1, -1, -1),
        ("reported_late", 1, 1, 0),
    ],
    "spelling_variants": [("block", "a st", 1, "A ST", 4)],
    "load_crime_code_dim": [(1000, "06", "THEFT"), (1001, "09", "ARSON")],
    "load_weather_fact": [
        ("20190115", 50.0, 10.0),
        ("20190115", 68.0, 10.0),
        ("20190119", -4.0, 0.0),
    ],
    "model_table_counts": [
        (2018, 1 + 365, 1, 0, 365, 1, 1, 1000, 1000),
        (2019, 4 + 3 + 90, 4, 3, 59, 2, 3, 1000, 1001),
    ],
    "kpi_location_counts": [
        (1.0, 41.88, -87.63, "A ST", 3, 112, 32.0, 42.0),
        (2.0, 42.5, -87.63, "a st", 1, 211, 8.0, 42.0),
    ],
    "kpi_vs_graduation": [(JAN_18, 1, 70.0), (JAN_19, 4, None)],
    "kpi_vs_unemployment": [
        (
            m,
            COUNTS.get(m, 0),
            RATES.get(m),
            predict_trend(COUNT_LINE, m),
            predict_trend(RATE_LINE, m),
        )
        for m in MONTHS
    ],
    "kpi_trend_lines": [
        ("Number of Crimes", 14, *COUNT_LINE),
        ("Unemployment Rate", 2, *RATE_LINE),
    ],
    "arrest_treemap": [
        (1.0, TWO_THIRDS_PCT, 1, 100.0, "District: 1"),
        (2.0, 0.0, 2, 0.0, "District: 2"),
    ],
    "arrest_counts_by_offence": [
        ("THEFT", False, 5, 2, 2, 50.0),
        ("ARSON", True, 1, 0, 1, 0.0),
    ],
    "weekly_district_report": [
        (1.0, 2018, 2, 1, 1, 0, 0, None),
        (1.0, 2019, 2, 3, 2, 1, 1, 200.0),
        (2.0, 2019, 4, 1, 1, 0, 0, None),
    ],
    "block_code_variety": [("A ST", 4, 2, "*", "*"), ("a st", 1, 1, "06", "THEFT")],
    "block_trends": [
        ("A ST", 4, 2, *fit_linear_trend({JAN_18: 1, JAN_19: 3}, ALL_MONTHS)),
        ("a st", 1, 1, *fit_linear_trend({FEB_19: 1}, ALL_MONTHS)),
    ],
    "area_centroids": [(32.0, 2, 4, 41.88, -87.63), (8.0, 1, 1, 42.5, -87.63)],
    "map_point_conflicts": [(41.88, -87.63, 4, 2, 1, 2, 1, 1, 112, 111)],
    "incidents_by_weather_band": [(60, True, 1, 2, 0, 2.0), (-10, False, 1, 1, 1, 1.0)],
    "indicator_correlations": [
        *((primary_type, "temp", 1, None, None) for primary_type in ("THEFT", "ARSON")),
        *(
            (primary_type, "grad_rate", 12, None, None)
            for primary_type in ("THEFT", "ARSON")
        ),
        *(
            (primary_type, "unemployment_rate", 2, -1.0, -1 / 3.1)
            for primary_type in ("THEFT", "ARSON")
        ),
    ],
    "audit_weather_payloads": [
        *(
            (payload_id, STATION, "TOBS", 2019, 2, 2, "ok", False)
            for payload_id in (1, 2)
        ),
        (3, STATION, "TOBS", 2019, 2, 3, "short", False),
        (4, "WX0000002", "TOBS", 2019, 0, None, "missing", True),
    ],
    "all_station_daily_weather": [
        (STATION, day("2019-01-15"), 68.0, 10.0, 1),
        (STATION, day("2019-01-19"), -4.0, 0.0, 0),
    ],
    "weather_monthly_measures": [(STATION, JAN_19, 3, 3, 38.0, -4.0, 68.0, 20.0, 10.0)],
    "weather_gaps": [(STATION, day("2019-01-16"), day("2019-01-18"), 3, 1, 0)],
    "all_series_trends": [
        (SERIES, 2, *RATE_LINE),
        ("LM0000002LF", 1, None, None, None),
    ],
    "duplicate_series_keys": [(SERIES, "2019-01", 2, 1, 2, 2, 4.0, 5.0)],
    "all_sheet_rates": [
        ("citywide-4yr", 11, 2018, 70.0, "ok"),
        ("citywide-4yr", 12, 2019, None, "no_rate"),
        *(("citywide-4yr", column, None, None, "no_year") for column in range(13, 20)),
    ],
}

DATE_RANGE_AGGREGATES = (
    "count(*)",
    "count(DISTINCT date_id)",
    "min(date_id)",
    "max(date_id)",
)
STATISTICS = (
    "null_values",
    "distinct_values",
    "mean",
    "std",
    "min_value",
    "p25",
    "p50",
    "p75",
)

# Results too large to list in full: each entry pairs a filter or aggregation with expected rows.
EXPECTED_PARTIAL_RESULTS = {
    "profile_incidents": (
        lambda df: df.filter("column_name IN ('district', 'ward')").select(*STATISTICS),
        [
            (0, 2, 1.17, 0.41, 1.0, 1.0, 1.0, 1.0),
            (1, 1, 42.0, 0.0, 42.0, 42.0, 42.0, 42.0),
        ],
    ),
    "profile_indicators": (
        lambda df: df.filter("column_name IN ('temp', 'grad_rate')").select(
            *STATISTICS
        ),
        [
            (0, 3, 38.0, 37.47, -4.0, 23.0, 50.0, 59.0),
            (1, 1, 70.0, None, 70.0, 70.0, 70.0, 70.0),
        ],
    ),
    "profile_drift_by_year": (
        lambda df: df.filter("column_name IN ('beat', 'ward')"),
        [
            (2018, "beat", 1, 0, 0.0, 1, 1),
            (2019, "beat", 5, 0, 0.0, 3, 2),
            (2018, "ward", 1, 0, 0.0, 1, 1),
            (2019, "ward", 5, 1, 20.0, 1, 0),
        ],
    ),
    "resume_warehouse_build": (
        lambda df: df.filter("rows_before != rows_after OR orphan_rows > 0").drop(
            "written_on_restart"
        ),
        [
            ("crime_code_dim", 1, 2, 0),
            ("location_dim", 1, 3, 0),
            ("crime_incident_fact", 1, 5, 0),
        ],
    ),
    "load_graduation_rate_fact": (
        lambda df: df.groupBy("grad_rate").agg(*map(expr, DATE_RANGE_AGGREGATES)),
        [(70.0, 365, 365, "20180101", "20181231")],
    ),
    "audit_warehouse_integrity": (
        lambda df: df.filter("failed_rows > 0"),
        [
            ("unique", "unemployment_fact", "date_id", 90, 31),
            ("unique", "weather_fact", "date_id", 3, 1),
            ("coverage", "crime_incident_fact", "unemployment_fact", 5, 1),
            ("coverage", "crime_incident_fact", "graduation_rate_fact", 5, 4),
            ("coverage", "crime_incident_fact", "weather_fact", 5, 2),
        ],
    ),
    "calendar_coverage": (
        lambda df: df.filter("date_id IN ('20190115', '20180116', '20050101')").select(
            "day_name", *df.columns[-4:]
        ),
        [("Tuesday", 2, 2, 0, 2), ("Tuesday", 1, 0, 1, 0), ("Saturday", 0, 0, 0, 0)],
    ),
    "fact_union": (
        lambda df: df.groupBy("table_name", "location_id", "code_id", "arrest").count(),
        [
            ("crime_incident_fact", 1000, 1000, "true", 2),
            ("crime_incident_fact", 1000, 1000, "false", 1),
            ("crime_incident_fact", 1001, 1001, "false", 1),
            ("crime_incident_fact", 1002, 1000, "false", 1),
            ("unemployment_fact", None, None, None, 90),
            ("graduation_rate_fact", None, None, None, 365),
            ("weather_fact", None, None, None, 3),
        ],
    ),
    "kpi_vs_daily_temperature": (
        lambda df: df.filter("incident_count > 0 OR full_date = '2019-01-16'"),
        [
            (day("2018-01-16"), 1, None, None),
            (day("2019-01-15"), 2, 68.0, 10.0),
            (day("2019-01-16"), 0, None, None),
            (day("2019-01-19"), 1, -4.0, 0.0),
            (FEB_19, 1, None, None),
        ],
    ),
    "measures_long_form": (
        lambda df: df.filter("month_start = '2019-01-01'").drop("month_start"),
        [
            ("Number of Crimes", 3.0, 13, "3.00"),
            ("Temperature", 68.0, 13, "68.00"),
            ("Unemployment Rate", 5.0, 13, "5.00"),
            ("Graduation Rate", None, 13, None),
        ],
    ),
    "arrest_rate_rollup": (
        lambda df: df.filter("year IS NULL OR area_level = 'city'"),
        [
            ("city", None, None, None, 5, 2, 40.0),
            ("city", None, None, 2018, 1, 0, 0.0),
            ("city", None, None, 2019, 4, 2, 50.0),
            ("district", 1.0, None, None, 4, 2, 50.0),
            ("district", 2.0, None, None, 1, 0, 0.0),
            ("beat", 1.0, 111, None, 3, 2, TWO_THIRDS_PCT),
            ("beat", 1.0, 112, None, 1, 0, 0.0),
            ("beat", 2.0, 211, None, 1, 0, 0.0),
        ],
    ),
    "map_tile_counts": (
        lambda df: df.filter("zoom = 10").drop("zoom"),
        [
            (262, 380, 2018, 1, 0, 41.88, -87.63),
            (262, 380, 2019, 3, 2, 41.88, -87.63),
            (262, 378, 2019, 1, 0, 42.5, -87.63),
        ],
    ),
    "beat_month_panel": (
        lambda df: df.filter(
            "beat = 111 AND month_start IN ('2011-01-01', '2019-01-01', '2019-02-01')"
        ),
        [
            (111, day("2011-01-01"), 0, 0, 0, None, None, None, None, None),
            (111, JAN_19, 2, 2, 0, 0, 1, 68.0, 5.0, None),
            (111, FEB_19, 0, 0, 0, 2, 0, None, 8.1, None),
        ],
    ),
    "all_area_unemployment_days": (
        lambda df: df.groupBy("series_id", "unemployment_rate").agg(
            *map(expr, DATE_RANGE_AGGREGATES)
        ),
        [
            (SERIES, 4.0, 31, 31, "20190101", "20190131"),
            (SERIES, 5.0, 31, 31, "20190101", "20190131"),
            (SERIES, 8.1, 28, 28, "20190201", "20190228"),
        ],
    ),
}


@pytest.fixture(scope="module")
def on_village(request, spark, tmp_path_factory):
    yield from start_jobs(
        request,
        spark,
        write_sources(tmp_path_factory.mktemp("village"), **SMALL_SOURCES),
    )


@pytest.mark.parametrize("name", EXPECTED_FULL_RESULTS)
def test_full_result_matches_expected(on_village, name):
    assert_rows_equal(on_village[name].result(), EXPECTED_FULL_RESULTS[name])


@pytest.mark.parametrize("name", EXPECTED_PARTIAL_RESULTS)
def test_partial_result_matches_expected(on_village, name):
    transform, expected = EXPECTED_PARTIAL_RESULTS[name]
    assert_rows_equal(transform(on_village[name].result()), expected)
