from datetime import date

import pytest
from pyspark.sql.functions import explode, lit

from blotter.functions import dates, geo, measures, text, units
from blotter.period import Period
from blotter.warehouse.dimensions import calendar
from tests.support import assert_matches_sql, assert_rows_equal, at, day


def evaluate(spark, function, values, data_type):
    df = spark.range(1).select(
        explode(lit(values).cast(f"array<{data_type}>")).alias("value")
    )
    return [result for (result,) in df.select(function("value")).collect()]


@pytest.mark.parametrize(
    ("parser", "accepted", "rejected"),
    [
        (
            text.parse_year,
            {"2015": 2015, "0007": 7},
            ["2015*", "215", "+201", "2015\n", "٢٠١٥"],
        ),
        (
            text.parse_plain_decimal,
            {"71": 71.0, "071.30": 71.3},
            ["", "*", "n/a", "71.3%", "71,3", "71.", ".5", "-1", "1e2", "NaN"],
        ),
        (
            text.parse_year_month,
            {"2012-02": day("2012-02-01")},
            ["2012-13", "2012-00", "2012-2", "2012M02", "2012-02-01", " 2012-02"],
        ),
        (
            text.parse_iso_timestamp,
            {"2016-02-29T23:59:59": at("2016-02-29 23:59:59")},
            [
                "2015-02-29T00:00:00",
                "2016-02-29",
                "2016-02-29 00:00:00",
                "2016-02-29T24:00:00",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_format(spark, parser, accepted, rejected):
    parsed = evaluate(spark, parser, [*accepted, *rejected, None], "string")
    assert parsed == [*accepted.values(), *[None] * (len(rejected) + 1)]


def test_weather_unit_conversions(spark):
    fahrenheit = evaluate(
        spark, units.tenths_celsius_to_fahrenheit, [-400, 0, 1000], "double"
    )
    assert fahrenheit == [-40, 32, 212]
    assert evaluate(spark, units.precipitation_to_inches, [0, 254], "double") == [0, 10]
    inches_from_tenth_mm = evaluate(
        spark, lambda c: units.precipitation_to_inches(c, "tenth_mm"), [254], "int"
    )
    assert inches_from_tenth_mm == [1]


def test_rounding_is_half_to_even_on_binary_value(spark):
    rounded = evaluate(
        spark, measures.round_hundredths, [0.125, 0.375, 1.015, -0.125], "double"
    )
    assert rounded == [0.12, 0.38, 1.01, -0.12]


def test_label_formatting(spark):
    labels = evaluate(spark, text.two_decimals, [1234.5, -0.4, 0.125, None], "double")
    assert labels == ["1,234.50", "-0.40", "0.12", None]
    assert evaluate(spark, text.flag_as_text, [True, None], "boolean") == ["true", None]


def test_mercator_returns_null_at_or_beyond_poles(spark):
    projected = evaluate(
        spark, geo.mercator_y, [85.0511287798066, 90.0, -90.0, 400.0], "double"
    )
    assert projected == [pytest.approx(20037508.3428), None, None, None]


def test_date_keys_have_eight_digits(spark):
    keys = evaluate(
        spark, dates.date_key, ["0999-01-02", "2019-12-31 23:59:59"], "timestamp_ntz"
    )
    assert keys == ["09990102", "20191231"]


def test_flag_aggregates_ignore_nulls(spark):
    flags = spark.sql(
        "VALUES (1, true), (1, false), (1, false), (1, NULL), (2, NULL) t(id, flag)"
    )
    aggregates = (
        measures.count_true,
        measures.count_false,
        measures.percentage_true,
        measures.only_value,
    )
    result = flags.groupBy("id").agg(*(f("flag").alias(f.__name__) for f in aggregates))
    assert_rows_equal(result, [(1, 1, 2, 100 / 3, "*"), (2, 0, 0, None, None)])


def test_calendar(spark, tiny_city):
    date_dim = calendar(spark)
    assert_matches_sql(date_dim, tiny_city, "date_dim")
    assert date_dim.count() == 7306
    assert_rows_equal(
        date_dim.filter("date_id IN ('20050101', '20050102', '20190201')").select(
            "year_week", "year_day", "week_day", "day_name", "day_is_weekday"
        ),
        [
            (0, 1, "6", "Saturday", 0),
            (1, 2, "0", "Sunday", 0),
            (4, 1, "5", "Friday", 1),
        ],
    )


def test_period_bounds_are_inclusive():
    period = Period.parse("2018-12-15..2019-02-01")
    assert period.end == at("2019-02-02")
    assert period.months == [date(2018, 12, 1), date(2019, 1, 1), date(2019, 2, 1)]
    with pytest.raises(ValueError):
        Period.parse("2019-02-01..2019-01-31")
