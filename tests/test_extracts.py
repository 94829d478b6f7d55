import json
import logging

import pytest
from pyspark.sql.functions import spark_partition_id

from blotter.frames import EmptyExtractError
from blotter.plans import cleaning, extracts, weather
from tests.support import (
    answer,
    assert_rows_equal,
    at,
    day,
    incident,
    item,
    payload,
    get_executed_plan,
    release,
    sheet,
    tuples,
    write_sources,
)


@pytest.mark.parametrize(
    ("job", "landed"),
    [
        (
            extracts.extract_incidents,
            {"incidents": [incident(1, "2020-01-01"), incident(2, None)]},
        ),
        (
            extracts.extract_graduation_rates,
            {"graduation_sheets": sheet([("2015*", "70")])},
        ),
        (
            extracts.extract_unemployment_rates,
            {"labor_series": [release("2019-13", 4.0)]},
        ),
        (
            extracts.extract_daily_weather,
            {"weather_payloads": [payload(1, answer(item("2019-01-15", "TOBS", 1)))]},
        ),
    ],
)
def test_empty_extract_raises(spark, tmp_path, job, landed):
    with pytest.raises(EmptyExtractError):
        job(spark, write_sources(tmp_path, **landed))


def test_union_of_adjacent_ranges_matches_full_extract(spark, awkward_city):
    boundary = at("2015-03-08 02:30")
    combined = extracts.extract_incidents(spark, awkward_city, end=boundary).union(
        extracts.extract_incidents(spark, awkward_city, start=boundary)
    )
    assert tuples(combined) == tuples(extracts.extract_incidents(spark, awkward_city))


def test_incident_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny_city, configure
):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(extracts.extract_incidents(spark, tiny_city))
    assert "GreaterThanOrEqual(occurred_at" in plan and "LessThan(occurred_at" in plan
    assert "case_number" not in plan and "Exchange" not in plan


def test_daily_weather_fans_out_repeated_readings_and_drops_unmatched(spark, tmp_path):
    temperatures = answer(
        *(item("2019-01-15", "TOBS", v) for v in (0, None)),
        item("2019-01-16", "TOBS", 5),
    )
    rainfall = answer(*(item("2019-01-15", "PRCP", v) for v in (0, 254)))
    sources = write_sources(
        tmp_path, weather_payloads=[payload(1, temperatures), payload(2, rainfall)]
    )
    assert_rows_equal(
        extracts.extract_daily_weather(spark, sources),
        [
            (day("2019-01-15"), temp, prcp)
            for temp in (32.0, None)
            for prcp in (0.0, 10.0)
        ],
    )


def test_cleaning_logs_metrics(spark, tmp_path, caplog):
    null_coords = dict.fromkeys(
        ["latitude", "longitude", "x_coordinate", "y_coordinate"]
    )
    rows = [incident(key) for key in (3, 1, 2)] + [
        incident(key, **null_coords) for key in (4, 5)
    ]
    sources = write_sources(tmp_path, incidents=rows)
    with caplog.at_level(logging.INFO, "blotter"):
        assert extracts.extract_incidents(spark, sources).count() == 5
        assert cleaning.clean_incidents(spark, sources).count() == 3
        assert tuples(
            cleaning.dedupe_incidents(spark, sources).select("unique_key")
        ) == [(1,)]
    assert "extracted 5 incidents" in caplog.text
    assert "'null_cells': 8, 'rows_dropped': 2, 'surplus_duplicates': 2" in caplog.text
    assert "removed 2 repeated incidents" in caplog.text


def test_ingestion_quarantines_invalid_items_and_payloads(spark, tmp_path):
    response = answer(
        item("2019-01-15", "SNOW", 3),
        item("2019-02-30", "SNOW", 3),
        item("2019-01-16", "SNOW", None),
    )
    payloads = [
        payload(1, response),
        payload(2, response[:-1]),
        payload(3, None),
        payload(4, "{}"),
    ]
    sources = write_sources(tmp_path / "landed", weather_payloads=payloads)
    out = tmp_path / "out"
    for _ in range(2):
        weather.ingest_weather_observations(spark, sources, str(out))

    def read_partition(name, *columns):
        return tuples(
            spark.read.parquet(f"{out}/weather_observations/shelf={name}").select(
                *columns
            )
        )

    assert read_partition("readings", "item_no", "raw_value") == [(0, 3.0)]
    assert read_partition("quarantined_items", "item_no", "status") == [
        (1, "bad_date"),
        (2, "no_value"),
    ]
    assert read_partition("quarantined_payloads", "payload_id", "payload") == [
        (2, response[:-1]),
        (3, None),
        (4, "{}"),
    ]


def test_payload_must_be_single_json_object_with_results_array(spark, tmp_path):
    readings = [item("2019-01-15", "TOBS", 0), item("2019-01-15", "PRCP", 0)]
    valid = answer(*readings)
    double_encoded = json.dumps({"results": json.dumps(readings)})
    # Deliberately malformed payloads: each has trailing content after a valid response.
    malformed = [
        valid + suffix
        for suffix in (',"x":1', f",{valid}", "]}", f'],"more":[{valid}', ",")
    ]
    payloads = [
        payload(i, text) for i, text in enumerate([valid, double_encoded, *malformed])
    ]
    sources = write_sources(tmp_path, weather_payloads=payloads)
    statuses = weather.audit_weather_payloads(spark, sources).select(
        "payload_id", "status"
    )
    assert_rows_equal(statuses, enumerate(["ok", "empty", *["unreadable"] * 5]))
    assert_rows_equal(
        extracts.extract_daily_weather(spark, sources), [(day("2019-01-15"), 32.0, 0.0)]
    )


def test_reading_pairs_for_skewed_date_are_spread_across_tasks(
    spark, tmp_path, as_if_large
):
    readings = [
        item("2019-01-15", datatype, value)
        for datatype in ("TOBS", "PRCP")
        for value in range(900)
    ]
    sources = write_sources(tmp_path, weather_payloads=[payload(1, answer(*readings))])
    pairs = extracts.extract_daily_weather(spark, sources)
    partition_sizes = [
        count for _, count in pairs.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == pairs.distinct().count() == 900**2
        and max(partition_sizes) < 0.4 * 900**2
    )
