"""A small synthetic city dataset that covers the edge cases of every source.

All records are generated for the tests, and the malformed ones are intentional. Values are sampled
from short lists, so that ties, duplicates and boundary values are common.
"""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import (
    NAN,
    answer,
    at,
    incident,
    item,
    payload,
    release,
    sheet,
    withdrawal,
    write_sources,
)

# Timestamps on either side of the date boundaries of the extract and the dashboard sheets.
BOUNDARY_TIMESTAMPS = [
    "2010-12-31 23:59:59.999999",
    "2011-01-01 00:00",
    "2012-02-29 23:59",
    "2015-03-08 02:30",
    "2018-12-31 23:59:59",
    "2019-02-01 23:59:59.999999",
    "2019-02-02 00:00",
    "2019-03-31 23:59",
    "2019-04-01 00:00",
    "2019-12-31 23:59:59.999999",
    "2020-01-01 00:00",
]
UPDATE_TIMESTAMPS = [
    "2018-06-01",
    "2018-12-31 23:59",
    "2019-01-01",
    "2019-06-01 22:00",
    "2021-01-01",
]
# The two spellings of "cafe" differ only in Unicode normalization form. The last two blocks sort
# in opposite orders by code point and by UTF-16 code unit.
BLOCKS = ["A ST", "a st", "A ST ", "", "CAFÉ RD", "CAFÉ RD", "～", "\U0001f3e0"]
COLUMN_VARIANTS = {
    "case_number": ["SHARED", None],
    "arrest": [True, False] * 8 + [None],
    "domestic": [True, False] * 8 + [None],
    "description": ["", 'QUOTED "TEXT"\n', "LONG " * 800] * 4 + [None],
    "primary_type": ["THEFT", "theft", "ARSON", ""] * 4 + [None],
    "fbi_code": ["57", "057", "08B"] * 4 + [None],
    "location_description": ["STREET", "PARK", ""] * 4 + [None],
    "community_area": [0.0, 8.0, 77.0] * 6 + [None, NAN],
    "district": [1.0, 2.0, 40.0] * 6 + [None, NAN],
    "ward": [1.0, 50.0] * 8 + [None, NAN],
    "beat": [111, 112, 2535] * 6 + [None],
    "block": BLOCKS * 2 + [None],
    "latitude": [41.88, 41.881, 36.7, 86.0, 90.0, -91.0] * 3 + [None, NAN],
    "longitude": [-87.63, -87.625, -91.9, 180.0] * 4 + [None, NAN],
    "x_coordinate": [0.0, 1176300.0, 1176500.0, 1176501.0, 1100000.0] * 3 + [None, NAN],
    "y_coordinate": [0.0, 1900400.0, 1899999.0] * 5 + [None, NAN],
}
MALFORMED_PAYLOADS = [
    None,
    "",
    "{}",
    "null",
    "<html><body>Closed</body></html>",
    '{"status": "429", "message": "Slow down"}',
    '{"message": null, "results": []}',
    '{"results": {"date": "2019-01-01T00:00:00"}}',
    "{'results': [{'date': '2019-01-01T00:00:00', 'datatype': 'TOBS', 'value': 1}]}",
    answer(item("2019-01-01", "TOBS", 1))[:-1],
    answer(item("2019-01-01", "TOBS", 2)) + " trailing text",
    answer(item("2019-01-01", "TOBS", 3)) * 2,
    answer(item("2019-01-01", "TOBS", 3)) + ',"x":1',
    answer(item("2019-01-01", "TOBS", 3)) + ",{}",
    json.dumps({"results": json.dumps([item("2019-01-01", "TOBS", 3)])}),
    f"[{answer(item('2019-01-01', 'TOBS', 4))}]",
    answer(item("2019-01-02", "TOBS", 5), count=9),
    answer(
        7,
        None,
        item("2019-01-03", "TOBS", "warm"),
        item("2019-01-03", "PRCP", "6"),
        [8],
    ),
    json.dumps({"metadata": 5, "results": [item("2019-01-04", "TOBS", 9.5)]}, indent=2),
]


def write_edge_case_sources(output_dir: Path) -> str:
    rng = random.Random(7)
    incidents = [_make_incident(rng, key) for key in rng.sample(range(-50, 2000), 900)]
    incidents += [
        {**row, "unique_key": 2**40 + i} for i, row in enumerate(incidents[:40] * 2)
    ]
    return write_sources(
        output_dir,
        incidents=incidents,
        incident_revisions=_make_revisions(rng),
        weather_payloads=_make_payloads(rng),
        labor_series=_make_releases(rng),
        graduation_sheets=_make_sheets(),
    )


def _make_incident(rng: random.Random, key: int) -> dict:
    base_ts = at(rng.choice(["2011-01-01", "2015-03-01", "2018-01-01", "2019-01-01"]))
    random_ts = str(base_ts + timedelta(hours=12 * rng.randrange(200)))
    event_ts = rng.choice(
        [random_ts] * 12 + [rng.choice(BOUNDARY_TIMESTAMPS)] * 2 + [None]
    )
    overrides = {
        name: rng.choice(COLUMN_VARIANTS[name])
        for name in COLUMN_VARIANTS
        if rng.random() < 0.3
    }
    return incident(
        key, event_ts, updated_on=at(rng.choice(UPDATE_TIMESTAMPS)), **overrides
    )


def _make_revisions(rng: random.Random) -> list[dict]:
    revisions = []
    for revision_id in rng.sample(range(1000), 400):
        key = rng.randrange(-60, 200)
        if rng.random() < 0.2:
            revisions.append(
                withdrawal(revision_id, key, rng.choice(UPDATE_TIMESTAMPS))
            )
        else:
            revisions.append(
                {
                    **_make_incident(rng, key),
                    "revision_id": revision_id,
                    "withdrawn": False,
                }
            )
    return revisions + revisions[:30]


def _make_payloads(rng: random.Random) -> list[dict]:
    days = [f"2018-12-{n}" for n in range(24, 32)] + [
        f"2019-01-0{n}" for n in range(1, 10)
    ]
    days += [
        "2010-12-31",
        "2011-01-01",
        "2015-03-08",
        "2016-02-29",
        "2019-02-29",
        "2020-01-01",
    ]

    def make_reading() -> dict:
        datatype = rng.choice(["TOBS", "PRCP"] * 4 + ["tobs", "SNOW", None])
        reading = item(
            rng.choice(days), datatype, rng.choice([-195, -3, 0, 0, 100, 254, None])
        )
        date_overrides = [
            {"date": reading["date"][:10]},
            {"date": reading["date"][:11] + "07:00:00"},
            {"date": None},
        ]
        return reading | rng.choice([{}] * 9 + date_overrides)

    bodies = MALFORMED_PAYLOADS + [
        answer(*(make_reading() for _ in range(20))) for _ in range(30)
    ]
    return [
        payload(
            payload_id,
            body,
            rng.choice(["WX0000001"] * 3 + ["wx0000001", "WX0000002"]),
            request_year=rng.randrange(2011, 2020),
            fetched_at=at(rng.choice(UPDATE_TIMESTAMPS)),
        )
        for payload_id, body in enumerate(bodies)
    ]


def _make_releases(rng: random.Random) -> list[dict]:
    periods = [
        "2010-12",
        "2011-01",
        "2012-02",
        "2015-03",
        "2018-01",
        "2019-01",
        "2019-12",
    ] * 2
    periods += [
        "2020-01",
        "1899-12",
        "2019-13",
        "2019-00",
        "2019M01",
        "2019-1",
        " 2019-01",
        "2019-01\n",
    ]
    sampled = [
        release(
            rng.choice(periods),
            rng.choice([0.1, 0.125, 4.5, -0.4, 1234.5, None, NAN]),
            rng.choice(["2015-12-31", "2016-01-01", "2020-02-01"]),
            rng.choice(["LM0000001UR", "lm0000001ur", "LM0000002UR", "LM0000002LF"]),
        )
        for _ in range(150)
    ]
    constant_series = [
        release(f"2019-0{month}", 0.1, series="LM0000003UR") for month in range(1, 8)
    ]
    return [
        *sampled,
        *sampled[:10],
        *constant_series,
        release("2019-05", 3.0, series="LM0000004PI"),
    ]


def _make_sheets() -> list[dict]:
    city_rates = [
        ("2011", " 54.2 "),
        ("2012 ", "*"),
        ("2015*", "60"),
        ("2018", "71"),
        ("2018", "70.25"),
    ]
    city_rates += [("2019", "71,3"), ("2025", "80.0"), ("2026", "81.0"), ("0999", "1")]
    school_rates = [
        ("2011", "71.3%"),
        ("2011", "5."),
        ("٢٠١٢", "1e2"),
        ("2013\n", "-1"),
    ]
    return [
        *sheet(city_rates),
        *sheet(
            [*school_rates, ("2011", "50"), ("2014", "\t7"), (None, "")], "school-1"
        ),
        sheet([("2011", "1")], "years-only")[0],
        sheet([("2011", "1")], "rates-only")[1],
        {"sheet_id": "titles-only", "row_no": 0, "c11": "2011"},
    ]
