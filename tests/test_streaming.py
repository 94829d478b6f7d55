"""Test that streaming jobs match batch results for any arrival order and after crash recovery."""

import logging
import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from blotter.sources.incidents import CODE_COLUMNS, LOCATION_COLUMNS
from blotter.sources.landing import read_source
from blotter.storage.files import Journal
from blotter.storage.incremental import Folders, Update
from blotter.streaming.arrest_rates import DailyArrestRate, RevisedArrestRate
from blotter.streaming.backfill import backfill
from blotter.streaming.flareups import BlockFlareups
from blotter.streaming.incident_fact import IncidentFact, stream_incident_fact
from blotter.streaming.weather_pairs import WeatherPairs
from tests.support import (
    answer,
    assert_matches_sql,
    at,
    incident,
    item,
    payload,
    get_executed_plan,
    revision,
    run_sql,
    tuples,
    write_rows,
)

SQL_NAME_BY_JOB = {
    DailyArrestRate: "stream_daily_arrest_rate",
    RevisedArrestRate: "stream_revised_kpi",
    BlockFlareups: "stream_block_flareups",
    WeatherPairs: "stream_weather_pairs",
}


def assert_matches_incident_fact(result, sources):
    columns = ["unique_key", "arrest", "domestic", *CODE_COLUMNS, *LOCATION_COLUMNS]
    expected_sql = (
        f"SELECT {', '.join(columns)}, strftime(full_date, '%Y%m%d') FROM result"
    )
    assert tuples(result.select(*columns, "date_id")) == tuples(
        run_sql(sources, "complete_incidents", expected_sql)
    )
    for surrogate_key, natural_key in (
        ("code_id", CODE_COLUMNS),
        ("location_id", LOCATION_COLUMNS),
    ):
        dim_rows = set(tuples(result.select(surrogate_key, *natural_key)))
        assert sorted(row[0] for row in dim_rows) == list(
            range(1000, 1000 + len(dim_rows))
        )
        assert len({row[1:] for row in dim_rows}) == len(dim_rows)


@pytest.mark.parametrize("stops_after_taking_effect", [False, True])
@pytest.mark.parametrize("kind", [*SQL_NAME_BY_JOB, IncidentFact])
def test_recovers_from_second_batch_crash_with_out_of_order_input(
    spark, awkward_city, tmp_path, monkeypatch, kind, stops_after_taking_effect
):
    rows = pq.read_table(f"{awkward_city}/{kind.source}.parquet").to_pylist()
    random.Random(5).shuffle(rows)
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    for part in range(3):
        write_rows(input_dir / f"{part}.parquet", kind.source, rows[part::3])
    if kind is RevisedArrestRate:
        kind(spark, output_dir).seed(read_source(spark, awkward_city, "incidents"))
    original_record = Journal.record

    def crash_on_second_batch(journal, **entry):
        is_second_batch = entry["notes"]["batch_id"] == 1
        if stops_after_taking_effect or not is_second_batch:
            original_record(journal, **entry)
        if is_second_batch:
            raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Journal, "record", crash_on_second_batch)
        job = kind(spark, output_dir)
        job.catch_up(job.arrivals(str(input_dir), bytes_per_batch=1))

    job = kind(spark, output_dir)
    job.catch_up(job.arrivals(str(input_dir), bytes_per_batch=1))
    assert job.store.notes["batch_id"] == 2
    if kind is IncidentFact:
        assert_matches_incident_fact(job.result(), awkward_city)
    else:
        assert_matches_sql(job.result(), awkward_city, SQL_NAME_BY_JOB[kind])


def test_replaying_incidents_loads_full_fact_table(spark, small_city):
    assert_matches_incident_fact(stream_incident_fact(spark, small_city), small_city)


def test_surrogate_keys_are_stable_across_batches(spark, tmp_path, caplog):
    job = IncidentFact(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    batches = [
        [incident(9, block="FIRST")],
        [incident(5, ward=None)],
        [incident(1), incident(2, block="FIRST")],
    ]
    with caplog.at_level(logging.INFO, "blotter"):
        for i, rows in enumerate(batches):
            write_rows(input_dir / f"{i}.parquet", "incidents", rows)
            job.catch_up(str(input_dir))
    assert tuples(job.result().select("unique_key", "location_id")) == [
        (1, 1001),
        (2, 1000),
        (9, 1000),
    ]
    assert "loaded 0 incidents and dropped 1" in caplog.text
    assert job.store.notes["rows_dropped"] == 1
    assert job.store.notes["last_location_id"] == 1001


def test_late_incident_merges_two_spans(spark, tmp_path):
    job = BlockFlareups(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir / "0.parquet",
        "incidents",
        [incident(1, "2012-01-01"), incident(2, "2012-01-07"), incident(3)],
    )
    job.catch_up(str(input_dir))
    assert tuples(job.result()) == []
    write_rows(
        input_dir / "1.parquet", "incidents", [incident(4, "2012-01-04", arrest=True)]
    )
    job.catch_up(str(input_dir))
    assert tuples(job.result().drop("block")) == [
        (at("2012-01-01"), at("2012-01-07"), 3, 1)
    ]

    with pytest.raises(ValueError, match="gap"):
        BlockFlareups(spark, str(tmp_path / "out"), gap_hours=24)


def published_on(day_of_june: int) -> dict:
    return incident(day_of_june, updated_on=at(f"2019-06-0{day_of_june}"))


def run_daily_backfill(spark, base_dir, **options) -> tuple[int, int]:
    """Backfill the daily counts and return the cumulative incident and batch counts."""
    job = DailyArrestRate(spark, str(base_dir / "out"))
    result = backfill(job, str(base_dir), **options)
    return result.first().incident_count, job.store.notes["batch_id"] + 1


def test_single_file_backfill_is_batched_and_idempotent(spark, tmp_path):
    write_rows(
        tmp_path / "incidents.parquet",
        "incidents",
        list(map(published_on, range(1, 7))),
    )
    assert run_daily_backfill(spark, tmp_path) == (6, 3)
    assert run_daily_backfill(spark, tmp_path) == (6, 3)
    write_rows(
        tmp_path / "incidents.parquet",
        "incidents",
        list(map(published_on, range(1, 8))),
    )
    with pytest.raises(ValueError, match="was filled from"):
        run_daily_backfill(spark, tmp_path)


def test_directory_backfill_ingests_new_files_with_old_mtime(spark, tmp_path):
    input_dir = tmp_path / "incidents.parquet"
    for i in range(1, 7):
        write_rows(input_dir / f"{i}.parquet", "incidents", [published_on(i)])
    assert run_daily_backfill(spark, tmp_path) == (6, 3)
    write_rows(input_dir / "restored.parquet", "incidents", [published_on(7)])
    os.utime(input_dir / "restored.parquet", (1e9, 1e9))
    assert run_daily_backfill(spark, tmp_path) == (7, 4)


def test_single_file_directory_backfill_is_batched_and_ingests_new_files(
    spark, tmp_path
):
    input_dir = tmp_path / "incidents.parquet"
    write_rows(
        input_dir / "all rows.parquet",
        "incidents",
        list(map(published_on, range(1, 7))),
    )
    assert run_daily_backfill(spark, tmp_path) == (6, 3)
    write_rows(input_dir / "later.parquet", "incidents", [published_on(7)])
    assert run_daily_backfill(spark, tmp_path) == (7, 4)


def test_backfill_respects_max_batch_bytes(spark, tmp_path):
    input_dir = tmp_path / "incidents.parquet"
    for i in range(1, 7):
        write_rows(input_dir / f"{i}.parquet", "incidents", [published_on(i)])
    max_bytes = 2 * max(file.stat().st_size for file in input_dir.iterdir())
    incident_count, batch_count = run_daily_backfill(
        spark, tmp_path, batches=1, max_batch_bytes=max_bytes
    )
    assert incident_count == 6 and batch_count >= 3


def make_reading_payload(station: int, datatype: str) -> dict:
    return payload(station, answer(item("2019-01-15", datatype, 1)), f"WX{station}")


@pytest.mark.parametrize(
    ("kind", "state", "history", "one_row"),
    [
        (
            BlockFlareups,
            BlockFlareups.TABLE,
            [incident(key, block=f"BLOCK {key}") for key in range(40)],
            incident(50, block="BLOCK 3"),
        ),
        (
            WeatherPairs,
            WeatherPairs.READINGS,
            [make_reading_payload(station, "TOBS") for station in range(40)],
            make_reading_payload(3, "PRCP"),
        ),
        (
            RevisedArrestRate,
            RevisedArrestRate.LOG,
            [],
            revision(1, 3, "2020-01-01", arrest=True),
        ),
    ],
)
def test_single_row_batch_touches_one_state_partition(
    spark, tmp_path, monkeypatch, kind, state, history, one_row
):
    job = kind(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    if kind is RevisedArrestRate:
        write_rows(
            tmp_path / "incidents.parquet", "incidents", list(map(incident, range(40)))
        )
        job.seed(read_source(spark, str(tmp_path), "incidents"), rows_per_range=4)
    write_rows(input_dir / "0.parquet", kind.source, history)
    job.catch_up(str(input_dir))
    folders_before = set(job.store.folders(state).names)
    folders_read = set()
    original_read = Folders.rows

    def read_spy(folders):
        folders_read.update(
            folders.names if folders.table.location.endswith(state) else ()
        )
        return original_read(folders)

    monkeypatch.setattr(Folders, "rows", read_spy)
    write_rows(input_dir / "1.parquet", kind.source, [one_row])
    job.catch_up(str(input_dir))
    folders_touched = folders_read | (
        folders_before ^ set(job.store.folders(state).names)
    )
    assert (
        len(folders_before) >= 10
        and len({name.partition("/")[2] for name in folders_touched}) == 1
    )


def test_running_stream_updates_table_as_files_arrive(spark, tmp_path):
    job = DailyArrestRate(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    query = job.start(str(input_dir), interval="100 milliseconds")
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        for i in (1, 2):
            write_rows(tmp_path / "landing.parquet", "incidents", [published_on(i)])
            (tmp_path / "landing.parquet").rename(input_dir / f"{i}.parquet")
            # The first call may return after a trigger that listed files just before the rename.
            query.processAllAvailable()
            query.processAllAvailable()
            assert job.result().first().incident_count == i
    finally:
        query.stop()


def test_large_batch_timestamps_are_not_broadcast(
    spark, configure, tmp_path, monkeypatch
):
    """The batch exceeds maxBroadcastBytes in memory but fits Spark's own threshold on disk."""
    configure("spark.blotter.maxBroadcastBytes", "100")
    plans, original_append = [], Update.append

    def append_spy(update, name, df, *layout_args):
        plans.append(get_executed_plan(df))
        return original_append(update, name, df, *layout_args)

    monkeypatch.setattr(Update, "append", append_spy)
    job = WeatherPairs(spark, str(tmp_path / "out"))
    input_dir = tmp_path / "inbox"
    for datatype in ("TOBS", "PRCP"):
        rows = [make_reading_payload(station, datatype) for station in range(40)]
        write_rows(input_dir / f"{datatype}.parquet", job.source, rows)
        job.catch_up(str(input_dir))
    assert "LeftSemi" in plans[-1] and "HashJoin" not in plans[-1]
    assert job.result().count() == 40
