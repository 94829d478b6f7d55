"""Stored tables that follow a feed: any order, any batches, and any number of reruns."""

from fnmatch import fnmatch

import pytest

from blotter.plans import upserts
from blotter.sources.incidents import CODE_COLUMNS, LOCATION_COLUMNS
from blotter.sources.landing import read_source
from blotter.storage.files import Journal
from blotter.storage.incremental import Update
from blotter.warehouse.growing import RevisableFact
from blotter.warehouse.releases import SeriesTable
from blotter.warehouse.revisions import IncidentTable
from blotter.warehouse.schema import CODE_DIM, INCIDENT_FACT, LOCATION_DIM
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    get_file_mtimes,
    incident,
    release,
    revision,
    run_sql,
    count_shuffled_rows,
    tuples,
    withdrawal,
    write_sources,
)


def test_the_feed_may_come_in_any_batches_and_twice(spark, awkward_city, tmp_path):
    table = IncidentTable(spark, str(tmp_path))
    table.create(read_source(spark, awkward_city, "incidents"), rows_per_range=100)
    feed = read_source(spark, awkward_city, "incident_revisions")
    for batch in (
        "withdrawn",
        "updated_on > '2019-01-01'",
        "updated_on <= '2019-01-01'",
    ):
        table.merge(feed.filter(batch))
    assert_matches_sql(table.rows(), awkward_city, "upsert_incident_revisions")

    before = get_file_mtimes(tmp_path)
    table.merge(feed)
    assert get_file_mtimes(tmp_path) == before


def test_a_merge_rewrites_only_the_key_ranges_it_changes(spark, tmp_path):
    feed = [
        revision(1, 25, "2020-01-01", arrest=True),
        revision(2, 3, "2010-01-01", arrest=True),
    ]
    sources = write_sources(
        tmp_path / "landed",
        incidents=list(map(incident, range(30))),
        incident_revisions=feed,
    )
    table = IncidentTable(spark, str(tmp_path / "stored"))
    table.create(read_source(spark, sources, "incidents"), rows_per_range=10)
    table.merge(read_source(spark, sources, "incident_revisions"))
    assert [name[-11:] for name in table.store.superseded_folders(table.NAME)] == [
        "key_range=2"
    ]
    assert tuples(table.rows().select("unique_key", "arrest")) == [
        (key, key == 25) for key in range(30)
    ]


@pytest.mark.parametrize("broadcast_bytes", ["33554432", "512"])
def test_unchanged_rows_are_stored_and_merged_without_a_shuffle(
    spark, configure, tmp_path, monkeypatch, broadcast_bytes
):
    configure("spark.blotter.maxBroadcastBytes", broadcast_bytes)
    feed = [revision(key, key, "2020-01-01", arrest=True) for key in range(0, 1000, 20)]
    sources = write_sources(
        tmp_path / "landed",
        incidents=list(map(incident, range(1000))),
        incident_revisions=feed,
    )
    shuffled, write = [], Update.replace_partitions

    def watched(update, name, rows, *layout):
        shuffled.append(count_shuffled_rows(rows))
        # Another job's write would fail if this changed under it.
        assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
        return write(update, name, rows, *layout)

    monkeypatch.setattr(Update, "replace_partitions", watched)
    table = IncidentTable(spark, str(tmp_path / "stored"))
    table.create(read_source(spark, sources, "incidents"), rows_per_range=100)
    table.merge(read_source(spark, sources, "incident_revisions"))
    assert shuffled[0] == 0 and 0 < shuffled[1] < 400
    assert tuples(table.rows().select("unique_key", "arrest")) == [
        (key, key % 20 == 0) for key in range(1000)
    ]


def test_scattered_keys_do_not_give_a_file_per_task_and_range(spark, tmp_path):
    sources = write_sources(
        tmp_path / "landed", incidents=list(map(incident, range(1000)))
    )
    table = IncidentTable(spark, str(tmp_path / "stored"))
    table.create(
        read_source(spark, sources, "incidents").repartition(10), rows_per_range=100
    )
    assert (
        len(get_file_mtimes(tmp_path / "stored")) == 10 and table.rows().count() == 1000
    )


@pytest.mark.parametrize(
    "job",
    [
        upserts.upsert_incident_revisions,
        upserts.extend_location_dim,
        upserts.refresh_changed_fact_months,
        upserts.upsert_series_releases,
    ],
)
def test_a_merge_that_stops_after_its_writes_can_be_run_again(
    spark, awkward_city, tmp_path, monkeypatch, job
):
    record = Journal.record

    def fail_on_the_merge(journal, **facts):
        if journal.number == 1:
            raise OSError("connection lost")
        record(journal, **facts)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "record", fail_on_the_merge)
        job(spark, awkward_city, str(tmp_path))
    assert_matches_sql(
        job(spark, awkward_city, str(tmp_path)), awkward_city, job.__name__
    )


def test_extending_the_dimension_again_adds_nothing(spark, awkward_city, tmp_path):
    for _ in range(2):
        result = upserts.extend_location_dim(spark, awkward_city, str(tmp_path))
    assert_matches_sql(result, awkward_city, "extend_location_dim")


@pytest.mark.parametrize("since", ["1990-01-01", "2020-02-01", "2050-01-01"])
def test_releases_give_one_table_for_any_cut_off(spark, awkward_city, tmp_path, since):
    for _ in range(2):
        result = upserts.upsert_series_releases(
            spark, awkward_city, str(tmp_path), day(since)
        )
    assert_matches_sql(result, awkward_city, "upsert_series_releases")


def test_a_refresh_reloads_the_changed_months_and_no_others(spark, tmp_path):
    incidents = [incident(month, f"2019-0{month}-10") for month in (1, 2, 3)]
    feed = [
        revision(1, 2, "2020-01-01", "2019-04-10", arrest=True, block="NEW"),
        withdrawal(2, 3, "2020-01-01"),
    ]
    sources = write_sources(
        tmp_path / "landed", incidents=incidents, incident_revisions=feed
    )
    root = str(tmp_path / "stored")
    assert_rows_equal(
        upserts.refresh_changed_fact_months(spark, sources, root),
        [
            (day("2019-01-01"), 1, 1, 0, 0, 0),
            (day("2019-02-01"), 1, 0, 0, 0, 1),
            (day("2019-03-01"), 1, 0, 0, 0, 1),
            (day("2019-04-01"), 0, 1, 0, 1, 1),
        ],
    )
    upserts.refresh_changed_fact_months(spark, sources, root)

    store = RevisableFact(spark, root).store
    january, april = store.folders(INCIDENT_FACT).names
    assert fnmatch(january, "update=0000000001-*/month_start=2019-01-01")
    assert fnmatch(april, "update=0000000002-*/month_start=2019-04-01")
    locations = store.read(LOCATION_DIM).select("location_id", "block")
    assert tuples(locations) == [(1000, incidents[0]["block"]), (1001, "NEW")]


def test_the_refreshed_fact_equals_a_full_rebuild(spark, awkward_city, tmp_path):
    upserts.refresh_changed_fact_months(spark, awkward_city, str(tmp_path))
    fact = RevisableFact(spark, str(tmp_path))
    columns = [
        "unique_key",
        "arrest",
        "domestic",
        "description",
        *CODE_COLUMNS,
        *LOCATION_COLUMNS,
    ]
    codes, locations = map(fact.store.read, (CODE_DIM, LOCATION_DIM))
    related = fact.rows().join(codes, "code_id").join(locations, "location_id")
    counted = f"SELECT {', '.join(columns)} FROM result WHERE counted_month IS NOT NULL"
    assert tuples(related.select(columns)) == tuples(
        run_sql(awkward_city, "winning_versions", counted)
    )


def test_a_revision_that_lands_late_counts_whatever_its_date(spark, tmp_path):
    landed = tmp_path / "landed"
    root = str(tmp_path / "stored")
    upserts.refresh_changed_fact_months(spark, write_sources(landed), root)
    late = write_sources(
        landed, incident_revisions=[revision(1, 7, "2015-02-01", "2015-01-10")]
    )
    assert_rows_equal(
        upserts.refresh_changed_fact_months(spark, late, root),
        [(day("2019-01-01"), 1, 1, 0, 0, 0), (day("2015-01-01"), 0, 1, 0, 0, 1)],
    )


def test_a_release_that_lands_late_rewrites_only_its_year(spark, tmp_path):
    landed = tmp_path / "landed"
    root = str(tmp_path / "stored")
    releases = [release("2012-01", 9.0, "2017-01-01"), release("2019-01", 4.0)]
    upserts.upsert_series_releases(
        spark, write_sources(landed, labor_series=releases), root
    )
    late = write_sources(
        landed, labor_series=[*releases, release("2012-01", 8.0, "2012-02-01")]
    )
    result = upserts.upsert_series_releases(spark, late, root)
    assert_rows_equal(
        result.select("series_value", "first_value"), [(9.0, 8.0), (4.0, 4.0)]
    )
    superseded = SeriesTable(spark, root).store.superseded_folders(SeriesTable.NAME)
    assert [name[-9:] for name in superseded if "year=" in name] == ["year=2012"]
