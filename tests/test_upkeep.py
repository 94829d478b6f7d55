"""Test publishing, compaction, version history, location imputation and surrogate key mapping."""

import pytest

from blotter.frames import EmptyExtractError
from blotter.period import Period
from blotter.plans import loads, upkeep
from blotter.storage import compaction
from blotter.storage.incremental import IncrementalTables
from blotter.warehouse.history import IncidentHistory
from blotter.warehouse.schema import INCIDENT_FACT
from blotter.warehouse.store import Warehouse
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    day,
    get_file_mtimes,
    incident,
    revision,
    run_sql,
    tuples,
    withdrawal,
    write_sources,
)

MONTH_COUNTS = (
    "month_start",
    "delivery_count",
    "row_count",
    "arrest_count",
    "location_count",
)


def test_date_dim_load_counts_out_of_range_incidents(spark, tmp_path):
    times = ["2018-12-31 23:59", "2019-01-02 23:59", "2019-01-03 00:00", None]
    sources = write_sources(
        tmp_path, incidents=[incident(*pair) for pair in enumerate(times)]
    )
    root = str(tmp_path / "warehouse")
    date_dim = loads.load_date_dim(
        spark, sources, root, Period.parse("2019-01-01..2019-01-02")
    )
    assert tuples(date_dim.select("date_id", "week_day")) == [
        ("20190101", "2"),
        ("20190102", "3"),
    ]
    assert Warehouse(spark, root).journal.latest["outside_calendar"] == 2


def test_publish_overwrites_only_warehouse_tables_and_rejects_empty_extract(
    spark, tmp_path
):
    sources = write_sources(tmp_path / "full", incidents=[incident(1), incident(2)])
    root = str(tmp_path / "analysts")
    spark.sql(f"CREATE DATABASE analysts LOCATION '{root}'")
    for name in (INCIDENT_FACT, "notes"):
        spark.range(5).write.saveAsTable(f"analysts.{name}")

    first_result = tuples(
        loads.publish_warehouse_catalog(spark, sources, "analysts", root)
    )
    assert (
        len(first_result) == 39
        and (INCIDENT_FACT, "arrest", "boolean", 2, 1) in first_result
    )
    assert (
        tuples(loads.publish_warehouse_catalog(spark, sources, "analysts", root))
        == first_result
    )
    with pytest.raises(EmptyExtractError):
        empty_sources = write_sources(tmp_path / "empty", labor_series=[])
        loads.publish_warehouse_catalog(spark, empty_sources, "analysts", root)
    assert [
        spark.table(f"analysts.{name}").count() for name in (INCIDENT_FACT, "notes")
    ] == [2, 5]


@pytest.fixture
def two_deliveries(tmp_path) -> str:
    late_incident = incident(
        3, arrest=True, beat=112, updated_on=at("2020-02-01 22:00")
    )
    rows = [incident(1), incident(2), late_incident, incident(4, "2019-02-01 00:00")]
    return write_sources(tmp_path / "landed", incidents=rows)


def test_compaction_merges_fragmented_months_once_and_deletes_old_files(
    spark, two_deliveries, tmp_path
):
    output_dir = tmp_path / "fact"
    report = upkeep.compact_incident_fact(spark, two_deliveries, str(output_dir))
    assert_rows_equal(
        report.drop("bytes_before"),
        [(day("2019-01-01"), 2, 3, 1, 2, 2, 1), (day("2019-02-01"), 1, 1, 0, 1, 1, 1)],
    )
    mtimes = get_file_mtimes(output_dir)
    assert len(mtimes) == len({path.parent.parent for path in mtimes}) == 2

    rerun_report = upkeep.compact_incident_fact(spark, two_deliveries, str(output_dir))
    assert tuples(rerun_report.select(*MONTH_COUNTS)) == tuples(
        report.select(*MONTH_COUNTS)
    )
    assert get_file_mtimes(output_dir) == mtimes


def test_compaction_checksum_mismatch_leaves_table_unchanged_and_allows_retry(
    spark, two_deliveries, tmp_path, monkeypatch
):
    output_dir = str(tmp_path / "fact")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differ"):
        patch.setattr(compaction, "_checksums", lambda *_: object())
        upkeep.compact_incident_fact(spark, two_deliveries, output_dir)
    rows = tuples(IncrementalTables(spark, output_dir).read(INCIDENT_FACT))
    mtimes_before_retry = get_file_mtimes(tmp_path / "fact")

    report = upkeep.compact_incident_fact(spark, two_deliveries, output_dir)
    assert tuples(report.select("files_before", "files_after")) == [(1, 1), (2, 1)]
    assert (
        len(rows) == 4
        and tuples(IncrementalTables(spark, output_dir).read(INCIDENT_FACT)) == rows
    )
    assert get_file_mtimes(tmp_path / "fact").items() > mtimes_before_retry.items()


def test_compacted_months_match_reference_sql(spark, awkward_city):
    report = upkeep.compact_incident_fact(spark, awkward_city, target_bytes=4096)
    expected = run_sql(awkward_city, "delivered_fact_months")
    assert_rows_equal(report.select(*MONTH_COUNTS), tuples(expected))
    assert report.filter("files_before < delivery_count").isEmpty()
    assert report.filter(
        "files_after NOT BETWEEN 1 AND ceil(bytes_before / 4096)"
    ).isEmpty()


def test_history_skips_no_op_revisions_and_supports_point_in_time_queries(
    spark, tmp_path
):
    revisions = [
        revision(1, 1, "2019-07-01 08:00", latitude=NAN),
        revision(2, 1, "2019-08-01 08:00", beat=5),
        revision(3, 1, "2019-08-01 08:00", beat=6),
        revision(3, 1, "2019-08-01 08:00", beat=6),
        revision(4, 1, "2019-08-01 09:00", beat=6),
        withdrawal(5, 1, "2019-09-01 08:00"),
        revision(6, 1, "2019-09-01 09:00", beat=6),
        withdrawal(7, 9, "2019-09-01 08:00"),
    ]
    incidents = [incident(1, latitude=NAN), incident(2)]
    sources = write_sources(
        tmp_path, incidents=incidents, incident_revisions=revisions[::-1]
    )
    versions = upkeep.incident_version_history(spark, sources, str(tmp_path / "out"))
    assert_rows_equal(
        versions.select(*versions.columns[:6]),
        [
            (1, 1, at("2019-06-01 22:00"), at("2019-08-01 08:00"), "change", None),
            (1, 2, at("2019-08-01 08:00"), at("2019-09-01 08:00"), "withdrawal", 3),
            (1, 3, at("2019-09-01 09:00"), None, None, 6),
            (2, 1, at("2019-06-01 22:00"), None, None, None),
        ],
    )
    history = IncidentHistory(spark, str(tmp_path / "out"))
    for timestamp, beats in {
        "2019-08-01 08:00": [(6,), (111,)],
        "2019-09-01 08:00": [(111,)],
    }.items():
        assert tuples(history.as_of(at(timestamp)).select("beat")) == beats


def test_dropped_incident_is_imputed_with_most_frequent_matching_location(
    spark, tmp_path
):
    complete = [
        incident(1, beat=1),
        incident(2, beat=2),
        incident(3, beat=2),
        incident(4, ward=7.0),
    ]
    complete.append(incident(5, ward=7.0, beat=3))
    incomplete = [
        incident(10, beat=None, latitude=NAN),
        incident(11, beat=None, ward=7.0),
        incident(12, beat=None, ward=8.0),
        incident(13, block=None),
        incident(14, block=None, arrest=None),
    ]
    sources = write_sources(tmp_path, incidents=complete + incomplete)
    result = upkeep.recover_dropped_incidents(spark, sources, str(tmp_path / "out"))
    assert_rows_equal(
        result.select(*result.columns[:3], "beat", "candidate_count", "support_pct"),
        [
            (10, "recovered", 1001, 2, 2, 200 / 3),
            (11, "recovered", 1002, 111, 2, 50.0),
            (12, "no_match", None, None, None, None),
            (13, "no_block", None, None, None, None),
            (14, "other_missing", None, None, None, None),
        ],
    )
    recovered = spark.read.parquet(str(tmp_path / "out/recovered_incidents"))
    assert tuples(recovered.select("latitude", "is_estimated")) == [(41.88, True)] * 2
    assert spark.read.parquet(str(tmp_path / "out/quarantined_incidents")).count() == 3


def test_rebuilt_surrogate_keys_are_mapped_by_natural_key(spark, tmp_path):
    incidents = [
        incident(1, fbi_code="A"),
        incident(2, fbi_code="B"),
        incident(3, fbi_code="B"),
    ]
    revisions = [
        withdrawal(1, 1, "2019-07-01"),
        revision(2, 4, "2019-07-01", fbi_code="b"),
    ]
    sources = write_sources(tmp_path, incidents=incidents, incident_revisions=revisions)
    assert_rows_equal(
        upkeep.map_rebuilt_keys(spark, sources),
        [
            ("crime_code_dim", 1000, None, 1, 0, "removed"),
            ("crime_code_dim", 1001, 1000, 2, 2, "renumbered"),
            ("crime_code_dim", None, 1001, 0, 1, "added"),
            ("location_dim", 1000, 1000, 3, 3, "kept"),
        ],
    )
