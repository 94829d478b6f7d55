import json
import logging
import os

import pyarrow.parquet as pq
import pytest

from blotter.frames import EmptyExtractError
from blotter.plans import kpis, loads, model
from blotter.sources.extracts import LANDED_TABLES, Extracts
from blotter.storage.files import Journal
from blotter.warehouse import inspection
from blotter.warehouse.build import run_build
from blotter.warehouse.dimensions import CODE_DIMENSION, Dimension, KeyIndex
from blotter.warehouse.schema import EXTRACT_BY_TABLE, FACTS, INCIDENT_FACT, TABLES
from blotter.warehouse.store import IncompleteBuildError, Warehouse
from tests.support import (
    answer,
    assert_matches_sql,
    assert_rows_equal,
    get_file_mtimes,
    incident,
    item,
    payload,
    release,
    run_sql,
    tuples,
    write_rows,
    write_sources,
)

SQL_NAME_BY_TABLE = {
    name: name if name == "date_dim" else f"load_{name}" for name in TABLES
}


def assert_built_from(spark, root, source_dir):
    for name, df in Warehouse.open(spark, root).tables().items():
        assert_matches_sql(df, source_dir, SQL_NAME_BY_TABLE[name])


def build(spark, source_dir, root, **options):
    return run_build(
        Extracts(spark, source_dir), Warehouse(spark, root), report=False, **options
    )


@pytest.fixture(scope="module")
def built(spark, awkward_city, tmp_path_factory):
    root = tmp_path_factory.mktemp("warehouse")
    loads.build_warehouse(spark, awkward_city, str(root))
    return root


def test_build_writes_all_tables_and_reports(spark, awkward_city, built):
    assert_built_from(spark, str(built), awkward_city)
    journal_entry = Warehouse.open(spark, str(built)).journal.latest
    assert len(journal_entry["profile"]) == 20
    cleaning_report = sorted(tuple(row.values()) for row in journal_entry["cleaning"])
    assert cleaning_report == tuples(run_sql(awkward_city, "clean_sources_report"))


@pytest.mark.parametrize(
    "source", ["incidents", "weather_payloads", "labor_series", "graduation_sheets"]
)
def test_empty_extract_does_not_overwrite_warehouse(spark, built, tmp_path, source):
    mtimes_before = get_file_mtimes(built)
    with pytest.raises(EmptyExtractError):
        loads.build_warehouse(
            spark, write_sources(tmp_path, **{source: []}), str(built)
        )
    assert (
        get_file_mtimes(built) == mtimes_before
        and Warehouse(spark, str(built)).finished
    )


@pytest.mark.parametrize("table", EXTRACT_BY_TABLE)
def test_empty_extract_does_not_overwrite_table(spark, built, tmp_path, table):
    mtimes_before = get_file_mtimes(built)
    source_dir = write_sources(tmp_path, **{LANDED_TABLES[EXTRACT_BY_TABLE[table]]: []})
    with pytest.raises(EmptyExtractError):
        getattr(loads, f"load_{table}")(spark, source_dir, str(built))
    assert (
        get_file_mtimes(built) == mtimes_before
        and Warehouse(spark, str(built)).finished
    )


def test_same_size_source_rewrite_reassigns_surrogate_keys(spark, tmp_path):
    incidents_dir = tmp_path / "incidents.parquet"
    root = str(tmp_path / "warehouse")

    def load_incidents(first_block: str, second_block: str) -> tuple[int, list[tuple]]:
        rows = [incident(1, block=first_block), incident(2, block=second_block)]
        write_rows(incidents_dir / "part.parquet", "incidents", rows)
        os.utime(incidents_dir, (1e9, 1e9))
        loads.load_crime_incident_fact(spark, str(tmp_path), root)
        locations_df = (
            Warehouse(spark, root).table("location_dim").select("location_id", "block")
        )
        return (incidents_dir / "part.parquet").stat().st_size, tuples(locations_df)

    file_size, _ = load_incidents("A", "B")
    assert load_incidents("B", "A") == (file_size, [(1000, "B"), (1001, "A")])


def test_indicator_loads_use_warehouse_city_config(spark, tmp_path):
    def write_city_sources(precipitation: int) -> str:
        readings = answer(
            item("2019-01-15", "TOBS", 0), item("2019-01-15", "PRCP", precipitation)
        )
        rates = [
            release("2019-01", 1.0),
            release("2019-01", float(precipitation), series="OTHER"),
        ]
        return write_sources(
            tmp_path / str(precipitation),
            weather_payloads=[payload(1, readings, "OTHER")],
            labor_series=rates,
        )

    root = str(tmp_path / "warehouse")
    loads.build_warehouse(
        spark, write_city_sources(254), root, "OTHER", "OTHER", prcp_unit="tenth_mm"
    )
    new_source_dir = write_city_sources(508)
    loads.load_crime_incident_fact(spark, new_source_dir, root)
    assert_rows_equal(
        loads.load_weather_fact(spark, new_source_dir, root), [("20190115", 32.0, 2.0)]
    )
    assert (
        loads.load_unemployment_fact(spark, new_source_dir, root)
        .first()
        .unemployment_rate
        == 508
    )


def test_fact_table_has_one_sorted_file_per_month_partition(
    spark, tiny_city, tmp_path, as_if_large
):
    loads.load_crime_incident_fact(spark, tiny_city, str(tmp_path))
    files = list(get_file_mtimes(tmp_path / INCIDENT_FACT))
    assert len(files) == len({file.parent for file in files}) == 108
    for file in files:
        date_ids = pq.read_table(file)["date_id"].to_pylist()
        assert date_ids == sorted(date_ids) and {
            f"fact_month={d[:6]}" for d in date_ids
        } == {file.parent.name}


def test_failed_rebuild_blocks_reads_until_resumed(
    spark, tiny_city, tmp_path, monkeypatch
):
    root = str(tmp_path / "warehouse")
    build(spark, write_sources(tmp_path / "earlier"), root)
    original_write = Warehouse.write

    def fail_on_fact_write(warehouse, name, df):
        if name == INCIDENT_FACT:
            raise OSError("disk full")
        original_write(warehouse, name, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "write", fail_on_fact_write)
        build(spark, tiny_city, root)
    with pytest.raises(IncompleteBuildError):
        kpis.kpi_arrest_rate(spark, tiny_city, root)

    assert build(spark, tiny_city, root) == list(FACTS)
    assert_built_from(spark, root, tiny_city)
    assert build(spark, tiny_city, root) == list(TABLES)
    assert_built_from(spark, root, tiny_city)


def test_resumed_build_rebuilds_tables_with_changed_sources(spark, tmp_path):
    source_dir = write_sources(tmp_path / "landed")
    root = str(tmp_path / "warehouse")
    build(spark, source_dir, root, dimensions_only=True)
    write_sources(
        tmp_path / "landed", incidents=[incident(0, block="EARLIER"), incident(1)]
    )
    assert set(build(spark, source_dir, root)) == set(TABLES) - {"date_dim"}
    assert_built_from(spark, root, source_dir)


def test_rekeying_dimension_blocks_reads_until_fact_is_reloaded(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    build(spark, write_sources(tmp_path / "earlier"), root)
    reader = Warehouse.open(spark, root)
    new_source_dir = write_sources(
        tmp_path / "later", incidents=[incident(0, block="EARLIER"), incident(1)]
    )
    loads.load_location_dim(spark, new_source_dir, root)
    assert not Warehouse(spark, root).finished
    loads.load_crime_incident_fact(spark, new_source_dir, root)
    assert_built_from(spark, root, new_source_dir)
    with pytest.raises(IncompleteBuildError):
        reader.require_unchanged()


def test_missing_dimension_member_raises_instead_of_dropping_row(spark, awkward_city):
    clean_df = Extracts(spark, awkward_city).clean("incidents")
    with pytest.raises(Exception, match="crime_code_dim lacks a member"):
        KeyIndex(
            CODE_DIMENSION, CODE_DIMENSION.build(clean_df).filter("code_id > 1000")
        ).swap_key(clean_df).collect()


def test_key_lookup_handles_hash_collisions(spark, awkward_city, monkeypatch):
    original_hash = Dimension.hash
    monkeypatch.setattr(
        Dimension,
        "hash",
        lambda dim, seed: original_hash(dim, seed) % (2 if seed == 0 else 2**62),
    )
    fact_df = loads.load_crime_incident_fact(spark, awkward_city)
    assert_matches_sql(fact_df, awkward_city, "load_crime_incident_fact")


def test_key_index_rejects_duplicate_dimension_members(spark, built):
    codes_df = Warehouse.open(spark, str(built)).table(CODE_DIMENSION.name)
    with pytest.raises(ValueError, match="more than once"):
        KeyIndex(CODE_DIMENSION, codes_df.union(codes_df.filter("code_id = 1000")))


def test_audits_detect_orphan_rows_and_duplicate_keys(spark, built):
    tables = Warehouse.open(spark, str(built)).tables()
    fact_df = tables[INCIDENT_FACT]
    tables["location_dim"] = tables["location_dim"].filter("location_id <> 1000")
    tables["crime_code_dim"] = tables["crime_code_dim"].filter("code_id <> 1000")
    orphans_df = (
        inspection.count_orphans(tables).filter("orphan_rows > 0").drop("row_count")
    )
    assert_rows_equal(
        orphans_df,
        [(INCIDENT_FACT, fact_df.filter("1000 IN (location_id, code_id)").count())],
    )

    tables["date_dim"] = tables["date_dim"].union(
        tables["date_dim"].filter("year = 2019")
    )
    failure_counts = {
        tuple(row[:3]): row.failed_rows
        for row in inspection.audit_integrity(tables).collect()
    }
    assert failure_counts["unique", "date_dim", "date_id"] == 365
    assert failure_counts["references", INCIDENT_FACT, "date_dim"] == 0
    missing_location_count = fact_df.filter("location_id = 1000").count()
    assert (
        failure_counts["references", INCIDENT_FACT, "location_dim"]
        == missing_location_count
    )


def test_summary_and_audit_include_empty_tables(spark, built):
    empty_tables = {
        name: df.limit(0)
        for name, df in Warehouse.open(spark, str(built)).tables().items()
    }
    assert_rows_equal(
        inspection.summarise_tables(empty_tables),
        [(name, 0, 0, None, None) for name in TABLES],
    )
    assert (
        tuples(
            inspection.audit_integrity(empty_tables).select(
                "checked_rows", "failed_rows"
            )
        )
        == [(0, 0)] * 15
    )


def test_snapshot_and_dashboard_refreshes_are_idempotent(
    spark, awkward_city, built, tmp_path
):
    snapshot_dir = str(tmp_path / "snapshot")
    dashboard_dir = str(tmp_path / "dashboard")
    for _ in range(2):
        summary_df = model.refresh_model_snapshot(
            spark, awkward_city, str(built), snapshot_dir
        )
        kpis.refresh_dashboard(spark, awkward_city, str(built), dashboard_dir)
    assert_matches_sql(summary_df, awkward_city, "refresh_model_snapshot")
    journal_rows = Journal(spark, snapshot_dir).latest["tables"]
    assert sorted(tuple(row.values()) for row in journal_rows) == tuples(summary_df)
    for kpi in kpis.MAIN_MEASURES:
        assert_matches_sql(
            spark.read.parquet(f"{dashboard_dir}/{kpi}"), awkward_city, kpi
        )


def test_preview_shows_first_rows_of_each_table(spark, awkward_city, built):
    preview_rows = (
        loads.warehouse_preview(spark, awkward_city, str(built))
        .orderBy("position")
        .collect()
    )
    for name, query_name in SQL_NAME_BY_TABLE.items():
        expected = run_sql(
            awkward_city, query_name, "FROM result ORDER BY ALL LIMIT 5"
        ).to_pylist()
        rows = [row for row in preview_rows if row.table_name == name]
        assert [row.position for row in rows] == [1, 2, 3, 4, 5]
        assert [json.loads(row.row_json) for row in rows] == json.loads(
            json.dumps(expected, default=str)
        )
        for key in ("date_id", "location_id", "code_id"):
            assert [row[key] for row in rows] == [
                expected_row.get(key) for expected_row in expected
            ]


def test_indicator_load_logs_dropped_rows_and_keeps_duplicates(spark, tmp_path, caplog):
    releases = [
        release("2012-02", 8.0),
        release("2012-02", 8.1),
        release("2012-03", None),
    ]
    with caplog.at_level(logging.INFO, "blotter"):
        fact_df = loads.load_unemployment_fact(
            spark, write_sources(tmp_path, labor_series=releases)
        )
    assert fact_df.count() == 2 * 29
    assert "'rows_dropped': 1, 'surplus_duplicates': 1" in caplog.text


def test_natural_order_keys_sort_nulls_first(spark, tmp_path):
    rows = [
        incident(1, fbi_code="B"),
        incident(2, fbi_code=""),
        incident(3, fbi_code=None),
    ]
    loads.build_natural_order_keys(
        spark, write_sources(tmp_path, incidents=rows), str(tmp_path / "out")
    )
    codes_df = spark.read.parquet(f"{tmp_path}/out/crime_code_dim")
    assert tuples(codes_df) == [
        (1000, None, "THEFT"),
        (1001, "", "THEFT"),
        (1002, "B", "THEFT"),
    ]
    assert spark.read.parquet(f"{tmp_path}/out/location_dim").count() == 1


def test_keys_treat_signed_zeros_as_equal_and_distinguish_null_positions(
    spark, tmp_path
):
    rows = [incident(1, x_coordinate=-0.0), incident(2, x_coordinate=0.0)]
    rows += [incident(3, district=None, ward=1.0), incident(4, district=1.0, ward=None)]
    keyed_df = loads.build_natural_order_keys(
        spark, write_sources(tmp_path, incidents=rows)
    )
    assert tuples(keyed_df.drop("code_id")) == [
        (1, 1002),
        (2, 1002),
        (3, 1000),
        (4, 1001),
    ]
