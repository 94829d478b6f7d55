"""Test star model queries against a persisted warehouse."""

import inspect
import re

import pytest
from pyspark.sql.functions import col, count_if

from blotter import plain_sql
from blotter.catalog import JOBS
from blotter.period import Period
from blotter.plans import kpis, loads
from blotter.plans.model import adhoc_model_query, star_view
from blotter.warehouse.build import open_or_build
from blotter.warehouse.model import AGGREGATES, Measure, StarModel
from blotter.warehouse.schema import INCIDENT_FACT, TABLES
from blotter.warehouse.store import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    incident,
    get_executed_plan,
    tuples,
    write_sources,
)

DIRECT_MODEL_JOBS = sorted(
    name
    for name, job in JOBS.items()
    if "warehouse_dir" in inspect.signature(job).parameters
    and job.__module__.rpartition(".")[2] in ("kpis", "maps", "factors")
    and name in plain_sql.SQL_FILES
)


@pytest.fixture(scope="module")
def stored(spark, awkward_city):
    return open_or_build(spark, awkward_city, None)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Build a model with four incidents in district 1 (three at one address) and one in district 2."""
    incidents = [incident(key, latitude=40.0, arrest=key == 1) for key in (1, 2, 3)]
    incidents += [
        incident(4, latitude=42.0, fbi_code="07"),
        incident(5, "2018-05-01", district=2.0),
    ]
    sources = write_sources(tmp_path_factory.mktemp("landed"), incidents=incidents)
    return StarModel(open_or_build(spark, sources, None))


@pytest.mark.parametrize("name", DIRECT_MODEL_JOBS)
def test_warehouse_results_match_sql_on_sources(spark, awkward_city, stored, name):
    assert_matches_sql(
        JOBS[name](spark, "unused", warehouse_dir=stored.root), awkward_city, name
    )


def test_kpi_prunes_partitions_and_unused_dimensions(spark, stored, configure):
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = get_executed_plan(kpis.kpi_arrest_rate(spark, "unused", stored.root))
    assert re.search(r"PartitionFilters: .*fact_month#\d+ >= 201901.* <= 201902", plan)
    assert re.search("(?s)Join.*HashAggregate.*crime_incident_fact.*location_dim", plan)
    assert (
        "crime_code_dim" not in plan
        and "date_dim" not in plan
        and "latitude" not in plan
    )


def test_tables_and_star_view_are_queryable_with_sql(spark, stored):
    stored.create_views()
    star_view(spark, "unused", stored.root)
    assert tuples(spark.sql("SELECT count(district) FROM star_view")) == tuples(
        spark.sql("SELECT count(*) FROM crime_incident_fact")
    )


def test_registers_tables_in_catalog(spark, stored, tmp_path):
    root = str(tmp_path / "warehouse")
    for months in (["2018-03", "2018-04"], ["2018-04", "2019-01", "2019-02"]):
        rows = [incident(key, f"{month}-09") for key, month in enumerate(months)]
        sources = write_sources(tmp_path / "landed", incidents=rows)
        loads.build_warehouse(spark, sources, root, database="city")
        dates = spark.sql(
            "SELECT full_date FROM city.crime_incident_fact NATURAL JOIN city.date_dim"
        )
        assert tuples(dates) == [(day(f"{month}-09"),) for month in months]
    assert {table.name for table in spark.catalog.listTables("city")} >= set(TABLES)
    with pytest.raises(ValueError, match="is not the table"):
        stored.register("city")


def test_overview_reads_fact_table_once(spark, stored, monkeypatch):
    tables_read, original_table = [], Warehouse.table

    def table_spy(warehouse, name, period=None):
        tables_read.append(name)
        return original_table(warehouse, name, period)

    monkeypatch.setattr(Warehouse, "table", table_spy)
    overview = adhoc_model_query(spark, "unused", stored.root)
    assert tables_read.count(INCIDENT_FACT) == 1
    assert not [file for file in overview.inputFiles() if INCIDENT_FACT in file]


def test_unioned_facts_are_grouped_filtered_and_counted_by_table_name(spark, model):
    def run_query(by, *measures, only=()):
        return adhoc_model_query(
            spark, "unused", model.warehouse.root, by, measures, only=only
        )

    assert_rows_equal(
        run_query(
            ("table_name",), "rows=table_name", "days=date_dim.date_id", "warmest=temp"
        ),
        [
            ("crime_incident_fact", 5, 2, None),
            ("unemployment_fact", 31, 31, None),
            ("graduation_rate_fact", 365, 365, None),
            ("weather_fact", 1, 1, 50.0),
        ],
    )
    assert_rows_equal(
        run_query(("year",), "rows=count:table_name"), [(2018, 1), (2019, 401)]
    )
    assert_rows_equal(
        run_query(("district",), "rows=table_name"), [(1.0, 4), (2.0, 1), (None, 397)]
    )
    assert_rows_equal(
        run_query((), "rows=table_name", only=("table_name=unemployment_fact",)),
        [(31,)],
    )


def test_fields_have_default_aggregates(model):
    fields = ("code_id", "arrest", "latitude", "grad_rate")
    measures = {f"of_{field}": Measure.default(field) for field in fields}
    assert_rows_equal(
        model.query(["year"], measures),
        [(2019, 4, 25.0, 41.0, 78.0), (2018, 1, 0.0, 41.88, None)],
    )


def test_pre_aggregation_matches_row_level_aggregation(stored):
    fields = {
        name: "arrest" if name.endswith(("true", "false")) else "code_id"
        for name in AGGREGATES
    }
    pre_aggregated = {name: Measure(name, field) for name, field in fields.items()}
    row_level = {
        name: Measure(AGGREGATES[name], field) for name, field in fields.items()
    }
    model = StarModel(stored)
    assert_rows_equal(
        model.query(["district"], pre_aggregated),
        tuples(model.query(["district"], row_level)),
    )


def test_each_measure_is_aggregated_at_its_own_grain(model):
    measures = {
        "incidents": Measure("count", "code_id"),
        "arrested": Measure("percentage_true", "arrest"),
        "locations": Measure("count", "location_dim.location_id"),
        "centre": Measure("avg", "latitude"),
        "code": Measure("only_value", "fbi_code"),
        "rain": Measure("sum", "prcp"),
        "days": Measure("count", "full_date"),
    }
    assert_rows_equal(
        model.query(["year", "district"], measures),
        [
            (2019, 1.0, 4, 25.0, 2, 41.0, "*", 10.0, 365),
            (2018, 2.0, 1, 0.0, 1, 41.88, "06", None, 365),
        ],
    )


def test_incident_count_is_zero_for_period_with_only_indicators(model):
    measures = {
        "incidents": Measure("count", "code_id"),
        "rate": Measure("max", "grad_rate"),
    }
    assert_rows_equal(
        model.query(["month_start"], measures, Period.parse("2019-01-01..2019-02-28")),
        [(day("2019-01-01"), 4, 78.0), (day("2019-02-01"), 0, 78.0)],
    )


def test_grand_totals_filters_and_custom_aggregates(model):
    measures = {
        "second_code": Measure(lambda column: count_if(col(column) == 1001), "code_id"),
        "codes": Measure("count_distinct", "code_id"),
        "temp": Measure("min", "temp"),
    }
    assert_rows_equal(model.query([], measures), [(1, 2, 50.0)])
    assert_rows_equal(model.query([], measures, only={"district": 2}), [(0, 1, 50.0)])


def test_indicators_are_identical_across_districts(model):
    result = model.query(["district"], {"temp": Measure("max", "temp")})
    assert_rows_equal(result, [(1.0, 50.0), (2.0, 50.0)])
    assert "NestedLoop" not in get_executed_plan(result)


@pytest.mark.parametrize(
    ("by", "measure"),
    [
        ("year", Measure("max", "wind")),
        ("year", Measure("mode", "temp")),
        ("temp", Measure("max", "temp")),
    ],
)
def test_unsupported_query_raises(model, by, measure):
    with pytest.raises(ValueError):
        model.query([by], {"value": measure})
