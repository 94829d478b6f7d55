"""Test helpers for writing small source datasets and comparing results."""

import json
import math
from collections.abc import Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from blotter import plain_sql
from blotter.catalog import JOBS
from blotter.sources.landing import SCHEMAS

NAN = float("nan")
# Force small tables through the large-data code paths: many partitions and few broadcasts.
LARGE_DATA_SETTINGS = {
    "spark.blotter.maxBroadcastBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def day(text: str) -> date:
    return date.fromisoformat(text)


def incident(key: int, when: str | None = "2019-01-15 12:00", **changes) -> dict:
    # The address and case number are synthetic test data.
    return {
        "unique_key": key,
        "case_number": f"CASE-{key}",
        "arrest": False,
        "domestic": False,
        "description": "PLAIN",
        "primary_type": "THEFT",
        "fbi_code": "06",
        "location_description": "STREET",
        "community_area": 32.0,
        "district": 1.0,
        "ward": 42.0,
        "beat": 111,
        "block": "001XX N SAMPLE ST",
        "latitude": 41.88,
        "longitude": -87.63,
        "x_coordinate": 1176000.0,
        "y_coordinate": 1900000.0,
        "occurred_at": when and at(when),
        "updated_on": at("2019-06-01 22:00"),
        **changes,
    }


def revision(
    revision_id: int, key: int, updated: str, when="2019-01-15 12:00", **changes
) -> dict:
    revised_incident = incident(key, when, updated_on=at(updated), **changes)
    return {**revised_incident, "revision_id": revision_id, "withdrawn": False}


def withdrawal(revision_id: int, key: int, updated: str) -> dict:
    return {
        "revision_id": revision_id,
        "unique_key": key,
        "updated_on": at(updated),
        "withdrawn": True,
    }


def item(when: str, datatype: str, value) -> dict:
    return {"date": f"{when}T00:00:00", "datatype": datatype, "value": value}


def answer(*items, count: int | None = None) -> str:
    declared_count = len(items) if count is None else count
    return json.dumps(
        {"metadata": {"resultset": {"count": declared_count}}, "results": items}
    )


def payload(payload_id: int, text: str | None, station="WX0000001", **changes) -> dict:
    return {
        "payload_id": payload_id,
        "station_id": station,
        "datatype_id": "TOBS",
        "request_year": 2019,
        "fetched_at": at("2020-01-01 00:00"),
        "payload": text,
        **changes,
    }


def release(period: str, value, released="2020-01-01", series="LM0000001UR") -> dict:
    return {
        "series_id": series,
        "period_month": period,
        "series_value": value,
        "released_on": day(released),
    }


def sheet(columns: Iterable[tuple], sheet_id="citywide-4yr") -> list[dict]:
    """Build a sheet's year row and rate row from one (year, rate) pair per rate column."""
    return [
        {
            "sheet_id": sheet_id,
            "row_no": row_no,
            **{f"c{i}": c for i, c in enumerate(cells, 11)},
        }
        for row_no, cells in enumerate(zip(*columns), 1)
    ]


MINIMAL_SOURCES = {
    "incidents": [incident(1)],
    "incident_revisions": [],
    "weather_payloads": [
        payload(
            1, answer(item("2019-01-15", "TOBS", 100), item("2019-01-15", "PRCP", 254))
        )
    ],
    "labor_series": [release("2019-01", 4.5)],
    "graduation_sheets": sheet([("2019", "78.0")]),
}


def write_rows(path: Path, source: str, rows: list[dict]) -> None:
    fields = (field.split() for field in SCHEMAS[source].split(","))
    schema = pa.schema((name, ARROW_TYPES[dtype]) for name, dtype in fields)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_sources(folder: Path, **tables: list[dict]) -> str:
    """Write the given source tables as Parquet, using ``MINIMAL_SOURCES`` for the rest."""
    for name, rows in {**MINIMAL_SOURCES, **tables}.items():
        write_rows(folder / f"{name}.parquet", name, rows)
    return str(folder)


def start_jobs(
    request, spark: SparkSession, source_dir: str
) -> Iterator[dict[str, Future]]:
    """Submit the job named by each test that uses the calling fixture, and yield the futures.

    A single job on small tables leaves most cores idle, so a thread pool speeds up tests that
    are parametrized over all jobs.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(JOBS[name], spark, source_dir) for name in job_names}
    pool.shutdown(cancel_futures=True)


def run_sql(source_dir: str, name: str, outer_query: str = "FROM result") -> pa.Table:
    """Run a reference SQL query in DuckDB. ``outer_query`` selects from it as ``result``."""
    with duckdb.connect() as conn:
        for source in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {source} AS FROM '{source_dir}/{source}.parquet'"
            )
        query = f"WITH result AS ({plain_sql.build_query(name)}) {outer_query}"
        return pa.table(conn.sql(query))


def tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, replacing NaN with a string so that it compares equal."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = (
        [v if v == v else "NaN" for v in column.to_pylist()] for column in table.columns
    )
    return sorted(zip(*columns), key=_row_sort_key)


def _row_sort_key(row: tuple) -> list:
    exact_key = [
        (type(v).__name__, 0 if v is None or isinstance(v, float) else v) for v in row
    ]
    return [exact_key, [float(f"{v:.11g}") for v in row if isinstance(v, float)]]


def assert_rows_equal(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, within a floating-point tolerance."""
    actual = tuples(result)
    expected = sorted(expected, key=_row_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def assert_matches_sql(result: DataFrame, source_dir: str, name: str) -> None:
    expected = run_sql(source_dir, name)
    assert [(column, ARROW_TYPES.get(dtype)) for column, dtype in result.dtypes] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows_equal(result, tuples(expected))


def flood_fill(cells: set[tuple[int, int]]) -> dict[tuple[int, int], tuple[int, int]]:
    """Map each cell to the smallest cell in its 8-connected component, by brute force."""
    components = {}
    for origin in sorted(cells):
        frontier = [origin]
        while frontier:
            cell = frontier.pop()
            if cell in cells and cell not in components:
                components[cell] = origin
                frontier += [
                    (cell[0] + i, cell[1] + j) for i in (-1, 0, 1) for j in (-1, 0, 1)
                ]
    return components


def get_executed_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(result: DataFrame) -> int:
    """Collect a small DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    result.collect()
    return sum_shuffle_records(result._jdf.queryExecution().executedPlan())


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return each Parquet file's modification time, to detect whether a job rewrote it."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
