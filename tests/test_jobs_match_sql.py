"""Compare every job that has an exact SQL equivalent with that query's result in DuckDB."""

import pytest

from blotter import plain_sql
from blotter.catalog import JOBS
from tests.support import (
    LARGE_DATA_SETTINGS,
    assert_matches_sql,
    get_executed_plan,
    start_jobs,
)

JOBS_WITH_SQL = sorted(JOBS.keys() & plain_sql.SQL_FILES.keys())


@pytest.fixture(scope="module")
def on_small_city(request, spark, small_city):
    yield from start_jobs(request, spark, small_city)


@pytest.fixture(scope="module")
def on_awkward_city(request, spark, awkward_city):
    session = spark.newSession()
    for key, value in {
        **LARGE_DATA_SETTINGS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }.items():
        session.conf.set(key, value)
    yield from start_jobs(request, session, awkward_city)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_generated_data(on_small_city, small_city, name):
    result = on_small_city[name].result()
    assert_matches_sql(result, small_city, name)
    for unscalable_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert unscalable_operator not in get_executed_plan(result)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_edge_cases_in_non_utc_timezone(
    on_awkward_city, awkward_city, name
):
    assert_matches_sql(on_awkward_city[name].result(), awkward_city, name)
