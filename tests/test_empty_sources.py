"""On empty sources, each job returns no rows, a fixed number of rows, or an expected error."""

import pytest

from blotter.catalog import JOBS
from blotter.frames import EmptyExtractError
from blotter.sources.landing import SCHEMAS
from tests.support import start_jobs, write_sources

JOBS_REQUIRING_ROWS = {name for name in JOBS if name.startswith("extract_")} | {
    "build_warehouse",
    "publish_warehouse_catalog",
    "resume_warehouse_build",
}
FIXED_ROW_COUNTS = {
    "audit_warehouse_integrity": 15,
    "calendar_coverage": 7306,
    "clean_sources_report": 4,
    "kpi_trend_lines": 2,
    "kpi_vs_daily_temperature": 1826,
    "load_date_dim": 7306,
    "profile_incidents": 16,
    "profile_incidents_approx": 16,
    "profile_indicators": 4,
    "refresh_dashboard": 5,
    "refresh_model_snapshot": 7,
    "warehouse_preview": 5,
}


@pytest.fixture(scope="module")
def on_empty_sources(request, spark, tmp_path_factory):
    sources = write_sources(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
    yield from start_jobs(request, spark, sources)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_empty_sources(on_empty_sources, name):
    if name in JOBS_REQUIRING_ROWS:
        with pytest.raises(EmptyExtractError):
            on_empty_sources[name].result()
    else:
        assert len(on_empty_sources[name].result().collect()) == FIXED_ROW_COUNTS.get(
            name, 0
        )
