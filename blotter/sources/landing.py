"""The five landing tables, each a ``<name>.parquet`` file or directory in the source directory."""

from pyspark.sql import DataFrame, SparkSession

_INCIDENT_SCHEMA = """
    unique_key bigint, case_number string, arrest boolean, domestic boolean, description string,
    primary_type string, fbi_code string, location_description string, community_area double,
    district double, ward double, beat bigint, block string, latitude double, longitude double,
    x_coordinate double, y_coordinate double, occurred_at timestamp_ntz, updated_on timestamp_ntz
"""

SCHEMAS = {
    "incidents": _INCIDENT_SCHEMA,
    "incident_revisions": f"revision_id bigint, {_INCIDENT_SCHEMA}, withdrawn boolean",
    "weather_payloads": """
        payload_id bigint, station_id string, datatype_id string, request_year bigint,
        fetched_at timestamp_ntz, payload string
    """,
    "labor_series": """
        series_id string, period_month string, series_value double, footnote string,
        released_on date
    """,
    "graduation_sheets": "sheet_id string, row_no bigint, "
    + ", ".join(f"c{position} string" for position in range(20)),
}


def source_path(source_dir: str, table_name: str) -> str:
    return f"{source_dir}/{table_name}.parquet"


def read_source(spark: SparkSession, source_dir: str, table_name: str) -> DataFrame:
    """Read a landing table with its explicit schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        source_path(source_dir, table_name)
    )
