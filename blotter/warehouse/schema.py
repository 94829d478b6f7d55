"""Schemas of the warehouse's three dimension tables and four fact tables."""

DATE_DIM = "date_dim"
CODE_DIM = "crime_code_dim"
LOCATION_DIM = "location_dim"
INCIDENT_FACT = "crime_incident_fact"
UNEMPLOYMENT_FACT = "unemployment_fact"
GRADUATION_FACT = "graduation_rate_fact"
WEATHER_FACT = "weather_fact"

SCHEMAS = {
    DATE_DIM: """
        date_id string, full_date date, year bigint, year_week bigint, year_day bigint,
        fiscal_year bigint, fiscal_qtr string, month bigint, month_name string, week_day string,
        day_name string, day_is_weekday bigint
    """,
    CODE_DIM: "code_id bigint, fbi_code string, primary_type string",
    LOCATION_DIM: """
        location_id bigint, location_description string, community_area double, district double,
        ward double, beat bigint, block string, latitude double, longitude double,
        x_coordinate double, y_coordinate double
    """,
    INCIDENT_FACT: """
        date_id string, location_id bigint, code_id bigint, arrest boolean, domestic boolean,
        description string
    """,
    UNEMPLOYMENT_FACT: "date_id string, unemployment_rate double",
    GRADUATION_FACT: "date_id string, grad_rate double",
    WEATHER_FACT: "date_id string, temp double, prcp double",
}
COLUMNS = {
    table: tuple(field.split()[0] for field in schema.split(","))
    for table, schema in SCHEMAS.items()
}

DIMENSION_KEYS = {DATE_DIM: "date_id", CODE_DIM: "code_id", LOCATION_DIM: "location_id"}
DIMENSIONS = tuple(DIMENSION_KEYS)
INDICATOR_FACTS = (UNEMPLOYMENT_FACT, GRADUATION_FACT, WEATHER_FACT)
FACTS = (INCIDENT_FACT, *INDICATOR_FACTS)
TABLES = DIMENSIONS + FACTS

# Source extract for each table; the date dimension does not need one.
EXTRACT_BY_TABLE = {
    CODE_DIM: "incidents",
    LOCATION_DIM: "incidents",
    INCIDENT_FACT: "incidents",
    UNEMPLOYMENT_FACT: "unemployment",
    GRADUATION_FACT: "graduation",
    WEATHER_FACT: "weather",
}
