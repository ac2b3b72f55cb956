"""Explicit DDL schemas, so that no read relies on schema inference."""

DELIVERED_FILES = "file_path string, modified_at timestamp, content binary"
SHEET_ROWS = "file_path string, file_name string, row_num int, header array<string>, cells array<string>"
RAW_READINGS = (
    "file_path string, file_name string, row_num int, ts_text string, building_text string, "
    "itp_text string, meter_text string, metric_text string, value_text string, unit_text string"
)
LOAD_REGISTRY = (
    "load_id string, file_path string, file_name string, detected_from timestamp, "
    "detected_to timestamp, row_count int, inserted_at timestamp"
)
READINGS = (
    "load_id string, source_file string, row_num int, ts timestamp, building_code string, "
    "itp_code string, meter_code string, metric string, value double, unit string"
)
BUILDINGS = "building_id string, external_code string, district_id string"
ITPS = "itp_id string, building_id string, external_code string"
METERS = (
    "meter_id string, itp_id string, external_code string, metric string, unit string"
)
MEASUREMENTS = "measurement_id string, meter_id string, ts timestamp, value double, inserted_at timestamp"
DISTRICT_REGISTER = "building_name string, district_id string, updated_at timestamp"
INCIDENT_MARKS = "mark_id bigint, building_code string, incident_day date, kind string, marked_at timestamp"

# Schemas of the tables in a dataset directory, keyed by table name.
DATASET_SCHEMAS = {
    "raw_files": DELIVERED_FILES,
    "irregular_files": DELIVERED_FILES,
    "raw_rows": SHEET_ROWS,
    "raw_readings": RAW_READINGS,
    "load_registry": LOAD_REGISTRY,
    "parsed_readings": READINGS,
    "reparsed_readings": READINGS,
    "buildings": BUILDINGS,
    "itps": ITPS,
    "meters": METERS,
    "measurements": MEASUREMENTS,
    "district_register": DISTRICT_REGISTER,
    "incident_marks": INCIDENT_MARKS,
}

# Lineage columns linking each core row inserted by a load to its source row in staging.
PROVENANCE = "load_id string, row_num int"

CHECKED_READINGS = f"{READINGS}, quality string, reason string, inserted_at timestamp"
PARSE_OUTCOMES = (
    "load_id string, file_path string, status string, reason string, row_count bigint, "
    "bad_rows bigint, rows_staged bigint, profile string, inserted_at timestamp"
)
READING_TIMES = "load_id string, row_num int, ts_hour timestamp, dow int, is_weekend boolean, inserted_at timestamp"
TOUCHED_FILES = (
    "load_id string, file_path string, modified_at timestamp, size_bytes bigint"
)
FINISHED_LOADS = "load_id string, as_of bigint, inserted_at timestamp"
UNREADABLE_FILES = "file_path string, error string, inserted_at timestamp"
SKIPPED_ROWS = "file_path string, sheet int, reason string, row_count bigint, inserted_at timestamp"
FAILED_LOADS = "load_id string, reason string, first_bad_row int, inserted_at timestamp"
READING_VERSIONS = (
    "load_id string, meter_code string, ts timestamp, value double, is_deleted boolean"
)

BALANCE_FIGURES = "supply double, return double, consumption double, loss double"
HOURLY_BALANCE = f"building_code string, hour timestamp, {BALANCE_FIGURES}"
DAILY_BALANCE = f"building_code string, day timestamp, {BALANCE_FIGURES}"
MONTHLY_REPORT = (
    "month date, level string, district_id string, building_code string, itp_code string, "
    f"readings bigint, {BALANCE_FIGURES}"
)
CALENDAR = (
    "ts timestamp, day_night string, month int, season string, is_weekend boolean"
)
BUILDING_FEATURES = (
    f"ts timestamp, building_code string, {BALANCE_FIGURES}, day_night string, month int, season string, "
    "is_weekend boolean"
)
DISTRICT_FEATURES = (
    "ts timestamp, district_id string, buildings_reporting bigint, sum_consumption double, "
    "sum_supply double, sum_return double, avg_loss double"
)

# Schemas of the tables that can be exported to a relational database, keyed by table name.
EXCHANGE_SCHEMAS = {
    "buildings": BUILDINGS,
    "itps": ITPS,
    "meters": METERS,
    "measurements": MEASUREMENTS,
    "ml_daily_by_building": BUILDING_FEATURES,
    "ml_hourly_by_building": BUILDING_FEATURES,
    "ml_hourly_by_district": DISTRICT_FEATURES,
}

# Schemas of the tables maintained by the streaming jobs.
HOURLY_TOTALS = f"{HOURLY_BALANCE}, readings bigint, supply_readings bigint, return_readings bigint, consumption_readings bigint"
ALERTS = "building_code string, hour timestamp, loss double, consumption double, mismatch double, direction string"
READING_COUNTS = (
    "load_id string, ts timestamp, meter_code string, metric string, source_file string, "
    "row_count bigint, null_rows bigint, temperature_rows bigint, negative_rows bigint"
)
QUALITY_REPORT = (
    "load_id string, row_count bigint, null_rows bigint, duplicate_rows bigint, "
    "temperature_rows bigint, negative_rows bigint, passed boolean"
)
METER_STATUS = "meter_id string, meter_code string, readings bigint, last_ts timestamp, last_value double, status string"


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema from this module."""
    return [field.split()[0] for field in schema.split(",")]
