"""Loading parsed readings into the core model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.jobs.loading import CoreLoad
from meterlake.operators import audits, loading
from meterlake.plans.joins import join_lookup
from meterlake.sources.datasets import CORE_TABLES, read_core, read_table
from meterlake.sources.warehouse import Warehouse, create_warehouse_from_dataset


def prepare_load(spark: SparkSession, folder: str, **options) -> CoreLoad:
    """Prepare a load of the dataset's parsed readings into a new warehouse based on its registry and core tables."""
    warehouse = create_warehouse_from_dataset(
        spark, folder, "load_registry", *CORE_TABLES
    )
    return CoreLoad(warehouse, read_table(spark, folder, "parsed_readings"), **options)


def added_readings(warehouse: Warehouse) -> DataFrame:
    """Return the measurements appended to the warehouse, with their meter code and source row."""
    appended = join_lookup(
        warehouse.measurements.appended_since(),
        _codes(warehouse.meters.read(), "meter"),
        "meter_id",
    )
    return appended.select("meter_code", "ts", "value", "load_id", "row_num")


def _codes(entities: DataFrame, kind: str) -> DataFrame:
    return entities.select(f"{kind}_id", F.col("external_code").alias(f"{kind}_code"))


def _is_new() -> Column:
    return F.col("load_id").isNotNull().alias("is_new")


def apply_load_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Return each parsed row's codes, metric and unit, replacing null or empty values with defaults."""
    readings = loading.apply_defaults(read_table(spark, folder, "parsed_readings"))
    return readings.select(
        "load_id",
        "row_num",
        "building_code",
        "itp_code",
        "meter_code",
        "metric",
        "unit",
    )


def resolve_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each accepted row's building, ITP and meter IDs, reusing existing IDs and deriving new ones."""
    resolved = loading.resolve_ids(
        read_table(spark, folder, "parsed_readings"),
        *read_core(spark, folder).hierarchy,
    )
    columns = (
        pattern.format(kind)
        for pattern in ("{}_code", "{}_id", "new_{}")
        for kind in loading.ENTITY_KINDS
    )
    return resolved.select("load_id", "row_num", *columns)


def upsert_buildings(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new buildings and return the building table."""
    warehouse = prepare_load(spark, folder).add_buildings().warehouse
    return warehouse.buildings.read().select(
        "building_id", "external_code", "district_id", _is_new()
    )


def upsert_itps(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new ITPs, linking each to the building in its first row, and return the ITP table."""
    buildings, itps, _ = prepare_load(spark, folder).add_itps().warehouse.hierarchy()
    return itps.join(_codes(buildings, "building"), "building_id", "left").select(
        "itp_id", "external_code", "building_code", _is_new()
    )


def upsert_meters(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new meters, taking each one's attributes from its first row, and return the meter table."""
    _, itps, meters = prepare_load(spark, folder).add_meters().warehouse.hierarchy()
    return meters.join(_codes(itps, "itp"), "itp_id", "left").select(
        "meter_id", "external_code", "itp_code", "metric", "unit", _is_new()
    )


def upsert_meter_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Insert meters keyed by ITP, code and metric, and return each channel's count of distinct incoming timestamps."""
    load = prepare_load(spark, folder, meter_key=loading.METER_BY_CHANNEL).add_meters()
    _, itps, meters = load.warehouse.hierarchy()
    channel_key = ["itp_code", "meter_code", "metric"]
    reading_counts = load.rows.groupBy(channel_key).agg(
        F.count_distinct("ts").alias("readings")
    )
    return (
        meters.withColumnRenamed("external_code", "meter_code")
        .join(_codes(itps, "itp"), "itp_id")
        .join(reading_counts, channel_key, "left")
        .select(
            *channel_key, "unit", _is_new(), F.zeroifnull("readings").alias("readings")
        )
    )


def insert_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Insert and return new measurements, deduplicated by meter and timestamp, keeping the first to arrive."""
    return added_readings(prepare_load(spark, folder).add_measurements().warehouse)


def load_to_core(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole load step and report each load's insert counts for the four core tables."""
    return prepare_load(spark, folder).add_measurements().report()


def apply_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert readings using the most recently delivered values, and return the inserts and updates."""
    changes = prepare_load(spark, folder).correct_measurements()
    return changes.select(
        "meter_code", "ts", "action", "old_value", "new_value", "load_id", "row_num"
    )


def lineage_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report rows that would be loaded under a different building, ITP or metric than they specify. Loads nothing."""
    return audits.lineage_conflicts(
        prepare_load(spark, folder).claims, *read_core(spark, folder).hierarchy
    )


def sql_with_defaults(table: str) -> str:
    """Build a SQL subquery that applies the load defaults to a table of parsed readings."""
    building_expr = "coalesce(nullif(building_code, ''), 'UNKNOWN_BUILDING')"
    itp_expr = f"coalesce(nullif(itp_code, ''), {building_expr} || '_ITP')"
    return f"""(
        SELECT * REPLACE ({building_expr} AS building_code, {itp_expr} AS itp_code,
            coalesce(nullif(meter_code, ''), {itp_expr} || '_METER') AS meter_code,
            coalesce(nullif(metric, ''), 'consumption') AS metric, coalesce(nullif(unit, ''), 'm3') AS unit)
        FROM {table})"""


def sql_valid_loads(table: str) -> str:
    """Build a SQL subquery that selects the IDs of loads with no invalid rows."""
    return f"""(
        SELECT load_id FROM {table} GROUP BY load_id
        HAVING bool_and(ts IS NOT NULL AND value IS NOT NULL AND unit IS NOT NULL))"""


def _sql_id(kind: str) -> str:
    return f"sha256(concat_ws(':', '{kind}', strlen({kind}_code), {kind}_code))[1:32]::UUID::TEXT"


# Shared CTEs: accepted rows in arrival order, plus the resulting hierarchy and new measurements.
LOADED_MODEL_SQL = f"""
WITH arrived AS (
    SELECT r.*, row_number() OVER (ORDER BY g.file_path NULLS LAST, r.load_id, r.row_num) AS turn
    FROM {sql_with_defaults("parsed_readings")} r LEFT JOIN load_registry g USING (load_id)
    WHERE r.load_id IN {sql_valid_loads("parsed_readings")}
), stored AS (
    SELECT m.external_code AS meter_code, x.ts, x.value FROM measurements x JOIN meters m USING (meter_id)
), added_buildings AS (
    SELECT * FROM arrived WHERE building_code NOT IN (SELECT external_code FROM buildings)
    QUALIFY turn = min(turn) OVER (PARTITION BY building_code)
), added_itps AS (
    SELECT * FROM arrived WHERE itp_code NOT IN (SELECT external_code FROM itps)
    QUALIFY turn = min(turn) OVER (PARTITION BY itp_code)
), added_meters AS (
    SELECT * FROM arrived WHERE meter_code NOT IN (SELECT external_code FROM meters)
    QUALIFY turn = min(turn) OVER (PARTITION BY meter_code)
), added_facts AS (
    SELECT * FROM arrived ANTI JOIN stored USING (meter_code, ts)
    QUALIFY turn = min(turn) OVER (PARTITION BY meter_code, ts)
), all_itps AS (
    SELECT itp_id, i.external_code AS itp_code, b.external_code AS building_code, false AS is_new
    FROM itps i LEFT JOIN buildings b USING (building_id)
    UNION ALL SELECT {_sql_id("itp")}, itp_code, building_code, true FROM added_itps
), all_meters AS (
    SELECT meter_id, m.external_code AS meter_code, i.external_code AS itp_code, metric, unit, false AS is_new
    FROM meters m LEFT JOIN itps i USING (itp_id)
    UNION ALL SELECT {_sql_id("meter")}, meter_code, itp_code, metric, unit, true FROM added_meters
), booked AS (
    SELECT meter_code, itp_code, building_code, metric FROM all_meters LEFT JOIN all_itps USING (itp_code)
)"""

APPLY_LOAD_DEFAULTS_SQL = f"""
SELECT load_id, row_num, building_code, itp_code, meter_code, metric, unit
FROM {sql_with_defaults("parsed_readings")}
"""

RESOLVE_KEYS_SQL = f"""{LOADED_MODEL_SQL}
SELECT load_id, row_num, building_code, itp_code, meter_code,
    coalesce(b.building_id, {_sql_id("building")}) AS building_id,
    coalesce(i.itp_id, {_sql_id("itp")}) AS itp_id, coalesce(m.meter_id, {_sql_id("meter")}) AS meter_id,
    b.building_id IS NULL AS new_building, i.itp_id IS NULL AS new_itp, m.meter_id IS NULL AS new_meter
FROM arrived
LEFT JOIN buildings b ON b.external_code = building_code
LEFT JOIN itps i ON i.external_code = itp_code
LEFT JOIN meters m ON m.external_code = meter_code
"""

UPSERT_BUILDINGS_SQL = f"""{LOADED_MODEL_SQL}
SELECT building_id, external_code, district_id, false AS is_new FROM buildings
UNION ALL SELECT {_sql_id("building")}, building_code, NULL, true FROM added_buildings
"""

UPSERT_ITPS_SQL = (
    f"{LOADED_MODEL_SQL} SELECT * RENAME (itp_code AS external_code) FROM all_itps"
)

UPSERT_METERS_SQL = (
    f"{LOADED_MODEL_SQL} SELECT * RENAME (meter_code AS external_code) FROM all_meters"
)

UPSERT_METER_CHANNELS_SQL = f"""{LOADED_MODEL_SQL}
SELECT itp_code, meter_code, metric, coalesce(s.unit, d.unit) AS unit, s.unit IS NULL AS is_new,
    coalesce(readings, 0) AS readings
FROM (SELECT * FROM all_meters WHERE NOT is_new AND itp_code IS NOT NULL) s
FULL JOIN (
    SELECT itp_code, meter_code, metric, arg_min(unit, turn) AS unit, count(DISTINCT ts) AS readings
    FROM arrived GROUP BY ALL
) d USING (itp_code, meter_code, metric)
"""

INSERT_FACTS_SQL = f"{LOADED_MODEL_SQL} SELECT meter_code, ts, value, load_id, row_num FROM added_facts"

LOAD_TO_CORE_SQL = f"""{LOADED_MODEL_SQL}
SELECT load_id, load_id IN (SELECT load_id FROM arrived) AS accepted, row_count,
    (SELECT count(*) FROM added_buildings a WHERE a.load_id = l.load_id) AS new_buildings,
    (SELECT count(*) FROM added_itps a WHERE a.load_id = l.load_id) AS new_itps,
    (SELECT count(*) FROM added_meters a WHERE a.load_id = l.load_id) AS new_meters,
    (SELECT count(*) FROM added_facts a WHERE a.load_id = l.load_id) AS rows_inserted
FROM (SELECT load_id, count(*) AS row_count FROM parsed_readings GROUP BY ALL) l
"""

APPLY_CORRECTIONS_SQL = f"""{LOADED_MODEL_SQL}
SELECT meter_code, ts, if(s.value IS NULL, 'insert', 'update') AS action, s.value AS old_value,
    w.value AS new_value, load_id, row_num
FROM (SELECT * FROM arrived QUALIFY turn = max(turn) OVER (PARTITION BY meter_code, ts)) w
LEFT JOIN stored s USING (meter_code, ts)
WHERE s.value IS DISTINCT FROM w.value
"""

LINEAGE_CONFLICTS_SQL = f"""{LOADED_MODEL_SQL}
SELECT meter_code, field, claimed, kept, count(*) AS row_count, count(DISTINCT load_id) AS loads
FROM (
    SELECT meter_code, load_id, unnest(['building_code', 'itp_code', 'metric']) AS field,
        unnest([r.building_code, r.itp_code, r.metric]) AS claimed,
        unnest([b.building_code, b.itp_code, b.metric]) AS kept
    FROM arrived r JOIN booked b USING (meter_code))
WHERE claimed IS DISTINCT FROM kept GROUP BY ALL
"""
