"""Building table maintenance: district assignment, fuzzy name matching and entity resolution."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.loading import update_districts
from meterlake.operators import identity
from meterlake.queries.parsing import sql_entity_code
from meterlake.sources.datasets import read_table
from meterlake.sources.warehouse import create_warehouse_from_dataset


def assign_districts(spark: SparkSession, folder: str) -> DataFrame:
    """Set or update building districts from the register and return the action taken for each building."""
    register = read_table(spark, folder, "district_register")
    assigned = update_districts(
        create_warehouse_from_dataset(spark, folder, "buildings"), register
    )
    return assigned.select("building_id", "external_code", "district_id", "action")


def match_register_names(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest the closest building, within an edit distance of 2, for each register name with no exact match."""
    buildings, register = (
        read_table(spark, folder, name) for name in ("buildings", "district_register")
    )
    return identity.suggest_buildings(buildings, register)


def building_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group building codes that share substations and so probably refer to the same building."""
    tables = (
        read_table(spark, folder, name)
        for name in ("buildings", "itps", "parsed_readings")
    )
    return identity.group_building_codes(*tables)


ASSIGN_DISTRICTS_SQL = rf"""
WITH latest AS (
    SELECT {sql_entity_code("building_name")} AS external_code,
        regexp_replace(district_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS listed
    FROM district_register WHERE listed <> ''
    QUALIFY row_number() OVER (PARTITION BY external_code ORDER BY updated_at DESC NULLS LAST, listed) = 1
)
SELECT building_id, external_code, coalesce(listed, b.district_id) AS district_id,
    CASE WHEN listed IS NULL OR listed = b.district_id THEN 'kept'
        WHEN b.district_id IS NULL THEN 'set' ELSE 'changed' END AS action
FROM buildings b LEFT JOIN latest USING (external_code)
"""

# DuckDB computes edit distance in bytes, so each pair is first mapped to its own single-byte alphabet.
MATCH_REGISTER_NAMES_SQL = f"""
WITH unmatched AS (
    SELECT {sql_entity_code("building_name")} AS register_code
    FROM district_register WHERE register_code IS NOT NULL
    EXCEPT SELECT external_code FROM buildings
), pairs AS (
    SELECT register_code, external_code,
        list_sort(list_distinct(string_split(register_code || external_code, ''))) AS letters,
        array_to_string(letters, '') AS wide,
        array_to_string([chr(n::INT) FOR n IN range(1, len(letters) + 1)], '') AS narrow,
        levenshtein(translate(register_code, wide, narrow), translate(external_code, wide, narrow)) AS edits
    FROM unmatched JOIN buildings
        ON regexp_replace(register_code, '[^0-9]', '', 'g') = regexp_replace(external_code, '[^0-9]', '', 'g')
), nearest AS (
    SELECT * FROM pairs WHERE edits <= 2 QUALIFY edits = min(edits) OVER (PARTITION BY register_code)
)
SELECT register_code, min(external_code) AS building_code, min(edits)::INT AS distance, count(edits) AS ties
FROM unmatched LEFT JOIN nearest USING (register_code) GROUP BY register_code
"""

BUILDING_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE named AS (
    SELECT * FROM (
        SELECT b.external_code AS building_code, i.external_code AS itp_code
        FROM buildings b LEFT JOIN itps i USING (building_id)
        UNION SELECT building_code, itp_code FROM parsed_readings)
    WHERE building_code NOT IN {identity.PLACEHOLDERS}
), reach(building_code, other) AS (
    SELECT building_code, building_code FROM named
    UNION
    SELECT r.building_code, b.building_code
    FROM reach r JOIN named a ON a.building_code = r.other AND a.itp_code <> ''
    JOIN named b ON b.itp_code = a.itp_code
)
SELECT building_code, min(other) AS group_code, count(*) AS group_size FROM reach GROUP BY building_code
"""
