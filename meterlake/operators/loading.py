"""Derivation of new core model rows from staged readings.

Deduplication is first-write-wins: stored rows take precedence over new ones, and new rows are ranked by
their load's order in the registry, then by row number. It uses an aggregate with map-side partial
aggregation, so it tolerates any skew toward a single meter or duplicated reading.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import day_start
from meterlake.functions.ids import stable_id
from meterlake.functions.text import non_empty
from meterlake.operators.gating import has_missing_required, filter_accepted_loads
from meterlake.plans.joins import join_lookup, join_summary

# Registry columns used to sort loads: in directory listing order or by file arrival time.
BY_PATH = ("file_path",)
BY_DELIVERY_TIME = ("modified_at", "file_path")

# Natural key of a meter: its code, or a composite key when one serial number has several channels.
METER_BY_CODE = ("meter_code",)
METER_BY_CHANNEL = ("itp_id", "meter_code", "metric")

ENTITY_KINDS = ("building", "itp", "meter")
DEFAULT_BUILDING = "UNKNOWN_BUILDING"


def apply_defaults(readings: DataFrame) -> DataFrame:
    """Fill null or empty codes, metric and unit. The lowercase default metric is excluded from balances."""
    building = F.coalesce(non_empty("building_code"), F.lit(DEFAULT_BUILDING))
    itp = F.coalesce(non_empty("itp_code"), F.concat(building, F.lit("_ITP")))
    return readings.withColumns(
        {
            "building_code": building,
            "itp_code": itp,
            "meter_code": F.coalesce(
                non_empty("meter_code"), F.concat(itp, F.lit("_METER"))
            ),
            "metric": F.coalesce(non_empty("metric"), F.lit("consumption")),
            "unit": F.coalesce(non_empty("unit"), F.lit("m3")),
        }
    )


def with_load_order(
    df: DataFrame, registry: DataFrame, order_by: Sequence[str] = BY_PATH
) -> DataFrame:
    """Add `load_order`, a struct that sorts loads by registry columns, then id. Unregistered loads sort last."""
    nulls_last_keys = [
        sort_key for name in order_by for sort_key in (F.col(name).isNull(), name)
    ]
    return join_lookup(
        df, registry.select("load_id", *order_by), "load_id", "left"
    ).select(*df.columns, F.struct(*nulls_last_keys, "load_id").alias("load_order"))


def summarize_load_meters(readings: DataFrame) -> DataFrame:
    """Aggregate readings per load, meter and `day` into the first `row_num`, a `row_count` and an `unusable` flag.

    The summary is much smaller than the readings and is enough to validate loads and derive buildings, ITPs and meters.
    """
    group_columns = (
        "load_id",
        "building_code",
        "itp_code",
        "meter_code",
        "metric",
        "unit",
    )
    has_invalid_rows = F.bool_or("unusable").alias("unusable")
    return (
        apply_defaults(readings.withColumn("unusable", has_missing_required()))
        .groupBy(*group_columns, day_start("ts").alias("day"))
        .agg(
            F.min("row_num").alias("row_num"),
            F.count("*").alias("row_count"),
            has_invalid_rows,
        )
    )


def validate_load_summaries(summaries: DataFrame) -> DataFrame:
    """Return the `row_count` and an `accepted` flag per load. One invalid row rejects the whole file."""
    return summaries.groupBy("load_id").agg(
        (~F.bool_or("unusable")).alias("accepted"),
        F.sum("row_count").alias("row_count"),
    )


def with_id(
    df: DataFrame, dimension: DataFrame, kind: str, key: Sequence[str] | None = None
) -> DataFrame:
    """Add `{kind}_id` and a `new_{kind}` flag. Ids not found in `dimension` are derived from the key."""
    key = list(key or [f"{kind}_code"])
    id_column = f"{kind}_id"
    existing_ids = dimension.withColumnRenamed("external_code", f"{kind}_code").select(
        *key, id_column
    )
    return join_lookup(df, existing_ids, key, "left").withColumns(
        {
            id_column: F.coalesce(id_column, stable_id(kind, *key)),
            f"new_{kind}": F.col(id_column).isNull(),
        }
    )


def with_meter_id(
    df: DataFrame,
    itps: DataFrame,
    meters: DataFrame,
    meter_key: Sequence[str] = METER_BY_CODE,
) -> DataFrame:
    """Add `meter_id` and `new_meter`, first resolving `itp_id` if it is part of `meter_key`."""
    return with_id(
        with_id(df, itps, "itp") if "itp_id" in meter_key else df,
        meters,
        "meter",
        meter_key,
    )


def resolve_ids(readings: DataFrame, *dimensions: DataFrame) -> DataFrame:
    """Return rows from accepted loads with an id and a `new_{kind}` flag for each code.

    Ids are resolved on the distinct codes, so the readings need one join instead of three.
    """
    df = apply_defaults(readings)
    code_columns = [f"{kind}_code" for kind in ENTITY_KINDS]
    id_lookup = df.select(code_columns).distinct()
    for kind, dimension in zip(ENTITY_KINDS, dimensions):
        id_lookup = with_id(id_lookup, dimension, kind)
    return join_summary(filter_accepted_loads(df, readings), id_lookup, code_columns)


def deduplicate_by_arrival(
    df: DataFrame, key: Sequence[str], *columns: str, latest: bool = False
) -> DataFrame:
    """Return `columns`, `load_id` and `row_num` of the first row to arrive per key, or the last if `latest` is set."""
    selected_row = (F.max if latest else F.min)(
        F.struct("load_order", "row_num", *columns)
    )
    return (
        df.groupBy(*key)
        .agg(selected_row.alias("won"))
        .select(
            *key,
            *(f"won.{name}" for name in columns),
            "won.load_order.load_id",
            "won.row_num",
        )
    )


def new_buildings(summaries: DataFrame, buildings: DataFrame) -> DataFrame:
    """Return a building row with a null district for each new building code."""
    new_rows = with_id(summaries, buildings, "building").filter("new_building")
    return deduplicate_by_arrival(
        new_rows, ["building_id", "building_code"]
    ).withColumns(
        {
            "external_code": F.col("building_code"),
            "district_id": F.lit(None).cast("string"),
        }
    )


def new_itps(summaries: DataFrame, buildings: DataFrame, itps: DataFrame) -> DataFrame:
    """Return an ITP row for each new ITP code, assigned to the building in its first row."""
    new_rows = with_id(summaries, itps, "itp").filter("new_itp")
    first_rows = deduplicate_by_arrival(
        new_rows, ["itp_id", "itp_code"], "building_code"
    )
    return with_id(first_rows, buildings, "building").withColumnRenamed(
        "itp_code", "external_code"
    )


def new_meters(
    summaries: DataFrame,
    itps: DataFrame,
    meters: DataFrame,
    meter_key: Sequence[str] = METER_BY_CODE,
) -> DataFrame:
    """Return a row for each new meter, with the ITP, metric and unit from its first row."""
    new_rows = with_id(
        with_id(summaries, itps, "itp"), meters, "meter", meter_key
    ).filter("new_meter")
    first_rows = deduplicate_by_arrival(
        new_rows, ["meter_id", "meter_code"], "itp_id", "metric", "unit"
    )
    return first_rows.withColumnRenamed("meter_code", "external_code")


def as_measurements(df: DataFrame) -> DataFrame:
    """Add `inserted_at` and a `measurement_id` derived from `meter_id` and `ts`."""
    epoch_micros = F.unix_micros("ts").cast("string")
    return df.withColumns(
        {
            "measurement_id": stable_id("measurement", "meter_id", epoch_micros),
            "inserted_at": F.current_timestamp(),
        }
    )


def new_measurements(df: DataFrame, measurements: DataFrame) -> DataFrame:
    """Return a measurement row for each (`meter_id`, `ts`) not yet stored, keeping the first to arrive."""
    key = ["meter_id", "ts"]
    # The deduplicated rows are already partitioned and sorted by the join key, so only the existing keys are shuffled.
    existing_keys = measurements.select(key).hint("merge")
    return as_measurements(
        deduplicate_by_arrival(df, key, "value").join(existing_keys, key, "left_anti")
    )
