"""Entity resolution for buildings: district lookup in an external register, fuzzy matching and duplicate codes."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.text import entity_code, non_blank
from meterlake.operators.loading import DEFAULT_BUILDING
from meterlake.operators.parsing import BUILDING_BY_FILE_NAME, UNNAMED_BUILDING
from meterlake.plans.components import component_roots
from meterlake.plans.joins import join_lookup, join_summary
from meterlake.plans.scratch import materialize
from meterlake.plans.sizing import repartition_if_small

# Default codes for rows without a building. Many buildings share them, so they cannot serve as identifiers.
PLACEHOLDERS = ("", UNNAMED_BUILDING, DEFAULT_BUILDING, *BUILDING_BY_FILE_NAME.values())

_MAX_EDITS = 2
_SEGMENTS = 8
# Skew threshold: a signature shared by more stored codes than this is split further before the join.
_CROWD = 16


def assign_districts(buildings: DataFrame, register: DataFrame) -> DataFrame:
    """Set each building's district from its latest register entry and record the outcome in `action`.

    Undated entries are treated as the oldest. Ties on `updated_at` are broken by the lowest district id.
    """
    entries = register.select(
        entity_code("building_name").alias("external_code"),
        non_blank("district_id").alias("listed"),
        "updated_at",
    ).dropna(subset=["external_code", "listed"])
    newest_first = F.struct(
        F.col("updated_at").isNull(), -F.unix_micros("updated_at"), "listed"
    )
    latest_entries = entries.groupBy("external_code").agg(
        F.min(newest_first)["listed"].alias("listed")
    )
    old_id = F.col("district_id")
    new_id = F.col("listed")
    action = (
        F.when(old_id.isNull() & new_id.isNotNull(), "set")
        .when(old_id != new_id, "changed")
        .otherwise("kept")
    )
    return buildings.join(latest_entries, "external_code", "left").withColumns(
        {"district_id": F.coalesce(new_id, old_id), "action": action}
    )


def suggest_buildings(buildings: DataFrame, register: DataFrame) -> DataFrame:
    """Suggest the closest stored code within edit distance 2 for each unmatched register code.

    Digits must match exactly, since a different house number means a different building.
    """
    stored_codes = buildings.select(F.col("external_code").alias("building_code"))
    entries = (
        register.select(entity_code("building_name").alias("register_code"))
        .dropna()
        .distinct()
    )
    unmatched = materialize(
        entries.join(
            stored_codes, F.col("register_code") == F.col("building_code"), "left_anti"
        )
    )
    best_matches = (
        candidate_pairs(unmatched, stored_codes)
        .withColumn(
            "distance", F.levenshtein("register_code", "building_code", _MAX_EDITS)
        )
        .filter(F.col("distance") >= 0)
        .groupBy("register_code", "distance")
        .agg(F.min("building_code").alias("building_code"), F.count("*").alias("ties"))
        .groupBy("register_code")
        .agg(F.min(F.struct("distance", "building_code", "ties")).alias("best"))
    )
    return unmatched.join(best_matches, "register_code", "left").select(
        "register_code",
        "best.building_code",
        "best.distance",
        F.zeroifnull("best.ties").alias("ties"),
    )


def candidate_pairs(unmatched: DataFrame, stored: DataFrame) -> DataFrame:
    """Return candidate (`register_code`, `building_code`) pairs with equal digits, including all within two edits.

    Signatures act as blocking keys: codes pair up only if they share one, and if that block is skewed,
    only within four edits.
    """
    unmatched = _signatures(unmatched, "register_code", growth=1)
    stored = _signatures(stored, "building_code", growth=0)
    skewed_keys = materialize(
        stored.groupBy("signature").count().filter(F.col("count") > _CROWD)
    )
    # Catalyst underestimates the size of the exploded signatures, so the merge hint prevents a broadcast join.
    return (
        _split_skewed_signatures(unmatched, skewed_keys)
        .join(
            _split_skewed_signatures(stored, skewed_keys).hint("merge"),
            ["signature", "digits", "left_out"],
        )
        .select("register_code", "building_code")
        .distinct()
    )


def _split_skewed_signatures(
    signatures: DataFrame, skewed_keys: DataFrame
) -> DataFrame:
    """Explode skewed signatures into every variant of `left_out` with up to two characters deleted.

    Strings within edit distance 2 share at least one variant. Other signatures get an empty `left_out`.
    """
    variants = join_lookup(signatures, skewed_keys, "signature", "left").withColumns(
        {
            "left_out": F.when(F.col("count").isNull(), "").otherwise(
                F.col("left_out")
            ),
            "deleted_at": F.lit(1),
        }
    )
    for _ in range(_MAX_EDITS):
        variants = variants.withColumn(
            "deleted_at", F.explode(F.sequence("deleted_at", F.length("left_out") + 1))
        )
        variants = variants.withColumn(
            "left_out", F.overlay("left_out", F.lit(""), "deleted_at", 1)
        )
    return variants


def _signatures(codes: DataFrame, code: str, growth: int) -> DataFrame:
    """Hash each code with two of its segments omitted, for every pair of segments.

    Two edits affect at most two segments of a stored code and leave the rest intact. For a register code,
    the length change of those segments is unknown, so every change up to `growth` is tried. The number of
    signatures does not depend on the code's length.
    """
    variant_ranges = {
        "first": F.sequence(F.lit(0), F.lit(_SEGMENTS - 2)),
        "second": F.sequence(F.col("first") + 1, F.lit(_SEGMENTS - 1)),
        "first_growth": F.sequence(F.lit(-growth), F.lit(growth)),
        "second_growth": F.sequence(F.lit(-growth), F.lit(growth)),
    }
    variants = repartition_if_small(codes).withColumn(
        "digits", F.regexp_replace(code, "[^0-9]+", "")
    )
    for name, values in variant_ranges.items():
        variants = variants.withColumn(name, F.explode(values))
    first, second, first_growth, second_growth = map(F.col, variant_ranges)
    stored_length = F.length(code) - first_growth - second_growth

    def segment_start(segment: Column) -> Column:
        return (segment * stored_length / _SEGMENTS).cast("int")

    offsets = [
        F.lit(0),
        segment_start(first),
        segment_start(first + 1) + first_growth,
        segment_start(second) + first_growth,
        segment_start(second + 1) + first_growth + second_growth,
        F.length(code),
    ]
    substrings = (
        F.substr(code, start + 1, end - start) for start, end in pairwise(offsets)
    )
    prefix, first_text, middle, second_text, suffix = substrings
    # If the segments are adjacent, both edits may fall in one of them, so extract them as a single substring.
    merged_text = F.substr(code, offsets[1] + 1, offsets[4] - offsets[1])
    omitted_text = F.when(offsets[2] == offsets[3], merged_text).otherwise(
        F.concat(first_text, second_text)
    )
    signature = F.xxhash64(
        "digits", stored_length, first, second, prefix, middle, suffix
    )
    return variants.select(
        code, "digits", signature.alias("signature"), omitted_text.alias("left_out")
    )


def group_building_codes(
    buildings: DataFrame, itps: DataFrame, readings: DataFrame
) -> DataFrame:
    """Label each building code with the lowest code and size of its connected component, linked by shared ITP codes."""
    stored_pairs = (
        buildings.select("building_id", F.col("external_code").alias("building_code"))
        .join(
            itps.select("building_id", F.col("external_code").alias("itp_code")),
            "building_id",
            "left",
        )
        .drop("building_id")
    )
    all_pairs = stored_pairs.unionByName(readings.select("building_code", "itp_code"))
    pairs = materialize(
        all_pairs.filter(~F.col("building_code").isin(*PLACEHOLDERS)).distinct()
    )
    # Linking an ITP's buildings to its lowest building code gives the same components as linking all pairs.
    edges = pairs.filter(F.col("itp_code") != "")
    min_codes = edges.groupBy("itp_code").agg(F.min("building_code").alias("lowest"))
    roots = component_roots(
        join_lookup(edges, min_codes, "itp_code").select("building_code", "lowest")
    )
    group_sizes = roots.groupBy(F.col("root").alias("group_code")).agg(
        (F.count("*") + 1).alias("size")
    )
    return (
        pairs.select("building_code")
        .distinct()
        .join(roots.withColumnRenamed("node", "building_code"), "building_code", "left")
        .withColumn("group_code", F.coalesce("root", "building_code"))
        .transform(join_summary, group_sizes, "group_code", "left")
        .select(
            "building_code",
            "group_code",
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )
