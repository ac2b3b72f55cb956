"""Metric and unit name normalization, and valid value ranges per metric.

There are two metric vocabularies. The *balance* vocabulary (SUPPLY, RETURN, ...) is matched by substring and
stored by the parse step. The *canonical* vocabulary (flow_supply, ...) is matched exactly and determines the unit.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.text import contains_any, strip

# Label substrings that identify each balance metric; the first match wins.
METRIC_FRAGMENTS = {
    "SUPPLY": ("подач", "supply"),
    "RETURN": ("обрат", "return"),
    "CONSUMPTION": ("расход", "consumption", "за период", "потреблен"),
    "T1": ("t1", "т1"),
    "T2": ("t2", "т2"),
    "PUMP_RUNTIME_HOURS": ("pump", "насос", "runtime"),
}

# Labels for each canonical metric, in lowercase without spaces or punctuation.
CANONICAL_LABELS = {
    "T1": "t1 t1подачи температураподачи tподачи",
    "T2": "t2 t2обратки температураобратки",
    "flow_supply": "flowsupply расходподачи g1",
    "flow_return": "flowreturn расходобратки g2",
    "consumption_period": "consumptionperiod объемзапериод",
    "consumption_cumulative": "consumptioncumulative накопленныйрасход показания",
    "pump_runtime_hours": "pumpruntimehours наработканасоса часыработынасоса",
}

# The unit in which each canonical metric is reported.
CANONICAL_UNITS = {
    "T1": "C",
    "T2": "C",
    "flow_supply": "м3ч",
    "flow_return": "м3ч",
    "consumption_period": "м3",
    "consumption_cumulative": "м3",
    "pump_runtime_hours": "час",
}

# Aliases for each canonical unit, in lowercase without spaces. The homoglyphs are intentional:
# 'л/с' and '°с' each occur once with a Cyrillic and once with a Latin last letter.
UNIT_ALIASES = {
    "м3": "м3 м³ м^3 m3 m^3 m³ кубм куб.м куб.м. кубометр кубометры кубметр",
    "м3ч": "м3/ч м³/ч м^3/ч м3ч м3час м3/час m3/h m^3/h m³/h m3h кубм/ч куб.м/ч",
    "л/с": "л/с л/c л-с лсек л/сек l/s lps",
    "C": "c degc °c °с цел цельсий цельсия градусц градусыц",
    "час": "ч час часы h hr hrs hour hours",
    "Гкал": "гкал гигакал гигакалория gcal",
    "кВт·ч": "квтч квт*ч квт·ч квт-ч kwh квтчас квтчч квтчасы",
}

# Maps each balance metric to its canonical equivalent.
EQUIVALENT_METRICS = {
    "SUPPLY": "flow_supply",
    "RETURN": "flow_return",
    "CONSUMPTION": "consumption_period",
    "T1": "T1",
    "T2": "T2",
    "PUMP_RUNTIME_HOURS": "pump_runtime_hours",
}

TEMPERATURES = ("T1", "T2")
FLOWS = ("flow_supply", "flow_return")
NON_NEGATIVE = (
    *FLOWS,
    "consumption_period",
    "consumption_cumulative",
    "pump_runtime_hours",
)
CUMULATIVE_METRICS = (
    "ПОКАЗАНИЯ",
    "PUMP_RUNTIME_HOURS",
    "consumption_cumulative",
    "pump_runtime_hours",
)

# Physically plausible temperature range, in degrees Celsius.
PLAUSIBLE_TEMPERATURE = (-50.0, 200.0)


def look_up(key: Column, mapping: Mapping[str, str]) -> Column:
    """Look up a key in a small map literal. Return null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def _lookup_canonical_name(key: Column, aliases_by_name: Mapping[str, str]) -> Column:
    return look_up(
        key,
        {
            alias: name
            for name, aliases in aliases_by_name.items()
            for alias in aliases.split()
        },
    )


def balance_metric(
    label: Column | str, rules: Mapping[str, Sequence[str]] = METRIC_FRAGMENTS
) -> Column:
    """Map a free-text label to a balance metric. Unmatched labels become upper snake case; blanks become null."""
    text = F.lower(strip(label))
    metric = F.when(text.isNull() | (text == ""), None)
    for name, substrings in rules.items():
        metric = metric.when(contains_any(text, substrings), name)
    return metric.otherwise(F.upper(F.regexp_replace(text, r"\p{IsWhite_Space}+", "_")))


def canonical_metric(label: Column | str) -> Column:
    """Map a label to its canonical metric. Return null for unknown labels."""
    return _lookup_canonical_name(
        F.translate(F.lower(strip(label)), "ё _-.", "е"), CANONICAL_LABELS
    )


def canonical_unit(text: Column | str) -> Column:
    """Map a unit to its canonical name. Unknown units are only trimmed, and null becomes an empty string."""
    canonical_name = _lookup_canonical_name(
        F.translate(F.lower(strip(text)), " \t", ""), UNIT_ALIASES
    )
    return F.coalesce(canonical_name, strip(text), F.lit(""))


def is_plausible(metric: Column, value: Column) -> Column:
    """Check whether a value is physically possible for its metric. The result is never null."""
    return (
        F.when(value.isNull(), False)
        .when(metric.isin(*TEMPERATURES), value.between(*PLAUSIBLE_TEMPERATURE))
        .when(metric.isin(*NON_NEGATIVE), ~F.isnan(value) & (value >= 0))
        .otherwise(True)
    )
