"""Regression tests for the sheet parsing vocabularies, duplicated here to catch accidentally removed entries."""

from meterlake.functions import vocabulary
from meterlake.operators import parsing


def to_spelling_sets(spellings_by_name: dict[str, str]) -> dict[str, set[str]]:
    return {
        name: set(spellings.split()) for name, spellings in spellings_by_name.items()
    }


def test_unit_aliases():
    assert to_spelling_sets(vocabulary.UNIT_ALIASES) == {
        "м3": {
            "м3",
            "м³",
            "м^3",
            "m3",
            "m^3",
            "m³",
            "кубм",
            "куб.м",
            "куб.м.",
            "кубометр",
            "кубометры",
            "кубметр",
        },
        "м3ч": {
            "м3/ч",
            "м³/ч",
            "м^3/ч",
            "м3ч",
            "м3час",
            "м3/час",
            "m3/h",
            "m^3/h",
            "m³/h",
            "m3h",
            "кубм/ч",
            "куб.м/ч",
        },
        "л/с": {"л/с", "л/c", "л-с", "лсек", "л/сек", "l/s", "lps"},
        "C": {
            "c",
            "degc",
            "°c",
            "°с",
            "цел",
            "цельсий",
            "цельсия",
            "градусц",
            "градусыц",
        },
        "час": {"ч", "час", "часы", "h", "hr", "hrs", "hour", "hours"},
        "Гкал": {"гкал", "гигакал", "гигакалория", "gcal"},
        "кВт·ч": {
            "квтч",
            "квт*ч",
            "квт·ч",
            "квт-ч",
            "kwh",
            "квтчас",
            "квтчч",
            "квтчасы",
        },
    }


def test_canonical_metric_labels_and_units():
    labels_by_metric = to_spelling_sets(vocabulary.CANONICAL_LABELS)
    assert {
        metric: (vocabulary.CANONICAL_UNITS[metric], labels)
        for metric, labels in labels_by_metric.items()
    } == {
        "T1": ("C", {"t1", "t1подачи", "температураподачи", "tподачи"}),
        "T2": ("C", {"t2", "t2обратки", "температураобратки"}),
        "flow_supply": ("м3ч", {"flowsupply", "расходподачи", "g1"}),
        "flow_return": ("м3ч", {"flowreturn", "расходобратки", "g2"}),
        "consumption_period": ("м3", {"consumptionperiod", "объемзапериод"}),
        "consumption_cumulative": (
            "м3",
            {"consumptioncumulative", "накопленныйрасход", "показания"},
        ),
        "pump_runtime_hours": (
            "час",
            {"pumpruntimehours", "наработканасоса", "часыработынасоса"},
        ),
    }
    assert set(vocabulary.NON_NEGATIVE) == labels_by_metric.keys() - {"T1", "T2"}


def test_balance_metric_fragments_and_order():
    assert list(vocabulary.METRIC_FRAGMENTS.items()) == [
        ("SUPPLY", ("подач", "supply")),
        ("RETURN", ("обрат", "return")),
        ("CONSUMPTION", ("расход", "consumption", "за период", "потреблен")),
        ("T1", ("t1", "т1")),
        ("T2", ("t2", "т2")),
        ("PUMP_RUNTIME_HOURS", ("pump", "насос", "runtime")),
    ]


def test_header_keywords_and_order():
    assert {
        role: " ".join(keywords) for role, keywords in parsing.ROLE_KEYWORDS.items()
    } == {
        "ts": "ts timestamp time дата время date",
        "building": "building дом здание",
        "itp": "itp итп",
        "meter": "meter счетчик",
        "metric": "metric метрика тип параметр",
        "value": "value значение потребление показания",
        "unit": "unit ед u",
    }


def test_missing_value_markers():
    single_token_markers = "#N/A #NA -1.#IND -1.#QNAN -NaN -nan 1.#IND 1.#QNAN <NA> N/A NA NULL NaN None n/a nan null"
    assert set(parsing.MISSING_MARKERS) == {
        "",
        "#N/A N/A",
        *single_token_markers.split(),
    }
