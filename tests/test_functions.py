"""Example-based and property-based tests for column functions."""

from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterlake.functions import clock, vocabulary
from meterlake.functions.ids import stable_id
from meterlake.functions.numbers import parse_number
from meterlake.functions.text import entity_code, meter_code
from meterlake.functions.timestamps import parse_timestamp
from tests.support import row_by_row
from tests.support.builders import at, make_df
from tests.support.compare import assert_same_rows, collect_rows

hypothesis_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def assert_column_mapping(spark, column_fn, expected: dict):
    input_df = make_df(spark, "text string", [(text,) for text in expected])
    assert_same_rows(input_df.select("text", column_fn("text")), list(expected.items()))


def test_parse_number(spark):
    valid = {
        " 12,5\xa0": 12.5,
        "1,234": 1.234,
        "1_000": 1000,
        "1E3": 1000,
        ".5": 0.5,
        "7.": 7,
        "-1_0.2_5e-1": -1.025,
    }
    non_finite = {
        "-NaN": nan,
        "+Infinity": inf,
        "-INF": -inf,
        "1e999": inf,
        "1" * 5000: inf,
    }
    invalid = [
        "1 234,5",
        "1,234.5",
        "1d",
        "1f",
        "0x1p3",
        "1__0",
        "_1",
        "1_.5",
        "１２",
        ".",
        "e3",
        "-",
        "",
        None,
    ]
    assert_column_mapping(
        spark, parse_number, valid | non_finite | dict.fromkeys(invalid)
    )


def test_parse_timestamp(spark, cluster_like):
    valid = {
        "2025-04-01T10:00:00Z": "2025-04-01 10:00",
        "2025-04-01 10:00+03:00": "2025-04-01 07:00",
        "2025-04-01T10:00:00.000001-18:00": "2025-04-02 04:00:00.000001",
        "2025-04-01 10:00:00\n": "2025-04-01 10:00",
        "20240229": "2024-02-29",
        "01.04.2025": "2025-01-04",
        "13.04.2025": "2025-04-13",
        "4/9/2025 7:05": "2025-04-09 07:05",
        "1500-01-01": "1500-01-01",
        "0001-01-01T03:00+03:00": "0001-01-01",
        "9999-12-31 23:59:59.999999": "9999-12-31 23:59:59.999999",
    }
    invalid = [
        *(
            "31.02.2025",
            "13.13.2025",
            "0.1.2025",
            "20250229",
            "0000-01-01",
            "2025-04-01 24:00",
            "2025-04-01 10:00:60",
        ),
        *(
            "2025-04-01 10:00+18:01",
            "2025-04-01 10:00+03:60",
            "2025-04-01Z",
            "2025-4-1",
            "2025-04-01 10:00:00.1234567",
        ),
        *("0001-01-01T02:59:59.999999+03:00", "9999-12-31 23:00-01:00"),
        *("1.4/2025", "1.4.25", "10:30", "45760", "2025", "today", "", None),
    ]
    assert_column_mapping(
        spark,
        parse_timestamp,
        {text: at(expected) for text, expected in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_local_day_first_timestamps_use_earlier_offset_at_zone_transitions(spark):
    expected = {
        "01.04.2025": at("2025-03-31 21:00"),
        "01/04/2025": at("2025-01-03 21:00"),
        "04.13.2025": None,
        "2025-04-01T10:00Z": at("2025-04-01 10:00"),
        "2014-10-26 01:30:00": at("2014-10-25 21:30"),
        "27.03.2011 2:30": at("2011-03-26 23:30"),
    }
    assert_column_mapping(
        spark,
        lambda text: parse_timestamp(text, "Europe/Moscow", day_first=True),
        expected,
    )


def test_normalizes_entity_and_meter_codes(spark):
    building_codes = {
        " Дом №5 ": "ДОМ_NO5",
        "ИТП-1/а.": "ИТП_1_А_",
        "ＡＢ１": "AB1",
        "a _b": "A__B",
        "---": "_",
    }
    assert_column_mapping(
        spark,
        entity_code,
        building_codes | {"Straße": "STRASSE", "й": "Й", "\xa0\t": None, None: None},
    )
    assert_column_mapping(
        spark,
        meter_code,
        {"S-1": "s_1", "Б/Н": "б_н", "null": "null", "я" * 3000: "я" * 3000, "": None},
    )


def test_balance_metric_respects_rule_precedence(spark):
    expected = {
        "Температура подачи": "SUPPLY",
        "Расход обратки": "RETURN",
        "Накопленный расход": "CONSUMPTION",
        "Т2": "T2",
        "Наработка насоса": "PUMP_RUNTIME_HOURS",
        " water\xa0 level ": "WATER_LEVEL",
        " ": None,
    }
    assert_column_mapping(spark, vocabulary.balance_metric, expected)


def test_maps_units_and_metrics_to_canonical_names(spark):
    units = {
        "куб. м": "м3",
        "M3/H": "м3ч",
        "°С": "C",
        "kWh": "кВт·ч",
        " Bar ": "Bar",
        None: "",
    }
    assert_column_mapping(
        spark,
        vocabulary.canonical_unit,
        units | {name: name for name in vocabulary.UNIT_ALIASES},
    )
    metrics = {
        "G1": "flow_supply",
        "Объём за период": "consumption_period",
        "T1 подачи": "T1",
        "Т1": None,
    }
    assert_column_mapping(
        spark,
        vocabulary.canonical_metric,
        metrics | {name: name for name in vocabulary.CANONICAL_LABELS},
    )


def test_maps_months_to_seasons(spark):
    seasons = (
        ["winter"] * 2 + ["spring"] * 3 + ["summer"] * 3 + ["autumn"] * 3 + ["winter"]
    )
    expected = {
        f"2025-{month:02d}-15": season for month, season in enumerate(seasons, 1)
    }
    assert_column_mapping(spark, lambda text: clock.season(F.to_date(text)), expected)


def test_stable_id_distinguishes_keys_with_same_concatenation(spark):
    keys_df = make_df(
        spark,
        "a string, b string",
        [("a", "bc"), ("ab", "c"), ("a:1", "b"), ("a", "1:b"), ("", "abc")],
    )
    assert len(set(collect_rows(keys_df.select(stable_id("meter", "a", "b"))))) == 5


@pytest.mark.parametrize(
    "function, model, texts",
    [
        (parse_number, row_by_row.number, st.text("0012_.,eE+- d", max_size=6)),
        (
            entity_code,
            lambda text: row_by_row.name_to_code(text).upper() or None,
            st.text("aßЯё№ﬂ½１_-. \xa0\u0306😀\n"),
        ),
        (
            parse_timestamp,
            row_by_row.instant,
            st.from_regex(
                r"(2024-[01][0-3]-[0-3][019]|[0-3]?[1-3][./][01]?[2-4][./]2024)"
                r"([T ][0-2]?[34]:[056]0(:[056]0(\.5)?)?(Z|[+-][01][89]:[03]0)?)?",
                fullmatch=True,
            ),
        ),
    ],
    ids=["numbers", "codes", "timestamps"],
)
@hypothesis_settings
@given(data=st.data())
def test_column_functions_match_python_reference_on_generated_text(
    spark, function, model, texts, data
):
    samples = data.draw(st.lists(texts, min_size=40, max_size=80))
    assert_column_mapping(spark, function, {text: model(text) for text in samples})
