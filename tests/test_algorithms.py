"""Tests comparing the distributed algorithms with brute-force references on skewed data and boundary cases."""

from collections import Counter, defaultdict
from datetime import timedelta
from math import ceil, floor
from random import Random
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from meterlake import schemas
from meterlake.operators import identity, series
from meterlake.operators.limits import clipped_statistics
from meterlake.plans.components import component_roots
from meterlake.plans.ordering import with_position, with_time_slice
from meterlake.queries import monitoring
from meterlake.sources.datasets import read_core
from tests.support.builders import at, make_df, write_dataset
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_sql,
)

pytestmark = pytest.mark.usefixtures("scalable_plans")


@pytest.fixture(scope="module")
def busy_data(tmp_path_factory):
    """Write a skewed dataset: one high-frequency meter with constant runs and gaps, and many single-reading meters."""
    rng, ts, value, series_rows = Random(5), at("2025-03-01"), 0.0, []
    for _ in range(4000):
        ts += timedelta(
            milliseconds=rng.randint(1, 300_000), hours=30 * (rng.random() < 0.002)
        )
        value = float(rng.randint(0, 3)) if rng.random() < 0.01 else value
        series_rows.append(("busy", ts, value))
    series_rows += [
        (f"m{index}", at("2025-03-03"), rng.lognormvariate(0, 2))
        for index in range(8000)
    ]
    # Each outlier masks the next, so sigma clipping cannot converge within its iteration limit.
    nested = [1.0] * 40 + [100.0**power for power in range(1, 14)]
    series_rows += [
        ("nested", at("2025-03-01") + timedelta(hours=hour), value)
        for hour, value in enumerate(nested)
    ]
    return write_dataset(
        tmp_path_factory.mktemp("busy"),
        measurements=[
            (str(index), *row, None) for index, row in enumerate(series_rows)
        ],
        meters=[
            (meter, f"i{meter[-3:]}", meter, "ПОКАЗАНИЯ", "m3")
            for meter in {row[0] for row in series_rows}
        ],
        itps=[(f"i{index:03d}", f"b{index}", str(index)) for index in range(1000)],
        buildings=[
            (f"b{index}", str(index), "D1" if index % 4 else None)
            for index in range(990)
        ],
    )


def test_skewed_meter_is_split_into_small_ordered_slices(spark, busy_data):
    readings_df = read_core(spark, busy_data).measurements.filter("meter_id = 'busy'")
    slices = collect_rows(
        with_time_slice(readings_df, "meter_id", rows_per_slice=50).orderBy("ts"),
        "slice",
    )
    assert slices == sorted(slices)
    assert max(Counter(slices).values()) < 300


@pytest.mark.parametrize("rows_per_slice", [1, 50])
def test_series_results_are_independent_of_slice_boundaries(
    spark, busy_data, rows_per_slice
):
    *_, meters_df, measurements_df = read_core(spark, busy_data)
    for actual_df, sql in [
        (
            series.reading_gaps(measurements_df, rows_per_slice),
            monitoring.READING_GAPS_SQL,
        ),
        (
            series.stuck_runs(measurements_df, rows_per_slice),
            monitoring.STUCK_METERS_SQL,
        ),
        (
            series.counter_increments(meters_df, measurements_df, rows_per_slice),
            monitoring.COUNTER_INCREMENTS_SQL,
        ),
    ]:
        assert run_sql(busy_data, sql).num_rows > 3
        assert_matches_sql(actual_df, busy_data, sql)


def test_clipping_keeps_value_at_threshold_regardless_of_magnitude(spark):
    # Given nine equal values and one outlier, the outlier is always exactly three standard deviations from the mean.
    rng = Random(8)
    samples = ([rng.random()] * 9 + [10 ** rng.uniform(7, 9)] for _ in range(300))
    rows = [
        (str(meter), value) for meter, values in enumerate(samples) for value in values
    ]
    limits_df = clipped_statistics(
        make_df(spark, "meter_id string, value double", rows).repartition(3)
    )
    assert set(collect_rows(limits_df, "kept", "dropped", "rounds")) == {(10, 0, 0)}


def test_clipping_stops_at_max_iterations(spark, busy_data):
    limits_df = clipped_statistics(read_core(spark, busy_data).measurements)
    assert collect_rows(
        limits_df.filter("meter_id = 'nested'"), "dropped", "rounds"
    ) == [(10, 10)]
    assert_matches_sql(limits_df, busy_data, monitoring.ROBUST_METER_LIMITS_SQL)


@pytest.mark.parametrize("dataset", ["busy_data", "odd_data"])
def test_approx_quantiles_are_within_rank_error_bound(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    reference_sql = """
        SELECT metric, ts::DATE, list(value ORDER BY value)
        FROM measurements JOIN meters USING (meter_id) WHERE isfinite(value) GROUP BY ALL
    """
    expected = {
        row[:2]: row[2] for row in collect_rows(run_sql(data_dir, reference_sql))
    }
    actual = collect_rows(monitoring.approx_value_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(expected.keys())
    for metric, day, count, min_value, *estimates, max_value in actual:
        values = expected[metric, day]
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for q, estimate in zip((0.01, 0.5, 0.99), estimates):
            min_rank = max(floor((q - 0.005) * count), 1)
            max_rank = min(ceil((q + 0.005) * count) + 1, count)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_positions_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).withColumn("group", F.when(F.col("id") < 100, "small"))
    expected = [
        (id_, "small", 100 - id_) if id_ < 100 else (id_, None, 900 - id_)
        for id_ in range(900)
    ]
    assert_same_rows(with_position(df, "group", [F.desc("id")]), expected)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    nodes = rng.sample(range(1000), 1000)
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        *((nodes[400], node) for node in nodes[400:600]),
    ]
    edges += [tuple(rng.choices(nodes[600:], k=2)) for _ in range(250)]
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        component_roots(make_df(spark, "one int, other int", edges)), expected
    )


def reference_edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


def test_candidate_pairs_are_bounded_for_codes_with_long_common_prefix(spark):
    rng = Random(6)
    codes = [
        (
            "УЛИЦА_С_ОЧЕНЬ_ДЛИННЫМ_НАЗВАНИЕМ_"
            + "".join(rng.choices(ascii_uppercase, k=6)),
        )
        for _ in range(1000)
    ]
    register_df = make_df(spark, "register_code string", codes[:300])
    buildings_df = make_df(spark, "building_code string", codes[300:])
    assert (
        identity.candidate_pairs(register_df, buildings_df).count()
        <= register_df.count() * identity._CROWD
    )


@pytest.mark.parametrize("crowd", [0, 1000], ids=["all split", "none split"])
def test_signature_blocking_finds_all_matches_within_two_edits(
    spark, monkeypatch, crowd
):
    monkeypatch.setattr(identity, "_CROWD", crowd)
    rng, alphabet = Random(4), "AБ_1\U00020000"

    def add_typos(code: str) -> str:
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(code))
            code = (
                code[:position]
                + rng.choice(["", *alphabet])
                + code[position + rng.randint(0, 1) :]
            )
        return code

    building_codes = sorted(
        {
            "".join(rng.choices(alphabet, k=length))
            for length in [*range(16), 23, 24, 25, 61] * 5
        }
    )
    register_codes = {add_typos(code) for code in building_codes for _ in range(6)} - {
        "",
        *building_codes,
    }
    expected = []
    for code in register_codes:
        by_distance = defaultdict(list)
        for candidate in building_codes:
            if abs(len(candidate) - len(code)) <= 2 and candidate.count(
                "1"
            ) == code.count("1"):
                by_distance[reference_edit_distance(code, candidate)].append(candidate)
        best = min(by_distance, default=3)
        expected.append(
            (code, min(by_distance[best]), best, len(by_distance[best]))
            if best <= 2
            else (code, None, None, 0)
        )
    buildings_df = make_df(
        spark, schemas.BUILDINGS, [(code, code, None) for code in building_codes]
    )
    register_df = make_df(
        spark,
        schemas.DISTRICT_REGISTER,
        [(code, "D1", None) for code in register_codes],
    )
    assert_same_rows(identity.suggest_buildings(buildings_df, register_df), expected)
