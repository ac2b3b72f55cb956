"""Tests for counting by key with a bounded number of distinct keys per task."""

import re

import pytest
from pyspark.sql import functions as F

from meterlake.operators.quality import run_unique_check
from meterlake.plans import counting
from tests.support.compare import assert_same_rows, collect_rows


@pytest.fixture
def skewed_keys(spark, monkeypatch):
    """Return 20,000 rows: 6,000 with one hot key, 4,000 with a null key, 500 duplicate pairs and 9,000 unique keys."""
    monkeypatch.setattr(counting, "KEYS_PER_TASK", 1000)
    key_expr = "CASE WHEN id < 6000 THEN -1 WHEN id < 10000 THEN NULL WHEN id < 11000 THEN id DIV 2 ELSE id END"
    return spark.range(20_000, numPartitions=2).selectExpr(f"string({key_expr}) AS key")


def test_counts_are_exact_for_frequent_rare_and_null_keys(skewed_keys):
    assert_same_rows(
        counting.count_by(skewed_keys, ["key"]),
        collect_rows(skewed_keys.groupBy("key").count()),
    )


def test_count_by_respects_keys_per_task_limit(skewed_keys):
    partition_counts = (
        counting.count_by(skewed_keys, ["key"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(key_count for _, key_count in partition_counts.collect()) <= 1000


def test_unique_check_repartitions_rare_keys_before_aggregating(
    skewed_keys, scalable_plans
):
    result = run_unique_check(skewed_keys, "unique_key", ["key"], by=())
    assert_same_rows(result.select("evaluated", "unexpected"), [(20_000, 11_000)])
    plan_lines = [node["simpleString"] for node in scalable_plans()]
    assert any(
        re.match(r"Exchange hashpartitioning\(key#\d+, 20\), REPARTITION_BY_NUM", line)
        for line in plan_lines
    )
