"""Test the physical plan properties required to scale on a cluster."""

import os
import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterlake.jobs.loading import CoreLoad
from meterlake.operators.balances import hourly_balance
from meterlake.plans.joins import join_lookup, join_summary
from meterlake.plans.scratch import materialize, scratch_scope, shared_folder
from meterlake.queries import monitoring, parsing
from meterlake.sources import sheets
from meterlake.sources.database import configured_url
from meterlake.sources.datasets import read_core, read_table
from meterlake.sources.files import FileArchive, discover
from meterlake.sources.warehouse import create_warehouse_from_dataset

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.shuffle.partitions": "64",
}


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def get_final_plan(df) -> str:
    df.toArrow()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_hourly_balance_at_scale_shuffles_facts_twice_and_uses_skew_join(
    spark, configure, small_data
):
    configure(SKEW_JOIN_CONF)
    core = read_core(spark, small_data)
    meter_id = F.when(F.col("id") % 3 == 0, "hot").otherwise(
        (F.col("id") % 5000).cast("string")
    )
    facts_df = (
        spark.range(150_000)
        .select(meter_id, F.timestamp_seconds("id"), F.sin("id"))
        .toDF("meter_id", "ts", "value")
    )
    plan = get_final_plan(hourly_balance(core._replace(measurements=facts_df)))
    assert "SortMergeJoin(skew=true)" in plan
    assert plan.partition("Range (")[0].count("Exchange hashpartitioning") == 2


def test_parsing_and_csv_decoding_use_no_python_udfs(spark, cluster_like, medium_data):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_final_plan(parsing.parse_readings(spark, medium_data)),
    )
    blocks_df = sheets.decode_csv(discover(read_table(spark, medium_data, "raw_files")))
    assert not re.search("Python|Arrow", get_final_plan(blocks_df))


def test_reading_gaps_reuses_exchange_for_sliced_readings(spark, small_data):
    assert re.search(
        r"ReusedExchange.*slice",
        get_final_plan(monitoring.reading_gaps(spark, small_data)),
    )


def test_day_and_load_filters_are_pushed_down(spark, small_data):
    warehouse = create_warehouse_from_dataset(
        spark, small_data, "measurements", "parsed_readings"
    )
    day = date(2025, 3, 30)
    archive = FileArchive(read_table(spark, small_data, "raw_files"))
    assert "GreaterThanOrEqual(ts,2025-03-" in get_final_plan(
        warehouse.measurements.read([day])
    )
    assert "GreaterThanOrEqual(file_path,raw/2025-03-30/)" in get_final_plan(
        archive.on_days([day]).files()
    )
    assert "EqualTo(load_id,x)" in get_final_plan(warehouse.staged.read("x"))


def test_archive_lookup_pushes_down_file_path_range(spark, small_data):
    files_df = read_table(spark, small_data, "raw_files")
    requested_df = files_df.select(F.max("file_path").alias("file_path"))
    assert "GreaterThanOrEqual(file_path," in get_final_plan(
        FileArchive(files_df).files(requested_df)
    )


def test_load_and_report_scan_readings_twice(spark, warehouse, small_data):
    readings_df = read_table(spark, small_data, "parsed_readings")
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    report = (
        CoreLoad(
            warehouse, readings_df.mapInArrow(count_scanned_rows, readings_df.schema)
        )
        .add_measurements()
        .report()
        .toArrow()
    )
    assert (
        rows_scanned.value
        == 2 * sum(report["row_count"].to_pylist())
        == 2 * readings_df.count()
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark, configure):
    configure(SKEW_JOIN_CONF)
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    skewed_df = spark.range(150_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    joined_df = join_lookup(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "SortMergeJoin(skew=true)" in get_final_plan(
        joined_df.groupBy("key").agg(F.max(F.col("value") % F.col("count")))
    )


def test_summary_broadcast_depends_on_aggregated_size_not_input_size(
    spark, configure, medium_data
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = read_table(spark, medium_data, "measurements")
    join_keys = ("meter_id", "measurement_id")
    small_summary_plan, large_summary_plan = (
        get_final_plan(join_summary(df, df.groupBy(key).count(), key))
        for key in join_keys
    )
    assert (
        "BroadcastHashJoin" in small_summary_plan
        and "hashpartitioning" not in small_summary_plan
    )
    assert "Broadcast" not in large_summary_plan


def test_scratch_scope_removes_only_files_created_in_scope(spark):
    existing_df = materialize(spark.range(3))
    entries_before = set(os.listdir(shared_folder(spark)))
    with scratch_scope(spark):
        assert materialize(existing_df).count() == 3
    assert (
        set(os.listdir(shared_folder(spark))) == entries_before
        and existing_df.count() == 3
    )


@pytest.mark.parametrize("needs_setting", [shared_folder, configured_url])
def test_missing_cluster_config_raises_instead_of_using_local_default(needs_setting):
    spark_context = SimpleNamespace(
        master="spark://example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="every executor"):
        needs_setting(SimpleNamespace(sparkContext=spark_context, conf={}))
