"""Test that table writes are atomic and affect only the targeted days or loads."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support.builders import at, make_df
from tests.support.compare import assert_same_rows, collect_rows

SCHEMA = "load_id string, ts timestamp, value double"
FIRST, SECOND, THIRD = (date(2025, 4, day) for day in (1, 2, 3))


def rows(spark, *records):
    return make_df(
        spark,
        SCHEMA,
        [
            (load_id, at(f"2025-04-0{day} 23:30"), value)
            for load_id, day, value in records
        ],
    )


def values(df) -> list[float]:
    return sorted(value for (value,) in collect_rows(df, "value"))


def test_failed_write_leaves_table_unchanged_and_allows_retry(
    spark, warehouse, tmp_path
):
    table = warehouse.table("t", SCHEMA)
    table.append(rows(spark, ("a", 1, 1)))
    with pytest.raises(Exception, match="lost"):
        table.overwrite(
            table.read().withColumn("value", F.raise_error("lost").cast("double"))
        )
    # Simulate a crash mid-commit by writing files without the _SUCCESS marker.
    uncommitted_writer = rows(spark, ("a", 1, 3)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    uncommitted_writer.parquet(f"{table.path}/batch=00000003-append-0")
    assert values(table.read()) == [1]
    table.append(rows(spark, ("a", 1, 4)))
    assert values(table.read()) == [1, 4]
    assert [folder.rpartition("=0000000")[2] for folder in table.unused_folders()] == [
        "2-overwrite-0",
        "3-append-0",
    ]


def test_overwrite_replaces_history_and_preserves_earlier_snapshot(spark, warehouse):
    warehouse.history = {"t": rows(spark, ("a", 1, 1))}
    table = warehouse.table("t", SCHEMA)
    table.append(rows(spark, ("b", 1, 2)))
    snapshot_df = table.read()
    table.overwrite(rows(spark, ("c", 1, 3)))
    assert (values(snapshot_df), values(table.read())) == ([1, 2], [3])


def test_day_partitions_are_replaced_cleared_and_read_independently(
    spark, cluster_like, warehouse
):
    warehouse.history = {"t": rows(spark, ("a", 1, 1), ("a", 2, 2), ("a", 3, 3))}
    table = warehouse.day_table("t", SCHEMA, "ts")
    table.append(rows(spark, ("b", 1, 10), ("b", 2, 20), ("b", 3, 30)))
    table.replace_days(rows(spark, ("c", 1, 100)), [FIRST, SECOND])
    table.append(rows(spark, ("d", 1, 1000)))
    assert values(table.read()) == [3, 30, 100, 1000]
    assert values(table.read([SECOND, THIRD])) == [3, 30]
    assert values(table.read([])) == []
    assert all(f"={FIRST}/" in file for file in table.read([FIRST]).inputFiles())
    assert table.days_changed_since(1) == [FIRST, SECOND]

    table.compact()
    assert values(table.read()) == [3, 30, 100, 1000]
    assert len(table.read([FIRST]).inputFiles()) == 1
    active_folders = {
        file.rpartition("/batch=")[2].rpartition("/")[0]
        for file in table.read().inputFiles()
    }
    unused_folders = {
        folder.rpartition("/batch=")[2] for folder in table.unused_folders()
    }
    assert len(unused_folders) == 4 and not unused_folders & active_folders


def test_derived_table_recomputes_only_changed_days(spark, warehouse):
    source, target = (
        warehouse.day_table(name, SCHEMA, "ts") for name in ("source", "doubled")
    )
    processed_values = []

    def double_values(df):
        processed_values.append(values(df))
        return df.withColumn("value", 2 * F.col("value"))

    for write, records in [
        (source.append, [("a", 1, 1), ("a", 2, 2)]),
        (source.append, [("b", 2, 3)]),
        (source.append, []),
        (source.overwrite, [("c", 3, 4)]),
    ]:
        write(rows(spark, *records))
        target.refresh_from(source, double_values)
        assert values(target.read()) == [2 * value for value in values(source.read())]
    assert processed_values == [[1, 2], [2, 3], [4]]


def test_loads_are_replaced_cleared_and_read_independently(spark, warehouse):
    def make_load_ids_df(*load_ids):
        return make_df(spark, "load_id string", [(load_id,) for load_id in load_ids])

    warehouse.history = {
        "t": rows(spark, ("a", 1, 1), ("a", 1, 2), ("b", 1, 3), ("c", 1, 4))
    }
    table = warehouse.load_table("t", SCHEMA)
    table.replace_loads(
        rows(spark, ("a", 1, 10), ("d", 1, 20), ("e", 1, 30)),
        make_load_ids_df("a", "b", "d", "e"),
    )
    table.replace_loads(rows(spark, ("d", 1, 200)), "d")
    assert values(table.read()) == [4, 10, 30, 200]
    assert values(table.read(make_load_ids_df("a", "b", "c", "d"))) == [4, 10, 200]
    assert [values(table.read(load_id)) for load_id in "abcdz"] == [
        [10],
        [],
        [4],
        [200],
        [],
    ]
    assert not any(
        "00000001-replace-0/part" in file for file in table.read("d").inputFiles()
    )

    latest_versions_df = (
        table.loads().groupBy("load_id").agg(F.max("version"), F.max("as_of"))
    )
    table.compact()
    assert_same_rows(table.loads(), latest_versions_df)
    assert [values(table.read(load_id)) for load_id in "abcdz"] == [
        [10],
        [],
        [4],
        [200],
        [],
    ]
    assert all(
        "-overwrite-" in file
        for df in (table.read("d"), table.loads())
        for file in df.inputFiles()
    )
    assert len(table.unused_folders()) == 2
    table.replace_loads(rows(spark, ("a", 1, 1000)), ["a", "c"])
    assert values(table.read()) == [30, 200, 1000]
