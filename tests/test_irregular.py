"""Tests for partitioning the rows of many irregular sheets across tasks."""

from pyspark.sql import functions as F

from meterlake.operators import irregular


def test_partition_size_stays_bounded_with_many_sheets(spark, monkeypatch):
    monkeypatch.setattr(irregular, "ROWS_PER_TASK", 200)
    header_expr = "array('date', 'value')"
    reading_expr = "array(IF(id % 10 = 1, '2025-04-01', NULL), string(id))"
    rows_df = spark.range(4000, numPartitions=2).selectExpr(
        "concat(id DIV 10, '.xlsx') AS file_path",
        "'report.xlsx' AS file_name",
        "1 AS sheet",
        "'Sheet 1' AS sheet_name",
        "int(id % 10 + 1) AS sheet_row",
        f"IF(id % 10 = 0, {header_expr}, {reading_expr}) AS cells",
    )
    classified_df = irregular.classify_rows(rows_df).withColumn(
        "task", F.spark_partition_id()
    )
    partition_counts = (
        classified_df.groupBy("task")
        .agg(F.count("*"), F.count_if(F.isnull("skipped")))
        .collect()
    )
    assert max(row_count for _, row_count, _ in partition_counts) <= 400
    assert sum(reading_count for _, _, reading_count in partition_counts) == 3600
