"""Capture physical plans from Spark's event log for all actions, including those a job triggers internally."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}


@contextmanager
def recorded_plans(
    spark: SparkSession, folder: Path
) -> Iterator[Callable[[], list[dict]]]:
    """Log a running session's events within the context and yield a function that returns all plan nodes."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "plans",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        context.hadoopConfiguration(),
    )

    def get_plan_nodes() -> list[dict]:
        context.listenerBus().waitUntilEmpty(120_000)
        with next(folder.glob("plans*")).open(encoding="utf-8") as log:
            plans = [
                json.loads(line)["sparkPlanInfo"]
                for line in log
                if '"sparkPlanInfo"' in line
            ]
        return [node for plan in plans for node in _iter_plan_nodes(plan)]

    listener.start()
    context.addSparkListener(listener)
    try:
        yield get_plan_nodes
    finally:
        context.removeSparkListener(listener)
        listener.stop()


def assert_scalable(nodes: list[dict]) -> None:
    """Assert there are no Cartesian or nested loop joins, row-at-a-time Python UDFs or single-partition windows."""
    for node in nodes:
        assert node["nodeName"] not in UNSCALABLE_OPERATORS
        if node["nodeName"] == "Window":
            shuffle = next(
                (
                    child["simpleString"]
                    for child in _iter_plan_nodes(node)
                    if child["nodeName"] == "Exchange"
                ),
                "",
            )
            assert "SinglePartition" not in shuffle


def _iter_plan_nodes(node: dict) -> Iterator[dict]:
    yield node
    for child in node["children"]:
        yield from _iter_plan_nodes(child)
