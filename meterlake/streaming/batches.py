"""Helpers for writing micro-batches to warehouse tables exactly once.

Arbitrarily late readings are accepted, so there is no watermark, and unbounded state is kept in the tables
rather than in the state store. Spark replays a micro-batch after a failure; to detect replays, each table
records the last micro-batch ID in the same commit as its rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.plans.scratch import scratch_scope
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import Warehouse


def start_stream(
    warehouse: Warehouse,
    checkpoint_name: str,
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `batch_handler` with each micro-batch and its ID, resuming from the named checkpoint.

    With a `trigger_interval` such as '5 minutes', the query keeps running. Otherwise it processes all
    available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(batch_df, batch_id)

    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/checkpoints/{checkpoint_name}")
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .start()
    )


def is_batch_committed(table: Table, batch_id: int) -> bool:
    """Return whether the micro-batch has already been committed to the table."""
    last_batch_id = table.as_of()
    return last_batch_id is not None and last_batch_id >= batch_id
