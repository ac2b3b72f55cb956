"""Load the core model from a stream of files or parsed readings."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterlake.jobs.etl import ALL_STEPS, RunOptions, run_etl
from meterlake.jobs.loading import CoreLoad
from meterlake.operators import gating
from meterlake.operators.loading import BY_DELIVERY_TIME
from meterlake.plans.scratch import materialize
from meterlake.sources.files import DropFolder, is_delivery
from meterlake.sources.tables import with_inserted_at
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.batches import is_batch_committed, start_stream


class FileStream:
    """Runs the ETL job on files as they arrive, deduplicating readings by keeping the earliest delivery.

    The job is resumable and idempotent, so replayed micro-batches need no special handling.
    """

    def __init__(self, warehouse: Warehouse, options: RunOptions = ALL_STEPS):
        warehouse.check_setting("meter_key", options.meter_key)
        self.warehouse = warehouse
        self.options = replace(options, arrival=BY_DELIVERY_TIME)

    def start(
        self, files: DropFolder | DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over a drop folder or a stream of `file_path`, `modified_at` and `content`."""
        is_folder = isinstance(files, DropFolder)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            deliveries = batch_df.filter(is_delivery(self.options.undated))
            source = (
                files.narrowed_to(materialize(deliveries)) if is_folder else deliveries
            )
            run_etl(self.warehouse, source, self.options)

        return start_stream(
            self.warehouse,
            "files",
            files.stream() if is_folder else files,
            process_batch,
            trigger_interval,
        )


class ReadingStream:
    """Loads parsed readings, deduplicated by meter and timestamp. Invalid rows are quarantined individually."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.quarantine = warehouse.quarantined_rows

    def start(
        self, readings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over staged readings."""
        return start_stream(
            self.warehouse, "readings", readings, self.take, trigger_interval
        )

    def take(self, readings: DataFrame, batch_id: int) -> None:
        """Load one micro-batch. Deduplication against stored measurements also makes replays idempotent."""
        if not is_batch_committed(self.quarantine, batch_id):
            self.quarantine.append(
                with_inserted_at(
                    gating.with_row_quality(
                        readings.filter(gating.has_missing_required())
                    )
                ),
                batch_id,
            )
        CoreLoad(
            self.warehouse, readings.filter(~gating.has_missing_required())
        ).add_measurements()
