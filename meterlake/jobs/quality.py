"""Data quality jobs: quarantine invalid readings and persist quality suite results."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import gating, quality
from meterlake.plans.scratch import materialize
from meterlake.sources.load_table import LoadSelection, LoadTable, filter_by_loads
from meterlake.sources.tables import with_inserted_at
from meterlake.sources.warehouse import Warehouse

RESULTS_SCHEMA = (
    "load_id string, check_name string, evaluated bigint, unexpected bigint, observed_min double, "
    "success boolean"
)
SAMPLES_SCHEMA = (
    "load_id string, check_name string, row_num int, ts timestamp, meter_code string, metric string, "
    "value double, unexpected bigint"
)
COLUMN_COMPARISON_SCHEMA = (
    "position int, expected string, found string, matches boolean"
)


def quarantine_loads(warehouse: Warehouse, readings: DataFrame) -> DataFrame:
    """Write accepted loads, quarantine all rows of rejected loads, and return the validation result for each load."""
    load_results = materialize(gating.validate_loads(readings))
    _write_accepted_and_quarantined(
        warehouse, gating.with_load_quality(readings, load_results), load_results
    )
    return load_results


def quarantine_invalid_rows(warehouse: Warehouse, readings: DataFrame) -> None:
    """Quarantine only invalid or implausible rows, and write the rest to the accepted table."""
    _write_accepted_and_quarantined(
        warehouse,
        gating.with_row_quality(readings),
        materialize(readings.select("load_id").distinct()),
    )


def _write_accepted_and_quarantined(
    warehouse: Warehouse, flagged_readings: DataFrame, loads: DataFrame
) -> None:
    # Replace every load in both tables so a row whose quality flag changed is removed from its previous table.
    for table, quality_flag in (
        (warehouse.accepted, "ok"),
        (warehouse.quarantine, "bad"),
    ):
        table.replace_loads(
            with_inserted_at(flagged_readings.filter(F.col("quality") == quality_flag)),
            loads,
        )


class QualityRun:
    """A named run of the quality suite, persisted in its `results`, `samples` and `columns` tables."""

    def __init__(self, warehouse: Warehouse, name: str):
        if not re.fullmatch(r"[^\W_][\w.-]*", name):
            raise ValueError(
                f"A run name holds only letters, digits, '_', '.' and '-': {name!r}"
            )
        self.results = warehouse.table(f"quality/runs/{name}/results", RESULTS_SCHEMA)
        self.samples = warehouse.table(f"quality/runs/{name}/samples", SAMPLES_SCHEMA)
        self.columns = warehouse.table(
            f"quality/runs/{name}/columns", COLUMN_COMPARISON_SCHEMA
        )

    def check(
        self, readings: DataFrame, load_id: LoadSelection | None = None
    ) -> "QualityRun":
        """Run row and column checks on the selected loads (all by default), overwriting this run's previous output."""
        selected_readings = filter_by_loads(readings, load_id)
        self.columns.overwrite(quality.compare_columns(readings))
        return self._store(quality.run_suite(selected_readings), selected_readings)

    def check_table(
        self, table: LoadTable, load_id: LoadSelection | None = None
    ) -> "QualityRun":
        """Like `check`, but for a stored table. The column check uses the file schema and adds one result per load."""
        readings = table.read(load_id)
        self.columns.overwrite(quality.compare_columns(table.as_stored()))
        return self._store(
            quality.with_column_check(quality.run_suite(readings), self.columns.read()),
            readings,
        )

    def _store(self, results: DataFrame, readings: DataFrame) -> "QualityRun":
        self.results.overwrite(results)
        results = self.results.read()
        failed_load_readings = filter_by_loads(
            readings, results.filter(~F.col("success"))
        )
        self.samples.overwrite(quality.failure_samples(failed_load_readings, results))
        return self
