"""Incrementally update hourly balances, district features and imbalance alerts from a measurement stream."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.functions.clock import hour_start
from meterlake.operators.alerts import imbalance_alerts
from meterlake.operators.balances import aggregate_totals
from meterlake.operators.features import district_features, with_district
from meterlake.plans.scratch import materialize
from meterlake.sources.datasets import Core
from meterlake.sources.day_table import collect_distinct_days
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.batches import is_batch_committed, start_stream

_BUILDING_HOUR = ["building_code", "hour"]


class BalanceStream:
    """Appends each micro-batch's sums to the `hourly` totals without rewriting existing rows.

    If enabled, the affected rows of `districts` and `alerts` are then recomputed from the totals. A building
    is therefore counted once even if its readings span several batches, and alerts resolved by late
    readings are retracted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        keep_districts: bool = False,
        keep_alerts: bool = False,
    ):
        self.warehouse = warehouse
        self.keep_districts = keep_districts
        self.keep_alerts = keep_alerts
        self.hourly = warehouse.hourly_totals
        self.districts = warehouse.district_features
        self.alerts = warehouse.standing_alerts

    def start(
        self, measurements: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query over measurements."""
        projected = measurements.select("meter_id", "ts", "value")
        return start_stream(
            self.warehouse, "balances", projected, self.take, trigger_interval
        )

    def take(self, measurements: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""
        deltas = materialize(
            aggregate_totals(
                Core(*self.warehouse.hierarchy(), measurements), hour=hour_start("ts")
            )
        )
        days = (
            collect_distinct_days(deltas, "hour")
            if self.keep_districts or self.keep_alerts
            else []
        )
        if not is_batch_committed(self.hourly, batch_id):
            self.hourly.append(deltas, batch_id)
        if self.keep_districts and not is_batch_committed(self.districts, batch_id):
            self._revise_districts(deltas, days, batch_id)
        if self.keep_alerts and not is_batch_committed(self.alerts, batch_id):
            self._revise_alerts(deltas, days, batch_id)

    def _revise_districts(
        self, deltas: DataFrame, days: list[date], batch_id: int
    ) -> None:
        buildings = self.warehouse.buildings.read()
        join_keys = ["ts", "district_id"]
        affected = district_features(with_district(deltas, buildings)).select(
            F.struct(*join_keys).alias("touched")
        )
        features = district_features(with_district(self.hourly.read(days), buildings))
        self.districts.revise(
            features.join(
                affected, F.struct(*join_keys) == F.col("touched"), "left_semi"
            ),
            batch_id,
        )

    def _revise_alerts(
        self, deltas: DataFrame, days: list[date], batch_id: int
    ) -> None:
        recomputed = materialize(
            imbalance_alerts(
                self.hourly.read(days).join(deltas, _BUILDING_HOUR, "left_semi")
            )
        )
        existing = self.alerts.read(days).join(deltas, _BUILDING_HOUR, "left_semi")
        self.alerts.revise(
            recomputed,
            batch_id,
            withdrawn=existing.join(recomputed, _BUILDING_HOUR, "left_anti"),
        )
