"""Jobs that write the core tables.

Parent tables are written before child tables and all ids are derived from natural keys, so a job
interrupted between two writes can be resumed by rerunning it.
"""

from collections.abc import Sequence
from functools import cached_property, reduce
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import is_on_days, utc_date
from meterlake.operators import corrections, identity, loading
from meterlake.plans.joins import join_lookup
from meterlake.plans.scratch import materialize
from meterlake.plans.sizing import (
    broadcast_threshold,
    fits_broadcast,
    materialize_if_large,
)
from meterlake.sources.day_table import collect_distinct_days
from meterlake.sources.load_table import filter_by_loads
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import Warehouse

_HASH_BYTES = 8


class CoreLoad:
    """Loads a batch of staged readings into the core tables. Loads with any invalid row are rejected.

    `arrival` lists the registry columns that order the loads, and `meter_key` the columns that identify a meter.
    The first load pins that key for the warehouse, since a different key would mismatch existing meters.
    New ids are derived from entity codes, so child rows can reference new parents without reading them back.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        readings: DataFrame,
        arrival: Sequence[str] = loading.BY_PATH,
        meter_key: Sequence[str] = loading.METER_BY_CODE,
    ):
        warehouse.check_setting("meter_key", meter_key)
        self.warehouse = warehouse
        self.readings = readings
        self.arrival = arrival
        self.meter_key = meter_key
        self._version_before = {
            table.name: table.version() for table in self._counted_tables().values()
        }

    @cached_property
    def verdicts(self) -> DataFrame:
        """Validation results per load, with `accepted`, `row_count` and `load_order`."""
        validation_df = loading.validate_load_summaries(self._all_claims)
        registry_df = self.warehouse.registry.read().select("load_id", *self.arrival)
        if not fits_broadcast(registry_df):
            registry_df = materialize_if_large(
                filter_by_loads(registry_df, validation_df)
            )
        return materialize(
            loading.with_load_order(validation_df, registry_df, self.arrival)
        )

    @cached_property
    def claims(self) -> DataFrame:
        """Meter summaries from accepted loads, with `load_order`."""
        return materialize_if_large(
            self._accepted_in_order(self._all_claims.drop("unusable"))
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Readings from accepted loads, with defaults applied and `load_order` added."""
        return self._accepted_in_order(loading.apply_defaults(self.readings))

    def add_buildings(self) -> "CoreLoad":
        """Append new buildings."""
        buildings = self.warehouse.buildings
        buildings.append(loading.new_buildings(self.claims, buildings.read()))
        return self

    def add_itps(self) -> "CoreLoad":
        """Append new buildings, then new ITPs."""
        buildings_df = self.warehouse.buildings.read()
        itps = self.warehouse.itps
        self.add_buildings()
        itps.append(loading.new_itps(self.claims, buildings_df, itps.read()))
        return self

    def add_meters(self) -> "CoreLoad":
        """Append new buildings and ITPs, then new meters."""
        itps_df = self.warehouse.itps.read()
        meters = self.warehouse.meters
        self.add_itps()
        self.warehouse.fix_setting("meter_key", self.meter_key)
        meters.append(
            loading.new_meters(self.claims, itps_df, meters.read(), self.meter_key)
        )
        return self

    def add_measurements(self) -> "CoreLoad":
        """Append new parent rows, then new measurements, keeping the first arrival per meter and timestamp."""
        incoming_df = self._keyed(self.rows)
        existing_df = self._stored_rivals()
        self.add_meters()
        self.warehouse.measurements.append(
            loading.new_measurements(incoming_df, existing_df)
        )
        return self

    def correct_measurements(self) -> DataFrame:
        """Upsert measurements (latest arrival wins), rewrite the affected days and return the changes."""
        incoming_df = self._keyed(self.rows)
        existing_df = self._stored_rivals()
        self.add_meters()
        measurements = self.warehouse.measurements
        changes_df = materialize(corrections.find_corrections(incoming_df, existing_df))
        if days := collect_distinct_days(changes_df, "ts"):
            measurements.replace_days(
                corrections.merge_corrections(changes_df, measurements.read(days)), days
            )
        return changes_df

    def report(self) -> DataFrame:
        """Return each load's acceptance status, row count and number of rows inserted into each core table."""
        tables = self._counted_tables()
        appended_dfs = (
            table.appended_since(self._version_before[table.name]).select(
                "load_id", F.lit(name).alias("kind")
            )
            for name, table in tables.items()
        )
        counts_df = (
            reduce(DataFrame.unionByName, appended_dfs)
            .groupBy("load_id")
            .agg(*(F.count_if(F.col("kind") == name).alias(name) for name in tables))
        )
        return self.verdicts.join(counts_df, "load_id", "left").select(
            "load_id",
            "accepted",
            "row_count",
            *(F.zeroifnull(name).alias(name) for name in tables),
        )

    @cached_property
    def _all_claims(self) -> DataFrame:
        """Meter summaries for all loads, materialized so that only the measurements need to rescan the readings."""
        return materialize(loading.summarize_load_meters(self.readings))

    def _accepted_in_order(self, df: DataFrame) -> DataFrame:
        return join_lookup(
            df,
            self.verdicts.filter("accepted").select("load_id", "load_order"),
            "load_id",
        )

    def _counted_tables(self) -> dict[str, Table]:
        return {
            "new_buildings": self.warehouse.buildings,
            "new_itps": self.warehouse.itps,
            "new_meters": self.warehouse.meters,
            "rows_inserted": self.warehouse.measurements,
        }

    def _keyed(self, df: DataFrame) -> DataFrame:
        return loading.with_meter_id(
            df, self.warehouse.itps.read(), self.warehouse.meters.read(), self.meter_key
        )

    def _stored_rivals(self) -> DataFrame:
        """Return the existing measurements whose keys could conflict with the incoming rows.

        Only days with incoming rows are read. Late-arriving readings span many old days but few meters per day,
        so the days with the fewest keys, up to the broadcast threshold, are also semi-joined to those meters.
        """
        key_budget = broadcast_threshold(self.claims) // _HASH_BYTES
        sparse_days = []
        dense_days = []
        for day, key_count in sorted(
            self.claims.groupBy(utc_date("day")).count().collect(),
            key=itemgetter("count"),
        ):
            key_budget -= key_count
            (sparse_days if key_budget >= 0 else dense_days).append(day)
        meter_day_hash = F.xxhash64("meter_id", utc_date("day")).alias("meter_day")
        keys_df = self._keyed(
            self.claims.filter(is_on_days("day", sparse_days))
        ).select(meter_day_hash)
        join_cond = F.xxhash64("meter_id", utc_date("ts")) == F.col("meter_day")
        table = self.warehouse.measurements
        return table.read(dense_days).unionByName(
            table.read(sparse_days).join(F.broadcast(keys_df), join_cond, "left_semi")
        )


def update_districts(warehouse: Warehouse, register_df: DataFrame) -> DataFrame:
    """Overwrite the building table with districts from the register and return it with an `action` per building."""
    updated_df = materialize(
        identity.assign_districts(warehouse.buildings.read(), register_df)
    )
    warehouse.buildings.overwrite(updated_df)
    return updated_df
