"""The warehouse: the stage, core, published, feature and quality tables under one root folder."""

import json
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem, schemas
from meterlake.plans.scratch import new_scratch_path
from meterlake.sources.change_tables import KeyedTable, VersionedTable, AdditiveTable
from meterlake.sources.csv_export import CsvExport
from meterlake.sources.datasets import Core, table_path
from meterlake.sources.day_table import DayTable
from meterlake.sources.load_table import LoadTable
from meterlake.sources.tables import BatchFolder, Table


class Warehouse:
    """The tables shared by all jobs. Each table is created on its first write.

    `history` maps table names to Parquet paths or DataFrames of external rows that the warehouse builds on, such
    as a legacy system export. `on_commit` is called after every commit. `namespace` is the Spark catalog
    database in which the views are published.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        history: Mapping[str, str | DataFrame] | None = None,
        on_commit: Callable[[BatchFolder], None] | None = None,
        namespace: str = "default",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = history or {}
        self.on_commit = on_commit
        self.namespace = namespace

        self.registry = self.table(
            "stage/load_registry",
            f"{schemas.LOAD_REGISTRY}, modified_at timestamp, size_bytes bigint",
        )
        self.touched_files = self.table("stage/touched_files", schemas.TOUCHED_FILES)
        self.parse_outcomes = self.load_table(
            "stage/parse_outcomes", schemas.PARSE_OUTCOMES
        )
        self.staged = self.load_table("stage/parsed_readings", schemas.CHECKED_READINGS)
        self.reading_times = self.load_table(
            "stage/reading_times", schemas.READING_TIMES
        )
        self.reading_versions = self.load_table(
            "stage/reading_versions", schemas.READING_VERSIONS
        )
        self.finished_loads = self.table("stage/finished_loads", schemas.FINISHED_LOADS)

        self.accepted = self.load_table(
            "quality/accepted_readings", schemas.CHECKED_READINGS
        )
        self.quarantine = self.load_table(
            "quality/quarantined_readings", schemas.CHECKED_READINGS
        )
        self.unreadable_files = self.table(
            "quality/unreadable_files", schemas.UNREADABLE_FILES
        )
        self.skipped_rows = self.table("quality/skipped_rows", schemas.SKIPPED_ROWS)
        self.failed_replacements = self.table(
            "quality/failed_replacements", schemas.FAILED_LOADS
        )

        self.buildings = self.table(
            "core/buildings", f"{schemas.BUILDINGS}, {schemas.PROVENANCE}"
        )
        self.itps = self.table("core/itps", f"{schemas.ITPS}, {schemas.PROVENANCE}")
        self.meters = self.table(
            "core/meters", f"{schemas.METERS}, {schemas.PROVENANCE}"
        )
        self.measurements = self.day_table(
            "core/measurements", f"{schemas.MEASUREMENTS}, {schemas.PROVENANCE}", "ts"
        )

        self.hourly_balance = self.day_table(
            "published/hourly_balance", schemas.HOURLY_BALANCE, "hour"
        )
        self.daily_balance = self.day_table(
            "published/daily_balance", schemas.DAILY_BALANCE, "day"
        )
        self.calendar = self.table("features/time_attributes", schemas.CALENDAR)
        self.monthly_report = CsvExport(
            spark, f"{self.root}/exports/monthly_balance", schemas.MONTHLY_REPORT
        )

        self.hourly_totals = self._open(
            AdditiveTable,
            "streams/hourly_totals",
            schemas.HOURLY_TOTALS,
            ("hour", "building_code"),
        )
        self.district_features = self._open(
            VersionedTable,
            "streams/district_features",
            schemas.DISTRICT_FEATURES,
            ("ts", "district_id"),
        )
        self.standing_alerts = self._open(
            VersionedTable,
            "streams/standing_alerts",
            schemas.ALERTS,
            ("hour", "building_code"),
        )
        self.quarantined_rows = self.table(
            "streams/quarantined_rows", schemas.CHECKED_READINGS
        )
        self.reading_tallies = self.load_table(
            "streams/reading_tallies", schemas.READING_COUNTS
        )
        self.quality_report = self.load_table(
            "streams/quality_report", schemas.QUALITY_REPORT
        )
        self.meter_status = self._open(
            KeyedTable, "streams/meter_status", schemas.METER_STATUS, ("meter_id",)
        )

    def tables(self) -> list[BatchFolder]:
        """Return all warehouse tables."""
        return [
            member for member in vars(self).values() if isinstance(member, BatchFolder)
        ]

    def compact(self) -> list[str]:
        """Compact every table and return the folders that will be unused once the views are republished."""
        for table in self.tables():
            table.compact()
        return [
            folder
            for table in (*self.tables(), self.monthly_report)
            for folder in table.unused_folders()
        ]

    def setting(self, name: str, default):
        """Return the setting persisted by `fix_setting`, or `default` if it is unset."""
        path = f"{self.root}/settings/{name}.json"
        return (
            json.loads(filesystem.read_bytes(self.spark, path))
            if filesystem.exists(self.spark, path)
            else default
        )

    def check_setting(self, name: str, value) -> None:
        """Raise ValueError if `value` differs from the persisted setting, which existing data depends on."""
        stored = json.dumps(self.setting(name, value))
        requested = json.dumps(value)
        if stored != requested:
            raise ValueError(
                f"This warehouse was built with {name} {stored} and cannot be used with {requested}"
            )

    def fix_setting(self, name: str, value) -> None:
        """Persist a setting that must not change for the lifetime of the warehouse."""
        self.check_setting(name, value)
        path = f"{self.root}/settings/{name}.json"
        if not filesystem.exists(self.spark, path):
            temp_path = f"{path}.{uuid.uuid4().hex}"
            filesystem.create_file(self.spark, temp_path, json.dumps(value).encode())
            filesystem.move(self.spark, temp_path, path)

    def hierarchy(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Read the current buildings, ITPs and meters."""
        return self.buildings.read(), self.itps.read(), self.meters.read()

    def core(self) -> Core:
        """Read the current contents of the four core tables."""
        return Core(*self.hierarchy(), self.measurements.read())

    def additions(self, since_version: int = 0) -> Core:
        """Read the core tables, limiting measurements to those appended after table version `since_version`."""
        return Core(*self.hierarchy(), self.measurements.appended_since(since_version))

    def table(self, location: str, schema: str) -> Table:
        """Open a plain table at `location`, relative to the root."""
        return self._open(Table, location, schema)

    def day_table(self, location: str, schema: str, time_column: str) -> DayTable:
        """Open a table partitioned by day at `location`, relative to the root."""
        return self._open(DayTable, location, schema, time_column)

    def load_table(self, location: str, schema: str) -> LoadTable:
        """Open a table that supports per-load overwrites at `location`, relative to the root."""
        return self._open(LoadTable, location, schema)

    def _open(self, table_cls: type[BatchFolder], location: str, *table_args):
        history = self.history.get(location.rpartition("/")[2])
        return table_cls(
            self.spark,
            f"{self.root}/{location}",
            *table_args,
            history=history,
            on_commit=self.on_commit,
        )


def create_warehouse_from_dataset(
    spark: SparkSession, dataset_dir: str, *table_names: str
) -> Warehouse:
    """Create a warehouse in the shared checkpoint folder, using the given dataset tables as its history."""
    history = {name: table_path(dataset_dir, name) for name in table_names}
    return Warehouse(spark, new_scratch_path(spark, "warehouse"), history)
