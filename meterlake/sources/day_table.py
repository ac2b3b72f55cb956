"""Tables partitioned by UTC day, so that loading and publishing process only the affected partitions."""

from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from meterlake import filesystem
from meterlake.functions.clock import is_on_days, utc_date
from meterlake.plans.sizing import rebalance_by_key
from meterlake.sources.tables import Batch, Table

_DAY_PARTITION_COLUMN = "utc_day"


class DayTable(Table):
    """A table partitioned by the UTC day of `time_column`; individual days can be read and overwritten."""

    PARTITIONED_BY = ("batch", _DAY_PARTITION_COLUMN)

    def __init__(
        self, spark: SparkSession, path: str, schema: str, time_column: str, **options
    ):
        super().__init__(spark, path, schema, **options)
        self.time_column = time_column
        self._days: dict[Batch, list[date]] = {}

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Read the current rows. If `days` is given, all other day partitions are pruned."""
        batches = self.batches()
        requested_days = None if days is None else set(days)
        batches_by_day, replaced_days = self._holders(batches)
        partition_paths = [
            _day_partition_path(batch, day)
            for day in sorted(
                batches_by_day.keys()
                if requested_days is None
                else batches_by_day.keys() & requested_days
            )
            for batch in batches_by_day[day]
        ]
        history_df = self._history_under(batches)
        if history_df is not None:
            ts_col = self.time_column
            history_df = history_df.filter(
                ~is_on_days(ts_col, replaced_days)
                if requested_days is None
                else is_on_days(ts_col, requested_days - replaced_days)
            )
        return self._scan(partition_paths, history_df)

    def replace_days(self, df: DataFrame, days: Iterable[date], as_of: int = 0) -> None:
        """Overwrite the partitions for `days` with `df`. A day with no rows in `df` is cleared."""
        batch_path = self._next_batch("replace", as_of)
        # Marker files ensure that a partition directory exists even for a day with no rows.
        for day in days:
            filesystem.create_file(
                self.spark, f"{batch_path}/{_DAY_PARTITION_COLUMN}={day}/_REPLACED"
            )
        self._commit(df, batch_path)

    def days_changed_since(self, version: int) -> list[date] | None:
        """Return the days written after `version`, or None if the whole table has since been overwritten."""
        newer_batches = [batch for batch in self.batches() if batch.number > version]
        if any(batch.mode == "overwrite" for batch in newer_batches):
            return None
        return sorted({day for batch in newer_batches for day in self._days_of(batch)})

    def refresh_from(
        self,
        source: "DayTable",
        transform: Callable[[DataFrame], DataFrame],
        full_refresh: bool = False,
    ) -> None:
        """Incrementally refresh this table by applying `transform` to the days that changed in `source`.

        The source version is committed with the rows, so the next refresh catches up after an interrupted one.
        """
        source_version = source.version()
        synced_version = self.as_of()
        changed_days = (
            None
            if full_refresh or synced_version is None
            else source.days_changed_since(synced_version)
        )
        if changed_days is None:
            self.overwrite(transform(source.read()), source_version)
        elif changed_days:
            self.replace_days(
                transform(source.read(changed_days)), changed_days, source_version
            )

    def compact(self) -> None:
        """Rewrite the day partitions that frequent appends have fragmented across multiple batches."""
        batches_by_day, _ = self._holders(self.batches())
        if fragmented_days := [
            day for day, batches in batches_by_day.items() if len(batches) > 1
        ]:
            self.replace_days(
                self._compacted(fragmented_days), fragmented_days, self.as_of()
            )

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the (batch, day) values of each active partition."""
        batches_by_day, _ = self._holders(self.batches())
        return [
            (batch.name, str(day))
            for day, batches in batches_by_day.items()
            for batch in batches
        ]

    def replaced_days(self) -> list[date]:
        """Return the days whose historical rows have been superseded."""
        return sorted(self._holders(self.batches())[1])

    def unused_folders(self) -> list[str]:
        """List the table's unused directories, including superseded day partitions."""
        batches = self.batches()
        batches_by_day, _ = self._holders(batches)
        superseded_paths = (
            _day_partition_path(batch, day)
            for batch in batches
            for day in self._days_of(batch)
            if batch not in batches_by_day[day]
        )
        return sorted([*super().unused_folders(), *superseded_paths])

    def _compacted(self, days: Sequence[date]) -> DataFrame:
        return self.read(days)

    def _holders(
        self, batches: Sequence[Batch]
    ) -> tuple[dict[date, list[Batch]], set[date]]:
        """Return the active batches for each day, and the days whose historical rows are superseded."""
        batches_by_day: dict[date, list[Batch]] = {}
        replaced_days: set[date] = set()
        for batch in batches:
            for day in self._days_of(batch):
                if batch.mode == "replace":
                    batches_by_day[day] = []
                    replaced_days.add(day)
                batches_by_day.setdefault(day, []).append(batch)
        return batches_by_day, replaced_days

    def _days_of(self, batch: Batch) -> list[date]:
        if batch not in self._days:
            partition_paths = filesystem.glob(
                self.spark, _day_partition_path(batch, "*")
            )
            self._days[batch] = [
                date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths
            ]
        return self._days[batch]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        rebalanced_df = rebalance_by_key(
            df.withColumn(_DAY_PARTITION_COLUMN, utc_date(self.time_column)),
            _DAY_PARTITION_COLUMN,
        )
        return rebalanced_df.write.format("parquet").partitionBy(_DAY_PARTITION_COLUMN)


def collect_distinct_days(df: DataFrame, time_column: str) -> list[date]:
    """Collect a column's distinct UTC days to the driver. The result scales with the date range, not the row count."""
    return sorted(
        day for (day,) in df.select(utc_date(time_column)).distinct().collect()
    )


def _day_partition_path(batch: Batch, day: date | str) -> str:
    return f"{batch.path}/{_DAY_PARTITION_COLUMN}={day}"
