"""Merge-on-read tables. Streams append only changes, which are merged on read and during compaction."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.day_table import DayTable
from meterlake.sources.tables import Table


class AdditiveTable(DayTable):
    """A table that sums appended rows by key. The first key column is the time column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **options
    ):
        super().__init__(spark, path, schema, key[0], **options)
        self.key = key

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the sums per key, optionally filtered to `days`."""
        sums = (
            F.sum(name).alias(name) for name in self.columns if name not in self.key
        )
        return super().read(days).groupBy(*self.key).agg(*sums).select(*self.columns)


class VersionedTable(DayTable):
    """A table that resolves each key to its latest revision. The first key column is the time column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **options
    ):
        super().__init__(
            spark,
            path,
            f"{schema}, revision bigint, withdrawn boolean",
            key[0],
            **options,
        )
        self.key = key

    def revise(
        self, df: DataFrame, revision: int, withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert `df` by key and write tombstones for the keys in `withdrawn`."""
        changes_df = df.withColumn("withdrawn", F.lit(False))
        if withdrawn is not None:
            changes_df = changes_df.unionByName(
                withdrawn.withColumn("withdrawn", F.lit(True)), allowMissingColumns=True
            )
        self.append(
            changes_df.withColumn("revision", F.lit(revision).cast("long")), revision
        )

    def read(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the latest row for each non-deleted key, optionally filtered to `days`."""
        return self._compacted(days).drop("revision", "withdrawn")

    def _compacted(self, days: Sequence[date] | None) -> DataFrame:
        return _latest_revisions(super().read(days), self.key).filter(
            ~F.col("withdrawn")
        )


class KeyedTable(Table):
    """A table that resolves each key to its latest revision, without day partitioning or deletes."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, key: Sequence[str], **options
    ):
        super().__init__(spark, path, f"{schema}, revision bigint", **options)
        self.key = key

    def revise(self, df: DataFrame, revision: int) -> None:
        """Upsert `df` by key."""
        self.append(df.withColumn("revision", F.lit(revision).cast("long")), revision)

    def read(self) -> DataFrame:
        """Return the latest row per key, including the `revision` that last changed it."""
        return _latest_revisions(super().read(), self.key)


def _latest_revisions(df: DataFrame, key: Sequence[str]) -> DataFrame:
    latest = F.max_by(F.struct(*df.columns), "revision").alias("latest")
    return df.groupBy(*key).agg(latest).select("latest.*")
