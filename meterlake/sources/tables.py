"""Parquet tables with atomic writes.

Spark's append and overwrite modes can leave partial output. Here every write goes to a new numbered
subfolder, a *batch*, which is committed only once Spark has written its _SUCCESS marker. Nothing is
deleted or modified, so a failed write leaves the previous data readable. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from meterlake import filesystem
from meterlake.schemas import column_names


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that Catalyst knows is empty, so joins and unions with it are optimized away."""
    return spark.sql(
        f"SELECT item.* FROM VALUES (CAST(NULL AS STRUCT<{schema}>)) AS one(item) LIMIT 0"
    )


class Batch(NamedTuple):
    """Metadata for one write. `mode` is append, replace or overwrite; `as_of` is the source version it reflects."""

    number: int
    mode: str
    as_of: int
    path: str

    @classmethod
    def at(cls, path: str) -> "Batch":
        """Parse a batch from a folder path ending in batch=NUMBER-MODE-ASOF."""
        number, mode, as_of = path.rpartition("=")[2].split("-")
        return cls(int(number), mode, int(as_of), path)

    @property
    def name(self) -> str:
        """The value of the `batch` partition column."""
        return self.path.rpartition("=")[2]


class BatchFolder:
    """Base class for tables, defined by a schema and a folder of batches.

    `history` is a Parquet path or DataFrame of rows that predate the first batch. They are read in place.
    `on_commit` is called with the table after each commit.
    """

    PARTITIONED_BY = ("batch",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        history: str | DataFrame | None = None,
        on_commit: Callable[["BatchFolder"], None] | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.schema = schema
        self.columns = column_names(schema)
        self._history_path = history if isinstance(history, str) else None
        self._history = (
            spark.read.schema(schema).parquet(history)
            if self._history_path
            else history
        )
        self._on_commit = on_commit
        self._finished: set[Batch] = set()
        # Committed folders are immutable, so cache reads to avoid listing their files again.
        self._open = lru_cache(maxsize=2)(self._read_folders)

    def batches(self) -> list[Batch]:
        """Return the committed batches that make up the current table, oldest first."""
        committed = []
        for batch in reversed(self._started()):
            if batch in self._finished or filesystem.exists(
                self.spark, f"{batch.path}/_SUCCESS"
            ):
                committed.append(batch)
                if batch.mode == "overwrite":
                    break
        self._finished = set(committed)
        return committed[::-1]

    def version(self) -> int:
        """Return the latest committed batch number, or 0 if there is none."""
        return max((batch.number for batch in self.batches()), default=0)

    def as_of(self) -> int | None:
        """Return the source version of the latest committed batch, or None if there is none."""
        batches = self.batches()
        return batches[-1].as_of if batches else None

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        batches = self.batches()
        return self._scan(
            [batch.path for batch in batches], self._history_under(batches)
        )

    def unused_folders(self) -> list[str]:
        """List obsolete batch folders. They are safe to delete once no query is reading an older snapshot."""
        active_batches = set(self.batches())
        version = self.version()
        return [
            batch.path
            for batch in self._started()
            if batch not in active_batches and batch.number < version
        ]

    def partitions(self) -> list[tuple[str, ...]]:
        """Return the `PARTITIONED_BY` values of each partition in the current snapshot."""
        return [(batch.name,) for batch in self.batches()]

    def history_path(self) -> str | None:
        """Return the history path for external readers, or None if history is absent or overwritten.

        History supplied as a DataFrame is written to Parquet once.
        """
        if self._history_under(self.batches()) is None:
            return None
        pattern = f"{self.path}/history-*/_SUCCESS"
        if not (self._history_path or filesystem.glob(self.spark, pattern)):
            self._history.write.parquet(f"{self.path}/history-{uuid.uuid4().hex}")
        return (
            self._history_path
            or filesystem.glob(self.spark, pattern)[0].rpartition("/")[0]
        )

    def _started(self) -> list[Batch]:
        return sorted(
            Batch.at(path)
            for path in filesystem.glob(self.spark, f"{self.path}/batch=*")
        )

    def _history_under(self, batches: Sequence[Batch]) -> DataFrame | None:
        return None if batches and batches[0].mode == "overwrite" else self._history

    def _scan(
        self, folders: Sequence[str], history: DataFrame | None = None
    ) -> DataFrame:
        df = (
            self._open(tuple(folders))
            if folders
            else empty_dataframe(self.spark, self.schema)
        )
        return df if history is None else self._on_top_of(history, df)

    def _on_top_of(self, history: DataFrame, df: DataFrame) -> DataFrame:
        return df.unionByName(history, allowMissingColumns=True).select(*self.columns)

    def _read_folders(self, folders: tuple[str, ...]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _next_batch(self, mode: str, as_of: int) -> str:
        # Never reuse an uncommitted batch's number, so its partial output cannot mix with a retry's files.
        number = max((batch.number for batch in self._started()), default=0) + 1
        return f"{self.path}/batch={number:08d}-{mode}-{as_of}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format("parquet")

    def _commit(self, df: DataFrame, folder: str) -> None:
        writer = self._writer(df.select(*self.columns))
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            folder, mode="append"
        )
        if self._on_commit:
            self._on_commit(self)


class Table(BatchFolder):
    """A table that can be appended to or overwritten."""

    def appended_since(self, version: int = 0) -> DataFrame:
        """Return the rows appended after `version`, as originally written."""
        newer_batches = (batch for batch in self.batches() if batch.number > version)
        return self._scan(
            [batch.path for batch in newer_batches if batch.mode == "append"]
        )

    def append(self, df: DataFrame, as_of: int = 0) -> None:
        """Append rows as a new batch."""
        self._commit(df, self._next_batch("append", as_of))

    def overwrite(self, df: DataFrame, as_of: int = 0) -> None:
        """Replace all rows."""
        self._commit(df, self._next_batch("overwrite", as_of))

    def compact(self) -> None:
        """Compact all batches into one, since frequent appends produce many small files."""
        if len(self.batches()) > 1:
            self.overwrite(self.read().hint("rebalance"), self.as_of())


def with_inserted_at(df: DataFrame) -> DataFrame:
    """Add an `inserted_at` column with the write timestamp."""
    return df.withColumn("inserted_at", F.current_timestamp())
