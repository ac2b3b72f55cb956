"""Tables that are overwritten per load, and helpers for filtering by load ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.plans.joins import join_lookup, join_summary
from meterlake.plans.sizing import materialize_if_large
from meterlake.sources.tables import Batch, BatchFolder, empty_dataframe

# A single load ID, a sequence of IDs, or a DataFrame with a `load_id` column.
LoadSelection = str | Sequence[str] | DataFrame

_LOAD_LIST = "_loads/list"


class LoadTable(BatchFolder):
    """A table whose rows are grouped and overwritten by `load_id`.

    Partitioning by load would create millions of small files. Instead, each batch has a manifest of the loads it
    replaces, and a load's current rows are those in the latest batch whose manifest lists it.
    """

    def loads(self) -> DataFrame:
        """Return one row per write of a load, with its `load_id`, the table `version` and `as_of`."""
        batches = self.batches()
        history_df = self._history_under(batches)
        batch_name_parts = F.split("batch", "-")
        writes_df = self._listed(batches).select(
            "load_id",
            F.coalesce("version", batch_name_parts[0].cast("long")).alias("version"),
            F.coalesce("as_of", batch_name_parts[2].cast("long")).alias("as_of"),
        )
        if history_df is None:
            return writes_df
        return writes_df.unionByName(
            history_df.select("load_id").distinct(), allowMissingColumns=True
        ).fillna(0)

    def read(self, loads: LoadSelection | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to `loads`. Batches with none of those loads are pruned."""
        batches = self.batches()
        history_df = self._history_under(batches)
        if len(batches) + (history_df is not None) <= 1:
            return filter_by_loads(super().read(), loads)
        manifest_df = filter_by_loads(self._listed(batches), loads)
        latest_df = materialize_if_large(
            manifest_df.groupBy("load_id").agg(F.max("batch").alias("batch"))
        )
        if loads is not None:
            batch_numbers = {
                Batch.at(name).number
                for (name,) in latest_df.select("batch").distinct().collect()
            }
            batches = [batch for batch in batches if batch.number in batch_numbers]
        batch_rows_df = self._with_batch(self.schema, [batch.path for batch in batches])
        current_df = join_lookup(
            batch_rows_df, latest_df, ["load_id", "batch"], "left_semi"
        ).select(*self.columns)
        if history_df is None:
            return current_df
        return self._on_top_of(
            join_lookup(
                filter_by_loads(history_df, loads), latest_df, "load_id", "left_anti"
            ),
            current_df,
        )

    def as_stored(self) -> DataFrame:
        """Read the latest batch with the schema stored in its files rather than the declared schema."""
        batches = self.batches()
        return self.spark.read.parquet(batches[-1].path) if batches else self.read()

    def replace_loads(
        self, df: DataFrame, loads: LoadSelection, as_of: int = 0
    ) -> None:
        """Overwrite `loads` with `df`. Every row must belong to one of `loads`; a load with no rows is cleared."""
        batch_path = self._next_batch("replace", as_of)
        load_ids(self.spark, loads).write.parquet(f"{batch_path}/{_LOAD_LIST}")
        self._commit(df, batch_path)

    def compact(self) -> None:
        """Merge all batches into one, sorted by `load_id` so that reading a load skips unrelated row groups.

        The new manifest preserves each load's `version` and `as_of`, so that no load appears newly written.
        """
        if len(self.batches()) > 1:
            manifest_df = (
                self.loads()
                .groupBy("load_id")
                .agg(*(F.max(name).alias(name) for name in ("version", "as_of")))
            )
            df = self.read()
            batch_path = self._next_batch("overwrite", self.as_of())
            manifest_df.write.parquet(f"{batch_path}/{_LOAD_LIST}")
            self._commit(
                df.hint("rebalance", "load_id").sortWithinPartitions("load_id"),
                batch_path,
            )

    def _listed(self, batches: Sequence[Batch]) -> DataFrame:
        manifest_paths = [f"{batch.path}/{_LOAD_LIST}" for batch in batches]
        return self._with_batch(
            "load_id string, version bigint, as_of bigint", manifest_paths
        )

    def _with_batch(self, schema: str, paths: Sequence[str]) -> DataFrame:
        """Read Parquet directories, including the `batch` partition column."""
        schema = f"{schema}, batch string"
        if not paths:
            return empty_dataframe(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )


def load_ids(spark: SparkSession, loads: LoadSelection) -> DataFrame:
    """Convert a load selection to a DataFrame with a single `load_id` column."""
    if isinstance(loads, DataFrame):
        return loads.select("load_id")
    id_array = F.lit(_as_list(loads)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(F.explode(id_array).alias("load_id"))


def filter_by_loads(df: DataFrame, loads: LoadSelection | None) -> DataFrame:
    """Filter `df` to the selected loads, or return all rows if `loads` is None."""
    if loads is None:
        return df
    if isinstance(loads, DataFrame):
        return join_summary(df, loads.select("load_id"), "load_id", "left_semi")
    return df.filter(F.col("load_id").isin(_as_list(loads)))


def _as_list(loads: str | Sequence[str]) -> list[str]:
    return [loads] if isinstance(loads, str) else list(loads)
