"""Helpers for running this package's NumPy and Arrow code inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.filesystem import qualify_path, create_file
from meterlake.plans.scratch import shared_folder

Arrays = Iterator[pa.Array]
Batches = Iterator[pa.RecordBatch]


@cache
def _ship_package(context: SparkContext) -> None:
    """Make the package importable on all current and future executors, once per application."""
    package_dir = Path(__file__).parents[1]
    archive = io.BytesIO()
    if not package_dir.is_dir():
        return  # Imported from an archive that spark-submit has already distributed.
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(source.relative_to(package_dir.parent)), source.read_bytes()
            )
    spark = SparkSession.active()
    path = qualify_path(
        spark, f"{shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    )
    create_file(spark, path, archive.getvalue())
    context.addPyFile(path)


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    _ship_package(df.sparkSession.sparkContext)
    return df.mapInArrow(func, schema)


def map_tiles(
    df: DataFrame,
    key_cols: list[str],
    block: Column,
    num_partners: Column,
    func: Callable[[pa.RecordBatch], pa.RecordBatch | None],
    schema: str,
) -> DataFrame:
    """Apply `func` to each tile (pair of blocks) within a key, so no task has to hold a whole group.

    Each row's `block` is paired with the first `num_partners` blocks. `func` receives each tile with at least two
    rows and both `split_tile` sides non-empty, and may return None to emit no rows. Small tiles share a batch.
    """

    def process_tiles(tiles: Iterable[pa.RecordBatch]) -> Batches:
        results = (
            func(tile)
            for tile in tiles
            if len(tile) > 1 and all(map(len, split_tile(tile)))
        )
        if output_batches := [result for result in results if result is not None]:
            yield pa.concat_batches(output_batches)

    def process_partition(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            starts = [
                0,
                *(np.flatnonzero(np.diff(batch["tile"].to_numpy())) + 1).tolist(),
            ]
            yield from process_tiles(
                batch[start:stop] for start, stop in pairwise(starts)
            )
            pending = [batch[starts[-1] :]]
        yield from process_tiles(pending)

    tile_cols = [*key_cols, "low", "high"]
    tiled = (
        df.withColumn("block", block)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .repartition(*tile_cols)
        .sortWithinPartitions(*tile_cols)
    )
    return map_batches(
        tiled.withColumn("tile", F.xxhash64(*tile_cols)), process_partition, schema
    )


def split_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks; they are equal if a block is paired with itself."""
    block = tile["block"].to_numpy()
    return np.flatnonzero(block == tile["low"][0].as_py()), np.flatnonzero(
        block == tile["high"][0].as_py()
    )


def map_column(
    df: DataFrame, column: str, func: Callable[[Arrays], Arrays], result_type: str
) -> Column:
    """Apply `func` to a column as an Arrow UDF; it may split or merge arrays but must preserve row order."""
    _ship_package(df.sparkSession.sparkContext)

    def compute(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(arrays)

    # Mark the UDF nondeterministic so Catalyst does not evaluate it again for a filter on its result.
    return F.arrow_udf(compute, result_type).asNondeterministic()(column)


def sum_over_partitions(
    df: DataFrame, func: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Compute one vector per partition and sum them in Spark, so the driver collects at most `size` values."""

    def partial_sum(batches: Batches) -> Batches:
        vector = func(batches).astype(np.float64)
        indices = np.flatnonzero(vector)
        yield pa.record_batch({"place": indices, "value": vector[indices]})

    partial_sums = map_batches(df, partial_sum, "place long, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
