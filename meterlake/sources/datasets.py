"""Read a dataset: a directory with one Parquet table, NAME.parquet, per entry in `schemas.DATASET_SCHEMAS`."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake import schemas

# By default, file streams ignore files more than a week older than the newest one.
UNLIMITED_FILE_AGE = "36500d"


class Core(NamedTuple):
    """The core model: a building has substations (ITPs), an ITP has meters, a meter has measurements."""

    buildings: DataFrame
    itps: DataFrame
    meters: DataFrame
    measurements: DataFrame

    @property
    def hierarchy(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """The dimension tables: buildings, ITPs and meters."""
        return self.buildings, self.itps, self.meters


CORE_TABLES = Core._fields


def table_path(dataset_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{dataset_dir}/{name}.parquet"


def read_table(spark: SparkSession, dataset_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.DATASET_SCHEMAS[name]).parquet(
        table_path(dataset_dir, name)
    )


def read_core(spark: SparkSession, dataset_dir: str) -> Core:
    """Read the four core tables."""
    return Core(*(read_table(spark, dataset_dir, name) for name in CORE_TABLES))


def stream_table(
    spark: SparkSession, dataset_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream with its declared schema, picking up new files as they arrive."""
    reader = spark.readStream.schema(schemas.DATASET_SCHEMAS[name]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream rejects a path to a single file, but accepts a glob that matches it.
    return reader.parquet(table_path(dataset_dir, f"{{{name}}}"))
