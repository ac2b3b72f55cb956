"""Export reports to a stable directory as UTF-8 CSV files with a header, for users and downstream systems."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake import filesystem
from meterlake.schemas import column_names

_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"'}


@dataclass(frozen=True)
class CsvExport:
    """An output directory that contains only the latest export."""

    spark: SparkSession
    path: str
    schema: str

    def overwrite(self, df: DataFrame) -> None:
        """Write to a staging directory and swap it in, so a failed write leaves the previous export intact.

        The replaced export is kept as a backup.
        """
        run_id = uuid.uuid4().hex
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        df.select(*column_names(self.schema)).write.csv(
            f"{self.path}.new-{run_id}", **_DIALECT, **whitespace_options
        )
        if filesystem.exists(self.spark, self.path):
            filesystem.move(self.spark, self.path, f"{self.path}.old-{run_id}")
        filesystem.move(self.spark, f"{self.path}.new-{run_id}", self.path)

    def read(self) -> DataFrame:
        """Read the latest export."""
        return self.spark.read.csv(self.path, self.schema, multiLine=True, **_DIALECT)

    def unused_folders(self) -> list[str]:
        """List the backup directories of previous exports."""
        return filesystem.glob(self.spark, f"{self.path}.old-*")
