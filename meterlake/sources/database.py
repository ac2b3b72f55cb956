"""Exchange tables with downstream consumers through a relational database over JDBC."""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampType

from meterlake import schemas
from meterlake.plans.scratch import materialize, scratch_scope

URL_SETTING = "spark.meterlake.database.url"

_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A JDBC database, with a limit on concurrent connections per table read or write."""

    spark: SparkSession
    url: str
    properties: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    def table(self, name: str) -> "DatabaseTable":
        """Return the named table, which must be defined in `schemas.EXCHANGE_SCHEMAS`."""
        if name not in schemas.EXCHANGE_SCHEMAS:
            raise ValueError(
                f"Unknown table {name!r}; choose from {list(schemas.EXCHANGE_SCHEMAS)}"
            )
        return DatabaseTable(self, name, schemas.EXCHANGE_SCHEMAS[name])

    def count(self, table_name: str) -> int:
        """Return a table's row count, pushing the aggregation down to the database."""
        count_query = f"(SELECT COUNT(*) AS row_total FROM {table_name}) counted"
        return self.spark.read.jdbc(
            self.url, count_query, properties=dict(self.properties)
        ).first()[0]

    def has_table(self, table_name: str) -> bool:
        """Check whether the table exists in the connection's current schema."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table_name.upper()
                if metadata.storesUpperCaseIdentifiers()
                else table_name
            )
            return metadata.getTables(
                connection.getCatalog(), connection.getSchema(), stored_name, None
            ).next()

    def execute(self, *statements: str) -> None:
        """Run statements in one transaction."""
        with self._connection() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)
            connection.commit()

    @contextmanager
    def _connection(self) -> Iterator:
        # Use Spark's connection factory, as it is the only way to find JDBC drivers passed with --jars.
        jvm = self.spark._jvm
        settings = {**self.properties, "url": self.url, "dbtable": "none"}
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            jvm.PythonUtils.toScalaMap(settings)
        )
        connection_factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        with closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table with an explicit schema. Strings use the database's unbounded text type to avoid truncation.

    The stored table has extra columns. A `_micros` column per timestamp keeps it unambiguous across DST changes
    even where TIMESTAMP has no time zone, and `shard` partitions the rows evenly for parallel reads.
    """

    database: Database
    name: str
    schema: str

    def write(self, df: DataFrame) -> None:
        """Overwrite the table. The write fails on unsupported values, such as NaN in some databases.

        Rows are written to a staging table, which is swapped in only once complete. Its row count is validated
        first, because a task whose executor is lost just after committing is retried and inserts duplicates.
        """
        columns = schemas.column_names(self.schema)
        extra_columns = {
            f"{name}_micros": F.unix_micros(name) for name in self._instants()
        }
        extra_columns["shard"] = F.pmod(
            F.hash(*columns), F.lit(self.database.connections)
        )
        with scratch_scope(self.database.spark):
            # Materialize first, so the whole cluster computes the rows rather than the few JDBC writer tasks.
            df = materialize(
                df.to(StructType.fromDDL(self.schema)).withColumns(extra_columns)
            )
            if not any(self._try_to_replace(df) for _ in range(_MAX_ATTEMPTS)):
                raise RuntimeError(
                    f"The copy of {self.name} had the wrong number of rows {_MAX_ATTEMPTS} times"
                )

    def read(self) -> DataFrame:
        """Read the table from the database and cast it to the declared schema."""
        database = self.database
        partitioning = {
            "lowerBound": 0,
            "upperBound": database.connections,
            "numPartitions": database.connections,
        }
        df = database.spark.read.jdbc(
            database.url,
            self.name,
            "shard",
            properties={**database.properties},
            **partitioning,
        )
        timestamp_columns = {
            name: F.timestamp_micros(f"{name}_micros") for name in self._instants()
        }
        return df.withColumns(timestamp_columns).to(StructType.fromDDL(self.schema))

    def _instants(self) -> list[str]:
        return [
            column.name
            for column in StructType.fromDDL(self.schema)
            if column.dataType == TimestampType()
        ]

    def _try_to_replace(self, df: DataFrame) -> bool:
        database = self.database
        staging_table = f"{self.name}_{uuid.uuid4().hex[:8]}"
        is_derby = database.url.startswith("jdbc:derby:")
        rename_sql = (
            f"RENAME TABLE {staging_table} TO {self.name}"
            if is_derby
            else f"ALTER TABLE {staging_table} RENAME TO {self.name}"
        )
        writer = df.write.options(numPartitions=database.connections, batchsize=10_000)
        try:
            writer.jdbc(
                database.url, staging_table, properties=dict(database.properties)
            )
            if database.count(staging_table) != df.count():
                return False
            database.execute(
                *([f"DROP TABLE {self.name}"] if database.has_table(self.name) else []),
                rename_sql,
            )
            return True
        finally:
            if database.has_table(staging_table):
                database.execute(f"DROP TABLE {staging_table}")


def configured_url(spark: SparkSession) -> str:
    """Return the JDBC URL from `URL_SETTING`, falling back to an embedded Derby database in local mode."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that every executor can reach"
        )
    return embedded_url(spark)


def embedded_url(spark: SparkSession) -> str:
    """Return the URL of a new in-memory Derby database, which opens no port and is visible only to this JVM."""
    # Derby would otherwise leave its log in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    return f"jdbc:derby:memory:meterlake-{uuid.uuid4().hex};create=true"
