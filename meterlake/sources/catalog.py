"""Expose warehouse tables through the Spark catalog for clients that do not have this package.

Each table directory is registered as an external partitioned table. A view then selects the active partitions,
so replacing the view switches all its readers from one consistent snapshot to the next.
"""

import hashlib

from meterlake.filesystem import qualify_path
from meterlake.sources.day_table import DayTable
from meterlake.sources.tables import Table


def quoted(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def utc_date_sql(timestamp_expr: str) -> str:
    """Return a SQL expression for the UTC date of a timestamp, regardless of the client's time zone."""
    return f"date_from_unix_date(CAST(floor(unix_seconds({timestamp_expr}) / 86400) AS INT))"


def current_rows(table: Table, namespace: str) -> str:
    """Register a table in the catalog and return a SQL query for its current rows, without listing data files."""
    columns = ", ".join(map(quoted, table.columns))
    partitions = table.partitions()
    partition_clause = f"PARTITIONED BY ({', '.join(f'{name} STRING' for name in table.PARTITIONED_BY)})"
    batch_table = _register_table(table, namespace, table.path, partition_clause)
    registered = (
        {row[0] for row in table.spark.sql(f"SHOW PARTITIONS {batch_table}").collect()}
        if partitions
        else ()
    )
    partition_specs = [dict(zip(table.PARTITIONED_BY, values)) for values in partitions]
    if new_specs := [
        spec
        for spec in partition_specs
        if "/".join(map("=".join, spec.items())) not in registered
    ]:
        sql_specs = (
            ", ".join(f"{name} = '{value}'" for name, value in spec.items())
            for spec in new_specs
        )
        table.spark.sql(
            f"ALTER TABLE {batch_table} ADD {' '.join(f'PARTITION ({spec})' for spec in sql_specs)}"
        )

    active = ", ".join(f"'{'/'.join(values)}'" for values in partitions) or "NULL"
    sql = f"SELECT {columns} FROM {batch_table} WHERE concat_ws('/', {', '.join(table.PARTITIONED_BY)}) IN ({active})"
    if history_path := table.history_path():
        sql += f" UNION ALL SELECT {columns} FROM {_register_table(table, namespace, history_path)}"
        if isinstance(table, DayTable) and (replaced_days := table.replaced_days()):
            date_literals = ", ".join(f"DATE '{day}'" for day in replaced_days)
            sql += f" WHERE {utc_date_sql(quoted(table.time_column))} NOT IN ({date_literals})"
    return sql


def _register_table(
    table: Table, namespace: str, path: str, partition_clause: str = ""
) -> str:
    # The name includes a hash of the path, so a registered table never has to be dropped.
    name = f"{quoted(namespace)}.{table.name}_files_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    location = qualify_path(table.spark, path).replace("\\", "\\\\").replace("'", "\\'")
    table.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({table.schema}) USING parquet {partition_clause} LOCATION '{location}'"
    )
    return name
