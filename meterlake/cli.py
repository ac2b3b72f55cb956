"""Command-line interface for scheduled and manually triggered jobs."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterlake.filesystem import qualify_path
from meterlake.jobs import etl, publishing
from meterlake.jobs.quality import QualityRun
from meterlake.operators.balances import sum_columns
from meterlake.operators.loading import METER_BY_CHANNEL, METER_BY_CODE
from meterlake.operators.parsing import DEFAULT_PROFILE, SourceProfile
from meterlake.plans.scratch import scratch_scope
from meterlake.schemas import EXCHANGE_SCHEMAS
from meterlake.session import build_session
from meterlake.sources.database import Database
from meterlake.sources.datasets import CORE_TABLES, table_path
from meterlake.sources.files import MAX_FILE_BYTES, DropFolder
from meterlake.sources.tables import BatchFolder
from meterlake.sources.warehouse import Warehouse
from meterlake.streaming.ingest import FileStream

log = logging.getLogger("meterlake")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 2 for an invalid request; failed files do not affect the exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(args.log_level)
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.command(_open_warehouse(spark, args), args)
    except (ValueError, FileNotFoundError) as error:
        log.error("%s", error)
        return 2
    return 0


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    """Open the warehouse and validate its history path, which is pinned on the first write."""
    history_dir = args.history and qualify_path(spark, args.history)

    def on_commit(table: BatchFolder) -> None:
        warehouse.fix_setting("history", history_dir)
        log.info("Wrote %s", table.name)

    history_paths = history_dir and {
        name: table_path(history_dir, name) for name in CORE_TABLES
    }
    warehouse = Warehouse(
        spark, args.warehouse, history_paths, on_commit, args.namespace
    )
    warehouse.check_setting("history", history_dir)
    return warehouse


def _get_drop_folder(
    warehouse: Warehouse, args: argparse.Namespace
) -> DropFolder | None:
    return args.drop and DropFolder(warehouse.spark, args.drop, args.max_file_bytes)


def _run(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the ETL steps on all delivered files, or on the staged loads if --drop is omitted."""
    run = etl.run_etl(
        warehouse, _get_drop_folder(warehouse, args), _build_run_options(args)
    )
    for (load_id,) in run.unknown_loads().collect() if args.load_id else ():
        log.warning("There is no load %s", load_id)
    _show_outcomes(run)


def _run_today(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the ETL steps on one day's folder."""
    _show_outcomes(
        etl.run_day(
            warehouse,
            _get_drop_folder(warehouse, args),
            args.day,
            _build_run_options(args),
        )
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the ETL steps on the daily folders in a date range."""
    report_df = etl.backfill(
        warehouse,
        _get_drop_folder(warehouse, args),
        args.start,
        args.end,
        _build_run_options(args),
    )
    report_df.orderBy("folder_date").show(
        (args.end - args.start).days + 1, truncate=False
    )


def _watch(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load files as they arrive, resuming where the last watch stopped."""
    FileStream(warehouse, _build_run_options(args)).start(
        _get_drop_folder(warehouse, args), args.every
    ).awaitTermination()


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Recompute both balance tables for all days."""
    publishing.publish(warehouse, rebuild=True)


def _run_quality_checks(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the data quality suite on the staged loads and store its results."""
    results_df = (
        QualityRun(warehouse, args.name)
        .check_table(warehouse.staged, args.load_id)
        .results.read()
    )
    failed_loads = F.count_if(~F.col("success")).alias("failed_loads")
    results_df.groupBy("check_name").agg(
        *sum_columns("evaluated", "unexpected"), failed_loads
    ).show(truncate=False)


def _publish_features(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Publish the balances and the calendar, and validate the feature views."""
    publishing.publish_features(warehouse)
    publishing.check_feature_views(warehouse).show(truncate=False)


def _export(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Export the monthly report as CSV and, with --database, the selected tables over JDBC."""
    publishing.export_monthly_report(warehouse)
    print(warehouse.monthly_report.path)
    if args.database:
        publishing.export_tables(
            warehouse, Database(warehouse.spark, args.database), args.tables.split(",")
        )


def _run_sql(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a SQL query against the flat view, balances and feature views, and show the result."""
    publishing.register_views(warehouse)
    warehouse.spark.catalog.setCurrentDatabase(args.namespace)
    warehouse.spark.sql(args.statement).show(args.rows, truncate=False)


def _compact(warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compact small files from recent loads, and list the folders that are no longer needed."""
    unused_dirs = warehouse.compact()
    publishing.register_views(warehouse)
    print(*unused_dirs, sep="\n")


def _show_outcomes(run: etl.FinishedRun) -> None:
    by_status = run.report().groupBy("status")
    by_status.agg(
        F.count("*").alias("files"), *sum_columns("rows_staged", "rows_inserted")
    ).show(truncate=False)


def _build_run_options(args: argparse.Namespace) -> etl.RunOptions:
    return etl.RunOptions(
        steps=args.steps.lower().replace(",", " ").split(),
        load_id=args.load_id,
        dry_run=args.dry_run,
        undated=args.undated,
        profile=(
            SourceProfile(**json.loads(args.profile.read_text("utf-8")))
            if args.profile
            else DEFAULT_PROFILE
        ),
        meter_key=METER_BY_CHANNEL if args.channels else METER_BY_CODE,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="meterlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--warehouse", required=True, help="root folder of the warehouse"
        )
        subparser.add_argument(
            "--history", help="dataset folder with core tables to build on"
        )
        subparser.add_argument(
            "--namespace",
            default="default",
            help="catalog database of the published views",
        )
        subparser.add_argument(
            "--master", help="Spark master, if not set by spark-submit"
        )
        subparser.add_argument("--log-level", default="INFO", type=str.upper)
        return subparser

    def add_etl_command(
        name: str, handler, needs_drop: bool = True
    ) -> argparse.ArgumentParser:
        subparser = add_command(name, handler)
        subparser.add_argument(
            "--drop", required=needs_drop, help="folder that holds raw/YYYY-MM-DD/"
        )
        subparser.add_argument(
            "--steps", default=",".join(etl.STEPS), help="any of %(default)s"
        )
        subparser.add_argument(
            "--load-id",
            action="append",
            help="run the steps again for this load; may be repeated",
        )
        subparser.add_argument(
            "--max-file-bytes",
            type=int,
            default=MAX_FILE_BYTES,
            help="larger files are reported",
        )
        subparser.add_argument(
            "--dry-run", action="store_true", help="write nothing to the core tables"
        )
        subparser.add_argument(
            "--undated",
            action="store_true",
            help="also take files that lie in raw/ itself",
        )
        subparser.add_argument(
            "--profile", type=Path, help="JSON file with a source profile"
        )
        subparser.add_argument(
            "--channels",
            action="store_true",
            help="identify meters by ITP, code and metric",
        )
        return subparser

    add_etl_command("run", _run, needs_drop=False)
    add_etl_command("today", _run_today).add_argument(
        "--day", type=date.fromisoformat, help="default: the current date"
    )
    backfill = add_etl_command("backfill", _backfill)
    backfill.add_argument("start", type=date.fromisoformat)
    backfill.add_argument("end", type=date.fromisoformat)
    add_etl_command("watch", _watch).add_argument(
        "--every", help="such as '5 minutes'; default: stop when caught up"
    )
    add_command("rebuild", _rebuild)
    quality = add_command("quality", _run_quality_checks)
    quality.add_argument("--load-id", help="check this load only")
    quality.add_argument(
        "--name",
        default=f"{datetime.now(UTC):%Y%m%d-%H%M%S}",
        help="name of the stored run",
    )
    add_command("features", _publish_features)
    export = add_command("export", _export)
    export.add_argument("--database", help="JDBC address")
    export.add_argument(
        "--tables",
        default="hourly_balance",
        help=f"any of {','.join(EXCHANGE_SCHEMAS)}",
    )
    sql = add_command("sql", _run_sql)
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=50, help="how many rows to show")
    add_command("compact", _compact)
    return parser
