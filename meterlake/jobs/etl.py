"""The main ETL job, from delivered files to published balances, with daily and backfill entry points."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.jobs import publishing, staging
from meterlake.jobs.loading import CoreLoad
from meterlake.operators.loading import BY_PATH, METER_BY_CODE
from meterlake.operators.parsing import DEFAULT_PROFILE, SourceProfile
from meterlake.plans.scratch import materialize, scratch_scope
from meterlake.sources.files import FILE_STATE, FileArchive, FileSource, folder_date
from meterlake.sources.load_table import LoadSelection, load_ids, filter_by_loads
from meterlake.sources.tables import BatchFolder, with_inserted_at
from meterlake.sources.warehouse import Warehouse

STEPS = ("ingest", "parse", "enrich", "load", "publish")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunOptions:
    """Configuration for an ETL run.

    `steps` run in the order of `STEPS`. `load_id` (one id, several ids or a DataFrame of ids) restricts them to
    those registered loads and forces reprocessing. `dry_run` skips the load step, so nothing is written to
    the core tables. `undated` also includes files located directly under raw/.
    """

    steps: Sequence[str] = STEPS
    load_id: LoadSelection | None = None
    dry_run: bool = False
    undated: bool = False
    profile: SourceProfile = DEFAULT_PROFILE
    arrival: Sequence[str] = BY_PATH
    meter_key: Sequence[str] = METER_BY_CODE

    def __post_init__(self):
        unknown_steps = [step for step in self.steps if step not in STEPS]
        if unknown_steps:
            raise ValueError(
                f"Unknown steps {unknown_steps}; choose from {list(STEPS)}"
            )


ALL_STEPS = RunOptions()


@dataclass(frozen=True)
class FinishedRun:
    """Result of an ETL run: the loads it covered and the measurements table version at its start."""

    warehouse: Warehouse
    loads: LoadSelection | None
    started_from: int

    def report(self) -> DataFrame:
        """Return each load's parse outcome and the number of measurements inserted since the run started."""
        appended_df = self.warehouse.measurements.appended_since(self.started_from)
        counts_df = appended_df.groupBy("load_id").agg(
            F.count("*").alias("rows_inserted")
        )
        outcomes_df = self.warehouse.parse_outcomes.read(self.loads).drop("inserted_at")
        return outcomes_df.join(counts_df, "load_id", "full").fillna(
            {"status": "staged", "rows_inserted": 0}
        )

    def unknown_loads(self) -> DataFrame:
        """Return the requested `load_id` values that are neither registered nor staged."""
        requested_df = load_ids(
            self.warehouse.spark, [] if self.loads is None else self.loads
        )
        known_dfs = (
            df.select("load_id")
            for df in (self.warehouse.registry.read(), self.warehouse.staged.loads())
        )
        return requested_df.join(
            filter_by_loads(DataFrame.unionByName(*known_dfs), requested_df),
            "load_id",
            "left_anti",
        )


class RunStopped(Exception):
    """Raised when a run is intentionally aborted between two writes."""


def stop_after(table_name: str) -> Callable[[BatchFolder], None]:
    """Return an `on_commit` hook for recovery tests that raises `RunStopped` after the given table is written."""

    def on_commit(table: BatchFolder) -> None:
        if table.name == table_name:
            raise RunStopped(f"stopped after writing {table_name}")

    return on_commit


def run_etl(
    warehouse: Warehouse,
    files: FileSource | DataFrame | None = None,
    options: RunOptions = ALL_STEPS,
) -> FinishedRun:
    """Run the selected steps on files from a folder or DataFrame, or on the staged loads if `files` is None.

    Each step processes its loads in one batch and skips those it has already completed. Reruns are
    therefore idempotent, and an interrupted run can be resumed by starting it again.
    """
    source = (
        FileArchive(files) if isinstance(files, DataFrame) else files and files.afresh()
    )
    has_load_ids = options.load_id is not None
    if has_load_ids and source is None and "parse" in options.steps:
        raise ValueError(
            "Parsing a load again needs the drop folder; name it, or leave out the parse step"
        )
    warehouse.check_setting("meter_key", options.meter_key)
    run = FinishedRun(warehouse, options.load_id, warehouse.measurements.version())
    if source is not None and not has_load_ids:
        run = replace(
            run, loads=staging.list_deliveries(warehouse, source, options.undated)
        )

    with scratch_scope(warehouse.spark):
        stage = partial(
            staging.stage_deliveries,
            warehouse,
            parse="parse" in options.steps,
            profile=options.profile,
        )
        if source is not None and has_load_ids:
            registry_df = materialize(
                filter_by_loads(warehouse.registry.read(), run.loads).select(
                    "load_id", *FILE_STATE
                )
            )
            stage(
                source.narrowed_to(registry_df),
                registry_df,
                register=False,
                parse_again=True,
            )
        elif source is not None:
            stage(source, run.loads, register="ingest" in options.steps)
        _enrich_and_load(warehouse, run.loads, options)
        if "publish" in options.steps:
            publishing.publish(warehouse)
    return run


def reparse(
    warehouse: Warehouse,
    files: FileSource | DataFrame,
    loads: LoadSelection,
    profile: SourceProfile = DEFAULT_PROFILE,
) -> FinishedRun:
    """Reparse loads from their registered file paths, then load and publish those that succeed.

    If parsing fails or the file is missing, the failure is recorded, the load keeps its previously staged rows and
    its downstream steps are skipped. Unknown ids do not raise; `FinishedRun.unknown_loads` lists them.
    """
    meter_key = warehouse.setting("meter_key", METER_BY_CODE)
    return run_etl(
        warehouse,
        files,
        RunOptions(STEPS[1:], loads, profile=profile, meter_key=meter_key),
    )


def run_day(
    warehouse: Warehouse,
    source: FileSource,
    day: date | None = None,
    options: RunOptions = ALL_STEPS,
) -> FinishedRun:
    """Run the ETL on one day's folder (default: today). Intended to be rerun as new files arrive."""
    day = day or date.today()
    if not source.existing_days([day]):
        raise FileNotFoundError(f"There is no delivery folder raw/{day}")
    return run_etl(warehouse, source.on_days([day]), options)


def backfill(
    warehouse: Warehouse,
    source: FileSource,
    start: date,
    end: date,
    options: RunOptions = ALL_STEPS,
) -> DataFrame:
    """Run the ETL from `start` to `end` inclusive and return a report per date. Missing folders are skipped.

    All days are processed in one run. Paths sort by date, so the result is the same as running them sequentially.
    """
    if start > end:
        raise ValueError(f"The start {start} is after the end {end}")
    num_days = (end - start).days + 1
    existing_days = source.existing_days(
        [start + timedelta(days=offset) for offset in range(num_days)]
    )
    agg_exprs = {
        "files": F.count("*"),
        "files_failed": F.count_if(F.col("status").isin(*staging.FAILURES)),
        "rows_staged": F.sum("rows_staged"),
        "rows_inserted": F.sum("rows_inserted"),
    }
    folder_stats_df = (
        run_etl(warehouse, source.on_days(existing_days), options)
        .report()
        .groupBy(folder_date().alias("folder_date"))
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    day = F.date_add(F.lit(start), F.col("id").cast("int"))
    status = F.when(day.isin(existing_days), "done").otherwise("skipped")
    return (
        warehouse.spark.range(num_days, numPartitions=1)
        .select(day.alias("folder_date"), status.alias("status"))
        .join(folder_stats_df, "folder_date", "left")
        .fillna(0, list(agg_exprs))
    )


def _enrich_and_load(
    warehouse: Warehouse, loads: LoadSelection | None, options: RunOptions
) -> None:
    should_enrich = "enrich" in options.steps
    should_load = "load" in options.steps and not options.dry_run
    if not (should_enrich or should_load):
        return
    pending_df = materialize(
        _get_pending_loads(warehouse, loads, again=options.load_id is not None)
    )
    num_to_enrich, num_to_load = pending_df.agg(
        F.count_if("to_enrich"), F.count_if("to_load")
    ).first()
    log.info(
        "%d loads wait to be enriched and %d to enter the core",
        num_to_enrich,
        num_to_load,
    )
    if should_enrich and num_to_enrich:
        staging.enrich(warehouse, pending_df.filter("to_enrich"))
    if should_load and num_to_load:
        to_load_df = pending_df.filter("to_load")
        CoreLoad(
            warehouse,
            warehouse.staged.read(to_load_df),
            options.arrival,
            options.meter_key,
        ).add_measurements()
        staged_version = F.lit(warehouse.staged.version()).cast("long")
        warehouse.finished_loads.append(
            with_inserted_at(to_load_df.withColumn("as_of", staged_version))
        )


def _get_pending_loads(
    warehouse: Warehouse, loads: LoadSelection | None, again: bool
) -> DataFrame:
    """Return loads staged since a step last processed them, excluding those whose latest parse failed."""
    state_dfs = [
        warehouse.staged.loads().select("load_id", "version"),
        warehouse.reading_times.loads().select(
            "load_id", F.col("as_of").alias("enrich")
        ),
        warehouse.finished_loads.read().select("load_id", F.col("as_of").alias("load")),
        warehouse.parse_outcomes.read(loads).select(
            "load_id", F.col("status").isin(*staging.FAILURES).alias("failed")
        ),
    ]
    pending_flags = (
        ((F.max("version") > F.coalesce(F.max(step), F.lit(-1))) | again).alias(
            f"to_{step}"
        )
        for step in ("enrich", "load")
    )
    return (
        filter_by_loads(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), state_dfs),
            loads,
        )
        .groupBy("load_id")
        .agg(
            ((F.count("version") > 0) & (F.count_if("failed") == 0)).alias("sound"),
            *pending_flags,
        )
        .filter("sound AND (to_enrich OR to_load)")
    )
