"""Staging jobs: register source files, then stage and enrich their readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators import corrections, gating, irregular
from meterlake.operators.features import reading_times
from meterlake.operators.parsing import (
    DEFAULT_PROFILE,
    READING_COLUMNS,
    SourceProfile,
    parse_rows,
    with_layout,
)
from meterlake.operators.profiling import parsed_date_cell, profile_sheets
from meterlake.plans.joins import join_lookup, join_summary
from meterlake.plans.scratch import materialize, scratch_scope
from meterlake.plans.sizing import materialize_if_large
from meterlake.sources.files import FILE_STATE, FileSource, discover, file_name
from meterlake.sources.load_table import LoadSelection, filter_by_loads
from meterlake.sources.sheets import decode, sheet_rows, unreadable
from meterlake.sources.tables import with_inserted_at
from meterlake.sources.warehouse import Warehouse

# Parse statuses that exclude a load from downstream processing.
FAILURES = ("unreadable", "rejected")


def quarantine_unreadable_files(warehouse: Warehouse, blocks: DataFrame) -> DataFrame:
    """Record files that failed to decode in `unreadable_files`, and return the rows of the remaining files."""
    blocks = materialize(blocks)
    warehouse.unreadable_files.append(with_inserted_at(unreadable(blocks)))
    return sheet_rows(blocks)


def recover_readings(
    warehouse: Warehouse,
    all_sheets: DataFrame,
    profile: SourceProfile = DEFAULT_PROFILE,
) -> DataFrame:
    """Extract readings from irregularly formatted sheets, and record skipped row counts by reason in `skipped_rows`."""
    classified = materialize(irregular.classify_rows(all_sheets, profile))
    by_reason = classified.dropna(subset="skipped").groupBy(
        "file_path", "sheet", F.col("skipped").alias("reason")
    )
    warehouse.skipped_rows.append(
        with_inserted_at(by_reason.agg(F.count("*").alias("row_count")))
    )
    return classified.filter(F.isnull("skipped")).drop("skipped")


def list_deliveries(
    warehouse: Warehouse, source: FileSource, undated: bool = False
) -> DataFrame:
    """Return the `load_id` and `FILE_STATE` columns for every delivered spreadsheet.

    A registered file that was touched or copied again has a new modification time but is still the same load. Its new
    state is recorded in `touched_files` so later runs can identify it without reopening it.
    """
    state_cols = ["load_id", *FILE_STATE]
    known = (
        warehouse.registry.read()
        .select(state_cols)
        .unionByName(warehouse.touched_files.read())
    )
    listing = materialize(source.deliveries(known, undated))
    if warehouse.registry.version():
        with scratch_scope(warehouse.spark):
            prior_states = materialize_if_large(filter_by_loads(known, listing))
            touched = listing.join(prior_states, "load_id", "left_semi").join(
                prior_states, state_cols, "left_anti"
            )
            if not touched.isEmpty():
                warehouse.touched_files.append(touched)
    return listing


def stage_deliveries(
    warehouse: Warehouse,
    source: FileSource,
    listing: DataFrame,
    *,
    register: bool = True,
    parse: bool = True,
    parse_again: bool = False,
    profile: SourceProfile = DEFAULT_PROFILE,
) -> None:
    """Register and parse the pending loads in `listing`. Only their files are opened, and each is decoded once.

    A load needs parsing until it has been parsed with this profile or loaded into the core tables, so a dry run never
    affects what a later run loads. Each file is staged or quarantined as a whole, and its outcome is recorded
    either way. The outcome is written last, so files from an interrupted run are parsed again on the next run.
    """
    same_profile = F.col("profile") == profile.fingerprint()
    processed_loads = (
        warehouse.parse_outcomes.read(listing).filter(same_profile).select("load_id")
    )
    processed_loads = processed_loads.unionByName(
        warehouse.finished_loads.read().select("load_id")
    )
    is_registered = F.col("registered").isNotNull()
    is_processed = F.col("settled").isNotNull()
    work = materialize_if_large(
        listing.transform(_flag_known, warehouse.registry.read(), "registered")
        .transform(_flag_known, processed_loads, "settled")
        .withColumn("to_register", ~is_registered & register)
        .withColumn(
            "to_parse",
            (is_registered | register) & (~is_processed | parse_again) & parse,
        )
        .filter(F.col("to_register") | F.col("to_parse"))
    )
    if work.isEmpty():
        return
    source_files = discover(source.files(work), undated=True).drop("load_id")
    deliveries = join_lookup(
        source_files, work.select("file_path", "load_id"), "file_path"
    )
    parsed = _decode_and_parse_files(
        deliveries, profile, with_dates=register, with_readings=parse
    )
    files = materialize(
        _judge_files(parsed, work).withColumn("profile", F.lit(profile.fingerprint()))
    )
    if register:
        loads = files.filter("to_register").withColumn(
            "row_count", F.col("row_count").cast("int")
        )
        warehouse.registry.append(with_inserted_at(loads))
    if parse:
        _write_parse_results(warehouse, parsed, files.filter("to_parse"))


def enrich(warehouse: Warehouse, loads: LoadSelection | None = None) -> None:
    """Compute and overwrite the time attributes of staged rows for the selected loads (all by default)."""
    time_attributes = with_inserted_at(reading_times(warehouse.staged.read(loads)))
    loads_to_replace = warehouse.staged.loads() if loads is None else loads
    warehouse.reading_times.replace_loads(
        time_attributes, loads_to_replace, as_of=warehouse.staged.version()
    )


def replace_staged(
    warehouse: Warehouse, readings: DataFrame, requested_loads: DataFrame | None = None
) -> None:
    """Replace staged loads with their reparsed rows.

    A load with an invalid row keeps its existing data and is recorded in `failed_replacements`. A load in
    `requested_loads` with no rows in `readings` is cleared.
    """
    load_results = materialize(gating.validate_loads(readings))
    loads = load_results.filter("accepted").select("load_id")
    accepted_readings = filter_by_loads(readings, loads)
    if requested_loads is not None:
        loads = loads.unionByName(
            requested_loads.select("load_id").join(load_results, "load_id", "left_anti")
        )
    _stage(warehouse, accepted_readings, loads)
    rejected_loads = load_results.filter(~F.col("accepted")).withColumn(
        "reason", gating.rejection_reason()
    )
    warehouse.failed_replacements.append(with_inserted_at(rejected_loads))


def record_versions(warehouse: Warehouse, reparsed: DataFrame) -> DataFrame:
    """Write the readings of corrected loads, soft-deleting removed readings, and return the changed rows."""
    loads = materialize(
        gating.validate_loads(reparsed).filter("accepted").select("load_id")
    )
    diff = materialize(
        corrections.compare_versions(
            warehouse.staged.read(loads), filter_by_loads(reparsed, loads)
        )
    )
    warehouse.reading_versions.replace_loads(corrections.with_soft_deletes(diff), loads)
    return diff.filter(F.col("change").isNotNull())


def _flag_known(listing: DataFrame, known: DataFrame, flag: str) -> DataFrame:
    # Semi join first to filter the ever-growing table to this run's loads without shuffling it.
    matched_loads = (
        filter_by_loads(known, listing)
        .select("load_id")
        .distinct()
        .withColumn(flag, F.lit(True))
    )
    return listing.join(matched_loads, "load_id", "left")


def _stage(warehouse: Warehouse, readings: DataFrame, loads: DataFrame) -> None:
    """Replace the staged rows of `loads`. Implausible values are flagged for the quality suite, not dropped."""
    warehouse.staged.replace_loads(
        with_inserted_at(gating.with_row_quality(readings)), loads
    )


def _decode_and_parse_files(
    deliveries: DataFrame, profile: SourceProfile, with_dates: bool, with_readings: bool
) -> DataFrame:
    """Return each data row with its date cell (needed only by the registry), its parsed reading, or both."""
    blocks = with_layout(decode(deliveries), profile)
    parsed = parse_rows(sheet_rows(blocks, keep_empty=True), profile)
    reading_cols = (
        F.when(F.lit(with_readings), F.col(name)).alias(name)
        for name in READING_COLUMNS
    )
    date_cell = F.when(F.lit(with_dates), parsed_date_cell(profile)).alias("date_cell")
    return materialize(
        parsed.select(
            "load_id", "file_name", "error", "row_num", *reading_cols, date_cell
        )
    )


def _write_parse_results(
    warehouse: Warehouse, parsed: DataFrame, files: DataFrame
) -> None:
    readings = parsed.filter(F.col("row_num").isNotNull()).withColumnRenamed(
        "file_name", "source_file"
    )
    accepted = files.filter(F.col("status").isin("staged", "empty"))
    rejected = files.filter(F.col("status") == "rejected").select(
        "load_id", F.lit("bad").alias("quality"), "reason"
    )
    _stage(warehouse, filter_by_loads(readings, accepted), accepted)
    warehouse.quarantine.replace_loads(
        with_inserted_at(join_summary(readings, rejected, "load_id")), files
    )
    warehouse.parse_outcomes.replace_loads(with_inserted_at(files), files)


def _judge_files(parsed: DataFrame, work: DataFrame) -> DataFrame:
    """Return the profiling statistics, `status` and failure `reason` for each load in `work`."""
    failure_conditions = {
        "bad_rows": gating.has_missing_required(),
        **gating.null_conditions(),
    }
    row_conditions = {
        name: F.col("row_num").isNotNull() & condition
        for name, condition in failure_conditions.items()
    }
    is_readable = F.col("error").isNull()
    row_count = F.col("row_count")
    bad_rows = F.col("bad_rows")
    status = (
        F.when(~is_readable, "unreadable")
        .when(row_count == 0, "empty")
        .when(bad_rows > 0, "rejected")
        .otherwise("staged")
    )
    load_stats = work.join(
        profile_sheets(parsed, ("load_id", "error"), **row_conditions),
        "load_id",
        "left",
    )
    error = F.when(row_count.isNull(), "the file is missing").otherwise(F.col("error"))
    return load_stats.withColumn("error", error).withColumns(
        {
            "file_name": file_name(),
            "status": status,
            "reason": F.coalesce("error", gating.rejection_reason()),
            "rows_staged": F.when(bad_rows == 0, row_count).otherwise(0),
            "row_count": F.when(is_readable, row_count),
            "bad_rows": F.when(is_readable, bad_rows),
        }
    )
