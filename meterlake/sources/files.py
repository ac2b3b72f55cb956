"""Discover delivered files, which land in date directories: raw/YYYY-MM-DD/NAME."""

import fnmatch
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake import filesystem
from meterlake.functions.ids import stable_id
from meterlake.plans.joins import join_lookup, join_summary
from meterlake.plans.ordering import with_position
from meterlake.plans.scratch import materialize
from meterlake.sources.datasets import UNLIMITED_FILE_AGE
from meterlake.sources.tables import empty_dataframe

DEFAULT_PATTERNS = ("*.csv", "*.xlsx")
# A single task holds the whole file in memory, plus several copies while decoding it.
MAX_FILE_BYTES = 512 << 20
FILES_PER_MICRO_BATCH = 100_000

# Metadata columns that are available without opening the file.
FILE_STATE = ("file_path", "modified_at", "size_bytes")

_DATED_FOLDER_PATTERN = r"\Araw/((?!0000)\d{4}-\d\d-\d\d)/"
# Names that begin with ~$ are the lock files of open spreadsheets.
_SPREADSHEET_PATTERN = r"(?!~\$)[^/]*\.(?i:xlsx|xls|csv)\z"
_FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint"


@dataclass(frozen=True)
class DropFolder:
    """A landing zone for delivered files; `root` is the parent directory of raw/.

    Files are listed first, and only those that a job requests are opened. `days` restricts the listing to those
    date directories, and `paths` restricts it to a DataFrame of `file_path` values.
    """

    spark: SparkSession
    root: str
    max_file_bytes: int = MAX_FILE_BYTES
    days: Sequence[date] | None = None
    paths: DataFrame | None = None

    def existing_days(self, days: Sequence[date]) -> list[date]:
        """Return the subset of `days` that have a directory, even an empty one."""
        dir_names = {
            path.rpartition("/")[2]
            for path in filesystem.glob(self.spark, f"{self.root}/raw/*")
        }
        return [day for day in days if day.isoformat() in dir_names]

    def on_days(self, days: Sequence[date]) -> "DropFolder":
        """Return a copy restricted to the directories for `days`; other directories are not listed."""
        return replace(self, days=self.existing_days(days))

    def narrowed_to(self, paths_df: DataFrame) -> "DropFolder":
        """Return a copy restricted to the given `file_path` values; only their directories are listed."""
        days = [day for (day,) in paths_df.select(folder_date()).distinct().collect()]
        return replace(
            self if None in days else self.on_days(days),
            paths=paths_df.select("file_path"),
        )

    def afresh(self) -> "DropFolder":
        """Return a copy without the cached listing, so it reflects the current state of the file system."""
        return replace(self)

    def stream(self, files_per_batch: int = FILES_PER_MICRO_BATCH) -> DataFrame:
        """Stream the `FILE_STATE` columns of existing and newly arriving files, oldest first."""
        reader = self.spark.readStream.format("binaryFile").schema(
            f"{_FILE_LISTING_SCHEMA}, content binary"
        )
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": UNLIMITED_FILE_AGE,
            "maxFilesPerTrigger": files_per_batch,
        }
        return reader.load(f"{self.root}/raw", **options).select(*self._state())

    @cached_property
    def listing(self) -> DataFrame:
        """The `FILE_STATE` columns of every file, with a `handle` (path hash) for each file that Spark can scan."""
        listing_df = materialize(self._scan.select(*self._state(), "handle"))
        # The scan skips hidden and empty files, so list those directly from the file system.
        patterns = [
            f"{directory}/{subdir}[_.]*"
            for directory in self._folders
            for subdir in ("", "*/")
        ]
        input_files = self._scan.inputFiles()
        if len(input_files) > listing_df.count():
            uris_df = self.spark.createDataFrame(
                [(uri,) for uri in input_files], "address string"
            )
            empty_files = uris_df.join(
                listing_df, _hash_path(F.col("address")) == F.col("handle"), "left_anti"
            ).collect()
            patterns += (filesystem.escape_glob(unquote(uri)) for (uri,) in empty_files)
        if skipped_files := [
            file
            for pattern in patterns
            for file in filesystem.list_file_statuses(self.spark, pattern)
        ]:
            skipped_df = self.spark.createDataFrame(
                skipped_files, _FILE_LISTING_SCHEMA
            ).select(*self._state())
            listing_df = listing_df.unionByName(
                materialize(skipped_df), allowMissingColumns=True
            )
        return (
            listing_df
            if self.paths is None
            else join_summary(listing_df, self.paths, "file_path", "left_semi")
        )

    def deliveries(self, registry_df: DataFrame, undated: bool = False) -> DataFrame:
        """Return `load_id` and `FILE_STATE` for every spreadsheet. Unchanged registered files are not reopened."""
        listing_df = self.listing.filter(is_delivery(undated)).select(*FILE_STATE)
        previously_read_df = registry_df.filter(
            F.col("load_id") != _load_id(F.lit(None))
        ).select("load_id", *FILE_STATE)
        unchanged_df = materialize(
            join_summary(previously_read_df, listing_df, FILE_STATE, "left_semi")
        )
        new_files_df = self.files(
            listing_df.join(unchanged_df, "file_path", "left_anti")
        )
        return unchanged_df.unionByName(
            discover(new_files_df, undated).select(*unchanged_df.columns)
        )

    def files(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read `FILE_STATE` and `content` for all files, or only those whose `file_path` is in `paths_df`.

        No other files are opened. Oversized and hidden files are returned with an `error` instead of their content.
        """
        size = F.col("size_bytes")
        error = (
            F.when(
                size > self.max_file_bytes,
                f"larger than {self.max_file_bytes} bytes; deliver it in parts",
            )
            .when(
                (size > 0) & F.isnull("handle"),
                "its name begins with '_' or '.', which hides it; rename it",
            )
            .alias("error")
        )
        selected_df = self.listing.select("*", error)
        if paths_df is not None:
            selected_df = materialize(
                selected_df.join(paths_df, "file_path", "left_semi")
            )
        is_readable = F.isnotnull("handle") & F.isnull("error")
        # Collects eight bytes per file, far less than Spark holds to plan the scan. The filter prunes that plan's files.
        path_hashes = (
            selected_df.filter(is_readable)
            .select("handle")
            .toArrow()["handle"]
            .to_pylist()
        )
        content_df = self._scan.filter(
            f"handle IN ({', '.join(map(str, path_hashes)) or 'NULL'})"
        )
        skipped_df = selected_df.filter(~is_readable).select(
            *FILE_STATE, F.when(size == 0, F.lit(b"")).alias("content"), "error"
        )
        return content_df.select(*self._state(), "content").unionByName(
            skipped_df, allowMissingColumns=True
        )

    @cached_property
    def _folders(self) -> list[str]:
        if self.days is None:
            return filesystem.glob(self.spark, f"{self.root}/raw")
        return [f"{self.root}/raw/{day}" for day in self.days]

    @cached_property
    def _scan(self) -> DataFrame:
        if not self._folders:
            return empty_dataframe(
                self.spark, f"{_FILE_LISTING_SCHEMA}, content binary, handle bigint"
            )
        scan_df = self.spark.read.load(
            self._folders,
            "binaryFile",
            recursiveFileLookup=True,
            ignoreMissingFiles=True,
        )
        return scan_df.withColumn("handle", _hash_path(F.col("_metadata.file_path")))

    def _state(self) -> list[Column]:
        prefix = F.lit(filesystem.qualify_path(self.spark, self.root).rstrip("/") + "/")
        metadata_columns = (
            F.substr("path", F.length(prefix) + 1),
            F.col("modificationTime"),
            F.col("length"),
        )
        return [
            column.alias(name) for name, column in zip(FILE_STATE, metadata_columns)
        ]


def _hash_path(uri: Column) -> Column:
    # Spark formats local file URIs with one slash in some places and three in others.
    return F.xxhash64(F.replace(uri, F.lit(":///"), F.lit(":/")))


@dataclass(frozen=True)
class FileArchive:
    """Delivered files stored in a table of path, modification time and content, to avoid listing many small files.

    Mirrors the `DropFolder` interface. Parquet skips row groups but not individual rows, so reads cover whole days.
    """

    table: DataFrame

    def existing_days(self, days: Sequence[date]) -> list[date]:
        """Return the subset of `days` that have at least one file of any type."""
        days_df = self.on_days(days).table.select(folder_date()).distinct()
        return sorted(day for (day,) in days_df.collect())

    def on_days(self, days: Sequence[date]) -> "FileArchive":
        """Return a copy restricted to the directories for `days`."""
        if not days:
            return FileArchive(self.table.limit(0))
        # The path range predicate is pushed down to the Parquet scan; '0' is the character after '/'.
        in_range = F.col("file_path").between(f"raw/{min(days)}/", f"raw/{max(days)}0")
        return FileArchive(self.table.filter(in_range & folder_date().isin(list(days))))

    def narrowed_to(self, paths_df: DataFrame) -> "FileArchive":
        """Return a copy restricted to the min/max range of `file_path` in `paths_df`."""
        min_path, max_path = paths_df.agg(
            F.min("file_path"), F.max("file_path")
        ).first()
        return FileArchive(
            self.table.filter(F.col("file_path").between(min_path, max_path))
        )

    def afresh(self) -> "FileArchive":
        """Return self, since the archive is immutable."""
        return self

    def deliveries(self, registry_df: DataFrame, undated: bool = False) -> DataFrame:
        """Return `load_id` and `FILE_STATE` for every spreadsheet."""
        return discover(self.table, undated).select("load_id", *FILE_STATE)

    def files(self, paths_df: DataFrame | None = None) -> DataFrame:
        """Read all files, or only those in `paths_df`, skipping row groups outside their `file_path` range."""
        if paths_df is None:
            return self.table
        return join_lookup(
            self.narrowed_to(paths_df).table, paths_df, "file_path", "left_semi"
        )


FileSource = DropFolder | FileArchive


def folder_date() -> Column:
    """Extract the directory date from `file_path`, or null if it has no valid date."""
    return F.regexp_extract("file_path", _DATED_FOLDER_PATTERN, 1).try_cast("date")


def file_name() -> Column:
    """Extract the file name from `file_path`."""
    return F.substring_index("file_path", "/", -1)


def is_delivery(undated: bool = False) -> Column:
    """Check whether `file_path` is a spreadsheet directly in a date directory or, if `undated` is set, in raw/."""
    is_dated = (
        F.col("file_path").rlike(_DATED_FOLDER_PATTERN + _SPREADSHEET_PATTERN)
        & folder_date().isNotNull()
    )
    return (
        is_dated | F.col("file_path").rlike(rf"\Araw/{_SPREADSHEET_PATTERN}")
        if undated
        else is_dated
    )


def discover(files_df: DataFrame, undated: bool = False) -> DataFrame:
    """Filter to delivered spreadsheets and add metadata; `error` holds any known reason a file cannot be decoded.

    `load_id` is deterministic in path and content: the same file always gets the same ID, while a file corrected
    in place becomes a new load. If the content is unavailable, size and modification time are used instead.
    """
    extension = F.lower(F.substring_index("file_path", ".", -1))
    defaults = {
        "size_bytes": F.octet_length("content").cast("long"),
        "error": F.lit(None).cast("string"),
    }
    with_defaults_df = files_df.withColumns(
        {
            name: value
            for name, value in defaults.items()
            if name not in files_df.columns
        }
    )
    return with_defaults_df.filter(is_delivery(undated)).withColumns(
        {
            "load_id": _load_id(F.sha2("content", 256)),
            "file_name": file_name(),
            "folder_date": folder_date(),
            "format": extension,
            "error": F.coalesce(
                "error",
                F.when(extension == "xls", "binary .xls workbooks are not supported"),
            ),
        }
    )


def _load_id(digest: Column) -> Column:
    fallback = F.format_string(
        "%d bytes at %d", "size_bytes", F.unix_micros("modified_at")
    )
    return stable_id("load", "file_path", F.coalesce(digest, fallback))


def match_patterns(
    files_df: DataFrame, patterns: Iterable[str] = DEFAULT_PATTERNS
) -> DataFrame:
    """Return files whose name matches any glob pattern, numbered within each directory. Dotfiles never match."""
    name_regex = "|".join(
        fnmatch.translate(pattern.strip()) for pattern in patterns if pattern.strip()
    )
    dir_length = F.greatest(F.length("file_path") - F.length(file_name()) - 1, F.lit(0))
    matched_df = files_df.filter(
        file_name().rlike(rf"\A(?!\.)(?:{name_regex or '(?!)'})\z")
    ).select("file_path", F.left("file_path", dir_length).alias("folder"))
    return with_position(matched_df, "folder", ["file_path"])


def fingerprints(files_df: DataFrame) -> DataFrame:
    """Return each file's SHA-256, the number of files with that hash and the first of their paths in sort order."""
    hashed_df = materialize(
        files_df.select("file_path", F.sha2("content", 256).alias("sha256"))
    )
    hash_counts_df = hashed_df.groupBy("sha256").agg(
        F.count("*").alias("copies"), F.min("file_path").alias("first_path")
    )
    return join_lookup(hashed_df, hash_counts_df, "sha256").select(
        "file_path", "sha256", "copies", "first_path"
    )
