"""Source file discovery and decoding."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from meterlake.jobs.staging import recover_readings, quarantine_unreadable_files
from meterlake.sources import files, sheets
from meterlake.sources.datasets import read_table
from meterlake.sources.warehouse import create_warehouse_from_dataset

_SHEET_ROW = ("file_path", "row_num", "header", "cells")


def _read_discovered_files(spark: SparkSession, folder: str) -> DataFrame:
    return files.discover(read_table(spark, folder, "raw_files"))


def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the spreadsheets directly under each date folder, excluding lock files."""
    return _read_discovered_files(spark, folder).select(
        "file_path", "file_name", "folder_date", "format", "size_bytes"
    )


def glob_files(
    spark: SparkSession, folder: str, patterns: Iterable[str] = files.DEFAULT_PATTERNS
) -> DataFrame:
    """List files whose names match any of the glob patterns, numbered in path order within each folder."""
    return files.match_patterns(read_table(spark, folder, "raw_files"), patterns)


def file_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's SHA-256 hash and number of byte-identical copies, to detect duplicate deliveries."""
    return files.fingerprints(read_table(spark, folder, "raw_files"))


def scan_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first sheet of every .xlsx workbook as text rows, quarantining unreadable files instead of failing."""
    blocks = sheets.decode_workbooks(_read_discovered_files(spark, folder))
    return quarantine_unreadable_files(
        create_warehouse_from_dataset(spark, folder), blocks
    ).select(*_SHEET_ROW)


def scan_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read every CSV file as numbered text rows, detecting the delimiter and quarantining unreadable files."""
    blocks = sheets.decode_csv(_read_discovered_files(spark, folder))
    return quarantine_unreadable_files(
        create_warehouse_from_dataset(spark, folder), blocks
    ).select(*_SHEET_ROW)


def unreadable_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files that cannot be decoded, with their errors, so that senders can be asked to resend them."""
    return sheets.unreadable(
        sheets.decode(_read_discovered_files(spark, folder))
    ).select("file_path", "error")


def scan_irregular_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract readings from all sheets of regular and report-style workbooks, handling titles, merged cells and totals."""
    source_files = read_table(spark, folder, "raw_files").unionByName(
        read_table(spark, folder, "irregular_files")
    )
    return recover_readings(
        create_warehouse_from_dataset(spark, folder),
        sheets.decode_all_sheets(files.discover(source_files)),
    )


DISCOVER_FILES_SQL = r"""
SELECT file_path, parts[3] AS file_name, try_cast(parts[2] AS DATE) AS folder_date,
    regexp_extract(lower(file_name), '\.(xlsx|xls|csv)$', 1) AS format, octet_length(content) AS size_bytes
FROM (SELECT *, string_split(file_path, '/') AS parts FROM raw_files)
WHERE len(parts) = 3 AND parts[1] = 'raw' AND regexp_full_match(parts[2], '\d{4}-\d\d-\d\d')
    AND folder_date IS NOT NULL AND format <> '' AND NOT starts_with(file_name, '~$')
"""

GLOB_FILES_SQL = r"""
SELECT file_path, regexp_replace(file_path, '/?[^/]*$', '') AS folder,
    row_number() OVER (PARTITION BY folder ORDER BY file_path) AS position
FROM raw_files WHERE regexp_matches(file_path, '(^|/)[^./][^/]*\.(csv|xlsx)$')
"""

FILE_FINGERPRINTS_SQL = """
SELECT file_path, sha256, count(*) OVER same AS copies, min(file_path) OVER same AS first_path
FROM (SELECT file_path, sha256(content) AS sha256 FROM raw_files) WINDOW same AS (PARTITION BY sha256)
"""
