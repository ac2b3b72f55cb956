"""Helpers for adding result columns to documents, safe against duplicate ids and column name collisions."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `docs`."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_fields(docs: DataFrame, result: Column, fields: Sequence[str]) -> DataFrame:
    """Add the given fields of a struct as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(docs, "result")
    return (
        docs.withColumn(temp_col, result)
        .withColumns({field: F.col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def document_key() -> Column:
    """Build the join key `doc`, which sorts by id. Rows share a key only if both id and text hash match."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def join_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
    how: str = "left",
) -> DataFrame:
    """Join `results` on the `doc` key and add columns built from the result struct, which is null if unmatched."""
    result_col = unique_column_name(docs, "result")
    hash_col = unique_column_name(docs, "text_hash")
    key = F.col(result_col)["doc"]
    condition = F.col("doc_id").eqNullSafe(key["doc_id"]) & (
        F.col(hash_col) == key["text_hash"]
    )
    joined = docs.withColumn(hash_col, F.xxhash64("text")).join(
        results.select(F.struct("*").alias(result_col)), condition, how
    )
    return joined.withColumns(build_columns(F.col(result_col))).drop(
        result_col, hash_col
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once; Catalyst would inline it into every array function iteration."""
    return F.transform(F.array(value), body)[0]


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars` from the current `text`, if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )
