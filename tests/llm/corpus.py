"""Test corpora and pure-Python reference implementations of the operators. All text is synthetic."""

import re
import string
import struct
import zlib
from functools import cache
from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.support.builders import make_df
from tests.support.compare import collect_rows

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
CLASHING_COLUMNS = (
    "result",
    "RESULT_",
    "doc",
    "text_hash",
    "route",
    "change",
    "prediction",
    "duplicate_id",
    "first",
    "last",
    "hash",
    "words",
    "lines",
    "spans",
    "id",
    "ids",
    "shard",
    "start",
    "root",
    "score",
    "kept",
    "count",
    "odd.name",
    "tick`ed",
)


def documents(spark, rows):
    """Build a two-partition DataFrame from (doc_id, text) rows."""
    return make_df(spark, "doc_id bigint, text string", list(rows)).repartition(2)


def with_clashing_columns(df):
    """Add each of `CLASHING_COLUMNS` with the sentinel value 'own'."""
    return df.select("*", *(F.lit("own").alias(name) for name in CLASHING_COLUMNS))


def assert_input_columns_preserved(result: pa.Table, *overwritten_columns: str) -> None:
    """Assert that column names are unique and `CLASHING_COLUMNS` are unchanged, except for `overwritten_columns`."""
    assert len(set(result.column_names)) == len(result.column_names)
    assert all(
        set(result[name].to_pylist()) == {"own"}
        for name in CLASHING_COLUMNS
        if name not in overwritten_columns
    )


def generate_text(
    seed, num_words: int, syllables: str = "ba de ki lo mu na pe ri so tu vy ze"
) -> str:
    """Generate `num_words` synthetic words, deterministically for a given seed."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def edge_case_rows() -> list[tuple]:
    """Return rows covering null, empty, blank and very long texts, a duplicate row, a duplicate ID and a null ID."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\r\n "),
        (904, generate_text("long", 30_000)),
        (905, "x" * 20_000),
        (906, generate_text("twice", 20)),
        (906, generate_text("twice", 20)),
        (907, generate_text("one", 20)),
        (907, generate_text("other", 20)),
        (None, "Ünïcode 😀 and\x00control characters"),
    ]


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def shingle_set(text: str | None, width: int) -> set:
    """Return the distinct shingles of `width` words. A shorter, non-empty text yields a single shingle."""
    words = words_of(text)
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


_tokenizer = cache(Tokenizer.from_str)


def reference_token_ids(vocabulary, text: str | None) -> list[int]:
    """Tokenize the full text and append the end token ID."""
    return [
        *_tokenizer(vocabulary.definition)
        .encode(text or "", add_special_tokens=False)
        .ids,
        vocabulary.end_id,
    ]


def crc32(ids: list[int]) -> int:
    """Return the CRC-32 of `ids` packed as little-endian 32-bit integers."""
    return zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))


def reference_component_roots(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a dataset's Parquet table as tuples."""
    return collect_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"), *columns)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against a dataset's documents and benchmark tables."""
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.sql(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return pa.table(conn.sql(sql))
