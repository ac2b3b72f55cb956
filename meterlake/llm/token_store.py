"""Storage for tokenized corpora as Parquet list columns that support selective reads.

A store is a directory with two tables. `tokens` has a row per document, sorted by `doc_id` across and within files.
`shards` has a row per file with its offset in the corpus; it is written last and marks the store as complete.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.llm.arrays import rebatch_rows, make_list_array, lengths_to_offsets
from meterlake.llm.tokenizing import ENCODED_BYTES, Vocabulary
from meterlake.llm.workers import Batches, map_batches
from meterlake.sources.catalog import quoted

_TOKEN_SCHEMA = "shard int, shard_offset long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class Layout:
    """Parquet file layout settings. Smaller row groups and pages make selective reads cheaper but files larger."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str | int | bool]:
        """Return options for Spark's Parquet writer, which adds page-level column and offset indexes automatically."""
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"Ids are encoded by 'dictionary' or 'delta', not by {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            # Parquet v2 delta-encodes integers that are not dictionary-encoded.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.enable.dictionary#doc_id": False,
            "parquet.enable.dictionary#shard_offset": False,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Row sizes vary by orders of magnitude, so the writer must check the page size frequently.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": 16,
        }


@dataclass(frozen=True)
class TokenStore:
    """Reader for an existing token store."""

    spark: SparkSession
    path: str

    def shards(self) -> DataFrame:
        """Return a row per file: `shard`, `first_doc_id`, `last_doc_id`, `documents`, `n_tokens` and `start`."""
        return self.spark.read.parquet(f"{self.path}/shards")

    def documents(self) -> DataFrame:
        """Return a row per document: `doc_id`, `start` (global token offset), `n_tokens`, `ids` and any `meta`.

        Omitting `ids` avoids reading token pages, and a filter on `doc_id` skips row groups and pages.
        """
        # Safe to broadcast: one row per file is less than Spark already holds to plan the scan.
        starts = F.broadcast(self.shards().select("shard", "start"))
        docs = (
            self._tokens()
            .join(starts, "shard")
            .withColumn("start", F.col("start") + F.col("shard_offset"))
        )
        return docs.drop("shard", "shard_offset")

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens at corpus offsets [start, stop) as `doc_id`, `start` and `ids`, skipping other pages."""
        overlaps = (
            (F.col("start") < stop)
            & (F.col("start") + F.col("n_tokens") > start)
            & F.lit(start < stop)
        )
        shard = F.col("shard")
        offset = F.col("shard_offset")
        first_shard, last_shard = (
            self.shards().filter(overlaps).agg(F.min(shard), F.max(shard)).first()
        )
        starts = F.broadcast(self.shards().filter(overlaps).select("shard", "start"))
        docs = (
            self._tokens()
            .filter(shard.between(first_shard, last_shard))
            .join(starts, "shard")
        )
        docs = docs.withColumn("start", F.col("start") + offset).filter(overlaps)
        # Scan only the small columns first, to derive bounds that can be pushed down to the page index.
        low, high = docs.agg(
            F.min_by(offset, "start"), F.max_by(offset, "start")
        ).first()
        docs = docs.filter(
            ((shard > first_shard) | (offset >= low))
            & ((shard < last_shard) | (offset <= high))
        )
        slice_start = F.greatest("start", F.lit(start))
        length = F.least(stop - slice_start, "n_tokens").cast("int")
        ids = F.slice("ids", (slice_start - F.col("start") + 1).cast("int"), length)
        return docs.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def _tokens(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/tokens")


def write_token_store(
    docs: DataFrame, path: str, vocabulary: Vocabulary, layout: Layout = Layout()
) -> TokenStore:
    """Tokenize every text in full and write a new store, one file per shuffle partition. Fail if the store exists.

    A null or empty text is stored as just the end token. Every row is stored, including duplicates: null ids sort
    first, and ties are broken by text. Other columns are nested in the `meta` struct to avoid name collisions.
    Empty input produces an empty store.
    """
    extra_cols = docs.drop("doc_id", "text").columns
    meta = [F.struct(*map(quoted, extra_cols)).alias("meta")] if extra_cols else []
    # Texts are smaller than their token ids, so sort first and tokenize during the write.
    sorted_df = (
        docs.select("doc_id", "text", *meta)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )

    def tokenize_partition(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        shard_offset = 0
        for batch in rebatch_rows(batches, ENCODED_BYTES):
            ids, offsets = vocabulary.encode(batch["text"])
            yield pa.record_batch(
                {name: batch[name] for name in batch.schema.names if name != "text"}
                | {
                    "shard": np.full(len(batch), shard, np.int32),
                    "shard_offset": shard_offset + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": make_list_array(ids, offsets),
                }
            )
            shard_offset += len(ids)

    schema = StructType(
        [*sorted_df.drop("text").schema, *StructType.fromDDL(_TOKEN_SCHEMA)]
    )
    map_batches(sorted_df, tokenize_partition, schema).write.options(
        **layout.writer_options()
    ).parquet(f"{path}/tokens")
    _write_shard_list(
        docs.sparkSession.read.schema(schema).parquet(f"{path}/tokens"),
        f"{path}/shards",
    )
    return TokenStore(docs.sparkSession, path)


def _write_shard_list(tokens: DataFrame, path: str) -> None:
    shard_stats = tokens.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("documents"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    shards = shard_stats.toArrow().sort_by("shard")
    starts = pa.array(lengths_to_offsets(shards["n_tokens"].to_numpy())[:-1])
    tokens.sparkSession.createDataFrame(shards.append_column("start", starts)).coalesce(
        1
    ).write.parquet(path)
