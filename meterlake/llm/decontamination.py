"""Detect and remove benchmark contamination in a corpus, without Python UDFs.

The benchmark's word windows (n-grams) are broadcast, so every word position of every document is matched map-side.
A hash of the first few words filters out nearly all positions; the remaining candidates are verified by an exact
join on the full window text. Only verified hits are shuffled.
"""

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.documents import document_key, let, unique_column_name, join_results
from meterlake.plans.scratch import materialize
from meterlake.plans.sizing import repartition_if_small

# Every non-alphanumeric ASCII character is a word separator.
SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD = f"[^{SEPARATORS}]+"

WINDOW_WORDS = 13
MIN_HIT_PERCENT = 5
BROADCAST_BYTES = 128 << 20

_ANCHOR_WORDS = 4
_SEGMENT_WORDS = 512
_ENTRY_OVERHEAD_BYTES = 96


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated`, given benchmark rows of `item_id` and `text`.

    Matching is case-insensitive for A-Z. An item's windows are its n-grams of `window_size` words, or the whole item
    if it is shorter. A document word is a hit if any matching window covers it; `spans` lists the hit ranges as
    word positions [start, stop), and `item_ids` lists the matched items, sorted as strings. A document is
    contaminated if it has hits and they cover at least `min_hit_percent` of its words. If the windows exceed
    `broadcast_bytes` in total, they are broadcast in shards, with one corpus scan per shard.

    Null and empty texts have no words in either input. An item with a null id still matches but is not listed, and
    rows sharing an item id count as one item. Each document row is evaluated on its own full text, so ids may be
    null or duplicated. An empty benchmark matches nothing, and an empty corpus returns no rows.
    """
    with_counts = docs.withColumn(
        "n_words",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"),
    )
    return join_results(
        with_counts,
        _compute_contamination(
            docs, benchmark, window_size, min_hit_percent, broadcast_bytes
        ),
        lambda result: {
            "n_hit": F.coalesce(result["n_hit"], F.lit(0)),
            "spans": F.coalesce(result["spans"], F.array()),
            "item_ids": F.coalesce(result["item_ids"], F.array()),
            "contaminated": F.coalesce(result["contaminated"], F.lit(False)),
        },
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window_size: int = WINDOW_WORDS,
    min_hit_percent: int = MIN_HIT_PERCENT,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop contaminated "documents", or remove the matched "spans" from all texts; see `find_contamination`.

    Removing a span also removes its trailing separators and preserves all other bytes. No columns are added.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Remove 'documents' or 'spans', not {remove!r}")
    results = _compute_contamination(
        docs, benchmark, window_size, min_hit_percent, broadcast_bytes
    )
    if remove == "spans":
        return join_results(
            docs, results, lambda result: {"text": _remove_spans(result["spans"])}
        )
    flag_col = unique_column_name(docs, "contaminated")
    flagged = join_results(
        docs,
        results.filter("contaminated").select("doc"),
        lambda result: {flag_col: result.isNotNull()},
    )
    return flagged.filter(~F.col(flag_col)).drop(flag_col)


def _words() -> Column:
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(
        F.regexp_extract_all(lowercased, F.lit(WORD), 0), F.array()
    ).alias("words")


def _build_benchmark_windows(benchmark: DataFrame, window_size: int) -> DataFrame:
    """Return each distinct `window` as text, with its `length`, prefix hash (`anchor`) and `item_ids`."""
    items = benchmark.select(F.col("item_id").cast("string"), _words())
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - window_size + 1, F.lit(1))
    )
    ngrams = items.withColumn("at", F.explode(starts)).select(
        "item_id", F.slice("words", "at", window_size).alias("run")
    )
    return (
        ngrams.filter(F.size("run") > 0)
        .groupBy(
            F.array_join("run", " ").alias("window"),
            F.size("run").alias("length"),
            F.xxhash64(F.slice("run", 1, _ANCHOR_WORDS)).alias("anchor"),
        )
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _explode_word_positions(docs: DataFrame, window_size: int) -> DataFrame:
    """Explode to one row per word. Each row holds only a segment of its document, which bounds the per-word cost."""

    def split_segments(doc: Column) -> Column:
        def build_segment(offset: Column) -> Column:
            words = F.slice(
                doc["words"], offset + 1, _SEGMENT_WORDS + window_size - 1
            ).alias("words")
            return F.struct(
                doc["doc"].alias("doc"),
                n_words.alias("n_words"),
                offset.alias("skipped"),
                words,
            )

        n_words = F.size(doc["words"])
        return F.transform(
            F.sequence(F.lit(0), n_words, F.lit(_SEGMENT_WORDS)), build_segment
        )

    segments = docs.select(
        F.inline(let(F.struct(document_key(), _words()), split_segments))
    ).filter(F.size("words") > 0)
    return segments.withColumn(
        "at",
        F.explode(
            F.sequence(F.lit(1), F.least(F.size("words"), F.lit(_SEGMENT_WORDS)))
        ),
    )


def _match_windows(
    positions: DataFrame, windows: DataFrame, anchor_lengths: list[int]
) -> DataFrame:
    """Return `doc`, `n_words`, `start`, `stop` and `item_ids` for every occurrence of a benchmark window."""
    anchors = windows.select("anchor", F.col("length").alias("wanted")).distinct()
    start = F.col("skipped") + F.col("at") - 1
    return (
        positions.withColumn(
            "lead", F.explode(F.lit(anchor_lengths).cast("array<int>"))
        )
        .join(
            F.broadcast(anchors),
            F.xxhash64(F.slice("words", "at", "lead")) == F.col("anchor"),
        )
        .join(
            F.broadcast(windows),
            F.array_join(F.slice("words", "at", "wanted"), " ") == F.col("window"),
        )
        .select(
            "doc",
            "n_words",
            start.alias("start"),
            (start + F.col("length")).alias("stop"),
            "item_ids",
        )
    )


def _compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int,
    min_hit_percent: int,
    broadcast_bytes: int,
) -> DataFrame:
    """Return one row per document with hits, merging overlapping and adjacent hits into spans."""
    if window_size < 1:
        raise ValueError("A window has at least one word")
    windows = materialize(_build_benchmark_windows(benchmark, window_size))
    entry_bytes = (
        F.octet_length(F.concat_ws(" " * 16, "window", "item_ids"))
        + _ENTRY_OVERHEAD_BYTES
    )
    distinct_lengths = F.collect_set(F.least("length", F.lit(_ANCHOR_WORDS)))
    total_bytes, anchor_lengths = windows.agg(
        F.sum(entry_bytes), distinct_lengths
    ).first()
    n_shards = math.ceil((total_bytes or 1) / broadcast_bytes)
    shards = (
        windows.filter(F.pmod(F.xxhash64("window"), F.lit(n_shards)) == shard)
        for shard in range(n_shards)
    )
    positions = _explode_word_positions(repartition_if_small(docs), window_size)
    # Materialize each shard's hits before broadcasting the next shard.
    hits = reduce(
        DataFrame.union,
        (
            materialize(_match_windows(positions, shard, anchor_lengths))
            for shard in shards
        ),
    )

    doc_window = Window.partitionBy("doc").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_span_start = F.when(
        prev_max_stop.isNull() | (F.col("start") > prev_max_stop), F.col("start")
    )
    item_ids = F.array_sort(
        F.array_distinct(F.flatten(F.collect_set("item_ids")))
    ).alias("item_ids")
    results = (
        hits.withColumn("opens", new_span_start)
        .withColumn("start", F.max("opens").over(doc_window))
        .groupBy("doc", "n_words", "start")
        .agg(F.max("stop").alias("stop"), item_ids)
        .groupBy("doc", "n_words")
        .agg(
            F.sum(F.col("stop") - F.col("start")).alias("n_hit"),
            F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"),
            item_ids,
        )
    )
    is_contaminated = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words").cast(
        "long"
    )
    return materialize(results.withColumn("contaminated", is_contaminated))


def _remove_spans(spans: Column) -> Column:
    def concat_unmatched_words(words: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.array_append(spans["start"], F.size(words))
        unmatched = F.zip_with(
            starts, stops, lambda start, stop: F.slice(words, start + 1, stop - start)
        )
        return F.array_join(F.flatten(unmatched), "")

    words = F.regexp_extract_all("text", F.lit(f"{WORD}[{SEPARATORS}]*"), 0)
    cleaned_text = F.concat(
        F.regexp_extract("text", f"^[{SEPARATORS}]*", 0),
        let(words, concat_unmatched_words),
    )
    return F.when(spans.isNull(), F.col("text")).otherwise(cleaned_text)
