"""Corpus-wide passage deduplication using content-defined chunking of lines. No Python runs in tasks.

A rolling hash over the hashes of two adjacent lines determines whether a chunk boundary falls between them:

* A hash that is unique in the corpus is always a boundary, since no repeated passage can span it. The edges of a
  shared passage are therefore boundaries, and most of the corpus is compared using only eight bytes per line.
* Within a repeated span, a hash divisible by a small number is a boundary, unless that would leave a single-line
  chunk. These boundaries depend only on content, so inserting or deleting lines elsewhere does not shift them.

When a passage is adjacent to other repeated lines, as in a duplicated text, its edges may not be boundaries, and the
documents containing it are chunked differently. Repeated spans are therefore also compared by overlapping *minimal
passages*: the shortest long passage that starts at each line, and the shortest that ends there. The minimal passages
within a long passage cover it completely and are the same wherever it occurs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.llm.documents import document_key, let, unique_column_name, join_results
from meterlake.plans.joins import join_summary
from meterlake.plans.scratch import materialize
from meterlake.plans.sizing import repartition_if_small


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking parameters. A chunk has at least two non-blank lines and at most about `max_lines` lines.

    A line with more than `long_line_words` words is treated as an unwrapped passage and also forms its own chunk;
    None disables this. A repeated passage with two or more lines and more than `passage_words` words counts as long
    and is removed in full, regardless of chunk boundaries.
    """

    divisor: int = 4
    max_lines: int = 32
    long_line_words: int | None = 50
    passage_words: int = 50

    def __post_init__(self):
        if self.divisor < 2 or self.max_lines < 2:
            raise ValueError("Chunks have at least two lines")
        if self.passage_words < 1:
            raise ValueError("Long passages have at least two words")


def remove_repeated_chunks(
    docs: DataFrame,
    chunking: ChunkingConfig = ChunkingConfig(),
    count: str = "n_removed_lines",
) -> DataFrame:
    """Remove chunks and long passages that are byte-identical to an earlier one.

    Occurrences are ordered by `doc_id`, then by position in the text, so one copy of every line is retained. The
    number of removed lines is written to the column named by `count`.

    Lines are split on line feeds. Every row is returned; a text with all its lines removed becomes empty, and null
    and empty texts are unchanged. Rows with the same id and text count as one document and get the same result. Null
    ids sort first, and different texts with the same id sort by their hash. Empty input returns an empty result.
    """
    links = _filter_repeated_links(
        materialize(_links(repartition_if_small(docs), chunking.long_line_words))
    )
    chunks = _build_chunks(links, chunking.divisor, chunking.max_lines).withColumn(
        "is_chunk", F.lit(True)
    )
    spans = materialize(
        chunks.unionByName(
            _build_maximal_spans(links).withColumn("is_chunk", F.lit(False))
        )
    )
    duplicates = _find_duplicate_spans(
        _extract_span_contents(docs, spans, chunking.passage_words)
    )
    line_numbers = F.array_distinct(
        F.flatten(F.collect_list(F.sequence("first", "last")))
    )
    return join_results(
        docs,
        duplicates.groupBy("doc").agg(line_numbers.alias("lines")),
        lambda removed: {
            "text": F.when(removed.isNull(), F.col("text")).otherwise(
                _remove_lines(removed["lines"])
            ),
            count: F.coalesce(F.array_size(removed["lines"]), F.lit(0)).cast("long"),
        },
    )


def drop_repeated_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Apply `remove_repeated_chunks` and drop the documents that become blank as a result. No column is added."""
    count_col = unique_column_name(docs, "n_removed_lines")
    cleaned = remove_repeated_chunks(docs, chunking, count_col)
    return cleaned.filter((F.col(count_col) == 0) | F.col("text").rlike(r"\S")).drop(
        count_col
    )


def _split_lines() -> Column:
    return F.split("text", "\n")


def _links(docs: DataFrame, long_line_words: int | None) -> DataFrame:
    """Return one link per pair of consecutive non-blank lines and one per long line.

    The columns are `doc`, the line numbers `first` and `last`, and `hash`.
    """

    def build_line_metadata(line: Column, index: Column) -> Column:
        is_long = (
            F.lit(False)
            if long_line_words is None
            else line.rlike(rf"^\s*+(?:\S++\s++){{{long_line_words}}}\S")
        )
        metadata = F.struct(
            (index + 1).alias("number"),
            F.xxhash64(line).alias("hash"),
            is_long.alias("is_long"),
        )
        return F.when(F.btrim(line, F.lit(" \t\r")) != "", metadata)

    def make_link(first_line: Column, last_line: Column, link_hash: Column) -> Column:
        return F.struct(
            first_line["number"].alias("first"),
            last_line["number"].alias("last"),
            link_hash.alias("hash"),
        )

    def make_pair_link(line: Column, next_line: Column) -> Column:
        rotated = F.shiftleft(line["hash"], 1).bitwiseOR(
            F.shiftrightunsigned(line["hash"], 63)
        )
        return make_link(line, next_line, rotated.bitwiseXOR(next_line["hash"]))

    def build_links(lines: Column) -> Column:
        long_lines = F.filter(lines, lambda line: line["is_long"])
        pairs = F.zip_with(
            lines, F.slice(lines, 2, F.array_size(lines)), make_pair_link
        )
        return F.concat(
            pairs,
            F.transform(long_lines, lambda line: make_link(line, line, line["hash"])),
        )

    links = let(
        F.array_compact(F.transform(_split_lines(), build_line_metadata)), build_links
    )
    doc_links = docs.select(document_key(), links.alias("links"))
    return doc_links.select("doc", F.inline_outer("links")).filter(
        F.col("last").isNotNull()
    )


def _filter_repeated_links(links: DataFrame) -> DataFrame:
    """Return the links whose hash occurs more than once."""
    repeated_hashes = (
        links.groupBy("hash").count().filter(F.col("count") > 1).select("hash")
    )
    return join_summary(links, repeated_hashes, "hash", "left_semi").distinct()


def _build_chunks(links: DataFrame, divisor: int, max_lines: int) -> DataFrame:
    """Merge consecutive repeated links into chunks, returning `doc`, `first` and `last`."""
    first, last = F.col("first"), F.col("last")
    links = links.withColumns(
        {"alone": first == last, "divisible": F.col("hash") % divisor == 0}
    )
    window = Window.partitionBy("doc", "alone").orderBy("first")
    attached_to_prev = F.lag(last).over(window).eqNullSafe(first) & ~F.lag(
        "divisible"
    ).over(window)
    attached_to_next = F.lead(first).over(window).eqNullSafe(last) & ~F.lead(
        "divisible"
    ).over(window)
    interior_links = links.withColumn(
        "cut", F.col("divisible") & attached_to_prev & attached_to_next
    ).filter(~F.col("cut"))
    span_start = F.when(~F.lag(last).over(window).eqNullSafe(first), first)
    labelled_links = interior_links.withColumn("opens", span_start).withColumn(
        "top", F.max("opens").over(window)
    )
    spans = labelled_links.groupBy("doc", "alone", "top").agg(
        F.max(last).alias("bottom")
    )

    start_line = F.col("top")
    end_line = F.col("bottom")
    chunk_starts = F.sequence(
        start_line, F.greatest(start_line, end_line - 1), F.lit(max_lines)
    )
    chunk_end = F.when(first + max_lines < end_line, first + max_lines - 1).otherwise(
        end_line
    )
    return spans.withColumn("first", F.explode(chunk_starts)).select(
        "doc", "first", chunk_end.alias("last")
    )


def _build_maximal_spans(links: DataFrame) -> DataFrame:
    """Merge consecutive repeated links into maximal spans, returning `doc`, `first` and `last`."""
    first, last = F.col("first"), F.col("last")
    window = Window.partitionBy("doc").orderBy("first")
    span_start = F.when(~F.lag(last).over(window).eqNullSafe(first), first)
    labelled_links = (
        links.filter(first < last)
        .withColumn("opens", span_start)
        .withColumn("top", F.max("opens").over(window))
    )
    return labelled_links.groupBy("doc", F.col("top").alias("first")).agg(
        F.max(last).alias("last")
    )


def _find_minimal_passages(lines: Column, span: Column, passage_words: int) -> Column:
    """Find the shortest passages of more than `passage_words` words that start or end at each line of `span`.

    Each passage is a struct of its `first` and `last` line numbers.
    """

    def repeat_per_word(line_number: Column) -> Column:
        # Cap the word count so that a single line can never form a passage.
        word_count = F.least(
            F.regexp_count(F.element_at(lines, line_number), F.lit(r"\S+")),
            F.lit(passage_words),
        )
        return F.array_repeat(line_number, word_count)

    def build_passages(line_numbers: Column) -> Column:
        def build_passage(first: Column, index: Column) -> Column:
            before, last, after = (
                F.get(line_numbers, index + offset)
                for offset in (-1, passage_words, passage_words + 1)
            )
            at_line_boundary = ~before.eqNullSafe(first) | ~after.eqNullSafe(last)
            return F.when(
                last.isNotNull() & at_line_boundary,
                F.struct(first.alias("first"), last.alias("last")),
            )

        return F.array_compact(F.transform(line_numbers, build_passage))

    return let(
        F.flatten(
            F.transform(F.sequence(span["first"], span["last"]), repeat_per_word)
        ),
        build_passages,
    )


def _extract_span_contents(
    docs: DataFrame, spans: DataFrame, passage_words: int
) -> DataFrame:
    """Return `doc`, `first`, `last` and `content` for each chunk and each minimal passage in the maximal spans."""

    def add_content(doc_spans: Column, lines: Column) -> Column:
        def extract_content(span: Column) -> Column:
            return F.array_join(
                F.slice(lines, span["first"], span["last"] - span["first"] + 1), "\n"
            )

        passages = F.flatten(
            F.transform(
                doc_spans["stretches"],
                lambda span: _find_minimal_passages(lines, span, passage_words),
            )
        )
        return F.transform(
            F.concat(doc_spans["chunks"], passages),
            lambda span: span.withField("content", extract_content(span)),
        )

    is_chunk = F.col("is_chunk")
    bounds = F.struct("first", "last")
    chunks = F.collect_list(F.when(is_chunk, bounds))
    maximal_spans = F.collect_list(F.when(~is_chunk, bounds))
    span_contents = join_results(
        docs.select("doc_id", "text"),
        spans.groupBy("doc").agg(
            chunks.alias("chunks"), maximal_spans.alias("stretches")
        ),
        lambda doc_spans: {
            "doc": doc_spans["doc"],
            "spans": let(_split_lines(), lambda lines: add_content(doc_spans, lines)),
        },
        "inner",
    )
    return span_contents.select("doc", F.inline_outer("spans"))


def _find_duplicate_spans(contents: DataFrame) -> DataFrame:
    """Return all spans except the first occurrence of each content and the identical spans that overlap it.

    Duplicates are combined map-side, before the shuffle.
    """
    content_hash = F.xxhash64("content").alias("hash")
    first_occurrences = contents.groupBy("content").agg(
        F.min(F.struct("doc", "first", "last")).alias("span")
    )
    originals = first_occurrences.select(
        F.col("span").withField("hash", content_hash).alias("original")
    )
    original = F.col("original")
    same_doc_and_hash = (F.col("doc") == original["doc"]) & (
        F.col("hash") == original["hash"]
    )
    overlaps = F.col("first").between(original["first"], original["last"])
    return contents.select("doc", "first", "last", content_hash).join(
        originals, same_doc_and_hash & overlaps, "left_anti"
    )


def _remove_lines(line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_numbers = F.array_except(
            F.sequence(F.lit(1), F.array_size(lines)), line_numbers
        )
        return F.array_join(
            F.transform(remaining_numbers, lambda number: F.element_at(lines, number)),
            "\n",
        )

    return let(_split_lines(), join_remaining_lines)
