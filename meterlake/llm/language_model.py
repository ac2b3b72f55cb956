"""Document scoring with a recurrent language model trained on the corpus itself.

A text is tokenized into words, with A-Z lowercased, followed by an end token. Exact token counts stay in a Spark table
because the vocabulary grows with the corpus. Each of the most frequent words has its own network symbol; all others
are bucketed by suffix and split their bucket's probability in proportion to their smoothed counts. Every word, however
rare, therefore has its own probability, which makes the score comparable with the unigram baseline.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.llm.arrays import (
    Words,
    rebatch_rows,
    make_list_array,
    lengths_to_offsets,
    split_words,
    to_utf8_buffers,
)
from meterlake.llm.word_network import WordNetwork
from meterlake.llm.workers import Batches, map_batches, sum_over_partitions
from meterlake.plans.joins import join_lookup
from meterlake.plans.scratch import materialize
from meterlake.plans.sizing import repartition_if_small

SMOOTHING = 0.1
NETWORK_WORDS = 4096
ENDING_SYMBOLS = 509
BROADCAST_WORDS = 200_000
WARM_UP_TOKENS = 400_000

# Words are never empty, so the empty string is safe to use as the end token.
_END_TOKEN = pa.array([""])
_PART_BYTES = 6 << 20
_MAX_BROADCAST_WORD_LENGTH = 64


def _tokens(texts: pa.Array) -> Words:
    distinct, codes, counts = split_words(texts)
    distinct_with_end = pa.concat_arrays([distinct.cast(pa.string()), _END_TOKEN])
    return Words(
        distinct_with_end,
        np.insert(codes, np.cumsum(counts), len(distinct)),
        counts + 1,
    )


@dataclass(frozen=True)
class Symbols:
    """The network's vocabulary: `words`, starting with the end token, followed by the suffix buckets."""

    words: pa.Array

    def __len__(self) -> int:
        return len(self.words) + ENDING_SYMBOLS

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Return the symbol id of each token."""
        data, offsets = to_utf8_buffers(tokens)
        padded = np.concatenate([np.zeros(2, np.uint8), data])
        ends = offsets[1:]
        suffixes = (
            np.where(np.diff(offsets) > 1, padded[ends], 0).astype(np.int32) << 8
            | padded[ends + 1]
        )
        word_ids = pc.index_in(tokens, self.words).fill_null(-1).to_numpy()
        return np.where(
            word_ids >= 0, word_ids, len(self.words) + suffixes % ENDING_SYMBOLS
        )

    def streams(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield the symbol ids of all texts, in batches of whole documents."""
        for batch in rebatch_rows(batches, _PART_BYTES):
            tokens = _tokens(batch["text"])
            yield self.of(tokens.distinct)[tokens.codes]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the `token`/`count` table, its totals and top tokens, smoothed symbol masses and the network."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: pa.RecordBatch
    symbols: Symbols
    mass: np.ndarray
    network: WordNetwork

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row, returning `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

        `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole text under the
        network, and `base_score` under the smoothed unigram model. A null or empty text is scored as just the end
        token. Rows are scored independently, so ids may be null or duplicated. Other columns are not read, and empty
        input returns an empty result.
        """
        partial_scores = materialize(
            self._read(
                repartition_if_small(docs.select(F.col("doc_id").cast("long"), "text"))
            )
        )
        # Frequent words were already resolved in the tasks, so this join is small and avoids their hot keys.
        rare_stats = (
            join_lookup(
                partial_scores.select("row", F.explode("rare").alias("token")),
                self.counts,
                "token",
            )
            .groupBy("row")
            .agg(
                F.count("*").alias("rare_known"),
                F.sum(F.log10(1 + F.col("count") / SMOOTHING)).alias("rare_weight"),
            )
        )
        weight = F.col("weight") + F.coalesce("rare_weight", F.lit(0.0))
        total_mass = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        return partial_scores.join(rare_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(self.n_tokens).cast("long").alias("train_tokens"),
            (weight - F.col("n_tokens") * F.log10(F.lit(total_mass))).alias(
                "base_score"
            ),
            (weight + F.col("context")).alias("score"),
        )

    def _read(self, docs: DataFrame) -> DataFrame:
        """Compute the score terms that need no lookup join.

        `weight` is the sum of the log10 smoothed counts, treating the `rare` words as unseen.
        """
        frequent = self.frequent
        symbols = self.symbols
        network = self.network
        log_mass = np.log10(self.mass)

        def score_batches(batches: Batches) -> Batches:
            for batch in rebatch_rows(batches, _PART_BYTES):
                distinct, codes, doc_lengths = _tokens(batch["text"])
                counts = (
                    frequent["count"]
                    .take(pc.index_in(distinct, frequent["token"]))
                    .fill_null(0)
                    .to_numpy()
                )
                symbol_ids = symbols.of(distinct)[codes]
                offsets = lengths_to_offsets(doc_lengths)
                rare_positions = np.flatnonzero((counts == 0)[codes])
                rare_offsets = np.searchsorted(rare_positions, offsets)
                log_likelihoods = network.log_likelihoods(
                    symbol_ids, doc_lengths
                ) / np.log(10)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": doc_lengths,
                        "n_known": doc_lengths - np.diff(rare_offsets),
                        "weight": np.add.reduceat(
                            np.log10(counts + SMOOTHING)[codes], offsets[:-1]
                        ),
                        "context": log_likelihoods
                        - np.add.reduceat(log_mass[symbol_ids], offsets[:-1]),
                        "rare": make_list_array(
                            distinct.take(codes[rare_positions]), rare_offsets
                        ),
                    }
                )

        schema = "doc_id long, n_tokens long, n_known long, weight double, context double, rare array<string>"
        return map_batches(docs, score_batches, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )


def fit_language_model(
    docs: DataFrame,
    epochs: int = 1,
    network_words: int = NETWORK_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
    warm_up_tokens: int = WARM_UP_TOKENS,
) -> LanguageModel:
    """Count tokens and train the network on all rows, including duplicates. A null text is just the end token.

    In each epoch, the partitions train replicas of the network in parallel, and Spark averages them, weighted by
    tokens seen. To keep their features aligned, the replicas start from a shared network warmed up on about
    `warm_up_tokens` tokens. The weights therefore depend slightly on the partitioning; the counts do not. At most
    `broadcast_words` counts are sent to the tasks, and the most frequent of those words form the network's vocabulary.
    Empty input returns a model that treats every token as unseen.
    """
    texts = repartition_if_small(docs.select("doc_id", "text"))
    counts = materialize(_count_tokens(texts))
    n_tokens, n_distinct, frequent = _get_totals_and_top_tokens(counts, broadcast_words)
    words = frequent["token"].filter(pc.not_equal(frequent["token"], ""))[
        :network_words
    ]
    symbols = Symbols(pa.concat_arrays([_END_TOKEN, words]))

    # Reserve one pseudocount per suffix bucket for unseen words (per symbol if the corpus is empty).
    mass = _symbol_mass(counts, symbols) + SMOOTHING * (
        np.arange(len(symbols)) >= len(symbols.words) * bool(n_tokens)
    )
    network = WordNetwork.untrained(mass)
    warm_up_texts = (
        docs.select("text")
        .sample(warm_up_tokens / max(n_tokens, warm_up_tokens, 1), seed=0)
        .repartition(1)
    )
    network = _train_and_average(
        network,
        warm_up_texts.sortWithinPartitions(F.xxhash64("text")),
        symbols,
        lanes=32,
        rate=0.01,
    )
    for epoch in range(epochs):
        network = _train_and_average(
            network, texts, symbols, lanes=384, rate=0.004 / (1 + epoch)
        )
    return LanguageModel(counts, n_tokens, n_distinct, frequent, symbols, mass, network)


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_per_batch(batches: Batches) -> Batches:
        for batch in rebatch_rows(batches, _PART_BYTES):
            distinct, codes, _ = _tokens(batch["text"])
            yield pa.record_batch({"token": distinct, "count": np.bincount(codes)})

    return (
        map_batches(texts, count_per_batch, "token string, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _get_totals_and_top_tokens(
    counts: DataFrame, limit: int
) -> tuple[int, int, pa.RecordBatch]:
    """Return the total and distinct token counts, and up to `limit` of the most frequent short tokens, sorted.

    The frequency cutoff comes from a histogram, because a top-k would collect k rows from every partition on one node.
    """
    level = F.floor(8 * F.log2("count"))
    histogram = counts.groupBy(level.alias("level")).agg(
        F.sum("count").alias("all"), F.count("*").alias("distinct")
    )
    levels, token_counts, distinct_counts = (
        column.to_numpy()
        for column in histogram.toArrow().sort_by([("level", "descending")])
    )
    min_level = min(levels[np.cumsum(distinct_counts) <= limit].tolist(), default=None)
    top_tokens = counts.filter(
        (level >= min_level) & (F.octet_length("token") <= _MAX_BROADCAST_WORD_LENGTH)
    ).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    frequent = pa.record_batch(
        {name: top_tokens[name].combine_chunks() for name in top_tokens.column_names}
    )
    return int(token_counts.sum()), int(distinct_counts.sum()), frequent


def _symbol_mass(counts: DataFrame, symbols: Symbols) -> np.ndarray:
    def sum_smoothed_counts(batches: Batches) -> np.ndarray:
        mass = np.zeros(len(symbols))
        for batch in batches:
            np.add.at(
                mass, symbols.of(batch["token"]), batch["count"].to_numpy() + SMOOTHING
            )
        return mass

    return sum_over_partitions(counts, sum_smoothed_counts, len(symbols))


def _train_and_average(
    network: WordNetwork, texts: DataFrame, symbols: Symbols, lanes: int, rate: float
) -> WordNetwork:
    """Train a replica of the network for one pass over each partition, and return the token-weighted average."""

    def train_replica(batches: Batches) -> np.ndarray:
        replica = network.with_vector(network.vector())
        tokens_seen = replica.learn(symbols.streams(batches), lanes, rate)
        return tokens_seen * np.append(replica.vector().astype(np.float64), 1)

    sums = sum_over_partitions(texts, train_replica, len(network.vector()) + 1)
    return network.with_vector(sums[:-1] / sums[-1]) if sums[-1] else network
