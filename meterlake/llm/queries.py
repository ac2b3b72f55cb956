"""Corpus operators with production settings, exposed as functions of a Spark session and a dataset directory.

The directory contains the Parquet tables `documents`, `labels`, `embeddings` and `benchmark`. Tokenizer files are
read from the directory in the TOKENIZER_DIR environment variable, unless another is given.
"""

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.llm.decontamination import find_contamination
from meterlake.llm.documents import in_fold
from meterlake.llm.embedding_dedup import find_near_duplicate_vectors
from meterlake.llm.language_id import fit_language_classifier
from meterlake.llm.language_model import fit_language_model
from meterlake.llm.line_dedup import remove_repeated_chunks
from meterlake.llm.minhash import SimilarityConfig, find_near_duplicates
from meterlake.llm.packing import pack
from meterlake.llm.pseudonyms import pseudonymize
from meterlake.llm.token_store import write_token_store
from meterlake.llm.tokenizing import Vocabulary, ids_crc32
from meterlake.llm.toxicity import fit_toxicity_model
from meterlake.plans.scratch import new_scratch_path
from meterlake.sources.datasets import table_path

log = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024
PSEUDONYM_KEY_SETTING = "spark.meterlake.pseudonyms.secret"
_INSECURE_DEMO_KEY = "a public key that protects nothing"


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one table of the dataset without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, table_name))


def _load_vocabulary(
    filename: str, end_id: int, tokenizer_dir: str | None
) -> Vocabulary:
    return Vocabulary.from_file(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename), end_id
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = in_fold(5, 0)
    scored = fit_toxicity_model(
        docs, read(spark, data_dir, "labels").filter(~held_out)
    ).score(docs)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out one quarter of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = fit_language_classifier(docs.filter(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings, linking those with the same label and a cosine similarity of 0.93 or more."""
    clustered = find_near_duplicate_vectors(
        read(spark, data_dir, "embeddings"), 0.93, within="label"
    )
    return clustered.select("vec_id", "n_links", "component_id", "kept")


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking those whose word bigrams have a Jaccard similarity of 0.8 or more."""
    return find_near_duplicates(
        read(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every document's log10 probability, holding out one tenth of the documents from training."""
    docs = read(spark, data_dir, "documents")
    held_out = in_fold(10, 0)
    scored = fit_language_model(docs.filter(~held_out)).score(docs)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store and read back each one's offset, token count and checksum."""
    vocabulary = _load_vocabulary("word_bpe_49k.json", 2, tokenizer_dir)
    stored = write_token_store(
        read(spark, data_dir, "documents"),
        new_scratch_path(spark, "tokens"),
        vocabulary,
    ).documents()
    return stored.select("doc_id", "start", "n_tokens", ids_crc32(stored))


def training_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into sequences of 1,024 byte-level tokens and return the pieces with their token ids."""
    return pack(
        docs, _load_vocabulary("byte_bpe_50k.json", 0, tokenizer_dir), SEQUENCE_TOKENS
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences and the checksum of its token ids."""
    pieces = training_pieces(read(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.select(
        "doc_id",
        "start",
        "length",
        ids_crc32(pieces),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in every document, using the key in spark.meterlake.pseudonyms.secret."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can undo these pseudonyms", PSEUDONYM_KEY_SETTING
        )
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    result_df = pseudonymize(docs, (key or _INSECURE_DEMO_KEY).encode())
    return result_df.select(
        "doc_id",
        "text",
        "n_replaced",
        F.array_join(F.map_keys("replaced"), ",").alias("kinds"),
    )


def line_deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove chunks of lines that occur in an earlier document, and count the lines removed from each text."""
    return remove_repeated_chunks(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap: matched words, matched items and whether 5% or more words match."""
    return find_contamination(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT kind, id, coalesce(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'), []) AS words, row_number() OVER () AS line
    FROM (SELECT 'document' AS kind, doc_id AS id, text FROM documents
          UNION ALL SELECT 'item', item_id, text FROM benchmark)
), positions AS MATERIALIZED (
    SELECT kind, id, place, n_words,
        list(word) OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT kind, id, line, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM texts)
), hits AS MATERIALIZED (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + len(i.run))) AS place
    FROM (SELECT id, place, unnest([run[:n] FOR n IN lengths]) AS run
          FROM positions, (SELECT list(DISTINCT least(len(words), 13)) AS lengths FROM texts WHERE kind = 'item')
          WHERE kind = 'document') d
    JOIN positions i ON i.kind = 'item' AND len(i.run) = least(i.n_words, 13) AND i.run = d.run
), found AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item)) AS items FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * found.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN found USING (id) WHERE kind = 'document'
"""

TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(' ', word, next_word) AS shingle
    FROM (SELECT doc_id, len(words) AS n_words, unnest(words) AS word, unnest(words[2:]) AS next_word FROM texts)
    WHERE next_word IS NOT NULL OR n_words = 1
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS MATERIALIZED (
    SELECT one, other
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n_shingles + b.n_shingles - shared)
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n_shingles
"""
