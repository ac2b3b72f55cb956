"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the dataset directory. Its result is materialized
to shared storage before the next stage starts, so losing an executor recomputes at most one stage's tasks.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterlake.llm.decontamination import decontaminate
from meterlake.llm.documents import refresh_n_chars
from meterlake.llm.language_id import fit_language_classifier
from meterlake.llm.line_dedup import drop_repeated_chunks
from meterlake.llm.minhash import drop_near_duplicates
from meterlake.llm.queries import read, training_pieces
from meterlake.plans.scratch import materialize, scratch_scope
from meterlake.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has no language with at least 50% classifier confidence.

    The classifier is trained on rows with a `lang` label and applied to the text of all rows, labeled or not.
    If there are no labeled rows, every document that contains a letter is kept.
    """
    return fit_language_classifier(docs).keep(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove line chunks that appear in an earlier document, drop documents left blank, and update `n_chars`."""
    return refresh_n_chars(drop_repeated_chunks(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each group sharing 80% of its five-word shingles. Documents without words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the dataset's `benchmark`. Documents without words are kept."""
    return decontaminate(docs, read(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, one row per segment. Null text yields only the EOS token."""
    return training_pieces(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_passages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's `documents` table. Empty input produces empty output."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline, write its output and clean up intermediate data."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the pieces")
    args, spark = parser.parse_args(), build_session()
    with scratch_scope(spark):
        run(spark, args.dataset).write.parquet(args.output)


if __name__ == "__main__":
    main()
