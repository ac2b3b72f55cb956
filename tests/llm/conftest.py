"""Shared Spark settings and vocabulary fixtures for the corpus tests."""

import os

import pytest

from meterlake.llm.tokenizing import Vocabulary


@pytest.fixture
def shuffled(configure, scalable_plans):
    """Disable auto-broadcast to force large-table shuffle joins, with few partitions for speed."""
    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 0
    )


@pytest.fixture(scope="session")
def word_vocabulary():
    return Vocabulary.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2
    )
