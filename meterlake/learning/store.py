"""Storage for trained models and their evaluation scores."""

import logging
from datetime import date
from typing import NamedTuple

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake import filesystem
from meterlake.sources.tables import with_inserted_at
from meterlake.sources.warehouse import Warehouse

SCORES_SCHEMA = (
    "model string, trained_on date, metric string, score double, baseline double, test_rows bigint, "
    "inserted_at timestamp"
)

log = logging.getLogger(__name__)


class Score(NamedTuple):
    """A model's score on held-out rows, alongside the score of a naive baseline."""

    metric: str
    score: float | None
    baseline: float | None
    test_rows: int


class ModelStore:
    """Stores models under models/NAME/TRAINING-DATE/vN in a warehouse, and their metrics in the `scores` table."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.scores = warehouse.table("models/scores", SCORES_SCHEMA)

    def train(
        self, name: str, trained_on: date, pipeline: Pipeline, train_df: DataFrame
    ) -> PipelineModel:
        """Fit a pipeline, save it as a new version, and return the saved copy."""
        model_dir = f"{self.warehouse.root}/models/{name}/{trained_on}"
        versions = (
            int(path.rpartition("/v")[2])
            for path in filesystem.glob(self.warehouse.spark, f"{model_dir}/v*")
        )
        path = f"{model_dir}/v{max(versions, default=0) + 1}"
        pipeline.fit(train_df).save(path)
        return PipelineModel.load(path)

    def report(self, name: str, trained_on: date, *scores: Score) -> None:
        """Log a model's evaluation scores and append them to the scores table."""
        for score in scores:
            log.info(
                "%s trained on %s: %s %s against %s for the baseline, on %d rows",
                name,
                trained_on,
                *score,
            )
        score_structs = (
            F.struct(*map(F.lit, score)).cast(
                "struct<metric string, score double, baseline double, test_rows bigint>"
            )
            for score in scores
        )
        scores_df = self.warehouse.spark.range(1, numPartitions=1).select(
            F.lit(name).alias("model"),
            F.lit(trained_on).alias("trained_on"),
            F.inline(F.array(*score_structs)),
        )
        self.scores.append(with_inserted_at(scores_df))
