"""Size-limited sampling of labelled texts for training classifiers."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.joins import join_summary
from meterlake.plans.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class SampleBound:
    """Limits on a sample's document count and total text bytes. No text may exceed a quarter of the byte limit."""

    documents: int
    text_bytes: int


def labelled_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleBound
) -> pa.Table:
    """Sample distinct, untruncated texts with their `label`, given a two-column table of ids and labels; skip nulls.

    Classes are roughly balanced where they have enough documents. Selection depends only on ids, not on partitioning.
    """
    valid_labels = labels.toDF("doc_id", "label").dropna()
    # A uniform hash times the class size approximates the document's rank within its class without a sort.
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    ranked = join_summary(valid_labels, valid_labels.groupBy("label").count(), "label")
    ranked = ranked.select(
        "doc_id", "label", (uniform_hash * F.col("count")).alias("rank")
    )
    # Prefilter to a few times the sample size, so the top-k merge is cheap regardless of the partition count.
    candidates = ranked.filter(F.col("rank") < 2 * limits.documents)
    top_k = F.broadcast(candidates.orderBy("rank", "label").limit(limits.documents))
    texts = (
        docs.select("doc_id", "text")
        .filter(F.octet_length("text") <= limits.text_bytes // 4)
        .join(top_k, "doc_id")
    )
    with scratch_scope(docs.sparkSession):
        sample = materialize(
            texts.groupBy("text", "label").agg(F.min("rank").alias("rank"))
        )
        sizes = (
            sample.select("rank", F.octet_length("text"))
            .orderBy("rank")
            .limit(limits.documents + 1)
            .toArrow()
        )
        n_rows = min(
            np.searchsorted(np.cumsum(sizes[1].to_numpy()), limits.text_bytes, "right"),
            limits.documents,
        )
        cutoff = sizes["rank"][n_rows].as_py() if n_rows < len(sizes) else np.inf
        sort_keys = [(name, "ascending") for name in ("rank", "label", "text")]
        return (
            sample.filter(F.col("rank") < cutoff)
            .toArrow()
            .sort_by(sort_keys)
            .select(["text", "label"])
        )
