"""Row counts for high-cardinality keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.plans.sizing import task_count

KEYS_PER_TASK = 500_000

# Hot key detection: rows to sample per task, and the minimum occurrences in the sample for a key to be hot.
_SAMPLED_PER_TASK = 100
_FREQUENT_IN_SAMPLE = 20


def count_by(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the exact `count` per key, holding about `KEYS_PER_TASK` keys in memory per task at any table size.

    A plain aggregation holds every key of an input split in memory, and a well-compressed split has many millions,
    so rows are shuffled before they are counted. Only hot keys, which would cause skew, are pre-aggregated.
    Hot keys are detected by sampling, which affects how a key is aggregated but never its count.
    """
    keys_df = rows.select(*key)
    row_count = rows.count()
    if row_count <= KEYS_PER_TASK:
        return keys_df.groupBy(*key).count()
    key_hash = F.xxhash64(*key)
    sample_counts = (
        keys_df.sample(_SAMPLED_PER_TASK / KEYS_PER_TASK, seed=0)
        .groupBy(key_hash)
        .count()
    )
    is_hot_key = key_hash.isin(
        [
            hash_value
            for hash_value, _ in sample_counts.filter(
                F.col("count") >= _FREQUENT_IN_SAMPLE
            ).collect()
        ]
    )
    non_skewed_df = keys_df.filter(~is_hot_key).repartition(
        task_count(rows, row_count, KEYS_PER_TASK), *key
    )
    return (
        non_skewed_df.groupBy(*key)
        .count()
        .unionByName(keys_df.filter(is_hot_key).groupBy(*key).count())
    )
