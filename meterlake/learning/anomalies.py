"""Unsupervised anomaly scoring per building and day."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.learning.signals import SIGNALS

# Prevents small fluctuations in a near-constant signal from producing a high score.
_MIN_SPREAD = 0.1


def score_days(signals: DataFrame) -> DataFrame:
    """Score each day by its distance from the building's baseline; 0 when no signal exceeds its median.

    Each signal is centered on its median and scaled by the distance from the median to the upper quartile.
    Both statistics are robust to rare incidents, and buildings with noisy meters get a wider tolerance.
    """
    building_window = Window.partitionBy("building_code")
    quartiles = {
        f"{name}_normal": F.percentile(name, [0.5, 0.75]).over(building_window)
        for name in SIGNALS
    }
    squared_deviations = []
    for name, signal_quartiles in zip(SIGNALS, map(F.col, quartiles)):
        excess = F.greatest(F.col(name) - signal_quartiles[0], F.lit(0.0))
        squared_deviations.append(
            (excess / (signal_quartiles[1] - signal_quartiles[0] + _MIN_SPREAD)) ** 2
        )
    score = F.sqrt(sum(squared_deviations)).alias("score")
    return signals.withColumns(quartiles).select(
        "building_code", "day", "readings", score
    )
