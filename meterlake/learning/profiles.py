"""Cluster buildings by the shape of their daily consumption profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import utc_hour
from meterlake.functions.numbers import TOLERANCE, is_finite
from meterlake.operators.balances import filter_metered_consumption
from meterlake.plans.joins import join_lookup
from meterlake.plans.scratch import materialize
from meterlake.sources.tables import Table
from meterlake.sources.warehouse import Warehouse

NUM_CLUSTERS = 4
# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def mean_profiles_table(warehouse: Warehouse) -> Table:
    """Return the table that stores each cluster's size and mean profile."""
    return warehouse.table(
        "models/mean_profiles",
        "cluster int, buildings bigint, mean_profile array<double>",
    )


def daily_profiles(hourly_totals: DataFrame) -> DataFrame:
    """Return the `profile` (each UTC hour's share of an average day) of every building with data for all 24 hours."""
    hourly_means = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))
    total = F.col("total")
    return (
        filter_metered_consumption(hourly_totals)
        .groupBy("building_code", utc_hour("hour").alias("hour_of_day"))
        .agg(F.avg("consumption").alias("mean"))
        .groupBy("building_code")
        .agg(hourly_means["mean"].alias("means"), F.sum("mean").alias("total"))
        .filter((F.array_size("means") == 24) & (total > TOLERANCE) & is_finite(total))
        .select(
            "building_code",
            F.transform("means", lambda mean: mean / total).alias("profile"),
        )
    )


def cluster_buildings(
    warehouse: Warehouse, hourly_totals: DataFrame, k: int = NUM_CLUSTERS
) -> DataFrame:
    """Cluster the daily profiles, write the centroids, and return each building's distance from its centroid."""
    profiles = materialize(daily_profiles(hourly_totals)).withColumn(
        "features", array_to_vector(F.col("profile"))
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        models = (
            KMeans(k=k, seed=seed, maxIter=50, predictionCol="cluster").fit(profiles)
            for seed in _SEEDS
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )

    centroids_table = mean_profiles_table(warehouse)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(24))
    ).alias("mean_profile")
    centroids_table.overwrite(
        clustered.groupBy("cluster").agg(F.count("*").alias("buildings"), mean_profile)
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: (value - mean) ** 2
    )
    return join_lookup(clustered, centroids_table.read(), "cluster").select(
        "building_code",
        F.array_max("profile").alias("peak_share"),
        "cluster",
        F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)).alias(
            "distance"
        ),
    )
