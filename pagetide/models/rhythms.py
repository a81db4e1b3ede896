"""Clusters pages by their hourly traffic profile, which separates audiences by time zone."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetide.analytics.traffic import PAGE_KEYS, views_by_hour
from pagetide.operators.decoding import hourly_views
from pagetide.storage import materialize_measured


def build_hourly_profiles(dump_lines_df: DataFrame) -> DataFrame:
    """Compute each page's `total_views` and `profile`, the fraction of views in each hour of the day."""
    return (
        hourly_views(dump_lines_df)
        .groupBy(*PAGE_KEYS)
        .agg(
            F.sum("view_counts").alias("total_views"), views_by_hour().alias("profile")
        )
        .withColumn(
            "profile",
            F.transform("profile", lambda views: views / F.col("total_views")),
        )
    )


def cluster_hourly_profiles(
    dump_lines_df: DataFrame, num_clusters: int = 4, min_views: int = 50, seed: int = 0
) -> DataFrame:
    """Cluster pages with at least `min_views` views by hourly profile, using k-means."""
    profiles_df = build_hourly_profiles(dump_lines_df).filter(
        F.col("total_views") >= min_views
    )
    pages_df, profiles_differ = materialize_measured(
        profiles_df, F.min("profile") < F.max("profile")
    )
    if not profiles_differ:
        return pages_df.select(*PAGE_KEYS, "total_views", F.lit(0).alias("cluster_id"))
    features_df = pages_df.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=30, tol=1e-3, predictionCol="cluster_id"
    )
    return (
        k_means.fit(features_df)
        .transform(features_df)
        .select(*PAGE_KEYS, "total_views", "cluster_id")
    )
