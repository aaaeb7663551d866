"""Cluster members by age, tenure and arrears, as a basis for collection strategies."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.functions.expressions import aliased_columns
from duewatch.sources.files import materialize
from duewatch.sources.tables import Tables

CLUSTERING_FEATURES = ("member_age", "stated_tenure", "age_today", "overdue_today")


def cluster_members(
    snapshot: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Assign each member a k-means cluster on standardised features; null if any is missing."""
    members_df = materialize(
        snapshot.filter("member_id IS NOT NULL")
        .groupBy("member_id")
        .agg(
            *aliased_columns(
                **{
                    feature: f"double(max({feature}))"
                    for feature in CLUSTERING_FEATURES
                }
            )
        )
        .sortWithinPartitions("member_id")
    )
    complete_df = members_df.dropna()
    incomplete_df = members_df.filter(
        " OR ".join(f"{feature} IS NULL" for feature in CLUSTERING_FEATURES)
    )
    unassigned_df = incomplete_df.selectExpr("member_id", "int(NULL) AS cluster_id")
    # MLlib requires at least two clusters and at least one distinct point per cluster.
    num_clusters = (
        complete_df.select(*CLUSTERING_FEATURES).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return complete_df.selectExpr("member_id", "0 AS cluster_id").union(
            unassigned_df
        )

    features_df = _standardise_features(complete_df)
    k_means = KMeans(
        k=num_clusters, seed=seed, maxIter=50, tol=0.01, predictionCol="cluster_id"
    )
    return (
        k_means.fit(features_df)
        .transform(features_df)
        .drop("features")
        .union(unassigned_df)
    )


def _standardise_features(members_df: DataFrame) -> DataFrame:
    """Assemble z-scores into a ``features`` vector, using 0 for zero-variance features."""
    moments = (
        f"struct(avg({c}) AS mean, stddev_pop({c}) AS spread) AS {c}"
        for c in CLUSTERING_FEATURES
    )
    z_scores = (
        f"coalesce(try_divide({c} - whole.{c}.mean, whole.{c}.spread), 0)"
        for c in CLUSTERING_FEATURES
    )
    global_stats = members_df.selectExpr(f"struct({', '.join(moments)})").scalar()
    features = array_to_vector(F.expr(f"array({', '.join(z_scores)})"))
    return members_df.withColumn("whole", global_stats).select(
        "member_id", features.alias("features")
    )


def learn_member_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster current members into six segments by age, tenure and arrears, one per strategy."""
    return cluster_members(Tables(spark, tables_dir).current("portfolio"))
