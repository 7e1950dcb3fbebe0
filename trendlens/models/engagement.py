"""Cluster videos by engagement profile with k-means.

Each video's profile comes from its LATEST row (greatest day, then views,
least country) and its number of distinct listed days: log views, likes,
dislikes and comments per view, and days listed. Features are standardised
so that no single scale dominates the distance. Videos without views are
left out.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.picking import pick_first
from trendlens.session import written_once
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

PROFILE = ["log_views", "like_rate", "dislike_rate", "comment_rate", "days"]


def engagement_profiles(snapshots: DataFrame) -> DataFrame:
    v = valid_snapshots(snapshots)
    latest = pick_first(v, ["video_id"], [F.desc("day"), F.col("views").desc_nulls_last(), F.asc("country")])
    days = v.groupBy("video_id").agg(F.countDistinct("day").cast("double").alias("days"))
    views = F.col("views").cast("double")

    def per_view(c: str) -> F.Column:
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0)) / views

    return (
        latest.filter(F.col("views") > 0)
        .join(days, "video_id")
        .select(
            "video_id",
            F.log1p(views).alias("log_views"),
            per_view("likes").alias("like_rate"),
            per_view("dislikes").alias("dislike_rate"),
            per_view("comment_count").alias("comment_rate"),
            "days",
        )
    )


def fit_clusters(profiles: DataFrame, k: int = 5, seed: int = 7) -> PipelineModel:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50),
        ]
    ).fit(profiles)


def cluster_videos(snapshots: DataFrame, k: int = 5, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Fit the clustering and assign every profiled video; returns ``(model, assignments)``."""
    profiles = written_once(engagement_profiles(snapshots))
    model = fit_clusters(profiles, k, seed)
    assigned = model.transform(profiles).select("video_id", F.col("cluster").cast("int").alias("cluster"), *PROFILE)
    return model, assigned


def video_engagement_clusters(snapshots: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """Per video: its cluster (0..k-1) and the profile it was clustered on."""
    return cluster_videos(snapshots, k, seed)[1]


def video_engagement_clusters_at(spark: SparkSession, folder: str) -> DataFrame:
    return video_engagement_clusters(read_table(spark, folder, "snapshots"))
