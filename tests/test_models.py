"""Models: held-out accuracy and errors against simple baselines, and cluster assignment checks."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.models import engagement, forecasts, text_category
from trendlens.sources.tables import read_table


@pytest.fixture(scope="module")
def snapshots(spark, data_dir):
    return read_table(spark, os.path.join(data_dir, "sf0.01"), "snapshots")


def test_category_from_text_held_out_accuracy(snapshots, scratch):
    model_path = os.path.join(scratch, "model")
    predictions = text_category.category_from_text(snapshots, model_path)
    examples = text_category.category_examples(snapshots)
    held_out = examples.filter(F.col("first_day") >= F.lit(text_category.TRAIN_BEFORE))
    joined = predictions.join(held_out.select("video_id", F.col("category").cast("int").alias("label")), "video_id")
    total = joined.count()
    assert total == held_out.count() > 0
    assert joined.filter(F.col("label") == F.col("predicted_category_id")).count() / total >= 0.7
    trained = set(examples.filter(F.col("first_day") < F.lit(text_category.TRAIN_BEFORE))
                  .select(F.col("category").cast("int")).rdd.flatMap(lambda r: r).collect())
    assert {r[0] for r in predictions.select("predicted_category_id").distinct().collect()} <= trained
    assert os.path.exists(os.path.join(model_path, "metadata"))


def test_clusters_assign_each_video_to_its_nearest_centre(snapshots):
    model, assigned = engagement.cluster_videos(snapshots, k=5, seed=7)
    profiles = assigned.toPandas()
    scaler, kmeans = model.stages[1], model.stages[2]
    raw = profiles[engagement.PROFILE].to_numpy()
    scaled = (raw - scaler.mean.toArray()) / scaler.std.toArray()
    centres = np.array([c for c in kmeans.clusterCenters()])
    nearest = np.argmin(((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2), axis=1)
    assert (profiles.cluster.to_numpy() == nearest).all()
    assert profiles.cluster.nunique() == 5
    assert len(profiles) == engagement.engagement_profiles(snapshots).count()


def test_trending_days_forecast_beats_mean_and_median(spark, data_dir):
    # A learned model needs enough videos to learn from: use the larger tables.
    larger = read_table(spark, os.path.join(data_dir, "sf0.1"), "snapshots")
    result = forecasts.trending_days_forecast(larger).toPandas()
    train, held = result[result.split == "train"], result[result.split == "held_out"]
    # Videos first listed in the last weeks are cut off by the end of the data.
    held = held[held.first_date <= result.first_date.max() - dt.timedelta(days=21)]
    assert len(held) > 0
    model_error = (held.predicted_days - held.actual_days).abs().mean()
    mean_error = (train.actual_days.mean() - held.actual_days).abs().mean()
    median_error = (train.actual_days.median() - held.actual_days).abs().mean()
    assert model_error < min(mean_error, median_error)


def test_view_growth_forecast_beats_persistence(snapshots):
    result = forecasts.view_growth_forecast(snapshots).toPandas()
    held = result[(result.split == "held_out") & result.actual_next_views.notna()]
    assert len(held) > 0
    model_error = (held.predicted_next_views - held.actual_next_views).abs().mean()
    persistence_error = (held.views - held.actual_next_views).abs().mean()
    assert model_error < 0.7 * persistence_error
    assert result.predicted_next_views.notna().all()
