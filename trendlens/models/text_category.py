"""Predict a video's category from its title and tags.

Each video's example is its LATEST row (greatest day, then views, least
country). Tokens are the title's lowercased words and the row's tag items;
features are hashed term frequencies weighted by IDF, and a multinomial
logistic regression is trained on videos first listed before a cut-off day
and applied to the videos first listed from then on, so training and
held-out videos never overlap. All steps are Spark ML stages.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, IndexToString, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.tags import clean_tag_items
from trendlens.operators.picking import pick_first
from trendlens.session import job_folder, written_once
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

TRAIN_BEFORE = dt.date(2018, 4, 1)


def text_tokens() -> F.Column:
    words = F.split(F.lower(F.coalesce(F.col("title"), F.lit(""))), r"(?U)[^\w]+", -1)
    tags = F.transform(clean_tag_items(F.col("tags")), lambda t: F.concat(F.lit("tag:"), F.lower(F.trim(t))))
    return F.filter(F.concat(words, tags), lambda w: w != F.lit(""))


def category_examples(snapshots: DataFrame) -> DataFrame:
    """One example per video with a category: tokens, label and first listed day."""
    v = valid_snapshots(snapshots)
    latest = pick_first(v, ["video_id"], [F.desc("day"), F.col("views").desc_nulls_last(), F.asc("country")])
    first = v.groupBy("video_id").agg(F.min("day").alias("first_day"))
    return (
        latest.filter(F.col("category_id").isNotNull())
        .join(first, "video_id")
        .select("video_id", "first_day", F.col("category_id").cast("string").alias("category"), text_tokens().alias("tokens"))
    )


def category_pipeline(num_features: int = 1 << 16) -> Pipeline:
    indexer = StringIndexer(inputCol="category", outputCol="label", handleInvalid="skip")
    return Pipeline(
        stages=[
            indexer,
            HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=1),
            LogisticRegression(family="multinomial", maxIter=100, regParam=0.001, elasticNetParam=0.0),
        ]
    )


def train_category_model(examples: DataFrame, train_before: dt.date = TRAIN_BEFORE) -> PipelineModel:
    train = examples.filter(F.col("first_day") < F.lit(train_before))
    return category_pipeline().fit(train)


def predict_categories(model: PipelineModel, examples: DataFrame) -> DataFrame:
    labels = model.stages[0].labels
    decoded = IndexToString(inputCol="prediction", outputCol="predicted_category", labels=labels)
    scored = decoded.transform(model.transform(examples.withColumn("category", F.lit(labels[0]))))
    return scored.select("video_id", F.col("predicted_category").cast("int").alias("predicted_category_id"))


def category_from_text(
    snapshots: DataFrame, model_path: str | None = None, train_before: dt.date = TRAIN_BEFORE
) -> DataFrame:
    """Train on earlier videos, save the model (when a path is given), predict the later ones."""
    examples = written_once(category_examples(snapshots))
    model = train_category_model(examples, train_before)
    if model_path:
        model.write().overwrite().save(model_path)
    held_out = examples.filter(F.col("first_day") >= F.lit(train_before))
    return predict_categories(model, held_out)


def category_from_text_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_from_text(read_table(spark, folder, "snapshots"), job_folder(spark, "category-model"))
