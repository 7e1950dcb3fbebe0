"""Forecasts from listing histories: days a video will stay listed, and next-day views.

Features are built with window functions over each video's per-day series
(bounded by the calendar), models are Spark ML regressors, and training
uses only examples whose outcome was known before a cut-off day, so
held-out examples are later in time than anything the model saw.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import list_day
from trendlens.session import written_once
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

CUTOFF = dt.date(2018, 4, 1)

# ---------------------------------------------------------------- days listed

DAYS_FEATURES = [
    "log_views",
    "like_rate",
    "dislike_rate",
    "comment_rate",
    "countries",
    "weekday",
    "title_length",
    "tag_count",
    "category",
]


def first_day_examples(snapshots: DataFrame) -> DataFrame:
    """Per video: what its first listed day shows, and how many distinct days it was listed."""
    v = valid_snapshots(snapshots)
    first = v.groupBy("video_id").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.countDistinct("day").alias("actual_days")
    )
    on_first = v.join(first, "video_id").filter(F.col("day") == F.col("first_date"))
    views = F.max("views").cast("double")
    features = on_first.groupBy("video_id", "first_date", "last_date", "actual_days").agg(
        F.log1p(F.coalesce(views, F.lit(0.0))).alias("log_views"),
        F.coalesce(F.try_divide(F.max("likes"), views), F.lit(0.0)).alias("like_rate"),
        F.coalesce(F.try_divide(F.max("dislikes"), views), F.lit(0.0)).alias("dislike_rate"),
        F.coalesce(F.try_divide(F.max("comment_count"), views), F.lit(0.0)).alias("comment_rate"),
        F.countDistinct("country").cast("double").alias("countries"),
        F.coalesce(F.max(F.length("title")), F.lit(0)).cast("double").alias("title_length"),
        F.coalesce(F.max(F.size(F.split("tags", r"\|"))), F.lit(0)).cast("double").alias("tag_count"),
        F.coalesce(F.min("category_id"), F.lit(-1)).cast("double").alias("category"),
    )
    return features.withColumn("weekday", F.dayofweek("first_date").cast("double"))


def trending_days_forecast(snapshots: DataFrame, cutoff: dt.date = CUTOFF, seed: int = 7) -> DataFrame:
    """Predicted distinct listed days for every video, from its first day alone.

    Trained on what was known at ``cutoff``: videos first listed before it,
    with the days counted by then, but for those still listed on the day
    before. ``split`` tells which videos were held out.
    """
    examples = written_once(first_day_examples(snapshots))
    known = first_day_examples(snapshots.filter(list_day(F.col("trending_date")) < F.lit(cutoff))).filter(
        F.col("last_date") < F.date_sub(F.lit(cutoff), 1)
    )
    # Absolute loss: the forecast is a conditional median, robust to long runs.
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=DAYS_FEATURES, outputCol="features"),
            GBTRegressor(maxIter=40, maxDepth=4, lossType="absolute", seed=seed),
        ]
    ).fit(known.withColumn("label", F.col("actual_days").cast("double")))
    scored = model.transform(examples)
    return scored.select(
        "video_id",
        "first_date",
        F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_days"),
        "actual_days",
        F.when(F.col("first_date") < F.lit(cutoff), F.lit("train")).otherwise(F.lit("held_out")).alias("split"),
    )


# ---------------------------------------------------------------- next-day views

GROWTH_FEATURES = ["last_growth"]


def daily_views(valid: DataFrame) -> DataFrame:
    """Greatest non-null views per video and day, over countries."""
    return valid.groupBy("video_id", "day").agg(F.max("views").alias("views")).filter(F.col("views") > 0)


def growth_examples(snapshots: DataFrame) -> DataFrame:
    """Per video and listed day: its history features and the next listed day's views.

    ``last_growth`` is the log growth per day since the previous listed day;
    the label is the log growth per day to the next listed day.
    """
    series = daily_views(valid_snapshots(snapshots))
    w = Window.partitionBy("video_id").orderBy("day")
    prev_day, prev_views = F.lag("day").over(w), F.lag("views").over(w)
    next_day, next_views = F.lead("day").over(w), F.lead("views").over(w)
    first = F.min("day").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    examples = series.select(
        "video_id",
        "day",
        "views",
        next_day.alias("next_day"),
        next_views.alias("actual_next_views"),
        F.log1p(F.col("views").cast("double")).alias("log_views"),
        F.coalesce(F.log(F.col("views") / prev_views) / F.datediff("day", prev_day), F.lit(0.0)).alias("last_growth"),
        F.datediff("day", first).cast("double").alias("days_listed"),
        F.coalesce(F.datediff(next_day, "day"), F.lit(1)).cast("double").alias("gap_ahead"),
        F.coalesce(F.datediff("day", prev_day), F.lit(0)).cast("double").alias("gap_behind"),
    )
    return examples.withColumn(
        "label",
        F.when(
            F.col("actual_next_views").isNotNull(),
            F.log(F.col("actual_next_views") / F.col("views")) / F.col("gap_ahead"),
        ),
    )


def view_growth_forecast(snapshots: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """Forecast each video's views on the day after each listed day, from its history so far.

    The per-day log growth to the next listed day is modelled as a damped
    continuation of the growth since the previous listed day: a linear
    model without intercept, fit on pairs whose next day was before
    ``cutoff``. A video's first listed day has no growth yet and is
    forecast unchanged. ``actual_next_views`` is null where the video was not
    listed on the day after. Views span many orders of magnitude, so a shared intercept
    would overstate the growth of the largest videos.
    """
    examples = written_once(growth_examples(snapshots))
    train = examples.filter(
        F.col("label").isNotNull() & (F.col("next_day") < F.lit(cutoff)) & (F.col("gap_behind") > 0)
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=GROWTH_FEATURES, outputCol="features"),
            LinearRegression(fitIntercept=False, regParam=0.0),
        ]
    ).fit(train)
    scored = model.transform(examples)
    return scored.select(
        "video_id",
        "day",
        "views",
        F.date_add("day", 1).alias("next_day"),
        F.round(F.col("views") * F.exp("prediction")).cast("long").alias("predicted_next_views"),
        F.when(F.col("gap_ahead") == 1, F.col("actual_next_views")).alias("actual_next_views"),
        F.when(F.date_add("day", 1) < F.lit(cutoff), F.lit("train")).otherwise(F.lit("held_out")).alias("split"),
    )


def trending_days_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    return trending_days_forecast(read_table(spark, folder, "snapshots"))


def view_growth_forecast_at(spark: SparkSession, folder: str) -> DataFrame:
    return view_growth_forecast(read_table(spark, folder, "snapshots"))
