"""Approximate aggregates with a fixed, small memory per group.

Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose
registers merge map-side; quantiles use Spark's mergeable quantile summary
(``percentile_approx``); frequent tags use its frequent-items sketch
(``approx_top_k``). All make one pass and never gather a group's values in one
place. Error parameters are chosen from the stated bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import month_start, slice_start
from trendlens.functions.tags import NO_TAGS, tag_items
from trendlens.plans.reports_documented import first_day
from trendlens.sources.snapshots import VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table

# HyperLogLog++ relative standard deviation: 1% keeps estimates within 5%
# (five standard deviations) with 2^14 registers per group.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Tags that a slice's sketch tracks. A count is off by at most 3.5 / 32768 of all
# tags on videos (the sketch has 4/3 as many places), which stays within 1% of
# the videos as long as they carry fewer than 93 tags on average.
TRACKED_TAGS = 24_576
# Sketches are merged in so many groups per slice before the last merge.
MERGE_GROUPS = 64
# The best of so many candidates are ranked, so that equal counts at the last rank are settled by tag.
CANDIDATES = 1000


def approx_distinct_videos_by_country_month(snapshots: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct videos per country and month; repeats cannot change a sketch."""
    v = valid_snapshots(snapshots).withColumn("month_start", month_start("day"))
    return v.groupBy("country", "month_start").agg(
        F.approx_count_distinct("video_id", rsd).cast("double").alias("videos_est")
    )


APPROX_DISTINCT_VIDEOS_BY_COUNTRY_MONTH_EXACT_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}
SELECT country, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(count(DISTINCT video_id) AS DOUBLE) AS videos_exact
FROM valid GROUP BY ALL
"""


def approx_view_quantiles_by_category(snapshots: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of videos' current views per category.

    A video's current views in a category: the greatest non-null views on
    its greatest day in that category; videos without such a value are
    skipped. The video count is exact.
    """
    v = valid_snapshots(snapshots).filter(F.col("category_id").isNotNull())
    last_day = v.groupBy("category_id", "video_id").agg(F.max(F.struct("day", "views")).alias("last"))
    # The greatest struct has the greatest day; among that day's rows, the greatest views.
    current = last_day.select("category_id", "video_id", F.col("last.views").alias("views")).filter(
        F.col("views").isNotNull()
    )
    q = F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy)
    per_category = current.groupBy("category_id").agg(F.count(F.lit(1)).alias("videos"), q.alias("q"))
    return per_category.select(
        "category_id",
        "videos",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


APPROX_VIEW_QUANTILES_INPUT_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT category_id, video_id, max(day) AS last_day FROM valid WHERE category_id IS NOT NULL GROUP BY ALL)
SELECT v.category_id, v.video_id, max(v.views) AS views
FROM valid v JOIN d ON d.category_id = v.category_id AND d.video_id = v.video_id AND v.day = d.last_day
GROUP BY ALL HAVING max(v.views) IS NOT NULL
"""


def approx_top_tags_by_period(
    snapshots: DataFrame, days: int = 30, n: int = 10, tracked: int = TRACKED_TAGS
) -> DataFrame:
    """The ``n`` tags on most distinct videos per ``days``-long slice, ranked, in fixed memory per slice.

    A video's tags in a slice meet once, so each counts once, and go straight
    into a sketch of the task's most frequent tags. Only sketches are shuffled
    from there on, however many tags there are. Up to ``tracked`` different
    tags the counts are exact.
    """
    v = valid_snapshots(snapshots)
    videos = v.groupBy(slice_start("day", first_day(v), days).alias("start"), "video_id").agg(
        F.collect_set(F.coalesce("tags", F.lit(NO_TAGS))).alias("strings")
    )
    carried = F.array_distinct(F.flatten(F.transform("strings", tag_items)))
    tags = videos.select("start", F.explode(carried).alias("tag"))
    parts = tags.groupBy("start", (F.spark_partition_id() % MERGE_GROUPS).alias("part")).agg(
        F.expr(f"approx_top_k_accumulate(tag, {tracked})").alias("sketch")
    )
    merged = parts.groupBy("start").agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"))
    found = F.expr(f"approx_top_k_estimate(sketch, {min(max(n, CANDIDATES), tracked)})")
    ranked = F.array_sort(F.transform(found, lambda t: F.struct((-t["count"]).alias("less"), t["item"].alias("tag"))))
    return merged.select("start", F.posexplode(F.slice(ranked, 1, n)).alias("place", "top")).select(
        F.col("start").alias("start_date"),
        (F.col("place") + 1).alias("rank"),
        F.col("top.tag").alias("tag"),
        (-F.col("top.less")).alias("count_est"),
    )


def approx_distinct_videos_by_country_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_videos_by_country_month(read_table(spark, folder, "snapshots"))


def approx_view_quantiles_by_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_view_quantiles_by_category(read_table(spark, folder, "snapshots"))


def approx_top_tags_by_period_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_tags_by_period(read_table(spark, folder, "snapshots"))
