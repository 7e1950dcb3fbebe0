"""Early and unusual signals: tags on the rise, views needed to enter a list, and odd engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import month_start, slice_start
from trendlens.functions.tags import clean_tag_items
from trendlens.operators.medians import medians
from trendlens.operators.picking import top_k_per_group
from trendlens.plans.reports_documented import first_day
from trendlens.plans.video_analytics import LATEST_ROW_PER_VIDEO_SQL, latest_row_per_video
from trendlens.session import written_once
from trendlens.sources.snapshots import TAG_ITEMS_SQL, VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table

# ---------------------------------------------------------------- tags


def rising_tags(snapshots: DataFrame, days: int = 30, n: int = 10) -> DataFrame:
    """Per ``days``-long slice, the ``n`` tags whose share of listed videos grew most since the slice before.

    Slices that follow one without rows are left out. A tag meets its own count
    of the slice before within the tag's few slices, so a popular tag is no
    heavier than others. Within a slice, growth is ordered by whole numbers.
    """
    v = valid_snapshots(snapshots)
    listed = v.select(slice_start("day", first_day(v), days).alias("start_date"), "video_id", "tags")
    sizes = listed.select("start_date", "video_id").distinct().groupBy("start_date").agg(F.count(F.lit(1)).alias("size"))
    before = sizes.select(F.date_add("start_date", days).alias("start_date"), F.col("size").alias("previous_size"))
    tagged = listed.select("start_date", "video_id", F.explode(clean_tag_items("tags")).alias("tag")).distinct()
    counts = tagged.groupBy("start_date", "tag").agg(F.count(F.lit(1)).alias("videos"))
    own = Window.partitionBy("tag").orderBy("start_date")
    follows = F.lag("start_date").over(own) == F.date_sub("start_date", days)
    grown = (
        counts.withColumn("previous_videos", F.when(follows, F.lag("videos").over(own)).otherwise(F.lit(0)))
        .join(F.broadcast(sizes.join(before, "start_date")), "start_date")  # a row for each slice
        .withColumn("growth", F.col("videos") * F.col("previous_size") - F.col("previous_videos") * F.col("size"))
        .filter("growth > 0")
    )
    return top_k_per_group(grown, ["start_date"], [F.desc("growth"), F.asc("tag")], n).select(
        "start_date", "rank", "tag", "videos", "previous_videos",
        (F.col("videos") / F.col("size") - F.col("previous_videos") / F.col("previous_size")).alias("rise"),
    )


RISING_TAGS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
s AS (SELECT CAST(floor((day - (SELECT min(day) FROM valid)) / 30) AS INTEGER) AS slice, video_id, tags FROM valid),
sizes AS (SELECT slice, count(DISTINCT video_id) AS size FROM s GROUP BY ALL),
t AS (SELECT DISTINCT slice, video_id, unnest({TAG_ITEMS_SQL.format(col='tags')}) AS tag FROM s),
c AS (SELECT slice, tag, count(*) AS videos FROM t WHERE tag NOT IN ('', '[none]') GROUP BY ALL),
g AS (SELECT c.slice, c.tag, c.videos, coalesce(p.videos, 0) AS previous_videos, now.size, prev.size AS previous_size,
             c.videos * prev.size - coalesce(p.videos, 0) * now.size AS growth
      FROM c JOIN sizes now ON now.slice = c.slice JOIN sizes prev ON prev.slice = c.slice - 1
      LEFT JOIN c p ON p.slice = c.slice - 1 AND p.tag = c.tag)
SELECT (SELECT min(day) FROM valid) + slice * 30 AS start_date,
       CAST(row_number() OVER (PARTITION BY slice ORDER BY growth DESC, tag) AS INTEGER) AS rank, tag, videos, previous_videos,
       videos / size - previous_videos / previous_size AS rise
FROM g WHERE growth > 0 QUALIFY rank <= 10
"""

# ---------------------------------------------------------------- entries

LEVELS = (10, 25, 50, 75, 90)


def entry_view_levels(snapshots: DataFrame) -> DataFrame:
    """Per country and month of entry, the views below which given percentages of videos entered the list.

    A video's entry views are its greatest ones on its first day in the country.
    Equal views are counted before they are ranked.
    """
    days = valid_snapshots(snapshots).groupBy("country", "video_id", "day").agg(F.max("views").alias("views"))
    entries = days.groupBy("country", "video_id").agg(F.min(F.struct("day", "views")).alias("entry"))
    counts = (
        entries.filter(F.col("entry.views").isNotNull())
        .groupBy("country", month_start("entry.day").alias("month_start"), F.col("entry.views").alias("views"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    group = Window.partitionBy("country", "month_start")
    ranked = counts.withColumns({
        "upto": F.sum("n").over(group.orderBy("views")), "videos": F.sum("n").over(group)
    })
    return ranked.groupBy("country", "month_start").agg(
        F.max("videos").alias("videos"),
        *(F.min(F.when(F.col("upto") * 100 >= F.col("videos") * p, F.col("views"))).alias(f"p{p}") for p in LEVELS),
    )


ENTRY_VIEW_LEVELS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT country, video_id, day, max(views) AS views FROM valid GROUP BY country, video_id, day
      QUALIFY row_number() OVER (PARTITION BY country, video_id ORDER BY day) = 1),
r AS (SELECT country, CAST(date_trunc('month', day) AS DATE) AS month_start, views,
             row_number() OVER (PARTITION BY country, month_start ORDER BY views) AS place,
             count(*) OVER (PARTITION BY country, month_start) AS videos
      FROM d WHERE views IS NOT NULL)
SELECT country, month_start, any_value(videos) AS videos,
       {", ".join(f"min(views) FILTER (WHERE place * 100 >= videos * {p}) AS p{p}" for p in LEVELS)}
FROM r GROUP BY ALL
"""

# ---------------------------------------------------------------- engagement

RATES = {"like_rate": "likes", "dislike_rate": "dislikes", "comment_rate": "comment_count"}
# Makes the median deviation of normally distributed values comparable with their standard deviation.
NORMAL_SPREAD = 0.6745


def engagement_outliers(snapshots: DataFrame, least_score: float = 3.5) -> DataFrame:
    """Videos whose like, dislike or comment rate is far from the median of their category.

    A score counts median deviations from the median, so the outliers that are
    looked for don't widen what is taken as normal.
    """
    latest = latest_row_per_video(snapshots).filter(F.col("category_id").isNotNull() & (F.col("views") > 0))
    metrics = F.array(*(
        F.struct(F.lit(rate).alias("metric"), (F.col(count) / F.col("views")).alias("value")) for rate, count in RATES.items()
    ))
    rates = written_once(latest.select("video_id", "category_id", F.inline(metrics)).filter(F.col("value").isNotNull()))
    group = ["category_id", "metric"]
    # A row for each category and rate.
    middle = written_once(medians(rates, group, "value"))
    apart = rates.join(F.broadcast(middle), group).withColumn("apart", F.abs(F.col("value") - F.col("median")))
    spread = medians(apart.select(*group, "apart"), group, "apart").withColumnRenamed("median", "spread")
    scored = apart.join(F.broadcast(spread.filter("spread > 0")), group).withColumn(
        "score", NORMAL_SPREAD * (F.col("value") - F.col("median")) / F.col("spread")
    )
    return scored.filter(F.abs("score") > least_score).select(
        "video_id", "metric", "category_id", "value", "median", "score"
    )


ENGAGEMENT_OUTLIERS_SQL = f"""
WITH l AS ({LATEST_ROW_PER_VIDEO_SQL}),
r AS ({" UNION ALL ".join(
    f"SELECT video_id, '{rate}' AS metric, category_id, {count} / views AS value FROM l WHERE category_id IS NOT NULL AND views > 0 AND {count} IS NOT NULL"
    for rate, count in RATES.items())}),
m AS (SELECT *, median(value) OVER (PARTITION BY category_id, metric) AS median FROM r),
s AS (SELECT *, median(abs(value - median)) OVER (PARTITION BY category_id, metric) AS spread FROM m)
SELECT video_id, metric, category_id, value, median, {NORMAL_SPREAD} * (value - median) / spread AS score
FROM s WHERE spread > 0 AND abs({NORMAL_SPREAD} * (value - median) / spread) > 3.5
"""


def rising_tags_at(spark: SparkSession, folder: str) -> DataFrame:
    return rising_tags(read_table(spark, folder, "snapshots"))


def entry_view_levels_at(spark: SparkSession, folder: str) -> DataFrame:
    return entry_view_levels(read_table(spark, folder, "snapshots"))


def engagement_outliers_at(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_outliers(read_table(spark, folder, "snapshots"))
