"""How markets and categories differ: leads between countries, retention on the lists,
correlations of the counters and the words that mark a category.

Rows are reduced to one per video and country (or category) first; what is left
is bounded by the calendar, the countries or the categories.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.picking import top_k_per_group
from trendlens.sources.snapshots import COUNTERS, VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table

# ---------------------------------------------------------------- countries


def country_entry_lead(snapshots: DataFrame) -> DataFrame:
    """Per ordered pair of countries, how often and by how many days one lists a video first.

    A video's entry days are gathered into one array, never longer than the
    number of countries, and pairs are formed within it.
    """
    entries = valid_snapshots(snapshots).groupBy("country", "video_id").agg(F.min("day").alias("entry"))
    per_video = entries.groupBy("video_id").agg(F.collect_list(F.struct("country", "entry")).alias("entries"))
    pairs = (
        per_video.select("entries", F.explode("entries").alias("a"))
        .select("a", F.explode("entries").alias("b"))
        .filter(F.col("a.country") != F.col("b.country"))
        .select(
            F.col("a.country").alias("leader"),
            F.col("b.country").alias("follower"),
            F.datediff("b.entry", "a.entry").alias("lead"),
        )
    )
    led = F.col("lead") > 0
    return pairs.groupBy("leader", "follower").agg(
        F.count(F.lit(1)).alias("shared_videos"),
        F.count(F.when(led, 1)).alias("led"),
        F.count(F.when(F.col("lead") == 0, 1)).alias("same_day"),
        F.avg(F.when(led, F.col("lead"))).alias("avg_lead_days"),
    )


COUNTRY_ENTRY_LEAD_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
e AS (SELECT country, video_id, min(day) AS entry FROM valid GROUP BY ALL)
SELECT a.country AS leader, b.country AS follower, count(*) AS shared_videos,
       count(*) FILTER (WHERE a.entry < b.entry) AS led,
       count(*) FILTER (WHERE a.entry = b.entry) AS same_day,
       avg(b.entry - a.entry) FILTER (WHERE a.entry < b.entry) AS avg_lead_days
FROM e a JOIN e b ON a.video_id = b.video_id AND a.country <> b.country
GROUP BY ALL
"""


def listing_retention_curve(snapshots: DataFrame) -> DataFrame:
    """Per country and entry month, the share of videos listed each number of days after entry.

    Videos are counted per country, entry day and listed day, a table bounded by
    the calendar. A video with ``k`` days left until its country's last list day
    is observable for each of 0 to ``k`` days.
    """
    videos = valid_snapshots(snapshots).groupBy("country", "video_id").agg(
        F.min("day").alias("entry"), F.collect_set("day").alias("days")
    )
    counts = (
        videos.select("country", "entry", F.explode("days").alias("day"))
        .groupBy("country", "entry", "day")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    by_entry = counts.groupBy("country", "entry").agg(
        F.max("day").alias("last_listed"),
        F.max(F.when(F.col("day") == F.col("entry"), F.col("videos"))).alias("entered"),
        F.map_from_entries(F.collect_list(F.struct(F.datediff("day", "entry"), "videos"))).alias("listed"),
    )
    last = by_entry.groupBy("country").agg(
        F.max("last_listed").alias("last_day"), F.collect_list(F.struct("entry", "entered", "listed")).alias("cohorts")
    )
    cells = (
        last.select("country", "last_day", F.inline("cohorts"))
        .select("*", F.explode(F.sequence(F.lit(0), F.datediff("last_day", "entry"))).alias("days_after"))
        .groupBy("country", F.trunc("entry", "month").alias("cohort_month"), "days_after")
        .agg(
            F.sum("entered").alias("observable"),
            F.sum(F.coalesce(F.element_at("listed", F.col("days_after")), F.lit(0))).alias("listed"),
        )
    )
    return cells.withColumn("share", F.col("listed") / F.col("observable"))


LISTING_RETENTION_CURVE_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT DISTINCT country, video_id, day FROM valid),
e AS (SELECT country, video_id, min(day) AS entry FROM d GROUP BY ALL),
last AS (SELECT country, max(day) AS last_day FROM d GROUP BY ALL),
o AS (SELECT country, video_id, entry, unnest(generate_series(0, last_day - entry)) AS k
      FROM e JOIN last USING (country))
SELECT o.country, CAST(date_trunc('month', entry) AS DATE) AS cohort_month, CAST(k AS INTEGER) AS days_after,
       count(*) AS observable, count(d.day) AS listed, count(d.day) / count(*) AS share
FROM o LEFT JOIN d ON d.country = o.country AND d.video_id = o.video_id AND d.day = entry + CAST(k AS INTEGER)
GROUP BY ALL
"""


# ---------------------------------------------------------------- categories


def engagement_correlations(snapshots: DataFrame) -> DataFrame:
    """Per category, the Pearson correlation of each pair of counters over its videos.

    A video's value is its greatest. The correlation is null where fewer than
    two videos have both values or one counter is the same in all of them.
    """
    v = valid_snapshots(snapshots).filter(F.col("category_id").isNotNull())
    videos = v.groupBy("category_id", "video_id").agg(*[F.max(c).alias(c) for c in COUNTERS])
    pairs = F.array(
        *[
            F.struct(
                F.lit(a).alias("metric_a"),
                F.lit(b).alias("metric_b"),
                F.when(F.col(b).isNotNull(), F.col(a)).cast("double").alias("x"),
                F.when(F.col(a).isNotNull(), F.col(b)).cast("double").alias("y"),
            )
            for i, a in enumerate(COUNTERS)
            for b in COUNTERS[i + 1 :]
        ]
    )
    sums = videos.select("category_id", F.inline(pairs)).groupBy("category_id", "metric_a", "metric_b").agg(
        F.count("x").alias("videos"),
        F.covar_pop("x", "y").alias("together"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("apart"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"),
    )
    ratio = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide("together", "apart")))
    return sums.select(
        "category_id", "metric_a", "metric_b", "videos", F.when(F.col("varied"), ratio).alias("correlation")
    )


ENGAGEMENT_CORRELATIONS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
m AS (SELECT category_id, video_id, max(views) AS views, max(likes) AS likes, max(dislikes) AS dislikes,
             max(comment_count) AS comment_count
      FROM valid WHERE category_id IS NOT NULL GROUP BY ALL),
p AS (SELECT category_id, 'views' AS metric_a, 'likes' AS metric_b, views AS x, likes AS y FROM m
      UNION ALL SELECT category_id, 'views', 'dislikes', views, dislikes FROM m
      UNION ALL SELECT category_id, 'views', 'comment_count', views, comment_count FROM m
      UNION ALL SELECT category_id, 'likes', 'dislikes', likes, dislikes FROM m
      UNION ALL SELECT category_id, 'likes', 'comment_count', likes, comment_count FROM m
      UNION ALL SELECT category_id, 'dislikes', 'comment_count', dislikes, comment_count FROM m),
b AS (SELECT * FROM p WHERE x IS NOT NULL AND y IS NOT NULL),
c AS (SELECT category_id, metric_a, metric_b, count(*) AS videos,
             CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
      FROM b GROUP BY ALL)
SELECT k.category_id, k.metric_a, k.metric_b, coalesce(c.videos, 0) AS videos, c.correlation
FROM (SELECT DISTINCT category_id, metric_a, metric_b FROM p) k LEFT JOIN c USING (category_id, metric_a, metric_b)
"""

# A word: letters, combining marks and decimal digits of any script.
TITLE_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def category_title_terms(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` title words most characteristic of each category, by log-likelihood ratio.

    Counts are of videos, each once per category whatever its titles and rows.
    A word's rows are first summed to one per category.
    """
    titles = (
        valid_snapshots(snapshots)
        .filter(F.col("category_id").isNotNull() & F.col("title").isNotNull())
        .select("category_id", "video_id", F.lower("title").alias("title"))
        .distinct()
    )
    sizes = titles.groupBy("category_id").agg(F.countDistinct("video_id").alias("entries"))
    words = titles.select(
        "category_id", "video_id", F.explode(F.regexp_extract_all("title", F.lit(TITLE_WORD), F.lit(0))).alias("word")
    ).distinct()
    counts = words.groupBy("word", "category_id").agg(F.count(F.lit(1)).alias("videos"))
    everywhere = counts.groupBy("word").agg(
        F.sum("videos").alias("anywhere"), F.collect_list(F.struct("category_id", "videos")).alias("categories")
    )
    in_all = sizes.select(F.sum("entries")).scalar()
    here, others, mine, rest = (F.col(c) for c in ("videos", "other_videos", "entries", "other_entries"))

    def surprise(count: Column, size: Column) -> Column:
        expected = size * (here + others) / (mine + rest)
        return F.when(count > 0, count * F.ln(count / expected)).otherwise(F.lit(0.0))

    scored = (
        everywhere.select("word", "anywhere", F.inline("categories"))
        .join(sizes, "category_id")
        .withColumns({"other_videos": F.col("anywhere") - here, "other_entries": in_all - mine})
        .filter(here * rest > others * mine)
        .withColumn("score", 2 * (surprise(here, mine) + surprise(others, rest)))
    )
    best = top_k_per_group(scored, ["category_id"], [F.desc("score"), F.asc("word")], n)
    return best.select("category_id", "rank", "word", "videos", "other_videos", "score")


CATEGORY_TITLE_TERMS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
t AS (SELECT DISTINCT category_id, video_id, lower(title) AS title FROM valid
      WHERE category_id IS NOT NULL AND title IS NOT NULL),
n AS (SELECT category_id, count(DISTINCT video_id) AS A1 FROM t GROUP BY ALL),
w AS (SELECT DISTINCT category_id, video_id,
             unnest(regexp_extract_all(title, '[\\p{{L}}\\p{{M}}\\p{{Nd}}]+')) AS word FROM t),
c AS (SELECT category_id, word, count(*) AS a FROM w GROUP BY ALL),
x AS (SELECT category_id, word, a, sum(a) OVER (PARTITION BY word) - a AS b, A1,
             (SELECT sum(A1) FROM n) - A1 AS B1
      FROM c JOIN n USING (category_id)),
s AS (SELECT category_id, word, CAST(a AS BIGINT) AS videos, CAST(b AS BIGINT) AS other_videos,
             2 * (a * ln(a / (A1 * (a + b) / (A1 + B1)))
                  + CASE WHEN b > 0 THEN b * ln(b / (B1 * (a + b) / (A1 + B1))) ELSE 0 END) AS score
      FROM x WHERE a * B1 > b * A1)
SELECT category_id, CAST(row_number() OVER (PARTITION BY category_id ORDER BY score DESC, word) AS INTEGER) AS rank,
       word, videos, other_videos, score
FROM s QUALIFY rank <= 20
"""


def country_entry_lead_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_entry_lead(read_table(spark, folder, "snapshots"))


def listing_retention_curve_at(spark: SparkSession, folder: str) -> DataFrame:
    return listing_retention_curve(read_table(spark, folder, "snapshots"))


def engagement_correlations_at(spark: SparkSession, folder: str) -> DataFrame:
    return engagement_correlations(read_table(spark, folder, "snapshots"))


def category_title_terms_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_title_terms(read_table(spark, folder, "snapshots"))
