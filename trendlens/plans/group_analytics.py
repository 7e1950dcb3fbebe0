"""Channel, category, country and tag analytics.

Distinct counts are written as two-level aggregations (reduce to distinct
keys, then count), which Spark combines map-side; a channel or category
holding a large share of the rows is pre-aggregated in every map task
before its single reduce group sees it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import month_start
from trendlens.functions.tags import clean_tag_items, tag_items
from trendlens.operators.picking import pick_first, top_k_per_group
from trendlens.plans.reports_documented import first_day, latest_per_channel_video, slice_gains, _slice_gains_sql
from trendlens.functions.ordering import tie_break, tie_break_sql
from trendlens.sources.categories import category_dimension, name_categories
from trendlens.sources.snapshots import (
    CATEGORY_DIMENSION_SQL,
    TAG_ITEMS_SQL,
    VALID_SNAPSHOTS_SQL,
    valid_snapshots,
)
from trendlens.sources.tables import read_table

# ---------------------------------------------------------------- channels


def channel_view_totals(snapshots: DataFrame) -> DataFrame:
    """Per channel: videos, total views over each video's LATEST row, first/last day, rows."""
    v = valid_snapshots(snapshots).filter(F.col("channel_title").isNotNull())
    latest = latest_per_channel_video(v).groupBy("channel_title").agg(
        F.count(F.lit(1)).alias("videos"), F.sum("views").alias("total_views")
    )
    span = v.groupBy("channel_title").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count(F.lit(1)).alias("row_count")
    )
    return latest.join(span, "channel_title").select(
        "channel_title", "videos", "total_views", "first_date", "last_date", "row_count"
    )


CHANNEL_VIEW_TOTALS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
l AS (SELECT * FROM valid WHERE channel_title IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY channel_title, video_id
          ORDER BY day DESC, views DESC NULLS LAST, country) = 1),
t AS (SELECT channel_title, count(*) AS videos, CAST(sum(views) AS BIGINT) AS total_views FROM l GROUP BY 1),
s AS (SELECT channel_title, min(day) AS first_date, max(day) AS last_date, count(*) AS row_count
      FROM valid WHERE channel_title IS NOT NULL GROUP BY 1)
SELECT channel_title, videos, total_views, first_date, last_date, row_count FROM t JOIN s USING (channel_title)
"""


def channel_category_mix(snapshots: DataFrame) -> DataFrame:
    """Per channel and category: distinct videos, share of the channel's videos, main flag."""
    v = valid_snapshots(snapshots).filter(F.col("channel_title").isNotNull())
    pairs = v.select("channel_title", "category_id", "video_id").distinct()
    per_category = pairs.groupBy("channel_title", "category_id").agg(F.count(F.lit(1)).alias("videos"))
    per_channel = (
        v.select("channel_title", "video_id").distinct().groupBy("channel_title").agg(F.count(F.lit(1)).alias("total"))
    )
    # Rows per channel are bounded by the number of categories.
    w = Window.partitionBy("channel_title").orderBy(F.desc("videos"), F.col("category_id").asc_nulls_last())
    return per_category.join(per_channel, "channel_title").select(
        "channel_title",
        "category_id",
        "videos",
        (F.col("videos") / F.col("total")).alias("share"),
        (F.row_number().over(w) == 1).alias("is_main"),
    )


CHANNEL_CATEGORY_MIX_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
c AS (SELECT channel_title, category_id, count(DISTINCT video_id) AS videos FROM valid
      WHERE channel_title IS NOT NULL GROUP BY ALL),
t AS (SELECT channel_title, count(DISTINCT video_id) AS total FROM valid WHERE channel_title IS NOT NULL GROUP BY 1)
SELECT channel_title, category_id, videos, videos / total AS share,
       row_number() OVER (PARTITION BY channel_title ORDER BY videos DESC, category_id NULLS LAST) = 1 AS is_main
FROM c JOIN t USING (channel_title)
"""


def channel_weekly_gain_top10(snapshots: DataFrame, days: int = 7, n: int = 10) -> DataFrame:
    """Per ``days``-long slice, the ``n`` channels whose videos gained the most views."""
    v = valid_snapshots(snapshots)
    anchor = first_day(v)
    gains = slice_gains(v.filter(F.col("channel_title").isNotNull()), ["channel_title"], anchor, days)
    per_channel = gains.groupBy("start", "channel_title").agg(
        F.count(F.lit(1)).alias("number_of_videos"), F.sum("gain").alias("total_gain")
    )
    top = top_k_per_group(
        per_channel, ["start"], [F.col("total_gain").desc_nulls_last(), F.asc("channel_title")], n, "rank"
    )
    return top.select(
        F.col("start").alias("start_date"), "rank", "channel_title", "number_of_videos", "total_gain"
    )


CHANNEL_WEEKLY_GAIN_TOP10_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
{_slice_gains_sql("channel_title", "(SELECT min(day) FROM valid)", 7, "channel_title IS NOT NULL")},
p AS (SELECT start, channel_title, count(*) AS number_of_videos, CAST(sum(gain) AS BIGINT) AS total_gain
      FROM gains GROUP BY ALL)
SELECT start AS start_date,
       CAST(row_number() OVER (PARTITION BY start ORDER BY total_gain DESC NULLS LAST, channel_title) AS INTEGER)
           AS rank,
       channel_title, number_of_videos, total_gain
FROM p QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- categories


def weekly_category_gain_by_country(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Per country, ``days``-long slice and category: counted videos and their summed gain."""
    v = valid_snapshots(snapshots)
    anchor = first_day(v)
    gains = slice_gains(v.filter(F.col("category_id").isNotNull()), ["country", "category_id"], anchor, days)
    per_group = gains.groupBy("country", "start", "category_id").agg(
        F.count(F.lit(1)).alias("number_of_videos"), F.sum("gain").alias("total_gain")
    )
    return per_group.select(
        "country", F.col("start").alias("start_date"), "category_id", "number_of_videos", "total_gain"
    )


WEEKLY_CATEGORY_GAIN_BY_COUNTRY_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
{_slice_gains_sql("country, category_id", "(SELECT min(day) FROM valid)", 7, "category_id IS NOT NULL")}
SELECT country, start AS start_date, category_id, count(*) AS number_of_videos,
       CAST(sum(gain) AS BIGINT) AS total_gain
FROM gains GROUP BY ALL
"""


def category_monthly_engagement(snapshots: DataFrame) -> DataFrame:
    """Per category and month: summed current counters over the month's videos, with rates."""
    v = valid_snapshots(snapshots).filter(F.col("category_id").isNotNull()).withColumn(
        "month_start", month_start("day")
    )
    latest = pick_first(
        v,
        ["category_id", "month_start", "video_id"],
        [
            F.desc("day"),
            F.col("views").desc_nulls_last(),
            F.asc("country"),
            F.desc("ingested_at"),
            *tie_break("likes", "dislikes", "comment_count"),
        ],
    )
    sums = latest.groupBy("category_id", "month_start").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("views").alias("views"),
        F.sum("likes").alias("likes"),
        F.sum("dislikes").alias("dislikes"),
        F.sum("comment_count").alias("comments"),
    )
    return sums.select(
        "category_id",
        "month_start",
        "videos",
        "views",
        "likes",
        "dislikes",
        "comments",
        F.try_divide(F.col("likes").cast("double"), F.col("views").cast("double")).alias("like_rate"),
        F.try_divide(F.col("comments").cast("double"), F.col("views").cast("double")).alias("comment_rate"),
    )


CATEGORY_MONTHLY_ENGAGEMENT_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
l AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month_start FROM valid WHERE category_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY category_id, date_trunc('month', day), video_id
          ORDER BY day DESC, views DESC NULLS LAST, country, ingested_at DESC,
                   {tie_break_sql("likes", "dislikes", "comment_count")}) = 1),
s AS (SELECT category_id, month_start, count(*) AS videos, CAST(sum(views) AS BIGINT) AS views,
             CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(dislikes) AS BIGINT) AS dislikes,
             CAST(sum(comment_count) AS BIGINT) AS comments
      FROM l GROUP BY ALL)
SELECT *, likes / NULLIF(CAST(views AS DOUBLE), 0) AS like_rate,
       comments / NULLIF(CAST(views AS DOUBLE), 0) AS comment_rate
FROM s
"""


def category_share_by_country_month(snapshots: DataFrame, category_lists: DataFrame) -> DataFrame:
    """Per country, month and category: distinct videos and their share of the month's videos."""
    v = valid_snapshots(snapshots).withColumn("month_start", month_start("day"))
    per_category = (
        v.select("country", "month_start", "category_id", "video_id")
        .distinct()
        .groupBy("country", "month_start", "category_id")
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    totals = (
        v.select("country", "month_start", "video_id")
        .distinct()
        .groupBy("country", "month_start")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    joined = per_category.join(totals, ["country", "month_start"])
    named = name_categories(joined, category_dimension(category_lists))
    return named.select(
        "country",
        "month_start",
        "category_id",
        "category_name",
        "videos",
        (F.col("videos") / F.col("total")).alias("share"),
    )


CATEGORY_SHARE_BY_COUNTRY_MONTH_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}, {CATEGORY_DIMENSION_SQL},
m AS (SELECT *, CAST(date_trunc('month', day) AS DATE) AS month_start FROM valid),
c AS (SELECT country, month_start, category_id, count(DISTINCT video_id) AS videos FROM m GROUP BY ALL),
t AS (SELECT country, month_start, count(DISTINCT video_id) AS total FROM m GROUP BY ALL)
SELECT c.country, c.month_start, c.category_id, coalesce(d.category_name, 'Unknown') AS category_name,
       c.videos, c.videos / t.total AS share
FROM c JOIN t USING (country, month_start)
LEFT JOIN dim d ON d.country = c.country AND d.category_id = c.category_id
"""


def snapshot_category_names(snapshots: DataFrame, category_lists: DataFrame) -> DataFrame:
    """Every valid row with its category named from its country's list, else Unknown."""
    v = valid_snapshots(snapshots).select("video_id", "country", "day", "source_file", "ingested_at", "category_id")
    return name_categories(v, category_dimension(category_lists))


SNAPSHOT_CATEGORY_NAMES_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}, {CATEGORY_DIMENSION_SQL}
SELECT v.video_id, v.country, v.day, v.source_file, v.ingested_at, v.category_id,
       coalesce(d.category_name, 'Unknown') AS category_name
FROM valid v LEFT JOIN dim d ON d.country = v.country AND d.category_id = v.category_id
"""


def category_list_flatten(category_lists: DataFrame) -> DataFrame:
    """The category dimension: one row per country and category id."""
    return category_dimension(category_lists)


CATEGORY_LIST_FLATTEN_SQL = f"""
WITH {CATEGORY_DIMENSION_SQL}
SELECT country, category_id, category_name FROM dim
"""


def write_category_dimension(category_lists: DataFrame, path: str) -> None:
    """Write the flattened dimension as a new Parquet table (``path`` must not exist)."""
    category_dimension(category_lists).write.mode("errorifexists").parquet(path)


def category_name_conflicts(category_lists: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per category id: its names across lists, where it is listed, and where it is missing.

    ``missing_in`` are countries whose rows carry the id while their list
    lacks it (or who have no list); ``rows_unnamed`` counts those rows.
    Everything here is aggregated per (country, category id) first, which is
    small and bounded by the reference lists and the countries.
    """
    items = category_lists.select("country", F.explode("items").alias("item")).select(
        "country", F.col("item.id").alias("id_text"), F.col("item.snippet.title").alias("name")
    )
    items = items.filter(F.col("id_text").rlike(r"^[+-]?[0-9]+$")).select(
        "country", F.expr("try_cast(id_text AS int)").alias("category_id"), "name"
    ).filter(F.col("category_id").isNotNull())
    listed = items.groupBy("category_id").agg(
        F.sort_array(F.collect_set("name")).alias("names"), F.sort_array(F.collect_set("country")).alias("listed_in")
    )
    used = (
        snapshots.filter(F.col("category_id").isNotNull())
        .select("category_id", F.substring(F.substring_index("source_file", "/", -1), 1, 2).alias("country"))
        .groupBy("category_id", "country")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    missing = (
        used.join(items.select("country", "category_id").distinct(), ["category_id", "country"], "left_anti")
        .groupBy("category_id")
        .agg(F.sort_array(F.collect_list("country")).alias("missing_in"), F.sum("rows").alias("rows_unnamed"))
    )
    ids = listed.select("category_id").unionByName(used.select("category_id")).distinct()
    empty = F.array().cast("array<string>")
    return ids.join(listed, "category_id", "left").join(missing, "category_id", "left").select(
        "category_id",
        F.coalesce("names", empty).alias("names"),
        F.coalesce("listed_in", empty).alias("listed_in"),
        F.coalesce("missing_in", empty).alias("missing_in"),
        F.coalesce("rows_unnamed", F.lit(0).cast("long")).alias("rows_unnamed"),
    )


CATEGORY_NAME_CONFLICTS_SQL = r"""
WITH items AS (
  SELECT country, CAST(it.id AS INTEGER) AS category_id, it.snippet.title AS name
  FROM (SELECT country, unnest(items) AS it FROM category_lists)
  WHERE regexp_full_match(it.id, '[+-]?[0-9]+')),
listed AS (SELECT category_id, list(DISTINCT name ORDER BY name) AS names,
                  list(DISTINCT country ORDER BY country) AS listed_in FROM items GROUP BY 1),
used AS (SELECT category_id, substr(regexp_extract(source_file, '[^/]*$'), 1, 2) AS country, count(*) AS rows
         FROM snapshots WHERE category_id IS NOT NULL GROUP BY ALL),
missing AS (SELECT category_id, list(country ORDER BY country) AS missing_in, CAST(sum(rows) AS BIGINT) AS rows_unnamed
            FROM used u WHERE NOT EXISTS (SELECT 1 FROM items i WHERE i.country = u.country
                                          AND i.category_id = u.category_id)
            GROUP BY 1),
ids AS (SELECT category_id FROM listed UNION SELECT category_id FROM used)
SELECT ids.category_id, coalesce(l.names, []) AS names, coalesce(l.listed_in, []) AS listed_in,
       coalesce(m.missing_in, []) AS missing_in, coalesce(m.rows_unnamed, 0) AS rows_unnamed
FROM ids LEFT JOIN listed l USING (category_id) LEFT JOIN missing m USING (category_id)
"""


# ---------------------------------------------------------------- countries and days


def daily_list_sizes(snapshots: DataFrame) -> DataFrame:
    """Per country and day: rows, distinct videos, distinct files, last load time."""
    v = valid_snapshots(snapshots)
    return v.groupBy("country", "day").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("video_id").alias("videos"),
        F.countDistinct("source_file").alias("files"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


DAILY_LIST_SIZES_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}
SELECT country, day, count(*) AS row_count, count(DISTINCT video_id) AS videos,
       count(DISTINCT source_file) AS files, max(ingested_at) AS last_ingested_at
FROM valid GROUP BY country, day
"""


def country_pair_overlap(snapshots: DataFrame) -> DataFrame:
    """For every pair of countries: set sizes, shared videos and Jaccard similarity.

    Each video is reduced to its sorted set of countries, and videos are
    counted per distinct set. The sets are few (bounded by the subsets of
    the country list, not by the videos), so pairs are generated from the
    set counts, never by joining videos to videos.
    """
    v = valid_snapshots(snapshots)
    per_video = v.groupBy("video_id").agg(F.sort_array(F.collect_set("country")).alias("countries"))
    per_set = per_video.groupBy("countries").agg(F.count(F.lit(1)).alias("n"))
    pairs_in_set = F.flatten(
        F.transform(
            "countries",
            lambda a, i: F.transform(
                F.slice("countries", i + 2, F.size("countries")), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    shared = (
        per_set.select("n", F.explode(pairs_in_set).alias("p"))
        .groupBy(F.col("p.a").alias("country_a"), F.col("p.b").alias("country_b"))
        .agg(F.sum("n").alias("shared"))
    )
    sizes = per_set.select("n", F.explode("countries").alias("country")).groupBy("country").agg(
        F.sum("n").alias("videos")
    )
    # One row holding every country: bounded by the country list.
    all_countries = sizes.agg(F.sort_array(F.collect_list("country")).alias("cs"))
    all_pairs = all_countries.select(
        F.explode(
            F.flatten(
                F.transform(
                    "cs",
                    lambda a, i: F.transform(
                        F.slice("cs", i + 2, F.size("cs")), lambda b: F.struct(a.alias("a"), b.alias("b"))
                    ),
                )
            )
        ).alias("p")
    ).select(F.col("p.a").alias("country_a"), F.col("p.b").alias("country_b"))
    size_a = sizes.select(F.col("country").alias("country_a"), F.col("videos").alias("videos_a"))
    size_b = sizes.select(F.col("country").alias("country_b"), F.col("videos").alias("videos_b"))
    joined = (
        all_pairs.join(size_a, "country_a")
        .join(size_b, "country_b")
        .join(shared, ["country_a", "country_b"], "left")
        .withColumn("shared", F.coalesce("shared", F.lit(0).cast("long")))
    )
    return joined.select(
        "country_a",
        "country_b",
        "videos_a",
        "videos_b",
        "shared",
        (F.col("shared") / (F.col("videos_a") + F.col("videos_b") - F.col("shared"))).alias("jaccard"),
    )


COUNTRY_PAIR_OVERLAP_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
s AS (SELECT DISTINCT country, video_id FROM valid),
n AS (SELECT country, count(*) AS videos FROM s GROUP BY 1),
p AS (SELECT a.country AS country_a, b.country AS country_b FROM n a JOIN n b ON a.country < b.country),
sh AS (SELECT a.country AS country_a, b.country AS country_b, count(*) AS shared
       FROM s a JOIN s b ON a.video_id = b.video_id AND a.country < b.country GROUP BY 1, 2)
SELECT p.country_a, p.country_b, na.videos AS videos_a, nb.videos AS videos_b,
       coalesce(sh.shared, 0) AS shared,
       coalesce(sh.shared, 0) / (na.videos + nb.videos - coalesce(sh.shared, 0)) AS jaccard
FROM p JOIN n na ON na.country = p.country_a JOIN n nb ON nb.country = p.country_b
LEFT JOIN sh USING (country_a, country_b)
"""


# ---------------------------------------------------------------- tags


def snapshot_tag_items(snapshots: DataFrame) -> DataFrame:
    """One row per valid row and tag item, with the item's 1-based position."""
    v = valid_snapshots(snapshots)
    exploded = v.select(
        "video_id", "country", "day", "ingested_at", F.posexplode(tag_items("tags")).alias("pos", "tag")
    )
    return exploded.select(
        "video_id", "country", "day", "ingested_at", (F.col("pos") + 1).alias("position"), "tag"
    )


SNAPSHOT_TAG_ITEMS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
t AS (SELECT video_id, country, day, ingested_at, {TAG_ITEMS_SQL.format(col='tags')} AS items FROM valid)
SELECT video_id, country, day, ingested_at, CAST(p AS INTEGER) AS position, items[p] AS tag
FROM t, range(1, len(items) + 1) r(p)
"""


def monthly_tag_video_counts(snapshots: DataFrame) -> DataFrame:
    """Per month and tag: distinct videos carrying it, and (row, item) occurrences."""
    v = valid_snapshots(snapshots).withColumn("month_start", month_start("day"))
    # Repeated rows carry the same tag string, so count them before splitting.
    strings = v.groupBy("month_start", "video_id", "tags").agg(F.count(F.lit(1)).alias("rows"))
    items = strings.select("month_start", "video_id", "rows", F.explode(tag_items("tags")).alias("tag"))
    per_video = items.groupBy("month_start", "tag", "video_id").agg(F.sum("rows").alias("n"))
    return per_video.groupBy("month_start", "tag").agg(
        F.count(F.lit(1)).alias("number_of_videos"), F.sum("n").alias("occurrences")
    )


MONTHLY_TAG_VIDEO_COUNTS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
t AS (SELECT CAST(date_trunc('month', day) AS DATE) AS month_start, video_id,
             unnest({TAG_ITEMS_SQL.format(col='tags')}) AS tag FROM valid)
SELECT month_start, tag, count(DISTINCT video_id) AS number_of_videos, count(*) AS occurrences
FROM t GROUP BY month_start, tag
"""


def tag_pairs(items: F.Column) -> F.Column:
    """All pairs ``(a, b)`` with ``a < b`` of the distinct items of one row."""
    distinct = F.array_sort(F.array_distinct(items))
    return F.flatten(
        F.transform(
            distinct,
            lambda a, i: F.transform(
                F.slice(distinct, i + 2, F.greatest(F.size(distinct), F.lit(1))),
                lambda b: F.struct(a.alias("tag_a"), b.alias("tag_b")),
            ),
        )
    )


def tag_pair_cooccurrence(snapshots: DataFrame, min_videos: int = 2) -> DataFrame:
    """Per month, tag pairs carried together by at least ``min_videos`` distinct videos.

    Pairs come from one row's own tags (at most quadratic in that row's tag
    count); rows are first reduced to distinct (month, video, tag string).
    """
    v = valid_snapshots(snapshots).filter(F.col("tags").isNotNull())
    strings = v.select(month_start("day").alias("month_start"), "video_id", "tags").distinct()
    pairs = strings.select(
        "month_start", "video_id", F.explode(tag_pairs(clean_tag_items("tags"))).alias("p")
    ).select("month_start", "video_id", "p.tag_a", "p.tag_b").distinct()
    counts = pairs.groupBy("month_start", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("videos"))
    return counts.filter(F.col("videos") >= F.lit(min_videos))


TAG_PAIR_COOCCURRENCE_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
t AS (SELECT DISTINCT CAST(date_trunc('month', day) AS DATE) AS month_start, video_id, rowid_ AS r, tag
      FROM (SELECT *, row_number() OVER () AS rowid_,
                   unnest(list_transform(string_split(tags, '|'),
                          lambda x: regexp_replace(x, '^"+|"+$', '', 'g'))) AS tag
            FROM valid WHERE tags IS NOT NULL)
      WHERE tag <> '' AND tag <> '[none]'),
p AS (SELECT DISTINCT a.month_start, a.video_id, a.tag AS tag_a, b.tag AS tag_b
      FROM t a JOIN t b ON a.r = b.r AND a.tag < b.tag)
SELECT month_start, tag_a, tag_b, count(*) AS videos FROM p GROUP BY ALL HAVING count(*) >= 2
"""


# ---------------------------------------------------------------- entry points


def channel_view_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    return channel_view_totals(read_table(spark, folder, "snapshots"))


def channel_category_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    return channel_category_mix(read_table(spark, folder, "snapshots"))


def channel_weekly_gain_top10_at(spark: SparkSession, folder: str) -> DataFrame:
    return channel_weekly_gain_top10(read_table(spark, folder, "snapshots"))


def weekly_category_gain_by_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_category_gain_by_country(read_table(spark, folder, "snapshots"))


def category_monthly_engagement_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_monthly_engagement(read_table(spark, folder, "snapshots"))


def category_share_by_country_month_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_share_by_country_month(
        read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists")
    )


def snapshot_category_names_at(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_category_names(read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"))


def category_list_flatten_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_list_flatten(read_table(spark, folder, "category_lists"))


def category_name_conflicts_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_name_conflicts(read_table(spark, folder, "category_lists"), read_table(spark, folder, "snapshots"))


def daily_list_sizes_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_list_sizes(read_table(spark, folder, "snapshots"))


def country_pair_overlap_at(spark: SparkSession, folder: str) -> DataFrame:
    return country_pair_overlap(read_table(spark, folder, "snapshots"))


def snapshot_tag_items_at(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_tag_items(read_table(spark, folder, "snapshots"))


def monthly_tag_video_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_tag_video_counts(read_table(spark, folder, "snapshots"))


def tag_pair_cooccurrence_at(spark: SparkSession, folder: str) -> DataFrame:
    return tag_pair_cooccurrence(read_table(spark, folder, "snapshots"))
