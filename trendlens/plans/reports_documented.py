"""The six reports as documented: the readings to use for new work.

1. The videos listed on the most distinct days, with one history entry per
   day and the counters of their chronologically latest day.
2. Per 7-day slice, the category whose videos gained the most new views
   (last minus first views within the slice, videos seen on two or more days).
3. Per 30-day slice, the tags carried by the most distinct videos.
4. The channels with most views over each video's chronologically last row.
5. The channels with most trending days over their videos, whatever titles.
6. Per category, the videos with the best like-to-dislike ratio among rows
   with over 100,000 views, each video once.

Slices are anchored on the least list day of the input, computed by Spark as
a scalar subquery and folded into the plan; nothing is collected.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import iso, slice_start
from trendlens.functions.ordering import desc_long, sorted_struct_array, tie_break, tie_break_sql
from trendlens.functions.tags import tag_items
from trendlens.operators.picking import pick_first, rank_rows, top_k, top_k_per_group
from trendlens.plans.reports_coded import row_tie_break, _channel_day_report, like_ratio
from trendlens.session import written_once
from trendlens.sources.categories import category_dimension, name_categories
from trendlens.sources.snapshots import (
    CATEGORY_DIMENSION_SQL,
    TAG_ITEMS_SQL,
    VALID_SNAPSHOTS_SQL,
    valid_snapshots,
)
from trendlens.sources.tables import read_table


def first_day(valid: DataFrame) -> Column:
    """The least list day of ``valid``, as a lazily evaluated scalar subquery."""
    return valid.select(F.min("day")).scalar()


def anchor_column(valid: DataFrame, anchor: dt.date | str | None) -> Column:
    if anchor is None:
        return first_day(valid)
    return F.lit(anchor).cast("date")


# ---------------------------------------------------------------- report 1


def top_videos_by_days(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` videos listed on most distinct days, ties by video_id descending.

    A day's LATEST row has the greatest views, then least country, then
    greatest ingested_at; it gives that day's history entry, and the last
    day's LATEST row gives the current counters. Repeated rows and copies in
    other countries change no count.
    """
    v = valid_snapshots(snapshots)
    days = v.groupBy("video_id").agg(F.countDistinct("day").alias("days"))
    top = days.orderBy(F.desc("days"), F.desc("video_id")).limit(n)
    # At most n videos: safe to broadcast.
    rows = v.join(F.broadcast(top.select("video_id")), "video_id", "left_semi")
    per_day = pick_first(
        rows,
        ["video_id", "day"],
        [F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"), *row_tie_break()],
    )
    element, finish = sorted_struct_array(
        [F.col("day")],
        {
            "date": iso("day"),
            "views": F.col("views"),
            "likes": F.col("likes"),
            "dislikes": F.col("dislikes"),
        },
    )
    history = per_day.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("days"),
        finish(F.collect_list(element)).alias("trending_days"),
        F.max(F.struct("day", "title", "description", "views", "likes", "dislikes")).alias("last"),
    )
    result = rank_rows(history, [F.desc("days"), F.desc("video_id")])
    return result.select(
        "rank",
        F.col("video_id").alias("id"),
        "days",
        F.col("last.title").alias("title"),
        F.col("last.description").alias("description"),
        F.col("last.views").alias("latest_views"),
        F.col("last.likes").alias("latest_likes"),
        F.col("last.dislikes").alias("latest_dislikes"),
        "trending_days",
    )


TOP_VIDEOS_BY_DAYS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
top AS (SELECT video_id, count(DISTINCT day) AS days,
               row_number() OVER (ORDER BY count(DISTINCT day) DESC, video_id DESC) AS rank
        FROM valid GROUP BY video_id ORDER BY days DESC, video_id DESC LIMIT 10),
per_day AS (SELECT v.* FROM valid v JOIN top USING (video_id)
            QUALIFY row_number() OVER (PARTITION BY video_id, day
                ORDER BY views DESC NULLS LAST, country, ingested_at DESC,
                         title NULLS LAST, description NULLS LAST, likes DESC NULLS LAST,
                         dislikes DESC NULLS LAST) = 1),
hist AS (SELECT video_id,
                list({{'date': strftime(day, '%Y-%m-%d'), 'views': views, 'likes': likes, 'dislikes': dislikes}}
                     ORDER BY day) AS trending_days,
                arg_max({{'title': title, 'description': description, 'views': views, 'likes': likes,
                         'dislikes': dislikes}}, day) AS last
         FROM per_day GROUP BY video_id)
SELECT CAST(t.rank AS INTEGER) AS rank, t.video_id AS id, t.days, h.last.title AS title,
       h.last.description AS description, h.last.views AS latest_views, h.last.likes AS latest_likes,
       h.last.dislikes AS latest_dislikes, h.trending_days
FROM top t JOIN hist h USING (video_id)
"""


# ---------------------------------------------------------------- report 2


def daily_slice_values(valid: DataFrame, keys: list[str], anchor: Column, days: int = 7) -> DataFrame:
    """Greatest views per ``keys``, slice, video and day (countries collapse).

    Also keeps the least country of the day's rows unless ``country`` is a key.
    """
    with_slice = valid.withColumn("start", slice_start("day", anchor, days))
    country = [] if "country" in keys else [F.min("country").alias("country")]
    return with_slice.groupBy(*keys, "start", "video_id", "day").agg(F.max("views").alias("views"), *country)


def gains_from_daily(daily: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``, slice and video: last minus first daily views, for videos with 2+ such days."""
    has_views = F.col("views").isNotNull()
    country = [] if "country" in keys else [F.min("country").alias("country")]
    per_video = daily.groupBy(*keys, "start", "video_id").agg(
        F.count("views").alias("value_days"),
        F.max(F.when(has_views, F.struct("day", "views"))).alias("last"),
        F.min(F.when(has_views, F.struct("day", "views"))).alias("first"),
        *country,
    )
    return per_video.filter(F.col("value_days") >= 2).select(
        *keys,
        "start",
        "video_id",
        *([] if "country" in keys else ["country"]),
        (F.col("last.views") - F.col("first.views")).alias("gain"),
    )


def slice_gains(valid: DataFrame, keys: list[str], anchor: Column, days: int = 7) -> DataFrame:
    """Per ``keys``, slice and video: new views gained within the slice.

    Views per ``keys``, video and day are the greatest non-null value over
    that day's rows (countries collapse). A video counts in a slice when it
    has such values on two or more days there; its gain is the value on its
    last such day minus that on its first, negatives kept. Also returns the
    least country among all of the video's slice rows. Both levels are plain
    hash aggregations, so a hot key is combined map-side.
    """
    return gains_from_daily(daily_slice_values(valid, keys, anchor, days), keys)


def weekly_winners(gains: DataFrame, dimension: DataFrame, days: int = 7) -> DataFrame:
    """Per slice, the category with the greatest summed gain, named, with its video ids.

    Ids are gathered for every category, as choosing the winners first would
    compute all gains twice. Each task drops all but its best category of a
    slice before the lists move on.
    """
    per_category = gains.groupBy("start", "category_id").agg(
        F.count(F.lit(1)).alias("number_of_videos"),
        F.sum("gain").alias("total_views"),
        F.min("country").alias("country"),
        F.sort_array(F.collect_list("video_id")).alias("video_ids"),
    )
    return _named_winners(_best_per_slice(per_category), dimension, days, "video_ids")


def _best_per_slice(totals: DataFrame) -> DataFrame:
    order = [F.col("total_views").desc_nulls_last(), F.asc("category_id")]
    return top_k_per_group(totals, ["start"], order, 1, "_w").drop("_w")


def _named_winners(winners: DataFrame, dimension: DataFrame, days: int, *lists: str) -> DataFrame:
    return name_categories(winners, dimension).select(
        iso("start").alias("start_date"),
        iso(F.date_add("start", days - 1)).alias("end_date"),
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
        *lists,
    )


def weekly_top_category(
    snapshots: DataFrame,
    category_lists: DataFrame,
    days: int = 7,
    anchor: dt.date | str | None = None,
) -> DataFrame:
    """Per ``days``-long slice, the category with the greatest summed view gain.

    Ties go to the least category id. Only videos seen on two or more days of
    the slice count; the name comes from the list of the least country among
    the counted videos' rows in the slice.
    """
    v = valid_snapshots(snapshots)
    anchor_col = anchor_column(v, anchor)
    gains = slice_gains(v.filter(F.col("category_id").isNotNull()), ["category_id"], anchor_col, days)
    return weekly_winners(gains, category_dimension(category_lists), days)


def weekly_top_parts(snapshots: DataFrame, category_lists: DataFrame, days: int = 7) -> tuple[DataFrame, DataFrame]:
    """``weekly_top_category`` without its lists, and their items: a row for each counted video of a winner."""
    v = valid_snapshots(snapshots)
    gains = slice_gains(v.filter(F.col("category_id").isNotNull()), ["category_id"], anchor_column(v, None), days)
    counted = written_once(gains)
    totals = counted.groupBy("start", "category_id").agg(
        F.count(F.lit(1)).alias("number_of_videos"), F.sum("gain").alias("total_views"), F.min("country").alias("country")
    )
    winners = _best_per_slice(totals)
    # One row per slice: bounded by the calendar, safe to broadcast.
    won = counted.join(F.broadcast(winners.select("start", "category_id")), ["start", "category_id"])
    items = won.select(iso("start").alias("start_date"), "category_id", F.col("video_id").alias("item"), F.lit(1).alias("n"))
    return _named_winners(winners, category_dimension(category_lists), days), items


def _slice_gains_sql(keys: str, anchor_sql: str, days: int, extra_filter: str = "TRUE") -> str:
    """Reference SQL (DuckDB) for per-video slice gains as CTEs ``daily`` and ``gains``."""
    return f"""
daily AS (SELECT {keys}, start, video_id, day, max(views) AS views, min(country) AS country
          FROM (SELECT *, anchor + CAST(floor((day - anchor) / {days}) AS INTEGER) * {days} AS start
                FROM valid, (SELECT {anchor_sql} AS anchor) a WHERE {extra_filter})
          GROUP BY {keys}, start, video_id, day),
gains AS (SELECT {keys}, start, video_id, min(country) AS country,
                 arg_max(views, day) FILTER (WHERE views IS NOT NULL)
                   - arg_min(views, day) FILTER (WHERE views IS NOT NULL) AS gain
          FROM daily GROUP BY {keys}, start, video_id
          HAVING count(views) >= 2)"""


WEEKLY_TOP_CATEGORY_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}, {CATEGORY_DIMENSION_SQL},
{_slice_gains_sql("category_id", "(SELECT min(day) FROM valid)", 7, "category_id IS NOT NULL")},
per_cat AS (SELECT start, category_id, count(*) AS number_of_videos, CAST(sum(gain) AS BIGINT) AS total_views,
                   min(country) AS country, list(video_id ORDER BY video_id) AS video_ids
            FROM gains GROUP BY start, category_id
            QUALIFY row_number() OVER (PARTITION BY start ORDER BY sum(gain) DESC NULLS LAST, category_id) = 1)
SELECT strftime(p.start, '%Y-%m-%d') AS start_date, strftime(p.start + 6, '%Y-%m-%d') AS end_date,
       p.category_id, coalesce(d.category_name, 'Unknown') AS category_name,
       p.number_of_videos, p.total_views, p.video_ids
FROM per_cat p LEFT JOIN dim d ON d.country = p.country AND d.category_id = p.category_id
"""


# ---------------------------------------------------------------- report 3


def slice_tag_videos(valid: DataFrame, anchor: Column, days: int) -> DataFrame:
    """Distinct ``(start, tag, video_id)``: which videos carried a tag in a slice.

    Rows are reduced to distinct ``(slice, video, tag string)`` before the
    tag strings are split, since a video keeps the same tags over many days.
    """
    strings = valid.select(slice_start("day", anchor, days).alias("start"), "video_id", "tags").distinct()
    return strings.select("start", "video_id", F.explode(tag_items("tags")).alias("tag")).distinct()


def period_top_tags(
    snapshots: DataFrame, days: int = 30, n: int = 10, anchor: dt.date | str | None = None
) -> DataFrame:
    """Per ``days``-long slice, the ``n`` tags carried by most distinct videos."""
    v = valid_snapshots(snapshots)
    triples = slice_tag_videos(v, anchor_column(v, anchor), days)
    winners = _top_slice_tags(triples, n)
    # At most n rows per slice: bounded by the calendar, safe to broadcast.
    lists = (
        triples.join(F.broadcast(winners), ["start", "tag"])
        .groupBy("start", "tag", "number_of_videos", "tag_rank")
        .agg(F.sort_array(F.collect_list("video_id")).alias("video_ids"))
    )
    element, finish = sorted_struct_array(
        [F.col("tag_rank")],
        {"tag": F.col("tag"), "number_of_videos": F.col("number_of_videos"), "video_ids": F.col("video_ids")},
    )
    per_slice = lists.groupBy("start").agg(finish(F.collect_list(element)).alias("tags"))
    return per_slice.select(
        iso("start").alias("start_date"), iso(F.date_add("start", days - 1)).alias("end_date"), "tags"
    )


def period_top_tag_parts(
    snapshots: DataFrame, days: int = 30, n: int = 10, anchor: dt.date | str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``period_top_tags`` as a row for each tag of a slice without its videos, and a row for each of those."""
    v = valid_snapshots(snapshots)
    triples = written_once(slice_tag_videos(v, anchor_column(v, anchor), days))
    winners = written_once(_top_slice_tags(triples, n))
    # At most n rows per slice: bounded by the calendar, safe to broadcast.
    items = triples.join(F.broadcast(winners), ["start", "tag"]).select(
        iso("start").alias("start_date"), "tag_rank", F.col("video_id").alias("item"), F.lit(1).alias("n")
    )
    return winners.select(
        iso("start").alias("start_date"), iso(F.date_add("start", days - 1)).alias("end_date"),
        "tag_rank", "tag", "number_of_videos",
    ), items


def _top_slice_tags(triples: DataFrame, n: int) -> DataFrame:
    per_tag = triples.groupBy("start", "tag").agg(F.count(F.lit(1)).alias("number_of_videos"))
    return top_k_per_group(per_tag, ["start"], [F.desc("number_of_videos"), F.asc("tag")], n, "tag_rank")


PERIOD_TOP_TAGS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
a AS (SELECT min(day) AS anchor FROM valid),
t AS (SELECT DISTINCT a.anchor + CAST(floor((v.day - a.anchor) / 30) AS INTEGER) * 30 AS start, v.video_id,
             unnest({TAG_ITEMS_SQL.format(col='v.tags')}) AS tag
      FROM valid v, a),
t2 AS (SELECT DISTINCT start, video_id, tag FROM t),
per_tag AS (SELECT start, tag, count(*) AS number_of_videos, list(video_id ORDER BY video_id) AS video_ids
            FROM t2 GROUP BY start, tag
            QUALIFY row_number() OVER (PARTITION BY start ORDER BY count(*) DESC, tag) <= 10)
SELECT strftime(start, '%Y-%m-%d') AS start_date, strftime(start + 29, '%Y-%m-%d') AS end_date,
       list({{'tag': tag, 'number_of_videos': number_of_videos, 'video_ids': video_ids}}
            ORDER BY number_of_videos DESC, tag) AS tags
FROM per_tag GROUP BY start
"""


# ---------------------------------------------------------------- report 4


def latest_per_channel_video(valid: DataFrame) -> DataFrame:
    """Each (channel, video)'s LATEST row: greatest day, then views (nulls last), least country."""
    return pick_first(
        valid.filter(F.col("channel_title").isNotNull()),
        ["channel_title", "video_id"],
        [F.desc("day"), F.col("views").desc_nulls_last(), F.asc("country")],
    )


def top_channels_by_latest_views(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` channels with most views over each video's chronologically last row.

    The span is the channel's first and last day over all its valid rows.
    A video listed under two channel names counts under both.
    """
    v = valid_snapshots(snapshots)
    latest = latest_per_channel_video(v).select("channel_title", "video_id", "views")
    totals = latest.groupBy("channel_title").agg(F.sum("views").alias("total_views"))
    top = top_k(totals, [F.col("total_views").desc_nulls_last(), F.asc("channel_title")], n, "rank")
    # At most n channels: safe to broadcast.
    top_b = F.broadcast(top)
    span = (
        v.filter(F.col("channel_title").isNotNull())
        .join(top_b.select("channel_title"), "channel_title", "left_semi")
        .groupBy("channel_title")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    )
    element, finish = sorted_struct_array(
        [*desc_long("views"), F.col("video_id")], {"video_id": F.col("video_id"), "views": F.col("views")}
    )
    lists = (
        latest.join(top_b.select("channel_title"), "channel_title", "left_semi")
        .groupBy("channel_title")
        .agg(finish(F.collect_list(element)).alias("videos_views"))
    )
    return top.join(span, "channel_title").join(lists, "channel_title").select(
        "rank",
        F.col("channel_title").alias("channel_name"),
        iso("first_day").alias("start_date"),
        iso("last_day").alias("end_date"),
        "total_views",
        "videos_views",
    )


TOP_CHANNELS_BY_LATEST_VIEWS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
latest AS (SELECT * FROM valid WHERE channel_title IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY channel_title, video_id
               ORDER BY day DESC, views DESC NULLS LAST, country) = 1),
totals AS (SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views,
                  list({{'video_id': video_id, 'views': views}} ORDER BY views DESC NULLS LAST, video_id)
                      AS videos_views
           FROM latest GROUP BY channel_title),
span AS (SELECT channel_title, min(day) AS first_day, max(day) AS last_day FROM valid
         WHERE channel_title IS NOT NULL GROUP BY channel_title)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, t.channel_title) AS INTEGER) AS rank,
       t.channel_title AS channel_name, strftime(s.first_day, '%Y-%m-%d') AS start_date,
       strftime(s.last_day, '%Y-%m-%d') AS end_date, t.total_views, t.videos_views
FROM totals t JOIN span s USING (channel_title)
ORDER BY total_views DESC NULLS LAST, t.channel_title LIMIT 20
"""


# ---------------------------------------------------------------- report 5


def latest_per_video(valid: DataFrame) -> DataFrame:
    """Each video's LATEST row: greatest day, views (nulls last), least country, latest load."""
    return pick_first(
        valid,
        ["video_id"],
        [F.desc("day"), F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"),
         *tie_break("title", "channel_title")],
    )


def top_channels_by_all_days(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` channels with most trending days over their videos, whatever the titles.

    A video's LATEST row names its title and channel; its days are all its
    distinct days. Repeated rows and copies in other countries change nothing.
    """
    v = valid_snapshots(snapshots)
    latest = latest_per_video(v).select("video_id", "title", "channel_title").filter(
        F.col("channel_title").isNotNull()
    )
    days = v.groupBy("video_id").agg(F.countDistinct("day").alias("trending_days"))
    return _channel_day_report(latest.join(days, "video_id"), n)


TOP_CHANNELS_BY_ALL_DAYS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
latest AS (SELECT video_id, title, channel_title FROM valid
           QUALIFY row_number() OVER (PARTITION BY video_id
               ORDER BY day DESC, views DESC NULLS LAST, country, ingested_at DESC,
                        {tie_break_sql("title", "channel_title")}) = 1),
days AS (SELECT video_id, count(DISTINCT day) AS trending_days FROM valid GROUP BY video_id),
vd AS (SELECT l.*, d.trending_days FROM latest l JOIN days d USING (video_id) WHERE l.channel_title IS NOT NULL),
totals AS (SELECT channel_title, sum(trending_days) AS total,
                  list({{'video_id': video_id, 'video_title': title, 'trending_days': trending_days}}
                       ORDER BY trending_days DESC, video_id) AS videos_days
           FROM vd GROUP BY channel_title)
SELECT CAST(row_number() OVER (ORDER BY total DESC, channel_title) AS INTEGER) AS rank,
       channel_title AS channel_name, CAST(total AS VARCHAR) AS total_trending_days, videos_days
FROM totals ORDER BY total DESC, channel_title LIMIT 10
"""


# ---------------------------------------------------------------- report 6


def category_top_ratio_videos(
    snapshots: DataFrame, category_lists: DataFrame, min_views: int = 100_000, n: int = 10
) -> DataFrame:
    """In every category, the ``n`` videos with the best like-to-dislike ratio.

    Rows count with over ``min_views`` views and a defined ratio. BEST:
    ratio, then views descending, video_id, day, country. Each video keeps
    its BEST row, then each category its ``n`` BEST videos; both picks use a
    partial per-group limit before their shuffle.
    """
    best_order = [F.desc("ratio"), F.desc("views"), F.asc("video_id"), F.asc("day"), F.asc("country")]
    v = (
        valid_snapshots(snapshots)
        .filter(F.col("category_id").isNotNull() & (F.col("views") > F.lit(min_views)))
        .withColumn("ratio", like_ratio())
        .filter(F.col("ratio").isNotNull())
    )
    per_video = pick_first(v, ["category_id", "video_id"], best_order)
    best = top_k_per_group(per_video, ["category_id"], best_order, n, "pos")
    element = F.struct("pos", "video_id", "title", "ratio", "views", "country")
    per_category = best.groupBy("category_id").agg(F.array_sort(F.collect_list(element)).alias("rows"))
    per_category = per_category.withColumn("first_country", F.col("rows")[0]["country"])
    named = name_categories(per_category, category_dimension(category_lists), country_col="first_country")
    return named.select(
        "category_id",
        "category_name",
        F.transform(
            "rows",
            lambda e: F.struct(
                e["video_id"].alias("video_id"),
                e["title"].alias("video_title"),
                e["ratio"].alias("ratio_likes_dislikes"),
                e["views"].alias("views"),
            ),
        ).alias("videos"),
    )


CATEGORY_TOP_RATIO_VIDEOS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}, {CATEGORY_DIMENSION_SQL},
r AS (SELECT *, CAST(likes AS DOUBLE) / NULLIF(CAST(dislikes AS DOUBLE), 0) AS ratio FROM valid
      WHERE category_id IS NOT NULL AND views > 100000),
pv AS (SELECT * FROM r WHERE ratio IS NOT NULL
       QUALIFY row_number() OVER (PARTITION BY category_id, video_id
           ORDER BY ratio DESC, views DESC, video_id, day, country) = 1),
best AS (SELECT *, row_number() OVER (PARTITION BY category_id
             ORDER BY ratio DESC, views DESC, video_id, day, country) AS pos
         FROM pv QUALIFY pos <= 10),
per_cat AS (SELECT category_id,
                   list({{'video_id': video_id, 'video_title': title, 'ratio_likes_dislikes': ratio, 'views': views}}
                        ORDER BY pos) AS videos,
                   arg_min(country, pos) AS first_country
            FROM best GROUP BY category_id)
SELECT p.category_id, coalesce(d.category_name, 'Unknown') AS category_name, p.videos
FROM per_cat p LEFT JOIN dim d ON d.country = p.first_country AND d.category_id = p.category_id
"""


# ---------------------------------------------------------------- entry points


def top_videos_by_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_videos_by_days(read_table(spark, folder, "snapshots"))


def weekly_top_category_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_top_category(read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"))


def period_top_tags_at(spark: SparkSession, folder: str) -> DataFrame:
    return period_top_tags(read_table(spark, folder, "snapshots"))


def top_channels_by_latest_views_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_channels_by_latest_views(read_table(spark, folder, "snapshots"))


def top_channels_by_all_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_channels_by_all_days(read_table(spark, folder, "snapshots"))


def category_top_ratio_videos_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_top_ratio_videos(
        read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists")
    )
