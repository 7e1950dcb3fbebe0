"""The six reports in their original, as-coded form.

These keep the original job's readings, for users who need the same
numbers as before: report 1 counts snapshot rows (one day in ten countries
counts ten times), reports 1 and 4 order dates by their ``yy.dd.MM`` text,
report 2 sums running view totals, report 3 uses one row's tags per video,
report 5 counts only days under a video's first title, and report 6 ranks
rows (not videos) with over 100,000 likes and keeps ten categories.
The documented readings are in ``reports_documented``.

Each report is a lazy DataFrame with one row per output record; nested
children are ordered arrays of structs. Lists are gathered only for the
records that survive the top-k step, so no unbounded list is shuffled for
groups that are then thrown away.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import iso, month_end, month_start, week_start
from trendlens.functions.ordering import asc, desc_long, sorted_struct_array
from trendlens.functions.tags import tag_items
from trendlens.operators.picking import pick_first, rank_rows, top_k, top_k_per_group
from trendlens.session import written_once
from trendlens.sources.categories import category_dimension, name_categories
from trendlens.sources.snapshots import (
    CATEGORY_DIMENSION_SQL,
    TAG_ITEMS_SQL,
    VALID_SNAPSHOTS_SQL,
    valid_snapshots,
)
from trendlens.sources.tables import read_table


def _repeat_ids(collected_pairs: F.Column) -> F.Column:
    """Expand sorted ``(video_id, n)`` pairs into ids repeated n times.

    Lists "with repeats" are shuffled as one pair per distinct id and
    expanded only in the final row.
    """
    return F.flatten(
        F.transform(F.array_sort(collected_pairs), lambda e: F.array_repeat(e["video_id"], e["n"].cast("int")))
    )


# Rows equal on every ordering key (a repeated load with one field blanked,
# say) are told apart by their remaining fields, so results are repeatable.
def row_tie_break() -> list[F.Column]:
    return [
        F.col("title").asc_nulls_last(),
        F.col("description").asc_nulls_last(),
        F.col("likes").desc_nulls_last(),
        F.col("dislikes").desc_nulls_last(),
    ]


# ---------------------------------------------------------------- report 1


def top_videos_by_appearances(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` videos with most valid rows, their latest counters and full history.

    LATEST row: greatest date text, then greatest views, least country,
    greatest ingested_at. History: every row, by date, country, views and
    ingested_at.
    """
    v = valid_snapshots(snapshots)
    counts = v.groupBy("video_id").agg(F.count(F.lit(1)).alias("appearances"))
    top = counts.orderBy(F.desc("appearances"), F.desc("video_id")).limit(n).select("video_id")
    rows = v.join(F.broadcast(top), "video_id", "left_semi")

    latest = pick_first(
        rows,
        ["video_id"],
        [
            F.desc("trending_date"),
            F.col("views").desc_nulls_last(),
            F.asc("country"),
            F.desc("ingested_at"),
            *row_tie_break(),
        ],
    ).select(
        "video_id",
        "title",
        "description",
        F.col("views").alias("latest_views"),
        F.col("likes").alias("latest_likes"),
        F.col("dislikes").alias("latest_dislikes"),
    )

    element, finish = sorted_struct_array(
        [F.col("day"), F.col("country"), *asc("views"), F.col("ingested_at")],
        {"date": F.col("trending_date"), "views": F.col("views"), "likes": F.col("likes"), "dislikes": F.col("dislikes")},
    )
    history = rows.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("appearances"), finish(F.collect_list(element)).alias("trending_days")
    )
    result = rank_rows(latest.join(history, "video_id"), [F.desc("appearances"), F.desc("video_id")])
    return result.select(
        "rank",
        F.col("video_id").alias("id"),
        "appearances",
        "title",
        "description",
        "latest_views",
        "latest_likes",
        "latest_dislikes",
        "trending_days",
    )


TOP_VIDEOS_BY_APPEARANCES_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
counts AS (SELECT video_id, count(*) AS appearances FROM valid GROUP BY video_id),
top AS (SELECT video_id, appearances,
               row_number() OVER (ORDER BY appearances DESC, video_id DESC) AS rank
        FROM counts ORDER BY appearances DESC, video_id DESC LIMIT 10),
latest AS (SELECT v.* FROM valid v JOIN top USING (video_id)
           QUALIFY row_number() OVER (PARTITION BY video_id
               ORDER BY trending_date DESC, views DESC NULLS LAST, country, ingested_at DESC,
                        title NULLS LAST, description NULLS LAST, likes DESC NULLS LAST,
                        dislikes DESC NULLS LAST) = 1),
hist AS (SELECT video_id,
                list({{'date': trending_date, 'views': views, 'likes': likes, 'dislikes': dislikes}}
                     ORDER BY day, country, views NULLS LAST, ingested_at) AS trending_days
         FROM valid JOIN top USING (video_id) GROUP BY video_id)
SELECT CAST(t.rank AS INTEGER) AS rank, t.video_id AS id, t.appearances, l.title, l.description,
       l.views AS latest_views, l.likes AS latest_likes, l.dislikes AS latest_dislikes, h.trending_days
FROM top t JOIN latest l USING (video_id) JOIN hist h USING (video_id)
"""


# ---------------------------------------------------------------- report 2


def weekly_category_totals(snapshots: DataFrame, category_lists: DataFrame) -> DataFrame:
    """Per Sunday-to-Saturday week and category: distinct videos, summed views, ids.

    ``video_ids`` repeats an id once per row. Rows are first reduced to one
    ``(week, category, video)`` row with a row count, so the shuffle carries
    distinct videos, not rows; the repeats are restored in the final list.
    The name comes from the list of the least country in the group.
    """
    per_video = _week_videos(snapshots)
    return _named_weeks(
        per_video, category_lists, _repeat_ids(F.collect_list(F.struct("video_id", "n"))).alias("video_ids")
    )


def weekly_category_parts(snapshots: DataFrame, category_lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``weekly_category_totals`` without its lists, and their items: a row for each video of a week and category."""
    per_video = written_once(_week_videos(snapshots))
    items = per_video.select(iso("start").alias("start_date"), "category_id", F.col("video_id").alias("item"), "n")
    return _named_weeks(per_video, category_lists), items


def _week_videos(snapshots: DataFrame) -> DataFrame:
    v = valid_snapshots(snapshots).withColumn("start", week_start("day"))
    return v.groupBy("start", "category_id", "video_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("views").alias("views"), F.min("country").alias("country")
    )


def _named_weeks(per_video: DataFrame, category_lists: DataFrame, *lists: Column) -> DataFrame:
    groups = per_video.groupBy("start", "category_id").agg(
        F.count(F.lit(1)).alias("number_of_videos"),
        F.sum("views").alias("total_views"),
        F.min("country").alias("country"),
        *lists,
    )
    named = name_categories(groups, category_dimension(category_lists))
    return named.select(
        iso("start").alias("start_date"),
        iso(F.date_add("start", 6)).alias("end_date"),
        "category_id",
        "category_name",
        "number_of_videos",
        "total_views",
        *(["video_ids"] if lists else []),
    )


WEEKLY_CATEGORY_TOTALS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}, {CATEGORY_DIMENSION_SQL},
w AS (SELECT *, day - CAST(dayofweek(day) AS INTEGER) AS start FROM valid),
g AS (SELECT start, category_id, count(DISTINCT video_id) AS number_of_videos,
             CAST(sum(views) AS BIGINT) AS total_views, min(country) AS country,
             list(video_id ORDER BY video_id) AS video_ids
      FROM w GROUP BY start, category_id)
SELECT strftime(g.start, '%Y-%m-%d') AS start_date, strftime(g.start + 6, '%Y-%m-%d') AS end_date,
       g.category_id, coalesce(d.category_name, 'Unknown') AS category_name,
       g.number_of_videos, g.total_views, g.video_ids
FROM g LEFT JOIN dim d ON d.country = g.country AND d.category_id = g.category_id
"""


# ---------------------------------------------------------------- report 3


def monthly_top_tags(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Per calendar month, the ``n`` most frequent tags.

    Each video enters a month once, with the tags of its FIRST row (earliest
    day, least country, least ingested_at, least tags), repeats within the
    tag string counted. Counting is a two-level aggregation; video lists are
    gathered only for the month's winning tags.
    """
    per_video = _month_tag_videos(snapshots)
    winners = _top_month_tags(per_video, n)
    # At most n rows per month: bounded by the calendar, safe to broadcast.
    lists = (
        per_video.join(F.broadcast(winners), ["month", "tag"])
        .groupBy("month", "tag", "number_of_videos", "tag_rank")
        .agg(_repeat_ids(F.collect_list(F.struct("video_id", "n"))).alias("video_ids"))
    )
    element, finish = sorted_struct_array(
        [F.col("tag_rank")],
        {"tag": F.col("tag"), "number_of_videos": F.col("number_of_videos"), "video_ids": F.col("video_ids")},
    )
    per_month = lists.groupBy("month").agg(finish(F.collect_list(element)).alias("tags"))
    return per_month.select(
        iso("month").alias("start_date"), iso(month_end("month")).alias("end_date"), "tags"
    )


def monthly_top_tag_parts(snapshots: DataFrame, n: int = 10) -> tuple[DataFrame, DataFrame]:
    """``monthly_top_tags`` as a row for each tag of a month without its videos, and a row for each of those."""
    per_video = written_once(_month_tag_videos(snapshots))
    winners = written_once(_top_month_tags(per_video, n))
    # At most n rows per month: bounded by the calendar, safe to broadcast.
    items = per_video.join(F.broadcast(winners), ["month", "tag"]).select(
        iso("month").alias("start_date"), "tag_rank", F.col("video_id").alias("item"), "n"
    )
    return winners.select(
        iso("month").alias("start_date"), iso(month_end("month")).alias("end_date"), "tag_rank", "tag", "number_of_videos"
    ), items


def _month_tag_videos(snapshots: DataFrame) -> DataFrame:
    """``month, tag, video_id, n``: how often a video's first row has a tag, for each month that lists the video."""
    v = valid_snapshots(snapshots)
    first = pick_first(
        v, ["video_id"], [F.asc("day"), F.asc("country"), F.asc("ingested_at"), F.col("tags").asc_nulls_last()]
    ).select("video_id", tag_items("tags").alias("items"))
    months = v.select("video_id", month_start("day").alias("month")).distinct()
    occurrences = months.join(first, "video_id").select("month", "video_id", F.explode("items").alias("tag"))
    return occurrences.groupBy("month", "tag", "video_id").agg(F.count(F.lit(1)).alias("n"))


def _top_month_tags(per_video: DataFrame, n: int) -> DataFrame:
    per_tag = per_video.groupBy("month", "tag").agg(F.sum("n").alias("number_of_videos"))
    return top_k_per_group(per_tag, ["month"], [F.desc("number_of_videos"), F.asc("tag")], n, "tag_rank")


MONTHLY_TOP_TAGS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
first AS (SELECT video_id, tags FROM valid
          QUALIFY row_number() OVER (PARTITION BY video_id
              ORDER BY day, country, ingested_at, tags NULLS LAST) = 1),
months AS (SELECT DISTINCT video_id, CAST(date_trunc('month', day) AS DATE) AS month FROM valid),
occ AS (SELECT m.month, m.video_id, unnest({TAG_ITEMS_SQL.format(col='f.tags')}) AS tag
        FROM months m JOIN first f USING (video_id)),
per_tag AS (SELECT month, tag, count(*) AS number_of_videos, list(video_id ORDER BY video_id) AS video_ids
            FROM occ GROUP BY month, tag
            QUALIFY row_number() OVER (PARTITION BY month ORDER BY count(*) DESC, tag) <= 10)
SELECT strftime(month, '%Y-%m-%d') AS start_date, strftime(last_day(month), '%Y-%m-%d') AS end_date,
       list({{'tag': tag, 'number_of_videos': number_of_videos, 'video_ids': video_ids}}
            ORDER BY number_of_videos DESC, tag) AS tags
FROM per_tag GROUP BY month
"""


# ---------------------------------------------------------------- report 4


def top_channels_by_views(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` channels with most views over each video's latest row by date text.

    LATEST row per channel and video: greatest date text, then greatest
    views, least country. Date span is the least and greatest date text of
    those rows, as given.
    """
    v = valid_snapshots(snapshots).filter(F.col("channel_title").isNotNull())
    latest = pick_first(
        v,
        ["channel_title", "video_id"],
        [F.desc("trending_date"), F.col("views").desc_nulls_last(), F.asc("country")],
    ).select("channel_title", "video_id", "views", "trending_date")
    totals = latest.groupBy("channel_title").agg(
        F.sum("views").alias("total_views"),
        F.min("trending_date").alias("start_date"),
        F.max("trending_date").alias("end_date"),
    )
    top = top_k(totals, [F.col("total_views").desc_nulls_last(), F.asc("channel_title")], n, "rank")
    element, finish = sorted_struct_array(
        [*desc_long("views"), F.col("video_id")], {"video_id": F.col("video_id"), "views": F.col("views")}
    )
    # At most n channels: safe to broadcast.
    members = latest.join(F.broadcast(top.select("channel_title", "rank")), "channel_title")
    lists = members.groupBy("channel_title").agg(finish(F.collect_list(element)).alias("videos_views"))
    result = top.join(lists, "channel_title")
    return result.select(
        "rank",
        F.col("channel_title").alias("channel_name"),
        "start_date",
        "end_date",
        "total_views",
        "videos_views",
    )


TOP_CHANNELS_BY_VIEWS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
latest AS (SELECT * FROM valid WHERE channel_title IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY channel_title, video_id
               ORDER BY trending_date DESC, views DESC NULLS LAST, country) = 1),
totals AS (SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views,
                  min(trending_date) AS start_date, max(trending_date) AS end_date,
                  list({{'video_id': video_id, 'views': views}} ORDER BY views DESC NULLS LAST, video_id)
                      AS videos_views
           FROM latest GROUP BY channel_title)
SELECT CAST(row_number() OVER (ORDER BY total_views DESC NULLS LAST, channel_title) AS INTEGER) AS rank,
       channel_title AS channel_name, start_date, end_date, total_views, videos_views
FROM totals ORDER BY total_views DESC NULLS LAST, channel_title LIMIT 20
"""


# ---------------------------------------------------------------- report 5


def _channel_day_report(video_days: DataFrame, n: int) -> DataFrame:
    """Top ``n`` channels by summed video days, with their videos' days."""
    totals = video_days.groupBy("channel_title").agg(F.sum("trending_days").alias("total"))
    top = top_k(totals, [F.desc("total"), F.asc("channel_title")], n, "rank")
    element, finish = sorted_struct_array(
        [*desc_long("trending_days"), F.col("video_id")],
        {"video_id": F.col("video_id"), "video_title": F.col("title"), "trending_days": F.col("trending_days")},
    )
    # At most n channels: safe to broadcast.
    members = video_days.join(F.broadcast(top.select("channel_title")), "channel_title")
    lists = members.groupBy("channel_title").agg(finish(F.collect_list(element)).alias("videos_days"))
    return top.join(lists, "channel_title").select(
        "rank",
        F.col("channel_title").alias("channel_name"),
        F.col("total").cast("string").alias("total_trending_days"),
        "videos_days",
    )


def top_channels_by_days(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` channels with most trending days, counting days under first titles.

    A video's FIRST row (earliest day, least country, least ingested_at,
    least title with nulls first) gives its title and channel; its days are
    the distinct days of rows carrying exactly that title.
    """
    v = valid_snapshots(snapshots)
    first = (
        pick_first(
            v,
            ["video_id"],
            [
                F.asc("day"),
                F.asc("country"),
                F.asc("ingested_at"),
                F.col("title").asc_nulls_first(),
                F.col("channel_title").asc_nulls_last(),
            ],
        )
        .select("video_id", "title", "channel_title")
        .filter(F.col("title").isNotNull() & F.col("channel_title").isNotNull())
    )
    days = v.groupBy("video_id", "title").agg(F.countDistinct("day").alias("trending_days"))
    return _channel_day_report(first.join(days, ["video_id", "title"]), n)


TOP_CHANNELS_BY_DAYS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
first AS (SELECT video_id, title, channel_title FROM valid
          QUALIFY row_number() OVER (PARTITION BY video_id
              ORDER BY day, country, ingested_at, title NULLS FIRST, channel_title NULLS LAST) = 1),
days AS (SELECT video_id, title, count(DISTINCT day) AS trending_days FROM valid GROUP BY video_id, title),
vd AS (SELECT f.video_id, f.title, f.channel_title, d.trending_days
       FROM first f JOIN days d ON d.video_id = f.video_id AND d.title = f.title
       WHERE f.channel_title IS NOT NULL),
totals AS (SELECT channel_title, sum(trending_days) AS total,
                  list({{'video_id': video_id, 'video_title': title, 'trending_days': trending_days}}
                       ORDER BY trending_days DESC, video_id) AS videos_days
           FROM vd GROUP BY channel_title)
SELECT CAST(row_number() OVER (ORDER BY total DESC, channel_title) AS INTEGER) AS rank,
       channel_title AS channel_name, CAST(total AS VARCHAR) AS total_trending_days, videos_days
FROM totals ORDER BY total DESC, channel_title LIMIT 10
"""


# ---------------------------------------------------------------- report 6


def like_ratio(likes: str = "likes", dislikes: str = "dislikes") -> F.Column:
    """Likes over dislikes as a double; null when dislikes is 0 or null."""
    return F.try_divide(F.col(likes).cast("double"), F.col(dislikes).cast("double"))


def category_top_ratio_rows(
    snapshots: DataFrame, category_lists: DataFrame, min_likes: int = 100_000, n: int = 10, categories: int = 10
) -> DataFrame:
    """Per category the ``n`` BEST rows with over ``min_likes`` likes; the best categories.

    BEST: ratio descending (nulls last), views descending, video_id, day,
    country. Categories rank by their array of ratios, compared element by
    element (Spark's array order: a null element and a shorter prefix sort
    lower), ties by category id.
    """
    v = valid_snapshots(snapshots).filter(F.col("likes") > F.lit(min_likes)).withColumn("ratio", like_ratio())
    best = top_k_per_group(
        v,
        ["category_id"],
        [
            F.col("ratio").desc_nulls_last(),
            F.col("views").desc_nulls_last(),
            F.asc("video_id"),
            F.asc("day"),
            F.asc("country"),
        ],
        n,
        "pos",
    )
    element = F.struct("pos", "video_id", "title", "ratio", "views", "country")
    per_category = best.groupBy("category_id").agg(F.array_sort(F.collect_list(element)).alias("rows"))
    per_category = per_category.withColumns(
        {"ratios": F.transform("rows", lambda e: e["ratio"]), "first_country": F.col("rows")[0]["country"]}
    )
    top = top_k(per_category, [F.desc("ratios"), F.col("category_id").asc_nulls_last()], categories, "rank")
    named = name_categories(top, category_dimension(category_lists), country_col="first_country")
    return named.select(
        "rank",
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


CATEGORY_TOP_RATIO_ROWS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}, {CATEGORY_DIMENSION_SQL},
r AS (SELECT *, CAST(likes AS DOUBLE) / NULLIF(CAST(dislikes AS DOUBLE), 0) AS ratio FROM valid WHERE likes > 100000),
best AS (SELECT *, row_number() OVER (PARTITION BY category_id
             ORDER BY ratio DESC NULLS LAST, views DESC NULLS LAST, video_id, day, country) AS pos
         FROM r QUALIFY pos <= 10),
per_cat AS (SELECT category_id,
                   list({{'video_id': video_id, 'video_title': title, 'ratio_likes_dislikes': ratio, 'views': views}}
                        ORDER BY pos) AS videos,
                   list(coalesce(ratio, -1.0) ORDER BY pos) AS ratio_key,
                   arg_min(country, pos) AS first_country
            FROM best GROUP BY category_id),
top AS (SELECT *, row_number() OVER (ORDER BY ratio_key DESC, category_id NULLS LAST) AS rank
        FROM per_cat ORDER BY ratio_key DESC, category_id NULLS LAST LIMIT 10)
SELECT CAST(t.rank AS INTEGER) AS rank, t.category_id, coalesce(d.category_name, 'Unknown') AS category_name,
       t.videos
FROM top t LEFT JOIN dim d ON d.country = t.first_country AND d.category_id = t.category_id
"""


# ---------------------------------------------------------------- entry points


def top_videos_by_appearances_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_videos_by_appearances(read_table(spark, folder, "snapshots"))


def weekly_category_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_category_totals(read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"))


def monthly_top_tags_at(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_top_tags(read_table(spark, folder, "snapshots"))


def top_channels_by_views_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_channels_by_views(read_table(spark, folder, "snapshots"))


def top_channels_by_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_channels_by_days(read_table(spark, folder, "snapshots"))


def category_top_ratio_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return category_top_ratio_rows(read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"))
