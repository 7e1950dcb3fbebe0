"""The operators the six reports are built from, each exposed as a query over the whole table.

Each function applies one building block of the reports to every valid
snapshot row (or every group), not only to the top-ranked records, so the
block can be inspected, tested and reused on its own. They use the same
expressions and operators as the reports.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import iso, list_day, month_end, month_start, week_end, week_start
from trendlens.functions.ordering import sorted_struct_array, tie_break
from trendlens.functions.paths import country_from_path
from trendlens.functions.tags import NO_TAGS, tag_items
from trendlens.operators.picking import pick_first, rank_rows, top_k, top_k_per_group
from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd
from trendlens.sources.csv_batches import COUNTER_COLUMNS
from trendlens.sources.snapshots import VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table
from trendlens.plans.csv_ingest import accepted_snapshots, ingest_records

V = VALID_SNAPSHOTS_SQL


def _first_rows(v: DataFrame) -> DataFrame:
    """Each video's FIRST row: earliest day, least country, least load time, least title."""
    return pick_first(
        v,
        ["video_id"],
        [F.asc("day"), F.asc("country"), F.asc("ingested_at"), F.col("title").asc_nulls_first(), *tie_break("channel_title")],
    )


def _latest_by_text(v: DataFrame, keys: list[str], ties: tuple[str, ...] = ()) -> DataFrame:
    """LATEST row by date text: greatest text, then views (nulls last), least country.

    ``ties`` are the carried columns that settle rows equal on all of those.
    """
    return pick_first(
        v, keys, [F.desc("trending_date"), F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"),
                  *tie_break(*ties)]
    )


# ---------------------------------------------------------------- projections and filters


def cast_counters(batches: DataFrame) -> DataFrame:
    """Counters of every parsed CSV record as 64-bit integers (null when not an integer)."""
    return ingest_records(batches).select("source_file", "record_no", *COUNTER_COLUMNS)


def project_rename(snapshots: DataFrame) -> DataFrame:
    """Each video's LATEST row (by date text) under report names."""
    latest = _latest_by_text(valid_snapshots(snapshots), ["video_id"], ("title", "description", "likes", "dislikes"))
    return latest.select(
        F.col("video_id").alias("id"),
        "title",
        "description",
        F.col("views").alias("latest_views"),
        F.col("likes").alias("latest_likes"),
        F.col("dislikes").alias("latest_dislikes"),
    )


PROJECT_RENAME_SQL = f"""
WITH {V}
SELECT video_id AS id, title, description, views AS latest_views, likes AS latest_likes, dislikes AS latest_dislikes
FROM valid QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, views DESC NULLS LAST,
    country, ingested_at DESC, title NULLS LAST, description NULLS LAST, likes DESC NULLS LAST,
    dislikes DESC NULLS LAST) = 1
"""


def threshold_filter(snapshots: DataFrame, column: str = "likes", minimum: int = 100_000) -> DataFrame:
    """Valid rows whose ``column`` exceeds ``minimum``; equal and null values drop."""
    v = valid_snapshots(snapshots)
    return v.filter(F.col(column) > F.lit(minimum)).select("video_id", "day", "country", column)


THRESHOLD_FILTER_SQL = f"WITH {V} SELECT video_id, day, country, likes FROM valid WHERE likes > 100000"


# ---------------------------------------------------------------- joins


def semi_join_top_videos(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Every valid row of the ``n`` videos with most rows (a broadcast semi join)."""
    v = valid_snapshots(snapshots)
    counts = v.groupBy("video_id").agg(F.count(F.lit(1)).alias("appearances"))
    top = counts.orderBy(F.desc("appearances"), F.desc("video_id")).limit(n).select("video_id")
    return v.join(F.broadcast(top), "video_id", "left_semi").select("video_id", "trending_date", "country", "views")


SEMI_JOIN_TOP_VIDEOS_SQL = f"""
WITH {V}, top AS (SELECT video_id FROM valid GROUP BY 1 ORDER BY count(*) DESC, video_id DESC LIMIT 10)
SELECT video_id, trending_date, country, views FROM valid WHERE video_id IN (SELECT video_id FROM top)
"""


def join_latest_history(snapshots: DataFrame) -> DataFrame:
    """Each video's LATEST row (by date text), row count and date span beside every row of its history."""
    v = valid_snapshots(snapshots)
    latest = _latest_by_text(v, ["video_id"]).select("video_id", "trending_date", "views")
    history = v.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_day"), F.max("day").alias("last_day")
    )
    entries = v.select(
        "video_id", F.col("day").alias("listed_day"), F.col("country").alias("listed_in"), F.col("views").alias("listed_views")
    )
    return latest.join(history, "video_id").join(entries, "video_id")


JOIN_LATEST_HISTORY_SQL = f"""
WITH {V},
l AS (SELECT video_id, trending_date, views FROM valid QUALIFY row_number() OVER (PARTITION BY video_id
      ORDER BY trending_date DESC, views DESC NULLS LAST, country, ingested_at DESC) = 1),
h AS (SELECT video_id, count(*) AS rows, min(day) AS first_day, max(day) AS last_day FROM valid GROUP BY 1)
SELECT l.video_id, l.trending_date, l.views, h.rows, h.first_day, h.last_day,
       v.day AS listed_day, v.country AS listed_in, v.views AS listed_views
FROM l JOIN h USING (video_id) JOIN valid v ON v.video_id = l.video_id
"""


def left_join_month_tags(snapshots: DataFrame) -> DataFrame:
    """Distinct video-months, each with the tags of the video's FIRST row (left join)."""
    v = valid_snapshots(snapshots)
    months = v.select("video_id", month_start("day").alias("month_start")).distinct()
    first = pick_first(
        v, ["video_id"], [F.asc("day"), F.asc("country"), F.asc("ingested_at"), F.col("tags").asc_nulls_last()]
    ).select("video_id", "tags")
    return months.join(first, "video_id", "left")


LEFT_JOIN_MONTH_TAGS_SQL = f"""
WITH {V},
f AS (SELECT video_id, tags FROM valid QUALIFY row_number() OVER (PARTITION BY video_id
      ORDER BY day, country, ingested_at, tags NULLS LAST) = 1),
m AS (SELECT DISTINCT video_id, CAST(date_trunc('month', day) AS DATE) AS month_start FROM valid)
SELECT m.video_id, m.month_start, f.tags FROM m LEFT JOIN f USING (video_id)
"""


def join_video_title_days(snapshots: DataFrame) -> DataFrame:
    """Each video's FIRST title and channel with its distinct days under that title."""
    v = valid_snapshots(snapshots)
    first = _first_rows(v).select("video_id", "title", "channel_title").filter(F.col("title").isNotNull())
    days = v.groupBy("video_id", "title").agg(F.countDistinct("day").alias("trending_days"))
    return first.join(days, ["video_id", "title"])


JOIN_VIDEO_TITLE_DAYS_SQL = f"""
WITH {V},
f AS (SELECT video_id, title, channel_title FROM valid QUALIFY row_number() OVER (PARTITION BY video_id
      ORDER BY day, country, ingested_at, title NULLS FIRST, channel_title NULLS LAST) = 1),
d AS (SELECT video_id, title, count(DISTINCT day) AS trending_days FROM valid GROUP BY ALL)
SELECT f.video_id, f.title, f.channel_title, d.trending_days FROM f JOIN d ON d.video_id = f.video_id
  AND d.title = f.title
"""


# ---------------------------------------------------------------- aggregations


def appearance_count(snapshots: DataFrame) -> DataFrame:
    """Valid rows per video, repeats included."""
    return valid_snapshots(snapshots).groupBy("video_id").agg(F.count(F.lit(1)).alias("appearances"))


APPEARANCE_COUNT_SQL = f"WITH {V} SELECT video_id, count(*) AS appearances FROM valid GROUP BY 1"


def week_category_stats(snapshots: DataFrame) -> DataFrame:
    """Per Sunday week and category: distinct videos, summed views and listed rows."""
    v = valid_snapshots(snapshots).withColumn("week_start", week_start("day"))
    per_video = v.groupBy("week_start", "category_id", "video_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("views").alias("views")
    )
    return per_video.groupBy("week_start", "category_id").agg(
        F.count(F.lit(1)).alias("number_of_videos"), F.sum("views").alias("total_views"), F.sum("n").alias("rows")
    )


WEEK_CATEGORY_STATS_SQL = f"""
WITH {V}
SELECT day - CAST(dayofweek(day) AS INTEGER) AS week_start, category_id, count(DISTINCT video_id) AS number_of_videos,
       CAST(sum(views) AS BIGINT) AS total_views, count(*) AS rows
FROM valid GROUP BY ALL
"""


def group_representative(snapshots: DataFrame) -> DataFrame:
    """Per Sunday week and category, one deterministic representative file: the least."""
    v = valid_snapshots(snapshots).withColumn("week_start", week_start("day"))
    return v.groupBy("week_start", "category_id").agg(F.min("source_file").alias("source_file"))


GROUP_REPRESENTATIVE_SQL = f"""
WITH {V}
SELECT day - CAST(dayofweek(day) AS INTEGER) AS week_start, category_id, min(source_file) AS source_file
FROM valid GROUP BY ALL
"""


def month_video_lists(snapshots: DataFrame) -> DataFrame:
    """Per month: how many videos (and tagged video entries) its video list would hold.

    The per-month id list itself grows with the input, so it is counted,
    not gathered; reports gather lists only for their winning records.
    """
    pairs = left_join_month_tags(snapshots)
    return pairs.groupBy("month_start").agg(
        F.count(F.lit(1)).alias("videos"), F.count("tags").alias("videos_with_tags")
    )


MONTH_VIDEO_LISTS_SQL = f"""
WITH {V},
f AS (SELECT video_id, tags FROM valid QUALIFY row_number() OVER (PARTITION BY video_id
      ORDER BY day, country, ingested_at, tags NULLS LAST) = 1),
m AS (SELECT DISTINCT video_id, CAST(date_trunc('month', day) AS DATE) AS month_start FROM valid)
SELECT m.month_start, count(*) AS videos, count(f.tags) AS videos_with_tags
FROM m LEFT JOIN f USING (video_id) GROUP BY 1
"""


def tag_frequency(snapshots: DataFrame) -> DataFrame:
    """Per month and tag: occurrences among the month's videos' FIRST-row tags, repeats counted."""
    pairs = left_join_month_tags(snapshots)
    items = pairs.select("month_start", "video_id", F.explode(tag_items("tags")).alias("tag"))
    return items.groupBy("month_start", "tag").agg(F.count(F.lit(1)).alias("number_of_videos"))


def channel_date_span(snapshots: DataFrame) -> DataFrame:
    """Per channel: least and greatest date text among its videos' LATEST rows (by date text)."""
    v = valid_snapshots(snapshots).filter(F.col("channel_title").isNotNull())
    latest = _latest_by_text(v, ["channel_title", "video_id"])
    return latest.groupBy("channel_title").agg(
        F.min("trending_date").alias("start_date"), F.max("trending_date").alias("end_date")
    )


CHANNEL_DATE_SPAN_SQL = f"""
WITH {V},
l AS (SELECT * FROM valid WHERE channel_title IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY channel_title, video_id ORDER BY trending_date DESC, views DESC NULLS LAST, country) = 1)
SELECT channel_title, min(trending_date) AS start_date, max(trending_date) AS end_date FROM l GROUP BY 1
"""


def distinct_trending_days(snapshots: DataFrame) -> DataFrame:
    """Per video and exact title: distinct parsed days."""
    v = valid_snapshots(snapshots)
    return v.groupBy("video_id", "title").agg(F.countDistinct("day").alias("trending_days"))


DISTINCT_TRENDING_DAYS_SQL = f"""
WITH {V} SELECT video_id, title, count(DISTINCT day) AS trending_days FROM valid GROUP BY ALL
"""


def _channel_totals(per_video: DataFrame) -> DataFrame:
    return per_video.groupBy("channel_title").agg(
        F.sum("trending_days").alias("total_trending_days"), F.count(F.lit(1)).alias("videos")
    )


def _channel_video_days(snapshots: DataFrame) -> DataFrame:
    return join_video_title_days(snapshots).filter(F.col("channel_title").isNotNull())


def channel_day_totals(snapshots: DataFrame) -> DataFrame:
    """Every channel's summed first-title days and video count, beside each of its videos with its own days."""
    per_video = _channel_video_days(snapshots)
    return _channel_totals(per_video).join(per_video, "channel_title")


def category_video_lists(snapshots: DataFrame) -> DataFrame:
    """For every category, its 10 BEST rows with over 100,000 likes, in order."""
    v = valid_snapshots(snapshots).filter(F.col("likes") > F.lit(100_000)).withColumn("ratio", rc.like_ratio())
    best = top_k_per_group(
        v,
        ["category_id"],
        [F.col("ratio").desc_nulls_last(), F.col("views").desc_nulls_last(), F.asc("video_id"), F.asc("day"),
         F.asc("country")],
        10,
        "pos",
    )
    element, finish = sorted_struct_array(
        [F.col("pos")],
        {"video_id": F.col("video_id"), "video_title": F.col("title"), "ratio_likes_dislikes": F.col("ratio"),
         "views": F.col("views")},
    )
    return best.groupBy("category_id").agg(finish(F.collect_list(element)).alias("videos"))


# ---------------------------------------------------------------- windows


def latest_per_video(snapshots: DataFrame) -> DataFrame:
    """Each video's LATEST row by date text."""
    latest = _latest_by_text(valid_snapshots(snapshots), ["video_id"], ("title", "likes", "dislikes"))
    return latest.select("video_id", "trending_date", "title", "views", "likes", "dislikes")


LATEST_PER_VIDEO_SQL = f"""
WITH {V}
SELECT video_id, trending_date, title, views, likes, dislikes FROM valid
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY trending_date DESC, views DESC NULLS LAST, country,
    ingested_at DESC, title NULLS LAST, likes DESC NULLS LAST, dislikes DESC NULLS LAST) = 1
"""


def latest_per_channel_video(snapshots: DataFrame) -> DataFrame:
    """Each (channel, video)'s LATEST row by date text."""
    v = valid_snapshots(snapshots).filter(F.col("channel_title").isNotNull())
    return _latest_by_text(v, ["channel_title", "video_id"]).select("channel_title", "video_id", "trending_date", "views")


LATEST_PER_CHANNEL_VIDEO_SQL = f"""
WITH {V}
SELECT channel_title, video_id, trending_date, views FROM valid WHERE channel_title IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY channel_title, video_id ORDER BY trending_date DESC,
    views DESC NULLS LAST, country) = 1
"""


def top_rows_per_category(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Per category, the ``n`` BEST rows with over 100,000 likes, numbered."""
    v = valid_snapshots(snapshots).filter(F.col("likes") > F.lit(100_000)).withColumn("ratio", rc.like_ratio())
    best = top_k_per_group(
        v,
        ["category_id"],
        [F.col("ratio").desc_nulls_last(), F.col("views").desc_nulls_last(), F.asc("video_id"), F.asc("day"),
         F.asc("country")],
        n,
        "rank",
    )
    return best.select("category_id", "rank", "video_id", "ratio", "views")


TOP_ROWS_PER_CATEGORY_SQL = f"""
WITH {V}
SELECT category_id, CAST(row_number() OVER w AS INTEGER) AS rank, video_id,
       CAST(likes AS DOUBLE) / NULLIF(CAST(dislikes AS DOUBLE), 0) AS ratio, views
FROM valid WHERE likes > 100000
WINDOW w AS (PARTITION BY category_id ORDER BY CAST(likes AS DOUBLE) / NULLIF(CAST(dislikes AS DOUBLE), 0)
             DESC NULLS LAST, views DESC NULLS LAST, video_id, day, country)
QUALIFY rank <= 10
"""


def top_tags_per_month(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Per month, the ``n`` most frequent FIRST-row tags, numbered."""
    top = top_k_per_group(tag_frequency(snapshots), ["month_start"], [F.desc("number_of_videos"), F.asc("tag")], n)
    return top.select("month_start", "rank", "tag", "number_of_videos")


# ---------------------------------------------------------------- top-k


def topk_videos(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` videos with most rows, ties by video_id descending."""
    return top_k(appearance_count(snapshots), [F.desc("appearances"), F.desc("video_id")], n)


TOPK_VIDEOS_SQL = f"""
WITH {V}
SELECT video_id, count(*) AS appearances,
       CAST(row_number() OVER (ORDER BY count(*) DESC, video_id DESC) AS INTEGER) AS rank
FROM valid GROUP BY 1 ORDER BY appearances DESC, video_id DESC LIMIT 10
"""


def sort_periods(snapshots: DataFrame) -> DataFrame:
    """The Sunday weeks with rows, in order, numbered from 1."""
    weeks = valid_snapshots(snapshots).select(week_start("day").alias("week_start")).distinct()
    return rank_rows(weeks, [F.asc("week_start")], "position")


def topk_channel_views(snapshots: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` channels with most views over their videos' LATEST rows by date text."""
    latest = latest_per_channel_video(snapshots)
    totals = latest.groupBy("channel_title").agg(F.sum("views").alias("total_views"))
    return top_k(totals, [F.col("total_views").desc_nulls_last(), F.asc("channel_title")], n)


TOPK_CHANNEL_VIEWS_SQL = f"""
WITH {V},
l AS (SELECT * FROM valid WHERE channel_title IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY channel_title, video_id ORDER BY trending_date DESC, views DESC NULLS LAST, country) = 1)
SELECT channel_title, CAST(sum(views) AS BIGINT) AS total_views,
       CAST(row_number() OVER (ORDER BY sum(views) DESC NULLS LAST, channel_title) AS INTEGER) AS rank
FROM l GROUP BY 1 ORDER BY total_views DESC NULLS LAST, channel_title LIMIT 20
"""


def topk_channel_days(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` channels with most first-title days, compared as numbers."""
    totals = _channel_totals(_channel_video_days(snapshots)).select("channel_title", "total_trending_days")
    return top_k(totals, [F.desc("total_trending_days"), F.asc("channel_title")], n)


def topk_categories_by_array(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` categories whose arrays of best ratios are greatest, element by element."""
    best = top_rows_per_category(snapshots)
    arrays = best.groupBy("category_id").agg(F.array_sort(F.collect_list(F.struct("rank", "ratio"))).alias("rows"))
    arrays = arrays.select("category_id", F.transform("rows", lambda e: e["ratio"]).alias("ratios"))
    return top_k(arrays, [F.desc("ratios"), F.col("category_id").asc_nulls_last()], n)


# ---------------------------------------------------------------- set operations


def united(inputs: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of several inputs, with the name of each row's input as ``input``.

    Columns are matched by name in any order; one that an input lacks is null there.
    """
    named = [df.withColumn("input", F.lit(name)) for name, df in inputs.items()]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)


def union_countries(snapshots: DataFrame, batches: DataFrame) -> DataFrame:
    """Loaded snapshots and the accepted records of delivered files taken together: rows and files per country and input."""
    rows = united({"snapshots": snapshots, "csv_batches": accepted_snapshots(batches).drop("country", "day")})
    return rows.groupBy(country_from_path("source_file").alias("country"), "input").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("source_file").alias("files")
    )


def distinct_video_months(snapshots: DataFrame) -> DataFrame:
    """Distinct (video, month) pairs of valid rows."""
    return valid_snapshots(snapshots).select("video_id", month_start("day").alias("month_start")).distinct()


DISTINCT_VIDEO_MONTHS_SQL = f"""
WITH {V} SELECT DISTINCT video_id, CAST(date_trunc('month', day) AS DATE) AS month_start FROM valid
"""


def one_row_per_video(snapshots: DataFrame) -> DataFrame:
    """Each video's FIRST row: a deterministic choice of one row per video."""
    first = _first_rows(valid_snapshots(snapshots))
    return first.select("video_id", "day", "country", "title", "channel_title", "tags")


ONE_ROW_PER_VIDEO_SQL = f"""
WITH {V}
SELECT video_id, day, country, title, channel_title, tags FROM valid
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY day, country, ingested_at, title NULLS FIRST,
    channel_title NULLS LAST) = 1
"""


# ---------------------------------------------------------------- scalar functions


def parse_trending_date(snapshots: DataFrame) -> DataFrame:
    """Every distinct list-day text with its parsed date (null when not a real yy.dd.MM date)."""
    return snapshots.select("trending_date").distinct().select("trending_date", list_day("trending_date").alias("day"))


PARSE_TRENDING_DATE_SQL = r"""
SELECT DISTINCT trending_date,
       CASE WHEN regexp_full_match(trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
            THEN CAST(try_strptime(trending_date, '%y.%d.%m') AS DATE) END AS day
FROM snapshots
"""


def week_bounds(snapshots: DataFrame) -> DataFrame:
    """Every valid day with the Sunday that starts its week and the Saturday that ends it."""
    days = valid_snapshots(snapshots).select("day").distinct()
    return days.select("day", week_start("day").alias("week_start"), week_end("day").alias("week_end"))


WEEK_BOUNDS_SQL = f"""
WITH {V}
SELECT DISTINCT day, day - CAST(dayofweek(day) AS INTEGER) AS week_start,
       day - CAST(dayofweek(day) AS INTEGER) + 6 AS week_end FROM valid
"""


def month_bounds(snapshots: DataFrame) -> DataFrame:
    """Every valid day with its month's first and last day."""
    days = valid_snapshots(snapshots).select("day").distinct()
    return days.select("day", month_start("day").alias("month_start"), month_end("day").alias("month_end"))


MONTH_BOUNDS_SQL = f"""
WITH {V}
SELECT DISTINCT day, CAST(date_trunc('month', day) AS DATE) AS month_start, last_day(day) AS month_end FROM valid
"""


def format_values(snapshots: DataFrame) -> DataFrame:
    """Valid rows with the day as ISO text, the date text as given and views as text."""
    v = valid_snapshots(snapshots)
    return v.select("video_id", "trending_date", iso("day").alias("date_text"), F.col("views").cast("string").alias("views_text"))


FORMAT_VALUES_SQL = f"""
WITH {V}
SELECT video_id, trending_date, strftime(day, '%Y-%m-%d') AS date_text, CAST(views AS VARCHAR) AS views_text
FROM valid
"""


def default_missing_tags(snapshots: DataFrame) -> DataFrame:
    """Valid rows' tag strings with null replaced by ``[none]``."""
    v = valid_snapshots(snapshots)
    return v.select("video_id", "tags", F.coalesce("tags", F.lit(NO_TAGS)).alias("tags_or_none"))


DEFAULT_MISSING_TAGS_SQL = f"WITH {V} SELECT video_id, tags, coalesce(tags, '[none]') AS tags_or_none FROM valid"


def split_tags(snapshots: DataFrame) -> DataFrame:
    """Every distinct tag string with its items: split on ``|``, outer double quotes removed."""
    strings = valid_snapshots(snapshots).select("tags").distinct()
    return strings.select("tags", tag_items("tags").alias("items"))


def like_ratio(snapshots: DataFrame) -> DataFrame:
    """Valid rows' likes over dislikes (null when dislikes is 0 or null)."""
    v = valid_snapshots(snapshots)
    return v.select("video_id", "likes", "dislikes", rc.like_ratio().alias("ratio"))


LIKE_RATIO_SQL = f"""
WITH {V}
SELECT video_id, likes, dislikes, CAST(likes AS DOUBLE) / NULLIF(CAST(dislikes AS DOUBLE), 0) AS ratio FROM valid
"""


def country_from_path_values(snapshots: DataFrame) -> DataFrame:
    """Every distinct source file with its country."""
    return snapshots.select("source_file").distinct().select("source_file", country_from_path("source_file").alias("country"))


COUNTRY_FROM_PATH_SQL = """
SELECT DISTINCT source_file, substr(regexp_extract(source_file, '[^/]*$'), 1, 2) AS country FROM snapshots
"""


def build_struct(snapshots: DataFrame) -> DataFrame:
    """Valid rows packed into history records ``{date, views, likes, dislikes}``."""
    v = valid_snapshots(snapshots)
    return v.select(
        "video_id",
        F.struct(
            F.col("trending_date").alias("date"), F.col("views"), F.col("likes"), F.col("dislikes")
        ).alias("entry"),
    )


BUILD_STRUCT_SQL = f"""
WITH {V}
SELECT video_id, {{'date': trending_date, 'views': views, 'likes': likes, 'dislikes': dislikes}} AS entry FROM valid
"""


def array_access(snapshots: DataFrame) -> DataFrame:
    """Per video, from its ordered per-day views: the length, the first element and all values."""
    daily = valid_snapshots(snapshots).groupBy("video_id", "day").agg(F.max("views").alias("views"))
    element, finish = sorted_struct_array([F.col("day")], {"day": F.col("day"), "views": F.col("views")})
    series = daily.groupBy("video_id").agg(finish(F.collect_list(element)).alias("series"))
    return series.select(
        "video_id",
        F.size("series").alias("days"),
        F.get("series", 0)["day"].alias("first_day"),
        F.col("series.views").alias("views"),
    )


ARRAY_ACCESS_SQL = f"""
WITH {V}, d AS (SELECT video_id, day, max(views) AS views FROM valid GROUP BY ALL)
SELECT video_id, CAST(count(*) AS INTEGER) AS days, min(day) AS first_day, list(views ORDER BY day) AS views
FROM d GROUP BY 1
"""


def reshape_nested_json(snapshots: DataFrame) -> DataFrame:
    """The documented report 1 records as JSON text, nulls kept."""
    records = rd.top_videos_by_days(snapshots)
    fields = [c for c in records.columns if c not in ("rank", "days")]
    return records.select(
        F.col("id"), F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("record")
    )


# ---------------------------------------------------------------- entry points


def _reading(table: str, job: Callable[[DataFrame], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """``job`` over a table of a folder."""
    return lambda spark, folder: job(read_table(spark, folder, table))


project_rename_at = _reading("snapshots", project_rename)
threshold_filter_at = _reading("snapshots", threshold_filter)
semi_join_top_videos_at = _reading("snapshots", semi_join_top_videos)
join_latest_history_at = _reading("snapshots", join_latest_history)
left_join_month_tags_at = _reading("snapshots", left_join_month_tags)
join_video_title_days_at = _reading("snapshots", join_video_title_days)
appearance_count_at = _reading("snapshots", appearance_count)
week_category_stats_at = _reading("snapshots", week_category_stats)
group_representative_at = _reading("snapshots", group_representative)
month_video_lists_at = _reading("snapshots", month_video_lists)
tag_frequency_at = _reading("snapshots", tag_frequency)
channel_date_span_at = _reading("snapshots", channel_date_span)
distinct_trending_days_at = _reading("snapshots", distinct_trending_days)
channel_day_totals_at = _reading("snapshots", channel_day_totals)
latest_per_video_at = _reading("snapshots", latest_per_video)
latest_per_channel_video_at = _reading("snapshots", latest_per_channel_video)
top_rows_per_category_at = _reading("snapshots", top_rows_per_category)
top_tags_per_month_at = _reading("snapshots", top_tags_per_month)
topk_videos_at = _reading("snapshots", topk_videos)
sort_periods_at = _reading("snapshots", sort_periods)
topk_channel_views_at = _reading("snapshots", topk_channel_views)
topk_channel_days_at = _reading("snapshots", topk_channel_days)
topk_categories_by_array_at = _reading("snapshots", topk_categories_by_array)
distinct_video_months_at = _reading("snapshots", distinct_video_months)
one_row_per_video_at = _reading("snapshots", one_row_per_video)
parse_trending_date_at = _reading("snapshots", parse_trending_date)
week_bounds_at = _reading("snapshots", week_bounds)
month_bounds_at = _reading("snapshots", month_bounds)
format_values_at = _reading("snapshots", format_values)
default_missing_tags_at = _reading("snapshots", default_missing_tags)
split_tags_at = _reading("snapshots", split_tags)
like_ratio_at = _reading("snapshots", like_ratio)
country_from_path_values_at = _reading("snapshots", country_from_path_values)
build_struct_at = _reading("snapshots", build_struct)
array_access_at = _reading("snapshots", array_access)
reshape_nested_json_at = _reading("snapshots", reshape_nested_json)
cast_counters_at = _reading("csv_batches", cast_counters)
category_video_lists_at = _reading("snapshots", category_video_lists)


def union_countries_at(spark: SparkSession, folder: str) -> DataFrame:
    return union_countries(read_table(spark, folder, "snapshots"), read_table(spark, folder, "csv_batches"))
