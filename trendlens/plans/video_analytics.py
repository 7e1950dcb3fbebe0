"""Per-video analytics: histories, latest rows, growth, streaks, spread and changes.

All of these reduce rows to one row per (video, day) or (country, video,
day) first. A video's per-day series is bounded by the calendar (days times
countries), never by how often rows repeat, so windows partitioned by video
stay small even for a video holding a large share of the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.functions.dates import iso
from trendlens.functions.ordering import sorted_struct_array, tie_break, tie_break_sql
from trendlens.operators.picking import pick_first, top_k_per_group
from trendlens.sources.snapshots import VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table

# Trailing order for rows equal on every stated key: the remaining columns,
# so that picks are repeatable.
def remaining_columns_order() -> list[F.Column]:
    return [
        F.col("title").asc_nulls_last(),
        F.col("channel_title").asc_nulls_last(),
        F.col("category_id").asc_nulls_last(),
        F.col("tags").asc_nulls_last(),
        F.col("likes").desc_nulls_last(),
        F.col("dislikes").desc_nulls_last(),
        F.col("comment_count").desc_nulls_last(),
        F.col("description").asc_nulls_last(),
    ]
REMAINING_COLUMNS_SQL = (
    "title NULLS LAST, channel_title NULLS LAST, category_id NULLS LAST, tags NULLS LAST, "
    "likes DESC NULLS LAST, dislikes DESC NULLS LAST, comment_count DESC NULLS LAST, description NULLS LAST"
)


# ---------------------------------------------------------------- history


def video_history(snapshots: DataFrame) -> DataFrame:
    """Every video's history: one entry per country and day, from that day's LATEST row.

    LATEST: greatest views (nulls last), greatest ingested_at, least
    source_file. Repeated rows change nothing.
    """
    v = valid_snapshots(snapshots)
    per_day = pick_first(
        v,
        ["video_id", "country", "day"],
        [
            F.col("views").desc_nulls_last(),
            F.desc("ingested_at"),
            F.asc("source_file"),
            *tie_break("likes", "dislikes", "comment_count"),
        ],
    )
    element, finish = sorted_struct_array(
        [F.col("day"), F.col("country")],
        {
            "date": iso("day"),
            "country": F.col("country"),
            "views": F.col("views"),
            "likes": F.col("likes"),
            "dislikes": F.col("dislikes"),
            "comment_count": F.col("comment_count"),
        },
    )
    grouped = per_day.groupBy("video_id").agg(
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        finish(F.collect_list(element)).alias("history"),
    )
    return grouped.select(
        "video_id",
        "first_date",
        "last_date",
        F.size(F.array_distinct(F.transform("history", lambda e: e["date"]))).cast("long").alias("days"),
        F.size(F.array_distinct(F.transform("history", lambda e: e["country"]))).cast("long").alias("countries"),
        "history",
    )


VIDEO_HISTORY_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
pd AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY video_id, country, day
           ORDER BY views DESC NULLS LAST, ingested_at DESC, source_file,
                    {tie_break_sql("likes", "dislikes", "comment_count")}) = 1)
SELECT video_id, min(day) AS first_date, max(day) AS last_date, count(DISTINCT day) AS days,
       count(DISTINCT country) AS countries,
       list({{'date': strftime(day, '%Y-%m-%d'), 'country': country, 'views': views, 'likes': likes,
              'dislikes': dislikes, 'comment_count': comment_count}} ORDER BY day, country) AS history
FROM pd GROUP BY video_id
"""


# ---------------------------------------------------------------- latest row


LATEST_ROW_COLUMNS = [
    "video_id",
    "day",
    "country",
    "title",
    "channel_title",
    "category_id",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
]


def latest_row_per_video(snapshots: DataFrame) -> DataFrame:
    """Each video's chronologically latest row, copied unchanged.

    LATEST: greatest day, then views (nulls last), least country, greatest
    ingested_at, least source_file.
    """
    v = valid_snapshots(snapshots)
    latest = pick_first(
        v,
        ["video_id"],
        [
            F.desc("day"),
            F.col("views").desc_nulls_last(),
            F.asc("country"),
            F.desc("ingested_at"),
            F.asc("source_file"),
            *remaining_columns_order(),
        ],
    )
    return latest.select(*LATEST_ROW_COLUMNS)


LATEST_ROW_PER_VIDEO_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}
SELECT {", ".join(LATEST_ROW_COLUMNS)} FROM valid
QUALIFY row_number() OVER (PARTITION BY video_id
    ORDER BY day DESC, views DESC NULLS LAST, country, ingested_at DESC, source_file, {REMAINING_COLUMNS_SQL}) = 1
"""


# ---------------------------------------------------------------- titles


def video_title_days(snapshots: DataFrame) -> DataFrame:
    """Per video and exact title: distinct days, rows, first and last day.

    Two-level aggregation (per day, then per title) instead of a distinct
    count, so no row expansion is needed.
    """
    v = valid_snapshots(snapshots)
    per_day = v.groupBy("video_id", "title", "day").agg(F.count(F.lit(1)).alias("n"))
    return per_day.groupBy("video_id", "title").agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("n").alias("row_count"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


VIDEO_TITLE_DAYS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL}
SELECT video_id, title, count(DISTINCT day) AS days, count(*) AS row_count,
       min(day) AS first_date, max(day) AS last_date
FROM valid GROUP BY video_id, title
"""


def daily_latest_title(valid: DataFrame) -> DataFrame:
    """A video's title on each day: that of the day's LATEST row among rows with a title."""
    return pick_first(
        valid.filter(F.col("title").isNotNull()),
        ["video_id", "day"],
        [F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"), *tie_break("title")],
    ).select("video_id", "day", "title")


def title_change_log(snapshots: DataFrame) -> DataFrame:
    """Every day whose title differs from the video's previous listed day."""
    daily = daily_latest_title(valid_snapshots(snapshots))
    w = Window.partitionBy("video_id").orderBy("day")
    with_prev = daily.withColumns(
        {"prev_date": F.lag("day").over(w), "old_title": F.lag("title").over(w)}
    )
    return with_prev.filter(F.col("prev_date").isNotNull() & (F.col("old_title") != F.col("title"))).select(
        "video_id", "day", "prev_date", "old_title", F.col("title").alias("new_title")
    )


TITLE_CHANGE_LOG_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT video_id, day, title FROM valid WHERE title IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY video_id, day
          ORDER BY views DESC NULLS LAST, country, ingested_at DESC, title) = 1),
l AS (SELECT video_id, day, title, lag(day) OVER (PARTITION BY video_id ORDER BY day) AS prev_date,
             lag(title) OVER (PARTITION BY video_id ORDER BY day) AS old_title FROM d)
SELECT video_id, day, prev_date, old_title, title AS new_title FROM l
WHERE prev_date IS NOT NULL AND old_title <> title
"""


# ---------------------------------------------------------------- attribute versions


ATTRIBUTES = ["title", "channel_title", "category_id", "tags"]


def daily_attributes(valid: DataFrame) -> DataFrame:
    """A video's attributes on each day, from that day's LATEST row."""
    return pick_first(
        valid,
        ["video_id", "day"],
        [F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"), *tie_break(*ATTRIBUTES)],
    ).select("video_id", "day", *ATTRIBUTES)


def attribute_versions(
    daily: DataFrame, key: str = "video_id", attributes: Sequence[str] = tuple(ATTRIBUTES)
) -> DataFrame:
    """Collapse a key's day-level attributes into versions: runs of days with equal values.

    A change is detected with a null-safe comparison against the previous
    listed day; a running sum of changes numbers the versions.
    """
    w = Window.partitionBy(key).orderBy("day")
    values = F.struct(*attributes)
    changed = F.lag("day").over(w).isNull() | ~values.eqNullSafe(F.lag(values).over(w))
    numbered = daily.withColumn("_change", changed.cast("int")).withColumn(
        "version", F.sum("_change").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    versions = numbered.groupBy(key, "version").agg(
        F.min("day").alias("valid_from"),
        F.max("day").alias("valid_to"),
        *[F.first(a).alias(a) for a in attributes],
    )
    latest = Window.partitionBy(key)
    return versions.withColumn("is_current", F.col("version") == F.max("version").over(latest)).select(
        key, "version", "valid_from", "valid_to", "is_current", *attributes
    )


def video_attribute_history(snapshots: DataFrame) -> DataFrame:
    """Versioned history of each video's title, channel, category and tags."""
    return attribute_versions(daily_attributes(valid_snapshots(snapshots)))


def daily_attribute_state(snapshots: DataFrame) -> DataFrame:
    """The merge state behind the version history: each (video, day)'s LATEST row.

    It keeps the ordering columns, so a later batch can be merged exactly.
    """
    return pick_first(
        valid_snapshots(snapshots),
        ["video_id", "day"],
        [F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"), *tie_break(*ATTRIBUTES)],
    ).select("video_id", "day", "country", "ingested_at", *STATE_COLUMNS)


STATE_COLUMNS = ["views", *ATTRIBUTES]


def merge_attribute_history(
    state: DataFrame, history: DataFrame, new_snapshots: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge new snapshot rows into the day-level state and the version history.

    Only videos touched by the new rows are re-collapsed: their days are the
    union of the stored state and the new rows, each day re-picked with the
    same LATEST rule, so a merge is idempotent and the result does not
    depend on how rows were batched. Versions of untouched videos are kept
    as they are; a touched video's previous current version is closed when
    its values change. Returns ``(new_state, new_history)``.
    """
    new_state_rows = daily_attribute_state(new_snapshots)
    touched = new_state_rows.select("video_id").distinct()
    merged_days = pick_first(
        state.join(touched, "video_id", "left_semi").unionByName(new_state_rows),
        ["video_id", "day"],
        [F.col("views").desc_nulls_last(), F.asc("country"), F.desc("ingested_at"), *tie_break(*ATTRIBUTES)],
    )
    new_state = state.join(touched, "video_id", "left_anti").unionByName(merged_days)
    new_history = history.join(touched, "video_id", "left_anti").unionByName(
        attribute_versions(merged_days.select("video_id", "day", *ATTRIBUTES))
    )
    return new_state, new_history


VIDEO_ATTRIBUTE_HISTORY_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT video_id, day, title, channel_title, category_id, tags FROM valid
      QUALIFY row_number() OVER (PARTITION BY video_id, day
          ORDER BY views DESC NULLS LAST, country, ingested_at DESC, {tie_break_sql(*ATTRIBUTES)}) = 1),
f AS (SELECT *, CASE WHEN lag(day) OVER w IS NULL
                       OR title IS DISTINCT FROM lag(title) OVER w
                       OR channel_title IS DISTINCT FROM lag(channel_title) OVER w
                       OR category_id IS DISTINCT FROM lag(category_id) OVER w
                       OR tags IS DISTINCT FROM lag(tags) OVER w THEN 1 ELSE 0 END AS chg
      FROM d WINDOW w AS (PARTITION BY video_id ORDER BY day)),
n AS (SELECT *, CAST(sum(chg) OVER (PARTITION BY video_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS INTEGER)
                AS version FROM f),
g AS (SELECT video_id, version, min(day) AS valid_from, max(day) AS valid_to,
             any_value(title) AS title, any_value(channel_title) AS channel_title,
             any_value(category_id) AS category_id, any_value(tags) AS tags
      FROM n GROUP BY video_id, version)
SELECT video_id, version, valid_from, valid_to,
       version = max(version) OVER (PARTITION BY video_id) AS is_current,
       title, channel_title, category_id, tags
FROM g
"""


# ---------------------------------------------------------------- growth


def daily_max_views(valid: DataFrame, keys: list[str]) -> DataFrame:
    """Greatest non-null views per ``keys`` and day; days without views are dropped."""
    return (
        valid.groupBy(*keys, "day")
        .agg(F.max("views").alias("views"))
        .filter(F.col("views").isNotNull())
    )


def video_view_growth(snapshots: DataFrame) -> DataFrame:
    """Per video: views on its first and last day, gain, peak day and days to peak."""
    daily = daily_max_views(valid_snapshots(snapshots), ["video_id"])
    per_video = daily.groupBy("video_id").agg(
        F.min(F.struct("day", "views")).alias("first"),
        F.max(F.struct("day", "views")).alias("last"),
        # Smallest (~views, day) is the greatest views on the earliest day.
        F.min(F.struct(F.bitwise_not("views").alias("neg"), F.col("day"))).alias("peak"),
    )
    return per_video.select(
        "video_id",
        F.col("first.day").alias("first_date"),
        F.col("last.day").alias("last_date"),
        F.col("first.views").alias("first_views"),
        F.col("last.views").alias("last_views"),
        (F.col("last.views") - F.col("first.views")).alias("gain"),
        F.col("peak.day").alias("peak_date"),
        F.datediff(F.col("peak.day"), F.col("first.day")).alias("days_to_peak"),
    )


VIDEO_VIEW_GROWTH_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT video_id, day, max(views) AS views FROM valid GROUP BY video_id, day HAVING max(views) IS NOT NULL)
SELECT video_id, min(day) AS first_date, max(day) AS last_date,
       arg_min(views, day) AS first_views, arg_max(views, day) AS last_views,
       arg_max(views, day) - arg_min(views, day) AS gain,
       arg_min(day, (-views, day)) AS peak_date,
       CAST(arg_min(day, (-views, day)) - min(day) AS INTEGER) AS days_to_peak
FROM d GROUP BY video_id
"""


def daily_view_gains(snapshots: DataFrame) -> DataFrame:
    """Per country, video and day: views gained since the previous listed day there."""
    v = valid_snapshots(snapshots)
    latest = pick_first(
        v, ["country", "video_id", "day"], [F.col("views").desc_nulls_last(), F.desc("ingested_at")]
    ).select("country", "video_id", "day", "views")
    w = Window.partitionBy("country", "video_id").orderBy("day")
    return latest.select(
        "country",
        "video_id",
        "day",
        "views",
        F.lag("day").over(w).alias("prev_date"),
        (F.col("views") - F.lag("views").over(w)).alias("gain"),
        F.datediff(F.col("day"), F.lag("day").over(w)).alias("gap_days"),
    )


DAILY_VIEW_GAINS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT country, video_id, day, views FROM valid
      QUALIFY row_number() OVER (PARTITION BY country, video_id, day ORDER BY views DESC NULLS LAST,
                                 ingested_at DESC) = 1)
SELECT country, video_id, day, views, lag(day) OVER w AS prev_date, views - lag(views) OVER w AS gain,
       CAST(day - lag(day) OVER w AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY country, video_id ORDER BY day)
"""


def counter_regressions(snapshots: DataFrame) -> DataFrame:
    """Days where a video's view total fell below its previous day's in the same country."""
    daily = daily_max_views(valid_snapshots(snapshots), ["country", "video_id"])
    w = Window.partitionBy("country", "video_id").orderBy("day")
    with_prev = daily.withColumns({"prev_date": F.lag("day").over(w), "prev_views": F.lag("views").over(w)})
    return with_prev.filter(F.col("views") < F.col("prev_views")).select(
        "country",
        "video_id",
        "day",
        "prev_date",
        "prev_views",
        "views",
        (F.col("prev_views") - F.col("views")).alias("views_drop"),
    )


COUNTER_REGRESSIONS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT country, video_id, day, max(views) AS views FROM valid GROUP BY ALL HAVING max(views) IS NOT NULL),
l AS (SELECT *, lag(day) OVER w AS prev_date, lag(views) OVER w AS prev_views
      FROM d WINDOW w AS (PARTITION BY country, video_id ORDER BY day))
SELECT country, video_id, day, prev_date, prev_views, views, prev_views - views AS views_drop
FROM l WHERE views < prev_views
"""


# ---------------------------------------------------------------- streaks and spread


def trending_streaks(snapshots: DataFrame) -> DataFrame:
    """Runs of consecutive list days per country and video (gaps and islands)."""
    days = valid_snapshots(snapshots).select("country", "video_id", "day").distinct()
    w = Window.partitionBy("country", "video_id").orderBy("day")
    islands = days.withColumn("island", F.date_sub(F.col("day"), F.row_number().over(w)))
    streaks = islands.groupBy("country", "video_id", "island").agg(
        F.min("day").alias("start_date"), F.max("day").alias("end_date"), F.count(F.lit(1)).cast("int").alias("length")
    )
    ws = Window.partitionBy("country", "video_id").orderBy("start_date")
    return streaks.select(
        "country", "video_id", F.row_number().over(ws).alias("streak_no"), "start_date", "end_date", "length"
    )


TRENDING_STREAKS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT DISTINCT country, video_id, day FROM valid),
i AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY day) AS INTEGER) AS island
      FROM d),
s AS (SELECT country, video_id, min(day) AS start_date, max(day) AS end_date, CAST(count(*) AS INTEGER) AS length
      FROM i GROUP BY country, video_id, island)
SELECT country, video_id,
       CAST(row_number() OVER (PARTITION BY country, video_id ORDER BY start_date) AS INTEGER) AS streak_no,
       start_date, end_date, length
FROM s
"""


def video_country_spread(snapshots: DataFrame) -> DataFrame:
    """Where each video was listed first, in how many countries, and how fast it spread."""
    firsts = valid_snapshots(snapshots).groupBy("video_id", "country").agg(F.min("day").alias("first_date"))
    element, finish = sorted_struct_array(
        [F.col("first_date"), F.col("country")], {"country": F.col("country"), "first_date": F.col("first_date")}
    )
    per_video = firsts.groupBy("video_id").agg(
        F.min("first_date").alias("first_date"),
        F.max("first_date").alias("last_arrival"),
        F.count(F.lit(1)).alias("countries"),
        finish(F.collect_list(element)).alias("arrivals"),
    )
    return per_video.select(
        "video_id",
        "first_date",
        F.transform(
            F.filter("arrivals", lambda e: e["first_date"] == F.col("first_date")), lambda e: e["country"]
        ).alias("origin_countries"),
        "countries",
        F.datediff("last_arrival", "first_date").alias("spread_days"),
        "arrivals",
    )


VIDEO_COUNTRY_SPREAD_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
f AS (SELECT video_id, country, min(day) AS first_date FROM valid GROUP BY video_id, country),
m AS (SELECT video_id, min(first_date) AS fd FROM f GROUP BY video_id)
SELECT f.video_id, m.fd AS first_date,
       list(country ORDER BY country) FILTER (WHERE f.first_date = m.fd) AS origin_countries,
       count(*) AS countries, CAST(max(f.first_date) - m.fd AS INTEGER) AS spread_days,
       list({{'country': country, 'first_date': f.first_date}} ORDER BY f.first_date, country) AS arrivals
FROM f JOIN m USING (video_id) GROUP BY f.video_id, m.fd
"""


# ---------------------------------------------------------------- leaderboards


def top_videos_by_days_per_country(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Per country, the ``n`` videos listed on most distinct days, with latest counters there."""
    v = valid_snapshots(snapshots)
    latest = pick_first(
        v,
        ["country", "video_id"],
        [F.desc("day"), F.col("views").desc_nulls_last(), F.desc("ingested_at"), *tie_break("title", "likes", "dislikes")],
    ).select(
        "country",
        "video_id",
        F.col("day").alias("last_date"),
        "title",
        F.col("views").alias("latest_views"),
        F.col("likes").alias("latest_likes"),
        F.col("dislikes").alias("latest_dislikes"),
    )
    days = (
        v.groupBy("country", "video_id", "day")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("country", "video_id")
        .agg(F.count(F.lit(1)).alias("days"))
    )
    top = top_k_per_group(days, ["country"], [F.desc("days"), F.desc("video_id")], n, "rank")
    return top.join(latest, ["country", "video_id"]).select(
        "country",
        "rank",
        "video_id",
        "days",
        "last_date",
        "title",
        "latest_views",
        "latest_likes",
        "latest_dislikes",
    )


TOP_VIDEOS_BY_DAYS_PER_COUNTRY_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
l AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY country, video_id
          ORDER BY day DESC, views DESC NULLS LAST, ingested_at DESC, {tie_break_sql("title", "likes", "dislikes")}) = 1),
d AS (SELECT country, video_id, count(DISTINCT day) AS days,
             row_number() OVER (PARTITION BY country ORDER BY count(DISTINCT day) DESC, video_id DESC) AS rank
      FROM valid GROUP BY country, video_id QUALIFY rank <= 10)
SELECT d.country, CAST(d.rank AS INTEGER) AS rank, d.video_id, d.days, l.day AS last_date, l.title,
       l.views AS latest_views, l.likes AS latest_likes, l.dislikes AS latest_dislikes
FROM d JOIN l USING (country, video_id)
"""


def daily_country_top10(snapshots: DataFrame, n: int = 10) -> DataFrame:
    """Per country and day, the ``n`` videos with most views that day."""
    daily = daily_max_views(valid_snapshots(snapshots), ["country", "video_id"])
    top = top_k_per_group(daily, ["country", "day"], [F.desc("views"), F.asc("video_id")], n, "rank")
    return top.select("country", "day", "rank", "video_id", "views")


DAILY_COUNTRY_TOP10_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
d AS (SELECT country, video_id, day, max(views) AS views FROM valid GROUP BY ALL HAVING max(views) IS NOT NULL)
SELECT country, day,
       CAST(row_number() OVER (PARTITION BY country, day ORDER BY views DESC, video_id) AS INTEGER) AS rank,
       video_id, views
FROM d QUALIFY rank <= 10
"""


# ---------------------------------------------------------------- entry points


def video_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return video_history(read_table(spark, folder, "snapshots"))


def latest_row_per_video_at(spark: SparkSession, folder: str) -> DataFrame:
    return latest_row_per_video(read_table(spark, folder, "snapshots"))


def video_title_days_at(spark: SparkSession, folder: str) -> DataFrame:
    return video_title_days(read_table(spark, folder, "snapshots"))


def title_change_log_at(spark: SparkSession, folder: str) -> DataFrame:
    return title_change_log(read_table(spark, folder, "snapshots"))


def video_attribute_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return video_attribute_history(read_table(spark, folder, "snapshots"))


def video_view_growth_at(spark: SparkSession, folder: str) -> DataFrame:
    return video_view_growth(read_table(spark, folder, "snapshots"))


def daily_view_gains_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_view_gains(read_table(spark, folder, "snapshots"))


def counter_regressions_at(spark: SparkSession, folder: str) -> DataFrame:
    return counter_regressions(read_table(spark, folder, "snapshots"))


def trending_streaks_at(spark: SparkSession, folder: str) -> DataFrame:
    return trending_streaks(read_table(spark, folder, "snapshots"))


def video_country_spread_at(spark: SparkSession, folder: str) -> DataFrame:
    return video_country_spread(read_table(spark, folder, "snapshots"))


def top_videos_by_days_per_country_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_videos_by_days_per_country(read_table(spark, folder, "snapshots"))


def daily_country_top10_at(spark: SparkSession, folder: str) -> DataFrame:
    return daily_country_top10(read_table(spark, folder, "snapshots"))
