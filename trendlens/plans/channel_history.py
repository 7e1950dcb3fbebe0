"""Versioned history of each channel's name and main category.

A channel's value on a day is the one carried by most of its videos listed that
day. The stored observations are distinct (channel, day, video, name, category)
rows, so merging a batch again, or in another order, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.video_analytics import attribute_versions
from trendlens.sources.snapshots import VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table

CHANNEL_ATTRIBUTES = ["channel_title", "category_id"]


def channel_observations(snapshots: DataFrame, video_channels: DataFrame) -> DataFrame:
    """Distinct name and category of each channel's videos per day; videos without a channel are left out."""
    seen = valid_snapshots(snapshots).select("video_id", "day", *CHANNEL_ATTRIBUTES).distinct()
    return seen.join(video_channels.select("video_id", "channel_id"), "video_id")


def daily_channel_attributes(observations: DataFrame) -> DataFrame:
    """Per channel and day, the name and the category of most videos, ties to the least value."""
    values = F.array(
        F.struct(F.col("channel_title"), F.lit(None).cast("int").alias("category_id")),
        F.struct(F.lit(None).cast("string").alias("channel_title"), F.col("category_id")),
    )
    votes = (
        observations.select("channel_id", "day", "video_id", F.inline(values))
        .groupBy("channel_id", "day", *CHANNEL_ATTRIBUTES)
        .agg((-F.countDistinct("video_id")).alias("fewer"))
    )
    return votes.groupBy("channel_id", "day").agg(
        *[F.min(F.when(F.col(a).isNotNull(), F.struct("fewer", a)))[a].alias(a) for a in CHANNEL_ATTRIBUTES]
    )


def channel_attribute_history(snapshots: DataFrame, video_channels: DataFrame) -> DataFrame:
    """One version per run of a channel's listed days with equal name and category."""
    daily = daily_channel_attributes(channel_observations(snapshots, video_channels))
    return attribute_versions(daily, "channel_id", CHANNEL_ATTRIBUTES)


def merge_channel_history(
    observations: DataFrame, history: DataFrame, new_snapshots: DataFrame, video_channels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge new snapshot rows into the stored observations and the history.

    Only channels with new rows get new versions, the former current one closed
    where values changed. Returns ``(new_observations, new_history)``.
    """
    new = channel_observations(new_snapshots, video_channels)
    touched = new.select("channel_id").distinct()
    merged = observations.unionByName(new).distinct()
    rebuilt = attribute_versions(
        daily_channel_attributes(merged.join(touched, "channel_id", "left_semi")), "channel_id", CHANNEL_ATTRIBUTES
    )
    return merged, history.join(touched, "channel_id", "left_anti").unionByName(rebuilt)


CHANNEL_ATTRIBUTE_HISTORY_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
v AS (SELECT channel_id, day, video_id, channel_title, category_id FROM valid JOIN video_channels USING (video_id)),
days AS (SELECT DISTINCT channel_id, day FROM v),
t AS (SELECT channel_id, day, channel_title FROM v WHERE channel_title IS NOT NULL GROUP BY channel_id, day, channel_title
      QUALIFY row_number() OVER (PARTITION BY channel_id, day
                                 ORDER BY count(DISTINCT video_id) DESC, channel_title) = 1),
c AS (SELECT channel_id, day, category_id FROM v WHERE category_id IS NOT NULL GROUP BY channel_id, day, category_id
      QUALIFY row_number() OVER (PARTITION BY channel_id, day
                                 ORDER BY count(DISTINCT video_id) DESC, category_id) = 1),
d AS (SELECT * FROM days LEFT JOIN t USING (channel_id, day) LEFT JOIN c USING (channel_id, day)),
f AS (SELECT *, CASE WHEN lag(day) OVER w IS NULL OR channel_title IS DISTINCT FROM lag(channel_title) OVER w
                       OR category_id IS DISTINCT FROM lag(category_id) OVER w THEN 1 ELSE 0 END AS chg
      FROM d WINDOW w AS (PARTITION BY channel_id ORDER BY day)),
n AS (SELECT *, CAST(sum(chg) OVER (PARTITION BY channel_id ORDER BY day ROWS UNBOUNDED PRECEDING) AS INTEGER)
                AS version FROM f)
SELECT channel_id, version, min(day) AS valid_from, max(day) AS valid_to,
       version = max(version) OVER (PARTITION BY channel_id) AS is_current, channel_title, category_id
FROM n GROUP BY channel_id, version, channel_title, category_id
"""


def channel_attribute_history_at(spark: SparkSession, folder: str) -> DataFrame:
    return channel_attribute_history(
        read_table(spark, folder, "snapshots"), read_table(spark, folder, "video_channels")
    )
