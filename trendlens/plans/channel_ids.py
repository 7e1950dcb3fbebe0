"""Lasting channel ids for videos that the table of ids lacks, by the names of their channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import job_folder
from trendlens.sources.snapshots import VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table


def channel_id_completion(snapshots: DataFrame, video_channels: DataFrame) -> DataFrame:
    """``video_id, channel_id, status`` for every video that is listed or has an id.

    ``status`` is ``given`` for ids of ``video_channels``. Another video gets an
    id (``inferred``) if all its channel names together point to just one; with
    several it is ``ambiguous``, with none ``unknown``. A name points to the ids
    of the videos with that name. Its least and greatest id tell whether there
    is more than one, so a name with many videos needs no list of them.
    """
    given = video_channels.select("video_id", "channel_id")
    names = valid_snapshots(snapshots).select("video_id", "channel_title").distinct()
    pointers = (
        names.filter(F.col("channel_title").isNotNull()).join(given, "video_id").groupBy("channel_title")
        .agg(F.min("channel_id").alias("least"), F.max("channel_id").alias("greatest"))
    )
    others = (
        names.join(given, "video_id", "left_anti").join(pointers, "channel_title", "left").groupBy("video_id")
        .agg(F.min("least").alias("least"), F.max("greatest").alias("greatest"))
    )
    one = F.col("least") == F.col("greatest")
    status = F.when(F.col("least").isNull(), "unknown").when(one, "inferred").otherwise("ambiguous")
    return given.withColumn("status", F.lit("given")).unionByName(
        others.select("video_id", F.when(one, F.col("least")).alias("channel_id"), status.alias("status"))
    )


CHANNEL_ID_COMPLETION_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
names AS (SELECT DISTINCT video_id, channel_title FROM valid),
points AS (SELECT DISTINCT channel_title, channel_id FROM names JOIN video_channels USING (video_id)),
o AS (SELECT video_id, count(DISTINCT channel_id) AS n, min(channel_id) AS id
      FROM names LEFT JOIN points USING (channel_title)
      WHERE video_id NOT IN (SELECT video_id FROM video_channels) GROUP BY ALL)
SELECT video_id, channel_id, 'given' AS status FROM video_channels
UNION ALL
SELECT video_id, CASE WHEN n = 1 THEN id END, CASE n WHEN 0 THEN 'unknown' WHEN 1 THEN 'inferred' ELSE 'ambiguous' END FROM o
"""


def channel_id_completion_at(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """The completed table, written as Parquet to ``output`` (default: a fresh folder in the shared one)."""
    completed = channel_id_completion(read_table(spark, folder, "snapshots"), read_table(spark, folder, "video_channels"))
    output = output or job_folder(spark, "channel-ids")
    completed.write.parquet(output)
    return spark.read.schema(completed.schema).parquet(output)
