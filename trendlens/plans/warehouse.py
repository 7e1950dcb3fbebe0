"""The snapshots as a warehouse for dashboards: listings that refer to videos, channels and categories by key.

Each load writes all four tables to a folder of its own below the warehouse
and counts once its listings, written last, are complete. Members of the last
complete load keep their keys and new members get greater ones, so keys last
however often loads are repeated or extended.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.loads import snapshot_latest_upsert
from trendlens.plans.video_analytics import latest_row_per_video
from trendlens.session import job_folder
from trendlens.sources.categories import category_dimension, name_categories
from trendlens.sources.tables import read_table

# What identifies a member of each dimension; null is a value like any other.
DIMENSIONS = {"video": ["video_id"], "channel": ["channel_title"], "category": ["country", "category_id"]}


def last_load(spark: SparkSession, root: str) -> str | None:
    """The folder of the warehouse's last complete load."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    done = hadoop.Path(root, "load=*/listings/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    return max((s.getPath().getParent().getParent().toString() for s in found), default=None)


def _joined(left: DataFrame, right: DataFrame, identity: list[str], how: str) -> DataFrame:
    """A join on columns whose nulls are equal; the right side's are dropped."""
    other = right.withColumnsRenamed({c: f"_{c}" for c in identity})
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in identity]
    return left.join(other, same, how).drop(*(f"_{c}" for c in identity))


def _keyed(members: DataFrame, known: DataFrame | None, identity: list[str], key: str) -> DataFrame:
    """All members with their keys: those known keep theirs, others get keys above the greatest."""
    members = members.select(*identity).distinct()
    first = 0
    if known is not None:
        known = known.select(*identity, key)
        members = _joined(members, known.select(*identity), identity, "left_anti")
        first = (known.agg(F.max(key)).first()[0] or 0) + 1
    added = members.withColumn(key, F.monotonically_increasing_id() + first)
    return added if known is None else known.unionByName(added)


def _check(listings: DataFrame, dimension: DataFrame, key: str) -> None:
    members = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
    wrong = listings.select(key).distinct().join(members, key, "left").filter(~F.col("members").eqNullSafe(F.lit(1)))
    if not wrong.isEmpty():
        raise ValueError(f"listings have a {key} that is not in its dimension exactly once")


def star_schema_load(snapshots: DataFrame, category_lists: DataFrame, root: str) -> DataFrame:
    """Load all snapshots so far into the warehouse under ``root``; returns its listings.

    A listing is the latest load's row of a country, video and day. Beside
    ``listings`` the load holds ``video`` (with the video's latest row),
    ``channel`` and ``category`` (with its name). Raises an error, and leaves the
    last load in force, if a listing's key is not in its dimension exactly once.
    One load may run at a time.
    """
    spark = snapshots.sparkSession
    last = last_load(spark, root)
    number = int(re.search(r"load=(\d+)", last)[1]) + 1 if last else 1
    folder = f"{root.rstrip('/')}/load={number:08d}.{uuid.uuid4().hex}"

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    facts = written(snapshot_latest_upsert(snapshots), "facts")
    details = {
        "video": latest_row_per_video(snapshots),
        "channel": None,
        "category": name_categories(facts.select("country", "category_id").distinct(), category_dimension(category_lists)),
    }
    listings = facts
    dimensions = {}
    for name, identity in DIMENSIONS.items():
        key = f"{name}_key"
        known = spark.read.parquet(f"{last}/{name}") if last else None
        # Written before use, since keys of new members are not the same when computed again.
        keys = written(_keyed(facts, known, identity, key), f"{name}_keys")
        more = details[name]
        dimensions[key] = written(keys if more is None else _joined(keys, more, identity, "left"), name)
        listings = _joined(listings, keys, identity, "left")
    listings = listings.select(
        "country", "video_id", "day", *dimensions, "views", "likes", "dislikes", "comment_count"
    )
    for key, dimension in dimensions.items():
        _check(listings, dimension, key)
    return written(listings, "listings")


def star_schema_load_at(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the tables in ``folder`` into the warehouse ``root`` (default: a new one in the shared folder)."""
    return star_schema_load(
        read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"),
        root or job_folder(spark, "warehouse"),
    )
