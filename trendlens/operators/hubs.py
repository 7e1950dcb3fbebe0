"""Joining many rows to one row per key when a few keys hold most of the rows.

A plain join sends all rows of a key to one task. Here a busy key's rows are
dealt over several parts and its value is copied to each, so no task gets more
than about a fair share. A key is busy if it has more than ``1 / PARTS`` of a
task's fair share, so there are at most ``PARTS`` busy keys per task, few
enough to send to every executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARTS = 4
PART = "_part"


def busy_keys(rows: DataFrame, key: str) -> DataFrame:
    """The keys with many rows and into how many ``parts`` each is dealt. Counts ``rows``, so write them first."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * PARTS
    most = max(1, -(-rows.count() // tasks))
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > most)
    return counts.select(key, F.ceil(F.col("n") / most).alias("parts"))


def dealt(rows: DataFrame, busy: DataFrame, key: str) -> DataFrame:
    """``rows`` with the part that each belongs to."""
    part = F.pmod(F.xxhash64(*rows.columns), F.coalesce("parts", F.lit(1)))
    return rows.join(F.broadcast(busy), key, "left").withColumn(PART, part).drop("parts")


def copied(values: DataFrame, busy: DataFrame, key: str) -> DataFrame:
    """``values``, one row per key, with a copy for each part of a busy key."""
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1)
    return values.join(F.broadcast(busy), key, "left").withColumn(PART, F.explode(parts)).drop("parts")


def join_per_key(rows: DataFrame, values: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``values``, which has at most one row per key; ``how`` is ``inner`` or ``left``."""
    busy = busy_keys(rows, key)
    return dealt(rows, busy, key).join(copied(values, busy, key), [key, PART], how).drop(PART)
