"""Choosing rows by an order: one row per group, top-k per group, global top-k.

Per-group picks use ``row_number()`` filtered on a literal bound. Spark then
plans a partial ``WindowGroupLimit`` before the shuffle, so each map task
forwards at most ``k`` rows per group: a group holding a large share of the
rows (a hot channel or video) costs one sorted pass per map task instead of
one task holding all of its rows.

Global top-k uses ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only those
meet in the final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pick_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each ``keys`` group under ``order``."""
    return top_k_per_group(df, keys, order, 1, "_pick").drop("_pick")


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Keep the ``k`` first rows of each ``keys`` group, numbered 1..k in ``rank_col``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= F.lit(k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows under ``order``, numbered 1..k in ``rank_col``.

    Numbering happens after the limit, on at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def rank_rows(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number a result already bounded by a top-k step (at most k rows)."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
