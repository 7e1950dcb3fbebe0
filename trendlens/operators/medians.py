"""Exact medians of groups that may hold most of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Shares of a group between which its middle values are sure to lie, far wider than the summary's error.
_AROUND_MIDDLE = [0.48, 0.52]


def medians(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """``keys, median``: each group's middle value, the mean of the two middle ones where their number is even.

    A quantile summary of fixed size brackets the middle. Only the values within
    the bracket are then ranked, a few in a hundred, after equal ones are
    counted where they are read. There must be few groups, as their brackets
    are broadcast; ``df`` is read twice. Nulls are left out.
    """
    known = df.filter(F.col(value).isNotNull())
    brackets = known.groupBy(*keys).agg(
        F.percentile_approx(value, _AROUND_MIDDLE, 10000).alias("around"), F.count(F.lit(1)).alias("size")
    )
    counts = (
        known.join(F.broadcast(brackets), list(keys))
        .filter(F.col(value) <= F.col("around")[1])
        .groupBy(*keys, "size", F.when(F.col(value) >= F.col("around")[0], F.col(value)).alias("v"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    upto = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.asc_nulls_first("v")))
    ranked = counts.withColumn("upto", upto).filter(F.col("v").isNotNull())
    lower = F.min(F.when(F.col("upto") * 2 >= F.col("size"), F.col("v")))
    upper = F.min(F.when(F.col("upto") * 2 >= F.col("size") + 1, F.col("v")))
    return ranked.groupBy(*keys).agg(((lower + upper) / 2).alias("median"))
