"""The snapshot table: one row per video on one country's list on one day.

Rows are loaded as delivered, so nothing is unique and most columns may be
null. ``valid_snapshots`` is the view every report starts from: rows with a
video id and a list day that is a real ``yy.dd.MM`` date, with ``day``
(the parsed date) and ``country`` (from the delivered file's name) added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.functions.dates import list_day
from trendlens.functions.paths import country_from_path

# Loaded snapshot columns, in load order.
SNAPSHOT_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
    "source_file",
    "ingested_at",
]

COUNTERS = ["views", "likes", "dislikes", "comment_count"]

# The loaded snapshot schema, for readers that must declare it (streams).
SNAPSHOT_SCHEMA = (
    "video_id string, trending_date string, title string, channel_title string, category_id int, "
    "tags string, views bigint, likes bigint, dislikes bigint, comment_count bigint, "
    "description string, source_file string, ingested_at timestamp"
)


def with_derived(df: DataFrame) -> DataFrame:
    """Add ``day`` (parsed list day or null) and ``country`` (from ``source_file``)."""
    return df.withColumns(
        {"day": list_day(F.col("trending_date")), "country": country_from_path(F.col("source_file"))}
    )


def valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Rows with a video id and a real list day, plus ``day`` and ``country``.

    Rows that have both columns come from an earlier call and pass unchanged,
    so jobs that share a validated table don't parse its dates again.

    Every validated job reads this view; the filter on ``video_id`` reaches
    the Parquet scan, and unused columns are pruned from it.
    """
    if {"day", "country"} <= set(snapshots.columns):
        return snapshots
    return with_derived(snapshots).filter(F.col("video_id").isNotNull() & F.col("day").isNotNull())


# Reference SQL (DuckDB dialect) for the validated view, as a CTE named
# ``valid`` over a table ``snapshots``; the queries' reference SQL builds on it.
VALID_SNAPSHOTS_SQL = r"""
valid AS (
  SELECT s.*,
         CAST(try_strptime(s.trending_date, '%y.%d.%m') AS DATE) AS day,
         substr(regexp_extract(s.source_file, '[^/]*$'), 1, 2) AS country
  FROM snapshots s
  WHERE s.video_id IS NOT NULL
    AND regexp_full_match(s.trending_date, '[0-9]{2}\.[0-9]{2}\.[0-9]{2}')
    AND try_strptime(s.trending_date, '%y.%d.%m') IS NOT NULL
)"""

# Reference SQL (DuckDB) for the category dimension, as a CTE named ``dim``.
CATEGORY_DIMENSION_SQL = r"""
dim AS (
  SELECT country, CAST(it.id AS INTEGER) AS category_id,
         arg_min(it.snippet.title, pos) AS category_name
  FROM (SELECT country, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM category_lists)
  WHERE regexp_full_match(it.id, '[+-]?[0-9]+')
  GROUP BY country, CAST(it.id AS INTEGER)
)"""

# Reference SQL (DuckDB) for tag items: null tags become [none]; items lose
# the double quotes at either end and keep everything else.
TAG_ITEMS_SQL = (
    "list_transform(string_split(coalesce({col}, '[none]'), '|'), "
    "lambda x: regexp_replace(x, '^\"+|\"+$', '', 'g'))"
)
