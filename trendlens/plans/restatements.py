"""What late loads changed in the weekly top-category report.

Both versions of the report come from one pass: every level of aggregation
carries the value as published beside the current one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import slice_start
from trendlens.sources.snapshots import VALID_SNAPSHOTS_SQL, valid_snapshots
from trendlens.sources.tables import read_table

SLICE_DAYS = 7
# The report of a slice is published 48 hours after its last day ends.
DAYS_TO_PUBLISH = 3
VERSIONS = ("published", "current")
_MICROS_A_DAY = 86_400_000_000


def _video_gain(views: str) -> Column:
    """Last minus first daily views, null with fewer than two days that have any."""
    seen = F.when(F.col(views).isNotNull(), F.struct("day", views))
    return F.when(F.count(views) >= 2, F.max(seen)[views] - F.min(seen)[views])


def weekly_report_restatements(snapshots: DataFrame) -> DataFrame:
    """Per slice, the winning category and its gain as first published and as of now.

    ``late_rows`` counts the slice's rows loaded after publication; ``changed``
    tells whether the category or its gain differ.
    """
    valid = valid_snapshots(snapshots)
    first_day = valid.select(F.min("day")).scalar()
    rows = valid.withColumn("start", slice_start("day", first_day, SLICE_DAYS))
    published_at = (F.unix_date(F.date_add("start", SLICE_DAYS - 1)) + DAYS_TO_PUBLISH).cast("long") * _MICROS_A_DAY
    late = F.unix_micros("ingested_at") > published_at
    daily = rows.groupBy("start", "category_id", "video_id", "day").agg(
        F.max(F.when(~late, F.col("views"))).alias("published"),
        F.max("views").alias("current"),
        F.count(F.when(late, 1)).alias("late_rows"),
    )
    videos = daily.groupBy("start", "category_id", "video_id").agg(
        *[_video_gain(v).alias(v) for v in VERSIONS], F.sum("late_rows").alias("late_rows")
    )
    categories = videos.groupBy("start", "category_id").agg(
        *[F.sum(v).alias(v) for v in VERSIONS], F.sum("late_rows").alias("late_rows")
    )

    def winner(version: str) -> Column:
        counted = F.col("category_id").isNotNull() & F.col(version).isNotNull()
        return F.min(F.when(counted, F.struct((-F.col(version)).alias("less"), F.col("category_id"))))

    slices = categories.groupBy("start").agg(
        *[winner(v).alias(v) for v in VERSIONS], F.sum("late_rows").alias("late_rows")
    )
    return (
        slices.filter(F.col("current").isNotNull())
        .select(
            F.col("start").alias("start_date"),
            F.date_add("start", SLICE_DAYS - 1).alias("end_date"),
            *[
                c
                for v in VERSIONS
                for c in (
                    F.col(v)["category_id"].alias(f"{v}_category_id"),
                    (-F.col(v)["less"]).alias(f"{v}_views"),
                )
            ],
            "late_rows",
            (~F.col("published").eqNullSafe(F.col("current"))).alias("changed"),
        )
    )


_VERSION_SQL = """
d_{v} AS (SELECT start, category_id, video_id, day, max(views) AS views FROM r
          WHERE category_id IS NOT NULL AND views IS NOT NULL AND {rows} GROUP BY ALL),
g_{v} AS (SELECT start, category_id, video_id, arg_max(views, day) - arg_min(views, day) AS gain
          FROM d_{v} GROUP BY ALL HAVING count(*) >= 2),
w_{v} AS (SELECT start, category_id, CAST(sum(gain) AS BIGINT) AS views FROM g_{v} GROUP BY start, category_id
          QUALIFY row_number() OVER (PARTITION BY start ORDER BY sum(gain) DESC, category_id) = 1)"""

WEEKLY_REPORT_RESTATEMENTS_SQL = f"""
WITH {VALID_SNAPSHOTS_SQL},
s AS (SELECT *, a.anchor + CAST(floor((day - a.anchor) / 7) AS INTEGER) * 7 AS start
      FROM valid, (SELECT min(day) AS anchor FROM valid) a),
r AS (SELECT *, epoch_us(ingested_at) > epoch_us(CAST(start + 9 AS TIMESTAMP)) AS late FROM s),
{_VERSION_SQL.format(v="published", rows="NOT late")},
{_VERSION_SQL.format(v="current", rows="TRUE")},
l AS (SELECT start, count(*) FILTER (WHERE late) AS late_rows FROM r GROUP BY ALL)
SELECT c.start AS start_date, c.start + 6 AS end_date, p.category_id AS published_category_id,
       p.views AS published_views, c.category_id AS current_category_id, c.views AS current_views, late_rows,
       p.category_id IS DISTINCT FROM c.category_id OR p.views IS DISTINCT FROM c.views AS changed
FROM w_current c LEFT JOIN w_published p USING (start) JOIN l USING (start)
"""


def weekly_report_restatements_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_report_restatements(read_table(spark, folder, "snapshots"))
