"""The reports' building blocks against their reference SQL, and the rest by their laws."""

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, canonical, spark_rows
from trendlens.plans import building_blocks as bb
from trendlens.plans import csv_ingest
from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd
from trendlens.sources.tables import read_table

CASES = [
    ("project_rename", bb.project_rename_at, bb.PROJECT_RENAME_SQL),
    ("threshold_filter", bb.threshold_filter_at, bb.THRESHOLD_FILTER_SQL),
    ("semi_join_top_videos", bb.semi_join_top_videos_at, bb.SEMI_JOIN_TOP_VIDEOS_SQL),
    ("join_latest_history", bb.join_latest_history_at, bb.JOIN_LATEST_HISTORY_SQL),
    ("left_join_month_tags", bb.left_join_month_tags_at, bb.LEFT_JOIN_MONTH_TAGS_SQL),
    ("join_video_title_days", bb.join_video_title_days_at, bb.JOIN_VIDEO_TITLE_DAYS_SQL),
    ("appearance_count", bb.appearance_count_at, bb.APPEARANCE_COUNT_SQL),
    ("week_category_stats", bb.week_category_stats_at, bb.WEEK_CATEGORY_STATS_SQL),
    ("group_representative", bb.group_representative_at, bb.GROUP_REPRESENTATIVE_SQL),
    ("month_video_lists", bb.month_video_lists_at, bb.MONTH_VIDEO_LISTS_SQL),
    ("channel_date_span", bb.channel_date_span_at, bb.CHANNEL_DATE_SPAN_SQL),
    ("distinct_trending_days", bb.distinct_trending_days_at, bb.DISTINCT_TRENDING_DAYS_SQL),
    ("latest_per_video", bb.latest_per_video_at, bb.LATEST_PER_VIDEO_SQL),
    ("latest_per_channel_video", bb.latest_per_channel_video_at, bb.LATEST_PER_CHANNEL_VIDEO_SQL),
    ("top_rows_per_category", bb.top_rows_per_category_at, bb.TOP_ROWS_PER_CATEGORY_SQL),
    ("topk_videos", bb.topk_videos_at, bb.TOPK_VIDEOS_SQL),
    ("topk_channel_views", bb.topk_channel_views_at, bb.TOPK_CHANNEL_VIEWS_SQL),
    ("distinct_video_months", bb.distinct_video_months_at, bb.DISTINCT_VIDEO_MONTHS_SQL),
    ("one_row_per_video", bb.one_row_per_video_at, bb.ONE_ROW_PER_VIDEO_SQL),
    ("parse_trending_date", bb.parse_trending_date_at, bb.PARSE_TRENDING_DATE_SQL),
    ("week_bounds", bb.week_bounds_at, bb.WEEK_BOUNDS_SQL),
    ("month_bounds", bb.month_bounds_at, bb.MONTH_BOUNDS_SQL),
    ("format_values", bb.format_values_at, bb.FORMAT_VALUES_SQL),
    ("default_missing_tags", bb.default_missing_tags_at, bb.DEFAULT_MISSING_TAGS_SQL),
    ("like_ratio", bb.like_ratio_at, bb.LIKE_RATIO_SQL),
    ("country_from_path", bb.country_from_path_values_at, bb.COUNTRY_FROM_PATH_SQL),
    ("build_struct", bb.build_struct_at, bb.BUILD_STRUCT_SQL),
    ("array_access", bb.array_access_at, bb.ARRAY_ACCESS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_block_matches_reference_sql(spark, data_dir, name, job, sql):
    folder = os.path.join(data_dir, "odd")
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_blocks_agree_with_the_reports(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    snapshots = read_table(spark, folder, "snapshots")
    # The top-k blocks pick the same records as the reports they feed.
    report1 = {r.id: r.rank for r in rc.top_videos_by_appearances(snapshots).collect()}
    assert {r.video_id: r.rank for r in bb.topk_videos(snapshots).collect()} == report1
    report5 = {r.channel_name: r.total_trending_days for r in rc.top_channels_by_days(snapshots).collect()}
    assert {r.channel_title: str(r.total_trending_days) for r in bb.topk_channel_days(snapshots).collect()} == report5
    report6 = [r.category_id for r in rc.category_top_ratio_rows(snapshots, read_table(spark, folder, "category_lists"))
               .orderBy("rank").collect()]
    assert [r.category_id for r in bb.topk_categories_by_array(snapshots).orderBy("rank").collect()] == report6
    report3 = {(r.start_date, t.tag): t.number_of_videos for r in rc.monthly_top_tags(snapshots).collect() for t in r.tags}
    blocks3 = {(r.month_start.isoformat(), r.tag): r.number_of_videos for r in bb.top_tags_per_month(snapshots).collect()}
    assert blocks3 == report3
    # Channel day totals cover every channel; the top ten match report 5.
    totals = {r.channel_title: r.total_trending_days for r in bb.channel_day_totals(snapshots).collect()}
    assert all(str(totals[c]) == v for c, v in report5.items())
    # Each channel stands beside all of its videos.
    per_channel = bb.channel_day_totals(snapshots).groupBy("channel_title", "total_trending_days", "videos").agg(
        F.sum("trending_days").alias("days"), F.count_distinct("video_id").alias("ids")
    )
    assert per_channel.where("days <> total_trending_days or ids <> videos").isEmpty()
    assert per_channel.count() == len(totals)
    # Weeks come out in order, numbered from 1.
    weeks = bb.sort_periods(snapshots).orderBy("position").collect()
    assert [r.position for r in weeks] == list(range(1, len(weeks) + 1))
    assert [r.week_start for r in weeks] == sorted(r.week_start for r in weeks)


def test_category_lists_hold_the_best_rows_in_order(spark):
    # Made-up rows: 12 videos with falling ratios, one without dislikes and one with too few likes.
    rows = [(f"v{i:02d}", 200_000, 1000 + i) for i in range(12)] + [("none", 200_000, 0), ("few", 100_000, 1)]
    snapshots = spark.createDataFrame(
        [(v, "18.01.02", v.upper(), 1, likes, dislikes, 5, "/x/USvideos.csv") for v, likes, dislikes in rows],
        "video_id string, trending_date string, title string, category_id int, likes long, dislikes long, views long, source_file string",
    )
    (found,) = bb.category_video_lists(snapshots).collect()
    ratios = {v: likes / dislikes for v, likes, dislikes in rows if dislikes and likes > 100_000}
    assert [v.video_id for v in found.videos] == sorted(ratios, key=ratios.get, reverse=True)[:10]
    assert found.videos[0].ratio_likes_dislikes == pytest.approx(200.0)


def test_json_records_parse_back(spark, data_dir):
    snapshots = read_table(spark, os.path.join(data_dir, "odd"), "snapshots")
    for row in bb.reshape_nested_json(snapshots).collect():
        record = json.loads(row.record)
        assert record["id"] == row.id and "description" in record and isinstance(record["trending_days"], list)


def test_split_tags_and_cast_counters(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    items = {r.tags: r["items"] for r in bb.split_tags_at(spark, folder).collect()}
    assert items[None] == ["[none]"]
    for tags, parts in items.items():
        if tags is not None:
            assert len(parts) == tags.count("|") + 1
            assert all(not p.startswith('"') and not p.endswith('"') for p in parts)
    counters = bb.cast_counters_at(spark, folder)
    assert dict(counters.dtypes)["views"] == "bigint"
    assert counters.filter(F.col("views").isNull()).count() > 0


def test_union_matches_columns_by_name_and_keeps_every_row(spark, data_dir):
    a = spark.createDataFrame([(1, "x")], "n long, t string")
    b = spark.createDataFrame([("y", 2.0), ("y", 2.0)], "t string, more double")
    assert sorted(map(tuple, bb.united({"a": a, "b": b}).select("input", "n", "t", "more").collect()), key=str) == [
        ("a", 1, "x", None), ("b", None, "y", 2.0), ("b", None, "y", 2.0)
    ]
    folder = os.path.join(data_dir, "odd")
    found = bb.union_countries_at(spark, folder).groupBy("input").agg(F.sum("rows").alias("n")).collect()
    accepted = csv_ingest.snapshot_csv_ingest_at(spark, folder).count()
    assert {r.input: r.n for r in found} == {
        "snapshots": read_table(spark, folder, "snapshots").count(), "csv_batches": accepted
    }
