"""Per-video, group and tag analytics against their reference SQL."""

import os

import pytest
from pyspark.errors import AnalysisException

from tests.oracle import assert_same, canonical, spark_rows
from trendlens.plans import group_analytics as ga
from trendlens.plans import video_analytics as va
from trendlens.sources.tables import read_table

CASES = [
    ("video_history", va.video_history_at, va.VIDEO_HISTORY_SQL),
    ("latest_row_per_video", va.latest_row_per_video_at, va.LATEST_ROW_PER_VIDEO_SQL),
    ("video_title_days", va.video_title_days_at, va.VIDEO_TITLE_DAYS_SQL),
    ("title_change_log", va.title_change_log_at, va.TITLE_CHANGE_LOG_SQL),
    ("video_attribute_history", va.video_attribute_history_at, va.VIDEO_ATTRIBUTE_HISTORY_SQL),
    ("video_view_growth", va.video_view_growth_at, va.VIDEO_VIEW_GROWTH_SQL),
    ("daily_view_gains", va.daily_view_gains_at, va.DAILY_VIEW_GAINS_SQL),
    ("counter_regressions", va.counter_regressions_at, va.COUNTER_REGRESSIONS_SQL),
    ("trending_streaks", va.trending_streaks_at, va.TRENDING_STREAKS_SQL),
    ("video_country_spread", va.video_country_spread_at, va.VIDEO_COUNTRY_SPREAD_SQL),
    ("top_videos_by_days_per_country", va.top_videos_by_days_per_country_at, va.TOP_VIDEOS_BY_DAYS_PER_COUNTRY_SQL),
    ("daily_country_top10", va.daily_country_top10_at, va.DAILY_COUNTRY_TOP10_SQL),
    ("channel_view_totals", ga.channel_view_totals_at, ga.CHANNEL_VIEW_TOTALS_SQL),
    ("channel_category_mix", ga.channel_category_mix_at, ga.CHANNEL_CATEGORY_MIX_SQL),
    ("channel_weekly_gain_top10", ga.channel_weekly_gain_top10_at, ga.CHANNEL_WEEKLY_GAIN_TOP10_SQL),
    ("weekly_category_gain_by_country", ga.weekly_category_gain_by_country_at, ga.WEEKLY_CATEGORY_GAIN_BY_COUNTRY_SQL),
    ("category_monthly_engagement", ga.category_monthly_engagement_at, ga.CATEGORY_MONTHLY_ENGAGEMENT_SQL),
    ("category_share_by_country_month", ga.category_share_by_country_month_at, ga.CATEGORY_SHARE_BY_COUNTRY_MONTH_SQL),
    ("snapshot_category_names", ga.snapshot_category_names_at, ga.SNAPSHOT_CATEGORY_NAMES_SQL),
    ("category_list_flatten", ga.category_list_flatten_at, ga.CATEGORY_LIST_FLATTEN_SQL),
    ("category_name_conflicts", ga.category_name_conflicts_at, ga.CATEGORY_NAME_CONFLICTS_SQL),
    ("daily_list_sizes", ga.daily_list_sizes_at, ga.DAILY_LIST_SIZES_SQL),
    ("country_pair_overlap", ga.country_pair_overlap_at, ga.COUNTRY_PAIR_OVERLAP_SQL),
    ("snapshot_tag_items", ga.snapshot_tag_items_at, ga.SNAPSHOT_TAG_ITEMS_SQL),
    ("monthly_tag_video_counts", ga.monthly_tag_video_counts_at, ga.MONTHLY_TAG_VIDEO_COUNTS_SQL),
    ("tag_pair_cooccurrence", ga.tag_pair_cooccurrence_at, ga.TAG_PAIR_COOCCURRENCE_SQL),
]


def test_written_category_dimension_equals_the_query(spark, data_dir, scratch):
    lists = read_table(spark, os.path.join(data_dir, "odd"), "category_lists")
    ga.write_category_dimension(lists, scratch + "/dimension")
    written = spark.read.parquet(scratch + "/dimension")
    assert canonical(*spark_rows(written)) == canonical(*spark_rows(ga.category_list_flatten(lists)))
    with pytest.raises(AnalysisException):
        ga.write_category_dimension(lists, scratch + "/dimension")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    folder = os.path.join(data_dir, scale)
    rows = assert_same(job(spark, folder), sql, folder)
    assert rows > 0
