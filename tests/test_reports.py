"""The twelve reports, as coded and as documented, against their reference SQL."""

import os

import pytest

from tests.oracle import assert_same
from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd

CASES = [
    ("top_videos_by_appearances", rc.top_videos_by_appearances_at, rc.TOP_VIDEOS_BY_APPEARANCES_SQL),
    ("weekly_category_totals", rc.weekly_category_totals_at, rc.WEEKLY_CATEGORY_TOTALS_SQL),
    ("monthly_top_tags", rc.monthly_top_tags_at, rc.MONTHLY_TOP_TAGS_SQL),
    ("top_channels_by_views", rc.top_channels_by_views_at, rc.TOP_CHANNELS_BY_VIEWS_SQL),
    ("top_channels_by_days", rc.top_channels_by_days_at, rc.TOP_CHANNELS_BY_DAYS_SQL),
    ("category_top_ratio_rows", rc.category_top_ratio_rows_at, rc.CATEGORY_TOP_RATIO_ROWS_SQL),
    ("top_videos_by_days", rd.top_videos_by_days_at, rd.TOP_VIDEOS_BY_DAYS_SQL),
    ("weekly_top_category", rd.weekly_top_category_at, rd.WEEKLY_TOP_CATEGORY_SQL),
    ("period_top_tags", rd.period_top_tags_at, rd.PERIOD_TOP_TAGS_SQL),
    ("top_channels_by_latest_views", rd.top_channels_by_latest_views_at, rd.TOP_CHANNELS_BY_LATEST_VIEWS_SQL),
    ("top_channels_by_all_days", rd.top_channels_by_all_days_at, rd.TOP_CHANNELS_BY_ALL_DAYS_SQL),
    ("category_top_ratio_videos", rd.category_top_ratio_videos_at, rd.CATEGORY_TOP_RATIO_VIDEOS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_reference_sql(spark, data_dir, scale, name, job, sql):
    folder = os.path.join(data_dir, scale)
    rows = assert_same(job(spark, folder), sql, folder)
    assert rows > 0
