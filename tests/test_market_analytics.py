"""Market, category, channel-history and restatement queries against their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, canonical, spark_rows
from trendlens.plans import channel_history, market_analytics, restatements, video_analytics
from trendlens.sources.tables import read_table

CASES = [
    (market_analytics.country_entry_lead_at, market_analytics.COUNTRY_ENTRY_LEAD_SQL),
    (market_analytics.listing_retention_curve_at, market_analytics.LISTING_RETENTION_CURVE_SQL),
    (market_analytics.engagement_correlations_at, market_analytics.ENGAGEMENT_CORRELATIONS_SQL),
    (market_analytics.category_title_terms_at, market_analytics.CATEGORY_TITLE_TERMS_SQL),
    (channel_history.channel_attribute_history_at, channel_history.CHANNEL_ATTRIBUTE_HISTORY_SQL),
    (restatements.weekly_report_restatements_at, restatements.WEEKLY_REPORT_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert assert_same(job(spark, folder), sql, folder) > 0


def _batches(snapshots):
    """Three batches out of order, one of them given twice."""
    part = F.pmod(F.xxhash64(*snapshots.columns), F.lit(3))
    parts = [snapshots.filter(part == i) for i in range(3)]
    return [parts[2], parts[0], parts[2], parts[1]]


def test_merged_channel_history_equals_that_of_all_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    snapshots, channels = (read_table(spark, folder, t) for t in ("snapshots", "video_channels"))
    whole = channel_history.channel_attribute_history(snapshots, channels)
    state = channel_history.channel_observations(snapshots.limit(0), channels)
    history = whole.limit(0)
    for batch in _batches(snapshots):
        state, history = channel_history.merge_channel_history(state, history, batch, channels)
        state, history = state.checkpoint(), history.checkpoint()
    assert canonical(*spark_rows(history)) == canonical(*spark_rows(whole))


def test_merged_video_history_equals_that_of_all_rows(spark, data_dir):
    snapshots = read_table(spark, os.path.join(data_dir, "sf0.001"), "snapshots")
    whole = video_analytics.video_attribute_history(snapshots)
    state, history = video_analytics.daily_attribute_state(snapshots.limit(0)), whole.limit(0)
    for batch in _batches(snapshots):
        state, history = video_analytics.merge_attribute_history(state, history, batch)
        state, history = state.checkpoint(), history.checkpoint()
    assert canonical(*spark_rows(history)) == canonical(*spark_rows(whole))
