"""Plan checks: the reports stay JVM-side, limit per-group top-k before shuffling,
broadcast only the bounded dimension, and read only the columns they need."""

import contextlib
import io
import os

import pytest

from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd

REPORTS = [
    rc.top_videos_by_appearances_at,
    rc.weekly_category_totals_at,
    rc.monthly_top_tags_at,
    rc.top_channels_by_views_at,
    rc.top_channels_by_days_at,
    rc.category_top_ratio_rows_at,
    rd.top_videos_by_days_at,
    rd.weekly_top_category_at,
    rd.period_top_tags_at,
    rd.top_channels_by_latest_views_at,
    rd.top_channels_by_all_days_at,
    rd.category_top_ratio_videos_at,
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", REPORTS, ids=[j.__name__ for j in REPORTS])
def test_reports_have_no_python_and_no_cross_joins(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize(
    "job",
    [rc.top_channels_by_views_at, rc.category_top_ratio_rows_at, rd.category_top_ratio_videos_at,
     rd.top_channels_by_all_days_at],
    ids=lambda j: j.__name__,
)
def test_per_group_top_k_is_limited_before_the_shuffle(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [rc.weekly_category_totals_at, rd.category_top_ratio_videos_at], ids=lambda j: j.__name__)
def test_category_dimension_is_broadcast(spark, data_dir, job):
    plan = plan_of(job(spark, os.path.join(data_dir, "sf0.01")))
    assert "BroadcastHashJoin" in plan


def test_channel_report_does_not_read_descriptions(spark, data_dir):
    plan = plan_of(rd.top_channels_by_all_days_at(spark, os.path.join(data_dir, "sf0.01")))
    schemas = [line for line in plan.splitlines() if line.strip().startswith("ReadSchema")]
    assert schemas and all("description" not in s for s in schemas)
