"""Laws the reports must keep, whatever the data."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import canonical, spark_rows
from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd
from trendlens.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    return read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists")


DOCUMENTED = [
    ("top_videos_by_days", lambda s, c: rd.top_videos_by_days(s)),
    ("weekly_top_category", rd.weekly_top_category),
    ("period_top_tags", lambda s, c: rd.period_top_tags(s)),
    ("top_channels_by_latest_views", lambda s, c: rd.top_channels_by_latest_views(s)),
    ("top_channels_by_all_days", lambda s, c: rd.top_channels_by_all_days(s)),
    ("category_top_ratio_videos", rd.category_top_ratio_videos),
]


@pytest.mark.parametrize("name,report", DOCUMENTED, ids=[d[0] for d in DOCUMENTED])
def test_repartitioned_input_changes_nothing(tables, name, report):
    snapshots, lists = tables
    shuffled = snapshots.repartition(7, F.rand(seed=3))
    assert canonical(*spark_rows(report(shuffled, lists))) == canonical(*spark_rows(report(snapshots, lists)))


@pytest.mark.parametrize(
    "name,report", [d for d in DOCUMENTED if d[0] != "category_top_ratio_videos"], ids=lambda d: str(d)[:40]
)
def test_copies_in_another_country_change_no_documented_measure(tables, name, report):
    snapshots, lists = tables
    # Copy every US row into a country with no other rows and the same counters.
    copies = snapshots.filter(F.col("source_file").contains("USvideos")).withColumn(
        "source_file", F.regexp_replace("source_file", "USvideos", "ZZvideos")
    )
    before = report(snapshots, lists)
    after = report(snapshots.unionByName(copies), lists)
    measures = [c for c in before.columns if c not in ("category_name",)]
    assert canonical(*spark_rows(after.select(*measures))) == canonical(*spark_rows(before.select(*measures)))


def test_channel_totals_equal_the_sum_of_their_children(tables):
    snapshots, _ = tables
    for report in (rc.top_channels_by_views(snapshots), rd.top_channels_by_latest_views(snapshots)):
        for row in report.collect():
            assert row.total_views == sum(v.views or 0 for v in row.videos_views)
    for report in (rc.top_channels_by_days(snapshots), rd.top_channels_by_all_days(snapshots)):
        for row in report.collect():
            assert int(row.total_trending_days) == sum(v.trending_days for v in row.videos_days)


def test_documented_ratio_report_never_repeats_a_video(tables):
    snapshots, lists = tables
    for row in rd.category_top_ratio_videos(snapshots, lists).collect():
        ids = [v.video_id for v in row.videos]
        assert len(ids) == len(set(ids)) and len(ids) <= 10


def test_repeated_rows_change_no_documented_count(tables):
    snapshots, lists = tables
    doubled = snapshots.unionByName(snapshots)
    for name, report in DOCUMENTED:
        if name == "category_top_ratio_videos":
            continue
        assert canonical(*spark_rows(report(doubled, lists))) == canonical(*spark_rows(report(snapshots, lists))), name
