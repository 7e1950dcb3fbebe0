"""The twelve reports over eleven rows whose results were worked out by hand.

The rows cross month and week borders, repeat a day in several countries,
change titles and tags, and meet both thresholds exactly.
"""

import datetime as dt

import pytest

from trendlens.plans import reports_coded as coded
from trendlens.plans import reports_documented as documented
from trendlens.sources.snapshots import SNAPSHOT_SCHEMA

ROWS = """
US A 17.30.11 Alpha    ch1 10 pop|"live"      100000  50000   10
US A 17.01.12 Alpha    ch1 10 pop|"live"      250000 120000  200
CA A 17.01.12 Alpha    ch1 10 pop|"live"      250000 120000  200
US A 17.03.12 Alpha-v2 ch1 10 pop|"new"       400000 150000  500
US B 17.30.11 Beta     ch1 10 -               900000 100000   50
CA C 17.01.12 Gamma    ch2 29 pop|"pop"|"Pop" 300000 110000    0
CA C 17.02.12 Gamma    ch2 29 pop|"pop"|"Pop" 500000 130000 1000
CA D 17.02.12 Delta    ch3 24 [none]          200000   9000   90
DE D 17.02.12 Delta    ch3 24 [none]          200000   9000   90
GB D 17.02.12 Delta    ch3 24 [none]          200000   9000   90
US D 17.02.12 Delta    ch3 24 [none]          200000   9000   90
"""


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The rows, and lists that name categories 10 and 24 everywhere and 29 in the US only."""
    loaded = dt.datetime(2017, 12, 5)
    rows = []
    for country, video, day, title, channel, category, tags, views, likes, dislikes in map(str.split, ROWS.strip().split("\n")):
        tags = None if tags == "-" else tags
        counts = int(views), int(likes), int(dislikes), 0
        rows.append((video, day, title, channel, int(category), tags, *counts, None, f"/in/{country}videos.csv", loaded))
    root = str(tmp_path_factory.mktemp("example"))
    spark.createDataFrame(rows, SNAPSHOT_SCHEMA).write.parquet(f"{root}/snapshots.parquet")
    item = "struct<kind: string, etag: string, id: string, snippet: struct<channelId: string, title: string, assignable: boolean>>"
    lists = [
        (c, "k", "e", [("k", "e", i, ("x", f"name {i}", True)) for i in (["10", "24", "29"] if c == "US" else ["10", "24"])])
        for c in ("US", "CA", "DE", "GB")
    ]
    spark.createDataFrame(lists, f"country string, kind string, etag string, items array<{item}>").write.parquet(
        f"{root}/category_lists.parquet"
    )
    return root


def _tags(row):
    return (row.start_date, *((t.tag, t.number_of_videos) for t in row.tags))


def _ratios(row):
    return (row.category_id, *((v.video_id, v.ratio_likes_dislikes) for v in row.videos))


CASES = [
    (coded.top_videos_by_appearances_at, ("id", "appearances", "latest_views"), [
        ("D", 4, 200000), ("A", 4, 100000), ("C", 2, 500000), ("B", 1, 900000),
    ]),
    (documented.top_videos_by_days_at, ("id", "days", "latest_views"), [
        ("A", 3, 400000), ("C", 2, 500000), ("D", 1, 200000), ("B", 1, 900000),
    ]),
    (coded.weekly_category_totals_at, ("start_date", "category_id", "number_of_videos", "total_views"), [
        ("2017-11-26", 10, 2, 1500000), ("2017-11-26", 24, 1, 800000), ("2017-11-26", 29, 1, 800000), ("2017-12-03", 10, 1, 400000),
    ]),
    (documented.weekly_top_category_at, ("start_date", "category_id", "number_of_videos", "total_views"), [("2017-11-30", 10, 1, 300000)]),
    (coded.monthly_top_tags_at, _tags, [
        ("2017-11-01", ("[none]", 1), ("live", 1), ("pop", 1)), ("2017-12-01", ("pop", 3), ("Pop", 1), ("[none]", 1), ("live", 1)),
    ]),
    (documented.period_top_tags_at, _tags, [("2017-11-30", ("[none]", 2), ("pop", 2), ("Pop", 1), ("live", 1), ("new", 1))]),
    (coded.top_channels_by_views_at, ("channel_name", "total_views", "start_date", "end_date"), [
        ("ch1", 1000000, "17.30.11", "17.30.11"), ("ch2", 500000, "17.02.12", "17.02.12"), ("ch3", 200000, "17.02.12", "17.02.12"),
    ]),
    (documented.top_channels_by_latest_views_at, ("channel_name", "total_views", "start_date", "end_date"), [
        ("ch1", 1300000, "2017-11-30", "2017-12-03"), ("ch2", 500000, "2017-12-01", "2017-12-02"), ("ch3", 200000, "2017-12-02", "2017-12-02"),
    ]),
    (coded.top_channels_by_days_at, ("channel_name", "total_trending_days"), [("ch1", "3"), ("ch2", "2"), ("ch3", "1")]),
    (documented.top_channels_by_all_days_at, ("channel_name", "total_trending_days"), [("ch1", "4"), ("ch2", "2"), ("ch3", "1")]),
    (coded.category_top_ratio_rows_at, _ratios, [(10, ("A", 600.0), ("A", 600.0), ("A", 300.0)), (29, ("C", 130.0), ("C", None))]),
    (documented.category_top_ratio_videos_at, _ratios, [(10, ("B", 2000.0), ("A", 600.0)), (24, ("D", 100.0)), (29, ("C", 130.0))]),
]


@pytest.mark.parametrize("report,shown,wanted", CASES, ids=[c[0].__name__ for c in CASES])
def test_report(spark, folder, report, shown, wanted):
    rows = report(spark, folder).collect()
    if "rank" in rows[0]:
        rows.sort(key=lambda r: r["rank"])
    found = [shown(r) if callable(shown) else tuple(r[c] for c in shown) for r in rows]
    assert (found if "rank" in rows[0] else sorted(found)) == wanted
