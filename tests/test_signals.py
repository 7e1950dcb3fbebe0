import os
import random
import statistics

import pytest

from tests.oracle import assert_same, duckdb_rows
from trendlens.operators.medians import medians
from trendlens.plans import channel_ids, signals

CASES = [
    (signals.rising_tags_at, signals.RISING_TAGS_SQL),
    (signals.entry_view_levels_at, signals.ENTRY_VIEW_LEVELS_SQL),
    (signals.engagement_outliers_at, signals.ENGAGEMENT_OUTLIERS_SQL),
    (channel_ids.channel_id_completion_at, channel_ids.CHANNEL_ID_COMPLETION_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_query_matches_reference_sql(spark, data_dir, scale, job, sql):
    folder = os.path.join(data_dir, scale)
    assert_same(job(spark, folder), sql, folder)
    assert duckdb_rows(sql, folder)[1]


def test_medians_of_small_large_and_tied_groups(spark):
    rng = random.Random(3)
    groups = {n: [rng.choice([0.5, rng.random()]) for _ in range(n)] for n in (1, 2, 3, 4, 5, 50, 51, 30000)}
    groups |= {-1: [7.0] * 40, -2: [1.0, 1.0, 2.0, 2.0], None: [3.0]}
    rows = [(k, v) for k, values in groups.items() for v in [*values, None]]
    found = {r.k: r.median for r in medians(spark.createDataFrame(rows, "k int, v double"), ["k"], "v").collect()}
    assert found == {k: pytest.approx(statistics.median(v)) for k, v in groups.items() if k is not None}


def test_ids_point_to_no_further_ids(spark):
    """Made-up videos: an id that was inferred must not reach the next video through a second name."""
    listed = [("a", "X"), ("b", "X"), ("b", "Y"), ("c", "Y"), ("d", "Z"), ("e", "Z"), ("f", "Z"), ("g", None)]
    rows = [(v, "17.30.11", c, "US.csv") for v, c in listed]
    snapshots = spark.createDataFrame(rows, "video_id string, trending_date string, channel_title string, source_file string")
    known = spark.createDataFrame([("a", 1), ("d", 2), ("e", 3), ("z", 9)], "video_id string, channel_id long")
    found = {tuple(r) for r in channel_ids.channel_id_completion(snapshots, known).collect()}
    assert found == {
        ("a", 1, "given"), ("d", 2, "given"), ("e", 3, "given"), ("z", 9, "given"), ("b", 1, "inferred"),
        ("c", None, "unknown"), ("f", None, "ambiguous"), ("g", None, "unknown"),
    }
