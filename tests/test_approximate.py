"""Approximate aggregates within their stated error, and near-duplicate titles against brute force."""

import itertools
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import duckdb_rows
from trendlens.plans import approximate as ap
from trendlens.plans import reports_documented as rd
from trendlens.plans import similarity


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_five_percent(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _, exact = duckdb_rows(ap.APPROX_DISTINCT_VIDEOS_BY_COUNTRY_MONTH_EXACT_SQL, folder)
    exact = {(c, m.isoformat()): n for c, m, n in exact}
    got = {(r.country, r.month_start.isoformat()): r.videos_est
           for r in ap.approx_distinct_videos_by_country_month_at(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    _, rows = duckdb_rows(ap.APPROX_VIEW_QUANTILES_INPUT_SQL, folder)
    values = {}
    for category, _, views in rows:
        values.setdefault(category, []).append(views)
    got = ap.approx_view_quantiles_by_category_at(spark, folder).collect()
    assert {r.category_id for r in got} == set(values)
    for r in got:
        vs = values[r.category_id]
        n = len(vs)
        assert r.videos == n
        for q, est in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            below = sum(v < est for v in vs)
            at_or_below = sum(v <= est for v in vs)
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n


def test_top_tags_match_exact_counts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    _, exact = duckdb_rows(rd.PERIOD_TOP_TAGS_SQL, folder)
    expected = {(start, i + 1): (t["tag"], t["number_of_videos"]) for start, _, tags in exact
                for i, t in enumerate(tags)}
    got = {(r.start_date.isoformat(), r.rank): (r.tag, r.count_est)
           for r in ap.approx_top_tags_by_period_at(spark, folder).collect()}
    assert got == expected


def brute_force_pairs(folder, threshold=0.8):
    df = pd.read_parquet(os.path.join(folder, "snapshots.parquet"))
    ok = df.video_id.notna() & df.title.notna() & df.trending_date.fillna("").str.fullmatch(r"\d\d\.\d\d\.\d\d")
    df = df[ok].copy()
    df["day"] = pd.to_datetime("20" + df.trending_date, format="%Y.%d.%m", errors="coerce")
    df = df[df.day.notna()]
    df["country"] = df.source_file.str.rsplit("/", n=1).str[-1].str[:2]
    df = df.sort_values(["video_id", "day", "views", "country"], ascending=[True, False, False, True],
                        na_position="last", kind="mergesort")
    latest = df.drop_duplicates("video_id")
    words = {v: frozenset(t.lower().split()) for v, t in zip(latest.video_id, latest.title)}
    words = {v: w for v, w in words.items() if w}
    pairs = {}
    for a, b in itertools.combinations(sorted(words), 2):
        sim = len(words[a] & words[b]) / len(words[a] | words[b])
        if sim >= threshold:
            pairs[(a, b)] = sim
    return pairs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_near_duplicate_titles_match_all_pairs(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    expected = brute_force_pairs(folder)
    got = {(r.video_a, r.video_b): r.similarity
           for r in similarity.near_duplicate_titles_at(spark, folder).collect()}
    assert set(got) == set(expected)
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in expected)
    if scale == "odd":
        assert len(expected) > 0


def test_near_duplicates_at_the_threshold(spark):
    # Made-up titles: 4 of 5 words shared (0.8) is kept, 3 of 5 (0.6) is not,
    # identical word sets pair up, and case and spacing do not matter.
    rows = [
        ("v1", "Alpha Beta Gamma Delta"), ("v2", "alpha beta gamma delta epsilon"),
        ("v3", "ALPHA  beta\tgamma zeta eta"), ("v4", "Alpha Beta Gamma Delta"), ("v5", "solo"),
    ]
    df = spark.createDataFrame(
        [(v, "17.30.11", t.replace("\\t", "\t"), 10, "/x/USvideos.csv") for v, t in rows],
        "video_id string, trending_date string, title string, views long, source_file string",
    ).withColumn("ingested_at", F.lit("2017-12-01").cast("timestamp"))
    got = {(r.video_a, r.video_b): r.similarity for r in similarity.near_duplicate_titles(df).collect()}
    assert got == {("v1", "v2"): 0.8, ("v2", "v4"): 0.8, ("v1", "v4"): 1.0}


def test_top_tags_stay_within_the_sketchs_error(spark):
    # Made-up videos: a few frequent tags among far more rare ones than the sketch tracks.
    frequent = {f"t{i}": 1500 - 100 * i for i in range(12)}
    rows = spark.range(2000).select(
        F.concat(F.lit("v"), "id").alias("video_id"), F.lit("17.30.11").alias("trending_date"),
        F.concat_ws("|", *(F.when(F.pmod(F.col("id") * 7, F.lit(2000)) < n, F.lit(t)) for t, n in frequent.items()),
                    *(F.concat(F.lit(f"r{k}-"), "id") for k in range(4))).alias("tags"),
        F.lit("/x/USvideos.csv").alias("source_file"), F.lit("2017-12-01").cast("timestamp").alias("ingested_at"),
    )
    tracked, places = 1500, 2048
    got = ap.approx_top_tags_by_period(rows.repartition(8), tracked=tracked).collect()
    off = 3.5 / places * (sum(frequent.values()) + 4 * 2000)
    assert [r.rank for r in got] == list(range(1, 11)) and {r.tag for r in got} == {f"t{i}" for i in range(10)}
    assert all(abs(r.count_est - frequent[r.tag]) <= off for r in got)


def test_a_common_words_titles_are_compared_in_parts(spark):
    # Made-up word sets that all share one word, listed rarest first.
    rows = [(f"s{i:04}", 5, word, pos) for i in range(2000) for pos, word in ((1, f"w{i // 2}"), (2, "live"))]
    prefixes = spark.createDataFrame(rows, "set_id string, n int, word string, pos int").cache()
    left, right = similarity.split_by_word(prefixes)
    together = left.unionByName(right).groupBy("word", "part_a", "part_b").count().agg(F.max("count")).first()[0]
    assert together < 1000
    assert left.join(right, ["word", "part_a", "part_b"]).where("word = 'live'").count() == 2000 * 2000
    pairs = {tuple(r) for r in similarity.candidate_pairs(prefixes, 0.8).collect()}
    assert pairs == {(f"s{i:04}", f"s{i + 1:04}") for i in range(0, 2000, 2)}


@pytest.mark.parametrize("threshold", [0.4, 0.8])
def test_titles_that_only_share_common_words_are_not_compared(spark, threshold):
    # Made-up word sets of 1 to 8 out of 40 words, each also without its last word: most share words, few are alike.
    draw = random.Random(7)
    drawn = [draw.sample([f"w{i}" for i in range(40)], 1 + i % 8) for i in range(400)]
    sets = sorted({tuple(sorted(s)) for words in drawn for s in (words, words[:-1]) if s})
    rows = [(f"s{i:03}", len(words), list(words)) for i, words in enumerate(sets)]
    frame = spark.createDataFrame(rows, "set_id string, n int, words array<string>")
    alike = {
        (a, b) for (a, _, x), (b, _, y) in itertools.combinations(rows, 2)
        if len({*x} & {*y}) >= threshold * len({*x} | {*y})
    }
    prefixes = similarity.prefix_keys(frame, threshold).cache()
    found = {tuple(r) for r in similarity.candidate_pairs(prefixes, threshold).collect()}
    assert alike and alike <= found
    if threshold == 0.8:
        assert len(found) < 1.5 * len(alike)
