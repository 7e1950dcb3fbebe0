"""Tag components and PageRank against brute-force versions computed here."""

import os
import re

import numpy as np
import pandas as pd
import pytest

from trendlens.plans import tag_graph


def valid_tag_sets(folder):
    df = pd.read_parquet(os.path.join(folder, "snapshots.parquet"), columns=["video_id", "trending_date", "tags"])
    ok = df.video_id.notna() & df.trending_date.fillna("").str.fullmatch(r"\d\d\.\d\d\.\d\d")
    days = pd.to_datetime("20" + df.trending_date.where(ok, "00.01.01"), format="%Y.%d.%m", errors="coerce")
    df = df[ok & days.notna() & df.tags.notna()]
    sets = set()
    for tags in df.tags.unique():
        items = {re.sub(r'^"+|"+$', "", t) for t in tags.split("|")} - {"", "[none]"}
        sets.add(tuple(sorted(items)))
    return sets


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_components_match_union_find(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s in valid_tag_sets(folder):
        for t in s:
            parent.setdefault(t, t)
        for a, b in zip(s, s[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for t in parent:
        groups.setdefault(find(t), []).append(t)
    expected = {t: (min(g), len(g)) for g in groups.values() for t in g}
    got = {r.tag: (r.component, r.component_size) for r in tag_graph.tag_graph_components_at(spark, folder).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    sets = valid_tag_sets(folder)
    tags = sorted({t for s in sets for t in s})
    index = {t: i for i, t in enumerate(tags)}
    n = len(tags)
    neighbours = [set() for _ in range(n)]
    for s in sets:
        for a in s:
            for b in s:
                if a != b:
                    neighbours[index[a]].add(index[b])
    degree = np.array([len(x) for x in neighbours], dtype=float)
    score = np.full(n, 1.0 / n)
    for _ in range(2000):
        new = np.full(n, (1 - 0.85) / n) + 0.85 * score[degree == 0].sum() / n
        for i, nb in enumerate(neighbours):
            if nb:
                new[list(nb)] += 0.85 * score[i] / degree[i]
        done = np.max(np.abs(new - score) / new) < 1e-13
        score = new
        if done:
            break
    got = {r.tag: (r.degree, r.score) for r in tag_graph.tag_rank_at(spark, folder).collect()}
    assert set(got) == set(tags)
    assert abs(sum(v[1] for v in got.values()) - 1.0) < 1e-6
    for t, i in index.items():
        assert got[t][0] == degree[i]
        assert abs(got[t][1] - score[i]) <= 1e-6 * score[i]
