"""Joins and graphs in which one key holds most rows: same result, and no part with most of them."""

from collections import Counter

from pyspark.sql import functions as F

from trendlens.operators.graph import connected_components
from trendlens.operators.hubs import PART, PARTS, busy_keys, copied, dealt, join_per_key


def test_a_busy_keys_rows_are_spread(spark):
    rows = spark.range(10_000).select("id", F.when(F.col("id") % 10 < 7, F.lit(-1)).otherwise(F.col("id") % 50).alias("k"))
    values = spark.range(-1, 40).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    busy = busy_keys(rows, "k")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert busy.count() <= PARTS * tasks
    parts = Counter({(r.k, r[PART]): r["count"] for r in dealt(rows, busy, "k").groupBy("k", PART).count().collect()})
    assert max(parts.values()) < 2 * 10_000 / (PARTS * tasks)
    assert {(r.k, r[PART]) for r in copied(values, busy, "k").collect()} >= {p for p in parts if p[0] < 40}
    for how in ("inner", "left"):
        wanted = Counter(map(tuple, rows.join(values, "k", how).select("id", "k", "v").collect()))
        assert Counter(map(tuple, join_per_key(rows, values, "k", how).select("id", "k", "v").collect())) == wanted


def test_components_of_stars_chains_and_lone_nodes(spark):
    edges = [(5000, i) for i in range(1000, 3000)] + [(i, i + 1) for i in range(6000, 6200)] + [(7, 7), (9, 8), (8, 9)]
    nodes = {n for e in edges for n in e} | {1}
    found = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node long"), spark.createDataFrame(edges, "src long, dst long")
    )
    label = lambda n: 1000 if n <= 5000 and n >= 1000 else 6000 if n >= 6000 else {9: 8}.get(n, n)
    assert {r.node: r.label for r in found.collect()} == {n: label(n) for n in nodes}
