"""Shards of documents: what moves when shards change, weights, and whole records read back from the files."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendlens.llm import sharding


def _placed(spark, weights):
    keys = spark.range(20_000)
    return {r.id: r.shard for r in keys.select("id", sharding.shard_of(F.col("id"), weights).alias("shard")).collect()}


def test_records_move_only_into_a_new_shard(spark):
    before, after = _placed(spark, [1, 1, 2]), _placed(spark, [1, 1, 2, 1])
    moved = [k for k in before if before[k] != after[k]]
    assert {after[k] for k in moved} == {3} and len(moved) == pytest.approx(4000, rel=0.1)
    sizes = Counter(before.values())
    assert [sizes[i] for i in range(3)] == pytest.approx([5000, 5000, 10_000], rel=0.1)


def test_only_records_of_a_removed_shard_move(spark):
    before, after = _placed(spark, [1, 1, 2]), _placed(spark, [1, 0, 2])
    assert {before[k] for k in before if before[k] != after[k]} == {1}
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0.0])


def test_written_shards_hold_every_record_once(spark, scratch):
    # Repeated and missing ids, and columns named like the shards' own.
    rows = [(i % 40 if i % 3 else None, f"é{i % 7}" if i % 5 else None, i, "x") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long, record string")
    sharding.write_shards(docs.repartition(7), "doc_id", [1.0] * 5, scratch + "/a")
    found = sharding.read_shards(spark, scratch + "/a", docs).collect()
    assert Counter(tuple(r.record) for r in found) == Counter(rows)
    for shard, size in Counter(r.shard for r in found).items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))

    described = sharding.document_shards(docs, scratch + "/b").collect()
    assert Counter(r["size"] for r in described) == Counter(len((r[1] or "").encode()) + 1 for r in rows)
    assert all(r.grown_shard in (r.shard, 16) for r in described)
    assert sharding.document_shards(docs.limit(0), scratch + "/c").count() == 0
