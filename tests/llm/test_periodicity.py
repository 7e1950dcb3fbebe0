"""Runs of repeating words against a plain search over all periods, on small random sequences."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from trendlens.llm import periodicity


def _all_runs(words, least):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i > start and i + period - start >= max(least, 2 * period):
                found.setdefault((start, i + period), period)
            i += 1
    return sorted((start, end, period) for (start, end), period in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_runs_equal_a_search_over_all_periods(least):
    rng = random.Random(least)
    for _ in range(400):
        n, kinds = rng.randint(1, 120), rng.choice([1, 2, 3, 20])
        words = [rng.randrange(kinds) for _ in range(n)]
        start, period = rng.randrange(n), rng.randint(1, n)
        words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        found = periodicity.runs_of(np.array(words), n, least)
        assert sorted(zip(found.start, found.end, found.period, strict=True)) == _all_runs(words, least)


def test_a_long_stretch_of_one_word_is_one_run():
    found = periodicity.runs_of(np.zeros(50_000, np.int64), 50_000)
    assert (found.start[0], found.end[0], found.period[0], len(found.start)) == (0, 50_000, 1, 1)


def test_texts_keep_their_own_runs(spark):
    rows = [(1, "a b " * 7), (1, "a b " * 7), (2, None), (3, ""), (4, " \n"), (None, "É " * 12 + "x"), (5, "a b")]
    docs = spark.createDataFrame([(*r, "runs") for r in rows], "doc_id long, text string, found string")
    found = docs.select("doc_id", periodicity.periodic(F.col("text")).alias("p")).collect()
    assert [(r.p.collapsed, [tuple(x) for x in r.p.runs]) for r in found] == [
        ("a b", [(0, 14, 2)]), ("a b", [(0, 14, 2)]), ("", []), ("", []), ("", []), ("É x", [(0, 12, 1)]), ("a b", []),
    ]
    report = periodicity.run_report(docs)
    assert [r.exponent_milli for r in report.collect()] == [7000, 7000, None, None, None, 12000, None]
    assert periodicity.run_report(docs.limit(0)).count() == 0
