"""Passages that repeat with a period, found by convolving blocks of words.

A run is a stretch of words in which words ``period`` apart are the same, at
least twice as long as its smallest period, that can't be extended either way.
Menus, boilerplate and generated loops show up as runs; collapsing one keeps
its first period.

Texts are cut into blocks at scales of 1, 2, 4 and so on words. A run with a
period from ``2 * block - 1`` to ``4 * block - 2`` holds some whole block
together with its repetition one period later. The squared differences between
a block and every place of the window after it come from one convolution, done
in integers by a number-theoretic transform; where their sum is zero, the block
occurs again. Each such distance seeds a run, which is then extended both ways.

Blocks with a word that doesn't recur within their window can't match and are
not transformed. A seed inside a known run whose period is no longer than the
block belongs to that run, so long stretches of one word stay cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm import text as tx

MIN_LENGTH = 12
#: 15 * 2**27 + 1, whose roots of unity allow transforms of up to 2**27 values.
PRIME = np.uint64(2013265921)
GENERATOR = 31
#: So many values are transformed at a time.
TRANSFORMED = 1 << 18
HASH_BASES = (1_000_003, 69_069_069)
RUNS_TYPE = "array<struct<start: bigint, length: bigint, period: bigint>>"


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


def _powers(base: int, n: int) -> np.ndarray:
    found = np.ones(1, np.uint64)
    while len(found) < n:
        found = np.concatenate([found, found * np.uint64(pow(base, len(found), int(PRIME))) % PRIME])
    return found[:n]


def _roots(size: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (int(PRIME) - 1) // size, int(PRIME))
    return _powers(pow(root, -1, int(PRIME)) if inverse else root, size // 2)


def _transform(values: np.ndarray) -> np.ndarray:
    """Each row's number-theoretic transform, in bit-reversed order."""
    rows, size = values.shape
    half = size // 2
    while half:
        pairs = values.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1]
        values = np.stack([(a + b) % PRIME, (a + PRIME - b) * _roots(2 * half, False) % PRIME], axis=2)
        half //= 2
    return values.reshape(rows, size)


def _restored(values: np.ndarray) -> np.ndarray:
    """The rows whose transforms these are."""
    rows, size = values.shape
    half = 1
    while half < size:
        pairs = values.reshape(rows, -1, 2, half)
        a, b = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % PRIME
        values = np.stack([(a + b) % PRIME, (a + PRIME - b) % PRIME], axis=2)
        half *= 2
    return values.reshape(rows, size) * np.uint64(pow(size, -1, int(PRIME))) % PRIME


def _matches(ids: np.ndarray, starts: np.ndarray, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again ``2 * block - 1`` to ``4 * block - 2`` words later: their starts and the distances.

    Sums of squares are taken modulo ``PRIME``. No match is missed; a sum that
    is a multiple of it by chance gives a seed that extends to nothing.
    """
    nearest, size = 2 * block - 1, 4 * block
    at, distance, step = [], [], max(1, TRANSFORMED // size)
    for some in (starts[i : i + step] for i in range(0, len(starts), step)):
        window = np.zeros((len(some), size), np.uint64)
        window[:, : 3 * block - 1] = ids[some[:, None] + nearest + np.arange(3 * block - 1)]
        own = np.zeros_like(window)
        own[:, :block] = ids[some[:, None] + np.arange(block)[::-1]]
        products = _restored(_transform(own) * _transform(window) % PRIME)[:, block - 1 : 3 * block - 1]
        sums = np.cumsum(np.pad(window * window % PRIME, ((0, 0), (1, 0))), axis=1)
        squares = sums[:, block : 3 * block] - sums[:, : 2 * block] + (own * own % PRIME).sum(axis=1)[:, None]
        row, shift = np.nonzero((squares + 2 * (PRIME - products)) % PRIME == 0)
        at.append(some[row])
        distance.append(shift + nearest)
    return np.concatenate(at), np.concatenate(distance)


class _Stretches:
    """How far words from two places on agree, by prefix hashes."""

    def __init__(self, ids: np.ndarray):
        self.n = len(ids)
        self.powers = [_powers(base, self.n + 1) for base in HASH_BASES]
        self.sums = [np.concatenate([[0], np.cumsum(ids * p[:-1] % PRIME)]).astype(np.uint64) % PRIME for p in self.powers]

    def _equal(self, a: np.ndarray, distance: np.ndarray, length: int) -> np.ndarray:
        b, same = a + distance, True
        for power, total in zip(self.powers, self.sums, strict=True):
            first, second = total[a + length] + PRIME - total[a], total[b + length] + PRIME - total[b]
            same &= first % PRIME * power[distance] % PRIME == second % PRIME
        return same

    def end(self, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """The end of the words from ``at`` on that equal those ``distance`` later."""
        return at + self._agreeing(at, distance, self.n - distance - at, onwards=True)

    def start(self, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """The start of the words before ``at`` that equal those ``distance`` later."""
        return at - self._agreeing(at, distance, at, onwards=False)

    def _agreeing(self, at: np.ndarray, distance: np.ndarray, most: np.ndarray, onwards: bool) -> np.ndarray:
        """The number of words that agree: steps double while they do, then halve."""
        agreeing, limit = np.zeros_like(at), np.zeros_like(at)

        def step(some: np.ndarray, length: int) -> np.ndarray:
            some = some[agreeing[some] + length <= most[some]]
            begin = at[some] + agreeing[some] if onwards else at[some] - agreeing[some] - length
            some = some[self._equal(begin, distance[some], length)]
            agreeing[some] += length
            return some

        active, length = np.arange(len(at)), 1
        while len(active):
            limit[active] = length
            active = step(active, length)
            length *= 2
        while length > 1:
            length //= 2
            step(np.flatnonzero(limit > length), length)
        return agreeing


def runs_of(ids: np.ndarray, longest: int, min_length: int = MIN_LENGTH) -> Runs:
    """All runs of at least ``min_length`` in a sequence of small integers, by start, then period.

    ``longest`` bounds the length of a run. Different texts may follow one
    another if they have no integer in common.
    """
    n = len(ids)
    order = np.argsort(ids, kind="stable")
    gap = np.full(n, n, np.int64)
    again = ids[order[1:]] == ids[order[:-1]]
    gap[order[:-1][again]] = (order[1:] - order[:-1])[again]
    stretches, found, block = None, [np.zeros((3, 0), np.int64)], 1
    reach = np.zeros(n + 1, np.int64)
    padded = np.concatenate([ids, np.full(4 * longest + 4, n)]).astype(np.uint64)
    while 2 * (2 * block - 1) <= longest and n >= block:
        starts = np.arange(0, n - block + 1, block)
        recurs = np.maximum.reduceat(gap, starts)[: len(starts)] <= 4 * block - 2
        starts = starts[recurs & (reach[starts] < starts + 5 * block - 2)]
        if len(starts):
            at, distance = _matches(padded, starts, block)
            new = (reach[at] < at + distance + block) & (at + distance + block <= n)
            at, distance = at[new], distance[new]
            stretches = stretches or _Stretches(ids.astype(np.uint64))
            start, end = stretches.start(at, distance), stretches.end(at, distance) + distance
            whole = end - start >= 2 * distance
            found.append(np.unique(np.stack([start, end, distance])[:, whole], axis=1))
        block *= 2
        reach[:] = 0
        for start, end, period in found:
            short = period <= block
            np.maximum.at(reach, start[short], end[short])
        reach = np.maximum.accumulate(reach)
    start, end, period = np.concatenate(found, axis=1)
    order = np.lexsort([period, end, start])
    start, end, period = start[order], end[order], period[order]
    # A stretch found with several periods has the smallest, which comes first.
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    kept = np.flatnonzero(smallest & (end - start >= min_length))
    kept = kept[np.lexsort([period[kept], start[kept]])]
    return Runs(start[kept], end[kept], period[kept])


def _in_texts(piece: tx.Texts, min_length: int) -> Iterator[tuple[np.ndarray, str]]:
    """For each text its runs, as rows of start, length and period, and the text without their repetitions."""
    found = tx.words(piece)
    bounds = np.searchsorted(found.text, np.arange(len(piece.begin) + 1))
    keys = tx.mixed(found.key + found.text.astype(np.uint64))
    runs = runs_of(np.unique(keys, return_inverse=True)[1], int(np.diff(bounds).max()), min_length)
    changes = np.zeros(len(keys) + 1, np.int64)
    np.add.at(changes, runs.start + runs.period, 1)
    np.add.at(changes, runs.end, -1)
    kept = np.cumsum(changes) == 0
    of = np.searchsorted(runs.start, bounds)
    ends = np.append(piece.begin[1:], len(piece.data)) - 1
    for i, (first, last) in enumerate(zip(of, of[1:], strict=False)):
        text = piece.data[piece.begin[i] : ends[i]].tobytes().split()
        if first < last:
            text = compress(text, kept[bounds[i] : bounds[i + 1]].tolist())
        own = slice(first, last)
        rows = np.stack([runs.start[own] - bounds[i], runs.end[own] - runs.start[own], runs.period[own]], axis=1)
        yield rows, b" ".join(text).decode()


def _periodic(min_length: int):
    def of(texts: pa.Array) -> pa.Array:
        rows, collapsed = [np.zeros((0, 3), np.int64)], []
        for _, piece in tx.pieces(texts):
            for own, text in _in_texts(piece, min_length):
                rows.append(own)
                collapsed.append(text)
        ends = np.cumsum([len(r) for r in rows])
        runs = pa.StructArray.from_arrays(
            [pa.array(v) for v in np.concatenate(rows).T], names=["start", "length", "period"]
        )
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs), pa.array(collapsed, pa.string())],
            names=["runs", "collapsed"],
        )

    return of


def periodic(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """A struct of a text's ``runs`` and the text ``collapsed`` to the first period of each.

    ``runs`` are ordered by start, then period, and count words from 0.
    ``collapsed`` has its words joined by single spaces. Null counts as an
    empty text: no runs, and an empty string.
    """
    return F.arrow_udf(_periodic(min_length), f"struct<runs: {RUNS_TYPE}, collapsed: string>")(text)


def run_report(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """For each row of ``docs`` its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts, then that with the smaller period.
    Ids may be null or repeated; other columns than ``text`` are not read.
    """
    found = docs.select("doc_id", periodic(F.col("text"), min_length).alias("found"))
    longest = F.array_min(F.transform(
        "found.runs", lambda r: F.struct((-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))
    ))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.withColumn("top", longest).select(
        "doc_id",
        F.size("found.runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"),
        (-F.col("top.less")).alias("length"),
        F.col("top.period").alias("period"),
        F.expr("-1000 * top.less div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("found.runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
