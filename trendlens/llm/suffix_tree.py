"""Scoring texts with a probabilistic suffix tree, beside a smoothed word model.

The tree predicts the next of 32 symbols (letters, space, end, marks and a
rest) from up to four before it. A context stays in the tree if its
predictions diverge enough from those of the context without its first
symbol; predictions are smoothed towards those of that shorter context. A
symbol is scored in the state of the longest context that stayed. A word's
probability is the mean of the tree's and its share of the training words, so
frequent words aren't spelt out at a loss.

The word model needs the count of every word in all training texts. Words that
make up at least a 2**-``TABLE_BITS`` part of the training tokens, so at most
2**``TABLE_BITS`` words, go to the tasks as a table. All other words are
joined to their counts by key, which adds their share of the training words to
both scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import text as tx
from trendlens.llm.staging import received, sent, staged
from trendlens.sources.tables import read_table

SYMBOLS, DEPTH = 32, 4
LETTER, SPACE, END, STOP, COMMA, ACCENT, REST = 0, 26, 27, 28, 29, 30, 31
#: Log-likelihood in nats that a context must add to stay in the tree.
LEAST_GAIN = 8.0
#: Weight of the shorter context in a context's predictions, in symbols seen.
SMOOTHING = 4.0
TABLE_BITS = 21
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1 << 22
END_KEY = 1
WORD, CONTEXT, BYTE = 0, 1, 2


def _symbol_table() -> np.ndarray:
    table = np.full(256, REST, np.int32)
    table[ord("a") : ord("z") + 1] = np.arange(26)
    table[[ord("."), ord(","), 0xC3]] = STOP, COMMA, ACCENT
    return table


def _symbols(piece: tx.Texts, found: tx.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text as words with one space between them and an end: symbols, context codes, bytes and texts."""
    inside = np.zeros(len(piece.data) + 1, np.int8)
    inside[found.start], inside[found.end] = 1, -1
    kept = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    symbols = _symbol_table()[piece.data]
    symbols[found.end] = SPACE
    kept[found.end] = True
    last = np.flatnonzero(np.diff(found.text, append=-1))
    symbols[found.end[last]] = END
    wordless = np.setdiff1d(np.arange(len(piece.begin)), found.text)
    only = np.append(piece.begin[1:], len(piece.data))[wordless] - 1
    symbols[only], kept[only] = END, True
    at = np.flatnonzero(kept)
    symbols, text = symbols[at], np.searchsorted(piece.begin, at, "right") - 1
    place = np.arange(len(at)) - np.searchsorted(text, np.arange(len(piece.begin)))[text]
    context = np.zeros(len(at), np.int32)
    for back in range(DEPTH, 0, -1):
        before = np.full(len(at), END, np.int32)
        before[back:] = symbols[:-back]
        context = context * SYMBOLS + np.where(place >= back, before, END)
    return symbols, context, piece.data[at], text


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[int, list] = {WORD: [], CONTEXT: [], BYTE: []}

    def totals() -> Iterator[pa.RecordBatch]:
        for kind, parts in held.items():
            if parts:
                keys, which = np.unique(np.concatenate([k for k, _ in parts]), return_inverse=True)
                counts = np.bincount(which, weights=np.concatenate([n for _, n in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(keys), kind), pa.int32()), pa.array(keys), pa.array(counts)], names=["kind", "key", "n"]
                )
                parts.clear()

    for batch in batches:
        for _, piece in tx.pieces(batch.column(0), tx.LOWER):
            found = tx.words(piece)
            symbols, context, data, _ = _symbols(piece, found)
            for kind, keys in (
                (WORD, np.append(found.key, np.full(len(piece.begin), END_KEY, np.uint64)).view(np.int64)),
                (CONTEXT, context.astype(np.int64) * SYMBOLS + symbols),
                (BYTE, data[symbols == REST].astype(np.int64)),
            ):
                held[kind].append(np.unique(keys, return_counts=True))
        if sum(len(k) for parts in held.values() for k, _ in parts) > HELD_COUNTS:
            yield from totals()
    yield from totals()


def counts(texts: DataFrame) -> DataFrame:
    """``kind, key, n``: how often each word, each context with its next symbol, and each rare byte occurs."""
    return texts.select("text").mapInArrow(_counted, "kind int, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n")
    )


class SuffixTree:
    def __init__(self, codes: np.ndarray, n: np.ndarray, rare_bytes: dict[int, int]) -> None:
        """``codes``: contexts of ``DEPTH`` symbols with the next one, ascending, seen ``n`` times each."""
        self.state = np.zeros(1, np.int32)
        total = np.bincount(codes % SYMBOLS, weights=n, minlength=SYMBOLS)
        rows = [(total[None] + 0.5) / (total.sum() + 0.5 * SYMBOLS)]
        size = 1
        for depth in range(1, DEPTH + 1):
            state = np.tile(self.state, SYMBOLS)  # a context begins where the one without its first symbol is
            known, parents = np.concatenate(rows), self.state
            width = SYMBOLS ** (depth + 1)
            shorter = codes % width
            for symbol in range(SYMBOLS):  # a slice at a time, so that the deepest level needs little memory
                own = shorter // (width // SYMBOLS) == symbol
                seen = np.bincount(
                    shorter[own] % (width // SYMBOLS), weights=n[own], minlength=width // SYMBOLS
                ).reshape(-1, SYMBOLS)
                some = np.flatnonzero(seen.sum(axis=1) > LEAST_GAIN / np.log(SYMBOLS) / 4)
                seen, above = seen[some], known[parents[some]]
                share = seen / seen.sum(axis=1, keepdims=True)
                gain = (seen * np.log(np.where(seen > 0, share, 1) / above)).sum(axis=1)
                stays = gain >= LEAST_GAIN
                seen, above, some = seen[stays], above[stays], some[stays]
                rows.append((seen + SMOOTHING * above) / (seen.sum(axis=1, keepdims=True) + SMOOTHING))
                state[symbol * len(parents) + some] = size + np.arange(len(some))
                size += len(some)
            self.state = state
        self.log = np.log10(np.concatenate(rows)).astype(np.float32)
        rare = np.array([rare_bytes.get(b, 0) + 1.0 for b in range(256)])
        self.rare = np.log10(rare / rare.sum())

    def score(self, symbols: np.ndarray, context: np.ndarray, data: np.ndarray) -> np.ndarray:
        """The log10 probability of each symbol, for the rest also that of the byte."""
        return self.log[self.state[context], symbols] + np.where(symbols == REST, self.rare[data], 0.0)


class Model:
    """The tree, the table of frequent words, and the training totals."""

    def __init__(self, counted: DataFrame) -> None:
        """``counted``: a written table from ``counts``."""
        words = counted.where(F.col("kind") == WORD)
        row = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
        self.tokens, self.different = int(row[0]), int(row[1])
        self.least = -(-self.tokens >> TABLE_BITS)
        table = words.where(F.col("n") >= self.least).select("key", "n").toArrow()
        keys, n = (table.column(c).to_numpy() for c in ("key", "n"))
        order = np.argsort(keys)
        self.keys, self.n = keys[order], n[order]
        texts = words.where(F.col("key") == END_KEY).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        self.ending = texts / max(1, self.tokens - texts, texts)
        contexts = counted.where(F.col("kind") == CONTEXT).select("key", "n").toArrow()  # at most SYMBOLS ** 5 rows
        codes, seen = (contexts.column(c).to_numpy() for c in ("key", "n"))
        rare = {r.key: r.n for r in counted.where(F.col("kind") == BYTE).collect()}
        self.tree = SuffixTree(codes, seen, rare)


def _scorer(shared: Any):
    def score(texts: pa.Array) -> pa.Array:
        model: Model = received(shared)
        tokens, known, logs, scores = [], [], [], []
        rare_keys, leads, sizes = [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(1, np.int64)]
        for _, piece in tx.pieces(texts, tx.LOWER):
            found, n = tx.words(piece), len(piece.begin)
            symbols, context, data, text = _symbols(piece, found)
            keys = np.append(found.key, np.full(n, END_KEY, np.uint64)).view(np.int64)
            owner = np.append(found.text, np.arange(n))
            if len(model.keys):
                at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
                frequent = model.keys[at] == keys
                times = np.where(frequent, model.n[at], 0)
            else:
                frequent = times = np.zeros(len(keys), np.int64)
            steps = np.flatnonzero((symbols == SPACE) | (symbols == END))
            begins = np.append(0, steps[:-1] + 1)
            spelt = np.add.reduceat(model.tree.score(symbols, context, data).astype(float), begins) * np.log(10)
            share, worded = np.zeros(len(steps)), steps > begins
            share[worded] = times[: len(found.key)] / max(1, model.tokens)
            follows = np.where(symbols[steps] == END, model.ending, 1 - model.ending)
            with np.errstate(divide="ignore"):
                mean = np.logaddexp(np.log(share * follows), spelt) - np.log(2)
                lead = np.append((np.log(follows) - spelt)[worded], np.full(n, -np.inf))  # an end isn't a word
            scores.append(np.bincount(text[steps], weights=mean / np.log(10), minlength=n))
            tokens.append(np.bincount(owner, minlength=n))
            known.append(np.bincount(owner, weights=frequent, minlength=n).astype(np.int64))
            logs.append(np.bincount(owner, weights=np.log10(times + 1.0), minlength=n))
            rest = np.flatnonzero(frequent == 0) if model.least > 1 else np.zeros(0, np.int64)
            rest = rest[np.argsort(owner[rest], kind="stable")]
            ends = np.searchsorted(owner[rest], np.arange(n + 1))
            rare_keys.append(keys[rest])
            leads.append(lead[rest])
            sizes.append(np.diff(ends))
        whole = (np.concatenate(v) if v else np.zeros(0) for v in (tokens, known, logs, scores))
        kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
        others = pa.ListArray.from_arrays(
            pa.array(np.cumsum(np.concatenate(sizes)), pa.int32()),
            pa.StructArray.from_arrays([pa.array(np.concatenate(v)) for v in (rare_keys, leads)], names=["key", "lead"]),
        )
        return pa.StructArray.from_arrays(
            [*(pa.array(v, kind) for v, kind in zip(whole, kinds, strict=True)), others],
            names=["n_tokens", "n_known", "logs", "score", "others"],
        )

    return score


def scored(docs: DataFrame, learns: Column) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score``, learning from rows where ``learns`` is true.

    ``base_score`` is the text's log10 probability under single words with one
    added to each count, ``score`` that under the suffix tree. A null text is
    empty and has just its end. Ids may be null or repeated.
    """
    counted = staged(counts(docs.where(learns)), "training-counts")
    model = Model(counted)
    if not model.tokens:
        model.least = 1
    measured = F.arrow_udf(
        _scorer(sent(docs.sparkSession, model)),
        "struct<n_tokens: bigint, n_known: bigint, logs: double, score: double, others: array<struct<key: bigint, lead: double>>>",
    )(F.col("text"))
    marked = staged(
        docs.select("doc_id", measured.alias("m")).select("doc_id", "m.*", F.monotonically_increasing_id().alias("position")),
        "scored-documents",
    )
    words = counted.where((F.col("kind") == WORD) & (F.col("n") < model.least)).select("key", "n")
    # By how much, in nats, a word's share of the training words exceeds the probability of its spelling.
    ahead = F.log(F.col("n") / F.lit(float(max(1, model.tokens)))) + F.col("lead")
    raised = F.greatest(ahead, F.lit(0.0)) + F.log1p(F.exp(-F.abs(ahead)))
    others = marked.select("position", F.inline("others")).join(words, "key").groupBy("position").agg(
        F.count(F.lit(1)).alias("more_known"), F.sum(F.log10(F.col("n") + 1.0)).alias("more_logs"),
        (F.sum(raised) / float(np.log(10))).alias("more_score"),
    )
    total = float(np.log10(model.tokens + model.different + 1))
    return marked.drop("others").join(others, "position", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("more_logs", F.lit(0.0)) - F.col("n_tokens") * total).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"),
    )


def document_scores_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability under models of six sevenths of all documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    found = scored(docs, ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), *found.columns[1:])
