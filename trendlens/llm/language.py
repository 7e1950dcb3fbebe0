"""Language of a document from a bidirectional gated recurrent network over bytes.

The network reads each word forwards and backwards and gives every byte
position a probability for each language; a document's probabilities are the
mean over all its positions. As the state starts anew with each word, a word
is read once for each few megabytes of text, however often it occurs there.
"""

from __future__ import annotations

from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm import text as tx
from trendlens.llm.staging import received, sent
from trendlens.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 12
#: Longer words are read in parts of so many bytes.
WORD_BYTES = 16
#: The sample to learn from: documents of each language, and words taken from them.
SAMPLE_DOCUMENTS = 60
SAMPLE_WORDS = 30_000
STEPS, BATCH, RATE = 500, 512, 0.02
#: Letters and all bytes beyond ASCII; other characters separate words.
LETTERS = bytes(32 if b < 128 and not chr(b).isalpha() else tx.LOWER[b] for b in range(256))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _read(p: dict[str, np.ndarray], side: str, rows: np.ndarray, trace: list | None = None) -> np.ndarray:
    """The states after each byte of words of equal length, read in one direction."""
    n, length = rows.shape
    state, states = np.zeros((n, HIDDEN), np.float32), np.empty((length, n, HIDDEN), np.float32)
    for t in range(length) if side == "f" else reversed(range(length)):
        given, own = p["in_" + side][rows[:, t]], state @ p["own_" + side]
        gates = _sigmoid(given[:, : 2 * HIDDEN] + own[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN :] + reset * own[:, 2 * HIDDEN :])
        if trace is not None:
            trace.append((t, state, keep, reset, new, own[:, 2 * HIDDEN :]))
        state = keep * state + (1 - keep) * new
        states[t] = state
    return states


def _unread(p: dict, grads: dict, side: str, rows: np.ndarray, trace: list, by_state: np.ndarray) -> None:
    """Backpropagation through time of ``_read``."""
    carried = np.zeros_like(by_state[0])
    for t, state, keep, reset, new, own_new in reversed(trace):
        total = carried + by_state[t]
        d_keep = total * (state - new) * keep * (1 - keep)
        d_new = total * (1 - keep) * (1 - new * new)
        d_reset = d_new * own_new * reset * (1 - reset)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        grads["own_" + side] += state.T @ d_own
        np.add.at(grads["in_" + side], rows[:, t], np.concatenate([d_keep, d_reset, d_new], axis=1))
        carried = total * keep + d_own @ p["own_" + side].T


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(words: list[tuple[bytes, int]], n_languages: int, seed: int = 7) -> dict[str, np.ndarray]:
    """Fit the network to words with the number of their language, by Adam on batches of equal length."""
    rng = np.random.default_rng(seed)
    p = {f"in_{s}": rng.normal(0, 0.3, (256, 3 * HIDDEN)) for s in "fb"}
    p |= {f"own_{s}": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN)) for s in "fb"}
    p |= {"out": rng.normal(0, 0.3, (2 * HIDDEN, n_languages)), "bias": np.zeros(n_languages)}
    p = {k: v.astype(np.float32) for k, v in p.items()}
    by_length: dict[int, list] = {}
    for word, language in words:
        by_length.setdefault(min(len(word), WORD_BYTES), []).append((word[:WORD_BYTES], language))
    groups = [
        (np.frombuffer(b"".join(w for w, _ in g), np.uint8).reshape(-1, n), np.array([k for _, k in g]))
        for n, g in sorted(by_length.items())
    ]
    chance = np.array([rows.size for rows, _ in groups], float)
    first, second = ({k: np.zeros_like(v) for k, v in p.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        rows, languages = groups[rng.choice(len(groups), p=chance / chance.sum())]
        some = rng.integers(0, len(rows), BATCH)
        rows, languages, traces = rows[some], languages[some], {"f": [], "b": []}
        states = np.concatenate([_read(p, s, rows, traces[s]) for s in "fb"], axis=2)
        error = _softmax(states @ p["out"] + p["bias"])
        error[:, np.arange(BATCH), languages] -= 1
        error /= error.shape[0] * BATCH
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        grads["out"], grads["bias"] = np.einsum("tnh,tnl->hl", states, error), error.sum(axis=(0, 1))
        by_state = error @ p["out"].T
        _unread(p, grads, "f", rows, traces["f"], by_state[..., :HIDDEN])
        _unread(p, grads, "b", rows, traces["b"], by_state[..., HIDDEN:])
        for k, g in grads.items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            rate = RATE * (1 - step / (STEPS + 1)) / (1 - 0.9**step)
            p[k] -= rate * first[k] / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)
    return p


def _summed(p: dict[str, np.ndarray], data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each word, the sum over its positions of the languages' probabilities."""
    parts = -(-(end - start) // WORD_BYTES)
    word = np.repeat(np.arange(len(start)), parts)
    begin = start[word] + WORD_BYTES * (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts))
    lengths = np.minimum(end[word] - begin, WORD_BYTES)
    sums = np.zeros((len(word), len(p["bias"])), np.float32)
    for length in np.unique(lengths).tolist():
        for own in np.array_split(own := np.flatnonzero(lengths == length), len(own) // 8192 + 1):
            rows = data[begin[own][:, None] + np.arange(length)]
            states = np.concatenate([_read(p, s, rows) for s in "fb"], axis=2)
            sums[own] = _softmax(states @ p["out"] + p["bias"]).sum(axis=0)
    return np.add.reduceat(sums, np.cumsum(parts) - parts) if len(word) else sums


def _predictor(shared: Any):
    def predict(texts: pa.Array) -> pa.Array:
        languages, p = received(shared)
        names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for first, piece in tx.pieces(texts, LETTERS) if p else ():
            found = tx.words(piece)
            if not len(found.key):
                continue
            _, at, which = np.unique(found.key, return_index=True, return_inverse=True)
            sums = _summed(p, piece.data, found.start[at], found.end[at])
            length = (found.end - found.start).astype(float)
            totals = np.stack([
                np.bincount(found.text, weights=sums[which, k], minlength=len(piece.begin)) for k in range(len(languages))
            ])
            positions = np.bincount(found.text, weights=length, minlength=len(piece.begin))
            ascii_letters = tx.per_text((piece.data < 128) & (piece.data != 32), piece)
            for i in np.flatnonzero(positions).tolist():
                if ascii_letters[i] or any(map(str.isalpha, texts[first + i].as_py())):
                    best = int(totals[:, i].argmax())
                    names[first + i] = languages[best]
                    scores[first + i] = min(1.0, totals[best, i] / positions[i])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], names=["lang", "score"])

    return predict


def predictor(labelled: DataFrame) -> Column:
    """Learn from ``doc_id, text, lang`` and return a function of a column ``text``: a struct of ``lang`` and ``score``.

    The network is fitted to ``SAMPLE_WORDS`` words of ``SAMPLE_DOCUMENTS``
    documents of each language, picked by a hash of their ids; rows without a
    text, language or id aren't learned from. A text that is null or has no
    letter gets ``UNKNOWN`` and 0, as does every text if there was nothing to
    learn from.
    """
    known = labelled.where("text is not null and lang is not null and doc_id is not null")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= SAMPLE_DOCUMENTS)
    rows = known.join(F.broadcast(picked.select("doc_id").distinct()), "doc_id", "left_semi").select("lang", "text").collect()
    languages, rng, words = sorted({r.lang for r in rows}), np.random.default_rng(3), []
    for k, language in enumerate(languages):
        texts = sorted(r.text for r in rows if r.lang == language)
        own = b" ".join(t.encode().translate(LETTERS) for t in texts).split()
        words += [(own[i], k) for i in rng.integers(0, len(own), SAMPLE_WORDS)] if own else []
    model = train(words, len(languages)) if words else None
    return F.arrow_udf(_predictor(sent(labelled.sparkSession, (languages, model))), "struct<lang: string, score: double>")(
        F.col("text")
    )


def document_languages_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    found = predictor(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )
