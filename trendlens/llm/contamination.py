"""Benchmark passages inside documents, found by comparing each item with windows as long as it.

Texts are compared by lower-case words without punctuation. An item and a
window of as many words match when their five-word shingles, each weighted by
how often it occurs, have a weighted Jaccard similarity of at least
``LEAST_SIMILARITY``.

Every window and item has a SimHash fingerprint of 64 bits. An index keeps the
items' fingerprints in one more block than ``MOST_BITS``, so two fingerprints
that differ in no more bits agree in a block, and each item within that radius
of a window is found. Their exact similarity then decides. The bits of two
texts as similar as ``LEAST_SIMILARITY`` differ with a chance of 0.15 each, so
about one such pair in 300,000 lies outside the radius.

Windows too few of whose shingles occur in any item of their length can't match
and get no fingerprint, which spares nearly all text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import text as tx
from trendlens.llm.staging import received, sent
from trendlens.sources.tables import read_table

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
#: Differing bits up to which fingerprints are sure to be found.
MOST_BITS = 24
#: Where each of the fingerprint's blocks begins, and its end.
BLOCKS = np.linspace(0, 64, MOST_BITS + 2).astype(np.uint64)
#: Text of the items that are compared in one pass over the documents.
ITEM_BYTES = 8 << 20
#: Shingles whose bits are counted at once.
BITS_OF = 1 << 16

MATCHES = "array<struct<item_id: bigint, similarity: double, first_word: bigint, n_words: bigint>>"


def _ranges(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` to below its ``high``, and which range each is from."""
    n = high - low
    of = np.repeat(np.arange(len(n)), n)
    return np.arange(len(of)) - (np.cumsum(n) - n - low)[of], of


def fingerprints(shingles: np.ndarray, first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """For each run of ``n`` shingles from ``first`` on, the bits that over half of them have."""
    found = np.zeros(len(first), np.uint64)
    ends = np.cumsum(n)
    at = 0
    while at < len(first):
        upto = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + BITS_OF, "right")))
        places, _ = _ranges(first[at:upto], first[at:upto] + n[at:upto])
        bits = np.unpackbits(shingles[places].view(np.uint8).reshape(-1, 8), axis=1)
        set_bits = np.add.reduceat(bits, np.cumsum(n[at:upto]) - n[at:upto], axis=0, dtype=np.int32)
        found[at:upto] = np.packbits(2 * set_bits > n[at:upto, None], axis=1).view(np.uint64).ravel()
        at = upto
    return found


def _block_keys(prints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A row for each block of the fingerprints: keys that equal sizes and equal bits in that block share."""
    rows = []
    for i, (begin, end) in enumerate(zip(BLOCKS[:-1], BLOCKS[1:], strict=True)):
        bits = (prints >> begin) & ((np.uint64(1) << (end - begin)) - np.uint64(1))
        rows.append(((sizes.astype(np.uint64) * np.uint64(len(BLOCKS)) + np.uint64(i)) << np.uint64(8)) | bits)
    return np.array(rows)


class ItemIndex:
    """Some items' shingles and fingerprints, the latter to be found by any of their blocks."""

    def __init__(self, ids: list[int | None], texts: list[str]) -> None:
        self.ids = ids
        self.sizes, shingles = np.zeros(len(texts), np.int64), []
        for first, piece in tx.pieces(pc.utf8_lower(pa.array(texts, pa.string())), tx.PLAIN):
            found = tx.words(piece)
            ends = np.searchsorted(found.text, np.arange(len(piece.begin) + 1))
            self.sizes[first : first + len(piece.begin)] = np.diff(ends)
            for begin, end in zip(ends[:-1], ends[1:], strict=True):
                words = tx.Words(*(part[begin:end] for part in found))
                shingles.append(tx.shingle_keys(words, min(SHINGLE_WORDS, max(1, len(words.key)))))
        self.shingles = [np.unique(s, return_counts=True) for s in shingles]
        n = np.array([len(s) for s in shingles], np.int64)
        everything = np.concatenate([*shingles, np.zeros(0, np.uint64)])
        worded = np.flatnonzero(self.sizes)
        self.prints = np.zeros(len(texts), np.uint64)
        self.prints[worded] = fingerprints(everything, (np.cumsum(n) - n)[worded], n[worded])
        blocks = _block_keys(self.prints[worded], self.sizes[worded])
        order = np.argsort(blocks, axis=None, kind="stable")
        self.block_keys, self.block_items = blocks.ravel()[order], np.tile(worded, len(blocks))[order]
        # Each different shingle with the sizes of the items that have it.
        pairs = np.unique(np.array([everything, np.repeat(self.sizes, n).astype(np.uint64)]), axis=1)
        self.keys, self.key_sizes = pairs[0], pairs[1].astype(np.int64)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.keys & np.uint64(0xFFFFF)] = True

    def near(self, prints: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each fingerprint's number with each item of its size that differs in at most ``MOST_BITS`` bits."""
        for at in range(0, len(prints), 256):
            some = prints[at : at + 256]
            keys = _block_keys(some, sizes[at : at + 256]).ravel()
            places, of = _ranges(
                np.searchsorted(self.block_keys, keys), np.searchsorted(self.block_keys, keys, "right")
            )
            pairs = np.unique((of % len(some)) * len(self.ids) + self.block_items[places])
            which, items = np.divmod(pairs, max(1, len(self.ids)))
            close = np.bitwise_count(some[which] ^ self.prints[items]) <= MOST_BITS
            yield from zip((at + which[close]).tolist(), items[close].tolist(), strict=True)

    def similarity(self, item: int, shingles: np.ndarray) -> float:
        keys, counts = self.shingles[item]
        at = np.minimum(np.searchsorted(keys, shingles), len(keys) - 1)
        shared = np.bincount(at[keys[at] == shingles], minlength=len(keys))
        common = np.minimum(shared, counts).sum()
        return float(common / (len(shingles) + counts.sum() - common))


def _windows(
    index: ItemIndex, shingles: np.ndarray, length: int, text: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, number of words and item size of each window with enough shingles of items of that size.

    A text shorter than the item is one window.
    """
    hits = np.flatnonzero(index.maybe[shingles & np.uint64(0xFFFFF)])
    hits = hits[text[hits] == text[hits + length - 1]]
    at, of = _ranges(np.searchsorted(index.keys, shingles[hits]), np.searchsorted(index.keys, shingles[hits], "right"))
    sizes, places = index.key_sizes[at], hits[of]
    fits = np.minimum(sizes, SHINGLE_WORDS) == length
    sizes, places = sizes[fits], places[fits]
    order = np.lexsort((places, sizes, text[places]))
    sizes, places = sizes[order], places[order]
    texts = text[places]
    words = np.minimum(sizes, ends[texts + 1] - ends[texts])
    both = words + sizes - 2 * (length - 1)  # shingles of a window and of an item
    needed = np.ceil(both * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) - 1e-6).astype(np.int64)
    last = np.arange(len(places)) + needed - 1
    inside = last < len(places)
    last = np.where(inside, last, 0)
    dense = inside & (texts[last] == texts) & (sizes[last] == sizes) & (places[last] - places <= words - length)
    # The windows in which this is the first such shingle, and that reach the last one needed.
    same = np.zeros(len(places), bool)
    same[1:] = (texts[1:] == texts[:-1]) & (sizes[1:] == sizes[:-1])
    before = np.where(same, np.roll(places, 1) + 1, 0)
    begin = np.maximum(np.maximum(ends[texts], places[last] - words + length), before)[dense]
    end = np.minimum(ends[texts + 1] - words, places)[dense] + 1
    first, of = _ranges(begin, np.maximum(begin, end))
    return first, words[dense][of], sizes[dense][of]


def _matches(index: ItemIndex, found: tx.Words, n_texts: int) -> Iterator[tuple[int, int, float, int, int]]:
    """The best window for each text and item that match: text, item, similarity, first word, number of words."""
    ends = np.searchsorted(found.text, np.arange(n_texts + 1))
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for length in np.unique(np.minimum(index.sizes[index.sizes > 0], SHINGLE_WORDS)).tolist():
        shingles = tx.shingle_keys(found, length)
        first, words, sizes = _windows(index, shingles, length, found.text, ends)
        n = words - length + 1
        for window, item in index.near(fingerprints(shingles, first, n), sizes):
            begin = int(first[window])
            alike = index.similarity(item, shingles[begin : begin + int(n[window])])
            text = int(found.text[begin])
            if alike >= LEAST_SIMILARITY and (alike, -begin) > best.get((text, item), (0.0, 0, 0))[:2]:
                best[text, item] = alike, -begin, int(words[window])
    for (text, item), (alike, at, length) in sorted(best.items()):
        yield text, item, alike, -at - int(ends[text]), length


def _matcher(shared):
    def find(texts: pa.Array) -> pa.Array:
        index: ItemIndex = received(shared)
        rows: list[list[dict]] = [[] for _ in range(len(texts))]
        for first, piece in tx.pieces(pc.utf8_lower(texts), tx.PLAIN):
            for text, item, *match in _matches(index, tx.words(piece), len(piece.begin)):
                values = (index.ids[item], *match)
                rows[first + text].append(dict(zip(("item_id", "similarity", "first_word", "n_words"), values, strict=True)))
        kind = pa.struct([("item_id", pa.int64()), ("similarity", pa.float64()), ("first_word", pa.int64()), ("n_words", pa.int64())])
        return pa.array(rows, pa.list_(kind))

    return find


def _finders(items: DataFrame) -> Iterator[Column]:
    """For each block of items, the matches of a document's text with them."""
    spark = items.sparkSession
    known = items.where(F.col("text").isNotNull()).select(F.col("item_id").cast("long"), "text").distinct()
    size = known.agg(F.sum(F.octet_length("text"))).first()[0]
    blocks = -(-(size or 0) // ITEM_BYTES)
    for block in range(blocks):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r.item_id is None, r.item_id, r.text))
        shared = sent(spark, ItemIndex([r.item_id for r in rows], [r.text for r in rows]))
        yield F.arrow_udf(_matcher(shared), MATCHES)(F.col("text"))


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word, n_words`` for each document and item that match.

    The window given is the most similar one, the first of several, counted in
    words from 0. Null and empty texts match nothing; a text or item of fewer
    than five words is one shingle; ids may be null or repeated.
    """
    found = docs.sparkSession.createDataFrame(
        [], f"doc_id {dict(docs.dtypes)['doc_id']}, item_id long, similarity double, first_word long, n_words long"
    )
    for matches in _finders(items):
        found = found.unionByName(docs.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*"))
    return found


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no item, with their columns as they were."""
    for matches in _finders(items):
        docs = docs.where(F.size(matches) == 0)
    return docs


def benchmark_matches_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item, the similarity and the place."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
