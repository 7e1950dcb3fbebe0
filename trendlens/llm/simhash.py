"""Near-duplicate documents by SimHash, with candidates from the pigeonring principle.

A fingerprint has 64 bits in a ring of segments. If two fingerprints differ in
at most ``d`` bits, some segment starts a chain whose first ``l`` segments
differ in at most ``l * d / m`` bits together, for every ``l`` up to the number
of segments ``m``. With ``d = 2`` and ``m = 7`` the first three segments of
that chain, 27 or more bits, must be equal, which gives the join key; the
longer chains prune candidates before the full distance is taken.

Documents with equal fingerprints are one node throughout, so thousands of
copies cost one row. A key that very many different fingerprints share is not
compared pair by pair: two of its members within two bits have a common
neighbour one bit from both, so members are grouped by those neighbours, which
takes a number of rows in proportion to the members.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import text as tx
from trendlens.llm.staging import staged
from trendlens.operators.graph import connected_components
from trendlens.operators.hubs import join_per_key
from trendlens.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
SEGMENTS = 7
#: Up to so many different fingerprints under one key are compared in pairs.
PAIRED_MEMBERS = 64


def _hashes(text: bytes, size: int) -> np.ndarray:
    found = text.translate(tx.LOWER).split()
    if not found:
        return np.zeros(0, np.uint64)
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[min(size, len(found)) - 1 :] - 1
    one = xxhash.xxh64_intdigest
    return np.array(
        [one(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), last.tolist(), strict=False)], np.uint64
    )


def _majority(hashes: np.ndarray) -> int:
    """The bits set in over half the hashes, counted in eight byte-wide lanes at a time."""
    padded = np.zeros(-(-max(1, len(hashes)) // 255) * 255, np.uint64)
    padded[: len(hashes)] = hashes
    blocks, lanes, bits = padded.reshape(-1, 255), np.uint64(0x0101010101010101), 0
    for shift in range(8):
        sums = ((blocks >> np.uint64(shift)) & lanes).sum(axis=1, dtype=np.uint64)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for lane in np.flatnonzero(2 * counts > len(hashes)).tolist():
            bits |= 1 << (8 * lane + shift)
    return bits


def _fingerprints(size: int):
    def of(texts: pa.Array) -> pa.Array:
        found = [_majority(_hashes(t or b"", size)) for t in texts.cast(pa.large_binary()).to_pylist()]
        return pa.array(np.array(found, np.uint64).view(np.int64))

    return of


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The SimHash of a text as a 64-bit integer; zero for a text without words and for null."""
    return F.arrow_udf(_fingerprints(shingle_words), "bigint")(text)


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _chain(start: int, length: int) -> int:
    """The mask of ``length`` successive segments of the ring, as a signed 64-bit integer."""
    edges = [64 * i // SEGMENTS for i in range(SEGMENTS + 1)]
    own = [(start + i) % SEGMENTS for i in range(length)]
    return _signed(sum((1 << edges[i + 1]) - (1 << edges[i]) for i in own))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links ``src, dst`` that join the same groups as all pairs within ``MAX_BITS``.

    ``fingerprints`` has one row for each different ``fp``.
    """
    equal = max(n for n in range(1, SEGMENTS) if n * MAX_BITS < SEGMENTS)
    keyed = staged(
        fingerprints.select(
            "fp",
            F.explode(F.array(*(
                F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(_chain(i, equal))).alias("key"))
                for i in range(SEGMENTS)
            ))).alias("k"),
        ).select("fp", "k.*"),
        "fingerprint-keys",
    )
    shared = keyed.groupBy("start", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = keyed.join(shared, ["start", "key"])
    few, many = (members.where(c) for c in (F.col("members") <= PAIRED_MEMBERS, F.col("members") > PAIRED_MEMBERS))
    return _near_pairs(few, equal).unionByName(_linked_by_neighbours(many, equal)).distinct()


def _near_pairs(members: DataFrame, equal: int) -> DataFrame:
    """Pairs under one key whose longer chains, and then whole fingerprints, are within budget."""
    pairs = members.select("start", "key", F.col("fp").alias("src")).join(
        members.select("start", "key", F.col("fp").alias("dst")), ["start", "key"]
    ).where("src < dst")
    differing = F.col("src").bitwiseXOR(F.col("dst"))
    within = F.lit(False)
    for i in range(SEGMENTS):
        chain = F.col("start") == i
        for length in range(equal + 1, SEGMENTS):
            chain &= F.bit_count(differing.bitwiseAND(F.lit(_chain(i, length)))) <= length * MAX_BITS // SEGMENTS
        within |= chain
    return pairs.where(within).where(F.bit_count(differing) <= MAX_BITS).select("src", "dst")


def _linked_by_neighbours(members: DataFrame, equal: int) -> DataFrame:
    """Links each member to the least one that shares a neighbour at most one bit from both."""
    free = F.lit(0).cast("long")
    for i in range(SEGMENTS):
        free = F.when(F.col("start") == i, F.lit(_signed(~_chain(i, equal) & (2**64 - 1)))).otherwise(free)
    flips = F.array(*(F.lit(_signed(1 << b)) for b in range(64)))
    around = members.select(
        "start", "fp", F.explode(F.concat(
            F.array(F.lit(0).cast("long")), F.filter(flips, lambda flip: flip.bitwiseAND(free) != 0)
        )).alias("flip"),
    ).select("start", "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("between"))
    least = around.groupBy("start", "between").agg(F.min("fp").alias("src"))
    return around.join(least, ["start", "between"]).where("src < fp").select("src", F.col("fp").alias("dst"))


def _grouped(marked: DataFrame) -> DataFrame:
    """For each fingerprint in ``doc_id, position, fp``, the first row of its group: that with the least id, null last."""
    head = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", "position")).alias("head")
    nodes = staged(marked.groupBy("fp").agg(head), "fingerprint-nodes")
    links = staged(linked_fingerprints(nodes.select("fp")), "fingerprint-links")
    ends = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    labels = connected_components(ends, links).withColumnRenamed("node", "fp")
    labelled = staged(
        nodes.join(labels, "fp", "left").withColumn("label", F.coalesce("label", "fp")), "labelled-fingerprints"
    )
    heads = labelled.groupBy("label").agg(F.min("head").alias("head"))
    return join_per_key(labelled.drop("head"), heads, "label").select("fp", "head")


def duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp, component_id`` for each row of ``docs``.

    ``component_id`` is the least id that can be reached over links of at most
    ``MAX_BITS`` differing bits. Null texts count as empty; all empty texts
    have fingerprint zero and so form a group. Ids may be repeated or null; a
    group without any id has a null ``component_id``.
    """
    marked = staged(
        docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fp"))
        .withColumn("position", F.monotonically_increasing_id()),
        "fingerprints",
    )
    return marked.join(_grouped(marked), "fp").select("doc_id", "fp", F.col("head.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row of ``docs`` for each group of near-duplicates, that with the least id, with its columns as they were.

    Of repeated rows one stays. Rows without an id give way to those with one.
    """
    marked = staged(
        docs.select(F.struct("*").alias("row"), fingerprint(F.col("text"), shingle_words).alias("fp"))
        .withColumn("position", F.monotonically_increasing_id()),
        "fingerprinted-documents",
    )
    heads = _grouped(marked.select("row.doc_id", "position", "fp")).select("head.position").distinct()
    return marked.join(heads, "position", "left_semi").select("row.*")


def near_duplicate_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of documents linked by at most two differing bits."""
    found = duplicate_groups(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
