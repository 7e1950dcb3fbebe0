"""The trie of conversations' turns: what conversations share from their first turn on.

A node stands for a distinct sequence of first turns; its members are the
conversations that begin with it. Serving or training on a trie reads each
shared prefix once, so the report says what every node would save.

A node's key is the exclusive or of hashes of its turns with their positions,
twice 64 bits, so a turn's own key and its parent's come from one running sum,
which splits over pieces of a long conversation.

Totals over subtrees go by bands of ``BAND`` levels. A node adds to its
ancestors within its band only, at most ``BAND`` of them. The tops of the bands
then form a trie of their own with ``BAND`` times fewer levels, which is
summed the same way, and their finished totals go once to the band above. A
trie of depth ``d`` takes about ``log(d) / log(BAND)`` such rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.staging import staged

BAND = 16
#: Conversations are numbered and summed in pieces of so many turn numbers.
PIECE_TURNS = 256
#: Ids of conversations that end at a node are joined in pieces of so many ids.
PIECE_IDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def _before(total: Column) -> Column:
    """Over pieces of a conversation, the total of the pieces before each."""
    order = Window.partitionBy("conv_id").orderBy(F.col("piece").asc_nulls_first())
    return total.over(order.rowsBetween(Window.unboundedPreceding, -1))


def _same_piece(a: str, b: str) -> Column:
    return (F.col(f"{a}.conv_id") == F.col(f"{b}.conv_id")) & F.col(f"{a}.piece").eqNullSafe(F.col(f"{b}.piece"))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, piece, depth, role, text, last`` with turns counted from 1 by turn number (null first), role and text."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", F.floor(F.col("turn") / PIECE_TURNS).alias("piece"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
    )
    sizes = rows.groupBy("conv_id", "piece").agg(F.count(F.lit(1)).alias("n"))
    offsets = sizes.select(
        "conv_id", "piece",
        F.coalesce(_before(F.sum("n")), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("turns"),
    )
    order = Window.partitionBy("conv_id", "piece").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    within = rows.withColumn("within", F.row_number().over(order))
    depth = F.col("before") + F.col("within")
    return within.alias("a").join(offsets.alias("b"), _same_piece("a", "b")).select(
        "a.conv_id", "a.piece", depth.alias("depth"), "role", "text", (depth == F.col("turns")).alias("last")
    )


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, depth, node, parent, words, last``: the path of each conversation through the trie, from the root.

    ``words`` counts those of the path's turn at that depth. ``conversations``
    may name further conversations, without turns, in its ``conv_id``.
    """
    hashed = staged(
        numbered_turns(turns).select(
            "conv_id", "piece", "depth", "last",
            F.xxhash64("depth", "role", "text").alias("a"),
            F.xxhash64("text", "role", "depth", F.lit(1)).alias("b"),
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"),
        ),
        "turn-hashes",
    )
    sums = hashed.groupBy("conv_id", "piece").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
    offsets = sums.select("conv_id", "piece", *(
        F.coalesce(_before(F.bit_xor(c)), F.lit(0)).alias(f"before_{c}") for c in "ab"
    ))
    running = Window.partitionBy("conv_id", "piece").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    own = hashed.select("*", *(F.bit_xor(c).over(running).alias(f"sum_{c}") for c in "ab"))
    key = {c: F.col(f"sum_{c}").bitwiseXOR(F.col(f"before_{c}")) for c in "ab"}
    paths = own.alias("o").join(offsets.alias("p"), _same_piece("o", "p")).select(
        "o.conv_id", F.col("depth").cast("long").alias("depth"),
        F.struct(key["a"].alias("a"), key["b"].alias("b")).alias("node"),
        F.struct(key["a"].bitwiseXOR(F.col("o.a")).alias("a"), key["b"].bitwiseXOR(F.col("o.b")).alias("b")).alias("parent"),
        "words", "last",
    )
    none = F.lit(0).cast("long")
    ids = hashed.groupBy("conv_id").agg(F.lit(False).alias("last"))
    if conversations is not None:
        further = conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("last"))
        ids = ids.unionByName(further).groupBy("conv_id").agg(F.min("last").alias("last"))
    return paths.unionByName(ids.select(
        "conv_id", none.alias("depth"), F.struct(none.alias("a"), none.alias("b")).alias("node"),
        F.lit(None).cast("struct<a: bigint, b: bigint>").alias("parent"), none.alias("words"), "last",
    ))


def subtree_sums(paths: DataFrame, nodes: DataFrame, values: tuple[str, ...], band: int = BAND) -> DataFrame:
    """``node`` and the sum of each of ``values`` over the node's subtree, itself included.

    ``nodes`` has a row for each node, with its ``depth`` and any ``conv_id``
    whose path, in ``paths``, leads through it.
    """
    sums = [F.sum(v).alias(v) for v in values]
    # The last level of a band is the top of the next one, so it needs the path through both.
    below = F.floor((F.col("depth") - 1) / band)
    within = paths.select("conv_id", "depth", "node", F.explode(F.array_distinct(F.array(
        F.greatest(below, F.lit(0)), F.floor(F.col("depth") / band)
    ))).alias("band"))
    above = Window.partitionBy("conv_id", "band").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    ancestors = within.withColumn("above", F.collect_list("node").over(above)).where(F.col("band") == F.greatest(below, F.lit(0)))
    linked = staged(nodes.join(ancestors.select("conv_id", "depth", "above"), ["conv_id", "depth"]), "trie-nodes")
    to_all = F.explode(F.concat("above", F.array("node"))).alias("node")
    if (linked.agg(F.max("depth")).first()[0] or 0) <= band:
        return linked.select(to_all, *values).groupBy("node").agg(*sums)

    is_top = F.col("depth") % band == 0
    inner = linked.where(~is_top).select(to_all, *values)
    tops = linked.where(is_top).select("node", "conv_id", (F.col("depth") / band).cast("long").alias("depth"), *values)
    filled = tops.join(inner.groupBy("node").agg(*(F.sum(v).alias(f"{v}_below") for v in values)), "node", "left").select(
        "node", "conv_id", "depth", *((F.col(v) + F.coalesce(f"{v}_below", F.lit(0))).alias(v) for v in values)
    )
    upper = paths.where(is_top).withColumn("depth", (F.col("depth") / band).cast("long"))
    done = staged(subtree_sums(upper, filled, values, band), "trie-band-tops")
    # Finished tops add to the band above them but for its own top, which has them already.
    passed_on = linked.where(is_top).select("node", "above").join(done, "node").select(
        F.explode(F.slice("above", 2, band)).alias("node"), *values
    )
    others = inner.unionByName(passed_on).groupBy("node").agg(*sums).join(done, "node", "left_anti")
    return done.unionByName(others)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's pieces joined by commas; a node's pieces come in order, maybe over several batches."""
    node, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "digest": digest.hexdigest()}])

    for batch in batches:
        finished = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == node:
                digest.update(b",")
            else:
                if node:
                    finished.append(row())
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield from finished
    if node:
        yield row()


def ending_digests(paths: DataFrame) -> DataFrame:
    """For each node at which conversations end, the SHA-256 of their ids in ascending order, joined by commas."""
    pieces = paths.where("last").groupBy("node", F.floor(F.col("conv_id") / PIECE_IDS).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    ordered = pieces.select("node.a", "node.b", "piece", "ids").repartition("a", "b").sortWithinPartitions("a", "b", "piece")
    found = ordered.mapInArrow(_digests, "a long, b long, digest string")
    return found.select(F.struct("a", "b").alias("node"), F.col("digest").alias("ends_sha256"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """A row for each node of the trie of ``conv_id, turn, role, text``.

    ``conv_id`` is the node's smallest member, ``saved_tokens`` what its
    subtree saves if each turn is read once instead of once for each member.

    Turns are ordered by number, null first, then by role and text; repeated
    turns all count. A null role or text is empty. Rows without a ``conv_id``
    belong to no conversation and are left out. Conversations without turns,
    named in ``conversations``, are members of the root. Without any
    conversation there is no node.
    """
    paths = staged(prefixes(turns, conversations), "conversation-paths")
    nodes = staged(
        paths.groupBy("node", "parent", "depth", "words").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")
        ),
        "conversation-nodes",
    )
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    counted = nodes.join(children, "node", "left").select(
        "node", "conv_id", "depth", F.when(F.col("n_children").isNull(), 1).otherwise(0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
    )
    sums = subtree_sums(paths, counted, ("n_leaves", "saved_tokens"), band)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = F.lit(hashlib.sha256().hexdigest())
    return nodes.join(parents, "parent", "left").join(children, "node", "left").join(sums, "node").join(
        ending_digests(paths), "node", "left"
    ).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", none).alias("ends_sha256"),
    )
