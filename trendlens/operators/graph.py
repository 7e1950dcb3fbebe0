"""Iterative graph algorithms on DataFrames: connected components and PageRank.

Both iterate joins and aggregations until a fixed point. Each round reads
the previous round's table more than once, so without a cut the plan would
double every round. The working table is therefore checkpointed to the shared
checkpoint folder (``DataFrame.checkpoint``): plans stay short, and a lost
executor's work is recomputed from the last round instead of the first.

Nodes with very many links are expected in both. Their links are dealt over
several tasks (see ``hubs``), and sums and minima combine before they are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.operators.hubs import PART, busy_keys, copied, dealt, join_per_key
from trendlens.session import checkpoint_dir


def undirected(edges: DataFrame) -> DataFrame:
    """Both directions of each edge ``(src, dst)``, without self loops or repeats."""
    e = edges.filter(F.col("src") != F.col("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to its least neighbour or itself."""
    least = edges.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("least"))
    joined = join_per_key(edges, least, "low", "left")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its lesser neighbours to the least of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    lesser = join_per_key(edges, least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return lesser.unionByName(least.withColumnRenamed("least", "low")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Label every node with the least node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst``
    (either direction). Large-star and small-star steps alternate: each keeps
    the components and draws links towards lesser nodes, until every node has
    one link, to the least node of its component. Links never grow in number,
    and those of the least node of a large component are spread over tasks.
    """
    checkpoint_dir(nodes.sparkSession)
    different = edges.where("src != dst")
    links = different.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low")).distinct().checkpoint()
    state = F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))
    before = links.agg(*state).first()
    for _ in range(max_rounds):
        if not before[0]:
            break
        links = _small_star(_large_star(links).checkpoint()).checkpoint()
        after = links.agg(*state).first()
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components still change after {max_rounds} rounds")
    found = nodes.select("node").distinct().join(links.withColumnRenamed("high", "node"), "node", "left")
    return found.select("node", F.coalesce("low", "node").alias("label")).checkpoint()


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_rounds: int = 1000,
    steps_per_checkpoint: int = 10,
) -> DataFrame:
    """PageRank over an undirected, unweighted graph; returns ``node, degree, score``.

    Each node passes its score equally to its neighbours; a node without
    neighbours spreads its score uniformly over all nodes; teleport is
    uniform. Scores sum to 1.

    Nodes without neighbours all hold the same score, which follows a scalar
    recurrence, so the mass they spread is known on the driver each step and
    no per-step aggregation is needed. A step then reads the previous scores
    once (contributions along edges, summed per receiving node), so
    ``steps_per_checkpoint`` steps chain into one plan before the scores are
    checkpointed. Iteration stops when no score moved by more than
    ``tolerance`` of its value across the last chain of steps.
    """
    spark = nodes.sparkSession
    checkpoint_dir(spark)
    both = undirected(edges)
    degree = both.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("degree"))
    graph_nodes = (
        nodes.select("node").distinct().join(degree, "node", "left").withColumn(
            "degree", F.coalesce("degree", F.lit(0).cast("long"))
        )
    ).checkpoint()
    n, isolated = graph_nodes.agg(F.count(F.lit(1)), F.count(F.when(F.col("degree") == 0, 1))).first()
    if n == 0:
        return graph_nodes.withColumn("score", F.lit(0.0))
    both = both.checkpoint()
    hubs = busy_keys(both, "src").checkpoint()
    degrees = copied(graph_nodes.select(F.col("node").alias("src"), "degree"), hubs, "src")
    links = dealt(both, hubs, "src").join(degrees, ["src", PART]).select(
        "src", PART, "dst", (F.lit(1.0) / F.col("degree")).alias("share")
    ).repartition("src", PART).persist()
    connected = graph_nodes.filter(F.col("degree") > 0).select("node", F.lit(1.0 / n).alias("score")).checkpoint()
    lone_score = 1.0 / n
    teleport = (1.0 - damping) / n
    for _ in range(0, max_rounds, steps_per_checkpoint):
        scores = connected
        for _ in range(steps_per_checkpoint):
            base = teleport + damping * isolated * lone_score / n
            sent = copied(scores.withColumnRenamed("node", "src"), hubs, "src")
            received = links.join(sent, ["src", PART]).groupBy(
                F.col("dst").alias("node")
            ).agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            scores = received.select("node", (F.lit(base) + F.lit(damping) * F.col("received")).alias("score"))
            lone_score = base
        scores = scores.checkpoint()
        change = scores.join(connected.withColumnRenamed("score", "previous"), "node").agg(
            F.max(F.abs(F.col("score") - F.col("previous")) / F.col("score"))
        ).first()[0]
        connected = scores
        if change is None or change < tolerance:
            break
    else:
        raise RuntimeError(f"scores still change by more than {tolerance} after {max_rounds} steps")
    links.unpersist()
    lone = graph_nodes.filter(F.col("degree") == 0).select("node", "degree", F.lit(lone_score).alias("score"))
    return connected.join(graph_nodes, "node").select("node", "degree", "score").unionByName(lone)
