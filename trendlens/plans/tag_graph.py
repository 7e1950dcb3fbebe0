"""Tag graphs: connected components and PageRank of tags that appear together.

Two different tags are linked when some valid row carries both. Rows are
first reduced to their distinct tag strings (a video repeats the same tags
over many days). For components, each tag string links its least tag to each
of the others, which connects exactly the same tags as all its pairs do, with
a linear number of edges per row and no long paths. PageRank needs the true
neighbour sets, so it uses the pairs within each distinct tag string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.tags import clean_tag_items
from trendlens.operators.graph import connected_components, pagerank
from trendlens.operators.hubs import join_per_key
from trendlens.plans.group_analytics import tag_pairs
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

#: Ten steps that move no score by more than this share leave it well within 1e-6 of its final value.
RANK_TOLERANCE = 1e-7


def tag_sets(snapshots: DataFrame) -> DataFrame:
    """Distinct sorted tag sets of valid rows (``tags``: array of distinct tags)."""
    strings = valid_snapshots(snapshots).filter(F.col("tags").isNotNull()).select("tags").distinct()
    return strings.select(F.array_sort(F.array_distinct(clean_tag_items("tags"))).alias("tags")).distinct()


def tag_nodes(sets: DataFrame) -> DataFrame:
    return sets.select(F.explode("tags").alias("node")).distinct()


def star_edges(sets: DataFrame) -> DataFrame:
    """Each set's least tag with every other tag of the set."""
    several = sets.filter(F.size("tags") > 1)
    return several.select(F.col("tags")[0].alias("src"), F.explode(F.expr("slice(tags, 2, size(tags))")).alias("dst")).distinct()


def pair_edges(sets: DataFrame) -> DataFrame:
    """Every pair of different tags within a set (the co-occurrence edges)."""
    return sets.select(F.explode(tag_pairs(F.col("tags"))).alias("p")).select(
        F.col("p.tag_a").alias("src"), F.col("p.tag_b").alias("dst")
    ).distinct()


def tag_graph_components(snapshots: DataFrame) -> DataFrame:
    """Per tag: its component (least tag reachable) and the component's size."""
    sets = tag_sets(snapshots).persist()
    labels = connected_components(tag_nodes(sets), star_edges(sets))
    sets.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return join_per_key(labels, sizes, "label").select(
        F.col("node").alias("tag"), F.col("label").alias("component"), "component_size"
    )


def tag_rank(snapshots: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of tags over the co-occurrence graph, with each tag's degree."""
    sets = tag_sets(snapshots).persist()
    ranks = pagerank(tag_nodes(sets), pair_edges(sets), damping=damping, tolerance=RANK_TOLERANCE)
    sets.unpersist()
    return ranks.select(F.col("node").alias("tag"), "degree", "score")


def tag_graph_components_at(spark: SparkSession, folder: str) -> DataFrame:
    return tag_graph_components(read_table(spark, folder, "snapshots"))


def tag_rank_at(spark: SparkSession, folder: str) -> DataFrame:
    return tag_rank(read_table(spark, folder, "snapshots"))
