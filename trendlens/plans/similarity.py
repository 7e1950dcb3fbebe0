"""Near-duplicate titles: pairs of videos whose title word sets mostly agree.

An exact set-similarity join by prefix filtering. Words are ordered by how
few distinct word sets contain them (rarest first). For a threshold ``t``
and a set of ``n`` words, two sets with Jaccard similarity at least ``t``
share at least ``ceil(t * n)`` words, and the first ``k`` of these are among each
one's first ``n - ceil(t * n) + k`` words. Candidate pairs come from joining the
sets on ``k`` words chosen from there: single words are in too many titles, and
pairs that share just one would outgrow the table by far. The words' places in
both sets bound what they can still share: the chosen words and what follows
them. A bit mark of each set bounds in how many words they differ. Pairs that
can't reach ``t`` by size, places or marks go before they are compared; the exact
similarity of the others is computed. No candidate is capped or sampled, so no
qualifying pair is missed.

Words that very many sets have in their prefix would bring all of them into
one task. Such sets are dealt into parts instead, and each pair of parts is a
join key of its own.

Videos with identical word sets are first collapsed to one set, so the join
runs over distinct sets; the final step expands set pairs to video pairs
(and pairs within one set, similarity 1), which is the size of the answer.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators.hubs import PART, busy_keys, dealt, join_per_key
from trendlens.operators.picking import pick_first
from trendlens.session import written_once
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

#: Words that two sets must share to be compared. More leave fewer chance pairs, but give long titles many more keys.
KEY_WORDS = 3


def title_words(title: F.Column) -> F.Column:
    """Distinct words of a title, lowercased, split on any Unicode white space."""
    words = F.split(F.lower(title), r"(?U)\s+", -1)
    return F.array_sort(F.array_distinct(F.filter(words, lambda w: w != F.lit(""))))


def video_word_sets(snapshots: DataFrame) -> DataFrame:
    """Each video's word set, from the title of its LATEST row with a title."""
    v = valid_snapshots(snapshots).filter(F.col("title").isNotNull())
    latest = pick_first(v, ["video_id"], [F.desc("day"), F.col("views").desc_nulls_last(), F.asc("country")])
    return latest.select("video_id", title_words(F.col("title")).alias("words")).filter(F.size("words") > 0)


def prefix_keys(sets: DataFrame, threshold: float) -> DataFrame:
    """``word, set_id, n, pos, marks``: a row for each choice of ``KEY_WORDS`` words from a set's prefix.

    ``word`` is the chosen words' hash, and ``pos`` is one more than the number of
    words passed over before the last of them. Sets end with the same empty words,
    so that those which may share fewer words than a key has meet as well.
    """
    tokens = sets.select("set_id", "n", F.explode("words").alias("word"))
    frequency = tokens.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    ordered = tokens.join(frequency, "word").groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "word"))).getField("word").alias("words"),
        F.expr("bit_xor(shiftleft(1L, cast(pmod(xxhash64(word), 64) as int)))").alias("marks"),
    )
    # A hair below t*n before rounding up, so rounding error can only lengthen the prefix.
    spare = (F.col("n") - F.ceil(F.col("n") * F.lit(threshold) - F.lit(1e-9))).cast("int")
    chosen = ordered.select(
        "set_id", "n", "marks", F.concat("words", F.array_repeat(F.lit(""), KEY_WORDS - 1)).alias("words"),
        spare.alias("spare"), F.lit(0).alias("place"), F.lit(0).cast("long").alias("word"),
    )
    for k in range(1, KEY_WORDS + 1):
        chosen = chosen.withColumn("place", F.explode(F.sequence(F.col("place") + 1, F.col("spare") + k)))
        chosen = chosen.withColumn("word", F.xxhash64("word", F.element_at("words", F.col("place"))))
    return chosen.select("word", "set_id", "n", (F.col("place") - KEY_WORDS + 1).alias("pos"), "marks")


def split_by_word(prefixes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of a join of ``prefixes`` with itself on ``word, part_a, part_b``, in which each pair meets once."""
    busy = busy_keys(prefixes, "word")
    parts = dealt(prefixes, busy, "word").join(F.broadcast(busy), "word", "left")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1)) - 1))
    columns = prefixes.columns
    return (
        parts.select(*columns, F.col(PART).alias("part_a"), others.alias("part_b")),
        parts.select(*columns, others.alias("part_a"), F.col(PART).alias("part_b")),
    )


def candidate_pairs(prefixes: DataFrame, threshold: float) -> DataFrame:
    """``set_a, set_b``: sets that share a prefix word and may reach ``threshold``, by their sizes and the word's places.

    ``marks``, if given, has a bit flipped for each word, so sets differ in at least as many words as bits.
    """
    a, b = (side.alias(name) for side, name in zip(split_by_word(prefixes), "ab", strict=True))
    together = [F.col(f"a.{key}") == F.col(f"b.{key}") for key in ("word", "part_a", "part_b")]
    n, other = F.col("a.n"), F.col("b.n")
    still_shared = 1 + F.least(n - F.col("a.pos"), other - F.col("b.pos"))
    needed = (n + other) * F.lit(threshold / (1 + threshold)) - F.lit(1e-9)
    near = F.lit(True)
    if "marks" in prefixes.columns:
        most = (n + other) * F.lit((1 - threshold) / (1 + threshold)) + F.lit(1e-9)
        near = F.bit_count(F.col("a.marks").bitwiseXOR(F.col("b.marks"))) <= most
    return (
        a.join(b, together)
        .filter((F.col("a.set_id") < F.col("b.set_id")) & (F.least(n, other) >= F.greatest(n, other) * threshold - 1e-9))
        .filter((still_shared >= needed) & near)
        .select(F.col("a.set_id").alias("set_a"), F.col("b.set_id").alias("set_b"))
        .distinct()
    )


def near_duplicate_titles(snapshots: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs ``video_a < video_b`` with title-word Jaccard similarity at least ``threshold``."""
    videos = written_once(video_word_sets(snapshots))
    sets = videos.select("words").distinct().withColumn("set_id", F.unhex(F.sha2(F.to_json("words"), 256)))
    sets = written_once(sets.withColumn("n", F.size("words")))

    prefixes = written_once(prefix_keys(sets, threshold))
    candidates = written_once(candidate_pairs(prefixes, threshold))
    words_a = sets.select(F.col("set_id").alias("set_a"), F.col("words").alias("words_a"))
    words_b = sets.select(F.col("set_id").alias("set_b"), F.col("words").alias("words_b"))
    compared = join_per_key(join_per_key(candidates, words_a, "set_a"), words_b, "set_b")
    similar_sets = compared.select(
        "set_a",
        "set_b",
        (F.size(F.array_intersect("words_a", "words_b")) / F.size(F.array_union("words_a", "words_b"))).alias("similarity"),
    ).filter(F.col("similarity") >= F.lit(threshold))
    members = videos.join(sets.select("words", "set_id"), "words").select("video_id", "set_id")
    across = (
        similar_sets.join(members.select(F.col("set_id").alias("set_a"), F.col("video_id").alias("va")), "set_a")
        .join(members.select(F.col("set_id").alias("set_b"), F.col("video_id").alias("vb")), "set_b")
        .select("va", "vb", "similarity")
    )
    within = (
        members.alias("x")
        .join(members.alias("y"), (F.col("x.set_id") == F.col("y.set_id")) & (F.col("x.video_id") < F.col("y.video_id")))
        .select(F.col("x.video_id").alias("va"), F.col("y.video_id").alias("vb"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within)
    return pairs.select(
        F.least("va", "vb").alias("video_a"), F.greatest("va", "vb").alias("video_b"), "similarity"
    )


def near_duplicate_titles_at(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicate_titles(read_table(spark, folder, "snapshots"))


# Smallest prefix that still guarantees a shared word, for documentation and tests.
def prefix_length(n: int, threshold: float) -> int:
    return n - math.ceil(threshold * n) + 1
