"""Mixing sources to target weights, in blocks of words.

Each source's documents are laid end to end in a pseudorandom order and cut
into blocks of ``BLOCK_WORDS`` words. A source takes so many slots in the mix
that they hold its target. The slots are thrown over the output shards, so
that a source's counts per shard are a multinomial draw whose total is exact.
A slot's number goes through a pseudorandom permutation of the source's block
numbers, and blocks are joined to documents by number. A source that is taken
more than once runs through all its blocks before any comes again.

Everything is DataFrame functions. Sums along a source run within hashed
buckets first, so a source with a third of all documents spreads over the
cluster.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.llm.staging import staged
from trendlens.sources.tables import read_table

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 256
SHARD_WORDS = 1 << 26
BUCKETS = 1024
#: Slots are numbered in runs of this length, each run by the task that gets it.
RUN = 1 << 12
ROUNDS = 24
WORD = r"[^\x20\x09-\x0D]+"


def permuted(index: Column, size: Column, *seed: Column) -> Column:
    """Where a pseudorandom permutation of 0 .. ``size`` - 1 takes ``index`` (a swap-or-not shuffle)."""
    def swapped(x: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seed), size) - x, size)
        swap = F.xxhash64(F.greatest(x, partner), turn, *seed).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swapped)


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_no, source_size, target`` from rows of ``source, size``.

    Sources in code-point order, null last, weigh ``WEIGHTS`` in turn and
    share ``SHARE`` times all words by weight; none gets over ``MOST_REPEATS``
    times its size, and what it can't take goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("source_no", number).select(
        "*",
        F.element_at(F.array(*map(F.lit, WEIGHTS)), F.col("source_no") % len(WEIGHTS) + 1).alias("weight"),
        (F.col("source_size") * MOST_REPEATS).alias("most"),
    )
    # In order of how soon sources fill up, the level is where the rest, shared by weight, fills no further source.
    everything = Window.partitionBy()
    onwards = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(0, Window.unboundedFollowing)
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everything) * SHARE - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum(
        "weight"
    ).over(onwards)
    levelled = weighed.withColumn("level", level)
    first_open = F.min(F.when(
        F.col("most") >= F.col("level") * F.col("weight"), F.struct(F.col("most") / F.col("weight"), "source_no", "level")
    )).over(everything)
    return levelled.select(
        "source", "source_no", "source_size",
        F.least(F.col("most").cast("double"), F.coalesce(first_open["level"] * F.col("weight"), F.col("most"))).alias("target"),
    )


def laid_out(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``position, doc_id, size`` with the source's columns and ``begin``, the document's first word in its source."""
    docs = sizes.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(BUCKETS)))
    totals = docs.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    first = F.sum("words").over(Window.partitionBy("source").orderBy("bucket")) - F.col("words")
    buckets = totals.withColumn("bucket_begin", first).join(
        targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))
    ).drop("s", "words")
    order = Window.partitionBy("source", "bucket").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id", "size", "position")
    within = docs.withColumn("within", F.sum("size").over(order) - F.col("size"))
    return within.alias("d").join(
        buckets.alias("b"),
        F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket")),
    ).select(
        "position", "doc_id", "size", "source_no", "source_size", "target",
        (F.col("bucket_begin") + F.col("within")).alias("begin"),
    )


def slots(targets: DataFrame) -> DataFrame:
    """The mix: ``shard, source_no, pass, block, words``, a row for each slot.

    A slot takes the first ``words`` words of the block; only a source's last
    slot can take less than the whole. A source's last, shorter block comes
    last in each pass.
    """
    block, size = F.lit(BLOCK_WORDS), F.col("source_size")
    whole = targets.where(size > 0).withColumn("taken", F.floor(F.col("target") + 1e-6))
    passes = whole.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MOST_REPEATS - 1)))).withColumn(
        "pass_words", F.least(size, F.col("taken") - F.col("pass") * size)
    ).where("pass_words > 0").withColumn("pass_slots", F.ceil(F.col("pass_words") / block))
    runs = passes.withColumn(
        "run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("pass_slots") - 1) / RUN)))
    ).repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "pass", "run")
    each = runs.withColumn(
        "slot",
        F.explode(F.sequence(F.col("run") * RUN, F.least((F.col("run") + 1) * RUN, F.col("pass_slots")) - 1)),
    )
    full = F.floor(size / block)
    shards = F.ceil(F.sum("taken").over(Window.partitionBy()) / SHARD_WORDS)
    return each.join(whole.select("source_no", shards.alias("shards")), "source_no").select(
        F.pmod(F.xxhash64("source_no", "pass", "slot", F.lit(2)), F.col("shards")).alias("shard"),
        "source_no",
        "pass",
        F.when(F.col("slot") < full, permuted(F.col("slot"), full, F.col("source_no"), F.col("pass")))
        .otherwise(F.col("slot")).alias("block"),
        F.least(block, F.col("pass_words") - F.col("slot") * block).alias("words"),
    )


def takes(layout: DataFrame, mix: DataFrame) -> DataFrame:
    """What the mix takes of documents, a row for each part of a slot.

    ``position, from, words`` name the document, its first word in the part and
    how many follow; ``shard, source_no, pass, block`` the slot; ``start`` the
    part's place in its source.
    """
    block = F.lit(BLOCK_WORDS)
    end = F.col("begin") + F.col("size")
    parts = layout.where("size > 0").select(
        "position", "source_no", "begin", end.alias("end"),
        F.explode(F.sequence(F.floor(F.col("begin") / block), F.floor((end - 1) / block))).alias("block"),
    )
    start = F.greatest(F.col("begin"), F.col("block") * block)
    stop = F.least(F.col("end"), F.col("block") * block + F.col("words"))
    return parts.join(mix, ["source_no", "block"]).where(stop > start).select(
        "position", (start - F.col("begin")).alias("from"), (stop - start).alias("words"),
        "shard", "source_no", "pass", "block", start.alias("start"),
    )


def word_count(text: str) -> Column:
    """The number of words in a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _sized(docs: DataFrame, *columns: Column | str) -> DataFrame:
    return staged(
        docs.select("doc_id", "source", word_count("text").alias("size"), *columns).withColumn(
            "position", F.monotonically_increasing_id()
        ),
        "document-sizes",
    )


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once even if a function inside ``use`` needs it for each element."""
    return F.transform(F.array(value), use)[0]


def _words_of(words: Column, part: Column) -> Column:
    return F.slice(words, part["from"].cast("int") + 1, part["words"].cast("int"))


def mixed_blocks(docs: DataFrame) -> DataFrame:
    """The mix by output shard: ``shard, source, pass, block, words, text``, a row for each slot.

    ``text`` holds the block's ``words`` words, ``BLOCK_WORDS`` of them but at a
    source's end, with a space between any two. Documents follow each other
    within a block and go on in the source's next one.
    """
    sizes = _sized(docs, "text")
    targets = staged(source_targets(sizes.select("source", "size")), "source-targets")
    layout = laid_out(sizes.drop("text"), targets)
    slot = ["shard", "source_no", "pass", "block"]
    chosen = takes(layout, slots(targets)).groupBy("position").agg(
        F.collect_list(F.struct(*slot, "start", "from", "words")).alias("parts")
    )
    texts = _bound(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), lambda words: F.transform(
        "parts",
        lambda p: F.struct(
            *(p[c].alias(c) for c in [*slot, "start", "words"]), F.array_join(_words_of(words, p), " ").alias("text")
        ),
    ))
    ordered = F.array_sort(F.collect_list(F.struct("start", "text")))
    blocks = sizes.select("position", "source", "text").join(chosen, "position").select("source", F.inline(texts))
    return blocks.groupBy("source", *slot).agg(
        F.sum("words").alias("words"), F.array_join(ordered["text"], " ").alias("text")
    ).select("shard", "source", "pass", "block", "words", "text")


def mix_shares(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken, n_shards`` for each row of ``docs``.

    ``taken`` is how many of its words the mix takes, ``n_shards`` how many
    output shards they go to.

    A null text has no words, a null source is a source of its own, and ids
    may be null or repeated.
    """
    sizes = _sized(docs)
    targets = staged(source_targets(sizes), "source-targets")
    layout = laid_out(sizes, targets)
    by_shard = takes(layout, slots(targets)).groupBy("position", "shard").agg(F.sum("words").alias("words"))
    taken = by_shard.groupBy("position").agg(F.sum("words").alias("taken"), F.count("shard").alias("n_shards"))
    return layout.join(taken, "position", "left").select(
        "doc_id", "size", "source_size", "target",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("taken", "n_shards")),
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents with the columns of ``docs``.

    A document comes once for each pass that takes words of it, with those
    words and the white space after them as ``text``; a document taken whole
    keeps its exact text. ``n_chars``, where there is one, follows the text.
    """
    sizes = _sized(docs, F.struct("*").alias("row"))
    targets = staged(source_targets(sizes.select("source", "size")), "source-targets")
    layout = laid_out(sizes.select("position", "doc_id", "source", "size"), targets)
    chosen = takes(layout, slots(targets)).groupBy("position", "pass").agg(
        F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("from", "words"))).alias("parts")
    )
    words = F.regexp_extract_all("row.text", F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = _bound(words, lambda w: F.array_join(F.flatten(F.transform("parts", lambda p: _words_of(w, p))), ""))
    joined = sizes.select("position", "row", "size").join(chosen, "position").withColumn(
        "new_text", F.when(F.col("taken") < F.col("size"), cut).otherwise(F.col("row.text"))
    )
    changed = {"text": F.col("new_text"), "n_chars": F.char_length("new_text")}
    return joined.select(*(
        (changed[f.name].cast(f.dataType) if f.name in changed else F.col("row")[f.name]).alias(f.name)
        for f in docs.schema
    ))


def source_mix_at(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weight takes."""
    return mix_shares(read_table(spark, folder, "documents"))
