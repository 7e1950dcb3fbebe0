"""Spreading records over weighted shards by rendezvous hashing.

Every record's key draws a score on every shard, from a hash of both and the
shard's weight, and the record goes to the shard with the highest score. A
key's shard thus depends on nothing but the key and the shards: other records,
partitioning and reruns don't matter. A new shard takes its share of the
records and no record moves between the others; when a shard goes, only its
own records move.

Shards are written as folders of Parquet files. Files are cut by size, not by
key, so one key may hold any share of all records. A record's slot is its
place in its file after all records of the shard's files before it; numbering
needs one count per file and no order over records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendlens.session import job_folder, written_once
from trendlens.sources.tables import read_table

SHARDS = 16
#: A row for each file is sent to all executors if there are at most so many files, some 100 MB.
SENT_FILES = 1_000_000


def _score(key: Column, shard: int, weight: float) -> Column:
    """Exponential race: of scores ``weight / -ln(u)`` each shard has the highest with a chance in proportion to its weight."""
    drawn = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
    return F.lit(float(weight)) / -F.ln((drawn + F.lit(0.5)) / F.lit(float(1 << 53)))


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that a key belongs to; a null key is a key like any other.

    A shard of weight 0 takes nothing. A shard keeps its number for as long as
    it exists, so new ones are appended and a removed one gets weight 0.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("weights must not be negative, and one must be above 0")
    scores = [F.struct(_score(key, i, w).alias("score"), F.lit(i).alias("shard")) for i, w in enumerate(weights) if w > 0]
    return F.array_max(F.array(*scores))["shard"]


def write_shards(records: DataFrame, key: str, weights: Sequence[float], folder: str) -> None:
    """Write ``records`` to ``folder``, which must not exist, with a folder for each shard that gets any.

    Whole records are kept in a column ``record``, so that their columns may
    have any names. Rows for one shard meet in a few tasks, and Spark splits
    large shards over more, so files have a sensible size at any scale.
    """
    placed = records.select(F.struct("*").alias("record"), shard_of(F.col(key), weights).alias("shard"))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, records: DataFrame) -> DataFrame:
    """``record, shard, slot`` for each written record; slots of a shard count from 0 without gaps.

    ``records`` gives the columns to expect, which an empty folder can't.
    """
    schema = records.select(F.struct("*").alias("record"), F.lit(0).alias("shard")).schema
    files = spark.read.schema(schema).parquet(folder).select(
        "record", "shard", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")
    )
    counts = files.groupBy("shard", "file").agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("file")) - F.col("n")
    offsets = written_once(counts.select("file", before.alias("before")))
    return files.join(F.broadcast(offsets) if offsets.count() <= SENT_FILES else offsets, "file").select(
        "record", "shard", (F.col("before") + F.col("place")).alias("slot")
    )


def document_shards(docs: DataFrame, folder: str, shards: int = SHARDS) -> DataFrame:
    """Write documents to equally weighted shards in ``folder`` and describe each from what was written.

    ``size`` is the bytes of the text and one more; a null text has no bytes.
    ``grown_shard`` is where the document would be with one more shard. Rows
    with the same id, null included, share a shard and have slots of their own.
    """
    write_shards(docs, "doc_id", [1.0] * shards, folder)
    text = F.coalesce("record.text", F.lit(""))
    return read_shards(docs.sparkSession, folder, docs).select(
        "record.doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        shard_of(F.col("record.doc_id"), [1.0] * (shards + 1)).alias("grown_shard"),
    )


def document_shards_at(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sixteen shards by id, with their slots and their shard if there were seventeen."""
    return document_shards(read_table(spark, folder, "documents"), job_folder(spark, "shards") + "/documents")
