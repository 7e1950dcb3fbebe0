"""Write a report as one JSON document: ``{"<key>": [record, record, ...]}``.

Records are rendered to JSON text on the executors with ``to_json`` (nulls
kept, non-ASCII text unescaped) and written in order as parts of a few files
in parallel, one line per record, each but the first led by a comma. Where the
storage can join files, as HDFS can, it makes the document of those parts, and
only the opening and closing lines come from the driver. Elsewhere the parts
are streamed one after another into the document. No task and no row ever holds
more than its share of records.

The finished file replaces any earlier file of the same name. The staging
folder beside it is made and removed in the same call.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_long_list(
    records: DataFrame,
    name: str,
    items: DataFrame,
    keys: Sequence[str],
    fields: Sequence[str] | None = None,
    before: Column | None = None,
    after: Column | None = None,
) -> DataFrame:
    """Lines of records that end in a list too long for one row: ``keys, piece, item, line``.

    ``items`` has a row for each different ``item`` of a record, given by its
    ``keys``, and how often it comes, ``n``; lists are in the order of items.
    Records must be few, as they are sent to all executors to mark first items.
    ``fields`` are the record's other fields (default: every column); ``before``
    and ``after`` are text around a record, such as that of a record it lies in.
    """
    def same(a: str, b: str) -> Column:
        return reduce(lambda x, y: x & y, (F.col(f"{a}.{k}").eqNullSafe(F.col(f"{b}.{k}")) for k in keys))

    firsts = items.groupBy(*keys).agg(F.min("item").alias("first"))
    marked = items.alias("i").join(F.broadcast(firsts.alias("f")), same("i", "f"))
    texts = F.to_json(F.array_repeat("item", F.col("n").cast("int")))
    listed = marked.withColumn("texts", texts).select(
        *(F.col(f"i.{k}").alias(k) for k in keys), F.lit(1).alias("piece"), "item",
        F.concat(
            F.when(F.col("item") == F.col("first"), "").otherwise(","), F.expr("substr(texts, 2, length(texts) - 2)")
        ).alias("line"),
    )
    body = F.to_json(F.struct(*(fields or records.columns)), {"ignoreNullFields": "false"})
    none = F.lit(None).cast("string").alias("item")
    nothing = F.lit("")
    opened = F.concat(
        nothing if before is None else before, F.expr("substr(body, 1, length(body) - 1)"), F.lit(f",{json.dumps(name)}:[")
    )
    closed = F.concat(F.lit("]}"), nothing if after is None else after)
    heads = records.withColumn("body", body).select(*keys, F.lit(0).alias("piece"), none, opened.alias("line"))
    ends = records.select(*keys, F.lit(2).alias("piece"), none, closed.alias("line"))
    return heads.unionByName(listed).unionByName(ends)


def with_long_lists_within(
    groups: DataFrame, outer: str, name: str, items: DataFrame, keys: Sequence[str], rank: str, fields: Sequence[str]
) -> DataFrame:
    """Lines of records that hold a list ``outer`` of records, each with a long list: ``keys, rank, piece, item, line``.

    ``groups`` has a row for each inner record: its ``fields``, its ``rank``
    from 1 in the outer record, and the outer record's own columns, among them
    ``keys``. ``items`` are as in ``with_long_list``, by ``keys`` and ``rank``.
    """
    own = [c for c in groups.columns if c not in (rank, *fields)]
    head = F.to_json(F.struct(*own), {"ignoreNullFields": "false"})
    opening = F.concat(F.substr(head, F.lit(1), F.length(head) - 1), F.lit(f",{json.dumps(outer)}:["))
    last = F.col(rank) == F.max(rank).over(Window.partitionBy(*keys))
    # A space leads the other inner records, as a line that starts with a comma and a brace begins an outer one.
    return with_long_list(
        groups.withColumn("is_last", last), name, items, [*keys, rank], fields,
        F.when(F.col(rank) == 1, opening).otherwise(" ,"), F.when(F.col("is_last"), "]}").otherwise(""),
    )


#: What Hadoop calls a storage's ability to join files.
CAN_JOIN = "fs.capability.paths.concat"


def _filesystem(spark: SparkSession, path: Any) -> Any:
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_json_document(
    records: DataFrame, key: str, order: Sequence[Column], path: str, fields: Sequence[str] | None = None
) -> None:
    """Write ``records`` as one UTF-8 JSON object ``{key: [...]}`` to the file ``path``.

    ``fields`` are the record's fields (default: every column); ``order`` may
    use other columns, such as a rank that is not written.
    """
    body = F.to_json(F.struct(*(fields or records.columns)), {"ignoreNullFields": "false"})
    write_json_lines(records.withColumn("line", body), key, order, path)


def write_json_lines(lines: DataFrame, key: str, order: Sequence[Column], path: str) -> None:
    """Write JSON text in the column ``line`` as the array of a document; a record may take several lines.

    A record's first line starts with ``{`` and gets a comma before it; the rest are written as they are.
    """
    spark = lines.sparkSession
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    to_path = jvm.org.apache.hadoop.fs.Path
    target = to_path(path)
    fs = _filesystem(spark, target)
    staging = to_path(target.getParent(), f"_staging-{uuid.uuid4().hex}")
    follows = F.col("line").startswith("{") & (F.monotonically_increasing_id() > 0)
    lines.orderBy(*order).select(F.concat(F.when(follows, ",").otherwise(""), "line").alias("line")).write.option("lineSep", "\n").text(staging.toString())

    found = [s.getPath() for s in fs.listStatus(staging) if s.getPath().getName().startswith("part-") and s.getLen()]
    parts = sorted(found, key=lambda part: int(part.getName().split("-")[1]))
    joins = fs.hasPathCapability(staging, CAN_JOIN)
    started = to_path(staging, "document")
    document = fs.create(started)
    document.write((_opening(key) + "\n").encode())

    def copy(part: Any, without_comma: bool = False) -> None:
        text = fs.open(part)
        if without_comma:
            text.read()
        jvm.org.apache.hadoop.io.IOUtils.copyBytes(text, document, conf, False)
        text.close()

    if parts and _first_byte(fs, parts[0]) == b",":  # the first task had no records
        copy(parts.pop(0), without_comma=True)
    if joins:
        document.close()
        closing = to_path(staging, "closing")
        end = fs.create(closing)
        end.write(b"]}\n")
        end.close()
        sources = spark.sparkContext._gateway.new_array(to_path, len(parts) + 1)
        for i, part in enumerate([*parts, closing]):
            sources[i] = part
        fs.concat(started, sources)
    else:
        for part in parts:
            copy(part)
        document.write(b"]}\n")
        document.close()
    fs.delete(target, False)
    if not fs.rename(started, target):
        raise OSError(f"could not move the finished document to {path}")
    fs.delete(staging, True)


def _first_byte(fs: Any, path: Any) -> bytes:
    file = fs.open(path)
    byte = file.read()
    file.close()
    return bytes([byte])


def _opening(key: str) -> str:
    return "{" + json.dumps(key) + ":["


def read_record_count(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Number of records in a written document, read back from the file: its lines that begin a record."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.where(F.col("value").rlike(r"\A,?\{") & (F.col("value") != _opening(key))).agg(F.count(F.lit(1)).alias("records"))
