"""Delivered CSV files: parse each file's text into typed snapshot rows.

Each ``csv_batches`` row is one delivered file (``batch_id``, ``path``,
``delivered_at``, ``content``). Files carry a header, may start with a
byte-order mark, end lines in LF or CRLF, and quote fields with ``"``
(a doubled quote is one quote; quoted fields may hold commas and line
breaks). Columns are taken by header name, in any order; extra columns are
ignored.

Only splitting a file into records is done in Python, by the standard ``csv``
reader in the task that holds the file. Records leave it in batches, a row
each, so a file's records are never together in one row or in memory. Everything
after that is Spark: picking columns by header position, validation, typing,
de-duplicating deliveries and counting.
"""

from __future__ import annotations

import csv
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.functions.dates import list_day
from trendlens.functions.paths import country_from_path

# The eleven snapshot columns a delivered file names in its header.
CSV_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "tags",
    "views",
    "likes",
    "dislikes",
    "comment_count",
    "description",
]
COUNTER_COLUMNS = ["views", "likes", "dislikes", "comment_count"]

# The delivered-file schema, for readers that must declare it (streams).
CSV_BATCH_SCHEMA = "batch_id bigint, path string, delivered_at timestamp, content string"

REASON_FIELD_COUNT = "field count differs from header"
REASON_EMPTY_VIDEO_ID = "empty video_id"
REASON_BAD_DATE = "trending_date is not a yy.dd.MM date"

_BYTE_ORDER_MARK = "﻿"

# A batch of records is passed on once it has so many records or characters.
BATCH_RECORDS = 4096
BATCH_CHARACTERS = 4 << 20

# Ship this module's functions to executors by value, so Python workers can run
# the CSV reader without the package being installed where they start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_records(text: str | None, escape: str | None = None) -> Iterator[list[str]]:
    """A file's records, header first, read line by line; blank lines are skipped."""
    text = text or ""
    unused = (c for c in map(chr, range(0xE000, 0xF8FF)) if c not in text)
    marks: dict[str, str] = {}
    quote = lone = ""
    if escape and escape + '"' in text:
        quote = next(unused)
        marks[quote] = '"'
    # The reader would end a record at a carriage return that has no line feed; here that is text.
    if re.search("\r(?!\n)", text):
        lone = next(unused)
        marks[lone] = "\r"

    def lines() -> Iterator[str]:
        start = len(_BYTE_ORDER_MARK) if text.startswith(_BYTE_ORDER_MARK) else 0
        while start < len(text):
            end = text.find("\n", start) + 1 or len(text)
            line, start = text[start:end], end
            if quote:
                line = line.replace(f'{escape}"', quote)
            yield re.sub("\r(?!\n)", lone, line) if lone else line

    csv.field_size_limit(max(csv.field_size_limit(), len(text) + 1))
    meant = str.maketrans(marks)
    for record in csv.reader(lines(), quotechar='"', doublequote=True, strict=False):
        if record:
            yield [field.translate(meant) for field in record] if marks else record


def record_batches(batches: Iterator[pa.RecordBatch], escape: str | None = None) -> Iterator[pa.RecordBatch]:
    """The records of files given with their text in the last column, in batches of bounded size."""
    for batch in batches:
        columns, texts = batch.columns[:-1], batch.column(batch.num_columns - 1)
        rows: list[tuple[int, list[str], int, list[str] | None]] = []
        characters = 0

        def gathered() -> pa.RecordBatch:
            of, headers, numbers, fields = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [
                    *(c.take(pa.array(of, pa.int64())) for c in columns),
                    pa.array(headers, pa.list_(pa.string())),
                    pa.array(numbers, pa.int64()),
                    pa.array(fields, pa.list_(pa.string())),
                ],
                names=[*batch.schema.names[:-1], "header", "record_no", "fields"],
            )

        for i in range(batch.num_rows):
            records = split_records(texts[i].as_py(), escape)
            header = next(records, [])
            rows.append((i, header, 0, None))
            for number, record in enumerate(records, 1):
                rows.append((i, header, number, record))
                characters += sum(map(len, record))
                if len(rows) >= BATCH_RECORDS or characters >= BATCH_CHARACTERS:
                    yield gathered()
                    rows, characters = [], 0
        if rows:
            yield gathered()


def file_records(files: DataFrame, escape: str | None = None) -> DataFrame:
    """A row for each record of each file, with the file's columns in place of its ``content``.

    ``fields`` holds the record's text and ``header`` the file's column names.
    ``record_no`` counts from 1; each file also has a row 0 without fields, so
    one without records (or without any text) still shows. Field text is kept
    exactly, line breaks inside quoted fields included. With ``escape`` set, a
    double quote after that character is text and the character itself is
    dropped; elsewhere it is text.
    """
    about = files.drop("content")
    texts_type = T.ArrayType(T.StringType())
    schema = T.StructType([
        *about.schema.fields,
        T.StructField("header", texts_type),
        T.StructField("record_no", T.LongType()),
        T.StructField("fields", texts_type),
    ])

    return files.select(*about.columns, "content").mapInArrow(lambda batches: record_batches(batches, escape), schema)


def header_field(fields: Column, header: Column, name: str) -> Column:
    """The field under header ``name`` (null when the header lacks it)."""
    return F.get(fields, F.array_position(header, F.lit(name)).cast("int") - 1)


def rejection(fields: Column, header: Column) -> Column:
    """Why a record is rejected, or null when it is accepted."""
    video_id = header_field(fields, header, "video_id")
    day = list_day(header_field(fields, header, "trending_date"))
    return (
        F.when(F.size(fields) != F.size(header), F.lit(REASON_FIELD_COUNT))
        .when(F.coalesce(video_id, F.lit("")) == F.lit(""), F.lit(REASON_EMPTY_VIDEO_ID))
        .when(day.isNull(), F.lit(REASON_BAD_DATE))
    )


def _decimal(text: Column, type_name: str) -> Column:
    """A plain decimal integer as ``type_name``; null for anything else or out of range."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast(type_name))


def typed_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each data record of ``file_records`` with its reason, typed columns and provenance.

    ``record_no`` is the record's place after the header, from 1; columns named
    in ``keep`` are carried over.
    """
    empty_is_null = {name: F.nullif(header_field(F.col("fields"), F.col("header"), name), F.lit("")) for name in CSV_COLUMNS}
    typed = records.where("record_no > 0").select(
        "batch_id",
        F.col("path").alias("source_file"),
        country_from_path(F.col("path")).alias("country"),
        "record_no",
        "fields",
        rejection(F.col("fields"), F.col("header")).alias("reason"),
        *keep,
        *[c.alias(n) for n, c in empty_is_null.items()],
    )
    return typed.withColumns(
        {
            "day": list_day(F.col("trending_date")),
            "category_id": _decimal(F.col("category_id"), "int"),
            **{c: _decimal(F.col(c), "bigint") for c in COUNTER_COLUMNS},
        }
    )


def first_deliveries(batches: DataFrame) -> DataFrame:
    """Each delivery once: of files with equal path and content, the least batch_id.

    Files are compared by path and SHA-256 digest of the content, so only
    ids, paths and digests are shuffled to find the first copy.
    """
    keys = batches.select("batch_id", "path", F.sha2(F.col("content"), 256).alias("digest"))
    first = keys.groupBy("path", "digest").agg(F.min("batch_id").alias("batch_id"))
    return batches.join(first.select("batch_id"), "batch_id", "left_semi")


def with_duplicate_of(batches: DataFrame) -> DataFrame:
    """Add ``duplicate_of``: the least batch_id with the same path and content, if smaller."""
    keys = batches.select("batch_id", "path", F.sha2(F.col("content"), 256).alias("digest"))
    first = keys.groupBy("path", "digest").agg(F.min("batch_id").alias("first_id"))
    flagged = keys.join(first, ["path", "digest"]).select(
        "batch_id", F.when(F.col("first_id") < F.col("batch_id"), F.col("first_id")).alias("duplicate_of")
    )
    return batches.join(flagged, "batch_id")
