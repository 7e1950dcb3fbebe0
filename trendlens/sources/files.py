"""Reading delivered files directly: per-country CSV snapshots and category JSON lists.

CSV files are read whole (``wholetext``), one row per file with its path and
modification time, and parsed with the same code as deliveries stored in a
table. Reading files whole keeps each file's own header: Spark's CSV reader
binds columns by position to the first file's header, which would mix up
files whose columns come in another order. A file with quoted line breaks
cannot be split across tasks either way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.csv_batches import file_records, typed_records
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS

CATEGORY_LIST_SCHEMA = (
    "kind string, etag string, items array<struct<kind: string, etag: string, id: string, "
    "snippet: struct<channelId: string, title: string, assignable: boolean>>>"
)


def read_csv_files(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One row per CSV file: ``batch_id`` (null), ``path``, ``delivered_at``, ``content``."""
    files = spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    return files.select(
        F.lit(None).cast("bigint").alias("batch_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").alias("delivered_at"),
        F.col("value").alias("content"),
    )


def read_snapshot_csv(spark: SparkSession, paths: str | Sequence[str], escape: str | None = None) -> DataFrame:
    """Snapshot rows from per-country CSV files, in the loaded-table shape.

    Columns are taken by each file's header name; ``source_file`` is the
    file's path and ``ingested_at`` its modification time. Every record is
    kept: missing fields are null and surplus ones ignored, empty text is null
    and so are counters that are not integers. ``escape`` names the character
    that makes a double quote after it text, for files written that way.
    """
    records = typed_records(file_records(read_csv_files(spark, paths), escape), keep=("delivered_at",))
    return records.withColumnRenamed("delivered_at", "ingested_at").select(*SNAPSHOT_COLUMNS)


def read_category_json(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Category lists from ``<CC>_category_id.json`` files, one object per file.

    Returns the ``category_lists`` shape: ``country`` (the file
    name's part before ``_category_id.json``), ``kind``, ``etag``, ``items``.
    """
    lists = (
        spark.read.schema(CATEGORY_LIST_SCHEMA)
        .option("multiLine", True)
        .json(paths if isinstance(paths, str) else list(paths))
    )
    return lists.select(
        F.regexp_extract("_metadata.file_name", r"^(.*)_category_id\.json$", 1).alias("country"),
        "kind",
        "etag",
        "items",
    )
