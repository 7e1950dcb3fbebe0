"""Produce the six report documents from one validated read of the snapshots.

The snapshots are validated and projected once and written as a Parquet
table under the shared checkpoint folder; every report reads that table
(only the columns it needs), so the raw input is scanned and validated a
single time and no report depends on a long lineage. The staging table is
removed once all six documents are written.

Each report is written as one JSON document (``sinks.json_report``); the
returned DataFrame lists each file with its record count, read back from
the written file.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd
from trendlens.session import checkpoint_dir, job_folder
from trendlens.sinks.json_report import (
    read_record_count, with_long_list, with_long_lists_within, write_json_document, write_json_lines,
)
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

# Columns the reports read; comment_count is not used by any of them.
REPORT_INPUT_COLUMNS = [
    "video_id",
    "trending_date",
    "title",
    "channel_title",
    "category_id",
    "tags",
    "views",
    "likes",
    "dislikes",
    "description",
    "source_file",
    "ingested_at",
    "country",
    "day",
]


@dataclass(frozen=True)
class ReportSpec:
    file_name: str
    key: str
    build: Callable[[DataFrame, DataFrame], DataFrame]
    hidden: tuple[str, ...]
    order: Callable[[], list[Column]]
    #: For records with a list of ids that grows with the input: the records without it, and its items.
    parts: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]] | None = None
    #: The rendering of those parts as lines of the document, and the lines' order within a record.
    lines: Callable[[DataFrame, DataFrame], DataFrame] | None = None
    line_order: tuple[str, ...] = ("piece", "item")


def _week_lines(records: DataFrame, items: DataFrame) -> DataFrame:
    return with_long_list(records, "video_ids", items, ("start_date", "category_id"))


def _tag_lines(tags: DataFrame, items: DataFrame) -> DataFrame:
    return with_long_lists_within(
        tags, "tags", "video_ids", items, ["start_date"], "tag_rank", ["tag", "number_of_videos"]
    )


TAG_LINE_ORDER = ("tag_rank", "piece", "item")


def _by_rank() -> list[Column]:
    return [F.asc("rank")]


def _by_start() -> list[Column]:
    return [F.asc("start_date")]


def _by_start_category() -> list[Column]:
    return [F.asc("start_date"), F.col("category_id").asc_nulls_last()]


def _by_category() -> list[Column]:
    return [F.col("category_id").asc_nulls_last()]


AS_CODED = [
    ReportSpec("1_videos.json", "videos", lambda s, c: rc.top_videos_by_appearances(s), ("rank", "appearances"), _by_rank),
    ReportSpec("2_weeks.json", "weeks", rc.weekly_category_totals, (), _by_start_category, rc.weekly_category_parts, _week_lines),
    ReportSpec(
        "3_month.json", "months", lambda s, c: rc.monthly_top_tags(s), (), _by_start,
        lambda s, c: rc.monthly_top_tag_parts(s), _tag_lines, TAG_LINE_ORDER,
    ),
    ReportSpec("4_channel.json", "channels", lambda s, c: rc.top_channels_by_views(s), ("rank",), _by_rank),
    ReportSpec("5_channels.json", "channels", lambda s, c: rc.top_channels_by_days(s), ("rank",), _by_rank),
    ReportSpec("6_videos.json", "categories", rc.category_top_ratio_rows, ("rank",), _by_rank),
]

AS_DOCUMENTED = [
    ReportSpec("1_videos.json", "videos", lambda s, c: rd.top_videos_by_days(s), ("rank", "days"), _by_rank),
    ReportSpec("2_weeks.json", "weeks", rd.weekly_top_category, (), _by_start_category, rd.weekly_top_parts, _week_lines),
    ReportSpec(
        "3_month.json", "months", lambda s, c: rd.period_top_tags(s), (), _by_start,
        lambda s, c: rd.period_top_tag_parts(s), _tag_lines, TAG_LINE_ORDER,
    ),
    ReportSpec("4_channel.json", "channels", lambda s, c: rd.top_channels_by_latest_views(s), ("rank",), _by_rank),
    ReportSpec("5_channels.json", "channels", lambda s, c: rd.top_channels_by_all_days(s), ("rank",), _by_rank),
    ReportSpec("6_videos.json", "categories", rd.category_top_ratio_videos, (), _by_category),
]


def _join(folder: str, name: str) -> str:
    return folder.rstrip("/") + "/" + name


def write_reports(
    snapshots: DataFrame, category_lists: DataFrame, out_dir: str, specs: list[ReportSpec]
) -> DataFrame:
    """Validate once, write each report document to ``out_dir``, return (report, records)."""
    spark = snapshots.sparkSession
    staging = _join(checkpoint_dir(spark), f"trendlens-validated-{uuid.uuid4().hex}")
    valid_snapshots(snapshots).select(*REPORT_INPUT_COLUMNS).write.parquet(staging)
    try:
        validated = spark.read.parquet(staging)

        def write(spec: ReportSpec) -> None:
            path = _join(out_dir, spec.file_name)
            if spec.parts and spec.lines:
                lines = spec.lines(*spec.parts(validated, category_lists))
                write_json_lines(lines, spec.key, [*spec.order(), *map(F.asc, spec.line_order)], path)
                return
            records = spec.build(validated, category_lists)
            fields = [c for c in records.columns if c not in spec.hidden]
            write_json_document(records, spec.key, spec.order(), path, fields)

        # The reports are independent once the input is validated: submit them
        # as concurrent jobs so the scheduler can interleave their stages.
        with ThreadPoolExecutor(max_workers=len(specs)) as pool:
            for done in [pool.submit(write, spec) for spec in specs]:
                done.result()
    finally:
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(staging)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    counts = [
        read_record_count(spark, _join(out_dir, spec.file_name), spec.key).select(
            F.lit(spec.file_name).alias("report"), "records"
        )
        for spec in specs
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def all_reports(snapshots: DataFrame, category_lists: DataFrame, out_dir: str) -> DataFrame:
    """The six reports as coded, written to ``out_dir``."""
    return write_reports(snapshots, category_lists, out_dir, AS_CODED)


def all_reports_documented(snapshots: DataFrame, category_lists: DataFrame, out_dir: str) -> DataFrame:
    """The six reports as documented, written to ``out_dir``."""
    return write_reports(snapshots, category_lists, out_dir, AS_DOCUMENTED)


def all_reports_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run on the tables in ``folder``; documents go to ``out_dir`` or a fresh job folder."""
    out_dir = out_dir or job_folder(spark, "reports")
    return all_reports(read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"), out_dir)


def all_reports_documented_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run on the tables in ``folder``; documents go to ``out_dir`` or a fresh job folder."""
    out_dir = out_dir or job_folder(spark, "reports")
    return all_reports_documented(
        read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"), out_dir
    )


def json_report_sink_at(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the documented category report as one JSON document; return its record count."""
    out_dir = out_dir or job_folder(spark, "reports")
    spec = AS_DOCUMENTED[5]
    records = spec.build(read_table(spark, folder, "snapshots"), read_table(spark, folder, "category_lists"))
    path = _join(out_dir, spec.file_name)
    write_json_document(records, spec.key, spec.order(), path, [c for c in records.columns if c not in spec.hidden])
    return read_record_count(spark, path, spec.key).select(F.lit(spec.file_name).alias("report"), "records")
