"""Continuous ingest of delivered CSV files.

Each arriving row of the landing folder is one delivered file. Deliveries
are identified by path and SHA-256 digest of the content; the state store
remembers every delivery seen, so a file delivered again, however much
later, is processed once. Each micro-batch parses its files with the same
code as the batch ingest and writes accepted rows and rejects into
epoch-numbered folders, so a retried micro-batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.sources.csv_batches import CSV_BATCH_SCHEMA, file_records, typed_records
from trendlens.streaming.epochs import MAX_FILE_AGE, read_epochs, run_available, write_epoch

STREAM_INGEST_COLUMNS = [
    "source_file",
    "country",
    "video_id",
    "trending_date",
    "day",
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
ACCEPTED_SCHEMA = (
    "source_file string, country string, video_id string, trending_date string, day date, title string, "
    "channel_title string, category_id int, tags string, views bigint, likes bigint, dislikes bigint, "
    "comment_count bigint, description string, batch_id bigint, epoch int"
)


def run_csv_file_ingest(
    spark: SparkSession, landing: str, out_root: str, max_files: int = 20
) -> DataFrame:
    """Ingest what has arrived; returns every accepted row written so far."""
    root = out_root.rstrip("/")
    accepted_path, rejects_path, ckpt = f"{root}/accepted", f"{root}/rejects", f"{root}/_checkpoints/csv_ingest"
    files = (
        spark.readStream.schema(CSV_BATCH_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .option("maxFileAge", MAX_FILE_AGE)
        .parquet(landing)
        .withColumn("digest", F.sha2(F.col("content"), 256))
        .dropDuplicates(["path", "digest"])
    )

    def ingest(batch: DataFrame, epoch: int) -> None:
        records = typed_records(file_records(batch)).cache()
        write_epoch(records.filter(F.col("reason").isNull()).select(*STREAM_INGEST_COLUMNS, "batch_id"), accepted_path, epoch)
        write_epoch(
            records.filter(F.col("reason").isNotNull()).select("batch_id", "source_file", "record_no", "fields", "reason"),
            rejects_path,
            epoch,
        )
        records.unpersist()

    run_available(files.writeStream.outputMode("append").option("checkpointLocation", ckpt).foreachBatch(ingest))
    return read_epochs(spark, accepted_path, ACCEPTED_SCHEMA).select(*STREAM_INGEST_COLUMNS)
