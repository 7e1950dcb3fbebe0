"""One complete snapshot table from loaded rows and delivered files that were never loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.plans.csv_ingest import accepted_snapshots
from trendlens.plans.loads import snapshot_clean_load
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

KEY = ["country", "video_id", "day"]


def snapshot_file_backfill(snapshots: DataFrame, batches: DataFrame) -> DataFrame:
    """The clean loaded rows, and file records of videos and days that no loaded row has.

    ``origin`` is ``loaded`` or ``file``. Only keys of the loaded rows are
    shuffled to find what is missing. Running it again over its own result and
    the same files adds nothing.
    """
    present = valid_snapshots(snapshots).select(*KEY).distinct()
    missing = accepted_snapshots(batches).join(present, KEY, "left_anti").distinct()
    loaded = snapshot_clean_load(snapshots).withColumn("origin", F.lit("loaded"))
    return loaded.unionByName(missing.withColumn("origin", F.lit("file")))


def write_backfill(snapshots: DataFrame, batches: DataFrame, path: str) -> None:
    """Write the united table, partitioned by list day, to a path that must not exist yet."""
    united = snapshot_file_backfill(snapshots, batches)
    united.write.mode("errorifexists").partitionBy("day").parquet(path)


def snapshot_file_backfill_at(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_file_backfill(read_table(spark, folder, "snapshots"), read_table(spark, folder, "csv_batches"))
