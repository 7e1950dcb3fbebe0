"""Reading the loaded tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``<folder>/<name>.parquet``).

    Parquet keeps the plan columnar: Catalyst prunes unused columns and
    pushes filters into the scan for every job built on top.
    """
    return spark.read.parquet(table_path(folder, name))
