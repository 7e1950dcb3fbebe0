"""Intermediate tables in the shared checkpoint folder, and values that tasks share."""

from __future__ import annotations

import pickle
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession

from trendlens.session import job_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later steps then start from files that every executor reaches, so a lost
    executor costs its own tasks and never the work before this point.
    """
    folder = job_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def sent(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast a value whose classes the workers need not be able to import."""
    return spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})


def received(shared: Broadcast) -> Any:
    """The value from ``sent``, unpickled once in each worker process."""
    if "value" not in shared.value:
        shared.value["value"] = pickle.loads(shared.value.pop("pickled"))
    return shared.value["value"]
