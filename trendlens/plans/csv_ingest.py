"""Batch ingest of delivered CSV files, per-file quality counts and type inference.

``snapshot_csv_ingest`` turns each distinct delivery into typed snapshot
rows and sets bad records aside with a reason; ``csv_batch_quality`` counts
records per delivered file (redeliveries flagged); ``csv_schema_inference``
proposes a type for every header column from all delivered values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.functions.dates import list_day
from trendlens.sources.csv_batches import (
    CSV_COLUMNS,
    file_records,
    first_deliveries,
    header_field,
    rejection,
    typed_records,
    with_duplicate_of,
)
from trendlens.sources.snapshots import SNAPSHOT_COLUMNS
from trendlens.sources.tables import read_table

INGEST_COLUMNS = [
    "batch_id",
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


def ingest_records(batches: DataFrame) -> DataFrame:
    """Every record of every distinct delivery, typed, with its rejection reason (or null)."""
    return typed_records(file_records(first_deliveries(batches)))


def snapshot_csv_ingest(batches: DataFrame) -> DataFrame:
    """Accepted records of each distinct delivery as typed snapshot rows."""
    records = ingest_records(batches)
    return records.filter(F.col("reason").isNull()).select(*INGEST_COLUMNS)


def accepted_snapshots(batches: DataFrame) -> DataFrame:
    """Accepted records of each distinct delivery in the clean snapshot table's shape."""
    records = typed_records(file_records(first_deliveries(batches)), keep=("delivered_at",))
    accepted = records.filter(F.col("reason").isNull()).withColumnRenamed("delivered_at", "ingested_at")
    return accepted.select(*SNAPSHOT_COLUMNS, "country", "day")


def csv_ingest_rejects(batches: DataFrame) -> DataFrame:
    """Rejected records with their batch, position, raw fields and reason."""
    records = ingest_records(batches)
    return records.filter(F.col("reason").isNotNull()).select(
        "batch_id", "source_file", "record_no", "fields", "reason"
    )


def write_csv_ingest(batches: DataFrame, snapshot_path: str, quarantine_path: str) -> None:
    """Write accepted rows (partitioned by list day) and rejects as new Parquet tables.

    Both paths must not exist yet; earlier tables are never removed.
    """
    records = ingest_records(batches)
    records.filter(F.col("reason").isNull()).select(*INGEST_COLUMNS).write.mode("errorifexists").partitionBy(
        "day"
    ).parquet(snapshot_path)
    records.filter(F.col("reason").isNotNull()).select(
        "batch_id", "source_file", "record_no", "fields", "reason"
    ).write.mode("errorifexists").parquet(quarantine_path)


def csv_batch_quality(batches: DataFrame) -> DataFrame:
    """Per delivered file: records, accepted, rejected, repeated, and the file it repeats.

    Equal records of a file are counted together first, which tells how many
    are repeats and combines before the shuffle.
    """
    file = ["batch_id", "path", "delivered_at", "duplicate_of"]
    records = file_records(with_duplicate_of(batches).select(*file, "content"))
    is_data = F.col("record_no") > 0
    different = records.groupBy(*file, "header", "fields").agg(F.count(F.when(is_data, 1)).alias("n"))
    rejected = F.sum(F.when(rejection(F.col("fields"), F.col("header")).isNotNull(), F.col("n")).otherwise(0))
    return different.groupBy(*file).agg(
        F.sum("n").alias("records"),
        (F.sum("n") - rejected).alias("accepted"),
        rejected.alias("rejected"),
        (F.sum("n") - F.count(F.when(F.col("n") > 0, 1))).alias("repeated"),
    ).select("batch_id", "path", "delivered_at", "records", "accepted", "rejected", "repeated", "duplicate_of")


# Candidate types from narrowest to widest; a column gets the narrowest type
# that every non-empty value fits.
INFERRED_TYPES = ["boolean", "int", "bigint", "double", "date", "string"]


def csv_schema_inference(batches: DataFrame) -> DataFrame:
    """Propose a type for every header column from the values of all delivered files.

    Each distinct delivery's records are read as (column, value) pairs. Fields
    that a short record lacks count as empty; surplus ones have no column. A
    value fits ``int``/``bigint`` when it is a
    plain decimal integer in range, ``double`` when it is numeric, ``date``
    when it is a ``yy.dd.MM`` list day, and ``boolean`` when it is
    true/false. The column gets the narrowest type every non-empty value
    fits (integers widen to double), else ``string``. Counting is a plain
    aggregation per column, combined map-side.
    """
    records = file_records(first_deliveries(batches).select("content")).where("record_no > 0")
    cells = records.select(F.explode(F.arrays_zip("header", "fields")).alias("cell")).select(
        F.col("cell.header").alias("column_name"), F.col("cell.fields").alias("value")
    ).where("column_name is not null")
    v = F.col("value")
    non_empty = v.isNotNull() & (v != F.lit(""))
    is_int = v.rlike(r"\A[+-]?[0-9]+\z")
    fits = {
        "boolean": F.lower(v).isin("true", "false"),
        "int": is_int & v.try_cast("int").isNotNull(),
        "bigint": is_int & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"),
        "date": list_day(v).isNotNull(),
    }
    counts = cells.groupBy("column_name").agg(
        F.count(F.when(non_empty, 1)).alias("non_empty_values"),
        F.count(F.when(~non_empty, 1)).alias("empty_values"),
        *[F.count(F.when(non_empty & cond, 1)).alias(f"fits_{name}") for name, cond in fits.items()],
    )
    n = F.col("non_empty_values")
    inferred = (
        F.when(n == 0, F.lit("string"))
        .when(F.col("fits_boolean") == n, F.lit("boolean"))
        .when(F.col("fits_int") == n, F.lit("int"))
        .when(F.col("fits_bigint") == n, F.lit("bigint"))
        .when(F.col("fits_double") == n, F.lit("double"))
        .when(F.col("fits_date") == n, F.lit("date"))
        .otherwise(F.lit("string"))
    )
    declared = F.create_map(
        *[x for c in CSV_COLUMNS for x in (F.lit(c), F.lit(_DECLARED_TYPES[c]))]
    )
    return counts.select(
        "column_name",
        inferred.alias("inferred_type"),
        F.element_at(declared, F.col("column_name")).alias("declared_type"),
        "non_empty_values",
        "empty_values",
        *[f"fits_{name}" for name in fits],
    )


def inferred_load(batches: DataFrame) -> DataFrame:
    """Every record of every file, each header column in the type that all its values fit.

    The proposed types come to the driver first, one row per header column.
    Snapshot columns lead, others follow by name; ``source_file`` and
    ``ingested_at`` tell where a record came from and take the place of header
    columns so named. Missing and empty fields are null.
    """
    proposed = csv_schema_inference(batches).select("column_name", "inferred_type").collect()
    types = {name: kind for name, kind in proposed if name not in ("source_file", "ingested_at")}
    names = [c for c in CSV_COLUMNS if c in types] + sorted(set(types) - set(CSV_COLUMNS))
    records = file_records(batches.select("path", "delivered_at", "content")).where("record_no > 0")

    def typed(name: str) -> Column:
        text = F.nullif(header_field(F.col("fields"), F.col("header"), name), F.lit(""))
        return list_day(text) if types[name] == "date" else text.try_cast(types[name])

    return records.select(
        *[typed(name).alias(name) for name in names],
        F.col("path").alias("source_file"),
        F.col("delivered_at").alias("ingested_at"),
    )


# The declared schema the batch ingest applies, for comparison.
_DECLARED_TYPES = {
    "video_id": "string",
    "trending_date": "string",
    "title": "string",
    "channel_title": "string",
    "category_id": "int",
    "tags": "string",
    "views": "bigint",
    "likes": "bigint",
    "dislikes": "bigint",
    "comment_count": "bigint",
    "description": "string",
}


def snapshot_csv_ingest_at(spark: SparkSession, folder: str) -> DataFrame:
    return snapshot_csv_ingest(read_table(spark, folder, "csv_batches"))


def csv_batch_quality_at(spark: SparkSession, folder: str) -> DataFrame:
    return csv_batch_quality(read_table(spark, folder, "csv_batches"))


def snapshot_csv_inferred_load_at(spark: SparkSession, folder: str) -> DataFrame:
    return inferred_load(read_table(spark, folder, "csv_batches"))


def csv_schema_inference_at(spark: SparkSession, folder: str) -> DataFrame:
    return csv_schema_inference(read_table(spark, folder, "csv_batches"))
