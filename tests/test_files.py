"""Reading delivered files directly: round trips through CSV and JSON files."""

import json
import os

import pandas as pd
from pyspark.sql import functions as F

from tests.oracle import canonical, spark_rows
from trendlens.plans import csv_ingest
from trendlens.sources import files
from trendlens.sources.tables import read_table


def test_csv_files_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    batches = pd.read_parquet(os.path.join(folder, "csv_batches.parquet"))
    firsts = batches.sort_values("batch_id").drop_duplicates(["path", "content"])
    written = {}
    for row in firsts.itertuples():
        # One file per delivery, named like the delivered file.
        target = os.path.join(scratch, str(row.batch_id), os.path.basename(row.path))
        os.makedirs(os.path.dirname(target))
        with open(target, "w", encoding="utf-8", newline="") as f:
            f.write(row.content)
        written[row.batch_id] = target
    got = files.read_snapshot_csv(spark, os.path.join(scratch, "*", "*.csv"))
    # Every record is kept, rejected ones too.
    expected = csv_ingest.ingest_records(read_table(spark, folder, "csv_batches"))
    cols = ["video_id", "trending_date", "title", "channel_title", "category_id", "tags", "views", "likes",
            "dislikes", "comment_count", "description"]
    assert canonical(*spark_rows(got.select(*cols))) == canonical(*spark_rows(expected.select(*cols)))
    countries = {r[0] for r in got.select(F.substring(F.substring_index("source_file", "/", -1), 1, 2)).distinct().collect()}
    assert countries == {os.path.basename(p)[:2] for p in written.values()}


def test_category_json_round_trip(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    lists = read_table(spark, folder, "category_lists")
    for row in lists.collect():
        doc = {"kind": row.kind, "etag": row.etag, "items": [i.asDict(recursive=True) for i in row.items]}
        with open(os.path.join(scratch, f"{row.country}_category_id.json"), "w", encoding="utf-8") as f:
            json.dump(doc, f, indent=4, ensure_ascii=False)
    got = files.read_category_json(spark, os.path.join(scratch, "*_category_id.json"))
    assert canonical(*spark_rows(got)) == canonical(*spark_rows(lists.select("country", "kind", "etag", "items")))


def _file(scratch, text):
    """A delivered file made up for the test."""
    with open(os.path.join(scratch, "USvideos.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return os.path.join(scratch, "*.csv")


def test_records_keep_what_their_header_names(spark, scratch):
    paths = _file(scratch, "\ufeffviews,extra,video_id,title\r\n5,x,a,one\r\n\r\n6,y,b\n7,z,c, two ,surplus\n5.5,,,\n")
    rows = files.read_snapshot_csv(spark, paths).select("video_id", "views", "title", "tags").collect()
    assert [tuple(r) for r in rows] == [
        ("a", 5, "one", None), ("b", 6, None, None), ("c", 7, " two ", None), (None, None, None, None)
    ]


def test_escape_character_makes_a_quote_text(spark, scratch):
    paths = _file(scratch, "video_id,title\na,\"it's '\"here'\", now\"\nb,\"a \"\"b\"\"\"\n")
    rows = files.read_snapshot_csv(spark, paths, escape="'").select("video_id", "title").collect()
    assert [tuple(r) for r in rows] == [("a", "it's \"here\", now"), ("b", 'a "b"')]


def test_inferred_types_fit_every_value(spark):
    batches = spark.createDataFrame(
        [(1, "/in/USvideos.csv", None, "video_id,views,rate,big\n1,2,0.5,3000000000\na,,1,4\n")],
        "batch_id long, path string, delivered_at timestamp, content string",
    )
    loaded = csv_ingest.inferred_load(batches)
    assert dict(loaded.dtypes) == {
        "video_id": "string", "views": "int", "rate": "double", "big": "bigint",
        "source_file": "string", "ingested_at": "timestamp",
    }
    assert [tuple(r)[:4] for r in loaded.collect()] == [("1", 2, 3000000000, 0.5), ("a", None, 4, 1.0)]
