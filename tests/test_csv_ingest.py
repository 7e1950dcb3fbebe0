"""CSV ingest checked against an independent, brute-force parser written here."""

import datetime as dt
import os
import re

import pandas as pd
import pyarrow as pa
import pytest

from tests.oracle import canonical, spark_rows
from trendlens.plans import csv_ingest
from trendlens.sources import csv_batches
from trendlens.sources.tables import read_table

COLUMNS = ["video_id", "trending_date", "title", "channel_title", "category_id", "tags",
           "views", "likes", "dislikes", "comment_count", "description"]


def split_csv(text):
    """A character-by-character CSV reader (quotes, doubled quotes, CR/LF)."""
    if text.startswith("﻿"):
        text = text[1:]
    records, record, field, quoted, i = [], [], [], False, 0
    while i < len(text):
        ch = text[i]
        if quoted:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                field.append('"')
                i += 1
            elif ch == '"':
                quoted = False
            else:
                field.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            record.append("".join(field))
            field = []
        elif ch == "\n" or text[i : i + 2] == "\r\n":
            i += ch == "\r"
            record.append("".join(field))
            field = []
            if record != [""]:
                records.append(record)
            record = []
        else:
            field.append(ch)
        i += 1
    if field or record:
        record.append("".join(field))
        if record != [""]:
            records.append(record)
    return records


def list_day(text):
    if text is None or not re.fullmatch(r"\d\d\.\d\d\.\d\d", text):
        return None
    try:
        return dt.date(2000 + int(text[0:2]), int(text[6:8]), int(text[3:5]))
    except ValueError:
        return None


def as_int(text, bits):
    if text is None or not re.fullmatch(r"[+-]?\d+", text):
        return None
    value = int(text)
    return value if -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def brute_force(batches: pd.DataFrame):
    firsts = batches.groupby(["path", "content"])["batch_id"].min()
    accepted, quality = [], []
    for row in batches.itertuples():
        records = split_csv(row.content)
        header, data = (records[0], records[1:]) if records else ([], [])
        rejected, keys = 0, set()
        first = firsts[(row.path, row.content)]
        for fields in data:
            rec = dict(zip(header, fields))
            ok = len(fields) == len(header) and (rec.get("video_id") or "") != "" and list_day(
                rec.get("trending_date")) is not None
            rejected += 0 if ok else 1
            keys.add(tuple(fields))
            if ok and row.batch_id == first:
                v = {c: (rec.get(c) or None) for c in COLUMNS}
                accepted.append((
                    row.batch_id, row.path, row.path.rsplit("/", 1)[-1][:2], v["video_id"], v["trending_date"],
                    list_day(v["trending_date"]), v["title"], v["channel_title"], as_int(v["category_id"], 32),
                    v["tags"], as_int(v["views"], 64), as_int(v["likes"], 64), as_int(v["dislikes"], 64),
                    as_int(v["comment_count"], 64), v["description"]))
        quality.append((row.batch_id, row.path, row.delivered_at.to_pydatetime().replace(tzinfo=None),
                        len(data), len(data) - rejected, rejected, len(data) - len(keys),
                        first if first < row.batch_id else None))
    return accepted, quality


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_ingest_and_quality_match_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    batches = pd.read_parquet(os.path.join(folder, "csv_batches.parquet"))
    accepted, quality = brute_force(batches)
    got = csv_ingest.snapshot_csv_ingest_at(spark, folder)
    assert canonical(*spark_rows(got)) == canonical(got.columns, accepted)
    got_q = csv_ingest.csv_batch_quality_at(spark, folder)
    assert canonical(*spark_rows(got_q)) == canonical(got_q.columns, quality)


def test_edge_cases(spark):
    # Made-up files for the test: byte-order mark, CRLF, quoted line breaks and
    # commas, doubled quotes, reordered and extra columns, short records,
    # counters that are not integers or exceed 32 bits, bad dates, empty ids.
    header = "tags,video_id,views,trending_date,extra,title,channel_title,category_id,likes,dislikes,comment_count,description"
    text = "﻿" + header + "\r\n" + "\r\n".join([
        '"a""b"|c,vid00000001,3000000000,17.30.11,zz,"Title, with comma","ch",10,x,5,6,"line1\nline2"',
        'a,vid00000002,12,18.31.02,zz,T,ch,10,1,2,3,d',
        'a,,12,17.01.12,zz,T,ch,10,1,2,3,d',
        'a,vid00000003,12,17.01.12,zz,T,ch',
        ',vid00000004,,17.01.12,,,,,,,,',
    ]) + "\r\n"
    pdf = pd.DataFrame({"batch_id": [7, 9], "path": ["/landing/2017-12-01/GBvideos.csv"] * 2,
                        "delivered_at": pd.to_datetime(["2017-12-01", "2017-12-03"]), "content": [text, text]})
    batches = spark.createDataFrame(pdf)
    rows = csv_ingest.snapshot_csv_ingest(batches).orderBy("video_id").collect()
    assert [r.video_id for r in rows] == ["vid00000001", "vid00000004"]
    first = rows[0]
    assert first.batch_id == 7 and first.country == "GB"
    assert first.tags == 'a"b|c' and first.title == "Title, with comma"
    assert first.views == 3000000000 and first.likes is None and first.description == "line1\nline2"
    assert first.day == dt.date(2017, 11, 30)
    assert rows[1].tags is None and rows[1].views is None and rows[1].title is None
    quality = {r.batch_id: r for r in csv_ingest.csv_batch_quality(batches).collect()}
    assert quality[7].records == 5 and quality[7].accepted == 2 and quality[7].rejected == 3
    assert quality[7].duplicate_of is None and quality[9].duplicate_of == 7
    reasons = sorted(r.reason for r in csv_ingest.csv_ingest_rejects(batches).collect())
    assert reasons == sorted(["field count differs from header", "empty video_id",
                              "trending_date is not a yy.dd.MM date"])


def test_schema_inference_types(spark, data_dir):
    result = {r.column_name: r.inferred_type
              for r in csv_ingest.csv_schema_inference_at(spark, os.path.join(data_dir, "odd")).collect()}
    assert result["video_id"] == "string" and result["title"] == "string"
    assert result["trending_date"] == "string"  # malformed dates appear in the files
    assert set(result) >= set(COLUMNS)


def test_write_ingest_tables(spark, data_dir, scratch):
    batches = read_table(spark, os.path.join(data_dir, "odd"), "csv_batches")
    csv_ingest.write_csv_ingest(batches, os.path.join(scratch, "rows"), os.path.join(scratch, "rejects"))
    assert spark.read.parquet(os.path.join(scratch, "rows")).count() == csv_ingest.snapshot_csv_ingest(batches).count()
    assert spark.read.parquet(os.path.join(scratch, "rejects")).count() > 0


# Made-up deliveries: fields that hold whole numbers and line breaks, and short and long records.
def _delivery(spark, *lines, batch_id=1):
    row = (batch_id, "/landing/2017-12-01/GBvideos.csv", dt.datetime(2017, 12, 1), "\n".join(lines))
    return spark.createDataFrame([row], "batch_id long, path string, delivered_at timestamp, content string")


def test_records_leave_a_file_in_batches(monkeypatch):
    monkeypatch.setattr(csv_batches, "BATCH_RECORDS", 7)
    long = "n,text\n" + "".join(f'{i},"a\n{i}"\n' for i in range(1000))
    files = pa.RecordBatch.from_pydict({"batch_id": [1, 2, 3, 4], "content": [long, "", "x", None]})
    batches = list(csv_batches.record_batches(iter([files])))
    assert max(b.num_rows for b in batches) == 7
    rows = [r for b in batches for r in b.to_pylist()]
    assert [r["fields"] for r in rows if r["batch_id"] == 1] == [None, *([str(i), f"a\n{i}"] for i in range(1000))]
    assert [(r["batch_id"], r["record_no"], r["header"]) for r in rows[1001:]] == [(2, 0, []), (3, 0, ["x"]), (4, 0, [])]


def test_inferred_types_fit_values_of_short_records_and_line_breaks(spark):
    batch = _delivery(spark, "video_id,views,likes,other", "a,1,5,2.5", "b,many", 'c,3,"12\n",7,8')
    assert {r.column_name: r.inferred_type for r in csv_ingest.csv_schema_inference(batch).collect()} == {
        "video_id": "string", "views": "string", "likes": "string", "other": "double",
    }
    loaded = csv_ingest.inferred_load(batch).orderBy("video_id").collect()
    assert [(r.views, r.likes, r.other) for r in loaded] == [("1", "5", 2.5), ("many", None, None), ("3", "12\n", 7.0)]
