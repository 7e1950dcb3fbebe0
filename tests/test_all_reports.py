"""The six report documents: one validated read, six files, counts read back."""

import json
import os

import pytest
from pyspark.sql import functions as F

from trendlens.plans import all_reports as ar
from trendlens.plans import reports_coded as rc
from trendlens.plans import reports_documented as rd
from trendlens.sinks import json_report
from trendlens.sources.snapshots import valid_snapshots
from trendlens.sources.tables import read_table

EXPECTED_CODED = {
    "1_videos.json": ("videos", rc.top_videos_by_appearances_at),
    "2_weeks.json": ("weeks", rc.weekly_category_totals_at),
    "3_month.json": ("months", rc.monthly_top_tags_at),
    "4_channel.json": ("channels", rc.top_channels_by_views_at),
    "5_channels.json": ("channels", rc.top_channels_by_days_at),
    "6_videos.json": ("categories", rc.category_top_ratio_rows_at),
}
EXPECTED_DOCUMENTED = {
    "1_videos.json": ("videos", rd.top_videos_by_days_at),
    "2_weeks.json": ("weeks", rd.weekly_top_category_at),
    "3_month.json": ("months", rd.period_top_tags_at),
    "4_channel.json": ("channels", rd.top_channels_by_latest_views_at),
    "5_channels.json": ("channels", rd.top_channels_by_all_days_at),
    "6_videos.json": ("categories", rd.category_top_ratio_videos_at),
}


@pytest.mark.parametrize(
    "job,expected",
    [(ar.all_reports_at, EXPECTED_CODED), (ar.all_reports_documented_at, EXPECTED_DOCUMENTED)],
    ids=["as_coded", "as_documented"],
)
def test_documents_match_queries(spark, data_dir, scratch, job, expected):
    folder = os.path.join(data_dir, "odd")
    # An earlier file of the same name is replaced.
    with open(os.path.join(scratch, "1_videos.json"), "w") as f:
        f.write("stale")
    counts = {r["report"]: r["records"] for r in job(spark, folder, scratch).collect()}
    assert set(counts) == set(expected)
    for name, (key, query) in expected.items():
        with open(os.path.join(scratch, name), encoding="utf-8") as f:
            doc = json.load(f)
        assert list(doc) == [key]
        rows = query(spark, folder).collect()
        assert counts[name] == len(doc[key]) == len(rows)
        if name == "2_weeks.json":  # written in several lines per record
            order = sorted(rows, key=lambda r: (r.start_date, r.category_id is None, r.category_id))
            assert doc[key] == [r.asDict() for r in order]
            with open(os.path.join(scratch, name), encoding="utf-8") as f:
                assert max(map(len, f)) < 1500
        if name == "3_month.json":
            assert doc[key] == [r.asDict(recursive=True) for r in sorted(rows, key=lambda r: r.start_date)]
            with open(os.path.join(scratch, name), encoding="utf-8") as f:
                assert max(map(len, f)) < 1500
        # Records keep their query's fields, nulls included, in the query's order.
        if rows and "rank" in rows[0].asDict():
            ranked = sorted(rows, key=lambda r: r["rank"])
            first = {k: v for k, v in ranked[0].asDict(recursive=True).items() if k not in ("rank", "appearances", "days")}
            assert set(doc[key][0]) == set(first)
            assert doc[key][0][next(iter(first))] == first[next(iter(first))]


def test_empty_input_writes_empty_arrays(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.001")
    empty = read_table(spark, folder, "snapshots").limit(0)
    counts = ar.all_reports(empty, read_table(spark, folder, "category_lists"), scratch).collect()
    assert len(counts) == 6 and all(r["records"] == 0 for r in counts)
    for name in EXPECTED_CODED:
        with open(os.path.join(scratch, name), encoding="utf-8") as f:
            assert list(json.load(f).values()) == [[]]


def test_unicode_is_written_unescaped(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    ar.all_reports_documented_at(spark, folder, scratch)
    with open(os.path.join(scratch, "5_channels.json"), encoding="utf-8") as f:
        text = f.read()
    assert "\\u" not in text


def test_reports_parse_no_dates_again_after_validation(spark, data_dir):
    snapshots, category_lists = (
        read_table(spark, os.path.join(data_dir, "sf0.001"), t) for t in ("snapshots", "category_lists")
    )
    validated = valid_snapshots(snapshots).select(*ar.REPORT_INPUT_COLUMNS).checkpoint()
    for spec in ar.AS_CODED + ar.AS_DOCUMENTED:
        plan = spec.build(validated, category_lists)._jdf.queryExecution().optimizedPlan().toString()
        assert "RLIKE ^[0-9]{2}" not in plan, spec.file_name


class JoiningStorage:
    """The local file system with joining of files added, which HDFS has by itself."""

    def __init__(self, fs):
        self.fs, self.joined = fs, []

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def hasPathCapability(self, path, capability):
        return capability == json_report.CAN_JOIN

    def concat(self, target, sources):
        self.joined = [s.toUri().getPath() for s in sources]
        path = target.toUri().getPath()
        os.remove(os.path.join(os.path.dirname(path), f".{os.path.basename(path)}.crc"))
        with open(path, "ab") as document:
            for source in self.joined:
                with open(source, "rb") as part:
                    document.write(part.read())


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_storage_joins_the_parts_of_a_document(spark, scratch, monkeypatch, n):
    records = spark.range(n).select("id", F.lit(None).cast("string").alias("nothing"), F.lit("é").alias("text"))
    plain, joined = os.path.join(scratch, "plain.json"), os.path.join(scratch, "joined.json")
    json_report.write_json_document(records.repartition(7), "rows", [F.desc("id")], plain)
    storage = []
    usual = json_report._filesystem
    monkeypatch.setattr(json_report, "_filesystem", lambda *a: storage.append(JoiningStorage(usual(*a))) or storage[0])
    json_report.write_json_document(records.repartition(7), "rows", [F.desc("id")], joined)
    with open(plain, encoding="utf-8") as a, open(joined, encoding="utf-8") as b:
        text = a.read()
        assert text == b.read()
    assert json.loads(text) == {"rows": [{"id": i, "nothing": None, "text": "é"} for i in reversed(range(n))]}
    assert storage[0].joined and sorted(f for f in os.listdir(scratch) if f[0] != ".") == ["joined.json", "plain.json"]
