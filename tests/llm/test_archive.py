"""Archived pages written out as a WARC file and read back by its own lengths, on pages made up for the test."""

from trendlens.llm import warc


def _records(data):
    """Each record's header lines and content, as a reader of WARC files finds them."""
    while data:
        head, data = data.split(b"\r\n\r\n", 1)
        version, *lines = head.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        yield fields, data[:length]
        data = data[length + 4 :]


def test_records_make_a_warc_file_and_addresses_forge_nothing(spark, scratch):
    long = "<p>" + "é\r\n\r\n" * 400
    forged = "http://a/?\u2028WARC-Refers-To: <urn:page:9>\r\nWARC-Type: revisit"
    pages = [(1, forged, long), (2, "http://b", long), (3, forged, "short"), (4, None, None)]
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), scratch + "/a")
    records = warc.read_records(spark, scratch + "/a")
    assert {r.page_id: (r.record_type, r.refers_to) for r in warc.described(records).collect()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None)
    }
    file = b"".join(r.record for r in records.select(warc.whole_record().alias("record")).collect())
    found = {f["WARC-Record-ID"]: (f["WARC-Type"], content.split(b"\r\n\r\n", 1)[1]) for f, content in _records(file)}
    assert found == {
        "<urn:page:1>": ("revisit", b""), "<urn:page:2>": ("response", long.encode()),
        "<urn:page:3>": ("response", b"short"), "<urn:page:4>": ("response", b""),
    }


def test_an_empty_table_makes_an_empty_archive(spark, scratch):
    none = spark.createDataFrame([], "page_id long, url string, html string, digest string")
    warc.write_archive(none, scratch + "/a")
    assert warc.described(warc.read_records(spark, scratch + "/a")).count() == 0
