"""A content-addressed archive of web captures, and the WARC records read back from it.

Payloads are stored once under their SHA-256, record headers exactly as
written and apart from them. A join of the two gives back each WARC record
byte for byte. The archive is two Parquet tables, ``headers`` and
``payloads``, so Spark's commit protocol covers a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.session import job_folder
from trendlens.sources.tables import read_table

#: Shorter payloads are never replaced by a reference to an equal one.
LEAST_REVISIT_BYTES = 1000
CRLF = "\r\n"


def _record_headers(captured_at: str) -> Column:
    """The WARC and HTTP header blocks of a record, up to its payload."""
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"),
        line("Content-Length", F.col("payload_bytes").cast("string")),
        F.lit(CRLF),
    )
    revisit = F.col("refers_to").isNotNull()
    name = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), name, F.lit(">"))),
        line("WARC-Date", F.lit(captured_at)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(
            line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers_to").cast("string"), F.lit(">"))),
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        )).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (
            F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
        ).cast("string")),
        F.lit(CRLF),
        http,
    )


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive ``page_id, url, html`` under ``folder``, one record for each row.

    Among equal payloads of at least ``LEAST_REVISIT_BYTES``, the row with the
    greatest ``page_id`` is the response and the others revisit it. Rows that
    repeat that id are responses too, as are all where no id is known. A null
    ``html`` is an empty payload and a null ``url`` an empty address.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    marked = pages.select(
        "page_id", "url", F.sha2(payload, 256).alias("digest"), F.sha1(payload).alias("sha1"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
    )
    greatest = marked.where(F.col("payload_bytes") >= LEAST_REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("response_id")
    )
    records = marked.join(greatest, "digest", "left").withColumn(
        "refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("response_id")), F.col("response_id"))
    )
    records.select("digest", F.encode(_record_headers(captured_at), "UTF-8").alias("header")).write.parquet(
        f"{folder}/headers"
    )
    pages.select(F.sha2(payload, 256).alias("digest"), payload.alias("payload")).dropDuplicates(["digest"]).write.parquet(
        f"{folder}/payloads"
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """``header, payload`` of each record in an archive; a payload that doesn't match its digest is an error.

    ``whole_record`` makes WARC records of them.
    """
    intact = F.sha2("payload", 256) == F.col("digest")
    payloads = spark.read.parquet(f"{folder}/payloads").select(
        "digest",
        F.when(intact, F.col("payload")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), "digest")).cast("binary")
        ).alias("payload"),
    )
    return spark.read.parquet(f"{folder}/headers").join(payloads, "digest").select("header", "payload")


def whole_record() -> Column:
    """The bytes of a WARC record, from ``header`` and ``payload``; records one after another make a WARC file.

    A response is its header and its payload, a revisit its header alone. Two
    line breaks end either.
    """
    revisit = _stated("WARC-Type", r"(\w+)") == "revisit"
    return F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), F.lit(2 * CRLF.encode()))


def _stated(name: str, value: str) -> Column:
    """What the header line ``name`` states, as the group in ``value``; other lines may hold any text."""
    return F.regexp_extract(F.decode("header", "UTF-8"), rf"(?dm)^{name}: {value}", 1)


def described(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` as the records themselves state or hold them."""
    def page(name: str) -> Column:
        return _stated(name, "<urn:page:(-?[0-9]*)>").try_cast("bigint")

    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        _stated("WARC-Type", r"(\w+)").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )


def page_archive_at(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as WARC records with each payload stored once, and describe the records read back."""
    archive = job_folder(spark, "web-archive")
    write_archive(read_table(spark, folder, "pages"), archive)
    return described(read_records(spark, archive))
