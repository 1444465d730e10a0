"""Write web captures to WARC archives and assemble them again from their records.

A capture is a response (or, for content seen before, a revisit) with the request
and the metadata that name it in WARC-Concurrent-To. Archives are written by
Spark's text writer, whose line separator is the blank lines that end a record,
so they can be written to any store that Spark reaches.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORD_END = "\r\n\r\n"
RECORD_SCHEMA = ("record_id string, record_type string, concurrent_to string, refers_to string, "
                 "uri string, date string, http_headers string, payload_digest string, "
                 "payload binary")
MIN_REVISIT_BYTES = 100


def _lines(*parts: Column | str) -> Column:
    return F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))


def _record(kind: Column | str, name: Column, block: Column, headers: Column,
            content_type: str) -> Column:
    return _lines("WARC/1.1\r\nWARC-Type: ", kind, "\r\nWARC-Record-ID: <", name, ">\r\n", headers,
                  f"Content-Type: {content_type}\r\nContent-Length: ",
                  F.octet_length(block).cast("string"), "\r\n\r\n", block)


def first_captures(pages: DataFrame) -> DataFrame:
    """``pages`` (capture, uri, payload) with ``digest`` and ``first``.

    ``first`` is the smallest capture with an equal payload of at least
    MIN_REVISIT_BYTES bytes, NULL where that is the capture itself.
    """
    pages = pages.withColumn("digest", F.sha2(F.col("payload").cast("binary"), 256))
    keys = (pages.where(F.octet_length("payload") >= MIN_REVISIT_BYTES)
            .select("capture", "digest"))
    firsts = (keys.groupBy("digest").agg(F.min("capture").alias("first"),
                                         F.max("capture").alias("last"))
              .where("first < last").drop("last"))
    again = (keys.join(firsts, "digest").where("capture > first")
             .select("capture", "digest", "first").distinct())
    return pages.join(again, ["capture", "digest"], "left")


def write_archives(pages: DataFrame, path: str, date: str, id_col: str = "page_id",
                   url_col: str = "url", html_col: str = "html") -> None:
    """Write a response or revisit, a request and a metadata record per row, gzip-compressed.

    Of equal payloads the one with the smallest id is kept as a response and the
    others become revisits of it; payloads under 100 bytes are always responses.
    A NULL html is an empty payload, and a NULL url an empty address. Rows repeated under
    one id are written each, also with different payloads.
    """
    rows = first_captures(pages.select(
        F.col(id_col).alias("capture"),
        F.regexp_replace(F.coalesce(F.col(url_col), F.lit("")), r"\s", "%20").alias("uri"),
        F.coalesce(F.col(html_col), F.lit("")).alias("payload")))
    name = F.concat(F.lit("urn:capture:"), F.col("capture").cast("string"))
    seen = F.col("first").isNotNull()
    about = _lines("WARC-Target-URI: ", F.col("uri"), f"\r\nWARC-Date: {date}\r\n")
    response = _record(
        F.when(seen, "revisit").otherwise("response"), name,
        _lines("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
               F.octet_length("payload").cast("string"), "\r\n\r\n",
               F.when(seen, "").otherwise(F.col("payload"))),
        _lines(about, "WARC-Payload-Digest: sha256:", F.col("digest"), "\r\n",
               F.when(seen, _lines("WARC-Refers-To: <urn:capture:", F.col("first").cast("string"),
                                   ">\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
                                   "identical-payload-digest\r\n")).otherwise("")),
        "application/http;msgtype=response")
    together = _lines(about, "WARC-Concurrent-To: <", name, ">\r\n")
    request = _record("request", F.concat(name, F.lit(":request")),
                      _lines("GET ", F.col("uri"), " HTTP/1.1\r\n\r\n"), together,
                      "application/http;msgtype=request")
    metadata = _record("metadata", F.concat(name, F.lit(":metadata")),
                       _lines("capture: ", F.col("capture").cast("string"), "\r\n"), together,
                       "application/warc-fields")
    (rows.select(F.explode(F.array(response, request, metadata)).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def parse_archive(content: bytes) -> Iterator[dict]:
    """The records of one archive, as Python values of RECORD_SCHEMA."""
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 20)
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a WARC record: {line[:80]!r}")
        fields = {}
        while (line := stream.readline()).strip():
            key, _, value = line.decode("utf-8", "replace").partition(":")
            fields[key.strip().lower()] = value.strip()
        block = stream.read(int(fields["content-length"]))
        http, payload = "", block
        if fields.get("content-type", "").startswith("application/http"):
            head, _, payload = block.partition(b"\r\n\r\n")
            http = head.decode("utf-8", "replace")
        name = lambda key: fields[key].strip("<>") if key in fields else None
        yield {"record_id": name("warc-record-id"), "record_type": fields["warc-type"],
               "concurrent_to": name("warc-concurrent-to"), "refers_to": name("warc-refers-to"),
               "uri": fields.get("warc-target-uri"), "date": fields.get("warc-date"),
               "http_headers": http, "payload_digest": fields.get("warc-payload-digest"),
               "payload": payload}


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the gzip-compressed archives under ``path``, one row each."""
    types = pa.schema([(n, pa.binary() if n == "payload" else pa.string())
                       for n in (f.split()[0] for f in RECORD_SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows, size = [], 0
                for record in parse_archive(content.as_py()):
                    rows.append(record)
                    size += len(record["payload"])
                    if size > 4_000_000 or len(rows) >= 5000:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, types)

    return (spark.read.format("binaryFile").load(path).select("content")
            .mapInArrow(run, RECORD_SCHEMA))


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``record_id`` and its ``response``, ``request`` and ``metadata``.

    Each is a struct of the record's columns; request and metadata are found by
    ``concurrent_to`` and NULL where missing, and of several the first by record
    id is taken. Captures are the records of type response and revisit.
    """
    whole = F.struct(*records.columns)
    captures = (records.where(F.col("record_type").isin("response", "revisit"))
                .select("record_id", whole.alias("response")))
    others = records.where("record_type in ('request', 'metadata') and concurrent_to is not null")
    pick = lambda kind: F.min_by(F.when(F.col("record_type") == kind, whole),
                                 F.when(F.col("record_type") == kind, F.col("record_id")))
    together = others.groupBy(F.col("concurrent_to").alias("record_id")).agg(
        pick("request").alias("request"), pick("metadata").alias("metadata"))
    return captures.join(together, "record_id", "left")
