"""Web pages as WARC 1.1 archives in which repeated payloads are stored once.

Pages whose payload has at least ``least_bytes`` bytes are grouped by payload
digest. The page with the largest id of a group is written as a ``response``; the
others become ``revisit`` records with fresh headers that refer to it and carry no
payload. Shorter payloads are always written in full.

A null payload counts as empty. A null url is written as ``about:blank``. Rows that
repeat both id and payload of a response are all written as responses. A page with a
null id gets a record id without number, and refers to the response of its payload.
An empty table gives a folder without records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS_PER_FILE = 5_000
_RECORDS = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
            "refers_to long, payload binary")
_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.large_binary()}
_SCHEMA = pa.schema([(name, _TYPES[kind]) for name, kind in (c.split() for c in _RECORDS.split(", "))])


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Add ``digest``, ``size`` and, for pages that revisit another, its id and url.

    Only digests with the largest page id of each are grouped, in part before the
    shuffle, so a payload that a third of all pages share stays one small row.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("html"), F.sha1(payload).alias("digest"),
                          F.octet_length(payload).cast("long").alias("size"))
    originals = (hashed.where(F.col("size") >= least_bytes).groupBy("digest")
                 .agg(F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("copies"))
                 .where("copies > 1").select("digest", "original"))
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return (hashed.join(originals, "digest", "left")
            .withColumn("original", F.when(revisits & (F.col("size") >= least_bytes), F.col("original"))))


def _record(captured: Column) -> Column:
    """One WARC record as text, without the blank lines that end it."""
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    uri = lambda url: F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"[\x00-\x20]+", "%20")
    name = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unnamed")), F.lit(">"))
    repeated = F.col("original").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"),
                    line("Content-Length", F.col("size").cast("string")), F.lit("\r\n"))
    block = F.concat(http, F.when(repeated, F.lit("")).otherwise(F.col("html")))
    refers = F.concat(
        line("WARC-Refers-To", name(F.col("original.page_id"))),
        line("WARC-Refers-To-Target-URI", uri(F.col("original.url"))),
        line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    return F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(repeated, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", name(F.col("page_id"))),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(captured, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri(F.col("url"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.coalesce(F.when(repeated, refers), F.lit("")),
        F.lit("Content-Type: application/http;msgtype=response\r\n"),
        line("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 1000, captured: Column | None = None) -> None:
    """Write pages (page_id, url, html) as gzip-compressed WARC files in a new folder.

    ``captured`` is the time of capture, by default that of the run. Spark's text
    writer commits a task's files only when the task ends, on any file system, so
    a lost executor leaves no half archives. It names the files ``part-*.txt.gz``,
    and each is one gzip member.
    """
    (resolve_revisits(pages, least_bytes).select(_record(F.current_timestamp() if captured is None else captured).alias("value"))
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _fields(archive: gzip.GzipFile) -> tuple[dict[str, str], int]:
    """The header fields up to the next blank line, and their bytes."""
    lines = []
    while (line := archive.readline()) not in (b"\r\n", b""):
        lines.append(line)
    return dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:]), sum(map(len, lines)) + 2


def _parse(content: bytes) -> Iterator[dict]:
    """The records of one archive, unpacked one at a time; a payload that does not match its digest is an error."""
    archive = gzip.GzipFile(fileobj=io.BytesIO(content))
    while archive.peek(1):
        head, _ = _fields(archive)
        http, size = _fields(archive)
        payload = archive.read(int(head["Content-Length"]) - size)
        archive.read(4)
        digest, full = head["WARC-Payload-Digest"].removeprefix("sha1:"), head["WARC-Type"] == "response"
        if full and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"damaged payload in record {head['WARC-Record-ID']}")
        page, original = (x.removeprefix("<urn:page:").rstrip(">") for x in (head["WARC-Record-ID"], head.get("WARC-Refers-To", "")))
        yield {"page_id": None if page == "unnamed" else int(page), "url": head["WARC-Target-URI"],
               "record_type": head["WARC-Type"], "payload_digest": digest,
               "payload_bytes": len(payload) if full else int(http["Content-Length"]),
               "refers_to": int(original) if original else None, "payload": payload if full else None}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """One row per record of the archives in a folder that :func:`write_archives` made."""
    def parsed(batches):
        for batch in batches:
            for content in batch["content"]:
                rows, held = [], 0
                for row in _parse(content.as_py()):
                    held += row["payload_bytes"]
                    rows.append(row if payloads else row | {"payload": None})
                    if len(rows) == 1000 or payloads and held > 16 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")
    return files.mapInArrow(parsed, _RECORDS)
