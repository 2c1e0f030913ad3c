"""Write web captures to WARC archives and assemble them again.

A capture is three records: the request, the response (or a revisit of an
earlier payload) and its metadata.  Requests and metadata name their response
through WARC-Concurrent-To.  Reading joins the records of each transaction
over these identifiers into one nested row per capture.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.storage import Scratch

END = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 20_000
READ_BYTES = 1 << 20

_FIELDS = {"WARC-Record-ID": "record_id", "WARC-Type": "record_type", "WARC-Concurrent-To": "concurrent_to",
           "WARC-Refers-To": "refers_to", "WARC-Target-URI": "target_uri", "WARC-Payload-Digest": "payload_digest"}
_SCHEMA = ", ".join(f"{name} string" for name in _FIELDS.values()) + ", payload_bytes long, payload binary"


def base32_sha1(data: Column) -> Column:
    """SHA-1 in upper-case base32, five hex digits at a time."""
    groups = [F.lpad(F.conv(F.substring(F.sha1(data), at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record_id(kind: str) -> Column:
    digest = F.md5(F.concat_ws("|", F.lit(kind), "page_id", "url", "digest").cast("binary"))
    return F.regexp_replace(digest, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def _record(kind: str | Column, record_id: Column, block: Column, content_type: str, *more: Column) -> Column:
    """Text of one record without the blank lines that end it; null header lines are left out."""
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.lit(kind) if isinstance(kind, str) else kind),
             F.concat(F.lit("WARC-Record-ID: "), record_id), F.lit("WARC-Date: 2024-01-01T00:00:00Z"),
             F.concat(F.lit("WARC-Target-URI: "), F.regexp_replace("url", r"[\r\n]", "")), *more,
             F.lit(f"Content-Type: {content_type}"),
             F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"))]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit(END), block)


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write one capture per page (page_id, url, html) as gzipped archives below ``path``.

    Among pages with equal payloads of at least ``least_bytes`` bytes, the
    one with the largest page_id is stored in full and the others as revisits
    that refer to it.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("digest", base32_sha1(F.col("html").cast("binary")))
    repeated = (pages.where(F.octet_length("html") >= least_bytes).groupBy("digest")
                .agg(F.max(F.struct("page_id", "url")).alias("kept"), F.count("*").alias("copies"))
                .where("copies > 1 AND kept.page_id IS NOT NULL").select("digest", "kept"))
    pages = pages.join(repeated, "digest", "left")
    revisit = F.coalesce(F.col("page_id") != F.col("kept.page_id"), F.col("kept").isNotNull())
    own = _record_id("response")
    first = F.regexp_replace(
        F.md5(F.concat_ws("|", F.lit("response"), "kept.page_id", "kept.url", "digest").cast("binary")),
        "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "WARC-Refers-To: <urn:uuid:$1-$2-$3-$4-$5>")
    digest = F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest")
    together = F.concat(F.lit("WARC-Concurrent-To: "), own)
    host = F.coalesce(F.regexp_extract("url", "^[a-z]+://([^/?#]+)", 1), F.lit(""))
    request = F.concat(F.lit("GET / HTTP/1.1\r\nHost: "), host, F.lit(END))
    fields = F.concat(F.lit("page-id: "), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit("\r\n"))
    records = F.array(
        _record("request", _record_id("request"), request, "application/http; msgtype=request", together),
        F.when(revisit, _record("revisit", own, F.lit(HTTP_HEAD), "application/http; msgtype=response",
                                digest, F.lit(f"WARC-Profile: {REVISIT_PROFILE}"), first))
        .otherwise(_record("response", own, F.concat(F.lit(HTTP_HEAD), "html"),
                           "application/http; msgtype=response", digest)),
        _record("metadata", _record_id("metadata"), fields, "application/warc-fields", together))
    (pages.select(F.explode(records).alias("value")).write.option("lineSep", END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(content: bytes) -> Iterator[dict]:
    """Records of one archive, gzipped as one or many members or not at all, holding one record at a time."""
    held = bytearray()

    def plain() -> Iterator[bytes]:
        if content[:2] != b"\x1f\x8b":
            yield content
            return
        rest = content
        while rest:
            member = zlib.decompressobj(31)
            while rest and not member.eof:
                yield member.decompress(rest, READ_BYTES)
                rest = member.unconsumed_tail or member.unused_data
                if member.eof:
                    break

    source, done = plain(), False
    while True:
        head = held.find(b"\r\n\r\n")
        need = None
        if head >= 0:
            fields = dict(line.split(": ", 1) for line in held[:head].decode().split("\r\n")[1:] if ": " in line)
            need = head + 4 + int(fields["Content-Length"])
        # A part may end right behind a record; its closing blank lines are awaited, or they would pass for a head.
        if need is None or len(held) < need + (0 if done else len(END)):
            if done:
                if held.strip():
                    raise ValueError("the archive ends within a record")
                return
            part = next(source, None)
            done = part is None
            held += part or b""
            continue
        block = bytes(held[head + 4:need])
        if fields.get("Content-Type", "").startswith("application/http"):
            block = block.partition(b"\r\n\r\n")[2]
        row = {name: fields.get(key) for key, name in _FIELDS.items()}
        row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha1:") or None
        yield row | {"payload_bytes": len(block), "payload": block}
        del held[:need + len(END)]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``, one flat row each."""
    names = [*_FIELDS.values(), "payload_bytes", "payload"]
    types = [pa.string()] * len(_FIELDS) + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(list(zip(names, types, strict=True)))
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for row in parse_records(content.as_py()):
                    rows.append(row)
                    size += row["payload_bytes"] + 500
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, _SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per transaction: capture_id and the structs response, request and metadata.

    Records belong together through concurrent_to; a response or revisit is
    named by the others.  Parts that are missing are null.  Of repeated
    records one is kept.
    """
    columns = [c for c in records.columns if c != "concurrent_to"]

    def part(*kinds: str) -> Column:
        return F.max(F.when(F.col("record_type").isin(*kinds), F.struct(*columns)))

    return (records.groupBy(F.coalesce("concurrent_to", "record_id").alias("capture_id"))
            .agg(part("response", "revisit").alias("response"), part("request").alias("request"),
                 part("metadata").alias("metadata")))


def capture_digests(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive all pages, read the archives back and describe each page's capture.

    ``pages`` needs page_id, url and html; a null html is an empty payload.
    Returns page_id, payload_bytes, payload_digest, record_type and refers_to.
    Rows equal in all three columns give one capture.  No pages, no rows.
    """
    spark = pages.sparkSession
    scratch = Scratch(spark, "warc")
    path = scratch.new_path()
    write_archives(pages, path, least_bytes)
    records = read_archives(spark, path).withColumn(
        "page_id", F.when(F.col("record_type") == "metadata",
                          F.regexp_extract(F.col("payload").cast("string"), r"page-id: (-?\d+)", 1)).try_cast("long"))
    captures = assemble_captures(records.drop("payload")).select(
        "capture_id", "response", F.col("metadata.page_id").alias("page_id"))
    captures = scratch.store(captures.select("capture_id", "page_id", "response.record_type", "response.refers_to",
                                             "response.payload_digest", "response.payload_bytes"))
    # Only revisits are joined: the many captures that refer to nothing would all meet in one task.
    first = captures.where("record_type = 'response'").select(
        F.col("capture_id").alias("refers_to"), F.col("page_id").alias("first_page"),
        F.col("payload_bytes").alias("first_bytes"))
    revisits = captures.where("record_type = 'revisit'").drop("payload_bytes").join(first, "refers_to", "left").select(
        "page_id", F.col("first_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        F.col("first_page").alias("refers_to"))
    return captures.where("record_type = 'response'").select(
        "page_id", "payload_bytes", "payload_digest", "record_type",
        F.lit(None).cast("long").alias("refers_to")).unionByName(revisits)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages and assemble their captures again."""
    return capture_digests(spark.read.parquet(f"{sf_dir}/pages.parquet"))
