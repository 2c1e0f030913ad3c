import base64
import gzip
import hashlib

from shoplens.llm.warc import READ_BYTES, archived_pages, assemble_captures, capture_digests, parse_records


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_captures_survive_the_archives(spark):
    tricky = "<p>é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n</p>\r\n\r\n"
    rows = [(1, "http://a/x", "same"), (5, "http://b/", "same"), (3, None, "same"), (2, "http://c/", tricky),
            (4, "http://d/", None), (6, "http://e/\r\nX: y", ""), (7, "u", "long " * 300_000), (None, "n", "alone")]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, refers_to string")
    found = {r[0]: tuple(r[1:]) for r in capture_digests(pages).collect()}
    first = {"same": 5, "": 6}
    for page_id, _, html in rows:
        html = html or ""
        refers = first.get(html) if first.get(html) != page_id else None
        assert found[page_id] == (len(html.encode()), digest(html), "revisit" if refers else "response", refers)
    assert len(found) == len(rows)
    assert capture_digests(pages.limit(0)).count() == 0


def test_short_payloads_can_be_kept_in_full(spark):
    pages = spark.createDataFrame([(1, "a", "xy"), (2, "b", "xy")], "page_id long, url string, html string")
    assert {r.record_type for r in capture_digests(pages, least_bytes=3).collect()} == {"response"}


def test_every_page_of_the_tables_comes_back(spark, sf001):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = archived_pages(spark, sf001).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest) for r in found} == {
        k: (len((v or "").encode()), digest(v)) for k, v in pages.items()}


def test_members_and_orphans(spark):
    record = b"WARC/1.1\r\nWARC-Type: request\r\nWARC-Record-ID: <r%d>\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    both = gzip.compress(record % 1) + gzip.compress(record % 2)
    assert [r["record_id"] for r in parse_records(both)] == ["<r1>", "<r2>"]
    rows = spark.createDataFrame([("r1", "request", "gone")], "record_id string, record_type string, concurrent_to string")
    capture = assemble_captures(rows).first()
    assert capture.response is None and capture.request.record_id == "r1"


def test_a_record_may_end_where_a_read_part_ends():
    head = b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <r%d>\r\nContent-Length: %07d\r\n\r\n"
    for beyond in range(-1, 6):
        size = READ_BYTES - len(head % (1, 0)) - beyond
        archive = head % (1, size) + b"x" * size + b"\r\n\r\n" + head % (2, 2) + b"ok\r\n\r\n"
        found = [(r["record_id"], r["payload_bytes"]) for r in parse_records(gzip.compress(archive))]
        assert found == [("<r1>", size), ("<r2>", 2)]
