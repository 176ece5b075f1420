"""Web archives: what is read back, and that other tools can read the files."""

import glob
from hashlib import sha256

import zstandard
from pyspark.sql import functions as F

from gridcube.llm import web_archive

SCHEMA = "page_id long, url string, html string, digest string, first long, payload int"


def expected(rows):
    """Made from the rows alone: (page_id, type, refers_to, bytes, digest, payload)."""
    groups = {}
    for page_id, _, html in rows:
        groups.setdefault((html or "").encode(), []).append(page_id)
    out = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        first = min((k for k in groups[data] if k is not None), default=None)
        revisit = len(data) >= 100 and first is not None and page_id != first
        out.append((page_id, "revisit" if revisit else "response", first if revisit else None, len(data), sha256(data).hexdigest(), None if revisit else data))
    return sorted(out, key=str)


def archived(spark, rows, folder):
    pages = spark.createDataFrame([(*row, "x", 5, 1) for row in rows], SCHEMA)
    return web_archive.write_archive(pages, folder, "2026-01-02T03:04:05Z")


def test_round_trip_of_odd_pages(spark, scratch):
    same = "é" * 60
    rows = [(k, f"http://a.example/{k}", same) for k in range(9, 2, -1)]
    rows += [(20, None, None), (21, "u", ""), (22, "http://ü.example/a b\r\nX: 1", "short"), (23, "u", "short"), (None, "u", same), (None, None, "n" * 100), (None, None, "n" * 100)]
    rows += [(30, "u", "WARC/1.1\r\n\r\nHTTP/1.1 200 OK\r\n\r\n" * 5), (31, "u", "z" * 3_000_000), (32, "u", "x" * 99), (33, "u", "x" * 99), (34, "u", "\u0000" * 200), (40, "u", "r" * 100), (40, "u", "r" * 100), (41, "u", "r" * 100)]
    read = web_archive.read_records(archived(spark, rows, f"{scratch}/archive"), f"{scratch}/archive").collect()
    got = [(*(r[c] for c in ("page_id", "record_type", "refers_to", "payload_bytes", "payload_digest")), None if r["payload"] is None else bytes(r["payload"])) for r in read]
    assert sorted(got, key=str) == expected(rows)
    assert {r["url"] for r in read if r["page_id"] == 22} == {"http://%C3%BC.example/a%20b%0D%0AX:%201"}


def test_single_records_and_other_readers(spark, scratch):
    rows = [(k, f"http://a.example/{k}", f"page {k} " * 2000) for k in range(600)]
    index = archived(spark, rows, f"{scratch}/archive")
    assert index.agg(F.max("frame")).first()[0] > 0
    some = web_archive.read_records(index.filter("page_id in (3, 599)"), f"{scratch}/archive").collect()
    assert {r["page_id"]: bytes(r["payload"]).decode() for r in some} == {k: f"page {k} " * 2000 for k in (3, 599)}
    whole = b""
    for name in glob.glob(f"{scratch}/archive/*.warc.zst"):
        with open(name, "rb") as file:
            whole += zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert whole.count(b"WARC-Type: response\r\n") == 600 and whole.count(b"WARC/1.1\r\n") == 600 + whole.count(b"WARC-Type: warcinfo\r\n")


def test_empty_table(spark, scratch):
    assert web_archive.read_records(archived(spark, [], f"{scratch}/archive"), f"{scratch}/archive").count() == 0


def test_whole_table(spark, odd):
    pages = [tuple(r) for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url", "html").collect()]
    rows = web_archive.archived_pages(spark, odd).collect()
    assert sorted(((r["page_id"], r["record_type"], r["refers_to"], r["payload_bytes"], r["payload_digest"]) for r in rows), key=str) == sorted((e[:5] for e in expected(pages)), key=str)
