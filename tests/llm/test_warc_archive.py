import gzip
import hashlib
from pathlib import Path

import pytest

from lease_analytics.llm import warc_archive


def test_round_trip(spark, scratch):
    long, edge, short = "<p>ä\r\n</p>" * 40, "x" * 100, "y" * 99
    html = [long, edge, short, short, edge, long, None, "", long, "é" * 50, "é" * 50]
    rows = [(20 - i, f"http://a.example/{i}\n", h) for i, h in enumerate(html)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{scratch}/pages.parquet")
    found = {r["page_id"]: r for r in warc_archive.archived_pages(spark, scratch).collect()}
    assert len(found) == len(rows)
    for page, _, text in rows:
        payload = (text or "").encode()
        same = min(p for p, _, t in rows if (t or "") == (text or ""))
        first = same if len(payload) >= 100 else page
        assert tuple(found[page])[1:] == (
            len(payload), hashlib.sha256(payload).hexdigest(), "response" if first == page else "revisit", None if first == page else first
        )


def test_damaged_payload_stops_the_job(spark, scratch):
    spark.createDataFrame([(1, "d", "h")], "row long, digest string, header string").write.parquet(f"{scratch}/headers")
    spark.createDataFrame([("d", "other bytes")], "digest string, payload string").write.parquet(f"{scratch}/payloads")
    with pytest.raises(Exception, match="damaged payload d"):
        warc_archive.read_archive(spark, scratch).collect()


def test_warc_files(spark, scratch):
    pages = spark.createDataFrame([(1, "http://a.example/", "<p>ä</p>")], "page_id long, url string, html string")
    warc_archive.write_archive(warc_archive.describe_pages(pages), pages.selectExpr("html as payload"), f"{scratch}/archive")
    warc_archive.write_warc_files(warc_archive.read_archive(spark, f"{scratch}/archive"), f"{scratch}/files")
    folder = f"{scratch}/files".removeprefix("file:")
    record = b"".join(gzip.decompress(p.read_bytes()) for p in Path(folder).glob("part-*")).decode()
    assert record.startswith("WARC/1.1\r\nWARC-Type: response\r\n") and record.endswith("Content-Length: 9\r\n\r\n<p>ä</p>\r\n\r\n")


def test_records_have_all_mandatory_fields_and_are_read_back(spark, scratch):
    """A payload with blank lines, one that repeats, an empty one and a missing one."""
    html = ["<p>\r\n\r\nä</p>" * 20, "<p>\r\n\r\nä</p>" * 20, "", None]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    pages = pages.selectExpr("*", "timestamp '2024-02-03 04:05:06+00:00' as seen")
    payloads = pages.selectExpr("coalesce(html, '') as payload")
    warc_archive.write_archive(warc_archive.describe_pages(pages, "seen"), payloads, f"{scratch}/archive")
    warc_archive.write_warc_files(warc_archive.read_archive(spark, f"{scratch}/archive"), f"{scratch}/files")
    names = ["WARC-Type", "WARC-Record-ID", "WARC-Date", "WARC-Profile", "Content-Length"]
    read = warc_archive.read_warc_files(spark, f"{scratch}/files")
    found = read.select(*[warc_archive.header_field(n).alias(n) for n in names], "payload").collect()
    found = {r["WARC-Record-ID"]: r for r in found}
    assert [bytes(found[f"<urn:page:{i}>"]["payload"]) for i in range(4)] == [(h or "").encode() for h in html]
    assert {r["WARC-Date"] for r in found.values()} == {"2024-02-03T04:05:06Z"}
    assert [found[f"<urn:page:{i}>"]["WARC-Profile"] for i in range(4)] == [None, warc_archive.REVISIT_PROFILE, None, None]
    assert all(int(r["Content-Length"]) == len(r["payload"]) for r in found.values())


def test_files_from_elsewhere(spark, scratch):
    """Every record packed by itself, a record of another type, and a file that ends too early."""
    folder = Path(scratch.removeprefix("file:"))
    folder.mkdir(parents=True)
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\ncontent-length: 4\r\n\r\na\n\nb\r\n\r\n"
    page = b"WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\n\xff\x00z\r\n\r\n"
    (folder / "a.warc.gz").write_bytes(gzip.compress(info) + gzip.compress(page))
    (folder / "b.warc").write_bytes(page)
    found = warc_archive.read_warc_files(spark, scratch).collect()
    assert sorted(bytes(r["payload"]) for r in found) == [b"a\n\nb", b"\xff\x00z", b"\xff\x00z"]
    (folder / "c.warc").write_bytes(page[:-6])
    with pytest.raises(Exception, match="damaged record"):
        warc_archive.read_warc_files(spark, scratch).collect()
