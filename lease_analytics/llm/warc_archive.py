"""An archive of web records that stores every payload once.

Payloads are kept by their SHA-256 digest, record headers exactly as written
beside them.  A join on the digest gives the original records back, and each
payload's digest is computed again when it is read.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lease_analytics.llm.common import read_table, saved
from lease_analytics.sources.tables import new_table_path

#: Shorter payloads are stored as responses even if they repeat.
MIN_REVISIT_BYTES = 100
#: Names a revisit record whose payload equals that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Payload bytes that a reading task passes on at once.
BYTES_PER_BATCH = 16 << 20
_END = "\r\n"


def _digest(payload: Column) -> Column:
    return F.sha2(payload.cast("binary"), 256)


def _utc(time: Column) -> Column:
    return F.date_format(F.to_utc_timestamp(time, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def describe_pages(pages: DataFrame, fetched: str | None = None) -> DataFrame:
    """One row per page (page_id, url, html) with its WARC header; the payload is named by digest.

    Of equal payloads of at least ``MIN_REVISIT_BYTES`` the one with the
    smallest page_id is the response and the others revisit it.  A null id
    comes after all others; among repeated rows any one is the response.
    ``fetched`` names the column with the time of capture; without it, or
    where it is null, records are dated by the time of archiving.
    """
    now = F.current_timestamp()
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(
        F.monotonically_increasing_id().alias("row"),
        "page_id",
        "url",
        _digest(payload).alias("digest"),
        F.octet_length(payload).cast("long").alias("bytes"),
        _utc(now if fetched is None else F.coalesce(fetched, now)).alias("date"),
    )
    rows = saved(rows, "page-digests")
    place = F.struct(F.col("page_id").isNull().alias("last"), F.col("page_id"), F.col("row"))
    repeated = rows.filter(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    # Read back from storage, they don't tie the join to their own partitioning, so Spark can split a frequent payload.
    repeated = saved(repeated.filter("n > 1").select("digest", "first"), "repeated-payloads")
    joined = rows.join(repeated, "digest", "left")
    revisit = F.col("first").isNotNull() & (F.col("first.row") != F.col("row"))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_END))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page(F.col("page_id"))),
        field("WARC-Date", F.col("date")),
        F.coalesce(field("WARC-Target-URI", F.regexp_replace("url", r"[\r\n]", "")), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit(REVISIT_PROFILE)), field("WARC-Refers-To", page(F.col("first.page_id"))))).otherwise(""),
        field("Content-Length", F.col("bytes").cast("string")),
    )
    return joined.select("row", "digest", header.alias("header"))


def write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write ``headers`` (row, digest, header) and each distinct ``payload`` of ``payloads`` once."""
    headers.write.parquet(f"{path}/headers")
    named = payloads.select(_digest(F.col("payload")).alias("digest"), "payload")
    named.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The original records (row, header, payload, digest); a payload that doesn't match its digest stops the job."""
    joined = spark.read.parquet(f"{path}/headers").join(spark.read.parquet(f"{path}/payloads"), "digest")
    checked = F.when(_digest(F.col("payload")) == F.col("digest"), F.col("digest")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    )
    return joined.select("row", "header", "payload", checked.alias("digest"))


def write_warc_files(records: DataFrame, path: str) -> None:
    """Write records as gzipped WARC files, each record followed by two line ends."""
    whole = F.concat("header", F.lit(_END), F.col("payload"))
    records.select(whole.alias("value")).write.option("lineSep", _END * 2).option("compression", "gzip").text(path)


def _records(path: str, content: bytes) -> Iterator[tuple[str, str, bytes]]:
    """(path, header, payload) of each record of a file, unpacked piece by piece."""
    stream = gzip.open(io.BytesIO(content)) if content.startswith(b"\x1f\x8b") else io.BytesIO(content)
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = b"".join(lines).decode("utf-8", "replace")
        length = re.search(r"(?im)^content-length:\s*(\d+)", header)
        payload = stream.read(int(length[1])) if length else b""
        if not header.startswith("WARC/") or not length or len(payload) < int(length[1]):
            raise ValueError(f"{path}: damaged record {header[:200]!r}")
        yield path, header, payload


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """The records (path, header, payload) of WARC files from any source, gzipped or not.

    A task reads one file at a time and holds it packed, so files may have up
    to 2 GB.  An incomplete record stops the job.
    """

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["path", "header", "payload"]
        for batch in batches:
            rows, size = [], 0
            for name, content in zip(batch["path"], batch["content"]):
                for record in _records(name, content):
                    rows.append(record)
                    size += len(record[2])
                    if size >= BYTES_PER_BATCH:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
            yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInPandas(parse, "path string, header string, payload binary")


def header_field(name: str) -> Column:
    """A field of the ``header`` column; null if it is missing."""
    value = F.regexp_extract("header", rf"(?m)^{name}: (.*)$", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, then read the archive and report each record."""
    pages = read_table(spark, folder, "pages")
    path = new_table_path(spark, "archive")
    write_archive(describe_pages(pages), pages.select(F.coalesce("html", F.lit("")).alias("payload")), path)
    page = lambda name: F.regexp_extract(header_field(name), r"<urn:page:(.*)>", 1).try_cast("long")
    return read_archive(spark, path).select(
        page("WARC-Record-ID").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"),
        header_field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
    )
