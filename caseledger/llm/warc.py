"""WARC archives that store each payload once.

Records' headers, without their payloads, are grouped by payload digest to find each
payload's original; records then join the original of their digest, and those that repeat
it are written as revisits: fresh headers that refer to the original, and no payload.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseledger.llm.batches import fresh_folder, read_table, row_key

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = re.compile(r"<urn:page:(-?\d*):-?\d+>")


def resolve_revisits(pages: DataFrame, smallest: int = 1000, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> DataFrame:
    """Every page with ``digest`` (hex SHA-1 of the UTF-8 payload), ``size``, ``record`` (an id unique
    to the row) and ``original``: null, or the record that a revisit refers to.

    Of equal payloads of at least ``smallest`` bytes, the page with the largest id is the original;
    of repeated rows with that id, one. Null payloads are empty, null ids the smallest.
    ``pages`` should come straight from files: rows are told apart by their places there.
    """
    payload = F.coalesce(payload_column, F.lit(""))
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.col(url_column).alias("url"),
        payload.alias("payload"),
        F.sha1(payload.cast("binary")).alias("digest"),
        F.octet_length(payload).cast("long").alias("size"),
        row_key(pages).alias("row"),
    )
    headers = rows.where(F.col("size") >= smallest).groupBy("digest")
    originals = headers.agg(F.max(F.struct("page_id", "row")).alias("first"), F.count("*").alias("copies"))
    rows = rows.join(originals.where("copies > 1").drop("copies"), "digest", "left")
    name = lambda page, row: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), row, F.lit(">"))
    return rows.select(
        "page_id",
        "url",
        "payload",
        "digest",
        "size",
        name(F.col("page_id"), F.col("row")).alias("record"),
        F.when(F.col("first.row") != F.col("row"), name(F.col("first.page_id"), F.col("first.row"))).alias("original"),
    )


def write_archives(resolved: DataFrame, path: str, records_per_file: int = 10_000) -> None:
    """Write resolved pages to a new folder as gzipped WARC 1.1 files."""
    revisit = F.col("original").isNotNull()
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(END))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}"),
        line("Content-Length", F.col("size")),
        F.lit(END),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{END}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.col("record")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.now(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]", "%20")), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisit, F.concat(line("WARC-Refers-To", F.col("original")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit(f"Content-Type: application/http;msgtype=response{END}"),
        line("Content-Length", F.octet_length(block)),
        F.lit(END),
        block,
    )
    writer = resolved.select(record.alias("value")).write.option("maxRecordsPerFile", records_per_file)
    writer.option("lineSep", 2 * END).option("compression", "gzip").text(path)


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and payload of each record of a gzipped archive.

    Raises ValueError where a record is cut off or its payload doesn't match its digest.
    """
    stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(archive)), 1 << 20)

    def headers() -> dict[str, str]:
        lines = iter(lambda: stream.readline().decode().rstrip(END), "")
        return {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}

    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        found = headers()
        after = stream.tell() + int(found["content-length"])
        stream.readline()  # the HTTP status
        found["payload-length"] = headers()["content-length"]
        payload = stream.read(after - stream.tell())
        kept = int(found["payload-length"]) if found["warc-type"] == "response" else 0
        digest = hashlib.sha1(payload).hexdigest()
        if len(payload) != kept or kept and found["warc-payload-digest"] != f"sha1:{digest}" or stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"damaged record {found['warc-record-id']}")
        yield found, payload


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives under ``path``: ``page_id``, ``payload_bytes`` and
    ``payload_digest`` of the full payload, ``record_type`` and, for revisits, ``refers_to``."""

    def page(name: str | None) -> int | None:
        digits = RECORD_ID.fullmatch(name)[1] if name else ""
        return int(digits) if digits else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema({"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64()})
        for batch in batches:
            for content in batch.column(0):
                rows = [
                    (page(h["warc-record-id"]), int(h["payload-length"]), h["warc-payload-digest"].removeprefix("sha1:"), h["warc-type"], page(h.get("warc-refers-to")))
                    for h, _ in parse_records(content.as_py())
                ]
                columns = zip(*rows) if rows else [()] * len(schema)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages as deduplicated archives and return what reading them back gives."""
    path = fresh_folder(spark, "warc")
    write_archives(resolve_revisits(read_table(spark, root, "pages")), path)
    return read_archives(spark, path)
