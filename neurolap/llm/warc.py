"""WARC archives in which repeated payloads are stored once.

Pages are matched by the digest of their payload. Of equal payloads the page with the largest id
keeps its content as a response record; the others become revisit records that name it. All
headers are written anew. Archives go to shared storage through Spark's own writer, so a lost
executor's files are written again and never seen twice.
"""

from __future__ import annotations

import hashlib
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neurolap.session import run_dir
from neurolap.sources.tables import read_table

_BREAK = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages with their payload's size and SHA-1, and which page holds the payload.

    Takes ``page_id``, ``url`` and ``html`` (null: empty). ``refers_to`` is the largest page_id
    with the same payload where that is another page and the payload has at least ``least_bytes``;
    else null. Rows repeated with that largest id all keep their content.

    The join is on the digest, of which a popular one is split over tasks at run time.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1(F.col("payload").cast("binary"))}
    )
    headers = pages.select("page_id", payload.alias("p")).where(F.octet_length("p") >= least_bytes)
    originals = headers.groupBy(F.sha1(F.col("p").cast("binary")).alias("payload_digest")).agg(F.max("page_id").alias("original"))
    matched = rows.join(originals, "payload_digest", "left")
    return matched.withColumn("refers_to", F.when(~F.col("original").eqNullSafe(F.col("page_id")), F.col("original"))).drop("original")


def write_archives(resolved: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z", records_per_file: int = 4000) -> None:
    """Write one record per row of ``resolve_revisits`` to gzipped WARC files in ``folder``."""
    identity = lambda page: F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(":"), F.col("payload_digest"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK))
    revisit = F.col("refers_to").isNotNull()
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}{_BREAK}"), F.when(revisit, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"WARC/1.1{_BREAK}"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", identity(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("WARC-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", identity(F.col("refers_to"))), line("WARC-Profile", F.lit(_PROFILE)))).otherwise(""),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_BREAK),
        block,
    )
    # A record ends with two line breaks, which the text writer puts behind every row.
    writer = resolved.select(record.alias("value")).write.option("lineSep", _BREAK * 2).option("compression", "gzip")
    writer.option("maxRecordsPerFile", records_per_file).text(folder)


def parse_records(data: bytes):
    """(headers by lower-case name, content block) of each record of an uncompressed WARC file."""
    at = 0
    while at < len(data):
        end = data.index(b"\r\n\r\n", at)
        version, *lines = data[at:end].decode("utf-8").split(_BREAK)
        if not version.startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        headers = {name.lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
        size = int(headers["content-length"])
        yield headers, data[end + 4 : end + 4 + size]
        at = end + 4 + size + 4


def _unzip(data: bytes) -> bytes:
    """All members of a gzip file."""
    parts = []
    while data:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(data))
        data = member.unused_data
    return b"".join(parts)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: page_id, url, record_type, payload_bytes,
    payload_digest, refers_to, and the payload of responses. A response whose payload does not
    match its digest raises an error."""

    def page(identity: str | None) -> int | None:
        number = identity.split(":")[2] if identity else ""
        return int(number) if number else None

    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "refers_to": pa.int64(), "payload": pa.string()}

    def read(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for headers, block in parse_records(_unzip(content.as_py())):
                    digest, kind = headers["warc-payload-digest"].removeprefix("sha1:"), headers["warc-type"]
                    payload = block.partition(b"\r\n\r\n")[2] if kind == "response" else None
                    if payload is not None and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
                    rows.append((page(headers["warc-record-id"]), headers["warc-target-uri"], kind, int(headers["warc-payload-length"]), digest, page(headers.get("warc-refers-to")), payload and payload.decode("utf-8")))
                columns = zip(*rows) if rows else [()] * len(kinds)
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    return files.mapInArrow(read, "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload string")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages with repeated payloads as revisits, and list the records read back."""
    archives = run_dir(spark, "warc")
    write_archives(resolve_revisits(read_table(spark, folder, "pages")), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
