"""Web pages in WARC archives: one gzip member for each record, written through Spark and read back in sequence.

The archives are files of Spark's text writer, so they lie in any folder that Spark can write, and a task that fails
leaves none behind. That writer ends each row with a separator. Here it is the zero byte with which every member of less
than 16 MiB ends anyway; after a longer one it is padding, which gzip readers skip.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelframe.session import work_dir

#: Compressed bytes that are read at a time, and join keys over which the pages of one payload are dealt.
CHUNK, SALTS = 1 << 16, 32
SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
SCHEMA = ("page_id string, record_type string, url string, date string, payload binary, payload_bytes long, payload_digest string, "
          "refers_to string, intact boolean")


def digest(data: bytes) -> str:
    return b32encode(sha1(data).digest()).decode()


def record(page_id: str | None, url: str | None, payload: bytes, original: str | None, date: str) -> bytes:
    """One record with its HTTP headers: a response, or a revisit without payload if there is an ``original`` page."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if original else http + payload
    fields = {
        "WARC-Type": "revisit" if original else "response", "WARC-Record-ID": f"<urn:page:{page_id or ''}>", "WARC-Date": date,
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7F]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Refers-To": original and f"<urn:page:{original}>", "WARC-Profile": SAME if original else None,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    return head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def write(pages: DataFrame, path: str, records_per_file: int = 20_000) -> None:
    """Write a record for every row of ``page_id, url, html`` into archives in the new folder ``path``.

    Of pages with equal payloads the one with the smallest id is kept in full and the others revisit it; so does a null
    id, unless all are null, and repeated rows of the kept page are kept too. Null html is an empty payload, a null url is left out, and white
    space and control characters in urls are percent-encoded. Other columns are not read.
    """
    body = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id"), F.col("url").cast("string"), body.alias("payload"), F.sha2(body, 256).alias("same"))
    first = rows.groupBy("same").agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1 AND first IS NOT NULL")
    first = first.select("same", "first", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"))
    rows = rows.withColumn("salt", F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int")).join(first, ["same", "salt"], "left")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for page in batch.slice(at, 500).to_pylist():
                    packer = zlib.compressobj(wbits=31)
                    member = packer.compress(record(page["id"], page["url"], page["payload"], page["original"], date)) + packer.flush()
                    out.append(member[:-1] if member[-1] == 0 else member)
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], names=["member"])

    rows = rows.select(F.col("page_id").cast("string").alias("id"), "url", "payload", original.cast("string").alias("original"))
    (rows.mapInArrow(members, "member binary").select(F.col("member").cast("string"))
     .write.options(lineSep="\0", maxRecordsPerFile=records_per_file, compression="none").text(path))


def records(archive: bytes) -> Iterator[bytes]:
    """The records of an archive one after another, each decompressed piece by piece up to the end of its member."""
    view, at = memoryview(archive), 0
    while at < len(view):
        if view[at] == 0:
            at += 1
            continue
        unpacker, out = zlib.decompressobj(wbits=31), bytearray()
        while not unpacker.eof:
            piece = view[at:at + CHUNK]
            if not piece:
                raise ValueError("the archive ends inside a record")
            out += unpacker.decompress(piece)
            at += len(piece)
        at -= len(unpacker.unused_data)
        yield bytes(out)


def parse(data: bytes, payloads: bool = True) -> dict:
    """The fields of one record. A record whose length is not the stated one is an error."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = {k.lower(): v for k, _, v in (x.partition(": ") for x in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])}
    size = int(fields["content-length"])
    if not head.startswith(b"WARC/1.") or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"malformed record {fields.get('warc-record-id')}")
    block = rest[:size]
    http, _, payload = block.partition(b"\r\n\r\n")
    full = fields["warc-type"] != "revisit"
    stated = fields["warc-payload-digest"].removeprefix("sha1:")
    length = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
    page = lambda x: x and (x.removeprefix("<urn:page:").removesuffix(">") or None)
    return {
        "page_id": page(fields["warc-record-id"]), "record_type": fields["warc-type"], "url": fields.get("warc-target-uri"), "date": fields["warc-date"],
        "payload": payload if full and payloads else None, "payload_bytes": length, "payload_digest": stated, "refers_to": page(fields.get("warc-refers-to")),
        "intact": fields["warc-block-digest"] == f"sha1:{digest(block)}" and (not full or (stated, length) == (digest(payload), len(payload)))}


def read(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives in ``path``, with ``page_id`` and ``refers_to`` as text.

    ``intact`` tells whether its digests and lengths are right. A revisit has no payload, only the size and digest of the
    one it refers to. Without ``payloads`` that column is null.
    """
    schema = pa.schema([(n, {"binary": pa.binary(), "long": pa.int64(), "boolean": pa.bool_()}.get(t, pa.string()))
                        for n, t in (c.split() for c in SCHEMA.split(", "))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                out = []
                for data in records(archive.as_py()):
                    out.append(parse(data, payloads))
                    if len(out) == 500:
                        yield pa.RecordBatch.from_pylist(out, schema)
                        out = []
                yield pa.RecordBatch.from_pylist(out, schema)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, SCHEMA)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages into new archives and return what these hold, without the payloads."""
    pages = spark.read.parquet(f"{base_dir}/pages.parquet")
    path = work_dir(spark, "llm", f"warc-{uuid.uuid4().hex}")
    write(pages, path)
    kind = pages.schema["page_id"].dataType
    return read(spark, path, payloads=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind), "url", "intact")
