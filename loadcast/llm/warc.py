"""WARC archives of web pages: segmented records, chunked transfer framing and revisits.

Records go through Spark's text writer, with the blank line that ends a record
as line separator. So archives are committed as whole files, on any file
system that Spark writes to, and retried tasks leave no half records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadcast.llm.storage import stored
from loadcast.session import work_path

SEGMENT_BYTES = 32 << 10
CHUNK_BYTES = 8 << 10
RECORDS_PER_FILE = 5000
FETCHED_AT = "2024-01-01T00:00:00Z"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Parts of ``size`` bytes or a little less, never inside a character."""
    at = 0
    while at < len(data):
        end = min(at + size, len(data))
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end -= 1
        yield data[at:end]
        at = end


def _chunked(payload: bytes, size: int) -> bytes:
    return b"".join([b"%x\r\n%s\r\n" % (len(part), part) for part in _cut(payload, size)]) + b"0\r\n\r\n"


def _unchunked(body: bytes) -> bytes:
    parts, at = [], 0
    while True:
        line = body.index(b"\r\n", at)
        size = int(body[at:line].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        at = line + 4 + size
        if body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(kind: str, name: str, block: bytes, **more: object) -> str:
    named = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": FETCHED_AT, "Content-Length": len(block)}
    named |= {k.replace("_", "-"): v for k, v in more.items() if v is not None}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in named.items()) + "\r\n" + block.decode()


def _page_records(name: str, url: str | None, html: str | None, refers_to: int | None, segment_bytes: int, chunk_bytes: int) -> Iterator[str]:
    payload = (html or "").encode()
    about = {"WARC_Target_URI": "".join(url.split()) if url else None, "Content_Type": "application/http;msgtype=response", "WARC_Payload_Digest": f"sha1:{_digest(payload)}"}
    if refers_to is not None:
        yield _record("revisit", name, HTTP + b"\r\n", **about, WARC_Refers_To=f"<urn:page:{refers_to}>", WARC_Profile=SAME_PAYLOAD)
        return
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + _chunked(payload, chunk_bytes)
    parts = list(_cut(block, segment_bytes))
    yield _record("response", name, parts[0], **about, WARC_Segment_Number=1 if len(parts) > 1 else None)
    for number, part in enumerate(parts[1:], 2):
        total = len(block) if number == len(parts) else None
        yield _record("continuation", f"{name}:{number}", part, WARC_Segment_Origin_ID=f"<urn:page:{name}>", WARC_Segment_Number=number, WARC_Segment_Total_Length=total)


def write_archives(pages: DataFrame, folder: str, least: int = 0, segment_bytes: int = SEGMENT_BYTES, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write one response or revisit record per page to gzipped WARC files in ``folder``.

    Of pages with equal payloads of ``least`` bytes or more, the one with the
    largest ``page_id`` is the response and the others revisit it. Blocks over
    ``segment_bytes`` go on in continuation records. Null html is an empty
    payload. Rows without ``page_id`` can't be named and are left out. A record is
    named after its page; where rows repeat a ``page_id``, each is written, with a
    number of its own after the page's, and revisits name the page.
    """
    pages = pages.where("page_id is not null").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    digest = F.unhex(F.sha1("html"))
    digests = stored(pages.where(F.octet_length("html") >= least).select("page_id", digest.alias("digest")), "digests")
    last = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("least")).where("least < refers_to").drop("least")
    # A table of its own has a known size: a small one is broadcast, and the pages stay where they are.
    revisits = stored(digests.join(last, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    repeated = stored(pages.groupBy("page_id").count().where("count > 1").select("page_id", F.lit(True).alias("repeated")), "repeated-pages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = zip(*(c.to_pylist() for c in batch.slice(at, 200).columns))
                yield pa.RecordBatch.from_arrays([pa.array([x for r in rows for x in _page_records(*r, segment_bytes, chunk_bytes)], pa.string())], ["value"])

    joined = pages.withColumn("digest", digest).join(revisits, ["page_id", "digest"], "left").join(repeated, "page_id", "left")
    name = F.concat_ws(".", "page_id", F.when(F.col("repeated"), F.monotonically_increasing_id()))
    joined = joined.select(name.alias("name"), "url", "html", "refers_to")
    options = {"lineSep": "\r\n\r\n", "compression": "gzip", "zlib.compress.level": "BEST_SPEED", "maxRecordsPerFile": RECORDS_PER_FILE}
    joined.mapInArrow(run, "value string").write.options(**options).text(folder)


def _parsed(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a gzipped archive, one record in memory at a time."""
    with io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)), 1 << 16) as source:
        while line := source.readline():
            if line.strip():
                fields = {}
                while field := source.readline().strip():
                    name, _, value = field.decode().partition(":")
                    fields[name.lower()] = value.strip()
                yield fields, source.read(int(fields["content-length"]))


def _payload(block: bytes) -> bytes:
    head, _, body = block.partition(b"\r\n\r\n")
    return _unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """One row per response or revisit of the WARC files in ``folder``.

    Returns ``record_id``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, if asked for, ``payload``. Segments are put together by
    their origin, in the order of their numbers; a missing segment or a wrong
    total length is an error. A revisit has the digest in its header and no
    payload of its own, so its ``payload_bytes`` and ``payload`` are null.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")
    columns = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    schema = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    kinds = [pa.string()] * 3 + [pa.int64(), pa.string(), pa.binary()]

    def finished(name: str, kind: str, block: bytes) -> tuple:
        payload = _payload(block)
        return name, kind, None, len(payload), _digest(payload), payload if payloads else None

    def batches_of(rows: Iterator[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in rows:
            held.append(row)
            size += 200 + len(row[-1] or b"")
            if size > 4 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names)

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column(0):
                    for fields, block in _parsed(content.as_py()):
                        if "warc-segment-number" not in fields:
                            if fields["warc-type"] == "revisit":
                                yield fields["warc-record-id"], "revisit", fields["warc-refers-to"], None, fields["warc-payload-digest"].removeprefix("sha1:"), None
                            else:
                                yield finished(fields["warc-record-id"], fields["warc-type"], block)

        yield from batches_of(rows(), columns, kinds)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for content in batch.column(0):
                    for fields, block in _parsed(content.as_py()):
                        if "warc-segment-number" in fields:
                            total = fields.get("warc-segment-total-length")
                            yield fields.get("warc-segment-origin-id", fields["warc-record-id"]), int(fields["warc-segment-number"]), total and int(total), block

        yield from batches_of(rows(), ["origin", "number", "total", "block"], [pa.string(), pa.int32(), pa.int64(), pa.binary()])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for batch in batches:
                for origin, total, parts in zip(*batch.columns):
                    parts = parts.as_py()
                    block = b"".join(p["block"] for p in parts)
                    if [p["number"] for p in parts] != list(range(1, len(parts) + 1)) or len(block) != total.as_py():
                        raise ValueError(f"segments of {origin} are missing or do not add up to the total length")
                    yield finished(origin.as_py(), "response", block)

        yield from batches_of(rows(), columns, kinds)

    parts = files.mapInArrow(segments, "origin string, number int, total long, block binary")
    grouped = parts.groupBy("origin").agg(F.max("total").alias("total"), F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"))
    read = files.mapInArrow(whole, schema).union(grouped.mapInArrow(join, schema))
    return read if payloads else read.drop("payload")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back, with the full payload's size and digest."""
    folder = work_path(spark, "warc")
    write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), folder)
    number = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)[.>]", 1).cast("long")
    records = stored(read_archives(spark, folder, payloads=False).withColumn("page_id", number("record_id")).withColumn("refers_to", number("refers_to")), "records")
    full = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), "payload_digest", F.col("payload_bytes").alias("full_bytes")).distinct()
    joined = records.join(full, ["refers_to", "payload_digest"], "left")
    return joined.select("page_id", F.coalesce("payload_bytes", "full_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
