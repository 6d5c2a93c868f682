"""Write pages as WARC archives and read archives back, joining segmented records.

Each page becomes an HTTP response record with a chunked body. A record longer than one segment is
continued in further records that name the first one, carry their segment number and, in the last,
the total length. Pages whose payload was already archived become ``revisit`` records without a body.
Reading gathers the segments of each record by that name, orders them by number, checks the total
length and undoes the chunked framing. Archives are written and read by Spark's own file formats, so
they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .skew import with_group_values

CHUNK = 4096


def chunked(payload: bytes) -> bytes:
    """``payload`` in chunked transfer framing."""
    parts = [payload[i : i + CHUNK] for i in range(0, len(payload), CHUNK)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of a chunked body, or None if its framing is broken."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        size = re.match(rb"[0-9A-Fa-f]+", body[at:line]) if line >= 0 else None
        if not size:
            return None
        n = int(size[0], 16)
        if n == 0:
            return b"".join(out)
        at = line + 2 + n
        if body[at : at + 2] != b"\r\n":
            return None
        out.append(body[line + 2 : at])
        at += 2


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def head(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items() if v is not None)]
    return ("\r\n".join(re.sub(r"[\r\n]+", " ", x) for x in lines) + "\r\n\r\n").encode()


def records(page: tuple, segment_bytes: int) -> Iterator[bytes]:
    """The WARC records of one page: (row number, key, url, payload, key of the page it repeats)."""
    row, key, url, payload, original = page
    digest = f"sha1:{sha1_base32(payload)}"
    http = {"Content-Type": "text/html; charset=utf-8"}
    if original is None:
        block = head("HTTP/1.1 200 OK", http | {"Transfer-Encoding": "chunked"}) + chunked(payload)
    else:
        block = head("HTTP/1.1 200 OK", http | {"Content-Length": len(payload)})
    name = lambda n: f"<urn:uuid:{hashlib.md5(f'{row}/{key}/{n}'.encode()).hexdigest()}>"
    about = {"WARC-Target-URI": url, "WARC-Page-ID": key, "WARC-Payload-Digest": digest, "WARC-Refers-To-Page-ID": original}
    segments = [block[i : i + segment_bytes] for i in range(0, len(block), segment_bytes)]
    for n, segment in enumerate(segments, 1):
        fields = {"WARC-Type": "continuation" if n > 1 else "response" if original is None else "revisit", "WARC-Record-ID": name(n), "WARC-Date": "1970-01-01T00:00:00Z"}
        fields |= {"WARC-Segment-Number": n if len(segments) > 1 else None, "WARC-Segment-Origin-ID": name(1) if n > 1 else None}
        fields |= {"WARC-Segment-Total-Length": len(block) if n == len(segments) > 1 else None, **(about if n == 1 else {})}
        yield head("WARC/1.1", fields | {"Content-Type": "application/http; msgtype=response", "Content-Length": len(segment)}) + segment


def write_archives(
    pages: DataFrame, path: str, *, key: str = "page_id", url: str = "url", payload: str = "html",
    revisit_from: int = 0, segment_bytes: int = 8192, records_per_file: int = 4000,
) -> None:
    """Archive every row of ``pages`` in gzipped WARC files in the new folder ``path``.

    Of the rows with equal payloads of ``revisit_from`` bytes or more, those with the smallest key
    are responses and the others revisit them; rows with smaller payloads are all responses. A NULL
    payload is empty. Repeated rows are archived as often as they come. A file holds at most
    ``records_per_file`` x ``segment_bytes`` bytes of content.
    """
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).cast("string").alias("key"), F.col(key).alias("order"), F.col(url).alias("url"), body.alias("payload"))
    rows = rows.withColumn("same", F.when(F.length("payload") >= revisit_from, F.sha2("payload", 256)))
    narrow = with_group_values(rows.where("same is not null").select("same", "order"), "same", F.col("order"), first=(F.min("order"), F.min))
    repeats = narrow.where(F.col("order") != F.col("first")).select("order", F.col("first").cast("string").alias("original"), F.col("same").alias("_same")).distinct()
    rows = rows.join(repeats, (rows["order"] == repeats["order"]) & (rows["same"] == repeats["_same"]), "left")
    rows = rows.select(F.monotonically_increasing_id().alias("row"), "key", "url", "payload", "original")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                columns = [c.to_pylist() for c in batch.slice(i, 500).columns]
                # The text format ends each row with a line feed, the last byte of a WARC record.
                made = [r + b"\r\n\r" for page in zip(*columns) for r in records(page, segment_bytes)]
                yield pa.RecordBatch.from_arrays([pa.array(made, pa.binary())], ["value"])

    archive = rows.mapInArrow(write, "value binary").select(F.col("value").cast("string"))
    archive.write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(path)


def parse(stream: io.BufferedIOBase) -> Iterator[tuple[dict, bytes]]:
    """Header fields (names in lower case) and content of each record of one archive."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields.get("content-length", 0)))


SEGMENT = "origin string, segment int, total long, type string, key string, refers_to string, digest string, content binary"


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """One row for each record of the WARC files in ``path``, continuation records included."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                raw = content.as_buffer()
                stream = pa.BufferReader(raw)
                if raw.slice(0, 2).to_pybytes() == b"\x1f\x8b":
                    stream = gzip.GzipFile(fileobj=stream)
                rows = []
                for f, block in parse(io.BufferedReader(stream) if isinstance(stream, gzip.GzipFile) else io.BytesIO(raw)):
                    total, digest = f.get("warc-segment-total-length"), f.get("warc-payload-digest", "")
                    rows.append({
                        "origin": f.get("warc-segment-origin-id", f.get("warc-record-id")), "segment": int(f.get("warc-segment-number", 1)),
                        "total": int(total) if total else None, "type": f.get("warc-type"), "key": f.get("warc-page-id"),
                        "refers_to": f.get("warc-refers-to-page-id"), "digest": digest.removeprefix("sha1:"), "content": block,
                    })
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    text = pa.string()
    schema = pa.schema([("origin", text), ("segment", pa.int32()), ("total", pa.int64()), ("type", text), ("key", text), ("refers_to", text), ("digest", text), ("content", pa.binary())])
    return spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content").mapInArrow(read, SEGMENT)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of the WARC files in ``path``, each joined from its segments.

    Returns (key, record_type, refers_to, payload, payload_bytes, payload_digest, complete). A
    revisit has no payload; its size and digest are those that the record states. ``complete`` is
    false where segments are missing, the total length differs, the framing is broken, or the
    payload does not have the digest stated; such a payload is NULL.
    """
    segments = read_segments(spark, path)
    first = lambda c: F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c)
    whole = segments.groupBy("origin").agg(
        first("type"), first("key"), first("refers_to"), first("digest"), F.max("total").alias("total"),
        F.array_sort(F.collect_list(F.struct("segment", "content"))).alias("parts"),
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                rows = []
                for r in batch.slice(i, 500).to_pylist():
                    block = b"".join(p["content"] for p in r["parts"])
                    numbers = [p["segment"] for p in r["parts"]]
                    fields, _, body = block.partition(b"\r\n\r\n")
                    payload, size = None, None
                    if numbers == [*range(1, len(numbers) + 1)] and (len(block) == r["total"] if r["total"] or len(numbers) > 1 else True):
                        length = re.search(rb"(?i)\r\ncontent-length:\s*(\d+)", fields)
                        if r["type"] == "revisit":
                            size = int(length[1]) if length else None
                        else:
                            payload = unchunked(body) if re.search(rb"(?i)\r\ntransfer-encoding:\s*chunked", fields) else body
                            if payload is not None and r["digest"] and sha1_base32(payload) != r["digest"]:
                                payload = None
                            size = None if payload is None else len(payload)
                    rows.append({
                        "key": r["key"], "record_type": r["type"], "refers_to": r["refers_to"], "payload": payload, "payload_bytes": size,
                        "payload_digest": r["digest"] if payload is None else sha1_base32(payload), "complete": size is not None,
                    })
                yield pa.RecordBatch.from_pylist(rows, schema)

    text = pa.string()
    schema = pa.schema([("key", text), ("record_type", text), ("refers_to", text), ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", text), ("complete", pa.bool_())])
    return whole.mapInArrow(join, "key string, record_type string, refers_to string, payload binary, payload_bytes long, payload_digest string, complete boolean")
