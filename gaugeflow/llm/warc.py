"""Web archives: write pages as WARC records, and put segmented records together again.

A long response is cut into segments: the first is the response record itself, later ones are continuation
records that name it as their origin.  Reading groups them by origin, orders them by segment number, checks
their number and total length, and decodes the chunked transfer framing.  Equal payloads are stored once.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION = b"WARC/1.1"
CHUNK_BYTES = 4096
RECORD_SCHEMA = (
    "record_id string, type string, uri string, refers_to string, payload_digest string, origin_id string,"
    " segment long, total_length long, whole boolean, block binary"
)
FIELDS = {
    "record_id": "warc-record-id",
    "type": "warc-type",
    "uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}


def chunked(payload: bytes) -> bytes:
    """The payload in chunked transfer framing."""
    parts = []
    for at in range(0, len(payload), CHUNK_BYTES):
        part = payload[at : at + CHUNK_BYTES]
        parts += [b"%x\r\n" % len(part), part, b"\r\n"]
    return b"".join([*parts, b"0\r\n\r\n"])


def unchunked(body: bytes) -> bytes:
    """The payload of a body in chunked transfer framing; trailers are dropped, and a broken frame is an error."""
    parts, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
        if len(parts[-1]) < size or body[at - 2 : at] != b"\r\n":
            raise ValueError("a chunk is shorter than it says")


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response."""
    head, _, body = block.partition(b"\r\n\r\n")
    return unchunked(body) if b"transfer-encoding: chunked" in head.lower() else body


def _record(headers: dict[str, object], block: bytes) -> bytes:
    lines = [VERSION, *(f"{k}: {v}".encode() for k, v in headers.items() if v is not None), b"Content-Length: %d" % len(block)]
    # The writer ends every record with the last line feed.
    return b"\r\n".join([*lines, b"", block, b"", b""])[:-1]


def _written(batches: Iterator[pa.RecordBatch], date: str, segment_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            payload, revisits = row["payload"] or b"", row["refers_to"] is not None
            head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            framing = b"Content-Length: %d\r\n\r\n" % len(payload) if revisits else b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
            block = head + framing
            parts = [block[at : at + segment_bytes] for at in range(0, len(block), segment_bytes)]
            # A line break in a URL would end its header line.
            uri = " ".join((row["uri"] or "").split())
            first = {
                "WARC-Type": "revisit" if revisits else "response",
                "WARC-Record-ID": f"<{row['record_id']}>",
                "WARC-Date": date,
                "WARC-Target-URI": uri or None,
                "WARC-Payload-Digest": f"sha256:{row['digest']}",
                "WARC-Refers-To": f"<{row['refers_to']}>" if revisits else None,
                "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisits else None,
                "Content-Type": "application/http; msgtype=response",
            }
            if len(parts) == 1:
                records.append(_record(first, parts[0]))
                continue
            records.append(_record(first | {"WARC-Segment-Number": 1}, parts[0]))
            for n, part in enumerate(parts[1:], 2):
                total = len(block) if n == len(parts) else None
                headers = {
                    "WARC-Type": "continuation",
                    "WARC-Record-ID": f"<{row['record_id']}:{n}>",
                    "WARC-Date": date,
                    "WARC-Segment-Origin-ID": f"<{row['record_id']}>",
                    "WARC-Segment-Number": n,
                    "WARC-Segment-Total-Length": total,
                }
                records.append(_record(headers, part))
        yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])


def with_originals(pages: DataFrame, record_id: str, order: str, smallest_revisit: int = 100) -> DataFrame:
    """Add ``digest`` and ``refers_to``: the record with the smallest ``order`` among those of an equal payload.

    ``refers_to`` is null for that record, for payloads under ``smallest_revisit`` bytes and for payloads seen once.
    """
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    repeated = (
        pages.where(F.octet_length("payload") >= smallest_revisit)
        .groupBy("digest")
        .agg(F.min(F.struct(F.col(order).isNull(), F.col(order), F.col(record_id))).alias("first"), F.count("*").alias("_copies"))
        .where("_copies > 1")
        .select("digest", F.col(f"first.{record_id}").alias("_first"))
    )
    return pages.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("_first") != F.col(record_id), F.col("_first"))).drop("_first")


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 1 << 16, date: datetime | None = None) -> None:
    """Write rows ``(record_id, uri, payload, digest, refers_to)`` as compressed archives in a new folder.

    Rows with ``refers_to`` become revisit records without a payload.  A null payload is empty, and a null URL is
    left out.  Responses of more than ``segment_bytes`` are segmented.
    """
    when = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("record_id", "uri", "payload", "digest", "refers_to")
    records = rows.mapInArrow(lambda it: _written(it, when, segment_bytes), "record binary")
    records.select(F.col("record").cast("string")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse the lines of archives, file after file, into records; only the record being read is held."""
    headers: dict[str, str] | None = None
    body: list[bytes] = []
    wanted, have, file = -1, 0, None
    out: list[dict] = []

    def finish() -> None:
        row = {name: headers.get(field) for name, field in FIELDS.items()}
        row |= {k: row[k].strip("<>") for k in ("record_id", "refers_to", "origin_id") if row[k]}
        row |= {k: int(row[k]) for k in ("segment", "total_length") if row[k]}
        out.append(row | {"whole": have >= wanted, "block": b"".join(body)[:wanted]})

    schema = pa.schema([(n, pa.int64() if n in ("segment", "total_length") else pa.string()) for n in FIELDS] + [("whole", pa.bool_()), ("block", pa.binary())])
    for batch in batches:
        for line, source in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if source != file:
                if wanted >= 0:
                    finish()
                headers, wanted, file = None, -1, source
            if wanted >= 0:
                body += (line, b"\n")
                have += len(line) + 1
                if have < wanted + 2:
                    continue
                finish()
                headers, wanted = None, -1
            elif headers is None:
                headers = {} if line.startswith(b"WARC/") else None
            elif line not in (b"\r", b""):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.strip().lower()] = value.strip()
            else:
                wanted, have, body = int(headers.get("content-length", 0)), 0, []
        if out:
            yield pa.RecordBatch.from_pylist(out, schema)
            out.clear()
    if wanted >= 0:
        finish()
        yield pa.RecordBatch.from_pylist(out, schema)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """All records of the gzip-compressed archives in a folder, as they stand (see ``RECORD_SCHEMA``).

    ``whole`` is false for a record that its file's end cuts short.  A compressed file is read by one task,
    so keep archives near the customary gigabyte or below.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(F.col("value").cast("binary"), F.xxhash64("_metadata.file_path").alias("file")).mapInArrow(_read, RECORD_SCHEMA)


def _joined() -> Column:
    @F.arrow_udf("binary")
    def join(parts: pa.Array) -> pa.Array:
        return pa.array([b"".join(p.as_py()) for p in parts], pa.binary())

    return join("_blocks")


def reassemble(records: DataFrame) -> DataFrame:
    """One row for each logical record, its segments joined in order.

    ``whole`` is false where a segment is missing or the total length differs; such records keep the bytes there
    are.  Segments that are read twice count once.  Records that aren't segmented are passed on unshuffled.
    """
    plain = records.where("segment IS NULL")
    parts = records.where("segment IS NOT NULL").withColumn("origin_id", F.coalesce("origin_id", "record_id"))
    first = ("type", "uri", "refers_to", "payload_digest")
    joined = (
        parts.groupBy("origin_id")
        .agg(
            *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in first],
            F.max("total_length").alias("total_length"),
            F.max("segment").alias("segment"),
            F.min("whole").alias("whole"),
            F.array_sort(F.collect_set(F.struct("segment", "block"))).alias("_parts"),
        )
        .withColumn("_blocks", F.col("_parts.block"))
        .withColumn("block", _joined())
        .withColumn("whole", F.col("whole") & (F.size("_parts") == F.col("segment")) & F.coalesce(F.octet_length("block") == F.col("total_length"), F.lit(False)))
        .withColumn("record_id", F.col("origin_id"))
    )
    return plain.unionByName(joined.select(*plain.columns))


def payload() -> Column:
    """The payload of the HTTP response in ``block``; null for records that aren't whole."""

    @F.arrow_udf("binary")
    def decode(blocks: pa.Array) -> pa.Array:
        return pa.array([None if b.as_py() is None else http_payload(b.as_py()) for b in blocks], pa.binary())

    return decode(F.when(F.col("whole"), F.col("block")))
