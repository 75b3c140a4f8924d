"""Write web pages as WARC archives and read archives back.

Payloads are framed in HTTP chunks. A record whose block is long is split into
segments: the first one and ``continuation`` records that name it as their
origin. Reading groups segments by origin, orders them by number, checks the
stated total length and undoes the chunk framing. Of pages with equal payloads
only the one with the smallest page_id carries it; the others are ``revisit``
records that refer to it.

Spark writes and reads the files, so archives may lie in any store it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larkspur.llm.words import slices
from larkspur.session import run_dir

CHUNK_BYTES = 16_384
SEGMENT_BYTES = 65_536
PAGES_PER_FILE = 2_000
MIN_REVISIT_BYTES = 0
CAPTURED_AT = "2026-01-01T00:00:00Z"

END = b"\r\n\r\n"
_NAME = "urn:page:"


def digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int = CHUNK_BYTES) -> bytes:
    """HTTP/1.1 chunked transfer framing."""
    parts = [payload[i:i + size] for i in range(0, len(payload), size)]
    return b"".join(b"%x\r\n%b\r\n" % (len(p), p) for p in parts) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes:
    """The payload within chunked framing; chunk extensions are skipped, a cut-off body is an error."""
    out, at = [], 0
    while True:
        end = body.index(b"\r\n", at)
        size = int(body[at:end].split(b";")[0], 16)
        if not size:
            return b"".join(out)
        if len(body) < end + 4 + size:
            raise ValueError("chunk is cut off")
        out.append(body[end + 2:end + 2 + size])
        at = end + 4 + size


def _record(fields: dict[str, object], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block


def page_records(page_id: int, url: str | None, payload: bytes, original: int | None,
                 segment: int = SEGMENT_BYTES) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each; ``original`` makes it a revisit."""
    name = f"<{_NAME}{page_id}>"
    target = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m.group()):02X}", url) if url else None
    fields = {"WARC-Type": "response" if original is None else "revisit", "WARC-Record-ID": name,
              "WARC-Date": CAPTURED_AT, "WARC-Target-URI": target,
              "WARC-Payload-Digest": f"sha1:{digest(payload)}", "Content-Type": "application/http;msgtype=response"}
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    if original is not None:
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record(fields | {"WARC-Profile": profile, "WARC-Refers-To": f"<{_NAME}{original}>"},
                      head + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = head + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload)
    if len(block) <= segment:
        yield _record(fields, block)
        return
    pieces = [block[i:i + segment] for i in range(0, len(block), segment)]
    yield _record(fields | {"WARC-Segment-Number": 1}, pieces[0])
    for number, piece in enumerate(pieces[1:], 2):
        yield _record({"WARC-Type": "continuation", "WARC-Record-ID": f"<{_NAME}{page_id}:{number}>",
                       "WARC-Date": CAPTURED_AT, "WARC-Target-URI": target, "WARC-Segment-Origin-ID": name,
                       "WARC-Segment-Number": number,
                       "WARC-Segment-Total-Length": len(block) if number == len(pieces) else None}, piece)


def _write_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "html"):
        rows = zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "original")))
        yield pa.record_batch({"record": pa.array(
            [END.join(page_records(page_id, url, (html or "").encode(), original))
             for page_id, url, html, original in rows], pa.binary())})


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one record per page, in segments if long, to gzipped WARC files in the new folder ``path``.

    Needs a unique page_id, url and html (null: empty payload). Equal payloads of
    at least ``min_revisit_bytes`` are stored once. An empty table writes no record.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    found = pages.select("page_id", F.unhex(F.sha2(payload, 256)).alias("payload_hash"), F.length(payload).alias("size"))
    found = found.where(F.col("size") >= min_revisit_bytes)
    first = found.groupBy("payload_hash").agg(F.min("page_id").alias("original"), F.count(F.lit(1)).alias("copies"))
    again = (found.join(first.where("copies > 1"), "payload_hash").where("page_id <> original")
             .select("page_id", "original"))
    records = pages.join(again, "page_id", "left").mapInArrow(_write_records, "record binary")
    # The text writer ends every row with the line separator: the two blank lines that end a record.
    (records.select(F.col("record").cast("string")).write.option("lineSep", END.decode())
     .option("maxRecordsPerFile", PAGES_PER_FILE).option("compression", "gzip").text(path))


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record of an uncompressed archive."""
    at = 0
    while at < len(archive):
        end = archive.index(END, at)
        lines = archive[at:end].decode().split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no WARC record at byte {at}")
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        start = end + len(END)
        stop = start + int(fields["content-length"])
        if stop > len(archive):
            raise ValueError("record is cut off")
        yield fields, archive[start:stop]
        at = stop + len(END)


def gunzipped(data: bytes) -> bytes:
    """Contents of all gzip members in a row; other data as it is."""
    out = []
    while data[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        out.append(member.decompress(data))
        data = member.unused_data
    return b"".join(out) if out else data


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"record_id": pa.string(), "number": pa.int32(), "record_type": pa.string(), "refers_to": pa.string(),
             "stated_digest": pa.string(), "total": pa.int64(), "block": pa.binary()}
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for fields, block in parse_records(gunzipped(content.as_py())):
                total = fields.get("warc-segment-total-length")
                more = fields["warc-type"] == "continuation"
                rows.append((fields.get("warc-segment-origin-id", fields["warc-record-id"]),
                             int(fields.get("warc-segment-number", 0)), None if more else fields["warc-type"],
                             fields.get("warc-refers-to"), fields.get("warc-payload-digest"),
                             int(total) if total else None, block))
                if len(rows) == 500:
                    yield _table(rows, kinds)
                    rows = []
            if rows:
                yield _table(rows, kinds)


def _table(rows: list[tuple], kinds: dict[str, pa.DataType]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds.values())], list(kinds))


def payload_of(block: bytes, record_type: str) -> tuple[bytes | None, int]:
    """Payload and its length; a revisit has only the length, from its HTTP header."""
    head, _, body = block.partition(END)
    fields = {k.lower(): v.strip() for k, _, v in (x.partition(b":") for x in head.split(b"\r\n")[1:])}
    if record_type == "revisit":
        return None, int(fields[b"content-length"])
    payload = unchunked(body) if fields.get(b"transfer-encoding", b"").lower() == b"chunked" else body
    return payload, len(payload)


def _payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}
    number = lambda name: None if name is None else int(name.strip("<>").removeprefix(_NAME))
    for part in slices(batches, "block"):
        rows = []
        for name, kind, refers_to, stated, total, block in zip(*(part.column(c).to_pylist() for c in (
                "record_id", "record_type", "refers_to", "stated_digest", "total", "block"))):
            if total is not None and total != len(block):
                raise ValueError(f"{name}: segments hold {len(block)} of {total} bytes")
            payload, size = payload_of(block, kind)
            found = stated.removeprefix("sha1:")
            if payload is not None and digest(payload) != found:
                raise ValueError(f"{name}: the payload does not match its digest")
            rows.append((number(name), size, found, kind, number(refers_to), payload))
        if rows:
            yield _table(rows, kinds)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The pages in the WARC files of a folder: page_id, payload_bytes, payload_digest, record_type, refers_to, payload.

    Segments are put together and lengths and digests verified; an archive that
    fails this is an error. A revisit has no payload of its own.
    """
    segments = (spark.read.format("binaryFile").load(path).select("content")
                .mapInArrow(_segments, "record_id string, number int, record_type string, refers_to string, "
                                       "stated_digest string, total long, block binary"))
    joined = segments.where("number > 0").groupBy("record_id").agg(
        F.max("record_type").alias("record_type"), F.max("refers_to").alias("refers_to"),
        F.max("stated_digest").alias("stated_digest"), F.max("total").alias("total"),
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"))
    joined = joined.withColumn("block", F.expr(
        "aggregate(parts, cast('' as binary), (all, part) -> concat(all, part.block))")).drop("parts")
    whole = segments.where("number = 0").select(joined.columns)
    return whole.unionByName(joined).mapInArrow(
        _payloads, "page_id long, payload_bytes long, payload_digest string, record_type string, "
                   "refers_to long, payload binary")


def run_warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, then list what the archives hold."""
    path = run_dir(spark, "warc")
    write_archives(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return read_archives(spark, path).drop("payload")
