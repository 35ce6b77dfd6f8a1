"""Web archives: pages as WARC records in Zstandard files, written and read by Spark tasks.

Each file is a complete `.warc.zst` archive.  A skippable frame at its start holds the dictionary
that all its records are compressed with, and every record is a frame of its own, so that it
can be decoded alone.  A payload that several pages share is kept once: the page with the
smallest id is the `response`, the others are `revisit` records that refer to it.

Spark's text sink writes the files, so they land on any store that Spark can reach and a task
that is lost leaves nothing behind.  What the sink puts after every line is here an empty
skippable frame, which readers of Zstandard pass over.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adsift.llm.subwords import small_batches
from adsift.session import stored

DICTIONARY_FRAME, EMPTY_FRAME = 0x184D2A5D, "P*M\x18\0\0\0\0"
RECORDS_PER_FILE = 5000
_END = b"\r\n\r\n"


def page_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: bytes, date: str,
                first: int | None) -> bytes:
    """One WARC record.  With `first`, the page whose payload this one repeats, it holds the
    HTTP header only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}".encode() + _END
    block = http if first is not None else http + payload
    record_id = f"urn:page:{page_id}" if page_id is not None else f"urn:sha1:{base64.b32encode(digest).decode()}"
    lines = ["WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <{record_id}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{base64.b32encode(digest).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if first is not None:
        lines += [f"WARC-Refers-To: <urn:page:{first}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + _END + block + _END


def _dictionary(pages: DataFrame, date: str, pages_read: int = 500, size: int = 65536) -> bytes:
    """A compression dictionary trained on the first 8 KB of some pages; empty if there are too few."""
    sample = pages.where(F.length("payload") > 0).select(F.substring("payload", 1, 8192).alias("payload")) \
        .limit(pages_read).collect()
    try:
        return zstandard.train_dictionary(size, [page_record(
            i, None, bytes(row.payload), 0, b"", date, None) for i, row in enumerate(sample)]).as_bytes()
    except zstandard.ZstdError:
        return b""


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 0) -> None:
    """Writes `pages` (`page_id`, `url`, `payload` in bytes) as archives to the new folder `path`.

    Of pages with equal payloads of `min_revisit_bytes` or more, only that with the smallest
    id holds the payload.  A null payload counts as empty; a null URL is left out.  Rows
    without an id are kept under their payload's digest; rows that repeat the id and payload
    of a response are responses too.
    """
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("bigint"), "url", payload.alias("payload"))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    dictionary = _dictionary(pages, date)
    lead = [DICTIONARY_FRAME.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary] \
        if dictionary else []

    hashed = pages.withColumn("hash", F.unhex(F.sha2("payload", 256)))
    # Stored, so that a payload that very many pages share can be split in the join.
    firsts = stored(hashed.where(F.length("payload") >= min_revisit_bytes).groupBy("hash").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "shared-payloads")
    revisits = stored(hashed.select("page_id", "hash").join(firsts, "hash").where("page_id > first").distinct(),
                      "revisits")

    def compress(batches):
        used = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        if used:
            used.precompute_compress(level=3)
        compressor, n = zstandard.ZstdCompressor(level=3, dict_data=used, write_checksum=True), 0
        for batch in small_batches(batches, "payload"):
            frames = []
            for page_id, url, data, first in zip(*(batch[c].to_pylist() for c in ("page_id", "url", "payload", "first"))):
                if n % RECORDS_PER_FILE == 0:
                    frames += lead  # the sink starts a new file here
                n += 1
                frames.append(compressor.compress(page_record(
                    page_id, url, data, len(data), hashlib.sha1(data).digest(), date, first)))
            yield pa.record_batch({"frame": pa.array(frames, pa.binary())})

    records = hashed.join(revisits, ["page_id", "hash"], "left").select("page_id", "url", "payload", "first")
    records.mapInArrow(compress, "frame binary").select(F.col("frame").cast("string")).write \
        .option("lineSep", EMPTY_FRAME).option("maxRecordsPerFile", RECORDS_PER_FILE + len(lead)).text(path)


def archive_frames(data: bytes) -> Iterator[bytes | None]:
    """The contents of an archive's record frames.  What follows a damaged frame can't be
    told apart; None stands for it."""
    view, at = memoryview(data), 0
    decompressor = zstandard.ZstdDecompressor()
    while at < len(view):
        magic = int.from_bytes(view[at:at + 4], "little")
        if magic >> 4 == DICTIONARY_FRAME >> 4:
            start = at + 8
            end = start + int.from_bytes(view[at + 4:start], "little")
            if magic == DICTIONARY_FRAME and at == 0:
                dictionary = bytes(view[start:end])
                if dictionary[:4] == zstandard.FRAME_HEADER:
                    dictionary = decompressor.decompressobj().decompress(dictionary)
                decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
            at = end
            continue
        frame, parts, step = decompressor.decompressobj(), [], 1 << 13
        try:
            while not frame.eof and at < len(view):
                parts.append(frame.decompress(view[at:at + step]))
                at, step = min(at + step, len(view)), 2 * step
        except zstandard.ZstdError:
            yield None
            return
        if not frame.eof:
            yield None
            return
        at -= len(frame.unused_data)
        yield b"".join(parts)


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(record: bytes | None) -> dict:
    """A record's fields, or the first `problem` found with its headers, lengths or digest."""
    if record is None:
        return {"problem": "damaged frame"}
    head, _, rest = record.partition(_END)
    version, fields = _fields(head)
    if version not in ("WARC/1.0", "WARC/1.1"):
        return {"problem": "no WARC version"}
    out = {"record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
           "url": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None}
    if missing := {"warc-record-id", "warc-type", "warc-date", "content-length"} - fields.keys():
        return out | {"problem": f"no {min(missing)}"}
    if fields["content-length"] != str(len(rest) - len(_END)) or not rest.endswith(_END):
        return out | {"problem": "wrong content-length"}
    block, size = rest[:-len(_END)], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(_END)
        size = _fields(http)[1].get("content-length")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if out["record_type"] == "revisit":  # only tells the size of the payload that it repeats
        return out | {"payload_digest": digest, "payload_bytes": int(size) if size and size.isdecimal() else None}
    if size not in (None, str(len(block))):
        return out | {"problem": "wrong payload length"}
    own = base64.b32encode(hashlib.sha1(block).digest()).decode()
    if digest not in (None, own):
        return out | {"problem": "wrong payload digest"}
    return out | {"payload_digest": own, "payload_bytes": len(block), "payload": block}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all Zstandard archives in `path`, one row each: `record_id`,
    `record_type`, `url`, `refers_to` (a record id), `payload_digest` (SHA-1 in base 32),
    `payload_bytes`, `payload` (null for a revisit) and `problem`, which is null for a valid record.
    """
    schema = ("record_id string, record_type string, url string, refers_to string, payload_digest string, "
              "payload_bytes bigint, payload binary, problem string")
    kinds = pa.schema([(name, {"bigint": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
                       for name, kind in (field.split() for field in schema.split(", "))])

    def parse(batches):
        for batch in batches:
            for archive in batch["content"]:
                rows, size = [], 0
                for record in archive_frames(archive.as_py()):
                    rows.append(parse_record(record))
                    size += len(record or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, schema)
