"""Web archives (WARC) compressed with Zstandard, one frame per record.

An archive begins with a skippable frame that holds a dictionary, which every record's
frame needs. Archives are written and read through Spark, so they can lie wherever Spark
can write. Frames are joined by empty skippable frames, which every reader passes over.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelane.llm.tables import saved

DICTIONARY_FRAME = 0x184D2A5D
# An empty skippable frame: magic number 0x184D2A50 and length 0, all of it ASCII.
BETWEEN = "P*M\x18\0\0\0\0"
ARCHIVE_FRAMES = 20_000  # frames of an archive, its dictionary included
DICTIONARY_BYTES = 16_384
SAMPLE_BYTES = 1 << 20
FED_BYTES = 1 << 14      # compressed bytes given to the decompressor at once
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary, problem string")


def digest_text(sha1: bytes) -> str:
    """A SHA-1 digest in upper-case base 32, as archives name it."""
    return base64.b32encode(sha1).decode()


def record_bytes(row: dict) -> bytes:
    """One WARC record. A revisit names the length of its payload but doesn't hold it."""
    payload = row["payload"] or b""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n").encode()
    revisit = row["record_type"] == "revisit"
    block = http if revisit else http + payload
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["target_uri"] or row["record_id"])
    head = ["WARC/1.1", f"WARC-Type: {row['record_type']}", f"WARC-Record-ID: <{row['record_id']}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {uri}", "Content-Type: application/http; msgtype=response",
            f"WARC-Payload-Digest: sha1:{digest_text(bytes.fromhex(row['payload_digest']))}", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{row['refers_to']}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """Read one record and check its headers, lengths and digest; raises ValueError on a fault."""
    head, mark, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    if not mark or version not in ("WARC/1.0", "WARC/1.1"):
        raise ValueError("no WARC header")
    fields = {}
    for line in lines:
        name, colon, value = line.partition(":")
        if not colon:
            raise ValueError(f"header without a colon: {line[:80]}")
        fields[name.strip().lower()] = value.strip()
    missing = [n for n in ("warc-type", "warc-record-id", "warc-date", "content-length") if n not in fields]
    if missing:
        raise ValueError(f"no {', '.join(missing)}")
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"block isn't {length[:20]} bytes long")
    block, kind = rest[:-4], fields["warc-type"]
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
        size = int(stated[1]) if stated else len(payload)
        if kind != "revisit" and size != len(payload):
            raise ValueError(f"payload isn't {size} bytes long")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or digest_text(hashlib.sha1(payload).digest())
    if kind != "revisit" and digest != digest_text(hashlib.sha1(payload).digest()):
        raise ValueError("payload doesn't match its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": kind,
            "target_uri": fields.get("warc-target-uri"), "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
            "payload_digest": digest, "payload_bytes": size, "payload": None if kind == "revisit" else payload, "problem": None}


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary trained on an archive's first records; none if they are too few or too small."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, records, k=200, d=8)
    except zstandard.ZstdError:
        return None


def _archives(frames: int):
    """The frames of one archive after another; each but the last has as many as ``frames`` says."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record_bytes(row) for batch in batches for k in range(0, len(batch), 64) for row in batch.slice(k, 64).to_pylist())
        for record in rows:
            yield from _archive(chain([record], islice(rows, frames - 2)))
    return run


def _archive(rows: Iterator[bytes]) -> Iterator[pa.RecordBatch]:
    """The dictionary frame and a frame per record of one archive, holding back only the first records."""
    first, size = [], 0
    for record in rows:
        first.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    dictionary = _dictionary([r[:SAMPLE_BYTES // 8] for r in first])
    raw = dictionary.as_bytes() if dictionary else b""
    # Without a dictionary an empty frame takes its place, so that archives end where files do.
    out = [struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw if raw else b""]
    writer = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    held = 0
    for records in (first, rows):
        for record in records:
            out.append(writer.compress(record))
            held += len(out[-1])
            if held > SAMPLE_BYTES:
                yield pa.record_batch({"frame": pa.array(out, pa.binary())})
                out, held = [], 0
    if out:
        yield pa.record_batch({"frame": pa.array(out, pa.binary())})


def write_archives(records: DataFrame, path: str, frames: int = ARCHIVE_FRAMES) -> None:
    """Write ``records`` as archives of at most ``frames`` frames, two at least, under ``path``.

    Each has a dictionary of its own and is small enough to be read by one task.

    Columns: record_id, record_type (response or revisit), target_uri, refers_to,
    payload_digest (SHA-1 in hexadecimal), payload_bytes and payload (binary). A null payload is empty.
    """
    columns = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "payload_bytes", "payload"]
    (records.select(*columns).mapInArrow(_archives(frames), "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", BETWEEN).option("maxRecordsPerFile", frames).text(path))


def frames_of(data: bytes) -> Iterator[bytes]:
    """Records of an archive, decompressed one frame at a time. Raises ValueError or ZstdError on damage."""
    view, at, dictionary = memoryview(data), 0, None
    while at < len(data):
        magic, size = struct.unpack_from("<II", data, at) if len(data) - at >= 8 else (0, 0)
        if magic & 0xFFFFFFF0 == 0x184D2A50:
            if at + 8 + size > len(data):
                raise ValueError("skippable frame is cut short")
            if magic == DICTIONARY_FRAME and at == 0:
                raw = bytes(view[8:8 + size])
                if raw[:4] == b"\x28\xb5\x2f\xfd":
                    raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
                dictionary = zstandard.ZstdCompressionDict(raw)
            at += 8 + size
            continue
        frame = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        record = []
        while not frame.eof:
            if at >= len(data):
                raise ValueError("frame is cut short")
            record.append(frame.decompress(view[at:at + FED_BYTES]))
            at = min(at + FED_BYTES, len(data)) - len(frame.unused_data)
        yield b"".join(record)


def _records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [pa.string()] * 5 + [pa.int64(), pa.binary(), pa.string()]

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r.get(n) for r in rows], t) for n, t in zip(names, kinds)], names=names)

    for batch in batches:
        for k in range(len(batch)):
            rows, held = [], 0
            try:
                for data in frames_of(batch.column("content")[k].as_py()):
                    try:
                        rows.append(parse_record(data))
                    except ValueError as fault:
                        rows.append({"problem": str(fault)})
                    held += len(data)
                    if held > 4 * SAMPLE_BYTES:
                        yield batch_of(rows)
                        rows, held = [], 0
            except (ValueError, zstandard.ZstdError) as fault:
                rows.append({"problem": f"archive is damaged: {fault}"})
            yield batch_of(rows)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives under ``path``.

    A record whose headers, lengths or digest are wrong is a row with ``problem`` alone; so
    is the place from which an archive can't be decompressed. Each archive is read by one task.
    """
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(_records, RECORD)


def page_records(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive records for ``pages`` (page_id, url, html): equal payloads are stored once.

    Of pages whose payload is equal and at least ``least_bytes`` long, the one with the
    largest page_id is a response and the others revisit it; rows that repeat that page_id
    are all responses. A null html is an empty payload. Rows without page_id are responses.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    payload = pages.select("page_id", F.col("url").cast("string").alias("target_uri"), html.alias("payload"),
                           F.sha1(html).alias("sha1"), F.length(html).cast("long").alias("payload_bytes"))
    same = ["sha1", "payload_bytes"]
    stored = saved(payload.where((F.col("payload_bytes") >= least_bytes) & F.col("page_id").isNotNull())
                   .groupBy(*same).agg(F.max("page_id").alias("stored"), F.min("page_id").alias("first"))
                   .where("first < stored").drop("first"))
    found = payload.join(stored, same, "left")
    revisit = F.col("page_id") < F.col("stored")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")))
    return found.select(
        name.alias("record_id"), F.when(revisit, "revisit").otherwise("response").alias("record_type"), "target_uri",
        F.when(revisit, F.concat(F.lit("urn:page:"), "stored")).alias("refers_to"), F.col("sha1").alias("payload_digest"),
        "payload_bytes", F.when(revisit, None).otherwise(F.col("payload")).alias("payload"))
