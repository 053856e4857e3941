"""WARC archives compressed with Zstandard: one frame per record, dictionary first.

An archive starts with a skippable frame that holds the dictionary, as readers
of ``.warc.zst`` files expect. Archives are written and read by Spark itself,
so they can lie in any file system that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furorscope.llm.words import slices

#: First bytes of a frame that holds a dictionary, of any skippable frame (without its low four bits), and of the others.
DICTIONARY_FRAME, SKIPPABLE_FRAME, ZSTD_FRAME = 0x184D2A5D, 0x184D2A50, 0xFD2FB528
#: An empty skippable frame. All of its bytes are ASCII, so it can be the line separator of Spark's text writer.
BETWEEN = struct.pack("<II", SKIPPABLE_FRAME, 0)
#: The dictionary of an archive is trained on its first records, up to so many bytes of them.
SAMPLE_BYTES, DICTIONARY_BYTES = 1_000_000, 16_384

_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
    "payload binary, problem string, archive string"
)


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def build_record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One uncompressed record. A revisit keeps the HTTP header, which tells the payload's length, but no payload."""
    http = _HTTP.format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    target = "".join(f"%{ord(c):02X}" if ord(c) <= 32 or ord(c) == 127 else c for c in url or f"urn:page:{page_id}")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha1:{digest}",
        *([] if refers_to is None else [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3)
    except zstandard.ZstdError:  # too few or too small samples
        return None


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive, the dictionary's first. Without enough records to train one, it is left out."""
    held, size = [], 0
    for record in records:
        held.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    found = _dictionary([r[:20_000] for r in held]) if held else None
    if found:
        raw = found.as_bytes()
        yield struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw
    packer = zstandard.ZstdCompressor(level=3, dict_data=found, write_checksum=True, write_content_size=True)
    yield from map(packer.compress, held)
    yield from map(packer.compress, records)


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write ``page_id``, ``url``, ``html`` and ``refers_to`` as records, an archive for each partition.

    A record with ``refers_to`` is a revisit of that page's response. Null
    ``html`` is an empty payload; a null ``url`` is replaced by a name made of
    the page's id. ``path`` must not exist.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
        for batch in slices(batches, 2):
            for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                payload = (html or "").encode()
                yield build_record(page_id, url, payload, base32_sha1(payload), refers_to, date)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in compress_records(records(batches)):
            yield pa.RecordBatch.from_arrays([pa.array([frame], pa.binary())], ["frame"])

    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.col("refers_to").cast("long"))
    frames = rows.mapInArrow(run, "frame binary").select(F.col("frame").cast("string").alias("value"))
    frames.write.option("lineSep", BETWEEN.decode("ascii")).option("maxRecordsPerFile", 0).text(path)


def frames_of(data: memoryview) -> Iterator[tuple[int, memoryview]]:
    """Each frame with its first four bytes as a number. Ends before a frame that isn't whole."""
    at = 0
    while at + 8 <= len(data):
        magic, size = struct.unpack_from("<II", data, at)
        if magic & 0xFFFFFFF0 == SKIPPABLE_FRAME:
            end = at + 8 + size
        elif magic == ZSTD_FRAME:
            end, last = at + zstandard.frame_header_size(data[at : at + 18]), False
            while not last and end + 3 <= len(data):
                block = int.from_bytes(data[end : end + 3], "little")
                last, kind = bool(block & 1), block >> 1 & 3
                end += 3 + (1 if kind == 1 else block >> 3)
            end += 4 * (data[at + 4] >> 2 & 1) if last else len(data)
        else:
            end = len(data) + 1
        if end > len(data):
            yield 0, data[at:]
            return
        yield magic, data[at:end]
        at = end
    if at < len(data):
        yield 0, data[at:]


def parse_record(raw: bytes) -> dict:
    """The fields of a record, or what is wrong with it as ``problem``."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines[1:])}
    if not lines[0].startswith("WARC/1."):
        return {"problem": "no WARC version"}
    missing = [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in fields]
    if missing:
        return {"problem": f"no {missing[0]}"}
    length = fields["content-length"]
    if not length.isdigit() or len(rest) != int(length) + 4 or not rest.endswith(b"\r\n\r\n"):
        return {"problem": "the block's length differs from its header"}
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    stated = next((int(x[15:]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:")), None)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    if not revisit and (stated != len(payload) or digest != base32_sha1(payload)):
        return {"problem": "the payload differs from its length or digest"}
    number = lambda k: int(fields[k].strip("<>").rpartition(":")[2]) if k in fields else None
    return {
        "page_id": number("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "refers_to": number("warc-refers-to"),
        "payload_bytes": stated,
        "payload_digest": digest,
        "payload": None if revisit else payload,
    }


def records_of(data: bytes) -> Iterator[dict]:
    """The records of an archive. What can't be decoded or is cut off gives a row with a ``problem``."""
    unpacker = zstandard.ZstdDecompressor()
    for magic, frame in frames_of(memoryview(data)):
        if magic == DICTIONARY_FRAME:
            raw = bytes(frame[8:])
            if raw[:4] == struct.pack("<I", ZSTD_FRAME):
                raw = zstandard.ZstdDecompressor().decompress(raw)
            unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
        elif magic == ZSTD_FRAME:
            try:
                yield parse_record(unpacker.decompress(frame))
            except (zstandard.ZstdError, ValueError) as e:
                yield {"problem": str(e)[:200]}
        elif magic == 0:
            yield {"problem": "no whole frame"}


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives in ``path``; a broken one has its ``problem`` and ``archive`` only."""
    fields = ("page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload", "problem", "archive")
    kinds = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string(), pa.string())
    schema = pa.schema(list(zip(fields, kinds, strict=True)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(*batch.columns, strict=True):
                rows, size = [], 0
                for record in records_of(content.as_py()):
                    rows.append(record | {"archive": name.as_py()})
                    size += len(record.get("payload") or b"") + 500
                    if size > 2_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(run, RECORD)


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html`` and ``refers_to``: of equal payloads, the page with the smallest id that has it.

    ``refers_to`` is null for that page itself and for payloads under
    ``min_bytes``. Only ids and digests are shuffled to find equal payloads.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    keys = pages.select("page_id", F.sha1(payload).alias("_digest"), F.length(payload).alias("_size"))
    keys = keys.where(F.col("_size") >= min_bytes)
    firsts = keys.groupBy("_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("_n")).where("_n > 1")
    revisits = keys.join(firsts, "_digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()
    return pages.select("page_id", "url", "html").join(revisits, "page_id", "left")
