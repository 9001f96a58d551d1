"""Web archives (WARC) with one Zstandard frame for each record and a shared dictionary.

The dictionary is trained on the first records of an archive and stored in a skippable
frame at its start. The reader loads it from there, decodes frame by frame, and checks
headers, lengths and digests. Pages with the same payload are stored once; the others
are "revisit" records that name the one that has it. Archives from elsewhere can be read
too: their records have no page number, and may describe other things than pages.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prospecta.llm import task_files
from prospecta.llm.tables import stored, table
from prospecta.session import scratch_path

LEAST_REVISIT = 1000
DICTIONARY_BYTES = 64 * 1024
SAMPLE_BYTES = 2 * 1024 * 1024
ARCHIVE_BYTES = 64 * 1024 * 1024
_ZSTD_FRAME = (0xFD2FB528).to_bytes(4, "little")
_SKIPPABLE = (0x184D2A5D).to_bytes(4, "little")
_SLICE = 32 * 1024
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: First half of the record ids; the second half is the page's own number.
_PAGES = 0x70616765_0000_4000
_UNNUMBERED = 0x70616765_0000_4001

RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, record_id string, payload binary"


def record_id(page_id: int | None) -> str:
    high, low = (_UNNUMBERED, 1 << 63) if page_id is None else (_PAGES, page_id & (1 << 64) - 1)
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | low)}>"


def page_of(name: str | None) -> int | None:
    """The page number in a record id, or None if there is none."""
    try:
        number = uuid.UUID((name or "").removeprefix("<urn:uuid:").removesuffix(">")).int
    except ValueError:
        return None
    low = number & (1 << 64) - 1
    return low - (1 << 64) * (low >> 63) if number >> 64 == _PAGES else None


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its page but no payload."""
    revisit = refers_to is not None
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + payload
    fields = [("WARC-Type", "revisit" if revisit else "response"), ("WARC-Record-ID", record_id(page_id)), ("WARC-Date", date)]
    if url is not None:
        fields.append(("WARC-Target-URI", quote(url, safe="!#$%&'()*+,/:;=?@[]~")))
    if revisit:
        fields += [("WARC-Refers-To", record_id(refers_to)), ("WARC-Profile", _SAME)]
    fields += [("WARC-Payload-Digest", f"sha1:{digest}"), ("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


def _header(data: bytes, at: int, end: int) -> tuple[str, dict[str, str], int]:
    """First line, fields by lower-case name, and where the header ends, at ``end`` at most."""
    stop = data.find(b"\r\n\r\n", at, end)
    first, *lines = data[at : stop if stop >= 0 else end].decode(errors="replace").split("\r\n")
    return first, {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}, stop + 4 if stop >= 0 else end


def _digest(payload: bytes, named: str | None) -> tuple[str, bool]:
    """The SHA-1 in small hex digits, and whether ``payload`` has the digest that is named, in
    hex or base 32. Digests of other kinds are not compared."""
    raw = hashlib.sha1(payload).digest()
    kind, _, value = (named or "").partition(":")
    return raw.hex(), kind.lower() != "sha1" or value.lower() in (raw.hex(), base64.b32encode(raw).decode().lower())


def _hex(named: str | None) -> str | None:
    kind, _, value = (named or "").partition(":")
    if kind.lower() != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def parse(data: bytes) -> tuple:
    """A row as in ``RECORD``. Raises ValueError if the record contradicts itself. Only
    captured answers have an HTTP header; the payload of other records is all they hold.
    A payload sent in chunks is kept as it was sent, and not compared with its header."""
    version, fields, start = _header(data, 0, len(data))
    kind, name, size = fields.get("warc-type"), fields.get("warc-record-id"), fields.get("content-length", "")
    end = start + int(size) if size.isdigit() else -1
    if not version.startswith("WARC/1.") or data[end:] != b"\r\n\r\n" or not kind:
        raise ValueError(f"not one whole WARC record: {version}, {len(data)} bytes")
    status, http, body = "", {}, start
    if kind in ("response", "revisit") and fields.get("content-type", "").startswith("application/http") and end > start:
        status, http, body = _header(data, start, end)
        if not status.startswith("HTTP/"):
            raise ValueError(f"{name} has no HTTP header")
    payload, named = data[body:end], fields.get("warc-payload-digest")
    length = int(http["content-length"]) if http.get("content-length", "").isdigit() else None
    if kind == "revisit":
        right, digest = not payload, _hex(named)
    else:
        digest, same = _digest(payload, named)
        right = "transfer-encoding" in http or (same and length in (None, len(payload)))
        length = len(payload)
    if not right:
        raise ValueError(f"payload of {name} does not match its header")
    return page_of(name), fields.get("warc-target-uri"), length, digest, kind, page_of(fields.get("warc-refers-to")), name, payload


def dictionary_frame(samples: list[bytes]) -> tuple[bytes, zstandard.ZstdCompressionDict | None]:
    """A skippable frame with a dictionary trained on ``samples``; nothing if they are too
    few to train one."""
    try:
        trained = zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=256, d=8)
    except zstandard.ZstdError:
        return b"", None
    raw = trained.as_bytes()
    return _SKIPPABLE + len(raw).to_bytes(4, "little") + raw, trained


def records(archive: bytes) -> Iterator[bytes]:
    """The content of every frame, which has to be complete."""
    view, at, trained = memoryview(archive), 0, None
    if archive[:4] == _SKIPPABLE:
        at = 8 + int.from_bytes(archive[4:8], "little")
        raw = archive[8:at]
        if raw[:4] == _ZSTD_FRAME:  # the dictionary may be compressed itself
            raw = zstandard.ZstdDecompressor().decompressobj().decompress(raw)
        trained = zstandard.ZstdCompressionDict(raw)
    decoder = zstandard.ZstdDecompressor(dict_data=trained)
    while at < len(view):
        frame, parts = decoder.decompressobj(), []
        while not frame.eof:
            if at >= len(view):
                raise ValueError("the archive ends within a record")
            parts.append(frame.decompress(view[at : at + _SLICE]))
            at = min(at + _SLICE, len(view))
        at -= len(frame.unused_data)
        yield b"".join(parts)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, payload, digest, size, refers_to) to archives in
    ``folder`` and return their paths. A task that runs again writes new files; only those
    of the attempt that counted are returned."""
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (record(*r.values(), date) for b in batches for r in b.to_pylist())
        waiting = next(rows, None)
        while waiting is not None:
            samples, size = [], 0
            while waiting is not None and size < SAMPLE_BYTES:
                samples.append(waiting)
                size += len(waiting)
                waiting = next(rows, None)
            frame, trained = dictionary_frame(samples)
            encoder = zstandard.ZstdCompressor(dict_data=trained, write_checksum=True)
            path = f"{folder}/{uuid.uuid4().hex}.warc.zst"
            with task_files.create(path) as file:
                written = file.write(frame) or 0
                for one in samples:
                    written += file.write(encoder.compress(one))
                while waiting is not None and written < ARCHIVE_BYTES:
                    written += file.write(encoder.compress(waiting))
                    waiting = next(rows, None)
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return stored(pages.select("page_id", "url", "payload", "digest", "size", "refers_to").mapInArrow(write, "path string"), "archives")


def read_archives(paths: DataFrame) -> DataFrame:
    """All records of the archives, as in ``RECORD``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p.as_py() for b in batches for p in b["path"]):
            rows, size = [], 0
            for data in records(task_files.read(path)):
                rows.append(parse(data))
                size += len(data)
                if size > SAMPLE_BYTES:
                    yield _batch(rows)
                    rows, size = [], 0
            yield _batch(rows)

    return paths.repartition(paths.count() or 1).mapInArrow(read, RECORD)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, RECORD.split(", "))])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=schema)


def with_revisits(pages: DataFrame, text: str = "html") -> DataFrame:
    """``page_id``, ``url`` and the fields of a record. Of pages with equal payloads of
    ``LEAST_REVISIT`` bytes or more, the one with the largest id keeps it. A null text is an
    empty payload, and rows that repeat a page are alike."""
    payload = F.coalesce(F.col(text).cast("binary"), F.lit(b""))
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("long")}
    )
    repeated = stored(
        rows.filter(F.col("size") >= LEAST_REVISIT).groupBy("digest").agg(F.max("page_id").alias("keeper"), F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1).drop("n"), "repeated"
    ).withColumnRenamed("digest", "_digest")
    other = ~F.col("page_id").eqNullSafe(F.col("keeper"))
    joined = rows.join(repeated, F.col("digest") == F.col("_digest"), "left").withColumn("refers_to", F.when(other, F.col("keeper")))
    return joined.withColumn("payload", F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that the archives hold."""
    pages = with_revisits(table(spark, folder, "pages"))
    return read_archives(write_archives(pages, scratch_path(spark, "warc"))).drop("payload")
