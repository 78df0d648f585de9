"""Write and read web archives of Zstandard-compressed WARC records.

An archive starts with a skippable frame that holds a compression dictionary;
each record is a frame of its own, so a reader can decode any record with the
dictionary alone.  Payloads that repeat are stored once: the other records
revisit the one that has the payload.

Spark's own readers and writers handle the files, so archives may lie in any
store that Spark reaches.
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
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

DICTIONARY_FRAME = 0x184D2A5D
SKIPPABLE = range(0x184D2A50, 0x184D2A60)

# Spark's text writer ends every row with a separator.  This one is an empty
# skippable frame, which readers of Zstandard streams pass over.
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("latin-1")

# Pages that the dictionary is trained on, and its size in bytes.
SAMPLE_PAGES = 400
DICTIONARY_BYTES = 64 << 10

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = StructType(
    [
        StructField("record_id", StringType()),
        StructField("record_type", StringType()),
        StructField("target_uri", StringType()),
        StructField("refers_to", StringType()),
        StructField("payload_digest", StringType()),
        StructField("payload_bytes", LongType()),
        StructField("payload", BinaryType()),
        StructField("error", StringType()),
    ]
)


def digest(payload: bytes) -> str:
    """Upper-case base32 of the payload's SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id: str, uri: str | None, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of record ``refers_to`` without it."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to else http + payload
    # A line end inside a URI would start another header.
    head = {
        "WARC-Type": "revisit" if refers_to else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": "".join((uri or "about:blank").split()) or "about:blank",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to:
        head |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<{refers_to}>"}
    head["Content-Length"] = str(len(block))
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def train_dictionary(pages: DataFrame, payload: str, pages_read: int = SAMPLE_PAGES) -> bytes:
    """A dictionary from up to ``pages_read`` payloads (their first 16 KB); none if these are too few or alike."""
    sample = pages.where(F.length(payload) > 0).select(F.substring(F.col(payload), 1, 16384)).limit(pages_read).collect()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r[0]) for r in sample]).as_bytes()
    except zstandard.ZstdError:
        return b""


def mark_revisits(pages: DataFrame, page_id: str, payload: str, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``: of the pages with equal payloads the largest id, null for that page itself.

    Payloads under ``least_bytes`` are never shared.
    """
    keyed = pages.withColumn("_sha", F.sha1(payload))
    shared = (
        keyed.where(F.length(payload) >= least_bytes)
        .groupBy("_sha")
        .agg(F.max(page_id).alias("_keeper"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    keeper = F.when(F.col("_keeper") != F.col(page_id), F.col("_keeper"))
    return keyed.join(shared, "_sha", "left").withColumn("refers_to", keeper).drop("_sha", "_keeper")


def write_archives(
    pages: DataFrame, folder: str, date: str, page_id: str = "page_id", url: str = "url", html: str = "html", least_bytes: int = 0
) -> None:
    """Write a record for each page into archives in ``folder``, one for each partition.

    The payload is the page's HTML in UTF-8; null counts as empty.  ``date`` is
    the crawl's time as ``YYYY-MM-DDThh:mm:ssZ``.  Record ids are
    ``urn:page:<page_id>``; a page without an id can't be referred to and is
    left out.
    """
    rows = pages.where(F.col(page_id).isNotNull()).select(
        F.col(page_id).alias("id"), F.col(url).alias("url"), F.coalesce(F.encode(html, "utf-8"), F.lit(b"")).alias("payload")
    )
    trained = pages.sparkSession.sparkContext.broadcast(train_dictionary(rows, "payload"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw = trained.value
        own = zstandard.ZstdCompressionDict(raw) if raw else None
        press = zstandard.ZstdCompressor(level=3, dict_data=own, write_checksum=True)
        first = [struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw] if raw else []
        for batch in batches:
            frames = [
                press.compress(record(f"urn:page:{i}", uri, date, payload, f"urn:page:{to}" if to is not None else None))
                for i, uri, payload, to in zip(*(batch.column(c).to_pylist() for c in ("id", "url", "payload", "refers_to")))
            ]
            if frames:
                yield pa.RecordBatch.from_arrays([pa.array(first + frames, pa.binary())], names=["frame"])
                first = []

    frames = mark_revisits(rows, "id", "payload", least_bytes).mapInArrow(pack, "frame binary")
    frames.select(F.col("frame").cast("string")).write.option("lineSep", SEPARATOR).text(folder)


def frames(archive: bytes) -> Iterator[bytes]:
    """The records of an archive, each the content of one frame, decoded with the archive's dictionary.

    Raises ``ValueError`` where the archive is cut off or damaged.
    """
    view, at, dictionary = memoryview(archive), 0, None
    while at < len(view):
        if len(view) - at < 8:
            raise ValueError("archive ends inside a frame")
        magic, size = struct.unpack_from("<II", view, at)
        if magic in SKIPPABLE:
            if at + 8 + size > len(view):
                raise ValueError("archive ends inside a skippable frame")
            if magic == DICTIONARY_FRAME and at == 0:
                held = bytes(view[8 : 8 + size])
                if held[:4] == zstandard.FRAME_HEADER:
                    held = zstandard.ZstdDecompressor().decompress(held)
                dictionary = zstandard.ZstdCompressionDict(held)
            at += 8 + size
            continue
        decoder = zstandard.ZstdDecompressor(dict_data=dictionary).decompressobj()
        parts, end = [], at
        try:
            while not decoder.eof and end < len(view):
                parts.append(decoder.decompress(view[end : end + 65536]))
                end = min(end + 65536, len(view))
        except zstandard.ZstdError as e:
            raise ValueError(f"damaged frame: {e}") from e
        if not decoder.eof:
            raise ValueError("archive ends inside a record")
        at = end - len(decoder.unused_data)
        yield b"".join(parts)


def headers(data: bytes) -> dict[str, str]:
    """Header fields by lower-case name."""
    lines = data.decode("utf-8", "replace").split("\r\n")
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def parse(data: bytes) -> dict:
    """Fields of one record; ``ValueError`` if a header or length is wrong."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, fields = head.partition(b"\r\n")
    if not gap or not version.startswith(b"WARC/1."):
        raise ValueError("not a WARC record")
    h = headers(fields)
    if missing := [k for k in ("warc-type", "warc-record-id", "warc-date", "content-length") if k not in h]:
        raise ValueError(f"no {missing[0]}")
    if not h["content-length"].isdecimal() or len(rest) != int(h["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("content-length differs from the record's length")
    out = {
        "record_id": h["warc-record-id"].strip("<>"),
        "record_type": h["warc-type"],
        "target_uri": h.get("warc-target-uri"),
        "refers_to": h["warc-refers-to"].strip("<>") if "warc-refers-to" in h else None,
        "payload_digest": h.get("warc-payload-digest", "").removeprefix("sha1:") or None,
    }
    payload = rest[:-4]
    if h.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = headers(http).get("content-length", str(len(payload)))
        out["payload_bytes"] = int(length) if length.isdecimal() else len(payload)
    else:
        out["payload_bytes"] = len(payload)
    if out["record_type"] != "revisit":
        if out["payload_bytes"] != len(payload):
            raise ValueError("payload differs from its stated length")
        if out["payload_digest"] and out["payload_digest"] != digest(payload):
            raise ValueError("payload differs from its digest")
        out["payload"] = payload
    return out


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the archives in ``folder``, with the fields of ``RECORDS``.

    A record with wrong headers or lengths yields a row with ``error`` and no
    other field, as does the place where an archive is damaged or cut off; what
    follows such a place in that archive can't be read.  ``payload`` is null for
    revisits, whose ``payload_bytes`` and ``payload_digest`` are those of the
    payload they refer to.
    """
    schema = StructType([f for f in RECORDS if with_payload or f.name != "payload"])
    names = schema.names

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[dict] = []

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pydict(
                {n: pa.array([r.get(n) for r in rows], kinds[n]) for n in names}
            )
            rows.clear()
            return out

        for batch in batches:
            for archive in batch.column(0):
                try:
                    for data in frames(archive.as_buffer()):
                        try:
                            rows.append(parse(data))
                        except ValueError as e:
                            rows.append({"error": str(e)})
                        if len(rows) >= 500:
                            yield flush()
                except ValueError as e:
                    rows.append({"error": str(e)})
        yield flush()

    kinds = {f.name: {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[f.dataType.simpleString()] for f in schema}
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(unpack, schema)
