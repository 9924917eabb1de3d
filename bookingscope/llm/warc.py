"""Web archives compressed with Zstandard: one frame per record, and a shared dictionary in front.

An archive (.warc.zst) starts with a skippable frame that holds the dictionary
for all others. Every record is a frame of its own, so a reader decodes records
one by one and a damaged one doesn't hide those after it.

Archives travel as rows (path, content), the form in which Spark reads files
with ``spark.read.format("binaryFile")``, so they can lie in any storage that
Spark reaches.
"""

from __future__ import annotations

import hashlib
import re
import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookingscope import tables
from bookingscope.session import materialize

DICTIONARY_MAGIC = 0x184D2A5D
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
#: Texts that the dictionary is trained on, at most, and bytes used of each; it only affects the size of archives.
SAMPLE_ROWS, SAMPLE_BYTES = 500, 8192
DICTIONARY_BYTES = 32 << 10
ARCHIVE_BYTES = 16 << 20
#: Payloads under this size are always stored.
LEAST_REVISIT = 1000
DATE = "2024-01-01T00:00:00Z"
RECORDS = ("path string, number int, record_id string, url string, record_type string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary, error string")


def train_dictionary(payloads: DataFrame) -> bytes:
    """A Zstandard dictionary for a binary column ``payload``; empty if there is too little to learn from."""
    import zstandard

    some = payloads.select(F.substring("payload", 1, SAMPLE_BYTES).alias("p")).where("length(p) > 0").limit(SAMPLE_ROWS).collect()
    if len(some) < 8:
        return b""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, [bytes(r["p"]) for r in some]).as_bytes()
    except zstandard.ZstdError:  # the sample is too small or too uniform
        return b""


def record(record_id: str, url: str, size: int, digest: str, payload: bytes | None, refers_to: str | None) -> bytes:
    """One WARC record; without a payload it is a revisit, whose HTTP headers still tell the payload's size."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    fields = {"WARC-Type": "response" if payload is not None else "revisit", "WARC-Record-ID": f"<{record_id}>", "WARC-Date": DATE,
              "WARC-Target-URI": " ".join(url.split()), "WARC-Payload-Digest": f"sha1:{digest}",
              "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    if payload is None:
        fields |= {"WARC-Refers-To": f"<{refers_to}>",
                   "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    return "WARC/1.1\r\n".encode() + "".join(f"{k}: {v}\r\n" for k, v in fields.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(records: DataFrame, dictionary: bytes = b"", archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archives (path, content) of about ``archive_bytes`` each.

    ``records`` has record_id, url, payload_bytes, payload_digest, payload and
    refers_to; a row with a null payload becomes a revisit of ``refers_to``.
    """
    def run(batches):
        import zstandard

        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        compressor = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        head = struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary if dictionary else b""
        frames, size, name = [head], len(head), None

        def archive():
            return pa.RecordBatch.from_arrays([pa.array([f"{name}.warc.zst"]), pa.array([b"".join(frames)], pa.binary())], ["path", "content"])

        for batch in batches:
            for row in range(batch.num_rows):
                record_id, url, n, digest, payload, refers_to = (batch.column(i)[row].as_py() for i in range(6))
                frame = compressor.compress(record(record_id, url or "", n, digest, payload, refers_to))
                if name and size + len(frame) > archive_bytes:
                    yield archive()
                    frames, size, name = [head], len(head), None
                name = name or hashlib.sha1(frame).hexdigest()
                frames.append(frame)
                size += len(frame)
        if name:
            yield archive()

    return records.select("record_id", "url", "payload_bytes", "payload_digest", "payload", "refers_to").mapInArrow(
        run, "path string, content binary")


def read_dictionary(content: memoryview) -> tuple[bytes, int]:
    """The dictionary in an archive's leading skippable frame, itself possibly compressed, and where the records start."""
    import zstandard

    if len(content) < 8 or struct.unpack("<I", content[:4])[0] != DICTIONARY_MAGIC:
        return b"", 0
    end = 8 + struct.unpack("<I", content[4:8])[0]
    if end > len(content):
        raise ValueError("the dictionary frame is cut short")
    data = bytes(content[8:end])
    return (zstandard.ZstdDecompressor().decompressobj().decompress(data) if data[:4] == FRAME_MAGIC else data), end


def frames(content: memoryview, start: int, dictionary: bytes, step: int = 1 << 16):
    """Decode the frames from ``start`` on, one record each; a damaged one gives its error, and reading goes on at the next frame."""
    import zstandard

    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    while start < len(content):
        begin, decoder, parts = start, decompressor.decompressobj(), []
        try:
            while not decoder.eof:
                if start >= len(content):
                    raise ValueError("the frame is cut short")
                parts.append(decoder.decompress(content[start:start + step]))
                start = min(len(content), start + step)
            start -= len(decoder.unused_data)
            found = b"".join(parts)
        except (ValueError, zstandard.ZstdError) as error:
            # A damaged length may have led the decoder past whole frames, so the search starts within this one.
            following = re.compile(re.escape(FRAME_MAGIC)).search(content, begin + 1)
            start = following.start() if following else len(content)
            found = error
        yield found


def headers(data: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = data.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> dict:
    """Fields of one record; raises ValueError if a header is missing or a length or digest doesn't hold."""
    head, blank, rest = data.partition(b"\r\n\r\n")
    version, fields = headers(head)
    if not version.startswith("WARC/1.") or not blank:
        raise ValueError("not a WARC record")
    for name in ("warc-type", "warc-record-id", "warc-date", "content-length"):
        if name not in fields:
            raise ValueError(f"header {name} is missing")
    if not fields["content-length"].isdigit() or len(rest) != int(fields["content-length"]) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError("Content-Length doesn't match the record")
    http, _, payload = rest[:-4].partition(b"\r\n\r\n")
    size = headers(http)[1].get("content-length", "")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    kind = fields["warc-type"]
    if kind == "response" and (size != str(len(payload)) or digest != hashlib.sha1(payload).hexdigest()):
        raise ValueError("the payload doesn't match its length or digest")
    bare = lambda name: fields[name].strip("<>") if name in fields else None
    return {"record_id": bare("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": bare("warc-refers-to"),
            "payload_bytes": int(size) if size.isdigit() else None, "payload_digest": digest, "payload": payload if kind == "response" else None}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (path, content), validated.

    A record that fails a check gives a row with ``error`` set, and so does a
    damaged frame. Only a damaged dictionary hides the rest of its archive.
    """
    schema = pa.schema([("path", pa.string()), ("number", pa.int32()), ("record_id", pa.string()), ("url", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("payload", pa.binary()), ("error", pa.string())])

    def records(path, content):
        import zstandard

        try:
            dictionary, start = read_dictionary(content)
            for number, data in enumerate(frames(content, start, dictionary)):
                if isinstance(data, Exception):
                    yield {"path": path, "number": number, "error": f"damaged frame: {data}"}
                    continue
                try:
                    yield {"path": path, "number": number} | parse_record(data)
                except ValueError as error:
                    yield {"path": path, "number": number, "error": str(error)}
        except (ValueError, zstandard.ZstdError) as error:
            yield {"path": path, "number": 0, "error": f"damaged dictionary: {error}"}

    def run(batches):
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                rows = []
                for row in records(path.as_py(), memoryview(content.as_buffer()) if content.is_valid else memoryview(b"")):
                    rows.append(row)
                    if len(rows) == 500:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path", "content").mapInArrow(run, RECORDS)


def archive_pages(pages: DataFrame, least_revisit: int = LEAST_REVISIT) -> DataFrame:
    """Archives of web pages (page_id, url, html), storing large equal payloads once.

    Of equal payloads of at least ``least_revisit`` bytes, the one with the
    largest page_id is stored and the others refer to it. A null html is an
    empty payload; a null page_id or url an empty one.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    rows = pages.select("page_id", F.col("url").cast("string").alias("url"), payload.alias("payload"), F.sha1(payload).alias("payload_digest"),
                        F.octet_length(payload).cast("long").alias("payload_bytes"))
    equal = rows.where(F.col("payload_bytes") >= least_revisit).groupBy(F.col("payload_digest").alias("_digest")).agg(
        F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = rows.join(equal, F.col("payload_digest") == F.col("_digest"), "left")
    name = lambda c: F.concat(F.lit("urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")))
    again = F.coalesce(~F.col("page_id").eqNullSafe(F.col("stored")) & F.col("stored").isNotNull(), F.lit(False))
    records = rows.select(name("page_id").alias("record_id"), "url", "payload_bytes", "payload_digest",
                          F.when(~again, F.col("payload")).alias("payload"), F.when(again, name("stored")).alias("refers_to"))
    return write_archives(records, train_dictionary(rows))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and tell what each page's record holds."""
    archives = materialize(archive_pages(tables.read_table(spark, data_dir, "pages")), "warc-archives")
    number = lambda c: F.substring_index(c, ":", -1).try_cast("long")
    return read_archives(archives).select(number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                                          number("refers_to").alias("refers_to"), "url", "error")
