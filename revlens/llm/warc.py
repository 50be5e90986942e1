"""Write web pages as Zstandard-compressed WARC archives, and read such archives.

An archive starts with a skippable frame that holds the compression dictionary;
then each record is one frame of its own, so records can be read one by one.
Archives are written through Spark's text writer, which reaches every file
system that Spark does and leaves no partial files behind: each line is a frame
and the line separator is an empty skippable frame, which readers pass over.
"""

from __future__ import annotations

import base64
import hashlib
import struct
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.storage import with_ids

#: Pages that the compression dictionary is trained on, at most, and its size.
DICTIONARY_PAGES = 1000
DICTIONARY_BYTES = 32768
DICTIONARY_MAGIC = 0x184D2A5D
SEPARATOR = struct.pack("<II", 0x184D2A50, 0).decode("ascii")
RECORD = "urn:page:"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

FIELDS = ("record_id string, record_type string, target_uri string, payload_digest string, "
          "payload_bytes long, refers_to string, payload binary, problem string")


def record(page_id: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One page as a WARC record; a revisit of page ``first`` unless that is null."""
    fields = [("WARC-Type", "response" if first is None else "revisit"),
              ("WARC-Record-ID", f"<{RECORD}{'' if page_id is None else page_id}>"),
              ("WARC-Date", date),
              ("WARC-Target-URI", "".join(c for c in url or "" if c.isprintable())),
              ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
              ("Content-Type", "application/http; msgtype=response")]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if first is not None:
        fields += [("WARC-Profile", SAME_PAYLOAD), ("WARC-Refers-To", f"<{RECORD}{first}>")]
        payload = b""
    fields.append(("Content-Length", str(len(http) + len(payload))))
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + http + payload + b"\r\n\r\n"


def _headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """First line, fields by lower-case name, and what follows the empty line."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    if not gap:
        raise ValueError("no end of headers")
    first, *lines = head.decode("utf-8").split("\r\n")
    pairs = [line.partition(":") for line in lines]
    if any(not colon for _, colon, _ in pairs):
        raise ValueError("a header line without a colon")
    return first, {name.strip().lower(): value.strip() for name, _, value in pairs}, rest


def parse(data: bytes) -> dict:
    """The columns of FIELDS for one decompressed record; ``problem`` says what is wrong with it."""
    out = dict.fromkeys(f.split()[0] for f in FIELDS.split(", "))
    try:
        version, fields, rest = _headers(data)
        out |= {"record_id": fields.get("warc-record-id", "").strip("<>") or None,
                "record_type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None}
        if not version.startswith("WARC/1."):
            raise ValueError("not a WARC record")
        missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys()
        if missing:
            raise ValueError("missing " + ", ".join(sorted(missing)))
        length = int(fields["content-length"])
        if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
            raise ValueError("the length of the block is not Content-Length")
        if fields.get("content-type", "").startswith("application/http"):
            _, http, payload = _headers(rest[:length])
            out["payload_bytes"] = int(http.get("content-length", len(payload)))
        else:
            payload = rest[:length]
            out["payload_bytes"] = length
        if out["record_type"] != "revisit":
            out["payload"] = payload
            if len(payload) != out["payload_bytes"]:
                raise ValueError("the payload is not as long as its header says")
            if out["payload_digest"] not in (None, base64.b32encode(hashlib.sha1(payload).digest()).decode()):
                raise ValueError("the payload does not match its digest")
    except (ValueError, UnicodeDecodeError) as error:
        out["problem"] = str(error)
    return out


def frames(archive: bytes) -> Iterator[bytes]:
    """The decompressed frames of an archive, read with the dictionary from its first frame."""
    import zstandard
    view, at, dictionary = memoryview(archive), 0, None
    reader = zstandard.ZstdDecompressor()
    while at < len(view):
        if len(view) - at >= 8:
            magic, size = struct.unpack_from("<II", view, at)
            if magic & 0xFFFFFFF0 == 0x184D2A50:
                if magic == DICTIONARY_MAGIC and dictionary is None:
                    dictionary = bytes(view[at + 8:at + 8 + size])
                    if dictionary[:4] == zstandard.FRAME_HEADER:  # dictionaries may be compressed themselves
                        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary))
                at += 8 + size
                continue
        frame, parts, step = reader.decompressobj(), [], 4096
        while not frame.eof:
            piece = view[at:at + step]
            if not len(piece):
                raise zstandard.ZstdError("the last frame is cut off")
            parts.append(frame.decompress(piece))
            at += len(piece) - len(frame.unused_data)
            step = min(2 * step, 1 << 20)
        yield b"".join(parts)


def write_archives(pages: DataFrame, path: str, least_revisit_bytes: int = 0, date: str | None = None) -> None:
    """Write ``page_id, url, html`` as archives in a new folder, one for each part of the table.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, the
    one with the smallest id is written whole and the others refer to it. Null
    html is an empty payload. A page without an id is always written whole.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    digests = pages.where((F.length("payload") >= least_revisit_bytes) & F.col("page_id").isNotNull()).select(
        "page_id", F.sha1("payload").alias("digest"))
    copied = (digests.groupBy("digest").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
              .where("first < last"))
    revisits = digests.join(copied, "digest").where("page_id > first").select("page_id", "digest", "first").distinct()
    # Only ids are ranked, so the payloads that travel don't grow with the number of tasks.
    fitting = pages.where(F.length("payload").between(1, 65536) & F.col("page_id").isNotNull())
    chosen = fitting.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(DICTIONARY_PAGES)
    samples = [bytes(r[0]) for r in fitting.join(F.broadcast(chosen), "page_id", "left_semi")
               .select("payload").limit(DICTIONARY_PAGES).collect()]
    dictionary = _trained([record(k, "", s, None, date) for k, s in enumerate(samples)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        pack = zstandard.ZstdCompressor(level=3, dict_data=shared, write_checksum=True)
        started = not dictionary
        for batch in batches:
            lines = [] if started or not len(batch) else [struct.pack("<II", DICTIONARY_MAGIC, len(dictionary)) + dictionary]
            started = started or bool(lines)
            lines += [pack.compress(record(*row, date)) for row in zip(*(c.to_pylist() for c in batch.columns))]
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary())], ["frame"])

    # A repeated id may come with different payloads, so the digest has to agree too.
    first = F.when(F.sha1("payload") == F.col("digest"), F.col("first"))
    (with_ids(pages, revisits, "left").select("page_id", "url", "payload", first.alias("first"))
     .mapInArrow(run, "frame binary").select(F.col("frame").cast("string"))
     .write.option("lineSep", SEPARATOR).option("compression", "none").text(path))


def _trained(samples: list[bytes]) -> bytes:
    """A compression dictionary, or nothing if there is too little to train one on."""
    import zstandard
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes() if len(samples) >= 20 else b""
    except zstandard.ZstdError:
        return b""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in a folder, with the columns of FIELDS.

    ``problem`` is null for a valid record. An archive that can't be decompressed
    further ends with a row that has only a problem. Revisits have no payload,
    but the length and digest of the one they refer to.
    """
    names = [f.split()[0] for f in FIELDS.split(", ")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("content")
    schema = spark.createDataFrame([], FIELDS).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                try:
                    for data in frames(archive.as_py()):
                        rows.append(parse(data))
                        size += len(data)
                        if size > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, arrow)
                            rows, size = [], 0
                except zstandard.ZstdError as error:
                    rows.append(dict.fromkeys(names) | {"problem": str(error)})
                yield pa.RecordBatch.from_pylist(rows, arrow)

    return files.mapInArrow(run, schema)
