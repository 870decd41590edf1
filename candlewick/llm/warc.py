"""Converting legacy ARC archives to WARC, and reading WARC archives.

An ARC file begins with a version block that names the fields of every record's header line;
version 1 has five, version 2 ten, and the last is always the declared length of what follows.
Conversion gives every record what WARC asks for and ARC lacks: an identifier, an ISO time, a
record type and digests.  A payload captured several times is stored once.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Fields between the URL and the length, by ARC version.
ARC_FIELDS = {
    b"1": ("ip", "date", "mime"),
    b"2": ("ip", "date", "mime", "status", "checksum", "location", "offset", "filename"),
}
CAPTURE = "record_id string, uri string, ip string, date string, mime string, payload_bytes long, payload_digest string"
RECORD = ("record_type string, record_id string, refers_to_id string, uri string, date string, "
          "http_header string, payload_bytes long, payload_digest string, intact boolean")
# Records are written in chunks of about this many bytes, and so many chunks make a file.
CHUNK_BYTES, CHUNKS_A_FILE = 8 << 20, 32


def digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC digests are written."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_arc(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset, header fields and block of every record after the version block.

    A record whose declared length runs past the end is cut there.  Lines between records that
    are blank, or lack fields of a header, are skipped."""
    def line(at: int) -> tuple[bytes, int]:
        end = content.find(b"\n", at)
        end = len(content) if end < 0 else end
        return content[at:end].rstrip(b"\r"), end + 1

    head, at = line(0)
    length = int(head.rsplit(b" ", 1)[-1])
    fields = ARC_FIELDS[content[at:at + length].split(b" ", 1)[0]]
    at += length
    while at < len(content):
        start = at
        head, at = line(at)
        # A URL may hold spaces; the fields after it do not.
        parts = head.rsplit(b" ", len(fields) + 1)
        if len(parts) < len(fields) + 2 or not parts[-1].isdigit():
            continue
        url, *values, length = parts
        record = dict(zip(fields, [v.decode("utf-8", "replace") for v in values]))
        yield start, {"url": url.decode("utf-8", "replace"), **record}, content[at:at + int(length)]
        at += int(length)


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP header with its blank line, and payload; other blocks are payload alone."""
    if block.startswith(b"HTTP/"):
        head, mark, payload = block.partition(b"\r\n\r\n")
        return head + mark, payload
    return b"", block


def captures(archives: DataFrame, content: bool = True) -> DataFrame:
    """The records of ARC archives (``path``, ``content``), with ``http_header`` and ``payload``
    unless ``content`` is false.  Identifiers depend on the archive's path and the record's
    place in it alone, so an archive given twice gives records with the same identifiers.  Archives without
    records, or null, give none."""
    schema = CAPTURE + (", http_header binary, payload binary" if content else "")
    names = [c.strip().split(" ")[0] for c in schema.split(",")]

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, data in zip(*(c.to_pylist() for c in batch.columns)):
                rows = []
                for at, head, block in read_arc(data) if data else ():
                    http, payload = _split_http(block)
                    day = head["date"].ljust(14, "0")
                    date = f"{day[:4]}-{day[4:6]}-{day[6:8]}T{day[8:10]}:{day[10:12]}:{day[12:14]}Z"
                    rows.append((f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path}#{at}')}", head["url"],
                                 head["ip"], date, head["mime"], len(payload), digest(payload),
                                 http, payload)[:len(names)])
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    return archives.select("path", "content").mapInArrow(parsed, schema)


def _record(row: dict) -> bytes:
    """One WARC record without the second of its two closing line ends."""
    revisit, http = row["refers_to_id"] is not None, row["http_header"]
    block = http if revisit else http + row["payload"]
    kind = "revisit" if revisit else "response" if http else "resource"
    head = {
        "WARC-Type": kind, "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": row["date"],
        "WARC-Target-URI": row["uri"], "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}", "WARC-Block-Digest": f"sha1:{digest(block)}",
        "WARC-Refers-To": f"<{row['refers_to_id']}>" if revisit else None,
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest" if revisit else None,
        "Content-Type": "application/http;msgtype=response" if http else row["mime"],
        "Content-Length": str(len(block))}
    lines = [f"{k}: {v}" for k, v in head.items() if v is not None]
    return "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n"


def convert(archives: DataFrame, path: str, least: int = 0) -> None:
    """Write the records of ARC ``archives`` as gzipped WARC files under ``path``.

    Of captures with equal payloads of at least ``least`` bytes the latest is stored whole, the
    others as revisits of it; of equally late ones, that with the largest identifier."""
    last = F.max_by("record_id", F.struct("date", "record_id"))
    stored = (captures(archives, content=False).where(F.col("payload_bytes") >= least)
              .groupBy("payload_digest", "payload_bytes").agg(last.alias("stored_id"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    rows = captures(archives).join(stored.hint("shuffle_hash"), ["payload_digest", "payload_bytes"], "left")
    rows = rows.withColumn("refers_to_id", F.when(F.col("stored_id") != F.col("record_id"), F.col("stored_id")))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in (r for batch in batches for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
            held.append(_record(row))
            size += len(held[-1])
            if size > CHUNK_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array([b"\r\n".join(held)], pa.binary())], ["record"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array([b"\r\n".join(held)], pa.binary())], ["record"])

    # The text writer puts bytes out as they are, each row followed by the separator.
    (rows.mapInArrow(rendered, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", CHUNKS_A_FILE).text(path))


def read_warc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of every record, one in memory at a time.

    The file is plain or gzipped, as a whole or record by record.  What follows a record cut short is
    left out."""
    stream = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 16)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        head, name = {}, ""
        while (line := stream.readline()).strip():
            text = line.decode("utf-8", "replace").rstrip("\r\n")
            if text[0] in " \t" and name:  # a folded line goes on with the field before
                head[name] += " " + text.strip()
            else:
                name, _, value = text.partition(":")
                name = name.strip().lower()
                head[name] = value.strip()
        length = int(head.get("content-length", 0))
        block = stream.read(length)
        if not line or len(block) < length:
            return
        yield head, block


def records(spark: SparkSession, path: str) -> DataFrame:
    """What the WARC files under ``path`` hold, one row per record of any type.

    Files end in ``.gz`` or ``.warc``.  ``payload_bytes`` is null for revisits, which store none;
    ``payload_digest`` is the header's SHA-1, else computed; ``intact`` tells whether the payload has
    the digest that the header gives, and is null without one.  ``uri`` and ``refers_to_id`` are null where
    the record has none.  A folder without files gives no rows."""
    names = [c.strip().split(" ")[0] for c in RECORD.split(",")]
    types = [pa.string()] * 6 + [pa.int64(), pa.string(), pa.bool_()]

    def described(head: dict[str, str], block: bytes) -> tuple:
        http, payload = _split_http(block)
        given = head.get("warc-payload-digest", "")
        given = given[5:] if given.lower().startswith("sha1:") else None
        revisit = head.get("warc-type") == "revisit"
        own = given if revisit else digest(payload)
        return (head.get("warc-type"), head.get("warc-record-id", "").strip("<>") or None,
                head.get("warc-refers-to", "").strip("<>") or None, head.get("warc-target-uri"), head.get("warc-date"),
                http.decode("utf-8", "replace"), None if revisit else len(payload), given or own,
                None if given is None else own == given)

    def parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (batch.column(0)[i].as_py() for batch in batches for i in range(len(batch))):
            found = read_warc(content)
            while rows := [described(*r) for r in islice(found, 4096)]:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{gz,warc}").load(path)
    return files.select("content").mapInArrow(parsed, RECORD)
