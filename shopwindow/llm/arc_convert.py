"""Convert legacy ARC web archives to WARC 1.0.

An ARC file opens with a version block that says how many fields its record lines have; each
record is such a line, with the content's length last, and that many bytes.  The converter
walks a file by these lengths and gives every record what WARC asks for and ARC lacks: a
record id (derived from file name, position and content, so a repeated run gives the same ones), an ISO
time, a type, and SHA-1 digests of block and payload.  Records whose payload another record
has too become revisits of it, without the payload.

Files are read and written by Spark, so any file system it knows will do.  Output files are
gzip-compressed as a whole and of limited size, because an archive file is held in memory while
it is read; ARC files of more than 2 GB have to be split first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwindow.session import staged

# fields of a record line by ARC version: URL, IP address, date, content type, length; version 2
# has result code, checksum, location, offset and file name before the length
FIELDS = {b"1": 5, b"2": 10}
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
BATCH_BYTES = 8 << 20
ARCHIVE_BYTES = 64 << 20  # of the records in one WARC file, on average, before compression
_NAMESPACE = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard namespace for URLs

RECORD_SCHEMA = ("record_id string, warc_type string, warc_date string, uri string, ip string, content_type string, "
                 "rank long, payload_digest string, payload_bytes long, block_digest string, head binary, payload binary")


def _base32_sha1(*parts: bytes) -> str:
    digest = hashlib.sha1()
    for p in parts:
        digest.update(p)
    return base64.b32encode(digest.digest()).decode()


def _open(content: bytes) -> io.BufferedIOBase:
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[tuple[int, list[str], bytes]]:
    """(position, line fields, content) of each record of an ARC file; the first is its version block."""
    file, fields, at = _open(content), 5, 0
    while line := file.readline():
        here, at = at, at + len(line)
        if not line.strip():
            continue  # between records
        parts = line.rstrip(b"\r\n").rsplit(b" ", fields - 1)  # old URLs may contain spaces
        if len(parts) != fields or not parts[-1].isdigit():
            raise ValueError(f"no ARC record line at byte {here}: {line[:80]!r}")
        body = file.read(int(parts[-1]))
        if len(body) < int(parts[-1]):
            raise ValueError(f"the record at byte {here} is cut short")
        at += len(body)
        yield here, [p.decode("utf-8", "replace") for p in parts], body
        if parts[0].startswith(b"filedesc:"):
            fields = FIELDS.get(body.split(b" ", 1)[0].strip(), 5)


def _header(head: bytes, name: str) -> str | None:
    found = re.search(rb"(?im)^" + re.escape(name.encode()) + rb":[ \t]*([^\r\n]*)", head)
    return found[1].decode("latin-1").strip() if found else None


def _as_warc(file: str, at: int, fields: list[str], body: bytes, rank_header: str | None) -> list:
    url, ip, date, content_type = fields[:4]
    head, payload, kind = b"", body, "resource"
    if url.startswith("filedesc:"):
        kind, content_type = "warcinfo", "application/warc-fields"
        payload = b"software: ARC converter\r\nformat: WARC File Format 1.0\r\n"
    elif body.startswith(b"HTTP/"):
        kind, content_type = "response", "application/http; msgtype=response"
        end = re.search(rb"\r?\n\r?\n", body)
        head, payload = (body[:end.end()], body[end.end():]) if end else (body, b"")
    digits = (re.sub(r"\D", "", date) + "00000101000000"[len(re.sub(r"\D", "", date)):])[:14]
    when = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:]}Z"
    rank = _header(head, rank_header) if rank_header else None
    rank = int(rank) if rank and re.fullmatch(r"-?\d{1,19}", rank) and -2 ** 63 <= int(rank) < 2 ** 63 else int(digits)
    block = _base32_sha1(head, payload)
    # files in different folders may share their name, so the record's own content counts too
    name = uuid.uuid5(_NAMESPACE, f"{file}#{at} {date} {url} {block}")
    return [f"<urn:uuid:{name}>", kind, when, url, ip, content_type, rank, _base32_sha1(payload), len(payload), block, head, payload]


def parse_arcs(files: DataFrame, rank_header: str | None = None, payloads: bool = True) -> DataFrame:
    """A row per record of ``files`` (path, content), as WARC needs it.

    ``rank`` orders the records of one payload: the integer in the HTTP header ``rank_header``,
    else the capture date.  Without ``payloads`` the last two columns are NULL.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        batch = lambda: pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)
        for b in batches:
            for i in range(b.num_rows):
                name = b.column(0)[i].as_py().rsplit("/", 1)[-1]
                for at, fields, body in arc_records(b.column(1)[i].as_py()):
                    row = _as_warc(name, at, fields, body, rank_header)
                    rows.append(row if payloads else [*row[:-2], None, None])
                    size += len(body) if payloads else 100
                    if size >= BATCH_BYTES:
                        yield batch()
                        rows, size = [], 0
        if rows:
            yield batch()

    names = [c.split()[0] for c in RECORD_SCHEMA.split(", ")]
    types = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[c.split()[1]] for c in RECORD_SCHEMA.split(", ")]
    return files.select("path", "content").mapInArrow(run, RECORD_SCHEMA)


def archive_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, content) of the archive files in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "[!_.]*").load(path).select("path", "content")


def convert(spark: SparkSession, arc_path: str, warc_path: str, rank_header: str | None = None, least_revisit_bytes: int = 0) -> None:
    """Write the ARC files of one folder as WARC files to another.

    Of the responses with equal payloads of at least ``least_revisit_bytes``, the one with the
    highest rank keeps its payload (ties: the greatest record id), the others revisit it.
    Records are spread over files of about ARCHIVE_BYTES; only a larger record makes a larger file.

    Repeated records each stay a record.  An empty payload is a payload like any other, a URL
    of ``-`` is left out, and a folder without records gives WARC files without records.
    """
    files = archive_files(spark, arc_path)
    every = staged(parse_arcs(files, rank_header, payloads=False).select(
        "record_id", "warc_type", "rank", "payload_digest", "payload_bytes"), "archive-digests")
    volumes = -(-(every.agg(F.sum("payload_bytes")).first()[0] or 0) // ARCHIVE_BYTES) or 1
    known = every.where((F.col("warc_type") == "response") & (F.col("payload_bytes") >= least_revisit_bytes))
    kept = known.groupBy("payload_digest").agg(F.max(F.struct("rank", "record_id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    revisits = staged(known.join(kept, "payload_digest").where("record_id <> kept.record_id").select(
        "record_id", F.col("kept.record_id").alias("refers_to")), "archive-revisits")
    rows = parse_arcs(files, rank_header).repartition(volumes, "record_id").join(revisits, "record_id", "left")
    again = F.col("refers_to").isNotNull()
    block_bytes = F.octet_length("head") + F.when(again, 0).otherwise(F.octet_length("payload"))
    line = lambda name, value: F.when(value.isNotNull() & ~value.isin("", "-"), F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))).otherwise("")
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(again, "revisit").otherwise(F.col("warc_type"))),
        line("WARC-Record-ID", F.col("record_id")), line("WARC-Date", F.col("warc_date")),
        F.when(F.col("warc_type") == "warcinfo", "").otherwise(line("WARC-Target-URI", F.col("uri"))),
        line("WARC-IP-Address", F.when(F.col("warc_type") != "warcinfo", F.col("ip"))),
        line("WARC-Refers-To", F.col("refers_to")), line("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Block-Digest", F.when(~again, F.concat(F.lit("sha1:"), "block_digest"))),
        line("Content-Type", F.col("content_type")), line("Content-Length", block_bytes.cast("string")), F.lit("\r\n"))
    record = F.concat(F.encode(header, "utf-8"), "head", F.when(again, F.lit(b"")).otherwise(F.col("payload")))
    # a record ends with two line ends, which is what the text writer puts after each row
    rows.select(record.cast("string").alias("value")).write.text(warc_path, compression="gzip", lineSep="\r\n\r\n")


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """(named fields in lower case, block) of each record of a WARC file."""
    file = _open(content)
    while line := file.readline():
        if line != b"WARC/1.0\r\n":
            raise ValueError(f"no WARC record: {line[:80]!r}")
        fields = {}
        while (line := file.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        block = file.read(int(fields["content-length"]))
        if file.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields.get('warc-record-id')} does not end where its length says")
        yield fields, block


def read_warcs(spark: SparkSession, warc_path: str, rank_header: str | None = None) -> DataFrame:
    """Every record's metadata as read from the files; a revisit's payload size is its original's."""
    schema = "record_id string, warc_type string, uri string, refers_to string, payload_digest string, payload_bytes long, rank long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in schema.split(", ")]
        for b in batches:
            for i in range(b.num_rows):
                rows = []
                for f, block in warc_records(b.column(1)[i].as_py()):
                    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
                    rank = _header(block[:end.end()], rank_header) if end and rank_header else None
                    rows.append((f["warc-record-id"], f["warc-type"], f.get("warc-target-uri"), f.get("warc-refers-to"),
                                 f["warc-payload-digest"].removeprefix("sha1:"), len(block) - (end.end() if end else 0),
                                 int(rank) if rank else None))
                types = [pa.string()] * 5 + [pa.int64()] * 2
                columns = list(zip(*rows)) or [[]] * 7
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    found = staged(archive_files(spark, warc_path).mapInArrow(run, schema), "archive-records")
    originals = found.join(found.select(F.col("refers_to").alias("record_id")).distinct(), "record_id", "left_semi").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"), F.col("rank").alias("refers_to_rank"))
    return found.join(originals, "refers_to", "left").withColumn(
        "payload_bytes", F.coalesce("full_bytes", "payload_bytes")).drop("full_bytes")
