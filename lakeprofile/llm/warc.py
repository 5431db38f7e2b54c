"""Convert legacy ARC web archives to WARC, and read WARC archives back.

An ARC file starts with a ``filedesc`` record that names its version.  Version
1 describes a record by URL, IP address, date, type and length; version 2 adds
the status, checksum, location, offset and file name.  The length at the end
of the line says how many bytes follow.  The converter keeps each HTTP message
as it is and derives what WARC wants besides: a record id from the record's
place, an ISO timestamp, the record type and SHA-1 digests.

A payload that occurs more than once is stored once, as a ``response``; the
other records become ``revisit`` records that refer to it.  Payloads never
pass through a shuffle: the first pass sends digests only, and the second
writes each archive next to nothing but the decisions for its records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeprofile.llm.shared import create, open_file

#: Fields of a record's header line by the version of the file.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "path string, record long, number long, url string, date string, payload_bytes long, digest string"
READ = "record_id string, number long, record_type string, payload_bytes long, payload_digest string, refers_to_id string"


class ArcRecord(NamedTuple):
    fields: dict[str, str]
    headers: bytes
    payload: bytes


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with their blank line, and the payload; other content is all payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, line, payload = block.partition(b"\r\n\r\n")
    return head + line, payload


def header_number(headers: bytes, name: str) -> int | None:
    """The whole number in one HTTP header, or None."""
    for line in headers.split(b"\r\n"):
        key, _, value = line.partition(b":")
        if key.strip().lower() == name.lower().encode() and value.strip().lstrip(b"-").isdigit():
            return int(value)
    return None


def open_archive(path: str) -> BinaryIO:
    """The archive's bytes, unpacked if it is gzipped."""
    file = open_file(path)
    packed = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return io.BufferedReader(gzip.GzipFile(fileobj=file) if packed else file, 1 << 20)


def read_arc(path: str) -> Iterator[ArcRecord]:
    """Every record of an ARC file after its ``filedesc``, one at a time."""
    with open_archive(path) as file:
        fields = ARC_FIELDS["1"]
        while line := file.readline():
            if not line.strip():
                continue
            parts = line.decode("utf-8", "replace").split()
            size = int(parts[-1])
            block = file.read(size)
            if len(block) < size:
                raise ValueError(f"{path} ends within a record of {size} bytes")
            if parts[0].startswith("filedesc://"):
                fields = ARC_FIELDS[block.decode("utf-8", "replace").split(None, 1)[0]]
                continue
            if len(parts) != len(fields):
                raise ValueError(f"{path}: a header line has {len(parts)} fields, not {len(fields)}")
            yield ArcRecord(dict(zip(fields, parts)), *split_http(block))


def warc_date(date: str) -> str:
    """A 14-digit ARC date as WARC writes it; missing last digits are the start of the period."""
    d = date + "00000101000000"[len(date) :]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def record_id(path: str, record: int) -> str:
    """The same id each time an archive is converted, from its name and the record's place."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{path.rpartition("/")[2]}#{record}')}>"


def warc_record(fields: dict[str, str | None], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return f"WARC/1.1\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def read_warc(path: str) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of a WARC file."""
    with open_archive(path) as file:
        while line := file.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := file.readline()).strip():
                key, _, value = line.decode().partition(":")
                fields[key] = value.strip()
            yield fields, file.read(int(fields["Content-Length"]))


def paths_frame(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row, and one partition, for each archive."""
    return spark.createDataFrame([(p,) for p in paths], "path string").repartition(max(1, len(paths)), "path")


def convert_arc(spark: SparkSession, paths: list[str], folder: str, number_header: str, smallest: int = 0) -> list[str]:
    """Write a gzipped WARC file below ``folder`` for each ARC file; returns their paths.

    Of records with equal payloads of at least ``smallest`` bytes, the one with
    the highest number in the HTTP header ``number_header`` stays a response
    (one without a number counts lowest, then the first in order of path and
    place).  Empty payloads are payloads like others.
    """

    def list_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = [(path, i, header_number(r.headers, number_header), r.fields["url"], warc_date(r.fields["date"]), len(r.payload), digest(r.payload)) for i, r in enumerate(read_arc(path))]
                for a in range(0, len(rows), 10_000):
                    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows[a : a + 10_000]], schema)

    schema = pa.schema([("path", pa.string()), ("record", pa.int64()), ("number", pa.int64()), ("url", pa.string()), ("date", pa.string()), ("payload_bytes", pa.int64()), ("digest", pa.string())])

    def write(key: tuple, table: pa.Table) -> pa.Table:
        path = key[0].as_py()
        decisions = {d["record"]: d for d in table.to_pylist()}
        target = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        with create(target) as out:
            for i, r in enumerate(read_arc(path)):
                kept = decisions[i]
                again = kept["first_path"] is not None and (kept["first_path"], kept["first_record"]) != (path, i)
                fields = {
                    "WARC-Type": "revisit" if again else "response",
                    "WARC-Record-ID": record_id(path, i),
                    "WARC-Date": kept["date"],
                    "WARC-Target-URI": r.fields["url"],
                    "WARC-IP-Address": r.fields["ip"] if r.fields["ip"] not in ("-", "0.0.0.0") else None,
                    "WARC-Payload-Digest": f"sha1:{kept['digest']}",
                    "WARC-Profile": REVISIT if again else None,
                    "WARC-Refers-To": record_id(kept["first_path"], kept["first_record"]) if again else None,
                    "WARC-Refers-To-Target-URI": kept["first_url"] if again else None,
                    "WARC-Refers-To-Date": kept["first_date"] if again else None,
                    "Content-Type": "application/http; msgtype=response" if r.headers else r.fields["type"],
                }
                block = r.headers if again else r.headers + r.payload
                out.write(gzip.compress(warc_record(fields, block), 1))
        return pa.table({"path": [target]})

    records = paths_frame(spark, paths).mapInArrow(list_records, RECORDS)
    # The highest number comes first, then the lowest path and place.
    best = F.min_by(F.struct("path", "record", "url", "date"), F.struct(-F.coalesce("number", F.lit(-(2**62))), "path", "record"))
    firsts = records.where(F.col("payload_bytes") >= smallest).groupBy("digest", "payload_bytes").agg(best.alias("first"))
    firsts = firsts.select("digest", "payload_bytes", *[F.col(f"first.{c}").alias(f"first_{c}") for c in ("path", "record", "url", "date")])
    decided = records.join(firsts, ["digest", "payload_bytes"], "left")
    return [r.path for r in decided.groupBy("path").applyInArrow(write, "path string").collect()]


def warc_records(spark: SparkSession, paths: list[str], number_header: str) -> DataFrame:
    """Read WARC files back, one row a record.

    Returns number (from ``number_header``), payload_bytes, payload_digest,
    record_type and refers_to, the number of the response that a revisit
    refers to.  A revisit has the size of that response's payload.  A response
    whose payload does not match its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("record_id", pa.string()), ("number", pa.int64()), ("record_type", pa.string()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to_id", pa.string())])
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows = []
                for fields, block in read_warc(path):
                    headers, payload = split_http(block)
                    kind, name = fields["WARC-Type"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if kind == "response" and digest(payload) != name:
                        raise ValueError(f"{path}: {fields['WARC-Record-ID']} does not match its digest")
                    size = len(payload) if kind == "response" else None
                    rows.append((fields["WARC-Record-ID"], header_number(headers, number_header), kind, size, name, fields.get("WARC-Refers-To")))
                    if len(rows) == 10_000:
                        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)
                        rows = []
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in rows], schema)

    records = paths_frame(spark, paths).mapInArrow(read, READ)
    responses = records.where("record_type = 'response'").select(F.col("record_id").alias("refers_to_id"), F.col("number").alias("refers_to"), F.col("payload_bytes").alias("_bytes"))
    joined = records.join(responses, "refers_to_id", "left")
    return joined.select("number", F.coalesce("payload_bytes", "_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")
