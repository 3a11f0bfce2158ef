"""Write pages to WARC archives, one gzip member for each record, and read these in parallel ranges of bytes.

A payload that another record holds already is written as a revisit of that record.  A reader may start
anywhere in an archive: it looks for the gzip magic number, tries whether a WARC header decodes there, and
owns the records that start inside its range, even if they end beyond it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorline.llm.storage import map_batches, materialize
from mirrorline.sources.files import read_table
from mirrorline.workspace import new_run_dir

REVISIT_BYTES = 1000
ARCHIVE_BYTES = 1 << 30
SPLIT_BYTES = 64 << 20

_MAGIC = b"\x1f\x8b\x08"
_READ_BYTES = 1 << 20
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")


class Record(NamedTuple):
    record_id: str
    record_type: str
    url: str | None
    refers_to: str | None
    payload_digest: str
    payload_bytes: int
    payload: bytes | None


def encode_record(record_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    """One gzip member with a response, or with a revisit of the record ``refers_to``; ``digest`` is hexadecimal SHA-1."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", f"<{record_id}>"),
        ("WARC-Date", date),
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if url is not None:
        fields.append(("WARC-Target-URI", _UNSAFE_IN_URL.sub(lambda m: quote(m[0]), url)))
    if refers_to is not None:
        fields += [("WARC-Refers-To", f"<{refers_to}>"), ("WARC-Profile", _REVISIT_PROFILE)]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
    return squeeze.compress(head.encode() + block + b"\r\n\r\n") + squeeze.flush()


def decode_record(member: bytes) -> Record:
    """The record in a decompressed member; raises ValueError if a payload doesn't match its digest."""
    head, _, rest = member.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    size = int(re.search(rb"(?i)\r\nContent-Length: *(\d+)", http)[1])
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha1(payload, usedforsecurity=False).hexdigest() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} is damaged")
    refers_to = fields.get("WARC-Refers-To")
    return Record(
        fields["WARC-Record-ID"][1:-1], fields["WARC-Type"], fields.get("WARC-Target-URI"), refers_to and refers_to[1:-1], digest, size, None if revisit else payload
    )


def _opens_record(file: BinaryIO, position: int) -> bool:
    """Whether a gzip member that starts here decodes to a WARC header."""
    file.seek(position)
    try:
        return zlib.decompressobj(31).decompress(file.read(4096), 5) == b"WARC/"
    except zlib.error:
        return False


def _read_member(file: BinaryIO, position: int) -> tuple[bytes, int]:
    """The content of the member that starts here, and where it ends."""
    file.seek(position)
    expand, parts = zlib.decompressobj(31), []
    while not expand.eof:
        chunk = file.read(_READ_BYTES if parts else 1 << 16)
        if not chunk:
            raise EOFError(f"the archive ends inside the record at byte {position}")
        parts.append(expand.decompress(chunk))
        position += len(chunk)
    return b"".join(parts), position - len(expand.unused_data)


def records_in_range(file: BinaryIO, start: int, end: int) -> Iterator[Record]:
    """Every record that starts at a byte from ``start`` to before ``end``."""
    position = start
    while position < end:
        file.seek(position)
        chunk = file.read(min(_READ_BYTES, end - position) + len(_MAGIC) - 1)
        at = chunk.find(_MAGIC)
        if at < 0:
            position += max(len(chunk) - len(_MAGIC) + 1, 1)
        elif _opens_record(file, position + at):
            member, position = _read_member(file, position + at)
            yield decode_record(member)
        else:
            position += at + 1


def _open_folder(folder: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))


def write_archives(records: DataFrame, folder: str, revisit_bytes: int = REVISIT_BYTES, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write (record_id, number, url, payload) to archives in ``folder``; returns their (path, size).

    Of records with equal payloads of at least ``revisit_bytes``, that with the largest ``number`` is
    the response and the others revisit it.  Ids and numbers may repeat: each payload is compared with equal ones only, and
    rows that are equal in all three to the response are responses too.  Null payloads are written as empty ones, and null
    urls are left out.  ``folder`` is one that all executors reach.  Each attempt
    of a task writes files of its own, and only those of finished tasks are listed.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit("").cast("binary"))
    records = records.select("record_id", "number", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = records.where(F.octet_length("payload") >= revisit_bytes).select("record_id", "number", "digest")
    held = large.groupBy("digest").agg(F.max(F.struct("number", "record_id")).alias("held"), F.count("*").alias("n")).where("n > 1")
    revisits = large.join(held, "digest").where(F.struct("number", "record_id") != F.col("held"))
    revisits = revisits.select("record_id", "number", "digest", F.col("held.record_id").alias("refers_to")).distinct()
    rows = records.join(revisits, ["record_id", "number", "digest"], "left").select("record_id", "url", "payload", "digest", "refers_to")
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        files.create_dir(root, recursive=True)
        name, out = "", None
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("record_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out = files.open_output_stream(f"{root}/{name}", compression=None)
                out.write(encode_record(*(v.as_py() for v in row), date))
                if out.tell() >= archive_bytes:
                    yield _listed(folder, name, out)
                    out = None
        if out is not None:
            yield _listed(folder, name, out)

    return materialize(map_batches(rows, write, "path string, size long"), "archives")


def _listed(folder: str, name: str, out: pa.NativeFile) -> pa.RecordBatch:
    size = out.tell()
    out.close()
    return pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"]), pa.array([size], pa.int64())], ["path", "size"])


def read_archives(archives: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """All records of the archives (path, size), whose payloads are checked against their digests.

    Each range of ``split_bytes`` is read by a task of its own.  A revisit has no payload, but the
    size and digest of the one it refers to.  With ``payloads`` off, payloads are checked but not returned.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))
    ranges = archives.where("size > 0").select("path", "size", F.explode(starts).alias("start"))
    ranges = ranges.repartition(max(1, ranges.count()))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                files, path = _open_folder(part["path"])
                with files.open_input_file(path) as file:
                    found, held = [], 0
                    for record in records_in_range(file, part["start"], min(part["start"] + split_bytes, part["size"])):
                        found.append(record if payloads else record._replace(payload=None))
                        held += record.payload_bytes if payloads else 100
                        if held >= _READ_BYTES:
                            yield _as_batch(found)
                            found, held = [], 0
                    yield _as_batch(found)

    return map_batches(ranges, read, _COLUMNS)


_COLUMNS = "record_id string, record_type string, url string, refers_to string, payload_digest string, payload_bytes long, payload binary"
_TYPES = [pa.string()] * 5 + [pa.int64(), pa.binary()]


def _as_batch(records: list[Record]) -> pa.RecordBatch:
    columns = list(zip(*records)) if records else [()] * len(_TYPES)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _TYPES)], list(Record._fields))


def page_archive_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives, read these back, and list what the records say.

    A page without an id is archived as a response of its own.
    """
    pages = read_table(spark, sf_dir, "pages")
    name = F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    records = pages.select(name.alias("record_id"), F.col("page_id").alias("number"), "url", F.col("html").alias("payload"))
    read = read_archives(write_archives(records, new_run_dir(spark, "warc")), payloads=False)
    page = lambda c: F.nullif(F.substring_index(c, ":", -1), F.lit("")).cast("long")
    return read.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
