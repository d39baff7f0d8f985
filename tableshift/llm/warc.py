"""Web archives: writing pages as WARC records and reading archives back in parallel ranges.

Every record is a gzip member of its own, so an archive can be read from any place: a task scans
its byte range for the gzip magic, takes a place for a record only if it decodes to a WARC
header, and owns the records that start inside the range, reading past its end for the last one.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableshift.session import materialize, new_work_dir

#: Record ids are this and the page's id.
PAGE = "urn:page:"
MAGIC = b"\x1f\x8b\x08"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
#: Bytes of an archive that one range covers.
RANGE_BYTES = 8 << 20
READ_BYTES = 1 << 20

RECORD = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def digest(payload: bytes) -> str:
    """The SHA-1 of a payload in upper-case base32."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def member(record_id: str, url: str, date: str, payload: bytes, refers_to: str | None) -> bytes:
    """One gzip member with a response record, or a revisit record that leaves its payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{record_id}>",
        f"WARC-Date: {date}",
        f"WARC-Target-URI: {url}",
        f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Profile: {REVISIT}", f"WARC-Refers-To: <{refers_to}>"]
    packer = zlib.compressobj(wbits=31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit(PAGE), F.coalesce(page_id.cast("string"), F.lit("")))


def _page_id(record_id: Column) -> Column:
    return F.substring(record_id, len(PAGE) + 1, 40).try_cast("long")


def _one_line(url: str | None) -> str:
    return (url or "").replace("\r", "%0D").replace("\n", "%0A")


def _written(batches: Iterator[pa.RecordBatch], folder: str, date: str) -> Iterator[pa.RecordBatch]:
    """Writes the batches' records; gives path and size of each finished archive."""
    store, root = FileSystem.from_uri(folder)
    name, out, size, done = "", None, 0, []
    for batch in batches:
        for record_id, url, payload, refers_to in zip(*[c for c in batch.columns], strict=True):
            if out is None:
                # A name of its own, so that a repeated task cannot meet an earlier one's file.
                name = f"{uuid.uuid4().hex}.warc.gz"
                out, size = store.open_output_stream(f"{root}/{name}", compression=None), 0
            packed = member(
                record_id.as_py(), _one_line(url.as_py()), date, payload.as_py(), refers_to.as_py()
            )
            out.write(packed)
            size += len(packed)
            if size >= ARCHIVE_BYTES:
                out.close()
                done.append((f"{folder}/{name}", size))
                out = None
    if out is not None:
        out.close()
        done.append((f"{folder}/{name}", size))
    yield pa.RecordBatch.from_arrays(
        [pa.array([p for p, _ in done], pa.string()), pa.array([n for _, n in done], pa.int64())],
        ["path", "bytes"],
    )


def write_archives(
    pages: DataFrame,
    least_bytes: int = 0,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Writes one record per row to new archives in the shared folder; gives ``path, bytes`` of each.

    The payload is the html in UTF-8, empty for null.  Of equal payloads of at least
    ``least_bytes`` bytes the row with the largest id is written as a response and the others as
    revisits of it; rows that also share that id are responses too.  A null id sorts below all
    others and its record id ends in nothing.  Other columns are ignored; an empty table gives
    no archive.  Only archives of finished tasks are listed, so a repeated task adds nothing.
    """
    spark = pages.sparkSession
    rows = pages.select(
        pages[id_col].alias("id"),
        pages[url_col].alias("url"),
        F.coalesce(pages[html_col].cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("sha", F.sha1("payload"))
    # One row for each payload; the pages of a very common payload are not gathered.
    first = rows.groupBy(F.col("sha").alias("first_sha")).agg(F.max("id").alias("first_id"), F.count("*").alias("n"))
    first = first.where("n > 1 and first_id is not null")
    repeated = (F.octet_length("payload") >= least_bytes) & ~F.col("id").eqNullSafe(F.col("first_id"))
    records = rows.join(first, rows["sha"] == first["first_sha"], "left").select(
        _record_id(F.col("id")).alias("record_id"),
        "url",
        "payload",
        F.when(F.col("first_id").isNotNull() & repeated, _record_id(F.col("first_id"))).alias("refers_to"),
    )
    folder = new_work_dir(spark, "warc")
    store, root = FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    done = records.mapInArrow(partial(_written, folder=folder, date=date), "path string, bytes long")
    return materialize(done, "warc-list")[0]


class Range:
    """The records of an archive that start in the bytes from ``start`` up to ``end``."""

    def __init__(self, source, start: int, end: int):
        self.source, self.start, self.end = source, start, end
        source.seek(start)
        self.data = source.read(end - start + len(MAGIC) - 1)

    def _more(self) -> bool:
        more = self.source.read(READ_BYTES)
        self.data += more
        return bool(more)

    def _opens_record(self, at: int) -> bool:
        """Whether a gzip member with a WARC header starts here."""
        try:
            head = zlib.decompressobj(31).decompress(self.data[at : at + 1024], 16)
        except zlib.error:
            return False
        return head.startswith(b"WARC/")

    def _unpacked(self, at: int) -> tuple[bytes, int]:
        """A member's content and where it ends."""
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if at >= len(self.data) and not self._more():
                raise ValueError("the archive ends inside a record")
            piece = self.data[at : at + READ_BYTES]
            parts.append(unpacker.decompress(piece))
            at += len(piece) - len(unpacker.unused_data)
        return b"".join(parts), at

    def __iter__(self) -> Iterator[bytes]:
        at = 0
        while (at := self.data.find(MAGIC, at)) >= 0 and self.start + at < self.end:
            if len(self.data) - at < 1024:
                self._more()
            if self._opens_record(at):
                content, at = self._unpacked(at)
                yield content
            else:
                at += 1


def _fields(lines: list[bytes]) -> dict[str, str]:
    """Header fields by their names in lower case."""
    pairs = (line.decode("utf-8", "replace").partition(":") for line in lines)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _bare(uri: str | None) -> str | None:
    return uri[1:-1] if uri and uri[0] == "<" and uri[-1] == ">" else uri


def _unchunked(body: bytes) -> bytes:
    """What a chunked transfer carries; a body without chunks, as some writers leave it, stays as it is."""
    parts, at = [], 0
    while (end := body.find(b"\r\n", at)) >= 0:
        try:
            size = int(body[at:end].split(b";")[0], 16)
        except ValueError:
            return body
        if not size:
            return b"".join(parts)
        parts.append(body[end + 2 : end + 2 + size])
        at = end + 2 + size + 2
    return b"".join(parts) or body


def parse(content: bytes) -> tuple | None:
    """A record's fields in the order of ``RECORD``, or None if it is no page.

    Pages are HTTP responses and revisits.  Archives also hold descriptions of themselves, requests, metadata and
    answers of other protocols, which are passed over.  A payload is what the server sent after its headers, without
    the marks of a chunked transfer.  It must have the SHA-1 that the record names, if it names one and is not cut short.
    """
    head, _, rest = content.partition(b"\r\n\r\n")
    fields = _fields(head.split(b"\r\n")[1:])
    kind, record_id = fields["warc-type"].lower(), _bare(fields["warc-record-id"])
    response = kind == "response"
    if not (kind == "revisit" or response and fields.get("content-type", "").lower().startswith("application/http")):
        return None
    block = rest[: int(fields["content-length"])]
    if len(block) < int(fields["content-length"]):
        raise ValueError(f"{record_id} ends before its length")
    named = fields.get("warc-payload-digest", "")
    named = named[5:].upper() if named.lower().startswith("sha1:") else None
    http, _, body = block.partition(b"\r\n\r\n")
    http = _fields(http.split(b"\r\n")[1:])
    uri, refers_to = _bare(fields.get("warc-target-uri")), _bare(fields.get("warc-refers-to"))
    if not response:
        length = http.get("content-length", "")
        return record_id, kind, uri, refers_to, named, int(length) if length.isdecimal() else None, None
    payload = _unchunked(body) if "chunked" in http.get("transfer-encoding", "").lower() else body
    found = digest(payload)
    if named not in (None, found) and "warc-truncated" not in fields and digest(body) != named:
        raise ValueError(f"{record_id} does not hold the payload that its header names")
    return record_id, kind, uri, refers_to, found, len(payload), payload


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        [(n, pa.string()) for n in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
        + [("payload_bytes", pa.int64()), ("payload", pa.binary())]
    )
    for batch in batches:
        for path, start, end in zip(*batch.columns, strict=True):
            store, place = FileSystem.from_uri(path.as_py())
            with store.open_input_file(place) as source:
                rows, size = [], 0
                for content in Range(source, start.as_py(), end.as_py()):
                    if (page := parse(content)) is None:
                        continue
                    rows.append(page)
                    size += len(content)
                    if size > READ_BYTES:
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)],
                            schema=schema,
                        )
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)],
                        schema=schema,
                    )


def read_archives(archives: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """The pages of archives (``path, bytes``), read in parallel ranges of ``range_bytes``.

    Gives the columns of ``RECORD`` for HTTP responses and revisits, whoever wrote the archive; see ``parse``.
    A revisit has no payload but the digest and length of the one that it refers to, null where it names none.  Archives hold one gzip member per record.  An archive listed twice is
    read twice; no archives give no records.
    """
    starts = F.explode(F.expr(f"sequence(0L, bytes - 1, {int(range_bytes)}L)")).alias("start")
    ranges = archives.where("path is not null and bytes > 0").select("path", "bytes", starts)
    ranges = ranges.select("path", "start", F.least("bytes", F.col("start") + int(range_bytes)).alias("end"))
    # Ranges are few and heavy: deal them out evenly.
    tasks = archives.sparkSession.sparkContext.defaultParallelism * 4
    return ranges.repartition(tasks).mapInArrow(_read, RECORD)


def archive_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, each payload once, and list the records as the archives give them back."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    return read_archives(write_archives(pages)).select(
        _page_id(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        _page_id(F.col("refers_to")).alias("refers_to"),
    )
