"""Write pages as web archives and read archives back, damaged ones included.

Every record is a gzip member of its own. Pages with the same content are stored once: the
others become revisit records that refer to it. The reader checks lengths and digests. After a
failed check it looks for the next gzip member or version line that starts a good record, goes
on from there, and reports the bytes in between as quarantined.
"""

import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ledgerlens.llm.texts import read_documents
from ledgerlens.sources.tables import new_location, write_table

#: Shorter contents are always stored in full.
LEAST_SHARED_BYTES = 100
#: An archive is closed once it is this large.
ARCHIVE_BYTES = 32 << 20
READ_BYTES = 1 << 20
MEMBER, VERSION = b"\x1f\x8b\x08", b"WARC/1."
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = (
    "path string, start bigint, end bigint, type string, page_id bigint, uri string, "
    "payload_bytes bigint, payload_digest string, refers_to bigint, payload binary"
)


#: Spark's settings for addresses such as s3a://bucket/folder, and what ``pyarrow`` calls them.
S3_SETTINGS = {
    "fs.s3a.access.key": "access_key",
    "fs.s3a.secret.key": "secret_key",
    "fs.s3a.session.token": "session_token",
    "fs.s3a.endpoint.region": "region",
    "fs.s3a.endpoint": "endpoint_override",
}


def s3_options(settings: Callable[[str], str | None]) -> dict[str, str]:
    """Arguments of ``pyarrow``'s S3 store from the session's own settings, looked up by name."""
    options = {ours: value for name, ours in S3_SETTINGS.items() if (value := settings(name))}
    scheme, found, host = options.get("endpoint_override", "").partition("://")
    if found:
        options |= {"endpoint_override": host, "scheme": scheme}
    elif settings("fs.s3a.connection.ssl.enabled") == "false":
        options["scheme"] = "http"
    return options


def open_store(address: str, s3: dict[str, str]) -> tuple[fs.FileSystem, str]:
    """The store of an address as Spark writes it, and the path in there."""
    scheme, _, path = address.partition("://")
    if scheme not in ("s3a", "s3n"):
        return fs.FileSystem.from_uri(address)
    if not s3.keys() & {"region", "endpoint_override"}:
        s3 = s3 | {"region": fs.resolve_s3_region(path.partition("/")[0])}
    return fs.S3FileSystem(**s3), path


def record_bytes(page_id: int, uri: str | None, payload: bytes, refers_to: int | None, when: str) -> bytes:
    """One record with its HTTP message; a revisit has the message's headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{page_id}>",
        "WARC-Date": when,
        "WARC-Target-URI": re.sub(r"\s", "%20", uri or "about:blank"),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:x-page:{refers_to}>", "WARC-Profile": PROFILE}
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives; returns their ``path, bytes``.

    Of pages with equal content of at least 100 bytes, that with the smallest ``page_id`` is a
    response and the others revisit it; repeated rows of that page are responses too. Null
    content counts as empty. ``folder`` is a path or address that ``pyarrow`` can write to, by
    default a new one in the session's shared folder; for ``s3a://`` the session's settings apply. An attempt that fails leaves files that
    the returned list doesn't name.
    """
    spark = pages.sparkSession
    folder = folder or new_location(spark, "archives")
    s3 = s3_options(spark.sparkContext._jsc.hadoopConfiguration().get)
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    keys = rows.where(F.octet_length("html") >= LEAST_SHARED_BYTES).select("page_id", F.sha2("html", 256).alias("digest"))
    first = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(first, "digest").where("page_id != refers_to").select("page_id", "refers_to").distinct()

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder, s3)
        store.create_dir(root)
        out, name, size = None, "", 0
        for batch in batches:
            for row in batch.to_pylist():
                if out is None:
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{root}/{name}", compression=None)
                pack = zlib.compressobj(1, zlib.DEFLATED, 31)
                record = record_bytes(row["page_id"], row["url"], row["html"].encode(), row["refers_to"], when)
                size += out.write(pack.compress(record) + pack.flush())
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [size]})

    return write_table(spark, rows.join(revisits, "page_id", "left").mapInArrow(write, "path string, bytes bigint"), "archives")


class _Archive:
    """An archive that is read piece by piece."""

    def __init__(self, store: fs.FileSystem, path: str):
        self.file = store.open_input_file(path)
        self.size = self.file.size()
        self.at, self.piece = 0, b""

    def read(self, start: int, size: int) -> bytes:
        if not self.at <= start <= start + size <= self.at + len(self.piece):
            self.at, self.piece = start, self.file.read_at(min(max(size, READ_BYTES), max(0, self.size - start)), start)
        return self.piece[start - self.at : start - self.at + size]

    def next_mark(self, start: int) -> int:
        """Where the next member or version line may start, or the end."""
        while start < self.size:
            piece = self.read(start, READ_BYTES)
            found = [i for mark in (MEMBER, VERSION) if (i := piece.find(mark)) >= 0]
            if found:
                return start + min(found)
            start += max(1, len(piece) - len(VERSION) + 1)
        return self.size

    def member(self, start: int) -> tuple[bytes, int] | None:
        """Content and end of the gzip member at ``start``, if it is whole."""
        unpack, out, at = zlib.decompressobj(31), [], start
        try:
            while not unpack.eof:
                piece = self.read(at, min(READ_BYTES // 16, self.size - at))
                if not piece:
                    return None
                out.append(unpack.decompress(piece))
                at += len(piece)
        except zlib.error:
            return None
        return b"".join(out), at - len(unpack.unused_data)

    def plain(self, start: int) -> tuple[bytes, int] | None:
        """Content and end of the uncompressed record at ``start``, as its length says."""
        head = self.read(start, min(READ_BYTES // 16, self.size - start))
        length = re.search(rb"(?i)\r\ncontent-length: *(\d{1,15})\r\n", head)
        stop = head.find(b"\r\n\r\n")
        if not length or length.start() > stop:
            return None
        end = start + stop + 4 + int(length[1]) + 4
        return (self.read(start, end - start), end) if end <= self.size else None


def parse_record(data: bytes) -> dict | None:
    """Fields of the record that ``data`` is, or None if a length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not found or not version.startswith(VERSION.decode()) or not fields.get("content-length", "").isdecimal():
        return None
    size = int(fields["content-length"])
    block = rest[:size]
    if rest[size:] != b"\r\n\r\n" or len(block) < size:
        return None

    def differs(name: str, content: bytes) -> bool:
        kind, _, digest = fields.get(name, "").partition(":")
        return kind == "sha256" and digest != hashlib.sha256(content).hexdigest()

    http, payload = b"", block
    if "msgtype=response" in fields.get("content-type", ""):
        http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields.get("warc-type")
    if differs("warc-block-digest", block) or kind == "response" and differs("warc-payload-digest", payload):
        return None
    length = re.search(rb"(?i)content-length: *(\d+)", http) if kind == "revisit" else None

    def page(name: str) -> int | None:
        found = re.search(r"urn:x-page:(-?\d+)", fields.get(name, ""))
        return int(found[1]) if found else None

    digest = fields.get("warc-payload-digest", "").removeprefix("sha256:") if kind == "revisit" else hashlib.sha256(payload).hexdigest()
    return {
        "type": kind,
        "page_id": page("warc-record-id"),
        "uri": fields.get("warc-target-uri"),
        "payload_bytes": int(length[1]) if length else len(payload),
        "payload_digest": digest,
        "refers_to": page("warc-refers-to"),
        "payload": payload,
    }


def salvage(archive: _Archive) -> Iterator[dict]:
    """The good records in order, and a row of type ``quarantined`` for each gap between them."""
    at, gap = 0, 0
    while at < archive.size:
        whole = archive.member(at) if archive.read(at, 3) == MEMBER else archive.plain(at)
        record = whole and parse_record(whole[0])
        if not record:
            at = archive.next_mark(at + 1)
            continue
        if gap < at:
            yield {"type": "quarantined", "start": gap, "end": at}
        yield record | {"start": at, "end": whole[1]}
        at = gap = whole[1]
    if gap < archive.size:
        yield {"type": "quarantined", "start": gap, "end": archive.size}


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in column ``path``, and the byte ranges that are damaged.

    Rows of type ``quarantined`` have only ``path``, ``start`` and ``end``. Without ``payloads``
    that column is null. Empty archives have no rows.
    """

    schema = to_arrow_schema(_parse_datatype_string(_RECORD))
    s3 = s3_options(archives.sparkSession.sparkContext._jsc.hadoopConfiguration().get)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in salvage(_Archive(*open_store(path, s3))):
                    row["path"] = path
                    held += len(row.get("payload") or b"") if payloads else 100
                    rows.append(row if payloads else row | {"payload": None})
                    if held > READ_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("path").repartition(max(1, archives.count())).mapInArrow(read, _RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, read the archives back, and say how each page was stored."""
    records = read_archives(write_archives(read_documents(spark, folder, "pages")), payloads=False)
    kept = records.where(F.col("type").isin("response", "revisit"))
    return kept.select("page_id", "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to")
