"""Web archives: write pages as WARC files, and read such files and those of crawlers.

Every record is a gzip member of its own, so a reader can start at any member
and a damaged record does not spoil the next.  Pages whose payload was stored
before become ``revisit`` records that name the record holding it.  The reader
goes through a file once, from front to back, and never holds more than one
record.
"""

from __future__ import annotations

import base64
import hashlib
import math
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonewatch.llm.common import materialize, read_table
from zonewatch.session import run_dir

#: A new archive starts once the current one holds this many bytes.
ARCHIVE_BYTES = 256 << 20
CHUNK = 1 << 16
RECORD_ID = "urn:page:"

RECORD_SCHEMA = (
    "page_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, "
    "payload binary, archive string"
)


def payload_digest(payload: bytes) -> str:
    """Upper-case base32 SHA-1."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: str, url: str, payload: bytes, refers_to: str | None, date: str) -> bytes:
    """One WARC record, as a gzip member.

    The block is an HTTP response; a revisit keeps its header, with the length
    of the payload, and leaves the payload out.
    """
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n") + packer.flush()


def members(stream: BinaryIO) -> Iterator[bytes]:
    """The gzip members of ``stream``, each inflated as its bytes arrive."""
    data = stream.read(CHUNK)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data or stream.read(CHUNK)
        yield b"".join(parts)


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode(errors="replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def matches(stated: str | None, data: bytes) -> bool:
    """Whether ``data`` has the digest ``stated`` (``algorithm:value``, in base32 or hex).

    True where no digest is stated, or one by an algorithm that is not known here.
    """
    algorithm, _, value = (stated or "").partition(":")
    algorithm = algorithm.strip().lower().replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    return value.strip().upper().rstrip("=") in (base64.b32encode(digest).decode().rstrip("="), digest.hex().upper())


def read_archive(stream: BinaryIO) -> Iterator[dict]:
    """The records of one archive, in order, whatever their type.

    Of HTTP messages the payload is the body, of other records (``warcinfo``,
    ``metadata``) the whole block.  What a record doesn't state is None.  Raises
    ValueError where a record is cut short, its length does not fit its block,
    or a digest does not match; the payload digest of a body sent in chunks
    isn't checked, since writers disagree on which bytes it covers.
    """
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        if not head.startswith(b"WARC/"):
            raise ValueError("not a WARC record")
        fields = _headers(head)
        name = fields.get("warc-record-id")
        n = int(fields["content-length"])
        block = rest[:n]
        if rest[n:] != b"\r\n\r\n":
            raise ValueError(f"{name}: the block does not have the stated length")
        if not matches(fields.get("warc-block-digest"), block):
            raise ValueError(f"{name}: the block does not match its digest")
        http, payload = {}, block
        if fields.get("content-type", "").startswith("application/http"):
            message, _, payload = block.partition(b"\r\n\r\n")
            http = _headers(message)
        stated = fields.get("warc-payload-digest")
        row = {"payload_digest": payload_digest(payload), "payload_bytes": len(payload), "payload": payload}
        if fields.get("warc-type") == "revisit":
            length = http.get("content-length", "")
            row = {"payload_digest": stated and stated.removeprefix("sha1:"), "payload": None,
                   "payload_bytes": int(length) if length.isdecimal() else None}
        elif "transfer-encoding" not in http and not matches(stated, payload):
            raise ValueError(f"{name}: the payload does not match its digest")
        plain = lambda field: fields[field].strip("<>").removeprefix(RECORD_ID) if field in fields else None
        yield row | {
            "page_id": plain("warc-record-id"), "url": plain("warc-target-uri"), "record_type": fields.get("warc-type"),
            "refers_to": plain("warc-refers-to"),
        }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as ``*.warc.gz`` files under ``folder``.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    smallest ``page_id`` is stored, the others refer to it; smaller payloads are
    all stored.  A null html is an empty payload, a null url is written as
    ``about:blank``; rows with the same ``page_id`` as the stored one are stored
    too.  Returns the manifest, one row per archive: ``archive``, ``records``.
    A task that runs again writes files under new names, and only the files of
    the attempt that counted stand in the manifest.
    """
    html = F.coalesce("html", F.lit(""))
    # Copies of a common page are found and joined in parts, so no task holds them all.
    parts = math.isqrt(pages.count()) + 1
    hashed = pages.select(
        "page_id", F.col("url").cast("string").alias("url"), html.alias("html"), F.sha1(html).alias("_sha1"),
        F.pmod(F.xxhash64("page_id"), F.lit(parts)).alias("_part"),
    )
    same = Window.partitionBy("_same")
    repeated = (
        hashed.where(F.octet_length("html") >= least_bytes).groupBy(F.col("_sha1").alias("_same"), F.col("_part").alias("_same_part"))
        .agg(F.min("page_id").alias("_least"), F.count("*").alias("_n"))
        .select("_same", "_same_part", F.min("_least").over(same).alias("_first"), F.sum("_n").over(same).alias("_n"))
        .where("_n > 1").drop("_n")
    )
    rows = hashed.join(repeated, (F.col("_sha1") == F.col("_same")) & (F.col("_part") == F.col("_same_part")), "left").select(
        F.col("page_id").cast("string"), "url", "html",
        F.when(F.col("page_id") != F.col("_first"), F.col("_first")).cast("string").alias("refers_to"),
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = pafs.FileSystem.from_uri(folder)
        store.create_dir(base, recursive=True)
        done, out, name, records = [], None, "", 0
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    name, records = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{base}/{name}", compression=None)
                page_id, url, text, refers_to = (c[i].as_py() for c in batch.columns)
                address = (url or "about:blank").replace("\r", "%0D").replace("\n", "%0A")
                out.write(record(str(page_id), address, text.encode(), refers_to, date))
                records += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((name, records))
                    out = None
        if out is not None:
            out.close()
            done.append((name, records))
        yield pa.RecordBatch.from_pydict({
            "archive": pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
            "records": pa.array([r for _, r in done], pa.int64()),
        })

    return materialize(rows.mapInArrow(write, "archive string, records long"), "warc-manifest")


def read_archives(manifest: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of every archive named in ``manifest`` (column ``archive``).

    Columns as in ``RECORD_SCHEMA``; ids are text.  Without ``payloads`` the
    payload column is null, after its digest was checked.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            (name, {"long": pa.int64(), "binary": pa.binary()}.get(kind, pa.string()))
            for name, kind in (field.split() for field in RECORD_SCHEMA.split(", "))
        ])
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                store, path = pafs.FileSystem.from_uri(archive)
                with store.open_input_stream(path, compression=None) as stream:
                    rows, held = [], 0
                    for found in read_archive(stream):
                        rows.append(found | {"archive": archive} | ({} if payloads else {"payload": None}))
                        held += len(rows[-1]["payload"] or b"") + CHUNK // 100
                        if held > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    archives = manifest.select("archive")
    # One archive is read by one task.
    return archives.repartition(max(1, archives.count()), "archive").mapInArrow(read, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read them back, and list the records."""
    pages = read_table(spark, data_dir, "pages")
    manifest = write_archives(pages, f"{run_dir(spark, 'warc')}")
    kind = pages.schema["page_id"].dataType
    return read_archives(manifest, payloads=False).select(
        F.col("page_id").cast(kind), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast(kind),
    )
