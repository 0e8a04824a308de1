"""Writing web pages to WARC archives and reading archives back.

Archives are gzip files with one member for each record, so a reader needs only the record at hand:
it inflates a member piece by piece, frames it by its content length, and checks the payload against
the digest in the header. Pages with equal payloads are stored once; the others become revisit
records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplytics.llm.texts import text_slices
from shoplytics.session import new_run_dir, stored

CHUNK = 1 << 16
#: An archive is closed once it holds this many compressed bytes.
ARCHIVE_BYTES = 1 << 30
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = ("page_id long, uri string, payload_bytes long, payload_digest string, "
          "record_type string, refers_to long, payload string")


class BadRecord(ValueError):
    """A record that is cut off, badly framed or differs from its digest."""


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _header(uri: str) -> str:
    """A URI on one header line: white space and control characters are percent-encoded."""
    return re.sub(r"[\x00-\x20\x7f%]", lambda m: f"%{ord(m[0]):02X}", uri)


def _plain(uri: str) -> str:
    return re.sub("%([01][0-9A-F]|20|25|7F)", lambda m: chr(int(m[1], 16)), uri)


def record(page_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One page as a compressed WARC record; a revisit holds the HTTP header alone."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{digest(payload)}",
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if uri is not None:
        head.append(f"WARC-Target-URI: {_header(uri)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {IDENTICAL}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    whole = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush()


def members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The gzip members of a file, each as an iterator of inflated pieces to be used up in turn."""
    rest = stream.read(CHUNK)

    def inflate() -> Iterator[bytes]:
        nonlocal rest
        unpacker = zlib.decompressobj(31)
        while not unpacker.eof:
            if not rest:
                raise BadRecord("the archive ends within a record")
            piece = unpacker.decompress(rest, CHUNK)
            rest = unpacker.unused_data if unpacker.eof else unpacker.unconsumed_tail or stream.read(CHUNK)
            if piece:
                yield piece
        rest = rest or stream.read(CHUNK)

    while rest:
        yield inflate()


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return {k.lower(): v.strip(" \t") for k, _, v in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def read_records(stream: BinaryIO, payloads: bool = True) -> Iterator[tuple]:
    """The records of one archive in order, as FIELDS lists them; only one is held at a time."""
    for pieces in members(stream):
        seen = b""
        while b"\r\n\r\n" not in seen:
            piece = next(pieces, b"")
            if not piece:
                raise BadRecord("a record without a complete header")
            seen += piece
        head, _, seen = seen.partition(b"\r\n\r\n")
        warc, block = _fields(head), [seen]
        block += pieces
        whole, size = b"".join(block), int(warc["content-length"])
        if len(whole) != size + 4 or whole[size:] != b"\r\n\r\n":
            raise BadRecord(f"a record of {len(whole) - 4} bytes that gives its length as {size}")
        http, _, payload = whole[:size].partition(b"\r\n\r\n")
        stated, revisit = warc["warc-payload-digest"].removeprefix("sha1:"), warc["warc-type"] == "revisit"
        length = int(_fields(http)["content-length"])
        if not revisit and (len(payload) != length or digest(payload) != stated):
            raise BadRecord(f"the payload of {warc['warc-record-id']} differs from its digest")
        uri = warc.get("warc-target-uri")
        yield (_page(warc["warc-record-id"]), None if uri is None else _plain(uri), length, stated,
               warc["warc-type"], _page(warc.get("warc-refers-to")),
               payload.decode() if payloads and not revisit else None)


def write_archives(pages: DataFrame, folder: str, min_payload: int = 0) -> DataFrame:
    """Writes every page to archives below `folder`; returns their paths and record counts.

    `pages` has page_id, url and html; null html is an empty payload. Of pages whose payloads are
    equal and hold at least `min_payload` bytes, the one with the largest page_id is stored and the
    others refer to it; rows that repeat that page_id are stored too. `folder` is a URI or path that
    all machines share. Only archives of completed tasks are listed; a repeated task leaves an
    archive that nothing names.
    """
    own = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    own = own.withColumn("sum", F.sha1(F.encode("html", "utf-8")))
    repeated = own.where(F.octet_length("html") >= min_payload).groupBy("sum").agg(
        F.max("page_id").alias("kept"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = own.join(stored(repeated, "repeated-payloads"), "sum", "left").select(
        "page_id", "url", "html", F.when(~F.col("page_id").eqNullSafe(F.col("kept")), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(folder)
        store.create_dir(root)
        out, n, size = None, 0, 0
        for batch in text_slices(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    name = f"part-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex}.warc.gz"
                    out, n, size = store.open_output_stream(f"{root}/{name}", compression=None), 0, 0
                size += out.write(record(row["page_id"], row["url"], row["html"].encode(), row["refers_to"]))
                n += 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pylist([{"name": name, "records": n}])
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"name": name, "records": n}])

    return stored(rows.mapInArrow(write, "name string, records long"), "archives")


def read_archives(archives: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """All records of the named archives; each is read from start to end by one task.

    A record that is cut off, badly framed or differs from its digest raises `BadRecord`. Revisit
    records have the full payload's size and digest but no payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow.fs import FileSystem

        store, root = FileSystem.from_uri(folder)
        names = [f.partition(" ")[0] for f in FIELDS.split(", ")]
        kinds = [pa.string() if f.endswith("string") else pa.int64() for f in FIELDS.split(", ")]
        schema = pa.schema(list(zip(names, kinds)))
        for name in (x for batch in batches for x in batch.column("name").to_pylist()):
            with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                rows, held = [], 0
                for row in read_records(stream, payloads):
                    rows.append(row)
                    held += len(row[-1] or "") + 100
                    if held > CHUNK * 64:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], schema=schema)

    return archives.select("name").repartition(max(1, archives.count())).mapInArrow(read, FIELDS)


def archive_pages(pages: DataFrame, payloads: bool = True) -> DataFrame:
    """Every page written to a fresh folder of archives and read back from it."""
    folder = new_run_dir(pages.sparkSession, "warc")
    return read_archives(write_archives(pages, folder), folder, payloads)
