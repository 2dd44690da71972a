"""WARC archives of web pages: written in parallel, read back record by record.

Every record is a gzip member of its own, as the format asks, so a reader can
start at any record. Pages with equal payloads are stored once: the page with
the greatest id keeps the payload in a ``response`` record, and the others are
``revisit`` records that refer to it.

Reading is sequential. Members are inflated piece by piece, records are framed
by their content length, and payload digests are verified, so memory holds one
chunk and one record however large the archive is.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.tables import Workspace

LEAST_SHARED_BYTES = 1000
CHUNK = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class DamagedArchive(ValueError):
    """An archive that breaks the format or whose payload doesn't match its digest."""


def _line(value: str) -> str:
    """A header value on one line."""
    return " ".join(value.split())


def record(key: int | None, url: str | None, payload: bytes, refers_to: int | None = None) -> bytes:
    """One compressed record: a response with its payload, or a revisit of the page ``refers_to`` without it."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}"]
    head += [f"WARC-Record-ID: <urn:page:{'' if key is None else key}>", "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Target-URI: {_line(url or '')}"]
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    pack = zlib.compressobj(6, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def _members(stream: BinaryIO) -> Iterator[Iterator[bytes]]:
    """The inflated pieces of each gzip member. A member must be read to its end before the next one."""
    held = stream.read(CHUNK)
    while held:
        inflate = zlib.decompressobj(wbits=31)

        def parts() -> Iterator[bytes]:
            nonlocal held
            while not inflate.eof:
                if not held and not (held := stream.read(CHUNK)):
                    raise DamagedArchive("the archive ends inside a record")
                made = inflate.decompress(held, CHUNK)
                held = inflate.unused_data if inflate.eof else inflate.unconsumed_tail
                yield made

        yield parts()
        held = held or stream.read(CHUNK)


def _headers(raw: bytes) -> dict[str, str]:
    lines = raw.decode("utf-8").split("\r\n")
    return {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:] if line)}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """WARC headers, HTTP headers and payload of each record, in order."""
    for member in _members(stream):
        held = bytearray()
        while (cut := held.find(b"\r\n\r\n")) < 0:
            if (more := next(member, None)) is None:
                raise DamagedArchive("a record without the end of its headers")
            held += more
        head = _headers(bytes(held[:cut]))
        length = int(head["content-length"])
        del held[: cut + 4]
        for more in member:
            held += more
        if len(held) != length + 4 or held[length:] != b"\r\n\r\n":
            raise DamagedArchive(f"{head.get('warc-record-id')}: its block isn't {length} bytes long")
        http, _, payload = bytes(held[:length]).partition(b"\r\n\r\n")
        if head["warc-type"] == "response":
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if head["warc-payload-digest"] != f"sha1:{digest}":
                raise DamagedArchive(f"{head.get('warc-record-id')}: its payload doesn't match its digest")
        yield head, _headers(http), payload


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write the pages (page_id, url, html) as archives under ``folder`` and return their paths.

    There is one archive for each partition. Tasks that run twice write files
    of different names, and the returned table names those that count. A page
    without html has an empty payload; one without an id is archived without it.
    """
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"))
    shared = F.octet_length("payload") >= LEAST_SHARED_BYTES
    # short payloads are never shared; keys of their own keep the many empty ones apart
    pages = pages.withColumn("digest", F.when(shared, F.sha1("payload")).otherwise(F.concat_ws(" ", F.lit("short"), "page_id", "url")))
    owners = pages.where(shared).groupBy("digest").agg(F.max("page_id").alias("owner"), F.count("*").alias("copies"))
    # a table of its own, so that Spark can split a payload that very many pages have
    owners = Workspace(pages, "archive-owners").write(owners.where("copies > 1").drop("copies"))
    linked = pages.join(owners, "digest", "left").select(
        "page_id", "url", "payload", F.when(~F.col("page_id").eqNullSafe(F.col("owner")), F.col("owner")).alias("refers_to")
    )

    def write(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for part in parts:
                for row in part.to_pylist():
                    out.write(record(row["page_id"], row["url"], row["payload"], row["refers_to"]))
                    count += 1
        yield pa.RecordBatch.from_pylist([{"archive": f"{folder}/{name}", "records": count}])

    return linked.mapInArrow(write, "archive string, records long")


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives: page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

    Size and digest are those of the full payload for revisits too, whose own
    payload is NULL.
    """

    def key(name: str | None) -> int | None:
        digits = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def read(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for path in part.column(0).to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                rows, size = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for head, http, payload in read_records(stream):
                        whole = head["warc-type"] == "response"
                        rows.append((key(head["warc-record-id"]), head["warc-target-uri"], head["warc-type"], key(head.get("warc-refers-to")), payload if whole else None, int(http["content-length"]), base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()))
                        size += len(payload)
                        if size > 1 << 22 or len(rows) >= 5000:
                            yield _batch(rows)
                            rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return archives.select("archive").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string"
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary(), "payload_bytes": pa.int64(), "payload_digest": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values())], names=list(kinds))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list what each record holds."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    work = Workspace(pages, "archives")
    folder = work.folder if "://" in work.folder or work.folder.startswith("file:") else f"file://{work.folder}"
    archives = work.write(write_archives(pages, f"{folder}/warc"))
    found = read_archives(archives.repartition(max(1, archives.count()), "archive"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
