"""Write pages to WARC archives and read them back.

An archive is a sequence of gzip members, one per record.  A page whose payload
equals that of another page is stored as a revisit of the one with the smallest
id.  The reader goes through an archive from start to end, holds one record at
a time and checks lengths and digests.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewsift.llm.staging import SharedFile, chunks, staged
from reviewsift.session import shared_dir, ship_package

ARCHIVE_BYTES = 128 << 20
BATCH_BYTES = 8 << 20

_ID = "urn:page:"
_END = b"\r\n\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member; a revisit keeps the HTTP headers only."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}".encode() + _END
    headers = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if url:
        headers.append(f"WARC-Target-URI: {quote(url, safe=''.join(map(chr, range(33, 127))))}")
    if refers_to is not None:
        headers += [f"WARC-Refers-To: <{_ID}{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    body = http if refers_to is not None else http + payload
    headers.append(f"Content-Length: {len(body)}")
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(headers).encode() + _END) + packer.compress(body + _END) + packer.flush()


def members(data: Iterable[bytes]) -> Iterator[bytes]:
    """Content of each gzip member, unpacked as the archive is read."""
    unpacker, parts = zlib.decompressobj(31), []
    begun = False
    for chunk in data:
        while chunk:
            begun = True
            parts.append(unpacker.decompress(chunk))
            chunk = unpacker.unused_data
            if unpacker.eof:
                yield b"".join(parts)
                unpacker, parts, begun = zlib.decompressobj(31), [], False
    if begun:
        raise ValueError("the archive ends inside a record")


def _headers(block: bytes) -> dict[str, str]:
    return {name.lower(): value for name, _, value in (line.partition(": ") for line in block.decode().split("\r\n")[1:])}


def _page_id(value: str | None) -> int | None:
    number = (value or "").removeprefix(f"<{_ID}").removesuffix(">")
    return int(number) if number else None


def read_record(member: bytes) -> dict:
    """Fields of one record; raises ``ValueError`` if its length or digest is wrong."""
    head = member.index(_END)
    warc = _headers(member[:head])
    body = member[head + len(_END) :]
    if len(body) != int(warc["content-length"]) + len(_END) or not body.endswith(_END):
        raise ValueError(f"record {warc['warc-record-id']} has a wrong length")
    split = body.index(_END)
    payload = body[split + len(_END) : -len(_END)]
    digest = warc["warc-payload-digest"].removeprefix("sha1:")
    revisit = warc["warc-type"] == "revisit"
    if not revisit and payload_digest(payload) != digest:
        raise ValueError(f"record {warc['warc-record-id']} has a wrong digest")
    return {
        "page_id": _page_id(warc["warc-record-id"]),
        "url": warc.get("warc-target-uri"),
        "payload_bytes": int(_headers(body[:split])["content-length"]),
        "payload_digest": digest,
        "record_type": warc["warc-type"],
        "refers_to": _page_id(warc.get("warc-refers-to")),
        "payload": None if revisit else payload,
    }


def write_archives(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html", revisit_bytes: int = 0, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page; returns the stored list of archives.

    Null payloads are stored as empty ones.  Equal payloads of at least
    ``revisit_bytes`` bytes are stored once, under their smallest id; all rows
    that repeat this id are responses, and so are pages without id when no page
    of the group has one.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = shared_dir(spark, "warc")
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload")
    ).withColumn("digest", F.sha1("payload"))
    repeated = rows.filter(F.octet_length("payload") >= revisit_bytes).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1")
    known = rows.join(repeated.drop("n"), "digest", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, done = None, []
        for batch in batches:
            for k in range(batch.num_rows):
                page_id, url, payload, first = (column[k].as_py() for column in batch.columns)
                archive = archive or SharedFile(folder, ".warc.gz")
                archive.write(record(page_id, url, payload, first, date))
                if archive.size >= ARCHIVE_BYTES:
                    archive.close()
                    done.append(archive.uri)
                    archive = None
        if archive:
            archive.close()
            done.append(archive.uri)
        yield pa.RecordBatch.from_arrays([pa.array(done, pa.string())], names=["archive"])

    return staged(known.select("page_id", "url", "payload", refers_to.alias("refers_to")).mapInArrow(write, "archive string"), "warc-list")


def read_archives(spark: SparkSession, archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives, one task going through an archive at a time."""
    ship_package(spark)
    fields = {"page_id": "long", "url": "string", "payload_bytes": "long", "payload_digest": "string", "record_type": "string", "refers_to": "long", "payload": "binary"}
    if not with_payload:
        del fields["payload"]
    schema = pa.schema([(name, {"long": pa.int64(), "string": pa.string()}.get(kind, pa.binary())) for name, kind in fields.items()])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (uri for batch in batches for uri in batch.column(0).to_pylist()):
            rows, size = [], 0
            for member in members(chunks(archive)):
                found = read_record(member)
                rows.append({name: found[name] for name in fields})
                size += len(member) if with_payload else 200
                if size > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    spread = archives.select("archive").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, ", ".join(f"{name} {kind}" for name, kind in fields.items()))
