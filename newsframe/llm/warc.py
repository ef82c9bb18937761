"""Web archives (WARC 1.1): write pages as one gzip member per record, and read them back in sequence."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsframe.session import materialize

#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT = 1000
CHUNK = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2000-01-01T00:00:00Z"


class DamagedArchive(ValueError):
    """A record whose framing or digest is wrong."""


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", date: str = DATE) -> DataFrame:
    """Write one record per row of ``pages`` to archives in ``folder``; returns their ``path`` and ``records``.

    ``folder`` is a path or URI that all executors share. Of equal payloads of
    at least 1000 bytes, the row with the largest id becomes a response and the
    others become revisits of it, without payload. Repeated rows with the
    largest id are all responses. NULL html is an empty payload, a NULL url an
    empty one. A task writes its archive under a name of its own and the result
    lists only archives of tasks that succeeded, so lost executors leave no
    half-written archive in it.
    """
    payload = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("html"), F.sha1(payload.cast("binary")).alias("digest"), F.octet_length(payload).alias("bytes"))
    keys = materialize(rows.select("id", "digest", "bytes").distinct())
    originals = keys.where(F.col("bytes") >= LEAST_REVISIT).groupBy("digest").agg(F.max("id").alias("original"), F.count("*").alias("n")).where("n > 1")
    revisits = keys.join(originals, "digest").where("not id <=> original").select("id", "digest", "original")
    same = rows["id"].eqNullSafe(revisits["id"]) & (rows["digest"] == revisits["digest"])
    planned = rows.join(revisits, same, "left").select(
        rows["id"].cast("string").alias("id"), "url", rows["digest"], "bytes",
        F.when(F.col("original").isNull(), F.col("html")).alias("html"), F.col("original").cast("string").alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, n = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for row in batch.to_pylist():
                    out.write(_member(row, date))
                    n += 1
        yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([n], pa.int64())], ["path", "records"])

    return materialize(planned.mapInArrow(write, "path string, records bigint").where("records > 0"))


def _member(row: dict, date: str) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['bytes']}\r\n\r\n".encode()
    block = http + (row["html"] or "").encode()
    url = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row["url"] or "")
    fields = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": f"<urn:page:{row['id'] or ''}>",
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "WARC-Block-Digest": "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if row["original"]:
        fields |= {"WARC-Refers-To": f"<urn:page:{row['original']}>", "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_archives(spark: SparkSession, paths: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of the archives named in ``paths.path``.

    Returns ``record_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_digest`` (hex SHA-1), ``payload_bytes`` (of the full payload) and
    ``html`` (NULL for revisits, or unless ``with_payload``; bytes that aren't
    UTF-8 are replaced). Archives of other writers work too, if each record is a
    gzip member of its own: their record ids are returned without brackets, and
    records of other types (``warcinfo``, ``request``, ...) have their content as
    payload. Digest and length of a revisit are NULL if its headers lack them.
    An archive is read once from start to end, whatever its size. A record of the
    wrong length or digest fails the job; digests of unknown kinds aren't checked.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, at = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_stream(at, compression=None) as stream:
                    for fields, block in records(stream):
                        rows.append(_row(fields, block, with_payload))
                        held += len(block) if with_payload else 100
                        if held > 16 << 20:
                            yield pa.RecordBatch.from_pylist(rows, RECORD)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, RECORD)

    n = max(1, paths.count())
    return paths.select("path").repartition(n, "path").mapInArrow(read, "record_id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes bigint, html string")


RECORD = pa.schema([("record_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("html", pa.string())])


def records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (lower-case names) and block of each gzip member, decompressed as it is read."""
    data = stream.read(CHUNK)
    while data:
        member, text = zlib.decompressobj(31), bytearray()
        while not member.eof:
            if not data:
                raise DamagedArchive("the archive ends inside a record")
            text += member.decompress(data)
            data = member.unused_data if member.eof else stream.read(CHUNK)
        data = data or stream.read(CHUNK)
        head, found, rest = bytes(text).partition(b"\r\n\r\n")
        lines = head.decode(errors="replace").split("\r\n")
        fields = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = int(fields.get("content-length", -1))
        if not found or not lines[0].startswith("WARC/") or rest[size:] != b"\r\n\r\n" or size < 0:
            raise DamagedArchive(f"wrong framing after {fields.get('warc-record-id')}")
        block = rest[:size]
        if "warc-block-digest" in fields:
            _verify(fields["warc-block-digest"], fields, block)
        yield fields, block


def _verify(digest: str, fields: dict[str, str], *versions: bytes) -> None:
    """Compare a stated digest, in base 32 or hexadecimal, with that of ``versions``, one of which must agree."""
    kind, _, value = digest.partition(":")
    kind = kind.lower().replace("-", "")
    if kind in ("md5", "sha1", "sha256", "sha512"):
        found = [hashlib.new(kind, data).digest() for data in versions]
        if value.rstrip("=").lower() not in {x for d in found for x in (d.hex(), base64.b32encode(d).decode().rstrip("=").lower())}:
            raise DamagedArchive(f"wrong digest in {fields.get('warc-record-id')}")


def _row(fields: dict[str, str], block: bytes, with_payload: bool) -> dict:
    kind, digest = fields.get("warc-type", ""), fields.get("warc-payload-digest", "")
    http, payload = b"", block
    if kind == "revisit" or fields.get("content-type", "").lower().startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
    if kind == "revisit":
        length = re.search(rb"(?im)^content-length: *(\d+)", http)
        size, digest = int(length[1]) if length else None, _hexadecimal(digest)
    else:
        sent = payload
        if re.search(rb"(?im)^transfer-encoding: *chunked", http):
            payload = _joined_chunks(sent)
        # some writers state the digest of the chunks as they were sent
        _verify(digest, fields, payload, *([sent] if sent is not payload else []))
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    name = lambda field: fields.get(field, "").strip("<>").removeprefix("urn:page:") or None
    return {
        "record_id": name("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": kind, "refers_to": name("warc-refers-to"),
        "payload_digest": digest, "payload_bytes": size, "html": payload.decode(errors="replace") if with_payload and kind != "revisit" else None,
    }


def _hexadecimal(digest: str) -> str | None:
    """A stated SHA-1 digest in hexadecimal."""
    kind, _, value = digest.partition(":")
    if kind.lower().replace("-", "") != "sha1":
        return None
    return value.lower() if len(value) == 40 else base64.b32decode(value.upper()).hex()


def _joined_chunks(sent: bytes) -> bytes:
    """The content of a chunked HTTP body; a body that isn't framed in chunks is returned as it is."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[^\r\n]*\r\n").match(sent, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(sent[size.end() : size.end() + length])
        at = size.end() + length + 2
    return sent
