"""Web archives: one compressed record per page, and a sequential, verifying reader.

Every record is a gzip member of its own, so archives can be cut and joined
between records. Pages whose payload an earlier page already has are stored as
``revisit`` records that name it and hold no payload.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from msglake.config import work_dir
from msglake.llm import files

ARCHIVE_BYTES = 64_000_000  # an archive is closed once it has so many
_READ_BYTES = 1 << 18
_IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = b"\r\n\r\n"


def with_revisits(pages: DataFrame, smallest_revisit: int = 100) -> DataFrame:
    """page_id, url, payload (binary), digest (hex SHA-256) and refers_to of each page.

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, all but
    the one with the smallest page_id refer to it. A null html is an empty
    payload. A repeated smallest page_id refers to nothing; a null page_id
    counts as larger than any other.
    """
    own = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                       F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256))
    firsts = (own.where(F.length("payload") >= smallest_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    return (own.join(firsts, "digest", "left")
            .select("page_id", "url", "payload", "digest",
                    F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member. A null page_id leaves the record's name open, a null url its target."""
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    block = http if refers_to is not None else http + payload
    head = [("WARC-Type", "response" if refers_to is None else "revisit"),
            ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"), ("WARC-Date", date)]
    if url is not None:  # white space and controls would break the header
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)))
    if refers_to is not None:
        head += [("WARC-Refers-To", f"<urn:page:{refers_to}>"), ("WARC-Profile", _IDENTICAL),
                 ("WARC-Block-Digest", f"sha256:{hashlib.sha256(block).hexdigest()}")]
    head += [("WARC-Payload-Digest", f"sha256:{digest}"), ("Content-Type", "application/http; msgtype=response"),
             ("Content-Length", str(len(block)))]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    text = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return pack.compress(text.encode()) + pack.compress(block) + pack.compress(_END) + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes the pages of ``with_revisits`` to archives under ``folder``; returns their paths and record counts.

    ``date`` is the capture time that the records state. The frame writes when
    it runs, so save it before reading the archives.
    """

    def write(batches):
        path = out = None
        size = n = 0
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to"))):
                if out is None:
                    path, out = files.create(folder, ".warc.gz")
                data = record(*(v.as_py() for v in row), date)
                out.write(data)
                size, n = size + len(data), n + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})
                    out, size, n = None, 0, 0
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [n]})

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string, records long")


def _members(stream) -> Iterator[Iterator[bytes]]:
    """The gzip members of a stream, each as the pieces it inflates to. Take all pieces of one before the next."""
    data = stream.read(_READ_BYTES)
    while data:
        inflate, rest = zlib.decompressobj(31), [data]

        def pieces():
            while not inflate.eof:
                if not rest[0]:
                    rest[0] = stream.read(_READ_BYTES)
                    if not rest[0]:
                        raise ValueError("the archive ends within a record")
                yield inflate.decompress(rest[0], _READ_BYTES)
                rest[0] = inflate.unused_data if inflate.eof else inflate.unconsumed_tail

        yield pieces()
        data = rest[0] or stream.read(_READ_BYTES)


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in head.decode().split("\r\n")[1:])}


def _until_blank_line(pieces: Iterator[bytes], data: bytes = b"") -> tuple[bytes, bytes]:
    while _END not in data:
        piece = next(pieces, None)
        if piece is None:
            raise ValueError("a header has no end")
        data += piece
    head, _, rest = data.partition(_END)
    return head, rest


def read_records(stream, keep_payload: bool = False) -> Iterator[tuple[dict, int, str, bytes | None]]:
    """(header fields, payload length, payload digest, payload if kept) of each record of an archive.

    Reads forward only and holds a piece of a record at a time, unless payloads
    are kept. Raises ValueError where a length or digest does not match.
    """
    for pieces in _members(stream):
        head, data = _until_blank_line(pieces)
        fields = _fields(head)
        name, length = fields["warc-record-id"], int(fields["content-length"])
        http, data = _until_blank_line(pieces, data)
        left = length - len(http) - len(_END)
        digest, kept, n = hashlib.sha256(), [], 0
        tail = b""
        for piece in (p for source in ([data], pieces) for p in source):
            part, tail = piece[:left - n], tail + piece[left - n:]
            n += len(part)
            digest.update(part)
            if keep_payload:
                kept.append(part)
        if n != left or tail != _END:
            raise ValueError(f"{name}: its block has not the stated length")
        stated = fields["warc-payload-digest"].removeprefix("sha256:")
        if fields["warc-type"] == "revisit":
            if fields["warc-block-digest"].removeprefix("sha256:") != hashlib.sha256(http + _END).hexdigest():
                raise ValueError(f"{name}: its block does not match its digest")
            n = int(_fields(http)["content-length"])  # of the payload that it refers to
        elif digest.hexdigest() != stated:
            raise ValueError(f"{name}: its payload does not match its digest")
        yield fields, n, stated, b"".join(kept) if keep_payload and fields["warc-type"] != "revisit" else None


def _page(uri: str | None) -> int | None:
    return int(number) if uri and (number := uri[len("<urn:page:"):-1]) else None


def read_archives(listing: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One row per record of the archives whose ``path`` is listed, each archive read by one task.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to, url
    and, if kept, payload (null for revisits). A damaged archive fails the job.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "payload"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.binary()]
    n_columns = len(names) if keep_payload else len(names) - 1

    def batch_of(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds[:n_columns])], names[:n_columns])

    def read(batches):
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with files.open_stream(path) as stream:
                    for fields, n, digest, payload in read_records(stream, keep_payload):
                        rows.append((_page(fields["warc-record-id"]), n, digest, fields["warc-type"],
                                     _page(fields.get("warc-refers-to")), fields.get("warc-target-uri"), payload))
                        held += len(payload or b"")
                        if len(rows) >= 10_000 or held >= 16_000_000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    return (listing.select("path").repartition(max(1, listing.count()))
            .mapInArrow(read, schema + (", payload binary" if keep_payload else "")))


def round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archives every page in a fresh shared folder and describes the records as read back."""
    folder = work_dir(spark, "warc")
    write_archives(with_revisits(pages), f"{folder}/archives").write.parquet(f"{folder}/list")
    return read_archives(spark.read.parquet(f"{folder}/list"))
