"""Web archives (WARC 1.1): writing pages as records and reading them back.

Every record is a gzip member of its own, so a reader can start at any record.
The reader goes through an archive once, from start to end: it unpacks a little
at a time, frames each block by its content length and checks both digests.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.storage import new_file, open_file, stored
from cairn.session import work_dir

LINE = b"\r\n"
CHUNK = 1 << 16
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def header_block(first: str, fields: dict[str, object]) -> bytes:
    """A first line and named fields, closed by an empty line; line breaks in values become %0A."""
    lines = [first, *(f"{k}: {re.sub(r'[\r\n]+', '%0A', str(v))}" for k, v in fields.items() if v is not None)]
    return "\r\n".join(lines).encode("utf-8") + 2 * LINE


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as a gzip member: a response with its payload, or a revisit without it."""
    http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8",
                                            "Content-Length": len(payload)})
    block = http if refers_to is not None else http + payload
    head = header_block("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page is None else page}>",
        "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Profile": None if refers_to is None else SAME_PAYLOAD,
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Payload-Digest": f"sha1:{digest(hashlib.sha1(payload))}",
        "WARC-Block-Digest": f"sha1:{digest(hashlib.sha1(block))}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)})
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress(head) + pack.compress(block) + pack.compress(2 * LINE) + pack.flush()


class Member:
    """The unpacked bytes of one gzip member, a little at a time."""

    def __init__(self, stream, packed: bytes):
        self.stream, self.packed, self.ready = stream, packed, b""
        self.unpack = zlib.decompressobj(31)

    def more(self) -> bool:
        """Unpack another chunk; False at the end of the member."""
        while not self.unpack.eof:
            self.packed = self.packed or self.stream.read(CHUNK)
            if not self.packed:
                raise ValueError("the archive ends inside a record")
            new = self.unpack.decompress(self.packed, CHUNK)
            self.packed = self.unpack.unused_data if self.unpack.eof else self.unpack.unconsumed_tail
            if new:
                self.ready += new
                return True
        return False

    def fields(self) -> dict[str, str]:
        """Read up to the next empty line; the first line is under ''."""
        while (end := self.ready.find(2 * LINE)) < 0:
            if not self.more():
                raise ValueError("a header without an end")
        head, self.ready = self.ready[:end].decode("utf-8"), self.ready[end + 4:]
        first, *lines = head.split("\r\n")
        return {"": first} | {k: v.strip() for k, _, v in (x.partition(":") for x in lines)}

    def take(self, length: int) -> Iterator[bytes]:
        """Exactly the next ``length`` bytes, in chunks."""
        while length:
            if not self.ready and not self.more():
                raise ValueError("a record is shorter than its content length")
            part, self.ready = self.ready[:length], self.ready[length:]
            length -= len(part)
            yield part


def read_records(stream) -> Iterator[tuple[dict[str, str], dict[str, str], bytes]]:
    """Record fields, HTTP fields and payload of every record, in order of the file.

    A record that is cut off, or whose block or payload doesn't have the digest
    that it states, raises ValueError."""
    packed = stream.read(CHUNK)
    while packed:
        member = Member(stream, packed)
        fields = member.fields()
        block = b"".join(member.take(int(fields["Content-Length"])))
        if b"".join(member.take(4)) != 2 * LINE or member.ready or member.more():
            raise ValueError("a record doesn't end where its content length says")
        head, _, payload = block.partition(2 * LINE)
        http = dict(x.split(": ", 1) for x in head.decode("utf-8").split("\r\n")[1:])
        checks = [("WARC-Block-Digest", block)]
        if fields["WARC-Type"] == "response":
            checks.append(("WARC-Payload-Digest", payload))
        for name, data in checks:
            if fields[name] != f"sha1:{digest(hashlib.sha1(data))}":
                raise ValueError(f"{fields['WARC-Record-ID']}: wrong {name}")
        yield fields, http, payload
        packed = member.packed or stream.read(CHUNK)


def write_archives(pages: DataFrame, folder: str | None = None, *, page_id: str = "page_id", url: str = "url",
                   html: str = "html", date: str = "1970-01-01T00:00:00Z",
                   archive_bytes: int = 1 << 28) -> DataFrame:
    """Write every page as a record and return the archives: ``path`` and ``records``.

    Of pages with equal payloads, the one with the largest id is a response and
    the others refer to it without repeating the payload.  NULL html is an empty
    payload.  Pages without an id, and repeated rows of the largest id, are
    responses too.  Tasks start a new archive after ``archive_bytes``.
    """
    spark = pages.sparkSession
    folder = folder or work_dir(spark, "warc")
    rows = pages.select(F.col(page_id).cast("long").alias("page"), F.col(url).cast("string").alias("url"),
                        F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("sha", F.sha1("payload"))
    copies = stored(rows.groupBy("sha").agg(F.max("page").alias("kept"), F.count("*").alias("n"))
                    .where("n > 1 and kept is not null").drop("n"), "warc-copies")
    rows = rows.join(copies, "sha", "left").select(
        "page", "url", "payload", F.when(F.col("page") < F.col("kept"), F.col("kept")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        todo = (row for batch in batches for i in range(batch.num_rows) for row in batch.slice(i, 1).to_pylist())
        row, number = next(todo, None), 0
        while row:
            path, size, count = f"{folder}/pages-{TaskContext.get().partitionId():05d}-{number:04d}.warc.gz", 0, 0
            with new_file(path) as out:
                while row and size < archive_bytes:
                    data = record(row["page"], row["url"], row["payload"], row["refers_to"], date)
                    out.write(data)
                    size, count, row = size + len(data), count + 1, next(todo, None)
            number += 1
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    return stored(rows.mapInArrow(write, "path string, records long"), "warc-archives")


def read_archives(archives: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Read all records of the archives in column ``path``, each archive by one task.

    Returns page id, url, ``record_type``, ``refers_to``, the size and digest of the
    full payload (for revisits, as the record states them) and, with ``payloads``,
    the payload itself (NULL for revisits).
    """
    def number(urn: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
        return int(found[1]) if found else None

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_pylist(rows, schema=names)
            rows.clear()
            return out

        rows, size = [], 0
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            with open_file(path) as stream:
                for fields, http, payload in read_records(stream):
                    response = fields["WARC-Type"] == "response"
                    rows.append({"page_id": number(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"),
                                 "record_type": fields["WARC-Type"],
                                 "refers_to": number(fields.get("WARC-Refers-To")),
                                 "payload_bytes": int(http["Content-Length"]),
                                 "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:")}
                                | ({"payload": payload if response else None} if payloads else {}))
                    size += len(payload) * payloads + 200
                    if size >= 1 << 23:
                        yield flush()
                        size = 0
        if rows:
            yield flush()

    names = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                       *[("payload", pa.binary())] * payloads])
    schema = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
              "payload_digest string" + ", payload binary" * payloads)
    spread = max(1, archives.sparkSession.sparkContext.defaultParallelism)
    return archives.select("path").repartition(spread, "path").mapInArrow(read, schema)
