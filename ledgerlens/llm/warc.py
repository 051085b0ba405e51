"""Web pages in WARC archives, read back through an index of byte ranges.

Every record is a gzip member of its own, so it can be read without the rest of
its archive. Writing returns the index: archive, offset, length, URL and payload
digest per record. Reading sorts the wanted records by place and fetches
neighbours in one request. Equal payloads are stored once; later pages get
revisit records that name the page with the payload.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import session
from ledgerlens.llm import tables

#: Shorter payloads are always stored, as a revisit record would save nothing.
LEAST_SHARED_BYTES = 100
#: Ranges closer than GAP are read in one request, which spans RUN bytes at most unless one record is longer.
GAP, RUN = 64 << 10, 8 << 20
#: A task reads about so many bytes of archives.
TASK_BYTES = 128 << 20

INDEX = "page_id long, url string, record_type string, refers_to long, payload_digest string, archive string, offset long, length long"
READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, html string"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, kind: str, refers_to: int | None) -> bytes:
    """One WARC record as a gzip member. A revisit has the HTTP header of the page but not its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http + (payload if kind == "response" else b"")
    head = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:uuid:{uuid.uuid4()}>", "WARC-Date: 1970-01-01T00:00:00Z",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c >= " " else f"%{ord(c):02X}" for c in url))
    if page_id is not None:
        head.append(f"WARC-Page-ID: {page_id}")
    if refers_to is not None:
        head.append(f"WARC-Refers-To-Page: {refers_to}")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def parse(member: bytes) -> tuple[dict[str, str], int, bytes]:
    """WARC header fields, length of the payload, and the payload, which a revisit lacks."""
    head, _, rest = zlib.decompress(member, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    return fields, int(http.rpartition(b"Content-Length: ")[2]), payload


def with_revisits(pages: DataFrame) -> DataFrame:
    """``pages`` with the digest of each payload and, for repeated payloads, the smallest page_id that has it."""
    html = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("payload_digest"))
    shared = keyed.where(F.octet_length("html") >= LEAST_SHARED_BYTES).groupBy("payload_digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("pages")
    )
    first = tables.stored(shared.where("pages > 1"), "repeated-pages")
    joined = tables.join_counted(keyed, first, "payload_digest", "pages", F.col("page_id"))
    return joined.withColumn("refers_to", F.when(F.col("first") != F.col("page_id"), F.col("first"))).drop("first", "pages")


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to archives in ``folder`` and return the stored index.

    A null html is an empty payload. A page without page_id is always a full
    record. Every attempt of a task writes an archive under a new name, and the
    index only names archives of attempts that ended well.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{base}/{name}", compression=None) as out:
            for batch in batches:
                rows = []
                for page_id, url, html, digest, first in zip(*(batch.column(c) for c in ("page_id", "url", "html", "payload_digest", "refers_to")), strict=True):
                    page_id, url, digest, first = page_id.as_py(), url.as_py(), digest.as_py(), first.as_py()
                    kind = "response" if first is None else "revisit"
                    member = record(page_id, url, (html.as_py() or "").encode(), digest, kind, first)
                    out.write(member)
                    rows.append((page_id, url, kind, first, digest, name, offset, len(member)))
                    offset += len(member)
                if rows:
                    types = (pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], [c.split()[0] for c in INDEX.split(", ")])

    return tables.stored(with_revisits(pages).mapInArrow(write, INDEX), "warc-index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records that index rows name, with length and digest of their payload.

    ``html`` is null for revisits; ``refers_to`` names the page that has it.
    The digest of a stored payload is computed anew from the bytes read. An index row
    given twice is read twice. ``selected`` is used more than once, so it should be a
    stored table or a plain filter on one.
    """
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[tuple[int, int]]]]:
        archive, run = None, []
        for batch in batches:
            for name, offset, length in zip(*(batch.column(c).to_pylist() for c in ("archive", "offset", "length")), strict=True):
                if run and (name != archive or offset > sum(run[-1]) + GAP or offset + length > run[0][0] + RUN):
                    yield archive, run
                    run = []
                archive = name
                run.append((offset, length))
        if run:
            yield archive, run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        for archive, run in runs(batches):
            with store.open_input_file(f"{base}/{archive}") as file:
                data = file.read_at(sum(run[-1]) - run[0][0], run[0][0])
            rows = []
            for offset, length in run:
                fields, size, payload = parse(data[offset - run[0][0] :][:length])
                page, first, whole = fields.get("WARC-Page-ID"), fields.get("WARC-Refers-To-Page"), fields["WARC-Type"] == "response"
                digest = hashlib.sha256(payload).hexdigest() if whole else fields["WARC-Payload-Digest"].partition(":")[2]
                rows.append((page and int(page), size, digest, fields["WARC-Type"], first and int(first), payload.decode() if whole else None))
            types = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], [c.split()[0] for c in READ.split(", ")])

    # The index is tiny beside what it names, so the tasks are counted by bytes to read.
    total = selected.agg(F.sum("length")).first()[0] or 0
    tasks = max(ceil(total / TASK_BYTES), min(ceil(total / RUN), selected.sparkSession.sparkContext.defaultParallelism), 1)
    places = selected.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
    return places.sortWithinPartitions("archive", "offset").mapInArrow(read, READ)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive the whole ``pages`` table and read every record back."""
    folder = session.work_dir(spark, "warc")
    index = write_archives(tables.read(spark, root, "pages"), folder)
    return read_records(index, folder).drop("html")
