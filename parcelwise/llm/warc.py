"""Web archives (WARC 1.1) written with an index, and read back by byte ranges.

Each task writes the records of its rows to one archive, every record a gzip
member of its own, and returns the index: file, offset, length, address and
digest per record.  Readers select rows of the index, sort them by position and
fetch neighbouring records in one read, so finding records never scans archives.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwise.llm.storage import stored
from parcelwise.session import work_dir
from parcelwise.sources.versions import new_version

INDEX = ("page_id bigint, url string, record_type string, payload_digest string, file string, "
         "record_offset bigint, record_length bigint")
RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
          "payload_bytes bigint, payload binary")
# One read fetches records up to this far apart, and at most about this much.
GAP, READ = 1 << 16, 1 << 23
# A task reads records of one archive within a stretch of this many bytes.
STRETCH = 1 << 23
# Bytes of records that a task reads on average.
TASK = 1 << 24
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record(page_id, url, refers_to, digest: str, payload: bytes, date: str) -> bytes:
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()]
    if url:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_REVISIT}"]
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
             + (payload if refers_to is None else b""))
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _parse(record: bytes) -> tuple:
    """Page id, address, type, page referred to, digest, size and bytes of the payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers = (re.fullmatch("<urn:page:(-?[0-9]*)>", fields.get(k, "<urn:page:>"))[1]
                    for k in ("WARC-Record-ID", "WARC-Refers-To"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    kind = fields["WARC-Type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record of page {page}")
    return (int(page) if page else None, fields.get("WARC-Target-URI"), kind, int(refers) if refers else None, digest,
            int(_fields(http)["Content-Length"]), payload if kind == "response" else None)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def write_archives(pages: DataFrame, folder: str | None = None, least_bytes: int = 1000,
                   date: str = "1970-01-01T00:00:00Z", id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write one record per row of ``pages`` below ``folder`` and return the stored index.

    The payload is the html in UTF-8, empty for null.  Of rows with equal payloads
    of at least ``least_bytes`` the one with the largest id is a response and the
    others are revisits that refer to it without repeating the payload.  All else
    is a response.  Rows that repeat the largest id are all responses, and rows
    with a null id are revisits if another row has the payload.  ``folder``
    defaults to the shared work folder.  Archives of failed tasks may stay behind;
    the index never names them.
    """
    spark = pages.sparkSession
    folder = folder or new_version(f"{work_dir(spark)}/corpus/archives")
    body = F.encode(F.coalesce(F.col(html_col).cast("string"), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("bigint").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                        body.alias("payload")).withColumn("digest", F.sha1("payload"))
    repeated = (rows.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
                .agg(F.max("page_id").alias("first"), F.count("*").alias("n")).where("n > 1")
                .select("digest", "first").checkpoint())
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    typed = rows.join(repeated, "digest", "left").select("page_id", "url", refers.alias("refers_to"), "digest", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else "file://" + folder)
        store.create_dir(path, recursive=True)
        name = f"{path}/part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz"
        offset = 0
        with store.open_output_stream(name, compression=None) as out:
            for batch in batches:
                index = []
                for page_id, url, refers_to, digest, payload in zip(*(c.to_pylist() for c in batch.columns)):
                    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                    member = packer.compress(_record(page_id, url, refers_to, digest, payload, date)) + packer.flush()
                    out.write(member)
                    index.append((page_id, url, "response" if refers_to is None else "revisit", digest, name, offset, len(member)))
                    offset += len(member)
                yield _batch(index, INDEX)
    return stored(typed.mapInArrow(run, INDEX), "archive-index")


def read_records(index: DataFrame, folder: str | None = None) -> DataFrame:
    """The records that rows of an index point to, payloads included (null for revisits).

    ``folder`` names the file system the archives lie in; it defaults to that of
    the shared work folder.
    """
    base = folder or work_dir(index.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(base if "://" in base or base.startswith("file:") else "file://" + base)
        for batch in batches:
            spans = list(zip(*(c.to_pylist() for c in batch.columns)))
            at = 0
            while at < len(spans):
                name, begin, size = spans[at]
                last, end = at + 1, begin + size
                while last < len(spans) and spans[last][0] == name and spans[last][1] <= end + GAP and end - begin < READ:
                    end = max(end, spans[last][1] + spans[last][2])
                    last += 1
                with store.open_input_file(name) as file:
                    data = file.read_at(end - begin, begin)
                yield _batch([_parse(zlib.decompress(data[o - begin:o - begin + n], 31)) for _, o, n in spans[at:last]], RECORD)
                at = last
    placed = index.select("file", "record_offset", "record_length")
    # Index rows are small whatever they point to, so the number of tasks follows the bytes to read.
    size = placed.agg(F.sum("record_length")).first()[0] or 0
    return (placed.repartition(1 + size // TASK, "file", F.floor(F.col("record_offset") / STRETCH))
            .sortWithinPartitions("file", "record_offset").mapInArrow(run, RECORD))
