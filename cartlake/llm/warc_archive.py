"""WARC archives with an index that is written first and read first.

Each writing task makes one archive file of separately compressed records and
returns an index row per record: file, offset, length, URL and payload digest.
The index is stored as a table, and only files that it names count: what a lost
or repeated task left behind is never read.

To read records, select their index rows.  The rows are sorted by file and
offset, neighbouring byte ranges are merged into one read, and each record is
cut out of the bytes by its own offset.

A payload of at least ``MIN_REVISIT`` bytes that occurs again is stored once, as
the response with the least id; the others are revisit records that refer to it.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.llm.storage import corpus_table, store
from cartlake.session import work_dir

MIN_REVISIT = 100
"""Smaller payloads are stored in full each time: a reference would save nothing."""

READ_GAP, READ_SPAN = 1 << 16, 8 << 20
"""Ranges at most this far apart are read at once, up to this many bytes in one read."""

BLOCK = 64 << 20
"""Bytes of an archive file that one reading task covers."""

INDEX = ("page_id long, url string, file string, offset long, length long, "
         "payload_digest string, payload_bytes long, record_type string, refers_to long")
INDEX_COLUMNS = [field.split()[0] for field in INDEX.split(", ")]
RECORDS = ("page_id long, url string, payload binary, payload_bytes long, payload_digest string, "
           "record_type string, refers_to long")

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def encode_record(page: dict, date: str) -> bytes:
    """One compressed WARC record; ``page`` holds the columns of the index and the payload."""
    revisit = page["record_type"] == "revisit"
    block = HTTP_HEAD + (b"" if revisit else page["payload"])
    head = [
        "WARC/1.1", f"WARC-Type: {page['record_type']}", f"WARC-Date: {date}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}", f"X-Payload-Length: {page['payload_bytes']}",
    ]
    if page["url"] is not None:
        head.append(f"WARC-Target-URI: {quote(page['url'], safe=URI_SAFE)}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>", f"WARC-Profile: {SAME_PAYLOAD}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    record = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(record) + packer.flush()


URI_SAFE = "".join(map(chr, range(0x21, 0x7F)))
"""Printable ASCII stays as it is in a target URI; a lone ``%`` is thus kept too."""

PAGE_URN = re.compile(r"<urn:page:(-?\d+)>")


def decode_record(data: bytes) -> dict:
    """The columns of ``RECORDS`` from one compressed record, without the URL.

    The digest and size of a response are taken from the payload itself.  A
    revisit has no payload and carries those of the response.
    """
    record = zlib.decompress(data, 31)
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    own = PAGE_URN.match(fields["WARC-Record-ID"])
    found = {"page_id": int(own[1]) if own else None, "record_type": fields["WARC-Type"]}
    if fields["WARC-Type"] == "revisit":
        return found | {"payload": None, "payload_bytes": int(fields["X-Payload-Length"]),
                        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                        "refers_to": int(PAGE_URN.match(fields["WARC-Refers-To"])[1])}
    payload = block.partition(b"\r\n\r\n")[2]
    return found | {"payload": payload, "payload_bytes": len(payload),
                    "payload_digest": hashlib.sha256(payload).hexdigest(), "refers_to": None}


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """Each page's payload, its digest, and whether it is a response or a revisit."""
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                           payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"),
                           F.octet_length(payload).cast("long").alias("payload_bytes"))
    # Digests come from the pages alone, so this side never carries a payload.
    repeated = (pages.select(F.sha2(payload, 256).alias("digest"), F.col(id_col).cast("long").alias("id"))
                .where(F.octet_length(payload) >= MIN_REVISIT)
                .groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    joined = records.join(repeated, F.col("payload_digest") == F.col("digest"), "left")
    revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first")) & F.col("first").isNotNull(), F.lit(False))
    return joined.select(*records.columns, F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                         F.when(revisit, F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html") -> DataFrame:
    """Write every row of ``pages`` as a WARC record under ``folder``; the stored index.

    NULL html is an empty payload, a NULL url leaves the target out.  Rows that
    repeat the id of a response, and its payload, are responses too.  An empty
    table writes no archive.  ``folder`` must be on storage that all executors
    reach.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            if batch.num_rows and out is None:
                store_at, path = fs.FileSystem.from_uri(folder)
                store_at.create_dir(path)
                file, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                out = store_at.open_output_stream(f"{path}/{file}", compression=None)
            offsets, lengths = [], []
            for page in batch.to_pylist():
                record = encode_record(page, date)
                out.write(record)
                offsets.append(offset)
                lengths.append(len(record))
                offset += len(record)
            if offsets:
                index = {"file": pa.array([file] * len(offsets)), "offset": pa.array(offsets, pa.int64()),
                         "length": pa.array(lengths, pa.int64())}
                yield pa.RecordBatch.from_pydict({
                    c: index.get(c, batch.column(c) if c in batch.schema.names else None) for c in INDEX_COLUMNS})
        if out is not None:
            out.close()

    return store(plan_records(pages, id_col, url_col, html_col).mapInArrow(write, INDEX), "warc-index")


def merge_ranges(ranges: list[tuple[int, int]]) -> Iterator[tuple[int, int, list[int]]]:
    """(start, end, positions in ``ranges``) of reads that cover sorted (offset, length) ranges."""
    start = end = 0
    held: list[int] = []
    for i, (offset, length) in enumerate(ranges):
        if held and (offset - end > READ_GAP or offset + length - start > READ_SPAN):
            yield start, end, held
            held = []
        if not held:
            start = end = offset
        end = max(end, offset + length)
        held.append(i)
    if held:
        yield start, end, held


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that the rows of ``index`` point to, read by merged byte ranges.

    Returns the columns of ``RECORDS``; a revisit's payload is NULL and stays
    with the response that ``refers_to`` names.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store_at, path = fs.FileSystem.from_uri(folder)
        for batch in batches:
            rows = batch.to_pylist()
            at = 0
            while at < len(rows):
                file = rows[at]["file"]
                until = next((i for i in range(at, len(rows)) if rows[i]["file"] != file), len(rows))
                with store_at.open_input_file(f"{path}/{file}") as archive:
                    for start, end, held in merge_ranges([(r["offset"], r["length"]) for r in rows[at:until]]):
                        data = archive.read_at(end - start, start)
                        found = []
                        for i in held:
                            row = rows[at + i]
                            cut = row["offset"] - start
                            found.append(decode_record(data[cut:cut + row["length"]]) | {"url": row["url"]})
                        yield pa.RecordBatch.from_pylist(found, schema=RECORD_SCHEMA)
                at = until

    sorted_rows = (index.select("url", "file", "offset", "length")
                   .withColumn("block", F.floor(F.col("offset") / BLOCK))
                   .repartition("file", "block").sortWithinPartitions("file", "offset").drop("block"))
    return sorted_rows.mapInArrow(read, RECORDS)


RECORD_SCHEMA = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
    ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every crawled page, then read all records back from the archives."""
    archive = work_dir(spark, "warc")
    index = write_archives(corpus_table(spark, folder, "pages"), archive)
    return read_records(index, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
