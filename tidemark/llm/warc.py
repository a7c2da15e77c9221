"""Web archives (WARC 1.1) with an index of byte ranges, written and read in parallel.

Every page becomes one gzip member in a .warc.gz file. The index, a Parquet table,
has one row per record: archive, offset, length, page_id, url, digest and type. A
reader picks records from the index and fetches just their byte ranges, joining
ranges that lie close together into one read.

Archives are written through pyarrow.fs, which knows local and shared folders, HDFS
and object stores by their URI. Each task attempt writes a file of its own name, and
the index lists only those of finished tasks, so retries leave no half-written record
that anyone reads.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches
from tidemark.llm.words import slices

# Payloads shorter than this are always stored in full.
REVISIT_BYTES = 1000
# An archive is closed at this size; a read joins ranges at most GAP bytes apart, up to READ_BYTES.
ARCHIVE_BYTES = 1 << 30
GAP = 64 << 10
READ_BYTES = 8 << 20

INDEX_SCHEMA = ("archive string, offset long, length long, page_id long, url string, "
                "payload_digest string, record_type string")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" not in folder and not folder.startswith("file:"):
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/")
                                  and not folder.startswith("file://") else folder)


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One WARC record. A revisit names the record that holds its payload and leaves the payload out."""
    revisit = refers_to is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        f"X-Payload-Length: {len(payload)}",
    ]
    if url is not None:
        # Characters that would end or break the header line are percent-encoded.
        head.append(f"WARC-Target-URI: {quote(url, safe=URI_SAFE)}")
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    body = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n" + (b"" if revisit else payload)
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode("utf-8") + b"\r\n\r\n" + body + b"\r\n\r\n"


URI_SAFE = "".join(chr(c) for c in range(33, 127))


def parse(data: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of one record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    body = rest[:int(headers["Content-Length"])]
    return headers, body.partition(b"\r\n\r\n")[2]


def _archive_writer(folder: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        sink, name, offset = None, "", 0
        try:
            for batch in slices(batches, "html"):
                rows = []
                for page in batch.to_pylist():
                    if sink is None or offset >= ARCHIVE_BYTES:
                        if sink is not None:
                            sink.close()
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        sink = store.open_output_stream(f"{root}/{name}", compression=None)
                    payload = (page["html"] or "").encode("utf-8")
                    member = gzip.compress(record(page["page_id"], page["url"], payload, page["digest"],
                                                  page["refers_to"]), 4, mtime=0)
                    sink.write(member)
                    rows.append({"archive": name, "offset": offset, "length": len(member), "page_id": page["page_id"],
                                 "url": page["url"], "payload_digest": page["digest"],
                                 "record_type": "response" if page["refers_to"] is None else "revisit"})
                    offset += len(member)
                yield pa.RecordBatch.from_pylist(rows, schema=INDEX_ARROW)
        finally:
            if sink is not None:
                sink.close()
    return write


INDEX_ARROW = pa.schema([("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
                         ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()),
                         ("record_type", pa.string())])


def write_archives(pages: DataFrame, folder: str) -> None:
    """Write ``pages`` (page_id, url, html) as archives and an index under ``folder``, which must not exist.

    Of pages with equal payloads of at least 1000 bytes, the one with the largest
    page_id holds the payload and the others are revisits that refer to it. A null
    html counts as an empty payload; a null url leaves its header out. Pages without
    a page_id always keep their payload, since nothing could refer to them. Repeated
    rows with the same page_id each get a record: each holds the payload where it is
    the largest id. Other columns are ignored; an empty table gives an empty index.
    """
    store, root = _open(folder)
    store.create_dir(f"{root}/archives", recursive=True)
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", "html", F.sha1(html.cast("binary")).alias("digest"))
    # Only digests held by more than one page are joined back, so unique pages find no partner.
    shared = (pages.where((F.octet_length("html") >= REVISIT_BYTES) & F.col("page_id").isNotNull())
              .groupBy(F.sha1(F.col("html").cast("binary")).alias("same"))
              .agg(F.max("page_id").alias("keeper"), F.min("page_id").alias("least"))
              .where("keeper > least").drop("least"))
    refers = F.when(F.col("page_id") < F.col("keeper"), F.col("keeper"))
    (keyed.join(shared, F.col("digest") == F.col("same"), "left")
     .select("page_id", "url", F.col("html"), "digest", refers.alias("refers_to"))
     .transform(map_batches, _archive_writer(f"{folder}/archives"), INDEX_SCHEMA)
     .write.parquet(f"{folder}/index"))


def coalesced(ranges: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) ranges that one read can fetch."""
    group: list[tuple[int, int]] = []
    for offset, length in ranges:
        if group and (offset - sum(group[-1]) > GAP or offset + length - group[0][0] > READ_BYTES):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _record_reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open(folder)
        for batch in batches:
            archives = batch.column("archive").to_pylist()
            spans = list(zip(batch.column("offset").to_pylist(), batch.column("length").to_pylist(), strict=True))
            for archive in dict.fromkeys(archives):
                wanted = sorted(s for a, s in zip(archives, spans, strict=True) if a == archive)
                with store.open_input_file(f"{root}/{archive}") as source:
                    for group in coalesced(wanted):
                        first = group[0][0]
                        block = source.read_at(sum(group[-1]) - first, first)
                        yield _rows([zlib.decompress(block[o - first:o - first + n], 31) for o, n in group])
    return read


def _rows(records: list[bytes]) -> pa.RecordBatch:
    rows = []
    for headers, payload in map(parse, records):
        number = headers["WARC-Record-ID"][len("<urn:page:"):-1]
        target = headers.get("WARC-Refers-To")
        if target is None:
            size, digest = len(payload), hashlib.sha1(payload).hexdigest()
        else:
            size = int(headers["X-Payload-Length"])
            digest = base64.b32decode(headers["WARC-Payload-Digest"][len("sha1:"):]).hex()
        rows.append({"page_id": int(number) if number else None, "payload_bytes": size, "payload_digest": digest,
                     "record_type": headers["WARC-Type"],
                     "refers_to": int(target[len("<urn:page:"):-1]) if target else None,
                     "url": headers.get("WARC-Target-URI"),
                     "payload": payload if target is None else None})
    return pa.RecordBatch.from_pylist(rows, schema=RECORD_ARROW)


RECORD_SCHEMA = ("page_id long, payload_bytes long, payload_digest string, record_type string, "
                 "refers_to long, url string, payload binary")
RECORD_ARROW = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                          ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string()),
                          ("payload", pa.binary())])


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index of an archive folder; filter it to choose which records to read."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """Read the records that ``selected``, rows of the index, name.

    Index rows are dealt out by stretches of their archives and sorted there, so that
    neighbouring records come from one read. Digest and size of a response are taken
    from the payload read; a revisit has those its headers state, and no payload.
    """
    return (selected.select("archive", "offset", "length")
            .repartitionByRange("archive", "offset").sortWithinPartitions("archive", "offset")
            .transform(map_batches, _record_reader(f"{folder}/archives"), RECORD_SCHEMA))
