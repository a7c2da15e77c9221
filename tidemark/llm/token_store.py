"""Token ids as directly addressable codes, stored in segments.

An id is split into 8-bit chunks, lowest first. Level 0 holds the first chunk of
every id, level 1 the second chunk of those ids that have one, and so on. Each level
has a bitmap that says which of its ids continue, and a directory of how many
continue before each block of 512. Any id is found by one step per level, without
decoding its neighbours.

A segment's bytes, all numbers little-endian:

    magic "DAC1", levels (uint32), ids (uint64)
    per level: count (uint64), chunks (count bytes), bitmap ((count + 7) // 8 bytes,
    lowest bit first), directory (uint32 per block of 512 ids)

A store is a Parquet dataset with one segment per row, so any file system that Spark
writes to can hold it, and only segments of finished tasks are ever read.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches
from tidemark.llm.tokens import encoder
from tidemark.llm.words import slices

BLOCK = 512
# A segment is closed once it holds this many ids; a longer document has one of its own.
SEGMENT_IDS = 1 << 19

STORE_SCHEMA = ("shard int, segment int, before long, n_tokens long, "
                "doc_ids array<long>, doc_tokens array<long>, codes binary")


def pack(ids: np.ndarray) -> bytes:
    """Write ids (unsigned, below 2^32) as one segment."""
    rest = ids.astype(np.uint32)
    levels = []
    while True:
        onward = rest > 0xFF
        ends = np.add.reduceat(onward, np.arange(0, len(rest), BLOCK), dtype=np.uint32) if len(rest) else np.zeros(0, np.uint32)
        directory = np.cumsum(ends, dtype=np.uint32) - ends
        levels.append(struct.pack("<Q", len(rest)) + (rest & 0xFF).astype(np.uint8).tobytes()
                      + np.packbits(onward, bitorder="little").tobytes() + directory.astype("<u4").tobytes())
        rest = rest[onward] >> 8
        if not len(rest):
            return b"DAC1" + struct.pack("<IQ", len(levels), len(ids)) + b"".join(levels)


class Segment:
    """Reads ids out of a segment's bytes."""

    def __init__(self, codes: bytes):
        if codes[:4] != b"DAC1":
            raise ValueError("not a token segment")
        levels, self.length = struct.unpack_from("<IQ", codes, 4)
        at, self.levels = 16, []
        for _ in range(levels):
            count, = struct.unpack_from("<Q", codes, at)
            chunks = np.frombuffer(codes, np.uint8, count, at + 8)
            bitmap = np.frombuffer(codes, np.uint8, (count + 7) // 8, at + 8 + count)
            blocks = (count + BLOCK - 1) // BLOCK
            directory = np.frombuffer(codes, "<u4", blocks, at + 8 + count + len(bitmap))
            self.levels.append((chunks, bitmap, directory))
            at += 8 + count + len(bitmap) + 4 * blocks

    def __len__(self) -> int:
        return self.length

    def __getitem__(self, i: int) -> int:
        """The id at place ``i``, found through the directories alone."""
        if not 0 <= i < self.length:
            raise IndexError(i)
        value, shift = 0, 0
        for chunks, bitmap, directory in self.levels:
            value |= int(chunks[i]) << shift
            if not bitmap[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            bits = np.unpackbits(bitmap[block * BLOCK // 8:(i >> 3) + 1], bitorder="little")
            i = int(directory[block]) + int(bits[:i - block * BLOCK].sum())
            shift += 8
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        ids = np.zeros(self.length, dtype=np.uint32)
        where = None
        for depth, (chunks, bitmap, _) in enumerate(self.levels):
            part = chunks.astype(np.uint32) << np.uint32(8 * depth)
            where = slice(None) if where is None else where
            ids[where] |= part
            onward = np.flatnonzero(np.unpackbits(bitmap, count=len(chunks), bitorder="little"))
            where = onward if depth == 0 else where[onward]
        return ids


def _segment_writer(tokenizer_file: str, end_id: int | None):
    end = b"" if end_id is None else np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode = encoder(tokenizer_file).encode
        shard, segment, before = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, texts, held = [], [], [], 0

        def close() -> pa.RecordBatch:
            nonlocal segment, before, held
            ids = np.frombuffer(b"".join(texts), dtype="<u4")
            row = pa.RecordBatch.from_arrays([
                pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([before], pa.int64()),
                pa.array([len(ids)], pa.int64()), pa.array([doc_ids], pa.list_(pa.int64())),
                pa.array([sizes], pa.list_(pa.int64())), pa.array([pack(ids)], pa.binary())],
                names=["shard", "segment", "before", "n_tokens", "doc_ids", "doc_tokens", "codes"])
            segment, before, held = segment + 1, before + len(ids), 0
            for kept in (doc_ids, sizes, texts):
                kept.clear()
            return row

        for batch in slices(batches, "text"):
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = encode(text) + end
                doc_ids.append(doc_id)
                sizes.append(len(ids) // 4)
                texts.append(ids)
                held += len(ids) // 4
                if held >= SEGMENT_IDS:
                    yield close()
        if doc_ids:
            yield close()

    return write


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = 1) -> None:
    """Encode every document and write a token store to ``path``, which must not exist.

    ``docs`` needs doc_id and text; other columns are ignored. Documents are stored in
    ascending doc_id order, null first; repeated doc_ids stay separate documents, in
    order of their text. A null text counts as empty. ``end_id`` follows each
    document's ids; None adds nothing. An empty table gives an empty store.
    """
    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .transform(map_batches, _segment_writer(tokenizer_file, end_id), STORE_SCHEMA)
     .write.option("compression", "zstd").parquet(path))


def _documents_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            ids = Segment(batch.column("codes")[row].as_py()).all().astype("<u4", copy=False)
            doc_ids = batch.column("doc_ids")[row].values
            sizes = batch.column("doc_tokens")[row].values.to_numpy(zero_copy_only=False)
            ends = np.cumsum(sizes)
            data = memoryview(ids.tobytes())
            sums = [zlib.crc32(data[4 * (e - n):4 * e]) for n, e in zip(sizes.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [doc_ids, pa.array(ends - sizes + batch.column("start")[row].as_py(), pa.int64()),
                 pa.array(sizes, pa.int64()), pa.array(sums, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read a token store back: per document its doc_id, start, n_tokens and ids_crc32.

    ``start`` counts the ids of all documents before it, over the whole store;
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit numbers.
    Only one total per writing task is summed and broadcast.
    """
    store = spark.read.schema(STORE_SCHEMA).parquet(path)
    totals = store.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    starts = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("first"))
    return (store.join(F.broadcast(starts), "shard")
            .select((F.col("first") + F.col("before")).alias("start"), "doc_ids", "doc_tokens", "codes")
            .transform(map_batches, _documents_of, "doc_id long, start long, n_tokens long, ids_crc32 long"))
