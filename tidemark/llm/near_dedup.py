"""Find documents that share most of their five-word shingles, and group them.

1. Each text becomes the set of its shingles. Texts with equal sets are one class,
   represented by its smallest doc_id; only representatives go on.
2. Each set gets a signature of 288 minima under universal hash functions. Six minima
   make a band; sets that agree in any of the 48 bands share a bucket. A pair at the
   threshold of 0.75 meets in some bucket with probability 0.9999, a closer one more surely.
3. Each representative is compared with one well-matching head of its buckets. The
   links found this way already join most copies of a text.
4. Whatever still shares a bucket without being joined is compared pair by pair, so
   no link between different texts is lost while large groups of copies stay cheap.
   A 512-bit sketch of further minima discards pairs that are far apart, and parity
   bits of the full sets discard nearly all others that are no link.
5. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.components import components
from tidemark.llm.tables import broadcast_if_small, map_batches, written
from tidemark.llm.words import mix, slices, split_words, windows

WORDS = 5
SIMILARITY = 75            # per cent
BANDS, BAND_ROWS = 48, 6
SKETCH_WORDS = 8           # 64-bit words of one-bit minima
# Of 512 bits, sets with similarity s agree in (1 + s) / 2 on average, with a standard
# deviation of 7.5 bits at s = 0.75. 64 differ there; 94 is four deviations more.
SKETCH_DIFFERENCE = 94

# Each shingle flips one of 2048 parity bits, so two sets differ by at least as many shingles
# as their parities differ in bits. Sets as similar as SIMILARITY differ by (100 - 75) / (100 + 75)
# of their joint size at most; a pair beyond that is no link, for certain.
PARITY_BITS = 11
PARITY_WORDS = (1 << PARITY_BITS) // 64

_SEEDS = mix(np.arange(1, 2 * (BANDS * BAND_ROWS + 64 * SKETCH_WORDS) + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_TERMS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, joined, and the first one of each text.

    A text with one to four words has one shingle, its whole sequence.
    """
    words = split_words(texts)
    hashes = words.hashes(fold_case=True)
    runs, first = windows(hashes, words.first, WORDS)
    counts = words.counts
    short = np.flatnonzero((counts > 0) & (counts < WORDS))
    text = np.repeat(np.arange(len(counts)), np.diff(first))
    if len(short):
        whole = [mix(np.array([hash_sequence(hashes[words.first[i]:words.first[i + 1]])], np.uint64))[0] for i in short]
        runs, text = np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([text, short])
    order = np.lexsort((runs, text)) if len(short) else None
    if order is not None:
        runs, text = runs[order], text[order]
    first = np.searchsorted(text, np.arange(len(counts) + 1))
    for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        runs[low:high].sort()
    fresh = np.ones(len(runs), dtype=bool)
    fresh[1:] = (runs[1:] != runs[:-1]) | (text[1:] != text[:-1])
    return runs[fresh], np.concatenate(([0], np.cumsum(fresh)))[first]


def hash_sequence(values: np.ndarray) -> int:
    """One number for a short sequence, which also depends on its length."""
    total = len(values)
    for v in values.tolist():
        total = (total * 0xD1342543DE82EF95 + v) & 0xFFFFFFFFFFFFFFFF
    return total


def minima(sets: np.ndarray, first: np.ndarray, functions: slice) -> np.ndarray:
    """Minimum of each set under each universal hash function; sets must not be empty."""
    values = (sets >> np.uint64(32)).astype(np.uint32)
    factors, terms = _FACTORS[functions], _TERMS[functions]
    out = np.empty((len(factors), len(first) - 1), dtype=np.uint32)
    at = 0
    while at < len(first) - 1:
        # About 32,000 values at a time stay in the processor's cache.
        stop = max(at + 1, int(np.searchsorted(first, first[at] + 32_768, side="right")) - 1)
        part, cuts = values[first[at]:first[stop]], first[at:stop] - first[at]
        hashed = np.empty_like(part)
        for k in range(len(factors)):
            np.multiply(part, factors[k], out=hashed)
            hashed += terms[k]
            out[k, at:stop] = np.minimum.reduceat(hashed, cuts)
        at = stop
    return out


SIGNED = ("doc_id long, n_shingles long, digest_a long, digest_b long, "
          "bands array<long>, sketch array<long>, parity array<long>")


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets, first = shingle_sets(batch.column("text"))
        sizes = np.diff(first)
        sums = [np.concatenate(([0], np.cumsum(mix(sets ^ np.uint64(salt)), dtype=np.uint64)))
                for salt in (0, 0x5851F42D4C957F2D)]
        digests = [(total[first[1:]] - total[first[:-1]]).view(np.int64) for total in sums]

        filled = np.flatnonzero(sizes)
        starts = np.append(first[filled], first[-1])
        least = minima(sets, starts, slice(0, BANDS * BAND_ROWS)).reshape(BANDS, BAND_ROWS, -1).astype(np.uint64)
        bands = np.repeat(np.arange(1, BANDS + 1, dtype=np.uint64)[:, None], len(filled), axis=1)
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(0xD1342543DE82EF95) + least[:, k])
        bits = minima(sets, starts, slice(BANDS * BAND_ROWS, None)).T >> np.uint32(3) & np.uint32(1)
        sketch = np.packbits(bits.astype(np.uint8), axis=1, bitorder="little")
        owner = np.repeat(np.arange(len(filled)), sizes[filled])
        flips = np.bincount((owner << PARITY_BITS) | (sets >> np.uint64(64 - PARITY_BITS)).astype(np.intp),
                            minlength=len(filled) << PARITY_BITS)
        parity = np.packbits((flips & 1).astype(np.uint8), bitorder="little")
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), *map(pa.array, digests),
             _lists(bands.T, BANDS * (sizes > 0)), _lists(sketch, SKETCH_WORDS * (sizes > 0)),
             _lists(parity, PARITY_WORDS * (sizes > 0))],
            names=["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "sketch", "parity"])


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.array(np.ascontiguousarray(values).reshape(-1).view(np.int64)))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sets, first = shingle_sets(batch.column("text"))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(sets.view(np.int64)))],
            names=["doc_id", "shingles"])


def _difference(column: str, words: int) -> Column:
    """Bits in which ``column`` of x and of y differ."""
    return F.expr(" + ".join(f"bit_count(x.{column}[{k}] ^ y.{column}[{k}])" for k in range(words)))


def _plausible() -> Column:
    """Whether x and y can be a link, by their sketches and parities."""
    return ((_difference("sketch", SKETCH_WORDS) <= SKETCH_DIFFERENCE)
            & ((100 + SIMILARITY) * _difference("parity", PARITY_WORDS)
               <= (100 - SIMILARITY) * (F.col("x.n_shingles") + F.col("y.n_shingles"))))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full shingle sets are similar enough.

    Sets are built only for documents that occur in a pair.
    """
    needed = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = written(texts.join(broadcast_if_small(written(needed, "pair-ids")), "doc_id", "left_semi")
                   .select("doc_id", "text")
                   .transform(map_batches, _sets, "doc_id long, shingles array<long>"), "shingles")
    both = F.size(F.array_intersect("x.shingles", "y.shingles"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.doc_id"))
            .join(sets.alias("y"), F.col("b") == F.col("y.doc_id"))
            .where(100 * both >= SIMILARITY * (F.size("x.shingles") + F.size("y.shingles") - both))
            .select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when the sets of their five-word shingles (A-Z lower-cased,
    words split at ASCII white space) have a Jaccard similarity of 0.75 or more;
    ``component_id`` is the smallest doc_id reachable over links, and the document
    with that id is kept. A text of one to four words has one shingle, the whole
    sequence. Null texts and texts without words have none and are linked with
    nothing. Repeated rows of one doc_id count as copies, and each row is returned.
    ``docs`` needs doc_id and text; other columns are ignored. A null doc_id is its own
    component, with a null component_id and kept true. An empty table gives no rows.
    """
    texts = docs.select("doc_id", "text")
    everything = written(texts.transform(map_batches, _signatures, SIGNED), "signatures")
    same = ["n_shingles", "digest_a", "digest_b"]
    classes = written(everything.where("n_shingles > 0 and doc_id is not null")
                      .groupBy(*same).agg(F.min("doc_id").alias("head")), "classes")
    signed = written(everything.join(classes, same).where("doc_id = head")
                     .select("doc_id", "n_shingles", "bands", "sketch", "parity"), "heads")

    # Buckets with more than one representative, and the smallest of each as its head.
    entries = signed.select("doc_id", F.explode("bands").alias("bucket"))
    shared = (entries.groupBy("bucket").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("bucket", "first"))
    shared = written(entries.join(shared, "bucket"), "buckets")

    # Each representative against the head that its sketch matches best.
    against = shared.where("doc_id <> first").select("doc_id", "first").distinct()
    nearest = (against.join(signed.alias("x"), "doc_id").join(signed.alias("y"), F.col("first") == F.col("y.doc_id"))
               .where(_plausible())
               .select(against["doc_id"], "first", _difference("sketch", SKETCH_WORDS).alias("apart"))
               .groupBy("doc_id").agg(F.min(F.struct("apart", "first")).alias("best"))
               .select(F.col("doc_id").alias("a"), F.col("best.first").alias("b")))
    links = written(confirmed(written(nearest, "pairs"), texts), "links")
    joined = written(components(links), "joined")

    # What shares a bucket but is not joined yet, counted in the first bucket that both share.
    grouped = (shared.join(joined.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")))
    mixed = (grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("bucket"))
    open_entries = written(grouped.join(mixed, "bucket").join(signed, "doc_id")
                           .select("bucket", "component", *signed.columns), "open")
    x, y = open_entries.alias("x"), open_entries.alias("y")
    first_shared = F.expr("array_position(zip_with(x.bands, y.bands, (p, q) -> p = q), true)"
                          " = array_position(x.bands, x.bucket)")
    rest = (x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.doc_id") < F.col("y.doc_id"))
                   & (F.col("x.component") != F.col("y.component"))
                   & _plausible() & first_shared)
            .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    more = confirmed(written(rest, "pairs"), texts)
    joined = components(joined.union(more))

    by_class = (classes.join(joined, F.col("head") == F.col("node"), "left")
                .select(*same, F.coalesce("component", "head").alias("found")))
    return (everything.join(by_class, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("found", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
