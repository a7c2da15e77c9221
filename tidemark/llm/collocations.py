"""Phrases whose words occur together more often than apart, from full-text indexes of word ids.

Each shard of texts gets an index of its words in both reading directions. Intervals of
the index stand for word sequences, and each step extends all of them by one word at
once, to the left or to the right, with exact counts. Counts are summed over the shards.
A first pass counts words and pairs; the second extends only what can still be frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import broadcast_if_small, look_up, map_batches, written
from tidemark.llm.words import mix, slices, split_words

# Text indexed at once; a longer text is indexed whole.
SHARD_BYTES = 5 << 20
# The filter of frequent words and pairs has about 16 bits for each, within these powers of two.
FILTER_BITS = (16, 28)

BREAKS = np.zeros(256, dtype=bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
BETWEEN = BREAKS.copy()
BETWEEN[[0x09, 0x20]] = True
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of one occurrence of each distinct value, and each value's rank among them."""
    order = np.argsort(values)
    new = np.ones(len(values), dtype=bool)
    new[1:] = np.diff(values[order]) != 0
    ranks = np.empty(len(values), dtype=np.int64)
    ranks[order] = np.cumsum(new) - 1
    return order[new], ranks


class Index:
    """For suffixes of ``symbols`` in the order of their first ``depth`` symbols: the symbol before each.

    This is the Burrows-Wheeler transform, with the places of each symbol in it. The
    symbols are taken as a ring.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        ranks, length = symbols, 1
        while length < depth:
            _, ranks = _distinct(ranks * (int(ranks.max()) + 1) + np.roll(ranks, -length))
            length *= 2
        self.before = symbols[np.argsort(ranks) - 1]
        self.places = np.sort(self.before * len(symbols) + np.arange(len(symbols)))

    def start(self, symbols: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
        """Where the interval of ``symbols`` begins, each followed by what begins at ``at``."""
        return np.searchsorted(self.places, symbols * len(self.before) + at)


@dataclass
class Runs:
    """Word sequences found in a shard: their words, and their intervals in the two indexes."""

    words: list[np.ndarray]
    forward: np.ndarray
    backward: np.ndarray
    counts: np.ndarray

    def take(self, chosen: np.ndarray) -> Runs:
        return Runs([w[chosen] for w in self.words], self.forward[chosen], self.backward[chosen], self.counts[chosen])


class Shard:
    """The words of some texts as numbers from 1, with 0 before each piece between two breaks."""

    def __init__(self, batch: pa.RecordBatch, depth: int):
        found = split_words(batch.column("text"), BETWEEN)
        self.data, self.size = found.data, len(found.starts)
        languages = batch.column("lang").fill_null("und").dictionary_encode()
        self.languages = languages.dictionary.to_pylist()
        seeds = np.array([int.from_bytes(sha256(name.encode()).digest()[:8], "little") for name in self.languages], np.uint64)
        language = languages.indices.to_numpy()[found.text_index()] if self.size else np.zeros(0, np.int32)
        self.totals = np.bincount(language, minlength=len(self.languages))
        if not self.size:
            return
        hashes = mix(found.hashes(fold_case=True) ^ seeds[language])
        places, ranks = _distinct(hashes)
        self.hashes = np.append(np.uint64(0), hashes[places])
        self.starts, self.ends, self.language = (np.concatenate(([0], a[places])) for a in (found.starts, found.ends, language))
        breaks = np.concatenate(([0], np.cumsum(BREAKS[found.data], dtype=np.int32)))[found.starts] + found.text_index()
        pieces = np.cumsum(np.diff(breaks, prepend=-1) != 0)
        symbols = np.zeros(self.size + pieces[-1], dtype=np.int64)
        symbols[np.arange(self.size) + pieces] = ranks + 1
        self.forward = Index(symbols, depth - 1)
        self.backward = Index(symbols[::-1], depth - 1) if depth > 2 else self.forward

    def single(self) -> Runs:
        """Every word of the shard."""
        words = np.arange(1, len(self.hashes))
        first = self.forward.start(np.arange(1, len(self.hashes) + 1))
        return Runs([words], first[:-1], first[:-1], np.diff(first))

    def extended(self, runs: Runs, right: bool) -> Runs:
        """All runs that have one more word at the left, or at the right, of one of these."""
        index, here, there = (self.backward, runs.backward, runs.forward) if right else (self.forward, runs.forward, runs.backward)
        ends = np.cumsum(runs.counts)
        if not len(ends):
            return Runs([*runs.words, runs.words[0]], here, there, runs.counts)
        run = np.repeat(np.arange(len(ends)), runs.counts)
        symbols = index.before[np.arange(ends[-1]) + (here - ends + runs.counts)[run]]
        found = np.sort(run * len(self.hashes) + symbols)
        first = np.flatnonzero(np.diff(found, prepend=-1))
        run, symbols = np.divmod(found[first], len(self.hashes))
        here, there = index.start(symbols, here[run]), there[run] + first - (ends - runs.counts)[run]
        words = [w[run] for w in runs.words]
        more = Runs([*words, symbols] if right else [symbols, *words], there if right else here, here if right else there,
                    np.diff(first, append=len(found)))
        return more.take(symbols > 0)

    def pair(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """64-bit hash of each pair of words."""
        return mix(self.hashes[left] * np.uint64(0xD1342543DE82EF95) + self.hashes[right])

    def texts(self, runs: Runs) -> pa.Array:
        """The runs as text, lower case and joined by spaces."""
        used = np.unique(np.concatenate(runs.words))
        data = self.data.tobytes()
        words = pa.array([data[s:e].translate(LOWER) for s, e in zip(self.starts[used].tolist(), self.ends[used].tolist(), strict=True)],
                         pa.binary()).cast(pa.string())
        return pc.binary_join_element_wise(*[words.take(pa.array(np.searchsorted(used, w))) for w in runs.words], " ")


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SHARD_BYTES):
        shard = Shard(batch, 2)
        if shard.size:
            words = shard.single()
            pairs = shard.extended(words, right=False)
            grams = np.concatenate((shard.hashes[words.words[0]], shard.pair(*pairs.words)))
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(np.concatenate((words.counts, pairs.counts)))],
                                             names=["gram", "count"])


def _run_counts(frequent: np.ndarray, longest: int):
    shift = np.uint64(64 - int(len(frequent) * 64).bit_length() + 1)

    def kept(grams: np.ndarray) -> np.ndarray:
        cells = grams >> shift
        return (frequent[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SHARD_BYTES):
            shard = Shard(batch, longest)
            names = pa.array(shard.languages, pa.string())
            yield _counted(names, pa.array([""] * len(names), pa.string()), 0, shard.totals)
            if not shard.size:
                continue
            runs = shard.single()
            runs = runs.take(kept(shard.hashes[runs.words[0]]))
            for length in range(1, longest + 1):
                if len(runs.counts):
                    yield _counted(names.take(pa.array(shard.language[runs.words[0]])), shard.texts(runs), length, runs.counts)
                if length < longest:
                    right = length % 2 == 0
                    runs = shard.extended(runs, right)
                    runs = runs.take(kept(shard.pair(*(runs.words[-2:] if right else runs.words[:2]))))
    return count


def _counted(languages: pa.Array, phrases: pa.Array, length: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([languages, phrases, pa.array(np.full(len(counts), length, np.int32)), pa.array(counts, pa.int64())],
                                      names=["lang", "phrase", "length", "count"])


def _frequent_filter(texts: DataFrame, least: int) -> np.ndarray:
    """Bits of the hashes of all words and pairs that occur ``least`` times; others may share them.

    At most 2 ** 28 bits come to the Spark driver. Where they are too few the filter
    keeps more, which costs time and changes no count.
    """
    grams = written(map_batches(texts, _pair_counts, "gram long, count long")
                    .groupBy("gram").agg(F.sum("count").alias("count")).where(F.col("count") >= least).select("gram"), "frequent")
    bits = min(max((16 * grams.count()).bit_length(), FILTER_BITS[0]), FILTER_BITS[1])
    cells = grams.select(F.shiftrightunsigned("gram", 64 - bits).alias("cell"))
    found = cells.groupBy(F.expr("cell div 64").alias("part")).agg(F.bit_or(F.expr("shiftleft(1L, cast(cell % 64 as int))")).alias("bits")).toArrow()
    frequent = np.zeros(1 << bits - 6, dtype=np.uint64)
    frequent[found["part"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return frequent


def count_phrases(docs: DataFrame, least: int = 30, longest: int = 4) -> DataFrame:
    """How often every run of up to ``longest`` words occurs in each language, if it occurs ``least`` times.

    ``docs`` needs text and lang; other columns are ignored. A-Z count as a-z; words lie
    between spaces and tabs, and runs don't cross ``.,;:!?`` or line ends. A null lang is
    ``und``, a null text has no words, and repeated rows count each. Returns lang, phrase,
    length (in words) and count; the row of length 0 has the number of all words.
    """
    texts = docs.select("text", "lang")
    counts = map_batches(texts, _run_counts(_frequent_filter(texts, least), longest), "lang string, phrase string, length int, count long")
    return (counts.groupBy("lang", "phrase", "length").agg(F.sum("count").alias("count"))
            .where((F.col("count") >= least) | (F.col("length") == 0)))


def find_collocations(docs: DataFrame, least: int = 30, longest: int = 4, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language that hold together best.

    A phrase that occurs ``a`` times is cut in two where that speaks most against it. If
    its parts occur ``l`` and ``r`` times, its score is 2,000,000 a / (l + r), rounded
    down: a million if they never occur apart. A phrase is left out if a longer one
    accounts for ``covered`` per cent of its occurrences. Rows and words are counted as by
    ``count_phrases``; a language without such phrases has no row.

    Returns lang, rank (by score, then ``a``, then phrase), phrase, a, l, r, n (all words
    of the language), score, and the counts of the commonest phrases that have one more
    word at its left or right (null if none is frequent).
    """
    counted = written(count_phrases(docs, least, longest), "phrases")
    phrases = counted.where("length > 1")
    parts = phrases.selectExpr("lang", "phrase whole", "length", "count a", "explode(sequence(1, length - 1)) cut").selectExpr(
        "lang", "whole", "a", "cut", "substring_index(whole, ' ', cut) head", "substring_index(whole, ' ', cut - length) tail").selectExpr(
        "lang", "whole", "a", "cut", "stack(2, true, head, false, tail) as (is_head, phrase)")
    cuts = (look_up(parts, counted.where("length > 0").select("lang", "phrase", "count"), ["lang", "phrase"])
            .groupBy("lang", "whole", "a", "cut").agg(F.max(F.expr("if(is_head, count, null)")).alias("l"),
                                                      F.max(F.expr("if(is_head, null, count)")).alias("r"))
            .withColumn("score", F.expr("2000000 * cast(a as decimal(20)) div (cast(l as decimal(20)) + r)")))
    scored = cuts.groupBy("lang", F.col("whole").alias("phrase"), "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("worst"))
    longer = phrases.where("length > 2").selectExpr(
        "lang", "count", "stack(2, true, substring_index(phrase, ' ', 1 - length), false, substring_index(phrase, ' ', length - 1)) as (is_left, phrase)"
    ).groupBy("lang", "phrase").agg(F.max(F.expr("if(is_left, count, null)")).alias("left_extension"),
                                    F.max(F.expr("if(is_left, null, count)")).alias("right_extension"))
    left = scored.join(longer, ["lang", "phrase"], "left").where(
        f"coalesce(100 * cast(greatest(left_extension, right_extension) as decimal(20)) < {covered} * cast(a as decimal(20)), true)")
    best = Window.partitionBy("lang").orderBy(F.desc("worst.score"), F.desc("a"), "phrase")
    totals = counted.where("length = 0").select("lang", F.col("count").alias("n"))
    return (left.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
            .join(broadcast_if_small(totals), "lang")
            .select("lang", "rank", "phrase", "a", "worst.l", "worst.r", "n", "worst.score", "left_extension", "right_extension"))
