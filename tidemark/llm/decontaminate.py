"""Find documents that contain test items, by searching every passage in an index of the items.

The test items are the indexed side and the corpus asks the questions. Each item's BM25
weights are divided by the score it gives itself, so a passage that holds all its words
scores 1 for it. The inverted index keeps the largest weight of every term in each block
of items. As in block-max WAND, these bounds are added up first, and only blocks that
could still reach the threshold are scored, here for many passages at a time; every item
above the threshold is found. A hit counts once both the item's question and its answer
overlap with the passage in word three-grams, or, for a short item, once the passage
holds its whole sequence of words.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import map_batches, written
from tidemark.llm.words import PUNCTUATION, Words, slices, split_words, windows

K1, B = 1.2, 0.75
THRESHOLD = 0.6            # of the score an item gives itself
OVERLAP = 0.7              # of the three-grams of the question, and of the answer
# Parts of shorter items can't be told from common wording, so these must occur whole.
LEAST_WORDS = 8
BLOCKS = 64
# Items indexed at once; more are searched for in several passes.
INDEX_ITEMS = 20_000


def folded(texts: pa.Array) -> Words:
    """Lower-cased words without punctuation."""
    return split_words(pc.utf8_lower(texts), PUNCTUATION)


def answer_start(text: str) -> int:
    """Where an item's answer begins: its last sentence, or the last third of a single sentence."""
    breaks = [m.end() for m in re.finditer(r"[.!?\n]+\s*", text.rstrip(" .!?\n\t\r"))]
    return breaks[-1] if breaks else len(text) - len(text) // 3


@dataclass
class Commonness:
    """What the weights of one item depend on in all the others."""

    n_items: int
    mean_words: float
    most_words: int
    terms: np.ndarray          # sorted hashes
    held: np.ndarray           # items that hold each term


@dataclass
class ItemIndex:
    """Inverted index of test items. Postings are ordered by term and then by item."""

    item_ids: list
    terms: np.ndarray          # sorted hashes
    items: np.ndarray          # of each posting
    weights: np.ndarray
    ranges: np.ndarray         # first posting of each term in each block, and the end
    highest: np.ndarray        # largest weight of each term in each block
    least: np.ndarray          # score from which an item may be in a passage: a short one needs all its words
    run: np.ndarray            # words in each gram of an item: three, or all of a short item
    question: list[np.ndarray]
    answer: list[np.ndarray]
    step: int                  # passages are two steps long and begin at every step


def build_index(rows: list[tuple[object, str]], among: Commonness | None = None) -> ItemIndex | None:
    """Index (item_id, text) pairs; None if no item has a word.

    ``among`` describes all items where ``rows`` are only some of them.
    """
    words = folded(pa.array([text for _, text in rows], pa.large_string()))
    filled = words.counts > 0
    if not filled.any():
        return None
    rows = [row for row, has_words in zip(rows, filled.tolist(), strict=True) if has_words]
    texts = [text for _, text in rows]
    words = folded(pa.array(texts, pa.large_string()))
    hashes, counts, n = words.hashes(), words.counts, len(rows)
    terms, term = np.unique(hashes, return_inverse=True)
    keys, often = np.unique(term * n + words.text_index(), return_counts=True)
    term, item = keys // n, keys % n
    if among is None:
        among = Commonness(n, counts.mean(), counts.max(), terms, np.bincount(term, minlength=len(terms)))
    held = among.held[np.searchsorted(among.terms, terms)]
    weight = np.log1p((among.n_items - held + 0.5) / (held + 0.5))[term] * often * (K1 + 1) / (
        often + K1 * (1 - B + B * counts / among.mean_words)[item])
    weight /= np.bincount(item, weight, minlength=n)[item]

    size = -(-n // BLOCKS)
    block = item // size
    highest = np.zeros((len(terms), BLOCKS), dtype=np.float32)
    np.maximum.at(highest, (term, block), weight)
    ranges = np.searchsorted(term * BLOCKS + block, np.arange(len(terms) * BLOCKS + 1))

    # Both parts have three words at least, so that each has a three-gram. Short items are not parted.
    heads = folded(pa.array([t[:answer_start(t)] for t in texts], pa.large_string())).counts
    short = counts < LEAST_WORDS
    run = np.where(short, counts, 3)
    starts, ends = words.first[:-1], words.first[1:]
    cuts = starts + np.clip(heads, 3, np.maximum(counts - 3, 3))
    question = [np.unique(_grams(hashes[a:b], n)) for a, b, n in zip(starts, np.where(short, ends, cuts), run, strict=True)]
    answer = [np.unique(_grams(hashes[a:b], n)) for a, b, n in zip(np.where(short, starts, cuts), ends, run, strict=True)]
    return ItemIndex([row[0] for row in rows], terms, item, weight, ranges, highest,
                     np.where(short, 1 - 1e-6, THRESHOLD), run, question, answer,
                     int(max(among.most_words, 32)))


def _grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Grams of ``n`` words in a run of words."""
    return windows(hashes, np.array([0, len(hashes)]), n)[0]


def search(index: ItemIndex, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All (passage, item) pairs that reach the threshold: first word, text, item and score of each.

    ``first`` holds the first word of each text. A passage is two steps long, so any item
    lies wholly inside one.
    """
    steps = -(-np.diff(first) // index.step)
    first_step = np.concatenate(([0], np.cumsum(steps)))
    text = np.repeat(np.arange(len(steps)), np.diff(first))
    step = first_step[text] + (np.arange(len(hashes)) - first[text]) // index.step
    term = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    known = index.terms[term] == hashes
    kinds = np.unique(step[known] * len(index.terms) + term[known])
    step, term = kinds // len(index.terms), kinds % len(index.terms)

    # A bound for each passage from its terms' largest weights, counting a term of both steps twice.
    bound = np.bincount(step, index.highest.max(axis=1)[term], minlength=first_step[-1] + 1)
    owner = np.repeat(np.arange(len(steps)), steps)
    last = np.zeros(first_step[-1], dtype=bool)
    last[first_step[1:][steps > 0] - 1] = True
    together = bound[:-1] + np.where(last, 0, bound[1:])
    passages = np.flatnonzero(together >= THRESHOLD)

    # The terms of each remaining passage, once each.
    edges = np.searchsorted(step, np.arange(first_step[-1] + 2))
    begin, end = edges[passages], edges[np.where(last[passages], passages + 1, passages + 2)]
    which, at = _spread(begin, end)
    pairs = np.unique(which * len(index.terms) + term[at])
    which, term = pairs // len(index.terms), pairs % len(index.terms)

    found = []
    # Block bounds take BLOCKS numbers per term, so passages are taken some thousands of terms at a time.
    cuts = np.searchsorted(which, np.arange(len(passages) + 1))
    low = 0
    while low < len(passages):
        high = max(low + 1, int(np.searchsorted(cuts, cuts[low] + 65_536, side="right")) - 1)
        mine, terms = which[cuts[low]:cuts[high]] - low, term[cuts[low]:cuts[high]]
        filled = np.flatnonzero(np.diff(cuts[low:high + 1]))
        if len(filled):
            bounds = np.add.reduceat(index.highest[terms], (cuts[low:high] - cuts[low])[filled], axis=0)
            row, block = np.nonzero(bounds >= THRESHOLD - 1e-4)
            passage = filled[row]
            pair, place = _spread((cuts[low:high] - cuts[low])[passage], (cuts[low + 1:high + 1] - cuts[low])[passage])
            cell = terms[place] * BLOCKS + block[pair]
            posting_pair, posting = _spread(index.ranges[cell], index.ranges[cell + 1])
            keys = passage[pair[posting_pair]] * len(index.item_ids) + index.items[posting]
            keys, where = np.unique(keys, return_inverse=True)
            score = np.bincount(where, index.weights[posting], minlength=len(keys))
            good = score >= index.least[keys % len(index.item_ids)]
            found.append((passages[low + keys[good] // len(index.item_ids)], keys[good] % len(index.item_ids), score[good]))
        low = high
    if not found:
        nothing = np.zeros(0, dtype=np.intp)
        return nothing, nothing, nothing, np.zeros(0)
    passage, item, score = map(np.concatenate, zip(*found, strict=True))
    text = owner[passage]
    return first[text] + (passage - first_step[text]) * index.step, text, item, score


def _spread(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every place of the ranges begin to end, with the number of its range."""
    sizes = end - begin
    which = np.repeat(np.arange(len(sizes)), sizes)
    return which, np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + begin[which]


def _leaks(index: ItemIndex):
    def leaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = folded(batch.column("text"))
            hashes = words.hashes()
            best: dict[tuple[int, int], tuple[float, float, float]] = {}
            for at, text, item, score in zip(*search(index, hashes, words.first), strict=True):
                grams = _grams(hashes[at:min(at + 2 * index.step, words.first[text + 1])], index.run[item])
                question, answer = (float(np.isin(part[item], grams).mean()) for part in (index.question, index.answer))
                if question >= OVERLAP and answer >= OVERLAP:
                    best[text, item] = max(best.get((text, item), (0.0, 0.0, 0.0)), (float(score), question, answer))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array([text for text, _ in best], pa.int64())),
                pa.array([index.item_ids[item] for _, item in best], pa.int64()),
                *(pa.array([v[k] for v in best.values()], pa.float64()) for k in range(3))],
                names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])
    return leaks


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct terms of each item that is searched for, with its ``lot`` and its number of words on the first."""
    for batch in slices(batches, "text"):
        words = folded(batch.column("text"))
        hashes, lots = words.hashes(), batch.column("lot").to_numpy()
        for i in np.flatnonzero(words.counts).tolist():
            terms = np.unique(hashes[words.first[i]:words.first[i + 1]]).view(np.int64)
            size = pa.array([int(words.counts[i]), *[None] * (len(terms) - 1)], pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), lots[i]), pa.int64()), pa.array(terms), size],
                                             names=["lot", "term", "n_words"])


def _commonness(items: DataFrame) -> Callable[[int], Commonness]:
    """Counts over all ``items`` (text, lot), given for the terms of one lot at a time."""
    found = written(items.select("text", F.col("lot").cast("long").alias("lot"))
                    .transform(map_batches, _item_terms, "lot long, term long, n_words long"), "item-terms")
    sizes = found.agg(F.count("n_words"), F.avg("n_words"), F.max("n_words")).first()
    held = written(found.groupBy("term").agg(F.count(F.lit(1)).alias("held")), "item-counts")

    def of_lot(lot: int) -> Commonness:
        mine = held.join(found.where(F.col("lot") == lot).select("term").distinct(), "term").toPandas()
        terms = mine["term"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(terms)
        return Commonness(*sizes, terms[order], mine["held"].to_numpy(np.int64)[order])
    return of_lot


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Documents that contain test items: doc_id, item_id, score, question_overlap, answer_overlap.

    One row for each document row and item found in it; clean documents have none.
    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns are ignored.
    Case and punctuation don't matter. Items of under 8 words must occur whole, word by word.
    Null texts contain nothing, and items that are null or have no word are not searched for.
    Repeated items are found each. Empty tables give no rows. Items are indexed up to 20,000
    at a time and all documents searched for each lot; words are weighted by how many of all
    items hold them, so lots don't change what is found.
    """
    known = items.select("item_id", "text").where("text is not null")
    lots = -(-known.count() // INDEX_ITEMS) or 1
    known = known.withColumn("lot", F.pmod(F.xxhash64("item_id", "text"), F.lit(lots)))
    among = _commonness(known) if lots > 1 else lambda lot: None
    found = None
    for lot in range(lots):
        mine = known.where(F.col("lot") == lot)
        index = build_index([(r["item_id"], r["text"]) for r in mine.orderBy("item_id", "text").collect()], among(lot))
        if index is None:
            continue
        hits = docs.select("doc_id", "text").transform(
            map_batches, _leaks(index),
            "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id long, item_id long, score double, question_overlap double, answer_overlap double")
    return found
