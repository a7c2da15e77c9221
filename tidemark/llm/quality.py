"""Keep documents that read like trusted ones.

Fixed rules reject texts that are very short or repeat themselves. For the rest, the
counts of byte four-grams in trusted documents and in the whole corpus give two
multinomial distributions; a text's score is the mean log-likelihood ratio of its
four-grams between them. Text like the corpus at large scores near zero, whatever its
language; text of a kind that trusted documents lack scores far below.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import broadcast_if_small, map_batches, written
from tidemark.llm.words import mix, slices, split_words, text_bytes, windows

GRAM_BITS = 16
# Mean log-likelihood ratio (natural logarithm, per four-gram) below which a text is rejected.
THRESHOLD = -0.25
# Added to every count, as a share of the mean count.
SMOOTHING = 0.01

MIN_WORDS = 10
MAX_REPEATED = 20          # per cent of words in repeated five-word windows
SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True


def grams(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the four bytes that start at each position."""
    if len(data) < 4:
        return np.zeros(0, dtype=np.intp)
    wide = data.astype(np.uint32)
    value = wide[:-3] | wide[1:-2] << np.uint32(8) | wide[2:-1] << np.uint32(16) | wide[3:] << np.uint32(24)
    value *= np.uint32(2654435761)
    return (value ^ value >> np.uint32(15)) * np.uint32(2246822519) >> np.uint32(32 - GRAM_BITS)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per bucket: four-grams of all texts, and of the trusted ones."""
    raw, trusted = np.zeros(1 << GRAM_BITS, np.int64), np.zeros(1 << GRAM_BITS, np.int64)
    for batch in slices(batches, "text"):
        data, offsets = text_bytes(batch.column("text"))
        raw += _within(data, offsets, np.arange(batch.num_rows))
        trusted += _within(data, offsets, np.flatnonzero(batch.column("trusted").to_numpy(zero_copy_only=False)))
    found = np.flatnonzero(raw)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(raw[found]), pa.array(trusted[found])],
                                     names=["gram", "corpus", "trusted"])


def _within(data: np.ndarray, offsets: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Counts of four-grams that lie wholly inside one of the chosen texts."""
    total = np.zeros(1 << GRAM_BITS, np.int64)
    if len(texts) == len(offsets) - 1:
        found = grams(data)
        total += np.bincount(found, minlength=len(total))
        across = (offsets[1:-1, None] - np.arange(1, 4)).ravel()
        across = np.unique(across[(across >= 0) & (across < len(found))])
        return total - np.bincount(found[across], minlength=len(total))
    for i in texts.tolist():
        total += np.bincount(grams(data[offsets[i]:offsets[i + 1]]), minlength=len(total))
    return total


def log_ratios(docs: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each four-gram bucket, from counts over all documents.

    ``trusted`` holds the doc_ids of trusted documents, all of which are counted.
    The counts are summed by Spark; the result has one number per bucket, whatever the
    size of the corpus. Without any trusted text every ratio is zero.
    """
    chosen = written(trusted.select("doc_id").where("doc_id is not null").distinct()
                     .withColumn("trusted", F.lit(True)), "trusted")
    flagged = docs.select("doc_id", "text").join(broadcast_if_small(chosen), "doc_id", "left")
    rows = (flagged.select("text", F.coalesce("trusted", F.lit(False)).alias("trusted"))
            .transform(map_batches, _gram_counts, "gram int, corpus long, trusted long")
            .groupBy("gram").agg(F.sum("corpus").alias("corpus"), F.sum("trusted").alias("trusted")).toPandas())
    corpus, good = np.zeros(1 << GRAM_BITS), np.zeros(1 << GRAM_BITS)
    corpus[rows["gram"]], good[rows["gram"]] = rows["corpus"], rows["trusted"]
    if not good.sum():
        return np.zeros(1 << GRAM_BITS, dtype=np.float32)
    share = [(c + SMOOTHING * c.mean()) / (c.sum() * (1 + SMOOTHING)) for c in (good, corpus)]
    return np.log(share[0] / share[1]).astype(np.float32)


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of the values between neighbouring offsets."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.float64 if values.dtype.kind == "f" else np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


def repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: words inside five-word windows that occur at least twice in it."""
    runs, starts = windows(hashes, first, 5)
    again = np.zeros(len(runs), dtype=bool)
    for low, high in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if high - low > 1:
            order = np.argsort(runs[low:high])
            same = runs[low:high][order]
            same = same[1:] == same[:-1]
            if same.any():
                again[low + order[1:][same]] = True
                again[low + order[:-1][same]] = True
    counts = np.diff(starts)
    at = (np.repeat(first[:-1] - starts[:-1], counts) + np.arange(len(runs)))[again]
    edges = np.zeros(len(hashes) + 1, dtype=np.int64)
    np.add.at(edges, at, 1)
    np.add.at(edges, at + 5, -1)
    return _per_text(np.cumsum(edges[:-1]) > 0, first)


def repeated_lines(words, lines: np.ndarray, line_text: np.ndarray) -> np.ndarray:
    """Per text: lines with a word that equal an earlier line. ``lines`` are byte offsets, with the end."""
    filled = np.flatnonzero(np.diff(np.searchsorted(words.starts, lines)))
    ends = lines[filled + 1]
    ends = ends - (words.data[ends - 1] == 10)
    text = line_text[filled]
    keys = mix(words.spans(lines[filled], ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    firsts = np.unique(keys, return_index=True)[1]
    n = len(words.first) - 1
    return np.bincount(text, minlength=n) - np.bincount(text[firsts], minlength=n)


def _measured(ratios: np.ndarray):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            data, offsets = words.data, words.offsets
            lengths = np.diff(offsets)
            inside = np.zeros(len(data) + 1, dtype=np.int8)
            inside[words.starts] += 1
            inside[words.ends] -= 1
            characters = (np.cumsum(inside[:-1], dtype=np.int8) > 0) & ((data & 0xC0) != 0x80)
            breaks = np.flatnonzero(data == 10)
            # A line runs from its text's start or the character after a line feed up to the next such place.
            lines = np.unique(np.concatenate([offsets, breaks + 1]))
            line_text = np.searchsorted(offsets, lines[:-1], side="right") - 1
            score = np.append(ratios[grams(data)], np.zeros(min(3, len(data)), np.float32))
            # The last three positions of a text belong to no four-gram of its own.
            tail = (offsets[1:, None] - np.arange(1, 4))
            score[tail[tail >= offsets[:-1, None]]] = 0
            per_gram = _per_text(score, offsets) / np.maximum(lengths - 3, 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (
                    words.counts, _per_text(characters, offsets), _per_text(SYMBOLS[data], offsets),
                    repeated_lines(words, lines, line_text), repeated_words(words.hashes(), words.first),
                    per_gram.astype(np.float64)))],
                names=["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"])
    return measure


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: counts, the rules' verdict, its score, and whether it is kept.

    Returns doc_id, n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_dup_lines (lines with a word that equal an earlier line), n_repeat_words (words in
    five-word windows found twice or more), score, base_failed (under 10 words, or over a
    fifth of them repeated) and kept (not base_failed, and a score of at least ``threshold``).

    ``docs`` needs doc_id and text; ``trusted`` has the doc_ids of trusted documents. Null
    and empty texts have no words and fail. Repeated rows are scored each. With no trusted
    document in the corpus only the fixed rules decide. An empty table gives no rows.
    """
    ratios = log_ratios(docs, trusted)
    rows = docs.select("doc_id", "text").transform(
        map_batches, _measured(ratios),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, score double")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (rows.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))
