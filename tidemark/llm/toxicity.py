"""Find toxic documents, and the sentences that make them so, from labels on whole documents.

Each sentence gets a logistic score from its words. A document is toxic if any of its
sentences is, so its score is the noisy-or of theirs: one minus the product of what
they leave. Training needs labels of documents only; the gradient of a document's
likelihood falls on the sentences that explain its label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidemark.llm.tables import labelled_sample, map_batches
from tidemark.llm.words import PUNCTUATION, mix, slices, split_words

FEATURE_BITS = 18
# A word gets a weight if its distinct uses lie in toxic documents too often for chance:
# if the chance is under exp(-14), about one in a million. A use is told by the words on
# both sides, so the many copies of one text count as one use.
EVIDENCE = 14.0
# Share of training labels taken to be wrong, so that single bad labels move little.
WRONG_LABELS = 0.05
# Labelled documents used for training.
TRAINING_ROWS = 6000
PASSES = 300

# Sentences end at these; words at any punctuation.
STOPS = np.zeros(256, dtype=bool)
STOPS[list(b".!?\n")] = True


@dataclass
class Sentences:
    """Hashed words of texts, with the first word of each sentence and the first sentence of each text."""

    features: np.ndarray
    first_word: np.ndarray
    first_sentence: np.ndarray
    spans: np.ndarray           # byte offsets of each sentence in the joined texts


def sentences_of(texts: pa.Array) -> tuple[Sentences, np.ndarray, np.ndarray]:
    """Sentences with at least one word; also the joined bytes and each text's offset."""
    words = split_words(texts, PUNCTUATION)
    features = (words.hashes(fold_case=True) >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)
    stops = np.cumsum(STOPS[words.data])
    text = words.text_index()
    sentence = stops[words.starts] if len(words.starts) else np.zeros(0, np.int64)
    opens = np.ones(len(features), dtype=bool)
    opens[1:] = (sentence[1:] != sentence[:-1]) | (text[1:] != text[:-1])
    first_word = np.flatnonzero(opens)
    ends = words.ends[np.append(first_word[1:], len(features)) - 1] if len(first_word) else first_word
    return (Sentences(features, first_word, np.searchsorted(first_word, words.first),
                      np.stack([words.starts[first_word], ends], axis=1)), words.data, words.offsets)


@dataclass
class ToxicityModel:
    """Weight of each hashed word, and the score of a sentence without any."""

    weights: np.ndarray
    bias: float

    def sentence_logits(self, found: Sentences) -> np.ndarray:
        if not len(found.first_word):
            return np.zeros(0)
        return self.bias + np.add.reduceat(self.weights[found.features], found.first_word, dtype=np.float64)

    def document_scores(self, found: Sentences, logits: np.ndarray) -> np.ndarray:
        """Noisy-or of each document's sentences; 0 for a document without words."""
        clean = -np.logaddexp(0, logits)
        total = np.concatenate(([0.0], np.cumsum(clean)))
        return -np.expm1(total[found.first_sentence[1:]] - total[found.first_sentence[:-1]])


def train(sample: list[tuple[str, str]]) -> ToxicityModel:
    """Fit the model to (text, "0" or "1") pairs by maximum likelihood, with Adam and a light L2 penalty."""
    model = ToxicityModel(np.zeros(1 << FEATURE_BITS), -4.0)
    if len({label for _, label in sample}) < 2:
        # Nothing to tell apart: every document gets the one label known, or none.
        model.bias = 4.0 if sample and sample[0][1] == "1" else -20.0
        return model
    found, _, _ = sentences_of(pa.array([text for text, _ in sample], pa.large_string()))
    toxic = np.array([label == "1" for _, label in sample])
    sentence = np.repeat(np.arange(len(found.first_word)), np.diff(np.append(found.first_word, len(found.features))))
    document = np.repeat(np.arange(len(sample)), np.diff(found.first_sentence))

    common = telling_words(found.features, toxic[document[sentence]])
    used = np.flatnonzero(common[found.features])
    column = np.cumsum(common) - 1
    features, at = column[found.features[used]], sentence[used]
    values = np.append(np.zeros(int(common.sum())), model.bias)
    mean, spread = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, PASSES + 1):
        logits = values[-1] + np.bincount(at, values[features], minlength=len(document))
        odds = np.exp(-np.logaddexp(0, -logits))
        left = np.exp(np.bincount(document, -np.logaddexp(0, logits), minlength=len(sample)))
        sure = 1 - 2 * WRONG_LABELS
        blame = sure * left / np.where(toxic, WRONG_LABELS + sure * (1 - left), -(WRONG_LABELS + sure * left))
        blame = blame[document] * odds
        slope = np.append(np.bincount(features, blame[at], minlength=len(values) - 1) - 0.02 * values[:-1],
                          blame.sum()) / len(sample)
        mean += 0.1 * (slope - mean)
        spread += 0.01 * (slope ** 2 - spread)
        values += 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
    model.weights[np.flatnonzero(common)] = values[:-1]
    model.bias = float(values[-1])
    model.weights = model.weights.astype(np.float32)
    return model


def telling_words(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which hashed words occur in toxic documents more often than chance explains."""
    around = features.astype(np.uint64)
    marks = mix(np.roll(around, 1) << np.uint64(32) | np.roll(around, -1)) >> np.uint64(FEATURE_BITS)
    _, uses = np.unique(marks << np.uint64(FEATURE_BITS) | around, return_index=True)
    total = np.bincount(features[uses], minlength=1 << FEATURE_BITS)
    hits = np.bincount(features[uses], toxic[uses], minlength=1 << FEATURE_BITS)
    usual = np.clip(toxic[uses].mean(), 1e-6, 1 - 1e-6)
    share = np.clip(hits / np.maximum(total, 1), 1e-12, 1 - 1e-12)
    surprise = total * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))
    return (share > usual) & (surprise >= EVIDENCE)


def _scored(model: ToxicityModel):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found, data, offsets = sentences_of(batch.column("text"))
            logits = model.sentence_logits(found)
            scores = model.document_scores(found, logits)
            worst = []
            for i, (low, high) in enumerate(zip(found.first_sentence[:-1].tolist(), found.first_sentence[1:].tolist(),
                                                strict=True)):
                bad = low + np.flatnonzero(logits[low:high] >= 0)
                worst.append([{"start": int(a - offsets[i]), "end": int(b - offsets[i])} for a, b in found.spans[bad]])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32)),
                 pa.array(worst, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["doc_id", "score", "predicted", "toxic_spans"])
    return score


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per document: doc_id, score (0 to 1), predicted (1 from 0.5) and toxic_spans.

    ``toxic_spans`` gives the byte ranges (of the UTF-8 text) of sentences that are more
    likely toxic than not. ``docs`` needs doc_id and text; other columns are ignored. Null
    texts and texts without words score 0. Repeated rows are scored each; an empty table
    gives no rows.
    """
    return docs.select("doc_id", "text").transform(
        map_batches, _scored(model),
        "doc_id long, score double, predicted int, toxic_spans array<struct<start: long, end: long>>")


def train_on(docs: DataFrame, labels: DataFrame, usable: Column) -> ToxicityModel:
    """Train on up to TRAINING_ROWS rows of ``labels`` (doc_id, toxic) for which ``usable`` holds."""
    return train(labelled_sample(docs, labels.where(usable), "toxic", TRAINING_ROWS))
