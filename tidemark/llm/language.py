"""Name the language of each word, and of each document, with a conditional random field.

A line of text is a chain of words. Each word speaks for the languages by its features:
the word itself (a learned lexicon), its first and last letters, and its letter
three-grams. Learned transitions say how readily one language follows another, so a
word that could belong to several takes the language around it, and code-switched text
changes language where its words do. Forward-backward gives each word's probabilities;
a document has the language with the largest mean.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tidemark.llm.tables import labelled_sample, map_batches
from tidemark.llm.words import Words, mix, slices, split_words

FEATURE_BITS = 17
# Labelled documents used for training, for each language.
TRAINING_ROWS = 300
# Chains made for training: this many words, half of them switching language on the way.
CHAIN_WORDS = 24
CHAINS = 2000
STEPS = 80
UNKNOWN = "und"


@dataclass
class WordFeatures:
    """Hashed features of distinct words, joined, and the first feature of each word."""

    buckets: np.ndarray
    first: np.ndarray


def word_features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> WordFeatures:
    """Lexicon, affix and letter three-gram features of the given words."""
    lengths = ends - starts
    # Words side by side, each between two blanks.
    first = np.concatenate(([0], np.cumsum(lengths + 2)))
    letters = np.full(first[-1], 32, dtype=np.uint64)
    inner = np.repeat(starts - first[:-1] - 1, lengths)
    places = np.arange(lengths.sum()) + np.repeat(2 * np.arange(len(lengths)) + 1, lengths)
    letters[places] = data[places + inner]
    upper = (letters >= 65) & (letters <= 90)
    letters[upper] += np.uint64(32)

    def run(at: np.ndarray, count: int, kind: int) -> np.ndarray:
        value = np.full(len(at), kind, dtype=np.uint64)
        for k in range(count):
            value = value << np.uint64(8) | letters[np.minimum(at + k, len(letters) - 1)]
        return value

    # The last two places of a word start no three-gram of its own; they carry its lexicon
    # entry and its first four letters, and the blank before it its last four.
    marks = run(np.arange(len(letters)), 3, 1)
    marks[first[1:] - 1] = hashes
    marks[first[1:] - 2] = run(first[:-1], 5, 2)
    tail = run(np.maximum(first[1:] - 5, first[:-1]), 5, 3)
    order = np.insert(marks, first[:-1], tail)
    return WordFeatures((mix(order) >> np.uint64(64 - FEATURE_BITS)).astype(np.intp),
                        first + np.arange(len(first)))


@dataclass
class LanguageModel:
    """Weights of features and transitions for each language."""

    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: WordFeatures) -> np.ndarray:
        """How strongly each distinct word speaks for each language."""
        return np.add.reduceat(self.weights[features.buckets], features.first[:-1], axis=0)


def marginals(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
              transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once.

    ``scores`` has a row per word; chain i is the ``lengths[i]`` rows from ``starts[i]``.
    Returns each word's probabilities and the expected number of each transition.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    open_at = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), side="left")
    emitted = np.exp(scores - scores.max(axis=1, keepdims=True))
    moves = np.exp(transitions - transitions.max())
    ahead = np.empty_like(emitted)
    state = None
    for t, many in enumerate(open_at):
        at = starts[:many] + t
        state = emitted[at] if state is None else (state[:many] @ moves) * emitted[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    found, expected = np.empty_like(emitted), np.zeros_like(transitions)
    behind = np.zeros((0, scores.shape[1]))
    for t in range(len(open_at) - 1, -1, -1):
        many, going = open_at[t], len(behind)
        here = np.ones((many, scores.shape[1]))
        at = starts[:many] + t
        if going:
            onward = behind * emitted[at[:going] + 1]
            here[:going] = onward @ moves.T
            scale = (ahead[at[:going]] * here[:going]).sum(axis=1, keepdims=True)
            expected += (ahead[at[:going]] / scale).T @ onward * moves
            here[:going] /= here[:going].sum(axis=1, keepdims=True)
        both = ahead[at] * here
        found[at] = both / both.sum(axis=1, keepdims=True)
        behind = here
    return found, expected


def distinct_words(words: Words) -> tuple[WordFeatures, np.ndarray]:
    """Features of the distinct words (A-Z as a-z), and which of them each word is."""
    hashes = words.hashes(fold_case=True)
    kinds, where, which = np.unique(hashes, return_index=True, return_inverse=True)
    return word_features(words.data, words.starts[where], words.ends[where], kinds), which


def train(sample: list[tuple[str, str]], seed: int = 5) -> LanguageModel:
    """Fit the model to (text, language) pairs by gradient steps on the chains' likelihood.

    Chains are put together from the sample: half keep to one language, half switch
    every few words, which is where the transitions are learned.
    """
    languages = sorted({language for _, language in sample})
    model = LanguageModel(languages, np.zeros((1 << FEATURE_BITS, len(languages))),
                          np.zeros((len(languages), len(languages))))
    words = split_words(pa.array([text for text, _ in sample], pa.large_string()))
    label = np.repeat([languages.index(language) for _, language in sample], words.counts).astype(np.intp)
    pools = [np.flatnonzero(label == k) for k in range(len(languages))]
    pools = [pool for pool in pools if len(pool)]
    if len(pools) < 2:
        return model
    features, which = distinct_words(words)
    owner = np.repeat(np.arange(len(features.first) - 1), np.diff(features.first))
    rng = np.random.default_rng(seed)
    piece = CHAIN_WORDS // 4
    starts, lengths = np.arange(CHAINS) * CHAIN_WORDS, np.full(CHAINS, CHAIN_WORDS)
    squares, move_squares = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(STEPS):
        tongue = rng.integers(len(pools), size=(CHAINS, 4))
        tongue[::2] = tongue[::2, :1]
        begin = np.zeros((CHAINS, 4), dtype=np.intp)
        for k, pool in enumerate(pools):
            mine = tongue == k
            begin[mine] = pool[rng.integers(max(len(pool) - piece, 1), size=int(mine.sum()))]
        chosen = np.minimum(begin[:, :, None] + np.arange(piece), len(which) - 1).reshape(-1)
        kinds, truth = which[chosen], label[chosen]
        scores = model.emissions(features)[kinds]
        found, expected = marginals(scores, starts, lengths, model.transitions)
        miss = -found
        miss[np.arange(len(truth)), truth] += 1
        pairs = truth.reshape(CHAINS, -1)
        seen = np.zeros_like(expected)
        np.add.at(seen, (pairs[:, :-1].ravel(), pairs[:, 1:].ravel()), 1)
        by_kind = np.stack([np.bincount(kinds, miss[:, k], minlength=len(features.first) - 1)
                            for k in range(len(languages))], axis=1)
        slope = np.stack([np.bincount(features.buckets, by_kind[owner, k], minlength=1 << FEATURE_BITS)
                          for k in range(len(languages))], axis=1) / CHAINS - 1e-5 * model.weights
        squares += slope ** 2
        model.weights += 0.1 * slope / np.sqrt(squares)
        slope = (seen - expected) / CHAINS
        move_squares += slope ** 2
        model.transitions += 0.1 * slope / np.sqrt(move_squares)
    model.weights = model.weights.astype(np.float32)
    return model


def _chains(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and length of each chain: the words of a line."""
    line = np.cumsum(words.data == 10)[words.starts]
    opens = np.ones(len(line), dtype=bool)
    opens[1:] = line[1:] != line[:-1]
    opens[words.first[:-1][words.counts > 0]] = True
    firsts = np.flatnonzero(opens)
    return firsts, np.diff(np.append(firsts, len(line)))


def _has_letter(words: Words, texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    folded = words.data | 0x20
    plain = np.concatenate(([0], np.cumsum((folded >= 97) & (folded <= 122))))
    found = plain[words.offsets[1:]] > plain[words.offsets[:-1]]
    for i in np.flatnonzero(~found & (words.counts > 0)).tolist():
        found[i] = any(map(str.isalpha, texts[i].as_py()))
    return found


def _named(model: LanguageModel):
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            share = np.zeros((batch.num_rows, max(len(model.languages), 1)))
            switches = np.zeros(batch.num_rows, dtype=np.int64)
            if len(words.starts) and model.languages:
                features, which = distinct_words(words)
                found, _ = marginals(model.emissions(features)[which].astype(np.float64), *_chains(words), model.transitions)
                total = np.concatenate((np.zeros((1, found.shape[1])), np.cumsum(found, axis=0)))
                share = (total[words.first[1:]] - total[words.first[:-1]]) / np.maximum(words.counts, 1)[:, None]
                best, text = found.argmax(axis=1), words.text_index()
                changed = text[1:][(best[1:] != best[:-1]) & (text[1:] == text[:-1])]
                switches = np.bincount(changed, minlength=batch.num_rows)
            known = _has_letter(words, batch.column("text")) & bool(model.languages)
            names = np.array([*model.languages, UNKNOWN], dtype=object)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[np.where(known, share.argmax(axis=1), -1)], pa.string()),
                 pa.array(np.where(known, np.clip(share.max(axis=1), 0, 1), 0.0)), pa.array(switches, pa.int64())],
                names=["doc_id", "lang_pred", "score", "n_switches"])
    return name


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per document: doc_id, lang_pred, score and n_switches.

    ``score`` is the mean probability of ``lang_pred`` over the text's words, and
    ``n_switches`` counts places where the likeliest language of neighbouring words
    changes. ``docs`` needs doc_id and text; other columns are ignored. Null texts and
    texts without a letter are ``und`` with score 0, and so is every text if the model
    saw no labelled document. Repeated rows are named each; an empty table gives no rows.
    """
    return docs.select("doc_id", "text").transform(
        map_batches, _named(model), "doc_id long, lang_pred string, score double, n_switches long")


def train_on(docs: DataFrame, usable: Column) -> LanguageModel:
    """Train on up to TRAINING_ROWS documents of each value of ``lang`` for which ``usable`` holds."""
    return train(labelled_sample(docs, docs.where(usable), "lang", TRAINING_ROWS, each=True))
