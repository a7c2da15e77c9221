"""Encode texts with a sentencepiece model whose vocabulary was made by merging, and decode them again."""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tidemark.llm.tables import map_batches
from tidemark.llm.words import slices

SPACE = "▁"     # what the library writes for a space
# Words kept per Python worker are at most twice this, at about 200 bytes each.
KEPT_PIECES = 1 << 19
PROBE = "Straße, naïve 東京\n  don't  1234 \U0001F9A9"


class RecentWords(dict):
    """Results of a function of one word, for the words met last.

    When ``limit`` words are held they become the older half, and those of the older
    half that weren't met again are forgotten.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int = KEPT_PIECES):
        super().__init__()
        self.make, self.limit, self.older = make, limit, {}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.limit:
            self.older = self.copy()
            self.clear()
        value = self.older.get(word)
        if value is None:
            value = self.make(word)
        if len(word) <= 64:
            self[word] = value
        return value


class PieceEncoder:
    """Ids of a merge-type model with byte fallback, by an agenda of adjacent symbol pairs.

    A text starts as one symbol per character. The agenda holds every adjacent pair
    that together is a piece, best score first and then leftmost; its head is merged
    until it is empty. Symbols that are no piece become the ids of their bytes. Where
    no piece continues over a space, words can't influence each other, so each
    distinct word is merged once per worker. The library is used for the normal form of
    a text, the vocabulary and decoding.
    """

    def __init__(self, model_file: str):
        self.library = model = SentencePieceProcessor(model_file=model_file)
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        ordinary = [i for i in range(model.get_piece_size())
                    if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.costs = {piece: -model.get_score(i) for piece, i in self.ids.items() if len(piece) > 1}
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in self.ids)
        inside = {piece[i:i + 2] for piece in self.ids for i in range(len(piece) - 1)}
        self.free = {c for c in ".,:;!?)\n" if not any(pair[1] == c and pair[0].isalpha() for pair in inside)}
        self.words = RecentWords(self._word)
        if not all(map(model.is_byte, self.bytes)) or any(map(model.is_unused, ordinary)) \
                or self.encode(PROBE).tolist() != model.encode(PROBE):
            raise ValueError(f"{model_file} is no merge-type model with byte fallback")

    def merge(self, text: str) -> list[int]:
        """Ids of a piece of normalised text."""
        costs, symbols, count = self.costs, list(text), len(text)
        agenda = [(costs[pair], i, i + 1, pair) for i, pair in enumerate(map(str.__add__, symbols, symbols[1:]))
                  if pair in costs]
        if agenda:
            heapq.heapify(agenda)
            after, before = list(range(1, count + 1)), list(range(-1, count - 1))
            while agenda:
                _, i, j, pair = heapq.heappop(agenda)
                if not symbols[i] or not symbols[j] or len(symbols[i]) + len(symbols[j]) != len(pair):
                    continue  # one of the two has been merged since
                symbols[i], symbols[j] = pair, ""
                h, k = before[i], after[j]
                after[i] = k
                if k < count:
                    before[k] = i
                    right = pair + symbols[k]
                    if right in costs:
                        heapq.heappush(agenda, (costs[right], i, k, right))
                if h >= 0:
                    left = symbols[h] + pair
                    if left in costs:
                        heapq.heappush(agenda, (costs[left], h, i, left))
        ids = self.ids
        found = []
        for symbol in symbols:
            if symbol in ids:
                found.append(ids[symbol])
            elif symbol:
                found += [self.bytes[b] for b in symbol.encode("utf-8")]
        return found

    def _word(self, word: str) -> bytes:
        if word[-1:] in self.free and word[-2:-1].isalpha():
            return self.words[word[:-1]] + self._packed(word[-1])  # no piece holds a letter and this mark after it
        return self._packed(SPACE + word)

    def _packed(self, text: str) -> bytes:
        return np.array(self.merge(text), dtype="<i4").tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of one whole text as 32-bit integers, without begin or end ids; none for null."""
        normal = self.library.normalize(text) if text else ""
        first, *words = normal.split(SPACE) if self.by_word else [normal]
        if "" in words:  # several spaces belong to the word after them, or to the end
            joined, spaces = [], ""
            for word in words[:-1]:
                if word:
                    joined.append(spaces + word)
                spaces = "" if word else spaces + SPACE
            words = [*joined, spaces + words[-1]]
        return np.frombuffer(self._packed(first) + b"".join(map(self.words.__getitem__, words)), dtype="<i4")


_encoders: dict[str, PieceEncoder] = {}


def encoder(model_file: str) -> PieceEncoder:
    """This worker's encoder for a model file, with the words it has already seen."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def _encoded(model_file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in slices(batches, "text"):
            ids = [model.encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                             names=["doc_id", "ids"])
    return encode


def _decoded(model_file: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model_file).library
        for batch in batches:
            texts = [library.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())],
                                             names=["doc_id", "text"])
    return decode


def _digests(model_file: str):
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        decimals = list(map(str, range(model.library.get_piece_size())))
        for batch in slices(batches, "text"):
            rows = []
            for text in batch.column("text").to_pylist():
                ids = model.encode(text).tolist()
                rows.append((len(ids), sha256(",".join([decimals[i] for i in ids]).encode()).hexdigest(),
                             sha256(model.library.decode(ids).encode("utf-8")).hexdigest()))
            counts, encoded, decoded = zip(*rows, strict=True) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()),
                 pa.array(decoded, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return digest


def _differing(model_file: str):
    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in slices(batches, "text"):
            texts = batch.column("text").fill_null("").to_pylist()
            same = [model.encode(text).tolist() == ids
                    for text, ids in zip(texts, model.library.encode(texts, num_threads=1), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").filter(pa.array([not s for s in same], pa.bool_()))],
                                             names=["doc_id"])
    return differ


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Per document: doc_id and ids, the sentencepiece ids of its whole text.

    ``docs`` needs doc_id and text; other columns are ignored. A null text has no ids,
    repeated rows are encoded each, and an empty table gives no rows.
    """
    return map_batches(docs.select("doc_id", "text"), _encoded(model_file), "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """Per row of doc_id and ids: doc_id and the text that the library makes of the ids; null ids give an empty one."""
    return map_batches(encoded.select("doc_id", "ids"), _decoded(model_file), "doc_id long, text string")


def piece_digests(docs: DataFrame, model_file: str) -> DataFrame:
    """Check values of encoding and decoding every text, in one pass that keeps no ids.

    Per document: doc_id, n_tokens, ids_sha256 (of the ids in decimals, joined by
    commas) and decoded_sha256 (of the decoded text in UTF-8). Rows as in ``encode_pieces``.
    """
    return map_batches(docs.select("doc_id", "text"), _digests(model_file),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def differing_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """doc_ids of texts whose ids differ from the library's own: none, unless a model does what this encoder doesn't."""
    return map_batches(docs.select("doc_id", "text"), _differing(model_file), "doc_id long")
