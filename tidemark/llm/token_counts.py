"""Count a text's tokens by byte-pair merging, without making token ids."""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tidemark.llm.tables import map_batches
from tidemark.llm.tokens import KeptWords, LatinWords, drops_white_space
from tidemark.llm.words import slices


class TokenCounter:
    """Token counts for a byte-pair tokenizer file of the tokenizers library.

    The file's own normaliser and splitter cut a word into pieces; merging is done
    here. A piece starts as one symbol per character. The adjacent pair whose merge
    comes first in the file is merged again and again, so the count is the number of
    characters less the number of merges. Special tokens inside a text count as one
    token each, as they do for the library by default.
    """

    def __init__(self, tokenizer_file: str):
        if not drops_white_space(tokenizer_file):
            raise ValueError(f"{tokenizer_file} gives tokens to white space; words can't be counted alone")
        with open(tokenizer_file, encoding="utf-8") as source:
            settings = json.load(source)
        model = settings["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        self.number: dict[str, int] = {}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self._symbol(left), self._symbol(right)] = rank, self._symbol(left + right)
        special = sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.normalize = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        self.latin = LatinWords(tokenizer)
        self.pieces = KeptWords(self._merge)
        self.words = KeptWords(self._word)

    def _symbol(self, text: str) -> int:
        return self.number.setdefault(text, len(self.number))

    def _merge(self, piece: str) -> int:
        symbols = [self._symbol(c) for c in piece[:-1]] + [self._symbol(piece[-1] + self.suffix)]
        count = len(symbols)
        after, before = list(range(1, count + 1)), list(range(-1, count - 1))
        merges = self.merges
        heap = [(merges[pair][0], i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:], strict=False))
                if pair in merges]
        heapq.heapify(heap)
        end = count
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= end or symbols[j] != right:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merges[left, right][1], -1
            count -= 1
            k = after[i] = after[j]
            if k < end:
                before[k] = i
                pair = symbols[i], symbols[k]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], i, *pair))
            h = before[i]
            if h >= 0:
                pair = symbols[h], symbols[i]
                if pair in merges:
                    heapq.heappush(heap, (merges[pair][0], h, *pair))
        return count

    def _plain(self, text: str) -> int:
        return sum(self.pieces[piece] for piece, _ in self.split(self.normalize(text)) if piece)

    def _word(self, word: bytes) -> int:
        text = word.decode("utf-8")
        latin = self.latin.split(text)
        if latin:
            return self._merge(latin[0]) + (self.pieces[latin[1]] if latin[1] else 0)
        if self.special is None or not self.special.search(text):
            return self._plain(text)
        return len(self.special.findall(text)) + sum(self._plain(part) for part in self.special.split(text) if part)

    def count(self, text: bytes) -> int:
        """Tokens of a whole text, given as UTF-8 bytes."""
        return sum(map(self.words.__getitem__, text.split()))


_counters: dict[str, TokenCounter] = {}


def _counted(tokenizer_file: str, limit: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer_file not in _counters:
            _counters[tokenizer_file] = TokenCounter(tokenizer_file)
        counter = _counters[tokenizer_file]
        for batch in slices(batches, "text"):
            texts = batch.column("text").fill_null("").cast(pa.binary()).to_pylist()
            tokens = np.array([counter.count(t) for t in texts], dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(tokens), pa.array(tokens > limit)],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])
    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``docs`` needs doc_id and text; other columns are ignored. A null text counts as
    empty, repeated rows are counted each, and an empty table gives no rows. The
    tokenizer must be one that drops white space.
    """
    return docs.select("doc_id", "text").transform(
        map_batches,
        _counted(tokenizer_file, limit), "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
