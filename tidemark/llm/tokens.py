"""Token ids of texts, word by word, with the ids of words seen before kept in memory."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable

import numpy as np
from tokenizers import Tokenizer

# Words kept per Python worker; at about 200 bytes each this is the bound on memory.
KEPT_WORDS = 1 << 20


class KeptWords(dict):
    """Results of a function of one word; forgets everything when ``KEPT_WORDS`` are held."""

    def __init__(self, make: Callable[[bytes], object]):
        super().__init__()
        self.make = make

    def __missing__(self, word: bytes):
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self.make(word)
        if len(word) <= 64:
            self[word] = value
        return value


def drops_white_space(tokenizer_file: str) -> bool:
    """Whether white space only separates words for this tokenizer, so that each word can be encoded alone."""
    with open(tokenizer_file, encoding="utf-8") as source:
        settings = json.load(source)
    splitter = settings.get("pre_tokenizer") or {}
    steps = splitter.get("pretokenizers", [splitter])
    first = steps[0]
    return (first.get("type") == "Split" and first.get("behavior") == "Removed" and bool(first.get("invert"))
            and "[^\\s" in first.get("pattern", {}).get("Regex", "")
            and all(s.get("type") == "ByteLevel" and not s.get("add_prefix_space") for s in steps[1:])
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"]
                        for t in settings.get("added_tokens", [])))


class LatinWords:
    """The model's input for words of Latin letters, put together letter by letter.

    Such a word is one piece for a splitter of letter runs, and normalising it changes
    each letter by itself, so the tokenizer's normaliser and splitter need to see each
    letter only once. A letter for which this fails is left out.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.letters: dict[int, str] = {}
        for code in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x250)):
            letter = chr(code)
            normal = tokenizer.normalizer.normalize_str(letter) if tokenizer.normalizer else letter
            pieces = tokenizer.pre_tokenizer.pre_tokenize_str(normal)
            if letter.isalpha() and len(normal) == 1 and len(pieces) == 1:
                self.letters[code] = pieces[0][0]
        self.match = re.compile(f"([{''.join(map(chr, self.letters))}]+)([.,]*)").fullmatch

    def split(self, word: str) -> tuple[str, str] | None:
        """The model's piece for the word's letters, and the points and commas after them; or None."""
        found = self.match(word)
        return (found[1].translate(self.letters), found[2]) if found else None


class WordEncoder:
    """Encode texts with a tokenizer file of the tokenizers library, as little-endian 32-bit ids.

    Where white space only separates words, each distinct word is encoded once per
    worker. Other tokenizers get whole texts.
    """

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.by_word = drops_white_space(tokenizer_file)
        self.latin = LatinWords(self.tokenizer) if self.by_word else None
        self.tokenize = self.tokenizer.model.tokenize
        self.words = KeptWords(self._word)

    def _ids(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _word(self, word: bytes) -> bytes:
        text = word.decode("utf-8")
        latin = self.latin.split(text)
        if latin is None:
            return self._ids(text)
        ids = b"".join([t.id.to_bytes(4, "little") for t in self.tokenize(latin[0])])
        return ids + self.words[latin[1].encode()] if latin[1] else ids

    def encode(self, text: str | None) -> bytes:
        """Ids of one whole text; none for null."""
        if not text:
            return b""
        if self.by_word:
            return b"".join(map(self.words.__getitem__, text.encode("utf-8").split()))
        return self._ids(text)


_encoders: dict[str, WordEncoder] = {}


def encoder(tokenizer_file: str) -> WordEncoder:
    """This worker's encoder for a file, with the words it has already seen."""
    if tokenizer_file not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[tokenizer_file] = WordEncoder(tokenizer_file)
    return _encoders[tokenizer_file]
