"""Words, word pairs and listed terms of whole Arrow batches of texts; light to import, since tasks do."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_M1, _M2 = np.uint32(0xCC9E2D51), np.uint32(0x1B873593)


def _rotated(x: np.ndarray, bits: int) -> np.ndarray:
    return x << np.uint32(bits) | x >> np.uint32(32 - bits)


def murmur3(strings: pa.Array, seed: int = 42) -> np.ndarray:
    """32-bit MurmurHash3 of each string's UTF-8 bytes."""
    strings = pa.concat_arrays([strings.cast(pa.string())])
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    padded = np.concatenate([data, np.zeros(4, np.uint8)]).astype(np.uint32)
    words = padded[:-3] | padded[1:-2] << np.uint32(8) | padded[2:-1] << np.uint32(16) | padded[3:] << np.uint32(24)
    starts, sizes = offsets[:-1], np.diff(offsets)
    hashes = np.full(len(strings), seed, np.uint32)
    left = np.flatnonzero(sizes >= 4)
    at = starts[left]
    while len(left):
        hashes[left] = _rotated(hashes[left] ^ _rotated(words[at] * _M1, 15) * _M2, 13) * np.uint32(5) + np.uint32(0xE6546B64)
        more = at + 8 <= offsets[left + 1]
        left, at = left[more], at[more] + 4
    rest = words[starts + sizes // 4 * 4] & ((np.uint32(1) << (sizes % 4 * 8).astype(np.uint32)) - np.uint32(1))
    hashes ^= _rotated(rest * _M1, 15) * _M2
    hashes ^= sizes.astype(np.uint32)
    hashes = (hashes ^ hashes >> np.uint32(16)) * np.uint32(0x85EBCA6B)
    hashes = (hashes ^ hashes >> np.uint32(13)) * np.uint32(0xC2B2AE35)
    return hashes ^ hashes >> np.uint32(16)


def hashed_terms(texts: pa.Array, places: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hashed place of all different words and word pairs of lower-cased texts.

    Words are runs of letters and digits, and all numbers count as one. ``places`` is a
    power of two; each term has the place that Spark's ``HashingTF`` gives it.
    """
    split = pc.split_pattern_regex(pc.fill_null(texts, ""), r"[^\p{L}\p{Nd}]+")
    words, rows = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
    filled = pc.greater(pc.binary_length(words), 0)
    words, rows = words.filter(filled), rows[filled.to_numpy(zero_copy_only=False)]
    words = pc.if_else(pc.utf8_is_decimal(words), pa.scalar("0", words.type), words)
    follows = rows[1:] == rows[:-1]
    pairs = pc.binary_join_element_wise(words[:-1], words[1:], pa.scalar(" ", words.type)).filter(pa.array(follows))
    hashes = murmur3(pa.concat_arrays([words, pairs])) & np.uint32(places - 1)
    found = np.sort(np.concatenate([rows, rows[1:][follows]]).astype(np.int64) * places + hashes)
    found = found[np.diff(found, prepend=-1) > 0]
    return found // places, found % places


def rule_votes(texts: pa.Array, rules: Sequence[tuple[Sequence[str], bool]]) -> np.ndarray:
    """The votes on each lower-cased text as one number, with a bit for each rule; a null text gets none.

    A rule has patterns and whether all of them have to occur or must not; each pattern is looked for once.
    """
    found = {pattern: pc.fill_null(pc.match_substring_regex(texts, pattern), False).to_numpy(zero_copy_only=False)
             for pattern in {pattern for patterns, _ in rules for pattern in patterns}}
    votes = np.zeros(len(texts), np.int32)
    for i, (patterns, occur) in enumerate(rules):
        votes |= (np.all([found[pattern] for pattern in patterns], axis=0) == occur).astype(np.int32) << i
    votes[texts.is_null().to_numpy(zero_copy_only=False)] = 0
    return votes


def chances_by_words(texts: pa.Array, chances: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Probability of each label by the words of lower-cased texts, from the logarithms of a naive Bayes model."""
    rows, places = hashed_terms(texts, chances.shape[1])
    logs = np.stack([np.bincount(rows, of[places], len(texts)) for of in chances], axis=1) + usual
    found = np.exp(logs - logs.max(axis=1, keepdims=True))
    found /= found.sum(axis=1, keepdims=True)
    return found
