"""Text predicates and rule-based tagging as native Column expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that bound a whole word: anything that is not a letter or digit.
_NOT_WORD = r"[^\p{L}\p{Nd}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text, terms: Iterable[str], lower: bool = True) -> Column:
    """True when the (lower-cased) text contains any term as a substring; NULL text is False."""
    t = F.lower(_col(text)) if lower else _col(text)
    cond = F.lit(False)
    for term in terms:
        cond = cond | t.contains(term.lower() if lower else term)
    return F.coalesce(cond, F.lit(False))


def one_of(terms: Iterable[str]) -> str:
    """Regex matching any of the terms, the first listed first; grouped by first letter, so that few are tried at a place."""
    by_letter: dict[str, list[str]] = {}
    for term in terms:
        by_letter.setdefault(term[:1], []).append(re.escape(term[1:]))
    return "|".join(f"{re.escape(letter)}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())


def replace_matches(text, pattern: str, by: str) -> Column:
    """The text with every match of the pattern replaced, in time linear in the text for each match."""
    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pc.replace_substring_regex(texts, pattern, by)

    return replaced(_col(text))


def word_pattern(word: str) -> str:
    """Regex matching ``word`` bounded by text ends or non-alphanumeric characters."""
    return f"(^|{_NOT_WORD}){word}($|{_NOT_WORD})"


def contains_word(text, word: str) -> Column:
    """True when the lower-cased text holds ``word`` as a whole word; NULL text is False."""
    return F.coalesce(F.lower(_col(text)).rlike(word_pattern(word.lower())), F.lit(False))


def first_match(text, rules: Sequence[tuple[str, Sequence[str]]], default: str | None) -> Column:
    """Label of the first rule whose terms occur in the lower-cased text, else ``default``."""
    t = F.lower(_col(text))
    out = None
    for label, terms in rules:
        cond = F.lit(False)
        for term in terms:
            cond = cond | t.contains(term.lower())
        cond = F.coalesce(cond, F.lit(False))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default)) if out is not None else F.lit(default)


def strip_whitespace(text) -> Column:
    """Remove white space at both ends."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def strip_chars(text, chars: str) -> Column:
    """Remove every character in ``chars`` from both ends."""
    return F.btrim(_col(text), F.lit(chars))


def map_labels(code, mapping: dict[str, str], default: str | None = None) -> Column:
    """Look a code up in a fixed mapping; unknown codes give ``default``."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    looked_up = F.try_element_at(F.create_map(*pairs), _col(code))
    return F.coalesce(looked_up, F.lit(default)) if default is not None else looked_up


def tokens(text) -> Column:
    """Lower-cased word tokens (letters and digits) of a text; NULL text gives no tokens."""
    parts = F.split(F.lower(F.coalesce(_col(text), F.lit(""))), r"[^\p{L}\p{Nd}]+")
    return F.filter(parts, lambda s: F.length(s) > 0)
