"""Long texts and long lines count in training and scoring; all rows are made up for the tests."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm import language, tables
from tidemark.llm.words import split_words


def test_long_texts_are_thinned_and_not_dropped(spark):
    long = " ".join(f"word{i}." if i % 9 == 8 else f"word{i}" for i in range(4000))
    docs = spark.createDataFrame([(1, "short one."), (2, long), (3, "x" * 9000), (4, None), (5, "")], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("good"))
    whole = tables.labelled_sample(docs, labels, "good", 10)
    assert sorted(whole) == sorted([("short one.", "1"), (long, "0"), ("x" * 9000, "1"), ("", "1")])
    thin = dict(map(reversed, (pair for pair in tables.labelled_sample(docs, labels, "good", 10, max_chars=8000) if len(pair[0]) > 99)))
    assert 2000 < len(thin["0"]) < 5500 and 2000 < len(thin["1"]) < 5500
    assert "word3990" in thin["0"] or "word3970" in thin["0"] or "word3950" in thin["0"]


def test_common_limit():
    assert tables.common_limit([], 5) is None and tables.common_limit([2, 3], 5) is None
    assert tables.common_limit([2, 10, 10], 12) == 5 and tables.common_limit([9, 9], 1) == 1


def test_a_language_of_long_texts_only_is_learned(spark):
    rng = random.Random(3)
    text = lambda letters, n: " ".join("".join(rng.choices(letters, k=5)) for _ in range(n))
    docs = spark.createDataFrame([(i, text("abcde", 6000), "aa") for i in range(3)] + [(9 + i, text("uvwxyz", 20), "bb") for i in range(9)],
                                 "doc_id long, text string, lang string")
    model = language.train_on(docs, F.lit(True))
    assert model.languages == ["aa", "bb"]
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(docs, model).collect()} == {
        i: "aa" if i < 9 else "bb" for i in (*range(3), *range(9, 18))}


def test_a_long_line_is_one_chain():
    """Words that say nothing take the language of the only one that does, however far away it is."""
    words = split_words(pa.array(["only " + "same " * 1999 + "\nnext line", ""]))
    assert [part.tolist() for part in language._chains(words)] == [[0, 2000], [2000, 2]]
    scores = np.zeros((2000, 2))
    scores[0] = 8.0, 0.0
    moves = np.array([[12.0, 0.0], [0.0, 12.0]])
    found, _ = language.marginals(scores, np.array([0]), np.array([2000]), moves)
    assert found[-1, 0] > 0.95
    # All label paths of a short chain, spelt out.
    rng = np.random.default_rng(1)
    scores, moves = rng.normal(size=(7, 2)), rng.normal(size=(2, 2))
    paths = np.array(np.meshgrid(*[[0, 1]] * 7)).reshape(7, -1).T
    weights = np.exp(scores[np.arange(7), paths].sum(1) + moves[paths[:, :-1], paths[:, 1:]].sum(1))
    want = np.stack([(weights[:, None] * (paths == k)).sum(0) for k in (0, 1)], axis=1) / weights.sum()
    assert np.allclose(language.marginals(scores, np.array([0]), np.array([7]), moves)[0], want)
