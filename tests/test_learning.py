"""Labels, fear and text vectors learned from headlines; the small headlines are made up for the tests."""

import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tidemark.catalog import Tables
from tidemark.operators.aggregates import ordered_pairs
from tidemark.operators import wordvectors
from tidemark.functions.batches import hashed_terms
from tidemark.operators.learning import FEATURES, VotedLabels, fit_beliefs, fit_classifier, label_chances, with_features, without_terms
from tidemark.operators.textmodels import LABELLING, LearnedBackend, RuleBackend
from tidemark.plans import enrich, staged

FIRMS = ["Quayline", "Molehill", "Tarn", "Skerry", "Holm"]
PATTERNS = ["{} lays off 30 staff in restructuring", "{} layoffs follow restructuring of its yards", "{} to hire 40 welders for spring season",
            "{} opens museum of lighthouses", "Storm closes harbour near {}", "Workers fear robots will replace {} crews",
            "AI helps {} create new roles"]


@pytest.fixture(scope="module")
def headlines(spark):
    return spark.createDataFrame([(f"{i}-{j}", p.format(f)) for i, f in enumerate(FIRMS) for j, p in enumerate(PATTERNS)],
                                 "article_id string, full_text string")


def test_headlines_without_listed_words_are_labelled(spark, headlines, tmp_path):
    backend = LearnedBackend().fitted("jobs", headlines, str(tmp_path))
    asked = spark.createDataFrame([("a", "Restructuring of Brae yards"), ("b", "Welders for Brae, spring season"), ("c", "Museum of lighthouses"),
                                   ("d", None), ("e", "")], "article_id string, full_text string")
    rules = {r.article_id: r.category for r in RuleBackend().label_jobs(asked).collect()}
    found = {r.article_id: r for r in backend.label_jobs(asked).collect()}
    assert set(rules.values()) == {"neutral"}
    assert [found[k].category for k in "abc"] == ["layoff", "hiring", "neutral"]
    assert not any(r.ai_causal_flag for r in found.values())
    # The kept model is read again and labels alike.
    labels, rules, terms = LABELLING["jobs"]
    kept = VotedLabels.load(spark, next(str(p) for p in tmp_path.iterdir()), rules, terms)
    assert {r.article_id: r.category for r in kept.apply(asked, "full_text", "category").collect()} == {k: r.category for k, r in found.items()}


def test_learning_from_no_text(spark, headlines, tmp_path):
    backend = LearnedBackend().fitted("jobs", headlines.limit(0), str(tmp_path / "a")).fitted("vectors", headlines.limit(0), str(tmp_path / "b"))
    rows = backend.embed(backend.label_jobs(headlines)).collect()
    assert len(rows) == len(FIRMS) * len(PATTERNS) and all(len(r.embedding) == 96 for r in rows)


def test_terms_are_removed_from_long_words_in_linear_time(spark):
    terms = LABELLING["jobs"][2]
    texts = spark.createDataFrame([("b" * 6000,)] * 20 + [("Prelayoffs2 of cuts x1 and bill y, recutting",)], "text string")
    start = time.perf_counter()
    found = [r[0] for r in texts.select(without_terms(F.col("text"), terms)).collect()]
    assert time.perf_counter() - start < 10
    assert found == ["b" * 6000] * 20 + ["  of   and  , recutting"]


def test_texts_added_up_by_task_teach_what_their_own_vectors_do(spark):
    # Made-up texts, with letters beyond ASCII, long words, numbers, and nothing at all.
    texts = ["", "a", "ab ab ab", "été 12 cuts, 345 жара", "12 7 12", "ظ٣٤ x٣ ٣٤", " --- ", "unbelievablylongword" * 9 + " end", "a b c d e a b", "one two"]
    df = spark.createDataFrame([(i, t, [1.0 + i, float(i % 3)]) for i, t in enumerate(texts)], "id int, text string, belief array<double>")
    vectors = with_features(df, "text")
    rows, places = hashed_terms(pa.array([*texts, None]), FEATURES)
    for r in vectors.collect():
        assert sorted(places[rows == r.id]) == sorted(r.features.indices)
    apart = fit_classifier(vectors.select("features", F.posexplode("belief").alias("label", "weight")).withColumn("label", F.col("label").cast("double")), 2)
    summed = fit_beliefs(df, "text", "belief", 2)
    assert np.allclose(summed.theta.toArray(), apart.theta.toArray()) and np.allclose(summed.pi.toArray(), apart.pi.toArray())
    for r in apart.transform(vectors).withColumn("found", label_chances(summed, F.col("text"))).collect():
        assert r.found == pytest.approx(r.probability.toArray())


def test_texts_are_read_once_to_learn_labels(spark, headlines, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    LearnedBackend().fitted("jobs", headlines.mapInPandas(counted, headlines.schema), str(tmp_path))
    assert seen.value == len(FIRMS) * len(PATTERNS)


def test_headlines_are_staged_once_for_all_labels(spark, headlines, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    landed = headlines.select("article_id", "full_text", F.lit("a").alias("source_name"), F.lit("b").alias("title"),
                              *[F.lit("2024-01-01").cast("timestamp_ntz").alias(c) for c in ("published_at", "loaded_at")])
    landed = landed.mapInPandas(counted, landed.schema)

    class Landed(Tables):
        def __call__(self, name):
            return landed

    tables = Landed(spark, "made-up", store=str(tmp_path))
    with staged.shared_texts(tables) as texts:
        assert enrich.classified_of(spark, "made-up", tables=tables).count() == len(FIRMS) * len(PATTERNS)
        enrich.ipo_classified_of(spark, "made-up", tables=tables)
    assert seen.value == len(FIRMS) * len(PATTERNS)
    assert not texts.storageLevel.useDisk


def test_texts_are_read_once_to_learn_fear_and_once_to_report(spark, headlines, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(len(batch))
            yield batch

    dated = headlines.withColumn("published_at", F.when(F.col("article_id") < "3", F.lit("2024-01-01")).otherwise("2025-06-01").cast("timestamp_ntz"))
    enrich.learned_fear_of(dated.mapInPandas(counted, dated.schema), str(tmp_path))
    assert seen.value == 2 * len(FIRMS) * len(PATTERNS)


def test_near_words_are_found_once_to_learn_vectors(spark, headlines, tmp_path, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    @F.udf("array<int>")
    def places(text):
        seen.add(1)
        return [len(w) for w in text.split()]

    monkeypatch.setattr(wordvectors, "word_places", places)
    wordvectors.WordVectors.learn(headlines, "full_text", 4, str(tmp_path))
    assert seen.value == len(FIRMS) * len(PATTERNS)


def test_vectors_hold_few_values_and_have_unit_length(spark, headlines, tmp_path):
    rows = LearnedBackend().fitted("vectors", headlines, str(tmp_path)).embed(headlines).collect()
    vectors = np.array([r.embedding for r in rows])
    assert (vectors * 4096 == np.round(vectors * 4096)).all()
    assert np.linalg.norm(vectors, axis=1) == pytest.approx(np.ones(len(rows)), abs=2e-3)


def test_texts_looked_up_together_get_the_vectors_they_get_alone(spark, monkeypatch):
    monkeypatch.setattr(wordvectors, "GATHERED", 5)
    vectors = np.random.default_rng(3).normal(size=(wordvectors.PLACES, 4)).astype(np.float32)
    texts = ["", "a b c", None, "d", "e f g h i j k l", "", "m 7", "a b c"]  # made up
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").coalesce(1)
    found = wordvectors.WordVectors(vectors).embed(df, "text", "vector").withColumn("places", wordvectors.word_places(F.col("text"))).collect()
    for r in found:
        mean = vectors[r.places].sum(axis=0) if r.places else np.zeros(4)
        assert r.vector == pytest.approx(mean / max(np.linalg.norm(mean), 1e-12), abs=2e-4)


def test_vectors_follow_the_topic_and_not_shared_words(spark, root, tmp_path):
    texts = staged.staged_texts_of(Tables(spark, root))
    backend = LearnedBackend().fitted("vectors", texts, str(tmp_path))
    groups = [["roles gone", "layoffs round"], ["hire engineers", "plans positions"], ["earnings forecasts", "beat record quarter demand"]]
    asked = spark.createDataFrame([(f"{g}{i}", text) for g, pair in enumerate(groups) for i, text in enumerate(pair)], "id string, full_text string")
    vectors = {r.id: np.array(r.embedding) for r in backend.embed(asked).collect()}
    near = np.mean([vectors[f"{g}0"] @ vectors[f"{g}1"] for g in range(3)])
    far = np.mean([vectors[f"{g}0"] @ vectors[f"{h}1"] for g in range(3) for h in range(3) if g != h])
    assert near > far + 0.2


def test_ordered_pairs_equal_comparing_each(spark):
    rows = [(i * 7 % 5 / 5, i % 3 == 0) for i in range(40)]
    pairs = [(a > b) + (a == b) / 2 for a, x in rows if x for b, y in rows if not y]
    df = spark.createDataFrame(rows, "score double, good boolean")
    assert ordered_pairs(df, "score", "good").first()[0] == pytest.approx(np.mean(pairs))
    assert ordered_pairs(df.where("good"), "score", "good").first()[0] is None


def test_fear_is_recognised_by_the_other_words(spark, root):
    found = enrich.learned_fear_labels(spark, root)
    again = enrich.learned_fear_labels(spark, root)
    assert found.count() == staged.staged_headlines(spark, root).count() and found.where("fear_probability is null").isEmpty()
    assert found.where("fear_probability < 0 or fear_probability > 1").isEmpty()
    assert ordered_pairs(found.where("held_out"), "fear_probability", "stand_in_fear").first()[0] > 0.9
    assert found.exceptAll(again).isEmpty()
    assert {r.held_out for r in found.join(staged.staged_headlines(spark, root).where(F.year("published_at") < 2025), "article_id").collect()} == {False}
