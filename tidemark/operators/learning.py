"""Text labels learned from rules that vote, so that texts without any listed word are labelled too.

Each rule votes for one label or stays silent. How reliable the rules are is estimated
from how their votes coincide, by expectation-maximisation over the counts of vote
patterns. The labels found so then teach a classifier that sees only the remaining
words of each text. A text's label weighs both: the votes, and the other words.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF, NGram
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..catalog import path_exists
from ..functions.batches import chances_by_words, hashed_terms, rule_votes
from ..functions.text import one_of, replace_matches, tokens
from ..session import ship_package

FEATURES = 1 << 16


@dataclass(frozen=True)
class Rule:
    """The labels a rule speaks for (only one, if it can give a label by itself), and what it asks of a text.

    All ``patterns`` have to occur in the lower-cased text or, with ``occur`` false, not all of them.
    """

    labels: tuple[str, ...]
    patterns: tuple[str, ...]
    occur: bool = True


def _with_attached(terms: Sequence[str]) -> str:
    """Regex of the given terms and the letters and digits attached to them."""
    attached, literal = r"[\p{L}\p{Nd}]", one_of(sorted(terms, key=len, reverse=True))
    return rf"{attached}*(?:{literal}){attached}*"


def without_terms(text: Column, terms: Sequence[str]) -> Column:
    """The lower-cased text without the given terms and the letters and digits attached to them."""
    return replace_matches(F.lower(text), _with_attached(terms), " ")


def votes_on(text: Column, rules: Sequence[Rule]) -> Column:
    """The votes on a text as one number with a bit for each rule."""
    asked = [(rule.patterns, rule.occur) for rule in rules]

    @F.arrow_udf("int")
    def votes(texts: pa.Array) -> pa.Array:
        return pa.array(rule_votes(texts, asked))

    return votes(F.lower(text))


def with_features(df: DataFrame, text: str, out: str = "features") -> DataFrame:
    """Add a hashed vector of the words and word pairs that occur in ``text``; numbers count as one word."""
    words = F.transform(tokens(F.col(text)), lambda w: F.when(w.rlike(r"^\p{Nd}+$"), F.lit("0")).otherwise(w))
    staged = NGram(n=2, inputCol="_words", outputCol="_pairs").transform(df.withColumn("_words", words))
    staged = staged.withColumn("_terms", F.concat("_words", "_pairs"))
    return (HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol=out).transform(staged)
            .drop("_words", "_pairs", "_terms"))


def fit_classifier(df: DataFrame, n_labels: int) -> NaiveBayesModel:
    """A naive Bayes model of ``label`` (0 to ``n_labels`` - 1) by ``features``, from weighted counts that one pass sums.

    Every label gets a trace of weight, so that labels without rows keep their place.
    """
    traces = df.sparkSession.createDataFrame([(Vectors.sparse(FEATURES, []), float(k), 1e-3) for k in range(n_labels)],
                                             ["features", "label", "weight"])
    return NaiveBayes(weightCol="weight", smoothing=0.1).fit(df.select("features", "label", "weight").union(traces))


def fit_beliefs(df: DataFrame, text: str, belief: str, n_labels: int) -> NaiveBayesModel:
    """The model of ``fit_classifier`` for lower-cased texts and how strongly each speaks for every label.

    Each task adds its texts up, so that sums of words are shuffled and no text's own vector.
    """
    ship_package(df.sparkSession)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last place counts the texts themselves.
        sums = np.zeros((n_labels, FEATURES + 1))
        for batch in batches:
            weights = batch.column(1).flatten().to_numpy().reshape(batch.num_rows, n_labels)
            rows, places = hashed_terms(batch.column(0), FEATURES)
            for label in range(n_labels):
                sums[label, :FEATURES] += np.bincount(places, weights[rows, label], FEATURES)
            sums[:, FEATURES] += weights.sum(axis=0)
        labels, places = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(labels, pa.int32()), pa.array(places, pa.int32()), pa.array(sums[labels, places])],
                                         names=["label", "place", "weight"])

    found = (df.select(text, belief).mapInArrow(add_up, "label int, place int, weight double")
             .groupBy("label", "place").agg(F.sum("weight").alias("weight")).toArrow())
    sums = np.zeros((n_labels, FEATURES + 1))
    sums[found["label"].to_numpy(), found["place"].to_numpy()] = found["weight"].to_numpy()
    rows = [(Vectors.dense(of[:-1] / of[-1]), float(label), float(of[-1])) for label, of in enumerate(sums) if of[-1]]
    return fit_classifier(df.sparkSession.createDataFrame(rows, T.StructType([
        T.StructField("features", VectorUDT()), T.StructField("label", T.DoubleType()), T.StructField("weight", T.DoubleType())])), n_labels)


def label_chances(model: NaiveBayesModel, text: Column) -> Column:
    """Probability of each label by the words of a lower-cased text."""
    chances, usual = np.ascontiguousarray(model.theta.toArray()), model.pi.toArray()

    @F.arrow_udf("array<double>")
    def by_words(texts: pa.Array) -> pa.Array:
        found = chances_by_words(texts, chances, usual)
        return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * found.shape[1], found.ravel())

    return by_words(text)


def estimate_rules(votes: np.ndarray, counts: np.ndarray, own: np.ndarray, rounds: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Share of each label, and how often each rule votes on texts of each label.

    ``votes`` has a row per pattern of votes, which ``counts`` texts have; ``own`` tells for
    each rule which labels it speaks for. Before any evidence a rule is taken to vote on half
    of the texts of its own labels and on few others. The first vote for a single label gives
    the labels to start from, the last label those without one. A few rounds suffice; in many
    more the labels would drift from what the rules mean by them.
    """
    n_labels = own.shape[1]
    single = votes & (own.sum(axis=1) == 1)
    first = np.where(single.any(axis=1), own.argmax(axis=1)[single.argmax(axis=1)], n_labels - 1)
    belief = np.full((len(votes), n_labels), 0.1 / n_labels)
    belief[np.arange(len(votes)), first] += 0.9
    usual = np.where(own, 0.5, 0.02)
    strength = 1 + 0.01 * counts.sum()
    for _ in range(rounds):
        mass = belief * counts[:, None]
        share = (mass.sum(axis=0) + 1) / (mass.sum() + n_labels)
        rates = (votes.T.astype(float) @ mass + strength * usual) / (mass.sum(axis=0) + strength)
        logs = np.log(share) + votes @ np.log(rates) + ~votes @ np.log1p(-rates)
        belief = np.exp(logs - logs.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
    return share, rates


def _bits(votes: int, rules: int) -> list[bool]:
    return [bool(votes >> i & 1) for i in range(rules)]


class VotedLabels:
    """Labels by voting rules and a classifier of the other words; kept in a folder once learned."""

    def __init__(self, labels: Sequence[str], rules: Sequence[Rule], terms: Sequence[str],
                 share: np.ndarray, rates: np.ndarray, classifier: NaiveBayesModel | None):
        self.labels, self.rules, self.terms = list(labels), list(rules), list(terms)
        self.share, self.rates, self.classifier = share, rates, classifier

    @classmethod
    def learn(cls, texts: DataFrame, text: str, labels: Sequence[str], rules: Sequence[Rule],
              terms: Sequence[str]) -> VotedLabels:
        """Learn from all ``texts``; the last label is that of texts about nothing in particular.

        ``terms`` are the words the rules look for, which the classifier doesn't see. Texts
        repeated word for word count once.
        """
        # Several passes follow, which need not find the distinct texts and their votes anew. A few tasks for each core
        # do, since each has to start with the rules and passes on up to a sum for every word and label.
        spark = texts.sparkSession
        ship_package(spark)
        distinct = (texts.select(F.col(text).alias("text")).where("text is not null").distinct()
                    .coalesce(4 * spark.sparkContext.defaultParallelism)
                    .withColumn("votes", votes_on(F.col("text"), rules)).persist(StorageLevel.MEMORY_AND_DISK))
        try:
            return cls._learned(distinct, labels, rules, terms)
        finally:
            distinct.unpersist()

    @classmethod
    def _learned(cls, voted: DataFrame, labels: Sequence[str], rules: Sequence[Rule], terms: Sequence[str]) -> VotedLabels:
        patterns = voted.groupBy("votes").count().collect()  # at most 2 ** len(rules)
        found = sorted((_bits(p["votes"], len(rules)), p["count"]) for p in patterns)
        votes = np.array([bits for bits, _ in found], dtype=bool).reshape(-1, len(rules))
        own = np.array([[label in r.labels for label in labels] for r in rules])
        share, rates = estimate_rules(votes, np.array([count for _, count in found], dtype=float), own)
        model = cls(labels, rules, terms, share, rates, None)
        if len(votes):
            belief = model._by_votes()
            strong = F.lit(np.where(belief > 0.05, belief, 0.0).tolist())
            rest = voted.select(without_terms(F.col("text"), terms).alias("rest"), F.get(strong, F.col("votes")).alias("belief"))
            model.classifier = fit_beliefs(rest, "rest", "belief", len(labels))
        return model

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model below ``path``, which must not exist yet."""
        if self.classifier is not None:
            self.classifier.write().save(f"{path}/classifier")
        figures = json.dumps({"labels": self.labels, "share": self.share.tolist(), "rates": self.rates.tolist()})
        spark.createDataFrame([(figures,)], "value string").coalesce(1).write.text(f"{path}/rules")

    @classmethod
    def load(cls, spark: SparkSession, path: str, rules: Sequence[Rule], terms: Sequence[str]) -> VotedLabels | None:
        """The model kept below ``path``; None if there is none that was written completely."""
        if not path_exists(spark, f"{path}/rules/_SUCCESS"):
            return None
        figures = json.loads(spark.read.text(f"{path}/rules").first()[0])
        found = path_exists(spark, f"{path}/classifier")
        return cls(figures["labels"], rules, terms, np.array(figures["share"]),
                   np.array(figures["rates"]).reshape(len(rules), -1),
                   NaiveBayesModel.load(f"{path}/classifier") if found else None)

    def _by_votes(self, silence_counts: bool = True) -> np.ndarray:
        """Probability of each label by the votes alone, with a row for each number that ``votes_on`` can give.

        Without ``silence_counts``, texts that no rule gives a label of its own, other than the
        last, get the usual shares: their words may be ones that no rule knows.
        """
        patterns = np.array([_bits(votes, len(self.rules)) for votes in range(1 << len(self.rules))])
        logs = np.log(self.share) + patterns @ np.log(self.rates) + ~patterns @ np.log1p(-self.rates)
        belief = np.exp(logs - logs.max(axis=1, keepdims=True))
        belief /= belief.sum(axis=1, keepdims=True)
        if not silence_counts:
            telling = np.array([len(rule.labels) == 1 and rule.labels[0] != self.labels[-1] for rule in self.rules])
            belief[~(patterns & telling).any(axis=1)] = self.share
        return belief

    def judged(self, text: Column) -> Column:
        """The likeliest ``label`` of a text and the ``votes`` on it; null counts as empty, equal texts get equal labels."""
        # Labels in falling order, so that the last of equally likely ones is taken.
        order = sorted(range(len(self.labels)), key=lambda i: self.labels[i], reverse=True)
        names, share, by_votes = pa.array([self.labels[i] for i in order]), self.share, self._by_votes(silence_counts=False)
        rules, listed = [(rule.patterns, rule.occur) for rule in self.rules], _with_attached(self.terms)
        model = self.classifier and (np.ascontiguousarray(self.classifier.theta.toArray()), self.classifier.pi.toArray())

        @F.arrow_udf("label string, votes int")
        def judge(texts: pa.Array) -> pa.Array:
            votes, words = rule_votes(texts, rules), share
            if model:
                words = chances_by_words(pc.replace_substring_regex(pc.fill_null(texts, ""), listed, " "), *model)
            # Words that go together are counted as if each spoke for itself, so the classifier is too
            # sure; the root makes up for it.
            weights = by_votes[votes] * np.sqrt((words + 1e-4) / share)
            return pa.StructArray.from_arrays([names.take(pa.array(weights[:, order].argmax(axis=1))), pa.array(votes)], ["label", "votes"])

        ship_package(SparkSession.active())
        return judge(F.lower(text))

    def apply(self, df: DataFrame, text: str, out: str) -> DataFrame:
        """Add the likeliest label of ``text`` as ``out``."""
        return df.withColumn(out, self.judged(F.col(text))["label"])
