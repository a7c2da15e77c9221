"""Text-model functions behind a pluggable backend.

``LearnedBackend`` is the default: labels and text vectors that it learns from the
texts themselves, starting from word lists. ``RuleBackend`` has the word lists alone, as
native Spark expressions that need no training. Any other model plugs in through
``PandasBackend``, which wraps batch functions as Arrow-based iterator pandas UDFs.
Results are shape-compatible either way.
"""

from __future__ import annotations

import copy
import uuid
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.ml.feature import HashingTF, NGram, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.text import contains_any, contains_word, one_of, tokens
from .incremental import first_readable
from .learning import Rule, VotedLabels
from .wordvectors import WordVectors

JOB_LABELS = ["layoff", "hiring", "ai_fear", "ai_positive", "policy", "neutral"]
IPO_LABELS = ["ipo_optimism", "ipo_pessimism", "valuation_hype", "layoff_fear", "neutral"]

# Lexicons of the rule-based stand-in (our own word lists; lower-case substrings).
AI_TERMS = ["artificial intelligence", "automation", "automated", "machine learning", "robot",
            "chatbot", "generative", "algorithm"]
AI_WORDS = ["ai", "a.i", "llm", "llms", "gpt"]
JOB_LOSS_TERMS = ["layoff", "laid off", "lays off", "job cuts", "to cut", "cuts ", "cut ",
                  "roles gone", "jobs lost", "job losses", "eliminat", "redundan", "furlough",
                  "downsiz", "slash", "unemploy", "jobless", "fired", "firing"]
DISPLACEMENT_TERMS = ["replace", "replacing", "vanish", "obsolete", "displac", "take over",
                      "wipe out", "threat", "fear", "taking jobs", "steal"]
HIRING_TERMS = ["hiring", "hires", "to hire", "adding", "adds ", "new jobs", "recruit",
                "expands", "expansion", "positions", "openings", "record quarter", "jobs boom",
                "claims fall"]
POSITIVE_AI_TERMS = ["creates", "creating", "boost", "productivity", "opportunit", "new roles",
                     "upskill", "augment", "helps"]
POLICY_TERMS = ["regulat", "policy", "law", "bill ", "congress", "senate", "government",
                "minimum wage", "rate decision", "interest rate", "fed ", "federal reserve",
                "propose", "limits", "tax", "stimulus", "benefits"]
VALUATION_TERMS = ["valuation", "valued at", "billion", "funding round", "raises", "raised",
                   "tender offer", "secondary", "investor", "invest", "share sale"]
PESSIMISM_TERMS = ["delay", "postpone", "shelve", "doubt", "slump", "bubble", "overvalued",
                   "cancel", "concern", "risk", "falls", "plunge", "scrap"]
OPTIMISM_TERMS = ["ipo", "listing", "go public", "goes public", "debut", "files", "filing",
                  "soar", "surge", "record", "rally", "oversubscribed"]
IPO_FLAG_TERMS = ["valuation", "valued at", "funding", "investment", "invest", "tender offer",
                  "secondary sale", "secondary share", "share sale", "initial public offering",
                  "go public", "goes public", "listing"]


def _any(text: Column, terms: Sequence[str]) -> Column:
    return contains_any(text, terms)


def mentions_ai(text: Column) -> Column:
    cond = _any(text, AI_TERMS)
    for w in AI_WORDS:
        cond = cond | contains_word(text, w.replace(".", r"\."))
    return cond


class RuleBackend:
    """Deterministic stand-in for text models, evaluated inside the JVM."""

    name = "rules"

    def __init__(self, dim: int = 256):
        self.dim = dim

    def fitted(self, purpose: str, texts: DataFrame, folder: str, text: str = "full_text") -> RuleBackend:
        """This backend, ready for ``purpose`` ("jobs", "listings" or "vectors"); rules have nothing to learn."""
        return self

    # labels and flags -----------------------------------------------------
    def job_category(self, text: Column) -> Column:
        ai, loss = mentions_ai(text), _any(text, JOB_LOSS_TERMS)
        fear, gain = _any(text, DISPLACEMENT_TERMS), _any(text, HIRING_TERMS)
        return (F.when(ai & (loss | fear), F.lit("ai_fear"))
                 .when(ai & (gain | _any(text, POSITIVE_AI_TERMS)), F.lit("ai_positive"))
                 .when(loss, F.lit("layoff"))
                 .when(gain, F.lit("hiring"))
                 .when(_any(text, POLICY_TERMS), F.lit("policy"))
                 .otherwise(F.lit("neutral")))

    def ai_causal(self, text: Column) -> Column:
        return mentions_ai(text) & (_any(text, JOB_LOSS_TERMS) | _any(text, DISPLACEMENT_TERMS))

    def ipo_category(self, text: Column) -> Column:
        return (F.when(_any(text, JOB_LOSS_TERMS), F.lit("layoff_fear"))
                 .when(_any(text, PESSIMISM_TERMS), F.lit("ipo_pessimism"))
                 .when(_any(text, VALUATION_TERMS), F.lit("valuation_hype"))
                 .when(_any(text, OPTIMISM_TERMS), F.lit("ipo_optimism"))
                 .otherwise(F.lit("neutral")))

    def ipo_flag(self, text: Column) -> Column:
        return _any(text, IPO_FLAG_TERMS) | contains_word(text, "ipo") | contains_word(text, "ipos")

    def label_jobs(self, df: DataFrame, text: str = "full_text") -> DataFrame:
        return (df.withColumn("category", self.job_category(F.col(text)))
                  .withColumn("ai_causal_flag", self.ai_causal(F.col(text))))

    def label_ipo(self, df: DataFrame, text: str = "full_text") -> DataFrame:
        return (df.withColumn("category", self.ipo_category(F.col(text)))
                  .withColumn("ipo_flag", self.ipo_flag(F.col(text))))

    # embeddings -----------------------------------------------------------
    def embed(self, df: DataFrame, text: str = "full_text", out: str = "embedding") -> DataFrame:
        """Hashed unigram and bigram counts, L2-normalised, as ARRAY<FLOAT> of length ``dim``.

        Spark ML transformers run per row in the JVM with no shuffle; an empty
        text gives the zero vector.
        """
        staged = df.withColumn("_tok", tokens(F.col(text)))
        staged = NGram(n=2, inputCol="_tok", outputCol="_bi").transform(staged)
        staged = staged.withColumn("_terms", F.concat("_tok", "_bi"))
        staged = HashingTF(numFeatures=self.dim, inputCol="_terms", outputCol="_tf").transform(staged)
        staged = Normalizer(p=2.0, inputCol="_tf", outputCol="_vec").transform(staged)
        return (staged.withColumn(out, vector_to_array("_vec", "float32"))
                      .drop("_tok", "_bi", "_terms", "_tf", "_vec"))

    # generation -------------------------------------------------------------
    def narrate(self, df: DataFrame, prompt: str, out: str, sentences: Callable[[], Column]) -> DataFrame:
        return df.withColumn(out, sentences())


def _iter_udf(fn: Callable[[pd.Series], pd.Series], return_type):
    @F.pandas_udf(return_type)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield fn(batch)
    return run


class PandasBackend(RuleBackend):
    """A user's models as batch functions over pandas Series, run through Arrow.

    Any function left out falls back to the rule-based stand-in. Labels are
    computed once per distinct text, so identical texts get identical labels
    within a run and repeated (syndicated) texts cost one call. ``name`` tells this
    set of models from others: labels, vectors and search indexes are kept under it.
    """

    def __init__(self, name: str, job_category=None, ai_causal=None, ipo_category=None, ipo_flag=None,
                 embed=None, generate=None, summarize=None, dim: int = 256, chunk: int = 200):
        super().__init__(dim)
        self.name = name
        self.fns = {"job_category": job_category, "ai_causal": ai_causal,
                    "ipo_category": ipo_category, "ipo_flag": ipo_flag, "embed": embed,
                    "generate": generate}
        self.summarize_fn, self.chunk = summarize, chunk

    def _per_text(self, df: DataFrame, text: str, cols: dict[str, Column]) -> DataFrame:
        texts = df.select(F.col(text).alias("_text")).filter(F.col("_text").isNotNull()).distinct()
        labelled = texts.select("_text", *[c.alias(n) for n, c in cols.items()])
        return df.join(labelled, df[text].eqNullSafe(labelled["_text"]), "left").drop("_text")

    def label_jobs(self, df: DataFrame, text: str = "full_text") -> DataFrame:
        if not (self.fns["job_category"] or self.fns["ai_causal"]):
            return super().label_jobs(df, text)
        t = F.col("_text")
        cat = (_iter_udf(self.fns["job_category"], T.StringType())(t)
               if self.fns["job_category"] else self.job_category(t))
        flag = (_iter_udf(self.fns["ai_causal"], T.BooleanType())(t)
                if self.fns["ai_causal"] else self.ai_causal(t))
        out = self._per_text(df, text, {"category": cat, "ai_causal_flag": flag})
        return (out.withColumn("category", F.coalesce("category", F.lit("neutral")))
                   .withColumn("ai_causal_flag", F.coalesce("ai_causal_flag", F.lit(False))))

    def label_ipo(self, df: DataFrame, text: str = "full_text") -> DataFrame:
        if not (self.fns["ipo_category"] or self.fns["ipo_flag"]):
            return super().label_ipo(df, text)
        t = F.col("_text")
        cat = (_iter_udf(self.fns["ipo_category"], T.StringType())(t)
               if self.fns["ipo_category"] else self.ipo_category(t))
        flag = (_iter_udf(self.fns["ipo_flag"], T.BooleanType())(t)
                if self.fns["ipo_flag"] else self.ipo_flag(t))
        out = self._per_text(df, text, {"category": cat, "ipo_flag": flag})
        return (out.withColumn("category", F.coalesce("category", F.lit("neutral")))
                   .withColumn("ipo_flag", F.coalesce("ipo_flag", F.lit(False))))

    def embed(self, df: DataFrame, text: str = "full_text", out: str = "embedding") -> DataFrame:
        if not self.fns["embed"]:
            return super().embed(df, text, out)
        vec = _iter_udf(self.fns["embed"], T.ArrayType(T.FloatType()))(F.col("_text"))
        return self._per_text(df, text, {out: vec})

    def narrate(self, df: DataFrame, prompt: str, out: str, sentences: Callable[[], Column]) -> DataFrame:
        if not self.fns["generate"]:
            return super().narrate(df, prompt, out, sentences)
        return df.withColumn(out, _iter_udf(self.fns["generate"], T.StringType())(F.col(prompt)))


# Words of headlines about work. A headline with none of them is about something else.
WORK_TERMS = ["job", "work", "hir", "staff", "employ", "role", "layoff", "lays off", "laid off", "labor", "labour", "career",
              "recruit", "position", "unemploy", "redundan", "offices"]


def _listed(*lists: Sequence[str]) -> tuple[str, ...]:
    """A pattern for each list, which occurs where a term of it does."""
    edge = r"[^\p{L}\p{Nd}_]"
    return tuple(one_of(terms) + (rf"|(?:^|{edge})(?:{'|'.join(AI_WORDS)})(?:$|{edge})" if terms is AI_TERMS else "")
                 for terms in lists)


JOB_RULES = [
    Rule(("ai_fear",), _listed(AI_TERMS, JOB_LOSS_TERMS + DISPLACEMENT_TERMS)),
    Rule(("ai_positive",), _listed(AI_TERMS, HIRING_TERMS + POSITIVE_AI_TERMS)),
    Rule(("layoff",), _listed(JOB_LOSS_TERMS)),
    Rule(("hiring",), _listed(HIRING_TERMS)),
    Rule(("policy",), _listed(POLICY_TERMS)),
    Rule(("neutral",), _listed(WORK_TERMS), occur=False),
    Rule(("layoff", "hiring", "policy", "neutral"), _listed(AI_TERMS), occur=False),
]
IPO_RULES = [
    Rule(("layoff_fear",), _listed(JOB_LOSS_TERMS)),
    Rule(("ipo_pessimism",), _listed(PESSIMISM_TERMS)),
    Rule(("valuation_hype",), _listed(VALUATION_TERMS)),
    Rule(("ipo_optimism",), _listed(OPTIMISM_TERMS)),
]


class LearnedBackend(RuleBackend):
    """Labels and vectors learned from the texts, with the word lists as a start.

    ``fitted`` learns once per folder and reads the kept model afterwards, so that texts
    that arrive later are judged alike.
    """

    name = "learned"

    def __init__(self, dim: int = 96):
        super().__init__(dim)
        self.models: dict[str, VotedLabels | WordVectors] = {}
        self._known: dict[str, VotedLabels | WordVectors] = {}

    def fitted(self, purpose: str, texts: DataFrame, folder: str, text: str = "full_text") -> LearnedBackend:
        """A copy that can do ``purpose``, learned from ``texts`` unless ``folder`` holds its model."""
        ready = copy.copy(self)
        if folder not in self._known:
            self._known[folder] = self._model(purpose, texts, folder, text)
        ready.models = {**self.models, purpose: self._known[folder]}
        return ready

    def _model(self, purpose: str, texts: DataFrame, folder: str, text: str) -> VotedLabels | WordVectors:
        spark = texts.sparkSession
        if purpose == "vectors":
            kept = first_readable(spark, folder, lambda path: WordVectors.load(spark, path))
            if kept is None:
                path = f"{folder}/{uuid.uuid4().hex}"
                kept = WordVectors.learn(texts, text, self.dim, path)
                kept.save(spark, path)
            return kept
        labels, rules, terms = LABELLING[purpose]
        kept = first_readable(spark, folder, lambda path: VotedLabels.load(spark, path, rules, terms))
        if kept is None:
            kept = VotedLabels.learn(texts, text, labels, rules, terms)
            kept.save(spark, f"{folder}/{uuid.uuid4().hex}")
        return kept

    def label_jobs(self, df: DataFrame, text: str = "full_text") -> DataFrame:
        judged = df.withColumn("_judged", self.models["jobs"].judged(F.col(text)))
        # The first rule finds AI beside lost jobs, whatever else the headline is about.
        causal = (F.col("_judged.votes").bitwiseAND(1) == 1) | (F.col("category") == "ai_fear")
        return judged.withColumn("category", F.col("_judged.label")).withColumn("ai_causal_flag", causal).drop("_judged")

    def label_ipo(self, df: DataFrame, text: str = "full_text") -> DataFrame:
        return self.models["listings"].apply(df, text, "category").withColumn("ipo_flag", self.ipo_flag(F.col(text)))

    def embed(self, df: DataFrame, text: str = "full_text", out: str = "embedding") -> DataFrame:
        return self.models["vectors"].embed(df, text, out)


LABELLING = {
    "jobs": (JOB_LABELS, JOB_RULES, [*AI_TERMS, *JOB_LOSS_TERMS, *DISPLACEMENT_TERMS, *HIRING_TERMS, *POSITIVE_AI_TERMS, *POLICY_TERMS]),
    "listings": (IPO_LABELS, IPO_RULES, [*JOB_LOSS_TERMS, *PESSIMISM_TERMS, *VALUATION_TERMS, *OPTIMISM_TERMS]),
}

DEFAULT_BACKEND = LearnedBackend()


def tree_summarize(df: DataFrame, group: str, key: str, text: str,
                   summarize: Callable[[list[str]], str], chunk: int = 200,
                   out: str = "summary") -> DataFrame:
    """One model-written summary per group over all its texts, in bounded chunks.

    Each group's texts are spread by a hash of their unique ``key`` (so repeated
    texts do not pile up) over ``ceil(2 * n / chunk)`` chunks
    (about ``chunk / 2`` texts each; the count per group is a partial
    aggregate, so no group is sorted or gathered whole). Every chunk is
    summarised by ``summarize`` (a list of texts in, one text out) through
    ``applyInPandas``; the summaries are reduced the same way, level by level,
    until one per group remains. Each level is checkpointed to cut lineage.
    """
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(df.sparkSession)
    level = (df.select(group, F.col(key).cast("string").alias("_id"), F.col(text).alias("_text"))
               .filter(F.col("_text").isNotNull()))
    gtype = df.schema[group].dataType.simpleString()
    schema = f"{group} {gtype}, _chunk long, _text string"

    def reduce_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(pdf["_text"].tolist())
        return pd.DataFrame({group: [pdf[group].iloc[0]], "_chunk": [int(pdf["_chunk"].iloc[0])],
                             "_text": [summarize(texts)]})

    reduced_once = False
    while True:
        sizes = level.groupBy(group).agg(F.count(F.lit(1)).alias("_c"))
        if reduced_once and sizes.filter(F.col("_c") > 1).limit(1).count() == 0:
            return level.select(group, F.col("_text").alias(out))
        reduced_once = True
        parts = F.greatest(F.ceil(F.col("_c") * 2.0 / chunk), F.lit(1)).cast("long")
        chunked = (level.join(sizes.withColumn("_parts", parts), group)
                        .withColumn("_chunk", F.pmod(F.xxhash64("_id"), F.col("_parts")))
                        .drop("_c", "_parts", "_id"))
        level = (chunked.groupBy(group, "_chunk").applyInPandas(reduce_chunk, schema)
                        .select(group, F.col("_chunk").cast("string").alias("_id"), "_text")
                        .checkpoint())
