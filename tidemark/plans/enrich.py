"""Model-backed marts: labelled and embedded headlines, theme summaries and digests.

Labels, flags, embeddings and narratives come from a text backend (the
rule-based stand-in by default). Labelled and embedded tables are incremental:
each run enriches only articles absent from the stored table and appends them
under the store derived from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.ml.classification import NaiveBayesModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables, path_exists
from ..functions.formats import fixed
from ..functions.text import tokens
from ..functions.times import month_of, wall_clock
from ..operators.aggregates import crosstab_counts, ordered_pairs, share_pct
from ..operators.incremental import first_readable, incremental_enrich
from ..operators.learning import fit_classifier, with_features, without_terms
from ..operators.textmodels import DEFAULT_BACKEND, IPO_LABELS, tree_summarize
from ..operators.timeseries import detect_spikes
from ..session import ensure_checkpoint_dir, store_for
from . import marts
from . import staged as st
from .dashboard import listing_headlines
from .news import FEAR_TERMS, fear_spikes_of, source_group, stand_in_labels

CLASSIFIED_COLUMNS = ["article_id", "source_name", "published_at", "full_text", "category",
                      "ai_causal_flag"]
IPO_COLUMNS = ["article_id", "source_name", "published_at", "full_text", "target_company",
               "category", "ipo_flag"]
EMBEDDED_COLUMNS = ["article_id", "full_text", "published_at", "category", "source_name",
                    "ai_causal_flag", "embedding"]


def backend_store(spark: SparkSession, root: str, name: str, tables: Tables | None = None,
           backend=DEFAULT_BACKEND) -> str:
    """Folder of an incremental table; each backend has its own, so models never share rows."""
    base = tables.store if tables is not None and tables.store else store_for(spark, root)
    return f"{base}/{name}" if backend is DEFAULT_BACKEND else f"{base}/{name}-{backend.name}"


def _fitted(purpose: str, texts: DataFrame, spark: SparkSession, root: str, tables: Tables | None, backend):
    return backend.fitted(purpose, texts, backend_store(spark, root, f"models/{purpose}", tables, backend))


def job_backend(spark: SparkSession, root: str, staged: DataFrame, backend=DEFAULT_BACKEND, tables: Tables | None = None):
    """The backend that labels headlines, learned from ``staged`` ones unless the store has its model."""
    return _fitted("jobs", staged, spark, root, tables, backend)


def vector_backend(spark: SparkSession, root: str, classified: DataFrame, backend=DEFAULT_BACKEND, tables: Tables | None = None):
    """The backend that embeds headlines and searches over them alike."""
    return _fitted("vectors", classified, spark, root, tables, backend)


def worked_out(months: DataFrame) -> DataFrame:
    """A table with a row per month, worked out at once: inside ``shared_texts`` it reads the headlines found there."""
    ensure_checkpoint_dir(months.sparkSession)
    return months.checkpoint()


def classified_of(spark: SparkSession, root: str, backend=DEFAULT_BACKEND,
                  tables: Tables | None = None) -> DataFrame:
    with st.shared_texts(tables or Tables(spark, root)) as staged:
        return incremental_enrich(
            spark, staged, backend_store(spark, root, "classified_headlines", tables, backend), ["article_id"],
            lambda df: job_backend(spark, root, staged, backend, tables).label_jobs(df).select(*CLASSIFIED_COLUMNS))


def classify_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Job-news category and AI-blame flag for every staged headline, labelling only new ones."""
    return classified_of(spark, root)


def ipo_classified_of(spark: SparkSession, root: str, backend=DEFAULT_BACKEND,
                      tables: Tables | None = None) -> DataFrame:
    tagged = listing_headlines(st.staged_texts_of(tables or Tables(spark, root))).select(
        "article_id", "source_name", "published_at", "full_text", "target_company")
    # These few are kept rather than all headlines, which would be searched for them to learn and again to label.
    with st.kept(tagged):
        return incremental_enrich(
            spark, tagged, backend_store(spark, root, "ipo_classified_headlines", tables, backend), ["article_id"],
            lambda df: _fitted("listings", tagged, spark, root, tables, backend).label_ipo(df).select(*IPO_COLUMNS))


def classify_ipo_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Company tag, listing-sentiment label and valuation flag for listing-related headlines."""
    return ipo_classified_of(spark, root)


def embedded_of(spark: SparkSession, root: str, backend=DEFAULT_BACKEND,
                tables: Tables | None = None, classified: DataFrame | None = None) -> DataFrame:
    if classified is None:
        classified = classified_of(spark, root, backend, tables)
    return incremental_enrich(
        spark, classified, backend_store(spark, root, "headline_embeddings", tables, backend), ["article_id"],
        lambda df: vector_backend(spark, root, classified, backend, tables).embed(df).select(*EMBEDDED_COLUMNS))


def embed_headlines(spark: SparkSession, root: str) -> DataFrame:
    """A fixed-length embedding for every classified headline, computing only new ones."""
    return embedded_of(spark, root)


def fear_index_of(classified: DataFrame) -> DataFrame:
    fear = F.col("category").isin("layoff", "ai_fear")
    counts = (classified.groupBy(month_of(F.col("published_at")).alias("month"),
                                 source_group(F.col("source_name")).alias("source_group"))
                        .agg(F.count(F.lit(1)).alias("headline_count"),
                             F.count_if(fear).alias("fear_headline_count"),
                             F.count_if("ai_causal_flag").alias("ai_causal_count")))
    return counts.select("month", "source_group", "headline_count", "fear_headline_count",
                         share_pct(F.col("fear_headline_count"), F.col("headline_count"))
                         .alias("fear_share_pct"), "ai_causal_count",
                         share_pct(F.col("ai_causal_count"), F.col("headline_count"))
                         .alias("ai_causal_share_pct"))


def fear_index_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fear and AI-blame shares by source group, with the counts behind them."""
    return fear_index_of(classified_of(spark, root))


# ------------------------------------------------------------------ summaries

# Words too common to name a theme (our own list).
STOPWORDS = ["the", "and", "for", "with", "from", "that", "this", "into", "over", "after",
             "amid", "says", "said", "will", "than", "more", "about", "their", "they", "have",
             "has", "are", "was", "were", "its", "new", "as", "at", "to", "of", "in", "on", "by",
             "an", "a", "is", "be", "or", "it", "up", "out", "der", "die", "das", "und", "los",
             "las", "para", "con", "una", "del", "que"]
JOB_STANCES = {"layoff": "job cuts, displacement where AI is blamed",
               "ai_fear": "suggests AI is causing displacement",
               "ai_positive": "suggests AI is creating opportunity",
               "hiring": "hiring, suggests opportunity",
               "policy": "policy, unrelated to employment effects of AI",
               "neutral": "unrelated to employment"}
IPO_STANCES = {"ipo_optimism": "optimism about listings", "ipo_pessimism": "pessimism about listings",
               "valuation_hype": "valuation and funding-round talk",
               "layoff_fear": "fear of layoffs", "neutral": "no clear listing sentiment"}


def _stance(label: Column, stances: dict[str, str]) -> Column:
    out = None
    for k, v in stances.items():
        out = F.when(label == k, F.lit(v)) if out is None else out.when(label == k, F.lit(v))
    return out.otherwise(F.lit("other"))


def theme_summaries(labelled: DataFrame, label: str, flag: str, stances: dict[str, str],
                    flag_words: str, max_themes: int = 5, max_terms: int = 5) -> DataFrame:
    """One summary per month over all its texts: top labels with counts and stance, top terms.

    Every text of a month feeds the label and term counts (partial
    aggregates), and only the few top entries per month are gathered, so no
    month is ever collected whole.
    """
    month = month_of(F.col("published_at")).alias("month")
    by_label = (labelled.groupBy(month, F.col(label).alias("_label"))
                        .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col(flag)).alias("_k")))
    lw = Window.partitionBy("month").orderBy(F.col("_n").desc(), F.col("_label").asc())
    themes = (by_label.withColumn("_r", F.row_number().over(lw)).filter(F.col("_r") <= max_themes)
                      .withColumn("_t", F.concat(F.col("_label"), F.lit(" ("), F.col("_n").cast("string"),
                                                 F.lit(" headlines, "), F.col("_k").cast("string"),
                                                 F.lit(f" {flag_words}: "),
                                                 _stance(F.col("_label"), stances), F.lit(")")))
                      .groupBy("month")
                      .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "_t"))),
                                                    lambda x: x["_t"]), "; ").alias("_themes")))
    words = (labelled.select(month, F.explode(tokens(F.col("full_text"))).alias("_w"))
                     .filter(~F.col("_w").isin(STOPWORDS)))
    tw = Window.partitionBy("month").orderBy(F.col("_c").desc(), F.col("_w").asc())
    terms = (words.groupBy("month", "_w").agg(F.count(F.lit(1)).alias("_c"))
                  .withColumn("_r", F.row_number().over(tw)).filter(F.col("_r") <= max_terms)
                  .groupBy("month")
                  .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_r", "_w"))),
                                                lambda x: x["_w"]), ", ").alias("_terms")))
    summary = F.concat(F.lit("Dominant themes: "), F.col("_themes"), F.lit(". Frequent terms: "),
                       F.coalesce(F.col("_terms"), F.lit("none")), F.lit("."))
    return themes.join(terms, "month", "left").select("month", summary.alias("summary"))


def _summaries(labelled: DataFrame, backend, label: str, flag: str, stances: dict[str, str],
               flag_words: str) -> DataFrame:
    """Rule-based theme summaries, or a user model's, reduced over bounded chunks."""
    fn = getattr(backend, "summarize_fn", None)
    if fn is None:
        return theme_summaries(labelled, label, flag, stances, flag_words)
    months = labelled.withColumn("month", month_of(F.col("published_at")))
    return tree_summarize(months, "month", "article_id", "full_text", fn, backend.chunk)


def sentiment_themes_of(classified: DataFrame, backend=DEFAULT_BACKEND) -> DataFrame:
    counts = (classified.groupBy(month_of(F.col("published_at")).alias("month"))
                        .agg(F.count(F.lit(1)).alias("headline_count"),
                             F.count_if("ai_causal_flag").alias("ai_causal_count")))
    summaries = _summaries(classified, backend, "category", "ai_causal_flag", JOB_STANCES,
                           "blaming AI")
    return counts.join(summaries, "month", "left").select(
        "month", F.col("summary").alias("theme_summary"), "headline_count", "ai_causal_count")


def sentiment_themes_monthly(spark: SparkSession, root: str) -> DataFrame:
    """One summary of the month's dominant job and AI themes, with headline and AI-blame counts."""
    return sentiment_themes_of(classified_of(spark, root))


def ipo_sentiment_of(ipo: DataFrame, backend=DEFAULT_BACKEND) -> DataFrame:
    counts = (ipo.groupBy(month_of(F.col("published_at")).alias("month"))
                 .agg(F.count(F.lit(1)).alias("ipo_headline_count"),
                      F.count_if("ipo_flag").alias("ipo_flag_count")))
    summaries = _summaries(ipo, backend, "category", "ipo_flag", IPO_STANCES,
                           "on valuations or listings")
    return counts.join(summaries, "month", "left").select(
        "month", F.col("summary").alias("ipo_theme_summary"), "ipo_headline_count", "ipo_flag_count")


def ipo_sentiment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """One summary per month of listing and valuation talk, with headline and flag counts."""
    return ipo_sentiment_of(ipo_classified_of(spark, root))


def ipo_company_category_counts(spark: SparkSession, root: str) -> DataFrame:
    """Watched company by listing-sentiment label, zero-filled."""
    return crosstab_counts(ipo_classified_of(spark, root), "target_company", "category", IPO_LABELS)


# -------------------------------------------------------------------- digests


def _na(x: Column, decimals: int, suffix: str = "") -> Column:
    return F.coalesce(F.concat(fixed(x, decimals), F.lit(suffix)), F.lit("N/A"))


def _month_name(month: Column) -> Column:
    return F.date_format(month, "MMMM yyyy")


def monthly_digest_of(spark: SparkSession, root: str, backend=DEFAULT_BACKEND,
                      tables: Tables | None = None, classified: DataFrame | None = None) -> DataFrame:
    given = tables or Tables(spark, root)
    with st.shared_texts(given):
        facts = worked_out(marts.digest_facts_of(given))
        if classified is None:
            classified = classified_of(spark, root, backend, tables)
    themes = sentiment_themes_of(classified, backend).select(
        "month", "theme_summary", "ai_causal_count")
    joined = facts.join(themes, "month", "left")
    n = F.coalesce(F.col("headline_count"), F.lit(0))
    k = F.coalesce(F.col("ai_causal_count"), F.lit(0))
    prompt = F.concat(
        F.lit("Write a three-sentence economic digest for "), F.date_format("month", "yyyy-MM"),
        F.lit(". Unemployment rate: "), _na(F.col("unemployment_rate"), 1, "%"),
        F.lit(". Nonfarm payrolls: "), _na(F.col("nonfarm_payroll_k"), 1, " thousand"),
        F.lit(". Total layoffs: "), _na(F.col("total_layoffs_k"), 1, " thousand"),
        F.lit(". Headlines: "), n.cast("string"), F.lit(". AI-causal headlines: "), k.cast("string"),
        F.lit(". Themes: "), F.coalesce(F.col("theme_summary"), F.lit("No headlines captured this month.")),
        F.lit(" Does the data support or contradict the fear that AI drives job displacement?"))
    share = F.when(n > 0, k * 100.0 / n)

    def sentences() -> Column:
        verdict = (F.when(n == 0, F.lit("With no headlines captured, the news gives no signal on "
                                        "whether AI drives displacement."))
                    .when(share >= 10.0, F.concat(F.lit("With "), fixed(share, 1),
                                                  F.lit("% of headlines blaming AI, the coverage leans "
                                                        "toward the fear that AI drives displacement, "
                                                        "which the official figures above can test.")))
                    .otherwise(F.concat(F.lit("With only "), fixed(share, 1),
                                        F.lit("% of headlines blaming AI, the data does not support "
                                              "the fear that AI drives displacement."))))
        return F.concat(
            F.lit("In "), _month_name(F.col("month")), F.lit(", unemployment was "),
            _na(F.col("unemployment_rate"), 1, "%"), F.lit(", payrolls stood at "),
            _na(F.col("nonfarm_payroll_k"), 1, " thousand"), F.lit(" and layoffs at "),
            _na(F.col("total_layoffs_k"), 1, " thousand"), F.lit(". "), n.cast("string"),
            F.lit(" headlines were captured, "), k.cast("string"),
            F.lit(" of them blaming AI for job losses. "), verdict)

    out = backend.narrate(joined.withColumn("_prompt", prompt), "_prompt", "narrative_digest",
                          sentences)
    return out.select("month", "unemployment_rate", "nonfarm_payroll_k", "total_layoffs_k",
                      "headline_count", "ai_causal_count", "narrative_digest")


def monthly_digest(spark: SparkSession, root: str) -> DataFrame:
    """A three-sentence digest per month from official figures and the month's news themes."""
    return monthly_digest_of(spark, root)


def integrated_digest_of(spark: SparkSession, root: str, backend=DEFAULT_BACKEND,
                         tables: Tables | None = None, ipo_classified: DataFrame | None = None
                         ) -> DataFrame:
    facts = marts.integrated_facts_of(tables or Tables(spark, root))
    if ipo_classified is None:
        ipo_classified = ipo_classified_of(spark, root, backend, tables)
    ipo = ipo_sentiment_of(ipo_classified, backend).select(
        "month", "ipo_theme_summary", "ipo_flag_count")
    joined = (facts.join(ipo, "month", "left")
                   .withColumn("ipo_flag_count", F.coalesce("ipo_flag_count", F.lit(0)).cast("long")))
    def pct(c: str) -> Column:
        return F.coalesce(F.concat(fixed(F.col(c) * 100.0, 0), F.lit("%")), F.lit("N/A"))

    news = F.when(F.col("ipo_headline_count") > 0,
                  F.concat(F.col("ipo_headline_count").cast("string"),
                           F.lit(" listing headlines. "),
                           F.coalesce(F.col("ipo_theme_summary"), F.lit("")))) \
        .otherwise(F.lit("No news on Anthropic, OpenAI, or SpaceX IPOs."))
    prompt = F.concat(
        F.lit("Write a three-sentence digest for "), F.date_format("month", "yyyy-MM"),
        F.lit(". Unemployment: "), _na(F.col("unemployment_rate"), 1, "%"),
        F.lit(". Payrolls: "), _na(F.col("nonfarm_payroll_k"), 1, " thousand"),
        F.lit(". Official layoffs: "), _na(F.col("bls_total_layoffs_k"), 1, " thousand"),
        F.lit(". Tracker layoffs: "), F.col("fyi_tech_layoffs").cast("string"),
        F.lit(". QQQ return: "), _na(F.col("qqq_return"), 1, "%"),
        F.lit(". MSFT return: "), _na(F.col("msft_return"), 1, "%"),
        F.lit(". Listing news: "), news,
        F.lit(" Recession odds: "), pct("recession_probability"),
        F.lit(". AI-jobs odds: "), pct("ai_jobs_market_probability"),
        F.lit(". How do stocks, listing news and market odds relate to actual layoffs?"))

    def sentences() -> Column:
        return F.concat(
            F.lit("In "), _month_name(F.col("month")), F.lit(", unemployment was "),
            _na(F.col("unemployment_rate"), 1, "%"), F.lit(" with official layoffs of "),
            _na(F.col("bls_total_layoffs_k"), 1, " thousand"), F.lit(" and "),
            F.col("fyi_tech_layoffs").cast("string"), F.lit(" tracker layoffs. "),
            F.lit("QQQ returned "), _na(F.col("qqq_return"), 1, "%"), F.lit(" and MSFT "),
            _na(F.col("msft_return"), 1, "%"), F.lit(", while "),
            F.col("ipo_headline_count").cast("string"),
            F.lit(" headlines discussed listings of the watched companies. "),
            F.lit("Prediction markets put recession odds at "), pct("recession_probability"),
            F.lit(" and AI-jobs odds at "), pct("ai_jobs_market_probability"),
            F.lit(", to be read against the layoff figures above."))

    out = backend.narrate(joined.withColumn("_prompt", prompt), "_prompt", "ipo_market_digest",
                          sentences)
    return out.select("month", "unemployment_rate", "nonfarm_payroll_k", "bls_total_layoffs_k",
                      "bls_total_layoffs", "fyi_tech_layoffs", "qqq_close", "qqq_return",
                      "msft_close", "msft_return", "googl_close", "googl_return",
                      "ipo_theme_summary", "ipo_headline_count", "ipo_flag_count",
                      "recession_probability", "unemployment_market_probability",
                      "ai_jobs_market_probability", "ipo_market_probability", "ipo_market_digest")


def integrated_digest(spark: SparkSession, root: str) -> DataFrame:
    """A three-sentence digest per month joining economy, layoffs, stocks, listing news and odds."""
    return integrated_digest_of(spark, root)


def digest_lookup(spark: SparkSession, root: str, month=None) -> DataFrame:
    """Both digests and key figures for one month (by default the newest digest month)."""
    facts = marts.integrated_facts_of(Tables(spark, root))
    chosen = F.lit(month).cast("date") if month is not None else \
        marts.econ_spine_of(Tables(spark, root)).agg(F.max("month")).scalar()
    picked = facts.filter(F.col("month") == chosen).select(
        "month", "unemployment_rate", "bls_total_layoffs", "fyi_tech_layoffs", "qqq_return",
        "recession_probability")
    with st.shared_texts(Tables(spark, root)):
        standard = monthly_digest_of(spark, root).select("month", "narrative_digest")
        integrated = integrated_digest_of(spark, root).select("month", "ipo_market_digest")
    return picked.join(standard, "month", "left").join(integrated, "month", "left")


# --------------------------------------------------------------- learned fear

LEARN_UNTIL = "2025-01-01"


def learned_fear_of(staged: DataFrame, folder: str) -> DataFrame:
    """How likely each headline reads as fear by the words that no fear phrase covers.

    The model learns from headlines published before LEARN_UNTIL and is kept in ``folder``
    for later ones, beside the measured share of held-out pairs it puts in the right order.
    """
    spark = staged.sparkSession
    read = stand_in_labels(staged).select(
        "article_id", F.col("is_fear").alias("stand_in_fear"), (F.col("published_at") >= wall_clock(LEARN_UNTIL)).alias("held_out"),
        without_terms(F.col("full_text"), FEAR_TERMS).alias("rest"))
    model = first_readable(spark, folder, lambda path: NaiveBayesModel.load(f"{path}/model")
                           if path_exists(spark, f"{path}/report/_SUCCESS") else None)
    fresh = model is None
    if fresh:
        # Texts are counted first, so that no word vectors are shuffled, and kept for the passes of learning.
        known = read.where("not held_out").groupBy("rest", "stand_in_fear").agg(
            F.count(F.lit(1)).cast("double").alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
        model = fit_classifier(with_features(known.withColumn("label", F.col("stand_in_fear").cast("double")), "rest"), 2)
        known.unpersist()
    fear = F.get(vector_to_array("probability"), F.lit(1))
    scored = model.transform(with_features(read, "rest")).select("article_id", "stand_in_fear", "held_out", fear.alias("fear_probability"))
    if fresh:
        path = f"{folder}/{uuid.uuid4().hex}"
        model.write().save(f"{path}/model")
        ordered_pairs(scored.where("held_out"), "fear_probability", "stand_in_fear").write.parquet(f"{path}/report")
    return scored


def learned_fear_labels(spark: SparkSession, root: str) -> DataFrame:
    """Fear in headlines that use none of the listed words, by a model learned from the earlier ones."""
    return learned_fear_of(st.staged_texts_of(Tables(spark, root)), f"{store_for(spark, root)}/models/fear")


# --------------------------------------------------------------- spike months


def spike_month_themes(spark: SparkSession, root: str) -> DataFrame:
    """What each fear-spike month was about: its figures beside the month's theme summary, newest first."""
    tables = Tables(spark, root)
    with st.shared_texts(tables):
        spikes = worked_out(fear_spikes_of(tables).filter("is_spike").select("month", "fear_share_pct", "spike_baseline"))
        classified = classified_of(spark, root)
    # Other months' words would be counted in vain.
    asked = classified.join(F.broadcast(spikes.select("month")), month_of(F.col("published_at")) == F.col("month"), "left_semi")
    themes = sentiment_themes_of(asked).select("month", F.substring("theme_summary", 1, 500).alias("theme_summary"))
    return spikes.join(themes, "month", "left").orderBy(F.col("month").desc())


def ipo_spike_months_of(ipo: DataFrame, market_sentiment: DataFrame) -> DataFrame:
    """Months whose listing-headline count exceeds its trailing baseline, with that month's market odds.

    Calendar months without any listing headline count 0 and feed the baseline.
    """
    counts = ipo.groupBy(month_of(F.col("published_at")).alias("month")).agg(F.count("*").alias("n"))
    months = counts.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null").select(
        F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    filled = months.join(counts, "month", "left").select(
        "month", F.coalesce("n", F.lit(0)).cast("long").alias("ipo_headline_count"))
    spikes = detect_spikes(filled, "ipo_headline_count", "ipo_headline_count", min_count=0).filter("is_spike")
    odds = market_sentiment.groupBy("month").agg(*[
        F.max(F.when(F.col("market_category") == c, F.col("avg_probability"))).alias(c)
        for c in ("openai_ipo", "anthropic_ipo", "spacex_ipo")])
    return spikes.drop("is_spike").join(odds, "month", "left")


def ipo_spike_months(spark: SparkSession, root: str) -> DataFrame:
    """Months in which talk of listings jumped, with the odds of the watched companies going public."""
    return ipo_spike_months_of(classify_ipo_headlines(spark, root), marts.market_sentiment_monthly(spark, root))
