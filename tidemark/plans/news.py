"""Headline fear signals: stand-in labels, monthly shares, spikes, and their relation to layoffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import contains_any, contains_word, tokens
from ..functions.times import month_of
from ..operators.aggregates import pearson, share_pct, weighted_share_rollup
from ..operators.significance import circular_shift_test
from ..operators.timeseries import detect_spikes, trend_segments
from . import marts
from . import staged as st
from .sqltext import with_views

# Rule-based stand-in labels for when no text model has run: substrings that read
# as job-loss fear, and the terms that tie that fear to artificial intelligence.
FEAR_TERMS = ["layoff", "lays off", "laid off", "cut", "replace", "vanish"]
AI_TERMS = ["automation", "artificial intelligence"]
AI_WORD = "ai"
MIN_HEADLINES = 20


def source_group(source_name: Column) -> Column:
    """'tech_community' for the forum feed, else 'mainstream_press' (NULL source included)."""
    return F.when(source_name == "Hacker News", F.lit("tech_community")) \
        .otherwise(F.lit("mainstream_press"))


def stand_in_labels(df: DataFrame, text: str = "full_text") -> DataFrame:
    fear = contains_any(text, FEAR_TERMS)
    ai = fear & (contains_any(text, AI_TERMS) | contains_word(text, AI_WORD))
    return df.withColumn("is_fear", fear).withColumn("is_ai_causal", ai)


def group_counts(labelled: DataFrame) -> DataFrame:
    """Headline, fear and AI-blame counts per month and source group."""
    return (labelled.groupBy(month_of(F.col("published_at")).alias("month"),
                             source_group(F.col("source_name")).alias("source_group"))
                    .agg(F.count(F.lit(1)).alias("headline_count"),
                         F.count_if("is_fear").alias("fear_headline_count"),
                         F.count_if("is_ai_causal").alias("ai_causal_count")))


def overall_fear_share_of(t: Tables) -> DataFrame:
    counts = group_counts(stand_in_labels(st.staged_texts_of(t)))
    out = weighted_share_rollup(counts, ["month"], ["fear_headline_count", "ai_causal_count"],
                                "headline_count", {"fear_share_pct": "fear_headline_count",
                                                   "ai_causal_share_pct": "ai_causal_count"})
    return out.select("month", "headline_count", "fear_headline_count", "ai_causal_count",
                      "fear_share_pct", "ai_causal_share_pct")


def overall_fear_share(spark: SparkSession, root: str) -> DataFrame:
    """Monthly fear and AI-blame shares of all headlines, from per-group counts."""
    return overall_fear_share_of(Tables(spark, root))


_AI_REGEX = r"(^|[^\p{L}\p{Nd}])ai($|[^\p{L}\p{Nd}])"
_FEAR_SQL = " OR ".join(f"contains(lower(full_text), '{t}')" for t in FEAR_TERMS)
_AI_SQL = (" OR ".join(f"contains(lower(full_text), '{t}')" for t in AI_TERMS)
           + f" OR regexp_matches(lower(full_text), '{_AI_REGEX}')")
GROUP_COUNTS_VIEW_SQL = with_views({
    "s": st.STAGED_HEADLINES_VIEW_SQL,
    "l": f"""SELECT *, CAST(date_trunc('month', published_at) AS DATE) AS month,
               CASE WHEN source_name = 'Hacker News' THEN 'tech_community'
                    ELSE 'mainstream_press' END AS source_group,
               coalesce({_FEAR_SQL}, false) AS is_fear FROM s""",
    "l2": f"SELECT *, is_fear AND coalesce({_AI_SQL}, false) AS is_ai FROM l",
}, """SELECT month, source_group, count(*) AS headline_count,
          count_if(is_fear) AS fear_headline_count, count_if(is_ai) AS ai_causal_count
   FROM l2 GROUP BY 1, 2""")
OVERALL_VIEW_SQL = with_views({"g": GROUP_COUNTS_VIEW_SQL}, """
SELECT month, headline_count, fear_headline_count, ai_causal_count,
       fear_headline_count * 100.0 / headline_count AS fear_share_pct,
       ai_causal_count * 100.0 / headline_count AS ai_causal_share_pct
FROM (SELECT month, CAST(sum(headline_count) AS BIGINT) AS headline_count,
             CAST(sum(fear_headline_count) AS BIGINT) AS fear_headline_count,
             CAST(sum(ai_causal_count) AS BIGINT) AS ai_causal_count FROM g GROUP BY month)
""")
OVERALL_FEAR_SHARE_SQL = OVERALL_VIEW_SQL


def fear_spikes_of(t: Tables) -> DataFrame:
    spikes = detect_spikes(overall_fear_share_of(t), "fear_share_pct", "headline_count",
                           min_count=MIN_HEADLINES)
    return spikes.select("month", "headline_count", "fear_share_pct", "spike_baseline",
                         "spike_sd", "is_spike")


def fear_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Months whose fear share jumps two deviations above its trailing six-month baseline."""
    return fear_spikes_of(Tables(spark, root))


SPIKES_VIEW_SQL = with_views({"o": OVERALL_VIEW_SQL}, """
SELECT month, headline_count, fear_share_pct, spike_baseline, spike_sd,
       coalesce(fear_share_pct > spike_baseline + 2 * spike_sd AND headline_count >= 20, false)
         AS is_spike
FROM (SELECT *, CASE WHEN count(fear_share_pct) OVER w >= 4 THEN avg(fear_share_pct) OVER w END
                  AS spike_baseline,
             CASE WHEN count(fear_share_pct) OVER w >= 4 THEN stddev_samp(fear_share_pct) OVER w END
                  AS spike_sd
      FROM o WINDOW w AS (ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
""")
FEAR_SPIKES_SQL = SPIKES_VIEW_SQL


def fear_layoff_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of the monthly fear share with official and tracker layoffs."""
    t = Tables(spark, root)
    months = (overall_fear_share_of(t).filter(F.col("headline_count") >= MIN_HEADLINES)
              .join(marts.integrated_facts_of(t), "month", "inner"))
    return months.agg(pearson(F.col("fear_share_pct"), F.col("bls_total_layoffs")).alias("corr_fear_bls"),
                      pearson(F.col("fear_share_pct"), F.col("fyi_tech_layoffs").cast("double"))
                      .alias("corr_fear_fyi"),
                      F.count(F.lit(1)).alias("month_count"))


def _pearson_sql(y: str, x: str) -> str:
    return (f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) > 0 AND "
            f"regr_syy({y}, {x}) > 0 THEN regr_sxy({y}, {x}) / "
            f"sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END")


FEAR_LAYOFF_CORRELATION_SQL = with_views({
    "o": OVERALL_VIEW_SQL, "i": marts.INTEGRATED_FACTS_VIEW_SQL,
    "j": "SELECT * FROM o JOIN i USING (month) WHERE headline_count >= 20",
}, f"""SELECT {_pearson_sql('bls_total_layoffs', 'fear_share_pct')} AS corr_fear_bls,
          {_pearson_sql('CAST(fyi_tech_layoffs AS DOUBLE)', 'fear_share_pct')} AS corr_fear_fyi,
          count(*) AS month_count FROM j""")


def layoff_series_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation between official and tracker layoffs, month by month."""
    facts = marts.integrated_facts_of(Tables(spark, root))
    return facts.agg(pearson(F.col("fyi_tech_layoffs").cast("double"),
                             F.col("bls_total_layoffs")).alias("correlation"),
                     F.count(F.lit(1)).alias("month_count"))


LAYOFF_SERIES_CORRELATION_SQL = with_views({"i": marts.INTEGRATED_FACTS_VIEW_SQL}, f"""
SELECT {_pearson_sql('bls_total_layoffs', 'CAST(fyi_tech_layoffs AS DOUBLE)')} AS correlation,
       count(*) AS month_count FROM i""")


def yearly_picture(spark: SparkSession, root: str) -> DataFrame:
    """Per year: headline volume, count-weighted shares, tracker layoffs and unemployment."""
    t = Tables(spark, root)
    months = overall_fear_share_of(t).join(marts.integrated_facts_of(t), "month", "inner")
    headlines = F.sum("headline_count")
    return (months.groupBy(F.year("month").alias("year"))
                  .agg(headlines.alias("headlines"),
                       F.bround(F.sum("fear_headline_count") * F.lit(100.0) / headlines, 1)
                       .alias("fear_share_pct"),
                       F.bround(F.sum("ai_causal_count") * F.lit(100.0) / headlines, 1)
                       .alias("ai_causal_share_pct"),
                       F.avg("fyi_tech_layoffs").alias("tech_layoffs_per_month"),
                       F.bround(F.avg("unemployment_rate"), 1).alias("avg_unemployment_rate")))


YEARLY_PICTURE_SQL = with_views({
    "o": OVERALL_VIEW_SQL, "i": marts.INTEGRATED_FACTS_VIEW_SQL,
    "j": "SELECT * FROM o JOIN i USING (month)",
}, """SELECT CAST(year(month) AS INTEGER) AS year, CAST(sum(headline_count) AS BIGINT) AS headlines,
          round_even(sum(fear_headline_count) * 100.0 / sum(headline_count), 1) AS fear_share_pct,
          round_even(sum(ai_causal_count) * 100.0 / sum(headline_count), 1) AS ai_causal_share_pct,
          avg(fyi_tech_layoffs) AS tech_layoffs_per_month,
          round_even(avg(unemployment_rate), 1) AS avg_unemployment_rate
   FROM j GROUP BY 1""")


def spike_months_with_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Fear-spike months with official and tracker layoffs then, newest first."""
    t = Tables(spark, root)
    spikes = fear_spikes_of(t).filter("is_spike")
    facts = marts.integrated_facts_of(t).select("month", "bls_total_layoffs", "fyi_tech_layoffs")
    return (spikes.join(facts, "month", "left")
                  .select("month", "headline_count", "fear_share_pct", "spike_baseline",
                          "bls_total_layoffs", "fyi_tech_layoffs")
                  .orderBy(F.col("month").desc()))


SPIKE_MONTHS_WITH_LAYOFFS_SQL = with_views({
    "s": SPIKES_VIEW_SQL, "i": marts.INTEGRATED_FACTS_VIEW_SQL,
}, """SELECT month, headline_count, fear_share_pct, spike_baseline, bls_total_layoffs,
          fyi_tech_layoffs
   FROM s LEFT JOIN i USING (month) WHERE is_spike ORDER BY month DESC""")


def official_months(spark: SparkSession, root: str) -> DataFrame:
    """Monthly value of every official series: source_table, series_id, month, value."""
    means = marts.monthly_series_means(spark, root).select(
        F.lit("econ_obs").alias("source_table"), "series_id", "month", F.col("mean_value").alias("value"))
    labour = st.staged_labour_series(spark, root).groupBy(
        "source_table", "series_id", F.col("month_date").alias("month")).agg(F.avg("value").alias("value"))
    return means.unionByName(labour)


def _usable_fear(spark: SparkSession, root: str) -> DataFrame:
    """Fear share of the months with enough headlines."""
    return overall_fear_share(spark, root).filter(F.col("headline_count") >= MIN_HEADLINES).select(
        F.col("month").alias("fear_month"), "fear_share_pct")


def _shifted_links(spark: SparkSession, root: str, fear: DataFrame, *more: Column) -> DataFrame:
    """Month count and correlation of fear with every official series at each shift, and ``more`` aggregates of the pairs."""
    shifted = (official_months(spark, root)
               .withColumn("lag_months", F.explode(F.sequence(F.lit(-6), F.lit(6))))
               .withColumn("fear_month", F.add_months("month", -F.col("lag_months"))))
    return (shifted.join(fear, "fear_month", "left").groupBy("source_table", "series_id", "lag_months")
            .agg(F.count_if(F.col("fear_share_pct").isNotNull() & F.col("value").isNotNull()).alias("month_count"),
                 pearson(F.col("fear_share_pct"), F.col("value")).alias("correlation"), *more))


def fear_lead_lag(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of headline fear with every official series, shifted by up to six months.

    With a positive lag, fear in one month is paired with the series that many calendar
    months later. Each series has thirteen rows, whether months pair up or not.
    """
    return _shifted_links(spark, root, _usable_fear(spark, root))


def month_number(day: str) -> Column:
    return F.year(day) * 12 + F.month(day)


def fear_link_significance(spark: SparkSession, root: str) -> DataFrame:
    """Which links between headline fear and labour data are more than chance, given how many are tried.

    The rows of ``fear_lead_lag``, each with the range of its correlation when any year of
    pairs is left out, and the chance that fear in another order would correlate as strongly:
    with this series at this shift, and with any.
    """
    fear = _usable_fear(spark, root)
    paired = F.when(F.col("fear_share_pct").isNotNull() & F.col("value").isNotNull(),
                    F.struct(month_number("fear_month").alias("month"), F.col("value").cast("double").alias("value")))
    links = _shifted_links(spark, root, fear, F.collect_list(paired).alias("pairs"))
    # One row a calendar month.
    signal = fear.select(month_number("fear_month").alias("month"), "fear_share_pct").orderBy("month").collect()
    return circular_shift_test(links, [(r.month, float(r.fear_share_pct)) for r in signal])


def trend_breaks(spark: SparkSession, root: str) -> DataFrame:
    """When each official series, and headline fear, left its path for good: its straight stretches in time order."""
    fear = overall_fear_share(spark, root).filter(F.col("headline_count") >= MIN_HEADLINES).select(
        F.lit("headlines").alias("source_table"), F.lit("fear_share_pct").alias("series_id"), "month", F.col("fear_share_pct").alias("value"))
    return trend_segments(official_months(spark, root).unionByName(fear), ["source_table", "series_id"])


def fear_spikes_by_source_group(spark: SparkSession, root: str) -> DataFrame:
    """Fear spikes found separately for the press and the forum, from per-group counts.

    The trailing baseline window is partitioned by source group, so each
    group's months are ordered on their own.
    """
    counts = group_counts(stand_in_labels(st.staged_texts_of(Tables(spark, root))))
    shares = counts.withColumn("fear_share_pct", F.col("fear_headline_count") * F.lit(100.0)
                               / F.col("headline_count"))
    spikes = detect_spikes(shares, "fear_share_pct", "headline_count", by=["source_group"],
                           min_count=MIN_HEADLINES)
    return spikes.select("source_group", "month", "headline_count", "fear_share_pct",
                         "spike_baseline", "spike_sd", "is_spike")


FEAR_SPIKES_BY_SOURCE_GROUP_SQL = with_views({"g": GROUP_COUNTS_VIEW_SQL}, """
SELECT source_group, month, headline_count, fear_share_pct, spike_baseline, spike_sd,
       coalesce(fear_share_pct > spike_baseline + 2 * spike_sd AND headline_count >= 20, false)
         AS is_spike
FROM (SELECT *, CASE WHEN count(fear_share_pct) OVER w >= 4 THEN avg(fear_share_pct) OVER w END
                  AS spike_baseline,
             CASE WHEN count(fear_share_pct) OVER w >= 4 THEN stddev_samp(fear_share_pct) OVER w END
                  AS spike_sd
      FROM (SELECT *, fear_headline_count * 100.0 / headline_count AS fear_share_pct FROM g)
      WINDOW w AS (PARTITION BY source_group ORDER BY month ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING))
""")


def longest_word(name: str) -> Column:
    """A name's longest word. A name without letter or digit has the empty one, which every headline holds."""
    return F.reduce(tokens(name), F.lit(""), lambda a, b: F.when(F.length(b) > F.length(a), b).otherwise(a))


def is_named(text: str, name: str) -> Column:
    """Whether the text holds the lower-case name with no letter or digit directly before or after it."""
    literal = F.concat(F.lit(r"\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    return F.regexp_like(F.lower(text), F.concat(F.lit(r"(^|[^\p{L}\p{Nd}])"), literal, F.lit(r"($|[^\p{L}\p{Nd}])")))


def coverage_of(layoffs: DataFrame, headlines: DataFrame, days: int = 7) -> DataFrame:
    """Headlines that name a company in the days before and after each of its layoffs.

    A headline that names a company holds all of the company's words, so the two meet by
    day and by the company's longest word; only those few pairs are compared in full.
    """
    company = F.trim(F.lower("company"))
    events = (layoffs.select(company.alias("company"), "laid_off_date", "layoff_id", "laid_off_count")
              .where("company <> ''").groupBy("company", "laid_off_date", "layoff_id")
              .agg(F.max("laid_off_count").alias("n"))
              .groupBy("company", "laid_off_date").agg(F.sum("n").alias("laid_off_count")))
    watched = events.select("company", "laid_off_date", longest_word("company").alias("word"), F.explode(F.sequence(
        F.date_sub("laid_off_date", days), F.date_add("laid_off_date", days - 1))).alias("day"))
    words = headlines.select("article_id", F.to_date("published_at").alias("day"),
                             F.explode(F.array_union(tokens("full_text"), F.array(F.lit("")))).alias("word"))
    pairs = words.join(watched, ["day", "word"]).select("article_id", "company", "laid_off_date", "day")
    named = pairs.join(headlines.select("article_id", "full_text"), "article_id").where(is_named("full_text", "company"))
    before = F.col("day") < F.col("laid_off_date")
    counts = named.groupBy("company", "laid_off_date").agg(
        F.count_if(before).alias("headlines_before"), F.count_if(~before).alias("headlines_after"))
    return (events.join(counts, ["company", "laid_off_date"], "left")
            .fillna(0, ["headlines_before", "headlines_after"]))


def layoff_news_coverage(spark: SparkSession, root: str) -> DataFrame:
    """How many headlines named a company in the week before and the week after each layoff."""
    t = Tables(spark, root)
    return coverage_of(st.layoffs_clean_of(t), st.staged_texts_of(t))


LAYOFF_NEWS_COVERAGE_SQL = with_views({
    "s": st.STAGED_HEADLINES_VIEW_SQL,
    "l": st.LAYOFFS_CLEAN_SQL,
    "e": """SELECT company, laid_off_date, CAST(sum(n) AS BIGINT) AS laid_off_count
            FROM (SELECT trim(lower(company), ' ') AS company, laid_off_date, layoff_id, max(laid_off_count) AS n
                  FROM l GROUP BY ALL) WHERE company <> '' GROUP BY ALL""",
}, r"""SELECT company, laid_off_date, laid_off_count,
  count(*) FILTER (published_at < laid_off_date) AS headlines_before,
  count(*) FILTER (published_at >= laid_off_date) AS headlines_after
FROM e LEFT JOIN s ON published_at >= laid_off_date - INTERVAL 7 DAY AND published_at < laid_off_date + INTERVAL 7 DAY
  AND contains(lower(full_text), company)
  AND regexp_matches(lower(full_text), '(^|[^\p{L}\p{Nd}])' || regexp_escape(company) || '($|[^\p{L}\p{Nd}])')
GROUP BY ALL""")


def company_attention_of(layoffs: DataFrame, headlines: DataFrame) -> DataFrame:
    """Layoffs of every company beside the headlines that name it, and how many of those read as fear.

    Headlines and companies meet by the company's longest word; a headline counts once for
    every company it names.
    """
    companies = (layoffs.select(F.trim(F.lower("company")).alias("company"), "layoff_id", "laid_off_count").where("company <> ''")
                 .groupBy("company", "layoff_id").agg(F.max("laid_off_count").alias("n"))
                 .groupBy("company").agg(F.count("layoff_id").alias("layoff_count"), F.sum("n").alias("laid_off_count")))
    words = headlines.select("article_id", F.explode(F.array_distinct(F.concat(tokens("full_text"), F.array(F.lit(""))))).alias("word"))
    pairs = words.join(companies.select("company", longest_word("company").alias("word")), "word").select("article_id", "company")
    counts = (pairs.join(stand_in_labels(headlines), "article_id").where(is_named("full_text", "company")).groupBy("company")
              .agg(F.count(F.lit(1)).alias("headline_count"), F.count_if("is_fear").alias("fear_headline_count"),
                   F.count_if("is_ai_causal").alias("ai_causal_count")))
    return (companies.join(counts, "company", "left").fillna(0, ["headline_count", "fear_headline_count", "ai_causal_count"])
            .withColumn("fear_share_pct", share_pct(F.col("fear_headline_count"), F.col("headline_count"))))


def company_fear_vs_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Which employers the fear news names, and whether they cut jobs."""
    t = Tables(spark, root)
    return company_attention_of(st.layoffs_clean_of(t), st.staged_texts_of(t))


COMPANY_FEAR_VS_LAYOFFS_SQL = with_views({
    "s": st.STAGED_HEADLINES_VIEW_SQL,
    "h": f"SELECT full_text, ({_FEAR_SQL}) AS is_fear, ({_FEAR_SQL}) AND ({_AI_SQL}) AS is_ai FROM s",
    "l": st.LAYOFFS_CLEAN_SQL,
    "c": """SELECT company, count(*) AS layoff_count, CAST(sum(n) AS BIGINT) AS laid_off_count
            FROM (SELECT trim(lower(company), ' ') AS company, layoff_id, max(laid_off_count) AS n FROM l GROUP BY ALL)
            WHERE company <> '' GROUP BY company""",
}, r"""SELECT company, layoff_count, laid_off_count, count(full_text) AS headline_count,
  count(*) FILTER (is_fear) AS fear_headline_count, count(*) FILTER (is_ai) AS ai_causal_count,
  CASE WHEN count(full_text) > 0 THEN count(*) FILTER (is_fear) * 100.0 / count(full_text) END AS fear_share_pct
FROM c LEFT JOIN h ON contains(lower(full_text), company)
  AND regexp_matches(lower(full_text), '(^|[^\p{L}\p{Nd}])' || regexp_escape(company) || '($|[^\p{L}\p{Nd}])')
GROUP BY ALL""")


def correlations_by_date_range(spark: SparkSession, root: str) -> DataFrame:
    """The layoff and fear correlations over every range of months, to see whether the verdict hangs on the range.

    From each first month on, running sums give all ranges that begin there.
    """
    t = Tables(spark, root)
    fear = overall_fear_share_of(t).filter(F.col("headline_count") >= MIN_HEADLINES).select("month", "fear_share_pct")
    months = marts.integrated_facts_of(t).select("month", F.col("bls_total_layoffs").alias("official"),
                                                 F.col("fyi_tech_layoffs").cast("double").alias("tracker")).join(fear, "month", "left")
    first = months.agg(F.min("month")).scalar()
    starts = months.select("month", "official", "tracker", "fear_share_pct",
                           F.explode(F.sequence(first, F.col("month"), F.expr("INTERVAL 1 MONTH"))).alias("range_start"))
    so_far = Window.partitionBy("range_start").orderBy("month")

    def correlation(y: str, x: str) -> Column:
        n, sxx, syy, sxy = (f(y, x).over(so_far) for f in (F.regr_count, F.regr_sxx, F.regr_syy, F.regr_sxy))
        return F.when((n >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))

    return (starts.join(months.select(F.col("month").alias("range_start")), "range_start", "left_semi").select(
        "range_start", F.col("month").alias("range_end"), F.count(F.lit(1)).over(so_far).alias("month_count"),
        correlation("official", "tracker").alias("corr_bls_fyi"), F.count("fear_share_pct").over(so_far).alias("fear_month_count"),
        correlation("official", "fear_share_pct").alias("corr_fear_bls"), correlation("tracker", "fear_share_pct").alias("corr_fear_fyi")))


CORRELATIONS_BY_DATE_RANGE_SQL = with_views({
    "o": OVERALL_VIEW_SQL, "i": marts.INTEGRATED_FACTS_VIEW_SQL,
    "m": """SELECT month, bls_total_layoffs AS official, CAST(fyi_tech_layoffs AS DOUBLE) AS tracker, fear_share_pct
            FROM i LEFT JOIN (SELECT month, fear_share_pct FROM o WHERE headline_count >= 20) USING (month)""",
}, f"""SELECT a.month AS range_start, b.month AS range_end, count(*) AS month_count, {_pearson_sql('m.official', 'm.tracker')} AS corr_bls_fyi,
  count(m.fear_share_pct) AS fear_month_count, {_pearson_sql('m.official', 'm.fear_share_pct')} AS corr_fear_bls,
  {_pearson_sql('m.tracker', 'm.fear_share_pct')} AS corr_fear_fyi
FROM m a JOIN m b ON a.month <= b.month JOIN m ON m.month BETWEEN a.month AND b.month GROUP BY a.month, b.month""")
