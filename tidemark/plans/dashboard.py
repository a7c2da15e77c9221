"""Dashboard reads: headline figures, coverage, chart markers, latest listing news, filtered search input."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.filters import attribute_filter
from ..functions.text import contains_any, first_match
from ..operators.aggregates import coverage
from ..operators.relational import since
from . import marts
from . import staged as st
from .sqltext import with_views


def key_figures(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures: claims and their weekly change, unemployment, recession
    odds, inflation, policy rate and index return."""
    t = Tables(spark, root)
    claims = (t("econ_obs").filter((F.col("series_id") == "ICSA") & F.col("value").isNotNull())
              .groupBy("observation_date").agg(F.max("value").alias("v")))
    last_two = claims.orderBy(F.col("observation_date").desc()).limit(2)
    claims_latest = last_two.agg(F.max_by("v", "observation_date")).scalar()
    claims_prior = last_two.agg(F.when(F.count(F.lit(1)) == 2,
                                       F.min_by("v", "observation_date"))).scalar()
    unemployment = marts.econ_spine_of(t).agg(F.max_by("unemployment_rate", "month")).scalar()
    recession = (marts.market_sentiment_of(t).filter(F.col("market_category") == "recession")
                 .agg(F.max_by("avg_probability", "month")).scalar())
    macro = marts.macro_monthly_of(t)
    sp500 = (macro.filter(F.col("sp500_return_pct").isNotNull())
             .agg(F.max_by("sp500_return_pct", "month")).scalar())
    inflation = (macro.filter(F.col("cpi_yoy_pct").isNotNull())
                 .agg(F.max_by(F.struct("cpi_yoy_pct", "core_cpi_yoy_pct", "fed_funds_rate"),
                               "month").alias("m")))
    return inflation.select(
        claims_latest.alias("claims_latest"), claims_prior.alias("claims_prior"),
        (claims_latest - claims_prior).alias("claims_change"),
        unemployment.alias("unemployment_rate"), recession.alias("recession_odds"),
        F.col("m.cpi_yoy_pct").alias("cpi_yoy_pct"),
        F.col("m.core_cpi_yoy_pct").alias("core_cpi_yoy_pct"),
        F.col("m.fed_funds_rate").alias("fed_funds_rate"), sp500.alias("sp500_return_pct"))


KEY_FIGURES_SQL = with_views({
    "c": """SELECT observation_date, max(value) AS v FROM econ_obs
            WHERE series_id = 'ICSA' AND value IS NOT NULL GROUP BY 1""",
    "c2": "SELECT * FROM c ORDER BY observation_date DESC LIMIT 2",
    "i": marts.INTEGRATED_FACTS_VIEW_SQL,
    "ms": marts.MARKET_SENTIMENT_VIEW_SQL,
    "m": marts.MACRO_VIEW_SQL,
}, """SELECT claims_latest, claims_prior, claims_latest - claims_prior AS claims_change,
          unemployment_rate, recession_odds, cpi_yoy_pct, core_cpi_yoy_pct, fed_funds_rate,
          sp500_return_pct FROM (SELECT
          (SELECT arg_max(v, observation_date) FROM c2) AS claims_latest,
          (SELECT CASE WHEN count(*) = 2 THEN arg_min(v, observation_date) END FROM c2) AS claims_prior,
          (SELECT unemployment_rate FROM i ORDER BY month DESC LIMIT 1) AS unemployment_rate,
          (SELECT arg_max(avg_probability, month) FROM ms WHERE market_category = 'recession')
            AS recession_odds,
          (SELECT arg_max(cpi_yoy_pct, month) FROM m WHERE cpi_yoy_pct IS NOT NULL) AS cpi_yoy_pct,
          (SELECT arg_max_null(core_cpi_yoy_pct, month) FROM m WHERE cpi_yoy_pct IS NOT NULL)
            AS core_cpi_yoy_pct,
          (SELECT arg_max_null(fed_funds_rate, month) FROM m WHERE cpi_yoy_pct IS NOT NULL)
            AS fed_funds_rate,
          (SELECT arg_max(sp500_return_pct, month) FROM m WHERE sp500_return_pct IS NOT NULL)
            AS sp500_return_pct)""")


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, first and last date and distinct series of each dated raw table."""
    t = Tables(spark, root)
    parts = [coverage(t("econ_obs"), "econ_obs", "series_id", "observation_date"),
             coverage(t("postings_obs"), "postings_obs", "series_id", "observation_date"),
             coverage(t("price_obs"), "price_obs", "ticker", "observation_date")]
    return reduce(DataFrame.unionByName, parts)


SERIES_COVERAGE_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, count(*) AS row_count, min(observation_date) AS first_date, "
    f"max(observation_date) AS last_date, count(DISTINCT {c}) AS series_count FROM {tb}"
    for tb, c in [("econ_obs", "series_id"), ("postings_obs", "series_id"), ("price_obs", "ticker")])

# Reference events drawn on price charts: date and label.
EVENT_MARKERS = [("2022-03-16", "First Fed hike"), ("2022-11-30", "ChatGPT"),
                 ("2023-03-14", "GPT-4")]


def markers_in_range(ranges: DataFrame, key: str, lo: str, hi: str,
                     markers: list[tuple[str, str]]) -> DataFrame:
    """Markers whose date lies within each key's [lo, hi] range, both ends included.

    The marker list travels inside the expression, so no join is planned.
    """
    arr = F.array(*[F.struct(F.lit(_dt.date.fromisoformat(d)).alias("marker_date"),
                             F.lit(label).alias("marker_label")) for d, label in markers])
    hits = F.filter(arr, lambda m: m["marker_date"].between(F.col(lo), F.col(hi)))
    return (ranges.select(key, F.explode(hits).alias("m"))
                  .select(key, "m.marker_date", "m.marker_label"))


def events_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Reference event markers within each ticker's staged date range."""
    prices = Tables(spark, root)("price_obs").filter(
        F.col("close_val").isNotNull() & since("observation_date", st.STAGE_START))
    ranges = prices.groupBy("ticker").agg(F.min("observation_date").alias("lo"),
                                          F.max("observation_date").alias("hi"))
    return markers_in_range(ranges, "ticker", "lo", "hi", EVENT_MARKERS)


EVENTS_IN_RANGE_SQL = with_views({
    "r": """SELECT ticker, min(observation_date) AS lo, max(observation_date) AS hi FROM price_obs
            WHERE close_val IS NOT NULL AND observation_date >= DATE '2020-01-01' GROUP BY 1""",
    "mk": "SELECT * FROM (VALUES " + ", ".join(f"(DATE '{d}', '{label}')" for d, label in EVENT_MARKERS)
          + ") AS v(marker_date, marker_label)",
}, "SELECT ticker, marker_date, marker_label FROM r JOIN mk ON marker_date BETWEEN lo AND hi")

# Watched companies, in the order they are tested against a headline.
WATCHED_COMPANIES = ["OpenAI", "Anthropic", "SpaceX"]
LISTING_TERMS = ["openai", "anthropic", "spacex", "ipo"]


def tag_company(df: DataFrame, text: str = "full_text") -> DataFrame:
    return df.withColumn("target_company", first_match(
        text, [(c, [c.lower()]) for c in WATCHED_COMPANIES], "Tech Sector"))


def listing_headlines(staged: DataFrame) -> DataFrame:
    """Staged headlines that mention a watched company or a listing, tagged with a company."""
    return tag_company(staged.filter(contains_any("full_text", LISTING_TERMS)))


def latest_headlines_by_company(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest listing-related headlines overall and for each watched company."""
    tagged = listing_headlines(st.staged_texts_of(Tables(spark, root)))
    views = F.when(F.col("target_company").isin(WATCHED_COMPANIES),
                   F.array(F.lit("All"), F.col("target_company"))).otherwise(F.array(F.lit("All")))
    w = Window.partitionBy("view").orderBy(F.col("published_at").desc(), F.col("article_id").asc())
    return (tagged.withColumn("view", F.explode(views))
                  .withColumn("rank", F.row_number().over(w))
                  .filter(F.col("rank") <= 10)
                  .select("view", F.col("rank").cast("int").alias("rank"), "article_id",
                          "target_company", "published_at", "full_text", "source_name"))


_TAG_SQL = """CASE WHEN contains(lower(full_text), 'openai') THEN 'OpenAI'
  WHEN contains(lower(full_text), 'anthropic') THEN 'Anthropic'
  WHEN contains(lower(full_text), 'spacex') THEN 'SpaceX' ELSE 'Tech Sector' END"""
_LISTING_FILTER_SQL = " OR ".join(f"contains(lower(full_text), '{t}')" for t in LISTING_TERMS)
LISTING_VIEW_SQL = (f"SELECT *, {_TAG_SQL} AS target_company FROM ({st.STAGED_HEADLINES_VIEW_SQL}) "
                    f"WHERE {_LISTING_FILTER_SQL}")
LATEST_HEADLINES_BY_COMPANY_SQL = with_views({
    "l": LISTING_VIEW_SQL,
    "v": """SELECT 'All' AS view, * FROM l UNION ALL
            SELECT target_company AS view, * FROM l WHERE target_company <> 'Tech Sector'""",
}, """SELECT view, CAST(rank AS INTEGER) AS rank, article_id, target_company, published_at, full_text,
          source_name
   FROM (SELECT *, row_number() OVER (PARTITION BY view ORDER BY published_at DESC, article_id)
                   AS rank FROM v) WHERE rank <= 10""")

# Search filter for press sources published during 2023, end day included.
PRESS_2023_FILTER = {"@and": [{"@not": {"@eq": {"source_name": "Hacker News"}}},
                              {"@gte": {"published_at": "2023-01-01"}},
                              {"@lte": {"published_at": "2024-01-01"}}]}


def search_filter_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Staged headlines passing a nested attribute filter (press, during 2023)."""
    staged = st.staged_texts_of(Tables(spark, root))
    cond = attribute_filter(PRESS_2023_FILTER, {"published_at": "timestamp"})
    return staged.filter(cond)


SEARCH_FILTER_CANDIDATES_SQL = with_views({"s": st.STAGED_HEADLINES_VIEW_SQL}, """
SELECT article_id, source_name, published_at, full_text FROM s
WHERE NOT coalesce(source_name = 'Hacker News', false)
  AND coalesce(published_at >= TIMESTAMP '2023-01-01', false)
  AND coalesce(published_at <= TIMESTAMP '2024-01-01', false)""")
