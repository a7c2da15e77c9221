"""Monthly marts: stock performance, series means and changes, the macro panel,
market sentiment, and the fact tables behind both digests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import contains_any, first_match
from ..functions.times import month_of
from ..operators.aggregates import pivot_values, unpivot_non_null
from ..operators.relational import first_per_key, since
from ..operators.timeseries import lag_change, monthly_returns, rebase, resample_monthly
from . import staged as st
from .sqltext import with_views

# ---------------------------------------------------------------- stock returns


def stock_performance_of(t: Tables) -> DataFrame:
    prices = t("price_obs").filter(F.col("close_val").isNotNull()
                                   & since("observation_date", st.STAGE_START))
    return monthly_returns(prices)


def stock_monthly_performance(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: last close, first close and the return between them."""
    return stock_performance_of(Tables(spark, root))


STOCK_PERF_VIEW_SQL = """
SELECT ticker, month, close_val, start_close,
       CASE WHEN start_close <> 0 THEN (close_val - start_close) / start_close * 100 END
         AS monthly_return_pct
FROM (SELECT ticker, CAST(date_trunc('month', observation_date) AS DATE) AS month,
             arg_max(close_val, (observation_date, close_val)) AS close_val,
             arg_min(close_val, (observation_date, -close_val)) AS start_close
      FROM price_obs WHERE close_val IS NOT NULL AND observation_date >= DATE '2020-01-01'
      GROUP BY 1, 2)
"""
STOCK_MONTHLY_PERFORMANCE_SQL = STOCK_PERF_VIEW_SQL

# ------------------------------------------------------------ series resampling

RESAMPLE_START = "2019-01-01"


def series_means_of(t: Tables) -> DataFrame:
    econ = t("econ_obs").filter(since("observation_date", RESAMPLE_START))
    return resample_monthly(econ, ["series_id"], "observation_date", "value")


def monthly_series_means(spark: SparkSession, root: str) -> DataFrame:
    """Every dated economic series resampled to monthly means, from 2019."""
    return series_means_of(Tables(spark, root))


SERIES_MEANS_VIEW_SQL = """
SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
       avg(value) AS mean_value, count(value) AS obs_count
FROM econ_obs WHERE value IS NOT NULL AND observation_date >= DATE '2019-01-01' GROUP BY 1, 2
"""
MONTHLY_SERIES_MEANS_SQL = SERIES_MEANS_VIEW_SQL


def series_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of every monthly series, counted in rows of each series."""
    means = series_means_of(Tables(spark, root))
    return lag_change(means, "mean_value", "yoy_pct", 12, by=["series_id"]) \
        .select("series_id", "month", "mean_value", "yoy_pct")


SERIES_YOY_CHANGE_SQL = with_views({"m": SERIES_MEANS_VIEW_SQL}, """
SELECT series_id, month, mean_value,
       CASE WHEN lag(mean_value, 12) OVER w <> 0
            THEN (mean_value / lag(mean_value, 12) OVER w - 1) * 100 END AS yoy_pct
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY month)
""")

# ------------------------------------------------------------------ macro panel

MACRO_SERIES = {"UNRATE": "unemployment_rate", "PAYEMS": "nonfarm_payroll_k",
                "FEDFUNDS": "fed_funds_rate", "CPIAUCSL": "cpi", "CPILFESL": "core_cpi",
                "USINFO": "info_employment_k"}
YOUTH_SERIES = "LNS14000036"
MACRO_COLUMNS = ["month", "unemployment_rate", "youth_unemployment_rate", "nonfarm_payroll_k",
                 "info_employment_k", "fed_funds_rate", "cpi_yoy_pct", "core_cpi_yoy_pct",
                 "postings_total_idx", "postings_software_idx", "sp500_close", "sp500_return_pct",
                 "qqq_close", "qqq_return_pct"]


def ticker_columns(perf: DataFrame, tickers: dict[str, str], close_suffix: str,
                   return_suffix: str) -> DataFrame:
    """Wide per-month close and return columns for a few tickers."""
    wanted = perf.filter(F.col("ticker").isin(list(tickers)))
    aggs = []
    for ticker, name in tickers.items():
        aggs.append(F.max(F.when(F.col("ticker") == ticker, F.col("close_val")))
                    .alias(name + close_suffix))
        aggs.append(F.max(F.when(F.col("ticker") == ticker, F.col("monthly_return_pct")))
                    .alias(name + return_suffix))
    return wanted.groupBy("month").agg(*aggs)


def macro_monthly_of(t: Tables) -> DataFrame:
    econ = t("econ_obs").filter(F.col("series_id").isin(list(MACRO_SERIES))
                                & since("observation_date", RESAMPLE_START))
    means = resample_monthly(econ, ["series_id"], "observation_date", "value", count_name=None)
    panel = pivot_values(means, ["month"], "series_id", "mean_value", MACRO_SERIES)
    panel = lag_change(panel, "cpi", "cpi_yoy_pct", 12)
    panel = lag_change(panel, "core_cpi", "core_cpi_yoy_pct", 12)
    youth = (st.staged_survey_of(t).filter(F.col("series_id") == YOUTH_SERIES)
             .groupBy(F.col("month_date").alias("month"))
             .agg(F.max("value").alias("youth_unemployment_rate")))
    postings = (st.staged_postings_of(t)
                .filter((F.col("series_id") == "US_TOTAL") | F.col("series_id").startswith("SOFTWARE"))
                .groupBy(F.col("month_date").alias("month"))
                .agg(F.avg(F.when(F.col("series_id") == "US_TOTAL", F.col("value")))
                     .alias("postings_total_idx"),
                     F.avg(F.when(F.col("series_id").startswith("SOFTWARE"), F.col("value")))
                     .alias("postings_software_idx")))
    stocks = ticker_columns(stock_performance_of(t), {"^GSPC": "sp500", "QQQ": "qqq"},
                            "_close", "_return_pct")
    out = (panel.join(youth, "month", "left").join(postings, "month", "left")
                .join(stocks, "month", "left")
                .filter(since("month", st.STAGE_START)))
    return out.select(*MACRO_COLUMNS)


def macro_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Monthly macro control panel from 2020; 2019 feeds only the year-over-year values."""
    return macro_monthly_of(Tables(spark, root))


MACRO_VIEW_SQL = with_views({
    "means": """SELECT series_id, CAST(date_trunc('month', observation_date) AS DATE) AS month,
                       avg(value) AS v FROM econ_obs
                WHERE value IS NOT NULL AND observation_date >= DATE '2019-01-01'
                  AND series_id IN ('UNRATE','PAYEMS','FEDFUNDS','CPIAUCSL','CPILFESL','USINFO')
                GROUP BY 1, 2""",
    "panel": """SELECT month,
                  max(CASE WHEN series_id='UNRATE' THEN v END) AS unemployment_rate,
                  max(CASE WHEN series_id='PAYEMS' THEN v END) AS nonfarm_payroll_k,
                  max(CASE WHEN series_id='FEDFUNDS' THEN v END) AS fed_funds_rate,
                  max(CASE WHEN series_id='CPIAUCSL' THEN v END) AS cpi,
                  max(CASE WHEN series_id='CPILFESL' THEN v END) AS core_cpi,
                  max(CASE WHEN series_id='USINFO' THEN v END) AS info_employment_k
                FROM means GROUP BY month""",
    "yoy": """SELECT *,
                CASE WHEN lag(cpi, 12) OVER (ORDER BY month) <> 0
                     THEN (cpi / lag(cpi, 12) OVER (ORDER BY month) - 1) * 100 END AS cpi_yoy_pct,
                CASE WHEN lag(core_cpi, 12) OVER (ORDER BY month) <> 0
                     THEN (core_cpi / lag(core_cpi, 12) OVER (ORDER BY month) - 1) * 100 END
                  AS core_cpi_yoy_pct
              FROM panel""",
    "youth": f"""SELECT month_date AS month, max(value) AS youth_unemployment_rate
                 FROM ({st.STAGED_SURVEY_VIEW_SQL}) WHERE series_id = 'LNS14000036' GROUP BY 1""",
    "post": f"""SELECT month_date AS month,
                  avg(CASE WHEN series_id = 'US_TOTAL' THEN value END) AS postings_total_idx,
                  avg(CASE WHEN starts_with(series_id, 'SOFTWARE') THEN value END)
                    AS postings_software_idx
                FROM ({st.STAGED_POSTINGS_VIEW_SQL}) GROUP BY 1""",
    "perf": STOCK_PERF_VIEW_SQL,
    "stk": """SELECT month,
                max(CASE WHEN ticker='^GSPC' THEN close_val END) AS sp500_close,
                max(CASE WHEN ticker='^GSPC' THEN monthly_return_pct END) AS sp500_return_pct,
                max(CASE WHEN ticker='QQQ' THEN close_val END) AS qqq_close,
                max(CASE WHEN ticker='QQQ' THEN monthly_return_pct END) AS qqq_return_pct
              FROM perf WHERE ticker IN ('^GSPC','QQQ') GROUP BY month""",
}, """
SELECT y.month, unemployment_rate, youth_unemployment_rate, nonfarm_payroll_k, info_employment_k,
       fed_funds_rate, cpi_yoy_pct, core_cpi_yoy_pct, postings_total_idx, postings_software_idx,
       sp500_close, sp500_return_pct, qqq_close, qqq_return_pct
FROM yoy y LEFT JOIN youth USING (month) LEFT JOIN post USING (month) LEFT JOIN stk USING (month)
WHERE y.month >= DATE '2020-01-01'
""")
MACRO_MONTHLY_SQL = MACRO_VIEW_SQL

MACRO_MEASURES = MACRO_COLUMNS[1:]


def macro_panel_long(spark: SparkSession, root: str) -> DataFrame:
    """The macro panel as one row per month and non-empty measure."""
    return unpivot_non_null(macro_monthly_of(Tables(spark, root)), ["month"], MACRO_MEASURES)


MACRO_PANEL_LONG_SQL = with_views({"m": MACRO_VIEW_SQL}, """
SELECT month, measure, value FROM
  (UNPIVOT m ON {cols} INTO NAME measure VALUE value)
WHERE value IS NOT NULL
""".format(cols=", ".join(MACRO_MEASURES)))


def rebased_market_index(spark: SparkSession, root: str) -> DataFrame:
    """Broad and tech index rebased to their first common month, from 2020."""
    macro = macro_monthly_of(Tables(spark, root))
    both = macro.filter(F.col("sp500_close").isNotNull() & F.col("qqq_close").isNotNull()) \
        .select("month", "sp500_close", "qqq_close")
    base = both.agg(F.min_by(F.struct("sp500_close", "qqq_close"), F.col("month")).alias("b"))
    b = base.select("b.sp500_close").scalar(), base.select("b.qqq_close").scalar()
    return both.select("month", rebase(F.col("sp500_close"), b[0]).alias("sp500_pct"),
                       rebase(F.col("qqq_close"), b[1]).alias("qqq_pct"))


REBASED_MARKET_INDEX_SQL = with_views({
    "m": MACRO_VIEW_SQL,
    "b": "SELECT * FROM m WHERE sp500_close IS NOT NULL AND qqq_close IS NOT NULL",
    "f": "SELECT arg_min(sp500_close, month) AS s0, arg_min(qqq_close, month) AS q0 FROM b",
}, """
SELECT month, CASE WHEN s0 <> 0 THEN (sp500_close / s0 - 1) * 100 END AS sp500_pct,
       CASE WHEN q0 <> 0 THEN (qqq_close / q0 - 1) * 100 END AS qqq_pct
FROM b, f
""")


def rebased_ticker_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily closes of every ticker as percentage change from the table's first date."""
    prices = Tables(spark, root)("price_obs")
    first_day = prices.agg(F.min("observation_date")).scalar()
    daily = (prices.filter(F.col("close_val").isNotNull())
                   .groupBy("ticker", "observation_date").agg(F.avg("close_val").alias("close")))
    base = (daily.filter(F.col("observation_date") == first_day)
                 .select("ticker", F.col("close").alias("_base")))
    return (daily.join(base, "ticker", "left")
                 .select("ticker", "observation_date", "close",
                         rebase(F.col("close"), F.col("_base")).alias("rebased_pct")))


REBASED_TICKER_INDEX_SQL = with_views({
    "d": """SELECT ticker, observation_date, avg(close_val) AS close FROM price_obs
            WHERE close_val IS NOT NULL GROUP BY 1, 2""",
    "b": """SELECT ticker, close AS base FROM d
            WHERE observation_date = (SELECT min(observation_date) FROM price_obs)""",
}, """
SELECT d.ticker, observation_date, close,
       CASE WHEN base <> 0 THEN (close / base - 1) * 100 END AS rebased_pct
FROM d LEFT JOIN b USING (ticker)
""")

# ------------------------------------------------------------- market sentiment

MARKET_RULES = [("recession", ["recession"]), ("unemployment", ["unemployment"]),
                ("layoffs", ["layoff"]), ("openai_ipo", ["openai"]),
                ("anthropic_ipo", ["anthropic"]), ("spacex_ipo", ["spacex"]),
                ("ai_jobs", ["ai job", "artificial intelligence job"])]
MARKET_CATEGORIES = [r[0] for r in MARKET_RULES] + ["other"]


def primary_outcomes(snapshots: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per market and capture date (and ``by``): the 'yes' outcome in any case, else the likeliest one."""
    is_yes = F.coalesce(F.lower("outcome") == "yes", F.lit(False))
    order = [is_yes.desc(), F.when(is_yes, F.lit(0.0)).otherwise(F.col("probability")).desc(),
             F.col("outcome").asc_nulls_last(), F.col("probability").desc(),
             F.col("question").asc_nulls_last(), F.col("volume").desc_nulls_last(),
             F.col("liquidity").desc_nulls_last()]
    return first_per_key(snapshots, [*by, "market_id", "snapshot_date"], order)


def market_sentiment_of(t: Tables) -> DataFrame:
    snaps = t("market_snapshots").filter(F.col("probability").isNotNull())
    primary = primary_outcomes(snaps).withColumn(
        "market_category", first_match("question", MARKET_RULES, "other"))
    return (primary.groupBy(month_of(F.col("snapshot_date")).alias("month"), "market_category")
                   .agg(F.avg("probability").alias("avg_probability"),
                        F.max("probability").alias("max_probability"),
                        F.countDistinct("market_id").alias("market_count"),
                        F.sum("volume").alias("total_volume")))


def market_sentiment_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month and market category: odds of each market's primary outcome, count and volume."""
    return market_sentiment_of(Tables(spark, root))


_CATEGORY_SQL = """CASE WHEN contains(lower(question), 'recession') THEN 'recession'
  WHEN contains(lower(question), 'unemployment') THEN 'unemployment'
  WHEN contains(lower(question), 'layoff') THEN 'layoffs'
  WHEN contains(lower(question), 'openai') THEN 'openai_ipo'
  WHEN contains(lower(question), 'anthropic') THEN 'anthropic_ipo'
  WHEN contains(lower(question), 'spacex') THEN 'spacex_ipo'
  WHEN contains(lower(question), 'ai job') OR contains(lower(question), 'artificial intelligence job')
    THEN 'ai_jobs' ELSE 'other' END"""
MARKET_SENTIMENT_VIEW_SQL = f"""
SELECT CAST(date_trunc('month', snapshot_date) AS DATE) AS month, market_category,
       avg(probability) AS avg_probability, max(probability) AS max_probability,
       count(DISTINCT market_id) AS market_count, sum(volume) AS total_volume
FROM (SELECT *, {_CATEGORY_SQL} AS market_category,
             row_number() OVER (PARTITION BY market_id, snapshot_date ORDER BY
               coalesce(lower(outcome) = 'yes', false) DESC,
               CASE WHEN coalesce(lower(outcome) = 'yes', false) THEN 0.0 ELSE probability END DESC,
               outcome NULLS LAST, probability DESC, question NULLS LAST, volume DESC NULLS LAST,
               liquidity DESC NULLS LAST) AS rn
      FROM market_snapshots WHERE probability IS NOT NULL)
WHERE rn = 1 GROUP BY 1, 2
"""
MARKET_SENTIMENT_MONTHLY_SQL = MARKET_SENTIMENT_VIEW_SQL


def market_odds_wide(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean implied probability, one column per market category."""
    sentiment = market_sentiment_of(Tables(spark, root))
    return pivot_values(sentiment, ["month"], "market_category", "avg_probability",
                        {c: c for c in MARKET_CATEGORIES})


MARKET_ODDS_WIDE_SQL = with_views({"s": MARKET_SENTIMENT_VIEW_SQL}, "SELECT month, " + ", ".join(
    f"max(CASE WHEN market_category = '{c}' THEN avg_probability END) AS {c}"
    for c in MARKET_CATEGORIES) + " FROM s GROUP BY month")

# ----------------------------------------------------------------- digest facts

TOTAL_LAYOFFS_SERIES = "JTS000000000000000LDL"
IPO_TERMS = ["openai", "anthropic", "spacex", "ipo"]


def econ_spine_of(t: Tables) -> DataFrame:
    """Months with staged economic rows, with the month's unemployment rate and payrolls."""
    return (st.staged_econ_of(t).groupBy(F.col("month_date").alias("month"))
              .agg(F.max(F.when(F.col("series_id") == "UNRATE", F.col("value")))
                   .alias("unemployment_rate"),
                   F.max(F.when(F.col("series_id") == "PAYEMS", F.col("value")))
                   .alias("nonfarm_payroll_k")))


def total_layoffs_of(t: Tables, name: str) -> DataFrame:
    return (st.staged_turnover_of(t).filter(F.col("series_id") == TOTAL_LAYOFFS_SERIES)
              .groupBy(F.col("month_date").alias("month")).agg(F.max("value").alias(name)))


def headline_counts_of(staged: DataFrame) -> DataFrame:
    return (staged.groupBy(month_of(F.col("published_at")).alias("month"))
                  .agg(F.count(F.lit(1)).alias("headline_count")))


def digest_facts_of(t: Tables) -> DataFrame:
    return (econ_spine_of(t)
            .join(total_layoffs_of(t, "total_layoffs_k"), "month", "left")
            .join(headline_counts_of(st.staged_texts_of(t)), "month", "left")
            .select("month", "unemployment_rate", "nonfarm_payroll_k", "total_layoffs_k",
                    "headline_count"))


def digest_facts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly facts behind the standard digest."""
    return digest_facts_of(Tables(spark, root))


_SPINE_SQL = f"""SELECT month_date AS month,
    max(CASE WHEN series_id = 'UNRATE' THEN value END) AS unemployment_rate,
    max(CASE WHEN series_id = 'PAYEMS' THEN value END) AS nonfarm_payroll_k
  FROM ({st.STAGED_ECON_VIEW_SQL}) GROUP BY 1"""
_TOTAL_LAYOFFS_SQL = f"""SELECT month_date AS month, max(value) AS v
  FROM ({st.STAGED_TURNOVER_VIEW_SQL}) WHERE series_id = 'JTS000000000000000LDL' GROUP BY 1"""
_HEADLINE_COUNTS_SQL = f"""SELECT CAST(date_trunc('month', published_at) AS DATE) AS month,
    count(*) AS headline_count FROM ({st.STAGED_HEADLINES_VIEW_SQL}) GROUP BY 1"""
DIGEST_FACTS_VIEW_SQL = with_views(
    {"spine": _SPINE_SQL, "lay": _TOTAL_LAYOFFS_SQL, "hc": _HEADLINE_COUNTS_SQL}, """
SELECT month, unemployment_rate, nonfarm_payroll_k, lay.v AS total_layoffs_k, headline_count
FROM spine LEFT JOIN lay USING (month) LEFT JOIN hc USING (month)
""")
DIGEST_FACTS_SQL = DIGEST_FACTS_VIEW_SQL

INTEGRATED_COLUMNS = ["month", "unemployment_rate", "nonfarm_payroll_k", "bls_total_layoffs_k",
                      "bls_total_layoffs", "fyi_tech_layoffs", "qqq_close", "qqq_return",
                      "msft_close", "msft_return", "googl_close", "googl_return",
                      "ipo_headline_count", "recession_probability",
                      "unemployment_market_probability", "ai_jobs_market_probability",
                      "ipo_market_probability"]


def category_odds() -> list[Column]:
    """Aggregates of a month's avg_probability by market_category."""
    odds = {"recession_probability": ["recession"], "unemployment_market_probability": ["unemployment"],
            "ai_jobs_market_probability": ["ai_jobs"], "ipo_market_probability": ["openai_ipo", "anthropic_ipo", "spacex_ipo"]}
    return [F.max(F.when(F.col("market_category").isin(categories), F.col("avg_probability"))).alias(name)
            for name, categories in odds.items()]


def integrated_facts_of(t: Tables) -> DataFrame:
    tracker = (st.layoffs_clean_of(t)
               .groupBy(month_of(F.col("laid_off_date")).alias("month"))
               .agg(F.sum("laid_off_count").alias("fyi_tech_layoffs")))
    stocks = ticker_columns(stock_performance_of(t),
                            {"QQQ": "qqq", "MSFT": "msft", "GOOGL": "googl"}, "_close", "_return")
    ipo = (st.staged_texts_of(t).filter(contains_any("full_text", IPO_TERMS))
           .groupBy(month_of(F.col("published_at")).alias("month"))
           .agg(F.count(F.lit(1)).alias("ipo_headline_count")))
    odds = market_sentiment_of(t).groupBy("month").agg(*category_odds())
    out = (econ_spine_of(t)
           .join(total_layoffs_of(t, "bls_total_layoffs_k"), "month", "left")
           .join(tracker, "month", "left").join(stocks, "month", "left")
           .join(ipo, "month", "left").join(odds, "month", "left")
           .withColumn("bls_total_layoffs_k", F.coalesce("bls_total_layoffs_k", F.lit(0.0)))
           .withColumn("bls_total_layoffs", F.col("bls_total_layoffs_k") * F.lit(1000.0))
           .withColumn("fyi_tech_layoffs", F.coalesce("fyi_tech_layoffs", F.lit(0)).cast("long"))
           .withColumn("ipo_headline_count",
                       F.coalesce("ipo_headline_count", F.lit(0)).cast("long")))
    return out.select(*INTEGRATED_COLUMNS)


def integrated_facts(spark: SparkSession, root: str) -> DataFrame:
    """Monthly facts behind the integrated digest."""
    return integrated_facts_of(Tables(spark, root))


INTEGRATED_FACTS_VIEW_SQL = with_views({
    "spine": _SPINE_SQL, "lay": _TOTAL_LAYOFFS_SQL,
    "trk": f"""SELECT CAST(date_trunc('month', laid_off_date) AS DATE) AS month,
                 sum(laid_off_count) AS v FROM ({st.LAYOFFS_CLEAN_SQL}) GROUP BY 1""",
    "perf": STOCK_PERF_VIEW_SQL,
    "stk": """SELECT month,
        max(CASE WHEN ticker='QQQ' THEN close_val END) AS qqq_close,
        max(CASE WHEN ticker='QQQ' THEN monthly_return_pct END) AS qqq_return,
        max(CASE WHEN ticker='MSFT' THEN close_val END) AS msft_close,
        max(CASE WHEN ticker='MSFT' THEN monthly_return_pct END) AS msft_return,
        max(CASE WHEN ticker='GOOGL' THEN close_val END) AS googl_close,
        max(CASE WHEN ticker='GOOGL' THEN monthly_return_pct END) AS googl_return
      FROM perf GROUP BY month""",
    "ipo": f"""SELECT CAST(date_trunc('month', published_at) AS DATE) AS month, count(*) AS n
      FROM ({st.STAGED_HEADLINES_VIEW_SQL})
      WHERE contains(lower(full_text), 'openai') OR contains(lower(full_text), 'anthropic')
         OR contains(lower(full_text), 'spacex') OR contains(lower(full_text), 'ipo')
      GROUP BY 1""",
    "ms": MARKET_SENTIMENT_VIEW_SQL,
    "odds": """SELECT month,
        max(CASE WHEN market_category='recession' THEN avg_probability END) AS recession_probability,
        max(CASE WHEN market_category='unemployment' THEN avg_probability END)
          AS unemployment_market_probability,
        max(CASE WHEN market_category='ai_jobs' THEN avg_probability END)
          AS ai_jobs_market_probability,
        max(CASE WHEN market_category IN ('openai_ipo','anthropic_ipo','spacex_ipo')
                 THEN avg_probability END) AS ipo_market_probability
      FROM ms GROUP BY month""",
}, """
SELECT month, unemployment_rate, nonfarm_payroll_k, coalesce(lay.v, 0.0) AS bls_total_layoffs_k,
       coalesce(lay.v, 0.0) * 1000.0 AS bls_total_layoffs, CAST(coalesce(trk.v, 0) AS BIGINT)
         AS fyi_tech_layoffs,
       qqq_close, qqq_return, msft_close, msft_return, googl_close, googl_return,
       CAST(coalesce(ipo.n, 0) AS BIGINT) AS ipo_headline_count, recession_probability,
       unemployment_market_probability, ai_jobs_market_probability, ipo_market_probability
FROM spine LEFT JOIN lay USING (month) LEFT JOIN trk USING (month) LEFT JOIN stk USING (month)
     LEFT JOIN ipo USING (month) LEFT JOIN odds USING (month)
""")
INTEGRATED_FACTS_SQL = INTEGRATED_FACTS_VIEW_SQL


def digest_months(spark: SparkSession, root: str) -> DataFrame:
    """Months for which digests exist, newest first."""
    return econ_spine_of(Tables(spark, root)).select("month").orderBy(F.col("month").desc())


DIGEST_MONTHS_SQL = f"SELECT DISTINCT month_date AS month FROM ({st.STAGED_ECON_VIEW_SQL}) " \
                    "ORDER BY month DESC"


def monthly_series_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Months without a value inside each economic series' own span, from 2019.

    Row-counted lags and baselines silently shift across such gaps; this lists
    them. Each series' span is expanded with ``sequence`` on its own row, so no
    calendar table is joined in.
    """
    means = series_means_of(Tables(spark, root)).select("series_id", "month")
    spans = means.groupBy("series_id").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    expected = spans.select("series_id", F.explode(F.sequence(
        "lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return expected.join(means, ["series_id", "month"], "left_anti")


MONTHLY_SERIES_GAPS_SQL = with_views({
    "m": SERIES_MEANS_VIEW_SQL,
    "s": "SELECT series_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1",
    "e": """SELECT series_id, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP),
                                                          INTERVAL 1 MONTH)) AS DATE) AS month FROM s""",
}, "SELECT series_id, month FROM e ANTI JOIN m USING (series_id, month)")


def calendar_yoy_change(spark: SparkSession, root: str) -> DataFrame:
    """Year-over-year change of every monthly series against the same calendar month a year
    earlier; NULL when that month is missing."""
    from ..operators.timeseries import calendar_change

    means = series_means_of(Tables(spark, root))
    out = calendar_change(means, "mean_value", "yoy_pct", 12, by=["series_id"])
    return out.select("series_id", "month", "mean_value",
                      F.col("prior_mean_value").alias("prior_year_value"), "yoy_pct")


CALENDAR_YOY_CHANGE_SQL = with_views({"m": SERIES_MEANS_VIEW_SQL}, """
SELECT m.series_id, m.month, m.mean_value, p.mean_value AS prior_year_value,
       CASE WHEN p.mean_value <> 0 THEN (m.mean_value / p.mean_value - 1) * 100 END AS yoy_pct
FROM m LEFT JOIN m AS p
  ON p.series_id = m.series_id AND p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
""")
