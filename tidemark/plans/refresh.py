"""Refresh entry points: load what has landed, gate on quality, rebuild marts and the index.

Loads append into a store of appended rows under ``spark.checkpoint.dir``;
marts are rebuilt whole and published as a new version (earlier versions are
kept, never deleted); labels and embeddings are incremental. Each job returns
a report of what it wrote: one row per output with its row count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import RAW_KEYS, Tables, path_exists
from ..operators.incremental import IncrementalTable, write_version
from ..operators.textmodels import DEFAULT_BACKEND
from ..session import store_for
from . import checks, enrich, loads, marts, news, search
from . import staged as st


def _base(spark: SparkSession, root: str) -> str:
    return f"{store_for(spark, root)}/warehouse"


def warehouse(spark: SparkSession, root: str) -> Tables:
    """Raw tables under ``root`` plus every row the refresh jobs have appended to them."""
    base = _base(spark, root)
    return Tables(spark, root, appended_root=f"{base}/raw", store=base)


def _write_mart(t: Tables, name: str, df: DataFrame) -> str:
    """Publish a rebuilt mart as its next version; returns the version's folder."""
    return write_version(df, f"{t.store}/marts/{name}")


def _report(spark: SparkSession, outputs: list[tuple[str, str, str | list[str]]]) -> DataFrame:
    """One row per written output: (step, output, row_count), counted from what was written."""
    parts = [spark.read.parquet(*([path] if isinstance(path, str) else path)).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(step).alias("step"), F.lit(name).alias("output"), "row_count")
             for step, name, path in outputs]
    return reduce(DataFrame.unionByName, parts)


def _load(t: Tables, tables: list[str], outputs: list, rows: dict | None = None) -> None:
    """Append new rows to each raw table (``rows`` may supply them) and list what was written."""
    for name in tables:
        loads.run_load(t, name, (rows or {}).get(name))
        if path_exists(t.spark, t.appended_path(name)):
            outputs.append(("load", name, t.appended_path(name)))


def _write_marts(t: Tables, builders: dict[str, Callable[[Tables], DataFrame]], outputs: list) -> None:
    for name, build in builders.items():
        outputs.append(("mart", name, _write_mart(t, name, build(t))))


def _checked(t: Tables) -> DataFrame:
    """Run every raw-table check and keep the report with the marts."""
    return t.spark.read.parquet(write_version(checks.quality_report_of(t), f"{t.store}/checks"))


def gate(t: Tables) -> DataFrame:
    """Run every raw-table check, keep the report, and return the failures that stop a refresh.

    A NULL in a required column or an empty turnover table stops it. Keys held by more
    than one row are listed in the report only: raw tables may hold replayed loads, and
    every mart reads the first load of a key.
    """
    return _checked(t).filter(~F.col("passed") & ~F.col("check_name").startswith("unique:"))


def _stopped(failed: DataFrame) -> DataFrame:
    return failed.select(F.lit("stopped by quality gate").alias("step"),
                         F.col("check_name").alias("output"), F.col("failures").alias("row_count"))


DAILY_LOADS = ["price_obs", "layoff_events", "headlines", "market_snapshots"]
DAILY_MARTS = {
    "layoffs_clean": st.layoffs_clean_of,
    "stock_monthly_performance": marts.stock_performance_of,
    "macro_monthly": marts.macro_monthly_of,
    "market_sentiment_monthly": marts.market_sentiment_of,
    "overall_fear_share": news.overall_fear_share_of,
}


def _enrich(spark, root, t: Tables, outputs: list, backend=DEFAULT_BACKEND) -> None:
    store = t.store
    classified = enrich.classified_of(spark, root, backend, t)
    enrich.ipo_classified_of(spark, root, backend, t)
    enrich.embedded_of(spark, root, backend, t, classified=classified)
    index = search.build_search_index_of(spark, root, backend, t, classified=classified)
    for name in ("classified_headlines", "ipo_classified_headlines", "headline_embeddings"):
        outputs.append(("enrich", name, IncrementalTable(spark, f"{store}/{name}").current_path()))
    _write_marts(t, {"fear_index_monthly": lambda _: enrich.fear_index_of(classified)}, outputs)
    outputs.append(("index", "search_index", index.paths("documents")))


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load new prices, layoff events, news and market pages; rebuild daily marts, labels,
    embeddings and the search index. Failed checks are returned instead, and no mart is written."""
    t = warehouse(spark, root)
    outputs: list = []
    _load(t, DAILY_LOADS, outputs)
    failed = gate(t)
    if failed.limit(1).count():
        return _stopped(failed)
    with st.shared_texts(t):
        _write_marts(t, DAILY_MARTS, outputs)
        _enrich(spark, root, t, outputs)
    return _report(spark, outputs)


def weekly_claims_postings_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load new jobless-claims observations and postings files; return the rows appended."""
    t = warehouse(spark, root)
    responses = t("api_responses")
    claims = responses.filter((F.col("source") == "fred") & (F.col("request_key") == "ICSA"))
    loads.run_load(t, "econ_obs", loads.new_econ_rows(claims, t("econ_obs")))
    loads.run_load(t, "postings_obs")
    cols = ["series_id", "observation_date", "value"]
    econ = loads.appended_rows(t, "econ_obs", cols).filter(F.col("series_id") == "ICSA")
    postings = loads.appended_rows(t, "postings_obs", cols)
    return (econ.select(F.lit("econ_obs").alias("target"), *cols)
            .unionByName(postings.select(F.lit("postings_obs").alias("target"), *cols)))


MONTHLY_MARTS = {
    "macro_monthly": marts.macro_monthly_of,
    "digest_facts": marts.digest_facts_of,
    "integrated_facts": marts.integrated_facts_of,
}


def monthly_econ_digest_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load labour-statistics and monthly economic series, then rebuild theme summaries and
    both digests. Failed checks are returned instead, and no mart is written."""
    t = warehouse(spark, root)
    outputs: list = []
    responses = t("api_responses")
    labour = loads.new_labour_rows(responses, t("turnover_obs"), t("survey_obs"))
    monthly = responses.filter((F.col("source") == "fred") & (F.col("request_key") != "ICSA"))
    _load(t, ["turnover_obs", "survey_obs"], outputs, {"turnover_obs": labour, "survey_obs": labour})
    _load(t, ["econ_obs"], outputs, {"econ_obs": loads.new_econ_rows(monthly, t("econ_obs"))})
    failed = gate(t)
    if failed.limit(1).count():
        return _stopped(failed)
    with st.shared_texts(t):
        _write_marts(t, MONTHLY_MARTS, outputs)
        _summarize(spark, root, t, outputs)
    return _report(spark, outputs)


def _summarize(spark: SparkSession, root: str, t: Tables, outputs: list) -> None:
    """Rebuild the theme summaries and both digests from the current labels."""
    classified = enrich.classified_of(spark, root, DEFAULT_BACKEND, t)
    ipo = enrich.ipo_classified_of(spark, root, DEFAULT_BACKEND, t)
    _write_marts(t, {
        "sentiment_themes_monthly": lambda tb: enrich.sentiment_themes_of(classified),
        "ipo_sentiment_monthly": lambda tb: enrich.ipo_sentiment_of(ipo),
        "monthly_digest": lambda tb: enrich.monthly_digest_of(
            spark, root, DEFAULT_BACKEND, tb, classified=classified),
        "integrated_digest": lambda tb: enrich.integrated_digest_of(
            spark, root, DEFAULT_BACKEND, tb, ipo_classified=ipo),
    }, outputs)


# Every mart of a full refresh, with the name its table has in the store.
ALL_MARTS = {"layoffs_clean": "layoffs_clean", "stock_monthly_performance": "stock_monthly_performance",
             "macro_monthly": "macro_monthly", "market_sentiment_monthly": "market_sentiment_monthly",
             "classify_headlines": "classified_headlines", "embed_headlines": "headline_embeddings",
             "classify_ipo_headlines": "ipo_classified_headlines", "fear_index_monthly": "fear_index_monthly",
             "sentiment_themes_monthly": "sentiment_themes_monthly", "ipo_sentiment_monthly": "ipo_sentiment_monthly",
             "monthly_digest": "monthly_digest", "integrated_digest": "integrated_digest"}


def refresh_marts(spark: SparkSession, root: str) -> DataFrame:
    """Check the raw tables as they have landed, then rebuild every mart and the search index.

    Its marts, labels and index are kept apart from those of the refreshes that load.
    One row per mart with the rows it holds afterwards; all counts are NULL when a
    failed check stopped the refresh before any mart was written.
    """
    t = Tables(spark, root, store=f"{store_for(spark, root)}/landed-marts")
    if gate(t).limit(1).count():
        return spark.createDataFrame([(name, None) for name in ALL_MARTS], "mart string, row_count long")
    return _all_marts(spark, root, t)


def _all_marts(spark: SparkSession, root: str, t: Tables) -> DataFrame:
    outputs: list = []
    with st.shared_texts(t):
        _write_marts(t, DAILY_MARTS, outputs)
        _enrich(spark, root, t, outputs)
        _summarize(spark, root, t, outputs)
    mart = F.create_map(*[F.lit(x) for table, name in ((v, k) for k, v in ALL_MARTS.items()) for x in (table, name)])
    return (_report(spark, outputs).select(mart[F.col("output")].alias("mart"), "row_count")
            .where("mart is not null"))


class _LandedResponses(Tables):
    """Raw tables as they are before the first load: only API responses have landed."""

    def landed(self, name: str) -> DataFrame:
        return super().landed(name) if name == "api_responses" else self.empty(name)


def first_build(spark: SparkSession, root: str) -> DataFrame:
    """Set a warehouse up from landed responses alone: load, check, then build every mart and the index.

    One row per raw table and mart with the rows it holds. No load can repeat a key here, so
    any failed check stops the build, and the marts' counts are NULL. A second run appends
    and labels nothing.
    """
    base = f"{store_for(spark, root)}/first-build"
    t = _LandedResponses(spark, root, appended_root=f"{base}/raw", store=base)
    for name in RAW_KEYS:
        loads.run_load(t, name)
    raw = reduce(DataFrame.unionByName, [
        t(name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw").alias("layer"),
                                                                F.lit(name).alias("table_name"), "row_count")
        for name in RAW_KEYS])
    if _checked(t).filter(~F.col("passed")).limit(1).count():
        built = spark.createDataFrame([(name, None) for name in ALL_MARTS], "mart string, row_count long")
    else:
        built = _all_marts(spark, root, t)
    return raw.unionByName(built.select(F.lit("mart").alias("layer"), F.col("mart").alias("table_name"), "row_count"))
