"""Staged views: deduplicated headlines, monthly labour rows, dated series, clean layoffs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..operators.relational import (fill_defaults, first_per_key, since, since_ts,
                                    stage_dated_series, stage_period_series)

HEADLINE_COLUMNS = ["article_id", "source_name", "author", "title", "description", "url",
                    "published_at", "full_text", "loaded_at"]

# The first load wins, then the smallest text, title and publish time; the rest only makes the choice total.
FIRST_LOAD = ["loaded_at", "full_text", "title", "published_at", "source_name", "url", "author", "description"]
_FIRST_LOAD_SQL = ", ".join(f"{c} NULLS LAST" for c in FIRST_LOAD)

# What labels, counts and searches need of a headline. Rows that tie in these columns are
# interchangeable there, so the long ones (url, author, description) are not even read.
TEXT_COLUMNS = ["article_id", "source_name", "published_at", "full_text"]

STAGE_START = "2020-01-01"

# Lets adaptive execution join small partitions of rows that are kept on executors.
JOIN_KEPT_PARTS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"


def first_loads(headlines: DataFrame, columns: list[str] = HEADLINE_COLUMNS) -> DataFrame:
    """One row per article with the given columns: its first load."""
    order = [F.col(c).asc_nulls_last() for c in FIRST_LOAD if c in columns or c in FIRST_LOAD[:4]]
    return first_per_key(headlines, ["article_id"], order).select(*columns)


def stage_headlines(headlines: DataFrame, start: str = STAGE_START,
                    columns: list[str] = HEADLINE_COLUMNS) -> DataFrame:
    """Headlines with text published from ``start``, one (the first load) per article."""
    kept = headlines.filter(F.col("full_text").isNotNull() & since_ts("published_at", start))
    return first_loads(kept, columns)


def staged_texts_of(t: Tables) -> DataFrame:
    """Id, source, publish time and text of the staged headlines."""
    return stage_headlines(t("headlines"), columns=TEXT_COLUMNS)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """The rows, found once for all steps inside that ask for them.

    Executors keep them meanwhile, on disk where memory is short. The outermost of nested uses lets them go.
    """
    if rows.storageLevel.useDisk:
        yield rows
        return
    # Kept rows would otherwise stay in as many parts as a shuffle has, and so would each table written from them.
    conf = rows.sparkSession.conf
    joined = conf.get(JOIN_KEPT_PARTS)
    conf.set(JOIN_KEPT_PARTS, True)
    rows.persist(StorageLevel.MEMORY_AND_DISK)
    conf.set(JOIN_KEPT_PARTS, joined)
    try:
        yield rows
    finally:
        rows.unpersist()


def shared_texts(t: Tables) -> AbstractContextManager[DataFrame]:
    """The ``staged_texts_of`` these tables, kept for all steps inside."""
    return kept(staged_texts_of(t))


def dedupe_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The raw headline table reduced to one row per article, keeping the first load."""
    return first_loads(Tables(spark, root)("headlines"))


DEDUPE_HEADLINES_SQL = f"""
SELECT article_id, source_name, author, title, description, url, published_at, full_text, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY {_FIRST_LOAD_SQL}) AS rn
      FROM headlines) WHERE rn = 1
"""


def staged_headlines(spark: SparkSession, root: str) -> DataFrame:
    """Headlines ready for enrichment: one per article, with text, from 2020 onward."""
    return stage_headlines(Tables(spark, root)("headlines"))


STAGED_HEADLINES_VIEW_SQL = f"""
SELECT article_id, source_name, author, title, description, url, published_at, full_text, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY {_FIRST_LOAD_SQL}) AS rn
      FROM headlines
      WHERE full_text IS NOT NULL AND published_at >= TIMESTAMP '2020-01-01') WHERE rn = 1
"""
STAGED_HEADLINES_SQL = STAGED_HEADLINES_VIEW_SQL


def staged_turnover_of(t: Tables) -> DataFrame:
    return stage_period_series(t("turnover_obs"))


def staged_survey_of(t: Tables) -> DataFrame:
    return stage_period_series(t("survey_obs"))


_LABOUR_COLS = ["series_id", "year", "period", "period_name", "value", "month_date"]


def staged_labour_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly labour rows (M01-M12, with a value) of both labour tables, tagged by table."""
    t = Tables(spark, root)
    return (staged_turnover_of(t).select(F.lit("turnover_obs").alias("source_table"), *_LABOUR_COLS)
            .unionByName(staged_survey_of(t).select(F.lit("survey_obs").alias("source_table"),
                                                    *_LABOUR_COLS)))


_STAGED_LABOUR_PART = """
SELECT '{t}' AS source_table, series_id, year, period, period_name, value,
       make_date(year, CAST(substr(period, 2, 2) AS INTEGER), 1) AS month_date
FROM {t} WHERE regexp_matches(period, '^M(0[1-9]|1[0-2])$') AND value IS NOT NULL
"""
STAGED_TURNOVER_VIEW_SQL = _STAGED_LABOUR_PART.format(t="turnover_obs")
STAGED_SURVEY_VIEW_SQL = _STAGED_LABOUR_PART.format(t="survey_obs")
STAGED_LABOUR_SERIES_SQL = STAGED_TURNOVER_VIEW_SQL + " UNION ALL " + STAGED_SURVEY_VIEW_SQL


def staged_econ_of(t: Tables) -> DataFrame:
    return stage_dated_series(t("econ_obs"), start=STAGE_START)


def staged_postings_of(t: Tables) -> DataFrame:
    return stage_dated_series(t("postings_obs"), start=STAGE_START)


_DATED_COLS = ["series_id", "observation_date", "value", "month_date"]


def staged_dated_series(spark: SparkSession, root: str) -> DataFrame:
    """Economic and postings observations from 2020 with a value, tagged with month and table."""
    t = Tables(spark, root)
    return (staged_econ_of(t).select(F.lit("econ_obs").alias("source_table"), *_DATED_COLS)
            .unionByName(staged_postings_of(t).select(F.lit("postings_obs").alias("source_table"),
                                                      *_DATED_COLS)))


_STAGED_DATED_PART = """
SELECT '{t}' AS source_table, series_id, observation_date, value,
       CAST(date_trunc('month', observation_date) AS DATE) AS month_date
FROM {t} WHERE value IS NOT NULL AND observation_date >= DATE '2020-01-01'
"""
STAGED_ECON_VIEW_SQL = _STAGED_DATED_PART.format(t="econ_obs")
STAGED_POSTINGS_VIEW_SQL = _STAGED_DATED_PART.format(t="postings_obs")
STAGED_DATED_SERIES_SQL = STAGED_ECON_VIEW_SQL + " UNION ALL " + STAGED_POSTINGS_VIEW_SQL

LAYOFF_COLUMNS = ["layoff_id", "company", "location_hq", "industry", "laid_off_count",
                  "percentage", "laid_off_date", "stage", "funds_raised_m", "country", "source_url"]


def clean_layoffs(events: DataFrame, start: str = STAGE_START) -> DataFrame:
    """Events from ``start`` with a company; missing count, share and funds become 0."""
    kept = events.filter(F.col("company").isNotNull() & since("laid_off_date", start))
    return fill_defaults(kept.select(*LAYOFF_COLUMNS),
                         {"laid_off_count": 0, "percentage": 0.0, "funds_raised_m": 0.0})


def layoffs_clean_of(t: Tables) -> DataFrame:
    return clean_layoffs(t("layoff_events"))


def layoffs_clean(spark: SparkSession, root: str) -> DataFrame:
    """Layoff events from 2020 with a company, missing figures defaulted to zero."""
    return layoffs_clean_of(Tables(spark, root))


LAYOFFS_CLEAN_SQL = """
SELECT layoff_id, company, location_hq, industry, coalesce(laid_off_count, 0) AS laid_off_count,
       coalesce(percentage, 0.0) AS percentage, laid_off_date, stage,
       coalesce(funds_raised_m, 0.0) AS funds_raised_m, country, source_url
FROM layoff_events WHERE company IS NOT NULL AND laid_off_date >= DATE '2020-01-01'
"""
