"""Layoff reports: tracker totals by week and month, top groups, largest events, official series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import map_labels
from ..functions.times import month_of, week_of
from ..operators.aggregates import pivot_values, rank_top, top_groups
from ..operators.timeseries import latest_with_prior
from . import staged as st
from .sqltext import with_views


def weekly_totals(clean: DataFrame) -> DataFrame:
    """Layoffs and events per Monday-start week; weeks without events are absent."""
    return (clean.groupBy(week_of(F.col("laid_off_date")).alias("week_start"))
                 .agg(F.sum("laid_off_count").alias("laid_off_total"),
                      F.count(F.lit(1)).alias("event_count")))


def weekly_layoff_totals(spark: SparkSession, root: str) -> DataFrame:
    """Tracker layoffs summed per Monday-start week."""
    return weekly_totals(st.layoffs_clean_of(Tables(spark, root)))


WEEKLY_LAYOFF_TOTALS_SQL = with_views({"c": st.LAYOFFS_CLEAN_SQL}, """
SELECT CAST(date_trunc('week', laid_off_date) AS DATE) AS week_start,
       CAST(sum(laid_off_count) AS BIGINT) AS laid_off_total, count(*) AS event_count
FROM c GROUP BY 1""")


def monthly_tech_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Tracker layoffs, events and distinct companies per calendar month."""
    clean = st.layoffs_clean_of(Tables(spark, root))
    return (clean.groupBy(month_of(F.col("laid_off_date")).alias("month"))
                 .agg(F.sum("laid_off_count").alias("laid_off_total"),
                      F.count(F.lit(1)).alias("event_count"),
                      F.countDistinct("company").alias("company_count")))


MONTHLY_TECH_LAYOFFS_SQL = with_views({"c": st.LAYOFFS_CLEAN_SQL}, """
SELECT CAST(date_trunc('month', laid_off_date) AS DATE) AS month,
       CAST(sum(laid_off_count) AS BIGINT) AS laid_off_total, count(*) AS event_count,
       count(DISTINCT company) AS company_count
FROM c GROUP BY 1""")


def top_layoff_industries(spark: SparkSession, root: str) -> DataFrame:
    """The ten industries with the most tracker layoffs."""
    clean = st.layoffs_clean_of(Tables(spark, root))
    return top_groups(clean, "industry", "laid_off_count", 10, "laid_off_total") \
        .select("rank", "industry", "laid_off_total")


def top_funding_stages(spark: SparkSession, root: str) -> DataFrame:
    """The ten funding stages with the most tracker layoffs."""
    clean = st.layoffs_clean_of(Tables(spark, root))
    return top_groups(clean, "stage", "laid_off_count", 10, "laid_off_total") \
        .select("rank", "stage", "laid_off_total")


def _top_sql(col: str) -> str:
    return with_views({"c": st.LAYOFFS_CLEAN_SQL}, f"""
SELECT CAST(row_number() OVER (ORDER BY laid_off_total DESC, {col}) AS INTEGER) AS rank, {col},
       laid_off_total
FROM (SELECT {col}, CAST(sum(laid_off_count) AS BIGINT) AS laid_off_total FROM c
      WHERE {col} IS NOT NULL GROUP BY 1)
ORDER BY rank LIMIT 10""")


TOP_LAYOFF_INDUSTRIES_SQL = _top_sql("industry")
TOP_FUNDING_STAGES_SQL = _top_sql("stage")


def largest_layoff_events(spark: SparkSession, root: str) -> DataFrame:
    """The fifteen largest single layoff events."""
    clean = st.layoffs_clean_of(Tables(spark, root))
    order = [F.col("laid_off_count").desc(), F.col("laid_off_date").desc(), F.col("layoff_id").asc(),
             F.col("company").asc_nulls_last(), F.col("industry").asc_nulls_last(),
             F.col("stage").asc_nulls_last(), F.col("country").asc_nulls_last()]
    return rank_top(clean, order, 15).select("rank", "layoff_id", "company", "industry",
                                             "laid_off_count", "stage", "country", "laid_off_date")


LARGEST_LAYOFF_EVENTS_SQL = with_views({"c": st.LAYOFFS_CLEAN_SQL}, """
SELECT CAST(row_number() OVER (ORDER BY laid_off_count DESC, laid_off_date DESC, layoff_id,
         company NULLS LAST, industry NULLS LAST, stage NULLS LAST, country NULLS LAST) AS INTEGER)
         AS rank,
       layoff_id, company, industry, laid_off_count, stage, country, laid_off_date
FROM c ORDER BY rank LIMIT 15""")

# Official turnover series and their labels.
TURNOVER_LABELS = {"JTS000000000000000JOL": "Job openings", "JTS000000000000000HIL": "Hires",
                   "JTS000000000000000QUL": "Quits",
                   "JTS000000000000000LDL": "Layoffs & discharges"}
INDUSTRY_COLUMNS = {"JTS510000000000000LDL": "information_k",
                    "JTS540099000000000LDL": "professional_business_k",
                    "JTS600000000000000LDL": "education_health_k"}


def turnover_latest_change(spark: SparkSession, root: str) -> DataFrame:
    """Latest level and month-on-month change of openings, hires, quits and layoffs."""
    rows = st.staged_turnover_of(Tables(spark, root)) \
        .filter(F.col("series_id").isin(list(TURNOVER_LABELS)))
    monthly = (rows.groupBy("series_id", F.col("month_date").alias("month"))
                   .agg(F.max("value").alias("value")))
    latest = latest_with_prior(monthly, ["series_id"], "month", "value")
    return latest.select(map_labels("series_id", TURNOVER_LABELS).alias("series_label"), "month",
                         "value", "prior_month", "prior_value",
                         (F.col("value") - F.col("prior_value")).alias("change"))


TURNOVER_LATEST_CHANGE_SQL = with_views({
    "s": st.STAGED_TURNOVER_VIEW_SQL,
    "m": """SELECT series_id, month_date AS month, max(value) AS value FROM s
            WHERE series_id IN ('JTS000000000000000JOL','JTS000000000000000HIL',
                                'JTS000000000000000QUL','JTS000000000000000LDL') GROUP BY 1, 2""",
    "r": """SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY month DESC) AS rn,
                   lead(month) OVER (PARTITION BY series_id ORDER BY month DESC) AS prior_month,
                   lead(value) OVER (PARTITION BY series_id ORDER BY month DESC) AS prior_value
            FROM m""",
}, """SELECT CASE series_id WHEN 'JTS000000000000000JOL' THEN 'Job openings'
                        WHEN 'JTS000000000000000HIL' THEN 'Hires'
                        WHEN 'JTS000000000000000QUL' THEN 'Quits'
                        ELSE 'Layoffs & discharges' END AS series_label,
          month, value, prior_month, prior_value, value - prior_value AS change
   FROM r WHERE rn = 1""")


def industry_layoffs_wide(spark: SparkSession, root: str) -> DataFrame:
    """Monthly official layoffs of three industries side by side."""
    rows = st.staged_turnover_of(Tables(spark, root)) \
        .filter(F.col("series_id").isin(list(INDUSTRY_COLUMNS)))
    return pivot_values(rows.withColumnRenamed("month_date", "month"), ["month"], "series_id",
                        "value", INDUSTRY_COLUMNS, agg=F.avg)


INDUSTRY_LAYOFFS_WIDE_SQL = with_views({"s": st.STAGED_TURNOVER_VIEW_SQL}, "SELECT month_date AS month, "
    + ", ".join(f"avg(CASE WHEN series_id = '{k}' THEN value END) AS {v}"
                for k, v in INDUSTRY_COLUMNS.items())
    + " FROM s WHERE series_id IN (" + ", ".join(f"'{k}'" for k in INDUSTRY_COLUMNS)
    + ") GROUP BY 1")
