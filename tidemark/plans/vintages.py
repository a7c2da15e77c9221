"""Monthly facts as they stood at earlier dates, for backtests that must not know later loads.

Every table is first reduced to a few rows per month of the facts and month of loading.
Only these are repeated for the dates after their load, so the raw tables are read once
however many dates are asked for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..functions.text import contains_any, first_match
from ..functions.times import month_of
from ..operators.relational import since
from . import marts
from . import staged as st

TICKERS = {"QQQ": "qqq", "MSFT": "msft", "GOOGL": "googl"}
AT = ["as_of", "month"]


def with_known(rows: DataFrame) -> DataFrame:
    """Rows with ``known``, the first month whose start lies after their load; those without a load time never count."""
    return rows.withColumn("known", F.add_months(month_of("loaded_at"), 1)).where("known is not null")


def since_known(rows: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    """A copy of each row for every ``as_of``, a month's start from ``first`` to ``last``, at which it was known."""
    start = F.greatest("known", F.lit(first).cast("date"))
    return (rows.where(F.col("known") <= F.lit(last).cast("date"))
            .withColumn("as_of", F.explode(F.sequence(start, F.lit(last).cast("date"), F.expr("interval 1 month"))))
            .drop("known"))


def facts_as_known(spark: SparkSession, root: str) -> DataFrame:
    """The integrated facts as they stood at the start of every month since the first load."""
    t = Tables(spark, root)
    loads = with_known(t("econ_obs")).agg(F.min("known").alias("first"), F.max("known").alias("last")).first()

    def at_each(rows: DataFrame) -> DataFrame:
        return since_known(rows, loads["first"], loads["last"])

    value = F.col("value")
    rates = [F.max(F.when(F.col("series_id") == series, value)).alias(name)
             for series, name in (("UNRATE", "unemployment_rate"), ("PAYEMS", "nonfarm_payroll_k"))]
    spine = at_each(with_known(st.staged_econ_of(t)).groupBy("known", F.col("month_date").alias("month")).agg(*rates)) \
        .groupBy(*AT).agg(*[F.max(c).alias(c) for c in ("unemployment_rate", "nonfarm_payroll_k")])

    official = with_known(st.staged_turnover_of(t).where(F.col("series_id") == marts.TOTAL_LAYOFFS_SERIES))
    official = at_each(official.groupBy("known", F.col("month_date").alias("month")).agg(F.max("value").alias("value"))) \
        .groupBy(*AT).agg(F.max("value").alias("bls_total_layoffs_k"))

    events = with_known(t("layoff_events").where(F.col("company").isNotNull() & since("laid_off_date", st.STAGE_START)))
    tracker = at_each(events.groupBy("known", month_of("laid_off_date").alias("month")).agg(F.sum("laid_off_count").alias("n"))) \
        .groupBy(*AT).agg(F.sum("n").alias("fyi_tech_layoffs"))

    close, day = F.col("close_val"), F.col("observation_date")
    prices = with_known(t("price_obs").where(F.col("ticker").isin(list(TICKERS)) & close.isNotNull() & since("observation_date", st.STAGE_START)))
    # On a day with several closes the largest counts, for the month's first day as for its last.
    ends = at_each(prices.groupBy("known", "ticker", month_of("observation_date").alias("month")).agg(
        F.max(F.struct(day.alias("day"), close.alias("close"))).alias("last"),
        F.min(F.struct(day.alias("day"), (-close).alias("minus"))).alias("first")))
    stocks = ends.groupBy(*AT).agg(*[
        column for ticker, name in TICKERS.items() for column in (
            F.max(F.when(F.col("ticker") == ticker, F.col("last"))).getField("close").alias(f"{name}_close"),
            (-F.min(F.when(F.col("ticker") == ticker, F.col("first"))).getField("minus")).alias(f"{name}_start"))])
    for name in TICKERS.values():
        end, start = F.col(f"{name}_close"), F.col(f"{name}_start")
        stocks = stocks.withColumn(f"{name}_return", F.when(start != 0, (end - start) / start * 100.0))

    # An article's first load decides, so its copy never changes once it is known.
    articles = with_known(st.stage_headlines(t("headlines").where("loaded_at is not null"), columns=[*st.TEXT_COLUMNS, "loaded_at"]))
    listings = at_each(articles.where(contains_any("full_text", marts.IPO_TERMS)).groupBy("known", month_of("published_at").alias("month")).count()) \
        .groupBy(*AT).agg(F.sum("count").alias("ipo_headline_count"))

    snapshots = marts.primary_outcomes(with_known(t("market_snapshots").where("probability is not null")), ["known"])
    odds = (marts.primary_outcomes(at_each(snapshots), ["as_of"])
            .groupBy(*[F.col("as_of"), month_of("snapshot_date").alias("month")],
                     first_match("question", marts.MARKET_RULES, "other").alias("market_category"))
            .agg(F.avg("probability").alias("avg_probability")).groupBy(*AT).agg(*marts.category_odds()))

    facts = spine
    for part in (official, tracker, stocks, listings, odds):
        facts = facts.join(part, AT, "left")
    return (facts.fillna(0, ["bls_total_layoffs_k", "fyi_tech_layoffs", "ipo_headline_count"])
            .withColumn("bls_total_layoffs", F.col("bls_total_layoffs_k") * 1000.0)
            .select("as_of", *marts.INTEGRATED_COLUMNS))
