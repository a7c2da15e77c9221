"""Observations corrected by the values published later, and what that changes in the monthly figures."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..catalog import Tables
from ..operators.aggregates import unpivot_non_null
from ..operators.incremental import write_version
from ..session import store_for
from . import loads, marts

# Name of the series and of the value in each table of observations.
OBSERVED = {"turnover_obs": ("series_id", "value"), "survey_obs": ("series_id", "value"), "econ_obs": ("series_id", "value"),
            "postings_obs": ("series_id", "value"), "price_obs": ("ticker", "close_val")}
SAME = 1e-9  # share of the larger value by which two figures may differ and still count as equal


class CorrectedTables(Tables):
    """Raw tables of which some are read from corrected copies."""

    def __init__(self, tables: Tables, copies: dict[str, str]):
        super().__init__(tables.spark, tables.root, tables.appended_root, tables.store)
        self.copies = copies

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.copies[name]) if name in self.copies else super().__call__(name)


def corrected(rows: DataFrame, revised: DataFrame, series: str, value: str) -> DataFrame:
    """``rows`` with the revised value wherever ``revised`` (series_id, period_key, revised_value) has the row's key."""
    fixes = revised.select(F.col("series_id").alias("_series"), F.col("period_key").alias("_period"), "revised_value")
    return (rows.join(fixes, (F.col(series) == F.col("_series")) & (loads.period_key(rows.columns) == F.col("_period")), "left")
            .withColumn(value, F.coalesce("revised_value", value)).select(*rows.columns))


def correct_tables(t: Tables, revised: DataFrame, store: str) -> CorrectedTables:
    """Write corrected copies of the observation tables below ``store``; the raw tables stay as they are.

    The replaced values are written beside them, each with the time of its revision.
    """
    kept = t.spark.read.parquet(write_version(revised, f"{store}/replaced_values"))
    return CorrectedTables(t, {
        name: write_version(corrected(t(name), kept.where(F.col("table_name") == name), series, value), f"{store}/{name}")
        for name, (series, value) in OBSERVED.items()})


def monthly_figures(t: Tables) -> DataFrame:
    """The macro panel's measures and total layoffs: month, measure, value."""
    layoffs = marts.total_layoffs_of(t, "total_layoffs_k").join(marts.econ_spine_of(t).select("month"), "month", "left_semi")
    return reduce(DataFrame.unionByName, [
        unpivot_non_null(marts.macro_monthly_of(t), ["month"], marts.MACRO_MEASURES),
        unpivot_non_null(layoffs, ["month"], ["total_layoffs_k"])])


def differs(a: Column, b: Column) -> Column:
    """Whether only one value exists, or the two differ by more than rounding."""
    return a.isNull() | b.isNull() | (F.abs(a - b) > SAME * F.greatest(F.abs(a), F.abs(b)))


def apply_revisions(spark: SparkSession, root: str) -> DataFrame:
    """The monthly figures that change when stored observations take the values published later."""
    t = Tables(spark, root)
    revised = correct_tables(t, loads.revised_observations(spark, root), f"{store_for(spark, root)}/corrected")
    stored = monthly_figures(t).withColumnRenamed("value", "stored_value")
    return (stored.join(monthly_figures(revised).withColumnRenamed("value", "corrected_value"), ["month", "measure"], "full")
            .where(differs(F.col("stored_value"), F.col("corrected_value"))))
