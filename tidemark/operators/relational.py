"""Keyed dedupe, staging filters, unions and anti joins."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import month_of, wall_clock


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order`` (which should be total).

    ``row_number() == 1`` lets Spark pre-limit each partition before the
    shuffle (WindowGroupLimit), so replayed copies are dropped map-side.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def union_feeds(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; columns missing from a feed are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def unseen_rows(source: DataFrame, target: DataFrame, keys: Sequence[str],
                prune_target: bool = False) -> DataFrame:
    """Rows of ``source`` whose key is absent from ``target`` (NULL keys never match).

    With ``prune_target`` (for a small batch against a large table) the target
    is first narrowed to keys that occur in the source by a semi join;
    adaptive execution broadcasts the source keys when their measured size
    allows, so the target is filtered where it is read instead of being
    shuffled, and falls back to a sort-merge join when it does not. Without
    it (source and target of similar size) a plain anti join is planned.
    """
    keys = list(keys)
    if not prune_target:
        return source.join(target.select(*keys), on=keys, how="left_anti")
    present = target.select(*keys).join(source.select(*keys).distinct(), keys, "left_semi")
    return source.join(present, on=keys, how="left_anti")


def since(col: str, start: str | _dt.date) -> Column:
    day = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    return F.col(col) >= F.lit(day)


def since_ts(col: str, start: str | _dt.date) -> Column:
    day = _dt.date.fromisoformat(start) if isinstance(start, str) else start
    return F.col(col) >= wall_clock(day)


def stage_period_series(df: DataFrame) -> DataFrame:
    """Monthly rows only (periods M01-M12) with a value, plus ``month_date``.

    Annual averages (M13) and other periods are dropped rather than rolled
    into a following month.
    """
    month = F.substring("period", 2, 2).cast("int")
    return (df.filter(F.col("period").rlike("^M(0[1-9]|1[0-2])$") & F.col("value").isNotNull())
              .withColumn("month_date", F.make_date(F.col("year"), month, F.lit(1))))


def stage_dated_series(df: DataFrame, date_col: str = "observation_date",
                       start: str = "2020-01-01") -> DataFrame:
    """Dated observations from ``start`` with a value, tagged with their month."""
    return (df.filter(F.col("value").isNotNull() & since(date_col, start))
              .withColumn("month_date", month_of(F.col(date_col))))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs in the given columns with their defaults, keeping column types."""
    return df.select(*[
        F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
        if c in defaults else F.col(c) for c in df.columns])


def date_range_filter(df: DataFrame, col: str, lo=None, hi=None) -> DataFrame:
    """Rows whose ``col`` lies in the inclusive window [lo, hi]; an open end is unbounded."""
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return df.filter(cond)
