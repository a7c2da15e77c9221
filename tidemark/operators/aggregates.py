"""Aggregations and reshaping: shares, correlation, pivots, top-k, coverage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def share_pct(count: Column, total: Column) -> Column:
    """``count * 100 / total`` as DOUBLE; NULL when total is 0."""
    return F.when(total != 0, count.cast("double") * F.lit(100.0) / total)


def weighted_share_rollup(df: DataFrame, keys: Sequence[str], counts: Sequence[str],
                          total: str, shares: dict[str, str]) -> DataFrame:
    """Re-aggregate counts to coarser keys and recompute shares from the sums.

    Shares are never averaged: each comes from summed counts, so it equals
    the share over all underlying rows. ``shares`` maps output share column
    to the count column it is computed from.
    """
    out = df.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in [total, *counts]])
    for name, c in shares.items():
        out = out.withColumn(name, share_pct(F.col(c), F.col(total)))
    return out


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; NULL for fewer than two pairs or a constant side."""
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    return F.when((F.regr_count(y, x) >= 2) & (sxx > 0) & (syy > 0), sxy / F.sqrt(sxx * syy))


def pivot_values(df: DataFrame, index: Sequence[str], column: str, value: str,
                 names: dict[str, str], agg=F.max) -> DataFrame:
    """Long to wide with a fixed list of column values; ``names`` maps value to output column."""
    aggs = [agg(F.when(F.col(column) == k, F.col(value))).alias(v) for k, v in names.items()]
    return df.groupBy(*index).agg(*aggs)


def unpivot_non_null(df: DataFrame, ids: Sequence[str], columns: Sequence[str],
                     name_col: str = "measure", value_col: str = "value") -> DataFrame:
    """Wide to long, dropping NULL cells."""
    return (df.unpivot(list(ids), list(columns), name_col, value_col)
              .filter(F.col(value_col).isNotNull()))


def top_groups(df: DataFrame, key: str, value: str, k: int, total_name: str) -> DataFrame:
    """The ``k`` keys with the largest summed value, ranked; NULL keys are left out."""
    totals = (df.filter(F.col(key).isNotNull()).groupBy(key)
                .agg(F.sum(value).alias(total_name)))
    return rank_top(totals, [F.col(total_name).desc(), F.col(key).asc()], k)


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a partial top-k per partition; the ranking
    window then runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def crosstab_counts(df: DataFrame, row: str, col: str, col_values: Sequence[str],
                    count_name: str = "headline_count") -> DataFrame:
    """Counts for every present row value crossed with every listed column value, zero-filled."""
    counts = df.groupBy(row, col).agg(F.count(F.lit(1)).alias("_n"))
    grid = (df.select(row).distinct()
              .withColumn(col, F.explode(F.array(*[F.lit(v) for v in col_values]))))
    return (grid.join(counts, [row, col], "left")
                .select(row, col, F.coalesce("_n", F.lit(0)).cast("long").alias(count_name)))


def coverage(df: DataFrame, name: str, series: str, date_col: str) -> DataFrame:
    """Rows, first and last date and distinct series of one dated table."""
    return df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                  F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date"),
                  F.countDistinct(series).alias("series_count"))


def ordered_pairs(df: DataFrame, score: str, positive: str) -> DataFrame:
    """Of all pairs of a positive and another row, the share in which the positive one scores higher; ties count half.

    Rows are counted per score first, and the running totals cover distinct scores only.
    NULL if either kind is missing.
    """
    counts = df.groupBy(score).agg(F.count_if(positive).alias("yes"), F.count_if(~F.col(positive)).alias("no"))
    below = F.coalesce(F.sum("no").over(Window.orderBy(score).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    right = counts.select("yes", "no", (F.col("yes") * (below + F.col("no") / 2)).alias("right"))
    return right.agg(F.try_divide(F.sum("right"), F.sum("yes").cast("double") * F.sum("no")).alias("right_share"))
