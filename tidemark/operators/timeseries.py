"""Time-series operators: resampling, returns, lags, spikes, rebasing, latest values."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.times import month_of


def resample_monthly(df: DataFrame, keys: Sequence[str], date_col: str, value_col: str,
                     mean_name: str = "mean_value", count_name: str | None = "obs_count") -> DataFrame:
    """Mean of non-NULL values per key and month; months with only NULLs are absent."""
    aggs = [F.avg(value_col).alias(mean_name)]
    if count_name:
        aggs.append(F.count(value_col).alias(count_name))
    return (df.filter(F.col(value_col).isNotNull())
              .groupBy(*keys, month_of(F.col(date_col)).alias("month"))
              .agg(*aggs))


def pct_change(current: Column, earlier: Column) -> Column:
    """``(current / earlier - 1) * 100``; NULL when earlier is NULL or 0."""
    return F.when(earlier != 0, (current / earlier - F.lit(1.0)) * F.lit(100.0))


def lag_change(df: DataFrame, value: str, out: str, periods: int = 12,
               by: Sequence[str] = (), order: str = "month") -> DataFrame:
    """Percentage change against the row ``periods`` rows earlier within each group.

    Rows, not calendar periods, are counted: a missing month shifts the
    comparison to an older one.
    """
    w = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    return df.withColumn(out, pct_change(F.col(value), F.lag(value, periods).over(w)))


def monthly_returns(prices: DataFrame, key: str = "ticker", date_col: str = "observation_date",
                    close_col: str = "close_val") -> DataFrame:
    """First and last close per key and month and the return between them.

    On a date with several closes the largest counts. One partial aggregate
    replaces the rank-and-self-join form, so each month is a single pass.
    """
    close = F.col(close_col)
    return (prices.groupBy(key, month_of(F.col(date_col)).alias("month"))
                  .agg(F.max_by(close, F.struct(F.col(date_col), close)).alias("close_val"),
                       F.min_by(close, F.struct(F.col(date_col), -close)).alias("start_close"))
                  .withColumn("monthly_return_pct",
                              F.when(F.col("start_close") != 0,
                                     (F.col("close_val") - F.col("start_close"))
                                     / F.col("start_close") * F.lit(100.0))))


def detect_spikes(df: DataFrame, value: str, count: str, order: str = "month",
                  by: Sequence[str] = (), lookback: int = 6, min_periods: int = 4,
                  n_sd: float = 2.0, min_count: int = 20) -> DataFrame:
    """Flag rows whose value exceeds the trailing mean by ``n_sd`` sample deviations.

    The baseline is the ``lookback`` immediately preceding rows and needs at
    least ``min_periods`` of them; rows under ``min_count`` still feed later
    baselines but are never flagged.
    """
    base = Window.partitionBy(*by).orderBy(order) if by else Window.orderBy(order)
    w = base.rowsBetween(-lookback, -1)
    enough = F.count(value).over(w) >= min_periods
    out = (df.withColumn("spike_baseline", F.when(enough, F.avg(value).over(w)))
             .withColumn("spike_sd", F.when(enough, F.stddev_samp(value).over(w))))
    # A mean of equal numbers can round below them, so the value must also exceed the least of them.
    flag = ((F.col(value) > F.col("spike_baseline") + F.lit(n_sd) * F.col("spike_sd"))
            & (F.col(value) > F.min(value).over(w))
            & (F.col(count) >= min_count))
    return out.withColumn("is_spike", F.coalesce(flag, F.lit(False)))


def latest_with_prior(df: DataFrame, by: Sequence[str], order: str, value: str) -> DataFrame:
    """Latest row per group with the preceding row's order value and value."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return (df.withColumn("_rn", F.row_number().over(w))
              .withColumn("prior_" + order, F.lead(order).over(w))
              .withColumn("prior_" + value, F.lead(value).over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def rebase(value: Column, baseline: Column) -> Column:
    """Percentage change of ``value`` from ``baseline``; NULL for a NULL or zero baseline."""
    return pct_change(value, baseline)


def calendar_change(df: DataFrame, value: str, out: str, months: int = 12,
                    by: Sequence[str] = (), order: str = "month") -> DataFrame:
    """Percentage change against the row exactly ``months`` calendar months earlier.

    The comparison is found by a range frame on a month number, so a missing
    month gives NULL instead of shifting to an older row.
    """
    idx = F.year(order) * 12 + F.month(order) - 1
    w = (Window.partitionBy(*by) if by else Window.partitionBy()).orderBy(idx) \
        .rangeBetween(-months, -months)
    prior = F.first(value, ignorenulls=False).over(w)
    return df.withColumn("prior_" + value, prior) \
        .withColumn(out, pct_change(F.col(value), F.col("prior_" + value)))


def cut_lines(months: np.ndarray, values: np.ndarray, least: int = 12, price: float = 0.1) -> list[tuple[int, int, float, float]]:
    """Cut a series where straight lines fit it best: (first, end, value at first, change per month) of each segment.

    Every segment has ``least`` points or more. The cuts minimise the squared distances
    from the segments' own lines plus, for each cut, ``price`` times what a single line
    leaves; fewer cuts win ties, then earlier ones. Running sums give any segment's
    distance at once, so the work grows with the square of the number of points.
    """
    x, middle = (months - months.mean()).astype(float), values.mean()
    # What the single line leaves, as a share of the most it leaves, so that any scale and steepness is told apart alike.
    trend = x @ (values - middle) / (x @ x)
    y = values - middle - trend * x
    scale = np.abs(y).max()
    exact = scale <= 1e-12 * max(np.abs(values).max(), 1e-300)
    y = y / (scale or 1.0)
    sums = np.concatenate((np.zeros((5, 1)), np.cumsum([x, y, x * x, x * y, y * y], axis=1)), axis=1)

    def fit(first: int, end: int) -> tuple[float, float, float]:
        n = end - first
        sx, sy, sxx, sxy, syy = sums[:, end] - sums[:, first]
        slope = (sxy - sx * sy / n) / (sxx - sx * sx / n)
        return max(syy - sy * sy / n - slope * (sxy - sx * sy / n), 0.0), sy / n - slope * sx / n, slope

    whole = fit(0, len(x))[0]
    best = {0: (-price * whole, ())}
    for end in range(least, len(x) + 1):
        for first in [0, *range(least, end - least + 1)]:
            cost, cuts = best[first][0] + price * whole + fit(first, end)[0], best[first][1] + ((first,) if first else ())
            known = best.get(end)
            if known is None or cost < known[0] - 1e-9 * whole or (
                    cost <= known[0] + 1e-9 * whole and (len(cuts), cuts) < (len(known[1]), known[1])):
                best[end] = cost, cuts
    cuts = () if exact else best[len(x)][1]
    found = []
    for first, end in zip((0, *cuts), (*cuts, len(x)), strict=True):
        _, level, slope = fit(first, end)
        found.append((first, end, middle + trend * x[first] + scale * (level + slope * x[first]), trend + scale * slope))
    return found


def trend_segments(df: DataFrame, keys: Sequence[str], least: int = 12) -> DataFrame:
    """The straight stretches of every monthly series (``keys``, month, value), numbered from 1 in time order.

    Months without a value keep their place in time. Series with fewer than ``least``
    months are left out. A task holds one series at a time, which the calendar bounds.
    """
    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month", ignore_index=True)
        place = series["month"].map(lambda day: day.year * 12 + day.month).to_numpy()
        found = cut_lines(place, series["value"].to_numpy(), least) if len(series) >= least else []
        return pd.DataFrame([(*series.loc[0, list(keys)], i + 1, series["month"][a], series["month"][b - 1], b - a, level, slope)
                             for i, (a, b, level, slope) in enumerate(found)], columns=columns)

    columns = [*keys, "segment", "first_month", "last_month", "month_count", "start_value", "monthly_change"]
    schema = ", ".join([*(f"{k} string" for k in keys), "segment int, first_month date, last_month date, month_count long, "
                        "start_value double, monthly_change double"])
    return df.where("value is not null and not isnan(value)").select(*keys, "month", "value").groupBy(*keys).applyInPandas(cut, schema)
