"""Whether correlations between monthly series are more than chance, when many are tried.

The signal's values are moved in a circle over its own months. Every such arrangement keeps
the signal's ups and downs in order but breaks its tie to the other series, so the
correlations that the arrangements give show what chance alone would give. The largest one
over all tested links guards against picking the best of many.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

EQUAL = 1e-9  # correlations closer than this count as equal


def circular_shift_test(links: DataFrame, signal: Sequence[tuple[int, float]], fewest: int = 24, left_out: int = 12) -> DataFrame:
    """Add the correlation's range and its chance of arising by luck to each link.

    ``signal`` lists (month number, value) by month and has at most one entry a month.
    ``links`` has month_count, correlation and pairs, an array of (month number, value) structs
    that tells the other series' value for months of the signal. Adds lowest and highest, the
    extreme correlations after leaving out any ``left_out`` successive pairs; p_value, the share of
    arrangements that correlate at least as strongly; and family_p_value, the share in which any
    tested link does. All are NULL for links of under ``fewest`` pairs or without a correlation.
    """
    months = np.array([m for m, _ in signal], dtype=np.int64)
    values = np.array([v for _, v in signal], dtype=np.float64)
    n = len(values)
    arranged = values[(np.arange(n) - np.arange(n)[:, None]) % n] if n else np.zeros((0, 0))

    @F.pandas_udf("lowest double, highest double, chance array<double>")
    def measure(at: pd.Series, value: pd.Series) -> pd.DataFrame:
        def correlations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
            """Pearson correlation of the rows of two equal-shaped matrices; NaN where a side is constant."""
            constant = (np.ptp(x, axis=1) == 0) | (np.ptp(y, axis=1) == 0)
            x, y = x - x.mean(axis=1, keepdims=True), y - y.mean(axis=1, keepdims=True)
            scale = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
            return np.where(constant | (scale == 0), np.nan, (x * y).sum(axis=1) / np.where(scale == 0, 1, scale))

        rows = []
        for when, y in zip(at, value):
            if when is None or len(when) < fewest:
                rows.append((None, None, None))
                continue
            places, y = np.searchsorted(months, when), np.asarray(y, dtype=np.float64)
            starts = np.arange(len(y) - left_out + 1)[:, None]
            rest = np.arange(len(y) - left_out)[None, :]
            rest = rest + left_out * (rest >= starts)
            parts = correlations(values[places][rest], y[rest])
            parts = parts[~np.isnan(parts)]
            chance = np.abs(np.nan_to_num(correlations(arranged[:, places], np.broadcast_to(y, (n, len(y))))))
            rows.append((parts.min() if len(parts) else None, parts.max() if len(parts) else None, chance.tolist()))
        return pd.DataFrame(rows, columns=["lowest", "highest", "chance"])

    ensure_checkpoint_dir(links.sparkSession)
    tested = F.col("month_count") >= fewest
    ordered = links.withColumn("pairs", F.when(tested & F.col("correlation").isNotNull(), F.array_sort("pairs")))
    measured = (ordered.withColumn("found", measure(F.col("pairs").getField("month"), F.col("pairs").getField("value")))
                .drop("pairs").checkpoint())
    family = (measured.select(F.posexplode("found.chance").alias("arrangement", "strength"))
              .groupBy("arrangement").agg(F.max("strength").alias("strength"))
              .collect())  # one row for each month of the signal

    def share(strengths: Column) -> Column:
        reached = F.filter(strengths, lambda s: s > F.abs("correlation") - EQUAL)
        return F.when(F.col("found.chance").isNotNull(), F.size(reached) / F.lit(max(n, 1)))

    return measured.select(*[c for c in links.columns if c != "pairs"], "found.lowest", "found.highest",
                           share(F.col("found.chance")).alias("p_value"), share(F.lit([r.strength for r in family]).cast("array<double>")).alias("family_p_value"))
